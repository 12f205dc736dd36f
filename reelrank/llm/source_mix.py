"""Mixing the sources of a corpus to target weights, in DataFrame operations only.

1. ``pack``: the documents of a source, in an order that depends on their hash, form one
   stream of words, cut into blocks of ``BLOCK_WORDS``.
2. ``share_out``: each source's target follows its weight but stops at ``most`` times its
   size; what it can't take goes to the others by weight.
3. ``draw``: every output shard has ``SHARD_SLOTS`` slots, each filled with one block. The
   source of a slot is drawn at random, so a shard's counts per source are multinomial,
   given that the totals over all shards are the targets. Plain multinomial counts would
   overrun sources that give all they can.
4. A source's slots are numbered, and a pseudorandom permutation of its blocks maps the
   numbers to blocks: all blocks are taken once before any is taken again.

Permutations are swap-or-not shuffles: each round pairs ``x`` with ``key - x`` and swaps the
two or not by a hash of the greater. Each round is one-to-one for any number of blocks, and
needs no table. The same documents, weights and seed give the same mix.

A document without words takes no part. NULL is a source of its own. A row is known by a
number of its own here, so ids may be NULL or repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
#: Rounds of a shuffle.
ROUNDS = 24
#: Documents of a source that one window numbers.
BUCKET_DOCS = 20_000
#: Output slots that one task fills.
TASK_SLOTS = 500_000
#: With more sources than this, their table is joined instead of broadcast.
MOST_SOURCES = 100_000


def permuted(x: Column, size: Column, *key: Column | int) -> Column:
    """``x`` of ``0 .. size - 1`` under the permutation that ``key`` names."""
    keys = [k if isinstance(k, Column) else F.lit(k) for k in key]

    def swap(at: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(step, *keys), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, other), step, F.lit("swap"), *keys) % 2 == 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), swap)


def pack(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``row, id, source, size, start``: where in its source's stream of words each document starts.

    The stream is numbered in buckets of about ``BUCKET_DOCS`` documents, so that a source
    with a large share of all documents is not one task's work.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size"),
        F.xxhash64(F.col(id), F.col(text)).alias("order")).checkpoint()
    buckets = sized.count() // BUCKET_DOCS + 1
    sized = sized.withColumn("bucket", F.pmod(F.shiftright("order", 20), F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    return sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))).select(
        "row", "id", "source", "size", (F.col("offset") + F.col("inside")).alias("start"))


def share_out(packed: DataFrame, weights: Column, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target, blocks, slots, first`` for each source.

    ``weights`` is an expression that may use ``place``, a source's place from 0 on by code
    point, NULL last, and ``source``. All targets together are ``total`` times all words;
    ``total`` is at most ``most``. With rising level, sources reach ``most`` times their size
    in the order of size over weight; the level is where the targets add up.
    The windows hold one row for each source.
    """
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    done, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    sources = packed.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("place", F.row_number().over(by_source) - 1)
    level = (total * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(done), F.lit(0.0))) / F.sum("weight").over(rest)
    shared = (
        sources.withColumn("weight", weights.cast("double")).withColumn("limit", most * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit")))
    )
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.coalesce(F.round(F.try_divide(F.col("target") * F.col("blocks"), F.col("source_size"))), F.lit(0)).cast("long")
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return shared.withColumn("blocks", blocks).withColumn("slots", slots).select(
        "source", "place", "source_size", "target", "blocks", "slots", F.coalesce(F.sum("slots").over(earlier), F.lit(0)).alias("first"))


def draw(packed: DataFrame, shares: DataFrame, seed: int = 0) -> DataFrame:
    """``shard, slot, source, row, from_word, words``: what each slot takes from which document.

    ``from_word`` counts from 0 in the document. A slot has a row for each document that its
    block touches.
    """
    spark = packed.sparkSession
    shares = shares.where("slots > 0").select("source", "place", "blocks", "slots", "first")
    total, sources = shares.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count(F.lit(1))).collect()[0]
    sent = F.broadcast if sources <= MOST_SOURCES else lambda table: table
    # Places in the order of sources fall into 1,024 cells; a cell lists the sources in it.
    cell = max(total // 1024, 1)
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("first") / cell), F.floor((F.col("first") + F.col("slots") - 1) / cell))))
    slots = spark.range(0, total, 1, total // TASK_SLOTS + spark.sparkContext.defaultParallelism).select(F.col("id").alias("at"), permuted(F.col("id"), F.lit(total), seed, -1).alias("drawn"))
    filled = slots.withColumn("cell", F.floor(F.col("drawn") / cell)).join(sent(cells), "cell").where(
        (F.col("drawn") >= F.col("first")) & (F.col("drawn") < F.col("first") + F.col("slots")))
    number = F.col("drawn") - F.col("first")
    taken = filled.select(
        F.floor(F.col("at") / SHARD_SLOTS).alias("shard"), (F.col("at") % SHARD_SLOTS).cast("int").alias("slot"), "place",
        permuted(number % F.col("blocks"), F.col("blocks"), seed, F.col("place"), F.floor(number / F.col("blocks"))).alias("block"))
    pieces = packed.where("size > 0").join(sent(shares.select(F.col("source").alias("_source"), "place")), F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "place", "row", "size", "start", F.explode(F.sequence(
            F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))).alias("block"))
    begin = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"))
    pieces = pieces.select("source", "place", "block", "row", (begin - F.col("start")).alias("from_word"), (end - begin).alias("words"))
    return taken.join(pieces, ["place", "block"]).select("shard", "slot", "source", "row", "from_word", "words")
