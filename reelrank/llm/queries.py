"""The text operators applied to the tables of a dataset folder.

Each function takes ``(spark, base)``; ``base`` holds ``documents``, ``labels``,
``pages`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    decontamination,
    exact_dedup,
    quality,
    secrets,
    sentence_pieces,
    simhash,
    source_mix,
    token_files,
    toxicity,
    warc,
)
from reelrank.llm.calibration import held_out


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability of being good text, and whether it passes 0.3."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.train(docs, labels), name="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability of being toxic, and whether it reaches 0.5."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.train(docs, labels), name="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For each document the one that stays of all documents with its text."""
    return exact_dedup.find_duplicates(_table(spark, base, "documents"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash over 4-word shingles and its group within 4 bits."""
    return simhash.find_near_duplicates(_table(spark, base, "documents"), shingle_words=4, max_bits=4)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token ids, read the files back and sum each document up."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder, parts = token_files.write_tokens(_table(spark, base, "documents"), tokenizer, end_id=2)
    return token_files.read_tokens(folder, parts, token_files.checksums,
                                   "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: known forms by kind, and strings that look random."""
    docs = _table(spark, base, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs))

    def joined(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(number(k).alias(f"n_{k}") for k in secrets.KINDS[:3]),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode(_table(spark, base, "documents"), model)
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "restored")


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages and read every record back through the capture index."""
    captures = warc.write_archives(_table(spark, base, "pages"))
    return warc.look_up(captures, warc.write_index(captures))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2, 3, 1, 2, ...

    The mix is half as large again as the documents, and repeats none more than twice.
    """
    packed = source_mix.pack(_table(spark, base, "documents"))
    weights = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("place") % 3 + 1)
    shares = source_mix.share_out(packed, weights, total=1.5, most=2.0).checkpoint()
    taken = source_mix.draw(packed, shares).groupBy("row").agg(F.sum("words").alias("taken"))
    of_source = shares.select(F.col("source").alias("_source"), "source_size", "target")
    return packed.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
