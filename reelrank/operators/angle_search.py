"""Which films can be among a film's best others under the literal score.

Each of the four cosines is between vectors ``(film id, feature)``. It is at most the cosine
of the difference of their angles ``atan2(|feature|, film id)``, which are plain numbers.

1. Films are sorted by category, price, size of the cast and angle of the length, and compared
   within short blocks. A film's ``k``-th best score there is a floor: nothing below it can be
   among its best.
2. What a film may lose above the floor bounds how far apart two angles of length can be. The
   angles are divided into cells of equal ratio, so the search is an equi-join.
3. A film without a common cast member loses all of the cast's angle, and one of another
   category all of the category's. That leaves little room for the length. So each film is
   looked up in its category first, which raises its floor, then by each cast member, and
   everywhere if there is room left.

Without a common cast member the score follows from a few numbers; with some, from their count.
No cast is compared with another one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ordering import TIE, with_position
from reelrank.functions.scores import DEFAULT_WEIGHTS, Weights, blend, literal_terms

#: Films in a block are this many at least, twice as many at most.
BLOCK = 16
#: The angles of a cell differ by this in their logarithm; smaller angles than ``LEAST`` share a cell.
STEP = 0.05
LEAST = 1e-9
NUMBERS = ("film_id", "category", "cast", "price", "length")


def _angle(size: Column) -> Column:
    return F.atan2(size.cast("double"), F.col("film_id").cast("double"))


def _score(weights: Weights, shared: Column) -> Column:
    x, y = ({"id" if c == "film_id" else c: F.col(prefix + c) for c in NUMBERS} for prefix in ("", "o_"))
    return blend(literal_terms(x, y, shared), weights)


def _offered(films: DataFrame, *keys: str) -> DataFrame:
    return films.select(*keys, *[F.col(c).alias(f"o_{c}") for c in NUMBERS])


def _kth(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("film_id").orderBy(F.desc("relevance"))
    return scored.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == k).select(
        "film_id", (F.col("relevance") - 2 * TIE).alias("floor"))


def _block_floors(films: DataFrame, k: int, weights: Weights) -> DataFrame:
    """``film_id, floor``: a score that at least ``k`` others in the film's block reach."""
    placed = with_position(films.withColumn("_price", F.round("price")).withColumn("_angle", _angle(F.col("length"))),
                           [F.col(c) for c in ("category", "_price", "cast", "_angle", "film_id")])
    count = films.count()
    blocks = max(count // BLOCK, 1)
    placed = placed.withColumn("block", F.floor((F.col("position") - 1) * blocks / max(count, 1)))
    pairs = placed.join(_offered(placed, "block"), "block").where("film_id != o_film_id")
    return _kth(pairs.select("film_id", _score(weights, F.lit(0)).alias("relevance")), k)


def _cell(angle: Column) -> Column:
    return F.floor(F.log(F.greatest(angle, F.lit(LEAST))) / STEP).cast("int")


def _asking(films: DataFrame, room: Column, weights: Weights, share: float) -> DataFrame:
    """``films`` once for each cell in which the length may cost up to ``room``."""
    if weights.length > 0:
        least = 1 - room / weights.length
        reach = F.when(least <= -1, math.pi).otherwise(F.acos(F.least(least, F.lit(1.0)))) * share
    else:
        reach = F.lit(math.pi)
    angle = _angle(F.col("length"))
    return films.where(room >= 0).withColumn("cell", F.explode(F.sequence(
        _cell(angle - reach), _cell(F.least(angle + reach, F.lit(math.pi))))))


def scored_pairs(features: DataFrame, k: int = 5, weights: Weights = DEFAULT_WEIGHTS, share: float = 1.0) -> DataFrame:
    """``film_id, other_film_id, relevance`` of all pairs that can be among the best ``k`` of ``film_id``.

    ``share`` below 1 looks only so far of the proven distance, which misses a few.
    """
    films = features.select("film_id", "category", F.size("actors").alias("cast"), F.coalesce("price", F.lit(0.0)).alias("price"),
                            F.coalesce("length", F.lit(0.0)).alias("length"), "actors").withColumn(
        "scope", F.coalesce("category", F.lit(""))).checkpoint()
    offered = films.withColumn("cell", _cell(_angle(F.col("length"))))
    room = F.lit(weights.total()) - F.col("floor")
    without_cast = room - weights.actors * (1 - F.cos(_angle(F.sqrt("cast"))))
    elsewhere = without_cast - F.when(F.col("category").isNull(), 0.0).otherwise(weights.category * (1 - F.cos(_angle(F.lit(1.0)))))

    def with_floor(floors: DataFrame) -> DataFrame:
        return films.join(floors, "film_id", "left").withColumn("floor", F.coalesce("floor", F.lit(-weights.total())))

    def reaching(scored: DataFrame) -> DataFrame:
        return scored.where((F.col("film_id") != F.col("o_film_id")) & (F.col("relevance") >= F.col("floor"))).select(
            "film_id", F.col("o_film_id").alias("other_film_id"), "relevance")

    def apart(asking: DataFrame, *keys: str) -> DataFrame:
        return reaching(asking.join(_offered(offered, *keys), list(keys)).withColumn("relevance", _score(weights, F.lit(0))))

    first = with_floor(_block_floors(films.drop("actors", "scope"), k, weights)).drop("actors")
    same = apart(_asking(first, without_cast, weights, share), "scope", "cell").checkpoint()
    floors = first.select("film_id", "floor").unionByName(_kth(same, k)).groupBy("film_id").agg(F.max("floor").alias("floor"))
    asked = with_floor(floors).checkpoint()

    member = F.explode("actors").alias("member")
    alike = _asking(asked.select("floor", *NUMBERS, member), room, weights, share).join(
        _offered(offered.select("*", member), "member", "cell"), ["member", "cell"]).where(
        _score(weights, F.least("cast", "o_cast")) >= F.col("floor")).groupBy(
        "floor", *NUMBERS, *[f"o_{c}" for c in NUMBERS]).agg(F.count(F.lit(1)).alias("shared"))
    # A pair with common cast members also turns up as if it had none, at a lower score.
    return same.unionByName(reaching(alike.withColumn("relevance", _score(weights, F.col("shared"))))).unionByName(
        apart(_asking(asked.drop("actors", "scope"), elsewhere, weights, share), "cell")).groupBy(
        "film_id", "other_film_id").agg(F.max("relevance").alias("relevance"))
