"""Nearest-neighbour films under the blended similarity score.

Scoring every pair of films is quadratic, so neither profile does it. Candidates come from
``content_search`` for the content score and from ``angle_search`` for the literal one. Both
searches are exact; each has an approximate form that scores fewer pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ordering import TIE, best
from reelrank.functions.scores import (
    DEFAULT_WEIGHTS, Weights, as_written_terms, blend, content_terms, side,
)
from reelrank.operators import angle_search, content_search

PROFILES = ("content", "as_written")
FEATURE_COLUMNS = ("film_id", "category", "actors", "price", "length")


def _prefixed(features: DataFrame, prefix: str) -> DataFrame:
    return features.select(*[F.col(c).alias(prefix + c) for c in FEATURE_COLUMNS])


def pair_terms(profile: str, x: dict, y: dict) -> dict:
    if profile == "content":
        return content_terms(x, y)
    if profile == "as_written":
        return as_written_terms(x, y)
    raise ValueError(f"unknown scoring profile {profile!r}")


def score_pairs(pairs: DataFrame, features: DataFrame, profile: str = "content",
                weights: Weights = DEFAULT_WEIGHTS, with_terms: bool = False) -> DataFrame:
    """Score ``film_id, other_film_id`` pairs against the feature table; other columns stay."""
    x = _prefixed(features, "x_")
    y = _prefixed(features, "y_")
    joined = (
        pairs.join(x, F.col("film_id") == F.col("x_film_id"))
        .join(y, F.col("other_film_id") == F.col("y_film_id"))
    )
    terms = pair_terms(profile, side("x_", True), side("y_", True))
    cols = [F.col(c) for c in pairs.columns]
    if with_terms:
        cols += [t.alias(name) for name, t in terms.items()]
    cols.append(blend(terms, weights).alias("relevance"))
    return joined.select(*cols)


def top_k(scored: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` others per film: relevance descending, ties to the smaller id."""
    others = scored.where(F.col("film_id") != F.col("other_film_id"))
    return best(others, ["film_id"], "relevance", "other_film_id", k).select(
        "film_id", F.col("rank").cast("int").alias("rank"), F.col("other_film_id").alias("similar_film_id"), "relevance")


def content_neighbours(features: DataFrame, k: int = 5, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Each film's ``min(k, N-1)`` best other films under the content score."""
    return top_k(content_search.scored_pairs(features.select(*FEATURE_COLUMNS), k, weights), k)


def with_new_films(stored: DataFrame, features: DataFrame, new: DataFrame, k: int = 5,
                   weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """The rows of ``stored`` content neighbours that change when the films ``new`` join.

    ``features`` cover the whole catalogue, ``new`` has ``film_id``. New films look for
    neighbours everywhere; the others only among the new ones, and only films that a new
    one reaches with at least their last neighbour's score get new rows. A film's rows are
    returned all together.
    """
    marked = content_search.with_reach(features.select(*FEATURE_COLUMNS), k, weights).drop("asks", "offers", "scope").join(
        new.select("film_id").distinct().withColumn("new", F.lit(True)), "film_id", "left").withColumn("new", F.coalesce("new", F.lit(False)))

    def scored(**flags) -> DataFrame:
        return content_search.scored_pairs(marked.withColumns(flags), k, weights)

    last = stored.where(F.col("rank") == k).select("film_id", F.col("relevance").alias("_last"))
    reached = scored(asks=~F.col("new"), offers=F.col("new")).join(last, "film_id", "left").where(
        F.col("_last").isNull() | (F.col("relevance") >= F.col("_last") - TIE)).drop("_last").checkpoint()
    before = stored.join(reached.select("film_id").distinct(), "film_id", "left_semi").select(
        "film_id", F.col("similar_film_id").alias("other_film_id"), "relevance")
    changed = before.unionByName(reached).groupBy("film_id", "other_film_id").agg(F.max("relevance").alias("relevance"))
    return top_k(changed.unionByName(scored(asks=F.col("new"), offers=F.lit(True))), k)


def approximate_content_neighbours(features: DataFrame, k: int = 5, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Like ``content_neighbours`` from fewer candidates; every returned relevance is exact.

    Lists of films are cut down at a tenth of the usual length and never divided by a second
    cast member. Others that share several members, but differ in price or length, can be missed.
    """
    pairs = content_search.candidates(
        features.select(*FEATURE_COLUMNS), k, weights, short=content_search.SHORT // 10, most_shared=1)
    return top_k(score_pairs(pairs, features, "content", weights), k)


def as_written_neighbours(features: DataFrame, k: int = 5, weights: Weights = DEFAULT_WEIGHTS, share: float = 1.0) -> DataFrame:
    """Each film's ``min(k, N-1)`` best other films under the literal score.

    ``features`` must carry untrimmed cast tokens matched to the vocabulary. With ``share``
    below 1 the search is approximate: it goes only so far of the distance that is proven to
    hold all of the best.
    """
    return top_k(angle_search.scored_pairs(features, k, weights, share), k)


# ------------------------------------------------------------ single film --

def similar_to(features: DataFrame, film_id: int, profile: str = "content", k: int = 5,
               weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Score one film against the whole catalogue on request; its best ``k`` others.

    The query film's features (one row, one cast) become literals, so the
    catalogue is scanned without a join: once for the best ``k`` scores, once for
    the films that reach them, ties included. Both are bounded ordered takes. A film
    outside the catalogue gives zero rows.
    """
    row = features.where(F.col("film_id") == F.lit(film_id)).select(*FEATURE_COLUMNS).limit(2).collect()
    schema = "film_id bigint, rank int, similar_film_id bigint, relevance double"
    spark = features.sparkSession
    if len(row) != 1:
        return spark.createDataFrame([], schema)
    q = row[0]
    x = {
        "id": F.lit(q["film_id"]).cast("long"),
        "category": F.lit(q["category"]).cast("string"),
        "actors": F.array(*[F.lit(a) for a in q["actors"]]).cast("array<string>"),
        "price": F.lit(q["price"]).cast("double"),
        "length": F.lit(q["length"]).cast("double"),
    }
    y = {"id": F.col("film_id"), **{c: F.col(c) for c in ("category", "actors", "price", "length")}}
    scored = features.where(F.col("film_id") != F.lit(film_id)).select(
        F.col("film_id").alias("similar_film_id"), blend(pair_terms(profile, x, y), weights).alias("relevance"))
    levels: list[float] = []
    for r in scored.orderBy(F.col("relevance").desc()).limit(k).collect():
        if levels and levels[-1] - r["relevance"] <= TIE:
            levels[-1] = r["relevance"]
        else:
            levels.append(r["relevance"])
    reached = sum((F.when(F.col("relevance") >= v - TIE, 1).otherwise(0) for v in levels), F.lit(0))
    order = [F.col("_reached").desc(), F.col("similar_film_id").asc()]
    best = scored.withColumn("_reached", reached).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(
        F.lit(film_id).cast("long").alias("film_id"),
        F.row_number().over(w).cast("int").alias("rank"),
        "similar_film_id", "relevance",
    )


def neighbours(features: DataFrame, profile: str = "content", k: int = 5,
               weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    if profile == "content":
        return content_neighbours(features, k, weights)
    if profile == "as_written":
        return as_written_neighbours(features, k, weights)
    raise ValueError(f"unknown scoring profile {profile!r}")
