"""Recommendations: each customer's seed film and its nearest neighbours.

The batch path is one plan: seeds join the neighbour table on the seed film,
then the catalogue for titles. Films the customer already rented are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.neighbours import score_pairs

RECOMMENDATION_COLUMNS = [
    "customer_id", "seed_film_id", "rank", "film_id", "title", "category", "relevance",
]


def restrict_customers(df: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Keep rows of the listed customers (a ``customer_id`` frame); all when None."""
    if customers is None:
        return df
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return df.join(ids, "customer_id", "left_semi")


def recommend(seeds: DataFrame, neighbour_table: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per seed neighbour: ``customer_id, seed_film_id, rank, film_id, title,
    category, relevance``.

    ``titles`` is the catalogue's ``film_id, title, category``.
    """
    nb = neighbour_table.select(
        F.col("film_id").alias("seed_film_id"), "rank",
        F.col("similar_film_id").alias("film_id"), "relevance",
    )
    return (
        seeds.select("customer_id", "seed_film_id")
        .join(nb, "seed_film_id")
        .join(titles, "film_id", "left")
        .select(*RECOMMENDATION_COLUMNS)
    )


def as_export(recommendations: DataFrame) -> DataFrame:
    """The reporting layout: ``FID, title, category, CID``."""
    return recommendations.select(
        F.col("film_id").alias("FID"), "title", "category", F.col("customer_id").alias("CID"))


def union_runs(*runs: DataFrame) -> DataFrame:
    """Append separate runs by column name, keeping duplicates."""
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


def explain(recommendations: DataFrame, features: DataFrame) -> DataFrame:
    """The four content terms behind each recommendation."""
    pairs = recommendations.select(
        "customer_id", "rank", "seed_film_id", "film_id",
    )
    terms = score_pairs(
        pairs.select(F.col("seed_film_id").alias("film_id"), F.col("film_id").alias("other_film_id")).distinct(),
        features, "content", with_terms=True,
    ).withColumnRenamed("film_id", "seed_film_id").withColumnRenamed("other_film_id", "film_id")
    return pairs.join(terms, ["seed_film_id", "film_id"]).select(
        "customer_id", "rank", "seed_film_id", "film_id", "category_score", "actor_score",
        "price_score", "length_score", "relevance",
    )
