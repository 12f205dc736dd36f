"""Rental histories, favourite rentals and seed films.

A customer's seed is the most recently rented catalogue film whose category
is one of the customer's top categories; recommendations start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.rentals import rentals_with_films


def rental_history(rental: DataFrame, inventory: DataFrame, titles: DataFrame) -> DataFrame:
    """Latest rentals with non-NULL customer, joined to inventory and the catalogue.

    ``titles`` is ``film_id, title, category`` of the catalogue. Repeat
    rentals of a film are all kept.
    """
    return (
        rentals_with_films(rental, inventory)
        .where(F.col("customer_id").isNotNull())
        .join(titles, "film_id")
        .select("rental_id", "customer_id", "film_id", "title", "category", "rental_date")
    )


def favourite_rentals(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """History rows whose category exactly equals one of the customer's top categories."""
    top = profiles.select("customer_id", F.explode("top_categories").alias("category"))
    return history.join(top, ["customer_id", "category"], "left_semi").select(
        "rental_id", "customer_id", "film_id", "title", "category", "rental_date"
    )


def customer_seeds(favourites: DataFrame) -> DataFrame:
    """Per customer, the favourite rental with the latest date, ties to the smaller film.

    A ``max_by`` aggregate ordered by (rental_date, -film_id): map tasks
    combine first, so even a customer holding a large share of all rentals
    sends at most one row per map task.
    """
    pick = F.struct("film_id", "title", "category", "rental_date")
    order = F.struct(F.col("rental_date"), F.negative(F.col("film_id")))
    return (
        favourites.groupBy("customer_id")
        .agg(F.max_by(pick, order).alias("_s"))
        .select("customer_id", F.col("_s.film_id").alias("seed_film_id"), F.col("_s.title").alias("title"),
                F.col("_s.category").alias("category"), F.col("_s.rental_date").alias("rental_date"))
    )
