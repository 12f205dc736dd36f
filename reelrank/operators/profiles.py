"""Customer category profiles: which categories each customer rents most.

Counts are rentals, not distinct films: renting a film again counts again,
and a film listed in two categories counts once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import full_name
from reelrank.operators.rentals import rentals_with_films


def customer_names(patron: DataFrame) -> DataFrame:
    """``customer_id, full_name`` for every patron row."""
    return patron.select("customer_id", full_name().alias("full_name"))


def rental_categories(rental, inventory, film_category, category, patron) -> DataFrame:
    """Every rental (latest version) with its film's categories and customer's name.

    All joins are inner: NULL or unknown references drop out; a film in two
    categories gives two rows.
    """
    cats = film_category.select("film_id", "category_id").join(
        category.select("category_id", F.col("name").alias("category")), "category_id"
    )
    return (
        rentals_with_films(rental, inventory)
        .join(cats, "film_id")
        .join(customer_names(patron), "customer_id")
        .select("rental_id", "customer_id", "full_name", "film_id", "category_id",
                "category", "rental_date")
    )


def category_counts(rental, inventory, film_category, category, patron) -> DataFrame:
    """Rentals per customer and category, with names.

    Aggregates before joining names: the rental stream is reduced to one row
    per (customer, film) and then per (customer, category) with map-side
    partial aggregation, so the hot house account never ships its raw rows to
    one task, and the name joins see only the small aggregate.
    """
    per_film = (
        rentals_with_films(rental, inventory)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    per_category = (
        per_film.join(film_category.select("film_id", "category_id"), "film_id")
        .groupBy("customer_id", "category_id")
        .agg(F.sum("rentals").alias("rentals"))
    )
    return (
        per_category
        .join(category.select("category_id", F.col("name").alias("category")), "category_id")
        .join(customer_names(patron), "customer_id")
        .select("customer_id", "full_name", "category_id", "category",
                F.col("rentals").cast("long").alias("rentals"))
    )


def top_categories(counts: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` categories per customer by rentals, ties by name; ranked rows.

    A customer's partition holds one row per category, so it is bounded by
    the number of categories however many rentals the customer has.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("rentals").desc(), F.col("category").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("customer_id", F.col("rank").cast("int").alias("rank"), "category", "rentals")
    )


def customer_profiles(counts: DataFrame, k: int = 3) -> DataFrame:
    """One row per customer: ``customer_id, full_name, top_categories``.

    The name rides along with the ranked rows, so the counts are computed once.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("rentals").desc(), F.col("category").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.groupBy("customer_id", "full_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "category"))),
            lambda s: s["category"],
        ).alias("top_categories")
    )


def distinct_customer_names(counts: DataFrame) -> DataFrame:
    return counts.select("customer_id", "full_name").distinct()


def profile_ties(counts: DataFrame, k: int = 3) -> DataFrame:
    """Customers whose k-th and (k+1)-th categories tie on rentals.

    ``dropped`` lists, sorted, the tied categories left out of the profile.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("rentals").desc(), F.col("category").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    kth = ranked.where(F.col("rank") == k).select("customer_id", F.col("rentals").alias("tied_rentals"))
    nxt = ranked.where(F.col("rank") == k + 1).select("customer_id", F.col("rentals").alias("_next"))
    tied = kth.join(nxt, "customer_id").where(F.col("tied_rentals") == F.col("_next"))
    members = ranked.join(tied, "customer_id").where(F.col("rentals") == F.col("tied_rentals"))
    return members.groupBy("customer_id", "tied_rentals").agg(
        F.count(F.lit(1)).alias("tied_categories"),
        F.sort_array(F.collect_list(F.when(F.col("rank") > k, F.col("category")))).alias("dropped"),
    )
