"""Reports over rentals, profiles, neighbours and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.rentals import latest_rentals, rentals_with_films
from reelrank.operators.seed_log import seeds_at


def film_rental_counts(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per rented film: rentals, distinct renters and distinct copies rented."""
    return rentals_with_films(rental, inventory).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("customer_id").alias("renters"),
        F.count_distinct("inventory_id").alias("copies_rented"),
    )


def customer_rental_summary(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per customer: rentals, distinct films, first and last rental, rentals still out."""
    inv = inventory.select("inventory_id", "film_id")
    state = latest_rentals(rental).where(F.col("customer_id").isNotNull())
    return state.join(inv, "inventory_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("film_id").alias("distinct_films"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
        F.sum(F.when(F.col("return_date").isNull(), 1).otherwise(0)).cast("long").alias("open_rentals"),
    )


def rental_category_rows(rental, inventory, film_category, category) -> DataFrame:
    cats = film_category.select("film_id", "category_id").join(
        category.select("category_id", F.col("name").alias("category")), "category_id")
    return rentals_with_films(rental, inventory).join(cats, "film_id")


def monthly_category_rentals(rental, inventory, film_category, category) -> DataFrame:
    """Rentals and distinct renters per calendar month and category."""
    rows = rental_category_rows(rental, inventory, film_category, category)
    return rows.groupBy(
        F.trunc(F.to_date("rental_date"), "month").alias("month"), "category"
    ).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("customer_id").alias("renters"),
    )


def daily_category_counts(rows: DataFrame) -> DataFrame:
    """Rentals per calendar day and category name."""
    return rows.groupBy(F.to_date("rental_date").alias("rental_day"), "category").agg(
        F.count(F.lit(1)).alias("rentals"))


def category_renter_counts_approx(rental, inventory, film_category, category,
                                  rsd: float = 0.01) -> DataFrame:
    """Approximate distinct renters per category (HyperLogLog++, relative error ``rsd``)."""
    rows = rental_category_rows(rental, inventory, film_category, category)
    return rows.groupBy("category").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("renters"))


def active_customer_count_approx(rental: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate number of distinct customers with a rental."""
    return rental.agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def film_popularity_quantiles_approx(counts: DataFrame,
                                     quantiles=(0.5, 0.9, 0.99, 0.999),
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of rentals per film (rank error about 1/accuracy)."""
    qs = F.percentile_approx("rentals", list(quantiles), accuracy)
    row = counts.agg(qs.alias("v"))
    return row.select(F.posexplode("v").alias("i", "rentals")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("rentals").cast("long").alias("rentals"),
    )


def top_rented_films(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most rented films (a bounded ordered take)."""
    return counts.orderBy(F.col("rentals").desc(), F.col("film_id").asc()).limit(n).select(
        "film_id", "rentals")


def score_quantiles_approx(neighbour_tables: dict[str, DataFrame],
                           quantiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of neighbour relevance per scoring profile."""
    out = None
    for profile, table in neighbour_tables.items():
        row = table.agg(F.percentile_approx("relevance", list(quantiles), accuracy).alias("v"))
        part = row.select(F.posexplode("v").alias("i", "relevance")).select(
            F.lit(profile).alias("profile"),
            F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
            "relevance",
        )
        out = part if out is None else out.unionByName(part)
    return out


def actor_rental_counts(matches: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per actor name in a catalogue cast: films with it and rentals of those films.

    Rentals are first reduced to one count per film, so the join to the cast
    pairs sees one row per film however popular it is.
    """
    per_film = rentals_with_films(rental, inventory).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("_rentals"))
    return (
        matches.join(per_film, "film_id", "left")
        .groupBy("actor_name")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.coalesce(F.sum("_rentals"), F.lit(0)).cast("long").alias("rentals"),
        )
    )


def top_recommended_films(recommendations: DataFrame, titles: DataFrame, n: int = 100) -> DataFrame:
    """Films recommended to the most customers; the top ``n`` plus ties with the n-th.

    ``position`` is 1 + the number of films with a strictly higher count. Only
    the n-th largest count (one number, from a bounded ordered take) reaches
    the driver; positions come from a histogram of at most ``n`` distinct
    counts.
    """
    per_film = recommendations.groupBy("film_id").agg(
        F.count_distinct("customer_id").alias("customers"))
    top = per_film.orderBy(F.col("customers").desc()).limit(n).agg(F.min("customers")).collect()
    cut = top[0][0] if top else None
    if cut is None:
        return per_film.select("film_id", F.lit(None).cast("string").alias("title"), "customers",
                               F.lit(None).cast("int").alias("position")).limit(0)
    kept = per_film.where(F.col("customers") >= F.lit(cut))
    above = Window.orderBy(F.col("customers").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = kept.groupBy("customers").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "position", (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int"))
    return kept.join(hist.select("customers", "position"), "customers").join(
        titles.select("film_id", "title"), "film_id", "left"
    ).select("film_id", "title", "customers", "position")


def recommendation_coverage(titles: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per catalogue category: films, films recommended to someone, and their share."""
    rec = recommendations.select("film_id").distinct().withColumn("_rec", F.lit(1))
    return (
        titles.select("film_id", "category")
        .join(rec, "film_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.coalesce(F.sum("_rec"), F.lit(0)).cast("long").alias("recommended_films"),
        )
        .withColumn("share", F.col("recommended_films") / F.col("films"))
    )


def customers_without_seed(rental, patron, profiles, seeds) -> DataFrame:
    """Customers who rented but get no seed, with the first reason that applies."""
    renters = rental.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = patron.select("customer_id").withColumn("_known", F.lit(True))
    prof = profiles.select("customer_id").withColumn("_profiled", F.lit(True))
    return (
        renters.join(seeds.select("customer_id"), "customer_id", "left_anti")
        .join(known, "customer_id", "left")
        .join(prof, "customer_id", "left")
        .select(
            "customer_id",
            F.when(F.col("_known").isNull(), "unknown customer")
            .when(F.col("_profiled").isNull(), "no categorised rental")
            .otherwise("no favourite in catalogue").alias("reason"),
        )
    )


def already_rented(recommendations, rental, inventory) -> DataFrame:
    """Recommendations of films the customer has rented, with how often."""
    times = (
        rentals_with_films(rental, inventory)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "film_id")
        .agg(F.count(F.lit(1)).alias("times_rented"))
    )
    return recommendations.join(times, ["customer_id", "film_id"]).select(
        "customer_id", "rank", "film_id", "times_rented")


def neighbour_category_purity(neighbour_tables: dict[str, DataFrame], titles: DataFrame) -> DataFrame:
    """Per profile and category: films, neighbour rows and same-category share."""
    films = titles.groupBy("category").agg(F.count(F.lit(1)).alias("films"))
    cat_x = titles.select(F.col("film_id"), F.col("category"))
    cat_y = titles.select(F.col("film_id").alias("similar_film_id"), F.col("category").alias("_ycat"))
    out = None
    for profile, table in neighbour_tables.items():
        rows = (
            table.join(cat_x, "film_id").join(cat_y, "similar_film_id", "left")
            .groupBy("category")
            .agg(
                F.count(F.lit(1)).alias("neighbour_rows"),
                F.sum(F.when(F.col("_ycat").isNotNull() & (F.col("_ycat") == F.col("category")), 1)
                      .otherwise(0)).cast("long").alias("same_category"),
            )
        )
        part = films.join(rows, films["category"].eqNullSafe(rows["category"]), "left").select(
            F.lit(profile).alias("profile"), films["category"], "films",
            F.coalesce("neighbour_rows", F.lit(0)).cast("long").alias("neighbour_rows"),
            F.coalesce("same_category", F.lit(0)).cast("long").alias("same_category"),
        ).withColumn("share", F.try_divide(F.col("same_category"), F.col("neighbour_rows")).cast("double"))
        out = part if out is None else out.unionByName(part)
    return out


def mutual_neighbours(table: DataFrame) -> DataFrame:
    """Unordered film pairs that are in each other's neighbour lists."""
    a = table.select("film_id", F.col("similar_film_id").alias("other_film_id"), "relevance",
                     F.col("rank").alias("rank_of_other"))
    b = table.select(F.col("similar_film_id").alias("film_id"), F.col("film_id").alias("other_film_id"),
                     F.col("rank").alias("rank_of_film"))
    return a.join(b, ["film_id", "other_film_id"]).where(
        F.col("film_id") < F.col("other_film_id")
    ).select("film_id", "other_film_id", "relevance", "rank_of_other", "rank_of_film")


def take_up(rented: DataFrame, log: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per month of ``rented`` (``customer_id, film_id, rental_date``): rentals, those with a seed then, and those of its neighbours."""
    then = seeds_at(rented.select("customer_id", "film_id", F.col("rental_date").alias("at")), log).withColumn("seed_film_id", F.col("seed.film_id"))
    offered = neighbours.select(F.col("film_id").alias("seed_film_id"), F.col("similar_film_id").alias("film_id"), F.lit(1).alias("taken"))
    return then.join(offered, ["seed_film_id", "film_id"], "left").groupBy(F.trunc("at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"), F.count("seed_film_id").alias("with_recommendation"), F.count("taken").alias("taken_up")).withColumn(
        "take_up_rate", F.try_divide(F.col("taken_up").cast("double"), F.col("with_recommendation").cast("double")))
