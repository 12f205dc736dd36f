"""The rental feed: current state per rental, validation and quarantine.

The feed is a change log. A rental arrives once or several times (first
while out, again when returned), sometimes replayed verbatim and sometimes
days late. A rental's state is its version with the greatest ``last_update``;
versions of one rental never share ``last_update`` unless they are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RENTAL_COLUMNS = [
    "rental_id", "rental_date", "inventory_id", "customer_id",
    "return_date", "staff_id", "last_update",
]


def latest_rentals(rental: DataFrame) -> DataFrame:
    """Each rental_id once, in its latest version (all columns of ``rental`` kept).

    A ``max_by`` per column, keyed by rental: map tasks combine versions by
    hashing before the shuffle, without a sort, and only the columns the caller
    selected travel. Versions sharing ``last_update`` are copies, so any of them
    is the state.
    """
    rest = [c for c in rental.columns if c not in ("rental_id", "last_update")]
    return (
        rental.groupBy("rental_id")
        .agg(F.max("last_update").alias("last_update"), *[F.max_by(c, "last_update").alias(c) for c in rest])
        .select(*rental.columns)
    )


def rentals_with_films(rental: DataFrame, inventory: DataFrame,
                       columns=("customer_id", "inventory_id", "rental_date", "return_date")) -> DataFrame:
    """Latest rentals joined inner to inventory: adds ``film_id``.

    Only ``columns`` of the rental state are carried. NULL or unknown
    inventory ids drop out.
    """
    inv = inventory.select("inventory_id", "film_id")
    keep = ["rental_id", "last_update"] + [c for c in columns if c not in ("rental_id", "last_update")]
    return latest_rentals(rental.select(*keep)).join(inv, "inventory_id", "inner")


# Reasons a rental is quarantined, in report order.
INVALID_REASONS = [
    "null customer_id",
    "null inventory_id",
    "unknown inventory_id",
    "unknown customer_id",
]


def rental_problems(state: DataFrame, inventory: DataFrame, patron: DataFrame) -> DataFrame:
    """Attach ``reasons`` (array of strings, empty when valid) to rental states."""
    inv = inventory.select("inventory_id").distinct().withColumn("_inv_found", F.lit(True))
    pat = patron.select("customer_id").distinct().withColumn("_cust_found", F.lit(True))
    joined = (
        state.join(inv, "inventory_id", "left")
        .join(pat, "customer_id", "left")
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), F.lit(INVALID_REASONS[0])),
        F.when(F.col("inventory_id").isNull(), F.lit(INVALID_REASONS[1])),
        F.when(F.col("inventory_id").isNotNull() & F.col("_inv_found").isNull(),
               F.lit(INVALID_REASONS[2])),
        F.when(F.col("customer_id").isNotNull() & F.col("_cust_found").isNull(),
               F.lit(INVALID_REASONS[3])),
    ))
    return joined.withColumn("reasons", reasons).drop("_inv_found", "_cust_found")


def validate_rentals(rental: DataFrame, inventory: DataFrame, patron: DataFrame):
    """Split the feed's current state into (valid, quarantine).

    ``valid`` holds one row per valid rental with its state's values;
    ``quarantine`` one row per invalid rental with ``reason`` (the reasons
    joined by '; ').
    """
    checked = rental_problems(latest_rentals(rental), inventory, patron)
    valid = checked.where(F.size("reasons") == 0).select(*RENTAL_COLUMNS)
    quarantine = checked.where(F.size("reasons") > 0).select(
        *RENTAL_COLUMNS, F.array_join("reasons", "; ").alias("reason")
    )
    return valid, quarantine


def _stack(row: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame of counts into (reason, count) rows."""
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(reason).alias("reason"),
                 F.coalesce(F.col(f"`{col}`"), F.lit(0)).cast("long").alias("count"))
        for reason, col in names
    ])).alias("r")).select("r.reason", "r.count")


def validation_report(
    rental: DataFrame, inventory: DataFrame, patron: DataFrame, catalogue_ids: DataFrame
) -> DataFrame:
    """Counts of the feed's problems by kind; always seven rows.

    'replayed row' counts rows beyond the distinct ones, 'superseded version'
    distinct rows that are not their rental's latest version; the other
    reasons count rentals judged on their latest version. ``catalogue_ids``
    holds ``film_id`` of the films in the catalogue.
    """
    all_columns = F.struct(*[F.col(c) for c in rental.columns])
    feed = rental.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(all_columns).alias("distinct_rows"),
        F.count_distinct("rental_id").alias("rentals"),
    ).select(
        (F.col("rows") - F.col("distinct_rows")).alias("replayed"),
        (F.col("distinct_rows") - F.col("rentals")).alias("superseded"),
    )
    checked = rental_problems(latest_rentals(rental), inventory, patron)
    inv = inventory.select("inventory_id", "film_id")
    cat = catalogue_ids.select("film_id").withColumn("_in_catalogue", F.lit(True))
    with_film = checked.join(inv, "inventory_id", "left").join(cat, "film_id", "left")
    state = with_film.agg(
        *[F.sum(F.array_contains("reasons", r).cast("long")).alias(r) for r in INVALID_REASONS],
        F.sum(F.when(F.col("film_id").isNotNull() & F.col("_in_catalogue").isNull(), 1)
              .otherwise(0)).alias("film not in catalogue"),
    )
    return _stack(feed, [("replayed row", "replayed"), ("superseded version", "superseded")]).unionByName(
        _stack(state, [(r, r) for r in INVALID_REASONS + ["film not in catalogue"]])
    )


def late_rows(rental: DataFrame, threshold_seconds: int = 86_400) -> DataFrame:
    """Records arriving more than ``threshold_seconds`` behind rentals already seen.

    Arrival order is (last_update, rental_id). A row's lag is the greatest
    rental_date among the rows strictly before it, minus its own. The running
    maximum over the whole feed is computed without a single-partition
    window: rows are range-partitioned on the arrival order and fixed by a
    checkpoint; each partition keeps its own running maximum, and the
    maximum of all earlier partitions (one value per partition) completes it.
    """
    rows = rental.select("rental_id", "last_update", "rental_date").dropDuplicates(
        ["rental_id", "last_update"])
    order = [F.col("last_update").asc(), F.col("rental_id").asc()]
    ranged = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        ranged.groupBy("_part").agg(F.max("rental_date").alias("_pmax"))
        .withColumn("_before", F.max("_pmax").over(earlier_parts))
        .select("_part", "_before")
    )
    earlier_rows = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = (
        ranged.withColumn("_local", F.max("rental_date").over(earlier_rows))
        .join(F.broadcast(prefix), "_part")
        .withColumn("_seen", F.greatest("_local", "_before"))
    )
    lag = (F.col("_seen").cast("timestamp").cast("long")
           - F.col("rental_date").cast("timestamp").cast("long"))
    return seen.where(F.col("_seen").isNotNull()).select(
        "rental_id", "last_update", "rental_date", lag.alias("lag_seconds")
    ).where(F.col("lag_seconds") > threshold_seconds)
