"""Keeping derived tables current as rental records arrive.

Both the batch upsert and the streaming jobs use the same two steps: merge
new rental versions into the rental state by ``rental_id`` (newest
``last_update`` wins, so merging is idempotent and order-free), then
recompute derived rows only for the customers the new versions touch and
replace those customers' rows as a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.rentals import RENTAL_COLUMNS, latest_rentals


def merge_rental_state(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merged state with ``change``: 'insert', 'update' or 'unchanged'.

    An older batch version never replaces a newer stored one.
    """
    new = latest_rentals(batch.select(*RENTAL_COLUMNS))
    if existing is None:
        return new.withColumn("change", F.lit("insert"))
    old = existing.select(*RENTAL_COLUMNS)
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in RENTAL_COLUMNS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in RENTAL_COLUMNS])
    joined = o.join(n, F.col("o_rental_id") == F.col("n_rental_id"), "full_outer")
    take_new = F.col("o_rental_id").isNull() | (
        F.col("n_rental_id").isNotNull() & (F.col("n_last_update") > F.col("o_last_update")))
    change = (
        F.when(F.col("o_rental_id").isNull(), F.lit("insert"))
        .when(take_new, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        *[F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in RENTAL_COLUMNS],
        change.alias("change"),
    )


def touched_customers(state_before: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Customers whose rentals a batch may change: the batch's customers and the
    customers that the batch's rentals belonged to before it."""
    ids = batch.select("customer_id")
    if state_before is not None:
        before = state_before.join(batch.select("rental_id").distinct(), "rental_id", "left_semi")
        ids = ids.unionByName(before.select("customer_id"))
    return ids.where(F.col("customer_id").isNotNull()).distinct()


def rentals_of(rental: DataFrame, customers: DataFrame) -> DataFrame:
    """Every version of every rental that any version assigns to ``customers``."""
    ids = rental.join(customers, "customer_id", "left_semi").select("rental_id").distinct()
    return rental.join(ids, "rental_id", "left_semi")
