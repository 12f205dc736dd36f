"""Consecutive positions in a global order, computed without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order).

    The rows are range-partitioned on the order and checkpointed, so the
    partitioning is fixed; each partition numbers its own rows, and a prefix
    sum of the per-partition counts (one number per partition, small by
    construction) shifts them into global positions. No task ever holds more
    than its range partition.
    """
    ordered = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    ordered = ordered.checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = ordered.withColumn("_local", F.row_number().over(local))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).select(
        "_part", "_offset")
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


#: Scores this close are equal; the smaller id then comes first.
TIE = 1e-12


def best(scored: DataFrame, by: list[str], score: str, id: str, k: int) -> DataFrame:
    """The ``k`` rows with the greatest ``score`` for each value of ``by``, with their ``rank``.

    Scores that follow each other within ``TIE`` are equal, and go by ``id``. Rows clearly
    below the ``k``-th score are left out before that rule is applied.
    """
    group = Window.partitionBy(*by)
    ordered = group.orderBy(F.col(score).desc(), F.col(id).asc())
    last = F.nth_value(score, k).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    apart = F.coalesce(F.lag(score).over(ordered) - F.col(score) > TIE, F.lit(False)).cast("int")
    return (
        scored.withColumn("_last", last).where(F.col("_last").isNull() | (F.col(score) >= F.col("_last") - 100 * TIE))
        .withColumn("_apart", apart)
        .withColumn("_level", F.sum("_apart").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("rank", F.row_number().over(group.orderBy("_level", id)))
        .where(F.col("rank") <= k).drop("_last", "_apart", "_level")
    )
