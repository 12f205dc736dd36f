"""Caller-supplied SQL over the shop tables, with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.tables import SCHEMAS, read_table


def register_views(spark: SparkSession, base: str, names=tuple(SCHEMAS)) -> None:
    """Expose the shop tables as temporary views under their own names."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)


def run_select(spark: SparkSession, base: str, query: str, args: dict | None = None) -> DataFrame:
    """Run a SELECT in Spark over the shop tables; ``:name`` markers are bound from ``args``.

    Values are bound, never pasted into the text, so they cannot change the
    statement.
    """
    if not query.lstrip().lower().startswith(("select", "with")):
        raise ValueError("only SELECT statements are accepted")
    register_views(spark, base)
    return spark.sql(query, args=args or {})


def run_in_database(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Push a SELECT down to the source database and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
