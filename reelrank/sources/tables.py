"""The shop's seven tables: declared schemas and readers.

Every reader takes the folder that holds one Parquet file (or folder) per
table, ``<base>/<name>.parquet``; callers decide where the data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

# Declared schemas of the shop tables, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "category": T.StructType([
        T.StructField("category_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("last_update", TS),
    ]),
    "actor": T.StructType([
        T.StructField("actor_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("last_update", TS),
    ]),
    "film_category": T.StructType([
        T.StructField("film_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("last_update", TS),
    ]),
    "film_list": T.StructType([
        T.StructField("FID", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("rating", T.StringType()),
        T.StructField("actors", T.StringType()),
    ]),
    "inventory": T.StructType([
        T.StructField("inventory_id", T.LongType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("last_update", TS),
    ]),
    "patron": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("create_date", TS),
    ]),
    "rental": T.StructType([
        T.StructField("rental_id", T.LongType()),
        T.StructField("rental_date", TS),
        T.StructField("inventory_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("return_date", TS),
        T.StructField("staff_id", T.IntegerType()),
        T.StructField("last_update", TS),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one shop table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


class ShopTables:
    """Lazy access to the shop tables under one folder.

    ``tables.rental`` etc. return fresh DataFrames; nothing is read until an
    action runs, so unused columns are never scanned.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
