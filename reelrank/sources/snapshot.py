"""Loading the shop tables from files or a database into versioned snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.sources.tables import SCHEMAS, table_path

# Types a declared column accepts from the source without loss.
_WIDENS = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.DoubleType(), T.FloatType(), T.LongType(), T.IntegerType(), T.DecimalType()),
    T.StringType(): (T.StringType(),),
    T.BooleanType(): (T.BooleanType(),),
    T.TimestampNTZType(): (T.TimestampNTZType(), T.TimestampType(), T.DateType()),
}


class SchemaMismatch(ValueError):
    pass


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.DoubleType) and isinstance(found, T.DecimalType):
        return True
    return any(type(found) is type(t) for t in _WIDENS.get(declared, (declared,)))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` with their declared types.

    Raises ``SchemaMismatch`` naming the table when a column is missing or has
    an incompatible type. Nothing is filtered, trimmed or deduplicated.
    """
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, found[field.name]):
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])


def read_files(spark: SparkSession, base: str, name: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(base, name)), name)


#: The column that splits each table into ranges.
RANGE_KEYS = {"category": "category_id", "actor": "actor_id", "film_category": "film_id", "film_list": "FID",
              "inventory": "inventory_id", "patron": "customer_id", "rental": "rental_id"}


def key_ranges(key: str, bounds: list) -> list[str]:
    """Conditions that cover every row once: up to the first bound or NULL, between, and above the last."""
    bounds = sorted(set(bounds))
    if not bounds:
        return ["1 = 1"]
    between = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{key} <= {bounds[0]} OR {key} IS NULL", *between, f"{key} > {bounds[-1]}"]


def read_jdbc(spark: SparkSession, url: str, name: str, user_env: str | None = None,
              password_env: str | None = None, ranges: int = 8, driver: str | None = None) -> DataFrame:
    """Read a whole table from a database over JDBC, in ``ranges`` parallel queries.

    The database says where its keys lie, so that each query returns about as many rows
    however unevenly they are numbered. Credentials come from the named environment
    variables and are never stored.
    """
    options = {"user": user_env and os.environ[user_env], "password": password_env and os.environ[password_env], "driver": driver}
    options = {k: v for k, v in options.items() if v}
    conditions = ["1 = 1"]
    if ranges > 1:
        key = RANGE_KEYS[name]
        tiles = f"SELECT {key} AS k, NTILE({ranges}) OVER (ORDER BY {key}) AS tile FROM {name} WHERE {key} IS NOT NULL"
        bounds = spark.read.format("jdbc").options(
            url=url, query=f"SELECT MAX(k) AS bound FROM ({tiles}) tiles WHERE tile < {ranges} GROUP BY tile", **options).load()
        conditions = key_ranges(key, [r[0] for r in bounds.collect()])
    return conform(spark.read.jdbc(url, name, predicates=conditions, properties=options), name)


def load_snapshot(spark: SparkSession, read, snapshot_folder: str, version: str,
                  names=tuple(SCHEMAS)) -> DataFrame:
    """Copy every table, conformed, into ``<snapshot_folder>/<table>/v=<version>``.

    A version folder is written once; loading an existing version fails
    rather than replacing it.

    ``read(name)`` returns a table as read from its source. Returns
    ``table_name, row_count`` counted from the written snapshot.
    """
    counts = []
    for name in names:
        df = read(name)
        path = f"{snapshot_folder.rstrip('/')}/{name}/v={version}"
        df.write.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
