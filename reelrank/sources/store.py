"""Stored tables: versioned folders that are current once complete.

A stored table lives under ``<root>/<name>/``. Each write goes to a fresh
folder ``data/<version>-<unique>``; once Spark has committed it, a commit
naming that folder is added. Only committed folders are read (the newest commit
of a version wins), so a stopped job never
exposes half a table, and nothing is ever overwritten or deleted. Versions named by
a content key make reuse automatic: the same inputs and parameters map to the
same folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import checkpoint_root
from reelrank.sources.commits import add_commit, commits, read_commit


def default_store(spark: SparkSession) -> str:
    """The store folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reelrank-store"


def version_path(spark: SparkSession, folder: str, version: str) -> str:
    found = commits(spark, folder, version)
    if not found:
        raise FileNotFoundError(f"no complete version {version} under {folder}")
    return read_commit(spark, found[-1])[0]["path"]


def is_complete(spark: SparkSession, folder: str, version: str) -> bool:
    return bool(commits(spark, folder, version))


def write_version(df: DataFrame, folder: str, version: str, fmt: str = "parquet",
                  **options) -> str:
    """Write ``df`` as version ``version``; returns its path."""
    path = f"{folder}/data/{version}-{uuid.uuid4().hex}"
    df.write.format(fmt).options(**options).save(path)
    add_commit(folder, version, df.sparkSession.createDataFrame([(path,)], "path string"))
    return path


def read_version(spark: SparkSession, folder: str, version: str, fmt: str = "parquet",
                 schema=None, **options) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(spark, folder, version))


class VersionedTable:
    """A table whose versions are integers; the highest complete one is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def versions(self) -> list[int]:
        return sorted({int(c.version) for c in commits(self.spark, self.folder) if c.version.isdigit()})

    def current_version(self, at_most: int | None = None) -> int | None:
        vs = [v for v in self.versions() if at_most is None or v <= at_most]
        return vs[-1] if vs else None

    def read(self, at_most: int | None = None) -> DataFrame | None:
        v = self.current_version(at_most)
        return None if v is None else read_version(self.spark, self.folder, str(v))

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        write_version(df, self.folder, str(version))
        return read_version(self.spark, self.folder, str(version))


def _path_fingerprint(spark: SparkSession, path: str) -> list:
    try:
        meta = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
        row = meta.agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")).alias("h"),
        ).collect()[0]
        return [path, row["files"], str(row["h"])]
    except AnalysisException:
        return [path, 0, "missing"]


def input_fingerprint(spark: SparkSession, paths: list[str], seen: dict | None = None) -> str:
    """A key that changes when any file under ``paths`` changes.

    File names, sizes and modification times are hashed on the cluster and
    only two numbers per path come back, however many files there are.
    ``seen`` memoises paths already fingerprinted in this run.
    """
    seen = {} if seen is None else seen
    parts = []
    for p in paths:
        if p not in seen:
            seen[p] = _path_fingerprint(spark, p)
        parts.append(seen[p])
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:16]


def artifact_key(spark: SparkSession, input_paths: list[str], params: dict,
                 seen: dict | None = None) -> str:
    blob = json.dumps({"inputs": input_fingerprint(spark, input_paths, seen), "params": params},
                      sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:16]


def materialize(spark: SparkSession, store: str, name: str, input_paths: list[str],
                params: dict, build, seen: dict | None = None) -> tuple[DataFrame, str, bool]:
    """Return the stored ``name`` for these inputs and parameters, building it if absent.

    ``build()`` returns the DataFrame to store. Reuse happens only for a
    complete earlier write under the same key; a stopped build is simply
    written again. Returns (table, key, reused).
    """
    folder = f"{store.rstrip('/')}/{name}"
    key = artifact_key(spark, input_paths, params, seen)
    reused = is_complete(spark, folder, key)
    if not reused:
        write_version(build(), folder, key)
    return read_version(spark, folder, key), key, reused
