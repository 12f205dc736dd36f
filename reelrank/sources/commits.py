"""Commits of stored folders: what is complete, and which write is the newest.

A commit is a folder ``commits/<version>--<time>-<unique>`` with one small Parquet file. It
counts once that file is there. Finding one lists names and reads no earlier commits.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True, order=True)
class Commit:
    at: str
    version: str
    path: str


def add_commit(folder: str, version: str, rows: DataFrame) -> None:
    rows.coalesce(1).write.parquet(f"{folder}/commits/{version}--{time.time_ns():020d}-{uuid.uuid4().hex}")


def commits(spark: SparkSession, folder: str, version: str = "*") -> list[Commit]:
    """The complete commits of ``folder``, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/commits/{version}--*/part-*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = [str(status.getPath().getParent().toString()) for status in found or []]
    names = [path.rpartition("/")[2].partition("--") for path in paths]
    return sorted(Commit(at, name, path) for (name, _, at), path in zip(names, paths))


def read_commit(spark: SparkSession, commit: Commit) -> list[Row]:
    return spark.read.parquet(commit.path).collect()
