"""CSV export of recommendations for reporting tools."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.commits import commits
from reelrank.sources.store import read_version, write_version

EXPORT_SCHEMA = "FID bigint, title string, category string, CID bigint"

# Writer and reader options that let any text survive the round trip: quotes
# are escaped by doubling, outer spaces are kept, NULL is an empty field and
# an empty string is a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
}
# Writing quotes empty strings, so an unquoted empty field can only be NULL.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# Reading maps an unquoted empty field to a marker that no text field holds
# (NUL), which the reader turns into NULL; a quoted empty field stays "".
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def export_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new CSV export version; returns the version.

    The previous export stays current until this one is complete.
    """
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    write_version(df, folder, version, fmt="csv", **WRITE_OPTIONS)
    return version


def read_export(spark: SparkSession, folder: str, version: str | None = None,
                schema: str = EXPORT_SCHEMA) -> DataFrame:
    """Read an export (default: the newest complete one)."""
    if version is None:
        found = commits(spark, folder)
        if not found:
            raise FileNotFoundError(f"no complete export under {folder}")
        version = found[-1].version
    return read_version(spark, folder, version, fmt="csv", schema=schema, **READ_OPTIONS)
