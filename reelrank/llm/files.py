"""Binary files in the folder that all machines of a cluster share.

Tasks write and read them through ``pyarrow.fs``, so the folder may be on any
store it knows (file, HDFS, S3, GCS, ABFS). A file gets its name only once it is
complete: a task that is lost halfway, or runs twice, leaves no half file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

from reelrank.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The URI of a folder of its own for this run, under ``spark.checkpoint.dir``."""
    root = re.sub(r"^file:/+", "file:///", checkpoint_root(spark))
    return f"{root}/{name}-{uuid.uuid4().hex}"


@contextmanager
def new_file(uri: str) -> Iterator:
    """A stream to a file that appears under ``uri`` once the block ends without an error."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, path)


def write_file(uri: str, data: bytes) -> None:
    with new_file(uri) as out:
        out.write(data)


def read_file(uri: str) -> bytes:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path) as source:
        return source.read()


def open_file(uri: str):
    """A random-access file; ``read_at(length, offset)`` reads a range."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def slices(batches: Iterator[pd.DataFrame], text: str = "text", chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in order, about ``chars`` characters of ``text`` at a time."""
    for batch in batches:
        for _, part in batch.groupby(batch[text].str.len().fillna(0).cumsum() // chars):
            yield part


def arrow_slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Like ``slices``, for Arrow batches and about ``size`` bytes; nothing is copied."""
    for batch in batches:
        block = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)
