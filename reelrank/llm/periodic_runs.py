"""Periodic runs: stretches of words that repeat themselves at least four times.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) and a length of at least ``max(MIN_WORDS, REPEATS * q)`` that no neighbouring word
extends with the same period. Generated and scraped texts get stuck in such loops.

Periods are searched by octave, from ``h`` up to ``2 * h``. Each octave has a border after
every ``h`` words. A run has a border after which ``2 * h`` words return one period later.
Numbers for stretches of ``2 * h`` words, each made from two of half the length, show which
borders these are. A tile of ``8 * h`` words around each is cut out and dealt over the
cluster, so a long text is not one task's work. In a tile, two Z-functions starting at its
border tell how far each period holds to the right and to the left. Fragments of one text
and period are then stitched where they touch.

Words are separated by ASCII white space. NULL and empty texts have no words and no runs.
Rows with equal or NULL ids are kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.files import arrow_slices, new_folder

MIN_WORDS = 6
REPEATS = 4
RUN = "struct<start: bigint, length: bigint, period: bigint>"
_TILE = "struct<octave: int, start: int, border: int, words: array<int>>"


def number_words(words: list) -> np.ndarray:
    """A number for each word, the same for equal ones."""
    seen: dict = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int32, len(words))


def cut_tiles(words: np.ndarray) -> list[dict]:
    """The tiles of one text whose border may lie in a run.

    A tile's ``border`` counts from its ``start``. Unequal stretches may share a number,
    which costs an idle tile; equal ones always share it.
    """
    tiles, half, size = [], 1, len(words)
    names = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    while max(MIN_WORDS, REPEATS * half) <= size:
        left, right = names[:-half], names[half:]
        names = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
        rows = -(-len(names) // half)
        padded = np.zeros((rows + 1) * half, np.uint64)
        padded[: len(names)] = names
        # For each border and period: do the next 2 * half words return a period later?
        same = np.zeros((rows + 2, half), bool)
        same[1:-1] = padded[half:].reshape(rows, half) == padded[:-half:half, None]
        if same.any():
            # Where a period holds at neighbouring borders, every other tile will do.
            same[2:-1:2] &= ~(same[1:-2:2] | same[3::2])
            for border in (np.flatnonzero(same[1:-1].any(axis=1)) * half).tolist():
                start = max(border - 2 * half, 0)
                tiles.append({"octave": half, "start": start, "border": border - start, "words": words[start : border + 6 * half]})
        half *= 2
    return tiles


def z_function(s: list) -> list[int]:
    """For each position, how many elements from there on equal the beginning of ``s``."""
    size = len(s)
    z = [size] + [0] * (size - 1)
    left = right = 0
    for i in range(1, size):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < size and s[same] == s[i + same]:
            same += 1
        z[i] = same
        if i + same > right:
            left, right = i, i + same
    return z


def solve_tile(half: int, start: int, border: int, words: list[int]) -> list[tuple[int, int, int]]:
    """``period, begin, end``: positions from ``begin`` to ``end`` equal those a period later.

    Only smallest periods are returned: a stretch whose first ``period + 2 * half`` words
    already repeat with a divisor of the period does so throughout.
    """
    after = z_function(words[border:])
    back = words[:border][::-1]
    before = z_function([*back, -1, *words[: border + 2 * half][::-1]])
    shift = len(back) + 1 + len(words[: border + 2 * half])
    found = []
    for period in range(half, min(2 * half, len(after))):
        if after[period] < 2 * half:
            continue
        if any(period % q == 0 and after[q] >= period + 2 * half - q for q in range(1, period // 2 + 1)):
            continue
        same_before = before[shift - border - period]
        found.append((period, start + border - same_before, start + border + min(after[period], 4 * half)))
    return found


def _mark(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id, n_words, text`` (words joined by one space) and the text's ``tiles``."""
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.list_(pa.struct([("octave", pa.int32()), ("start", pa.int32()), ("border", pa.int32()), ("words", pa.list_(pa.int32()))]))
        for part in arrow_slices(batches):
            found = [value.as_buffer().to_pybytes().split() if value.is_valid else [] for value in part["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([
                part["id"], pa.array(map(len, found), pa.int64()), pa.array([b" ".join(ws) for ws in found], pa.binary()).cast(pa.string()),
                pa.array([cut_tiles(number_words(ws)) for ws in found], tile)], ["id", "n_words", "text", "tiles"])

    return docs.mapInArrow(mark, f"id {kind}, n_words bigint, text string, tiles array<{_TILE}>")


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(row, *fragment) for row, octave, start, border, words in batch.itertuples(index=False)
                for fragment in solve_tile(octave, start, border, words.tolist())]
        yield pd.DataFrame(rows, columns=["row", "period", "begin", "end"])


def stitch(fragments: DataFrame) -> DataFrame:
    """``row, start, length, period`` of the runs that ``row, period, begin, end`` make up."""
    along = Window.partitionBy("row", "period").orderBy("begin", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (
        fragments.withColumn("apart", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
        .withColumn("piece", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "piece").agg(F.min("begin").alias("start"), F.max("end").alias("end"))
        .select("row", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")
        .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), REPEATS * F.col("period")))
    )


def collapse(words: list[str], runs: list) -> list[str]:
    """``words`` without what any run repeats after its first period."""
    drop = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        drop[run["start"] + run["period"]] += 1
        drop[run["start"] + run["length"]] -= 1
    return [w for w, inside in zip(words, np.cumsum(drop)) if not inside]


def find_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, runs, collapsed`` for every row of ``docs``.

    ``runs`` are sorted by start, then period. ``collapsed`` is the text without the
    words that a run repeats after its first period, joined by one space. Only texts with
    tiles, few in ordinary corpora, are stored and shuffled.
    """
    marked = _mark(docs, id, text)
    folder = new_folder(docs.sparkSession, "periodic")
    marked.where(F.size("tiles") > 0).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    suspects = docs.sparkSession.read.parquet(folder)
    tiles = suspects.select("row", F.explode("tiles").alias("tile")).select("row", "tile.*").repartition("row", "start")
    runs = stitch(tiles.mapInPandas(_solve, "row bigint, period bigint, begin bigint, end bigint"))
    in_order = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    per_text = runs.groupBy("row").agg(F.transform(in_order, lambda r: F.struct(r["start"], r["length"], r["period"])).alias("found"))

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([" ".join(collapse(t.split(" "), r)) if len(r) else t for t, r in zip(texts, runs)], dtype=object)

    none = F.array().cast(f"array<{RUN}>")
    looped = suspects.select("row", "id", "n_words", "text").join(per_text, "row", "left").withColumn("runs", F.coalesce("found", none))
    looped = looped.select("id", "n_words", "runs", shorten("text", "runs").alias("collapsed"))
    plain = marked.where(F.size("tiles") == 0).select("id", "n_words", none.alias("runs"), F.col("text").alias("collapsed"))
    return plain.unionByName(looped).withColumnRenamed("id", id)
