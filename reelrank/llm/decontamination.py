"""Benchmark passages in training documents, by a positional inverted index.

The index is cut by documents: each stored row covers a block of them and holds,
for every term of the block, the ascending positions at which it stands. The
index serves any benchmark. A passage of ``window`` words is looked up from its
rarest term on: the positions of that term, moved back by its place in the
passage, are intersected with the moved positions of the next rarest, and so on
until none are left. All that a passage needs is in one row, so nothing is
shuffled and no popular term or passage gathers in one task.

Besides exact phrases there are proximity matches: from some start, each term
stands at most ``slop`` words from its place in the passage.

Words are runs of ASCII letters and digits and of all non-ASCII characters;
ASCII letters are lower-cased. An item with fewer than ``window`` words is one
passage, an item without words none. NULL texts hold no words. Items without an
id are left out; rows that repeat an item's id belong to one item. Every row of
the documents is returned, repeated ones too.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.files import new_folder, read_file, slices, write_file

WINDOW = 10
SLOP = 2
#: Characters of text in a block of documents, and in a part of the benchmark, about.
BLOCK_CHARS = 4_000_000
PART_CHARS = 16_000_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_INDEX = "doc_ids array<long>, n_words array<int>, terms binary, counts binary, steps binary"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _block(ids: list, texts: list, gap: int) -> dict:
    number: dict[bytes, int] = {}
    terms, lengths = [], []
    for text in texts:
        found = words(text)
        lengths.append(len(found))
        terms += [number.setdefault(w, len(number)) for w in found]
    terms = np.array(terms, np.int64)
    places = np.arange(len(terms)) + np.repeat(np.arange(len(lengths)) * gap, lengths)
    order = np.argsort(terms, kind="stable")
    counts = np.bincount(terms, minlength=len(number))
    # Steps from one position of a term to the next are small numbers, which compress well.
    places = places[order]
    steps = np.diff(places, prepend=0)
    firsts = (np.cumsum(counts) - counts)[counts > 0]
    steps[firsts] = places[firsts]
    return {"doc_ids": ids, "n_words": lengths, "terms": b" ".join(number),
            "counts": counts.astype("<u4").tobytes(), "steps": steps.astype("<u4").tobytes()}


def build_index(docs: DataFrame, id: str = "doc_id", text: str = "text", gap: int = WINDOW + SLOP) -> DataFrame:
    """Store and return the index; ``gap`` free positions keep passages inside a document."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, chars=BLOCK_CHARS):
            ids = [None if pd.isna(i) else int(i) for i in part["id"]]
            yield pd.DataFrame([_block(ids, part["text"].tolist(), gap)])

    folder = new_folder(docs.sparkSession, "positional-index")
    docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(index, _INDEX).write.option(
        "compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(_INDEX).parquet(folder)


def phrase_starts(postings: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """Positions at which a passage starts; ``postings`` holds those of each of its terms.

    With ``slop``, those from which every term stands at most so far from its place.
    """
    rarest_first = sorted(range(len(postings)), key=lambda k: len(postings[k]))
    first = postings[rarest_first[0]] - rarest_first[0]
    starts = np.unique(first[:, None] + np.arange(-slop, slop + 1)) if slop else first
    for k in rarest_first[1:]:
        if not len(starts):
            break
        following = np.searchsorted(postings[k], starts + k - slop)
        nearest = postings[k][np.minimum(following, len(postings[k]) - 1)]
        starts = starts[np.abs(nearest - starts - k) <= slop]
    return starts


def _search(row, parts: list[str], window: int, slop: int, gap: int, load) -> pd.DataFrame:
    number = {t: i for i, t in enumerate(bytes(row.terms).split(b" "))} if row.terms else {}
    counts, steps = np.frombuffer(row.counts, "<u4").astype(np.int64), np.frombuffer(row.steps, "<u4").astype(np.int64)
    ends = np.cumsum(counts)
    lengths = np.asarray(row.n_words, np.int64)
    firsts = np.cumsum(lengths) - lengths + np.arange(len(lengths)) * gap
    covered = np.zeros(int(lengths.sum()) + len(lengths) * gap + 1, np.int64)
    exact, near = defaultdict(set), defaultdict(set)
    postings: dict[int, np.ndarray] = {}

    def positions(term: int) -> np.ndarray:
        if term not in postings:
            postings[term] = np.cumsum(steps[ends[term] - counts[term] : ends[term]])
        return postings[term]

    for part in parts:
        for item, text in load(part):
            terms = [number.get(w, -1) for w in words(text)]
            width = min(window, len(terms))
            absent = -1  # last place whose term the block lacks
            for k, term in enumerate(terms):
                absent = k if term < 0 else absent
                if k + 1 < width or absent > k - width:
                    continue
                lists = [positions(t) for t in terms[k + 1 - width : k + 1]]
                close = phrase_starts(lists, slop)
                if not len(close):
                    continue
                for doc in np.unique(np.searchsorted(firsts, close + slop, side="right") - 1):
                    near[doc].add(item)
                starts = phrase_starts(lists)
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + width, -1)
                for doc in np.unique(np.searchsorted(firsts, starts, side="right") - 1):
                    exact[doc].add(item)
    hits = np.concatenate([[0], np.cumsum(np.cumsum(covered) > 0)])
    return pd.DataFrame({
        "id": pd.array(row.doc_ids, "Int64"), "n_words": lengths, "n_hit": hits[firsts + lengths] - hits[firsts],
        "items": [sorted(exact[d]) for d in range(len(lengths))],
        "near_items": [sorted(near[d]) for d in range(len(lengths))]})


def search(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """``id, n_words, n_hit, items, near_items`` for every document of ``index``.

    The benchmark is written in parts of bounded size, which each task reads one
    after the other. ``index`` must have been built with a gap of at least
    ``window + slop``.
    """
    folder = new_folder(index.sparkSession, "benchmark-parts")
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).collect()[0][0] or 0

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        name = f"{folder}/{rows['part'].iloc[0]}.json"
        write_file(name, json.dumps(rows[["item", "text"]].to_numpy().tolist()).encode())
        return pd.DataFrame({"name": [name]})

    part = F.pmod(F.xxhash64("item", "text"), F.lit(chars // PART_CHARS + 1))
    parts = [r["name"] for r in items.withColumn("part", part).groupBy("part").applyInPandas(store, "name string").collect()]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, list] = {}

        def load(name: str) -> list:
            if name not in kept:
                kept.clear()
                kept[name] = json.loads(read_file(name))
            return kept[name]

        for batch in batches:
            for row in batch.itertuples():
                yield _search(row, parts, window, slop, window + slop, load)

    return index.mapInPandas(find, "id long, n_words long, n_hit long, items array<string>, near_items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """``id, n_words, n_hit, items, near_items, contaminated`` for every row of ``docs``."""
    index = build_index(docs, id, text, window + slop)
    return search(index, benchmark, window, slop).withColumnRenamed("id", id).withColumn("contaminated", F.col("n_hit") > 0)
