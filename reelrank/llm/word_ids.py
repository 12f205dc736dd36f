"""What is known of texts word by word: token ids, and stored tables of words."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.files import arrow_slices, new_folder, read_file, write_file

#: Distinct words whose ids a task keeps.
MAX_WORDS = 400_000
#: Distinct words that a task counts before it hands them on.
MAX_COUNTED = 400_000
#: Those it keeps where a stored table has them all.
FEW_WORDS = 100_000
#: Most words in a table that every task loads; about 40 bytes each, twice that while loading.
MAX_STORED = 1_000_000


class WordIds:
    """Asks ``encode`` for the ids of each word that ``split`` finds, once.

    ``encode`` returns all ids of a list of words in a row, and the number of ids of each.
    """

    def __init__(self, split: Callable, encode: Callable, most: int = MAX_WORDS):
        self.split, self.encode_new, self.most = split, encode, most
        self._forget()

    def _forget(self) -> None:
        self.number: dict = {}
        self.ids, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        found = [self.split(t) for t in texts]
        ids, lengths = self.encode([w for ws in found for w in ws])
        total = np.concatenate([[0], np.cumsum(lengths)])
        per_text = np.cumsum([0, *map(len, found)])
        return ids, total[per_text[1:]] - total[per_text[:-1]]

    def encode(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each word."""
        if len(self.number) > self.most:
            self._forget()
        new = list(set(words) - self.number.keys())
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        ids, lengths = self.encode_new(new)
        self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        lengths, ends = self.lengths[at], np.cumsum(self.lengths[at])
        begins = (np.cumsum(self.lengths) - self.lengths)[at]
        return self.ids[np.repeat(begins - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)], lengths


def count_words(docs: DataFrame, split: Callable[[str | None], list[str]]) -> DataFrame:
    """``word, n`` for the distinct words that ``split`` finds in ``docs.text``.

    Where ``docs`` has a column ``learn``, words of other rows are listed but not counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for part in arrow_slices(batches):
            for text, learn in zip(part["text"], part["learn"].to_pylist()):
                words = split(text.as_py())
                counts.update(words if learn else dict.fromkeys(words, 0))
            if len(counts) > MAX_COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    learn = F.col("learn") if "learn" in docs.columns else F.lit(True)
    return docs.select("text", learn.alias("learn")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class StoredWords:
    """An array for each of the most frequent words, in files that tasks load once per process."""

    loaded: dict[str, tuple[np.ndarray, ...]] = {}

    def __init__(self, words: DataFrame, values: str, kind: type, most: int = MAX_STORED):
        """``words`` has ``word, n`` and the array column ``values``, of numbers of ``kind``."""
        self.kind = kind
        self.folder = new_folder(words.sparkSession, "word-ids")
        folder = self.folder
        sizes = words.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
        total = np.cumsum([r["count"] for r in sizes])
        self.complete = not len(total) or total[-1] <= most
        least = [2 ** r["size"] for r, t in zip(sizes, total) if t <= most]

        def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys = np.fromiter(map(xxhash.xxh64_intdigest, batch["word"]), np.uint64, len(batch))
                out = io.BytesIO()
                np.savez(out, keys=keys, lengths=batch["values"].str.len().to_numpy(np.uint16), values=np.concatenate(batch["values"]).astype(kind))
                name = f"{folder}/{keys[0]}-{len(keys)}.npz"
                write_file(name, out.getvalue())
                yield pd.DataFrame({"name": [name]})

        stored = words.where(F.col("n") >= (least[-1] if least else 2**62)).select("word", F.col(values).alias("values"))
        self.names = [r["name"] for r in stored.mapInPandas(store, "name string").collect()]

    def table(self) -> tuple[np.ndarray, ...]:
        """Sorted keys, where each word's values begin, how many they are, and all values."""
        if self.folder not in self.loaded:
            self.loaded.clear()
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(0, self.kind))]
            for name in self.names:
                with np.load(io.BytesIO(read_file(name))) as file:
                    parts.append((file["keys"], file["lengths"], file["values"]))
            keys, lengths, values = map(np.concatenate, zip(*parts))
            del parts
            order = np.argsort(keys)
            begins = np.cumsum(lengths, dtype=np.uint32) - lengths
            self.loaded[self.folder] = keys[order], begins[order], lengths[order], values
        return self.loaded[self.folder]

    def ids_of(self, words: list, encode: Callable[[list], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """All values of ``words`` in a row, and how many each has; ``encode`` finds those of words not stored."""
        keys, begins, lengths, values = self.table()
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        if len(keys):
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            same = keys[at] == wanted
            sizes, first = np.where(same, lengths[at], 0).astype(np.int64), begins[at].astype(np.int64)
        else:
            same, sizes, first = np.zeros(len(words), bool), np.zeros(len(words), np.int64), 0
        ends = np.cumsum(sizes)
        found = values[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        absent = np.flatnonzero(~same)
        if len(absent):
            others = encode([words[i] for i in absent])
            more = np.fromiter(map(len, others), np.int64, len(others))
            found = np.insert(found.astype(np.int64), np.repeat((ends - sizes)[absent], more), list(chain.from_iterable(others)))
            sizes[absent] = more
        return found, sizes

    def find(self, words: list[str] | list[bytes]) -> list[np.ndarray | None]:
        keys, begins, lengths, values = self.table()
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        if not len(keys):
            return [None] * len(words)
        return [values[b : b + n] if same else None for b, n, same in zip(begins[at].tolist(), lengths[at].tolist(), keys[at] == wanted)]
