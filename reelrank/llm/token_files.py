"""Token ids of a corpus in compact binary files.

Ids are replaced by their frequency rank over the corpus, so the common ones are
small numbers. A rank takes one to four whole bytes; how many is said by two bits
in a separate stream of control bytes, each for four ranks. A reader finds the
widths of four ranks at once in a table of 256 rows.

Layout of a folder: ``ranks.u32`` holds the token id of each rank; ``<n>.ids`` are
the parts in document order. A part is a sequence of blocks: three little-endian
64-bit numbers (documents, ids, bytes of ranks), the documents' ids as 64-bit and
their token counts as 32-bit integers, the control bytes and the bytes of the ranks.

Each distinct word is encoded once and its ids are stored: the tokenizer never
joins what ASCII white space parts. Tasks load the ids of the ``MOST_WORDS`` most frequent
words, and encode others themselves. NULL texts count as empty and hold the end id
alone. Documents without an id come first, and are read back without one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.files import new_file, new_folder, open_file, read_file, slices, write_file
from reelrank.llm.word_ids import StoredWords, WordIds, count_words

#: Most words in the table that every task loads, at about 24 bytes each.
MOST_WORDS = 4_000_000
_NO_ID = np.iinfo(np.int64).min
#: Widths in bytes of the four ranks that a control byte describes.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and rank bytes of ``ranks``, which are below 2 ** 32."""
    ranks = ranks.astype("<u4")
    codes = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    fours = np.concatenate([codes, np.zeros(-len(codes) % 4, np.uint8)]).reshape(-1, 4)
    return (fours << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    widths = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < widths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text``, lower-cased as the tokenizer does it.

    Texts that may name special ids keep their case, which counts for those.
    """
    data = (text or "").encode()
    return (data if b"<|" in data else data.lower()).split()


def _encode(tokenizer: Tokenizer, words: list[bytes]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]


def _load(tokenizer_file: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(tokenizer_file)


def encode_words(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``word, n, ids`` of every distinct word of ``docs.text``, stored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(tokenizer_file)
        for batch in batches:
            ids = _encode(tokenizer, batch["word"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(ids, pa.list_(pa.int32()))], ["word", "n", "ids"])

    folder = new_folder(docs.sparkSession, "token-words")
    count_words(docs, split_words).mapInArrow(encode, "word string, n long, ids array<int>").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def rank_ids(words: DataFrame, texts: int, end_id: int) -> np.ndarray:
    """Token ids from the most frequent one on, with ``end_id`` once for each text; equal counts by id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, place = np.unique(batch["ids"].flatten().to_numpy(), return_inverse=True)
            weights = np.repeat(batch["n"].to_numpy(), pc.list_value_length(batch["ids"]).to_numpy())
            counts = np.zeros(len(ids), np.int64)
            np.add.at(counts, place, weights)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts)], ["id", "n"])

    counts = words.select("n", "ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = pd.concat([counts, pd.DataFrame({"id": [end_id], "n": [texts]})]).groupby("id", as_index=False).sum()
    return counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy("<u4")


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, id: str = "doc_id", text: str = "text") -> tuple[str, DataFrame]:
    """Write the ids of all documents in ascending order of ``id``, each with ``end_id`` last.

    Returns the folder and one row per part: ``part, start``, the ids before it.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "tokens")
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    words = encode_words(docs, tokenizer_file)
    by_rank = rank_ids(words, docs.count(), end_id)
    stored = StoredWords(words, "ids", np.uint16 if by_rank.max(initial=0) < 2**16 else np.uint32, MOST_WORDS)
    write_file(f"{folder}/ranks.u32", by_rank.tobytes())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, written = TaskContext.get().partitionId(), 0
        tokenizer = _load(tokenizer_file)
        encode = WordIds(split_words, lambda new: stored.ids_of(new, lambda rare: _encode(tokenizer, rare)))
        ids_by_rank = np.frombuffer(read_file(f"{folder}/ranks.u32"), "<u4")
        ranks = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.int64)
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))
        with new_file(f"{folder}/{part}.ids") as out:
            for rows in slices(batches):
                ids, lengths = _with_end(*encode(rows["text"].tolist()), end_id)
                control, data = pack(ranks[ids])
                out.write(np.array([len(rows), len(ids), len(data)], "<i8").tobytes())
                out.write(rows["id"].astype("Int64").fillna(_NO_ID).to_numpy("<i8").tobytes())
                out.write(lengths.astype("<u4").tobytes() + control + data)
                written += len(ids)
        yield pd.DataFrame({"part": [part], "ids": [written]})

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    parts = docs.repartitionByRange(*order).sortWithinPartitions("id").mapInPandas(write, "part int, ids long").toPandas()
    parts = parts.sort_values("part")
    starts = [(int(p), int(s)) for p, s in zip(parts["part"], parts["ids"].cumsum() - parts["ids"])]
    return folder, spark.createDataFrame(starts, "part int, start long")


def read_tokens(folder: str, parts: DataFrame, summarise, schema: str) -> DataFrame:
    """Read the parts back, a task for each.

    ``summarise(doc_ids, starts, ids)`` gets a block: the documents' ids, the number of
    ids in the corpus before each, and a list with each document's own ids. It returns a
    DataFrame with ``schema``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_rank = np.frombuffer(read_file(f"{folder}/ranks.u32"), "<u4")
        for batch in batches:
            for part, start in zip(batch["part"], batch["start"]):
                with open_file(f"{folder}/{part}.ids") as source:
                    while head := source.read(24):
                        n_docs, n_ids, n_bytes = np.frombuffer(head, "<i8").tolist()
                        doc_ids = pd.Series(np.frombuffer(source.read(8 * n_docs), "<i8")).astype("Int64")
                        lengths = np.frombuffer(source.read(4 * n_docs), "<u4").astype(np.int64)
                        ids = by_rank[unpack(source.read(-(-n_ids // 4)), source.read(n_bytes), n_ids)]
                        ends = np.cumsum(lengths)
                        yield summarise(doc_ids.mask(doc_ids == _NO_ID), start + ends - lengths, np.split(ids, ends[:-1]))
                        start += n_ids

    count = max(1, parts.count())
    return parts.repartitionByRange(count, "part").mapInPandas(read, schema)


def checksums(doc_ids: pd.Series, starts: np.ndarray, ids: list[np.ndarray]) -> pd.DataFrame:
    """Where each document starts, how many ids it has, and their CRC-32 as 32-bit integers."""
    return pd.DataFrame({"doc_id": doc_ids, "start": starts, "n_tokens": [len(x) for x in ids],
                         "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]})
