"""Exact duplicates by a minimal perfect hash over known text digests.

The index holds every distinct digest of a history of texts, with the id of the
row that stays for it. It is cut into shards by the digest's leading bits. In a
shard, a minimal perfect hash gives each digest a slot of its own without
storing keys: on every level, digests that are alone at their hashed position
take it, and the others move on to the next level. A slot holds the full
digest, so a lookup compares all 32 bytes and an unknown text never passes for
a known one. Texts that the history lacks are grouped among themselves.

Digests are spread evenly, and the history is reduced to distinct ones before
it is sharded, so shards are of one size however often a text repeats. Rows
that look up a popular digest are dealt over several tasks.

NULL texts count as empty. NULL ids group like others but are never the row
that stays, unless all ids of a text are NULL. Rows that repeat both id and text
are kept or dropped alike. An empty history or table is fine.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.files import new_folder, read_file, write_file

#: Distinct digests in a shard, about, and tasks that share the lookups of one.
SHARD_KEYS = 65_536
SPREAD = 8


def text_digest(text: str | Column) -> Column:
    """SHA-256, as hex, of the text with each run of ASCII white space made one space."""
    column = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Position of each digest among ``size`` on one level; keys: two words per digest."""
    odd = np.uint64(2 * level + 1)
    mixed = (keys[:, 0] ^ (keys[:, 1] * odd)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(20)) % np.uint64(size)


class PerfectHash:
    """Maps n distinct digests one to one to 0 .. n - 1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # taken positions of each level, as booleans
        self.ranks = np.concatenate([[0], np.cumsum(np.concatenate(levels))]) if levels else np.zeros(1, int)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == 200:
                raise ValueError("digests repeat")
            at = _positions(keys, len(levels), 2 * len(keys))
            taken = np.bincount(at.astype(np.int64), minlength=2 * len(keys)) == 1
            levels.append(taken)
            keys = keys[~taken[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1; an unknown digest may get any slot."""
        out, todo, offset = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, taken in enumerate(self.levels):
            at = _positions(keys[todo], level, len(taken)).astype(np.int64)
            hit = taken[at]
            out[todo[hit]] = self.ranks[offset + at[hit]]
            todo, offset = todo[~hit], offset + len(taken)
        return out


def _bytes_of(hex_digests: pd.Series) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(hex_digests)), np.uint8).reshape(-1, 32)


def _keys_of(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, 8:24]).view("<u8").astype(np.uint64)


def _shard(digest: str, shards: int) -> Column:
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(shards)).cast("int")


def group_digests(rows: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size`` of ``id, digest`` rows."""
    return rows.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


class DigestIndex:
    """A stored index of ``digest, keep_id, group_size`` rows with distinct digests."""

    def __init__(self, history: DataFrame):
        spark = history.sparkSession
        history = history.checkpoint()
        self.shards = max(1, -(-history.count() // SHARD_KEYS))
        self.folder = new_folder(spark, "digest-index")
        folder = self.folder

        def store(rows: pd.DataFrame) -> pd.DataFrame:
            digests = _bytes_of(rows["digest"])
            perfect = PerfectHash.build(_keys_of(digests))
            order = np.argsort(perfect.slots(_keys_of(digests)))
            out = io.BytesIO()
            np.savez(out, digests=digests[order], sizes=rows["group_size"].to_numpy(np.int64)[order],
                     ids=rows["keep_id"].astype("Int64").fillna(0).to_numpy(np.int64)[order],
                     has_id=rows["keep_id"].notna().to_numpy()[order],
                     widths=[len(x) for x in perfect.levels], taken=np.packbits(np.concatenate(perfect.levels)))
            shard = int(rows["shard"].iloc[0])
            write_file(f"{folder}/{shard}.npz", out.getvalue())
            return pd.DataFrame({"shard": [shard]})

        written = history.withColumn("shard", _shard("digest", self.shards)).groupBy("shard").applyInPandas(
            store, "shard int")
        self.stored = frozenset(r["shard"] for r in written.collect())

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add ``keep_id`` and ``group_size`` to ``id, digest`` rows; NULL size: not in the index."""
        folder, stored = self.folder, self.stored

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            loaded: tuple = (None, None, None)
            for batch in batches:
                found = []
                for shard, part in batch.groupby("shard"):
                    part = part[["id", "digest"]].assign(keep_id=pd.Series(dtype="Int64"), group_size=pd.Series(dtype="Int64"))
                    if shard in stored:
                        if loaded[0] != shard:
                            data = dict(np.load(io.BytesIO(read_file(f"{folder}/{shard}.npz"))))
                            taken = np.unpackbits(data["taken"]).astype(bool)[: data["widths"].sum()]
                            loaded = shard, data, PerfectHash(np.split(taken, np.cumsum(data["widths"])[:-1]))
                        digests = _bytes_of(part["digest"])
                        slots = loaded[2].slots(_keys_of(digests))
                        same = (slots >= 0) & (loaded[1]["digests"][slots] == digests).all(axis=1)
                        part["group_size"] = pd.Series(loaded[1]["sizes"][slots], part.index, "Int64").where(same)
                        part["keep_id"] = pd.Series(loaded[1]["ids"][slots], part.index, "Int64").where(
                            same & loaded[1]["has_id"][slots])
                    found.append(part)
                if found:
                    yield pd.concat(found)

        dealt = rows.withColumn("shard", _shard("digest", self.shards)).repartition(
            "shard", F.pmod(F.xxhash64("id"), F.lit(SPREAD)))
        return dealt.mapInPandas(find, "id long, digest string, keep_id long, group_size long")


def find_duplicates(docs: DataFrame, history: DataFrame | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    ``history`` holds earlier documents whose rows stay before any of ``docs``;
    without it the documents are their own history. For a text of the history,
    ``group_size`` counts its rows there; for others, those in ``docs``.
    """
    digests = docs.select(F.col(id).cast("long").alias("id"), text_digest(text).alias("digest")).checkpoint()
    known = digests if history is None else history.select(F.col(id).cast("long").alias("id"), text_digest(text).alias("digest"))
    found = DigestIndex(group_digests(known)).look_up(digests)
    if history is not None:
        found = found.checkpoint()
        new = found.where(F.col("group_size").isNull()).select("id", "digest")
        found = found.where(F.col("group_size").isNotNull()).unionByName(new.join(group_digests(new), "digest"))
    return found.select(F.col("id").alias(id), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
