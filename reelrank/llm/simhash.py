"""Near-duplicates by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
all word shingles of the text. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and linked documents form a group.

Links are found by the generalised pigeonhole principle. The bits are split
into partitions, and partition i gets a threshold t(i) >= -1 such that the sum of
t(i) + 1 is ``max_bits`` + 1; a linked pair then differs by at most t(i) bits in
some partition i. Bits that tend to agree are put into one partition, so that the
partitions are as independent as can be, and dynamic programming allots the
thresholds by the number of keys and candidates each would cause. A fingerprint is
filed under its partition's value with every choice of t(i) bits left out.
Fingerprints under one key are compared in full.

Equal fingerprints are one node, whatever the number of copies. Under a key, a
search from fingerprint to fingerprint removes what it has reached, so a dense
group costs little more than its size and yields a tree of links, not all its
pairs. Keys with more than ``BLOCK`` fingerprints are cut into blocks, and each
pair of blocks is a piece of work of its own: no task holds more than two blocks.

NULL texts count as empty; texts without words have fingerprint 0 and are linked
like others. A NULL id never names a group unless it has no other. Repeated rows
are returned as often as they come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph import connected_components

BITS = 64
SEED = 42
BLOCK = 8_192
#: Fingerprints that the estimates for the partitions are made from.
PLAN_SAMPLE = 2_000
#: Cost of filing a fingerprint under a key, in comparisons of two fingerprints.
KEY_COST = 50
_SMALL = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, joined = np.concatenate([[0], ends[:-1]]).tolist(), b" ".join(words)
    last = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(last), 65_536):
        part = [joined[a:b] for a, b in zip(starts[i : i + 65_536], last[i : i + 65_536])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str, text: str, shingle_words: int) -> DataFrame:
    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id).alias("id"), apply(text).alias("fingerprint"))


@dataclass
class Partition:
    bits: list[int]
    threshold: int

    def masks(self) -> list[int]:
        """The partition's bits with each choice of ``threshold`` of them left out."""
        whole = sum(1 << b for b in self.bits)
        return [whole - sum(1 << b for b in out) for out in combinations(self.bits, self.threshold)]


def _correlated_groups(sample: np.ndarray, count: int) -> list[list[int]]:
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(scale, scale)
    left, groups = list(range(BITS)), []
    for k in range(count, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) // k:
            group.append(left.pop(int(np.argmax(alike[np.ix_(left, group)].sum(axis=1)))))
        groups.append(group)
    return groups


def plan_partitions(sample: np.ndarray, total: int, max_bits: int) -> list[Partition]:
    """Cheapest partitions and thresholds for ``total`` fingerprints like those of ``sample``."""
    sample = np.unique(sample.astype(np.uint64))
    pairs = (sample[:, None] ^ sample[None, :])[np.triu_indices(len(sample), 1)]
    best: tuple[float, list[Partition]] = (float("inf"), [])
    for count in range(1, max_bits + 2):
        groups = _correlated_groups(sample, count)
        states: dict[int, tuple[float, list[Partition]]] = {0: (0.0, [])}
        for group in groups:
            apart = np.bitwise_count(pairs & np.uint64(sum(1 << b for b in group)))

            def cost(t: int) -> float:
                chance = sum(comb(len(group), j) for j in range(t + 1)) / 2.0 ** len(group)
                share = max(chance, float((apart <= t).mean()) if len(apart) else 0.0)
                return total * KEY_COST * comb(len(group), t) + share * total**2 / 2

            costs = [0.0, *(cost(t) for t in range(max_bits + 1))]  # nothing for a partition that is not used
            longer: dict[int, tuple[float, list[Partition]]] = {}
            for used, (spent, chosen) in states.items():
                for more in range(max_bits + 2 - used):
                    if spent + costs[more] < longer.get(used + more, (float("inf"),))[0]:
                        longer[used + more] = spent + costs[more], chosen + [Partition(group, more - 1)] * bool(more)
            states = longer
        if max_bits + 1 in states and states[max_bits + 1][0] < best[0]:
            best = states[max_bits + 1]
    return best[1]


def _file(plan: list[Partition]):
    masks = np.array([m for p in plan for m in p.masks()], np.uint64)
    salts = np.arange(1, len(masks) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for mask, salt in zip(masks, salts):
                # Different values that meet in one key cost a comparison, no more.
                key = ((prints & mask) ^ salt) * np.uint64(0xC2B2AE3D27D4EB4F)
                yield pd.DataFrame({"key": (key ^ (key >> np.uint64(31))).view(np.int64), "fingerprint": batch["fingerprint"]})

    return apply


def _tree(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``prints``."""
    links, left = [], prints
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            near = np.bitwise_count(left ^ front[-1]) <= max_bits
            reached, here = left[near], front.pop()
            links.append((np.full(len(reached), here), reached))
            front.extend(reached)
            left = left[~near]
    return links


def _link(max_bits: int):
    def within(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        links = [(prints[:0], prints[:0])]
        few = np.repeat(sizes <= _SMALL, sizes)
        for step in range(1, min(_SMALL, len(keys))):
            close = few[step:] & (keys[step:] == keys[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits)
            links.append((prints[:-step][close], prints[step:][close]))
        for k in np.flatnonzero(sizes > _SMALL):
            links += _tree(np.unique(prints[starts[k] : starts[k] + sizes[k]]), max_bits)
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
        return pd.DataFrame({"src": a, "dst": b}).drop_duplicates()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy(np.int64)])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if whole:
                yield within(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield within(keys, prints)

    return apply


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst``: links that connect all distinct ``fingerprint`` values within ``max_bits``."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(PLAN_SAMPLE).toPandas()["fingerprint"]
    plan = plan_partitions(sample.to_numpy(np.int64).view(np.uint64), total, max_bits)
    filed = prints.select("fingerprint").mapInPandas(_file(plan), "key long, fingerprint long")
    large = filed.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = filed.join(large, "key", "left").select(
        "key", "fingerprint", own.alias("own"),
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("other"))
    keyed = dealt.select(
        F.when(F.col("own").isNull(), F.col("key")).otherwise(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"), "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(_link(max_bits), "src long, dst long").distinct()


def find_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is in hex; ``component_id`` is the smallest id that links lead to.
    """
    rows = fingerprints(docs, id, text, shingle_words).checkpoint()
    nodes = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    edges = links(nodes.select("fingerprint"), max_bits).checkpoint()
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    groups = nodes.join(
        connected_components(ends, edges).select(F.col("id").alias("fingerprint"), F.col("component_id").alias("group")),
        "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint")).checkpoint()
    firsts = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = groups.join(firsts, "group").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
