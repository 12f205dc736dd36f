"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern: values assigned to names like ``password``,
access keys, and long hexadecimal strings. They also are the labelled samples of
random strings; other long words of the same texts are the samples of ordinary
identifiers. Each kind trains a Markov model of characters, over all documents. A
long word outside the known forms is reported as ``random`` when the first model
explains it better than the second by ``MARGIN`` nats.

Spans are in code points, with the end exclusive. NULL texts count as empty and
have no spans. Repeated rows are returned as often as they come. Counting sends at
most one number per pair of characters from each task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
MARGIN = 12.0

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_SIGNS = 128


def known_spans(text: str, long_words: list[re.Match]) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the known forms; ``long_words`` are the matches of ``_LONG``."""
    spans = []
    lower = text.encode().lower().decode()  # ASCII letters alone, so places stay
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(lower) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    for word in long_words:  # a long hexadecimal string is in a long word
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text, word.start(), word.end()) if len(m[0]) >= 24]
    return sorted(spans)


def _other_words(long_words: list[re.Match], spans: list[tuple[int, int, int]]) -> list[re.Match]:
    return [w for w in long_words if not any(a < w.end() and w.start() < b for a, _, b in spans)]


def _steps(word: str) -> np.ndarray:
    codes = np.frombuffer(word.encode(), np.uint8).astype(np.int64)
    return codes[:-1] * _SIGNS + codes[1:]


def train(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of each character after each other."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, _SIGNS * _SIGNS), np.int64)
        for batch in batches:
            for value in batch["text"].dropna():
                long_words = list(_LONG.finditer(value))
                spans = known_spans(value, long_words)
                found = {value[a:b] if kind else re.split("[:=]", value[a:b], maxsplit=1)[1].strip(" \"'") for a, kind, b in spans}
                for random, words in ((1, found), (0, (w[0] for w in _other_words(long_words, spans)))):
                    for word in words:
                        if word.isascii():
                            np.add.at(counts[random], _steps(word), 1)
        for random in (0, 1):
            steps = np.flatnonzero(counts[random])
            yield pd.DataFrame({"random": random, "step": steps, "n": counts[random][steps]})

    sums = docs.select(F.col(text).alias("text")).mapInPandas(count, "random int, step int, n long").groupBy(
        "random", "step").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((2, _SIGNS * _SIGNS), 0.5)
    counts[sums["random"], sums["step"]] += sums["n"]
    counts = counts.reshape(2, _SIGNS, _SIGNS)
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def find_secrets(docs: DataFrame, ratios: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, spans`` for every row of ``docs``; a span has ``kind, start, end``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch["text"].fillna(""):
                long_words = list(_LONG.finditer(value))
                spans = known_spans(value, long_words)
                spans += [(w.start(), 3, w.end()) for w in _other_words(long_words, spans) if ratios[_steps(w[0])].sum() >= MARGIN]
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)])
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), "spans": found})

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(
        find, "id long, spans array<struct<kind: string, start: int, end: int>>").withColumnRenamed("id", id)
