"""Toxicity scores from class-conditional Kneser-Ney models.

Each class, toxic and ordinary, has a model of the words that follow a word. It is
learned from labelled documents, from how often each pair of neighbouring words
occurs in the class, so a fixed phrase of ordinary words can give a text away. A
discount is taken from every pair, and its mass goes to the class's single words.
As Kneser-Ney smoothing asks, a single word counts as often as it follows
*different* words. What is discounted there goes to an order that both classes
share, where a word counts once for each class that uses it. A rare expression
therefore costs nearly the same in both.

Single words also get ``PRIOR``, a share of the class's size, as if it had been
seen after each word. A pair that turned up once in one class then says little, and
a class with more labelled text is not surer of its pairs than the other.

A text is compared in spans of ``SPAN`` words: the log-likelihood ratio of the
span is divided by its length, and the most toxic span decides, so one insult
weighs the same in a short and in a very long text. A logistic curve fitted on
labelled documents outside the models' own turns the ratio into a probability. Both
classes weigh the same in it: toxic texts are rare, and missing one costs more.

NULL and empty texts hold no words: their ratio is 0 and they get the curve's
value there. NULL labels and NULL ids teach nothing. Repeated rows and further
columns pass through. Scoring is row by row and needs no shuffle.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.calibration import Logistic, fit_logistic, labelled_sample
from reelrank.llm.files import new_folder, read_file, write_file

SPAN = 2
DISCOUNT = 0.75
#: Weight of single words against pairs, as a share of all words of the class.
PRIOR = 0.3
#: Most labelled documents of each class to learn from, and most words kept.
PER_CLASS = 4_000
MAX_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = set()
        for label, text in zip(batch["label"], batch["text"]):
            tokens = words(text)
            found.update(zip(repeat(label), ["", *tokens], tokens))
        if found:
            yield pd.DataFrame(list(found), columns=["label", "previous", "word"], dtype=object)


def word_likelihoods(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """The words of ``sample``, and the likelihood of each in toxic and in ordinary texts."""
    counts = (
        sample.select("label", "text").mapInPandas(_pairs, "label int, previous string, word string")
        .distinct()
        .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary"))
        .orderBy(F.desc(F.col("toxic") + F.col("ordinary")), "word").limit(MAX_WORDS).toPandas()
    )
    if not len(counts) or not counts["toxic"].sum() or not counts["ordinary"].sum():
        return [], np.zeros((0, 2))
    each = counts[["toxic", "ordinary"]].to_numpy(float)
    classes_using = (each > 0).sum(axis=1, keepdims=True)
    left = np.maximum(each - DISCOUNT, 0)
    # One backoff weight for both classes: else every unknown word would tell them apart.
    backoff = (np.minimum(each, DISCOUNT).sum(axis=0) / each.sum(axis=0)).max()
    likelihood = (1 - backoff) * left / np.maximum(left.sum(axis=0), 1e-9) + backoff * classes_using / classes_using.sum()
    return counts["word"].tolist(), likelihood


class PairRatios:
    """Log-likelihood ratio, toxic to ordinary, of each word after the one before it.

    It is the sum of three parts: of the word alone, of the word before it for
    pairs that were never seen, and of the pair where it was seen. Words have the
    numbers from 1 on, 0 is the start of a text, and the last is any unknown word.
    The pairs are kept in files, so their number is not bound by the driver's memory.
    """

    loaded: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, vocabulary: list[str], likelihood: np.ndarray):
        self.number = dict(zip(vocabulary, range(1, len(vocabulary) + 1)))
        self.size = len(vocabulary) + 2
        self.likelihood = likelihood
        self.alone, self.before = np.zeros(self.size), np.zeros(self.size)
        self.alone[1:-1] = np.log(likelihood[:, 0] / likelihood[:, 1])
        self.files: list[str] = []

    def codes(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and of each pair that it ends."""
        tokens = words(text)
        own = np.fromiter((self.number.get(w, self.size - 1) for w in tokens), np.int64, len(tokens))
        return own, np.concatenate([[0], own[:-1]])[: len(own)] * self.size + own

    def learn(self, sample: DataFrame) -> None:
        """Count the pairs of each class in ``sample``."""
        if not self.number:
            return
        shared = sample.sparkSession.sparkContext.broadcast(self)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for label, texts in batch.groupby("label")["text"]:
                    keys, n = np.unique(np.concatenate([shared.value.codes(t)[1] for t in texts]), return_counts=True)
                    yield pd.DataFrame({"pair": keys, "toxic": n * int(label == 1), "ordinary": n * int(label == 0)})

        pairs = sample.select("label", "text").mapInPandas(count, "pair long, toxic long, ordinary long").groupBy("pair").agg(
            F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).checkpoint()
        classes = ["toxic", "ordinary"]
        after = pairs.groupBy(F.floor(F.col("pair") / self.size).cast("long").alias("previous")).agg(
            *(F.sum(c).alias(c) for c in classes), *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_cut") for c in classes)).toPandas()
        seen, mass = np.zeros((self.size, 2)), np.zeros((self.size, 2))
        seen[after["previous"]], mass[after["previous"]] = after[classes], after[[f"{c}_cut" for c in classes]]
        prior = PRIOR * seen.sum(axis=0)
        mass += prior
        self.before = np.log(mass / (prior + seen)) @ [1, -1]
        # Unknown words are no word of their own, so pairs with them tell nothing.
        self.before[-1] = 0
        size, folder = self.size, new_folder(sample.sparkSession, "word-pairs")
        facts = sample.sparkSession.sparkContext.broadcast((mass, self.likelihood))

        def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                mass, likelihood = facts.value
                previous, word = np.divmod(batch["pair"].to_numpy(), size)
                known = (word < size - 1) & (previous < size - 1)
                if known.any():
                    n, keys = batch.loc[known, classes].to_numpy(float), batch["pair"].to_numpy()[known]
                    extra = np.log1p(np.maximum(n - DISCOUNT, 0) / (mass[previous[known]] * likelihood[word[known] - 1])) @ [1, -1]
                    out = io.BytesIO()
                    np.savez(out, keys=keys, extra=extra.astype(np.float32))
                    name = f"{folder}/{keys[0]}-{len(keys)}.npz"
                    write_file(name, out.getvalue())
                    yield pd.DataFrame({"name": [name]})

        self.files = [r["name"] for r in pairs.mapInPandas(store, "name string").collect()]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted pairs and what each adds; a process reads them once."""
        name = self.files[0] if self.files else ""
        if name not in self.loaded:
            self.loaded.clear()
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.float32))]
            for file in self.files:
                with np.load(io.BytesIO(read_file(file))) as part:
                    parts.append((part["keys"], part["extra"]))
            keys, extra = map(np.concatenate, zip(*parts))
            order = np.argsort(keys)
            self.loaded[name] = keys[order], extra[order]
        return self.loaded[name]

    def __call__(self, text: str | None) -> np.ndarray:
        own, pairs = self.codes(text)
        keys, extra = self.table()
        ratios = self.alone[own]
        if len(own) and len(keys):
            ratios += self.before[pairs // self.size]
            at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            ratios += np.where(keys[at] == pairs, extra[at], 0)
        return ratios


@dataclass
class ToxicityModel:
    ratios: PairRatios
    curve: Logistic

    def ratio(self, text: str | None) -> float:
        """Largest mean log-likelihood ratio of any ``SPAN`` neighbouring words."""
        each = self.ratios(text)
        if not len(each):
            return 0.0
        total = np.concatenate([[0.0], np.cumsum(each)])
        width = min(SPAN, len(each))
        return float((total[width:] - total[:-width]).max() / width)


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` documents of each ``labels.toxic`` value."""
    sample = labelled_sample(docs, labels, "toxic", per_class).checkpoint()
    learned = sample.where(~F.col("fit_curve"))
    ratios = PairRatios(*word_likelihoods(learned))
    ratios.learn(learned)
    model = ToxicityModel(ratios, Logistic(1.0, 0.0))
    rest = sample.where("fit_curve").select("label", _scorer(sample, model.ratio)("text").alias("ratio")).toPandas()
    model.curve = fit_logistic(rest["ratio"], rest["label"], share=0.5)
    return model


def _scorer(df: DataFrame, score):
    shared = df.sparkSession.sparkContext.broadcast(score)

    @F.pandas_udf("double")
    def apply(text: pd.Series) -> pd.Series:
        return text.map(shared.value).astype(float)

    return apply


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``, the probability that ``text`` is toxic, to every row of ``docs``."""
    return docs.withColumn(name, model.curve.column(_scorer(docs, model.ratio)(F.col(text))))
