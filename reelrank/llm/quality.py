"""Quality scores from two compression dictionaries.

Blocks of good and of bad labelled texts each train a Zstandard dictionary. A
text compresses better with the dictionary of its own kind: every block of it
is compressed with both, and the difference of the two sizes, divided by their
sum over the whole text, is the evidence. A logistic curve fitted on labelled
documents that trained neither dictionary turns it into the probability of
label 1.

Blocks are short, since a dictionary helps only until the text itself has
filled the compressor's window. NULL and empty texts hold no evidence and get
the curve's value at 0. NULL labels and NULL ids teach nothing. Repeated rows
and further columns pass through. Scoring is row by row and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.calibration import Logistic, fit_logistic, labelled_sample, positive_share

BLOCK = 2_048
DICTIONARY = 64_000
LEVEL = 3
#: Most labelled documents of each class to learn from, and most blocks of them.
PER_CLASS = 4_000
MAX_BLOCKS = 8_000


def blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from ``samples``; their plain start where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    curve: Logistic

    def evidence(self, texts: pd.Series) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / their sum, per text."""
        good, bad = (_compressor(d) for d in (self.good, self.bad))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            sizes = [(len(bad.compress(b)), len(good.compress(b))) for b in blocks(text)]
            if sizes:
                with_bad, with_good = map(sum, zip(*sizes))
                out[i] = (with_bad - with_good) / (with_bad + with_good)
        return out


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False)


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Learn from at most ``per_class`` documents of each ``labels.quality`` value."""
    sample = labelled_sample(docs, labels, "quality", per_class).checkpoint()

    @F.pandas_udf("array<binary>")
    def cut(text: pd.Series) -> pd.Series:
        return text.map(blocks)

    learned = sample.where(~F.col("fit_curve")).select("label", "doc_id", F.posexplode(cut("text")))
    trained = {}
    for label in (0, 1):
        picked = learned.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", "pos"), "doc_id", "pos").limit(MAX_BLOCKS)
        trained[label] = train_dictionary([bytes(r["col"]) for r in picked.select("col").collect()])
    model = QualityModel(trained[1], trained[0], Logistic(1.0, 0.0))
    rest = sample.where("fit_curve").select("label", _evidence(docs, model)("text").alias("evidence")).toPandas()
    model.curve = fit_logistic(rest["evidence"], rest["label"], positive_share(labels, "quality"))
    return model


def _evidence(df: DataFrame, model: QualityModel):
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def apply(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.evidence(text))

    return apply


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add ``name``, the probability that ``text`` has label 1, to every row of ``docs``."""
    return docs.withColumn(name, model.curve.column(_evidence(docs, model)(F.col(text))))
