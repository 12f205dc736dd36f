"""Labelled samples for the text classifiers, and curves that calibrate them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str | Column, folds: int = FOLDS) -> Column:
    """True for the documents that no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1)).cast("string")) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, label, fit_curve``: at most ``per_class`` documents of each label.

    Documents are picked by a hash of their id, so the sample does not depend
    on row order. About a fifth of it is marked ``fit_curve`` and is meant for
    calibration instead of training. The ids are at most 2 * ``per_class``,
    which bounds what is broadcast to find their texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id")).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    ids = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").withColumn(
        "fit_curve", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0)


def positive_share(labels: DataFrame, label: str) -> float:
    """Share of 1 among the labels that may be learned from; one half without any."""
    share = labels.where(~held_out("doc_id")).agg(F.avg(F.col(label).cast("double"))).collect()[0][0]
    return 0.5 if share is None else share


@dataclass
class Logistic:
    """``1 / (1 + exp(-(slope * x + intercept)))``"""

    slope: float
    intercept: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * np.asarray(x, float) + self.intercept, -60, 60)))

    def column(self, x: Column) -> Column:
        exponent = F.greatest(F.least(x * self.slope + self.intercept, F.lit(60.0)), F.lit(-60.0))
        return 1 / (1 + F.exp(-exponent))


def fit_logistic(x: np.ndarray, y: np.ndarray, share: float, ridge: float = 1e-3) -> Logistic:
    """Fit by Newton steps, each class weighted to its ``share`` of the population.

    With one class only, the curve is flat at ``share``. The ridge keeps the
    slope finite where the classes do not overlap.
    """
    x, y = np.asarray(x, float), np.asarray(y, float)
    share = min(max(share, 0.01), 0.99)
    if len(x) == 0 or y.min() == y.max():
        return Logistic(0.0, float(np.log(share / (1 - share))))
    centre, scale = x.mean(), x.std() or 1.0
    design = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean())) / len(x)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -60, 60)))
        penalty = ridge * beta * [1, 0]
        gradient = design.T @ (weight * (y - p)) - penalty
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([ridge, 1e-9])
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return Logistic(float(beta[0] / scale), float(beta[1] - beta[0] * centre / scale))
