"""Pairwise film similarity as column expressions.

Two scoring profiles blend four terms (category, cast, price, length) with
weights that default to 0.55 / 0.25 / 0.10 / 0.10:

* ``content``: category equality, cast cosine ``o / sqrt(a*b)``, and
  ``least / greatest`` ratios of price and of length;
* ``as_written``: four cosines in which the film id is a coordinate of every
  feature vector, so ``(i*j + x.y) / sqrt((i*i + |x|^2) * (j*j + |y|^2))``.

Every fraction with a zero denominator is 0; NULL price or length reads as 0.
All terms are built-in expressions, so scoring stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Weights:
    """Blend weights of the four similarity terms."""

    category: float = 0.55
    actors: float = 0.25
    price: float = 0.10
    length: float = 0.10

    def total(self) -> float:
        return self.category + self.actors + self.price + self.length

    def key(self) -> str:
        return f"c{self.category!r}_a{self.actors!r}_p{self.price!r}_l{self.length!r}"


DEFAULT_WEIGHTS = Weights()


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (ANSI-safe)."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def same_category(c1: Column, c2: Column) -> Column:
    return F.when(c1.isNotNull() & c2.isNotNull() & (c1 == c2), F.lit(1.0)).otherwise(F.lit(0.0))


def ratio_score(v1: Column, v2: Column) -> Column:
    """least / greatest of two non-negative values, NULL read as 0."""
    a, b = _num(v1), _num(v2)
    return safe_ratio(F.least(a, b), F.greatest(a, b))


def cast_cosine(a1: Column, a2: Column) -> Column:
    """Cosine of two multi-hot casts given as arrays of distinct names."""
    shared = F.size(F.array_intersect(a1, a2)).cast("double")
    return safe_ratio(shared, F.sqrt(F.size(a1).cast("double") * F.size(a2).cast("double")))


def content_terms(x: dict, y: dict) -> dict[str, Column]:
    """The four content terms between films ``x`` and ``y``.

    ``x`` and ``y`` map ``category, actors, price, length`` to columns.
    """
    return {
        "category_score": same_category(x["category"], y["category"]),
        "actor_score": cast_cosine(x["actors"], y["actors"]),
        "price_score": ratio_score(x["price"], y["price"]),
        "length_score": ratio_score(x["length"], y["length"]),
    }


def _id_cosine(i: Column, j: Column, dot: Column, nx: Column, ny: Column) -> Column:
    """Cosine of (i, u) and (j, v) given u.v, |u|^2 and |v|^2."""
    return safe_ratio(i * j + dot, F.sqrt((i * i + nx) * (j * j + ny)))


def literal_terms(x: dict, y: dict, shared: Column) -> dict[str, Column]:
    """The four cosines of the literal score, the film id being a coordinate.

    ``x`` and ``y`` map ``id, category, cast, price, length`` to columns, where ``cast`` is the
    number of cast members; ``shared`` is how many of them both films have.
    """
    i, j = x["id"].cast("double"), y["id"].cast("double")
    g = same_category(x["category"], y["category"])
    cx = F.when(x["category"].isNotNull(), 1.0).otherwise(0.0)
    cy = F.when(y["category"].isNotNull(), 1.0).otherwise(0.0)
    p, q = _num(x["price"]), _num(y["price"])
    l, m = _num(x["length"]), _num(y["length"])
    return {
        "category_score": _id_cosine(i, j, g, cx, cy),
        "actor_score": _id_cosine(i, j, shared.cast("double"), x["cast"].cast("double"), y["cast"].cast("double")),
        "price_score": _id_cosine(i, j, p * q, p * p, q * q),
        "length_score": _id_cosine(i, j, l * m, l * l, m * m),
    }


def as_written_terms(x: dict, y: dict) -> dict[str, Column]:
    """``literal_terms`` of films whose ``actors`` are arrays of distinct names."""
    return literal_terms(x | {"cast": F.size(x["actors"])}, y | {"cast": F.size(y["actors"])},
                         F.size(F.array_intersect(x["actors"], y["actors"])))


def blend(terms: dict[str, Column], w: Weights = DEFAULT_WEIGHTS) -> Column:
    """Weighted sum of the four terms, added in table order."""
    return (
        F.lit(w.category) * terms["category_score"]
        + F.lit(w.actors) * terms["actor_score"]
        + F.lit(w.price) * terms["price_score"]
        + F.lit(w.length) * terms["length_score"]
    )


def side(prefix: str, with_id: bool = False) -> dict:
    """Column map for one side of a pair whose columns carry ``prefix``."""
    cols = {k: F.col(f"{prefix}{k}") for k in ("category", "actors", "price", "length")}
    if with_id:
        cols["id"] = F.col(f"{prefix}film_id")
    return cols
