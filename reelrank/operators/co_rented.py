"""Films rented by the same customers.

Two films with ``a`` and ``b`` renters, ``s`` of them shared, are as close as the cosine
``s / sqrt(a * b)`` of their renter sets. Most pairs come from the customers: those of each
one's films are counted. That would be every pair of the catalogue for a customer who rented
most of it, such as the shop's own account. Customers with more than a quarter of all films
(and more than ``HEAVY``) are therefore kept as a set beside each film:

* pairs found through light customers get the heavy ones that both films share on top;
* films that share heavy customers only are compared by set. Of the films with the same set,
  those with the fewest renters are the closest to any other film, so ``k + 1`` are enough.

Pairs outnumber the rentals by far, so they are never shuffled. Films are dealt into blocks, and
each block gets the film lists of its own customers. One task then sees all shared renters of a
block's films, and returns only the best of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ordering import with_position

#: Films of a customer that are always paired with each other.
HEAVY = 1_000
#: Blocks of films that look for others, and rentals in a part of those that they look through.
BLOCKS = 48
PART = 40_000_000
PAIR = "film_id long, similar_film_id long, shared long, renters long"


def _shared_heavy(one: str, other: str) -> Column:
    return F.size(F.array_intersect(one, other)).cast("long")


def _closest(pairs: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` best of ``shared`` squared over ``renters``, equals by the smaller id."""
    order = Window.partitionBy(by).orderBy((F.col("shared") * F.col("shared") / F.col("renters")).desc(), "similar_film_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and where each list starts and the last ends."""
    lengths = [np.diff(c.offsets.to_numpy()) for c in lists.chunks]
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks]
    return np.concatenate([*values, np.array([], int)]).astype(int), np.concatenate([[0], *lengths]).cumsum().astype(int)


def _best_of_block(lists: pa.Table, films: pa.Table, k: int) -> pa.Table:
    """The ``k`` best others of each asking film, from the lists of one block's customers."""
    place = films["place"].to_numpy()
    ids, renters = np.zeros((2, place.max(initial=0) + 1), int)
    ids[place], renters[place] = films["film_id"].to_numpy(), films["renters"].to_numpy()
    heavies, ends = _flat(films["heavies"])
    names, column = np.unique(heavies, return_inverse=True)
    has = np.zeros((len(ids), len(names)), bool)
    has[np.repeat(place, np.diff(ends)), column] = True

    asking, ends = _flat(lists["asking"])
    offered, bounds = _flat(lists["offered"])
    order = np.argsort(asking, kind="stable")
    customers = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[order]
    films_asking, first = np.unique(asking[order], return_index=True)
    found = []
    for film, mine in zip(films_asking, np.split(customers, first[1:])):
        others = np.concatenate([offered[bounds[c]:bounds[c + 1]] for c in mine])
        if len(others) > len(ids):
            shared = np.bincount(others, minlength=len(ids))
            others = np.flatnonzero(shared)
            shared = shared[others]
        else:
            others, shared = np.unique(others, return_counts=True)
        others, shared = others[others != film], shared[others != film]
        shared = shared + has[others][:, has[film]].sum(axis=1)
        score = shared * shared / renters[others]
        if len(score) > k:
            near = score >= np.partition(score, -k)[-k]
            others, shared, score = others[near], shared[near], score[near]
        best = np.lexsort((others, -score))[:k]
        found.append((np.full(len(best), ids[film]), ids[others[best]], shared[best], renters[others[best]]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], int)] * 4
    return pa.table(columns, names=["film_id", "similar_film_id", "shared", "renters"])


def _through_light(light: DataFrame, films: DataFrame, k: int) -> DataFrame:
    """The ``k`` best others of each film among those that share a light customer with it."""
    placed = with_position(films, [F.col("film_id").asc()], "place").withColumn("place", F.col("place").cast("int"))
    rented = light.join(placed.select("film_id", "place"), "film_id").select("customer_id", "place").checkpoint()
    parts = 1 + rented.count() // PART
    block, part = F.col("place") % BLOCKS, F.col("place") % parts
    asking = rented.groupBy("customer_id", block.alias("block")).agg(F.collect_list("place").alias("asking"))
    offered = rented.groupBy("customer_id", part.cast("int").alias("part")).agg(F.collect_list("place").alias("offered"))
    lists = asking.join(offered, "customer_id").select("block", "part", "asking", "offered")
    cells = F.sequence(F.lit(0), F.lit(BLOCKS * parts - 1))
    known = placed.withColumn("_cell", F.explode(cells)).withColumn("block", F.col("_cell") % BLOCKS).withColumn(
        "part", F.floor(F.col("_cell") / BLOCKS).cast("int")).where((F.col("block") == block) | (F.col("part") == part)).drop("_cell")
    best = lists.groupBy("block", "part").cogroup(known.groupBy("block", "part")).applyInArrow(
        lambda mine, others: _best_of_block(mine, others, k), PAIR)
    return _closest(best, "film_id", k).checkpoint()


def co_rented_films(rentals: DataFrame, k: int = 5, heavy: int | None = None) -> DataFrame:
    """``film_id, rank, similar_film_id, shared_renters, relevance`` from ``film_id, customer_id`` rows.

    Repeated rows count once. Films without a shared renter have no rows.
    """
    renters = rentals.where("customer_id is not null").select("film_id", "customer_id").distinct()
    if heavy is None:
        renters = renters.checkpoint()
        heavy = max(HEAVY, renters.select("film_id").distinct().count() // 4)
    sizes = renters.groupBy("customer_id").agg((F.count(F.lit(1)) > heavy).alias("is_heavy"))
    renters = renters.join(sizes, "customer_id").checkpoint()
    films = renters.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("renters"), F.sort_array(F.collect_set(F.when(F.col("is_heavy"), F.col("customer_id")))).alias("heavies")).checkpoint()

    one = films.select("film_id", F.col("renters").alias("_a"))
    through_light = _through_light(renters.where("not is_heavy"), films, k)

    fewest = Window.partitionBy("heavies").orderBy("renters", "film_id")
    offered = films.where(F.size("heavies") > 0).withColumn("_r", F.row_number().over(fewest)).where(F.col("_r") <= k + 1).select(
        F.col("film_id").alias("similar_film_id"), "renters", F.col("heavies").alias("_g"), F.explode("heavies").alias("customer_id"))
    # Only sets of films whose k-th match leaves room for one through heavy customers alone.
    kth = through_light.where(F.col("rank") == k).select("film_id", (F.col("shared") * F.col("shared") / F.col("renters")).alias("floor"))
    asking = films.join(kth, "film_id", "left").where(
        (F.size("heavies") > 0) & (F.coalesce("floor", F.lit(0.0)) <= F.size("heavies"))).select("film_id", "heavies")
    sets = asking.select("heavies").distinct().withColumn("customer_id", F.explode("heavies"))
    by_set = sets.join(offered, "customer_id").select("heavies", "similar_film_id", "renters", _shared_heavy("heavies", "_g").alias("shared")).distinct()

    # Pairs known both ways may lack their light renters in one of them, never in the better one.
    both = through_light.select("film_id", "similar_film_id", "shared", "renters").unionByName(
        asking.join(_closest(by_set, "heavies", k + 1).drop("rank"), "heavies").where("film_id != similar_film_id").drop("heavies")).groupBy(
        "film_id", "similar_film_id", "renters").agg(F.max("shared").alias("shared"))
    return _closest(both, "film_id", k).join(one, "film_id").select(
        "film_id", F.col("rank").cast("int").alias("rank"), "similar_film_id", F.col("shared").alias("shared_renters"),
        (F.col("shared") / F.sqrt(F.col("_a").cast("double") * F.col("renters"))).alias("relevance"))
