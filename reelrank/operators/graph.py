"""Graph algorithms over the neighbour graph, as iterated DataFrame joins.

Each round is a distributed job; intermediate edge and rank tables are
checkpointed to the cluster's checkpoint folder so lineage stays short and
a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``id, component_id, component_size``; component_id is the smallest id in it.

    Alternates the large-star and small-star rounds of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014), which converge in
    a logarithmic number of rounds; every round is two grouped aggregations
    and two joins, so no vertex's neighbourhood is gathered in one place.
    """
    e = _undirected(edges).checkpoint()
    for _ in range(max_rounds):
        sym = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
            e.select(F.col("v").alias("a"), F.col("u").alias("b")))
        # Large star: link every larger neighbour of a to a's smallest neighbour.
        m = sym.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = sym.where(F.col("b") > F.col("a")).join(m, "a").select(
            F.col("b").alias("src"), F.col("m").alias("dst"))
        e1 = _undirected(large)
        # Small star: link a node and its smaller neighbours to the smallest of them.
        m2 = e1.groupBy("v").agg(F.min("u").alias("m"))
        small = e1.join(m2, "v").select(F.col("u").alias("src"), F.col("m").alias("dst")).unionByName(
            m2.select(F.col("v").alias("src"), F.col("m").alias("dst")))
        e2 = _undirected(small).checkpoint()
        changed = e2.exceptAll(e).limit(1).count() + e.exceptAll(e2).limit(1).count()
        e = e2
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Stars now: each edge joins a component's smallest id to a member.
    labels = e.groupBy("v").agg(F.min("u").alias("component_id")).select(
        F.col("v").alias("id"), "component_id")
    out = vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id"))
    sizes = out.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component_id").select("id", "component_id", "component_size")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500, checkpoint_every: int = 5) -> DataFrame:
    """``id, score``: PageRank with uniform teleport; dangling mass spread evenly.

    Iterates until the L1 change falls below ``tol``. Each iteration is one
    join of the rank vector with the edges and one aggregation; the only
    value brought back is the (change, dangling mass) pair.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("score"))
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = vertices.select("id").join(
        degree.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("deg", F.lit(0)).alias("deg")).checkpoint()
    ranks = nodes.select("id", "deg", F.lit(1.0 / n).alias("score"))
    dangling = ranks.where(F.col("deg") == 0).agg(F.coalesce(F.sum("score"), F.lit(0.0))).collect()[0][0]
    for i in range(max_iter):
        contrib = (
            edges.join(ranks.where(F.col("deg") > 0).select(F.col("id").alias("src"), "deg", "score"), "src")
            .groupBy("dst").agg(F.sum(F.col("score") / F.col("deg")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("id", "deg", F.col("score").alias("old")).join(
            contrib.withColumnRenamed("dst", "id"), "id", "left"
        ).select("id", "deg", "old",
                 (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("score"))
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.cache()
        stats = new.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("score"))), F.lit(0.0)).alias("dangling"),
        ).collect()[0]
        ranks = new.select("id", "deg", "score")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    return ranks.select("id", "score")
