"""Graph jobs against plain-Python versions on a made-up graph."""

import numpy as np

from reelrank.operators.graph import connected_components, pagerank


def test_components_and_pagerank(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 1), (9, 8)]
    vertices = spark.createDataFrame([(i,) for i in range(1, 11)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["id"]: (r["component_id"], r["component_size"]) for r in connected_components(vertices, e).collect()}
    assert got[3] == (1, 4) and got[7] == (1, 4) and got[5] == (4, 2)
    assert got[8] == (8, 2) and got[6] == (6, 1) and got[10] == (10, 1)

    n = 10
    m = np.zeros((n, n))
    outdeg = {}
    for s, d in edges:
        outdeg[s] = outdeg.get(s, 0) + 1
    for s, d in edges:
        m[d - 1, s - 1] += 1.0 / outdeg[s]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[i] for i in range(n) if (i + 1) not in outdeg)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    scores = {row["id"]: row["score"] for row in pagerank(vertices, e).collect()}
    assert max(abs(scores[i + 1] - r[i]) for i in range(n)) < 1e-8
    assert abs(sum(scores.values()) - 1.0) < 1e-9
