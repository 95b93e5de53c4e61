"""Centroid clustering against plain arithmetic on made-up vectors."""

import hashlib
import math

import numpy as np

from gridvault.llm.centroids import cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, v int, ids int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "c", 2, 3) for i, v in rows], SCHEMA)


def expected(rows, k, rounds, dims):
    rows = [(i, [math.floor(64 * x) for x in np.array(v, np.float32).tolist()]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def assigned():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in rows]
        return [(min(range(len(d)), key=d.__getitem__), min(d)) for d in apart]

    for _ in range(rounds):
        found = assigned()
        for c in range(len(centroids)):
            if own := [v for (_, v), (at, _) in zip(rows, found, strict=True) if at == c]:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assigned()
    return [(i, c, d, sum(e for at, e in found if at == c), sum(e for _, e in found),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for (i, _), (c, d) in zip(rows, found, strict=True)]


def test_clusters_equal_plain_arithmetic(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.3, 8).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(200)]
    rows += [(5, rows[7][1]), (None, rows[9][1]), (600, None), (601, [0.5] * 7), (602, [None] + [0.5] * 7), (603, [math.nan] * 8),
             (604, [math.inf] + [0.0] * 7), (605, []), (606, [-0.0] * 8)]
    by = lambda r: (r[0] is None, r)
    for k in (1, 5):
        for parts in (1, 6):
            found = cluster_vectors(table(spark, rows).repartition(parts), k, dims=8)
            assert sorted(map(tuple, found.collect()), key=by) == sorted(expected(rows, k, 3, 8), key=by)


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 4.0])]
    assert sorted(map(tuple, cluster_vectors(table(spark, rows), dims=2).collect())) == expected(rows, 16, 3, 2)
    assert cluster_vectors(table(spark, []), dims=2).collect() == []
    assert cluster_vectors(table(spark, [(1, None), (2, [1e30, 1.0])]), dims=2).collect() == []
