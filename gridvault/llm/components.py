"""Connected components of a link table, and the local reduction of pairs found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridvault.llm.staging import Stage


def components(stage: Stage, links: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has two bigint columns ``a`` and ``b``. Alternating star contraction: each round hangs
    the larger neighbours of every node on its smallest neighbour, then the smaller ones, until every
    node points at the smallest node of its component. The smallest neighbours are staged before the
    join back, so that a node with very many links is split over tasks. Loops and null ends are
    ignored; an empty table gives an empty result.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = stage.keep(links.filter("a <> b").select(a.alias("a"), b.alias("b")).distinct())
    mark = _digest(edges)
    while mark[0]:
        both = edges.union(edges.select("b", "a"))
        least = stage.keep(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = stage.keep(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                               .filter("a <> b").distinct())
        least2 = stage.keep(large.groupBy("a").agg(F.min("b").alias("m")))
        joined = large.join(least2, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = stage.keep(joined.union(least2.select("a", F.col("m").alias("b"))).distinct())
        stage.drop(edges, least, large, least2)
        edges, before, mark = small, mark, _digest(small)
        if before == mark:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


class Forest:
    """Smallest-label components of the pairs seen so far among ``n`` local items."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        """Join the items ``x[i]`` and ``y[i]``."""
        label = self.label
        while True:
            p, q = label[x], label[y]
            if not (differ := p != q).any():
                return
            x, y, p, q = x[differ], y[differ], p[differ], q[differ]
            np.minimum.at(label, np.maximum(p, q), np.minimum(p, q))
            while (up := label[label]).tobytes() != label.tobytes():
                label[:] = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from every item to the smallest item of its component, without loops."""
        at = np.flatnonzero(self.label != np.arange(len(self.label)))
        return at, self.label[at]
