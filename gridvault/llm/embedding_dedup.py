"""Near-duplicate vectors by an inverted multi-index.

Vectors are scaled to length one and cut in half, and each half has a codebook of its own. The pairs of
codes form a grid, which grows with the table so that a cell keeps about as many vectors. A vector at home in one
cell can have a partner in another only as far as both halves reach across the borders between their codes, so cells
are visited in order of that distance. Partners planted beside sampled vectors, just similar enough to be linked, tell how
far to go to find the wanted share of them. Candidates are verified by their cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridvault.llm.components import Forest, components
from gridvault.llm.staging import Stage

#: Vectors of a cell compared at once; a larger cell is compared block by block.
BLOCK = 512
#: Vectors of one label that a cell holds on average, and sampled vectors behind each code of a half.
CELL_ROWS, ROWS_PER_CODE = 64, 20
#: Planted pairs, at least, that set how far a vector looks for partners.
PLANTED = 10_000
#: Entries of the index that a task hands over at once.
ENTRIES = 10_000
DIGITS_LOST = 1e-5


def codebook(points: np.ndarray, codes: int, rounds: int = 15) -> np.ndarray:
    """Centres of ``codes`` clusters by Lloyd's algorithm, from centres spread over the rows."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        count = np.bincount(nearest, minlength=len(centres))
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def reach(half: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest code of each row, and its distance to the border of every other code."""
    square = (half**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * half @ centres.T
    own = square.argmin(1)
    between = np.sqrt(((centres[:, None, :] - centres) ** 2).sum(2))[own]
    gap = np.zeros_like(square)
    np.divide(square - square[np.arange(len(half)), own][:, None], 2 * between, out=gap, where=between > 0)
    return own, gap


def search_bound(unit: np.ndarray, books: tuple[np.ndarray, np.ndarray], least_cosine: float, recall: float) -> float:
    """How far to look, so that ``recall`` of the partners at exactly ``least_cosine`` are found; 1 finds all there can be."""
    farthest = 2 - 2 * least_cosine + DIGITS_LOST  # squared distance of unit vectors
    if recall >= 1:
        return farthest
    unit, half = np.repeat(unit, -(-PLANTED // len(unit)), axis=0), books[0].shape[1]
    aside = np.random.default_rng(0).normal(size=unit.shape)
    aside -= (aside * unit).sum(1, keepdims=True) * unit
    aside /= np.maximum(np.sqrt((aside**2).sum(1, keepdims=True)), DIGITS_LOST)
    partner, each = least_cosine * unit + np.sqrt(1 - least_cosine**2) * aside, np.arange(len(unit))
    cost = sum(reach(x, book)[1][each, reach(y, book)[0]] ** 2 for x, y, book in zip(
        (unit[:, :half], unit[:, half:]), (partner[:, :half], partner[:, half:]), books, strict=True))
    return min(farthest, float(np.quantile(cost, recall)) + DIGITS_LOST)


def nearest_cells(left: np.ndarray, right: np.ndarray, bound: float) -> Iterator[tuple[int, int]]:
    """Cells by growing sum of squares of two distances, up to ``bound``: the multi-sequence traversal."""
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    x, y = left[a] ** 2, right[b] ** 2
    heap, seen = [(x[0] + y[0], 0, 0)], {(0, 0)}
    while heap and heap[0][0] <= bound:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for i2, j2 in ((i + 1, j), (i, j + 1)):
            if i2 < len(a) and j2 < len(b) and (i2, j2) not in seen:
                seen.add((i2, j2))
                heapq.heappush(heap, (x[i2] + y[j2], i2, j2))


def embedding_groups(vectors: DataFrame, least_cosine: float = 0.98, recall: float = 0.999,
                     sample_rows: int = 10_000) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked if they have the same label, the same number of components and a cosine of at least ``least_cosine``
    in double precision. Null, empty and zero vectors, those with null or non-finite components and those without
    label or ``vec_id`` have no links. ``component_id`` is the smallest ``vec_id`` reachable, and only that vector is ``kept``. The
    codebooks are fitted on about ``sample_rows`` vectors, and every vector is indexed. ``recall`` is the share of the links at
    exactly ``least_cosine`` that the search aims at; closer ones are found more often, and 1 finds every link.
    Equal vectors are compared once and counted as often as they occur.
    """
    spark, stage = vectors.sparkSession, Stage(vectors.sparkSession)
    number = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) \
        & F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(number, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), number.alias("v"), F.coalesce(usable, F.lit(False)).alias("ok"))
    keyed = stage.keep(rows.withColumn("v", F.when(F.col("ok"), F.transform("v", lambda x: x + F.lit(0.0)))))
    classes = stage.keep(keyed.filter("ok").groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n")))
    books = {}
    per_label = classes.groupBy("label").count()
    count, largest = (x or 0 for x in per_label.agg(F.sum("count"), F.max("count")).first())
    codes = max(1, min(round((largest / CELL_ROWS) ** 0.5), sample_rows // ROWS_PER_CODE))
    draw = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(min(1.0, sample_rows / max(count, 1)) * (1 << 30))
    sample = classes.filter(draw).select("v").limit(2 * sample_rows).collect()
    for length in {len(r["v"]) for r in sample}:
        unit = _unit(np.array([r["v"] for r in sample if len(r["v"]) == length]))
        half = length // 2
        pair = codebook(unit[:, :half], codes), codebook(unit[:, half:], codes)
        books[length] = pair, search_bound(unit, pair, least_cosine, recall)
    shared = spark.sparkContext.broadcast(books)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["v"].map(len)):
                unit, half = _unit(np.stack(part["v"].to_numpy())), length // 2
                one_cell = (np.zeros((1, half)), np.zeros((1, length - half))), 0.0  # for a length that the sample missed
                pair, bound = shared.value.get(length, one_cell)
                (own_a, gap_a), (own_b, gap_b) = (reach(u, c) for u, c in zip((unit[:, :half], unit[:, half:]), pair, strict=True))
                at, cell, home = [], [], []
                for i in range(len(unit)):
                    first = int(own_a[i]) * codes + int(own_b[i])
                    for a, b in nearest_cells(gap_a[i], gap_b[i], bound):
                        if a * codes + b >= first:  # of two cells, the later one sees the pair
                            at.append(i)
                            cell.append(a * codes + b)
                            home.append(a * codes + b == first)
                for k in range(0, len(at), ENTRIES):
                    out = part.iloc[at[k: k + ENTRIES]]
                    yield pd.DataFrame({"label": out["label"], "length": length, "cell": cell[k: k + ENTRIES], "home": home[k: k + ENTRIES],
                                        "node": out["node"], "n": out["n"], "v": out["v"]})

    entries = stage.keep(classes.mapInPandas(place, "label string, length int, cell int, home boolean, node bigint, n bigint, v array<double>"))
    cell = ["label", "length", "cell"]
    blocks = stage.keep(entries.groupBy(*cell).agg(F.ceil(F.count_if("home") / BLOCK).cast("int").alias("homes"),
                                                   F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("all")).filter("homes > 0"))
    placed = entries.join(blocks, cell).withColumn("h", F.xxhash64("node"))
    own = placed.filter("home").select(*cell, F.pmod("h", "homes").alias("i"), F.explode(F.sequence(F.lit(0), F.col("all") - 1)).alias("j"),
                                       F.lit(True).alias("left"), "home", "node", "n", "v")
    others = placed.select(*cell, F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("i"), F.pmod("h", "all").alias("j"),
                           F.lit(False).alias("left"), "home", "node", "n", "v")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["left"]], rows[~rows["left"]]
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64)
        x, y = np.stack(a["v"].to_numpy()), np.stack(b["v"].to_numpy())
        cosine = _unit(x) @ _unit(y).T
        p, q = np.nonzero(cosine >= least_cosine - 1e-9)
        dot, norms = (x[p] * y[q]).sum(1), np.sqrt((x[p] ** 2).sum(1)) * np.sqrt((y[q] ** 2).sum(1))
        ids, others, home = a["node"].to_numpy(), b["node"].to_numpy(), b["home"].to_numpy()
        found = (dot / norms >= least_cosine) & (~home[q] | (ids[p] < others[q]))
        p, q = p[found], q[found]
        forest = Forest(len(x) + len(y))
        forest.add(p, q + len(x))
        node = np.concatenate((ids, others))
        i, j = forest.links()
        links = np.concatenate((np.bincount(p, b["n"].to_numpy()[q], len(x)), np.bincount(q, a["n"].to_numpy()[p], len(y))))
        counted = np.flatnonzero(links)
        # A link has both ends; a count stands at its node alone.
        return pd.DataFrame({"a": np.concatenate((node[i], node[counted])), "b": np.concatenate((node[j], node[counted])),
                             "n": np.concatenate((np.zeros(len(i)), links[counted])).astype(np.int64)})

    found = stage.keep(own.unionByName(others).groupBy(*cell, "i", "j").applyInPandas(compare, "a bigint, b bigint, n bigint"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    groups = components(stage, found.filter("n = 0").select("a", "b"))
    known = stage.keep(classes.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return keyed.join(known, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))
