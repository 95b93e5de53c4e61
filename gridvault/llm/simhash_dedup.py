"""Near-duplicate documents by SimHash: fingerprints that differ in few bits belong together.

A fingerprint is cut into one segment more than bits may differ, so two that belong together agree in a whole segment.
They meet in the cell of that segment's bits. The bit counts of all segments are a point, and two fingerprints differ in at
least as many bits as their points lie apart (Manhattan distance). So inside a cell only near points are joined, and
then verified bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridvault.llm.batches import map_texts
from gridvault.llm.components import Forest, components
from gridvault.llm.staging import Stage

#: Rows of a block of a large cell; grows with the table so that the number of blocks doesn't.
LEAST_BLOCK, MOST_BLOCKS, MOST_BLOCK = 20_000, 40, 1_000_000
#: Rows of small cells that are compared in one call, and pairs that it holds at once.
BUNDLE, PAIRS = 200_000, 2_000_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a whole text as an unsigned 64-bit number; 0 for a text without words.

    A bit is set if more than half of the shingles' XXH64 values (seed 42) have it set. Words are split
    at ASCII white space, A-Z are lower-cased, and a text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - k] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts, ends[k - 1:].tolist(), strict=True)),
                         np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at: at + 65_536].astype("<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed bigint) of every row."""
    def fingerprints() -> Callable[[list[str | None]], list]:
        return lambda texts: [np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64)]

    return map_texts(docs, fingerprints, "fp bigint")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and end of ``max_bits`` + 1 segments of nearly equal length."""
    return list(itertools.pairwise(64 * i // (max_bits + 1) for i in range(max_bits + 2)))


def bit_counts(fp: np.ndarray, max_bits: int) -> np.ndarray:
    """The point of each fingerprint: one row per segment with the number of bits set there."""
    return np.stack([np.bitwise_count(fp << np.uint64(64 - end) >> np.uint64(64 - end + start)) for start, end in _segments(max_bits)])


def _cells(max_bits: int) -> Column:
    """A cell for each segment of column ``fp``, told by the segment's place and bits."""
    return F.array(*[F.xxhash64(F.lit(i), F.shiftrightunsigned(F.shiftleft("fp", 64 - end), 64 - end + start))
                     for i, (start, end) in enumerate(_segments(max_bits))])


def candidates(cell: np.ndarray, points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of pairs in the same cell whose points lie at most ``max_bits`` apart (Manhattan distance).

    Rows are swept in order of cell and of the sum of their coordinates, which differs no more than the points do; so the
    possible partners of a row are the next ones. About ``PAIRS`` of them are looked at together.
    """
    total = points.sum(0, dtype=np.int64)
    order = np.lexsort((total, cell))
    cell, points = cell[order], points[:, order].astype(np.int8)
    at = np.cumsum(np.concatenate(([0], cell[1:] != cell[:-1]))) * 256 + total[order]
    partners = np.searchsorted(at, at + max_bits, "right") - np.arange(len(at)) - 1
    upto = np.cumsum(partners)
    start = 0
    while start < len(at):
        done = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, done + PAIRS, "right")))
        of = partners[start:end]
        x = np.repeat(np.arange(start, end), of)
        y = x + 1 + np.arange(len(x)) - np.repeat(upto[start:end] - of - done, of)
        close = sum(np.abs(p[x] - p[y]) for p in points) <= max_bits
        yield order[x[close]], order[y[close]]
        start = end


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per distinct ``fp`` and a bigint ``node``. Small cells are compared in bundles. A cell above the size of a
    block is split, and every two of its blocks meet in a task. Of the pairs that a task finds, only a spanning forest is returned.
    """
    rows = prints.count()
    block, bundles = min(max(LEAST_BLOCK, rows // MOST_BLOCKS), MOST_BLOCK), 1 + rows * (max_bits + 1) // BUNDLE
    entries = prints.select("fp", "node", F.explode(_cells(max_bits)).alias("cell"))
    # There are at most (max_bits + 1) * MOST_BLOCKS such cells, and more only beyond MOST_BLOCKS * MOST_BLOCK rows.
    large = F.broadcast(entries.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block)
                               .select("cell", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)
    meets = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j")))).otherwise(
        F.transform(others, lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))))
    placed = entries.join(large, "cell", "left").select(
        "fp", "node", "cell", F.when(F.col("blocks").isNull(), F.pmod("cell", F.lit(bundles))).otherwise(F.col("cell")).alias("bundle"),
        F.explode(meets).alias("meet")).select("bundle", "meet.i", "meet.j", "cell", "fp", "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        fp, cell, node = rows["fp"].to_numpy().view(np.uint64), rows["cell"].to_numpy(), rows["node"].to_numpy()
        # a fingerprint stands in several cells of a bundle; all of them share one place in the forest
        _, first, place = np.unique(fp, return_index=True, return_inverse=True)
        forest = Forest(len(first))
        for x, y in candidates(cell, bit_counts(fp, max_bits), max_bits):
            near = np.bitwise_count(fp[x] ^ fp[y]) <= max_bits
            forest.add(place[x[near]], place[y[near]])
        x, y = forest.links()
        return pd.DataFrame({"a": node[first[x]], "b": node[first[y]]})

    return placed.groupBy("bundle", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Texts that are null or have no word share the fingerprint
    zero and are linked like any other. Repeated rows each get a result; rows whose ``doc_id`` is null are
    grouped only with rows of the same fingerprint. Extra columns are ignored.
    """
    stage = Stage(docs.sparkSession)
    rows = stage.keep(with_fingerprint(docs, shingle))
    prints = stage.keep(rows.groupBy("fp").agg(F.min("doc_id").alias("node")))
    groups = components(stage, near_links(prints.filter("node is not null"), max_bits))
    found = stage.keep(prints.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")))
    return rows.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
