"""Ranked word search with a K2-treap over the grid of terms and documents.

The index keeps the word counts of chunks of documents. A search turns each chunk into a quadtree over its
terms (rows) and documents (columns): every cell that isn't empty holds the greatest impact inside it. The rows
of an item's terms descend together, best document range first, and a range is left out once the greatest
impacts of all its terms can't reach the best documents found so far.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridvault.llm.staging import Stage, find_library

#: Terms are runs of digits, letters and all characters beyond ASCII; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Text bytes of a chunk (a single longer text makes one of its own), and those split into terms at once.
CHUNK_BYTES, PIECE = 32_000_000, 2_000_000
#: Terms of the items that are searched for together, and document ranges that one step opens.
ASKED_TERMS, OPENED = 100_000, 256

CHILD = np.array([[bin(mask & (1 << q) - 1).count("1") for q in range(4)] for mask in range(16)], np.int32)


def build_index(docs: DataFrame) -> DataFrame:
    """One row per chunk of documents with a term: ids, terms, and how often which term stands in which document.

    ``docs`` has ``doc_id`` and ``text``. Within a chunk, documents are in the order of ``doc_id``, null last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, waiting, vocabulary = [], [], 0, _numbering()
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
            for row, size in enumerate(sizes):
                terms, often = _term_counts(batch.column("text")[row].as_py(), vocabulary) if size else ((), ())
                if len(terms):
                    ids.append(batch.column("doc_id")[row].as_py())
                    counts.append((terms, often))
                    waiting += size
                if waiting >= CHUNK_BYTES:
                    yield chunk(ids, kind, counts, vocabulary)
                    ids, counts, waiting, vocabulary = [], [], 0, _numbering()
        if ids:
            yield chunk(ids, kind, counts, vocabulary)

    def chunk(ids: list, kind: pa.DataType, counts: list, vocabulary: dict) -> pa.RecordBatch:
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] if ids[i] is not None else 0))
        term = np.concatenate([counts[i][0] for i in order])
        often = np.concatenate([counts[i][1] for i in order])
        distinct = np.array([len(counts[i][0]) for i in order], np.int32)
        frequency = np.bincount(term, minlength=len(vocabulary))
        whole = pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([[ids[i] for i in order]], pa.list_(kind)), pa.array([distinct.tolist()], whole),
             pa.array([[w.decode() for w in vocabulary]]), pa.array([frequency.tolist()], whole), pa.array([int(often.sum())]),
             pa.array([_packed(term)]), pa.array([_packed(often)])],
            ["doc_ids", "distinct_terms", "terms", "frequency", "n_terms", "term", "often"])

    find_library(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, distinct_terms array<int>, terms array<string>, "
             "frequency array<int>, n_terms bigint, term binary, often binary")


def _numbering() -> dict:
    """A dictionary that numbers new keys from 0 on."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _term_counts(text: str, vocabulary: dict) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a text by their number in ``vocabulary``, ascending, and how often each occurs."""
    data, at, found = text.encode().translate(TERM_BYTES), 0, []
    while at < len(data):
        end = data.find(b" ", at + PIECE) if at + PIECE < len(data) else -1
        end = len(data) if end < 0 else end
        terms = data[at:end].split()
        found.append(np.fromiter(map(vocabulary.__getitem__, terms), np.int32, len(terms)))
        at = end
    return np.unique(np.concatenate(found), return_counts=True)


def _packed(numbers: np.ndarray) -> bytes:
    """Small whole numbers, compressed byte by byte of their places."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.tobytes(), "<u4").astype(np.int64)


def _apart(numbers: np.ndarray) -> np.ndarray:
    """Numbers below 2**31 with a zero bit between all of their bits."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        numbers = (numbers | numbers << shift) & mask
    return numbers


class Treap:
    """Greatest impacts of the cells of a grid, from the whole grid down to single entries, without empty cells.

    The cells of all levels stand in one array, each level in the order of its quadrants; the last, empty cell stands
    for all that are absent.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.height = max(int(max(row.max(), column.max())).bit_length(), 1)
        key = _apart(row) << 1 | _apart(column)
        order = np.argsort(key)
        key, top = key[order], [impact[order]]
        first, mask = [np.zeros(len(key), np.int64)], [np.zeros(len(key), np.int8)]
        for _ in range(self.height):
            start = np.flatnonzero(np.diff(key >> 2, prepend=-1))
            mask.append(np.bitwise_or.reduceat(1 << (key & 3), start).astype(np.int8))
            top.append(np.maximum.reduceat(top[-1], start))
            first.append(start)
            key = key[start] >> 2
        below = 0
        for i in range(self.height, 0, -1):
            below += len(top[i])
            first[i] = first[i] + below
        self.top, self.first, self.mask = (np.concatenate([*x[::-1], x[0][:1] * 0]) for x in (top, first, mask))

    def best(self, rows: np.ndarray, weights: np.ndarray, most: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` columns with the greatest weighted sums over ``rows``, and the sums; equal sums by column.

        Columns below ``floor``, or whose sum is 0, are left out.
        """
        none = len(self.top) - 1
        cells, level, start = np.zeros((1, len(rows)), np.int64), np.array([self.height]), np.array([0])
        bound = (self.top[cells] * weights).sum(1)
        column, score, least, last = np.zeros(0, np.int64), np.zeros(0, np.int64), max(floor, 1), np.iinfo(np.int64).max
        while len(bound):
            chosen = np.ones(len(bound), bool)
            if len(bound) > OPENED:
                chosen[np.argpartition(bound, -OPENED)[:-OPENED]] = False
            up, down = cells[chosen], level[chosen] - 1
            mask, first, bit = self.mask[up], self.first[up], rows >> down[:, None] & 1
            parts = [(cells[~chosen], level[~chosen], start[~chosen], bound[~chosen])]
            for half in (0, 1):
                quadrant = 2 * bit + half
                child = np.where(mask >> quadrant & 1, first + CHILD[mask, quadrant], none)
                parts.append((child, down, 2 * start[chosen] + half, (self.top[child] * weights).sum(1)))
            cells, level, start, bound = (np.concatenate(x) for x in zip(*parts, strict=True))
            done = (level == 0) & (bound >= least)
            if done.any():
                column, score = np.concatenate([column, start[done]]), np.concatenate([score, bound[done]])
                order = np.lexsort((column, -score))[:most]
                column, score = column[order], score[order]
                if len(column) == most:
                    least, last = score[-1], column[-1]
            open_ = (level > 0) & ((bound > least) | (bound == least) & (start << level < last))
            cells, level, start, bound = cells[open_], level[open_], start[open_], bound[open_]
        return column, score


def _search(index: DataFrame, asked: list, id_type: DataType, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """``item_id``, ``doc_id``, ``score`` of the best documents of each chunk for each of the ``asked`` items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = [0] * len(asked)
        wanted = pa.array(sorted({t for _, terms, _ in asked for t in terms}), pa.string())
        of = [(pc.index_in(pa.array(terms, pa.string()), wanted).to_numpy(), np.array(weights, np.int64)) for _, terms, weights in asked]
        for batch in batches:
            for i in range(batch.num_rows):
                place = pc.index_in(batch.column("terms")[i].values, wanted)
                found = search(batch.slice(i, 1), pc.fill_null(place, -1).to_numpy(), len(wanted), of, floor)
                if found is not None:
                    yield found

    def search(chunk: pa.RecordBatch, place: np.ndarray, n: int, of: list, floor: list[int]) -> pa.RecordBatch | None:
        term, often = (_unpacked(chunk.column(c)[0].as_py()) for c in ("term", "often"))
        distinct = chunk.column("distinct_terms")[0].values.to_numpy()
        column = np.repeat(np.arange(len(distinct)), distinct)
        length = 50 + 50 * np.add.reduceat(often, np.cumsum(distinct) - distinct) * n_docs // n_terms
        row = place[term]
        here = row >= 0
        if not here.any():
            return None
        row, column, often = row[here], column[here], often[here]
        dense = np.full(n, -1)
        dense[np.unique(row)] = np.arange(len(np.unique(row)))
        treap = Treap(dense[row], column, 1_000_000_000 * often // (1000 * often + 20 * length[column]))
        numbers, columns, scores = [], [], []
        for i, (terms, weights) in enumerate(of):
            rows = dense[terms]
            column, score = treap.best(rows[rows >= 0], weights[rows >= 0], most, floor[i])
            if len(column) == most:
                floor[i] = max(floor[i], int(score[-1]))
            numbers.append(np.full(len(column), i))
            columns.append(column)
            scores.append(score)
        docs = chunk.column("doc_ids")[0].values.take(pa.array(np.concatenate(columns)))
        return pa.RecordBatch.from_arrays([items.take(pa.array(np.concatenate(numbers))), docs, pa.array(np.concatenate(scores))],
                                          ["item_id", "doc_id", "score"])

    items = pa.array([i for i, _, _ in asked], to_arrow_type(id_type))
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(run, f"item_id {id_type.simpleString()}, doc_id {kind}, score bigint")


def _ranked(found: DataFrame, most: int, *by: str) -> DataFrame:
    """The ``most`` best rows of each group, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def search_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A document's score sums, over the
    item's distinct terms, a term's weight (greater for terms in fewer documents) times its impact (greater the more
    often it occurs, less in documents of many terms), in whole numbers. Documents with score 0 are left out; equal
    scores are ranked by ``doc_id``, null last. Items are searched for in blocks of a bounded number of terms.

    Texts that are null or have no term match nothing. Repeated documents are ranked one by one; texts under one
    ``item_id``, null included, count as one item. Extra columns are ignored.
    """
    stage = Stage(docs.sparkSession)
    index = stage.keep(build_index(docs))
    n_docs, n_terms = index.agg(F.sum(F.size("doc_ids")), F.sum("n_terms")).first()
    n_docs = n_docs or 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct()
    frequency = index.select(F.inline(F.arrays_zip("terms", "frequency"))) \
                     .join(terms.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi") \
                     .groupBy(F.col("terms").alias("term")).agg(F.sum("frequency").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    asked = stage.keep(terms.join(frequency.select("term", weight.alias("weight")), "term").filter("weight > 0"))
    blocks = max(1, -(-asked.count() // ASKED_TERMS))
    asked = asked.groupBy("item_id").agg(F.collect_list("term"), F.collect_list("weight"))
    kind, found = items.schema["item_id"].dataType, []
    for block in range(blocks):
        some = [tuple(r) for r in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        best = stage.keep(_search(index, some, kind, n_docs, n_terms, most).withColumn("part", F.spark_partition_id() % 64))
        found.append(_ranked(_ranked(best, most, "item_id", "part"), most, "item_id").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
