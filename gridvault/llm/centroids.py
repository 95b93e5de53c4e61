"""Centroid clustering of whole-numbered vectors over dictionaries of their parts.

Short blocks of dimensions take few distinct values. The vectors of a chunk are therefore stored, without
loss, as codes into one dictionary per block. A round computes the distance of every dictionary entry to
every centroid once; the distance of a vector is the sum of those of its codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridvault.llm.staging import Stage

#: Vectors that share dictionaries (at most twice as many, so that codes take 16 bits), and dimensions of a block.
CHUNK, WIDTH = 32_768, 2
#: Whole numbers below this bound keep squared distances of 64 dimensions inside 64 bits.
LARGEST = 2**27


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, of the vectors that can be clustered."""
    x = F.col("embedding")
    sound = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) * scale < LARGEST, F.lit(False)))
    return vectors.filter((F.size(x) == dims) & sound) \
                  .select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def encode(rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes (one column per block) and the dictionary of each block of ``rows``."""
    found = [np.unique(rows[:, at:at + WIDTH], axis=0, return_inverse=True) for at in range(0, rows.shape[1], WIDTH)]
    return np.stack([codes.reshape(-1) for _, codes in found], axis=1).astype("<u2"), [entries for entries, _ in found]


def nearest(codes: np.ndarray, entries: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (ties: the smaller number) and the squared distance to it."""
    total = np.zeros((len(codes), len(centroids)), np.int64)
    for block, table in enumerate(entries):
        centre = centroids[:, block * WIDTH:(block + 1) * WIDTH]
        total += ((table[:, None, :] - centre) ** 2).sum(2)[codes[:, block]]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(codes)), cluster]


def _encoded(vectors: DataFrame, dims: int) -> DataFrame:
    """One row per chunk of at most ``CHUNK`` vectors: ``ids``, ``codes``, and the dictionaries one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for part in (batch.slice(at, CHUNK) for batch in batches for at in range(0, batch.num_rows, CHUNK)):
            held.append(part)
            if sum(b.num_rows for b in held) >= CHUNK:
                yield chunk(held)
                held = []
        if held:
            yield chunk(held)

    def chunk(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        flat = np.concatenate([part.flatten().to_numpy() for part in table["v"].chunks])
        codes, entries = encode(flat.reshape(-1, dims))
        ids = pa.array([table["vec_id"].to_pylist()], pa.list_(table.schema.field("vec_id").type))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([codes.tobytes()]), pa.array([np.concatenate(entries).astype("<i8").tobytes()]),
             pa.array([list(map(len, entries))], pa.list_(pa.int32()))], ["ids", "codes", "entries", "sizes"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"ids array<{kind}>, codes binary, entries binary, sizes array<int>")


def _map_chunks(chunks: DataFrame, centroids: np.ndarray, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Rows that ``start()(ids, codes, entries, cluster, distance)`` gives for each chunk; called with None at the end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch.column("sizes")[i].values.to_numpy()
                codes = np.frombuffer(batch.column("codes")[i].as_buffer(), "<u2").reshape(-1, len(sizes))
                entries = np.frombuffer(batch.column("entries")[i].as_buffer(), "<i8").reshape(-1, WIDTH)
                entries = np.split(entries, np.cumsum(sizes)[:-1])
                yield from each(batch.column("ids")[i].values, codes, entries, *nearest(codes, entries, centroids))
        yield from each(None, None, None, None, None)

    return chunks.mapInArrow(run, schema)


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the rounded-down mean of their vectors; those without vectors stay."""
    k, dims = centroids.shape

    def start() -> Callable:
        sums, count = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)

        def each(ids, codes, entries, cluster, distance) -> Iterator[pa.RecordBatch]:
            if ids is None:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    np.repeat(np.arange(k), dims), np.tile(np.arange(dims), k), sums.ravel(), np.repeat(count, dims))],
                    ["cluster", "dim", "total", "n"])
                return
            count[:] += np.bincount(cluster, minlength=k)
            for block, table in enumerate(entries):
                often = np.bincount(cluster * len(table) + codes[:, block], minlength=k * len(table)).reshape(k, -1)
                sums[:, block * WIDTH:(block + 1) * WIDTH] += often @ table

        return each

    rows = _map_chunks(chunks, centroids, start, "cluster bigint, dim bigint, total bigint, n bigint")
    out = centroids.copy()
    for r in rows.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        if r.n:
            out[r.cluster, r.dim] = int(r.total) // r.n
    return out


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector of ``vectors`` (``vec_id``, ``embedding``) to one of ``k`` centroids.

    Vectors are clustered as whole numbers, their components times ``scale`` rounded down. The first centroids are
    the vectors with the smallest SHA-256 of ``seed:vec_id``; each round moves every centroid to the rounded-down
    mean of its vectors. Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the final centroid),
    ``cluster_inertia`` and ``inertia`` (its sum over the cluster and over all) and ``centroid_sha256``.

    Left out are vectors that are null, have other than ``dims`` components, or hold a component that is null, not
    finite, or at least 2**27 / ``scale`` in size. Repeated rows and ids each get a result; a null ``vec_id`` counts
    as an empty text in the hash. With fewer vectors than ``k`` there are fewer centroids; an empty table gives an
    empty result. Extra columns are ignored. The driver holds the centroids, at most ``k`` times ``dims`` numbers.
    """
    if dims % WIDTH:
        raise ValueError(f"dims must be a multiple of {WIDTH}")
    stage, whole = Stage(vectors.sparkSession), whole_vectors(vectors, dims, scale)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = whole.orderBy(F.sha2(name, 256), "v").limit(k).collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(-1, dims)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    chunks = stage.keep(_encoded(whole, dims))
    for _ in range(rounds):
        centroids = _moved(chunks, centroids)

    def start() -> Callable:
        def each(ids, codes, entries, cluster, distance) -> Iterator[pa.RecordBatch]:
            if ids is not None:
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])
        return each

    found = stage.keep(_map_chunks(chunks, centroids, start, f"vec_id {kind}, cluster int, distance bigint"))
    sums = {r.cluster: int(r.total) for r in
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in sums.items()]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
