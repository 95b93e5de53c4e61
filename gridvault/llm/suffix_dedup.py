"""Removal of long repeated byte strings with suffix arrays.

A string of ``LENGTH`` bytes is removed where it also starts in an earlier document. Shards of text can't be compared
pairwise, so every string is filed under the smallest hash of its 16-byte pieces, which equal strings
share. Neighbouring strings mostly share it too and travel as one stretch of text. First only the hashes meet, which
tells each shard which of its stretches can occur elsewhere; most can't, and their text stays where it is. Of equal stretches a
shard sends only those of its earliest document and settles the others itself, so that of a passage which very many documents
share only the ends, where it meets other text, come from each of them. They go to buckets of that hash by binary search among the borders. Of the stretches that meet in a bucket, those that
an earlier document has as a whole are settled at once, and a suffix array with common prefixes compares
the rest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridvault.llm.staging import find_library

LENGTH = 50
PIECE, PACKED_BYTES = 16, 8
SPAN = LENGTH - PIECE + 1
#: Text bytes of one shard, of which one bucket compares the stretches, and of which one task compares the hashes; and
#: text bytes that are cut into stretches at once.
SHARD_BYTES, BUCKET_BYTES, HASHES_BYTES, CUT_BYTES = 8_000_000, 8_000_000, 64_000_000, 4_000_000


def packed(text: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one big-endian number."""
    two = text[:-1].astype(np.uint64) << np.uint64(8) | text[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return four[:-4] << np.uint64(32) | four[4:]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def stretches(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the strings of concatenated texts into stretches: hash, first byte and size of each.

    ``starts`` holds the first byte of every text and the end of the last one. A stretch has at most ``SPAN`` strings.
    """
    n = len(text) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = packed(text)
    least, width = mixed(mixed(eight[:-PACKED_BYTES]) ^ eight[PACKED_BYTES:]), 1
    while width < SPAN:
        step = min(width, SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.ones(n, bool)
    for end in starts[1:].tolist():
        inside[max(0, end - LENGTH + 1): end] = False
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    since = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    new |= since % SPAN == 0
    first = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new | ~inside), n)
    end = last[np.searchsorted(last, first, "right")]
    return mixed(least[first]), first, end - first + LENGTH - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All suffixes in order, by Larsson-Sadakane refinement.

    Ranks of the first eight bytes are refined by the rank that many bytes further on, doubling each time;
    only suffixes that still share a rank are sorted again.
    """
    n = len(text)
    key = packed(np.concatenate((text, np.zeros(PACKED_BYTES - 1, np.uint8))))
    order = np.argsort(key)
    key = key[order]
    rank, h = np.empty(n, np.int64), PACKED_BYTES
    new = np.append(True, key[1:] != key[:-1])
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    while not new.all():
        single = new & np.append(new[1:], True)
        at = np.flatnonzero(~single)
        suffix = order[at]
        beyond = suffix + h
        key = rank[suffix] * (n + 1) + np.where(beyond < n, rank[np.minimum(beyond, n - 1)] + 1, 0)
        again = np.argsort(key)
        order[at], key = suffix[again], key[again]
        new[at] = np.append(True, key[1:] != key[:-1])
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, lane: int = 256) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one before it in ``order``, by Kasai's algorithm.

    Going on by one byte in the text loses at most one shared byte. Stretches of ``lane`` positions are
    walked side by side.
    """
    n = len(text)
    padded = np.concatenate((text.astype(np.int16), np.full(most + 1, -1, np.int16)))
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    shared = np.zeros(n, np.int64)
    at = np.arange(0, n, lane)
    ends, length = np.minimum(at + lane, n), np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        mine, theirs = padded[at + length], padded[other + length]
        on = (other >= 0) & (length < most) & (mine == theirs) & (mine >= 0)
        length[other < 0] = 0
        done = ~on
        shared[at[done]] = length[done]
        length += np.where(on, 1, -1)
        np.maximum(length, 0, out=length)
        at = at + done
        if (left := at < ends).all():
            continue
        at, ends, length = at[left], ends[left], length[left]
    return shared[order]


def seen_earlier(text: np.ndarray, first: np.ndarray, size: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Mark the strings (by first byte) of stretches of ``doc`` that also lie in a stretch of a smaller ``doc``."""
    order = suffix_array(text)
    new = common_prefixes(text, order, LENGTH) < LENGTH
    owner = np.repeat(np.arange(len(size)), size)
    whole = np.arange(len(text)) - first[owner] <= size[owner] - LENGTH
    doc_of = np.where(whole, doc[owner], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(doc_of[order], np.flatnonzero(new))
    found = np.empty(len(text), bool)
    found[order] = least[np.cumsum(new) - 1] < doc_of[order]
    return found & whole


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last position of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return edge[::2], edge[1::2]


def contents(key: np.ndarray, first: np.ndarray, size: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A hash of the whole text of each stretch."""
    wide = -(-(SPAN + LENGTH) // 8) * 8
    view = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(wide, np.uint8))), wide)
    body = mixed(key.astype(np.uint64) ^ size.astype(np.uint64))
    for at in range(0, len(body), 100_000):
        part = slice(at, at + 100_000)
        cells = (view[first[part]] * (np.arange(wide) < size[part][:, None])).view(np.uint64)
        for k in range(wide // 8):
            body[part] = mixed(body[part] ^ cells[:, k])
    return body


def earlier_spans(key: np.ndarray, doc: np.ndarray, size: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the stretches of a bucket: row, first byte and end (within the stretch) of what is to be removed."""
    first = np.cumsum(size) - size
    order = np.argsort(key, kind="stable")
    group = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    docs = doc[order]
    several = np.minimum.reduceat(docs, group) < np.maximum.reduceat(docs, group)
    rows = order[np.repeat(several, np.diff(np.append(group, len(order))))]
    if not len(rows):
        return rows, rows, rows
    body = contents(key[rows], first[rows], size[rows], text)
    order = np.lexsort((doc[rows], body, key[rows]))
    rows, body = rows[order], body[order]
    new = np.append(True, (body[1:] != body[:-1]) | (key[rows][1:] != key[rows][:-1]))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]  # the earliest document with the same stretch
    later = doc[rows] > doc[rows[head]]
    out = [(rows[later], np.zeros(later.sum(), np.int64), size[rows[later]])]
    heads = rows[new]
    alone = np.append(True, key[heads][1:] != key[heads][:-1])
    alone &= np.append(alone[1:], True)
    open_ = heads[~alone]
    if len(open_):
        sizes = size[open_]
        starts = np.cumsum(sizes) - sizes
        taken = np.repeat(first[open_] - starts, sizes) + np.arange(sizes.sum())
        found = seen_earlier(text[taken], starts, sizes, doc[open_])
        a, b = runs(found)  # a stretch ends with strings that don't fit, so no run goes on into the next
        owner = np.searchsorted(starts, a, "right") - 1
        spans = {}
        for o, i, j in zip(open_[owner].tolist(), (a - starts[owner]).tolist(), (b - starts[owner] + LENGTH - 1).tolist(), strict=True):
            spans.setdefault(o, []).append((i, j))
        same = np.flatnonzero(~later)
        same = same[np.isin(rows[head[same]], np.fromiter(spans, np.int64, len(spans)))]
        each = [(r, i, j) for r, h in zip(rows[same].tolist(), rows[head[same]].tolist(), strict=True) for i, j in spans[h]]
        if each:
            out.append(tuple(np.array(each, np.int64).T))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def borders(buckets: int) -> np.ndarray:
    """The least hash of each bucket but the first."""
    return np.arange(1, buckets, dtype=np.uint64) * np.uint64((2**64 - 1) // buckets)


def short(key: np.ndarray) -> np.ndarray:
    """32 bits that tell the hashes of one bucket apart."""
    return (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """The texts of a shard that have an id, concatenated in the order of their ids, and their stretches.

    The order depends on nothing but the rows, so a shard that is computed again numbers its stretches alike.
    """

    def __init__(self, table: pa.Table):
        table = table.filter(pc.is_valid(table["doc_id"])).sort_by([("doc_id", "ascending"), ("version", "ascending")])
        self.doc, self.version = table["doc_id"].to_numpy().astype(np.int64), table["version"].to_numpy()
        expand = zstandard.ZstdDecompressor().decompress
        texts = [expand(x) for x in table["body"].to_pylist()]
        self.starts = np.cumsum([0, *map(len, texts)])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        parts = [stretches(self.text[:0], self.starts[:1])]
        for low in range(0, max(len(self.text) - LENGTH + 1, 0), CUT_BYTES):
            high = min(low + CUT_BYTES + LENGTH - 1, len(self.text))
            ends = self.starts[(self.starts > low) & (self.starts < high)]
            key, first, size = stretches(self.text[low:high], np.concatenate(([0], ends - low, [high - low])))
            parts.append((key, first + low, size))
        self.key, self.first, self.size = (np.concatenate(x) for x in zip(*parts, strict=True))

    def later_copies(self, among: np.ndarray) -> np.ndarray:
        """Mark the stretches of ``among`` whose whole text is also a stretch of an earlier document of the shard."""
        later = np.zeros(len(self.key), bool)
        if len(among):
            doc = self.doc[np.searchsorted(self.starts, self.first[among], "right") - 1]
            body = contents(self.key[among], self.first[among], self.size[among], self.text)
            order = np.argsort(body, kind="stable")  # stretches stand in the order of their documents
            new = np.append(True, body[order][1:] != body[order][:-1])
            earliest = doc[order][new][np.cumsum(new) - 1]
            later[among[order]] = doc[order] > earliest
        return later


def _hashes(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The different hashes of a shard's stretches, for each bucket."""
    def run(table: pa.Table) -> pa.Table:
        key = np.unique(Shard(table).key)
        cuts = [0, *np.searchsorted(key, borders(buckets)).tolist(), len(key)]
        rows = [(b, short(key[i:j]).tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if i < j]
        return pa.table({"shard": pa.array([table["shard"][0].as_py()] * len(rows), pa.int32()),
                         "bucket": pa.array([b for b, _ in rows], pa.int32()), "hashes": pa.array([h for _, h in rows], pa.binary())})
    return run


def _shared(table: pa.Table) -> pa.Table:
    """One bit for each hash of a bucket: whether several shards have it."""
    each = [np.frombuffer(x, np.uint32) for x in table["hashes"].to_pylist()]
    _, which, times = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
    several = np.split(times[which] > 1, np.cumsum([len(x) for x in each])[:-1])
    return pa.table({"shard": table["shard"], "bucket": table["bucket"],
                     "n": pa.array([len(x) for x in each], pa.int32()), "bits": pa.array([np.packbits(x).tobytes() for x in several], pa.binary())})


def _file(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Pack the stretches of a shard that can occur elsewhere, for each bucket.

    Stretches that an earlier document of the shard has as a whole are settled: they go to a bucket of the shard's own, without text.
    """
    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        rows = []
        if len(table) and len(shared):
            shard, squeeze, number = Shard(table), zstandard.ZstdCompressor(3).compress, table["shard"][0].as_py()

            def pack(bucket: int, which: np.ndarray, text: np.ndarray) -> tuple:
                first, size = shard.first[which], shard.size[which]
                o = np.searchsorted(shard.starts, first, "right") - 1
                return (bucket, number, short(shard.key[which]).tobytes(), *(squeeze(x.tobytes()) for x in (
                    shard.doc[o], shard.version[o], np.diff(first - shard.starts[o], prepend=0), size.astype(np.uint8), text)))

            shared = shared.sort_by("bucket")
            several = np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=n).view(bool) for bits, n in zip(
                shared["bits"].to_pylist(), shared["n"].to_pylist(), strict=True)])
            _, which, times = np.unique(shard.key, return_inverse=True, return_counts=True)
            later = shard.later_copies(np.flatnonzero((times > 1)[which]))
            if later.any():
                rows.append(pack(-1 - number, np.flatnonzero(later), shard.text[:0]))
            times = np.bincount(which[~later], minlength=len(times))
            open_ = np.flatnonzero((several | (times > 1))[which] & ~later)
            bucket = np.searchsorted(borders(buckets), shard.key[open_], "right")
            order = np.argsort(bucket, kind="stable")  # in order of the text, which packs best
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            open_ = open_[order]
            for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if i < j:
                    first, size = shard.first[open_[i:j]], shard.size[open_[i:j]]
                    take = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                    rows.append(pack(b, open_[i:j], shard.text[take]))
        kinds = [pa.int32(), pa.int32()] + [pa.binary()] * len(PACKED)
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["bucket", "shard", *PACKED])
    return run


PACKED = ("key", "doc", "version", "at", "size", "text")


def _compare(table: pa.Table) -> pa.Table:
    expand = zstandard.ZstdDecompressor().decompress
    read = lambda name, kind: np.frombuffer(b"".join(expand(x) for x in table.column(name).to_pylist()), kind)
    keys = table.column("key").to_pylist()
    key, shard = np.frombuffer(b"".join(keys), np.uint32), np.repeat(table["shard"].to_numpy(), [len(k) // 4 for k in keys])
    doc, version, size = read("doc", np.int64), read("version", np.int32), read("size", np.uint8).astype(np.int64)
    at = np.concatenate([np.cumsum(np.frombuffer(expand(x), np.int64)) for x in table.column("at").to_pylist()])
    if table["bucket"][0].as_py() < 0:  # settled by their shard
        row, i, j = np.arange(len(at)), 0, size
    else:
        row, i, j = earlier_spans(key, doc, size, read("text", np.uint8))
    return pa.table({"shard": shard[row], "doc_id": doc[row], "version": version[row], "i": at[row] + i, "j": at[row] + j})


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the way to their shard, each with its version."""
    squeeze = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        version = np.array([zlib.crc32(t) for t in texts], np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("doc_id"), pa.array(version), pa.array(map(squeeze, texts), pa.binary())],
                                         ["shard", "doc_id", "version", "body"])


def _cut(table: pa.Table, spans: pa.Table) -> pa.Table:
    """Cut the spans out of the texts of a shard."""
    expand = zstandard.ZstdDecompressor().decompress
    spans = spans.sort_by([(c, "ascending") for c in ("doc_id", "version", "i", "j")])
    of_text = {}
    for doc, version, i, j in zip(*(spans[c].to_pylist() for c in ("doc_id", "version", "i", "j")), strict=True):
        runs_ = of_text.setdefault((doc, version), [])
        if runs_ and i <= runs_[-1][1]:
            runs_[-1][1] = max(runs_[-1][1], j)
        else:
            runs_.append([i, j])
    rows = []
    for doc, version, body in zip(*(table[c].to_pylist() for c in ("doc_id", "version", "body")), strict=True):
        data, kept, at = expand(body), hashlib.sha256(), 0
        cut = of_text.get((doc, version), ())
        for i, j in cut:
            kept.update(data[at:i])
            at = j
        kept.update(data[at:])
        rows.append((doc, len(data), sum(j - i for i, j in cut), len(cut), kept.hexdigest()))
    kinds = [pa.int64()] * 4 + [pa.string()]
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for every row of ``docs``.

    A byte is removed if a string of ``LENGTH`` bytes around it also starts in a document with a smaller ``doc_id``, judged on
    the input; overlaps count. ``n_spans`` counts the maximal removed runs, and ``kept_sha256`` is the digest of the other bytes. Null is
    an empty text. Rows without ``doc_id`` stay whole and remove nothing elsewhere; rows that repeat one don't
    remove each other's bytes.

    The texts are shuffled to their shards once; all three steps that need them read the same shuffle.
    """
    find_library(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    shards, buckets, hash_buckets = (-(-total // size) or 1 for size in (SHARD_BYTES, BUCKET_BYTES, HASHES_BYTES))
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard")
    texts = docs.select(shard, F.col("doc_id").cast("bigint").alias("doc_id"), "text") \
                .mapInArrow(_squeezed, "shard int, doc_id bigint, version int, body binary").repartition(shards, "shard")
    to_shards = lambda df: df.repartition(shards, "shard").groupBy("shard")
    hashes = texts.groupBy("shard").applyInArrow(_hashes(hash_buckets), "shard int, bucket int, hashes binary")
    shared = hashes.groupBy("bucket").applyInArrow(_shared, "shard int, bucket int, n int, bits binary")
    filed = texts.groupBy("shard").cogroup(to_shards(shared)).applyInArrow(
        _file(buckets), "bucket int, shard int, " + ", ".join(f"{c} binary" for c in PACKED))
    spans = filed.groupBy("bucket").applyInArrow(_compare, "shard int, doc_id bigint, version int, i bigint, j bigint")
    return texts.groupBy("shard").cogroup(to_shards(spans)).applyInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
