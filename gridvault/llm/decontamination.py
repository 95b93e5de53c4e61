"""Benchmark passages inside training documents, found by winnowing.

Of every run of consecutive word sequences, the one with the smallest hash is kept as a fingerprint. A passage
of ``span`` words is such a run, so equal passages keep equal fingerprints wherever they stand. Documents and
benchmark items are joined on them, and each match is extended both ways, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridvault.llm.batches import slices
from gridvault.llm.staging import Stage, find_library

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Consecutive word sequences of which one is kept, and text bytes split into words at once.
RUN, PIECE = 3, 2_000_000
#: Bits of the filter that spares documents the join of fingerprints that no item has: 1 MB at any size.
FILTER_BITS = 2**23
MIX = np.uint64(0x9E3779B97F4A7C15)

GRAMS = "span int, fp bigint, gram string, before array<string>, after array<string>, at array<int>"


def word_lists(text: str | None, overlap: int) -> Iterator[tuple[int, list[bytes], bool]]:
    """The words of a text in pieces, each with the number of its first word, and whether it is the whole text.

    A piece repeats the last ``overlap`` words of the one before, so that shorter passages lie whole in a piece.
    """
    data = (text or "").encode().translate(WORD_BYTES)
    at, first, words = 0, 0, []
    while at < len(data):
        end = data.find(b" ", at + PIECE) if at + PIECE < len(data) else -1
        end = len(data) if end < 0 else end
        keep = words[max(0, len(words) - overlap):]
        first += len(words) - len(keep)
        words = keep + data[at:end].split()
        yield first, words, at == 0 and end == len(data)
        at = end


def selected(hashes: np.ndarray, owner: np.ndarray, span: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept sequences of ``span - run + 1`` words, and their hashes.

    ``owner`` tells the texts apart, one after the other; no passage crosses from one to the next.
    """
    n = len(hashes) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = span - run + 1
    grams = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        grams = (grams ^ hashes[i:i + len(grams)]) * MIX
        grams ^= grams >> np.uint64(29)
    least, at = grams[:n].copy(), np.arange(n)
    for i in range(1, run):
        less = grams[i:i + n] < least
        least[less] = grams[i:i + n][less]
        at[less] = np.flatnonzero(less) + i
    kept = np.zeros(len(grams), bool)
    kept[at[owner[:n] == owner[span - 1:]]] = True
    at = np.flatnonzero(kept)
    return at, grams[at]


def filter_places(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for each fingerprint."""
    return (fingerprints % np.uint64(FILTER_BITS)).astype(np.int64), (fingerprints >> np.uint64(40)).astype(np.int64) % FILTER_BITS


def _grams(table: DataFrame, id_column: str, spans: list[int], known: bytes | None = None) -> DataFrame:
    """``id``, ``n_words`` and ``grams`` (the kept sequences with their neighbours) of every row of ``table``.

    Only the longest span is winnowed. ``known`` is a filter of the fingerprints to look for; without it, the texts are
    themselves looked for, and a shorter span counts only where it is the whole text.
    """
    longest = max(spans)

    def of(texts: list[str | None]) -> tuple[list[int], list[list[dict]]]:
        counts, found = [0] * len(texts), [{} for _ in texts]
        parts, waiting = [], 0
        for row, text in enumerate(texts):
            for first, words, whole in word_lists(text, 2 * longest):
                counts[row] = first + len(words)
                parts.append((row, first, words, whole))
                waiting += len(words)
                if waiting > PIECE // 4:
                    search(parts, found)
                    parts, waiting = [], 0
        search(parts, found)
        return counts, [[{"span": s, "fp": f, "gram": g, "before": b, "after": a, "at": at}
                         for (s, f, g, b, a), at in x.items()] for x in found]

    def search(parts: list[tuple[int, int, list[bytes], bool]], found: list[dict]) -> None:
        words = [w for _, _, part, _ in parts for w in part]
        sizes = np.array([len(part) for _, _, part, _ in parts], np.int64)
        alone = np.array([len(part) if whole else 0 for _, _, part, whole in parts], np.int64)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(parts)), sizes)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        for span in spans:
            near = RUN if span == longest else 1
            at, prints = selected(hashes, owner, span, near)
            if known is None:
                hit = (alone[owner[at]] == span) | (span == longest)
            else:
                bits = np.frombuffer(known, np.uint8)
                one, two = filter_places(prints)
                hit = (bits[one >> 3] >> (one & 7) & bits[two >> 3] >> (two & 7) & 1).astype(bool)
            at, prints = at[hit], prints[hit]
            size = span - near + 1
            for p, fp in zip(at.tolist(), prints.view(np.int64).tolist(), strict=True):
                row, first, part, _ = parts[owner[p]]
                start = int(ends[owner[p]]) - len(part)
                text = [w.decode() for w in words[max(start, p - near + 1):min(start + len(part), p + size + near - 1)]]
                i = min(near - 1, p - start)
                key = span, fp, " ".join(text[i:i + size]), tuple(text[:i][::-1]), tuple(text[i + size:])
                found[row].setdefault(key, []).append(first + p - start)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, grams = of(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), pa.array(grams, kind)],
                                                 ["id", "n_words", "grams"])

    text, number = pa.list_(pa.string()), pa.int32()
    kind = pa.list_(pa.struct([("span", number), ("fp", pa.int64()), ("gram", pa.string()), ("before", text), ("after", text),
                               ("at", pa.list_(number))]))
    find_library(table.sparkSession)
    return table.select(F.col(id_column).alias("id"), "text").mapInArrow(
        search_batches, f"id {table.schema[id_column].dataType.simpleString()}, n_words bigint, "
                        f"grams array<struct<{GRAMS.replace(' ', ':').replace(',:', ',')}>>")


def _filter(grams: DataFrame) -> bytes:
    """The filter bits of all fingerprints, gathered as words of 64 bits: at most ``FILTER_BITS`` / 64 rows."""
    fp = F.col("fp")
    places = F.array(F.pmod(fp, F.lit(FILTER_BITS)), F.shiftrightunsigned(fp, 40) % FILTER_BITS)
    words = grams.select(F.explode(places).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")) \
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 64, "<i8")
    out[[r.word for r in words]] = [r.bits for r in words]
    return out.tobytes()


def _agreeing(x: Column, y: Column) -> Column:
    """How many entries two arrays share from their start on."""
    same = F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same)).cast("int")


def find_passages(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Find the passages of ``items`` (``item_id``, ``text``) that stand in ``docs`` (``doc_id``, ``text``).

    A passage is any ``span`` consecutive words of an item, or all words of a shorter one. Returns for every row of
    ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words that lie in a passage), ``n_items`` (items with a passage
    in the text), ``items_sha256`` (of their sorted ids, joined by commas), ``contaminated`` (``n_hit`` > 0) and
    ``item_ids``. Every passage is found, however common it is.

    Texts that are null or have no word match nothing. Repeated documents each get a result; repeated items count
    once, and texts under one ``item_id`` count as one item; a null ``item_id`` counts as an empty text. Extra
    columns are ignored.
    """
    if not RUN <= span <= 64 - RUN:
        raise ValueError(f"span must lie between {RUN} and {64 - RUN} words")
    stage = Stage(docs.sparkSession)
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    asked = stage.keep(_grams(named, "item_id", [*range(1, span + 1)])
                       .select(F.col("id").alias("item_id"), F.inline("grams")).drop("at").distinct())
    spans = {span, *(r.span for r in asked.select("span").distinct().collect())}
    searched = stage.keep(_grams(docs, "doc_id", sorted(spans), _filter(asked))
                          .withColumn("row", F.monotonically_increasing_id()))
    hits = searched.filter(F.size("grams") > 0).select("row", F.inline("grams"))
    size = F.char_length("gram") - F.char_length(F.replace("gram", F.lit(" "), F.lit(""))) + 1
    back, on = _agreeing(F.col("d.before"), F.col("i.before")), _agreeing(F.col("d.after"), F.col("i.after"))
    met = stage.keep(hits.alias("d").join(asked.alias("i"), ["span", "fp", "gram"])
                     .select("row", "item_id", "at", back.alias("back"), (back + size + on).alias("n"), "span")
                     .filter("n >= span"))
    start = F.col("p") - F.col("back")
    bits, shift = F.expr("shiftleft(1L, n) - 1"), F.pmod(F.col("first"), F.lit(64)).cast("int")
    block = F.shiftright("first", 6)
    masks = met.select("row", "back", "n", F.explode("at").alias("p")).select("row", "n", start.alias("first")) \
        .select("row", block.alias("block"), shift.alias("shift"), bits.alias("bits")).distinct() \
        .select("row", F.inline(F.array(
            F.struct(F.col("block"), F.expr("shiftleft(bits, shift)").alias("mask")),
            F.struct((F.col("block") + 1).alias("block"), F.expr("if(shift = 0, 0L, shiftrightunsigned(bits, 64 - shift))").alias("mask")))))
    n_hit = masks.groupBy("row", "block").agg(F.bit_or("mask").alias("mask")).groupBy("row").agg(F.sum(F.bit_count("mask")).alias("n_hit"))
    named = met.select("row", "item_id").distinct().groupBy("row").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return searched.select("row", F.col("id").alias("doc_id"), "n_words").join(n_hit.join(named, "row"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
        ids.alias("item_ids"))
