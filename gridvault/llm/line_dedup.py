"""Removal of repeated runs of lines.

A run counts by its characters, not its lines. A window is a run that would hold too few characters without its
first line, or without its last. Every run that is long enough is the union of the windows in it, so cutting all
windows that also stand further up in the corpus cuts the longest repeated runs. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridvault.llm.staging import Stage


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _window_ends(sizes: Column, least: int) -> Column:
    """For each line the first line up to which at least ``least`` characters stand, or the number of lines if none.

    Sums over 1, 2, 4, ... lines are tried from the longest, so the work grows with the lines alone. Every size is at least 2.
    """
    def further(sums: Column, lines: int) -> Callable[[Column], Column]:
        return lambda e: _let(e["held"] + F.get(sums, e["end"]), lambda held: F.when(
            held < least, F.struct((e["end"] + lines).alias("end"), held.alias("held"))).otherwise(e))

    def descend(sums: list[Column]) -> Column:
        ends = F.transform(sizes, lambda x, i: F.struct(i.alias("end"), F.lit(0).alias("held")))
        for k in reversed(range(len(sums))):
            ends = F.transform(ends, further(sums[k], 1 << k))
        return F.transform(ends, lambda e: e["end"])

    def double(sums: list[Column]) -> Column:
        if 2 << len(sums) > least:
            return descend(sums)
        half = 1 << (len(sums) - 1)
        return _let(F.transform(sums[-1], lambda x, i: x + F.get(sums[-1], i + half)), lambda s: double([*sums, s]))

    return double([sizes])


def _windows(docs: DataFrame, least: int) -> DataFrame:
    """A row for each window: ``doc_id``, ``version``, first line ``at``, lines ``n``, content hash ``body``.

    Blank lines belong to the line before them and don't tell windows apart.
    """
    def windows(starts: Column, hashes: Column, ends: Column) -> Column:
        def starting(end: Column, i: Column) -> Column:
            # Later ends are those for which this is the last line to start from.
            last = F.greatest(end, F.coalesce(F.get(ends, i + 1), F.size(hashes)) - 1)
            at = F.get(starts, i)
            return F.when(end < F.size(hashes), F.transform(F.sequence(end, last), lambda j: F.struct(
                at.alias("at"), (F.get(starts, j + 1) - at).alias("n"),
                F.xxhash64(F.slice(hashes, i + 1, j - i + 1)).alias("body")))).otherwise(F.array())
        return F.flatten(F.transform(ends, starting))

    def of(lines: Column) -> Column:
        full = F.filter(F.transform(lines, lambda x, i: F.struct(
            i.alias("at"), F.xxhash64(x).alias("hash"), (F.length(F.trim(x, F.lit(" \t\r"))) + 1).alias("size"))), lambda x: x["size"] > 1)
        # Blank lines at the top go with the first line that isn't.
        return _let(full, lambda full: _let(F.concat(F.array(F.lit(0)), F.slice(full["at"], 2, F.size(full)), F.array(F.size(lines))),
                    lambda starts: _let(full["hash"], lambda hashes: _let(full["size"], lambda sizes: _let(
                        _window_ends(sizes, least), lambda ends: windows(starts, hashes, ends))))))

    found = _let(F.split("text", "\n"), of)
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.inline(found))


def repeated_lines(stage: Stage, docs: DataFrame, least: int) -> DataFrame:
    """Windows ``doc_id``, ``version``, ``at``, ``n`` whose lines also stand earlier, by ``doc_id`` and line."""
    windows = stage.keep(_windows(docs, least))
    place = F.struct("doc_id", "version", "at")
    first = stage.keep(windows.groupBy("body").agg(F.count(F.lit(1)).alias("c"), F.min(place).alias("first"))
                              .filter("c > 1").select("body", "first"))
    return windows.join(first, "body").filter(place > F.col("first")).select("doc_id", "version", "at", "n")


def dedup_lines(docs: DataFrame, least_chars: int = 100) -> DataFrame:
    """Return all columns of ``docs`` with later repeats of line runs cut from ``text``, and two counts.

    A run is any number of whole lines that hold ``least_chars`` characters, with line ends but without blanks around
    a line; 50 words always do by default. Its first copy, by ``doc_id`` and line, stays. Blank lines after a cut line go
    with it. ``n_lines`` counts the lines of the input text and ``n_removed`` those that were cut. Null texts stay
    null, without lines; rows without ``doc_id`` stay as they are. Rows that repeat both ``doc_id`` and text are one
    document and lose the same lines. Columns named like the counts are replaced.
    """
    stage = Stage(docs.sparkSession)
    cuts = repeated_lines(stage, docs.filter("doc_id is not null and text is not null").select("doc_id", "text"), least_chars)
    # Lines to keep are the gaps between the cuts, each from the furthest end so far to the next start.
    so_far = Window.partitionBy("doc_id", "version").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("n")
    gaps = cuts.withColumn("from", F.coalesce(F.max(end).over(so_far), F.lit(0)))
    gap = F.when(F.col("at") > F.col("from"), F.struct("from", (F.col("at") - F.col("from")).alias("n")))
    kept = stage.keep(gaps.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(gap)).alias("gaps"), F.max(end).alias("last")))
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.select("doc_id", F.xxhash64("text").alias("version"), F.struct(*names).alias("row")) \
                 .join(kept.hint("merge"), ["doc_id", "version"], "left").withColumn("lines", F.split("row.text", "\n"))
    tail = F.struct(F.col("last").alias("from"), (F.size("lines") - F.col("last")).alias("n"))
    spans = F.concat("gaps", F.when(F.size("lines") > F.col("last"), F.array(tail)).otherwise(F.array()))
    rest = F.flatten(F.transform(spans, lambda s: F.slice("lines", s["from"] + 1, s["n"])))
    joined = joined.withColumn("rest", F.when(F.col("last").isNotNull(), rest).otherwise(F.col("lines")))
    text = F.when(F.col("last").isNotNull(), F.array_join("rest", "\n")).otherwise(F.col("row.text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
                         F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                         F.coalesce(F.size("lines") - F.size("rest"), F.lit(0)).cast("bigint").alias("n_removed"))
