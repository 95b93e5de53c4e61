"""Histories in two times: when a value was valid, and from when until when that was known.

A Type 2 history keeps only what each load added and rejects changes that arrive late. Here a late change takes its place
in the history, and what was known before stays on record beside it.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_versions(changes: Iterable[tuple]) -> list[tuple]:
    """The versions of one key: ``(start_date, end_date, values, known_from, known_to)``.

    ``changes`` are ``(known, updated, values)`` in the order of ``known``. Only versions beside a changed day are
    compared again, so the work grows with the changes and not with their square.
    """
    days: list[dt.date] = []  # with a change of their own
    starts: list[dt.date] = []  # of the versions known now
    told: dict[dt.date, tuple] = {}  # per day: updated, known, values
    current: dict[dt.date, tuple] = {}  # per start: end, values, known since
    out = []
    for known, rows in groupby(changes, key=itemgetter(0)):
        near = set()
        for _, updated, values in rows:
            day = updated.date()
            if day not in told:
                insort(days, day)
            elif (updated, known) <= told[day][:2]:
                continue
            told[day] = updated, known, values
            near.add(day)
        near |= {days[i] for i in (bisect_right(days, day) for day in near) if i < len(days)}
        for day in near:
            i, at = bisect_left(days, day), bisect_left(starts, day)
            begins, began = i == 0 or told[days[i - 1]][2] != told[day][2], starts[at:at + 1] == [day]
            if begins and not began:
                starts.insert(at, day)
            elif began and not begins:
                del starts[at]
        beside = near | {starts[i] for day in near for i in range(max(0, bisect_left(starts, day) - 1), bisect_right(starts, day))}
        for start in beside:
            at = bisect_left(starts, start)
            now = None
            if starts[at:at + 1] == [start]:
                now = starts[at + 1] if at + 1 < len(starts) else None, told[start][2]
            before = current.get(start)
            if before and before[:2] != now:
                out.append((start, *current.pop(start), known))
            if now and (not before or before[:2] != now):
                current[start] = *now, known
    return out + [(start, *version, None) for start, version in current.items()]


def history_as_known(changes: DataFrame, key: str, values: Sequence[str], known: str = "extracted_at",
                     updated: str = "last_updated") -> DataFrame:
    """Every version of every ``key``, for each unbroken time in which it was known in exactly this form.

    At a moment, the value of a day is that of the change with the greatest ``updated`` (then ``known``) among those known
    by then and dated that day or earlier. A version is a longest run of days with equal ``values``, NULL equalling NULL.
    Returns ``key``, ``start_date``, ``end_date`` (NULL: open), ``values``, ``known_from`` and ``known_to`` (NULL: still
    known). Rows with ``known_from <= m < known_to`` are the history as known at ``m``. Repeated rows change nothing; rows
    without ``key``, ``known`` or ``updated`` are left out.

    A task holds the changes of one key at a time, which the daily change capture bounds.
    """
    types = {f.name: f.dataType.simpleString() for f in changes.schema.fields}
    kind = ", ".join(f"{v}: {types[v]}" for v in values)
    time = types[known]

    @F.udf(f"array<struct<start_date: date, end_date: date, v: struct<{kind}>, known_from: {time}, known_to: {time}>>", useArrow=True)
    def versions(rows):
        return [(start, end, v, since, until) for start, end, v, since, until in known_versions(tuple(r) for r in rows)]

    row = F.struct(F.col(known).alias("known"), F.col(updated).alias("updated"), F.struct(*values).alias("v"))
    rows = changes.dropna(subset=[key, known, updated]).groupBy(key).agg(F.sort_array(F.collect_set(row)).alias("rows"))
    return rows.select(key, F.inline(versions("rows"))).select(key, "start_date", "end_date", "v.*", "known_from", "known_to")


def as_known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The rows of :func:`history_as_known` that were known at ``moment``."""
    at = F.lit(moment).cast(history.schema["known_from"].dataType)
    return history.filter((F.col("known_from") <= at) & (F.col("known_to").isNull() | (at < F.col("known_to"))))
