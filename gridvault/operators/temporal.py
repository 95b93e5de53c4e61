"""History operators: point-in-time joins, as-of lookups, latest links and timeline collapse.

Version tables carry ``start_date`` and ``end_date`` with the half-open validity ``[start, end)`` and
a NULL end for the open version. Lookups are equi-joins on the key with a range residual, which
Spark plans as a hash or sort-merge join on the key (never a nested loop); adaptive execution turns
it into a broadcast join when the version table proves small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_on(start: Column, end: Column, at: Column) -> Column:
    """``start <= at < end`` with a NULL end meaning open."""
    return (start <= at) & (end.isNull() | (at < end))


def point_in_time_join(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
                       at: Column | str, how: str = "inner", start: str = "start_date",
                       end: str = "end_date") -> DataFrame:
    """Join each fact row to the version of its key valid at ``at``.

    ``how="inner"`` drops rows dated before the key's first version or with no version at all;
    ``"left_anti"`` returns exactly those rows and ``"left"`` keeps them with NULL version columns.
    """
    at_col = F.col(at) if isinstance(at, str) else at
    cond = (facts[fact_key] == versions[version_key]) & valid_on(versions[start], versions[end], at_col)
    return facts.join(versions, cond, how)


def latest_link(links: DataFrame, key: str, order: Sequence[str] = ("load_date", "hash_key_link"),
                values: Sequence[str] = ()) -> DataFrame:
    """Per ``key`` the link with the greatest ``order`` (latest load date, ties to the greater link
    hash); applies to every version of the key whatever its date."""
    ordering = F.struct(*[F.col(o) for o in order])
    return (links.groupBy(key)
                 .agg(F.max_by(F.struct(*[F.col(v) for v in values]), ordering).alias("_l"))
                 .select(key, *[F.col(f"_l.{v}").alias(v) for v in values]))


def merge_timelines(key: str, satellites: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Read several Type 2 satellites of one hub as of every boundary of any of them.

    Boundaries per key are the distinct start dates of all satellites. At a boundary ``d`` each
    satellite contributes the version with ``start <= d < end`` (the latest start if several) or
    NULLs when none is valid. Written as a union, a per-boundary combine and a forward fill with
    ``last(..., ignorenulls)`` over one window per key, so the cost is linear in versions rather than
    quadratic in boundaries per key.
    """
    parts = []
    for i, (sat, cols) in enumerate(satellites):
        parts.append(sat.select(F.col(key), F.col("start_date").alias("_d"),
                                F.struct(F.col("start_date").alias("start_date"), F.col("end_date").alias("end_date"),
                                         *[F.col(c) for c in cols]).alias(f"_s{i}")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    combined = union.groupBy(key, "_d").agg(*[F.max_by(F.col(f"_s{i}"), F.col(f"_s{i}.start_date")).alias(f"_s{i}")
                                              for i in range(len(satellites))])
    w = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = [F.col(key), F.col("_d").alias("start_date")]
    for i, (_, cols) in enumerate(satellites):
        filled = F.last(f"_s{i}", ignorenulls=True).over(w)
        combined = combined.withColumn(f"_f{i}", filled)
        ok = valid_on(F.col(f"_f{i}.start_date"), F.col(f"_f{i}.end_date"), F.col("_d"))
        out += [F.when(ok, F.col(f"_f{i}.{c}")).alias(c) for c in cols]
    return combined.select(*out)


def collapse_versions(df: DataFrame, key: str, tracked: Sequence[str], untracked: Sequence[str] = (),
                      order: str = "start_date") -> DataFrame:
    """Gaps and islands: a new version starts only where a tracked column changes null-safely.

    A version takes its island's first boundary as ``start_date``, the next version's start as
    ``end_date`` (NULL for the last), and all columns from the island's last boundary, returned as
    ``last_boundary``. All windows partition by the key, so one shuffle on the key serves the lag,
    the running island number, the per-island aggregate and the ``lead``.
    """
    w = Window.partitionBy(key).orderBy(order)
    state = F.struct(*[F.col(c) for c in tracked])
    flagged = df.withColumn("_chg", (~state.eqNullSafe(F.lag(state).over(w))).cast("int"))
    islands = flagged.withColumn(
        "_island", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cols = [*tracked, *untracked]
    grouped = (islands.groupBy(key, "_island")
                      .agg(F.min(order).alias("start_date"), F.max(order).alias("last_boundary"),
                           F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_last")))
    wk = Window.partitionBy(key).orderBy("start_date")
    return grouped.select(key, "start_date", F.lead("start_date").over(wk).alias("end_date"),
                          "last_boundary", *[F.col(f"_last.{c}").alias(c) for c in cols])


def last_before(events: DataFrame, feed: DataFrame, keys: Sequence[str], at: str, time: str, order: Sequence[str],
                values: Sequence[str]) -> DataFrame:
    """As-of join: ``events`` with the last row of ``feed`` for the same ``keys`` whose ``time`` lies strictly before ``at``.

    Adds ``time`` and ``values`` of that row, NULL if there is none. Of rows with equal ``time`` the greatest ``order``
    counts. ``events`` should be the smaller table.

    The feed is cut by hour, so that a key with very many rows is spread over many tasks: a first pass keeps the last row
    of each hour, which is carried on to later hours; only hours that hold an event are then read row by row.
    """
    keys, hour = list(keys), F.date_trunc("hour", F.col(time))
    feed = feed.join(events.select(*keys).distinct(), keys, "left_semi")
    last = F.struct(time, *order, *values)
    rows = feed.select(*keys, hour.alias("_hour"), last.alias("_last"))
    asked = events.select(*keys, F.date_trunc("hour", F.col(at)).alias("_hour")).distinct()

    hourly = rows.groupBy(*keys, "_hour").agg(F.max("_last").alias("_last"))
    marked = hourly.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True) \
                   .groupBy(*keys, "_hour").agg(F.max("_last").alias("_last"), F.max("_asked").alias("_asked"))
    before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.withColumn("_carried", F.last("_last", ignorenulls=True).over(before)) \
                    .filter("_asked").select(*keys, "_hour", "_carried")

    # Inside an hour an event sorts before the rows of its own moment.
    event = F.struct(*events.columns)
    both = (rows.join(asked, [*keys, "_hour"], "left_semi").withColumn("_at", F.col(f"_last.{time}")).withColumn("_row", F.lit(1))
                .unionByName(events.select(*keys, F.date_trunc("hour", F.col(at)).alias("_hour"), F.col(at).alias("_at"),
                                           F.lit(0).alias("_row"), event.alias("_event")), allowMissingColumns=True))
    inside = Window.partitionBy(*keys, "_hour").orderBy("_at", "_row", "_last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_inside", F.last("_last", ignorenulls=True).over(inside)).filter("_row = 0")
    found = found.join(carried, [*keys, "_hour"], "left").withColumn("_found", F.coalesce("_inside", "_carried"))
    return found.select("_event.*", *[F.col(f"_found.{c}").alias(c) for c in (time, *values)])
