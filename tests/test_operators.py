"""Generic operators on small rows built by the tests, against plain-Python versions."""

import datetime as dt
import decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridvault.operators.calendar import calendar_attributes, date_series, junk_key, time_of_day
from gridvault.operators.keys import dense_sequence, hash_bucket
from gridvault.operators.merge import latest_per_key, upsert, upsert_changed
from gridvault.operators.temporal import collapse_versions, merge_timelines
from gridvault.plans.operations import frequency_excursions
from gridvault.plans.vault import GridVault
from gridvault.sources.schemas import SOURCE_SCHEMAS
from gridvault.sources.tables import GridSources


def test_dense_sequence_equals_global_row_number(spark):
    df = spark.range(500).select(F.sha2(F.col("id").cast("string"), 256).alias("h"), (F.col("id") % 3).alias("v"))
    got = dense_sequence(df, "seq", ["h", "v"], hash_bucket("h", 2))
    want = df.withColumn("seq", F.row_number().over(Window.orderBy("h", "v")))
    assert sorted(map(tuple, got.select("h", "v", "seq").collect())) == sorted(map(tuple, want.collect()))


def test_dense_sequence_restarts_per_partition(spark):
    rows = [("a", dt.datetime(2026, m, d)) for m in (1, 2, 3) for d in (1, 15)] + [("b", dt.datetime(2026, 2, 2))]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = dense_sequence(df, "seq", ["t"], F.date_trunc("month", "t"), partition=["k"])
    seqs = {(r.k, r.t): r.seq for r in got.collect()}
    assert [seqs[("a", t)] for _, t in sorted(rows[:6], key=lambda r: r[1])] == [1, 2, 3, 4, 5, 6]
    assert seqs[("b", dt.datetime(2026, 2, 2))] == 1


def test_latest_per_key_breaks_ties_by_the_last_order_column(spark):
    df = spark.createDataFrame([("k", 1, 10, "x"), ("k", 2, 5, "y"), ("k", 2, 7, "z"), ("j", 1, 1, None)],
                               "k string, r int, i int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["r", "i"], ["v"]).collect()}
    assert got == {"k": "z", "j": None}


def test_upsert_changed_rewrites_only_changed_rows(spark):
    old = spark.createDataFrame([("a", 1, "x", 1), ("b", 2, None, 1)], "k string, t int, v string, load_date int")
    new = spark.createDataFrame([("a", 1, "x", 5, 9), ("b", 2, "y", 6, 9), ("c", 3, None, 1, 9)],
                                "k string, t int, v string, rcv int, load_date int")
    got = {(r.k, r.t): (r.v, r.load_date)
           for r in upsert_changed(new, ["k", "t"], ["v"], ["rcv"], existing=old).collect()}
    assert got == {("a", 1): ("x", 1), ("b", 2): ("y", 9), ("c", 3): (None, 9)}


def test_upsert_keeps_preserved_columns(spark):
    old = spark.createDataFrame([(1, "a", True), (2, "b", False)], "k int, v string, flag boolean")
    new = spark.createDataFrame([(1, "A", False), (3, "c", False)], "k int, v string, flag boolean")
    got = {r.k: (r.v, r.flag) for r in upsert(old, new, ["k"], preserve=["flag"]).collect()}
    assert got == {1: ("A", True), 2: ("b", False), 3: ("c", False)}


def test_timelines_and_islands(spark):
    def d(n):
        return dt.date(2026, 1, n)
    attrs = spark.createDataFrame([("p", d(1), d(5), "A", 1), ("p", d(5), None, "B", 1)],
                                  "k string, start_date date, end_date date, name string, cap int")
    status = spark.createDataFrame([("p", d(3), d(8), "on"), ("p", d(8), None, "off")],
                                   "k string, start_date date, end_date date, status string")
    tl = merge_timelines("k", [(attrs, ["name", "cap"]), (status, ["status"])])
    got = [(r.start_date.day, r.name, r.status) for r in tl.orderBy("start_date").collect()]
    assert got == [(1, "A", None), (3, "A", "on"), (5, "B", "on"), (8, "B", "off")]
    v = collapse_versions(tl, "k", ["cap", "status"], ["name"])
    got = [(r.start_date.day, r.end_date.day if r.end_date else None, r.name, r.status)
           for r in v.orderBy("start_date").collect()]
    assert got == [(1, 3, "A", None), (3, 8, "B", "on"), (8, None, "B", "off")]


def test_calendar_attributes(spark):
    bounds = spark.createDataFrame([(dt.date(2026, 12, 31), dt.date(2027, 1, 1))], "first date, last date")
    r = calendar_attributes(date_series(bounds)).filter("sk_date = 20270101").first()
    assert (r.year, r.week_number, r.quarter_name, r.day_of_week, r.month_start_flag, r.is_weekend) == \
        (2027, 53, "Q1 2027", "Friday", True, False)


def test_time_of_day_and_junk_keys(spark):
    t = {r.sk_time_of_day: r for r in time_of_day(spark).filter("sk_time_of_day IN (1080, 1260)").collect()}
    assert (t[1080].period_of_day, t[1080].shift, t[1080].peak_period) == ("Night", "Evening", True)
    assert (t[1260].period_of_day, t[1260].shift, t[1260].peak_period) == ("Night", "Evening", False)
    df = spark.createDataFrame([(True, None)], "r boolean, n boolean")
    row = df.select(junk_key(resolved=F.col("r")).alias("a"), junk_key(resolved=F.col("n")).alias("b"),
                    junk_key(overdue=F.col("r")).alias("c"), junk_key(in_operation=F.col("n")).alias("d")).first()
    assert (row.a, row.b, row.c, row.d) == (9, 18, 21, 26)


def _runs(values, lo=59.9, hi=60.1):
    """Maximal runs of outside readings, row by row."""
    out, cur = [], None
    for ts, f in values:
        outside = f is not None and (f < lo or f > hi)
        if outside:
            cur = [ts, ts, 1, abs(f - 60)] if cur is None else [cur[0], ts, cur[2] + 1, max(cur[3], abs(f - 60))]
        elif cur is not None:
            out.append(tuple(cur))
            cur = None
    if cur is not None:
        out.append(tuple(cur))
    return out


def test_frequency_excursions_stitch_runs_across_days(spark):
    # Made-up readings of one substation: runs cross midnight, span a whole day, and end at the last reading.
    start = dt.datetime(2026, 2, 2, 22, 0)
    freqs = [60.0, 60.2, 60.3, 59.8, 60.0, None, 59.7] + [60.25] * 12 + [60.0, 59.5, 59.6]
    values = [(start + dt.timedelta(hours=2 * i), f) for i, f in enumerate(freqs)]
    rows = [(i, "substation", 7, ts, None, None, None if f is None else decimal.Decimal(str(f)), None, None, None, ts)
            for i, (ts, f) in enumerate(values)]
    frames = {"measurement": spark.createDataFrame(rows, SOURCE_SCHEMAS["measurement"]),
              "substation": spark.createDataFrame([(7, "SUB-7", "Hub", decimal.Decimal("230.0"), "Switching", 1,
                                                    "Active", start, start)], SOURCE_SCHEMAS["substation"])}
    v = GridVault(GridSources(spark, None, frames), staged=False)
    got = sorted((r.first_reading, r.last_reading, r.n_readings, float(r.max_deviation_hz))
                 for r in frequency_excursions(v).collect())
    want = sorted((a, b, n, round(m, 2)) for a, b, n, m in _runs(values))
    assert got == want


def test_apply_defaults_fills_only_omitted_columns(spark):
    from gridvault.operators.quality import apply_defaults, grid_defaults
    now = dt.datetime(2026, 2, 2, 6, 0)
    df = spark.createDataFrame([(1, None)], "plant_id bigint, status string")
    row = apply_defaults(df, grid_defaults(now)).first()
    assert row.status is None and row.overdue_flag is False and row.in_operation_flag is True
    assert row.last_updated == now


def test_merge_scd1_overwrites_only_changed_rows(spark):
    from gridvault.operators.merge import merge_scd1, scd1_changes
    old = spark.createDataFrame([("a", "x", "h1", 1), ("b", "y", "h2", 1)], "k string, v string, hash_diff string, load_date int")
    new = spark.createDataFrame([("a", "x", "h1", 2), ("b", "z", "h3", 2), ("c", "w", "h4", 2)],
                                "k string, v string, hash_diff string, load_date int")
    got = {r.k: (r.v, r.load_date) for r in merge_scd1(new, "k", ["v"], existing=old).collect()}
    assert got == {"a": ("x", 1), "b": ("z", 2), "c": ("w", 2)}
    actions = {r.k: r.action for r in scd1_changes(new, "k", existing=old).collect()}
    assert actions == {"a": "unchanged", "b": "updated", "c": "inserted"}


def test_point_in_time_join_splits_matched_and_unmatched(spark):
    from gridvault.operators.temporal import point_in_time_join
    facts = spark.createDataFrame([("p", dt.date(2026, 1, d)) for d in (1, 4, 9)], "k string, d date")
    versions = spark.createDataFrame([("p", dt.date(2026, 1, 3), dt.date(2026, 1, 8), 1),
                                      ("p", dt.date(2026, 1, 8), None, 2)],
                                     "vk string, start_date date, end_date date, sk int")
    matched = point_in_time_join(facts, versions, "k", "vk", "d")
    unmatched = point_in_time_join(facts, versions, "k", "vk", "d", how="left_anti")
    assert sorted((r.d.day, r.sk) for r in matched.collect()) == [(4, 1), (9, 2)]
    assert [r.d.day for r in unmatched.collect()] == [1]
    assert matched.count() + unmatched.count() == facts.count()
