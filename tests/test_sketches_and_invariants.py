"""Jobs without oracle SQL: the quantile sketch stays inside its rank window, and a correct build
has no history-invariant violations."""

import os

import duckdb

from gridvault import jobs


def test_quantiles_lie_in_the_allowed_rank_window(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {r.reading_date: r for r in jobs.approx_frequency_quantiles(spark, path).collect()}
    con = duckdb.connect()
    values = {}
    for d, f in con.execute(
            f"SELECT CAST(reading_timestamp AS DATE), frequency_hz FROM read_parquet('{path}/measurement.parquet') "
            "WHERE asset_type = 'substation' AND frequency_hz IS NOT NULL").fetchall():
        values.setdefault(d, []).append(f)
    assert set(got) == set(values)
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[d].n_readings == n
        for q, v in ((0.01, got[d].p01_hz), (0.5, got[d].p50_hz), (0.99, got[d].p99_hz)):
            lo = max(0, int(q * n - 0.01 * n) - 1)
            hi = min(n - 1, int(q * n + 0.01 * n) + 1)
            assert vs[lo] <= v <= vs[hi], (d, q, v)
            assert v in vs


def test_history_invariants_hold(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        assert jobs.check_history_invariants(spark, os.path.join(data_dir, folder)).count() == 0
