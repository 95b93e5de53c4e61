"""The Type 2 fold against a plain-Python fold, the documented five-load history, and reruns."""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridvault.operators.merge import fold_scd2
from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.vault import GridVault
from gridvault.sources.schemas import SOURCE_SCHEMAS
from gridvault.sources.tables import GridSources

D0 = dt.date(2026, 1, 1)


def python_fold(rows):
    """Reference fold written row by row: rows are (key, load, updated, eff, hash)."""
    out, rejects = {}, []
    for key in sorted({r[0] for r in rows}):
        versions = []
        loads = sorted({r[1] for r in rows if r[0] == key})
        for load in loads:
            cands = [r for r in rows if r[0] == key and r[1] == load]
            _, _, _, eff, h = max(cands, key=lambda r: (r[2], r[4]))
            if not versions:
                versions.append([eff, h, load])
                continue
            start, open_h, _ = versions[-1]
            if h == open_h:
                continue
            if eff > start:
                versions.append([eff, h, load])
            elif eff == start:
                versions[-1] = [eff, h, load]
            else:
                rejects.append((key, load, eff, start))
        out[key] = versions
    sat = []
    for key, versions in out.items():
        for i, (start, h, load) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            sat.append((key, start, end, h, load))
    return sorted(sat, key=str), sorted(rejects, key=str)


def spark_fold(spark, rows):
    df = spark.createDataFrame(rows, "k string, load int, upd int, eff date, h string")
    df = df.withColumn("load_date", F.col("load")).withColumn("attr", F.col("h"))
    res = fold_scd2(df, "k", ["attr"], load_order="load", effective="eff", updated="upd", hash_col="h")
    sat = sorted(((r.k, r.start_date, r.end_date, r.h, r.load_date) for r in res.satellite.collect()), key=str)
    rej = sorted(((r.k, r.load, r.effective_date, r.open_start_date) for r in res.rejects.collect()), key=str)
    return sat, rej


change = st.tuples(st.sampled_from(["p", "q"]), st.integers(1, 4), st.integers(0, 2),
                   st.integers(0, 6).map(lambda d: D0 + dt.timedelta(days=d)), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=20, deadline=None)
@given(st.lists(change, min_size=1, max_size=10))
def test_fold_matches_row_by_row_fold(spark, rows):
    assert spark_fold(spark, rows) == python_fold(rows)


def test_truth_table(spark):
    rows = [("k", 1, 0, D0 + dt.timedelta(days=5), "a"),   # no open version: insert
            ("k", 2, 0, D0 + dt.timedelta(days=9), "a"),   # equal hash: nothing
            ("k", 3, 0, D0 + dt.timedelta(days=3), "b"),   # before the open start: reject
            ("k", 4, 0, D0 + dt.timedelta(days=8), "b"),   # later: close and insert
            ("k", 5, 0, D0 + dt.timedelta(days=8), "c")]   # same start: overwrite
    sat, rej = spark_fold(spark, rows)
    assert sat == [("k", D0 + dt.timedelta(days=5), D0 + dt.timedelta(days=8), "a", 1),
                   ("k", D0 + dt.timedelta(days=8), None, "c", 5)]
    assert rej == [("k", 3, D0 + dt.timedelta(days=3), D0 + dt.timedelta(days=5))]


def test_existing_satellite_seeds_the_fold(spark):
    rows = [("k", 1, 0, D0, "a"), ("k", 2, 0, D0 + dt.timedelta(days=3), "b"), ("k", 3, 0, D0 + dt.timedelta(days=6), "c")]
    df = spark.createDataFrame(rows, "k string, load int, upd int, eff date, h string").withColumn(
        "load_date", F.col("load")).withColumn("attr", F.col("h"))
    args = dict(key="k", attrs=["attr"], load_order="load", effective="eff", updated="upd", hash_col="h")
    whole = fold_scd2(df, **args).satellite
    first = fold_scd2(df.filter("load <= 2"), **args).satellite
    stepped = fold_scd2(df.filter("load > 2"), existing=first, **args).satellite
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, stepped.select(*whole.columns).collect()))
    # Rerunning the same batch on the result changes nothing.
    again = fold_scd2(df, existing=whole, **args).satellite
    assert sorted(map(tuple, again.select(*whole.columns).collect())) == sorted(map(tuple, whole.collect()))


def _plant(day, name, cap, status, extracted_day=None):
    ts = dt.datetime(2026, 1, day, 12, 0)
    ext = dt.datetime(2026, 1, extracted_day or day, 23, 0)
    return (1, "PLT-001", name, "Hydro", decimal.Decimal(cap), None, "Acme", 1, status, ts, ext)


def test_five_loads_of_one_plant(spark):
    plant = [_plant(1, "Alpha", "100.00", "Active"), _plant(5, "Beta", "100.00", "Active"),
             _plant(10, "Beta", "150.00", "Active"), _plant(10, "Beta", "200.00", "Active", extracted_day=11),
             _plant(20, "Beta", "200.00", "Decommissioned"), _plant(7, "Gamma", "200.00", "Decommissioned", 21)]
    readings = [(1, 1, dt.datetime(2026, 1, 9, 12, 0), decimal.Decimal("50.00"), decimal.Decimal("60.00"),
                 dt.datetime(2026, 1, 9, 12, 1)),
                (2, 1, dt.datetime(2026, 1, 10, 12, 0), decimal.Decimal("50.00"), decimal.Decimal("60.00"),
                 dt.datetime(2026, 1, 10, 12, 1)),
                (3, 1, dt.datetime(2025, 12, 31, 12, 0), decimal.Decimal("50.00"), decimal.Decimal("60.00"),
                 dt.datetime(2025, 12, 31, 12, 1))]
    frames = {"plant": spark.createDataFrame(plant, SOURCE_SCHEMAS["plant"]),
              "grid_state": spark.createDataFrame([(1, "SP", "Sao Paulo", "Southern Area")], SOURCE_SCHEMAS["grid_state"]),
              "generation_reading": spark.createDataFrame(readings, SOURCE_SCHEMAS["generation_reading"])}
    vault = GridVault(GridSources(spark, None, frames), staged=False)
    g = GridGalaxy(vault)
    dim = [(r.start_date.day, r.end_date.day if r.end_date else None, r.plant_name, int(r.installed_capacity_mw), r.status)
           for r in g.dim_power_plant.orderBy("start_date").collect()]
    assert dim == [(1, 10, "Beta", 100, "Active"), (10, 20, "Beta", 200, "Active"), (20, None, "Beta", 200, "Decommissioned")]
    facts = {r.sk_date: float(r.capacity_factor_pct) for r in g.fact_energy_generation.collect()}
    assert facts == {20260109: 50.0, 20260110: 25.0}
    rejected = vault.master_satellite("sat_power_plant_attributes").rejects.collect()
    assert [(r.effective_date.day, r.open_start_date.day) for r in rejected] == [(7, 10)]
    attrs = vault.master_satellite("sat_power_plant_attributes").satellite
    assert attrs.filter(F.col("end_date").isNull()).count() == 1
