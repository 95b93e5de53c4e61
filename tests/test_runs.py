"""Audited runs: restart skips finished steps, a failing step is recorded and stops the run, and a
calendar reload keeps holiday flags."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridvault import jobs
from gridvault.operators.calendar import apply_holidays
from gridvault.plans.changes import load_audit
from gridvault.plans.runs import Step, grid_galaxy_run, grid_vault_run, read_audit, run_steps


def test_vault_run_writes_all_tables_and_restarts(spark, data_dir):
    out = tempfile.mkdtemp(prefix="vault-", dir="/tmp")
    v = jobs.vault(spark, os.path.join(data_dir, "odd"))
    audit = grid_vault_run(v, out)
    assert audit.filter("status = 'SUCCESS'").count() == 14
    written = [d for d in os.listdir(out) if not d.startswith("_")]
    assert len(written) == 34
    again = grid_vault_run(v, out)
    assert again.count() == 14
    quarantined = spark.read.parquet(os.path.join(out, "_quarantine", "measurement"))
    assert quarantined.count() > 0 and "violations" in quarantined.columns
    rejects = spark.read.parquet(os.path.join(out, "_rejects", "sat_power_plant_attributes"))
    assert {"business_key", "reason"} <= set(rejects.columns)
    counts = {(r.target, r.action): r.rows_affected for r in load_audit(v).collect()}
    for table in written:
        n = spark.read.parquet(os.path.join(out, table)).count()
        assert counts.get((table, "inserted"), 0) == n, table


def test_failed_step_is_recorded_and_stops(spark):
    out = tempfile.mkdtemp(prefix="fail-", dir="/tmp")
    ok = Step("first", "s", lambda: {"t1": (spark.range(3), [])})

    def broken():
        raise ValueError("made-up failure for the test")
    bad = Step("second", "s", broken)
    never = Step("third", "s", lambda: {"t3": (spark.range(1), [])})
    with pytest.raises(RuntimeError):
        run_steps(spark, [ok, bad, never], out, "r1")
    audit = {r.step: (r.status, r.message) for r in read_audit(spark, out).collect()}
    assert audit["first"][0] == "SUCCESS" and audit["second"][0] == "FAILED"
    assert "made-up failure" in audit["second"][1] and "third" not in audit
    fixed = Step("second", "s", lambda: {"t2": (spark.range(2), [])})
    run_steps(spark, [ok, fixed, never], out, "r1")
    statuses = [r.step for r in read_audit(spark, out).filter("status = 'SUCCESS'").collect()]
    assert sorted(statuses) == ["first", "second", "third"]


def test_galaxy_rerun_keeps_holiday_flags(spark, data_dir):
    out = tempfile.mkdtemp(prefix="galaxy-", dir="/tmp")
    g = jobs.galaxy(spark, os.path.join(data_dir, "odd"))
    grid_galaxy_run(g, out, run_id="first")
    dim_date = spark.read.parquet(os.path.join(out, "dim_date")).checkpoint(eager=True)
    flagged = apply_holidays(dim_date, spark.createDataFrame([("2026-02-03",)], "holiday_date string")
                             .select(F.to_date("holiday_date").alias("holiday_date")))
    flagged.write.mode("overwrite").parquet(os.path.join(out, "dim_date"))
    grid_galaxy_run(g, out, run_id="second")
    flags = spark.read.parquet(os.path.join(out, "dim_date")).filter("holiday_flag").select("sk_date").collect()
    assert [r.sk_date for r in flags] == [20260203]
    fact = spark.read.parquet(os.path.join(out, "fact_energy_generation"))
    assert fact.count() == g.fact_energy_generation.count()
