"""Physical plans stay JVM-side and scale: no Python evaluation, no nested-loop or cartesian joins,
and the telemetry scans read only the columns the job needs."""

import contextlib
import io
import os
import re

import pytest

from gridvault import jobs

CHECKED = ["fact_energy_generation", "fact_energy_transmission", "fact_power_system_monitoring",
           "fact_grid_occurrence", "fact_maintenance", "fact_asset_status", "vault_substation_measurements",
           "energy_by_plant", "frequency_excursions", "asset_event_timeline", "check_available_capacity",
           "unmatched_fact_rows", "lowest_availability", "period_aggregates"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_python_or_nested_loops(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_monitoring_fact_prunes_measurement_columns(spark, data_dir):
    df = jobs.fact_power_system_monitoring(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    blocks = [b for b in plan.split("\n\n") if "Scan parquet" in b and "measurement.parquet" in b]
    assert blocks
    for block in blocks:
        assert "PushedFilters: [In(asset_type" in block
        schema = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
        assert "system_load_mw" in schema and "measurement_id" in schema
        assert "power_flow_mw" not in schema and "losses_mw" not in schema


def _nodes(plan, kind, *parts):
    """The plan's nodes of one kind whose arguments name all ``parts``."""
    return [b for b in plan.split("\n\n") if re.match(rf"\(\d+\) {kind}\n", b.strip()) and all(p in b.split("Arguments")[-1] for p in parts)]


def test_generation_fact_shuffles_its_feed_once(spark, data_dir):
    plan = _plan(jobs.fact_energy_generation(spark, os.path.join(data_dir, "sf0.001")))
    assert len(_nodes(plan, "Exchange", "hashpartitioning(plant_id", "_minute")) == 1
    assert not _nodes(plan, "Exchange", "sk_power_plant")


def test_latest_readings_are_reduced_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.latest_reading_per_asset(spark, os.path.join(data_dir, "sf0.001")))
    assert not _nodes(plan, "Exchange", "hashpartitioning", "reading_timestamp")


def test_gaps_are_sought_day_by_day(spark, data_dir):
    plan = _plan(jobs.fill_reading_gaps(spark, os.path.join(data_dir, "sf0.001")))
    assert all("day" in b.split("Arguments")[-1] for b in _nodes(plan, "Window"))


def test_duplicate_keys_are_found_on_keys_alone(spark, data_dir):
    plan = _plan(jobs.check_duplicate_keys(spark, os.path.join(data_dir, "sf0.001")))
    scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "measurement.parquet" in b]
    assert any("frequency_hz" not in b for b in scans)


@pytest.mark.parametrize("name, feed, unused", [("vault_generation_readings", "generation_reading", "state_id"),
                                                ("vault_substation_measurements", "measurement", "power_flow_mw"),
                                                ("vault_line_measurements", "measurement", "system_load_mw")])
def test_reading_satellites_sort_their_feed_once(spark, data_dir, name, feed, unused):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    blocks = plan.split("\n\n")
    sorts = [b for b in blocks if re.match(r"\(\d+\) Sort\n", b.strip()) and "reading_timestamp" in b.split("Arguments")[-1]]
    assert len(sorts) == 1
    scans = [b for b in blocks if "Scan parquet" in b and f"{feed}.parquet" in b]
    assert scans and all(unused not in b for b in scans)
