"""Telemetry is dealt to tasks by its number of rows, on small rows built by the tests."""

import datetime as dt

import pytest

from gridvault.operators import merge
from gridvault.plans.deliveries import reconcile_telemetry_load
from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.operations import reading_grain_conflicts
from gridvault.plans.vault import GridVault
from tests.test_increment import plant, sources, substation
from tests.test_plans import _nodes, _plan

DAY = dt.datetime(2026, 1, 5)


def readings(asset, *seconds, received=DAY):
    return [dict(measurement_id=asset * 10_000 + s, asset_type="substation", asset_id=asset, received_at=received,
                 reading_timestamp=DAY + dt.timedelta(seconds=s)) for s in seconds]


@pytest.fixture()
def galaxy(spark, monkeypatch):
    """45 measurements and 25 readings of a plant; a task gets about ten."""
    monkeypatch.setattr(merge, "ROWS_A_TASK", 10)
    masters = {"substation": [substation(i, 1, DAY) for i in (1, 2, 3)], "plant": [plant(1, 1, DAY, DAY)]}
    masters["substation"][2]["substation_code"] = "S2"  # two ids of one code
    made = [dict(reading_id=i, plant_id=1, reading_timestamp=DAY + dt.timedelta(hours=i), received_at=DAY) for i in range(25)]
    feed = readings(1, *range(0, 2400, 60), 30) + readings(2, 5, 65) + readings(3, 7) + readings(9, 1)
    return GridGalaxy(GridVault(sources(spark, masters, {"measurement": feed, "generation_reading": made})))


def dealt(plan, column):
    return [b for b in _nodes(plan, "Exchange", column, "REPARTITION_BY")]


def test_accounts_of_telemetry_are_dealt_by_rows(galaxy):
    found = dealt(_plan(reconcile_telemetry_load(galaxy)), "minute")
    assert found and all(", 7), REPARTITION_BY_NUM" in b for b in found)


def test_grain_conflicts_are_dealt_by_rows_and_count_readings_of_one_code_together(galaxy):
    df = reading_grain_conflicts(galaxy.vault)
    assert any(", 7), REPARTITION_BY_NUM" in b for b in dealt(_plan(df), "minute"))
    found = {(r.minute, r.n_readings, r.kept_timestamp) for r in df.collect()}
    assert found == {(DAY, 2, DAY + dt.timedelta(seconds=30)), (DAY, 2, DAY + dt.timedelta(seconds=7))}


def test_facts_are_dealt_by_rows(galaxy):
    found = dealt(_plan(galaxy.fact_power_system_monitoring), "_minute")
    assert found and all(", 5), REPARTITION_BY_NUM" in b for b in found)
    found = dealt(_plan(galaxy.fact_energy_generation), "_minute")
    assert found and all(", 3), REPARTITION_BY_NUM" in b for b in found)
