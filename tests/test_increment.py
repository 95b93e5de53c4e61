"""A load of history and one daily increment give the same warehouse as one load of everything, over rows made up for
the test: the batch brings a plant, a substation, a state and types that earlier rows refer to, renames a state, and changes
a capacity from a day in a month that is long written."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.increment import DAILY_TABLES, EVENT_FACTS, MONTHLY_FACTS, changed_periods, warehouse_daily_increment, with_late_types
from gridvault.plans.runs import DIMENSIONS, grid_galaxy_run, grid_vault_run
from gridvault.plans.stored import StoredVault
from gridvault.plans.vault import GridVault
from gridvault.sources.schemas import SOURCE_SCHEMAS
from gridvault.sources.tables import GridSources
from tests.compare import rows_of_spark

OLD, NEW = dt.datetime(2026, 1, 31), dt.datetime(2026, 2, 2)
DAYS = [dt.datetime(2025, 12, 5, 8), dt.datetime(2026, 1, 10, 8), dt.datetime(2026, 1, 25, 8)]
TODAY = dt.datetime(2026, 2, 1, 8)


def rows_of(table, rows):
    """Full rows from those that name only some columns."""
    def value(row, field):
        v = row.get(field.name)
        return Decimal(v) if isinstance(field.dataType, DecimalType) and v is not None else v
    return [tuple(value(row, f) for f in SOURCE_SCHEMAS[table].fields) for row in rows]


def feeds(days, received):
    gen = [dict(reading_id=p * 100 + d.day, plant_id=p, reading_timestamp=d, generation_output_mw=p * 10, received_at=received)
           for p in (1, 2, 3) for d in days]
    assets = [("substation", 1), ("substation", 2), ("transmission_line", 1)]
    mea = [dict(measurement_id=i * 100 + d.day, asset_type=t, asset_id=a, reading_timestamp=d, power_flow_mw=i, frequency_hz=60,
                received_at=received) for i, (t, a) in enumerate(assets) for d in days]
    snap = [dict(snapshot_date=d.date(), asset_type=t, asset_id=a, availability_pct=90, in_operation_flag=True, received_at=received)
            for t, a in [*assets, ("plant", 1), ("plant", 3)] for d in days]
    return {"generation_reading": gen, "measurement": mea, "asset_status": snap}


def plant(i, state, day, extracted, capacity=100):
    return dict(plant_id=i, plant_code=f"P{i}", plant_name=f"Plant {i}", installed_capacity=capacity, state_id=state, status="ACTIVE",
                last_updated=day, extracted_at=extracted)


def substation(i, state, extracted):
    return dict(substation_id=i, substation_code=f"S{i}", substation_name=f"Substation {i}", state_id=state, status="ACTIVE",
                last_updated=dt.datetime(2025, 11, 1), extracted_at=extracted)


def ticket(i, kind, days_before):
    day = OLD - dt.timedelta(days=days_before)
    return dict(occurrence_id=i, ticket_number=f"O{i}", occurrence_type_id=kind, start_datetime=DAYS[1], resolved_flag=False,
                last_updated=day, extracted_at=day, assets=[("plant", 3)])


def outage(i, start, extracted, resolved=False):
    return dict(occurrence_id=i, ticket_number=f"O{i}", occurrence_type_id=1, start_datetime=start, resolved_flag=resolved,
                last_updated=extracted - dt.timedelta(hours=1), extracted_at=extracted, assets=[("plant", 3)])


START = dt.datetime(2025, 11, 1)
TYPES = {"occurrence_type": [dict(occurrence_type_id=1, type_code="T1", category="Outage")],
         "maintenance_type": [dict(maintenance_type_id=1, type_code="M1", category="Repair")]}
NEW_TYPES = {"occurrence_type": [dict(occurrence_type_id=2, type_code="T2", category="Fire")],
             "maintenance_type": [dict(maintenance_type_id=2, type_code="M2", category="Paint")]}
STATES = [dict(state_id=1, state_code="AA", state_name="Alpha"), dict(state_id=2, state_code="BB", state_name="Beta")]
HISTORY = {**TYPES, **feeds(DAYS, OLD), "grid_state": STATES,
           "plant": [plant(2, 3, START, OLD), plant(3, 2, START, OLD)], "substation": [substation(1, 1, OLD)],
           "transmission_line": [dict(line_id=1, line_code="L1", origin_substation_id=2, destination_substation_id=1,
                                      status="ACTIVE", last_updated=START, extracted_at=OLD)],
           "occurrence": [dict(occurrence_id=1, ticket_number="O1", occurrence_type_id=1, start_datetime=DAYS[1], resolved_flag=True,
                               last_updated=DAYS[1], extracted_at=OLD, assets=[("plant", 1), ("plant", 3)]),
                          ticket(2, 2, 0), ticket(3, 1, 2), ticket(3, 2, 1), ticket(3, 1, 0),
                          outage(5, START + dt.timedelta(days=9), OLD), outage(6, DAYS[0], OLD)],
           "work_order": [dict(work_order_id=2, order_number="W2", maintenance_type_id=2, scheduled_date=DAYS[1].date(),
                               last_updated=DAYS[1], extracted_at=OLD, assets=[("plant", 3)])]}
BATCH = {**{t: rows + NEW_TYPES[t] for t, rows in TYPES.items()}, **feeds([TODAY], NEW),
         "grid_state": [STATES[0], {**STATES[1], "state_name": "Beta Coast"}, dict(state_id=3, state_code="CC", state_name="Gamma")],
         "plant": [plant(1, 1, dt.datetime(2026, 1, 5), NEW), plant(3, 2, dt.datetime(2026, 1, 20), NEW, 200)],
         "substation": [substation(2, 2, NEW)], "occurrence": [outage(6, TODAY, NEW, True)],
         "work_order": [dict(work_order_id=1, order_number="W1", maintenance_type_id=1, scheduled_date=DAYS[2].date(),
                             last_updated=TODAY, extracted_at=NEW, assets=[("substation", 2)])]}
BATCH["measurement"].append(dict(measurement_id=900, asset_type="substation", asset_id=1, frequency_hz=59, received_at=NEW,
                                 reading_timestamp=DAYS[1] + dt.timedelta(seconds=20)))  # in the minute of a written one
REFERENCE = ("grid_state", *TYPES)
EARLIER = {t: rows for t, rows in HISTORY.items() if t not in REFERENCE}


def sources(spark, *parts):
    return GridSources(spark, None, {t: spark.createDataFrame([r for p in parts for r in rows_of(t, p.get(t, []))], s)
                                     for t, s in SOURCE_SCHEMAS.items()})


def files_by_month(table):
    return {month: sorted(os.listdir(f"{table}/{month}")) for month in os.listdir(table) if "=" in month}


@pytest.fixture(scope="module")
def warehouses(spark):
    everything = sources(spark, EARLIER, BATCH)
    stepped, whole = (tempfile.mkdtemp(prefix="warehouse-", dir="/tmp") for _ in range(2))
    for folder, extracts in ((stepped, sources(spark, HISTORY)), (whole, everything)):
        v = GridVault(extracts, load_ts=OLD)
        grid_vault_run(v, os.path.join(folder, "vault"))
        grid_galaxy_run(GridGalaxy(v), os.path.join(folder, "galaxy"))
    before = {name: spark.read.parquet(f"{stepped}/galaxy/{name}").checkpoint() for name in DIMENSIONS}
    before["months"] = files_by_month(f"{stepped}/galaxy/fact_grid_occurrence")
    audit = warehouse_daily_increment(spark, everything, sources(spark, BATCH), stepped, "daily", load_ts=NEW)
    assert audit.filter("status <> 'SUCCESS'").count() == 0
    return stepped, whole, before


def by_name(spark, folder, name):
    """Rows of a galaxy table with the assets and states that its surrogate keys stand for."""
    df = spark.read.parquet(f"{folder}/galaxy/{name}")
    for dim in DIMENSIONS:
        key = dim.replace("dim_", "sk_")
        if key not in df.columns:
            continue
        d = spark.read.parquet(f"{folder}/galaxy/{dim}")
        ids = [c for c in (dim.replace("dim_", "hash_key_"), "start_date") if c in d.columns]
        if name != dim:
            df = df.join(d.select(key, F.concat_ws(" ", *ids).alias(f"{key}_is")), key, "left")
        df = df.drop(key)
    return rows_of_spark(df.drop("sk_monitoring_id", "sk_asset_status_id").select(*sorted(set(df.columns) - {
        "sk_monitoring_id", "sk_asset_status_id"})))


@pytest.mark.parametrize("name", [*DIMENSIONS, *MONTHLY_FACTS, *EVENT_FACTS])
def test_galaxy_equals_one_load(spark, warehouses, name):
    stepped, whole, _ = warehouses
    rows = by_name(spark, whole, name)
    assert rows and by_name(spark, stepped, name) == rows


def test_events_rewrite_only_the_months_they_leave_and_enter(spark, warehouses):
    """Outage 6 moves from December, where it was alone, to February; the one of November stays as it is."""
    stepped, _, before = warehouses
    table = f"{stepped}/galaxy/fact_grid_occurrence"
    after = files_by_month(table)
    assert after["sk_month=202511"] == before["months"]["sk_month=202511"]
    assert after["sk_month=202512"] != before["months"]["sk_month=202512"]
    found = {r.occurrence_id: r.sk_month for r in spark.read.parquet(table).collect()}
    assert (found["O5"], found["O6"], 202512 in found.values()) == (202511, 202602, False)


def test_vault_equals_one_load(spark, warehouses):
    stepped, whole, _ = warehouses
    for name, kind in DAILY_TABLES.items():
        got, want = (spark.read.parquet(f"{folder}/vault/{name}") for folder in (stepped, whole))
        cols = [c for c in want.columns if c != "load_date" or kind in ("link", "type2")]
        assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols)), name


def test_a_late_reading_of_a_written_minute_is_counted(spark, warehouses):
    for folder in warehouses[:2]:
        found = StoredVault(spark, f"{folder}/vault").crowded_minutes().collect()
        assert [(r.minute, r.n_readings, r.kept_timestamp) for r in found] == [(DAYS[1], 2, DAYS[1] + dt.timedelta(seconds=20))]


@pytest.mark.parametrize("fact", ["fact_energy_generation", "fact_energy_transmission", "fact_power_system_monitoring"])
def test_facts_of_written_readings_need_no_shuffle(spark, warehouses, fact):
    g = GridGalaxy(StoredVault(spark, f"{warehouses[0]}/vault"))
    for name in DIMENSIONS:
        setattr(g, name, spark.read.parquet(f"{warehouses[0]}/galaxy/{name}"))
    assert "Exchange hashpartitioning" not in getattr(g, fact)._jdf.queryExecution().executedPlan().toString()


def test_written_readings_are_shuffled_once(spark):
    """Corrections, the number of readings in a minute and the files of each month share one shuffle."""
    v = GridVault(sources(spark, HISTORY), load_ts=OLD)
    for kind in ("power_plant", "substation", "transmission_line"):
        plan = v.stored_readings(kind)._jdf.queryExecution().executedPlan().toString()
        assert [line for line in plan.splitlines() if "Exchange" in line and "_minute" in line and "rangepartitioning" not in line] == []


def test_written_rows_keep_their_surrogate_keys(spark, warehouses):
    stepped, _, before = warehouses
    for name in DIMENSIONS:
        old = before[name]
        ids = [c for c in (name.replace("dim_", "hash_key_"), "start_date", name.replace("dim_", "sk_")) if c in old.columns]
        assert old.select(*ids).exceptAll(spark.read.parquet(f"{stepped}/galaxy/{name}").select(*ids)).count() == 0, name


def test_type1_rows_keep_their_load_date_unless_changed(spark, warehouses):
    sat = spark.read.parquet(f"{warehouses[0]}/vault/sat_state_attributes")
    assert {r.state_name: r.load_date for r in sat.collect()} == {"Alpha": OLD, "Beta Coast": NEW, "Gamma": NEW}


def test_details_of_late_types_equal_one_load(spark):
    everything, history = sources(spark, EARLIER, BATCH), GridVault(sources(spark, HISTORY), load_ts=OLD)
    prior = {f"hub_{kind}": history.hub(kind) for kind in TYPES}
    prior |= {f"sat_{name}": getattr(history, name).satellite for name in ("occurrence_detail", "work_order_detail")}
    batch, written = with_late_types(everything, sources(spark, BATCH), prior)
    stepped = GridVault(batch, load_ts=NEW, code_sources=everything, prior=written)
    for name in ("occurrence_detail", "work_order_detail"):
        want = getattr(GridVault(everything, load_ts=OLD), name).satellite
        assert rows_of_spark(getattr(stepped, name).satellite.select(*want.columns)) == rows_of_spark(want)


def test_only_periods_told_differently_count_as_changed(spark):
    def versions(*rows):
        return spark.createDataFrame([("plant", *r) for r in rows], "part string, hash_key_asset string, start_date date, end_date date, told string")
    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    old = versions(("a", jan, None, "1"), ("b", jan, feb, "2"), ("b", feb, None, "3"), ("c", jan, None, "4"))
    new = versions(("a", jan, mar, "1"), ("a", mar, None, "5"), ("b", jan, feb, "6"), ("b", feb, None, "3"), ("c", jan, None, "4"),
                   ("d", feb, None, "7"))
    assert sorted(tuple(r)[1:3] for r in changed_periods(old, new).collect()) == [("a", mar), ("b", jan), ("d", feb)]
