"""Ready-made jobs: each reads the extracts under a folder and returns one result DataFrame.

Every function takes ``(spark, path)`` where ``path`` holds one ``<table>.parquet`` per extract, and
returns a lazy DataFrame; the caller decides whether to write, show or collect it. Parameters of the
underlying reports keep their documented defaults and can be passed as keywords.

Jobs on the same folder within one Spark application share one :class:`GridGalaxy`, so the small
staged tables (Type 2 fold states and dimensions, checkpointed in the shared checkpoint folder) are
built once and read by every later report, the way a warehouse builds its dimensions once per load
and serves many queries from them. When a file of the folder has changed, the next job builds them anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridvault.plans import analytics as A
from gridvault.plans import changes as H
from gridvault.plans import checks as C
from gridvault.plans import deliveries as D
from gridvault.plans import disturbances as B
from gridvault.plans import grid_flows as W
from gridvault.plans import monitoring as M
from gridvault.plans import operations as O
from gridvault.plans import runs as R
from gridvault.plans.galaxy import HORIZON_END, HORIZON_START, GridGalaxy
from gridvault.plans.vault import GridVault
from gridvault.session import work_dir
from gridvault.sources.tables import read_sources, write_table
from gridvault.streaming import changes as SC
from gridvault.streaming import feeds as S

# Minutes between a plant's readings, used to turn summed MW into MWh.
GENERATION_INTERVAL_MINUTES = 30


_OPEN: dict[tuple[str, str], tuple[int, GridGalaxy]] = {}


def _state_of(spark: SparkSession, path: str) -> int:
    """A number that changes when a Parquet file under ``path`` is added, removed or rewritten; reads no contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                  .load(path).select(F.xxhash64("path", "modificationTime", "length").alias("h")))
    return files.agg(F.bit_xor("h")).first()[0] or 0


def galaxy(spark: SparkSession, path: str) -> GridGalaxy:
    """The warehouse of the extracts under ``path`` for this Spark application."""
    key, state = (spark.sparkContext.applicationId, path.rstrip("/")), _state_of(spark, path)
    if key not in _OPEN or _OPEN[key][0] != state:
        _OPEN[key] = state, GridGalaxy(GridVault(read_sources(spark, path)))
    return _OPEN[key][1]


def vault(spark: SparkSession, path: str, load_ts: dt.datetime | None = None,
          written: dict[str, DataFrame] | None = None) -> GridVault:
    """The vault of the extracts under ``path`` for this Spark application.

    A ``load_ts``, or tables ``written`` by earlier loads (hubs and Type 1 satellites by name), give a vault of its own."""
    if load_ts is None and not written:
        return galaxy(spark, path).vault
    return GridVault(read_sources(spark, path), load_ts=load_ts, prior=written)


# ---- vault tables -----------------------------------------------------------------------------

def vault_hub_keys(spark: SparkSession, path: str, load_ts: dt.datetime | None = None,
                   written: dict[str, DataFrame] | None = None) -> DataFrame:
    """All eight hubs: one row per business key with its hash key and first load date."""
    return vault(spark, path, load_ts, written).hub_keys


def vault_state_attributes(spark: SparkSession, path: str, load_ts: dt.datetime | None = None,
                           written: dict[str, DataFrame] | None = None) -> DataFrame:
    """Type 1 satellite of states."""
    return vault(spark, path, load_ts, written).sat_state_attributes


def vault_type_attributes(spark: SparkSession, path: str, load_ts: dt.datetime | None = None,
                          written: dict[str, DataFrame] | None = None) -> DataFrame:
    """Type 1 satellites of occurrence and maintenance types in one frame."""
    v = vault(spark, path, load_ts, written)
    occ = v.sat_type_attributes("occurrence").select(
        F.lit("occurrence").alias("type_kind"), F.col("hash_key_occurrence_type").alias("hash_key"), "category",
        "subtype", F.col("severity_level").alias("level"), "hash_diff", "load_date", "record_source")
    mt = v.sat_type_attributes("maintenance").select(
        F.lit("maintenance").alias("type_kind"), F.col("hash_key_maintenance_type").alias("hash_key"), "category",
        "subtype", F.col("priority_level").alias("level"), "hash_diff", "load_date", "record_source")
    return occ.unionByName(mt)


def _master_sat(name: str):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return vault(spark, path).master_satellite(name).satellite
    job.__name__ = name
    job.__doc__ = f"The Type 2 satellite {name}, folded over every extract in load order."
    return job


vault_power_plant_attributes = _master_sat("sat_power_plant_attributes")
vault_power_plant_status = _master_sat("sat_power_plant_status")
vault_substation_attributes = _master_sat("sat_substation_attributes")
vault_substation_status = _master_sat("sat_substation_status")
vault_line_attributes = _master_sat("sat_line_attributes")
vault_line_status = _master_sat("sat_line_status")


def vault_occurrence_detail(spark: SparkSession, path: str) -> DataFrame:
    """Type 2 satellite of incident tickets."""
    return vault(spark, path).occurrence_detail.satellite


def vault_work_order_detail(spark: SparkSession, path: str) -> DataFrame:
    """Type 2 satellite of work orders."""
    return vault(spark, path).work_order_detail.satellite


def vault_asset_state_links(spark: SparkSession, path: str) -> DataFrame:
    """Links from plants and substations to every state they were extracted in."""
    v = vault(spark, path)
    cols = ["link_kind", "hash_key_link", "hash_key_asset", "hash_key_state", "load_date", "record_source"]
    p = v.asset_state_links("power_plant").withColumn("link_kind", F.lit("power_plant_state")).select(*cols)
    s = v.asset_state_links("substation").withColumn("link_kind", F.lit("substation_state")).select(*cols)
    return p.unionByName(s)


def vault_line_substation_links(spark: SparkSession, path: str) -> DataFrame:
    """Links from lines to their origin and destination substations."""
    return vault(spark, path).line_substation_links


def vault_occurrence_asset_links(spark: SparkSession, path: str) -> DataFrame:
    """Links from tickets to the assets they list."""
    return vault(spark, path).occurrence_asset_links


def vault_work_order_asset_links(spark: SparkSession, path: str) -> DataFrame:
    """Links from work orders to the assets they list."""
    return vault(spark, path).work_order_asset_links


def vault_generation_readings(spark: SparkSession, path: str) -> DataFrame:
    """Reading satellite of plant generation."""
    return vault(spark, path).sat_gen_reading


def vault_substation_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Reading satellite of substation telemetry."""
    return vault(spark, path).sat_measurement("substation")


def vault_line_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Reading satellite of line telemetry."""
    return vault(spark, path).sat_measurement("transmission_line")


def vault_asset_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Daily snapshot satellites of all asset kinds."""
    return vault(spark, path).snapshots


# ---- dimensions and facts ---------------------------------------------------------------------

def _galaxy_table(name: str):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return getattr(galaxy(spark, path), name)
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} table built from the vault of the extracts."
    return job


def dim_date(spark: SparkSession, path: str, start: dt.date = HORIZON_START, end: dt.date = HORIZON_END) -> DataFrame:
    """Calendar from ``start`` to ``end``, widened to every date the vault holds."""
    return GridGalaxy(vault(spark, path), start, end).dim_date


dim_state = _galaxy_table("dim_state")
dim_occurrence_type = _galaxy_table("dim_occurrence_type")
dim_maintenance_type = _galaxy_table("dim_maintenance_type")
dim_power_plant = _galaxy_table("dim_power_plant")
dim_substation = _galaxy_table("dim_substation")
dim_transmission_line = _galaxy_table("dim_transmission_line")
fact_energy_generation = _galaxy_table("fact_energy_generation")
fact_energy_transmission = _galaxy_table("fact_energy_transmission")
fact_power_system_monitoring = _galaxy_table("fact_power_system_monitoring")
fact_grid_occurrence = _galaxy_table("fact_grid_occurrence")
fact_maintenance = _galaxy_table("fact_maintenance")
fact_asset_status = _galaxy_table("fact_asset_status")


# ---- reports ----------------------------------------------------------------------------------

def energy_by_plant(spark, path, interval_minutes: float = GENERATION_INTERVAL_MINUTES):
    """MWh generated per plant over the whole period."""
    return A.energy_by_plant(galaxy(spark, path), interval_minutes)


def generation_extremes(spark, path, k: int = 5, interval_minutes: float = GENERATION_INTERVAL_MINUTES):
    """The k plants that generated most and least."""
    return A.generation_extremes(galaxy(spark, path), k, interval_minutes)


def generation_trend(spark, path, interval_minutes: float = GENERATION_INTERVAL_MINUTES):
    """Daily MWh over all plants and its change from the previous day."""
    return A.generation_trend(galaxy(spark, path), interval_minutes)


def top_line_flows(spark, path, k: int = 10):
    """The k lines with the highest average flow."""
    return A.top_line_flows(galaxy(spark, path), k)


def critical_substations(spark, path, k: int = 10):
    """Substations ranked by serious incidents, then affected load."""
    return A.critical_substations(galaxy(spark, path), k)


def transmission_bottlenecks(spark, path, k: int = 10):
    """Lines by loss ratio and peak-to-average flow."""
    return A.transmission_bottlenecks(galaxy(spark, path), k)


def occurrence_frequency(spark, path):
    """Distinct tickets per occurrence type."""
    return A.occurrence_frequency(galaxy(spark, path))


def average_outage_duration(spark, path):
    """Mean duration of ended outage tickets."""
    return A.average_outage_duration(galaxy(spark, path))


def overdue_maintenance(spark, path):
    """Distinct overdue work orders per category and priority."""
    return A.overdue_maintenance(galaxy(spark, path))


def lowest_availability(spark, path, k: int = 10):
    """The k assets of each kind with the lowest mean availability."""
    return A.lowest_availability(galaxy(spark, path), k)


def frequency_compliance(spark, path, lo: float = 59.9, hi: float = 60.1):
    """Daily share of readings inside the frequency band."""
    return A.frequency_compliance(galaxy(spark, path), lo, hi)


def grid_stability(spark, path):
    """Daily frequency deviation and range, and mean reliability."""
    return A.grid_stability(galaxy(spark, path))


def assets_in_operation(spark, path):
    """In-operation count per day and asset kind."""
    return A.assets_in_operation(galaxy(spark, path))


def period_aggregates(spark, path, interval_minutes: float = GENERATION_INTERVAL_MINUTES):
    """Daily and monthly generation per plant, respecting additivity."""
    return A.period_aggregates(galaxy(spark, path), interval_minutes)


def restrict_to_areas(spark, path, areas=("Southern Area",)):
    """Generation fact rows of plants in the given control areas."""
    return A.restrict_to_areas(galaxy(spark, path), areas)


def capacity_factor_by_state_month(spark, path, interval_minutes: float = GENERATION_INTERVAL_MINUTES):
    """Monthly energy and capacity factor per state and plant type."""
    return A.capacity_factor_by_state_month(galaxy(spark, path), interval_minutes)


def peak_offpeak_generation(spark, path, interval_minutes: float = GENERATION_INTERVAL_MINUTES):
    """Energy by plant type in peak and off-peak hours."""
    return A.peak_offpeak_generation(galaxy(spark, path), interval_minutes)


def substation_load_profile(spark, path):
    """Average substation load and reliability by period of day and shift."""
    return A.substation_load_profile(galaxy(spark, path))


def outage_impact_by_state(spark, path):
    """Daily incident impact per state."""
    return A.outage_impact_by_state(galaxy(spark, path))


def mean_time_to_repair(spark, path):
    """Mean duration of resolved incidents per asset kind and category."""
    return A.mean_time_to_repair(galaxy(spark, path))


def maintenance_cost_by_month(spark, path):
    """Monthly maintenance cost and hours per category."""
    return A.maintenance_cost_by_month(galaxy(spark, path))


def state_generation_share(spark, path, interval_minutes: float = GENERATION_INTERVAL_MINUTES):
    """Each state's share of daily energy, ranked within the day."""
    return A.state_generation_share(galaxy(spark, path), interval_minutes)


def asset_event_timeline(spark, path):
    """Per asset, its tickets and work orders in time order."""
    return O.asset_event_timeline(galaxy(spark, path))


def latest_reading_per_asset(spark, path):
    """Each asset's latest reading with its current status."""
    return O.latest_reading_per_asset(vault(spark, path))


def line_endpoint_flows(spark, path):
    """Flow and losses between pairs of states by line endpoints."""
    return O.line_endpoint_flows(galaxy(spark, path))


def bridge_table(spark, path):
    """Ticket → asset → state bridge."""
    return O.bridge_table(vault(spark, path))


def pit_table(spark, path, first=None, last=None):
    """Point-in-time table of the plant satellites."""
    return O.pit_table(vault(spark, path), first, last)


def fill_reading_gaps(spark, path, step_minutes: int = 30):
    """Interpolated readings for gaps in each plant's series."""
    return O.fill_reading_gaps(vault(spark, path), step_minutes)


def late_reading_report(spark, path, threshold_minutes: int = 60):
    """How late telemetry arrives per feed and day."""
    return O.late_reading_report(vault(spark, path), threshold_minutes)


def approx_reporting_assets(spark, path):
    """Distinct assets reporting per day and asset type."""
    return O.approx_reporting_assets(vault(spark, path))


def approx_frequency_quantiles(spark, path):
    """Approximate daily frequency percentiles of substations."""
    return O.approx_frequency_quantiles(vault(spark, path))


def frequency_excursions(spark, path, lo: float = 59.9, hi: float = 60.1):
    """Runs of consecutive out-of-band substation readings."""
    return O.frequency_excursions(vault(spark, path), lo, hi)


def reading_grain_conflicts(spark, path):
    """Asset-minutes with more than one reading."""
    return O.reading_grain_conflicts(vault(spark, path))


def line_loading(spark, path):
    """Loading of each line reading against the line's thermal limit of that day."""
    return A.line_loading(galaxy(spark, path), read_sources(spark, path)["line_rating"])


def state_energy_balance(spark, path):
    """Daily generation, imports, exports, load and losses of each state."""
    return W.state_energy_balance(galaxy(spark, path))


def line_contingency(spark, path):
    """Substations that the loss of each single line would cut off."""
    return W.line_contingency(galaxy(spark, path))


def reroute_lost_lines(spark, path):
    """Where the power of lines out of operation flows instead, and which lines it overloads."""
    return B.reroute_lost_lines(galaxy(spark, path), read_sources(spark, path)["line_rating"])


def grid_disturbances(spark, path, window: int = 60):
    """Incident tickets grouped by disturbance; related tickets start at most ``window`` minutes apart."""
    return B.grid_disturbances(galaxy(spark, path), window)


def substation_load_forecast(spark, path, out: str | None = None):
    """Hourly load of the last day, forecast from earlier days. Written to ``out/forecast``, and its error beside that of
    repeating the day before to ``out/error`` (a fresh folder under the checkpoint location by default)."""
    out = out or work_dir(spark, "substation_load_forecast")
    write_table(W.substation_load_forecast(vault(spark, path)), f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    write_table(W.forecast_errors(forecast), f"{out}/error")
    return forecast.drop("day_before_mw")


def reconcile_telemetry_load(spark, path):
    """Delivered telemetry rows by what became of them."""
    return D.reconcile_telemetry_load(galaxy(spark, path))


def generation_restatements(spark, path):
    """Every change of a plant's published daily energy."""
    return D.generation_restatements(vault(spark, path))


def unmatched_fact_rows(spark, path):
    """Fact source rows outside every version of their asset."""
    return O.unmatched_fact_rows(galaxy(spark, path))


def reject_backdated_changes(spark, path):
    """Change rows the Type 2 folds reject as back-dated."""
    return O.reject_backdated_changes(vault(spark, path))


def plant_history_as_known(spark, path):
    """Each plant's history by day, as known at any moment."""
    return O.plant_history_as_known(vault(spark, path))


def readings_before_incidents(spark, path):
    """The last reading of each incident's assets before it began."""
    return O.readings_before_incidents(galaxy(spark, path))


def area_frequency_report(spark, path, out: str | None = None):
    """Weekly and monthly frequency per control area, from daily summaries written to ``out``."""
    return M.area_frequency_report(galaxy(spark, path), out or work_dir(spark, "area_frequency_report"))


def peak_open_outages(spark, path):
    """The most outages open at once in each state, and when."""
    return M.peak_open_outages(galaxy(spark, path))


def frequency_drift(spark, path, slack: str = "0.02", limit: str = "0.1", alarm: str = "0.2"):
    """Lasting drifts of substations' frequency."""
    return M.frequency_drift(vault(spark, path), slack=slack, limit=limit, alarm=alarm)


# ---- checks -----------------------------------------------------------------------------------

def check_source_rules(spark, path):
    """Rule violations of the source rows per table and rule."""
    return C.check_source_rules(read_sources(spark, path))


def check_duplicate_keys(spark, path):
    """Key values held by more than one source row."""
    return C.check_duplicate_keys(read_sources(spark, path))


def check_orphan_references(spark, path):
    """References to ids no master holds."""
    return C.check_orphan_references(read_sources(spark, path))


def check_available_capacity(spark, path):
    """Readings of unknown plants or above installed capacity."""
    return C.check_available_capacity(read_sources(spark, path))


def check_history_invariants(spark, path):
    """History invariants of satellites, dimensions and facts."""
    return C.check_history_invariants(galaxy(spark, path))



# ---- runs and streams -------------------------------------------------------------------------

def grid_vault_run(spark, path, out: str | None = None, run_id: str = "vault"):
    """Stage one into ``out`` (a fresh folder under the checkpoint location by default); returns
    the run's audit rows."""
    return R.grid_vault_run(vault(spark, path), out or work_dir(spark, "grid_vault_run"), run_id)


def grid_galaxy_run(spark, path, out: str | None = None, run_id: str = "galaxy", start: dt.date = HORIZON_START,
                    end: dt.date = HORIZON_END):
    """Stage two into ``out``, with a calendar from ``start`` to ``end``; returns the run's audit rows."""
    g = galaxy(spark, path)
    if (start, end) != (g.start, g.end):
        g = GridGalaxy(g.vault, start, end)
    return R.grid_galaxy_run(g, out or work_dir(spark, "grid_galaxy_run"), run_id)


def load_audit(spark, path):
    """Rows inserted, updated, closed or rejected per vault target over all loads."""
    return H.load_audit(vault(spark, path))


def vault_change_feed(spark, path):
    """Rows that each load inserted, updated or closed in the vault."""
    return H.vault_change_feed(vault(spark, path))


def telemetry_stream_upsert(spark, path, state_dir: str | None = None):
    """The reading satellites kept current from the measurement stream."""
    return S.telemetry_stream_upsert(spark, path, state_dir)


def master_change_stream(spark, path, state_dir: str | None = None):
    """The plant attribute satellite kept current from the plant change stream."""
    return S.master_change_stream(spark, path, state_dir)


def asset_ticket_change_stream(spark, path, state_dir: str | None = None):
    """The satellites of substations, lines, tickets and work orders kept current from their change streams."""
    return SC.asset_ticket_change_stream(spark, path, state_dir)


def windowed_frequency_stream(spark, path, state_dir: str | None = None):
    """Fifteen-minute substation frequency statistics from the telemetry stream."""
    return S.windowed_frequency_stream(spark, path, state_dir=state_dir)
