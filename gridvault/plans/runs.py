"""Load runs: stage one (sources → vault), stage two (vault → dimensions and facts) and the daily
increment, each as ordered steps with an audit table, a failure stop and restart.

A run writes every target to ``<out>/<table>`` and appends one audit row per step to
``<out>/_audit``. A step that fails records a FAILED row with the error text and stops the run; a
rerun with the same ``run_id`` skips the steps the audit already marks SUCCESS. Loads are pure
functions of their inputs, so re-running a step rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import traceback
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType, TimestampType)

from gridvault.operators.merge import upsert
from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.vault import MASTER_SATELLITES, GridVault
from gridvault.session import checkpoint_root
from gridvault.sources.tables import write_table

AUDIT_SCHEMA = StructType([StructField("run_id", StringType()), StructField("step", StringType()),
                           StructField("source", StringType()), StructField("targets", StringType()),
                           StructField("status", StringType()), StructField("rows_written", LongType()),
                           StructField("seconds", DoubleType()), StructField("started_at", TimestampType()),
                           StructField("message", StringType())])


@dataclass
class Step:
    """One ordered step: a source label and the tables it writes (name → (frame, partition columns))."""

    name: str
    source: str
    targets: Callable[[], dict[str, tuple[DataFrame, Sequence[str]]]]
    before_write: Callable[[dict[str, DataFrame]], None] | None = None
    extra: dict = field(default_factory=dict)
    laid_out: bool = False  # the rows already lie by partition (see write_table)


def written_table(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """A table that an earlier run wrote, or None. It is checkpointed, so its folder may be overwritten."""
    try:
        df = spark.read.parquet(os.path.join(out, name))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def read_audit(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "_audit")
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], AUDIT_SCHEMA)
        raise


def run_steps(spark: SparkSession, steps: Sequence[Step], out: str, run_id: str,
              replace_all: bool = True) -> DataFrame:
    """Run ``steps`` in order, writing targets under ``out`` and auditing each step. With
    ``replace_all`` a partitioned target is replaced whole; otherwise only the partitions present
    in the new rows are rewritten (an incremental load)."""
    done = {r["step"] for r in read_audit(spark, out)
            .filter((F.col("run_id") == run_id) & (F.col("status") == "SUCCESS")).select("step").collect()}
    audit_path = os.path.join(out, "_audit")
    for step in steps:
        if step.name in done:
            continue
        started = dt.datetime.now(dt.timezone.utc)
        t0 = time.perf_counter()
        try:
            targets = step.targets()
            if step.before_write is not None:
                step.before_write({k: v[0] for k, v in targets.items()})
            rows = 0
            for table, (df, partition_by) in targets.items():
                rows += write_table(df, os.path.join(out, table), partition_by, replace_all=replace_all,
                                    laid_out=step.laid_out)
            status, message = "SUCCESS", None
        except Exception as err:
            rows, status = None, "FAILED"
            message = "".join(traceback.format_exception_only(type(err), err))
        row = (run_id, step.name, step.source, ",".join(sorted(targets)) if status == "SUCCESS" else None,
               status, rows, time.perf_counter() - t0, started.replace(tzinfo=None), message)
        spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path)
        if status == "FAILED":
            raise RuntimeError(f"step {step.name} failed: {message}")
    return read_audit(spark, out).filter(F.col("run_id") == run_id)


# ---- stage one --------------------------------------------------------------------------------

def _month(col: str) -> F.Column:
    return F.date_format(col, "yyyy-MM")


def vault_tables(v: GridVault) -> dict[str, list[str]]:
    """The 34 vault tables grouped by the step (source) that loads them."""
    return {
        "state": ["hub_state", "sat_state_attributes"],
        "occurrence_type": ["hub_occurrence_type", "sat_occurrence_type_attributes"],
        "maintenance_type": ["hub_maintenance_type", "sat_maintenance_type_attributes"],
        "plant": ["hub_power_plant", "sat_power_plant_attributes", "sat_power_plant_status", "link_power_plant_state"],
        "substation": ["hub_substation", "sat_substation_attributes", "sat_substation_status", "link_substation_state"],
        "transmission_line": ["hub_transmission_line", "sat_line_attributes", "sat_line_status",
                              "link_transmission_line_substation"],
        "generation_reading": ["sat_gen_reading"],
        "measurement": ["sat_substation_measurement", "sat_line_measurement"],
        "occurrence": ["hub_occurrence", "sat_occurrence_detail"],
        "occurrence_asset": ["link_occurrence_power_plant", "link_occurrence_substation",
                             "link_occurrence_transmission_line"],
        "work_order": ["hub_work_order", "sat_work_order_detail"],
        "work_order_asset": ["link_work_order_power_plant", "link_work_order_substation",
                             "link_work_order_transmission_line"],
        "asset_status": ["sat_power_plant_daily_snapshot", "sat_substation_daily_snapshot", "sat_line_daily_snapshot"],
    }


READING_SOURCES = ("generation_reading", "measurement")  # their tables are built month by month
KIND_OF_TABLE = {"power_plant": "power_plant", "substation": "substation", "transmission_line": "transmission_line",
                 "line": "transmission_line"}


def vault_table(v: GridVault, name: str) -> tuple[DataFrame, list[str]]:
    """One vault table by name with the columns it is partitioned by when written."""
    if name.startswith("hub_"):
        return v.hub(name.removeprefix("hub_")), []
    if name == "sat_state_attributes":
        return v.sat_state_attributes, []
    if name in ("sat_occurrence_type_attributes", "sat_maintenance_type_attributes"):
        return v.sat_type_attributes(name.split("_")[1]), []
    if name in MASTER_SATELLITES:
        return v.master_satellite(name).satellite, []
    if name == "sat_occurrence_detail":
        return v.occurrence_detail.satellite, []
    if name == "sat_work_order_detail":
        return v.work_order_detail.satellite, []
    if name in ("link_power_plant_state", "link_substation_state"):
        kind = "power_plant" if "plant" in name else "substation"
        link = v.asset_state_links(kind).withColumnRenamed("hash_key_asset", f"hash_key_{kind}")
        return link, []
    if name == "link_transmission_line_substation":
        return v.line_substation_links, []
    if name.startswith("link_occurrence_") or name.startswith("link_work_order_"):
        event = "occurrence" if name.startswith("link_occurrence_") else "work_order"
        kind = name.removeprefix(f"link_{event}_")
        links = v.occurrence_asset_links if event == "occurrence" else v.work_order_asset_links
        return (links.filter(F.col("asset_kind") == kind).drop("asset_kind")
                     .withColumnRenamed("hash_key_asset", f"hash_key_{kind}")), []
    if name == "sat_gen_reading":
        return v.stored_readings("power_plant"), ["reading_month"]
    if name in ("sat_substation_measurement", "sat_line_measurement"):
        kind = "substation" if "substation" in name else "transmission_line"
        return v.stored_readings(kind), ["reading_month"]
    if name.endswith("_daily_snapshot"):
        kind = KIND_OF_TABLE[name.removeprefix("sat_").removesuffix("_daily_snapshot")]
        snap = (v.snapshots.filter(F.col("asset_kind") == kind).drop("asset_kind")
                 .withColumnRenamed("hash_key_asset", f"hash_key_{kind}"))
        return snap.withColumn("snapshot_month", _month("snapshot_date")), ["snapshot_month"]
    raise KeyError(name)


BACKDATED = "effective date precedes the start of the open version"


def grid_vault_run(v: GridVault, out: str, run_id: str = "vault") -> DataFrame:
    """Stage one: load every source into the vault step by step, with audit, failure stop and
    restart. The first step writes the source rows that break a schema rule, with the rules' names,
    under ``<out>/_quarantine/<table>``; back-dated change rows are quarantined with their reason
    under ``<out>/_rejects/<satellite>``. Hubs and Type 1 satellites that an earlier run wrote to ``out`` are loaded
    onto: keys are never lost, and unchanged rows keep their load date."""
    from gridvault.plans.checks import SOURCE_RULES, quarantine_rows
    lasting = [t for tables in vault_tables(v).values() for t in tables
               if t.startswith("hub_") or t.endswith("_attributes") and t not in MASTER_SATELLITES]
    written = {t: df for t in lasting if (df := written_table(v.spark, out, t)) is not None}
    if written:
        v = v.onto(written)
    steps = [Step("source_rules", "all sources",
                  lambda: {f"_quarantine/{t}": (quarantine_rows(v.sources, t), []) for t in SOURCE_RULES})]

    def with_reason(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("_code", "business_key").withColumn("reason", F.lit(BACKDATED))
    rejects = {"sat_occurrence_detail": lambda: with_reason(v.occurrence_detail.rejects),
               "sat_work_order_detail": lambda: with_reason(v.work_order_detail.rejects)}
    rejects.update({n: (lambda n=n: with_reason(v.master_satellite(n).rejects)) for n in MASTER_SATELLITES})
    for source, tables in vault_tables(v).items():
        def targets(tables=tables):
            out_tables = {t: vault_table(v, t) for t in tables}
            for t in tables:
                if t in rejects:
                    out_tables[f"_rejects/{t}"] = (rejects[t](), [])
            return out_tables
        steps.append(Step(source, source, targets, laid_out=source in READING_SOURCES))
    return run_steps(v.spark, steps, out, run_id)


# ---- stage two --------------------------------------------------------------------------------

DIMENSIONS = ["dim_state", "dim_occurrence_type", "dim_maintenance_type", "dim_power_plant", "dim_substation",
              "dim_transmission_line"]


def with_month(df: DataFrame) -> DataFrame:
    """A fact with the month (``yyyymm``) by which it is split when written."""
    return df.withColumn("sk_month", (F.col("sk_date") / 100).cast("int"))


def dim_date_keeping_holidays(g: GridGalaxy, existing: DataFrame | None) -> DataFrame:
    """The calendar, keeping the holiday flags a previous load set (an upsert that preserves them)."""
    fresh = g.dim_date
    if existing is None:
        return fresh
    return upsert(existing.select(*fresh.columns), fresh, ["sk_date"], preserve=["holiday_flag"])


def grid_galaxy_run(g: GridGalaxy, out: str, run_id: str = "galaxy") -> DataFrame:
    """Stage two: calendar, time of day, junk flags, Type 1 and Type 2 dimensions, then the six facts
    (partitioned by month), with audit and restart. The calendar keeps holiday flags already set in
    ``<out>/dim_date``, and rows of dimensions written there keep their surrogate keys; the generation fact's grain must be unique, and asset-minutes of the
    monitoring feed that held several readings are reported under ``<out>/_reports``."""
    spark = g.spark
    written = {name: df for name in DIMENSIONS if (df := written_table(spark, out, name)) is not None}
    if written:
        g = GridGalaxy(g.vault, g.start, g.end, written)

    from gridvault.plans.operations import reading_grain_conflicts
    by_month = g.vault.BY_MONTH
    steps = [
        Step("dim_date", "vault", lambda: {"dim_date": (dim_date_keeping_holidays(g, written_table(spark, out, "dim_date")), [])}),
        Step("dim_time_of_day", "generated", lambda: {"dim_time_of_day": (g.dim_time_of_day, [])}),
        Step("dim_junk_flags", "generated", lambda: {"dim_junk_flags": (g.dim_junk_flags, [])}),
        Step("dim_state", "vault", lambda: {"dim_state": (g.dim_state, [])}),
        Step("dim_occurrence_type", "vault", lambda: {"dim_occurrence_type": (g.dim_occurrence_type, [])}),
        Step("dim_maintenance_type", "vault", lambda: {"dim_maintenance_type": (g.dim_maintenance_type, [])}),
        Step("dim_power_plant", "vault", lambda: {"dim_power_plant": (g.dim_power_plant, [])}),
        Step("dim_substation", "vault", lambda: {"dim_substation": (g.dim_substation, [])}),
        Step("dim_transmission_line", "vault", lambda: {"dim_transmission_line": (g.dim_transmission_line, [])}),
        Step("fact_energy_generation", "vault",
             lambda: {"fact_energy_generation": (with_month(g.fact_energy_generation), ["sk_month"])}, laid_out=by_month),
        Step("fact_energy_transmission", "vault",
             lambda: {"fact_energy_transmission": (with_month(g.fact_energy_transmission), ["sk_month"])}, laid_out=by_month),
        Step("fact_power_system_monitoring", "vault",
             lambda: {"fact_power_system_monitoring": (with_month(g.fact_power_system_monitoring), ["sk_month"]),
                      "_reports/reading_grain_conflicts": (reading_grain_conflicts(g.vault), [])}, laid_out=by_month),
        Step("fact_grid_occurrence", "vault",
             lambda: {"fact_grid_occurrence": (with_month(g.fact_grid_occurrence), ["sk_month"])}),
        Step("fact_maintenance", "vault",
             lambda: {"fact_maintenance": (with_month(g.fact_maintenance), ["sk_month"])}),
        Step("fact_asset_status", "vault",
             lambda: {"fact_asset_status": (with_month(g.fact_asset_status), ["sk_month"])}, laid_out=by_month),
    ]
    return run_steps(spark, steps, out, run_id)
