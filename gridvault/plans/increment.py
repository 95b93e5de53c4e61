"""The daily increment: fold one new extract batch into a written warehouse, rewriting only the months that it
touches.

Every target is first computed from the current tables into ``<warehouse>/_staging/<run_id>`` and
then published over the target in a separate step. A stop during publishing is resumed from the
staged copy, never from a half-written target, so a rerun with the same ``run_id`` finishes the
increment exactly once.

A month's facts are written anew if the batch brings readings or snapshots of that month, or if an asset's version
that is valid in it now reads otherwise: another surrogate key, state or capacity. Assets keep their surrogate keys, so
all other months stay as they are. The facts of tickets and work orders change by event (see
:mod:`gridvault.plans.event_facts`), which touches only the months that an event leaves or enters.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridvault.functions.hashing import hash_key
from gridvault.functions.timekeys import minute_floor
from gridvault.operators.merge import count_on_latest, upsert_changed
from gridvault.operators.temporal import valid_on
from gridvault.plans.event_facts import EVENT_FACTS, changed_events, empty_months, months_after, months_of
from gridvault.plans.galaxy import KIND_CODE, GridGalaxy
from gridvault.plans.runs import DIMENSIONS, Step, dim_date_keeping_holidays, run_steps, vault_table, vault_tables, with_month
from gridvault.plans.stored import StoredVault, read_vault_table
from gridvault.plans.vault import MASTER_SATELLITES, GridVault
from gridvault.sources.tables import GridSources

DAILY_TABLES = {
    "hub_state": "hub", "hub_occurrence_type": "hub", "hub_maintenance_type": "hub", "hub_power_plant": "hub",
    "hub_substation": "hub", "hub_transmission_line": "hub", "hub_occurrence": "hub", "hub_work_order": "hub",
    "sat_state_attributes": "type1", "sat_occurrence_type_attributes": "type1",
    "sat_maintenance_type_attributes": "type1",
    **{name: "type2" for name in MASTER_SATELLITES}, "sat_occurrence_detail": "type2", "sat_work_order_detail": "type2",
    "link_power_plant_state": "link", "link_substation_state": "link", "link_transmission_line_substation": "link",
    "link_occurrence_power_plant": "link", "link_occurrence_substation": "link",
    "link_occurrence_transmission_line": "link", "link_work_order_power_plant": "link",
    "link_work_order_substation": "link", "link_work_order_transmission_line": "link",
    "sat_gen_reading": "reading", "sat_substation_measurement": "reading", "sat_line_measurement": "reading",
    "sat_power_plant_daily_snapshot": "snapshot", "sat_substation_daily_snapshot": "snapshot",
    "sat_line_daily_snapshot": "snapshot",
}
READING_KEYS = {"sat_gen_reading": ("hash_key_power_plant", "reading_timestamp", "reading_month"),
                "sat_substation_measurement": ("hash_key_substation", "reading_timestamp", "reading_month"),
                "sat_line_measurement": ("hash_key_transmission_line", "reading_timestamp", "reading_month"),
                "sat_power_plant_daily_snapshot": ("hash_key_power_plant", "snapshot_date", "snapshot_month"),
                "sat_substation_daily_snapshot": ("hash_key_substation", "snapshot_date", "snapshot_month"),
                "sat_line_daily_snapshot": ("hash_key_transmission_line", "snapshot_date", "snapshot_month")}
MONTHLY_FACTS = ["fact_energy_generation", "fact_energy_transmission", "fact_power_system_monitoring", "fact_asset_status"]
#: Ids of newly delivered assets that a scan of earlier feeds takes as a filter; more of them are joined instead.
FILTERED_IDS = 1_000


def _merged(name: str, kind: str, batch_vault: GridVault, current: DataFrame) -> tuple[DataFrame, list[str]]:
    new, partition_by = vault_table(batch_vault, name)
    if kind == "link":
        # Insert-only: relationships already present keep their row and first load date.
        ids = [c for c in current.columns if c not in ("load_date", "record_source")]
        fresh = new.join(current.select(*ids), ids, "left_anti")
        return current.unionByName(fresh.select(*current.columns)), []
    if name not in READING_KEYS:
        return new, []  # the batch vault has folded the batch onto the current table
    key, grain_time, month = READING_KEYS[name]
    values = [c for c in new.columns if c not in (key, grain_time, month, "load_date", "record_source", "in_minute")]
    touched = new.select(month).distinct()
    old = current.join(F.broadcast(touched), month, "left_semi").withColumn("_day", F.to_date(grain_time))
    # Only days of assets that the batch brings rows of are merged; all other rows of the month stay as they lie.
    days = F.broadcast(new.select(key, F.to_date(grain_time).alias("_day")).distinct())
    batch = new.withColumn("_order", F.lit(0))
    merged = upsert_changed(batch, [key, grain_time, month], values, ["_order"], existing=old.join(days, [key, "_day"], "left_semi"))
    if "in_minute" in new.columns:
        merged = count_on_latest(merged.withColumn("_minute", minute_floor(grain_time)), [month, key, "_minute"], grain_time,
                                 "in_minute").drop("_minute")
    kept = old.join(days, [key, "_day"], "left_anti").select(*merged.columns)
    return kept.unionByName(merged.hint("rebalance", F.col(month))).withColumn("record_source", F.lit(batch_vault.record_source)), partition_by


def with_late_masters(sources: GridSources, batch: GridSources, known_states: DataFrame) -> GridSources:
    """The batch plus earlier rows that refer to assets or states first delivered in this batch.

    Such rows were dropped by earlier loads (what they refer to was unknown then); a full load over all
    extracts keeps them, so the increment re-reads them. Only rows of the new ids are read: a
    semi-join with the (small) set of newly delivered ids. ``known_states`` holds the ``state_code`` of earlier loads.
    """
    earlier = {}
    new_states = sources["grid_state"].join(known_states.select("state_code"), "state_code", "left_anti").select("state_id")
    for table in ("plant", "substation"):
        earlier[table] = sources[table].join(new_states, "state_id", "left_semi")

    extracts = [batch[t].agg(F.min("extracted_at")).first()[0] for t in ("plant", "substation", "transmission_line")]
    first_batch = min((e for e in extracts if e is not None), default=None)
    if first_batch is not None:
        parts = []
        for asset_type, table, id_col in (("plant", "plant", "plant_id"), ("substation", "substation", "substation_id"),
                                          ("transmission_line", "transmission_line", "line_id")):
            seen = sources[table].filter(F.col("extracted_at") < F.lit(first_batch)).select(id_col)
            new = batch[table].select(id_col).distinct().join(seen, id_col, "left_anti")
            parts.append(new.select(F.lit(asset_type).alias("asset_type"), F.col(id_col).alias("asset_id")))
        new_ids = reduce(DataFrame.unionByName, parts)
        few = new_ids.limit(FILTERED_IDS + 1).collect()
        if few:  # else every reading so far was of a known asset
            feeds = {"generation_reading": new_ids.filter(F.col("asset_type") == "plant").select(F.col("asset_id").alias("plant_id")),
                     "measurement": new_ids, "asset_status": new_ids}
            for table, ids in feeds.items():
                rows = sources[table]
                if len(few) <= FILTERED_IDS:  # lets the scan skip row groups
                    rows = rows.filter(F.col(ids.columns[-1]).isin(sorted({r.asset_id for r in few})))
                earlier[table] = rows.join(ids, ids.columns, "left_semi")
        listed = {"occurrence": F.col("assets"), "work_order": F.col("assets"),
                  "transmission_line": F.array(*[F.struct(F.lit("substation").alias("asset_type"), F.col(c).alias("asset_id"))
                                                 for c in ("origin_substation_id", "destination_substation_id")])}
        for table, assets in listed.items() if few else ():
            rows = sources[table].select("*", F.explode(assets).alias("_a")).select(
                "*", F.col("_a.asset_type").alias("asset_type"), F.col("_a.asset_id").alias("asset_id"))
            rows = rows.join(new_ids, ["asset_type", "asset_id"], "left_semi").drop("_a", "asset_type", "asset_id")
            earlier[table] = rows.dropDuplicates()
    return batch.replace(**{t: batch[t].unionByName(df.select(*batch[t].columns)) for t, df in earlier.items()})


def with_late_types(sources: GridSources, batch: GridSources, prior: dict[str, DataFrame]) -> tuple[GridSources, dict[str, DataFrame]]:
    """The batch and the written tables, changed so that tickets and work orders of newly delivered types are folded anew.

    Earlier loads dropped their rows of unknown types, and a row can't be folded in behind later ones. So all rows of
    such a ticket or work order join the batch, and its written details are left out.
    """
    events, written = {}, dict(prior)
    for event, code, kind in (("occurrence", "ticket_number", "occurrence_type"), ("work_order", "order_number", "maintenance_type")):
        new_types = sources[kind].join(prior[f"hub_{kind}"].select("type_code"), "type_code", "left_anti").select(f"{kind}_id")
        late = sources[event].join(new_types, f"{kind}_id", "left_semi").select(code).distinct()
        again = sources[event].join(late, code, "left_semi").select(*batch[event].columns)
        events[event] = batch[event].join(late, code, "left_anti").select(*batch[event].columns).unionByName(again)
        sat, key = f"sat_{event}_detail", f"hash_key_{event}"
        written[sat] = prior[sat].join(late.select(hash_key(code).alias(key)), key, "left_anti").select(*prior[sat].columns)
    return batch.replace(**events), written


def _versions(g: GridGalaxy) -> DataFrame:
    """What facts take from an asset, by period: ``part, hash_key_asset, start_date, end_date, told``."""
    told = ["sk_power_plant", "sk_substation", "sk_transmission_line", "sk_state", "installed_capacity_mw",
            "commissioning_date"]
    parts = [g.versions_of(kind).select(F.col("asset_kind").alias("part"), "hash_key_asset", "start_date", "end_date",
                                        F.to_json(F.struct(*told)).alias("told")) for kind in KIND_CODE]
    parts.append(g.line_origin_states.select(F.lit("line origin").alias("part"),
                                             F.col("hash_key_transmission_line").alias("hash_key_asset"), "start_date",
                                             "end_date", F.to_json(F.struct("sk_state")).alias("told")))
    return reduce(DataFrame.unionByName, parts)


def changed_periods(old: DataFrame, new: DataFrame) -> DataFrame:
    """Periods (``start_date``, ``end_date``; null: open) in which two tables of versions tell an asset differently.

    Both hold ``part, hash_key_asset, start_date, end_date, told``. They are compared between neighbouring
    boundaries of either, so a version that only ends earlier than before counts from its new end.
    """
    key = ["part", "hash_key_asset"]
    both = old.unionByName(new)
    bounds = (both.select(*key, F.explode(F.array("start_date", "end_date")).alias("start"))
                  .filter(F.col("start").isNotNull()).distinct())
    told = bounds
    for name, versions in (("old", old), ("new", new)):
        v = versions.select(*[F.col(k).alias(f"_{k}") for k in key], F.col("start_date").alias("_s"),
                            F.col("end_date").alias("_e"), F.col("told").alias(f"_{name}"))
        same = [F.col(k) == F.col(f"_{k}") for k in key]
        told = (told.join(v, same[0] & same[1] & valid_on(F.col("_s"), F.col("_e"), F.col("start")), "left")
                    .drop("_s", "_e", *[f"_{k}" for k in key]))
    ends = F.lead("start").over(Window.partitionBy(*key).orderBy("start"))
    return (told.withColumn("end", ends).filter(~F.col("_old").eqNullSafe(F.col("_new")))
                .select(*key, F.col("start").alias("start_date"), F.col("end").alias("end_date")))


def warehouse_daily_increment(spark: SparkSession, sources: GridSources, batch: GridSources, warehouse: str,
                              run_id: str, load_ts=None) -> DataFrame:
    """Fold ``batch`` (the new day's extract rows) into the vault under ``<warehouse>/vault`` and the
    galaxy under ``<warehouse>/galaxy``, both written by earlier runs. ``sources`` holds every extract row so far
    (history and batch), to resolve ids and find earlier rows of new assets. Returns the audit."""
    vault_dir, galaxy_dir = os.path.join(warehouse, "vault"), os.path.join(warehouse, "galaxy")
    staging = os.path.join(warehouse, "_staging", run_id)

    def current(name: str) -> DataFrame:
        return read_vault_table(spark, vault_dir, name)

    late_vault = GridVault(with_late_masters(sources, batch, current("hub_state")), load_ts=load_ts, code_sources=sources)
    # Hubs and satellites of masters and tickets take the batch's own change rows, and all rows of tickets whose type is
    # new; links, readings and snapshots also take the earlier rows of assets first delivered in this batch.
    prior = {name: current(name) for name, kind in DAILY_TABLES.items() if kind in ("hub", "type1", "type2")}
    typed_batch, written = with_late_types(sources, batch, prior)
    batch_vault = GridVault(typed_batch, load_ts=load_ts, code_sources=sources, prior=written)

    steps = []
    for source, tables in vault_tables(batch_vault).items():
        def stage(tables=tables):
            return {name: _merged(name, DAILY_TABLES[name], batch_vault if name in prior else late_vault, current(name))
                    for name in tables}
        steps.append(Step(f"stage {source}", source, stage, laid_out=True))

    # Dimensions come from the staged vault, as do the months that the batch touches.
    old = GridGalaxy(StoredVault(spark, vault_dir))
    new = GridGalaxy(StoredVault(spark, staging),
                     written={name: spark.read.parquet(os.path.join(galaxy_dir, name)) for name in DIMENSIONS})
    for name in DIMENSIONS:
        steps.append(Step(f"stage {name}", "vault", lambda name=name: {name: (getattr(new, name), [])}))
    steps.append(Step("stage dim_date", "vault", lambda: {"dim_date": (
        dim_date_keeping_holidays(new, spark.read.parquet(os.path.join(galaxy_dir, "dim_date"))), [])}))

    def use_dimensions(g: GridGalaxy, folder: str) -> None:
        for name in DIMENSIONS:
            setattr(g, name, spark.read.parquet(os.path.join(folder, name)))

    def periods():
        use_dimensions(old, galaxy_dir)
        use_dimensions(new, staging)
        return {"changed_periods": (changed_periods(_versions(old), _versions(new)), [])}

    def touched_months():
        parts = [read_vault_table(spark, staging, name).select(F.col(month).alias("month"))
                 for name, (_, _, month) in READING_KEYS.items()]
        last = spark.read.parquet(os.path.join(staging, "dim_date")).agg(F.max("full_date")).first()[0]
        first_day, last_day = F.trunc("start_date", "month"), F.coalesce("end_date", F.greatest("start_date", F.lit(last)))
        starts = F.explode(F.sequence(first_day, last_day, F.expr("INTERVAL 1 MONTH")))
        parts.append(spark.read.parquet(os.path.join(staging, "changed_periods")).select(starts.alias("month"))
                     .select(F.date_format("month", "yyyy-MM").alias("month")))
        return {"touched_months": (reduce(DataFrame.unionByName, [p.distinct() for p in parts]).distinct(), [])}

    def event_months(fact: str) -> list[int]:
        return [r["sk_month"] for r in spark.read.parquet(os.path.join(staging, "event_months", fact)).collect()]

    def events_after(fact: str):
        use_dimensions(old, galaxy_dir)
        use_dimensions(new, staging)
        changed = new.vault.stage(changed_events(fact, old, new, spark.read.parquet(os.path.join(staging, "changed_periods"))))
        months = new.vault.stage(months_of(changed))  # at most one row for each month of the calendar
        rows = months_after(fact, galaxy_dir, new, changed, [r["sk_month"] for r in months.collect()])
        return {f"event_months/{fact}": (months, []), fact: (rows, ["sk_month"])}

    steps += [Step("stage changed_periods", "vault", periods), Step("stage touched_months", "vault", touched_months)]
    steps += [Step(f"stage {fact}", "vault", lambda fact=fact: events_after(fact)) for fact in EVENT_FACTS]
    run_steps(spark, steps, staging, run_id, replace_all=True)

    publish = Step("publish vault", "staging", lambda: {
        name: (read_vault_table(spark, staging, name), [READING_KEYS[name][2]] if name in READING_KEYS else [])
        for name in DAILY_TABLES}, laid_out=True)
    run_steps(spark, [publish], vault_dir, run_id, replace_all=False)

    def staged_fact(fact: str) -> DataFrame:
        use_dimensions(new, staging)
        schema = with_month(getattr(new, fact)).schema  # no month may have been staged
        return spark.read.schema(schema).parquet(os.path.join(staging, fact))

    # At most one row for each month of the calendar.
    months = [r["month"] for r in spark.read.parquet(os.path.join(staging, "touched_months")).collect()]
    g = GridGalaxy(StoredVault(spark, vault_dir, months))
    use_dimensions(g, staging)
    facts = [Step(name, "vault", lambda name=name: {name: (with_month(getattr(g, name)), ["sk_month"])}, laid_out=True)
             for name in MONTHLY_FACTS]
    dims = Step("publish dimensions", "staging", lambda: {name: (spark.read.parquet(os.path.join(staging, name)), [])
                                                          for name in [*DIMENSIONS, "dim_date"]})
    events = [Step(fact, "staging", lambda fact=fact: {fact: (staged_fact(fact), ["sk_month"])},
                   before_write=lambda frames, fact=fact: empty_months(os.path.join(galaxy_dir, fact), frames[fact], event_months(fact)))
              for fact in EVENT_FACTS]
    run_steps(spark, [*facts, *events, dims], galaxy_dir, run_id, replace_all=False)
    audits = [spark.read.parquet(os.path.join(folder, "_audit")).filter(F.col("run_id") == run_id)
              for folder in (staging, vault_dir, galaxy_dir)]
    return reduce(DataFrame.unionByName, audits)
