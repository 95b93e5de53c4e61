"""Stage two: the grid's fact constellation built from the vault.

Dimensions: calendar, time of day, junk flags, state, occurrence and maintenance types (Type 1), and
power plant, substation and transmission line (Type 2, collapsed from their satellites). Facts:
generation, transmission, system monitoring, incidents, maintenance and daily asset status.

Facts are rebuilt from the vault rather than upserted, so a fact that moves to another version is
never stored twice. Every lookup of an asset's version is a point-in-time join on the hash key with
the validity range as a residual condition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridvault.functions.timekeys import date_key, minute_of_day
from gridvault.operators.calendar import calendar_attributes, date_series, junk_flags, junk_key, time_of_day
from gridvault.operators.keys import surrogate_keys
from gridvault.operators.merge import latest_per_key
from gridvault.operators.temporal import collapse_versions, latest_link, merge_timelines, valid_on
from gridvault.plans.vault import TELEMETRY_MEASURES, GridVault

HORIZON_START = dt.date(2000, 1, 1)
HORIZON_END = dt.date(2050, 12, 31)
KIND_CODE = {"power_plant": 0, "substation": 1, "transmission_line": 2}
ASSET_KEYS = ["sk_power_plant", "sk_substation", "sk_transmission_line"]


def asset_kind_of() -> Column:
    """``power_plant``, ``substation`` or ``transmission_line`` by which asset key is set."""
    return (F.when(F.col("sk_power_plant").isNotNull(), "power_plant")
             .when(F.col("sk_substation").isNotNull(), "substation")
             .when(F.col("sk_transmission_line").isNotNull(), "transmission_line"))


class GridGalaxy:
    """Dimensions and facts of one vault, as lazy DataFrames.

    ``written`` maps dimension names to the tables of the last load; rows they hold keep their surrogate keys.
    """

    def __init__(self, vault: GridVault, start: dt.date = HORIZON_START, end: dt.date = HORIZON_END,
                 written: Mapping[str, DataFrame] | None = None):
        if start > end:
            raise ValueError("the calendar start must not follow its end")
        self.vault = vault
        self.spark = vault.spark
        self.start, self.end = start, end
        self.written = dict(written or {})

    # ---- generated dimensions ------------------------------------------------------------------

    @cached_property
    def date_bounds(self) -> DataFrame:
        """One row: the horizon widened to every reading, ticket start, scheduled and snapshot date."""
        mins = [p.agg(F.min("d").alias("lo"), F.max("d").alias("hi")) for p in self.vault.event_dates()]
        both = mins[0]
        for m in mins[1:]:
            both = both.unionByName(m)
        return both.agg(F.least(F.lit(self.start), F.min("lo")).alias("first"),
                        F.greatest(F.lit(self.end), F.max("hi")).alias("last"))

    @cached_property
    def dim_date(self) -> DataFrame:
        """Calendar: one row per day of the (widened) horizon; ``holiday_flag`` starts false."""
        return calendar_attributes(date_series(self.date_bounds))

    @cached_property
    def dim_time_of_day(self) -> DataFrame:
        return time_of_day(self.spark)

    @cached_property
    def dim_junk_flags(self) -> DataFrame:
        return junk_flags(self.spark)

    # ---- Type 1 dimensions ---------------------------------------------------------------------

    @cached_property
    def dim_state(self) -> DataFrame:
        v = self.vault
        hub = v.hub("state").select("hash_key_state", "state_code")
        sat = v.sat_state_attributes.select("hash_key_state", "state_name", "control_area")
        out = hub.join(sat, "hash_key_state")
        out = surrogate_keys(out, "sk_state", ["hash_key_state"], self.written.get("dim_state"))
        return self.vault.stage(out.select("hash_key_state", "sk_state", "state_code", "state_name", "control_area"))

    def _type_dim(self, kind: str) -> DataFrame:
        table, level = (("occurrence_type", "severity_level") if kind == "occurrence"
                        else ("maintenance_type", "priority_level"))
        k = f"hash_key_{table}"
        sat = self.vault.sat_type_attributes(kind).join(self.vault.hub(table).select(k), k)
        out = surrogate_keys(sat, f"sk_{table}", [k], self.written.get(f"dim_{table}"))
        prefix = "occurrence" if kind == "occurrence" else "maintenance"
        return self.vault.stage(out.select(k, f"sk_{table}", F.col("category").alias(f"{prefix}_category"),
                                           F.col("subtype").alias(f"{prefix}_subtype"), level))

    @cached_property
    def dim_occurrence_type(self) -> DataFrame:
        return self._type_dim("occurrence")

    @cached_property
    def dim_maintenance_type(self) -> DataFrame:
        return self._type_dim("maintenance")

    # ---- Type 2 dimensions ---------------------------------------------------------------------

    def _state_of(self, kind: str) -> DataFrame:
        """Per asset hash key, the state of its latest state link (``state_name``, ``sk_state``)."""
        links = self.vault.asset_state_links(kind)
        latest = latest_link(links, "hash_key_asset", values=["hash_key_state"])
        return (latest.join(self.dim_state.select("hash_key_state", "state_name", "sk_state"), "hash_key_state", "left")
                      .select(F.col("hash_key_asset").alias(f"hash_key_{kind}"), "state_name", "sk_state"))

    def _type2(self, kind: str, attrs_sat: str, status_sat: str, tracked: list[str], untracked: list[str]) -> DataFrame:
        v = self.vault
        key = f"hash_key_{kind}"
        attr_cols = [c for c in [*tracked, *untracked] if c != "status"]
        timeline = merge_timelines(key, [(v.master_satellite(attrs_sat).satellite, attr_cols),
                                         (v.master_satellite(status_sat).satellite, ["status"])])
        versions = collapse_versions(timeline, key, tracked, untracked)
        return surrogate_keys(versions, f"sk_{kind}", [key, "start_date"], self.written.get(f"dim_{kind}"))

    @cached_property
    def dim_power_plant(self) -> DataFrame:
        d = self._type2("power_plant", "sat_power_plant_attributes", "sat_power_plant_status",
                        ["installed_capacity_mw", "operator_name", "status"],
                        ["plant_name", "plant_type", "commissioning_date"])
        d = d.join(self._state_of("power_plant"), "hash_key_power_plant", "left")
        return self.vault.stage(d.select(
            "hash_key_power_plant", "start_date", "sk_power_plant", "plant_name", "plant_type",
            "installed_capacity_mw", "commissioning_date", "operator_name", "state_name", "status", "end_date",
            "sk_state"))

    @cached_property
    def dim_substation(self) -> DataFrame:
        d = self._type2("substation", "sat_substation_attributes", "sat_substation_status",
                        ["voltage_level_kv", "status"], ["substation_name", "substation_type"])
        d = d.join(self._state_of("substation"), "hash_key_substation", "left")
        return self.vault.stage(d.select(
            "hash_key_substation", "start_date", "sk_substation", "substation_name", "voltage_level_kv",
            "substation_type", "state_name", "status", "end_date", "sk_state"))

    def line_endpoint(self, role: str) -> DataFrame:
        """Per line hash key, the substation of its latest link with ``role``."""
        links = self.vault.line_substation_links.filter(F.col("role_code") == role)
        return latest_link(links, "hash_key_transmission_line", values=["hash_key_substation"])

    LINE_UNTRACKED = ["line_code", "length_km", "circuit_type", "origin_latitude", "origin_longitude",
                      "destination_latitude", "destination_longitude", "midpoint_latitude", "midpoint_longitude"]

    @cached_property
    def dim_transmission_line(self) -> DataFrame:
        d = self._type2("transmission_line", "sat_line_attributes", "sat_line_status",
                        ["voltage_level_kv", "status"], self.LINE_UNTRACKED)
        subs = self.dim_substation.select("hash_key_substation", "start_date", "end_date", "substation_name")
        for role, name in (("ORIGIN", "origin_substation_name"), ("DESTINATION", "destination_substation_name")):
            ends = self.line_endpoint(role).join(subs, "hash_key_substation")
            ends = ends.select(F.col("hash_key_transmission_line").alias("_l"), F.col("start_date").alias("_s"),
                               F.col("end_date").alias("_e"), F.col("substation_name").alias(name))
            d = d.join(ends, (d["hash_key_transmission_line"] == ends["_l"])
                       & valid_on(ends["_s"], ends["_e"], d["last_boundary"]), "left").drop("_l", "_s", "_e")
        return self.vault.stage(d.select(
            "hash_key_transmission_line", "start_date", "sk_transmission_line", "line_code", "voltage_level_kv",
            "length_km", "circuit_type", "origin_substation_name", "destination_substation_name", "origin_latitude",
            "origin_longitude", "destination_latitude", "destination_longitude", "midpoint_latitude",
            "midpoint_longitude", "status", "end_date"))

    # ---- asset versions for point-in-time lookups ----------------------------------------------

    def versions_of(self, kind: str) -> DataFrame:
        """Dimension versions of one asset kind in the common shape ``asset_kind, hash_key_asset,
        start_date, end_date``, the three asset keys (one set), the version's own ``sk_state``
        (plants and substations), capacity and commissioning date (plants)."""
        none_int = F.lit(None).cast("int")
        if kind == "power_plant":
            return self.dim_power_plant.select(
                F.lit(kind).alias("asset_kind"), F.col("hash_key_power_plant").alias("hash_key_asset"),
                "start_date", "end_date", "sk_power_plant", none_int.alias("sk_substation"),
                none_int.alias("sk_transmission_line"), "sk_state", "installed_capacity_mw", "commissioning_date")
        if kind == "substation":
            d = self.dim_substation.select(
                F.lit(kind).alias("asset_kind"), F.col("hash_key_substation").alias("hash_key_asset"),
                "start_date", "end_date", none_int.alias("sk_power_plant"), "sk_substation",
                none_int.alias("sk_transmission_line"), "sk_state")
        else:
            d = self.dim_transmission_line.select(
                F.lit(kind).alias("asset_kind"), F.col("hash_key_transmission_line").alias("hash_key_asset"),
                "start_date", "end_date", none_int.alias("sk_power_plant"), none_int.alias("sk_substation"),
                "sk_transmission_line", none_int.alias("sk_state"))
        return d.select("*", F.lit(None).cast("decimal(10,2)").alias("installed_capacity_mw"),
                        F.lit(None).cast("date").alias("commissioning_date"))

    @cached_property
    def asset_versions(self) -> DataFrame:
        """Versions of all three asset kinds in one frame keyed by ``(asset_kind, hash_key_asset)``."""
        return self.asset_versions_of(tuple(KIND_CODE))

    def asset_versions_of(self, kinds: tuple[str, ...]) -> DataFrame:
        out = None
        for k in kinds:
            d = self.versions_of(k)
            out = d if out is None else out.unionByName(d)
        return out

    @cached_property
    def line_origin_states(self) -> DataFrame:
        """Per line, the versions of the substation of its latest ORIGIN link with their ``sk_state``:
        ``hash_key_transmission_line, start_date, end_date, sk_state``. Two small sides joined once."""
        subs = self.dim_substation.select("hash_key_substation", "start_date", "end_date", "sk_state")
        return self.vault.stage(self.line_endpoint("ORIGIN").join(subs, "hash_key_substation")
                                .select("hash_key_transmission_line", "start_date", "end_date", "sk_state"))

    def attach_versions(self, rows: DataFrame, at: str, how: str = "inner",
                        kinds: tuple[str, ...] = tuple(KIND_CODE)) -> DataFrame:
        """Join rows carrying ``asset_kind, hash_key_asset`` and a date column ``at`` to the asset
        version valid on that date, then resolve ``sk_state``: a plant's or substation's own, a line's
        from its origin substation's version valid on the same date (NULL on any miss).

        ``kinds`` names the asset kinds the rows can hold, so a plant-only fact never builds the line
        and substation dimensions. Versions are few beside readings: they are sent to every task, so that the rows
        stay where they are."""
        av = self.asset_versions_of(kinds).withColumnRenamed("asset_kind", "_k").withColumnRenamed("hash_key_asset", "_h")
        cond = ((rows["asset_kind"] == av["_k"]) & (rows["hash_key_asset"] == av["_h"])
                & valid_on(av["start_date"], av["end_date"], rows[at]))
        j = rows.join(F.broadcast(av), cond, how).drop("_k", "_h", "start_date", "end_date")
        if how == "left_anti" or "transmission_line" not in kinds:
            return j
        lo = self.line_origin_states.select(F.col("hash_key_transmission_line").alias("_lh"),
                                            F.col("start_date").alias("_ls"), F.col("end_date").alias("_le"),
                                            F.col("sk_state").alias("_line_state"))
        lcond = ((j["asset_kind"] == F.lit("transmission_line")) & (j["hash_key_asset"] == lo["_lh"])
                 & valid_on(lo["_ls"], lo["_le"], j[at]))
        j = j.join(F.broadcast(lo), lcond, "left")
        return (j.withColumn("sk_state", F.coalesce(F.col("sk_state"), F.col("_line_state")))
                 .drop("_lh", "_ls", "_le", "_line_state"))

    # ---- facts ---------------------------------------------------------------------------------

    def generation_rows(self) -> DataFrame:
        """Generation fact sources: the plant reading satellite in the shape :meth:`attach_versions` takes."""
        g = self.vault.sat_gen_reading
        return g.select(F.lit("power_plant").alias("asset_kind"), F.col("hash_key_power_plant").alias("hash_key_asset"),
                        "reading_timestamp", F.to_date("reading_timestamp").alias("_d"),
                        "generation_output_mw", "available_capacity_mw")

    @cached_property
    def fact_energy_generation(self) -> DataFrame:
        """Readings by plant and minute; fails if two readings share both."""
        rows = self.vault.generation_by_minute().withColumnRenamed("hash_key_power_plant", "hash_key_asset")
        rows = rows.withColumn("asset_kind", F.lit("power_plant")).withColumn("_d", F.to_date("reading_timestamp"))
        j = self.attach_versions(rows, "_d", kinds=("power_plant",))
        cap = F.col("installed_capacity_mw")
        factor = F.when((cap != 0) & F.col("generation_output_mw").isNotNull(),
                        F.round(F.col("generation_output_mw") * F.lit(100) / cap, 4)).cast("decimal(7,4)")
        shared = F.raise_error(F.lit("two generation readings share plant and minute")).cast("int")
        date = F.when(F.col("in_minute") > 1, shared).otherwise(date_key("reading_timestamp"))
        return j.select(date.alias("sk_date"),
                        minute_of_day("reading_timestamp").alias("sk_time_of_day"), "sk_power_plant", "sk_state",
                        "generation_output_mw", "available_capacity_mw", factor.alias("capacity_factor_pct"))

    def telemetry_per_minute(self, kinds=("substation", "transmission_line"), measures=TELEMETRY_MEASURES) -> DataFrame:
        """Per asset and minute the latest reading, in the shape :meth:`attach_versions` takes."""
        return self.vault.telemetry_per_minute(kinds, measures).withColumn("_d", F.to_date("reading_timestamp"))

    @cached_property
    def fact_energy_transmission(self) -> DataFrame:
        j = self.attach_versions(self.telemetry_per_minute(("transmission_line",), ["power_flow_mw", "losses_mw"]), "_d",
                                 kinds=("transmission_line",))
        return j.select(date_key("reading_timestamp").alias("sk_date"),
                        minute_of_day("reading_timestamp").alias("sk_time_of_day"), "sk_transmission_line",
                        "sk_state", "power_flow_mw", F.lit(None).cast("decimal(7,4)").alias("line_loading_pct"),
                        "losses_mw")

    @cached_property
    def fact_power_system_monitoring(self) -> DataFrame:
        measures = ["frequency_hz", "voltage_kv", "system_load_mw", "reliability_index"]
        j = self.attach_versions(self.telemetry_per_minute(measures=measures), "_d",
                                 kinds=("substation", "transmission_line"))
        is_sub = F.col("asset_kind") == "substation"
        days = F.datediff(F.col("_d"), F.lit(dt.date(1970, 1, 1))).cast("long")
        kind = F.when(is_sub, F.lit(0)).otherwise(F.lit(1)).cast("long")
        sk = F.coalesce(F.col("sk_substation"), F.col("sk_transmission_line")).cast("long")
        ident = ((days * 1440 + minute_of_day("reading_timestamp")) * 2 + kind) * F.lit(1 << 31) + sk
        return j.select(ident.alias("sk_monitoring_id"), date_key("reading_timestamp").alias("sk_date"),
                        minute_of_day("reading_timestamp").alias("sk_time_of_day"), "sk_substation",
                        "sk_transmission_line", "sk_state", "frequency_hz", "voltage_kv",
                        F.when(is_sub, F.col("reliability_index")).alias("reliability_index"),
                        F.when(is_sub, F.col("system_load_mw")).alias("system_load_mw"))

    @cached_property
    def latest_occurrence_detail(self) -> DataFrame:
        """Each ticket's detail version with the greatest start date."""
        sat = self.vault.occurrence_detail.satellite
        return latest_per_key(sat, ["hash_key_occurrence"], ["start_date"])

    @cached_property
    def latest_work_order_detail(self) -> DataFrame:
        sat = self.vault.work_order_detail.satellite
        return latest_per_key(sat, ["hash_key_work_order"], ["start_date"])

    def _event_rows(self, links: DataFrame, detail: DataFrame, event_key: str, code: str) -> DataFrame:
        hub = self.vault.hub(event_key.removeprefix("hash_key_")).select(event_key, code)
        return (links.select("asset_kind", event_key, "hash_key_asset", "hash_key_link")
                     .join(detail, event_key).join(hub, event_key))

    @cached_property
    def fact_grid_occurrence(self) -> DataFrame:
        rows = self._event_rows(self.vault.occurrence_asset_links, self.latest_occurrence_detail,
                                "hash_key_occurrence", "ticket_number").withColumn("_d", F.to_date("start_datetime"))
        j = self.attach_versions(rows, "_d")
        j = j.join(F.broadcast(self.dim_occurrence_type.select("hash_key_occurrence_type", "sk_occurrence_type")),
                   "hash_key_occurrence_type")
        return j.select(self._event_identity().alias("sk_occurrence_fact"), F.col("ticket_number").alias("occurrence_id"),
                        date_key("start_datetime").alias("sk_date"),
                        minute_of_day("start_datetime").alias("sk_time_of_day"), *ASSET_KEYS, "sk_state",
                        "sk_occurrence_type", junk_key(resolved=F.col("resolved_flag")).alias("sk_junk_flags"),
                        F.round(F.col("duration_minutes"), 2).cast("decimal(10,2)").alias("duration_minutes"),
                        "affected_load_mw", "customers_affected")

    @staticmethod
    def _event_identity() -> Column:
        """A bigint per event and asset: 64 bits of their link's hash, from another place for each kind of asset. It
        needs no order over all rows and stays the same in every load. That any two of a hundred million rows share
        one has a chance of 1 in 3,700."""
        bits = [F.substring("hash_key_link", 1 + 16 * code, 16) for code in KIND_CODE.values()]
        of_kind = F.when(F.col("asset_kind") == "power_plant", bits[0]).when(F.col("asset_kind") == "substation", bits[1])
        return F.conv(of_kind.otherwise(bits[2]), 16, -10).cast("long")

    @cached_property
    def fact_maintenance(self) -> DataFrame:
        detail = self.latest_work_order_detail.filter(F.col("scheduled_date").isNotNull())
        rows = self._event_rows(self.vault.work_order_asset_links, detail, "hash_key_work_order", "order_number")
        j = self.attach_versions(rows, "scheduled_date")
        j = j.join(F.broadcast(self.dim_maintenance_type.select("hash_key_maintenance_type", "sk_maintenance_type")),
                   "hash_key_maintenance_type")
        return j.select(self._event_identity().alias("sk_maintenance_fact"), F.col("order_number").alias("work_order_number"),
                        date_key("scheduled_date").alias("sk_date"), *ASSET_KEYS, "sk_state", "sk_maintenance_type",
                        junk_key(overdue=F.col("overdue_flag")).alias("sk_junk_flags"), "planned_duration_hours",
                        "actual_duration_hours", "cost", "asset_availability_pct")

    @cached_property
    def fact_asset_status(self) -> DataFrame:
        rows = self.vault.snapshots.select("asset_kind", "hash_key_asset", "snapshot_date", "availability_pct",
                                           "in_operation_flag")
        j = self.attach_versions(rows, "snapshot_date")
        days = F.datediff(F.col("snapshot_date"), F.lit(dt.date(1970, 1, 1))).cast("long")
        kind = (F.when(F.col("asset_kind") == "power_plant", 0).when(F.col("asset_kind") == "substation", 1)
                 .otherwise(2).cast("long"))
        sk = F.coalesce(*[F.col(k) for k in ASSET_KEYS]).cast("long")
        age = F.when((F.col("asset_kind") == "power_plant") & F.col("commissioning_date").isNotNull(),
                     F.round(F.datediff("snapshot_date", "commissioning_date").cast("decimal(12,0)")
                             / F.lit(365.2425).cast("decimal(10,4)"), 2)).cast("decimal(6,2)")
        return j.select(((days * 3 + kind) * F.lit(1 << 31) + sk).alias("sk_asset_status_id"),
                        date_key("snapshot_date").alias("sk_date"), *ASSET_KEYS, "sk_state",
                        junk_key(in_operation=F.col("in_operation_flag")).alias("sk_junk_flags"),
                        "availability_pct", age.alias("asset_age_years"))
