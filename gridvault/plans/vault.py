"""Stage one: load the operational extracts into the grid's Data Vault.

Eight hubs (state, occurrence type, maintenance type, power plant, substation, transmission line,
occurrence, work order), nine kinds of links, three Type 1 satellites, eight Type 2 satellites folded
over the daily extracts, three reading satellites and three daily snapshot satellites.

:class:`GridVault` declares every table as a lazy DataFrame over the sources; nothing runs until a
table is written or collected, and Catalyst prunes what a query does not use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridvault.functions.hashing import hash_diff, hash_key, link_key
from gridvault.functions.timekeys import minute_floor
from gridvault.operators.merge import Scd2Result, count_on_latest, deal_rows, fold_scd2, latest_per_key, load_hub, load_link, merge_scd1
from gridvault.session import checkpoint_root
from gridvault.sources.tables import GridSources

RECORD_SOURCE = "GRID_OLTP"

# Polymorphic asset references: the source's asset_type text and the vault's name for that kind.
ASSET_KINDS = {"plant": "power_plant", "substation": "substation", "transmission_line": "transmission_line"}

# Type 2 satellites of master data: source table, business key, entity, attributes in hash order,
# and renames from source to satellite column.
MASTER_SATELLITES = {
    "sat_power_plant_attributes": ("plant", "plant_code", "power_plant",
                                   ["plant_name", "plant_type", "installed_capacity", "commissioning_date",
                                    "operator_name"], {"installed_capacity": "installed_capacity_mw"}),
    "sat_power_plant_status": ("plant", "plant_code", "power_plant", ["status"], {}),
    "sat_substation_attributes": ("substation", "substation_code", "substation",
                                  ["substation_name", "voltage_level_kv", "substation_type"], {}),
    "sat_substation_status": ("substation", "substation_code", "substation", ["status"], {}),
    "sat_line_attributes": ("transmission_line", "line_code", "transmission_line",
                            ["line_code", "voltage_level_kv", "length_km", "circuit_type", "origin_latitude",
                             "origin_longitude", "destination_latitude", "destination_longitude",
                             "midpoint_latitude", "midpoint_longitude"], {}),
    "sat_line_status": ("transmission_line", "line_code", "transmission_line", ["status"], {}),
}

TELEMETRY_MEASURES = ["power_flow_mw", "losses_mw", "frequency_hz", "voltage_kv", "system_load_mw", "reliability_index"]

MASTERS = {"power_plant": ("plant", "plant_id", "plant_code"),
           "substation": ("substation", "substation_id", "substation_code"),
           "transmission_line": ("transmission_line", "line_id", "line_code")}


class GridVault:
    """The Data Vault of one set of extracts.

    ``load_ts`` stamps rows whose source carries no extract time (reference tables, telemetry and
    snapshots); by default it is the earliest extract time of the plant feed, so results are
    reproducible for a given input.

    ``code_sources`` resolves source ids to business keys when ``sources`` holds only a batch of
    changes (a daily increment): ids then resolve against every master row seen so far. ``prior``
    maps names of hubs and of Type 1 and Type 2 satellites to their current (written) state, onto which
    the extracts are loaded: hubs only gain keys, and an unchanged Type 1 row keeps its load date.

    With ``staged=True`` the small, often reused intermediate results (Type 2 fold states, and in
    the galaxy the dimensions) are checkpointed to the session's shared checkpoint folder on first
    use, which cuts their lineage and lets every later plan read them instead of recomputing them.
    Telemetry-sized tables are never staged; each query scans them once.
    """

    #: Whether readings and snapshots are read month by month, so that facts built from them lie by month too.
    BY_MONTH = False

    def __init__(self, sources: GridSources, load_ts: dt.datetime | None = None,
                 record_source: str = RECORD_SOURCE, staged: bool = True, code_sources: GridSources | None = None,
                 prior: dict[str, DataFrame] | None = None):
        self.sources = sources
        self.prior = dict(prior or {})
        self.code_sources = code_sources or sources
        self.spark = sources.spark
        self._load_ts = load_ts
        self.record_source = record_source
        self.staged = staged

    def onto(self, written: dict[str, DataFrame]) -> GridVault:
        """The same extracts loaded onto tables that are already written (see ``prior``)."""
        return GridVault(self.sources, self._load_ts, self.record_source, self.staged, self.code_sources,
                         {**self.prior, **written})

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise a small reused result in the shared checkpoint folder (when staging is on)."""
        if not self.staged:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def src(self, name: str) -> DataFrame:
        return self.sources[name]

    @cached_property
    def load_ts(self) -> dt.datetime:
        if self._load_ts is not None:
            return self._load_ts
        first = self.src("plant").agg(F.min("extracted_at")).first()[0]
        return first or dt.datetime(1970, 1, 1)

    def _lineage(self, df: DataFrame, load: F.Column | None = None) -> DataFrame:
        load = F.lit(self.load_ts).cast("timestamp_ntz") if load is None else load
        return df.withColumn("load_date", load).withColumn("record_source", F.lit(self.record_source))

    # ---- business keys -------------------------------------------------------------------------

    @cached_property
    def asset_codes(self) -> DataFrame:
        """Every asset id any master extract holds, with its kind, code and hash key.

        One small table keyed by ``(asset_type, asset_id)`` resolves all polymorphic references with a
        single join; ids and codes are one-to-one, so it has one row per asset.
        """
        parts = []
        for asset_type, kind in ASSET_KINDS.items():
            table, id_col, code_col = MASTERS[kind]
            parts.append(self.code_sources[table].select(F.lit(asset_type).alias("asset_type"),
                                                F.col(id_col).alias("asset_id"),
                                                F.lit(kind).alias("asset_kind"),
                                                F.col(code_col).alias("business_key")).distinct())
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return out.withColumn("hash_key_asset", hash_key("business_key"))

    def codes(self, kind: str) -> DataFrame:
        """``(id, hash key)`` of one master: ``plant_id`` and ``hash_key_power_plant`` and so on."""
        table, id_col, code_col = MASTERS[kind]
        return (self.code_sources[table].select(id_col, code_col).distinct()
                    .select(id_col, code_col, hash_key(code_col).alias(f"hash_key_{kind}")))

    @cached_property
    def state_codes(self) -> DataFrame:
        return self.code_sources["grid_state"].select("state_id", "state_code",
                                                      hash_key("state_code").alias("hash_key_state"))

    # ---- hubs ----------------------------------------------------------------------------------

    def _hub_rows(self, table: str, code: str, load: F.Column | None) -> DataFrame:
        df = self.src(table)
        load_col = F.col("extracted_at") if load is None else load
        return df.select(F.col(code).alias("business_key"), hash_key(code).alias("hash_key"),
                         load_col.alias("load_date"))

    HUBS = {"state": ("grid_state", "state_code", False), "occurrence_type": ("occurrence_type", "type_code", False),
            "maintenance_type": ("maintenance_type", "type_code", False),
            "power_plant": ("plant", "plant_code", True), "substation": ("substation", "substation_code", True),
            "transmission_line": ("transmission_line", "line_code", True),
            "occurrence": ("occurrence", "ticket_number", True), "work_order": ("work_order", "order_number", True)}

    def hub(self, entity: str) -> DataFrame:
        """Hub of one entity: ``hash_key_<entity>``, the business key, first load date, source."""
        table, code, extracted = self.HUBS[entity]
        load = None if extracted else F.lit(self.load_ts).cast("timestamp_ntz")
        written = self.prior.get(f"hub_{entity}")
        if written is not None:
            written = written.select(F.col(f"hash_key_{entity}").alias("hash_key"), F.col(code).alias("business_key"),
                                     "load_date")
        hub = load_hub(self._hub_rows(table, code, load), "business_key", "hash_key", existing=written)
        return (hub.withColumn("record_source", F.lit(self.record_source))
                   .select(F.col("hash_key").alias(f"hash_key_{entity}"), F.col("business_key").alias(code),
                           "load_date", "record_source"))

    @cached_property
    def hub_keys(self) -> DataFrame:
        """All eight hubs in one frame: ``hub, business_key, hash_key, load_date, record_source``."""
        frames = []
        for entity, (_, code, _) in self.HUBS.items():
            frames.append(self.hub(entity).select(F.lit(entity).alias("hub"), F.col(code).alias("business_key"),
                                                  F.col(f"hash_key_{entity}").alias("hash_key"),
                                                  "load_date", "record_source"))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # ---- Type 1 satellites ---------------------------------------------------------------------

    @cached_property
    def sat_state_attributes(self) -> DataFrame:
        s = self.src("grid_state")
        rows = s.select(hash_key("state_code").alias("hash_key_state"), "state_name", "control_area",
                        hash_diff(["state_name", "control_area"]).alias("hash_diff"))
        return self._type1("sat_state_attributes", rows, "hash_key_state", ["state_name", "control_area"])

    def _type1(self, name: str, rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
        merged = merge_scd1(self._lineage(rows), key, attrs, existing=self.prior.get(name))
        return merged.withColumn("record_source", F.lit(self.record_source))

    def sat_type_attributes(self, kind: str) -> DataFrame:
        """Type 1 satellite of occurrence (``kind='occurrence'``) or maintenance types."""
        table, level = (("occurrence_type", "severity_level") if kind == "occurrence"
                        else ("maintenance_type", "priority_level"))
        s = self.src(table)
        attrs = ["category", "subtype", level]
        rows = s.select(hash_key("type_code").alias(f"hash_key_{table}"), *attrs, hash_diff(attrs).alias("hash_diff"))
        return self._type1(f"sat_{table}_attributes", rows, f"hash_key_{table}", attrs)

    # ---- Type 2 satellites ---------------------------------------------------------------------

    def _fold(self, batch: DataFrame, key: str, code: str, attrs: list[str], hashed: list[str],
              existing: DataFrame | None = None) -> Scd2Result:
        types = {f.name: f.dataType for f in batch.schema.fields}
        staged = batch.select(key, code, "extracted_at", "last_updated",
                              F.to_date("last_updated").alias("_eff"), F.col("extracted_at").alias("load_date"),
                              *attrs, hash_diff(hashed, types).alias("hash_diff"))
        prior = None if existing is None else existing.drop("record_source")
        res = fold_scd2(staged, key, attrs, load_order="extracted_at", effective="_eff", updated="last_updated",
                        carry=[code], stage=self.stage, existing=prior)
        sat = res.satellite.withColumn("record_source", F.lit(self.record_source))
        return Scd2Result(sat, res.rejects, res.changes)

    def master_satellite(self, name: str) -> Scd2Result:
        """One of the six master Type 2 satellites (see :data:`MASTER_SATELLITES`)."""
        if name not in self.__dict__.setdefault("_scd2", {}):
            table, code, entity, attrs, renames = MASTER_SATELLITES[name]
            key = f"hash_key_{entity}"
            src = self.src(table)
            renamed = [renames.get(a, a) for a in attrs]
            batch = src.select(hash_key(code).alias(key), F.col(code).alias("_code"), "extracted_at",
                               "last_updated", *[F.col(a).alias(renames.get(a, a)) for a in attrs])
            self.__dict__["_scd2"][name] = self._fold(batch, key, "_code", renamed, renamed,
                                                      self.prior.get(name))
        return self.__dict__["_scd2"][name]

    @cached_property
    def occurrence_detail(self) -> Scd2Result:
        """Type 2 satellite of tickets; stores the type's hash key and an unhashed duration."""
        occ = self.src("occurrence")
        types = self.code_sources["occurrence_type"].select("occurrence_type_id", "type_code")
        batch = occ.join(types, "occurrence_type_id").select(
            hash_key("ticket_number").alias("hash_key_occurrence"), F.col("ticket_number").alias("_code"),
            "extracted_at", "last_updated", "type_code",
            hash_key("type_code").alias("hash_key_occurrence_type"), "start_datetime", "end_datetime",
            "resolved_flag", "affected_load_mw", "customers_affected",
            # decimal(20,0) / decimal(8,0) has scale 9: one exact half-up rounding to the stored scale
            (F.timestamp_diff("MICROSECOND", F.col("start_datetime"), F.col("end_datetime")).cast("decimal(20,0)")
             / F.lit(60_000_000).cast("decimal(8,0)")).cast("decimal(20,9)").alias("duration_minutes"))
        attrs = ["hash_key_occurrence_type", "start_datetime", "end_datetime", "resolved_flag", "affected_load_mw",
                 "customers_affected", "duration_minutes"]
        hashed = ["type_code", "start_datetime", "end_datetime", "resolved_flag", "affected_load_mw",
                  "customers_affected"]
        return self._fold(batch, "hash_key_occurrence", "_code", attrs, hashed,
                          self.prior.get("sat_occurrence_detail"))

    @cached_property
    def work_order_detail(self) -> Scd2Result:
        """Type 2 satellite of work orders; stores the maintenance type's hash key."""
        wo = self.src("work_order")
        types = self.code_sources["maintenance_type"].select("maintenance_type_id", "type_code")
        batch = wo.join(types, "maintenance_type_id").select(
            hash_key("order_number").alias("hash_key_work_order"), F.col("order_number").alias("_code"),
            "extracted_at", "last_updated", "type_code",
            hash_key("type_code").alias("hash_key_maintenance_type"), "scheduled_date", "planned_duration_hours",
            "actual_duration_hours", "cost", "overdue_flag", "asset_availability_pct")
        attrs = ["hash_key_maintenance_type", "scheduled_date", "planned_duration_hours", "actual_duration_hours",
                 "cost", "overdue_flag", "asset_availability_pct"]
        hashed = ["type_code", "scheduled_date", "planned_duration_hours", "actual_duration_hours", "cost",
                  "overdue_flag", "asset_availability_pct"]
        return self._fold(batch, "hash_key_work_order", "_code", attrs, hashed,
                          self.prior.get("sat_work_order_detail"))

    # ---- links ---------------------------------------------------------------------------------

    def asset_state_links(self, kind: str) -> DataFrame:
        """Links from plants (``kind='power_plant'``) or substations to every state they were
        extracted in; rows whose state id has no state give no link."""
        table, _, code = MASTERS[kind]
        rows = (self.src(table).select(code, "state_id", "extracted_at")
                    .join(self.state_codes.select("state_id", "hash_key_state"), "state_id")
                    .select(hash_key(code).alias("hash_key_asset"), "hash_key_state", "extracted_at"))
        rows = rows.select(link_key("hash_key_asset", "hash_key_state").alias("hash_key_link"), "hash_key_asset",
                           "hash_key_state", F.col("extracted_at").alias("load_date"))
        link = load_link(rows, ["hash_key_link", "hash_key_asset", "hash_key_state"])
        return link.withColumn("record_source", F.lit(self.record_source))

    @cached_property
    def line_substation_links(self) -> DataFrame:
        """Links from each line to its origin and destination substations, with the role."""
        lines = self.src("transmission_line").select(
            hash_key("line_code").alias("hash_key_transmission_line"), "extracted_at",
            F.explode(F.array(F.struct(F.lit("ORIGIN").alias("role_code"), F.col("origin_substation_id").alias("sid")),
                              F.struct(F.lit("DESTINATION").alias("role_code"),
                                       F.col("destination_substation_id").alias("sid")))).alias("e"))
        subs = self.codes("substation").select(F.col("substation_id").alias("sid"), "hash_key_substation")
        rows = (lines.select("hash_key_transmission_line", "extracted_at", "e.role_code", "e.sid")
                     .join(subs, "sid")
                     .select(link_key("hash_key_transmission_line", "hash_key_substation", "role_code")
                             .alias("hash_key_link"), "hash_key_transmission_line", "hash_key_substation",
                             "role_code", F.col("extracted_at").alias("load_date")))
        link = load_link(rows, ["hash_key_link", "hash_key_transmission_line", "hash_key_substation", "role_code"])
        return link.withColumn("record_source", F.lit(self.record_source))

    def _event_asset_links(self, table: str, code: str, entity: str) -> DataFrame:
        events = self.src(table).select(code, "extracted_at", F.explode("assets").alias("a"))
        rows = (events.select(code, "extracted_at", F.col("a.asset_type").alias("asset_type"),
                              F.col("a.asset_id").alias("asset_id"))
                      .join(self.asset_codes.select("asset_type", "asset_id", "asset_kind", "hash_key_asset"),
                            ["asset_type", "asset_id"])
                      .select("asset_kind", hash_key(code).alias(f"hash_key_{entity}"), "hash_key_asset",
                              F.col("extracted_at").alias("load_date")))
        rows = rows.withColumn("hash_key_link", link_key(f"hash_key_{entity}", "hash_key_asset"))
        link = load_link(rows, ["asset_kind", "hash_key_link", f"hash_key_{entity}", "hash_key_asset"])
        return link.withColumn("record_source", F.lit(self.record_source))

    @cached_property
    def occurrence_asset_links(self) -> DataFrame:
        """Links from tickets to the assets they list: ``asset_kind, hash_key_link,
        hash_key_occurrence, hash_key_asset``. Unknown ids and types are dropped."""
        return self._event_asset_links("occurrence", "ticket_number", "occurrence")

    @cached_property
    def work_order_asset_links(self) -> DataFrame:
        """Links from work orders to the assets they list."""
        return self._event_asset_links("work_order", "order_number", "work_order")

    # ---- reading and snapshot satellites -------------------------------------------------------

    @cached_property
    def sat_gen_reading(self) -> DataFrame:
        """One row per plant and reading timestamp; the latest delivery (``received_at``, then
        ``reading_id``) wins. Deduplicated on the raw plant id before the key lookup."""
        best = latest_per_key(self.src("generation_reading"), ["plant_id", "reading_timestamp"],
                              ["received_at", "reading_id"], ["generation_output_mw", "available_capacity_mw"],
                              few_repeats=True)
        out = best.join(self.codes("power_plant").select("plant_id", "hash_key_power_plant"), "plant_id")
        return self._lineage(out.select("hash_key_power_plant", "reading_timestamp", "generation_output_mw",
                                        "available_capacity_mw"))

    def generation_by_minute(self) -> DataFrame:
        """The plant reading satellite with ``in_minute``, the readings that a plant has in the same minute.

        The feed is shuffled by plant and minute once; corrections and the count share that."""
        feed = deal_rows(self.src("generation_reading").withColumn("_minute", minute_floor("reading_timestamp")), ["plant_id", "_minute"])
        best = latest_per_key(feed, ["plant_id", "_minute", "reading_timestamp"], ["received_at", "reading_id"],
                              ["generation_output_mw", "available_capacity_mw"])
        counted = best.withColumn("in_minute", F.count(F.lit(1)).over(Window.partitionBy("plant_id", "_minute")))
        return counted.join(self.codes("power_plant").select("plant_id", "hash_key_power_plant"), "plant_id").select(
            "hash_key_power_plant", "reading_timestamp", "generation_output_mw", "available_capacity_mw", "in_minute")

    def stored_readings(self, kind: str) -> DataFrame:
        """The reading satellite of one kind of asset as a load writes it, with ``in_minute`` and ``reading_month``.

        ``in_minute`` is the number of readings that the asset has in that minute, on the latest of them, and 0 on the others:
        with it, facts by minute are read off the written satellite without a shuffle. The feed is shuffled once, by
        month, asset and minute, which serves corrections, this number and the files of each month; rows of an asset
        lie together, so its hash key takes hardly any room.
        """
        key, id_col = f"hash_key_{kind}", MASTERS[kind][1]
        if kind == "power_plant":
            feed, number = self.src("generation_reading").withColumnRenamed(id_col, "asset_id"), "reading_id"
            values = ["generation_output_mw", "available_capacity_mw"]
        else:
            feed, number, values = self.src("measurement").filter(F.col("asset_type") == kind), "measurement_id", self.MEASURES[kind]
        # Ids that share a code are one asset, so they are dealt out by the first of them.
        codes = self.codes(kind).select(F.col(id_col).alias("asset_id"), key).withColumn(
            "first_id", F.min("asset_id").over(Window.partitionBy(key)))
        rows = (feed.select("asset_id", "reading_timestamp", "received_at", number, *values)
                    .join(F.broadcast(codes.select("asset_id", "first_id").distinct()), "asset_id")
                    .withColumn("reading_month", F.date_format("reading_timestamp", "yyyy-MM"))
                    .withColumn("_minute", minute_floor("reading_timestamp")))
        place = ["reading_month", "first_id", "_minute"]
        best = latest_per_key(deal_rows(rows, place, by_range=True), [*place, "asset_id", "reading_timestamp"],
                              ["received_at", number], values)
        keyed = best.join(F.broadcast(codes), ["asset_id", "first_id"])
        counted = count_on_latest(keyed, [*place, key], "reading_timestamp", "in_minute")
        return self._lineage(counted).select(key, "reading_timestamp", *values, "load_date", "record_source", "in_minute",
                                             "reading_month")

    MEASURES = {"substation": ["frequency_hz", "voltage_kv", "system_load_mw", "reliability_index"],
                "transmission_line": ["power_flow_mw", "losses_mw", "frequency_hz", "voltage_kv"]}

    def _telemetry(self, kinds: Sequence[str], measures: Sequence[str]) -> DataFrame:
        m = self.src("measurement").filter(F.col("asset_type").isin(*kinds))
        best = latest_per_key(m, ["asset_type", "asset_id", "reading_timestamp"], ["received_at", "measurement_id"],
                              measures, few_repeats=True)
        return best.join(self.asset_codes.select("asset_type", "asset_id", "asset_kind", "hash_key_asset"),
                         ["asset_type", "asset_id"])

    @cached_property
    def telemetry(self) -> DataFrame:
        """Substation and line telemetry after corrections, with the asset's kind and hash key."""
        return self._telemetry(tuple(self.MEASURES), TELEMETRY_MEASURES)

    def sat_measurement(self, kind: str, measures: Sequence[str] | None = None) -> DataFrame:
        """Reading satellite of substations (``kind='substation'``) or lines, with all or some of their measures."""
        measures = measures or self.MEASURES[kind]
        t = self._telemetry((kind,), measures)
        return self._lineage(t.select(F.col("hash_key_asset").alias(f"hash_key_{kind}"), "reading_timestamp",
                                      *measures))

    def telemetry_per_minute(self, kinds: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Per asset and minute the reading with the latest timestamp, after corrections.

        Equal to "the latest reading of the minute" over the reading satellites, computed in one
        aggregation straight from the feed: ordering deliveries by (timestamp, received_at,
        measurement_id) picks the corrected value of the minute's last timestamp. This saves a second
        shuffle of the largest table.
        """
        m = self.src("measurement").filter(F.col("asset_type").isin(*kinds))
        best = latest_per_key(m.withColumn("_minute", minute_floor("reading_timestamp")),
                              ["asset_type", "asset_id", "_minute"],
                              ["reading_timestamp", "received_at", "measurement_id"], ["reading_timestamp", *measures],
                              few_repeats=True)
        codes = self.asset_codes.select("asset_type", "asset_id", "asset_kind", "hash_key_asset")
        return best.join(codes, ["asset_type", "asset_id"]).drop("asset_type", "asset_id", "_minute")

    def crowded_minutes(self) -> DataFrame:
        """Asset-minutes with more than one reading after corrections: ``asset_kind, hash_key_asset, minute, n_readings,
        kept_timestamp`` (the latest).

        Corrections share their timestamp, so distinct timestamps are counted, by source id. Only minutes that count are
        joined to hash keys; those of ids that share a code with another id are kept until then, to be added up.
        """
        gen = self.src("generation_reading").select(F.lit("plant").alias("asset_type"), F.col("plant_id").alias("asset_id"), "reading_timestamp")
        mea = self.src("measurement").filter(F.col("asset_type").isin(*self.MEASURES)).select("asset_type", "asset_id", "reading_timestamp")
        asset = ["asset_type", "asset_id"]
        rows = deal_rows(gen.unionByName(mea).withColumn("minute", minute_floor("reading_timestamp")), [*asset, "minute"])
        minutes = (rows.groupBy(*asset, "minute", "reading_timestamp").agg(F.lit(1).alias("one")).groupBy(*asset, "minute")
                       .agg(F.sum("one").alias("n_readings"), F.max("reading_timestamp").alias("kept_timestamp")))
        codes = self.asset_codes.select(*asset, "asset_kind", "hash_key_asset")
        ids = codes.groupBy("asset_kind", "hash_key_asset").agg(F.collect_list("asset_id").alias("ids"), F.first("asset_type").alias("asset_type"))
        shared = ids.filter(F.size("ids") > 1).select("asset_type", F.explode("ids").alias("asset_id"), F.lit(True).alias("shared")).distinct()
        found = minutes.join(F.broadcast(shared), asset, "left").filter("n_readings > 1 OR shared").join(codes, asset)
        return (found.groupBy("asset_kind", "hash_key_asset", "minute")
                     .agg(F.sum("n_readings").alias("n_readings"), F.max("kept_timestamp").alias("kept_timestamp")).filter("n_readings > 1"))

    def event_dates(self) -> list[DataFrame]:
        """Frames of one date column ``d``, together every date of a reading, snapshot, ticket start or schedule.

        Reading and snapshot dates are taken from the source rows of known assets: deduplication does not
        change which (asset, timestamp) pairs exist, so the reading satellites need not be built.
        """
        known = self.asset_codes.select("asset_type", "asset_id")
        gen = self.src("generation_reading").join(self.codes("power_plant").select("plant_id"), "plant_id", "left_semi")
        mea = self.src("measurement").join(known.filter(F.col("asset_type") != "plant"), ["asset_type", "asset_id"],
                                           "left_semi")
        snap = self.src("asset_status").join(known, ["asset_type", "asset_id"], "left_semi")
        return [gen.select(F.to_date("reading_timestamp").alias("d")), mea.select(F.to_date("reading_timestamp").alias("d")),
                snap.select(F.col("snapshot_date").alias("d")),
                self.occurrence_detail.satellite.select(F.to_date("start_datetime").alias("d")),
                self.work_order_detail.satellite.select(F.col("scheduled_date").alias("d"))]

    @cached_property
    def snapshots(self) -> DataFrame:
        """Daily snapshot satellites of all three asset kinds in one frame, corrections applied."""
        best = latest_per_key(self.src("asset_status"), ["asset_type", "asset_id", "snapshot_date"],
                              ["received_at"], ["availability_pct", "in_operation_flag"])
        out = best.join(self.asset_codes.select("asset_type", "asset_id", "asset_kind", "hash_key_asset"),
                        ["asset_type", "asset_id"])
        return self._lineage(out.select("asset_kind", "hash_key_asset", "snapshot_date", "availability_pct",
                                        "in_operation_flag"))
