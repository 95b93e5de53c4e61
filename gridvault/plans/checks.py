"""Data-quality jobs of the grid sources, vault and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridvault.operators.quality import (Rule, check_exactly_one, check_one_open_version, check_overlaps,
                                         check_rows, count_violations, key_text, max_length, non_negative,
                                         not_null, one_of, positive, within)
from gridvault.operators.temporal import valid_on
from gridvault.plans.galaxy import ASSET_KEYS, GridGalaxy
from gridvault.plans.vault import MASTER_SATELLITES, GridVault
from gridvault.sources.tables import GridSources

# Value sets of the operational schema (exact, case-sensitive).
PLANT_TYPES = ["Hydro", "Thermal", "Wind", "Solar", "Nuclear"]
PLANT_STATUSES = ["Active", "Decommissioned", "Under Construction"]
GRID_STATUSES = ["Active", "Decommissioned", "Planned"]
SUBSTATION_TYPES = ["Step-up", "Step-down", "Switching"]
CIRCUIT_TYPES = ["AC", "DC"]
OCCURRENCE_CATEGORIES = ["Outage", "Equipment Failure", "Alarm", "Emergency"]
SEVERITY_LEVELS = ["Low", "Medium", "High", "Critical"]
MAINTENANCE_CATEGORIES = ["Preventive", "Corrective"]
PRIORITY_LEVELS = ["Low", "Medium", "High", "Urgent"]
MEASUREMENT_ASSET_TYPES = ["substation", "transmission_line"]
ASSET_TYPES = ["plant", "substation", "transmission_line"]


def _nn(*cols: str) -> list[Rule]:
    return [not_null(c) for c in cols]


def _coords() -> list[Rule]:
    rules = []
    for end in ("origin", "destination", "midpoint"):
        rules += [within(f"{end}_latitude", -90, 90), within(f"{end}_longitude", -180, 180)]
    return rules


def _asset_list_rule() -> Rule:
    bad = F.exists(F.coalesce(F.col("assets"), F.array()), lambda a: ~a["asset_type"].isin(*ASSET_TYPES))
    return Rule("asset_type_enum", "assets.asset_type", bad)


SOURCE_RULES = {
    "grid_state": lambda: [*_nn("state_id", "state_code", "state_name"), max_length("state_code", 10),
                           max_length("state_name", 50), max_length("control_area", 50)],
    "occurrence_type": lambda: [*_nn("occurrence_type_id", "type_code", "category", "severity_level"),
                                max_length("type_code", 10), one_of("category", OCCURRENCE_CATEGORIES),
                                max_length("subtype", 50), one_of("severity_level", SEVERITY_LEVELS)],
    "maintenance_type": lambda: [*_nn("maintenance_type_id", "type_code", "category", "priority_level"),
                                 max_length("type_code", 10), one_of("category", MAINTENANCE_CATEGORIES),
                                 max_length("subtype", 50), one_of("priority_level", PRIORITY_LEVELS)],
    "plant": lambda: [*_nn("plant_id", "plant_code", "plant_name", "plant_type", "installed_capacity", "state_id",
                           "status", "last_updated"),
                      max_length("plant_code", 20), max_length("plant_name", 100), max_length("operator_name", 100),
                      one_of("plant_type", PLANT_TYPES), positive("installed_capacity"),
                      one_of("status", PLANT_STATUSES)],
    "substation": lambda: [*_nn("substation_id", "substation_code", "substation_name", "voltage_level_kv",
                                "substation_type", "state_id", "status", "last_updated"),
                           max_length("substation_code", 20), max_length("substation_name", 100),
                           positive("voltage_level_kv"), one_of("substation_type", SUBSTATION_TYPES),
                           one_of("status", GRID_STATUSES)],
    "transmission_line": lambda: [*_nn("line_id", "line_code", "line_name", "voltage_level_kv", "length_km",
                                       "circuit_type", "origin_substation_id", "destination_substation_id", "status",
                                       "last_updated"),
                                  max_length("line_code", 20), max_length("line_name", 100),
                                  positive("voltage_level_kv"), positive("length_km"),
                                  one_of("circuit_type", CIRCUIT_TYPES), one_of("status", GRID_STATUSES), *_coords()],
    "generation_reading": lambda: [*_nn("reading_id", "plant_id", "reading_timestamp", "generation_output_mw",
                                        "available_capacity_mw"),
                                   non_negative("generation_output_mw"), non_negative("available_capacity_mw")],
    "measurement": lambda: [*_nn("measurement_id", "asset_type", "asset_id", "reading_timestamp"),
                            one_of("asset_type", MEASUREMENT_ASSET_TYPES), non_negative("power_flow_mw"),
                            non_negative("losses_mw"), within("frequency_hz", 45, 65), positive("voltage_kv"),
                            non_negative("system_load_mw"), within("reliability_index", 0, 1),
                            Rule("substation_flow", "power_flow_mw",
                                 (F.col("asset_type") == "substation")
                                 & (F.col("power_flow_mw").isNotNull() | F.col("losses_mw").isNotNull()))],
    "occurrence": lambda: [*_nn("occurrence_id", "ticket_number", "occurrence_type_id", "start_datetime",
                                "resolved_flag", "last_updated"),
                           max_length("ticket_number", 20), non_negative("affected_load_mw"),
                           non_negative("customers_affected"), _asset_list_rule()],
    "work_order": lambda: [*_nn("work_order_id", "order_number", "maintenance_type_id", "overdue_flag",
                                "last_updated"),
                           max_length("order_number", 20), positive("planned_duration_hours"),
                           non_negative("actual_duration_hours"), non_negative("cost"),
                           within("asset_availability_pct", 0, 100), _asset_list_rule()],
    "asset_status": lambda: [*_nn("snapshot_date", "asset_type", "asset_id", "in_operation_flag"),
                             one_of("asset_type", ASSET_TYPES), within("availability_pct", 0, 100)],
}


def check_source_rules(sources: GridSources) -> DataFrame:
    """Per source table and rule, the number of rows breaking it (repeated rows each count)."""
    out = None
    for table, rules in SOURCE_RULES.items():
        counts = count_violations(sources[table], table, rules())
        out = counts if out is None else out.unionByName(counts)
    return out


def quarantine_rows(sources: GridSources, table: str) -> DataFrame:
    """The rows of one source that break a rule, with the names of the rules (``violations``)."""
    return check_rows(sources[table], SOURCE_RULES[table]())


DUPLICATE_KEYS = [
    ("generation_reading", ["plant_id", "reading_timestamp"], False),
    ("measurement", ["asset_type", "asset_id", "reading_timestamp"], False),
    ("asset_status", ["snapshot_date", "asset_type", "asset_id"], False),
    ("plant", ["plant_id"], True), ("plant", ["plant_code"], True),
    ("substation", ["substation_id"], True), ("substation", ["substation_code"], True),
    ("transmission_line", ["line_id"], True), ("transmission_line", ["line_code"], True),
    ("occurrence", ["occurrence_id"], True), ("occurrence", ["ticket_number"], True),
    ("work_order", ["work_order_id"], True), ("work_order", ["order_number"], True),
]


def check_duplicate_keys(sources: GridSources) -> DataFrame:
    """Key values held by more than one source row (per extract for master and ticket tables),
    with how many distinct rows share them."""
    out = None
    for table, key, per_extract in DUPLICATE_KEYS:
        df = sources[table]
        ext = F.col("extracted_at") if per_extract else F.lit(None).cast("timestamp_ntz")
        keyed = df.select(key_text(key).alias("key_text"), ext.alias("extracted_at"), F.struct(*df.columns).alias("_row"))
        # Few keys repeat, so only their whole rows are compared; the first pass reads and shuffles keys alone.
        repeated = keyed.groupBy("key_text", "extracted_at").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
        same = [F.col(f"k.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("key_text", "extracted_at")]
        agg = (keyed.alias("k").join(repeated.alias("r"), same[0] & same[1]).select("r.*", "_row")
                    .groupBy("key_text", "extracted_at", "n_rows").agg(F.countDistinct("_row").alias("n_distinct_rows")))
        agg = agg.select(F.lit(table).alias("table_name"), "key_text", "extracted_at", "n_rows", "n_distinct_rows")
        out = agg if out is None else out.unionByName(agg)
    return out


def check_orphan_references(sources: GridSources) -> DataFrame:
    """References to ids no master row holds, per child column and missing id."""
    def ids(table: str, col: str) -> DataFrame:
        return sources[table].select(F.col(col).alias("_id")).distinct()

    def orphans(child: DataFrame, table: str, column: str | F.Column, ref: str, parent: DataFrame) -> DataFrame:
        label = F.lit(column) if isinstance(column, str) else column
        c = child.filter(F.col(ref).isNotNull()).select(label.alias("child_column"), F.col(ref).alias("missing_id"))
        return (c.join(parent, c["missing_id"] == parent["_id"], "left_anti")
                 .groupBy("child_column", "missing_id").agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(table).alias("child_table"), "child_column", "missing_id", "n_rows"))

    states = ids("grid_state", "state_id")
    subs = ids("substation", "substation_id")
    parts = [orphans(sources["plant"], "plant", "state_id", "state_id", states),
             orphans(sources["substation"], "substation", "state_id", "state_id", states),
             orphans(sources["transmission_line"], "transmission_line", "origin_substation_id",
                     "origin_substation_id", subs),
             orphans(sources["transmission_line"], "transmission_line", "destination_substation_id",
                     "destination_substation_id", subs),
             orphans(sources["generation_reading"], "generation_reading", "plant_id", "plant_id",
                     ids("plant", "plant_id")),
             orphans(sources["occurrence"], "occurrence", "occurrence_type_id", "occurrence_type_id",
                     ids("occurrence_type", "occurrence_type_id")),
             orphans(sources["work_order"], "work_order", "maintenance_type_id", "maintenance_type_id",
                     ids("maintenance_type", "maintenance_type_id"))]
    masters = (sources["plant"].select(F.lit("plant").alias("_t"), F.col("plant_id").alias("_i"))
               .unionByName(sources["substation"].select(F.lit("substation").alias("_t"), F.col("substation_id").alias("_i")))
               .unionByName(sources["transmission_line"].select(F.lit("transmission_line").alias("_t"),
                                                                F.col("line_id").alias("_i"))).distinct())

    def poly(df: DataFrame, table: str, prefix: str) -> DataFrame:
        c = df.filter(F.col("asset_id").isNotNull())
        miss = c.join(masters, (c["asset_type"] == masters["_t"]) & (c["asset_id"] == masters["_i"]), "left_anti")
        return (miss.groupBy(F.concat(F.lit(prefix), F.coalesce(F.col("asset_type"), F.lit("∅"))).alias("child_column"),
                             F.col("asset_id").alias("missing_id"))
                    .agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(table).alias("child_table"), "child_column", "missing_id", "n_rows"))
    parts.append(poly(sources["measurement"], "measurement", "asset_id:"))
    parts.append(poly(sources["asset_status"], "asset_status", "asset_id:"))
    for table in ("occurrence", "work_order"):
        el = sources[table].select(F.explode("assets").alias("a")).select("a.asset_type", "a.asset_id")
        parts.append(poly(el, table, "assets.asset_id:"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plant_capacity_intervals(plant: DataFrame) -> DataFrame:
    """Installed capacity of each plant over time as ``[valid_from, valid_to)`` intervals.

    At a moment t the capacity is that of the latest extract row with ``last_updated <= t`` (ties to
    the later extract); before the first change time it is that of the earliest row.
    """
    per_change = (plant.groupBy("plant_id", "last_updated")
                       .agg(F.max_by("installed_capacity", F.col("extracted_at")).alias("installed_capacity")))
    w = Window.partitionBy("plant_id").orderBy("last_updated")
    after = per_change.select("plant_id", F.col("last_updated").alias("valid_from"),
                              F.lead("last_updated").over(w).alias("valid_to"), "installed_capacity")
    first = (plant.groupBy("plant_id")
                  .agg(F.min_by("installed_capacity", F.struct("last_updated", "extracted_at")).alias("installed_capacity"),
                       F.min("last_updated").alias("valid_to"))
                  .select("plant_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to",
                          "installed_capacity"))
    return first.unionByName(after)


def check_available_capacity(sources: GridSources) -> DataFrame:
    """Readings of unknown plants, or whose available capacity exceeds the plant's installed capacity
    at the reading time. One row per delivered copy; NULL values pass."""
    r = sources["generation_reading"]
    caps = plant_capacity_intervals(sources["plant"]).withColumnRenamed("plant_id", "_pid")
    cond = ((r["plant_id"] == caps["_pid"])
            & (caps["valid_from"].isNull() | (caps["valid_from"] <= r["reading_timestamp"]))
            & (caps["valid_to"].isNull() | (r["reading_timestamp"] < caps["valid_to"])))
    known = sources["plant"].select(F.col("plant_id").alias("_kid")).distinct()
    j = r.join(caps, cond, "left").join(known, r["plant_id"] == known["_kid"], "left")
    reason = (F.when(F.col("_kid").isNull(), "unknown_plant")
               .when(F.col("available_capacity_mw") > F.col("installed_capacity"), "over_capacity"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
             .select("reading_id", "plant_id", "reading_timestamp", "available_capacity_mw", "installed_capacity",
                     "reason"))


def check_history_invariants(g: GridGalaxy) -> DataFrame:
    """Violations of history invariants: one open version per key, no overlapping versions, exactly
    one asset key per fact row, unique fact grains (NULL parts equal). Empty on correct builds."""
    v = g.vault
    parts = []

    def add(table: str, rule: str, bad: DataFrame) -> None:
        parts.append(bad.agg(F.count(F.lit(1)).alias("n_violations"))
                        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n_violations"))

    sats = {name: (v.master_satellite(name).satellite, f"hash_key_{MASTER_SATELLITES[name][2]}")
            for name in MASTER_SATELLITES}
    sats["sat_occurrence_detail"] = (v.occurrence_detail.satellite, "hash_key_occurrence")
    sats["sat_work_order_detail"] = (v.work_order_detail.satellite, "hash_key_work_order")
    sats["dim_power_plant"] = (g.dim_power_plant, "hash_key_power_plant")
    sats["dim_substation"] = (g.dim_substation, "hash_key_substation")
    sats["dim_transmission_line"] = (g.dim_transmission_line, "hash_key_transmission_line")
    for name, (df, key) in sats.items():
        add(name, "one_open", check_one_open_version(df, key))
        add(name, "overlap", check_overlaps(df.select(key, "start_date", "end_date"), key))
    facts = {"fact_energy_generation": ["sk_date", "sk_time_of_day", "sk_power_plant"],
             "fact_energy_transmission": ["sk_date", "sk_time_of_day", "sk_transmission_line"],
             "fact_power_system_monitoring": ["sk_date", "sk_time_of_day", "sk_substation", "sk_transmission_line"],
             "fact_grid_occurrence": ["occurrence_id", *ASSET_KEYS],
             "fact_maintenance": ["work_order_number", *ASSET_KEYS],
             "fact_asset_status": ["sk_date", *ASSET_KEYS]}
    for name, grain in facts.items():
        df = getattr(g, name)
        asset_keys = [k for k in ASSET_KEYS if k in df.columns]
        if len(asset_keys) > 1:
            add(name, "one_asset", check_exactly_one(df, asset_keys))
        dup = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        add(name, "grain", dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_violations") > 0)
