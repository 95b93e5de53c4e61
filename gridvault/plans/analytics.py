"""Analytical reports over the fact constellation.

Assets are grouped by hash key (all versions of an asset together) and rankings break ties by hash
key. Event measures repeat once per affected asset, so totals across assets count each ticket or
work order once. Top-k lists use ``orderBy(...).limit(k)`` (a per-partition top-k merged on one
task) or ``row_number`` filters that Spark plans as a group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridvault.operators.merge import latest_per_key
from gridvault.plans.galaxy import ASSET_KEYS, GridGalaxy, asset_kind_of


def _energy(output: str | Column, interval_minutes: float) -> Column:
    """MWh of summed MW readings taken every ``interval_minutes``."""
    col = F.col(output) if isinstance(output, str) else output
    return F.sum(col).cast("double") * F.lit(float(interval_minutes)) / F.lit(60.0)


def _ranked(df: DataFrame, order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """Rows ``1..k`` of ``df`` in ``order`` with their 1-based rank (a distributed top-k)."""
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def plant_versions(g: GridGalaxy) -> DataFrame:
    return g.dim_power_plant.select("sk_power_plant", "hash_key_power_plant", "plant_type", "installed_capacity_mw")


def latest_name(dim: DataFrame, key: str, col: str) -> DataFrame:
    """Per hash key, ``col`` of the latest version."""
    return latest_per_key(dim, [key], ["start_date"], [col])


def energy_by_plant(g: GridGalaxy, interval_minutes: float = 30) -> DataFrame:
    """MWh per plant over the whole period: ``sum(output) * interval / 60``, NULLs ignored."""
    f = g.fact_energy_generation.join(plant_versions(g).select("sk_power_plant", "hash_key_power_plant"),
                                      "sk_power_plant")
    agg = (f.groupBy("hash_key_power_plant")
            .agg(_energy("generation_output_mw", interval_minutes).alias("energy_mwh"),
                 F.count(F.lit(1)).alias("n_readings"), F.count("generation_output_mw").alias("_n"))
            .filter(F.col("_n") > 0))
    names = latest_name(g.dim_power_plant, "hash_key_power_plant", "plant_name")
    return agg.join(names, "hash_key_power_plant", "left").select("hash_key_power_plant", "plant_name", "energy_mwh",
                                                                  "n_readings")


def generation_extremes(g: GridGalaxy, k: int = 5, interval_minutes: float = 30) -> DataFrame:
    """The ``k`` plants with most and the ``k`` with least energy (a plant may be in both lists)."""
    e = energy_by_plant(g, interval_minutes).select("hash_key_power_plant", "energy_mwh")
    top = _ranked(e, [F.col("energy_mwh").desc(), F.col("hash_key_power_plant")], k)
    bottom = _ranked(e, [F.col("energy_mwh").asc(), F.col("hash_key_power_plant")], k)
    cols = ["extreme", "rank", "hash_key_power_plant", "energy_mwh"]
    return (top.withColumn("extreme", F.lit("top")).select(*cols)
               .unionByName(bottom.withColumn("extreme", F.lit("bottom")).select(*cols)))


def generation_trend(g: GridGalaxy, interval_minutes: float = 30) -> DataFrame:
    """Daily MWh over all plants and the change from the previous present day."""
    daily = g.fact_energy_generation.groupBy("sk_date").agg(
        F.coalesce(_energy("generation_output_mw", interval_minutes), F.lit(0.0)).alias("energy_mwh"))
    prev = F.lag("energy_mwh").over(Window.orderBy("sk_date"))
    change = F.col("energy_mwh") - prev
    return daily.select("sk_date", "energy_mwh", change.alias("change_mwh"),
                        F.when(prev != 0, F.lit(100.0) * change / prev).alias("change_pct"))


def top_line_flows(g: GridGalaxy, k: int = 10) -> DataFrame:
    """The ``k`` lines with the highest average flow, with peak flow and reading count."""
    lines = g.dim_transmission_line.select("sk_transmission_line", "hash_key_transmission_line")
    f = (g.fact_energy_transmission.filter(F.col("power_flow_mw").isNotNull())
          .join(lines, "sk_transmission_line"))
    agg = f.groupBy("hash_key_transmission_line").agg(F.avg(F.col("power_flow_mw").cast("double")).alias("avg_flow_mw"),
                                                      F.max("power_flow_mw").alias("peak_flow_mw"),
                                                      F.count(F.lit(1)).alias("n_readings"))
    top = _ranked(agg, [F.col("avg_flow_mw").desc(), F.col("hash_key_transmission_line")], k)
    codes = latest_name(g.dim_transmission_line, "hash_key_transmission_line", "line_code")
    return top.join(codes, "hash_key_transmission_line", "left").select(
        "rank", "hash_key_transmission_line", "line_code", "avg_flow_mw", "peak_flow_mw", "n_readings")


def _occurrences_by_asset(g: GridGalaxy, key: str, dim: DataFrame, hash_col: str) -> DataFrame:
    f = g.fact_grid_occurrence.filter(F.col(key).isNotNull())
    return f.join(dim.select(key, hash_col), key)


def critical_substations(g: GridGalaxy, k: int = 10) -> DataFrame:
    """Substations ranked by distinct High or Critical tickets, then their affected load."""
    types = g.dim_occurrence_type.filter(F.col("severity_level").isin("High", "Critical")).select("sk_occurrence_type")
    f = _occurrences_by_asset(g, "sk_substation", g.dim_substation, "hash_key_substation").join(
        F.broadcast(types), "sk_occurrence_type")
    per_ticket = f.groupBy("hash_key_substation", "occurrence_id").agg(F.max("affected_load_mw").alias("load"))
    agg = per_ticket.groupBy("hash_key_substation").agg(
        F.count(F.lit(1)).alias("n_serious"),
        F.sum(F.coalesce(F.col("load"), F.lit(0))).cast("decimal(20,2)").alias("affected_load_mw"))
    top = _ranked(agg, [F.col("n_serious").desc(), F.col("affected_load_mw").desc(), F.col("hash_key_substation")], k)
    names = latest_name(g.dim_substation, "hash_key_substation", "substation_name")
    return top.join(names, "hash_key_substation", "left").select("rank", "hash_key_substation", "substation_name",
                                                                 "n_serious", "affected_load_mw")


def transmission_bottlenecks(g: GridGalaxy, k: int = 10) -> DataFrame:
    """Lines by loss ratio and peak-to-average flow (a congestion proxy), with origin state."""
    lines = g.dim_transmission_line.select("sk_transmission_line", "hash_key_transmission_line")
    f = g.fact_energy_transmission.join(lines, "sk_transmission_line")
    both = F.col("power_flow_mw").isNotNull() & F.col("losses_mw").isNotNull()
    flow_sum = F.sum(F.when(both, F.col("power_flow_mw")))
    avg_flow = F.avg(F.col("power_flow_mw").cast("double"))
    agg = f.groupBy("hash_key_transmission_line").agg(
        F.when(flow_sum != 0, F.sum(F.when(both, F.col("losses_mw"))).cast("double") / flow_sum.cast("double"))
         .alias("loss_ratio"),
        F.when(avg_flow != 0, F.max("power_flow_mw").cast("double") / avg_flow).alias("peak_to_avg"),
        F.max_by("sk_state", F.struct("sk_date", "sk_time_of_day")).alias("_last_state"))
    top = _ranked(agg, [F.col("loss_ratio").desc_nulls_last(), F.col("hash_key_transmission_line")], k)
    states = g.dim_state.select(F.col("sk_state").alias("_last_state"), F.col("state_name").alias("origin_state_name"))
    return top.join(F.broadcast(states), "_last_state", "left").select(
        "rank", "hash_key_transmission_line", "loss_ratio", "peak_to_avg", "origin_state_name")


def occurrence_frequency(g: GridGalaxy) -> DataFrame:
    """Distinct tickets per occurrence type."""
    f = g.fact_grid_occurrence.select("sk_occurrence_type", "occurrence_id").distinct()
    agg = f.groupBy("sk_occurrence_type").agg(F.count(F.lit(1)).alias("n_tickets"))
    return agg.join(F.broadcast(g.dim_occurrence_type), "sk_occurrence_type").select(
        "hash_key_occurrence_type", "occurrence_category", "occurrence_subtype", "severity_level", "n_tickets")


def average_outage_duration(g: GridGalaxy) -> DataFrame:
    """Mean duration of ended Outage tickets, each ticket once however many assets it touched."""
    outage = g.dim_occurrence_type.filter(F.col("occurrence_category") == "Outage").select("sk_occurrence_type")
    f = (g.fact_grid_occurrence.filter(F.col("duration_minutes").isNotNull())
          .join(F.broadcast(outage), "sk_occurrence_type"))
    per_ticket = f.groupBy("occurrence_id").agg(F.max("duration_minutes").alias("d"))
    return per_ticket.agg(F.count(F.lit(1)).alias("n_tickets"), F.avg(F.col("d").cast("double")).alias("avg_duration_minutes"))


def overdue_maintenance(g: GridGalaxy) -> DataFrame:
    """Distinct overdue work orders (and affected asset rows) per category and priority."""
    overdue = g.dim_junk_flags.filter(F.col("overdue_flag") == "Y").select("sk_junk_flags")
    f = (g.fact_maintenance.join(F.broadcast(overdue), "sk_junk_flags")
          .join(F.broadcast(g.dim_maintenance_type), "sk_maintenance_type"))
    return f.groupBy("maintenance_category", "priority_level").agg(
        F.countDistinct("work_order_number").alias("n_overdue"), F.count(F.lit(1)).alias("n_assets"))


def asset_hash_keys(g: GridGalaxy, df: DataFrame) -> DataFrame:
    """Add ``asset_kind`` and ``hash_key_asset`` to fact rows from whichever asset key is set."""
    av = g.asset_versions.select(F.col("asset_kind").alias("_k"), F.col("hash_key_asset"),
                                 F.coalesce(*[F.col(c) for c in ASSET_KEYS]).alias("_sk"))
    rows = df.withColumn("asset_kind", asset_kind_of()).withColumn("_sk", F.coalesce(*[F.col(c) for c in ASSET_KEYS]))
    return rows.join(av, (rows["asset_kind"] == av["_k"]) & (rows["_sk"] == av["_sk"])).drop("_k", "_sk")


def lowest_availability(g: GridGalaxy, k: int = 10) -> DataFrame:
    """Per asset kind, the ``k`` assets with the lowest mean daily availability."""
    f = asset_hash_keys(g, g.fact_asset_status.select(*ASSET_KEYS, "availability_pct"))
    agg = (f.groupBy("asset_kind", "hash_key_asset")
            .agg(F.avg(F.col("availability_pct").cast("double")).alias("avg_availability_pct"),
                 F.count("availability_pct").alias("n_days"))
            .filter(F.col("n_days") > 0))
    w = Window.partitionBy("asset_kind").orderBy(F.col("avg_availability_pct"), F.col("hash_key_asset"))
    return (agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
               .select("asset_kind", "rank", "hash_key_asset", "avg_availability_pct", "n_days"))


def frequency_compliance(g: GridGalaxy, lo: float = 59.9, hi: float = 60.1) -> DataFrame:
    """Daily share of monitoring readings with ``lo <= frequency <= hi`` (both inclusive)."""
    f = g.fact_power_system_monitoring.filter(F.col("frequency_hz").isNotNull())
    inside = F.col("frequency_hz").between(F.lit(lo).cast("decimal(6,2)"), F.lit(hi).cast("decimal(6,2)"))
    agg = f.groupBy("sk_date").agg(F.count(F.lit(1)).alias("n_readings"), F.count_if(inside).alias("n_inside"))
    return agg.withColumn("compliance_pct", F.lit(100.0) * F.col("n_inside") / F.col("n_readings"))


def grid_stability(g: GridGalaxy) -> DataFrame:
    """Daily frequency deviation and range, and mean reliability."""
    f = g.fact_power_system_monitoring
    return f.groupBy("sk_date").agg(
        F.stddev_samp(F.col("frequency_hz").cast("double")).alias("freq_stddev"),
        F.min("frequency_hz").alias("freq_min"), F.max("frequency_hz").alias("freq_max"),
        (F.max("frequency_hz") - F.min("frequency_hz")).cast("decimal(7,2)").alias("freq_range"),
        F.avg(F.col("reliability_index").cast("double")).alias("avg_reliability"),
        F.count(F.lit(1)).alias("n_readings"))


def assets_in_operation(g: GridGalaxy) -> DataFrame:
    """In-operation count per day and asset kind (a stock: never summed over days)."""
    f = g.fact_asset_status.join(F.broadcast(g.dim_junk_flags.select("sk_junk_flags", "in_operation_flag")),
                                 "sk_junk_flags")
    return (f.withColumn("asset_kind", asset_kind_of())
             .groupBy("sk_date", "asset_kind")
             .agg(F.count_if(F.col("in_operation_flag") == "Y").alias("n_in_operation"),
                  F.count(F.lit(1)).alias("n_reported")))


def period_aggregates(g: GridGalaxy, interval_minutes: float = 30) -> DataFrame:
    """Daily and monthly generation per plant that respect additivity.

    Days are aggregated from the fact; months from the days' additive parts (sums and counts), so a
    month's means and capacity factor are recomputed over its rows, never averaged from daily values,
    and the month level reads the small daily table instead of the fact.
    """
    f = g.fact_energy_generation.join(plant_versions(g), "sk_power_plant")
    out = F.col("generation_output_mw")
    both = out.isNotNull() & F.col("installed_capacity_mw").isNotNull()
    daily = (f.withColumn("period_start", F.to_date(F.col("sk_date").cast("string"), "yyyyMMdd"))
              .groupBy("hash_key_power_plant", "period_start")
              .agg(F.sum(out).alias("s_out"), F.count(out).alias("n_out"),
                   F.sum("available_capacity_mw").alias("s_avail"), F.count("available_capacity_mw").alias("n_avail"),
                   F.sum(F.when(both, out)).alias("s_cf_out"),
                   F.sum(F.when(both, F.col("installed_capacity_mw"))).alias("s_cf_cap")))
    monthly = (daily.withColumn("period_start", F.trunc("period_start", "month"))
                    .groupBy("hash_key_power_plant", "period_start")
                    .agg(*[F.sum(c).alias(c) for c in ["s_out", "n_out", "s_avail", "n_avail", "s_cf_out", "s_cf_cap"]]))

    def finish(df: DataFrame, period: str) -> DataFrame:
        return df.select("hash_key_power_plant", F.lit(period).alias("period"), "period_start",
                         (F.col("s_out").cast("double") * float(interval_minutes) / 60.0).alias("energy_mwh"),
                         (F.col("s_out").cast("double") / F.col("n_out")).alias("avg_output_mw"),
                         (F.col("s_avail").cast("double") / F.col("n_avail")).alias("avg_available_mw"),
                         F.when(F.col("s_cf_cap") != 0, F.lit(100.0) * F.col("s_cf_out").cast("double")
                                / F.col("s_cf_cap").cast("double")).alias("capacity_factor_pct"))
    return finish(daily, "day").unionByName(finish(monthly, "month"))


def restrict_to_areas(g: GridGalaxy, areas: Iterable[str] = ("Southern Area",)) -> DataFrame:
    """Generation fact rows of plants whose state lies in one of ``areas`` (exact match)."""
    states = g.dim_state.filter(F.col("control_area").isin(*list(areas))).select("sk_state")
    fact = g.fact_energy_generation
    return fact.join(F.broadcast(states), "sk_state", "left_semi").select(*fact.columns)


def capacity_factor_by_state_month(g: GridGalaxy, interval_minutes: float = 30) -> DataFrame:
    """Monthly energy and capacity factor per state and plant type."""
    f = (g.fact_energy_generation.join(plant_versions(g), "sk_power_plant")
          .join(F.broadcast(g.dim_state.select("sk_state", "state_name")), "sk_state", "left"))
    out = F.col("generation_output_mw")
    cap = F.sum(F.when(out.isNotNull(), F.col("installed_capacity_mw")))
    return (f.withColumn("month", F.trunc(F.to_date(F.col("sk_date").cast("string"), "yyyyMMdd"), "month"))
             .groupBy("state_name", "plant_type", "month")
             .agg(_energy(out, interval_minutes).alias("energy_mwh"),
                  F.when(cap != 0, F.lit(100.0) * F.sum(out).cast("double") / cap.cast("double"))
                   .alias("capacity_factor_pct"),
                  F.countDistinct("hash_key_power_plant").alias("n_plants")))


def peak_offpeak_generation(g: GridGalaxy, interval_minutes: float = 30) -> DataFrame:
    """Energy by plant type in peak and off-peak minutes of the day."""
    f = (g.fact_energy_generation.join(plant_versions(g).select("sk_power_plant", "plant_type"), "sk_power_plant")
          .join(F.broadcast(g.dim_time_of_day.select("sk_time_of_day", "peak_period")), "sk_time_of_day"))
    return f.groupBy("plant_type", "peak_period").agg(
        F.coalesce(_energy("generation_output_mw", interval_minutes), F.lit(0.0)).alias("energy_mwh"),
        F.avg(F.col("capacity_factor_pct").cast("double")).alias("avg_capacity_factor_pct"),
        F.count(F.lit(1)).alias("n_readings"))


def substation_load_profile(g: GridGalaxy) -> DataFrame:
    """Average substation load and reliability by period of day and shift."""
    f = (g.fact_power_system_monitoring.filter(F.col("sk_substation").isNotNull())
          .join(F.broadcast(g.dim_time_of_day.select("sk_time_of_day", "period_of_day", "shift")), "sk_time_of_day"))
    return f.groupBy("period_of_day", "shift").agg(
        F.avg(F.col("system_load_mw").cast("double")).alias("avg_load_mw"), F.max("system_load_mw").alias("peak_load_mw"),
        F.avg(F.col("reliability_index").cast("double")).alias("avg_reliability"), F.count(F.lit(1)).alias("n_readings"))


def outage_impact_by_state(g: GridGalaxy) -> DataFrame:
    """Daily tickets, affected load and customers per state, each ticket once per state."""
    f = g.fact_grid_occurrence.join(F.broadcast(g.dim_state.select("sk_state", "state_name")), "sk_state", "left")
    per_ticket = f.groupBy("state_name", "sk_date", "occurrence_id").agg(
        F.max("affected_load_mw").alias("load"), F.max("customers_affected").alias("customers"))
    return per_ticket.groupBy("state_name", "sk_date").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.coalesce(F.sum("load"), F.lit(0)).cast("decimal(20,2)").alias("affected_load_mw"),
        F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("customers_affected"))


def mean_time_to_repair(g: GridGalaxy) -> DataFrame:
    """Mean and longest duration of resolved tickets per asset kind and occurrence category."""
    resolved = g.dim_junk_flags.filter(F.col("resolved_flag") == "Y").select("sk_junk_flags")
    f = (g.fact_grid_occurrence.filter(F.col("duration_minutes").isNotNull())
          .join(F.broadcast(resolved), "sk_junk_flags")
          .join(F.broadcast(g.dim_occurrence_type.select("sk_occurrence_type", "occurrence_category")),
                "sk_occurrence_type")
          .withColumn("asset_kind", asset_kind_of()))
    per_ticket = f.groupBy("asset_kind", "occurrence_category", "occurrence_id").agg(
        F.max("duration_minutes").alias("d"))
    return per_ticket.groupBy("asset_kind", "occurrence_category").agg(
        F.count(F.lit(1)).alias("n_tickets"), F.avg(F.col("d").cast("double")).alias("avg_minutes"),
        F.max("d").alias("max_minutes"))


def maintenance_cost_by_month(g: GridGalaxy) -> DataFrame:
    """Monthly cost and hours per maintenance category, each work order once."""
    f = (g.fact_maintenance.join(F.broadcast(g.dim_maintenance_type.select("sk_maintenance_type",
                                                                             "maintenance_category")),
                                 "sk_maintenance_type")
          .withColumn("month", F.trunc(F.to_date(F.col("sk_date").cast("string"), "yyyyMMdd"), "month")))
    per_order = f.groupBy("maintenance_category", "month", "work_order_number").agg(
        F.max("cost").alias("cost"), F.max("planned_duration_hours").alias("planned"),
        F.max("actual_duration_hours").alias("actual"))
    both = F.col("planned").isNotNull() & F.col("actual").isNotNull()
    planned_both = F.sum(F.when(both, F.col("planned")))
    return per_order.groupBy("maintenance_category", "month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(22,2)").alias("total_cost"),
        F.coalesce(F.sum("planned"), F.lit(0)).cast("decimal(16,2)").alias("planned_hours"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast("decimal(16,2)").alias("actual_hours"),
        F.when(planned_both != 0, F.lit(100.0) * (F.sum(F.when(both, F.col("actual"))) - planned_both).cast("double")
               / planned_both.cast("double")).alias("overrun_pct"))


def state_generation_share(g: GridGalaxy, interval_minutes: float = 30) -> DataFrame:
    """Each state's share of the day's energy, ranked within the day."""
    f = g.fact_energy_generation.join(F.broadcast(g.dim_state.select("sk_state", "state_name")), "sk_state", "left")
    per_state = f.groupBy("sk_date", "state_name").agg(
        F.coalesce(_energy("generation_output_mw", interval_minutes), F.lit(0.0)).alias("energy_mwh"))
    day = Window.partitionBy("sk_date")
    total = F.sum("energy_mwh").over(day)
    rank = F.row_number().over(day.orderBy(F.col("energy_mwh").desc(), F.col("state_name").asc_nulls_last()))
    return per_state.select("sk_date", "state_name", "energy_mwh",
                            F.when(total != 0, F.lit(100.0) * F.col("energy_mwh") / total).alias("share_pct"),
                            rank.cast("int").alias("rank"))


def line_loading(g: GridGalaxy, ratings: DataFrame) -> DataFrame:
    """The transmission fact with ``line_loading_pct`` = 100 × flow / thermal limit, rounded half up to 4 places.

    ``ratings`` has ``rating_id, line_id, valid_from, thermal_limit_mw, issued_at``. A rating applies from its ``valid_from``
    date until the line's next one; of several for one date the last issued counts. Rows before a line's first rating, and
    those under a rating without a positive limit, keep a NULL loading. Ratings are small and keyed by line, so the
    lookup is an equi-join on the line with a date range condition.
    """
    last = latest_per_key(ratings, ["line_id", "valid_from"], ["issued_at", "rating_id"], ["thermal_limit_mw"])
    w = Window.partitionBy("line_id").orderBy("valid_from")
    r = (last.withColumn("_to", F.lead("valid_from").over(w)).join(g.vault.codes("transmission_line"), "line_id")
             .select(F.col("hash_key_transmission_line").alias("_line"), F.col("valid_from").alias("_from"), "_to",
                     F.col("thermal_limit_mw").alias("_limit")))
    keys = g.dim_transmission_line.select("sk_transmission_line", "hash_key_transmission_line")
    f = g.fact_energy_transmission.join(keys, "sk_transmission_line")
    day = F.to_date(F.col("sk_date").cast("string"), "yyyyMMdd")
    j = f.join(r, (f["hash_key_transmission_line"] == r["_line"]) & (r["_from"] <= day) & (r["_to"].isNull() | (day < r["_to"])),
               "left")
    loading = F.when(F.col("_limit") > 0, F.round(F.col("power_flow_mw") * F.lit(100) / F.col("_limit"), 4))
    return j.select("sk_date", "sk_time_of_day", "sk_transmission_line", "sk_state", "power_flow_mw",
                    loading.cast("decimal(17,4)").alias("line_loading_pct"), "losses_mw")
