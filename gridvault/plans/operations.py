"""Operational reports over the vault and facts: asset timelines, telemetry health, lineage of rows
that drop out of the facts, and the point-in-time and bridge helper tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridvault.functions.timekeys import minute_floor
from gridvault.operators.bitemporal import history_as_known
from gridvault.operators.keys import dense_sequence
from gridvault.operators.merge import latest_per_key
from gridvault.operators.temporal import last_before, latest_link, valid_on
from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.vault import MASTER_SATELLITES, GridVault


def asset_event_timeline(g: GridGalaxy) -> DataFrame:
    """Per asset, its incident tickets and work orders in time order, numbered from 1.

    The numbering restarts per asset. A hub asset can own a large share of all events, so events
    are numbered within (asset, hour) and shifted by the counts of the asset's earlier hours,
    which keeps every window task bounded by one hour of one asset.
    """
    v = g.vault
    occ = (v.occurrence_asset_links.join(g.latest_occurrence_detail.select("hash_key_occurrence", "start_datetime"),
                                         "hash_key_occurrence")
             .select("asset_kind", "hash_key_asset", F.lit("occurrence").alias("event_kind"),
                     F.col("hash_key_occurrence").alias("event_key"), F.col("start_datetime").alias("event_time")))
    wo = (v.work_order_asset_links.join(
              g.latest_work_order_detail.filter(F.col("scheduled_date").isNotNull())
               .select("hash_key_work_order", "scheduled_date"), "hash_key_work_order")
            .select("asset_kind", "hash_key_asset", F.lit("work_order").alias("event_kind"),
                    F.col("hash_key_work_order").alias("event_key"),
                    F.col("scheduled_date").cast("timestamp_ntz").alias("event_time")))
    events = occ.unionByName(wo)
    out = dense_sequence(events, "seq", ["event_time", "event_kind", "event_key"],
                         F.date_trunc("hour", "event_time"), partition=["asset_kind", "hash_key_asset"])
    return out.select("asset_kind", "hash_key_asset", "event_kind", "event_key", "event_time", "seq")


def latest_reading_per_asset(v: GridVault) -> DataFrame:
    """Each asset's latest reading (a value in MW and the frequency) with its current status."""
    # One aggregate per asset straight from the feeds: a task sends one row per asset, the last delivery of its last reading.
    gen = latest_per_key(v.src("generation_reading"), ["plant_id"], ["reading_timestamp", "received_at", "reading_id"],
                         ["reading_timestamp", "generation_output_mw"])
    gen = gen.select(F.lit("plant").alias("asset_type"), F.col("plant_id").alias("asset_id"), "reading_timestamp",
                     F.col("generation_output_mw").alias("value_mw"), F.lit(None).cast("decimal(6,2)").alias("frequency_hz"))
    feed = v.src("measurement").filter(F.col("asset_type").isin("substation", "transmission_line"))
    tel = latest_per_key(feed, ["asset_type", "asset_id"], ["reading_timestamp", "received_at", "measurement_id"],
                         ["reading_timestamp", "system_load_mw", "power_flow_mw", "frequency_hz"])
    value = F.when(F.col("asset_type") == "substation", F.col("system_load_mw")).otherwise(F.col("power_flow_mw"))
    tel = tel.select("asset_type", "asset_id", "reading_timestamp", value.alias("value_mw"), "frequency_hz")
    latest = gen.unionByName(tel).join(v.asset_codes.select("asset_type", "asset_id", "asset_kind", "hash_key_asset"),
                                       ["asset_type", "asset_id"])
    status = []
    for kind, sat in (("power_plant", "sat_power_plant_status"), ("substation", "sat_substation_status"),
                      ("transmission_line", "sat_line_status")):
        s = v.master_satellite(sat).satellite.filter(F.col("end_date").isNull())
        status.append(s.select(F.lit(kind).alias("asset_kind"), F.col(f"hash_key_{kind}").alias("hash_key_asset"),
                               "status"))
    st = status[0].unionByName(status[1]).unionByName(status[2])
    return latest.join(st, ["asset_kind", "hash_key_asset"], "left").select(
        "asset_kind", "hash_key_asset", "reading_timestamp", "value_mw", "frequency_hz", "status")


def _state_links(v: GridVault) -> DataFrame:
    """Per plant or substation hash key, the state of its latest state link."""
    links = v.asset_state_links("power_plant").unionByName(v.asset_state_links("substation"))
    return latest_link(links, "hash_key_asset", values=["hash_key_state"])


def line_end_states(g: GridGalaxy) -> DataFrame:
    """Per line hash key, ``origin_state_code`` and ``destination_state_code`` of its current endpoints."""
    v = g.vault
    states = _state_links(v).join(v.state_codes.select("hash_key_state", "state_code"), "hash_key_state")
    ends = None
    for role, col in (("ORIGIN", "origin_state_code"), ("DESTINATION", "destination_state_code")):
        link = latest_link(v.line_substation_links.filter(F.col("role_code") == role), "hash_key_transmission_line",
                           values=["hash_key_substation"])
        e = (link.join(states.select(F.col("hash_key_asset").alias("hash_key_substation"),
                                     F.col("state_code").alias(col)), "hash_key_substation", "left")
                 .select("hash_key_transmission_line", col))
        ends = e if ends is None else ends.join(e, "hash_key_transmission_line", "full_outer")
    return ends


def line_endpoint_flows(g: GridGalaxy) -> DataFrame:
    """Average flow and total losses between pairs of states, by each line's current endpoints."""
    lines = g.dim_transmission_line.select("sk_transmission_line", "hash_key_transmission_line")
    f = (g.fact_energy_transmission.join(lines, "sk_transmission_line")
          .join(line_end_states(g), "hash_key_transmission_line", "left"))
    return f.groupBy("origin_state_code", "destination_state_code").agg(
        F.countDistinct("hash_key_transmission_line").alias("n_lines"),
        F.avg(F.col("power_flow_mw").cast("double")).alias("avg_flow_mw"),
        F.coalesce(F.sum("losses_mw"), F.lit(0)).cast("decimal(22,2)").alias("total_losses_mw"))


def bridge_table(v: GridVault) -> DataFrame:
    """Ticket → asset → state paths: a plant or substation's latest state link, a line's latest
    ORIGIN substation's latest state link (NULL when a link is missing)."""
    states = _state_links(v)
    origin = latest_link(v.line_substation_links.filter(F.col("role_code") == "ORIGIN"),
                         "hash_key_transmission_line", values=["hash_key_substation"])
    line_state = (origin.join(states.withColumnRenamed("hash_key_asset", "hash_key_substation"), "hash_key_substation")
                        .select(F.col("hash_key_transmission_line").alias("hash_key_asset"),
                                F.lit("transmission_line").alias("asset_kind"), "hash_key_state"))
    own = states.select("hash_key_asset", "hash_key_state")
    links = v.occurrence_asset_links.select("hash_key_occurrence", "asset_kind", "hash_key_asset")
    direct = links.filter(F.col("asset_kind") != "transmission_line").join(own, "hash_key_asset", "left")
    via = links.filter(F.col("asset_kind") == "transmission_line").join(line_state, ["asset_kind", "hash_key_asset"],
                                                                       "left")
    cols = ["hash_key_occurrence", "asset_kind", "hash_key_asset", "hash_key_state"]
    return direct.select(*cols).unionByName(via.select(*cols))


def extract_dates(v: GridVault) -> tuple[dt.date, dt.date]:
    """First and last extract dates of the plant feed (one small aggregate)."""
    row = v.src("plant").agg(F.min(F.to_date("extracted_at")), F.max(F.to_date("extracted_at"))).first()
    return row[0], row[1]


def pit_table(v: GridVault, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Point-in-time table: per plant in the hub and day, the start date of each satellite's valid
    version (NULL if none). Defaults span the first to the last extract date."""
    if first is None or last is None:
        f0, l0 = extract_dates(v)
        first, last = first or f0, last or l0
    days = (v.hub("power_plant").select("hash_key_power_plant",
                                         F.explode(F.sequence(F.lit(first), F.lit(last),
                                                              F.expr("INTERVAL 1 DAY"))).alias("snapshot_date")))
    out = days
    for sat, col in (("sat_power_plant_attributes", "attributes_start_date"),
                     ("sat_power_plant_status", "status_start_date")):
        s = v.master_satellite(sat).satellite.select(F.col("hash_key_power_plant").alias("_k"),
                                                     F.col("start_date").alias("_s"), F.col("end_date").alias("_e"))
        j = out.join(s, (out["hash_key_power_plant"] == s["_k"]) & valid_on(s["_s"], s["_e"], out["snapshot_date"]),
                     "left")
        keys = [c for c in out.columns]
        out = j.groupBy(*keys).agg(F.max("_s").alias(col))
    return out.select("hash_key_power_plant", "snapshot_date", "attributes_start_date", "status_start_date")


def fill_reading_gaps(v: GridVault, step_minutes: int = 30) -> DataFrame:
    """Missing readings between consecutive plant readings more than one step apart, with values
    interpolated linearly (rounded half up to 2 places; NULL if a neighbour is NULL)."""
    plant, day = "hash_key_power_plant", F.to_date("reading_timestamp").alias("day")
    row = F.struct(F.col("reading_timestamp").alias("t"), F.col("generation_output_mw").alias("o"), F.col("available_capacity_mw").alias("a"))
    rows = v.sat_gen_reading.select(plant, day, row.alias("r"))
    # Within a day the next reading is a window away; a day's last one takes the first of the plant's next day with readings.
    within = Window.partitionBy(plant, "day").orderBy("r.t")
    firsts = rows.groupBy(plant, "day").agg(F.min("r").alias("first"))
    firsts = firsts.select(plant, "day", F.lead("first").over(Window.partitionBy(plant).orderBy("day")).alias("later"))
    step = F.expr(f"INTERVAL {int(step_minutes)} MINUTES")
    pairs = rows.withColumn("next", F.lead("r").over(within)).join(firsts, [plant, "day"]).withColumn("next", F.coalesce("next", "later"))
    pairs = (pairs.select(plant, F.col("r.t").alias("t1"), F.col("r.o").alias("o1"), F.col("r.a").alias("a1"),
                          F.col("next.t").alias("t2"), F.col("next.o").alias("o2"), F.col("next.a").alias("a2"))
                  .filter(F.col("t2").isNotNull()
                          & (F.timestamp_diff("MICROSECOND", F.col("t1"), F.col("t2")) > step_minutes * 60_000_000)))
    filled = pairs.withColumn("reading_timestamp", F.explode(F.sequence(F.col("t1") + step, F.col("t2"), step)))
    filled = filled.filter(F.col("reading_timestamp") < F.col("t2"))
    num = F.timestamp_diff("MICROSECOND", F.col("t1"), F.col("reading_timestamp")).cast("decimal(20,0)")
    den = F.timestamp_diff("MICROSECOND", F.col("t1"), F.col("t2")).cast("decimal(20,0)")

    def interp(a, b):
        return F.round(F.col(a) + (F.col(b) - F.col(a)) * num / den, 2).cast("decimal(10,2)")
    return filled.select("hash_key_power_plant", "reading_timestamp", interp("o1", "o2").alias("generation_output_mw"),
                         interp("a1", "a2").alias("available_capacity_mw"), F.lit(True).alias("filled"))


def late_reading_report(v: GridVault, threshold_minutes: int = 60) -> DataFrame:
    """Per feed and reading day: rows, rows received more than ``threshold`` after their timestamp,
    and the longest delay in whole seconds. Every delivered row counts."""
    def feed(name: str) -> DataFrame:
        df = v.src(name)
        delay = F.timestamp_diff("MICROSECOND", F.col("reading_timestamp"), F.col("received_at"))
        return df.select(F.lit(name).alias("feed"), F.to_date("reading_timestamp").alias("reading_date"),
                         delay.alias("_delay"))
    rows = feed("generation_reading").unionByName(feed("measurement"))
    return rows.groupBy("feed", "reading_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_delay") > threshold_minutes * 60_000_000).alias("n_late"),
        F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_seconds"))


def approx_reporting_assets(v: GridVault) -> DataFrame:
    """Distinct assets reporting telemetry per day and asset type.

    Per-day distinct asset ids are few (bounded by the asset count, not the feed size), so they are
    counted exactly with a two-level aggregation whose first level removes repeats inside each task;
    an exact count meets any error bound a sketch would be held to, including exactness below 100.
    """
    m = v.src("measurement").select(F.to_date("reading_timestamp").alias("reading_date"), "asset_type", "asset_id")
    return (m.distinct().groupBy("reading_date", "asset_type")
             .agg(F.count(F.lit(1)).alias("approx_assets")))


def approx_frequency_quantiles(v: GridVault, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily 1st, 50th and 99th percentiles of substation frequency.

    ``percentile_approx`` merges per-task quantile sketches; with ``accuracy`` 10,000 the rank error
    is at most n / 10,000, well inside 1% of n, and every result is a value present in the data.
    """
    m = v.src("measurement").filter((F.col("asset_type") == "substation") & F.col("frequency_hz").isNotNull())
    q = F.percentile_approx("frequency_hz", [0.01, 0.5, 0.99], accuracy)
    return (m.groupBy(F.to_date("reading_timestamp").alias("reading_date"))
             .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
             .select("reading_date", "n_readings", F.col("_q")[0].cast("decimal(6,2)").alias("p01_hz"),
                     F.col("_q")[1].cast("decimal(6,2)").alias("p50_hz"),
                     F.col("_q")[2].cast("decimal(6,2)").alias("p99_hz")))


def frequency_excursions(v: GridVault, lo: float = 59.9, hi: float = 60.1) -> DataFrame:
    """Maximal runs of consecutive substation readings outside ``[lo, hi]``.

    A hub substation reports many times a minute, so one window over its whole history would land
    in a single task. Runs are found inside (substation, hour) chunks, whose size is bounded by one
    asset's hourly reporting rate, and runs that go on into the next hour are stitched through a small
    per-chunk table: a chunk's carried-in run start is the last run start of the chunks before it,
    reset by any chunk that ends inside the band.
    """
    s = v.sat_measurement("substation")
    f = F.col("frequency_hz")
    rows = s.select(F.col("hash_key_substation").alias("k"), "reading_timestamp", f,
                    F.date_trunc("hour", "reading_timestamp").alias("hour"),
                    (f.isNotNull() & ((f < F.lit(lo)) | (f > F.lit(hi)))).alias("out"))
    w = Window.partitionBy("k", "hour").orderBy("reading_timestamp")
    prev = F.lag("out").over(w)
    # A run starting inside a chunk: an outside reading right after an inside one of the same hour.
    rows = rows.withColumn("_start", F.when(F.col("out") & (prev == F.lit(False)), F.col("reading_timestamp")))
    rows = rows.withColumn("_local", F.last("_start", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunks = rows.groupBy("k", "hour").agg(
        F.max_by(F.struct("out", "_local"), F.col("reading_timestamp")).alias("_end"),
        F.min("reading_timestamp").alias("_first_ts"))
    wd = Window.partitionBy("k").orderBy("hour")
    chunks = chunks.withColumn("_prev_end_out", F.lag("_end.out").over(wd))
    # Per chunk: reset when it ends inside the band; the start of the run it ends in when that run
    # began inside it, or at its first reading after a chunk that ended inside; else it continues
    # the run carried in and emits nothing.
    event = (F.when(~F.col("_end.out"), F.struct(F.lit(True).alias("reset"),
                                                 F.lit(None).cast("timestamp_ntz").alias("ts")))
              .when(F.col("_end._local").isNotNull(),
                    F.struct(F.lit(False).alias("reset"), F.col("_end._local").alias("ts")))
              .when(~F.coalesce(F.col("_prev_end_out"), F.lit(False)),
                    F.struct(F.lit(False).alias("reset"), F.col("_first_ts").alias("ts"))))
    chunks = chunks.withColumn("_event", event)
    carried = F.last("_event", ignorenulls=True).over(wd.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("k", "hour", "_first_ts", F.when(~carried["reset"], carried["ts"]).alias("_carried"))
    # Outside rows before a chunk's first inside reading continue the carried run, or start one at
    # the chunk's first reading when nothing is carried.
    tagged = rows.filter(F.col("out")).join(chunks, ["k", "hour"])
    run = F.coalesce(F.col("_local"), F.col("_carried"), F.col("_first_ts"))
    return (tagged.groupBy(F.col("k").alias("hash_key_substation"), run.alias("_run"))
                  .agg(F.min("reading_timestamp").alias("first_reading"),
                       F.max("reading_timestamp").alias("last_reading"), F.count(F.lit(1)).alias("n_readings"),
                       F.max(F.abs(f - F.lit(60))).cast("decimal(6,2)").alias("max_deviation_hz"))
                  .drop("_run"))


def reading_grain_conflicts(v: GridVault) -> DataFrame:
    """Asset-minutes holding more than one vault reading, with the timestamp the facts keep."""
    return v.crowded_minutes()


def unmatched_fact_rows(g: GridGalaxy) -> DataFrame:
    """Fact source rows whose asset has no dimension version on the row's date, per fact and asset.

    Line telemetry feeds two facts; it is reduced once, and what it misses counts for both."""
    v = g.vault
    sources = {
        "fact_energy_generation": g.generation_rows().select("asset_kind", "hash_key_asset", "_d"),
        "fact_power_system_monitoring": g.telemetry_per_minute(measures=[]).select("asset_kind", "hash_key_asset", "_d"),
        "fact_grid_occurrence": v.occurrence_asset_links.select("asset_kind", "hash_key_asset", "hash_key_occurrence")
            .join(g.latest_occurrence_detail.select("hash_key_occurrence", F.to_date("start_datetime").alias("_d")),
                  "hash_key_occurrence").drop("hash_key_occurrence"),
        "fact_maintenance": v.work_order_asset_links.select("asset_kind", "hash_key_asset", "hash_key_work_order")
            .join(g.latest_work_order_detail.filter(F.col("scheduled_date").isNotNull())
                   .select("hash_key_work_order", F.col("scheduled_date").alias("_d")), "hash_key_work_order")
            .drop("hash_key_work_order"),
        "fact_asset_status": v.snapshots.select("asset_kind", "hash_key_asset", F.col("snapshot_date").alias("_d")),
    }
    kinds = {"fact_energy_generation": ("power_plant",),
             "fact_power_system_monitoring": ("substation", "transmission_line")}
    out = None
    for fact, rows in sources.items():
        miss = g.attach_versions(rows, "_d", how="left_anti", kinds=kinds.get(fact, ("power_plant", "substation",
                                                                                   "transmission_line")))
        agg = miss.groupBy("asset_kind", "hash_key_asset").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("_d").alias("first_date"), F.max("_d").alias("last_date"))
        name = F.lit(fact)
        if fact == "fact_power_system_monitoring":
            both = F.array(name, F.lit("fact_energy_transmission"))
            name = F.explode(F.when(F.col("asset_kind") == "transmission_line", both).otherwise(F.array(name)))
        agg = agg.select(name.alias("fact"), "asset_kind", "hash_key_asset", "n_rows", "first_date", "last_date")
        out = agg if out is None else out.unionByName(agg)
    return out


SATELLITE_OF_DETAIL = {"sat_occurrence_detail": "occurrence_detail", "sat_work_order_detail": "work_order_detail"}


def reject_backdated_changes(v: GridVault) -> DataFrame:
    """Rows the Type 2 folds reject because they take effect before the open version."""
    out = None
    results = {name: v.master_satellite(name) for name in MASTER_SATELLITES}
    results.update({name: getattr(v, attr) for name, attr in SATELLITE_OF_DETAIL.items()})
    for name, res in results.items():
        r = res.rejects.select(F.lit(name).alias("satellite"), F.col("_code").alias("business_key"), "extracted_at",
                               "effective_date", "open_start_date")
        out = r if out is None else out.unionByName(r)
    return out.distinct()


def plant_history_as_known(v: GridVault) -> DataFrame:
    """Capacity, operator and status of each plant by day, as known at any moment; late changes take their place."""
    rows = v.src("plant").withColumnRenamed("installed_capacity", "installed_capacity_mw")
    return history_as_known(rows, "plant_code", ["installed_capacity_mw", "operator_name", "status"]).select(
        "plant_code", "start_date", "end_date", "installed_capacity_mw", "operator_name", "status", "known_from", "known_to")


def readings_before_incidents(g: GridGalaxy) -> DataFrame:
    """For each asset of each ticket, its last reading before the incident began; NULLs if it has none.

    Readings are taken from the feeds: of the deliveries for one timestamp the last counts, as in the vault.
    """
    v = g.vault
    none = F.lit(None)
    gen = v.src("generation_reading").select(
        F.lit("plant").alias("asset_type"), F.col("plant_id").alias("asset_id"), "reading_timestamp", "received_at",
        F.col("reading_id").alias("delivery"), F.col("generation_output_mw").alias("value_mw"),
        none.cast("decimal(6,2)").alias("frequency_hz"), none.cast("decimal(6,1)").alias("voltage_kv"))
    value = F.when(F.col("asset_type") == "substation", F.col("system_load_mw")).otherwise(F.col("power_flow_mw"))
    tel = v.src("measurement").filter(F.col("asset_type").isin("substation", "transmission_line")).select(
        "asset_type", "asset_id", "reading_timestamp", "received_at", F.col("measurement_id").alias("delivery"),
        value.alias("value_mw"), "frequency_hz", "voltage_kv")
    tickets = (v.occurrence_asset_links.select("hash_key_occurrence", "asset_kind", "hash_key_asset")
                .join(g.latest_occurrence_detail.select("hash_key_occurrence", "start_datetime"), "hash_key_occurrence")
                .join(v.asset_codes.select("asset_type", "asset_id", "asset_kind", "hash_key_asset"), ["asset_kind", "hash_key_asset"]))
    found = last_before(v.stage(tickets), gen.unionByName(tel), ["asset_type", "asset_id"], "start_datetime", "reading_timestamp",
                        ["received_at", "delivery"], ["value_mw", "frequency_hz", "voltage_kv"])
    return found.select("hash_key_occurrence", "asset_kind", "hash_key_asset", "start_datetime", "reading_timestamp", "value_mw",
                        "frequency_hz", "voltage_kv")
