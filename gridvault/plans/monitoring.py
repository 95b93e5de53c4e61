"""Reports that watch the grid over time: frequency per control area, outages open at once, lasting frequency drifts.

Running values over one asset or state are split by hour or day: each part is summed up on its own, and the summaries carry the
value on to the next part. So a hub's history is never one task.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.vault import GridVault
from gridvault.sources.tables import write_table

#: Accuracy of the stored sketches: about 0.8% standard error of distinct counts, 0.3% of the ranks of quantiles.
ASSET_SKETCH_BITS, FREQUENCY_SKETCH_SIZE = 14, 1_000


# ---- frequency per control area -----------------------------------------------------------------

def daily_frequency_summary(g: GridGalaxy) -> DataFrame:
    """One row per control area and day: ``n_readings`` and two mergeable sketches, of the reporting assets and of the
    frequencies. Assets count by hash key, whatever their version."""
    subs = g.dim_substation.select("sk_substation", F.col("hash_key_substation").alias("_s"))
    lines = g.dim_transmission_line.select("sk_transmission_line", F.col("hash_key_transmission_line").alias("_l"))
    f = (g.fact_power_system_monitoring.filter(F.col("frequency_hz").isNotNull())
          .select("sk_date", "sk_substation", "sk_transmission_line", "sk_state", "frequency_hz")
          .join(subs, "sk_substation", "left").join(lines, "sk_transmission_line", "left")
          .join(F.broadcast(g.dim_state.select("sk_state", "control_area")), "sk_state", "left"))
    day = F.to_date(F.col("sk_date").cast("string"), "yyyyMMdd")
    return f.groupBy("control_area", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.hll_sketch_agg(F.coalesce("_s", "_l"), ASSET_SKETCH_BITS).alias("assets"),
        F.kll_sketch_agg_double(F.col("frequency_hz").cast("double"), FREQUENCY_SKETCH_SIZE).alias("frequencies"))


def roll_up_frequency(days: DataFrame, period: str) -> DataFrame:
    """Weeks (``period='week'``, from Monday) or months of the daily summaries; no reading is read again."""
    merged = days.groupBy("control_area", F.to_date(F.date_trunc(period, "day")).alias("period_start")).agg(
        F.sum("n_readings").alias("n_readings"), F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("approx_assets"),
        F.kll_merge_agg_double("frequencies", FREQUENCY_SKETCH_SIZE).alias("_f"))
    ranks = {"p01_hz": 0.01, "p50_hz": 0.5, "p99_hz": 0.99}
    return merged.select("control_area", F.lit(period).alias("period"), "period_start", "n_readings", "approx_assets",
                         *[F.kll_sketch_get_quantile_double("_f", F.lit(r)).cast("decimal(6,2)").alias(c) for c, r in ranks.items()])


def area_frequency_report(g: GridGalaxy, out: str) -> DataFrame:
    """Weekly and monthly frequency per control area from daily summaries, which are written to ``<out>/frequency_by_day``."""
    path, days = os.path.join(out, "frequency_by_day"), daily_frequency_summary(g)
    write_table(days, path)
    days = g.spark.read.schema(days.schema).parquet(path)
    return roll_up_frequency(days, "week").unionByName(roll_up_frequency(days, "month"))


# ---- outages open at once -----------------------------------------------------------------------

def open_counts(spans: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """How many of ``spans`` are open from each boundary on: ``key``, ``moment``, ``n_open``.

    A span is open from ``start`` until just before ``end``, or for good without one; a span that ends by its start never is.
    """
    spans = spans.filter(F.col(end).isNull() | (F.col(start) < F.col(end)))
    steps = F.explode(F.array(F.struct(F.col(start).alias("moment"), F.lit(1).alias("step")),
                              F.struct(F.col(end).alias("moment"), F.lit(-1).alias("step"))))
    moments = (spans.select(key, steps.alias("s")).filter("s.moment IS NOT NULL")
                    .groupBy(key, F.col("s.moment").alias("moment")).agg(F.sum("s.step").alias("step"))
                    .withColumn("_day", F.to_date("moment")))
    days = moments.groupBy(key, "_day").agg(F.sum("step").alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(key, "_day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.withColumn("_inside", F.sum("step").over(so_far))
    return counted.join(days, (F.col("_day") == F.col("_on")) & F.col(key).eqNullSafe(F.col("_key"))).select(
        key, "moment", (F.col("_before") + F.col("_inside")).alias("n_open"))


def peak_open_outages(g: GridGalaxy) -> DataFrame:
    """Per state, the greatest number of outages open at once, the first moment with it and the next one with fewer."""
    types = g.dim_occurrence_type.filter("occurrence_category = 'Outage'").select("sk_occurrence_type")
    tickets = (g.fact_grid_occurrence.join(F.broadcast(types), "sk_occurrence_type", "left_semi")
                .select(F.sha2("occurrence_id", 256).alias("hash_key_occurrence"), "sk_state").distinct()
                .join(F.broadcast(g.dim_state.select("sk_state", "state_code")), "sk_state", "left")
                .join(g.latest_occurrence_detail.select("hash_key_occurrence", "start_datetime", "end_datetime"), "hash_key_occurrence"))
    counts = g.vault.stage(open_counts(tickets, "state_code", "start_datetime", "end_datetime"))
    peaks = counts.groupBy("state_code").agg(F.max("n_open").alias("peak_outages"),
                                             F.min_by("moment", F.struct(-F.col("n_open"), "moment")).alias("peak_from"))
    peaks = F.broadcast(peaks.filter("peak_outages > 0").withColumnRenamed("state_code", "_state"))  # one row per state
    later = F.min(F.when((F.col("moment") > F.col("peak_from")) & (F.col("n_open") < F.col("peak_outages")), F.col("moment")))
    return (counts.join(peaks, F.col("state_code").eqNullSafe(F.col("_state")))
                  .groupBy("state_code", "peak_outages", "peak_from").agg(later.alias("peak_until")))


# ---- lasting frequency drifts -------------------------------------------------------------------

def frequency_drift(v: GridVault, target: str = "60", slack: str = "0.02", limit: str = "0.1", alarm: str = "0.2") -> DataFrame:
    """Lasting drifts of a substation's frequency that may stay inside the allowed band.

    In each direction a sum adds every reading's deviation from ``target`` (at most ``limit``) less ``slack``, and never falls
    below 0. A drift is a run of readings with a sum above 0 that exceeds ``alarm``. Hz values are texts with two decimals.

    The sum equals the plain running total less its least value so far (or 0), so hours can be summed up apart: their totals
    and least values tell where each hour starts, and runs that go on over the hour are joined from their parts.
    """
    to, less, most, above = (int(Decimal(x) * 100) for x in (target, slack, limit, alarm))  # in hundredths of a Hz
    off = (F.col("frequency_hz") * 100).cast("bigint") - to
    readings = v.sat_measurement("substation").filter(F.col("frequency_hz").between(45, 65)).select(
        "hash_key_substation", F.date_trunc("hour", "reading_timestamp").alias("hour"), F.col("reading_timestamp").alias("at"),
        F.explode(F.create_map(F.lit("high"), off, F.lit("low"), -off)).alias("direction", "off"))
    key, hourly = ["hash_key_substation", "direction"], ["hash_key_substation", "direction", "hour"]
    so_far = Window.partitionBy(*hourly).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (readings.withColumn("total", F.sum(F.least("off", F.lit(most)) - less).over(so_far))
                    .withColumn("least", F.min("total").over(so_far)))

    hours = rows.groupBy(*hourly).agg(F.max_by("total", "at").alias("total"), F.min("least").alias("least"))
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    floor = F.least(F.lit(0), F.min(F.col("before") + F.col("least")).over(earlier))
    hours = hours.select(*hourly, "before", floor.alias("floor"), F.lag("hour").over(Window.partitionBy(*key).orderBy("hour")).alias("last_hour"))

    # Readings with a sum of 0 part the runs of an hour.
    value = F.col("before") + F.col("total") - F.least("floor", F.col("before") + F.col("least"))
    rows = rows.join(hours, hourly).select(*hourly, "at", value.alias("sum"), "last_hour")
    zero = (F.col("sum") == 0).cast("int")
    rows = rows.withColumn("part", F.sum(zero).over(so_far)).withColumn("parts", F.sum(zero).over(Window.partitionBy(*hourly)))
    parts = rows.filter("sum > 0").groupBy(*hourly, "last_hour", "part", "parts").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("sum").alias("peak"),
        F.min(F.when(F.col("sum") > above, F.col("at"))).alias("alarm"))

    order = Window.partitionBy(*key).orderBy("first")
    goes_on = ((F.col("part") == 0) & (F.lag("hour").over(order) == F.col("last_hour"))
               & (F.lag("part").over(order) == F.lag("parts").over(order)))
    runs = parts.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("run", F.sum("starts").over(order))
    return (runs.groupBy(*key, "run").agg(F.min("first").alias("first_reading"), F.min("alarm").alias("alarm_reading"),
                                          F.max("last").alias("last_reading"), F.max("peak").alias("peak"))
                .filter(F.col("alarm_reading").isNotNull())
                .select(*key, "first_reading", "alarm_reading", "last_reading",
                        (F.col("peak").cast("decimal(12,0)") / 100).cast("decimal(12,2)").alias("peak_sum_hz")))
