"""What became of delivered rows: telemetry accounts, restated energy, and extracts with missing columns."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridvault.functions.timekeys import minute_floor
from gridvault.operators.merge import deal_rows
from gridvault.operators.quality import apply_defaults, broken_rules
from gridvault.operators.temporal import valid_on
from gridvault.plans.checks import SOURCE_RULES
from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.vault import GridVault


def reconcile_telemetry_load(g: GridGalaxy) -> DataFrame:
    """Rows per feed, reading date and outcome: loaded into the fact, or why not.

    The first that applies counts: ``repeated`` (a further copy), ``unknown_asset``, ``superseded`` (corrected by another
    row for the same moment), ``no_version`` (the asset has none on that date), ``same_minute`` (a later reading in the same
    minute), ``loaded``. All follow from how many rows, ids, moments and minutes an asset has on a day. These are counted
    after one shuffle by asset and minute, and only the counts are joined to assets and versions.
    """
    v = g.vault
    m = v.src("measurement")
    kind = F.when(F.col("asset_type").isin("substation", "transmission_line"), F.col("asset_type"))
    rows = (v.src("generation_reading").select(F.lit("generation_reading").alias("feed"), F.lit("plant").alias("asset_type"),
                                               F.col("plant_id").alias("asset_id"), "reading_timestamp", F.col("reading_id").alias("id"))
             .unionByName(m.select(F.lit("measurement").alias("feed"), kind.alias("asset_type"), "asset_id",
                                   "reading_timestamp", F.col("measurement_id").alias("id"))))
    asset = ["feed", "asset_type", "asset_id", "minute"]
    ids = (deal_rows(rows.withColumn("minute", minute_floor("reading_timestamp")), asset)
               .groupBy(*asset, "reading_timestamp", "id").agg(F.count(F.lit(1)).alias("n_rows")))
    moments = ids.groupBy(*asset, "reading_timestamp").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"))
    minutes = moments.groupBy(*asset).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_ids").alias("n_ids"),
                                          F.count(F.lit(1)).alias("n_moments"))
    days = minutes.groupBy("feed", "asset_type", "asset_id", F.to_date("minute").alias("reading_date")).agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_ids", "n_moments")], F.count(F.lit(1)).alias("n_minutes"))
    codes = v.asset_codes.select("asset_type", "asset_id", "asset_kind", "hash_key_asset")
    days = days.join(codes, ["asset_type", "asset_id"], "left")
    versions = g.asset_versions.select(F.col("asset_kind").alias("_k"), F.col("hash_key_asset").alias("_h"), "start_date", "end_date")
    days = days.join(versions, (F.col("asset_kind") == F.col("_k")) & (F.col("hash_key_asset") == F.col("_h"))
                     & valid_on(F.col("start_date"), F.col("end_date"), F.col("reading_date")), "left")
    known, valid = F.col("hash_key_asset").isNotNull(), F.col("start_date").isNotNull()
    n_rows, n_ids, n_moments, n_minutes = (F.col(c) for c in ("n_rows", "n_ids", "n_moments", "n_minutes"))
    outcomes = {"repeated": n_rows - n_ids, "unknown_asset": F.when(~known, n_ids),
                "superseded": F.when(known, n_ids - n_moments), "no_version": F.when(known & ~valid, n_moments),
                "same_minute": F.when(valid, n_moments - n_minutes), "loaded": F.when(valid, n_minutes)}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("outcome"), n.alias("n")) for name, n in outcomes.items()])).alias("e")
    return (days.select("feed", "reading_date", each).filter("e.n > 0")
                .groupBy("feed", "reading_date", F.col("e.outcome").alias("outcome")).agg(F.sum("e.n").alias("n_rows")))


def generation_restatements(v: GridVault) -> DataFrame:
    """How each plant's published energy of a day changed as late and corrected readings arrived.

    Energy of all earlier days is published daily at 06:00 from what arrived before. Each delivery changes its day by the
    difference to the delivery that it corrects, from the first publication that knows it. Summing these changes
    gives every publication without computing any of them from its readings.
    """
    publication = F.expr("INTERVAL '1 6' DAY TO HOUR")  # 06:00 on the next day
    r = v.src("generation_reading")
    w = Window.partitionBy("plant_id", "reading_timestamp").orderBy("received_at", "reading_id")
    half = F.coalesce("generation_output_mw", F.lit(0)).cast("decimal(12,2)")
    received = F.to_date(F.col("received_at") - F.expr("INTERVAL 6 HOURS")).cast("timestamp_ntz") + publication
    complete = F.to_date("reading_timestamp").cast("timestamp_ntz") + publication
    changes = r.select("plant_id", F.to_date("reading_timestamp").alias("reading_date"),
                       F.greatest(received, complete).alias("published_at"),
                       (half - F.coalesce(F.lag(half).over(w), F.lit(0).cast("decimal(12,2)"))).alias("change"))
    key = ["hash_key_power_plant", "reading_date"]
    known = v.codes("power_plant").select("plant_id", "hash_key_power_plant")
    daily = (changes.groupBy("plant_id", "reading_date", "published_at").agg(F.sum("change").alias("change"))
                    .join(known, "plant_id").groupBy(*key, "published_at")
                    .agg((F.sum("change") * F.lit(0.5).cast("decimal(2,1)")).cast("decimal(24,3)").alias("change")))
    order = Window.partitionBy(*key).orderBy("published_at")
    log = daily.select("*", F.sum("change").over(order).cast("decimal(24,3)").alias("energy_mwh"), F.row_number().over(order).alias("_n"))
    log = log.filter("_n = 1 or change <> 0").withColumn("revision", (F.row_number().over(order) - 1).cast("int"))
    return log.select(*key, "published_at", "revision", "energy_mwh", F.when(F.col("revision") > 0, F.col("change")).alias("change_mwh"))


# ---- extracts with missing columns --------------------------------------------------------------

#: Per table: id, time of arrival, flag, and the default of each column that an extract may omit.
PARTIAL_EXTRACTS = {
    "plant": ("plant_id", "extracted_at", None, {"status": "Active"}),
    "substation": ("substation_id", "extracted_at", None, {"status": "Active"}),
    "transmission_line": ("line_id", "extracted_at", None, {"status": "Active"}),
    "occurrence": ("occurrence_id", "extracted_at", "resolved_flag", {"resolved_flag": False}),
    "work_order": ("work_order_id", "extracted_at", "overdue_flag", {"overdue_flag": False}),
    "asset_status": (None, "received_at", "in_operation_flag", {"in_operation_flag": True}),
}


def stage_partial_extracts(extracts: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Fill omitted columns with their defaults, set aside rows that break a rule, and stage the others.

    Each table is written once to ``out/<table>`` with all its columns and the names of the rules that a row breaks
    (``violations``), divided by ``quarantined``. Equal rows are written once. ``last_updated`` defaults to the time of arrival. A
    column that is present keeps its values, NULLs too. Returns one row per staged row. Asset lists aren't checked here,
    as the vault drops unknown assets by itself.
    """
    staged = None
    for table, (key, arrived, flag, defaults) in PARTIAL_EXTRACTS.items():
        if table != "asset_status":
            defaults = {**defaults, "last_updated": F.col(arrived)}
        rows = apply_defaults(extracts[table], defaults)
        rules = [r for r in SOURCE_RULES[table]() if not r.column.startswith("assets")]
        rows = rows.distinct().withColumn("violations", broken_rules(rules)).withColumn("quarantined", F.size("violations") > 0)
        path = os.path.join(out, table)
        rows.write.partitionBy("quarantined").parquet(path)
        good = rows.sparkSession.read.schema(rows.schema).parquet(path).filter(~F.col("quarantined"))
        row_key = F.col(key).cast("string") if key else F.concat_ws("|", F.col("snapshot_date").cast("string"), "asset_type",
                                                                  F.col("asset_id").cast("string"))
        column = lambda name, kind: (F.col(name) if name in rows.columns else F.lit(None).cast(kind))
        part = good.select(F.lit(table).alias("table_name"), row_key.alias("row_key"), F.col(arrived).alias("arrived_at"),
                           column("status", "string").alias("status"), column(flag, "boolean").alias("flag"),
                           column("last_updated", "timestamp_ntz").alias("last_updated"))
        staged = part if staged is None else staged.unionByName(part)
    return staged
