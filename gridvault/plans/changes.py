"""Change feed of the vault: which rows each load inserted, updated or closed.

Later stages can read only these rows. Extracts load in the order of their extract time, telemetry and snapshots by the day
of receipt. The audit of a load counts the same changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridvault.operators.merge import Scd2Result, upsert_changes
from gridvault.plans.runs import vault_table, vault_tables
from gridvault.plans.vault import ASSET_KINDS, MASTER_SATELLITES, GridVault

#: Feeds loaded by day of receipt: id columns, the reading's time, what orders its deliveries, and measures by asset type.
FEEDS = {"generation_reading": (["plant_id"], "reading_timestamp", ["received_at", "reading_id"],
                                {"plant": ["generation_output_mw", "available_capacity_mw"]}),
         "measurement": (["asset_type", "asset_id"], "reading_timestamp", ["received_at", "measurement_id"], GridVault.MEASURES),
         "asset_status": (["asset_type", "asset_id"], "snapshot_date", ["received_at"],
                          dict.fromkeys(ASSET_KINDS, ["availability_pct", "in_operation_flag"]))}
FEED_TARGETS = {("generation_reading", "plant"): "sat_gen_reading",
                ("measurement", "substation"): "sat_substation_measurement",
                ("measurement", "transmission_line"): "sat_line_measurement",
                ("asset_status", "plant"): "sat_power_plant_daily_snapshot",
                ("asset_status", "substation"): "sat_substation_daily_snapshot",
                ("asset_status", "transmission_line"): "sat_line_daily_snapshot"}
REFERENCE = ("state", "occurrence_type", "maintenance_type")


def folds(v: GridVault) -> dict[str, Scd2Result]:
    """The Type 2 satellites by name, with what their loads changed and rejected."""
    return {**{name: v.master_satellite(name) for name in MASTER_SATELLITES},
            "sat_occurrence_detail": v.occurrence_detail, "sat_work_order_detail": v.work_order_detail}


def _row(target: Column, key: str, valid_from: Column, loaded_at: Column, action: Column) -> list[Column]:
    return [target.alias("target"), F.col(key).alias("hash_key"), valid_from.cast("timestamp_ntz").alias("valid_from"),
            loaded_at.cast("timestamp_ntz").alias("loaded_at"), action.alias("action")]


def _feed_changes(v: GridVault, feed: str) -> DataFrame:
    ids, time, order, measures = FEEDS[feed]
    every = sorted({m for of_kind in measures.values() for m in of_kind})
    rows = v.src(feed)
    if "asset_type" not in rows.columns:
        rows = rows.withColumn("asset_type", F.lit("plant"))
    rows = rows.filter(F.col("asset_type").isin(*measures))
    # A measure that the satellite of the asset's kind doesn't store can't change it.
    stored = [F.when(F.col("asset_type").isin(*[kind for kind, of_kind in measures.items() if m in of_kind]), F.col(m)).alias(m)
              for m in every]
    rows = rows.select("asset_type", F.col(ids[-1]).alias("asset_id"), time, *order, F.to_date("received_at").alias("_load"), *stored)
    changes = upsert_changes(rows, ["asset_type", "asset_id", time], every, order, "_load")
    target = F.coalesce(*[F.when(F.col("asset_type") == kind, FEED_TARGETS[feed, kind]) for kind in measures])
    return changes.join(v.asset_codes.select("asset_type", "asset_id", "hash_key_asset"), ["asset_type", "asset_id"]).select(
        *_row(target, "hash_key_asset", F.col(time), F.col("_load"), F.col("action")))


def vault_change_feed(v: GridVault) -> DataFrame:
    """One row per vault row and load that changed it: ``target``, ``hash_key`` (a link's own, else its hub's),
    ``valid_from``, ``loaded_at`` and ``action``: ``inserted``, ``updated`` (overwritten in place) or ``closed``.

    ``valid_from`` is NULL for hubs, links and the types and states; ``loaded_at`` is NULL for the types and states.
    """
    parts, folded, none = [_feed_changes(v, feed) for feed in FEEDS], folds(v), F.lit(None)
    for name, fold in folded.items():
        key = fold.changes.columns[0]
        parts.append(fold.changes.select(*_row(F.lit(name), key, F.col("start_date"), F.col("extracted_at"), F.col("action"))))
    once = [t for tables in vault_tables(v).values() for t in tables if t not in folded and t not in FEED_TARGETS.values()]
    for name in once:
        df, _ = vault_table(v, name)
        undated = name.removeprefix("hub_").removeprefix("sat_").removesuffix("_attributes") in REFERENCE
        key = "hash_key_link" if name.startswith("link_") else df.columns[0]
        parts.append(df.select(*_row(F.lit(name), key, none, none if undated else F.col("load_date"), F.lit("inserted"))))
    return reduce(DataFrame.unionByName, parts)


def load_audit(v: GridVault) -> DataFrame:
    """Rows that each vault target gained or changed over all loads from an empty vault, by ``action``: those of the change
    feed, and ``rejected`` (back-dated). Only counts above zero are reported; ``inserted`` equals the table's rows."""
    counts = vault_change_feed(v).groupBy("target", "action").agg(F.count(F.lit(1)).alias("rows_affected"))
    rejects = [fold.rejects.select(F.lit(name).alias("target"), F.lit("rejected").alias("action")) for name, fold in folds(v).items()]
    rejected = reduce(DataFrame.unionByName, rejects).groupBy("target", "action").agg(F.count(F.lit(1)).alias("rows_affected"))
    return counts.unionByName(rejected)
