"""Event facts kept up to date by differences.

A changed ticket or work order has two images: its latest detail before a load and after it. Its old fact rows are
retracted from the month that the old image names and its new ones are inserted in the month that the new image names,
so a load rewrites only the months that some event leaves or enters.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridvault.functions.hashing import hash_key
from gridvault.operators.temporal import valid_on
from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.runs import with_month

#: Each event fact: the hub of its events, the fact's column with the business key, and the detail's date.
EVENT_FACTS = {"fact_grid_occurrence": ("occurrence", "occurrence_id", "start_datetime"),
               "fact_maintenance": ("work_order", "work_order_number", "scheduled_date")}


def changed_events(fact: str, old: GridGalaxy, new: GridGalaxy, periods: DataFrame) -> DataFrame:
    """Events whose rows in ``fact`` may differ between two states of the warehouse: hash key, ``left_month`` and
    ``entered_month`` (``yyyymm``; NULL without such an image).

    An event counts if its latest detail differs, if it is linked to another asset, or if one of its assets reads
    otherwise on its date; ``periods`` holds these times by ``hash_key_asset``, ``start_date`` and ``end_date``.
    """
    entity, _, dated = EVENT_FACTS[fact]
    key, links = f"hash_key_{entity}", f"{entity}_asset_links"

    def image(g: GridGalaxy, name: str) -> DataFrame:
        return getattr(g, f"latest_{entity}_detail").select(
            key, F.to_date(dated).alias(f"{name}_date"), F.col("hash_diff").alias(f"{name}_hash"))

    def month(date: str) -> Column:
        return (F.year(date) * 100 + F.month(date)).cast("int")

    linked = getattr(new.vault, links).select(key, "asset_kind", "hash_key_asset")
    fresh = linked.join(getattr(old.vault, links).select(key, "asset_kind", "hash_key_asset"),
                        [key, "asset_kind", "hash_key_asset"], "left_anti").select(key)
    moved = (linked.join(periods.select("hash_key_asset", "start_date", "end_date"), "hash_key_asset")
                   .join(image(new, "new"), key)
                   .filter(valid_on(F.col("start_date"), F.col("end_date"), F.col("new_date"))).select(key))
    touched = fresh.union(moved).distinct().withColumn("_touched", F.lit(True))
    both = image(old, "old").join(image(new, "new"), key, "full_outer").join(touched, key, "left")
    return (both.filter(F.col("_touched").isNotNull() | ~F.col("old_hash").eqNullSafe(F.col("new_hash")))
                .select(key, month("old_date").alias("left_month"), month("new_date").alias("entered_month")))


def months_of(changed: DataFrame) -> DataFrame:
    """The months that changed events leave or enter, one row each: ``sk_month``."""
    return (changed.select(F.explode(F.array("left_month", "entered_month")).alias("sk_month"))
                   .filter(F.col("sk_month").isNotNull()).distinct())


def months_after(fact: str, folder: str, new: GridGalaxy, changed: DataFrame, months: Sequence[int]) -> DataFrame:
    """The next content of ``months`` of the fact written under ``folder``: its rows of other events, and the new rows of
    ``changed`` ones. Only these months are read."""
    entity, number, _ = EVENT_FACTS[fact]
    key, latest = f"hash_key_{entity}", f"latest_{entity}_detail"
    some = copy.copy(new)
    some.__dict__.pop(fact, None)
    setattr(some, latest, getattr(new, latest).join(changed.select(key), key, "left_semi"))
    rows = with_month(getattr(some, fact))
    written = new.spark.read.schema(rows.schema).parquet(os.path.join(folder, fact)).filter(F.col("sk_month").isin(list(months)))
    kept = written.withColumn(key, hash_key(number)).join(changed.select(key), key, "left_anti").drop(key)
    return kept.unionByName(rows)


def empty_months(path: str, rows: DataFrame, months: Sequence[int]) -> None:
    """Leave no row in those of ``months`` that ``rows``, about to be written to ``path``, doesn't fill.

    Overwriting by partition only replaces months that have rows, so a month that lost its last event needs this.
    """
    filled = {r["sk_month"] for r in rows.select("sk_month").distinct().collect()}
    for month in sorted(set(months) - filled):
        rows.drop("sk_month").limit(0).write.mode("overwrite").parquet(os.path.join(path, f"sk_month={month}"))
