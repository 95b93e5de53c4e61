"""A written vault, read back table by table, as the source of the dimensions and facts."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridvault.functions.timekeys import minute_floor
from gridvault.operators.merge import Scd2Result
from gridvault.plans.runs import vault_table
from gridvault.plans.vault import ASSET_KINDS, GridVault
from gridvault.sources.tables import GridSources


def read_vault_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table that a vault load wrote under ``folder``.

    Tables split by month may hold no file to tell their schema, so theirs is taken from an empty vault.
    """
    reader = spark.read
    if name == "sat_gen_reading" or name.endswith(("_measurement", "_daily_snapshot")):
        empty = GridVault(GridSources(spark), load_ts=dt.datetime(1970, 1, 1), staged=False)
        reader = reader.schema(vault_table(empty, name)[0].schema)
    return reader.parquet(os.path.join(folder, name))


def in_minute() -> Column:
    """The stored number of readings in a minute (see :meth:`GridVault.stored_readings`); a satellite without it fails."""
    missing = F.raise_error(F.lit("the reading satellites were written without in_minute: load the vault anew"))
    return F.coalesce("in_minute", missing.cast("long"))


class StoredVault(GridVault):
    """The vault written under ``folder``. With ``months`` (``yyyy-MM``) only these partitions of the
    readings and snapshots are read."""

    BY_MONTH = True

    def __init__(self, spark: SparkSession, folder: str, months: Sequence[str] | None = None):
        super().__init__(GridSources(spark))
        self.folder, self.months = folder, months

    def table(self, name: str) -> DataFrame:
        df = read_vault_table(self.spark, self.folder, name)
        month = next((c for c in ("reading_month", "snapshot_month") if c in df.columns), None)
        if month is None:
            return df
        return (df if self.months is None else df.filter(F.col(month).isin(list(self.months)))).drop(month)

    def _of_all_kinds(self, name: str) -> DataFrame:
        """The tables of the three kinds of assets in one frame; ``name`` holds ``{}`` for the kind."""
        parts = [self.table(name.format("line" if kind == "transmission_line" and "snapshot" in name else kind))
                     .withColumnRenamed(f"hash_key_{kind}", "hash_key_asset").withColumn("asset_kind", F.lit(kind))
                 for kind in ASSET_KINDS.values()]
        return reduce(DataFrame.unionByName, parts)

    def hub(self, entity: str) -> DataFrame:
        return self.table(f"hub_{entity}")

    @cached_property
    def sat_state_attributes(self) -> DataFrame:
        return self.table("sat_state_attributes")

    def sat_type_attributes(self, kind: str) -> DataFrame:
        return self.table(f"sat_{kind}_type_attributes")

    def master_satellite(self, name: str) -> Scd2Result:
        """The satellite as written; what its loads rejected or changed isn't part of it."""
        return Scd2Result(self.table(name), None, None)

    @cached_property
    def occurrence_detail(self) -> Scd2Result:
        return self.master_satellite("sat_occurrence_detail")

    @cached_property
    def work_order_detail(self) -> Scd2Result:
        return self.master_satellite("sat_work_order_detail")

    def asset_state_links(self, kind: str) -> DataFrame:
        return self.table(f"link_{kind}_state").withColumnRenamed(f"hash_key_{kind}", "hash_key_asset")

    @cached_property
    def line_substation_links(self) -> DataFrame:
        return self.table("link_transmission_line_substation")

    @cached_property
    def occurrence_asset_links(self) -> DataFrame:
        return self._of_all_kinds("link_occurrence_{}")

    @cached_property
    def work_order_asset_links(self) -> DataFrame:
        return self._of_all_kinds("link_work_order_{}")

    @cached_property
    def sat_gen_reading(self) -> DataFrame:
        return self.table("sat_gen_reading")

    def generation_by_minute(self) -> DataFrame:
        return self.sat_gen_reading.withColumn("in_minute", in_minute())

    def sat_measurement(self, kind: str, measures: Sequence[str] | None = None) -> DataFrame:
        return self.table("sat_substation_measurement" if kind == "substation" else "sat_line_measurement")

    @cached_property
    def telemetry(self) -> DataFrame:
        parts = [self.sat_measurement(kind).withColumnRenamed(f"hash_key_{kind}", "hash_key_asset")
                     .withColumn("asset_kind", F.lit(kind)) for kind in self.MEASURES]
        return parts[0].unionByName(parts[1], allowMissingColumns=True)

    def telemetry_per_minute(self, kinds: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Per asset and minute the stored reading with the latest timestamp."""
        rows = self.telemetry.filter(F.col("asset_kind").isin(*kinds)).filter(in_minute() > 0)
        return rows.select("asset_kind", "hash_key_asset", "reading_timestamp", *measures)

    def crowded_minutes(self) -> DataFrame:
        gen = self.sat_gen_reading.select(F.lit("power_plant").alias("asset_kind"), F.col("hash_key_power_plant").alias("hash_key_asset"),
                                          "reading_timestamp", "in_minute")
        return gen.unionByName(self.telemetry.select(*gen.columns)).filter(in_minute() > 1).select(
            "asset_kind", "hash_key_asset", minute_floor("reading_timestamp").alias("minute"), F.col("in_minute").alias("n_readings"),
            F.col("reading_timestamp").alias("kept_timestamp"))

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._of_all_kinds("sat_{}_daily_snapshot")

    def event_dates(self) -> list[DataFrame]:
        return [self.sat_gen_reading.select(F.to_date("reading_timestamp").alias("d")),
                self.telemetry.select(F.to_date("reading_timestamp").alias("d")),
                self.snapshots.select(F.col("snapshot_date").alias("d")),
                self.occurrence_detail.satellite.select(F.to_date("start_datetime").alias("d")),
                self.work_order_detail.satellite.select(F.col("scheduled_date").alias("d"))]
