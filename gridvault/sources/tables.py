"""Reading the extracts and writing warehouse tables."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridvault.sources.schemas import SOURCE_SCHEMAS


#: Rows in a file of a table that is written as it lies. Readings take few bytes a row, and whoever reads the files
#: again to split them by month sorts the rows of each task, which should fit its memory.
ROWS_A_FILE = 250_000


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one extract with its declared schema (``<path>/<name>.parquet``).

    The scan is lazy: Catalyst prunes columns and pushes filters into the Parquet reader.
    """
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(os.path.join(path, f"{name}.parquet"))


class GridSources(Mapping):
    """The operational extracts by name. Tables are read lazily on first use.

    Any DataFrame with the declared columns can stand in for a file, which is how tests feed small
    hand-made rows and how a caller feeds a JDBC or streaming micro-batch source.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                if name in SOURCE_SCHEMAS:
                    return self.spark.createDataFrame([], SOURCE_SCHEMAS[name])
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def replace(self, **frames: DataFrame) -> "GridSources":
        """A copy with some tables swapped, e.g. one new daily batch."""
        merged = {**{k: v for k, v in self._frames.items()}, **frames}
        return GridSources(self.spark, self.path, merged)


def read_sources(spark: SparkSession, path: str) -> GridSources:
    """All extracts under ``path``."""
    return GridSources(spark, path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                sort_within: Sequence[str] = (), replace_all: bool = False, laid_out: bool = False) -> int:
    """Persist a load's result as Parquet; returns the number of rows, counted while they are written.

    With ``partition_by`` and mode ``overwrite`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), which is how a daily run rewrites just the touched months;
    ``replace_all`` replaces the whole table instead, which a full rebuild needs because a month
    that lost all its rows would otherwise keep its old files.
    ``sort_within`` clusters rows inside each file so Parquet min/max statistics can skip row groups.
    Rows are rebalanced by ``partition_by`` first: adaptive execution gives a large month to many tasks and
    several small ones to one task, so that no task leaves a small file in every month. With ``laid_out`` they already
    lie by partition, as those read from a table split in the same way, and are written without that shuffle.
    """
    writer_df = df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by and not laid_out else df
    if sort_within:
        writer_df = writer_df.sortWithinPartitions(*sort_within)
    seen = Observation()
    writer = writer_df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if laid_out:
        writer = writer.option("maxRecordsPerFile", ROWS_A_FILE)
    writer.parquet(path)
    return seen.get.get("rows", 0)  # an empty table may be planned without a count
