"""Tables written once to the shared checkpoint folder and read back.

A staged table cuts lineage, survives lost executors and gives adaptive execution real sizes, so a
skewed join over two staged tables can be split.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridvault.session import work_dir


def find_library(spark: SparkSession) -> None:
    """Let Python workers that don't have this library installed import it from where this process did."""
    folder = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(":")
    if folder not in paths:
        environment["PYTHONPATH"] = ":".join(filter(None, [*paths, folder]))


class Stage:
    """Writes intermediate tables of one run; ``drop`` deletes a table this object wrote."""

    def __init__(self, spark: SparkSession):
        find_library(spark)
        self.spark = spark
        self.root = work_dir(spark, "llm")
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{len(self.paths)}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[len(self.paths)] = path
        out._staged_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned and that no later plan reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            if table._staged_path in self.paths.values():
                path = jvm.org.apache.hadoop.fs.Path(table._staged_path)
                path.getFileSystem(conf).delete(path, True)
