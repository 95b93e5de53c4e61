"""Extracts that omit columns are filled, checked and staged."""

from pyspark.sql import functions as F

from gridvault.plans.deliveries import PARTIAL_EXTRACTS, stage_partial_extracts
from gridvault.sources.tables import GridSources


def test_rows_are_staged_or_quarantined(spark, data_dir, tmp_path):
    sources = GridSources(spark, f"{data_dir}/odd")
    extracts = {t: sources[t].drop("last_updated", *d) for t, (_, _, _, d) in PARTIAL_EXTRACTS.items()}
    bad = extracts["plant"].limit(1).withColumn("plant_type", F.lit("Windmill")).withColumn("installed_capacity", F.lit(-1).cast("decimal(10,2)"))
    extracts["plant"] = extracts["plant"].union(bad)
    # a column that is present keeps its values, and its NULLs break a rule
    status = F.when(F.col("substation_id") % 2 == 0, F.lit("Planned"))
    extracts["substation"] = extracts["substation"].withColumn("status", status)
    staged = stage_partial_extracts(extracts, str(tmp_path / "out")).cache()
    for table in PARTIAL_EXTRACTS:
        written = spark.read.parquet(str(tmp_path / "out" / table))
        assert written.count() == extracts[table].distinct().count()
        assert set(sources[table].columns) <= set(written.columns)
        assert staged.filter(F.col("table_name") == table).count() == written.filter("not quarantined").count()
    aside = spark.read.parquet(str(tmp_path / "out" / "plant")).filter("plant_type = 'Windmill'").first()
    assert aside["quarantined"] and {"plant_type_enum", "installed_capacity_positive"} <= set(aside["violations"])
    assert {r.status for r in staged.filter("table_name = 'substation'").select("status").distinct().collect()} == {"Planned"}
    plants = staged.filter("table_name = 'plant'")
    assert plants.filter("status <> 'Active' or last_updated <> arrived_at or flag is not null").count() == 0
    flags = {r.table_name: r.flag for r in staged.filter("flag is not null").select("table_name", "flag").distinct().collect()}
    assert flags == {"occurrence": False, "work_order": False, "asset_status": True}
    key = staged.filter("table_name = 'asset_status'").first()["row_key"].split("|")
    assert len(key) == 3 and len(key[0]) == 10
