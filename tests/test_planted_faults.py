"""Checks must find faults that the extracts hold rarely or never; the rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridvault.plans.checks import check_duplicate_keys
from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.vault import GridVault
from gridvault.sources.tables import GridSources


@pytest.fixture()
def sources(spark, data_dir):
    return GridSources(spark, f"{data_dir}/odd")


def test_rows_a_microsecond_apart_are_distinct(sources):
    plant = sources["plant"].orderBy("plant_id").limit(1)
    later = plant.withColumn("last_updated", F.col("last_updated") + F.expr("INTERVAL '0.000001' SECOND"))
    found = check_duplicate_keys(sources.replace(plant=plant.union(later))).filter("table_name = 'plant'").collect()
    assert found and all((r["n_rows"], r["n_distinct_rows"]) == (2, 2) for r in found)


def test_generation_fact_fails_on_a_shared_minute(sources):
    reading = sources["generation_reading"]
    plants = sources["plant"].select("plant_id").distinct()
    at = dt.datetime(2026, 2, 10, 12, 0)
    one = reading.join(plants, "plant_id", "left_semi").orderBy("plant_id").limit(1).withColumn("reading_timestamp", F.lit(at).cast("timestamp_ntz"))
    two = one.withColumn("reading_timestamp", F.col("reading_timestamp") + F.expr("INTERVAL '20' SECOND"))
    fact = GridGalaxy(GridVault(sources.replace(generation_reading=one.union(two).select(*reading.columns)))).fact_energy_generation
    with pytest.raises(Exception, match="share plant and minute"):
        fact.collect()
