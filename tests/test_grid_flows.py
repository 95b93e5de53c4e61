"""Contingencies against removing each line by hand, forecasts against the past, and line loading."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridvault import jobs
from gridvault.plans.grid_flows import cut_off_by_line, forecast_errors, substation_load_forecast
from gridvault.plans.vault import GridVault
from gridvault.sources.tables import GridSources


def island(start, lines):
    """Nodes that can be reached from ``start``."""
    seen, todo = {start}, [start]
    while todo:
        at = todo.pop()
        for _, a, b in lines:
            for x, y in ((a, b), (b, a)):
                if x == at and y not in seen:
                    seen.add(y)
                    todo.append(y)
    return seen


def by_hand(lines):
    rows = set()
    for line in lines:
        whole = island(line[1], lines)
        left = len(island(line[1], [x for x in lines if x != line]))
        rows.add((line[0], min(whole), len(whole), min(left, len(whole) - left)))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_cut_off_substations(spark, seed):
    rng = random.Random(seed)
    name = lambda i: f"s{i:02}"
    lines = [(f"l{i:02}", name(rng.randrange(25)), name(rng.randrange(25))) for i in range(24)]
    lines += [("chain" + str(i), f"t{i}", f"t{i + 1}") for i in range(8)]
    lines += [("twin a", "u1", "u2"), ("twin b", "u2", "u1"), ("to u3", "u2", "u3"), ("loop", "u3", "u3")]
    found = cut_off_by_line(GridVault(GridSources(spark)), spark.createDataFrame(lines, "line string, a string, b string"))
    assert {tuple(r) for r in found.collect()} == by_hand(lines)


def test_no_lines_give_no_rows(spark):
    none = spark.createDataFrame([], "line string, a string, b string")
    assert cut_off_by_line(GridVault(GridSources(spark)), none).count() == 0


@pytest.fixture()
def sources(spark, data_dir):
    return GridSources(spark, f"{data_dir}/odd")


def test_forecast_looks_only_at_the_past_and_beats_the_day_before(sources):
    forecast = substation_load_forecast(GridVault(sources)).cache()
    m = sources["measurement"]
    last = forecast.first()["forecast_date"]
    other = F.when(F.to_date("reading_timestamp") == last, F.col("system_load_mw") * 3 + 1).otherwise(F.col("system_load_mw"))
    changed = m.withColumn("system_load_mw", other.cast("decimal(10,2)"))
    again = substation_load_forecast(GridVault(sources.replace(measurement=changed)))
    cols = ["hash_key_substation", "hour", F.round("forecast_mw", 6)]
    assert sorted(forecast.select(cols).collect()) == sorted(again.select(cols).collect())
    assert forecast.filter("forecast_mw is null or isnan(forecast_mw)").count() == 0
    error = forecast_errors(forecast).first()
    assert error["n_hours"] > 0 and error["forecast_error_mw"] <= error["day_before_error_mw"]
    one_day = m.filter(F.to_date("reading_timestamp") == last)
    assert substation_load_forecast(GridVault(sources.replace(measurement=one_day))).count() == 0
    assert substation_load_forecast(GridVault(sources.replace(measurement=m.limit(0)))).count() == 0


def test_line_loading_takes_the_last_issued_rating_of_the_day(spark, data_dir):
    rows = jobs.line_loading(spark, f"{data_dir}/odd")
    lines = jobs.dim_transmission_line(spark, f"{data_dir}/odd").select("sk_transmission_line", "line_code")
    codes = {r.line_code: r.line_id for r in jobs.vault(spark, f"{data_dir}/odd").codes("transmission_line").collect()}
    ratings = {}
    for r in spark.read.parquet(f"{data_dir}/odd/line_rating.parquet").orderBy("issued_at", "rating_id").collect():
        ratings.setdefault(r.line_id, {})[r.valid_from] = r.thermal_limit_mw
    seen = 0
    for r in rows.join(lines, "sk_transmission_line").collect():
        day = dt.datetime.strptime(str(r.sk_date), "%Y%m%d").date()
        begun = {d: x for d, x in ratings.get(codes[r.line_code], {}).items() if d <= day}
        limit = begun[max(begun)] if begun else None
        if limit and r.power_flow_mw is not None:
            assert abs(r.line_loading_pct - 100 * r.power_flow_mw / limit) <= Decimal("0.00005")
            seen += 1
        else:
            assert r.line_loading_pct is None
    assert seen
