"""Frequency summaries, open outages and drifts against plain counts over made-up rows."""

import datetime as dt
import os
import random
from decimal import Decimal

from gridvault import jobs
from gridvault.plans.monitoring import frequency_drift, open_counts
from gridvault.plans.vault import GridVault
from gridvault.sources.schemas import SOURCE_SCHEMAS
from gridvault.sources.tables import GridSources


def test_area_frequency_lies_within_the_stated_error(spark, data_dir):
    g = jobs.galaxy(spark, os.path.join(data_dir, "odd"))
    areas = {r.sk_state: r.control_area for r in g.dim_state.collect()}
    assets = {r.sk_substation: r.hash_key_substation for r in g.dim_substation.collect()}
    lines = {r.sk_transmission_line: r.hash_key_transmission_line for r in g.dim_transmission_line.collect()}
    groups = {}
    for r in g.fact_power_system_monitoring.filter("frequency_hz IS NOT NULL").collect():
        day = dt.datetime.strptime(str(r.sk_date), "%Y%m%d").date()
        asset = assets.get(r.sk_substation) or lines.get(r.sk_transmission_line)
        for period, start in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            groups.setdefault((areas.get(r.sk_state), period, start), []).append((asset, r.frequency_hz))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.area_frequency_report(spark, os.path.join(data_dir, "odd")).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        n, n_assets, *quantiles = found[key]
        exact = len({a for a, _ in rows})
        assert n == len(rows) and abs(n_assets - exact) <= (0 if exact < 100 else 0.05 * exact)
        for value, share in zip(quantiles, (0.01, 0.5, 0.99), strict=True):
            below, upto = sum(f < value for _, f in rows), sum(f <= value for _, f in rows)
            assert upto > below and below + 1 - max(1, n / 100) <= share * n <= upto + max(1, n / 100)


def test_open_counts_equal_counting_at_every_boundary(spark):
    pick, start = random.Random(3), dt.datetime(2026, 1, 1)

    def hours(n):
        return start + dt.timedelta(hours=n)

    spans = [(pick.choice(["a", "b", None]), hours(s := pick.randrange(90)), pick.choice([None, hours(s + pick.randrange(-2, 40))]))
             for _ in range(80)]
    found = open_counts(spark.createDataFrame(spans, "state string, start timestamp_ntz, end timestamp_ntz"), "state")
    sound = [s for s in spans if s[2] is None or s[1] < s[2]]
    want = {(key, m): sum(k == key and s <= m and (e is None or m < e) for k, s, e in sound)
            for key, *bounds in sound for m in bounds if m}
    assert {(r.state, r.moment): r.n_open for r in found.collect()} == want


def drifts(readings):
    """Runs by the rule itself, reading after reading, in hundredths of a Hz."""
    out = []
    for direction, sign in (("high", 1), ("low", -1)):
        total, run = 0, None
        for at, hz in [*readings, (None, Decimal(60))]:
            total = max(0, total + min(sign * int((hz - 60) * 100), 10) - 2) if at else 0
            if total:
                run = run or [at, None, at, 0]
                run[1:] = run[1] or (at if total > 20 else None), at, max(run[3], total)
            elif run:
                out += [(direction, *run[:3], Decimal(run[3]) / 100)] if run[1] else []
                run = None
    return sorted(out)


def test_drifts_equal_the_rule_applied_reading_by_reading(spark):
    pick, start = random.Random(4), dt.datetime(2026, 1, 1, 22)
    readings, level = [], 0
    for n in range(400):
        level = pick.choice([level, level, level, pick.choice([-6, -3, 0, 0, 2, 3, 5])])
        hz = Decimal(6000 + level + pick.randrange(-2, 3) + (400 if pick.random() < 0.01 else 0)) / 100
        readings.append((start + dt.timedelta(minutes=pick.choice([0, 180]) * (n > 200) + 17 * n), hz))
    readings = sorted(dict(readings).items())
    rows = [dict(measurement_id=i, asset_type="substation", asset_id=a, reading_timestamp=at, frequency_hz=hz if a == 1 else Decimal(60),
                 received_at=at) for i, (at, hz) in enumerate(readings) for a in (1, 2)]
    tables = {"measurement": rows, "substation": [dict(substation_id=a, substation_code=f"S{a}", extracted_at=start) for a in (1, 2)]}
    frames = {t: spark.createDataFrame([tuple(r.get(c) for c in SOURCE_SCHEMAS[t].fieldNames()) for r in rs], SOURCE_SCHEMAS[t])
              for t, rs in tables.items()}
    found = frequency_drift(GridVault(GridSources(spark, None, frames), load_ts=start))
    want = drifts(readings)
    assert len(want) > 5 and sorted(tuple(r)[1:] for r in found.collect()) == want
