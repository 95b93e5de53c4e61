"""Histories in two times and as-of joins against plain loops over made-up rows."""

import datetime as dt
import random

from gridvault.operators.bitemporal import as_known_at, history_as_known, known_versions
from gridvault.operators.temporal import last_before


def history_at(changes, moment):
    """The versions known at ``moment``, from all changes known by then."""
    told = {}
    for known, updated, value in changes:
        if known <= moment and (updated, known) > told.get(updated.date(), (dt.datetime.min,) * 2)[:2]:
            told[updated.date()] = updated, known, value
    starts = []
    for day in sorted(told):
        if not starts or told[day][2] != starts[-1][1]:
            starts.append((day, told[day][2]))
    ends = [day for day, _ in starts[1:]] + [None]
    return [(day, end, value) for (day, value), end in zip(starts, ends, strict=True)]


def made_changes(seed, n):
    pick = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    return sorted(((start + dt.timedelta(days=30 + pick.randrange(n)), start + dt.timedelta(days=pick.randrange(12), hours=pick.randrange(4)),
                    pick.choice(["a", "b", None])) for _ in range(n)), key=lambda c: (c[0], c[1], c[2] or ""))


def test_known_versions_give_each_moment_its_history():
    for seed in range(300):
        changes = made_changes(seed, 1 + seed % 15)
        moments = sorted({known for known, _, _ in changes})
        latest = {(known, updated): value for known, updated, value in reversed(changes)}
        changes = sorted(((known, updated, value) for (known, updated), value in latest.items()), key=lambda c: c[:2])
        found = known_versions(changes)
        assert len({(v[0], v[3]) for v in found}) == len(found)
        for moment in moments:
            at = sorted(v[:3] for v in found if v[3] <= moment and (v[4] is None or moment < v[4]))
            assert at == history_at(changes, moment)


def test_history_of_repeated_and_missing_rows(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    rows = [("p", day[5], day[1], 1), ("p", day[5], day[1], 1), ("p", day[6], day[3], 2), ("p", day[7], day[2], None),
            (None, day[5], day[1], 1), ("q", None, day[1], 1), ("q", day[5], None, 1), ("r", day[5], day[1], None)]
    changes = spark.createDataFrame(rows, "id string, extracted_at timestamp_ntz, last_updated timestamp_ntz, size int")
    found = history_as_known(changes, "id", ["size"])
    two, three, four = (d.date() for d in day[1:4])
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("p", two, None, 1, day[5], day[6]), ("p", two, four, 1, day[6], day[7]), ("p", four, None, 2, day[6], None),
        ("p", two, three, 1, day[7], None), ("p", three, four, None, day[7], None), ("r", two, None, None, day[5], None)]))
    assert {tuple(r)[:4] for r in as_known_at(found, day[6]).collect()} == {("p", two, four, 1), ("p", four, None, 2), ("r", two, None, None)}
    assert history_as_known(changes.limit(0), "id", ["size"]).count() == 0


def test_last_before_equals_a_plain_search(spark):
    pick, start = random.Random(5), dt.datetime(2026, 1, 1, 23)

    def moment():
        return start + dt.timedelta(minutes=15 * pick.randrange(40))

    feed = [(pick.choice("abc"), moment(), n, pick.choice([None, n])) for n in range(120)]
    events = [(n, pick.choice("abcd"), moment()) for n in range(60)] + [(60, "a", None), (61, None, start), (62, "a", start), (62, "a", start)]
    found = last_before(spark.createDataFrame(events, "event int, id string, at timestamp_ntz"),
                        spark.createDataFrame(feed, "id string, time timestamp_ntz, delivery int, value int"),
                        ["id"], "at", "time", ["delivery"], ["value"])
    want = []
    for event, key, at in events:
        earlier = [(time, delivery, value) for i, time, delivery, value in feed if i == key and at and time < at]
        time, _, value = max(earlier, key=lambda r: r[:2], default=(None,) * 3)
        want.append((event, key, at, time, value))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
