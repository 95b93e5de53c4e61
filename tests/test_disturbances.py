"""Connected parts, related tickets and rerouted power against plain loops and a direct solution on small made-up grids."""

import datetime as dt
import random

import numpy as np
import pytest

from gridvault.operators.graph import connected, spread_flow
from gridvault.plans.disturbances import group_tickets, reroute
from gridvault.plans.vault import GridVault
from gridvault.sources.tables import GridSources


@pytest.fixture()
def stage(spark):
    return GridVault(GridSources(spark)).stage


def parts(nodes, links):
    """The least node that each node reaches, by passing it on until nothing changes."""
    least, before = {n: n for n in nodes}, None
    while least != before:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_connected_parts(spark, stage):
    pick = random.Random(1)
    chain = [f"c{i:03}" for i in range(60)]
    pick.shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(f"n{pick.randrange(50):02}", f"n{pick.randrange(50):02}") for _ in range(35)], ("alone", "alone")]
    found = connected(spark.createDataFrame([*links, ("alone", None)], "a string, b string"), stage).collect()
    want = parts({n for x in links for n in x}, links)
    assert len(found) == len(want) and {r.node: r.least for r in found} == want
    assert connected(spark.createDataFrame([], "a string, b string"), stage).count() == 0


@pytest.mark.parametrize("window", [0, 60])
def test_tickets_of_one_disturbance(spark, stage, window):
    pick, begin = random.Random(2), dt.datetime(1969, 12, 31, 12)
    starts = {f"t{i:03}": begin + dt.timedelta(minutes=10 * pick.randrange(0, 250)) for i in range(150)}
    starts |= {"edge 1": begin, "edge 2": begin + dt.timedelta(minutes=60), "edge 3": begin + dt.timedelta(minutes=120, microseconds=1)}
    touched = {(t, pick.choice(["hub", "hub", *"abcdefgh"])) for t in starts if t[0] == "t" for _ in range(pick.randrange(3))}
    touched |= {("edge 1", "x"), ("edge 2", "y"), ("edge 3", "x"), ("no such ticket", "hub")}
    beside = [("a", "hub"), ("b", "hub"), ("b", "c"), ("y", "x"), ("y", "x")]
    near = {(a, a) for _, a in touched} | set(beside) | {(b, a) for a, b in beside}
    links = [(t, u) for t, a in touched for u, b in touched if (a, b) in near and t in starts and u in starts
             and abs(starts[t] - starts[u]) <= dt.timedelta(minutes=window)]
    group = parts(starts, links)
    members = {g: [t for t in starts if group[t] == g] for g in group.values()}
    want = {(t, min(members[g], key=lambda u: (starts[u], u)), len(members[g])) for t, g in group.items()}
    found = group_tickets(spark.createDataFrame(list(starts.items()), "ticket string, start timestamp_ntz"),
                          spark.createDataFrame(sorted(touched), "ticket string, asset string"),
                          spark.createDataFrame(beside, "asset string, other string"), stage, window)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert window == 0 or max(n for *_, n in want) > 10


def solved(lines):
    """Added flow of every kept line from the equations of the whole grid at once."""
    kept, nodes = [x for x in lines if not x[5]], sorted({n for x in lines for n in x[1:3]})
    part = parts(nodes, [x[1:3] for x in kept])
    at = {n: i for i, n in enumerate(nodes)}
    matrix, inflow = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
    for _, a, b, length, _, _ in kept:
        for x, y in ((at[a], at[b]), (at[b], at[a])):
            matrix[x, x] += 1 / length
            matrix[x, y] -= 1 / length
    for _, a, b, _, flow, lost in lines:
        if lost and part[a] == part[b]:
            inflow[at[a]] += flow
            inflow[at[b]] -= flow
    potential = np.linalg.lstsq(matrix, inflow, rcond=None)[0]
    return {line: (potential[at[a]] - potential[at[b]]) / length for line, a, b, length, _, _ in kept}


@pytest.mark.parametrize("seed", range(2))
def test_rerouted_flow_equals_a_direct_solution(spark, stage, seed):
    pick = random.Random(seed)
    node = lambda: f"s{pick.randrange(30):02}"
    lines = [(f"l{i:02}", node(), node(), pick.choice([0.01, 3.0, 80.0, 900.0]), pick.uniform(-900, 900), pick.random() < 0.15) for i in range(60)]
    lines += [(f"chain {i}", f"t{i:02}", f"t{(i + 1) % 20:02}", 50.0, 100.0, i == 7) for i in range(20)]
    lines += [("only way", "u1", "u2", 5.0, 70.0, True), ("to u3", "u2", "u3", 5.0, 7.0, False), ("twin", "u3", "u2", 10.0, 30.0, True)]
    found = reroute(spark.createDataFrame(lines, "line string, a string, b string, resistance double, flow double, lost boolean"), stage)
    found, want = {r.line: r.added for r in found.collect()}, solved(lines)
    assert found.keys() == want.keys() and abs(want["to u3"] + 30) < 1e-6
    assert max(abs(found[x] - want[x]) for x in want) < 0.005


def test_a_grid_without_lost_lines_stays_as_it_is(spark, stage):
    schema = "line string, a string, b string, resistance double, flow double, lost boolean"
    assert reroute(spark.createDataFrame([("l", "a", "b", 1.0, 5.0, False)], schema), stage).first().added == 0
    assert reroute(spark.createDataFrame([("l", "a", "b", 1.0, 5.0, True)], schema), stage).count() == 0
    apart = [("l", "a", "b", 1.0, 5.0, True), ("m", "b", "c", 1.0, 2.0, False)]
    assert [tuple(r) for r in reroute(spark.createDataFrame(apart, schema), stage).collect()] == [("m", 0.0)]


def test_no_step_of_a_flow_broadcasts_its_tables(spark, stage):
    plans = []

    def ran(df):
        df.collect()  # adaptive execution decides on joins while it runs
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    lines = spark.createDataFrame([(f"l{i}", f"s{i}", f"s{(i + 1) % 6}", 2.0) for i in range(6)], "line string, a string, b string, resistance double")
    inflow = spark.createDataFrame([("s0", 9.0), ("s3", -9.0)], "node string, amount double")
    ran(connected(lines.select("a", "b"), lambda df: stage(ran(df))))
    ran(spread_flow(lines, inflow, lambda df: stage(ran(df))))
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)
