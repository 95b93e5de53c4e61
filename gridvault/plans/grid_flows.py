"""Where energy goes and what the grid withstands: state balances, line contingencies, load forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.operations import line_end_states
from gridvault.plans.vault import GridVault

ENERGIES = ["generation_mwh", "import_mwh", "export_mwh", "load_mwh", "losses_mwh"]


def _day_energy(value: str) -> Column:
    """MWh of an asset on one day: the mean of its MW readings over 24 hours, NULL without a value."""
    return F.avg(F.col(value).cast("double")) * 24


def state_energy_balance(g: GridGalaxy) -> DataFrame:
    """Daily generation, imports, exports, load and losses of each state, and what remains of them.

    Each fact is first reduced to one row per asset and day, so that only daily rows are joined to states. A
    day has one version of an asset, which makes the version's key as good as the asset's. Lines carry energy from their
    origin's state to their destination's and lose it in the origin's. States that aren't known count as one, with a
    NULL ``state_code``.
    """
    codes = F.broadcast(g.dim_state.select("sk_state", "state_code"))
    gen = (g.fact_energy_generation.groupBy("sk_date", "sk_power_plant", "sk_state")
            .agg(_day_energy("generation_output_mw").alias("generation_mwh")).join(codes, "sk_state", "left"))
    load = (g.fact_power_system_monitoring.filter(F.col("sk_substation").isNotNull())
             .groupBy("sk_date", "sk_substation", "sk_state")
             .agg(_day_energy("system_load_mw").alias("load_mwh")).join(codes, "sk_state", "left"))
    lines = g.dim_transmission_line.select("sk_transmission_line", "hash_key_transmission_line")
    flow = (g.fact_energy_transmission.groupBy("sk_date", "sk_transmission_line")
             .agg(_day_energy("power_flow_mw").alias("flow"), _day_energy("losses_mw").alias("losses_mwh"))
             .join(lines, "sk_transmission_line").join(line_end_states(g), "hash_key_transmission_line", "left"))
    crosses = ~F.col("origin_state_code").eqNullSafe(F.col("destination_state_code"))
    out_of = flow.select("sk_date", F.col("origin_state_code").alias("state_code"),
                         F.when(crosses, F.col("flow")).alias("export_mwh"), "losses_mwh")
    into = flow.filter(crosses).select("sk_date", F.col("destination_state_code").alias("state_code"),
                                       F.col("flow").alias("import_mwh"))
    rows = gen.select("sk_date", "state_code", "generation_mwh")
    for part in (load.select("sk_date", "state_code", "load_mwh"), out_of, into):
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = (rows.filter(F.coalesce(*ENERGIES).isNotNull()).groupBy("sk_date", "state_code")
                .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ENERGIES]))
    rest = F.expr("generation_mwh + import_mwh - export_mwh - load_mwh - losses_mwh")
    return sums.select("sk_date", "state_code", *ENERGIES, rest.alias("balance_mwh"))


# ---- contingencies ------------------------------------------------------------------------------

def lines_in_service(g: GridGalaxy) -> DataFrame:
    """``line, a, b``: lines that are Active now between substations that are Active now."""
    def active(dim: DataFrame, key: str) -> DataFrame:
        return dim.filter(F.col("end_date").isNull() & (F.col("status") == "Active")).select(key)
    subs = active(g.dim_substation, "hash_key_substation")
    out = active(g.dim_transmission_line, "hash_key_transmission_line")
    for role, name in (("ORIGIN", "a"), ("DESTINATION", "b")):
        ends = g.line_endpoint(role).join(subs, "hash_key_substation", "left_semi")
        out = out.join(ends.withColumnRenamed("hash_key_substation", name), "hash_key_transmission_line")
    return out.withColumnRenamed("hash_key_transmission_line", "line")


def span_islands(v: GridVault, lines: DataFrame) -> DataFrame:
    """``node, root, depth, up, via``: a tree over each island of ``lines`` (``line, a, b``) from its least node.

    Every node repeatedly takes the least root that a neighbour knows, by the shortest way. It ends after as many rounds
    as the longest of these ways has lines. ``up`` is the next node on the way to the root and ``via`` the line there.
    """
    ways = v.stage(lines.select("line", "a", "b").union(lines.select("line", "b", "a")).filter("a <> b"))
    nodes = lines.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    best = F.struct(F.col("node").alias("root"), F.lit(0).alias("depth"), F.lit(None).cast("string").alias("up"),
                    F.lit(None).cast("string").alias("via"))
    tree = v.stage(nodes.select("node", best.alias("best"), F.lit(True).alias("new")))
    while not tree.filter("new").isEmpty():
        # only nodes whose way changed have anything to tell their neighbours
        told = tree.filter("new").join(ways, F.col("node") == F.col("a")).select(
            F.col("b").alias("node"), F.struct(F.col("best.root").alias("root"), (F.col("best.depth") + 1).alias("depth"),
                                               F.col("a").alias("up"), F.col("line").alias("via")).alias("best"))
        told = told.groupBy("node").agg(F.min("best").alias("told"))
        better = F.col("told").isNotNull() & (F.struct("told.root", "told.depth") < F.struct("best.root", "best.depth"))
        tree = v.stage(tree.join(told, "node", "left").withColumn("new", better)
                           .select("node", F.when(F.col("new"), F.col("told")).otherwise(F.col("best")).alias("best"), "new"))
    return tree.select("node", "best.*")


def line_contingency(g: GridGalaxy) -> DataFrame:
    """For each line in service, how many substations its loss alone would cut off from their island."""
    return cut_off_by_line(g.vault, lines_in_service(g))


def cut_off_by_line(v: GridVault, lines: DataFrame) -> DataFrame:
    """The island of each of ``lines`` (``line, a, b``) and the size of the smaller part if it falls apart without the line.

    Only a line of the island's tree can cut anything off: the nodes below it, unless another line leads out of them. Every
    line outside the tree marks both its ends with a hash of its own; the marks of a part that no such line leaves
    cancel out under exclusive or. Two hashes of 64 bits make a false zero practically impossible. Nodes and marks below
    each node are summed by doubling the distance looked down, so the rounds grow with the logarithm of the depth.
    """
    lines = v.stage(lines)
    tree = v.stage(span_islands(v, lines))
    spare = lines.join(tree.select("via"), F.col("line") == F.col("via"), "left_anti")
    marks = (spare.select(F.explode(F.array("a", "b")).alias("node"), F.xxhash64("line").alias("m1"),
                          F.xxhash64(F.lit("second"), "line").alias("m2"))
                  .groupBy("node").agg(F.bit_xor("m1").alias("m1"), F.bit_xor("m2").alias("m2")))
    below = v.stage(tree.join(marks, "node", "left").select(
        "node", "up", F.lit(1).cast("long").alias("n"), *[F.coalesce(m, F.lit(0).cast("long")).alias(m) for m in ("m1", "m2")]))
    while not below.filter("up is not null").isEmpty():
        sums = below.filter("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.sum("n").alias("_n"), F.bit_xor("m1").alias("_m1"), F.bit_xor("m2").alias("_m2"))
        further = below.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        below = v.stage(below.join(sums, "node", "left").join(further, "up", "left").select(
            "node", F.col("_up").alias("up"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
            *[F.expr(f"{m} ^ coalesce(_{m}, 0L)").alias(m) for m in ("m1", "m2")]))
    sizes = tree.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    cuts = (tree.filter("via is not null").join(below.filter("m1 = 0 and m2 = 0").select("node", "n"), "node")
                .select(F.col("via").alias("line"), "n"))
    out = (lines.join(tree.select(F.col("node").alias("a"), "root"), "a").join(sizes, "root").join(cuts, "line", "left"))
    return out.select(F.col("line").alias("hash_key_transmission_line"), F.col("root").alias("island_key"),
                      F.col("size").alias("island_substations"),
                      F.coalesce(F.least("n", F.col("size") - F.col("n")), F.lit(0)).cast("long").alias("cut_off_substations"))


# ---- load forecast ------------------------------------------------------------------------------

#: Weight of each earlier day relative to the day after it, from a plain mean to nearly the last day alone.
DAY_WEIGHTS = [1.0, 0.8, 0.5, 0.2]
#: Days before the forecast on which the weights are tried.
TRIAL_DAYS = 3


def hourly_load(v: GridVault) -> DataFrame:
    """Mean load per substation and hour."""
    s = v.sat_measurement("substation").filter(F.col("system_load_mw").isNotNull())
    return (s.groupBy("hash_key_substation", F.to_date("reading_timestamp").alias("day"),
                      F.hour("reading_timestamp").alias("hour"))
             .agg(F.avg(F.col("system_load_mw").cast("double")).alias("load")))


def substation_load_forecast(v: GridVault) -> DataFrame:
    """Each substation's load for every hour of the last day, forecast from the days before it.

    A forecast is the weighted mean of the same hour on earlier days. How fast the weights fall is chosen by the error on
    the last days of history, where repeating the day before competes as well. An hour that a substation never
    reported gets the substation's mean. ``day_before_mw`` is the load in that hour of the day before.
    """
    loads = v.stage(hourly_load(v))
    last: dt.date | None = loads.agg(F.max("day")).first()[0]
    target = F.explode(F.sequence(F.lit(0), F.lit(TRIAL_DAYS))).alias("back")
    day = F.date_sub(F.lit(last).cast("date"), F.col("back"))
    rows = loads.select("*", target).withColumn("ago", F.datediff(day, "day")).filter("ago >= 0")
    past = F.col("ago") > 0
    weight = lambda w: F.when(past, F.pow(F.lit(w), F.col("ago") - 1))
    before = F.max(F.when(F.col("ago") == 1, F.col("load")))
    means = [F.try_divide(F.sum(weight(w) * F.col("load")), F.sum(weight(w))) for w in DAY_WEIGHTS]
    hours = rows.groupBy("back", "hash_key_substation", "hour").agg(
        F.max(F.when(F.col("ago") == 0, F.col("load"))).alias("actual_mw"), before.alias("day_before_mw"),
        F.array(*means, F.coalesce(before, means[-1])).alias("tried"))
    hours = v.stage(hours)
    errors = (hours.filter("back > 0 and actual_mw is not null and day_before_mw is not null")
                   .select(F.posexplode(F.transform("tried", lambda x: F.abs(x - F.col("actual_mw")))).alias("way", "error"))
                   .groupBy("way").agg(F.avg("error").alias("error")))
    best = errors.agg(F.min_by("way", F.struct("error", "way"))).first()[0] or 0
    known = (loads.filter(F.col("day") < F.lit(last).cast("date")).groupBy("hash_key_substation").agg(F.avg("load").alias("mean"))
                  .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    out = known.join(hours.filter("back = 0"), ["hash_key_substation", "hour"], "left")
    return out.select("hash_key_substation", F.lit(last).cast("date").alias("forecast_date"), "hour",
                      F.coalesce(F.col("tried")[best], F.col("tried")[0], "mean").alias("forecast_mw"), "actual_mw", "day_before_mw")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: hours compared, the forecast's mean absolute error, and that of repeating the day before."""
    both = forecast.filter("actual_mw is not null and day_before_mw is not null")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_mw")))
    return both.agg(F.count(F.lit(1)).alias("n_hours"), error("forecast_mw").alias("forecast_error_mw"),
                    error("day_before_mw").alias("day_before_error_mw"))
