"""Graphs held as tables of links: connected parts, and how a flow spreads over resistances."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Stage = Callable[[DataFrame], DataFrame]

# Joins of a round or step carry the hint "merge": broadcasting its tables would send them through the driver every time.


def connected(links: DataFrame, stage: Stage) -> DataFrame:
    """``node, least``: the least node that each node of ``links`` (``a, b``) can reach, itself included.

    Every round hangs the neighbours of each node on the least of them, first the greater ones and then the others, until each
    part is a star around its least node. A chain takes about as many rounds as the logarithm of its length. ``stage`` writes the
    links of a round and returns the written table. Links with a NULL end are ignored.
    """
    links = links.filter("a IS NOT NULL AND b IS NOT NULL")
    loops = links.select("a").union(links.select("b")).distinct()
    stars = stage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _mark(stars)
    while now != before:
        both = stars.union(stars.select("b", "a"))
        centre = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("centre"))
        stars = both.join(centre.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("centre").alias("b")).distinct()
        centre = stars.groupBy("a").agg(F.min("b").alias("centre"))
        others = stars.join(centre.hint("merge"), "a").filter("b <> centre").select(F.col("b").alias("a"), F.col("centre").alias("b"))
        stars = stage(others.union(centre).distinct())
        before, now = now, _mark(stars)
    return loops.join(stars.hint("merge"), "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("least"))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def spread_flow(lines: DataFrame, inflow: DataFrame, stage: Stage, within: float = 0.001) -> DataFrame:
    """``line, flow``: how ``inflow`` (``node, amount``) spreads over ``lines`` (``line, a, b, resistance``) like a current.

    A line carries the difference of its ends' potentials divided by its resistance, positive from ``a`` to ``b``, and what enters
    a node leaves it. The amounts of each connected part must add up to 0, and resistances must be above 0.

    The potentials are found by conjugate gradients. Each step is one join of the nodes with their neighbours; only two sums
    reach the caller. The steps also tell the least eigenvalue of the equations, which bounds the error of every flow;
    they end when it is below ``within``.
    """
    ends = lines.filter("a <> b").select("a", "b", (1 / F.col("resistance")).alias("g"))
    ways = stage(ends.union(ends.select("b", "a", "g")).groupBy("a", "b").agg(F.sum("g").alias("g")))
    amounts = inflow.groupBy("node").agg(F.sum("amount").alias("rest"))
    nodes = ways.groupBy(F.col("a").alias("node")).agg(F.sum("g").alias("sum_g")).join(amounts.hint("merge"), "node", "left").select(
        "node", "sum_g", F.coalesce("rest", F.lit(0.0)).alias("rest"),
        *[F.lit(0.0).alias(c) for c in ("potential", "way", "way_out")]).withColumn("guess", F.col("rest") / F.col("sum_g"))

    def with_outflow(nodes: DataFrame) -> tuple[DataFrame, float, float]:
        """What would leave each node if ``guess`` were the potentials, and the two sums that the next step needs."""
        pull = ways.join(nodes.select(F.col("node").alias("b"), "guess").hint("merge"), "b").groupBy("a").agg(F.sum(F.expr("g * guess")).alias("pull"))
        nodes = stage(nodes.join(pull.hint("merge"), F.col("node") == F.col("a")).withColumn("out", F.expr("sum_g * guess - pull")).drop("a", "pull"))
        sums = nodes.agg(F.sum(F.expr("rest * guess")), F.sum(F.expr("out * guess"))).first()
        return nodes, sums[0] or 0.0, sums[1] or 0.0

    least = lines.agg(F.min("resistance")).first()[0] or 0.0
    nodes, error, power = with_outflow(nodes)
    steps, turns = [], [0.0]
    while error > 0 and not (steps and error <= least * within**2 * _least_eigenvalue(steps, turns)):
        step = error / (power - (turns[-1] * error / steps[-1] if steps else 0.0))
        turn = F.lit(turns[-1])
        nodes = (nodes.withColumn("way", F.col("guess") + turn * F.col("way")).withColumn("way_out", F.col("out") + turn * F.col("way_out"))
                      .withColumn("potential", F.col("potential") + F.lit(step) * F.col("way"))
                      .withColumn("rest", F.col("rest") - F.lit(step) * F.col("way_out"))
                      .withColumn("guess", F.col("rest") / F.col("sum_g")).drop("out"))
        before = error
        nodes, error, power = with_outflow(nodes)
        steps.append(step)
        turns.append(error / before)
    at = nodes.select("node", "potential")
    for end in ("a", "b"):
        lines = lines.join(at.select(F.col("node").alias(end), F.col("potential").alias(f"at_{end}")).hint("merge"), end, "left")
    return lines.select("line", F.coalesce(F.expr("(at_a - at_b) / resistance"), F.lit(0.0)).alias("flow"))


def _least_eigenvalue(steps: list[float], turns: list[float]) -> float:
    """Least eigenvalue of the equations as far as the steps taken have shown it."""
    a, b = np.array(steps), np.array(turns[:len(steps)])
    beside = np.sqrt(b[1:]) / a[:-1]
    middle = 1 / a
    middle[1:] += b[1:] / a[:-1]
    return float(max(np.linalg.eigvalsh(np.diag(middle) + np.diag(beside, 1) + np.diag(beside, -1))[0], 0.0))
