"""What outages do to the grid around them: tickets of one spreading disturbance, and power that takes other ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridvault.operators.graph import Stage, connected, spread_flow
from gridvault.operators.merge import latest_per_key
from gridvault.plans.galaxy import GridGalaxy
from gridvault.plans.grid_flows import lines_in_service

# ---- disturbances -------------------------------------------------------------------------------


def group_tickets(tickets: DataFrame, touched: DataFrame, beside: DataFrame, stage: Stage, window: int = 60) -> DataFrame:
    """``ticket, first_ticket, n_tickets``: tickets joined by any chain of related ones.

    ``tickets`` has ``ticket, start``, ``touched`` has ``ticket, asset`` and ``beside`` pairs of assets ``asset, other``. Two tickets
    are related if they start at most ``window`` minutes apart and touch the same asset or two assets that lie beside each
    other. ``first_ticket`` starts first in the group (ties: the least ticket).

    Time is cut into slots as long as the window. An asset's tickets of one slot are always related, so they are first reduced
    to one row, and only these rows are compared: with the asset's next slot, and with three slots of assets beside it.
    No pairs of tickets are formed, however many an asset has.
    """
    tickets = stage(tickets.withColumn("at", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("start"))))
    reach = window * 60_000_000
    slots = touched.join(tickets, "ticket").withColumn("slot", F.floor(F.col("at") / F.lit(max(reach, 1))))
    slots = stage(slots.select("ticket", "asset", "slot", "at"))
    met = stage(slots.groupBy("asset", "slot").agg(F.min("ticket").alias("one"), F.min("at").alias("first"), F.max("at").alias("last")))
    same = met.withColumn("slot", F.col("slot") + 1)
    near = (met.join(beside.distinct(), "asset").withColumn("asset", F.col("other")).drop("other")
               .withColumn("slot", F.explode(F.array(*[F.col("slot") + d for d in (-1, 0, 1)]))))
    other = met.select("asset", "slot", F.col("one").alias("b"), F.col("first").alias("_first"), F.col("last").alias("_last"))
    apart = F.greatest(F.col("_first") - F.col("last"), F.col("first") - F.col("_last"))
    across = same.unionByName(near).join(other, ["asset", "slot"]).filter(apart <= reach).select(F.col("one").alias("a"), "b")
    inside = slots.join(met, ["asset", "slot"]).select(F.col("ticket").alias("a"), F.col("one").alias("b"))
    groups = connected(inside.union(across), stage).withColumnRenamed("node", "ticket")
    found = stage(tickets.join(groups, "ticket", "left").select("ticket", "start", F.coalesce("least", "ticket").alias("group")))
    firsts = found.groupBy("group").agg(F.min_by("ticket", F.struct("start", "ticket")).alias("first_ticket"),
                                        F.count(F.lit(1)).alias("n_tickets"))
    return found.join(firsts, "group").select("ticket", "first_ticket", "n_tickets")


def grid_disturbances(g: GridGalaxy, window: int = 60) -> DataFrame:
    """Incident tickets by disturbance: it spreads over assets, and between a line and the substations at its ends."""
    asset = lambda kind, key: F.concat_ws(":", kind, key).alias("asset")
    tickets = g.latest_occurrence_detail.select(F.col("hash_key_occurrence").alias("ticket"), F.col("start_datetime").alias("start"))
    touched = g.vault.occurrence_asset_links.select(F.col("hash_key_occurrence").alias("ticket"), asset("asset_kind", "hash_key_asset"))
    ends = g.line_endpoint("ORIGIN").union(g.line_endpoint("DESTINATION"))
    beside = ends.select(asset(F.lit("transmission_line"), "hash_key_transmission_line"),
                         asset(F.lit("substation"), "hash_key_substation").alias("other"))
    return group_tickets(tickets, touched, beside, g.vault.stage, window).withColumnRenamed("ticket", "hash_key_occurrence")


# ---- lost lines ---------------------------------------------------------------------------------


def reroute(lines: DataFrame, stage: Stage) -> DataFrame:
    """``line, added``: what each line that isn't lost takes over from the lost ones.

    ``lines`` has ``line, a, b, resistance, flow, lost``. The flow of a lost line enters the others at ``a`` and leaves them at ``b``,
    unless no way over them joins the two. Parts of the grid without such a flow take no part in the equations.
    """
    kept = stage(lines.filter("NOT lost").select("line", "a", "b", "resistance"))
    gone = stage(lines.filter("lost AND flow <> 0 AND a <> b").select("a", "b", "flow"))
    if gone.isEmpty():
        return kept.select("line", F.lit(0.0).alias("added"))
    parts = stage(connected(kept, stage))
    for end in ("a", "b"):
        gone = gone.join(parts.select(F.col("node").alias(end), F.col("least").alias(f"part_{end}")), end)
    gone = stage(gone.filter("part_a = part_b"))
    inflow = gone.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("flow").alias("amount")),
                                           F.struct(F.col("b").alias("node"), (-F.col("flow")).alias("amount")))).alias("e")).select("e.*")
    touched = parts.join(gone.select(F.col("part_a").alias("least")), "least", "left_semi").select(F.col("node").alias("a"))
    flows = spread_flow(stage(kept.join(touched, "a", "left_semi")), inflow, stage)
    return kept.join(flows, "line", "left").select("line", F.coalesce("flow", F.lit(0.0)).alias("added"))


def reroute_lost_lines(g: GridGalaxy, ratings: DataFrame) -> DataFrame:
    """Flow of each line in service before and after it takes over its share of the lines out of operation, and its limit.

    Lines are lost if the latest day's snapshot says that they don't operate. A line resists in proportion to its length. Flows
    before are the last known readings. ``overloaded`` is NULL for lines without a limit above 0.
    """
    v, key = g.vault, "hash_key_transmission_line"
    snapshots = v.snapshots.select("asset_kind", F.col("hash_key_asset").alias("line"), "snapshot_date", "in_operation_flag")
    day = F.lit(snapshots.agg(F.max("snapshot_date")).first()[0]).cast("date")
    lost = snapshots.filter((F.col("snapshot_date") == day) & (F.col("asset_kind") == "transmission_line") & ~F.col("in_operation_flag"))
    flows = (v.sat_measurement("transmission_line", ["power_flow_mw"]).filter("power_flow_mw IS NOT NULL")
              .groupBy(F.col(key).alias("line")).agg(F.max_by("power_flow_mw", "reading_timestamp").alias("before")))
    limits = latest_per_key(ratings.filter(F.col("valid_from") <= day), ["line_id"], ["valid_from", "issued_at", "rating_id"],
                            ["thermal_limit_mw"]).join(v.codes("transmission_line"), "line_id")
    lengths = g.dim_transmission_line.filter("end_date IS NULL AND length_km > 0").select(
        F.col(key).alias("line"), F.col("length_km").cast("double").alias("resistance"))
    lines = v.stage(lines_in_service(g).join(lengths, "line").join(flows, "line", "left")
                    .join(lost.select("line", F.lit(True).alias("lost")), "line", "left")
                    .join(limits.select(F.col(key).alias("line"), F.col("thermal_limit_mw").alias("limit_mw")), "line", "left")
                    .withColumns({"before": F.coalesce("before", F.lit(0)).cast("decimal(10,2)"), "lost": F.coalesce("lost", F.lit(False))})
                    .withColumn("flow", F.col("before").cast("double")))
    out = lines.join(reroute(lines, v.stage), "line").withColumn("after", F.col("flow") + F.col("added"))
    over = F.when(F.col("limit_mw") > 0, F.abs("after") > F.col("limit_mw").cast("double"))
    return out.select(F.col("line").alias(key), F.col("before").alias("flow_before_mw"), F.col("after").alias("flow_after_mw"),
                      F.col("limit_mw").cast("decimal(10,2)").alias("limit_mw"), over.alias("overloaded"))
