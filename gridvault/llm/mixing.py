"""Mix sources to target weights by min-cost flow.

A document may belong to several sources. Documents are summed by membership pattern, which leaves a small
network: patterns supply words, first once, then at a growing cost again and again, and sources ask for
their target. The cheapest full flow says how many words each pattern gives, and a seeded order picks the
documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridvault.llm.staging import Stage

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task orders at once.
ORDERED_ROWS = 2048


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by ``weights``; no share exceeds ``most`` times its size, and the excess is shared again."""
    shares, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = min(total, most * sum(sizes))
    while open_:
        per = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if per * weights[i] >= most * sizes[i]]
        for i in full or open_:
            shares[i] = most * sizes[i] if full else per * weights[i]
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return shares


def cheapest_flow(supply: Mapping[tuple, int], quota: Mapping[str | None, int], copies: int) -> dict[tuple, int]:
    """Words that each membership pattern gives; its k-th copy costs k - 1 a word.

    Successive cheapest paths: words go from a pattern to one of its sources, and may push others of that source
    to another pattern's copy.
    """
    ends, room, cost, out = [], [], [], {}

    def edge(a, b, capacity: int, price: int) -> None:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            out.setdefault(x, []).append(len(ends))
            ends.append(y)
            room.append(r)
            cost.append(c)

    for pattern, size in supply.items():
        for k in range(copies):
            edge("all", ("p", pattern), size, k)
        for source in pattern:
            edge(("p", pattern), ("s", source), size * copies, 0)
    for source, words in quota.items():
        edge(("s", source), "mix", words, 0)
    while True:
        price, via, queue = {"all": 0}, {}, deque(["all"])
        while queue:
            x = queue.popleft()
            for e in out.get(x, ()):
                if room[e] and price[x] + cost[e] < price.get(ends[e], float("inf")):
                    price[ends[e]], via[ends[e]] = price[x] + cost[e], e
                    queue.append(ends[e])
        if "mix" not in price:
            break
        path, x = [], "mix"
        while x != "all":
            path.append(via[x])
            x = ends[via[x] ^ 1]
        words = min(room[e] for e in path)
        for e in path:
            room[e] -= words
            room[e ^ 1] += words
    given = dict.fromkeys(supply, 0)
    for e in out.get("all", ()):
        given[ends[e][1]] += room[e ^ 1]
    return given


def mix_sources(docs: DataFrame, sources: Column | None = None, pattern: Sequence[float] = (3, 1, 2), share: float = 1.5,
                copies: int = 2, seed: int = 0) -> DataFrame:
    """Return all columns of ``docs`` as struct ``row``, with ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``size`` is the number of words of the text (null: none). ``sources`` is an array of the sources that a document
    belongs to, by default its ``source`` alone. Sources in code point order, null last, weigh ``pattern`` in
    turn and together get ``share`` of all words, none more than ``copies`` times its own. ``taken`` is a whole multiple of ``size``, up
    to ``copies``. Of the documents at the edge of a pattern's words, the one that fits the rest best fills it. ``source_size`` and
    ``target`` are those of the document's sources together. The same rows give the same mix.
    """
    spark, stage = docs.sparkSession, Stage(docs.sparkSession)
    belongs = F.array(F.col("source")) if sources is None else F.array_sort(F.array_distinct(sources))
    rows = docs.select(
        F.struct("*").alias("row"), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
        F.transform(belongs, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit(""))).alias("pattern"),  # null joins nothing
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1).alias("draw"))
    narrow = stage.keep(rows.select("size", "pattern", "draw"))
    sums = {tuple(r["pattern"]): r for r in narrow.groupBy("pattern").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()}
    names = sorted({s for p in sums for s in p}, key=lambda s: (s == "", s))
    sizes = {s: sum(r["words"] for p, r in sums.items() if s in p) for s in names}
    weights = [pattern[i % len(pattern)] for i in range(len(names))]
    total = sum(r["words"] for r in sums.values())
    target = dict(zip(names, capped_shares(list(sizes.values()), weights, share * total, copies), strict=True))
    given = cheapest_flow({p: r["words"] for p, r in sums.items()}, {s: round(t) for s, t in target.items()}, copies)

    def table(values: dict[tuple, tuple], schema: str) -> DataFrame:  # one row for each membership pattern
        return F.broadcast(spark.createDataFrame([(list(p), *v) for p, v in values.items()], f"pattern array<string>, {schema}"))

    # The part of a pattern's draws in which its words run out, then the last draw taken whole.
    bits = {p: (r["n"] // ORDERED_ROWS).bit_length() for p, r in sums.items()}
    rest = {p: given[p] % max(r["words"], 1) for p, r in sums.items()}
    parted = narrow.join(table({p: (63 - bits[p], rest[p]) for p in sums}, "shift int, rest bigint"), "pattern") \
                   .withColumn("part", F.expr("if(shift = 63, 0L, shiftright(draw, shift))"))
    upto = F.sum("words").over(Window.partitionBy("pattern").orderBy("part"))
    edge = parted.groupBy("pattern", "part", "rest").agg(F.sum("size").alias("words")).withColumn("upto", upto) \
                 .filter("upto > rest and upto - words <= rest").select("pattern", "part", (F.col("upto") - F.col("words")).alias("before"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("draw"))
    start = F.expr("if(shift = 63, 0L, shiftleft(part, shift)) - 1")
    cuts = parted.join(F.broadcast(edge), ["pattern", "part"]).withColumn("upto", upto).groupBy("pattern").agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.col("draw")).otherwise(start)).alias("cut"),
        F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto")).otherwise(F.col("before"))).alias("got")).collect()
    cut = {tuple(r["pattern"]): (r["cut"], rest[tuple(r["pattern"])] - r["got"]) for r in cuts}
    off = F.abs(F.col("size") - F.col("gap"))
    fill = {
        tuple(r["pattern"]): r["draw"] for r in narrow.join(table(cut, "cut bigint, gap bigint"), "pattern")
        .filter((F.col("draw") > F.col("cut")) & (off < F.col("gap"))).groupBy("pattern")
        .agg(F.min(F.struct(off.alias("off"), "draw"))["draw"].alias("draw")).collect()}
    plan = table({p: (given[p] // max(r["words"], 1), cut.get(p, (-1,))[0], fill.get(p, -1), sum(sizes[s] for s in p),
                      float(sum(target[s] for s in p))) for p, r in sums.items()},
                 "full bigint, cut bigint, fill bigint, source_size bigint, target double")
    more = F.when((F.col("draw") <= F.col("cut")) | (F.col("draw") == F.col("fill")), 1).otherwise(0)
    return rows.join(plan, "pattern").select("row", "size", "source_size", "target", (F.col("size") * (F.col("full") + more)).alias("taken"),
                                             (F.col("full") + more).alias("copies"))
