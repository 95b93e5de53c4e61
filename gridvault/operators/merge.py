"""Merge operators of the Data Vault: hubs, links, Type 1 and Type 2 satellites, reading upserts.

Parquet has no ``MERGE``, so every load is a pure function ``(existing, batch) -> next state`` that the
caller writes to a fresh path. All of them are joins, aggregates and higher-order functions that run
inside the JVM; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


#: Rows that one task gets of a table dealt out by :func:`deal_rows`.
ROWS_A_TASK = 250_000


def deal_rows(df: DataFrame, keys: Sequence[str], by_range: bool = False) -> DataFrame:
    """``df`` shuffled by ``keys`` to as many tasks as its number of rows asks for.

    Adaptive execution sizes tasks by compressed bytes. Telemetry shrinks to a few bytes a row, so a task would get many
    millions of rows, which need gigabytes once they are unpacked to be sorted or grouped. The rows are counted first;
    for Parquet files that reads the columns of filters at most. A table that one task could take is left to adaptive execution.

    With ``by_range`` each task gets neighbouring ``keys``, so a table led by its month can be written by month as it lies.
    """
    tasks = -(-df.count() // ROWS_A_TASK)
    if by_range:
        return df.repartitionByRange(max(tasks, 1), *keys)
    return df.repartition(tasks, *keys) if tasks > 1 else df.repartition(*keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str] | None = None, few_repeats: bool = False) -> DataFrame:
    """Top-1 per group: for each ``keys`` value the row with the greatest ``order`` tuple.

    Written as a ``max_by`` aggregate so that every task reduces its rows before the shuffle (map-side
    combine); the shuffle then carries at most one row per key and task. Put tie-breaks at the end of
    ``order`` to make the winner deterministic.

    The aggregate sorts before and after its shuffle. Where keys seldom repeat, as in telemetry, the first sort
    saves nothing: with ``few_repeats`` the rows are shuffled first and sorted once.
    """
    if few_repeats:
        df = deal_rows(df, keys)
    values = [c for c in (values or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*_cols(values)), ordering).alias("_winner"))
              .select(*keys, *[F.col(f"_winner.{v}").alias(v) for v in values]))


def load_hub(batch: DataFrame, key: str, hash_col: str, load_col: str = "load_date",
             existing: DataFrame | None = None) -> DataFrame:
    """Insert-only hub: one row per business key with the first load date ever seen.

    Keys already in ``existing`` keep their row untouched, even if the batch carries an older date.
    Rows with a NULL key are skipped.
    """
    firsts = (batch.filter(F.col(key).isNotNull())
                   .groupBy(hash_col, key).agg(F.min(load_col).alias(load_col)))
    if existing is None:
        return firsts
    fresh = firsts.join(existing.select(hash_col), hash_col, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def load_link(batch: DataFrame, link_cols: Sequence[str], load_col: str = "load_date",
              existing: DataFrame | None = None) -> DataFrame:
    """Insert-only link: one row per distinct relationship with the first load date that gave it.

    ``link_cols`` are the columns that identify the link (its hash and hub hashes, and the role).
    Links are never closed or deleted.
    """
    firsts = batch.groupBy(*link_cols).agg(F.min(load_col).alias(load_col))
    if existing is None:
        return firsts
    first_col = link_cols[0]
    fresh = firsts.join(existing.select(*link_cols), list(link_cols), "left_anti")
    return existing.unionByName(fresh.select(*existing.columns)).select(first_col, *[
        c for c in existing.columns if c != first_col])


def merge_scd1(batch: DataFrame, key: str, attrs: Sequence[str], hash_col: str = "hash_diff",
               load_col: str = "load_date", existing: DataFrame | None = None) -> DataFrame:
    """Type 1 satellite: insert new keys; overwrite attributes, hash diff and lineage only when the
    hash diff differs. Unchanged rows keep even their ``load_date``."""
    cols = [key, *attrs, hash_col, load_col]
    incoming = batch.select(*cols)
    if existing is None:
        return incoming
    old = existing.select(*cols)
    joined = old.alias("o").join(incoming.alias("n"), key, "full_outer")
    take_new = F.col(f"n.{hash_col}").isNotNull() & (
        F.col(f"o.{hash_col}").isNull() | (F.col(f"o.{hash_col}") != F.col(f"n.{hash_col}")))
    return joined.select(F.col(key), *[
        F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
        for c in [*attrs, hash_col, load_col]])


def scd1_changes(batch: DataFrame, key: str, hash_col: str = "hash_diff",
                 existing: DataFrame | None = None) -> DataFrame:
    """The action a Type 1 merge takes per batch row: ``inserted``, ``updated`` or ``unchanged``."""
    if existing is None:
        return batch.select(key, F.lit("inserted").alias("action"))
    j = batch.select(key, F.col(hash_col).alias("_n")).join(
        existing.select(key, F.col(hash_col).alias("_o")), key, "left")
    return j.select(key, F.when(F.col("_o").isNull(), "inserted")
                          .when(F.col("_o") != F.col("_n"), "updated")
                          .otherwise("unchanged").alias("action"))


class Scd2Result(NamedTuple):
    """Outcome of a Type 2 fold: the next satellite, the rows it rejected, and the change of each version that a load
    ``inserted``, ``updated`` (overwrote) or ``closed``: the key, ``start_date``, the load and ``action``."""

    satellite: DataFrame
    rejects: DataFrame
    changes: DataFrame


def fold_scd2(batch: DataFrame, key: str, attrs: Sequence[str], load_order: str,
              effective: str, updated: str, hash_col: str = "hash_diff", load_col: str = "load_date",
              existing: DataFrame | None = None, carry: Sequence[str] = (),
              stage=None) -> Scd2Result:
    """Fold change rows into a Type 2 satellite, one load after another.

    ``batch`` holds change rows with the key, the load they belong to (``load_order``, e.g. the
    extract time), their effective date, the source change time ``updated``, the lineage column,
    the attributes and their hash diff. Loads apply in ascending ``load_order``; within one load the
    row with the latest ``updated`` wins and repeats count once. Per key, against the open version:

    * no open version: insert ``[eff, NULL)``;
    * equal hash diff: nothing changes, not even the load date;
    * open start < eff: close it at ``eff`` and insert ``[eff, NULL)``;
    * open start = eff: overwrite that version's attributes, hash diff and load date;
    * open start > eff: reject the row (it is returned with the open start) and change nothing.

    ``existing`` is the satellite so far (``start_date``/``end_date`` columns); its open versions
    seed the fold and its closed history passes through. ``carry`` names extra batch columns that
    rejects report (such as the business key). ``stage`` may materialise the per-key fold state
    (e.g. ``DataFrame.checkpoint``) so the satellite, rejects and changes read it once.

    Each key's change rows are gathered into one array and folded with the built-in ``aggregate``
    higher-order function, so the whole fold is one shuffle on the key and stays in the JVM. An
    array holds one entry per load that changed that key, which the daily change capture bounds.
    """
    rank_cols = [load_order, updated, hash_col]
    body = [effective, hash_col, load_col, *attrs]
    rows = batch.select(
        key, *carry,
        F.struct(F.lit(False).alias("seed"), F.col(load_order).alias("load"),
                 F.col(updated).alias("upd"),
                 F.struct(F.col(effective).cast("date").alias("start_date"), F.col(hash_col).alias("hash_diff"),
                          F.col(load_col).alias("load_date"), *_cols(attrs)).alias("v"),
                 *[F.col(c).alias(f"c_{c}") for c in carry]).alias("x"))
    closed = None
    if existing is not None:
        seeds = existing.filter(F.col("end_date").isNull()).select(
            key, *[F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in carry],
            F.struct(F.lit(True).alias("seed"), F.lit(None).cast(batch.schema[load_order].dataType).alias("load"),
                     F.lit(None).cast(batch.schema[updated].dataType).alias("upd"),
                     F.struct(F.col("start_date"), F.col(hash_col).alias("hash_diff"),
                              F.col(load_col).alias("load_date"), *_cols(attrs)).alias("v"),
                     *[F.lit(None).cast(batch.schema[c].dataType).alias(f"c_{c}") for c in carry]).alias("x"))
        rows = seeds.unionByName(rows)
        closed = existing.filter(F.col("end_date").isNotNull())

    x_type: StructType = rows.schema["x"].dataType
    v_type = x_type["v"].dataType
    rej_type = StructType([StructField("load", x_type["load"].dataType),
                           StructField("effective_date", v_type["start_date"].dataType),
                           StructField("open_start_date", v_type["start_date"].dataType),
                           *[StructField(f"c_{c}", x_type[f"c_{c}"].dataType) for c in carry]])
    # The fold is one SQL expression, parsed once by the JVM: building it from Column objects costs
    # thousands of Python-to-JVM calls per satellite without changing the plan.
    carry_fields = "".join(f", 'c_{c}', x.c_{c}" for c in carry)

    def state(vs: str, log: str = "", rej: str = "acc.rej") -> str:
        log = f"concat(acc.log, array({log}))" if log else "acc.log"
        return f"named_struct('vs', {vs}, 'rej', {rej}, 'last_load', x.load, 'log', {log})"

    def did(action: str, start: str = "x.v.start_date") -> str:
        return f"named_struct('start_date', {start}, 'load', x.load, 'action', '{action}')"

    top = "get(acc.vs, size(acc.vs) - 1)"
    reject = (f"named_struct('load', x.load, 'effective_date', x.v.start_date, "
              f"'open_start_date', {top}.start_date{carry_fields})")
    step = f"""(acc, x) -> CASE
        WHEN x.seed THEN {state('array(x.v)')}
        WHEN acc.last_load IS NOT NULL AND x.load = acc.last_load THEN acc
        WHEN size(acc.vs) = 0 THEN {state('array(x.v)', did('inserted'))}
        WHEN {top}.hash_diff = x.v.hash_diff THEN {state('acc.vs')}
        WHEN {top}.start_date < x.v.start_date
          THEN {state('concat(acc.vs, array(x.v))', did('closed', f'{top}.start_date') + ', ' + did('inserted'))}
        WHEN {top}.start_date = x.v.start_date
          THEN {state('concat(slice(acc.vs, 1, size(acc.vs) - 1), array(x.v))', did('updated'))}
        ELSE {state('acc.vs', rej=f'concat(acc.rej, array({reject}))')}
      END"""
    init = (f"named_struct('vs', CAST(array() AS ARRAY<{v_type.simpleString()}>), "
            f"'rej', CAST(array() AS ARRAY<{rej_type.simpleString()}>), "
            f"'last_load', CAST(NULL AS {x_type['load'].dataType.simpleString()}), 'log', CAST(array() AS "
            f"ARRAY<STRUCT<start_date: DATE, load: {x_type['load'].dataType.simpleString()}, action: STRING>>))")
    # Seeds sort first (NULL load), then loads ascending; inside a load the latest change first.
    ordered = """array_sort(xs, (a, b) -> CASE
        WHEN a.seed AND NOT b.seed THEN -1 WHEN b.seed AND NOT a.seed THEN 1
        WHEN a.load < b.load THEN -1 WHEN a.load > b.load THEN 1
        WHEN a.upd > b.upd THEN -1 WHEN a.upd < b.upd THEN 1
        WHEN a.v.hash_diff > b.v.hash_diff THEN -1 WHEN a.v.hash_diff < b.v.hash_diff THEN 1
        ELSE 0 END)"""
    folded = (rows.groupBy(key).agg(F.collect_list("x").alias("xs"))
                  .select(key, F.expr(f"aggregate({ordered}, {init}, {step})").alias("s")))
    if stage is not None:
        folded = stage(folded)

    versions = (folded.select(key, F.col("s.vs").alias("vs"))
                      .select(key, F.posexplode("vs").alias("pos", "v"), "vs")
                      .select(key, F.col("v.start_date").alias("start_date"),
                              F.get(F.col("vs"), F.col("pos") + 1)["start_date"].alias("end_date"),
                              *[F.col(f"v.{a}").alias(a) for a in attrs],
                              F.col("v.hash_diff").alias(hash_col), F.col("v.load_date").alias(load_col)))
    if closed is not None:
        versions = closed.select(*versions.columns).unionByName(versions)
    rejects = (folded.select(key, F.explode("s.rej").alias("r"))
                     .select(key, F.col("r.load").alias(load_order), "r.effective_date", "r.open_start_date",
                             *[F.col(f"r.c_{c}").alias(c) for c in carry]))
    changes = folded.select(key, F.inline("s.log")).withColumnRenamed("load", load_order)
    return Scd2Result(versions, rejects, changes)


def upsert_changed(batch: DataFrame, grain: Sequence[str], values: Sequence[str], order: Sequence[str],
                   load_col: str = "load_date", existing: DataFrame | None = None) -> DataFrame:
    """Reading upsert: one row per ``grain``; the batch row with the greatest ``order`` wins, and an
    existing row is rewritten (with the batch's lineage) only when a value differs null-safely.

    Repeated deliveries of one row collapse in the pre-aggregation, so a replayed batch changes
    nothing. The batch is reduced per grain before any join, so the existing table is joined to at
    most one row per grain.
    """
    best = latest_per_key(batch, grain, order, [*values, load_col])
    if existing is None:
        return best
    old = existing.select(*grain, *values, load_col)
    j = old.alias("o").join(best.alias("n"), list(grain), "full_outer")
    old_vals = F.struct(*[F.col(f"o.{v}") for v in values])
    new_vals = F.struct(*[F.col(f"n.{v}") for v in values])
    new_present = F.col(f"n.{load_col}").isNotNull()
    take_new = new_present & (F.col(f"o.{load_col}").isNull() | ~old_vals.eqNullSafe(new_vals))
    return j.select(*grain, *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
                              for c in [*values, load_col]])


def count_on_latest(df: DataFrame, group: Sequence[str], time: str, name: str) -> DataFrame:
    """``df`` with ``name``: on the row of each ``group`` with the greatest ``time`` the group's number of rows, else 0."""
    by = Window.partitionBy(*group).orderBy(time)
    latest = F.lead(F.lit(True)).over(by).isNull()
    return df.withColumn(name, F.when(latest, F.row_number().over(by)).otherwise(0).cast("long"))


def upsert_changes(batch: DataFrame, grain: Sequence[str], values: Sequence[str], order: Sequence[str], load: str) -> DataFrame:
    """What loads of readings, one for each value of ``load``, do to a table that starts empty: ``grain``, ``load`` and
    ``action``, which is ``inserted`` for the first load that holds a reading and ``updated`` where a later one changes it.

    Of a load's rows for one ``grain`` the greatest ``order`` counts; equal values (NULL equals NULL) are no change. One
    shuffle by ``grain`` serves both the reduction and the comparison.
    """
    by = Window.partitionBy(*grain).orderBy(load)
    told = F.struct(*_cols(values))
    best = latest_per_key(deal_rows(batch, grain), [*grain, load], order, values)
    before = F.lag(told).over(by)
    tagged = best.select(*grain, load, F.when(before.isNull(), "inserted").when(~told.eqNullSafe(before), "updated").alias("action"))
    return tagged.filter("action IS NOT NULL")


def upsert(existing: DataFrame, batch: DataFrame, key: Sequence[str], preserve: Sequence[str] = ()) -> DataFrame:
    """Unconditional upsert on ``key`` (NULL key parts compare equal): batch rows replace existing
    ones, except that ``preserve`` columns keep the existing value (e.g. a surrogate key or a flag
    set by a later load)."""
    cond = None
    for k in key:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    marked = batch.withColumn("_in_batch", F.lit(True))
    j = existing.alias("o").join(marked.alias("n"), cond, "full_outer")
    has_new = F.col("n._in_batch").isNotNull()
    out = []
    for c in existing.columns:
        if c in preserve:
            fallback = F.col(f"n.{c}") if c in batch.columns else F.lit(None)
            out.append(F.when(F.col(f"o.{c}").isNotNull() | ~has_new, F.col(f"o.{c}"))
                        .otherwise(fallback).alias(c))
        elif c in batch.columns:
            out.append(F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            out.append(F.col(f"o.{c}").alias(c))
    return j.select(*out)
