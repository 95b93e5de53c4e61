"""Data-quality checks as table-wide jobs that return violations instead of rejecting writes.

As in SQL, a rule on a NULL value passes; only ``not_null`` rules look at NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A named row rule: ``violated`` is true on rows that break it."""

    name: str
    column: str
    violated: Column


def not_null(c: str) -> Rule:
    return Rule(f"{c}_not_null", c, F.col(c).isNull())


def max_length(c: str, n: int) -> Rule:
    return Rule(f"{c}_max_length", c, F.length(F.col(c)) > n)


def one_of(c: str, values: Sequence[str]) -> Rule:
    return Rule(f"{c}_enum", c, ~F.col(c).isin(*values))


def positive(c: str) -> Rule:
    return Rule(f"{c}_positive", c, F.col(c) <= 0)


def non_negative(c: str) -> Rule:
    return Rule(f"{c}_non_negative", c, F.col(c) < 0)


def within(c: str, lo: float, hi: float) -> Rule:
    return Rule(f"{c}_range", c, ~F.col(c).between(F.lit(lo), F.lit(hi)))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row breaks."""
    return F.array_compact(F.array(*[F.when(F.coalesce(r.violated, F.lit(False)), F.lit(r.name)) for r in rules]))


def check_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each row with the names of the rules it breaks (``violations``); rows breaking none are
    dropped. All rules are evaluated in one pass over the table."""
    return df.withColumn("violations", broken_rules(rules)).filter(F.size("violations") > 0)


def count_violations(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """``table_name, rule, column_name, n_rows`` for every rule with at least one violating row."""
    column_of = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.column))])
    bad = check_rows(df.select(*[r.violated.alias(f"_r{i}") for i, r in enumerate(rules)]),
                     [Rule(r.name, r.column, F.col(f"_r{i}")) for i, r in enumerate(rules)])
    return (bad.select(F.explode("violations").alias("rule"))
               .groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(table).alias("table_name"), "rule", column_of[F.col("rule")].alias("column_name"),
                       "n_rows"))


def key_text(cols: Sequence[str]) -> Column:
    """Key parts as text joined by ``|`` with NULL written as ``∅``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("∅")) for c in cols])


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values (NULL parts equal) held by more than one row, with the count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def check_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Non-NULL child references with no parent row."""
    p = parent.select(F.col(parent_key).alias("_p")).distinct()
    c = child.filter(F.col(child_key).isNotNull())
    return c.join(p, c[child_key] == p["_p"], "left_anti")


def check_one_open_version(sat: DataFrame, key: str) -> DataFrame:
    """Keys with more than one open (NULL ``end_date``) version."""
    return check_unique(sat.filter(F.col("end_date").isNull()), [key])


def check_overlaps(versions: DataFrame, key: str) -> DataFrame:
    """Versions whose ``[start, end)`` overlaps the next version of the same key. Sorted by start,
    any overlap shows up between neighbours, so one window per key finds them all."""
    w = Window.partitionBy(key).orderBy("start_date")
    nxt = F.lead("start_date").over(w)
    return (versions.withColumn("_next", nxt)
                    .filter(F.col("_next").isNotNull() & (F.col("end_date").isNull() | (F.col("_next") < F.col("end_date")))))


def check_exactly_one(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where other than exactly one of ``cols`` is non-NULL."""
    n = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return df.filter(n != 1)


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Supply columns a source row omitted, with their schema defaults.

    Only absent columns are added; a column that is present keeps its values, so an explicit NULL
    stays a violation of its not-null rule instead of being filled in.
    """
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value if isinstance(value, Column) else F.lit(value))
    return out


def grid_defaults(now) -> dict[str, object]:
    """Defaults of the operational schema: status Active, flags false, in operation true, and the
    change time ``now`` (a parameter, so loads stay reproducible)."""
    return {"status": "Active", "resolved_flag": False, "overdue_flag": False, "in_operation_flag": True,
            "last_updated": F.lit(now).cast("timestamp_ntz")}
