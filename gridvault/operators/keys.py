"""Surrogate keys and row identities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_sequence(df: DataFrame, name: str, order: Sequence[str], bucket: Column,
                   partition: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = the 1-based position of each row in ascending ``order``, over the whole table.

    A global ``row_number`` would pull every row into one task. Instead rows are numbered inside
    buckets, and each bucket's offset is the running count of the buckets before it. ``bucket`` must
    be monotone in ``order`` (e.g. the first hex digits of a hash key that leads the order), so the
    result equals a global ``row_number``. The offset table has one row per bucket (a fixed bound such
    as 4,096 for three hex digits), which makes broadcasting it safe.

    With ``partition`` the numbering restarts for each partition value (e.g. per asset), and buckets
    (e.g. the event's month) split one hot partition value over many tasks. The offset table then has
    one row per partition value and bucket, and is joined without a broadcast hint.
    """
    part = list(partition)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    if part:
        before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*part, "_bucket").orderBy(*order)))
    offsets = offsets if part else F.broadcast(offsets)
    return (numbered.join(offsets, [*part, "_bucket"])
                    .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("int"))
                    .drop("_bucket", "_offset", "_rn"))


def hash_bucket(hash_col: str, digits: int = 3) -> Column:
    """Leading hex digits of a hash key: a bucket that is monotone in the key's order."""
    return F.substring(F.col(hash_col), 1, digits)


def surrogate_keys(df: DataFrame, name: str, ids: Sequence[str], written: DataFrame | None = None) -> DataFrame:
    """Add the integer key ``name`` to rows that ``ids`` identify, the first of them a hash key.

    Rows that ``written`` (the table of the last load) holds keep their key, so rows that refer to it stay right; the
    others are numbered on from its greatest key in the order of ``ids``. Without ``written`` the key is the rank.
    """
    if written is None:
        return dense_sequence(df, name, ids, hash_bucket(ids[0]))
    given = written.select(*ids, name)
    last = given.agg(F.max(name)).first()[0] or 0
    fresh = dense_sequence(df.join(given, list(ids), "left_anti"), name, ids, hash_bucket(ids[0]))
    return df.join(given, list(ids)).unionByName(fresh.withColumn(name, F.col(name) + F.lit(last)))
