"""Generated dimensions: calendar days, minutes of the day and flag combinations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridvault.functions.timekeys import date_key


def date_series(bounds: DataFrame, first: str = "first", last: str = "last") -> DataFrame:
    """One row per day from ``first`` to ``last`` of a one-row ``bounds`` frame, both included."""
    return bounds.select(F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 DAY"))).alias("full_date"))


def integer_series(spark: SparkSession, lo: int, hi: int, name: str = "n") -> DataFrame:
    """One row per integer from ``lo`` to ``hi``, both included."""
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(name))


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Calendar columns of each ``full_date``: key, parts, names, ISO week and month flags."""
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("sk_date"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_number"), F.dayofmonth(d).alias("day"), F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.when(F.month(d) <= 6, 1).otherwise(2).alias("semester"),
        F.lit(False).alias("holiday_flag"),
        (F.dayofmonth(d) == 1).alias("month_start_flag"),
        (d == F.last_day(d)).alias("month_end_flag"))


def date_bounds(dates: list[Column], frame: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Widen ``[start, end]`` to the least and greatest of ``dates`` over ``frame`` (one row)."""
    return frame.agg(F.least(F.lit(start), *[F.min(c) for c in dates]).alias("first"),
                     F.greatest(F.lit(end), *[F.max(c) for c in dates]).alias("last"))


def time_of_day(spark: SparkSession) -> DataFrame:
    """The 1,440 minutes of a day with period, shift and peak flags.

    Period by hour: Dawn 0-5, Morning 6-11, Afternoon 12-17, Night 18-23. Shift: Day Shift 6-13,
    Evening 14-21, else Night. Peak hours 18-20; off-peak is the negation.
    """
    m = F.col("sk_time_of_day")
    h = F.floor(m / 60).cast("int")
    return (integer_series(spark, 0, 1439, "sk_time_of_day")
            .select(m, h.alias("hour"), (m % 60).cast("int").alias("minute"),
                    F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":"),
                             F.lpad((m % 60).cast("string"), 2, "0")).alias("hh_mm"),
                    F.when(h <= 5, "Dawn").when(h <= 11, "Morning").when(h <= 17, "Afternoon")
                     .otherwise("Night").alias("period_of_day"),
                    F.when(h.between(6, 13), "Day Shift").when(h.between(14, 21), "Evening")
                     .otherwise("Night").alias("shift"),
                    h.between(18, 20).alias("peak_period"), (~h.between(18, 20)).alias("off_peak_period")))


FLAG_VALUES = ("Y", "N", "N/A")  # the three states of a junk flag, in key order


def junk_flags(spark: SparkSession) -> DataFrame:
    """All 27 combinations of resolved, overdue and in-operation over Y, N, N/A.

    The key is fixed by the combination: ``9 * resolved + 3 * overdue + in_operation + 1`` with Y=0,
    N=1, N/A=2, so facts can compute it without a lookup.
    """
    i = F.col("id")
    vals = F.array(*[F.lit(v) for v in FLAG_VALUES])
    return spark.range(27).select((i + 1).cast("int").alias("sk_junk_flags"),
                                  F.element_at(vals, (F.floor(i / 9) + 1).cast("int")).alias("resolved_flag"),
                                  F.element_at(vals, (F.floor(i / 3) % 3 + 1).cast("int")).alias("overdue_flag"),
                                  F.element_at(vals, (i % 3 + 1).cast("int")).alias("in_operation_flag"))


def junk_key(resolved: Column | None = None, overdue: Column | None = None,
             in_operation: Column | None = None) -> Column:
    """Junk key of a fact row: the given flag maps to Y (true) or N (false or NULL), the others N/A."""
    def code(flag):
        if flag is None:
            return F.lit(2)
        return F.when(flag, F.lit(0)).otherwise(F.lit(1))
    return (code(resolved) * 9 + code(overdue) * 3 + code(in_operation) + 1).cast("int")


def apply_holidays(dim_date: DataFrame, holidays: DataFrame, date_col: str = "holiday_date") -> DataFrame:
    """Set ``holiday_flag`` exactly on the calendar days listed in ``holidays``; other columns stay.
    Dates outside the calendar add no row."""
    days = holidays.select(F.col(date_col).alias("full_date")).distinct().withColumn("_h", F.lit(True))
    return (dim_date.join(F.broadcast(days), "full_date", "left")
                    .withColumn("holiday_flag", F.coalesce(F.col("_h"), F.lit(False)))
                    .select(*dim_date.columns))
