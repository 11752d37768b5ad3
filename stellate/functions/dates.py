"""Calendar attributes as built-in column expressions.

Day of week follows the convention 0 = Sunday ... 6 = Saturday; names are the
full English day and month names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer key ``yyyymmdd`` of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The range is generated with ``spark.range`` so it is split across tasks
    like any other scan; its size is known up front (days in the range), which
    makes it safe to broadcast.
    """
    start = _as_date(start)
    end = _as_date(end)
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = (end - start).days + 1
    base = F.lit(start.isoformat()).cast("date")
    d = F.col("date")
    return (
        spark.range(days)
        .select(F.date_add(base, F.col("id").cast("int")).alias("date"))
        .select(
            date_key(d).alias("date_sk"),
            d,
            F.dayofmonth(d).cast("int").alias("day"),
            F.month(d).cast("int").alias("month"),
            F.year(d).cast("int").alias("year"),
            F.quarter(d).cast("int").alias("quarter"),
            day_of_week(d).alias("day_of_week"),
            day_name(d).alias("day_name"),
            month_name(d).alias("month_name"),
            is_weekend(d).alias("is_weekend"),
            F.year(d).cast("int").alias("fiscal_year"),
            F.quarter(d).cast("int").alias("fiscal_quarter"),
        )
    )


def calendar_days(start: dt.date | str, end: dt.date | str) -> int:
    return (_as_date(end) - _as_date(start)).days + 1


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
