import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stellate.functions.dates import calendar
from stellate.functions.measures import exact_avg, rounded_ratio, same_text


def test_exact_average_rounds_half_away_from_zero(spark):
    rows = [(1,)] * 199 + [(2,)] * 1  # sum 201 over 200 rows: exactly 1.005
    df = spark.createDataFrame(rows, "c int")
    assert df.agg(exact_avg(F.col("c")).alias("a")).first()["a"] == Decimal("1.01")


def test_exact_average_of_all_null_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "c int")
    assert df.agg(exact_avg(F.col("c")).alias("a")).first()["a"] is None


def test_rounded_ratio_negative_and_zero_denominator(spark):
    df = spark.createDataFrame([(-1, 8), (1, 0), (2, 3)], "n long, d long")
    got = [r["r"] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [Decimal("-0.13"), None, Decimal("0.67")]


def test_percent_with_four_places(spark):
    df = spark.createDataFrame([(1, 3)], "n long, d long")
    got = df.select(rounded_ratio(F.col("n"), F.col("d"), 4).alias("r")).first()["r"]
    assert got == Decimal("0.3333")


def test_text_comparison_treats_null_as_empty_but_keeps_case_and_blanks(spark):
    df = spark.createDataFrame(
        [(None, ""), ("a", "A"), ("b ", "b"), (None, None), ("0", None)], "a string, b string"
    )
    got = [r["s"] for r in df.select(same_text(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [True, False, False, True, False]


def test_calendar_2026_and_leap_year(spark):
    cal = calendar(spark, "2026-01-01", "2026-12-31").collect()
    assert len(cal) == 365
    assert sum(r["is_weekend"] for r in cal) == 104
    first = cal[0]
    assert (first["date_sk"], first["day_of_week"], first["day_name"], first["month_name"]) == (
        20260101, 4, "Thursday", "January",
    )
    assert calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).count() == 366


def test_calendar_rejects_reversed_range(spark):
    import pytest

    with pytest.raises(ValueError):
        calendar(spark, "2026-02-01", "2026-01-01")
