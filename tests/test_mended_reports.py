"""Reports and loads against small inputs whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from stellate.plans import reports
from stellate.sources import staging
from stellate.streaming import feed_stream


def records(spark, rows):
    """Feed records made up for the tests: (load_seq, enrollment id, grade, day received)."""
    full = [(e, "S1", "C1", "I1", dt.date(2025, 1, 5), "Semester 1", g, dt.datetime(2025, 1, d, 12), n) for n, e, g, d in rows]
    return spark.createDataFrame(full, feed_stream.FEED_SCHEMA)


def test_an_older_file_delivered_later_still_counts(spark, tmp_path):
    source, root = str(tmp_path / "feed"), str(tmp_path / "run")
    records(spark, [(n, f"E{n}", "A", 20) for n in range(10)]).write.parquet(source)
    assert feed_stream.ingest_feed(spark, source, f"{root}/t", f"{root}/c").count() == 10
    records(spark, [(n, f"E{n}", "A", 2) for n in range(8, 20)]).write.mode("append").parquet(source)
    assert feed_stream.ingest_feed(spark, source, f"{root}/t", f"{root}/c").count() == 20


def test_a_day_delivered_in_two_halves_gives_the_whole_table(spark, tmp_path):
    first, second = [(1, "E1", "A", 3), (2, None, "B", 3)], [(3, "E2", "C", 3), (4, "E1", "B", 3)]
    root = str(tmp_path / "upsert")
    feed_stream.incremental_upsert(spark, records(spark, first), root, days_per_batch=1)
    table = feed_stream.incremental_upsert(spark, records(spark, first + second), root, days_per_batch=1)
    assert {(r.enrollment_id, r.grade) for r in table.collect()} == {("E1", "B"), ("E2", "C")}
    assert feed_stream.records_without_id(spark, root).read().count() == 1


def test_smallest_integer_is_valid(spark):
    values = spark.createDataFrame([("-2147483648",), ("2147483647",), ("2147483648",), ("-2147483649",), ("+007",)], "v string")
    assert [r[0] for r in values.select(staging._is_int(F.col("v"))).collect()] == [True, True, False, False, True]


def test_success_rate_rounds_once(spark, monkeypatch):
    courses = spark.createDataFrame([("x", 22, 61), ("x", 13, 113), ("y", 1, 8), ("y", 1, 8)], "course_name string, grade_a_count long, total_enrollments long")
    monkeypatch.setattr(reports, "course_performance", lambda star: courses)
    assert [tuple(r) for r in reports.course_success_rate(None).collect()] == [("x", Decimal("23.78")), ("y", Decimal("12.50"))]
