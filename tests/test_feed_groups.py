"""Groupings of long tables: tasks hold few rows at once. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from stellate.plans import profiling

RECORD = "enrollment_id string, student_id string, course_id string, instructor_id string, enrollment_date date, semester string, grade string, received_at timestamp, load_seq long"


def records(spark, rows):
    at = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, s, c, "I1", at.date(), None, g, at, n) for i, s, c, g, n in rows], RECORD)


def test_profile_groups_each_column_on_its_own(spark):
    rows = spark.createDataFrame([("a", 1), ("", 1), (None, None), ("a", 2)], "name string, size int")
    profile = profiling.column_profile({"made_up": rows, "empty": rows.limit(0)})
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in profile.collect()} == {
        ("made_up", "name", 4, 1, 2, 1), ("made_up", "size", 4, 1, 2, 0), ("empty", "name", 0, 0, 0, 0), ("empty", "size", 0, 0, 0, 0)
    }
