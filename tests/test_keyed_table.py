"""A stored table by key: what a merge rewrites, and which records count as applied."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.operators.keyed_table import KeyedTable
from stellate.sources.progress import join_ranges, longest_ranges, outside, progress_folder
from stellate.streaming import feed_stream

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("at", T.LongType()), T.StructField("text", T.StringType())])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_row_rewrites_one_part_and_equals_a_full_merge(spark, tmp_path):
    first = [(f"k{i}", 1, "old") for i in range(400)] + [(None, 1, "no key"), ("k7", 0, "older"), ("k8", None, "no time")]
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, "id", ("at",), rows_per_part=26)
    before = table.merge(spark.createDataFrame(first, SCHEMA))
    after = table.merge(spark.createDataFrame([("k7", 2, "new")], SCHEMA))
    assert len(before.files) == 16 and before.rows == after.rows == 401
    assert sum(before.files[p] != after.files[p] for p in before.files) == 1
    expected = {key: (key, 1, "old") for key, _, _ in first} | {None: (None, 1, "no key"), "k7": ("k7", 2, "new")}
    assert _rows(table.read()) == sorted(expected.values(), key=repr)


def test_a_repeated_or_empty_batch_changes_nothing_and_growth_adds_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, "id", ("at",), rows_per_part=10)
    rows = spark.createDataFrame([(f"k{i}", i, "x") for i in range(500)], SCHEMA)
    assert table.merge(rows.where("at < 0")).version == -1
    assert table.merge(rows.where("at < 100")).parts == 10
    table.merge(rows)
    assert table.merge(rows).parts == 100
    assert table.merge(rows.where("at < 0")).version == 2
    assert _rows(table.read()) == _rows(rows)


def test_stored_rows_move_once_unless_keys_repeat(spark, tmp_path, monkeypatch):
    grouped = []
    newest = KeyedTable._newest
    monkeypatch.setattr(KeyedTable, "_newest", lambda self, rows, *within: grouped.append(within) or newest(self, rows, *within))
    single = [(f"k{i}", 1, "old") for i in range(50)] + [("k7", 2, "new"), (None, 1, "no key"), ("k8", None, "no time")]
    often = [("k1", i, "often") for i in range(200)]
    for name, rows, groupings in (("single", single, 1), ("often", single + often, 2)):
        batch = spark.createDataFrame(rows, SCHEMA)
        grouped.clear()
        table = KeyedTable(spark, str(tmp_path / name), SCHEMA, "id", ("at",), rows_per_part=10)
        state = table.merge(batch, stored=True)
        assert len(grouped) == groupings and state.parts == 6
        other = KeyedTable(spark, str(tmp_path / f"{name}-other"), SCHEMA, "id", ("at",), rows_per_part=10)
        other.merge(batch)
        assert _rows(table.read()) == _rows(other.read()) and state.rows == 51


def test_ranges_of_applied_records(spark):
    edge = 1 << 20
    numbers = [1, 2, 2, 3, 7, 9, 10, None, *range(edge - 2, edge + 3)]
    feed = spark.createDataFrame([(n,) for n in numbers], "n long")
    assert longest_ranges(feed, "n") == [(edge - 2, edge + 2), (1, 3), (9, 10), (7, 7)]
    assert join_ranges([(9, 10), (1, 3), (4, 7), (2, 5)]) == [(1, 7), (9, 10)]
    assert join_ranges([(1, 1), (3, 9), (20, 22)], limit=2) == [(3, 9), (20, 22)]
    left = feed.where(outside([(2, 7), (10, edge)], "n")).collect()
    assert [r.n for r in left] == [1, 9, None, edge + 1, edge + 2]
    assert feed.where(outside([], "n")).count() == len(numbers)


def _record(seq, day, enrollment, grade="A"):
    return (enrollment, "S1", "C1", "I1", dt.date(2025, 1, 1), "Semester 1", grade, dt.datetime(2025, 1, day, 12), seq)


def test_a_record_that_comes_days_later_still_arrives(spark, tmp_path):
    root = str(tmp_path / "upsert")
    early = [_record(1, 3, "E1"), _record(3, 10, "E3"), _record(4, 10, None)]
    late = [_record(2, 5, "E2"), _record(5, 4, "E3", "late but older"), _record(6, 6, None)]
    feed_stream.incremental_upsert(spark, spark.createDataFrame(early, feed_stream.FEED_SCHEMA), root, days_per_batch=1)
    everything = spark.createDataFrame(early + late, feed_stream.FEED_SCHEMA)
    result = feed_stream.incremental_upsert(spark, everything, root, days_per_batch=1)
    assert sorted((r.enrollment_id, r.grade, r.load_seq) for r in result.collect()) == [("E1", "A", 1), ("E2", "A", 2), ("E3", "A", 3)]
    assert sorted(r.load_seq for r in feed_stream.records_without_id(spark, root).read().collect()) == [4, 6]
    version = feed_stream.enrollments_by_id(spark, root).state().version
    feed_stream.incremental_upsert(spark, everything, root)
    assert feed_stream.enrollments_by_id(spark, root).state().version == version


def test_progress_holds_while_files_are_added_and_ends_when_one_changes(spark, tmp_path):
    home, source = str(tmp_path / "home"), str(tmp_path / "source")
    os.mkdir(source)
    spark.range(3).coalesce(1).write.parquet(f"{source}/a")
    first = progress_folder(spark, home, f"{source}/*")
    spark.range(4).coalesce(1).write.parquet(f"{source}/b")
    assert progress_folder(spark, home, f"{source}/*") == first
    spark.range(5).coalesce(1).write.mode("overwrite").parquet(f"{source}/a")
    second = progress_folder(spark, home, f"{source}/*")
    assert second != first
    assert progress_folder(spark, home, f"{source}/*") == second


def test_a_registered_job_goes_on_where_it_stopped(spark, small_dir):
    first = feed_stream.incremental_fact_upsert_job(spark, small_dir)
    again = feed_stream.incremental_fact_upsert_job(spark, small_dir)
    assert first.inputFiles() and sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert again.where(F.col("enrollment_id").isNull()).isEmpty()
