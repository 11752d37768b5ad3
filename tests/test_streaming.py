"""Restart and batching properties of the feed stream jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stellate.streaming import feed_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_upsert_does_not_depend_on_batch_cut_and_replays_cleanly(spark, small_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(small_dir, "enrollments.parquet"))
    whole = feed_stream.incremental_upsert(spark, feed, str(tmp_path / "whole"))
    monthly = feed_stream.incremental_upsert(spark, feed, str(tmp_path / "monthly"), days_per_batch=30)
    assert _rows(whole) == _rows(monthly)
    # a second call finds every day applied and changes nothing
    again = feed_stream.incremental_upsert(spark, feed, str(tmp_path / "monthly"), days_per_batch=30)
    assert _rows(again) == _rows(monthly)
    assert whole.where(F.col("enrollment_id").isNull()).count() == 0
    assert whole.count() == whole.select("enrollment_id").distinct().count()


def test_upsert_resumes_after_a_stop(spark, small_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(small_dir, "enrollments.parquet"))
    days = sorted(r[0] for r in feed.select(F.to_date("received_at")).distinct().collect())
    middle = days[len(days) // 2]
    root = str(tmp_path / "resumed")
    feed_stream.incremental_upsert(spark, feed, root, through_day=middle, days_per_batch=45)
    resumed = feed_stream.incremental_upsert(spark, feed, root, days_per_batch=45)
    whole = feed_stream.incremental_upsert(spark, feed, str(tmp_path / "once"))
    assert _rows(resumed) == _rows(whole)


def test_ingest_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    source = feed_stream._feed_glob(small_dir)
    table, checkpoint = str(tmp_path / "raw"), str(tmp_path / "checkpoint")
    first = feed_stream.ingest_feed(spark, source, table, checkpoint).count()
    second = feed_stream.ingest_feed(spark, source, table, checkpoint)
    assert second.count() == first
    assert second.select("load_seq").distinct().count() == first


def test_running_totals_restart_without_double_counting(spark, small_dir, tmp_path):
    source = feed_stream._feed_glob(small_dir)
    root = str(tmp_path / "totals")
    first = _rows(feed_stream.course_running_totals(spark, source, root))
    second = _rows(feed_stream.course_running_totals(spark, source, root))
    assert first == second
