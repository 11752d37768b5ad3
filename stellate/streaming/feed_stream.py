"""Structured Streaming over the enrollment feed.

The feed is read with the file stream source (a folder of Parquet files or a
glob naming them) and processed with ``trigger(availableNow=True)``: every
run picks up what arrived since the last run and stops. Progress lives in the
query's checkpoint folder, so a restart neither loses nor repeats records.
Copies of one record share ``load_seq``. The state keeps every ``load_seq`` seen,
however old the record is that brings it: a file that was held up for weeks still
counts, and a copy in it doesn't.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate import model
from stellate.operators.keyed_table import KeyedTable, read_or_empty
from stellate.session import ensure_checkpoint_dir, tune_for_warehouse
from stellate.sources.progress import join_ranges, longest_ranges, outside, progress_folder
from stellate.sources.tables import table_path

FEED_SCHEMA = T.StructType(
    [
        T.StructField("enrollment_id", T.StringType()),
        T.StructField("student_id", T.StringType()),
        T.StructField("course_id", T.StringType()),
        T.StructField("instructor_id", T.StringType()),
        T.StructField("enrollment_date", T.DateType()),
        T.StructField("semester", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("load_seq", T.LongType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [T.StructField("enrollment_date", T.DateType()), T.StructField("records", T.LongType())]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("course_id", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("last_received_at", T.TimestampType()),
    ]
)

# Records more than this many days older than the newest valid date seen are late.
LATENESS_DAYS = 7


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as an unbounded stream, one row per record (copies dropped)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["load_seq"])


def ingest_feed(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Append new feed records to the raw table ``table``, exactly once.

    The file sink commits each micro-batch with the checkpoint, so a batch
    interrupted by a failure is written again in full, never twice.
    """
    q = (
        feed_stream(spark, source)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(table)


def valid_date() -> F.Column:
    d = F.col("enrollment_date")
    return d.isNotNull() & (d >= F.lit(model.CALENDAR_START)) & (d <= F.lit(model.CALENDAR_END))


class DailyCounts:
    """Per-day record counts with a record-level lateness rule, updated per micro-batch.

    A valid record is late when its date is more than ``LATENESS_DAYS`` before
    the newest valid date among records with a smaller ``load_seq``. Within a
    batch the running maximum is computed in two steps that stay distributed:
    maxima per block of consecutive ``load_seq`` (one small row per block)
    give each block the maximum before it, and a window partitioned by block
    gives the running maximum inside it. The maximum carried between batches
    is one stored value.
    """

    BLOCK = 1 << 16

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _state(self) -> tuple[int, dt.date | None, str | None]:
        rows = read_or_empty(self.spark, f"{self.root}/progress", "batch_id long, max_date string, counts string", "json").collect()
        if not rows:
            return -1, None, None
        last = max(rows, key=lambda r: r["batch_id"])
        watermark = dt.date.fromisoformat(last["max_date"]) if last["max_date"] else None
        return int(last["batch_id"]), watermark, last["counts"]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        done, carried, counts_path = self._state()
        if batch_id <= done:
            return  # already applied before a restart
        valid = batch.where(valid_date()).select("load_seq", "enrollment_date").persist()  # read twice below
        blocks = valid.groupBy(F.floor(F.col("load_seq") / self.BLOCK).alias("_b")).agg(
            F.max("enrollment_date").alias("_bmax")
        ).collect()
        prefix, running = [], carried
        for r in sorted(blocks, key=lambda r: r["_b"]):
            prefix.append((int(r["_b"]), running))
            running = r["_bmax"] if running is None else max(running, r["_bmax"])
        before = self.spark.createDataFrame(prefix, "_b long, _before date")
        w = Window.partitionBy("_b").orderBy("load_seq").rowsBetween(Window.unboundedPreceding, -1)
        seen = (
            valid.withColumn("_b", F.floor(F.col("load_seq") / self.BLOCK))
            .join(F.broadcast(before), "_b")
            .withColumn("_in", F.max("enrollment_date").over(w))
            .withColumn("_max", F.greatest("_before", "_in"))
        )
        kept = seen.where(
            F.col("_max").isNull() | (F.col("enrollment_date") >= F.date_sub(F.col("_max"), LATENESS_DAYS))
        )
        fresh = kept.groupBy("enrollment_date").agg(F.count(F.lit(1)).alias("records"))
        old = (
            read_or_empty(self.spark, counts_path, COUNTS_SCHEMA)
            if counts_path
            else self.spark.createDataFrame([], COUNTS_SCHEMA)
        )
        merged = old.unionByName(fresh).groupBy("enrollment_date").agg(F.sum("records").cast("long").alias("records"))
        out = f"{self.root}/counts/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        merged.write.parquet(out)
        self.spark.createDataFrame(
            [(batch_id, running.isoformat() if running else None, out)],
            "batch_id long, max_date string, counts string",
        ).coalesce(1).write.mode("append").json(f"{self.root}/progress")
        valid.unpersist()

    def result(self) -> DataFrame:
        _, _, path = self._state()
        if path is None:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(path)


def daily_enrollments(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Run the daily count stream over what has arrived; return counts per enrollment day."""
    counts = DailyCounts(spark, f"{root}/state")
    q = (
        feed_stream(spark, source)
        .writeStream.foreachBatch(counts.apply)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return counts.result()


def course_running_totals(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Running record count and latest arrival per course, merged after each batch.

    The streaming aggregate keeps the totals in its state store; each batch
    emits only the courses it changed (update mode), and their rows replace the
    previous ones in the stored table. Counts only grow, so the larger one is newer.
    """
    totals = KeyedTable(spark, f"{root}/table", TOTALS_SCHEMA, "course_id", ("records",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals.merge(batch)

    q = (
        feed_stream(spark, source)
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("records"), F.max("received_at").alias("last_received_at"))
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return totals.read()


# incremental upsert by enrollment id --------------------------------------------------


UPSERT_ORDER = ("received_at", "load_seq")


def enrollments_by_id(spark: SparkSession, root: str) -> KeyedTable:
    """The stored table of enrollments: one row per id, the latest (received_at, load_seq)."""
    return KeyedTable(spark, f"{root.rstrip('/')}/table", FEED_SCHEMA, "enrollment_id", UPSERT_ORDER)


def records_without_id(spark: SparkSession, root: str) -> KeyedTable:
    """The stored records whose enrollment id is NULL, set aside by ``incremental_upsert``."""
    return KeyedTable(spark, f"{root.rstrip('/')}/set_aside", FEED_SCHEMA, "load_seq", UPSERT_ORDER)


def incremental_upsert(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    through_day: dt.date | None = None,
    days_per_batch: int | None = None,
) -> DataFrame:
    """Apply what is new in the feed to the keyed table, in batches of UTC days of ``received_at``.

    A record is new while its ``load_seq`` is in none of the ranges applied so far, however old it is.
    Each batch commits its rows, its last day and these ranges at once, so a restart goes on after the
    last batch. Records with a NULL enrollment id are set aside; those without ``received_at`` belong to the
    first batch and lose to any other record. ``days_per_batch`` None applies all pending days as one batch:
    the result does not depend on the cut.
    """
    table, aside = enrollments_by_id(spark, root), records_without_id(spark, root)
    state = table.state()
    applied = [tuple(r) for r in json.loads(state.note)["applied"]] if state.note else []
    day = F.to_date("received_at")
    pending = feed.where(outside(applied, "load_seq"))
    if through_day is not None:
        pending = pending.where(day.isNull() | (day <= F.lit(through_day)))
    bounds = pending.agg(F.min(day).alias("low"), F.max(day).alias("high"), F.count(F.lit(1)).alias("records")).first()
    if bounds["records"]:
        aside.merge(pending.where(F.col("enrollment_id").isNull()))
        start = bounds["low"] or dt.date.min
        last = bounds["high"] or start
        step = dt.timedelta(days=(days_per_batch or (last - start).days + 1) - 1)
        in_batch = day.isNull()
        while start <= last:
            end = min(start + step, last)
            batch = pending.where(in_batch | day.between(F.lit(start), F.lit(end)))
            applied = join_ranges(applied + longest_ranges(batch, "load_seq"))
            note = json.dumps({"last_day": end.isoformat(), "applied": applied})
            state = table.merge(batch.where(F.col("enrollment_id").isNotNull()), note, state, stored=True)
            start, in_batch = end + dt.timedelta(days=1), F.lit(False)
    return table.read(state)


# jobs ---------------------------------------------------------------------------------


def _feed_glob(source_dir: str) -> str:
    """The feed table as a file-source glob (the stream source lists a folder or a pattern)."""
    path = table_path(source_dir, model.FEED)
    if os.path.isdir(path):
        return path
    return path[:-1] + f"[{path[-1]}]"


def _job_root(spark: SparkSession, name: str, source_dir: str) -> str:
    """Folder with the job's progress on this source, where the next call goes on."""
    source = table_path(source_dir, model.FEED)
    home = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stellate-streams/{name}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"
    return progress_folder(spark, home, source)


def stream_enrollment_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the whole feed into a stored raw table, one row per record."""
    tune_for_warehouse(spark)
    root = _job_root(spark, "raw_feed", source_dir)
    return ingest_feed(spark, _feed_glob(source_dir), f"{root}/table", f"{root}/checkpoint")


def streaming_daily_enrollments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tune_for_warehouse(spark)
    return daily_enrollments(spark, _feed_glob(source_dir), _job_root(spark, "daily_enrollments", source_dir))


def streaming_course_running_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tune_for_warehouse(spark)
    return course_running_totals(spark, _feed_glob(source_dir), _job_root(spark, "course_totals", source_dir))


def incremental_fact_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the whole feed into a table keyed by enrollment id."""
    tune_for_warehouse(spark)
    feed = spark.read.parquet(table_path(source_dir, model.FEED))
    return incremental_upsert(spark, feed, _job_root(spark, "enrollment_upsert", source_dir))


# Reference SQL (DuckDB) for the final state of the stream jobs after the whole
# feed, over the source tables as views.

STREAM_ENROLLMENT_FEED_SQL = """
SELECT DISTINCT ON (load_seq) enrollment_id, student_id, course_id, instructor_id, enrollment_date, semester, grade,
       received_at, load_seq
FROM enrollments
"""

STREAMING_COURSE_RUNNING_TOTALS_SQL = """
SELECT course_id, CAST(count(*) AS BIGINT) AS records, max(received_at) AS last_received_at
FROM (SELECT DISTINCT ON (load_seq) * FROM enrollments) GROUP BY course_id
"""

STREAMING_DAILY_ENROLLMENTS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (load_seq) load_seq, enrollment_date FROM enrollments
  WHERE enrollment_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'),
m AS (
  SELECT *, max(enrollment_date) OVER (ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM v)
SELECT enrollment_date, CAST(count(*) AS BIGINT) AS records FROM m
WHERE newest IS NULL OR enrollment_date >= newest - INTERVAL 7 DAY
GROUP BY enrollment_date
"""

INCREMENTAL_FACT_UPSERT_SQL = """
SELECT enrollment_id, student_id, course_id, instructor_id, enrollment_date, semester, grade, received_at, load_seq
FROM (SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY received_at DESC, load_seq DESC) AS rn
      FROM enrollments WHERE enrollment_id IS NOT NULL)
WHERE rn = 1
"""
