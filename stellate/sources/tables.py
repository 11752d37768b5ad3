"""Reading the source extracts: dimension snapshots and the enrollment feed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate import model


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table stored as Parquet under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def snapshot(snapshots: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows of one snapshot date, without the date column."""
    return snapshots.where(F.col("snapshot_date") == F.lit(run_date)).drop("snapshot_date")


def feed_before(feed: DataFrame, run_date: dt.date) -> DataFrame:
    """Feed records received before ``run_date`` 00:00 UTC."""
    cutoff = F.lit(dt.datetime.combine(run_date, dt.time()).isoformat() + "Z").cast("timestamp")
    return feed.where(F.col("received_at") < cutoff)


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per ``load_seq``: a record delivered twice counts once.

    Rows that share a ``load_seq`` are identical copies, so keeping any one of
    them is exact; the de-duplication is a partial aggregate on the map side.
    """
    return feed.dropDuplicates(["load_seq"])


def run_dates(spark: SparkSession, source_dir: str) -> list[dt.date]:
    """Snapshot dates of the dimension extracts, ascending.

    The list has one entry per load run, so it is small by construction.
    """
    dates = None
    for dim in model.DIMENSIONS:
        d = read_table(spark, source_dir, dim.source).select("snapshot_date").distinct()
        dates = d if dates is None else dates.union(d)
    return sorted(r[0] for r in dates.distinct().collect())
