"""Where a job keeps its progress on a source, and which numbered records it has applied."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators.keyed_table import read_or_empty

SEEN_FILES = "state string, noted_at timestamp, path string, length long, modified long"


def progress_folder(spark: SparkSession, home: str, source: str) -> str:
    """The folder under ``home`` with the progress made on the files of ``source``.

    It stays the same while files are only added. Where a file noted there has
    changed or gone, the progress no longer holds, and a new, empty folder begins.
    """
    files = spark.read.format("binaryFile").load(source).select(
        "path", "length", F.unix_micros(F.col("modificationTime")).alias("modified")
    )
    notes = read_or_empty(spark, f"{home}/files", SEEN_FILES, "json")
    last = notes.orderBy(F.desc("noted_at")).select("state").first()
    same = ["path", "length", "modified"]
    if last is not None:
        known = notes.where(F.col("state") == last["state"])
        if not known.join(files, same, "left_anti").isEmpty():
            last = None
        else:
            files = files.join(known, same, "left_anti")
    state = last["state"] if last is not None else uuid.uuid4().hex[:12]
    if last is None or not files.isEmpty():
        files.select(F.lit(state).alias("state"), F.current_timestamp().alias("noted_at"), *same).write.mode("append").json(f"{home}/files")
    return f"{home}/{state}"


# Ranges that are kept at most. Records of shorter ones are applied again, which changes nothing.
MAX_RANGES = 500
_BLOCK = 1 << 20


def longest_ranges(records: DataFrame, number: str, limit: int = MAX_RANGES) -> list[tuple[int, int]]:
    """The longest ranges of consecutive values of ``number``, NULL left out.

    Where numbers have gaps, ranges are found within blocks of numbers, then those that
    meet at the edge of a block are joined, so no task sorts all numbers.
    """
    n = F.col(number)
    whole = records.agg(F.min(n), F.max(n), F.count_distinct(n)).first()
    if whole[2] == 0:
        return []
    if whole[1] - whole[0] + 1 == whole[2]:
        return [(whole[0], whole[1])]
    block = Window.partitionBy(F.floor(n / _BLOCK)).orderBy(n)
    runs = (
        records.where(n.isNotNull()).select(number).distinct()
        .select(n, F.floor(n / _BLOCK).alias("_block"), (n - F.row_number().over(block)).alias("_run"))
        .groupBy("_block", "_run").agg(F.min(n).alias("low"), F.max(n).alias("high"))
    )
    group = Window.partitionBy(F.floor(F.col("_block") / 4096)).orderBy("low")
    starts = F.coalesce(F.col("low") > F.lag("high").over(group) + 1, F.lit(True)).cast("int")
    joined = (
        runs.withColumn("_starts", starts).withColumn("_range", F.sum("_starts").over(group))
        .groupBy(F.floor(F.col("_block") / 4096), "_range").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    return [(r["low"], r["high"]) for r in joined.orderBy(F.col("low") - F.col("high")).limit(limit).select("low", "high").collect()]


def join_ranges(ranges: list[tuple[int, int]], limit: int = MAX_RANGES) -> list[tuple[int, int]]:
    """Ranges with those that touch or overlap made one, the longest ``limit`` of them in order."""
    joined: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if joined and low <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(high, joined[-1][1]))
        else:
            joined.append((low, high))
    return sorted(sorted(joined, key=lambda r: r[0] - r[1])[:limit])


def outside(ranges: list[tuple[int, int]], number: str) -> Column:
    """Whether ``number`` is NULL or in none of the ``ranges``, as comparisons that the scan can skip files by."""
    n = F.col(number)
    found = n.isNull()
    low = None
    for start, end in sorted(ranges):
        gap = n < start if low is None else (n > low) & (n < start)
        found, low = found | gap, end
    return found | (n > low) if low is not None else F.lit(True)
