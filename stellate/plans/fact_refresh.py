"""Keeping the stored fact up to date without rebuilding it.

A fact row depends on its feed record and on the current version of its student,
course and instructor. So a run binds only new records again, and those whose ids got
a new version or whose course rows changed. The fact is stored by month: rows are
added to a month as new files, a month that loses rows is written again without them,
and all others keep their files. After a run that changed many versions, binding the
whole feed again is less work; both ways give the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate import model
from stellate.operators.facts import with_row_keys

MONTH = "month"
#: Share of a dimension's open versions that may be new before a rebuild is cheaper.
FEW_CHANGES = 0.1


@dataclass
class StoredFact:
    """Folders that make up the fact, its number of rows and its highest key."""

    paths: list[str]
    rows: int
    max_key: int


def few_changes(counts: Mapping[str, int]) -> bool:
    """Whether a run's row counts say that most facts keep their keys."""
    return all(counts[f"{d.table}.opened"] <= FEW_CHANGES * counts[f"{d.table}.current_rows"] for d in model.TYPE2)


def changed_courses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of courses whose key or credits differ between two course lookups, copies included."""
    sides = before.select("*", F.lit(-1).alias("n")).unionByName(after.select("*", F.lit(1).alias("n")))
    return sides.groupBy("course_id", "course_sk", "credits").agg(F.sum("n").alias("n")).where("n != 0").select("course_id").distinct()


def having(rows: DataFrame, changed: Mapping[str, DataFrame], also: str = "false") -> DataFrame:
    """Adds ``touched``: whether any column of ``changed`` holds one of its distinct values, or ``also`` holds."""
    found = F.expr(also)
    for column, values in changed.items():
        rows = rows.join(values.select(column, F.lit(True).alias(f"_{column}")), column, "left")
        found = found | F.col(f"_{column}").isNotNull()
    return rows.withColumn("touched", found).drop(*(f"_{c}" for c in changed))


def write_months(fact: DataFrame, folder: str, first_key: int | None) -> tuple[list[str], int, int]:
    """Writes fact rows by month; their folders, number and highest key. Rows get new keys above ``first_key`` if it is given."""
    rows = fact.withColumn(MONTH, F.floor(F.col("date_sk") / 100).cast("int")).hint("rebalance", MONTH)
    if first_key is not None:
        rows = with_row_keys(rows, "enrollment_sk").withColumn("enrollment_sk", F.col("enrollment_sk") + first_key)
    rows.select(*model.FACT_COLUMNS, MONTH).write.partitionBy(MONTH).parquet(folder)
    # one row per month
    stored = fact.sparkSession.read.schema(f"enrollment_sk long, {MONTH} int").parquet(folder)
    months = stored.groupBy(MONTH).agg(F.count(F.lit(1)), F.max("enrollment_sk")).collect()
    return [f"{folder}/{MONTH}={m}" for m, _, _ in sorted(months)], sum(n for _, n, _ in months), max((k for _, _, k in months), default=0)


def refresh_fact(
    stored: StoredFact,
    read: Callable[[list[str]], DataFrame],
    feed: DataFrame,
    bind: Callable[[DataFrame], DataFrame],
    since: dt.date,
    changed_ids: Mapping[str, DataFrame],
    old_keys: Mapping[str, DataFrame],
    folder: str,
) -> StoredFact:
    """The fact after the records received from ``since`` on and the changes of its dimensions.

    ``changed_ids`` holds the feed's ids that bind differently now, ``old_keys`` the
    fact's keys that they had. ``bind`` turns feed records into fact rows and ``read``
    reads stored ones. Kept rows keep their keys.
    """
    cutoff = f"received_at >= timestamp'{since.isoformat()} 00:00:00 UTC'"
    added, more, max_key = write_months(bind(having(feed, changed_ids, also=cutoff).where("touched").drop("touched")), f"{folder}/added", stored.max_key)

    marked = having(read(stored.paths), old_keys).withColumn(MONTH, F.floor(F.col("date_sk") / 100).cast("int"))
    lost = {r[MONTH]: r["count"] for r in marked.where("touched").groupBy(MONTH).count().collect()}
    smaller = {p for p in stored.paths if int(p.rpartition("=")[2]) in lost}
    kept: list[str] = []
    if smaller:
        kept = write_months(having(read(sorted(smaller)), old_keys).where("not touched").drop("touched"), f"{folder}/kept", None)[0]
    return StoredFact([p for p in stored.paths if p not in smaller] + kept + added, stored.rows - sum(lost.values()) + more, max(max_key, stored.max_key))
