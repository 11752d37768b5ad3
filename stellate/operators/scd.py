"""Slowly changing dimensions as DataFrame transformations.

Type 2 state is split in two: the *open* versions (one per natural key,
rewritten by each run) and the *closed* versions (appended by the run that
closes them and never changed again). A run only joins the open versions with
the snapshot, so its cost follows the number of keys, not the length of the
history.

Rules:

* A snapshot is reduced to its distinct rows first; exact repeats collapse.
* Tracked columns compare as text with NULL equal to ''; case and blanks
  count, so NULL credits differ from 0. Carried columns (``dob``) are stored
  but never compared.
* A key with an open version whose snapshot rows all match it is unchanged.
  Otherwise the open version closes (expiry = run date) and every distinct row
  of the key opens a version. A key without an open version opens one per row.
* Keys absent from the snapshot are left alone.
* A NULL key, or a key that would end with two open versions, fails the run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.measures import all_same_text
from stellate.model import Dimension
from stellate.operators.keys import assign_keys, assign_keys_counted
from stellate.session import ensure_checkpoint_dir

AUDIT = ("is_active", "created_at", "updated_at")
VERSION = ("effective_date", "expiry_date", "is_current")


class LoadConflict(RuntimeError):
    """A snapshot cannot be merged; the run must not publish."""


def type2_columns(dim: Dimension) -> list[str]:
    return [dim.surrogate, *dim.attributes, *VERSION, *AUDIT]


def type1_columns(dim: Dimension) -> list[str]:
    return [dim.surrogate, *dim.attributes, *AUDIT]


def distinct_snapshot(rows: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct source rows of one snapshot, typed as the dimension declares."""
    return rows.select([F.col(c).cast(t).alias(c) for c, t in dim.types.items()]).distinct()


def classify_changes(open_versions: DataFrame, snapshot_rows: DataFrame, dim: Dimension) -> DataFrame:
    """Per snapshot key: ``change_type`` new / changed / unchanged and ``rows``.

    ``snapshot_rows`` must already be distinct; NULL keys are left out.
    ``rows`` is the number of distinct rows of the key in the snapshot.
    """
    k = dim.natural
    o = open_versions.select(
        F.col(k), F.lit(True).alias("_open"), *[F.col(c).alias(f"_o_{c}") for c in dim.tracked]
    )
    s = snapshot_rows.where(F.col(k).isNotNull()).select(k, *dim.tracked)
    same = all_same_text([(F.col(c), F.col(f"_o_{c}")) for c in dim.tracked])
    per_key = (
        s.join(o, k, "left")
        .groupBy(k)
        .agg(
            F.max(F.col("_open").isNotNull()).alias("_has_open"),
            F.max(F.col("_open").isNotNull() & ~same).alias("_differs"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    change = (
        F.when(~F.col("_has_open"), F.lit("new"))
        .when(F.col("_differs"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return per_key.select(k, change.alias("change_type"), "rows")


# Column telling open rows from rows closed by a run in :attr:`Type2Step.rows`.
STATE = "version_state"


@dataclass
class Type2Step:
    """Result of merging one snapshot into a Type 2 dimension.

    ``rows`` holds every row the run writes: the open versions after the run
    (``version_state = 'open'``) and the versions it closes (``'closed'``), so
    both can be written by one job, for example partitioned by that column.
    """

    rows: DataFrame
    opened_count: int

    @property
    def open(self) -> DataFrame:
        """Open versions after the run."""
        return self.rows.where(F.col(STATE) == "open").drop(STATE)

    @property
    def closed(self) -> DataFrame:
        """Versions closed by the run."""
        return self.rows.where(F.col(STATE) == "closed").drop(STATE)


def opening_rows(open_versions: DataFrame, snapshot_rows: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct snapshot rows that open a version, plus the rows of NULL keys.

    Columns: the dimension's attributes, ``_change`` ('new', 'changed' or
    'null_key') and ``_rows`` (distinct snapshot rows of the key). The
    snapshot is hash-partitioned on the natural key once: the de-duplication,
    the join with the open versions and the per-key window all reuse that
    partitioning, so only the open versions are shuffled besides.
    """
    k = dim.natural
    snap = snapshot_rows.select([F.col(c).cast(t).alias(c) for c, t in dim.types.items()])
    snap = snap.repartition(F.col(k)).distinct()
    o = open_versions.select(
        F.col(k), F.lit(True).alias("_open"), *[F.col(c).alias(f"_o_{c}") for c in dim.tracked]
    )
    same = all_same_text([(F.col(c), F.col(f"_o_{c}")) for c in dim.tracked])
    per_key = Window.partitionBy(k)
    tagged = snap.join(o, k, "left").select(
        *[F.col(c) for c in dim.attributes],
        F.max(F.col("_open").isNotNull()).over(per_key).alias("_has_open"),
        F.max(F.col("_open").isNotNull() & ~same).over(per_key).alias("_differs"),
        F.count(F.lit(1)).over(per_key).alias("_rows"),
    )
    change = (
        F.when(F.col(k).isNull(), F.lit("null_key"))
        .when(~F.col("_has_open"), F.lit("new"))
        .when(F.col("_differs"), F.lit("changed"))
    )
    return tagged.select(*[F.col(c) for c in dim.attributes], change.alias("_change"), "_rows").where(
        F.col("_change").isNotNull()
    )


def scd2_merge(
    open_versions: DataFrame,
    snapshot_rows: DataFrame,
    dim: Dimension,
    run_date: dt.date,
    run_ts: dt.datetime,
    max_key: int,
    broadcast_limit: int = 2_000_000,
) -> Type2Step:
    """Merge one snapshot into the open versions of a Type 2 dimension.

    Raises :class:`LoadConflict` on a NULL key or a key that would get two
    open versions. New surrogate keys continue from ``max_key``, in natural-key
    order.

    The opening rows are computed once and checkpointed (they are usually a
    small share of the snapshot); the conflict check, the key numbering and
    the final rows all read that checkpoint. The keys that close are
    broadcast to the open versions when there are at most ``broadcast_limit``
    of them, otherwise joined by a shuffle.
    """
    k = dim.natural
    ensure_checkpoint_dir(open_versions.sparkSession)
    opening = opening_rows(open_versions, snapshot_rows, dim).checkpoint(eager=True)
    problems = (
        opening.where((F.col("_change") == "null_key") | (F.col("_rows") > 1))
        .select(
            F.when(F.col("_change") == "null_key", F.lit("null key"))
            .otherwise(F.lit("two open versions"))
            .alias("problem"),
            F.col(k).alias("key"),
        )
        .limit(5)
        .collect()
    )
    if problems:
        detail = ", ".join(f"{p['problem']} {p['key']!r}" for p in problems)
        raise LoadConflict(f"{dim.table} on {run_date}: {detail}")

    ts = F.lit(run_ts).cast("timestamp_ntz")
    keyed, opened_count = assign_keys_counted(opening, [k], dim.surrogate, start=max_key)
    opened = keyed.select(
        F.col(dim.surrogate),
        *[F.col(c) for c in dim.attributes],
        F.lit(run_date).alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"),
        F.lit(True).alias("is_current"),
        F.lit(True).alias("is_active"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
        F.lit("open").alias(STATE),
    )
    closing = opening.where(F.col("_change") == "changed").select(k, F.lit(True).alias("_close"))
    if opened_count <= broadcast_limit:
        closing = F.broadcast(closing)
    close = F.coalesce(F.col("_close"), F.lit(False))
    on_close = {"expiry_date": F.lit(run_date), "is_current": F.lit(False), "updated_at": ts}
    kept_or_closed = open_versions.join(closing, k, "left").select(
        *[
            F.when(close, on_close[c]).otherwise(F.col(c)).alias(c) if c in on_close else F.col(c)
            for c in type2_columns(dim)
        ],
        F.when(close, F.lit("closed")).otherwise(F.lit("open")).alias(STATE),
    )
    return Type2Step(
        rows=kept_or_closed.unionByName(opened.select(*type2_columns(dim), STATE)),
        opened_count=opened_count,
    )


def scd1_merge(
    current: DataFrame,
    snapshot_rows: DataFrame,
    dim: Dimension,
    run_ts: dt.datetime,
    max_key: int,
) -> DataFrame:
    """Type 1 upsert: insert unseen keys, overwrite changed attributes in place.

    Comparison is plain equality, so a NULL attribute never counts as a change
    for a stored key. A new key with a NULL attribute, a NULL key or two
    differing rows for a new key fails the run. When a stored key has several
    differing rows in one snapshot the greatest value wins, so reruns agree.
    """
    k = dim.natural
    snap = distinct_snapshot(snapshot_rows, dim)
    attrs = [c for c in dim.attributes if c != k]
    stored = current.select(k).withColumn("_stored", F.lit(True))
    tagged = snap.join(stored, k, "left")
    new_rows = tagged.where(F.col("_stored").isNull()).drop("_stored")
    null_attr = F.lit(False)
    for c in attrs:
        null_attr = null_attr | F.col(c).isNull()
    per_new = new_rows.groupBy(k).agg(F.count(F.lit(1)).alias("rows"), F.max(null_attr).alias("null_attr"))
    problems = (
        snap.where(F.col(k).isNull())
        .select(F.lit("null key").alias("problem"), F.lit(None).cast("string").alias("key"))
        .union(per_new.where(F.col("rows") > 1).select(F.lit("differing rows for a new key"), F.col(k)))
        .union(per_new.where(F.col("null_attr")).select(F.lit("NULL attribute for a new key"), F.col(k)))
        .limit(5)
        .collect()
    )
    if problems:
        detail = ", ".join(f"{p['problem']} {p['key']!r}" for p in problems)
        raise LoadConflict(f"{dim.table}: {detail}")

    ts = F.lit(run_ts).cast("timestamp_ntz")
    updates = (
        tagged.where(F.col("_stored"))
        .groupBy(k)
        .agg(*[F.max(c).alias(f"_n_{c}") for c in attrs])
    )
    merged = current.join(updates, k, "left")
    changed: Column = F.lit(False)
    for c in attrs:
        changed = changed | (F.col(f"_n_{c}").isNotNull() & (F.col(f"_n_{c}") != F.col(c)))
    merged = merged.select(
        F.col(dim.surrogate),
        F.col(k),
        *[
            F.when(F.col(f"_n_{c}").isNotNull() & (F.col(f"_n_{c}") != F.col(c)), F.col(f"_n_{c}"))
            .otherwise(F.col(c))
            .alias(c)
            for c in attrs
        ],
        F.col("is_active"),
        F.col("created_at"),
        F.when(changed, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    inserted = assign_keys(new_rows, [k], dim.surrogate, start=max_key).select(
        F.col(dim.surrogate),
        F.col(k),
        *[F.col(c) for c in attrs],
        F.lit(True).alias("is_active"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )
    return merged.unionByName(inserted)


def current_versions(versions: DataFrame) -> DataFrame:
    """Open versions of a Type 2 dimension."""
    return versions.where(F.col("is_current"))


def versions_as_of(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Versions valid on ``as_of``: effective on or before it, not yet expired."""
    d = F.lit(as_of)
    return versions.where(
        (F.col("effective_date") <= d) & (F.col("expiry_date").isNull() | (F.col("expiry_date") > d))
    )


def version_history(versions: DataFrame, dim: Dimension, ids: DataFrame) -> DataFrame:
    """All versions of the natural keys in ``ids`` (one column named as the key), oldest first."""
    k = dim.natural
    return versions.join(ids.select(k).distinct(), k, "left_semi").orderBy(
        F.col(k).asc_nulls_last(), F.col("effective_date").asc_nulls_last()
    )


def change_log(versions: DataFrame, dim: Dimension) -> DataFrame:
    """One row per non-first version: the tracked columns that differ from the previous version.

    The window is partitioned by natural key, so each task sees the versions
    of its own keys only.
    """
    k = dim.natural
    w = Window.partitionBy(k).orderBy(F.col("effective_date"), F.col(dim.surrogate))
    prev = versions.select(
        k,
        "effective_date",
        F.row_number().over(w).alias("_n"),
        *[F.col(c) for c in dim.tracked],
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in dim.tracked],
    )
    names = F.array(
        *[
            F.when(~all_same_text([(F.col(c), F.col(f"_p_{c}"))]), F.lit(c))
            for c in dim.tracked
        ]
    )
    return prev.where(F.col("_n") > 1).select(
        F.col(k),
        F.col("effective_date").alias("change_date"),
        F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"),
    )
