"""Profiles and comparisons of the source snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate import model
from stellate.functions.measures import text_or_empty


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, distinct non-NULL values and empty strings.

    Each column is grouped by its values on its own, so a task holds the values of one
    column and their counts, never those of all columns at once.
    """
    out = None
    for name, df in tables.items():
        for field in df.schema.fields:
            value, n = F.col("_value"), F.col("_n")
            empty = value == F.lit("") if isinstance(field.dataType, T.StringType) else F.lit(False)
            values = df.select(F.col(field.name).alias("_value")).groupBy("_value").agg(F.count(F.lit(1)).alias("_n"))

            def rows(counted, n=n):
                return F.coalesce(F.sum(F.when(counted, n)), F.lit(0)).cast("long")

            row = values.agg(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                rows(F.lit(True)).alias("row_count"),
                rows(value.isNull()).alias("null_count"),
                F.count(value).alias("distinct_count"),
                rows(empty).alias("empty_count"),
            )
            out = row if out is None else out.unionByName(row)
    return out


def snapshot_key_conflicts(snapshots: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys listed more than once in one snapshot, with how many of the rows differ."""
    cols = [c for c in snapshots.columns if c != "snapshot_date"]
    return (
        snapshots.groupBy("snapshot_date", key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.to_json(F.struct(*[F.col(c) for c in cols]))).alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            "snapshot_date",
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
    )


def snapshot_diff(snapshots: DataFrame, dim: model.Dimension, run_dates: Sequence[dt.date]) -> DataFrame:
    """Keys added, removed, changed and unchanged between consecutive snapshot dates.

    A key's value set is its distinct tracked tuples (as text, NULL read as
    ''). Tuples of each date are matched with the tuples of the date before
    (shifted forward by one run) in a full outer join on (key, date, tuple);
    a key is unchanged when every tuple found a partner, so no set is ever
    gathered into one row.
    """
    dates = sorted(run_dates)
    nxt = {dates[i]: dates[i + 1] for i in range(len(dates) - 1)}
    if not nxt:
        return snapshots.sparkSession.createDataFrame(
            [], "entity string, snapshot_date date, added bigint, removed bigint, changed bigint, unchanged bigint"
        )
    shift = None
    for d, n in nxt.items():
        cond = F.col("snapshot_date") == F.lit(d)
        shift = F.when(cond, F.lit(n)) if shift is None else shift.when(cond, F.lit(n))
    k = dim.natural
    values = F.to_json(F.array(*[text_or_empty(F.col(c)) for c in dim.tracked]))
    tuples = snapshots.where(F.col(k).isNotNull()).select(k, "snapshot_date", values.alias("_v")).distinct()
    cur = tuples.select(k, F.col("snapshot_date").alias("d"), "_v", F.lit(True).alias("_now"))
    prev = tuples.select(k, shift.alias("d"), "_v", F.lit(True).alias("_before")).where(F.col("d").isNotNull())
    per_key = (
        cur.where(F.col("d").isin(list(nxt.values())))
        .join(prev, [k, "d", "_v"], "full_outer")
        .groupBy(k, "d")
        .agg(
            F.max(F.col("_now").isNotNull()).alias("in_now"),
            F.max(F.col("_before").isNotNull()).alias("in_before"),
            F.max(F.col("_now").isNull() | F.col("_before").isNull()).alias("unmatched"),
        )
    )
    both = F.col("in_now") & F.col("in_before")
    return per_key.groupBy(F.col("d").alias("snapshot_date")).agg(
        F.count_if(~F.col("in_before")).cast("long").alias("added"),
        F.count_if(~F.col("in_now")).cast("long").alias("removed"),
        F.count_if(both & F.col("unmatched")).cast("long").alias("changed"),
        F.count_if(both & ~F.col("unmatched")).cast("long").alias("unchanged"),
    ).select(F.lit(dim.source).alias("entity"), "snapshot_date", "added", "removed", "changed", "unchanged")


def presence(snapshots: DataFrame, key: str, last_date: dt.date) -> DataFrame:
    """Per key: listed in the last snapshot (active) and the latest snapshot listing it."""
    return (
        snapshots.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("snapshot_date").alias("last_seen"))
        .select(key, (F.col("last_seen") == F.lit(last_date)).alias("is_active"), "last_seen")
    )


def mark_inactive(open_versions: DataFrame, snapshot_keys: DataFrame, key: str) -> DataFrame:
    """Set ``is_active`` on open versions: true when the key is listed in the snapshot."""
    listed = snapshot_keys.select(key).distinct().withColumn("_listed", F.lit(True))
    return (
        open_versions.drop("is_active")
        .join(listed, key, "left")
        .withColumn("is_active", F.coalesce(F.col("_listed"), F.lit(False)))
        .drop("_listed")
    )


# Reference SQL (DuckDB) for the snapshot key conflicts, over the source tables as views.
SNAPSHOT_KEY_CONFLICTS_SQL = """
SELECT 'departments' AS table_name, snapshot_date, department_id AS key_value,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (department_id, department_name)) AS BIGINT) AS distinct_rows
FROM departments GROUP BY snapshot_date, department_id HAVING count(*) > 1
UNION ALL
SELECT 'courses', snapshot_date, course_id, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (course_id, course_name, credits, department_id)) AS BIGINT)
FROM courses GROUP BY snapshot_date, course_id HAVING count(*) > 1
UNION ALL
SELECT 'instructors', snapshot_date, instructor_id, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (instructor_id, instructor_name, department_id)) AS BIGINT)
FROM instructors GROUP BY snapshot_date, instructor_id HAVING count(*) > 1
UNION ALL
SELECT 'students', snapshot_date, student_id, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (student_id, first_name, last_name, gender, dob, email, department_id)) AS BIGINT)
FROM students GROUP BY snapshot_date, student_id HAVING count(*) > 1
"""


__all__ = ["column_profile", "mark_inactive", "presence", "snapshot_diff", "snapshot_key_conflicts"]

# Reference SQL (DuckDB) for the presence of students in the snapshots.
MARK_ABSENT_INACTIVE_SQL = """
WITH last_run AS (SELECT max(snapshot_date) AS d FROM (
  SELECT snapshot_date FROM departments UNION ALL SELECT snapshot_date FROM courses
  UNION ALL SELECT snapshot_date FROM instructors UNION ALL SELECT snapshot_date FROM students))
SELECT student_id, max(snapshot_date) = (SELECT d FROM last_run) AS is_active, max(snapshot_date) AS last_seen
FROM students WHERE student_id IS NOT NULL GROUP BY student_id
"""



def _tracked_set_sql(dim: model.Dimension) -> str:
    text = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in dim.tracked)
    return (
        f"SELECT '{dim.source}' AS entity, {dim.natural} AS k, snapshot_date AS d, "
        f"list_sort(list(DISTINCT concat_ws(chr(31), {text}))) AS tset "
        f"FROM {dim.source} WHERE {dim.natural} IS NOT NULL GROUP BY ALL"
    )


# Reference SQL (DuckDB) for the snapshot comparison: each key's set of
# tracked tuples on a date, paired with its set on the previous date of the
# same table by a full join.
SNAPSHOT_DIFF_SQL = (
    "WITH sets AS (\n"
    + "\nUNION ALL\n".join(_tracked_set_sql(d) for d in model.DIMENSIONS)
    + "\n),\nall_dates AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{d.source}' AS entity, snapshot_date AS d FROM {d.source}" for d in model.DIMENSIONS
    )
    + """
),
dates AS (SELECT entity, d, lag(d) OVER (PARTITION BY entity ORDER BY d) AS prev_d,
                 lead(d) OVER (PARTITION BY entity ORDER BY d) AS next_d FROM all_dates),
cur AS (SELECT s.* FROM sets s JOIN dates t ON t.entity = s.entity AND t.d = s.d WHERE t.prev_d IS NOT NULL),
prev AS (SELECT s.entity, s.k, t.next_d AS d, s.tset FROM sets s JOIN dates t ON t.entity = s.entity AND t.d = s.d
         WHERE t.next_d IS NOT NULL)
SELECT coalesce(c.entity, p.entity) AS entity, coalesce(c.d, p.d) AS snapshot_date,
       CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE c.k IS NULL) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE c.k IS NOT NULL AND p.k IS NOT NULL AND c.tset <> p.tset) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE c.k IS NOT NULL AND p.k IS NOT NULL AND c.tset = p.tset) AS BIGINT) AS unchanged
FROM cur c FULL JOIN prev p ON c.entity = p.entity AND c.d = p.d AND c.k = p.k
GROUP BY ALL
"""
)

# Columns of the source tables as delivered (name, whether it holds text).
SOURCE_COLUMNS = {
    "departments": (("department_id", True), ("department_name", True), ("snapshot_date", False)),
    "courses": (
        ("course_id", True), ("course_name", True), ("credits", False), ("department_id", True),
        ("snapshot_date", False),
    ),
    "instructors": (
        ("instructor_id", True), ("instructor_name", True), ("department_id", True), ("snapshot_date", False),
    ),
    "students": (
        ("student_id", True), ("first_name", True), ("last_name", True), ("gender", True), ("dob", False),
        ("email", True), ("department_id", True), ("snapshot_date", False),
    ),
    "enrollments": (
        ("enrollment_id", True), ("student_id", True), ("course_id", True), ("instructor_id", True),
        ("enrollment_date", False), ("semester", True), ("grade", True), ("received_at", False),
        ("load_seq", False),
    ),
    "extract_lines": (("file_name", True), ("line_no", False), ("line", True), ("delivered_on", False)),
}

# Reference SQL (DuckDB) for the column profile of the source tables.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({col}) AS BIGINT) AS null_count, CAST(count(DISTINCT {col}) AS BIGINT) AS distinct_count, "
    + (f"CAST(count(*) FILTER (WHERE {col} = '') AS BIGINT)" if text else "CAST(0 AS BIGINT)")
    + f" AS empty_count FROM {table}"
    for table, cols in SOURCE_COLUMNS.items()
    for col, text in cols
)
