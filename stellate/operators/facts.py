"""Fact loading: natural keys to surrogate keys, date keys and denormalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.dates import date_key

# Lookup tables up to this many rows are broadcast to the fact; larger ones are
# left to the planner (sort-merge join, with adaptive skew handling).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``rows`` (a known row count) is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def course_lookup(open_courses: DataFrame, course_rows: DataFrame) -> DataFrame:
    """Current course key with the credits of every row of the run's course snapshot.

    The snapshot is not de-duplicated: a course listed twice yields two lookup
    rows (and so two fact rows per enrollment); a course missing from it yields
    none.
    """
    return open_courses.select("course_id", "course_sk").join(
        course_rows.select("course_id", F.col("credits").cast("int").alias("credits")), "course_id"
    )


def bind_fact(
    staged: DataFrame,
    open_students: DataFrame,
    open_instructors: DataFrame,
    courses: DataFrame,
    calendar: DataFrame,
    run_ts: dt.datetime,
    *,
    instructors_rows: int,
    courses_rows: int,
) -> DataFrame:
    """Fact rows of staged enrollments bound to the current dimension keys.

    Inner joins: a NULL or unmatched id or a date outside the calendar drops
    the row. The small lookups (calendar, courses, instructors) join first, on
    the map side, so only matching rows reach the shuffle with the students.
    """
    cal = F.broadcast(calendar.select(F.col("date").alias("enrollment_date"), "date_sk"))
    instr = broadcast_if_small(open_instructors.select("instructor_id", "instructor_sk"), instructors_rows)
    crs = broadcast_if_small(courses, courses_rows)
    stud = open_students.select("student_id", "student_sk")
    return (
        staged.select(
            "enrollment_id", "student_id", "course_id", "instructor_id", "enrollment_date", "semester", "grade"
        )
        .join(cal, "enrollment_date")
        .join(crs, "course_id")
        .join(instr, "instructor_id")
        .join(stud, "student_id")
        .select(
            "enrollment_id",
            "student_sk",
            "course_sk",
            "instructor_sk",
            "date_sk",
            "enrollment_date",
            "semester",
            "grade",
            "credits",
            F.lit(run_ts).cast("timestamp_ntz").alias("created_at"),
        )
    )


def with_row_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct long keys for a table written in one job.

    The value encodes the task's partition and the row's position in it, so
    keys are unique without a sort or a shuffle. The keys are fixed when the
    table is written and are only meaningful within that written table.
    """
    return df.select((F.monotonically_increasing_id() + 1).alias(key), *df.columns)


def unmatched_reasons(
    staged: DataFrame,
    open_students: DataFrame,
    open_courses: DataFrame,
    open_instructors: DataFrame,
    course_rows: DataFrame,
    calendar_start: dt.date,
    calendar_end: dt.date,
) -> DataFrame:
    """Staged rows that bind to no fact row, with the first reason that applies."""

    def flag(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.select(col).distinct().withColumn(name, F.lit(True))

    d = F.col("enrollment_date")
    tagged = (
        staged.join(flag(open_students, "student_id", "_s"), "student_id", "left")
        .join(flag(open_courses, "course_id", "_c"), "course_id", "left")
        .join(flag(open_instructors, "instructor_id", "_i"), "instructor_id", "left")
        .join(flag(course_rows, "course_id", "_r"), "course_id", "left")
    )
    reason = (
        F.when(F.col("_s").isNull(), "student")
        .when(F.col("_c").isNull(), "course")
        .when(F.col("_i").isNull(), "instructor")
        .when(d.isNull() | (d < F.lit(calendar_start)) | (d > F.lit(calendar_end)), "date")
        .when(F.col("_r").isNull(), "course_snapshot")
    )
    return tagged.select("load_seq", "enrollment_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def backfill_date_key(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``date_sk`` from the calendar day equal to ``enrollment_date``.

    Raises ValueError when a row finds no calendar day, so nothing is written.
    """
    cal = F.broadcast(calendar.select(F.col("date").alias("_d"), F.col("date_sk").alias("_sk")))
    joined = fact.join(cal, fact["enrollment_date"] == cal["_d"], "left")
    missing = joined.where(F.col("_sk").isNull()).limit(1).count()
    if missing:
        raise ValueError("date_sk would be NULL: an enrollment_date is NULL or outside the calendar")
    cols = [c for c in fact.columns if c != "date_sk"]
    out = joined.withColumn("date_sk", F.col("_sk").cast("int")).drop("_d", "_sk")
    order = [
        "enrollment_sk", "enrollment_id", "student_sk", "course_sk", "instructor_sk", "date_sk",
        "enrollment_date", "semester", "grade", "credits", "created_at",
    ]
    return out.select([c for c in order if c in cols or c == "date_sk"])


def point_in_time_bind(rows: DataFrame, versions: DataFrame, key: str, date_col: str) -> DataFrame:
    """Join each row to the version of its ``key`` valid on ``date_col``.

    Validity is ``effective_date <= date < expiry_date`` (open end while NULL);
    the first version of each key also covers every earlier date. The join is
    an equi-join on the key with a range condition, so each row meets only the
    few versions of its own key.
    """
    w = Window.partitionBy(key).orderBy(F.col("effective_date"))
    v = versions.select(
        "*",
        F.when(F.row_number().over(w) == 1, F.lit(None).cast("date"))
        .otherwise(F.col("effective_date"))
        .alias("_from"),
    ).alias("v")
    r = rows.alias("r")
    d = F.col(f"r.{date_col}")
    cond = (
        (F.col(f"r.{key}") == F.col(f"v.{key}"))
        & (F.col("v._from").isNull() | (F.col("v._from") <= d))
        & (F.col("v.expiry_date").isNull() | (d < F.col("v.expiry_date")))
    )
    return r.where(d.isNotNull()).join(v, cond, "inner")


def denormalize(
    fact: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    instructors: DataFrame,
    calendar: DataFrame,
    *,
    courses_rows: int,
    instructors_rows: int,
) -> DataFrame:
    """The wide enrollment view: each fact row with the exact versions it references."""
    s = students.select(
        "student_sk", "student_id", "first_name", "last_name", "gender",
        F.col("department_id").alias("student_department_id"),
    )
    c = broadcast_if_small(
        courses.select("course_sk", "course_id", "course_name", F.col("credits").alias("course_credits")),
        courses_rows,
    )
    i = broadcast_if_small(instructors.select("instructor_sk", "instructor_id", "instructor_name"), instructors_rows)
    cal = F.broadcast(
        calendar.select(
            "date_sk",
            F.col("year").alias("enrollment_year"),
            F.col("month").alias("enrollment_month"),
            F.col("quarter").alias("enrollment_quarter"),
            F.col("day_name").alias("enrollment_day"),
            "is_weekend",
            F.col("month_name").alias("enrollment_month_name"),
        )
    )
    return (
        fact.join(cal, "date_sk")
        .join(c, "course_sk")
        .join(i, "instructor_sk")
        .join(s, "student_sk")
        .select(
            "enrollment_sk", "enrollment_id", "student_id", "first_name", "last_name", "gender",
            "student_department_id", "course_id", "course_name", "course_credits", "instructor_id",
            "instructor_name", "date_sk", "enrollment_date", "enrollment_year", "enrollment_month",
            "enrollment_quarter", "enrollment_day", "is_weekend", "enrollment_month_name", "semester",
            "grade", F.col("credits").alias("enrollment_credits"), "created_at",
        )
    )


__all__ = [
    "backfill_date_key",
    "bind_fact",
    "broadcast_if_small",
    "course_lookup",
    "date_key",
    "denormalize",
    "point_in_time_bind",
    "unmatched_reasons",
    "with_row_keys",
]
