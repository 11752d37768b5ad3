"""Star-schema reports over a published warehouse.

Each function takes the warehouse tables (a :class:`Star`) and returns a
DataFrame; nothing is collected. Department lookups are small (one row per
department) and broadcast after a size check; the student dimension grows
with the data and is joined by a shuffle, projected to the two columns the
report needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate import model
from stellate.functions.measures import (
    GRADE_A,
    GRADE_B,
    GRADE_C,
    band_count,
    exact_avg,
    rounded_ratio,
)
from stellate.operators.facts import broadcast_if_small, denormalize, point_in_time_bind


@dataclass
class Star:
    """Warehouse tables of one published run with their known row counts."""

    tables: dict[str, DataFrame]
    counts: dict[str, int]

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def small(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """``df`` (default: the table) with a broadcast hint if the table is small."""
        df = self.tables[name] if df is None else df
        return broadcast_if_small(df, int(self.counts.get(f"{name}.rows", 1 << 62)))

    @property
    def fact(self) -> DataFrame:
        return self.tables[model.FACT_TABLE]

    def departments(self) -> DataFrame:
        d = self.tables[model.DEPARTMENTS.table].select("department_id", "department_name")
        return self.small(model.DEPARTMENTS.table, d)

    def calendar(self) -> DataFrame:
        return F.broadcast(self.tables[model.CALENDAR_TABLE])


def _summary_measures(with_courses: bool = True, with_students: bool = True) -> list[Column]:
    out = [F.count(F.lit(1)).alias("total_enrollments")]
    if with_students:
        out.append(F.count_distinct("student_sk").alias("unique_students"))
    if with_courses:
        out.append(F.count_distinct("course_sk").alias("unique_courses"))
    return out


def _bands() -> list[Column]:
    g = F.col("grade")
    return [
        band_count(g, GRADE_A).alias("grade_a_count"),
        band_count(g, GRADE_B).alias("grade_b_count"),
        band_count(g, GRADE_C).alias("grade_c_count"),
    ]


def student_department_facts(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with the department of the student version they reference."""
    fact = star.fact if fact is None else fact
    students = star.table(model.STUDENTS.table).select("student_sk", "department_id")
    return fact.join(students, "student_sk").join(star.departments(), "department_id")


def department_summary(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Totals by the student's department, largest first."""
    return (
        student_department_facts(star, fact)
        .groupBy("department_id", "department_name")
        .agg(*_summary_measures(), exact_avg(F.col("credits")).alias("avg_credits"), *_bands())
        .orderBy(F.col("total_enrollments").desc(), F.col("department_id").asc_nulls_last())
    )


def filtered_department_summary(
    star: Star,
    departments: Sequence[str] | None = None,
    semester: str | None = None,
    grade: str | None = None,
) -> DataFrame:
    """Department summary over the facts left by optional dashboard filters.

    Filters match exactly; a NULL value never matches a filter.
    """
    fact = star.fact
    if semester is not None:
        fact = fact.where(F.col("semester") == F.lit(semester))
    if grade is not None:
        fact = fact.where(F.col("grade") == F.lit(grade))
    joined = student_department_facts(star, fact)
    if departments is not None:
        joined = joined.where(F.col("department_id").isin(list(departments)))
    return (
        joined.groupBy("department_id", "department_name")
        .agg(*_summary_measures(), exact_avg(F.col("credits")).alias("avg_credits"), *_bands())
        .orderBy(F.col("total_enrollments").desc(), F.col("department_id").asc_nulls_last())
    )


def course_performance(star: Star) -> DataFrame:
    """Totals by course id, name and the course's department, largest first."""
    courses = star.small(
        model.COURSES.table,
        star.table(model.COURSES.table).select(
            "course_sk", "course_id", "course_name", F.col("department_id")
        ),
    )
    return (
        star.fact.join(courses, "course_sk")
        .join(star.departments(), "department_id")
        .groupBy("course_id", "course_name", F.col("department_id").alias("course_department_id"))
        .agg(
            F.count(F.lit(1)).alias("total_enrollments"),
            F.count_distinct("student_sk").alias("unique_students"),
            F.count_distinct("instructor_sk").alias("unique_instructors"),
            exact_avg(F.col("credits")).alias("avg_credits"),
            *_bands(),
            F.min("enrollment_date").alias("first_enrollment"),
            F.max("enrollment_date").alias("last_enrollment"),
        )
        .orderBy(F.col("total_enrollments").desc(), F.col("course_id").asc_nulls_last())
    )


def monthly_trends(star: Star) -> DataFrame:
    """Totals by calendar month, in time order."""
    cal = star.calendar().select("date_sk", "year", "month", "month_name", "quarter")
    return (
        star.fact.join(cal, "date_sk")
        .groupBy("year", "month", "month_name", "quarter")
        .agg(*_summary_measures(), exact_avg(F.col("credits")).alias("avg_credits"))
        .orderBy("year", "month")
    )


def instructor_workload(star: Star) -> DataFrame:
    """Totals by instructor id, name and the instructor's department, largest first."""
    instructors = star.small(
        model.INSTRUCTORS.table,
        star.table(model.INSTRUCTORS.table).select("instructor_sk", "instructor_id", "instructor_name", "department_id"),
    )
    return (
        star.fact.join(instructors, "instructor_sk")
        .join(star.departments(), "department_id")
        .groupBy("instructor_id", "instructor_name", F.col("department_id").alias("instructor_department_id"))
        .agg(
            F.count(F.lit(1)).alias("total_enrollments"),
            F.count_distinct("course_sk").alias("unique_courses"),
            F.count_distinct("student_sk").alias("unique_students"),
            F.min("enrollment_date").alias("first_enrollment"),
            F.max("enrollment_date").alias("last_enrollment"),
        )
        .orderBy(F.col("total_enrollments").desc(), F.col("instructor_id").asc_nulls_last())
    )


def enrollment_fact_wide(star: Star) -> DataFrame:
    """Every fact row with the student, course, instructor and calendar attributes it references."""
    return denormalize(
        star.fact,
        star.table(model.STUDENTS.table),
        star.table(model.COURSES.table),
        star.table(model.INSTRUCTORS.table),
        star.table(model.CALENDAR_TABLE),
        courses_rows=int(star.counts.get(f"{model.COURSES.table}.rows", 1 << 62)),
        instructors_rows=int(star.counts.get(f"{model.INSTRUCTORS.table}.rows", 1 << 62)),
    )


# dashboard data ------------------------------------------------------------------


def department_distribution(star: Star) -> DataFrame:
    """Enrollments per department name (labels merge namesakes)."""
    return department_summary(star).groupBy("department_name").agg(
        F.sum("total_enrollments").cast("long").alias("enrollments")
    )


def monthly_series(star: Star) -> DataFrame:
    """Enrollments per month name over all years, in month order."""
    return (
        monthly_trends(star)
        .groupBy("month", "month_name")
        .agg(F.sum("total_enrollments").cast("long").alias("enrollments"))
        .orderBy("month")
    )


def grade_distribution(star: Star) -> DataFrame:
    """Grade-band totals per department name."""
    return department_summary(star).groupBy("department_name").agg(
        F.sum("grade_a_count").cast("long").alias("grade_a"),
        F.sum("grade_b_count").cast("long").alias("grade_b"),
        F.sum("grade_c_count").cast("long").alias("grade_c"),
    )


def workload_ranking(star: Star) -> DataFrame:
    """Enrollments per instructor name, largest first."""
    return (
        instructor_workload(star)
        .groupBy("instructor_name")
        .agg(F.sum("total_enrollments").cast("long").alias("enrollments"))
        .orderBy(F.col("enrollments").desc(), F.col("instructor_name").asc_nulls_last())
    )


def course_success_rate(star: Star) -> DataFrame:
    """Mean A-band share per course name in per cent, highest first.

    The rates of a name's courses keep 25 decimals until their mean is rounded,
    once and half up. A mean that such decimals put within 1e-20 of a half is one.
    """
    rate = (100 * F.col("grade_a_count")).cast("decimal(24,12)") / F.col("total_enrollments").cast("decimal(12,0)")
    per_name = course_performance(star).select("course_name", rate.alias("_rate")).groupBy("course_name").agg(
        (F.sum("_rate") / F.count("_rate").cast("decimal(12,0)")).alias("_mean")
    )
    nudge = F.lit("0.00000000000000000001").cast("decimal(21,20)")
    return per_name.select(
        "course_name", F.round(F.col("_mean") + nudge, 2).cast("decimal(10,2)").alias("success_rate")
    ).orderBy(F.col("success_rate").desc_nulls_last(), F.col("course_name").asc_nulls_last())


def average_credits_kpi(star: Star) -> DataFrame:
    """Unweighted mean of the departments' rounded average credits."""
    return department_summary(star).agg(F.avg(F.col("avg_credits").cast("double")).alias("avg_credits"))


def department_grade_share(star: Star) -> DataFrame:
    """Department summary with the A-band percentage."""
    return department_summary(star).select(
        "department_id",
        "department_name",
        "total_enrollments",
        "grade_a_count",
        rounded_ratio(F.col("grade_a_count"), F.col("total_enrollments"), 2, factor=100).alias("grade_a_pct"),
    )


def labelled_instructor_workload(star: Star) -> DataFrame:
    """Instructor workload with the department's name in place of its id."""
    deps = star.departments().withColumnRenamed("department_id", "instructor_department_id")
    return (
        instructor_workload(star)
        .join(deps, "instructor_department_id")
        .select("instructor_id", "instructor_name", "department_name", "total_enrollments", "unique_courses",
                "unique_students")
        .orderBy(F.col("total_enrollments").desc(), F.col("instructor_id").asc_nulls_last())
    )


def labelled_course_success(star: Star) -> DataFrame:
    """Course results with department name and A-band success rate."""
    deps = star.departments().withColumnRenamed("department_id", "course_department_id")
    return (
        course_performance(star)
        .join(deps, "course_department_id")
        .select(
            "course_id",
            "course_name",
            "department_name",
            "total_enrollments",
            "grade_a_count",
            rounded_ratio(F.col("grade_a_count"), F.col("total_enrollments"), 2, factor=100).alias("success_rate"),
        )
        .orderBy(F.col("success_rate").desc_nulls_last(), F.col("course_id").asc_nulls_last())
    )


def top_courses(star: Star, k: int = 5) -> DataFrame:
    """The k courses with the most enrollments; ties broken on the course id."""
    return (
        course_performance(star)
        .orderBy(F.col("total_enrollments").desc(), F.col("course_id").asc_nulls_last())
        .limit(k)
        .select("course_id", "course_name", "total_enrollments")
    )


def fact_preview(star: Star, n: int = 5) -> DataFrame:
    """A handful of denormalised enrollment rows."""
    return (
        enrollment_fact_wide(star)
        .select("enrollment_id", "student_id", "course_id", "instructor_id", "enrollment_date", "semester", "grade")
        .limit(n)
    )


# analytics over the fact ------------------------------------------------------------


def department_rollup(star: Star) -> DataFrame:
    """Totals per (student department, course), per department and overall in one result."""
    wide = enrollment_fact_wide(star).select(
        F.col("student_department_id").alias("department_id"), "course_id", "student_id"
    )
    level = (F.grouping("department_id") + F.grouping("course_id")).cast("int")
    return (
        wide.rollup("department_id", "course_id")
        .agg(
            level.alias("grouping_level"),
            F.count(F.lit(1)).alias("total_enrollments"),
            F.count_distinct("student_id").alias("unique_students"),
        )
        .select("grouping_level", "department_id", "course_id", "total_enrollments", "unique_students")
    )


def top_courses_per_department(star: Star, k: int = 3) -> DataFrame:
    """Top k courses per course department by enrollments, ties included (rank)."""
    w = Window.partitionBy("course_department_id").orderBy(F.col("total_enrollments").desc())
    return (
        course_performance(star)
        .select("course_department_id", "course_id", "course_name", "total_enrollments")
        .withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def repeat_course_takers(star: Star) -> DataFrame:
    """Students with at least two distinct enrollments in one course."""
    return (
        enrollment_fact_wide(star)
        .groupBy("student_id", "course_id")
        .agg(
            F.count_distinct("enrollment_id").alias("attempts"),
            F.min("enrollment_date").alias("first_date"),
            F.max("enrollment_date").alias("last_date"),
        )
        .where(F.col("attempts") >= 2)
    )


def student_term_credit_load(star: Star) -> DataFrame:
    """Enrollments and credits per student, year and semester."""
    return (
        enrollment_fact_wide(star)
        .groupBy("student_id", F.col("enrollment_year").alias("year"), "semester")
        .agg(
            F.count(F.lit(1)).alias("enrollments"),
            F.sum(F.col("enrollment_credits").cast("long")).alias("total_credits"),
        )
    )


def cohort_retention(star: Star) -> DataFrame:
    """Active students per month after the month of their first enrollment.

    Reduced first to distinct (student, month) pairs, so the cohort join sees
    at most one row per student and active month.
    """
    months = (
        enrollment_fact_wide(star)
        .select("student_id", F.trunc("enrollment_date", "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("student_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        months.join(first, "student_id")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
            "student_id",
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_students"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "active_students", "cohort_size")
    )


def cross_department_enrollments(star: Star) -> DataFrame:
    """Per student department: enrollments in courses owned by another department."""
    students = star.table(model.STUDENTS.table).select("student_sk", F.col("department_id").alias("_sd"))
    courses = star.small(
        model.COURSES.table, star.table(model.COURSES.table).select("course_sk", F.col("department_id").alias("_cd"))
    )
    cross = F.col("_sd").isNotNull() & F.col("_cd").isNotNull() & (F.col("_sd") != F.col("_cd"))
    return (
        star.fact.select("student_sk", "course_sk")
        .join(courses, "course_sk")
        .join(students, "student_sk")
        .groupBy(F.col("_sd").alias("student_department_id"))
        .agg(F.count(F.lit(1)).alias("total_enrollments"), F.count_if(cross).cast("long").alias("cross_department"))
        .select(
            "student_department_id",
            "total_enrollments",
            "cross_department",
            rounded_ratio(F.col("cross_department"), F.col("total_enrollments"), 4).alias("cross_share"),
        )
    )


def weekday_enrollment_pattern(star: Star) -> DataFrame:
    """Enrollments per day of the week with the share of all fact rows."""
    cal = star.calendar().select("date_sk", "day_of_week", "day_name", "is_weekend")
    per_day = (
        star.fact.select("date_sk")
        .join(cal, "date_sk")
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(F.count(F.lit(1)).alias("total_enrollments"))
    )
    total = Window.partitionBy()  # at most seven rows after the aggregation
    return per_day.select(
        "day_of_week",
        "day_name",
        "is_weekend",
        "total_enrollments",
        rounded_ratio(F.col("total_enrollments"), F.sum("total_enrollments").over(total), 2, factor=100).alias(
            "share_pct"
        ),
    ).orderBy("day_of_week")


# Exact grades counted in their own column, with the column names used.
PIVOT_GRADES = (
    ("A+", "a_plus"), ("A", "a"), ("A-", "a_minus"),
    ("B+", "b_plus"), ("B", "b"), ("B-", "b_minus"),
    ("C+", "c_plus"), ("C", "c"), ("C-", "c_minus"),
    ("F", "f"),
)


def grade_pivot_by_semester(star: Star) -> DataFrame:
    """Counts per semester label of each standard grade, other grades and ungraded rows."""
    g = F.col("grade")
    named = [v for v, _ in PIVOT_GRADES]
    return star.fact.groupBy("semester").agg(
        *[F.count_if(g == F.lit(v)).cast("long").alias(name) for v, name in PIVOT_GRADES],
        F.count_if(g.isNotNull() & ~g.isin(*named)).cast("long").alias("other"),
        F.count_if(g.isNull()).cast("long").alias("ungraded"),
    )


# Grade points on a 4.0 scale for credit-weighted averages. Grades are trimmed
# and upper-cased first; W, INC and ungraded rows carry no points.
GRADE_POINTS = (
    ("A+", 4.0), ("A", 4.0), ("A-", 3.7),
    ("B+", 3.3), ("B", 3.0), ("B-", 2.7),
    ("C+", 2.3), ("C", 2.0), ("C-", 1.7),
    ("F", 0.0),
)


def student_transcripts(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Each enrollment with the student's name and the course's title and credits on its date."""
    named = point_in_time_bind(enrollments, students, "student_id", "enrollment_date").select("r.*", "v.first_name", "v.last_name")
    return point_in_time_bind(named, courses, "course_id", "enrollment_date").select(
        "r.student_id", "r.first_name", "r.last_name", "r.enrollment_id", "r.course_id", "v.course_name", "v.credits",
        "r.enrollment_date", "r.semester", "r.grade",
    )


def student_gpa(transcripts: DataFrame) -> DataFrame:
    """Credit-weighted grade point average per student, from each enrollment's latest grade.

    Only graded rows with positive credits count. ``graded_credits`` is the
    weight behind the average; students without such rows get a NULL GPA.
    """
    g = F.upper(F.trim(F.col("grade")))
    points = F.coalesce(*(F.when(g == grade, F.lit(p)) for grade, p in GRADE_POINTS))
    counted = points.isNotNull() & (F.col("credits") > 0)
    weight = F.when(counted, F.col("credits")).cast("long")
    return transcripts.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.sum(weight).alias("graded_credits"),
        F.round(F.sum(F.when(counted, points * F.col("credits"))) / F.sum(weight), 2).alias("gpa"),
    )


def course_pairs_per_term(star: Star) -> DataFrame:
    """Students who take both courses of a pair in one term, for every pair that some student takes.

    A student's courses of a term meet in one group, which the course list
    bounds; no two students are ever compared.
    """
    taken = (
        star.fact.select("student_sk", "course_sk", "date_sk", "semester")
        .join(star.calendar().select("date_sk", "year"), "date_sk")
        .join(star.small(model.COURSES.table, star.table(model.COURSES.table).select("course_sk", "course_id")), "course_sk")
        .join(star.table(model.STUDENTS.table).select("student_sk", "student_id"), "student_sk")
        .groupBy("student_id", "year", "semester")
        .agg(F.array_sort(F.collect_set("course_id")).alias("_courses"))
    )
    first = taken.select("year", "semester", "_courses", F.posexplode("_courses").alias("_at", "course_a"))
    later = F.explode(F.slice("_courses", F.col("_at") + 2, F.size("_courses")))
    return first.select("year", "semester", "course_a", later.alias("course_b")).groupBy("year", "semester", "course_a", "course_b").agg(
        F.count(F.lit(1)).alias("students")
    )


def students_without_enrollments(star: Star) -> DataFrame:
    """Current student versions that no fact row references."""
    return (
        star.table(model.STUDENTS.table)
        .where(F.col("is_current"))
        .join(star.fact.select("student_sk"), "student_sk", "left_anti")
        .select("student_id", "department_id", "effective_date")
    )


def month_over_month_trends(star: Star) -> DataFrame:
    """Each month's enrollments against the immediately preceding calendar month."""
    m = monthly_trends(star).select("year", "month", "total_enrollments")
    prev = m.select(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        F.col("total_enrollments").alias("previous_total"),
    )
    change = F.col("total_enrollments") - F.col("previous_total")
    return (
        m.join(prev, ["year", "month"], "left")
        .select(
            "year",
            "month",
            "total_enrollments",
            "previous_total",
            change.alias("change"),
            (F.lit(100.0) * change / F.col("previous_total")).alias("pct_change"),
        )
        .orderBy("year", "month")
    )


def quarterly_comparison(star: Star) -> DataFrame:
    """Each quarter's enrollments and students against the same quarter a year earlier."""
    cal = star.calendar().select("date_sk", "year", "quarter")
    q = (
        star.fact.select("date_sk", "student_sk")
        .join(cal, "date_sk")
        .groupBy("year", "quarter")
        .agg(F.count(F.lit(1)).alias("total_enrollments"), F.count_distinct("student_sk").alias("unique_students"))
    )
    prior = q.select(
        (F.col("year") + 1).alias("year"), "quarter", F.col("total_enrollments").alias("prior_year_total")
    )
    return (
        q.join(prior, ["year", "quarter"], "left")
        .select(
            "year",
            "quarter",
            "total_enrollments",
            "unique_students",
            "prior_year_total",
            (F.col("total_enrollments") - F.col("prior_year_total")).alias("yoy_change"),
        )
        .orderBy("year", "quarter")
    )


REPORT_VIEWS = {
    "enrollment_fact_wide": enrollment_fact_wide,
    "department_summary": department_summary,
    "course_performance": course_performance,
    "monthly_trends": monthly_trends,
    "instructor_workload": instructor_workload,
}


def instructor_department_mismatch(star: Star) -> DataFrame:
    """Enrollments per course department, and how many an instructor from another department teaches."""
    courses = star.table(model.COURSES.table).select("course_sk", F.col("department_id").alias("course_department_id"))
    instructors = star.table(model.INSTRUCTORS.table).select("instructor_sk", F.col("department_id").alias("_home"))
    taught = star.fact.select("course_sk", "instructor_sk").join(courses, "course_sk").join(instructors, "instructor_sk")
    return taught.groupBy("course_department_id").agg(
        F.count(F.lit(1)).alias("total_enrollments"),
        F.count_if(F.col("_home") != F.col("course_department_id")).alias("mismatched_enrollments"),
    )


def view_fill(name: str, rows: DataFrame) -> DataFrame:
    """One row per column of a view: its position, the view's rows and those in which it isn't NULL."""
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *(F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(rows.columns)))
    columns = F.array(
        *(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"_{i}").alias("filled_count")) for i, c in enumerate(rows.columns))
    )
    return counts.select(F.lit(name).alias("view_name"), F.inline(columns))


# Reference SQL (DuckDB) for the reports, over the source tables as views. The
# common part states the warehouse after the last run date without replaying
# runs: a key's Type 2 values change at a snapshot exactly when its set of
# distinct tracked tuples differs from the previous snapshot listing it, so the
# current version is the row of its last change; a department's Type 1 name is
# the greatest non-NULL name of the last snapshot naming it; the fact is every
# enrollment received before the last run date bound to those current rows.

WAREHOUSE_CTE = """
WITH
st_rows AS (SELECT DISTINCT student_id, first_name, last_name, gender, dob, email, department_id, snapshot_date
            FROM students WHERE student_id IS NOT NULL),
st_sets AS (SELECT student_id, snapshot_date,
                   list_sort(list(DISTINCT concat_ws(chr(31), coalesce(first_name, ''), coalesce(last_name, ''),
                       coalesce(gender, ''), coalesce(email, ''), coalesce(department_id, '')))) AS tset
            FROM st_rows GROUP BY student_id, snapshot_date),
st_changes AS (SELECT student_id, snapshot_date FROM (
                 SELECT *, lag(tset) OVER (PARTITION BY student_id ORDER BY snapshot_date) AS prev FROM st_sets)
               WHERE prev IS NULL OR tset <> prev),
students_current AS (SELECT r.* FROM st_rows r JOIN (SELECT student_id, max(snapshot_date) AS d FROM st_changes
                     GROUP BY student_id) c ON r.student_id = c.student_id AND r.snapshot_date = c.d),
co_rows AS (SELECT DISTINCT course_id, course_name, credits, department_id, snapshot_date
            FROM courses WHERE course_id IS NOT NULL),
co_sets AS (SELECT course_id, snapshot_date,
                   list_sort(list(DISTINCT concat_ws(chr(31), coalesce(course_name, ''),
                       coalesce(CAST(credits AS VARCHAR), ''), coalesce(department_id, '')))) AS tset
            FROM co_rows GROUP BY course_id, snapshot_date),
co_changes AS (SELECT course_id, snapshot_date FROM (
                 SELECT *, lag(tset) OVER (PARTITION BY course_id ORDER BY snapshot_date) AS prev FROM co_sets)
               WHERE prev IS NULL OR tset <> prev),
courses_current AS (SELECT r.* FROM co_rows r JOIN (SELECT course_id, max(snapshot_date) AS d FROM co_changes
                    GROUP BY course_id) c ON r.course_id = c.course_id AND r.snapshot_date = c.d),
in_rows AS (SELECT DISTINCT instructor_id, instructor_name, department_id, snapshot_date
            FROM instructors WHERE instructor_id IS NOT NULL),
in_sets AS (SELECT instructor_id, snapshot_date,
                   list_sort(list(DISTINCT concat_ws(chr(31), coalesce(instructor_name, ''),
                       coalesce(department_id, '')))) AS tset
            FROM in_rows GROUP BY instructor_id, snapshot_date),
in_changes AS (SELECT instructor_id, snapshot_date FROM (
                 SELECT *, lag(tset) OVER (PARTITION BY instructor_id ORDER BY snapshot_date) AS prev FROM in_sets)
               WHERE prev IS NULL OR tset <> prev),
instructors_current AS (SELECT r.* FROM in_rows r JOIN (SELECT instructor_id, max(snapshot_date) AS d
                        FROM in_changes GROUP BY instructor_id) c
                        ON r.instructor_id = c.instructor_id AND r.snapshot_date = c.d),
dep_named AS (SELECT department_id, snapshot_date, max(department_name) AS department_name FROM departments
              WHERE department_id IS NOT NULL AND department_name IS NOT NULL GROUP BY department_id, snapshot_date),
departments_final AS (SELECT department_id, arg_max(department_name, snapshot_date) AS department_name
                      FROM dep_named GROUP BY department_id),
last_run AS (SELECT max(snapshot_date) AS d FROM (
               SELECT snapshot_date FROM departments UNION ALL SELECT snapshot_date FROM courses
               UNION ALL SELECT snapshot_date FROM instructors UNION ALL SELECT snapshot_date FROM students)),
fact AS (
  SELECT e.load_seq, e.enrollment_id, s.student_id, c.course_id, i.instructor_id, e.enrollment_date, e.semester,
         e.grade, cr.credits, s.department_id AS student_department_id, c.department_id AS course_department_id,
         i.department_id AS instructor_department_id, c.course_name, i.instructor_name
  FROM enrollments e
  JOIN last_run lr ON timezone('UTC', e.received_at) < CAST(lr.d AS TIMESTAMP)
  JOIN students_current s ON s.student_id = e.student_id
  JOIN courses_current c ON c.course_id = e.course_id
  JOIN instructors_current i ON i.instructor_id = e.instructor_id
  JOIN courses cr ON cr.course_id = e.course_id AND cr.snapshot_date = lr.d
  WHERE e.enrollment_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
)
"""

# exact mean of non-NULL credits, rounded half away from zero to two places
_AVG_CREDITS = """CAST(CASE WHEN count(credits) = 0 THEN NULL ELSE
    sign(sum(credits)) * ((200 * abs(sum(credits)) + count(credits)) // (2 * count(credits))) / 100.0 END
    AS DECIMAL(10,2))"""

_BANDS = """CAST(count(*) FILTER (WHERE grade IN ('A+', 'A', 'A-')) AS BIGINT) AS grade_a_count,
    CAST(count(*) FILTER (WHERE grade IN ('B+', 'B', 'B-')) AS BIGINT) AS grade_b_count,
    CAST(count(*) FILTER (WHERE grade IN ('C+', 'C', 'C-')) AS BIGINT) AS grade_c_count"""

DEPARTMENT_SUMMARY_SQL = WAREHOUSE_CTE + f"""
SELECT f.student_department_id AS department_id, d.department_name,
       CAST(count(*) AS BIGINT) AS total_enrollments,
       CAST(count(DISTINCT f.student_id) AS BIGINT) AS unique_students,
       CAST(count(DISTINCT f.course_id) AS BIGINT) AS unique_courses,
       {_AVG_CREDITS} AS avg_credits,
       {_BANDS}
FROM fact f JOIN departments_final d ON d.department_id = f.student_department_id
GROUP BY f.student_department_id, d.department_name
ORDER BY total_enrollments DESC
"""

COURSE_PERFORMANCE_SQL = WAREHOUSE_CTE + f"""
SELECT f.course_id, f.course_name, f.course_department_id,
       CAST(count(*) AS BIGINT) AS total_enrollments,
       CAST(count(DISTINCT f.student_id) AS BIGINT) AS unique_students,
       CAST(count(DISTINCT f.instructor_id) AS BIGINT) AS unique_instructors,
       {_AVG_CREDITS} AS avg_credits,
       {_BANDS},
       min(f.enrollment_date) AS first_enrollment, max(f.enrollment_date) AS last_enrollment
FROM fact f JOIN departments_final d ON d.department_id = f.course_department_id
GROUP BY f.course_id, f.course_name, f.course_department_id
ORDER BY total_enrollments DESC
"""

MONTHLY_TRENDS_SQL = WAREHOUSE_CTE + f"""
SELECT CAST(year(enrollment_date) AS INTEGER) AS year, CAST(month(enrollment_date) AS INTEGER) AS month,
       monthname(enrollment_date) AS month_name, CAST(quarter(enrollment_date) AS INTEGER) AS quarter,
       CAST(count(*) AS BIGINT) AS total_enrollments,
       CAST(count(DISTINCT student_id) AS BIGINT) AS unique_students,
       CAST(count(DISTINCT course_id) AS BIGINT) AS unique_courses,
       {_AVG_CREDITS} AS avg_credits
FROM fact GROUP BY ALL ORDER BY year, month
"""

INSTRUCTOR_WORKLOAD_SQL = WAREHOUSE_CTE + """
SELECT f.instructor_id, f.instructor_name, f.instructor_department_id,
       CAST(count(*) AS BIGINT) AS total_enrollments,
       CAST(count(DISTINCT f.course_id) AS BIGINT) AS unique_courses,
       CAST(count(DISTINCT f.student_id) AS BIGINT) AS unique_students,
       min(f.enrollment_date) AS first_enrollment, max(f.enrollment_date) AS last_enrollment
FROM fact f JOIN departments_final d ON d.department_id = f.instructor_department_id
GROUP BY f.instructor_id, f.instructor_name, f.instructor_department_id
ORDER BY total_enrollments DESC
"""

WEEKDAY_ENROLLMENT_PATTERN_SQL = WAREHOUSE_CTE + """
SELECT CAST(dayofweek(enrollment_date) AS INTEGER) AS day_of_week, dayname(enrollment_date) AS day_name,
       dayofweek(enrollment_date) IN (0, 6) AS is_weekend,
       CAST(count(*) AS BIGINT) AS total_enrollments,
       CAST((20000 * count(*) + (SELECT count(*) FROM fact)) // (2 * (SELECT count(*) FROM fact)) / 100.0
            AS DECIMAL(10,2)) AS share_pct
FROM fact GROUP BY ALL ORDER BY day_of_week
"""

GRADE_PIVOT_BY_SEMESTER_SQL = WAREHOUSE_CTE + """
SELECT semester,
       CAST(count(*) FILTER (WHERE grade = 'A+') AS BIGINT) AS a_plus,
       CAST(count(*) FILTER (WHERE grade = 'A') AS BIGINT) AS a,
       CAST(count(*) FILTER (WHERE grade = 'A-') AS BIGINT) AS a_minus,
       CAST(count(*) FILTER (WHERE grade = 'B+') AS BIGINT) AS b_plus,
       CAST(count(*) FILTER (WHERE grade = 'B') AS BIGINT) AS b,
       CAST(count(*) FILTER (WHERE grade = 'B-') AS BIGINT) AS b_minus,
       CAST(count(*) FILTER (WHERE grade = 'C+') AS BIGINT) AS c_plus,
       CAST(count(*) FILTER (WHERE grade = 'C') AS BIGINT) AS c,
       CAST(count(*) FILTER (WHERE grade = 'C-') AS BIGINT) AS c_minus,
       CAST(count(*) FILTER (WHERE grade = 'F') AS BIGINT) AS f,
       CAST(count(*) FILTER (WHERE grade IS NOT NULL AND grade NOT IN
            ('A+', 'A', 'A-', 'B+', 'B', 'B-', 'C+', 'C', 'C-', 'F')) AS BIGINT) AS other,
       CAST(count(*) FILTER (WHERE grade IS NULL) AS BIGINT) AS ungraded
FROM fact GROUP BY semester
"""

CROSS_DEPARTMENT_ENROLLMENTS_SQL = WAREHOUSE_CTE + """
SELECT student_department_id, CAST(count(*) AS BIGINT) AS total_enrollments,
       CAST(count(*) FILTER (WHERE student_department_id IS NOT NULL AND course_department_id IS NOT NULL
                             AND student_department_id <> course_department_id) AS BIGINT) AS cross_department,
       CAST((20000 * count(*) FILTER (WHERE student_department_id IS NOT NULL AND course_department_id IS NOT NULL
                                     AND student_department_id <> course_department_id) + count(*))
            // (2 * count(*)) / 10000.0 AS DECIMAL(10,4)) AS cross_share
FROM fact GROUP BY student_department_id
"""

STUDENT_TERM_CREDIT_LOAD_SQL = WAREHOUSE_CTE + """
SELECT student_id, CAST(year(enrollment_date) AS INTEGER) AS year, semester,
       CAST(count(*) AS BIGINT) AS enrollments, CAST(sum(credits) AS BIGINT) AS total_credits
FROM fact GROUP BY ALL
"""

REPEAT_COURSE_TAKERS_SQL = WAREHOUSE_CTE + """
SELECT student_id, course_id, CAST(count(DISTINCT enrollment_id) AS BIGINT) AS attempts,
       min(enrollment_date) AS first_date, max(enrollment_date) AS last_date
FROM fact GROUP BY student_id, course_id HAVING count(DISTINCT enrollment_id) >= 2
"""

DEPARTMENT_ROLLUP_SQL = WAREHOUSE_CTE + """
SELECT CAST(grouping(student_department_id) + grouping(course_id) AS INTEGER) AS grouping_level,
       student_department_id AS department_id, course_id,
       CAST(count(*) AS BIGINT) AS total_enrollments, CAST(count(DISTINCT student_id) AS BIGINT) AS unique_students
FROM fact GROUP BY ROLLUP (student_department_id, course_id)
"""

STUDENTS_WITHOUT_ENROLLMENTS_SQL = WAREHOUSE_CTE + """
SELECT s.student_id, s.department_id, s.snapshot_date AS effective_date
FROM students_current s WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.student_id = s.student_id)
"""

UNMATCHED_ENROLLMENTS_SQL = WAREHOUSE_CTE + """
SELECT e.load_seq, e.enrollment_id,
       CASE WHEN s.student_id IS NULL THEN 'student'
            WHEN c.course_id IS NULL THEN 'course'
            WHEN i.instructor_id IS NULL THEN 'instructor'
            WHEN e.enrollment_date IS NULL OR e.enrollment_date < DATE '2024-01-01'
                 OR e.enrollment_date > DATE '2026-12-31' THEN 'date'
            ELSE 'course_snapshot' END AS reason
FROM enrollments e
JOIN last_run lr ON timezone('UTC', e.received_at) < CAST(lr.d AS TIMESTAMP)
LEFT JOIN students_current s ON s.student_id = e.student_id
LEFT JOIN courses_current c ON c.course_id = e.course_id
LEFT JOIN instructors_current i ON i.instructor_id = e.instructor_id
WHERE s.student_id IS NULL OR c.course_id IS NULL OR i.instructor_id IS NULL
   OR e.enrollment_date IS NULL OR e.enrollment_date < DATE '2024-01-01' OR e.enrollment_date > DATE '2026-12-31'
   OR NOT EXISTS (SELECT 1 FROM courses cr WHERE cr.course_id = e.course_id AND cr.snapshot_date = lr.d)
"""

QUARTERLY_COMPARISON_SQL = WAREHOUSE_CTE + """,
q AS (SELECT CAST(year(enrollment_date) AS INTEGER) AS year, CAST(quarter(enrollment_date) AS INTEGER) AS quarter,
             CAST(count(*) AS BIGINT) AS total_enrollments, CAST(count(DISTINCT student_id) AS BIGINT) AS unique_students
      FROM fact GROUP BY ALL)
SELECT q.year, q.quarter, q.total_enrollments, q.unique_students, p.total_enrollments AS prior_year_total,
       q.total_enrollments - p.total_enrollments AS yoy_change
FROM q LEFT JOIN q p ON p.year = q.year - 1 AND p.quarter = q.quarter
ORDER BY q.year, q.quarter
"""

_COURSE_TOTALS = """,
course_totals AS (
  SELECT f.course_id, f.course_name, f.course_department_id, CAST(count(*) AS BIGINT) AS total_enrollments,
         CAST(count(*) FILTER (WHERE grade IN ('A+', 'A', 'A-')) AS BIGINT) AS grade_a_count
  FROM fact f JOIN departments_final d ON d.department_id = f.course_department_id
  GROUP BY f.course_id, f.course_name, f.course_department_id)
"""

TOP_COURSES_PER_DEPARTMENT_SQL = WAREHOUSE_CTE + _COURSE_TOTALS + """
SELECT course_department_id, course_id, course_name, total_enrollments, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY course_department_id ORDER BY total_enrollments DESC) AS INTEGER) AS rank
  FROM course_totals) WHERE rank <= 3
"""

TOP_COURSES_SQL = WAREHOUSE_CTE + _COURSE_TOTALS + """
SELECT course_id, course_name, total_enrollments FROM course_totals
ORDER BY total_enrollments DESC, course_id LIMIT 5
"""

LABELLED_COURSE_SUCCESS_SQL = WAREHOUSE_CTE + _COURSE_TOTALS + """
SELECT c.course_id, c.course_name, d.department_name, c.total_enrollments, c.grade_a_count,
       CAST((20000 * c.grade_a_count + c.total_enrollments) // (2 * c.total_enrollments) / 100.0
            AS DECIMAL(10,2)) AS success_rate
FROM course_totals c JOIN departments_final d ON d.department_id = c.course_department_id
"""

_DEPARTMENT_TOTALS = """,
department_totals AS (
  SELECT f.student_department_id AS department_id, d.department_name, CAST(count(*) AS BIGINT) AS total_enrollments,
         CAST(count(*) FILTER (WHERE grade IN ('A+', 'A', 'A-')) AS BIGINT) AS grade_a_count,
         CAST(count(*) FILTER (WHERE grade IN ('B+', 'B', 'B-')) AS BIGINT) AS grade_b_count,
         CAST(count(*) FILTER (WHERE grade IN ('C+', 'C', 'C-')) AS BIGINT) AS grade_c_count
  FROM fact f JOIN departments_final d ON d.department_id = f.student_department_id
  GROUP BY f.student_department_id, d.department_name)
"""

DEPARTMENT_DISTRIBUTION_SQL = WAREHOUSE_CTE + _DEPARTMENT_TOTALS + """
SELECT department_name, CAST(sum(total_enrollments) AS BIGINT) AS enrollments
FROM department_totals GROUP BY department_name
"""

GRADE_DISTRIBUTION_SQL = WAREHOUSE_CTE + _DEPARTMENT_TOTALS + """
SELECT department_name, CAST(sum(grade_a_count) AS BIGINT) AS grade_a, CAST(sum(grade_b_count) AS BIGINT) AS grade_b,
       CAST(sum(grade_c_count) AS BIGINT) AS grade_c
FROM department_totals GROUP BY department_name
"""

DEPARTMENT_GRADE_SHARE_SQL = WAREHOUSE_CTE + _DEPARTMENT_TOTALS + """
SELECT department_id, department_name, total_enrollments, grade_a_count,
       CAST((20000 * grade_a_count + total_enrollments) // (2 * total_enrollments) / 100.0 AS DECIMAL(10,2))
           AS grade_a_pct
FROM department_totals
"""

MONTHLY_SERIES_SQL = WAREHOUSE_CTE + """
SELECT CAST(month(enrollment_date) AS INTEGER) AS month, monthname(enrollment_date) AS month_name,
       CAST(count(*) AS BIGINT) AS enrollments
FROM fact GROUP BY ALL ORDER BY month
"""

WORKLOAD_RANKING_SQL = WAREHOUSE_CTE + """
SELECT f.instructor_name, CAST(count(*) AS BIGINT) AS enrollments
FROM fact f JOIN departments_final d ON d.department_id = f.instructor_department_id
GROUP BY f.instructor_name ORDER BY enrollments DESC
"""

LABELLED_INSTRUCTOR_WORKLOAD_SQL = WAREHOUSE_CTE + """
SELECT f.instructor_id, f.instructor_name, d.department_name, CAST(count(*) AS BIGINT) AS total_enrollments,
       CAST(count(DISTINCT f.course_id) AS BIGINT) AS unique_courses,
       CAST(count(DISTINCT f.student_id) AS BIGINT) AS unique_students
FROM fact f JOIN departments_final d ON d.department_id = f.instructor_department_id
GROUP BY f.instructor_id, f.instructor_name, d.department_name
"""

FILTERED_DEPARTMENT_SUMMARY_SQL = WAREHOUSE_CTE + f"""
SELECT f.student_department_id AS department_id, d.department_name,
       CAST(count(*) AS BIGINT) AS total_enrollments,
       CAST(count(DISTINCT f.student_id) AS BIGINT) AS unique_students,
       CAST(count(DISTINCT f.course_id) AS BIGINT) AS unique_courses,
       {_AVG_CREDITS} AS avg_credits,
       {_BANDS}
FROM fact f JOIN departments_final d ON d.department_id = f.student_department_id
WHERE f.student_department_id IN ('D01', 'D03', 'D05') AND f.semester = 'Semester 2'
GROUP BY f.student_department_id, d.department_name
"""

COHORT_RETENTION_SQL = WAREHOUSE_CTE + """,
months AS (SELECT DISTINCT student_id, date_trunc('month', enrollment_date) AS month FROM fact),
cohorts AS (SELECT student_id, min(month) AS cohort_month FROM months GROUP BY student_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS active_students, CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM months m JOIN cohorts c USING (student_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, month_offset, s.cohort_size
"""

TABLE_CENSUS_SQL = WAREHOUSE_CTE + """
SELECT 'dim_departments' AS table_name, CAST(count(*) AS BIGINT) AS current_rows FROM departments_final
UNION ALL SELECT 'dim_courses', CAST(count(*) AS BIGINT) FROM courses_current
UNION ALL SELECT 'dim_instructors', CAST(count(*) AS BIGINT) FROM instructors_current
UNION ALL SELECT 'dim_students', CAST(count(*) AS BIGINT) FROM students_current
UNION ALL SELECT 'dim_date', CAST(date_diff('day', DATE '2024-01-01', DATE '2026-12-31') + 1 AS BIGINT)
UNION ALL SELECT 'fact_enrollments', CAST(count(*) AS BIGINT) FROM fact
"""

COURSE_PAIRS_PER_TERM_SQL = WAREHOUSE_CTE + """
, taken AS (SELECT DISTINCT student_id, course_id, CAST(year(enrollment_date) AS INTEGER) AS year, semester FROM fact)
SELECT a.year, a.semester, a.course_id AS course_a, b.course_id AS course_b, CAST(count(*) AS BIGINT) AS students
FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.year = b.year
  AND a.semester IS NOT DISTINCT FROM b.semester AND a.course_id < b.course_id
GROUP BY ALL
"""
