"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Warehouse-based jobs load the warehouse on first use (every snapshot date, in
order, resuming after the last published run) under the session's checkpoint
folder and then read the published tables, so repeated calls do not reload.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate import model
from stellate.operators import checks, scd
from stellate.operators.facts import (
    backfill_date_key,
    point_in_time_bind,
    unmatched_reasons,
)
from stellate.operators.scd import LoadConflict
from stellate.plans import feed as feed_reports
from stellate.plans import profiling, reports
from stellate.plans.dimension_loads import load_dimension, open_versions_before
from stellate.plans.published import last_run, latest_store, published_store, star_of
from stellate.plans.warehouse import check_results, load_counts, run_load
from stellate.session import tune_for_warehouse
from stellate.sources.tables import feed_before, read_table, run_dates, snapshot

# Parameters of the parameterised reports.
FILTER_DEPARTMENTS = ("D01", "D03", "D05")
FILTER_SEMESTER = "Semester 2"
AS_OF_DATE = dt.date(2025, 12, 31)
CHANGE_RUN_DATE = dt.date(2026, 3, 1)


def _star(spark: SparkSession, source_dir: str) -> reports.Star:
    tune_for_warehouse(spark)
    return star_of(latest_store(spark, source_dir))


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    tune_for_warehouse(spark)
    return read_table(spark, source_dir, model.FEED)


# loads --------------------------------------------------------------------------


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every snapshot date; rows and current rows of each table after each run."""
    return load_counts(published_store(spark, source_dir))


def load_departments_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_dimension(spark, source_dir, model.DEPARTMENTS)


def load_courses_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_dimension(spark, source_dir, model.COURSES)


def load_instructors_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_dimension(spark, source_dir, model.INSTRUCTORS)


def load_students_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_dimension(spark, source_dir, model.STUDENTS)


def load_enrollment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact


def backfill_fact_date_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-derive ``date_sk`` of the loaded fact from the calendar and write the result."""
    store = published_store(spark, source_dir)
    star = star_of(store)
    filled = backfill_date_key(star.fact.drop("date_sk"), star.table(model.CALENDAR_TABLE))
    out = f"{store.gen_root}/backfill/{uuid.uuid4().hex[:12]}"
    filled.write.parquet(out)
    return spark.read.parquet(out)


def unmatched_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    store = published_store(spark, source_dir)
    m = last_run(store, source_dir)
    star = star_of(store, m)
    tables = star.tables
    courses_rows = snapshot(read_table(spark, source_dir, model.COURSES.source), m.run_date)
    return unmatched_reasons(
        feed_before(read_table(spark, source_dir, model.FEED), m.run_date),
        scd.current_versions(tables[model.STUDENTS.table]),
        scd.current_versions(tables[model.COURSES.table]),
        scd.current_versions(tables[model.INSTRUCTORS.table]),
        courses_rows,
        model.CALENDAR_START,
        model.CALENDAR_END,
    )


def mark_absent_inactive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag open student versions missing from the last snapshot as inactive; list presence per student."""
    store = published_store(spark, source_dir)
    m = last_run(store, source_dir)
    students = read_table(spark, source_dir, model.STUDENTS.source)
    flagged = profiling.mark_inactive(
        store.read_open(m, model.STUDENTS), snapshot(students, m.run_date), model.STUDENTS.natural
    ).select(scd.type2_columns(model.STUDENTS))
    flagged.write.parquet(f"{store.gen_root}/active_flags/{m.run_date.isoformat()}/{uuid.uuid4().hex[:12]}")
    return profiling.presence(students, model.STUDENTS.natural, m.run_date)


# dimension views ------------------------------------------------------------------


def _publish(view: str, rows: DataFrame) -> DataFrame:
    """Makes ``rows`` readable by name in the session's SQL texts."""
    rows.createOrReplaceTempView(view)
    return rows


def _current(spark: SparkSession, source_dir: str, dim: model.Dimension) -> DataFrame:
    versions = _star(spark, source_dir).table(dim.table)
    return scd.current_versions(versions).select(dim.surrogate, *dim.attributes)


def current_students(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish("vw_current_students", _current(spark, source_dir, model.STUDENTS))


def current_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish("vw_current_courses", _current(spark, source_dir, model.COURSES))


def current_instructors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish("vw_current_instructors", _current(spark, source_dir, model.INSTRUCTORS))


def version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of the students whose id ends in '7', oldest first."""
    versions = _star(spark, source_dir).table(model.STUDENTS.table)
    ids = versions.select("student_id").where(F.col("student_id").endswith("7"))
    return scd.version_history(versions, model.STUDENTS, ids).select(
        "student_id", "effective_date", "expiry_date", "is_current", "first_name", "last_name", "gender", "dob",
        "email", "department_id",
    )


def students_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = _star(spark, source_dir).table(model.STUDENTS.table)
    return scd.versions_as_of(versions, AS_OF_DATE).select(
        "student_id", "first_name", "last_name", "gender", "dob", "email", "department_id"
    )


def student_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd.change_log(_star(spark, source_dir).table(model.STUDENTS.table), model.STUDENTS)


def change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify the student snapshot of the change run date against the open versions before it."""
    before = open_versions_before(spark, source_dir, model.STUDENTS, CHANGE_RUN_DATE)
    snap = scd.distinct_snapshot(
        snapshot(read_table(spark, source_dir, model.STUDENTS.source), CHANGE_RUN_DATE), model.STUDENTS
    )
    return scd.classify_changes(before, snap, model.STUDENTS).select(
        "student_id", "change_type"
    )


def point_in_time_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    store = published_store(spark, source_dir)
    m = last_run(store, source_dir)
    versions = store.read(m, model.STUDENTS.table)
    rows = feed_before(read_table(spark, source_dir, model.FEED), m.run_date)
    return point_in_time_bind(rows, versions, "student_id", "enrollment_date").select(
        F.col("r.load_seq").alias("load_seq"),
        F.col("r.enrollment_id").alias("enrollment_id"),
        F.col("r.student_id").alias("student_id"),
        F.col("r.enrollment_date").alias("enrollment_date"),
        F.col("v.department_id").alias("student_department_id"),
        F.col("v.email").alias("student_email"),
    )


# reports --------------------------------------------------------------------------


def _report(fn, view: str | None = None):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        rows = fn(_star(spark, source_dir))
        return _publish(view, rows) if view else rows

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


enrollment_fact_wide = _report(reports.enrollment_fact_wide, "vw_enrollment_fact")
department_summary = _report(reports.department_summary, "vw_department_summary")
course_performance = _report(reports.course_performance, "vw_course_performance")
monthly_trends = _report(reports.monthly_trends, "vw_monthly_trends")
instructor_workload = _report(reports.instructor_workload, "vw_instructor_workload")
instructor_department_mismatch = _report(reports.instructor_department_mismatch)
department_distribution = _report(reports.department_distribution)
monthly_series = _report(reports.monthly_series)
grade_distribution = _report(reports.grade_distribution)
workload_ranking = _report(reports.workload_ranking)
course_success_rate = _report(reports.course_success_rate)
average_credits_kpi = _report(reports.average_credits_kpi)
department_grade_share = _report(reports.department_grade_share)
labelled_instructor_workload = _report(reports.labelled_instructor_workload)
labelled_course_success = _report(reports.labelled_course_success)
top_courses = _report(reports.top_courses)
fact_preview = _report(reports.fact_preview)
department_rollup = _report(reports.department_rollup)
top_courses_per_department = _report(reports.top_courses_per_department)
repeat_course_takers = _report(reports.repeat_course_takers)
student_term_credit_load = _report(reports.student_term_credit_load)
cohort_retention = _report(reports.cohort_retention)
cross_department_enrollments = _report(reports.cross_department_enrollments)
weekday_enrollment_pattern = _report(reports.weekday_enrollment_pattern)
grade_pivot_by_semester = _report(reports.grade_pivot_by_semester)
course_pairs_per_term = _report(reports.course_pairs_per_term)
students_without_enrollments = _report(reports.students_without_enrollments)
month_over_month_trends = _report(reports.month_over_month_trends)
quarterly_comparison = _report(reports.quarterly_comparison)


def student_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every student's enrollments up to the last run, each once with its latest grade."""
    store = published_store(spark, source_dir)
    m = last_run(store, source_dir)
    enrollments = feed_reports.latest_enrollments(feed_before(read_table(spark, source_dir, model.FEED), m.run_date))
    return reports.student_transcripts(enrollments, store.read(m, model.STUDENTS.table), store.read(m, model.COURSES.table))


def student_gpa(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.student_gpa(student_transcripts(spark, source_dir))


def filtered_department_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department summary for student departments D01, D03 and D05 in 'Semester 2'."""
    return reports.filtered_department_summary(
        _star(spark, source_dir), FILTER_DEPARTMENTS, FILTER_SEMESTER, None
    )


def export_report_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the department summary as one CSV file with a header; read its data lines back as text."""
    from stellate.sources.export import export_csv, read_csv_lines

    store = published_store(spark, source_dir)
    star = star_of(store)
    out_dir = out_dir or f"{store.gen_root}/exports/department_summary/{uuid.uuid4().hex[:12]}"
    export_csv(reports.department_summary(star), out_dir)
    return read_csv_lines(spark, out_dir, [f.name for f in reports.department_summary(star).schema.fields])


# checks --------------------------------------------------------------------------


def _check(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store = published_store(spark, source_dir)
        return check_results(store, store.manifest())[name]

    job.__name__ = f"check_{name}"
    return job


check_not_null = _check("not_null")
check_unique_keys = _check("unique")
check_one_current_version = _check("one_current")
check_fact_references = _check("references")


def version_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.version_stats(_star(spark, source_dir).tables, model.TYPE2)


def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows of every warehouse table (open versions only for Type 2)."""
    star = _star(spark, source_dir)
    frames = []
    for t in model.WAREHOUSE_TABLES:
        df = star.table(t)
        if t in {d.table for d in model.TYPE2}:
            df = df.where(F.col("is_current"))
        frames.append(df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("current_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reporting_view_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the eight reporting views for any later SQL text; lists their columns and how far each is filled."""
    views = {
        "vw_current_students": current_students,
        "vw_current_courses": current_courses,
        "vw_current_instructors": current_instructors,
        "vw_enrollment_fact": enrollment_fact_wide,
        "vw_department_summary": department_summary,
        "vw_course_performance": course_performance,
        "vw_monthly_trends": monthly_trends,
        "vw_instructor_workload": instructor_workload,
    }
    out = None
    for name, job in views.items():
        job(spark, source_dir)
        filled = reports.view_fill(name, spark.table(name))
        out = filled if out is None else out.unionByName(filled)
    return out


def dimension_growth_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions opened and closed per Type 2 dimension and run date, and those open after the run."""
    star = _star(spark, source_dir)
    dates = spark.createDataFrame([(d,) for d in run_dates(spark, source_dir)], "run_date date")
    running = Window.partitionBy("table_name").orderBy("run_date")
    out = None
    for dim in model.TYPE2:
        versions = star.table(dim.table)
        moves = (
            versions.select(F.col("effective_date").alias("run_date"), F.lit(1).alias("_o"), F.lit(0).alias("_c"))
            .unionByName(versions.where("expiry_date is not null").select(F.col("expiry_date").alias("run_date"), F.lit(0).alias("_o"), F.lit(1).alias("_c")))
            .groupBy("run_date")
            .agg(F.sum("_o").alias("opened"), F.sum("_c").alias("closed"))
        )
        grown = dates.join(moves, "run_date", "left").fillna(0, ["opened", "closed"]).select(F.lit(dim.table).alias("table_name"), "run_date", "opened", "closed")
        out = grown if out is None else out.unionByName(grown)
    return out.withColumn("current_versions", F.sum(F.col("opened") - F.col("closed")).over(running))


def grade_corrections_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed record that changed its enrollment's grade, with the old grade and the delay."""
    return feed_reports.grade_corrections(_feed(spark, source_dir))


def check_views_nonempty(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    frames = [
        fn(star).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
        for name, fn in reports.REPORT_VIEWS.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("has_rows", F.col("row_count") > 0)


def check_idempotent_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the last date again on its own published state (without publishing) and diff every table."""
    store = published_store(spark, source_dir)
    m = last_run(store, source_dir)
    try:
        again = run_load(spark, source_dir, store, m.run_date, base=m, publish=False)
    except LoadConflict:
        again = m  # a run that its data fails changes nothing
    before, after = store.tables(m), store.tables(again)
    ignore = ("created_at", "updated_at", "enrollment_sk")
    frames = [checks.diff_counts(t, before[t], after[t], ignore) for t in model.WAREHOUSE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reconcile_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source, distinct and loaded rows per run date and entity."""
    store = published_store(spark, source_dir)
    dates = run_dates(spark, source_dir)
    loaded = []
    for m in store.manifests():
        for dim in model.DIMENSIONS:
            loaded.append((m.run_date, dim.source, m.counts.get(f"{dim.table}.current_rows")))
        loaded.append((m.run_date, model.FEED, m.counts.get(f"{model.FACT_TABLE}.rows")))
    loaded_df = spark.createDataFrame(loaded, "run_date date, entity string, loaded_rows bigint")
    frames = []
    for dim in model.DIMENSIONS:
        src = read_table(spark, source_dir, dim.source)
        rows = src.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("source_rows"))
        distinct = src.distinct().groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(
            rows.join(distinct, "snapshot_date").select(
                F.col("snapshot_date").alias("run_date"), F.lit(dim.source).alias("entity"),
                "source_rows", "distinct_rows",
            )
        )
    fc = feed_reports.cumulative_feed_counts(read_table(spark, source_dir, model.FEED), dates)
    frames.append(fc.select("run_date", F.lit(model.FEED).alias("entity"), "source_rows", "distinct_rows"))
    src_all = frames[0]
    for f in frames[1:]:
        src_all = src_all.unionByName(f)
    return src_all.join(loaded_df, ["run_date", "entity"], "left").select(
        "run_date", "entity", "source_rows", "distinct_rows", "loaded_rows"
    )


# sources --------------------------------------------------------------------------


SOURCE_TABLES = ("departments", "courses", "instructors", "students", "enrollments", "extract_lines")


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.column_profile({t: read_table(spark, source_dir, t) for t in SOURCE_TABLES})


def snapshot_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = [
        profiling.snapshot_key_conflicts(read_table(spark, source_dir, d.source), d.source, d.natural)
        for d in model.DIMENSIONS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    dates = run_dates(spark, source_dir)
    frames = [
        profiling.snapshot_diff(read_table(spark, source_dir, d.source), d, dates) for d in model.DIMENSIONS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.late_arrivals(_feed(spark, source_dir))


def enrollment_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.id_collisions(_feed(spark, source_dir))


def unbanded_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.unbanded_grades(_feed(spark, source_dir))


def approx_distinct_students_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.approx_distinct_students_by_month(_feed(spark, source_dir))


def approx_top_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.approx_top_courses(_feed(spark, source_dir))


def approx_lateness_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.approx_lateness_quantiles(_feed(spark, source_dir))


def monthly_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.monthly_restatements(_feed(spark, source_dir), run_dates(spark, source_dir))


def enrollment_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.enrollment_demand_forecast(
        _feed(spark, source_dir), read_table(spark, source_dir, model.COURSES.source)
    )





# Reference SQL (DuckDB) for the student dimension, over the source tables as views.
# It states the Type 2 result without replaying runs: a student's tracked values
# change at a snapshot date exactly when the set of its distinct tracked tuples
# differs from that of the previous snapshot listing it; each change opens a
# version holding that snapshot's row, which expires at the next change.

STUDENT_VERSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT student_id, first_name, last_name, gender, dob, email, department_id, snapshot_date
  FROM students WHERE student_id IS NOT NULL
),
s AS (
  SELECT student_id, snapshot_date,
         list_sort(list(DISTINCT concat_ws(chr(31), coalesce(first_name, ''), coalesce(last_name, ''),
                                           coalesce(gender, ''), coalesce(email, ''),
                                           coalesce(department_id, '')))) AS tset
  FROM r GROUP BY student_id, snapshot_date
),
q AS (SELECT *, lag(tset) OVER (PARTITION BY student_id ORDER BY snapshot_date) AS prev FROM s),
ch AS (SELECT student_id, snapshot_date FROM q WHERE prev IS NULL OR tset <> prev),
v AS (
  SELECT student_id, snapshot_date AS effective_date,
         lead(snapshot_date) OVER (PARTITION BY student_id ORDER BY snapshot_date) AS expiry_date
  FROM ch
)
SELECT v.student_id, v.effective_date, v.expiry_date, v.expiry_date IS NULL AS is_current,
       r.first_name, r.last_name, r.gender, r.dob, r.email, r.department_id
FROM v JOIN r ON r.student_id = v.student_id AND r.snapshot_date = v.effective_date
"""

VERSION_HISTORY_SQL = (
    "SELECT * FROM (" + STUDENT_VERSIONS_SQL + ") AS versions WHERE student_id LIKE '%7' "
    "ORDER BY student_id, effective_date"
)

STUDENTS_AS_OF_SQL = (
    "SELECT student_id, first_name, last_name, gender, dob, email, department_id FROM ("
    + STUDENT_VERSIONS_SQL
    + ") AS versions WHERE effective_date <= DATE '2025-12-31' "
    "AND (expiry_date IS NULL OR expiry_date > DATE '2025-12-31')"
)

# Reference SQL (DuckDB) for the classification of the 2026-03-01 student
# snapshot: a listed key is new without an earlier listing, changed when its set
# of tracked tuples differs from that of its last earlier listing.
CHANGE_DETECTION_SQL = """
WITH r AS (SELECT DISTINCT student_id, first_name, last_name, gender, email, department_id, snapshot_date
           FROM students WHERE student_id IS NOT NULL AND snapshot_date <= DATE '2026-03-01'),
s AS (SELECT student_id, snapshot_date,
             list_sort(list(DISTINCT concat_ws(chr(31), coalesce(first_name, ''), coalesce(last_name, ''),
                 coalesce(gender, ''), coalesce(email, ''), coalesce(department_id, '')))) AS tset
      FROM r GROUP BY student_id, snapshot_date),
q AS (SELECT *, lag(tset) OVER (PARTITION BY student_id ORDER BY snapshot_date) AS prev FROM s)
SELECT student_id, CASE WHEN prev IS NULL THEN 'new' WHEN tset <> prev THEN 'changed' ELSE 'unchanged' END
       AS change_type
FROM q WHERE snapshot_date = DATE '2026-03-01'
"""

# Reference SQL (DuckDB) for binding each staged enrollment to the student
# version valid on its date, the first version reaching back indefinitely.
POINT_IN_TIME_FACT_SQL = (
    "WITH versions AS (" + STUDENT_VERSIONS_SQL + "), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY effective_date) AS n FROM versions), "
    "last_run AS (SELECT max(snapshot_date) AS d FROM (SELECT snapshot_date FROM departments UNION ALL "
    "SELECT snapshot_date FROM courses UNION ALL SELECT snapshot_date FROM instructors UNION ALL "
    "SELECT snapshot_date FROM students)) "
    "SELECT e.load_seq, e.enrollment_id, e.student_id, e.enrollment_date, v.department_id AS student_department_id, "
    "v.email AS student_email FROM enrollments e JOIN last_run lr ON timezone('UTC', e.received_at) < "
    "CAST(lr.d AS TIMESTAMP) JOIN ranked v ON v.student_id = e.student_id "
    "AND (v.n = 1 OR v.effective_date <= e.enrollment_date) "
    "AND (v.expiry_date IS NULL OR e.enrollment_date < v.expiry_date) "
    "WHERE e.enrollment_date IS NOT NULL"
)


def _versions_sql(dim: model.Dimension) -> str:
    """DuckDB SQL for the versions of a Type 2 dimension, stated as in STUDENT_VERSIONS_SQL."""
    k = dim.natural
    text = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in dim.tracked)
    others = ", ".join(f"r.{c}" for c in dim.attributes if c != k)
    return f"""
WITH r AS (SELECT DISTINCT {", ".join(dim.attributes)}, snapshot_date FROM {dim.source} WHERE {k} IS NOT NULL),
s AS (SELECT {k}, snapshot_date, list_sort(list(DISTINCT concat_ws(chr(31), {text}))) AS tset
      FROM r GROUP BY {k}, snapshot_date),
q AS (SELECT *, lag(tset) OVER (PARTITION BY {k} ORDER BY snapshot_date) AS prev FROM s),
ch AS (SELECT {k}, snapshot_date FROM q WHERE prev IS NULL OR tset <> prev),
v AS (SELECT {k}, snapshot_date AS effective_date,
             lead(snapshot_date) OVER (PARTITION BY {k} ORDER BY snapshot_date) AS expiry_date FROM ch)
SELECT v.{k}, v.effective_date, v.expiry_date, v.expiry_date IS NULL AS is_current, {others}
FROM v JOIN r ON r.{k} = v.{k} AND r.snapshot_date = v.effective_date"""


# Reference SQL (DuckDB) for the version counts of the three Type 2 dimensions.
VERSION_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{dim.table}' AS table_name, CAST(count(*) AS BIGINT) AS total_versions,
       CAST(count(DISTINCT {dim.natural}) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_versions,
       CAST(count(*) FILTER (WHERE NOT is_current) AS BIGINT) AS historical_versions
FROM ({_versions_sql(dim)}) AS versions"""
    for dim in model.TYPE2
)


def _source_counts_sql(dim: model.Dimension) -> str:
    cols = ", ".join(dim.attributes)
    return (
        f"SELECT snapshot_date AS run_date, '{dim.source}' AS entity, count(*) AS source_rows, "
        f"count(DISTINCT ({cols})) AS distinct_rows FROM {dim.source} GROUP BY snapshot_date"
    )


def _open_keys_sql(dim: model.Dimension) -> str:
    # every key listed on or before a run date has exactly one open version (or one row, Type 1) after it
    return (
        f"SELECT d.d AS run_date, '{dim.source}' AS entity, count(DISTINCT s.{dim.natural}) AS loaded_rows "
        f"FROM dates d JOIN {dim.source} s ON s.snapshot_date <= d.d AND s.{dim.natural} IS NOT NULL GROUP BY d.d"
    )


# Reference SQL (DuckDB) for the per-run reconciliation of source, distinct and
# loaded rows. Loaded rows follow from the rules: a key keeps one open version
# once listed, and a fact row exists for each staged enrollment whose ids have
# been listed, whose date is in the calendar, per course row of the run's
# snapshot.
RECONCILE_LAYER_COUNTS_SQL = (
    "WITH dates AS (SELECT DISTINCT snapshot_date AS d FROM (SELECT snapshot_date FROM departments UNION ALL "
    "SELECT snapshot_date FROM courses UNION ALL SELECT snapshot_date FROM instructors UNION ALL "
    "SELECT snapshot_date FROM students)),\nsrc AS (\n"
    + "\nUNION ALL\n".join(_source_counts_sql(d) for d in model.DIMENSIONS)
    + """
UNION ALL
SELECT d.d, 'enrollments', count(*), count(DISTINCT (e.enrollment_id, e.student_id, e.course_id, e.instructor_id,
       e.enrollment_date, e.semester, e.grade, e.received_at, e.load_seq))
FROM dates d JOIN enrollments e ON timezone('UTC', e.received_at) < CAST(d.d AS TIMESTAMP) GROUP BY d.d),
loaded AS (
"""
    + "\nUNION ALL\n".join(_open_keys_sql(d) for d in model.DIMENSIONS)
    + """
UNION ALL
SELECT d.d, 'enrollments', count(*)
FROM dates d JOIN enrollments e ON timezone('UTC', e.received_at) < CAST(d.d AS TIMESTAMP)
JOIN courses cr ON cr.snapshot_date = d.d AND cr.course_id = e.course_id
WHERE e.enrollment_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
  AND EXISTS (SELECT 1 FROM students s WHERE s.student_id = e.student_id AND s.snapshot_date <= d.d)
  AND EXISTS (SELECT 1 FROM courses c WHERE c.course_id = e.course_id AND c.snapshot_date <= d.d)
  AND EXISTS (SELECT 1 FROM instructors i WHERE i.instructor_id = e.instructor_id AND i.snapshot_date <= d.d)
GROUP BY d.d)
SELECT s.run_date, s.entity, CAST(s.source_rows AS BIGINT) AS source_rows, CAST(s.distinct_rows AS BIGINT)
       AS distinct_rows, CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows
FROM src s LEFT JOIN loaded l ON l.run_date = s.run_date AND l.entity = s.entity
"""
)
