"""Runs that their data fails, and the order of surrogate keys. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from stellate import jobs, model
from stellate.operators.keys import assign_keys
from stellate.plans.dimension_loads import replay_dimension
from stellate.plans.warehouse import full_load, load_counts

DAYS = [dt.date(2025, 3, 1), dt.date(2025, 7, 1), dt.date(2025, 11, 1)]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """On the second date a course is listed with two titles, while a student moves."""
    folder = tmp_path_factory.mktemp("source")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    write("departments", [("D1", "Law", d) for d in DAYS], "department_id string, department_name string, snapshot_date date")
    students = [(s, "A", "B", "F", None, "a@example.org", "D2" if s == "S1" and d == DAYS[1] else "D1", d) for d in DAYS for s in ("S1", "S2")]
    write("students", students, "student_id string, first_name string, last_name string, gender string, dob date, email string, department_id string, snapshot_date date")
    courses = [*(("C1", "Art", 5, "D1", d) for d in DAYS), ("C1", "Painting", 5, "D1", DAYS[1])]
    write("courses", courses, "course_id string, course_name string, credits int, department_id string, snapshot_date date")
    write("instructors", [("I1", "Lee", "D1", d) for d in DAYS], "instructor_id string, instructor_name string, department_id string, snapshot_date date")
    at = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    write(
        "enrollments",
        [("E1", "S1", "C1", "I1", at.date(), "Semester 1", "A", at, 1)],
        "enrollment_id string, student_id string, course_id string, instructor_id string, enrollment_date date, semester string, grade string, received_at timestamp, load_seq long",
    )
    return str(folder)


def test_a_run_with_a_conflict_publishes_nothing(spark, source, tmp_path):
    store = full_load(spark, source, str(tmp_path / "warehouse"))
    assert [m.run_date for m in store.manifests()] == [DAYS[0], DAYS[2]]
    assert [(r.run_date, "'C1'" in r.reason) for r in store.failed_runs()] == [(DAYS[1], True)]
    # the student's move was only in the failed run
    rows = {(r.run_date, r.table_name): (r.rows, r.current_rows) for r in load_counts(store).collect()}
    assert rows[DAYS[2], model.STUDENTS.table] == (2, 2)
    assert rows[DAYS[2], model.FACT_TABLE] == (1, 1)

    resumed = full_load(spark, source, str(tmp_path / "warehouse"))
    assert [m.attempt for m in resumed.manifests()] == [m.attempt for m in store.manifests()]
    assert len(resumed.failed_runs()) == 1

    versions = replay_dimension(store, source, model.STUDENTS).where("student_id = 'S1'").orderBy("effective_date").collect()
    assert [(r.department_id, r.effective_date, r.expiry_date) for r in versions] == [("D1", DAYS[0], DAYS[1]), ("D2", DAYS[1], DAYS[2]), ("D1", DAYS[2], None)]
    assert [r.course_name for r in replay_dimension(store, source, model.COURSES).collect()] == ["Art"]
    assert replay_dimension(store, source, model.DEPARTMENTS).count() == 1

    store.reset()
    assert store.manifests() == [] and store.failed_runs() == []
    assert all(t.isEmpty() for t in store.tables().values())


def test_jobs_run_when_nothing_could_be_published(spark, source, tmp_path):
    for name in ("departments", "students", "instructors", "enrollments", "courses"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "courses":
            rows = rows.selectExpr("string(null) as course_id", "course_name", "credits", "department_id", "snapshot_date")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.warehouse_full_load(spark, str(tmp_path)).isEmpty()
    assert jobs.load_students_scd2(spark, str(tmp_path)).count() == 4
    assert {(r.added, r.removed) for r in jobs.check_idempotent_rerun(spark, str(tmp_path)).collect()} == {(0, 0)}
    assert jobs.student_transcripts(spark, str(tmp_path)).isEmpty()
    assert jobs.unmatched_enrollments(spark, str(tmp_path)).count() == 1


def test_changes_of_students_need_no_enrollments(spark, tmp_path):
    days = [dt.date(2025, 11, 1), jobs.CHANGE_RUN_DATE]
    students = [("S1", "D1", days[0]), ("S2", "D1", days[0]), ("S1", "D2", days[1]), ("S2", "D1", days[1]), ("S3", "D1", days[1])]
    rows = spark.createDataFrame(students, "student_id string, department_id string, snapshot_date date")
    names = [f"string(null) as {c}" for c in ("first_name", "last_name", "gender", "email")]
    rows.selectExpr("*", *names, "date(null) as dob").write.parquet(f"{tmp_path}/students.parquet")
    for name in ("departments", "courses", "instructors"):
        rows.select("snapshot_date").write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.student_id: r.change_type for r in jobs.change_detection(spark, str(tmp_path)).collect()}
    assert found == {"S1": "changed", "S2": "unchanged", "S3": "new"}


def test_keys_follow_the_order_of_the_whole_table(spark):
    rows = spark.range(3000).selectExpr("concat('K', lpad(pmod(id * 7919, 3000), 5, '0')) as name").repartition(7)
    keyed = assign_keys(rows, ["name"], "key", start=10, partitions=6)
    assert keyed.rdd.getNumPartitions() > 1
    found = [(r.key, r.name) for r in keyed.orderBy("key").collect()]
    assert found == [(i + 11, f"K{i:05d}") for i in range(3000)]
