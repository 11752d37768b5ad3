"""Transcripts, terms and delivered files against small inputs whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

from stellate import model
from stellate.plans import deliveries, reports, warehouse
from stellate.streaming.feed_stream import FEED_SCHEMA

D = dt.date


def records(spark, rows):
    """Feed records made up for the tests: (load_seq, enrollment id, student, course, date, semester, grade)."""
    full = [(e, s, c, "I1", day, term, g, dt.datetime(2026, 6, 1, 0, 0, n % 60), n) for n, e, s, c, day, term, g in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_course_pairs(spark):
    taken = [("a", "C2", 1, "x"), ("a", "C1", 1, "x"), ("a", "C1", 1, "x"), ("a", "C3", 1, None), ("b", "C1", 1, "x"), ("b", "C2", 1, "x"), ("b", "C3", 2, "x")]
    fact = spark.createDataFrame(taken, "student_sk string, course_sk string, date_sk int, semester string")
    tables = {
        model.FACT_TABLE: fact,
        model.CALENDAR_TABLE: spark.createDataFrame([(1, 2025), (2, 2026)], "date_sk int, year int"),
        model.COURSES.table: fact.selectExpr("course_sk", "course_sk as course_id").distinct(),
        model.STUDENTS.table: fact.selectExpr("student_sk", "student_sk as student_id").distinct(),
    }
    assert [tuple(r) for r in reports.course_pairs_per_term(reports.Star(tables, {})).collect()] == [(2025, "x", "C1", "C2", 2)]


FILES = {
    "departments.csv": ["DepartmentID,DepartmentName", "D1,Arts"],
    "courses.csv": ["CourseID,CourseName,Credits,DepartmentID", "C1,Drawing,3,D1"],
    "instructors.csv": ["InstructorID,InstructorName,DepartmentID", "I1,Dr. Lee,D1"],
    "students.csv": ["StudentID,FirstName,LastName,Gender,DOB,Email,DepartmentID", 'S1,Ann,"Ray, Jr.",,2004-01-02,a@example.org,D1'],
    "enrollments.csv": [
        "EnrollmentID,StudentID,CourseID,InstructorID,EnrollmentDate,Semester,Grade",
        "E1,S1,C1,I1,2025-09-01,Semester 1,A",
        "E1,S1,C1,I1,2025-09-01,Semester 1,A",
        "E2,S9,C1,I1,2025-09-01,Semester 1,B",
    ],
}


def deliver(spark, folder, day, **changed):
    """Writes files made up for the test and reads them as a delivery."""
    folder.mkdir()
    for name, lines in FILES.items():
        (folder / name).write_text("\n".join(changed.get(name.split(".")[0], lines)) + "\n")
    return deliveries.read_csv_folder(spark, str(folder), day).selectExpr(f"replace(file_name, '_1.csv', '_{day:%m}.csv') as file_name", "line_no", "line", "delivered_on")


def test_csv_files_reach_the_fact_and_a_failed_delivery_changes_nothing(spark, tmp_path):
    first = deliver(spark, tmp_path / "a", D(2025, 10, 1))
    twice = [*FILES["courses.csv"], "C1,Painting,3,D1"]
    second = deliver(spark, tmp_path / "b", D(2025, 11, 1), courses=twice, enrollments=FILES["enrollments.csv"][:2])
    store = deliveries.load_deliveries(first.union(second), str(tmp_path / "warehouse"))
    rows = [tuple(r) for r in deliveries.delivered_enrollments(store).collect()]
    assert rows == 2 * [("E1", "S1", "D1", D(2025, 10, 1), "C1", "I1", 20250901, D(2025, 9, 1), "Semester 1", "A", 3)]
    counts = store.manifest().counts
    assert (counts["staged.enrollments"], counts["dropped.enrollments"], counts["dropped.enrollments.student"]) == (3, 1, 1)
    assert [r.run_date for r in store.failed_runs()] == [D(2025, 11, 1)]
