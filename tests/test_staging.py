"""Parsing and validation of raw extract lines; every line here is made up for the test."""

import datetime as dt

from stellate.sources.staging import bad_lines, judged_lines, rejected_files, staged_rows

COLS = "file_name string, line_no long, line string, delivered_on date"
D = dt.date(2026, 1, 5)


def lines(spark, rows):
    return spark.createDataFrame([(f, n, text, D) for f, n, text in rows], COLS)


def test_quotes_empty_strings_and_nulls(spark):
    df = lines(
        spark,
        [
            ("courses_000001.csv", 1, "CourseID,CourseName,Credits,DepartmentID"),
            ("courses_000001.csv", 2, 'C1,"Maths, advanced",3,D1'),
            ("courses_000001.csv", 3, 'C2,"The ""Best"" course",,""'),
            ("courses_000001.csv", 4, "C3, padded ,-4,D2"),
        ],
    )
    got = {r["course_id"]: r for r in staged_rows(judged_lines(df), "courses").collect()}
    assert got["C1"]["course_name"] == "Maths, advanced"
    assert got["C2"]["course_name"] == 'The "Best" course'
    assert got["C2"]["credits"] is None
    assert got["C2"]["department_id"] == ""
    assert got["C3"]["course_name"] == " padded "
    assert got["C3"]["credits"] == -4


def test_bad_lines_reject_the_whole_file(spark):
    long_id = "S" + "0" * 50
    df = lines(
        spark,
        [
            ("students_000002.csv", 1, "StudentID,FirstName,LastName,Gender,DOB,Email,DepartmentID"),
            ("students_000002.csv", 2, "S1,Ana,Lee,Female,2001-02-03,a@example.test,D1"),
            ("students_000002.csv", 3, f"{long_id},Ana,Lee,Female,2001-02-03,a@example.test,D1"),
            ("students_000002.csv", 4, "S3,Ana,Lee,Female,2001-02-30,a@example.test,D1"),
            ("students_000002.csv", 5, "S4,Ana,Lee"),
            ("students_000002.csv", 6, "   "),
            ("students_000003.csv", 1, "StudentID,FirstName,LastName,Gender,DOB,Email,DepartmentID"),
            ("students_000003.csv", 2, "S5,Bo,Kim,,2001-02-03,b@example.test,D2"),
            ("courses_000004.csv", 1, "CourseID,CourseName,Credits,DepartmentID"),
            ("courses_000004.csv", 2, "C1,Maths,three,D1"),
            ("courses_000004.csv", 3, "C2,Maths,99999999999,D1"),
        ],
    )
    judged = judged_lines(df)
    problems = {(r["file_name"], r["line_no"]): (r["problem"], r["column"]) for r in bad_lines(judged).collect()}
    assert problems == {
        ("students_000002.csv", 3): ("too_long", "StudentID"),
        ("students_000002.csv", 4): ("bad_date", "DOB"),
        ("students_000002.csv", 5): ("field_count", None),
        ("students_000002.csv", 6): ("blank", None),
        ("courses_000004.csv", 2): ("bad_integer", "Credits"),
        ("courses_000004.csv", 3): ("bad_integer", "Credits"),
    }
    staged = staged_rows(judged, "students").collect()
    assert [r["student_id"] for r in staged] == ["S5"]
    assert staged[0]["gender"] is None
    rejected = {r["file_name"]: r for r in rejected_files(judged).collect()}
    assert set(rejected) == {"students_000002.csv", "courses_000004.csv"}
    assert (rejected["students_000002.csv"]["bad_lines"], rejected["students_000002.csv"]["first_bad_line"]) == (4, 3)
    assert rejected["students_000002.csv"]["data_lines"] == 5
