"""CSV records that span lines, against Python's csv module. All names are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from stellate.sources import records, staging

HEADER = "InstructorID,InstructorName,DepartmentID"


def lines_of(spark, files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    return records.table_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(records, "BLOCK_LINES", 2)


def written(tmp_path, rows):
    path = tmp_path / "instructors_1.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(HEADER + "\n")
        csv.writer(f, lineterminator="\n").writerows(rows)
    return path


def test_records_equal_the_csv_module(spark, small_blocks, tmp_path):
    rng = random.Random(3)
    pieces = ["Ann", "Lee", "\n", "\n\n", ",", '"', '",', "I9,x,D1", " ", "é"]
    rows = [(f"I{i}", "".join(rng.choices(pieces, k=rng.randrange(1, 7))), "D1") for i in range(60)]
    text = written(tmp_path, rows).read_text("utf-8").rstrip("\n")
    found = records.stage_records(lines_of(spark, {"instructors_1.csv": text}), str(tmp_path / "staged")).orderBy("first_line").collect()
    assert [tuple(r.fields) for r in found] == rows
    assert [r.last_line - r.first_line for r in found] == [name.count("\n") for _, name, _ in rows]
    typed = spark.read.parquet(str(tmp_path / "staged" / "instructors"))
    assert {(r.instructor_id, r.instructor_name) for r in typed.collect()} == {r[:2] for r in rows}


def test_a_folder_is_read_in_blocks_smaller_than_its_records(spark, tmp_path):
    rows = [(f"I{i}", "a name\nin\nthree, or more, lines " + "x" * 40, "D1") for i in range(30)]
    written(tmp_path, rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        lines = records.folder_lines(spark, str(tmp_path))
        assert lines.select("block").distinct().count() > 20
        found = records.judge_records(records.find_records(lines)).orderBy("first_line").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [tuple(r.fields) for r in found] == rows
    assert [r.first_line for r in found] == [2 + 3 * i for i in range(30)]


def test_bad_records_reject_their_file(spark, small_blocks, tmp_path):
    files = {
        "instructors_1.csv": f'{HEADER}\nI1,"Ann\nLee",D1\nI2,Bo,D1',
        "instructors_2.csv": f'{HEADER}\nI1,Ann,D1\nI2,"Bo,D1\nI3,Cy,D1\nI4,Di,D1',
        "instructors_3.csv": f"{HEADER}\nI1,Ann\n\nI2,Bo,D1",
        "instructors_4.csv": f'{HEADER}\nI1,{"x" * 201},D1\nI2,"' + "\n" * 2000 + '",D1',
        "instructors_5_late.csv": f'{HEADER}\nI5,"",\nI"6",a"b""c"d,D1',
        "rooms_1.csv": "RoomID\nR1",
    }
    found = records.stage_records(lines_of(spark, files), str(tmp_path / "staged")).collect()
    assert sorted((r.file_name[12:13], r.first_line, r.last_line, tuple(r.fields)) for r in found) == [
        ("1", 2, 3, ("I1", "Ann\nLee", "D1")),
        ("1", 4, 4, ("I2", "Bo", "D1")),
        ("5", 2, 2, ("I5", "", None)),
        ("5", 3, 3, ("I6", 'ab"cd', "D1")),
    ]
    rejected = spark.read.parquet(str(tmp_path / "staged" / "rejected")).collect()
    assert sorted((r.file_name[12:13], r.first_line, r.problem) for r in rejected) == [
        ("2", 3, "unclosed"), ("3", 2, "field_count"), ("3", 3, "blank"), ("4", 2, "too_long"), ("4", 3, "unclosed"),
    ]


def test_the_entity_is_the_name_before_the_first_underscore(spark, tmp_path):
    rows = [("courses_2026_1.csv", 1, "CourseID,CourseName,Credits,DepartmentID"), ("courses_2026_1.csv", 2, 'C1,"a, ""b""",3,D1')]
    lines = spark.createDataFrame([(*r, None) for r in rows], "file_name string, line_no long, line string, delivered_on date")
    staged = staging.stage_entity(lines, "courses", str(tmp_path / "out"))
    assert [tuple(r)[2:] for r in staged.collect()] == [("C1", 'a, "b"', 3, "D1")]
