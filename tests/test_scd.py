"""Type 1 and Type 2 merge rules on small snapshots built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stellate import model
from stellate.operators.scd import LoadConflict, classify_changes, distinct_snapshot, scd1_merge, scd2_merge
from stellate.plans.warehouse import TABLE_SCHEMAS

TS = dt.datetime(2026, 1, 1, 12, 0)
D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)
COURSE_COLS = "course_id string, course_name string, credits int, department_id string"
STUDENT_COLS = (
    "student_id string, first_name string, last_name string, gender string, dob date, email string, "
    "department_id string"
)


def replay(spark, dim, snapshots, schema):
    """Run the Type 2 merge over a list of (date, rows); return all versions."""
    empty = spark.createDataFrame([], TABLE_SCHEMAS[dim.table])
    open_v, closed, max_key = empty, [], 0
    for d, rows in snapshots:
        snap = spark.createDataFrame(rows, schema)
        step = scd2_merge(open_v, snap, dim, d, TS, max_key)
        max_key += step.opened_count
        open_v = spark.createDataFrame(step.open.collect(), TABLE_SCHEMAS[dim.table])
        closed += step.closed.collect()
    return open_v.collect() + closed


def test_value_going_back_opens_a_third_version(spark):
    snaps = [
        (D1, [("C1", "Maths", 3, "D1")]),
        (D2, [("C1", "Physics", 3, "D1")]),
        (D3, [("C1", "Maths", 3, "D1")]),
    ]
    versions = sorted(replay(spark, model.COURSES, snaps, COURSE_COLS), key=lambda r: r["effective_date"])
    assert [v["course_name"] for v in versions] == ["Maths", "Physics", "Maths"]
    assert [v["expiry_date"] for v in versions] == [D2, D3, None]
    assert [v["is_current"] for v in versions] == [False, False, True]
    assert len({v["course_sk"] for v in versions}) == 3


def test_null_credits_differ_from_zero_but_null_name_equals_empty(spark):
    snaps = [
        (D1, [("C1", None, None, "D1")]),
        (D2, [("C1", "", 0, "D1")]),
    ]
    versions = replay(spark, model.COURSES, snaps, COURSE_COLS)
    assert len(versions) == 2  # credits NULL -> 0 is a change
    snaps = [(D1, [("C2", None, 3, "D1")]), (D2, [("C2", "", 3, "D1")])]
    assert len(replay(spark, model.COURSES, snaps, COURSE_COLS)) == 1  # NULL name -> '' is not


def test_dob_alone_is_ignored_and_arrives_with_the_next_change(spark):
    base = ("S1", "Ana", "Lee", "Female", dt.date(2000, 1, 1), "ana@example.test", "D1")
    new_dob = base[:4] + (dt.date(2000, 1, 2),) + base[5:]
    new_mail = new_dob[:5] + ("ana.lee@example.test",) + new_dob[6:]
    snaps = [(D1, [base]), (D2, [new_dob]), (D3, [new_mail])]
    versions = sorted(replay(spark, model.STUDENTS, snaps, STUDENT_COLS), key=lambda r: r["effective_date"])
    assert [v["effective_date"] for v in versions] == [D1, D3]
    assert versions[1]["dob"] == dt.date(2000, 1, 2)
    assert versions[1]["email"] == "ana.lee@example.test"


def test_absent_key_stays_current_and_repeats_collapse(spark):
    snaps = [
        (D1, [("C1", "A", 3, "D1"), ("C2", "B", 3, "D1"), ("C2", "B", 3, "D1")]),
        (D2, [("C2", "B", 3, "D1")]),
    ]
    versions = replay(spark, model.COURSES, snaps, COURSE_COLS)
    assert sorted((v["course_id"], v["is_current"]) for v in versions) == [("C1", True), ("C2", True)]


def test_case_and_trailing_blanks_count_as_changes(spark):
    snaps = [(D1, [("C1", "Maths", 3, "D1")]), (D2, [("C1", "MATHS", 3, "D1")]), (D3, [("C1", "MATHS ", 3, "D1")])]
    assert len(replay(spark, model.COURSES, snaps, COURSE_COLS)) == 3


def test_two_differing_rows_for_a_new_key_fail(spark):
    snaps = [(D1, [("C1", "A", 3, "D1"), ("C1", "B", 3, "D1")])]
    with pytest.raises(LoadConflict):
        replay(spark, model.COURSES, snaps, COURSE_COLS)


def test_two_rows_matching_the_open_version_pass(spark):
    base = ("S1", "Ana", "Lee", None, dt.date(2000, 1, 1), "a@example.test", "D1")
    other_dob = base[:3] + ("",) + (dt.date(1999, 1, 1),) + base[5:]
    snaps = [(D1, [base]), (D2, [base, other_dob])]
    assert len(replay(spark, model.STUDENTS, snaps, STUDENT_COLS)) == 1


def test_null_key_fails(spark):
    with pytest.raises(LoadConflict):
        replay(spark, model.COURSES, [(D1, [(None, "A", 3, "D1")])], COURSE_COLS)


def test_keys_do_not_depend_on_input_partitioning(spark):
    rows = [(f"C{i:03d}", f"name {i}", i % 5, "D1") for i in range(200)]
    empty = spark.createDataFrame([], TABLE_SCHEMAS[model.COURSES.table])
    a = spark.createDataFrame(rows, COURSE_COLS)
    b = spark.createDataFrame(list(reversed(rows)), COURSE_COLS).repartition(7)
    ka = {r["course_id"]: r["course_sk"] for r in scd2_merge(empty, a, model.COURSES, D1, TS, 10).open.collect()}
    kb = {r["course_id"]: r["course_sk"] for r in scd2_merge(empty, b, model.COURSES, D1, TS, 10).open.collect()}
    assert ka == kb
    assert sorted(ka.values()) == list(range(11, 211))


def test_classify_changes(spark):
    empty = spark.createDataFrame([], TABLE_SCHEMAS[model.COURSES.table])
    first = spark.createDataFrame([("C1", "A", 3, "D1"), ("C2", "B", 3, "D1")], COURSE_COLS)
    open_v = scd2_merge(empty, first, model.COURSES, D1, TS, 0).open
    snap = distinct_snapshot(
        spark.createDataFrame([("C1", "A", 3, "D1"), ("C2", "B", 4, "D1"), ("C3", "C", 3, "D1")], COURSE_COLS),
        model.COURSES,
    )
    got = {r["course_id"]: r["change_type"] for r in classify_changes(open_v, snap, model.COURSES).collect()}
    assert got == {"C1": "unchanged", "C2": "changed", "C3": "new"}


def test_type1_rules(spark):
    dim = model.DEPARTMENTS
    empty = spark.createDataFrame([], TABLE_SCHEMAS[dim.table])
    cols = "department_id string, department_name string"
    s1 = spark.createDataFrame([("D1", "Arts"), ("D2", "Law"), ("D2", "Law")], cols)
    state = spark.createDataFrame(scd1_merge(empty, s1, dim, TS, 0).collect(), TABLE_SCHEMAS[dim.table])
    keys = {r["department_id"]: r["department_sk"] for r in state.collect()}
    s2 = spark.createDataFrame([("D1", None), ("D2", "Laws"), ("D3", "Music")], cols)
    after = {r["department_id"]: r for r in scd1_merge(state, s2, dim, TS, 2).collect()}
    assert after["D1"]["department_name"] == "Arts"  # NULL name leaves a stored department alone
    assert after["D2"]["department_name"] == "Laws"
    assert after["D2"]["department_sk"] == keys["D2"]
    assert after["D3"]["department_sk"] == 3
    with pytest.raises(LoadConflict):
        scd1_merge(state, spark.createDataFrame([("D9", None)], cols), dim, TS, 2).collect()
