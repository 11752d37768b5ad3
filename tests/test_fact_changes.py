"""The fact kept up to date by changes, against full rebuilds. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stellate import model
from stellate.operators.checks import diff_counts
from stellate.plans import fact_feed, fact_refresh
from stellate.plans.warehouse import WarehouseStore, full_load, run_load
from stellate.sources.tables import feed_before, read_table

DAYS = [dt.date(2025, 3, 1), dt.date(2025, 7, 1), dt.date(2025, 11, 1)]
FACT = model.FACT_TABLE


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Three snapshots: one of 30 students moves, a course changes credits and is then missing, another is listed twice."""
    folder = tmp_path_factory.mktemp("source")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    write("departments", [("D1", "Law", d) for d in DAYS], "department_id string, department_name string, snapshot_date date")
    students = [(f"S{i}", "A", "B", "F", None, f"s{i}@example.org", "D2" if i == 3 and d > DAYS[0] else "D1", d) for d in DAYS for i in range(30)]
    write("students", students, "student_id string, first_name string, last_name string, gender string, dob date, email string, department_id string, snapshot_date date")
    courses = [(f"C{i}", "Course", 5, "D1", d) for d in DAYS for i in range(2, 30)]
    courses += [("C0", "Course", 3, "D1", DAYS[0]), ("C0", "Course", 4, "D1", DAYS[1]), *(("C1", "Course", 5, "D1", d) for d in [*DAYS, DAYS[2]])]
    write("courses", courses, "course_id string, course_name string, credits int, department_id string, snapshot_date date")
    write("instructors", [("I1", "Lee", "D1", d) for d in DAYS], "instructor_id string, instructor_name string, department_id string, snapshot_date date")
    feed, start = [], dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
    for i in range(150):
        at = start + dt.timedelta(days=2 * i)
        course = "C0" if i in range(0, 25, 3) else "C1" if i in range(81, 150, 3) else f"C{i % 28 + 2}"
        feed.append((f"E{i}", f"S{i % 31}", course, "I1", at.date(), "Semester 1", None if i % 4 else "A", at, i))
    feed.append((*feed[5][:6], "B", start + dt.timedelta(days=150), 500))
    write("enrollments", feed, "enrollment_id string, student_id string, course_id string, instructor_id string, enrollment_date date, semester string, grade string, received_at timestamp, load_seq long")
    return str(folder)


@pytest.fixture(scope="module")
def store(spark, source, tmp_path_factory):
    return full_load(spark, source, str(tmp_path_factory.mktemp("warehouse")))


def test_updates_give_the_rows_of_a_rebuild(spark, source, store):
    runs = store.manifests()
    assert [m.run_date for m in runs] == DAYS
    assert all(fact_refresh.few_changes(m.counts) for m in runs[1:])
    for m in runs[1:]:
        rebuilt = run_load(spark, source, store, m.run_date, base=m, publish=False, feed=feed_before(read_table(spark, source, model.FEED), m.run_date))
        found = diff_counts(FACT, store.read(m, FACT), store.read(rebuilt, FACT), ("created_at", "enrollment_sk")).first()
        assert (found.added, found.removed) == (0, 0) and found.rows_before == m.counts[f"{FACT}.rows"] > 0
        keys = store.read(m, FACT).agg(F.count("enrollment_sk"), F.count_distinct("enrollment_sk"), F.max("enrollment_sk")).first()
        assert keys[0] == keys[1] and keys[2] <= m.max_keys[FACT]


def test_months_without_changes_keep_their_files(spark, source, store):
    last = store.manifests()[-1]
    again = run_load(spark, source, store, last.run_date, base=last, publish=False)
    assert again.paths[FACT] == last.paths[FACT]
    before, after = (set(m.paths[FACT]) for m in store.manifests()[1:])
    assert before & after


def test_changes_add_up_to_each_fact(spark, store):
    runs = fact_feed.store_changes(store)
    assert fact_feed.store_changes(store) == runs and len(runs) == len(DAYS)
    changes = [tuple(r) for r in fact_feed.read_changes(store, runs).collect()]
    assert len({c[:-1] for c in changes}) == len(changes) and all(c[-1] for c in changes)
    for m in store.manifests():
        fact = Counter(tuple(r) for r in fact_feed._seen(store, m, set(m.paths[FACT])).collect())
        total = Counter()
        for day, *row, change in changes:
            if day <= m.run_date:
                total[tuple(row)] += change
        assert +total == fact and min(total.values()) >= 0
    # new credits replace old ones, and a course listed twice doubles its rows
    assert {(c[8], c[9]) for c in changes if c[3] == "C0" and c[0] == DAYS[1]} >= {(3, -1), (4, 1)}
    assert any(c[3] == "C1" and c[0] == DAYS[2] and c[9] == 1 for c in changes)


def test_a_copy_follows_the_fact(spark, source, store, tmp_path):
    partial = full_load(spark, source, str(tmp_path / "warehouse"), until=DAYS[0])
    copy = str(tmp_path / "copy")
    assert fact_feed.follow_fact(WarehouseStore(spark, str(tmp_path / "none")), str(tmp_path / "empty")).collect() == []
    first = fact_feed.follow_fact(partial, copy).agg(F.sum("copies")).first()[0]
    assert first == partial.manifest().counts[f"{FACT}.rows"]
    full_load(spark, source, str(tmp_path / "warehouse"))
    for _ in range(2):
        rows = {tuple(r)[:-1]: r.copies for r in fact_feed.follow_fact(partial, copy).collect()}
        assert rows == Counter(tuple(r) for r in fact_feed._seen(store, store.manifest(), set(store.manifest().paths[FACT])).collect())
