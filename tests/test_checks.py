"""The data checks on rows made up to break them."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellate import model
from stellate.operators import checks


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_numbers_and_texts_are_listed(spark):
    facts = spark.createDataFrame([(n,) for n in [*range(-3, 70_000), 5, 5, 65_536, 0, None, None]], "sk long")
    places = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None), (5, None), (5, "B")], "sk int, id string")
    found = checks.duplicate_values({"facts": facts, "places": places}, [("facts", "sk"), ("places", "sk"), ("places", "id")])
    assert _rows(found) == [
        ("facts", "sk", "0", 2), ("facts", "sk", "5", 3), ("facts", "sk", "65536", 2), ("places", "id", "b", 2), ("places", "sk", "5", 2),
    ]


def test_only_keys_near_a_repeat_are_grouped(spark):
    keys = spark.range(100_000).select(F.lit(0).alias("_tag"), F.col("id").alias("_num"))
    assert checks._near_repeats(keys).isEmpty()
    assert checks._near_repeats(keys.union(keys.where("_num = 40000"))).count() == 32_769
    assert checks.duplicate_values({"none": spark.range(0)}, [("none", "id")]).isEmpty()


def test_nulls_are_counted_per_required_column(spark):
    table = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    assert _rows(checks.null_counts({"t": table}, {"t": ["a", "b"]})) == [("t", "a", 1), ("t", "b", 2)]


def test_keys_with_two_open_versions_are_listed(spark):
    dim = model.STUDENTS
    rows = [("S1", True), ("S1", True), ("S2", True), ("S2", False), ("S3", False), ("S3", False)]
    table = spark.createDataFrame(rows, f"{dim.natural} string, is_current boolean")
    assert _rows(checks.multiple_current({dim.table: table}, [dim])) == [(dim.table, "S1", 2)]


def test_fact_rows_without_their_dimension_row_are_counted(spark):
    fact = spark.createDataFrame([(1, 7), (1, 8), (2, None), (None, 7)], "a_sk long, b_sk long")
    tables = {"a": spark.createDataFrame([(1,)], "a_sk long"), "b": spark.createDataFrame([(7,), (8,)], "b_sk long")}
    found = checks.missing_references(fact, tables, [("a_sk", "a", "a_sk"), ("b_sk", "b", "b_sk")])
    assert _rows(found) == [("a_sk", 2), ("b_sk", 1)]
