"""Data checks that replace database constraints, each returning a DataFrame.

A check returns violating rows or counts; the load publishes a run only when
every check comes back clean.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.model import Dimension


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per required column: ``table_name, column_name, null_count``.

    Each table is scanned once, with one ``count_if`` per column.
    """
    frames = []
    for name, cols in required.items():
        agg = tables[name].agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        frames.append(
            agg.unpivot([], list(cols), "column_name", "null_count").select(
                F.lit(name).alias("table_name"), "column_name", "null_count"
            )
        )
    return _union(frames)


def _label(tag: Column, names: Sequence[str]) -> Column:
    """The name at position ``tag`` of ``names`` (tags keep shuffled rows narrow)."""
    out = F.lit(None).cast("string")
    for i, name in enumerate(names):
        out = F.when(tag == i, F.lit(name)).otherwise(out)
    return out


def duplicate_values(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Values that occur more than once: ``table_name, column_name, key_value, occurrences``.

    Whole numbers are first counted against bitmaps, one for every 32,768 neighbouring
    values: where a bitmap has fewer bits than the column has rows, a value repeats.
    Only values from such stretches are then grouped and counted, so the keys of a
    sound table are never shuffled, only its bitmaps. Text is grouped right away.
    """
    numbers, texts = [], []
    for i, (name, col) in enumerate(columns):
        df = tables[name]
        integral = isinstance(df.schema[col].dataType, (T.LongType, T.IntegerType, T.ShortType))
        (numbers if integral else texts).append(
            df.where(F.col(col).isNotNull()).select(
                F.lit(i).alias("_tag"),
                (F.col(col).cast("long") if integral else F.lit(None).cast("long")).alias("_num"),
                (F.lit(None).cast("string") if integral else F.col(col).cast("string")).alias("_text"),
            )
        )
    if numbers:
        numbers = [_near_repeats(_union(numbers))]
    tag = F.col("_tag")
    return (
        _union(numbers + texts)
        .groupBy("_tag", "_num", "_text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            _label(tag, [name for name, _ in columns]).alias("table_name"),
            _label(tag, [col for _, col in columns]).alias("column_name"),
            F.coalesce(F.col("_text"), F.col("_num").cast("string")).alias("key_value"),
            "occurrences",
        )
    )


# Stretches of values that hold a repeat are told apart by their remainder, so that the set of them stays small.
_STRETCHES = 1024


def _near_repeats(values: DataFrame) -> DataFrame:
    """Rows of ``_tag`` and ``_num`` from stretches of numbers in which some value repeats."""
    bucket = F.bitmap_bucket_number("_num")
    stretch = F.struct("_tag", F.pmod(bucket, F.lit(_STRETCHES)).alias("stretch"))
    repeating = (
        values.groupBy("_tag", bucket.alias("_bucket"), stretch.alias("_stretch"))
        .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("_num"))).alias("_values"), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_values") < F.col("_rows"))
        .agg(F.collect_set("_stretch"))
    )
    return values.where(F.array_contains(repeating.scalar(), stretch))


def multiple_current(tables: Mapping[str, DataFrame], dims: Sequence[Dimension]) -> DataFrame:
    """Natural keys with more than one open version: ``table_name, key_value, current_versions``.

    One aggregation over the open versions of all the dimensions.
    """
    frames = [
        tables[dim.table]
        .where(F.col("is_current"))
        .select(F.lit(i).alias("_tag"), F.col(dim.natural).cast("string").alias("key_value"))
        for i, dim in enumerate(dims)
    ]
    return (
        _union(frames)
        .groupBy("_tag", "key_value")
        .agg(F.count(F.lit(1)).alias("current_versions"))
        .where(F.col("current_versions") > 1)
        .select(_label(F.col("_tag"), [d.table for d in dims]).alias("table_name"), "key_value", "current_versions")
    )


def missing_references(
    fact: DataFrame,
    tables: Mapping[str, DataFrame],
    references: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Per fact reference, fact rows whose key is NULL or matches no dimension row.

    The fact is read once: its reference columns are counted per distinct
    value (a map-side partial aggregate, so the shuffle carries distinct keys,
    not fact rows), then joined with the keys of all the dimensions at once.
    """
    spark = fact.sparkSession
    refs = [F.struct(F.lit(i).alias("_ref"), F.col(col).cast("long").alias("_v")) for i, (col, _, _) in enumerate(references)]
    per_value = (
        fact.select(F.explode(F.array(*refs)).alias("_r"))
        .select("_r._ref", "_r._v")
        .groupBy("_ref", "_v")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keys = _union(
        [
            tables[target].select(F.lit(i).alias("_ref"), F.col(key).cast("long").alias("_v"))
            for i, (_, target, key) in enumerate(references)
        ]
    ).distinct().withColumn("_hit", F.lit(True))
    missing = (
        per_value.join(keys, ["_ref", "_v"], "left")
        .where(F.col("_hit").isNull())
        .select("_ref", "_rows")
    )
    zeros = spark.createDataFrame([(i, 0) for i in range(len(references))], "_ref int, _rows long")
    return (
        missing.unionByName(zeros)
        .groupBy("_ref")
        .agg(F.sum("_rows").cast("long").alias("missing_rows"))
        .select(_label(F.col("_ref"), [col for col, _, _ in references]).alias("reference"), "missing_rows")
    )


def version_stats(tables: Mapping[str, DataFrame], dims: Sequence[Dimension]) -> DataFrame:
    """Versions, distinct keys, current and historical rows per Type 2 dimension."""
    frames = []
    for dim in dims:
        frames.append(
            tables[dim.table].agg(
                F.lit(dim.table).alias("table_name"),
                F.count(F.lit(1)).alias("total_versions"),
                F.count_distinct(dim.natural).alias("distinct_keys"),
                F.count_if(F.col("is_current")).cast("long").alias("current_versions"),
                F.count_if(~F.col("is_current")).cast("long").alias("historical_versions"),
            )
        )
    return _union(frames)


def row_difference(before: DataFrame, after: DataFrame, ignore: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Rows added and removed between two versions of a table, with multiplicity."""
    cols = [c for c in before.columns if c not in ignore]
    b = before.select(cols)
    a = after.select(cols)
    return a.exceptAll(b), b.exceptAll(a)


def diff_counts(name: str, before: DataFrame, after: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row: ``table_name, rows_before, rows_after, added, removed`` between two versions of a table.

    Rows are compared on every column but ``ignore``, with multiplicity and
    NULLs equal, in a single aggregation over both versions: each distinct
    row counts its copies on either side, and the surplus on one side is
    what was added or removed.
    """
    cols = [c for c in before.columns if c not in ignore]
    sides = before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    per_row = sides.groupBy(*cols).agg(F.sum("_b").alias("_nb"), F.sum("_a").alias("_na"))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return per_row.agg(
        F.lit(name).alias("table_name"),
        total("_nb").alias("rows_before"),
        total("_na").alias("rows_after"),
        total(F.greatest(F.col("_na") - F.col("_nb"), F.lit(0))).alias("added"),
        total(F.greatest(F.col("_nb") - F.col("_na"), F.lit(0))).alias("removed"),
    )
