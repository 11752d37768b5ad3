"""Dense, stable surrogate keys without a single-partition window.

A global ``row_number()`` would pull every row into one task. Instead rows are
split into ranges of the ordering columns, with bounds from a sample, and
sorted inside each range. Each row gets its position inside its partition, the
partition sizes (one number per partition) give each partition its offset, and
``key = start + offset + position + 1``. So keys follow the order of the whole
table, however it is split. The numbered rows are checkpointed once so that a
recomputation after a lost executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition in the upper bits


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start + 1, start + 2, ...``.

    Rows are numbered in ``order_by`` order, NULLs first. ``order_by`` should
    identify a row for keys to be the same on every run; ties are numbered in an
    arbitrary but materialised order. ``df`` is read twice, once for the sample.
    """
    return assign_keys_counted(df, order_by, key, start, partitions)[0]


def assign_keys_counted(
    df: DataFrame,
    order_by: Sequence[str],
    key: str,
    start: int = 0,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """:func:`assign_keys` that also returns the number of rows keyed."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [F.col(c).asc_nulls_first() for c in order_by]
    spread = df.repartitionByRange(*([] if partitions is None else [partitions]), *cols)
    stable = spread.sortWithinPartitions(*cols).checkpoint(eager=True)
    return number_stable(stable, key, start)


def number_stable(stable: DataFrame, key: str, start: int = 0) -> tuple[DataFrame, int]:
    """Number the rows of a checkpointed DataFrame ``start + 1, start + 2, ...``.

    ``stable`` must read back the same rows in the same partitions and order
    every time (a reliable checkpoint does), so the numbering is fixed. Rows
    are numbered in partition order and, inside a partition, in stored order.
    Returns the numbered rows and their count.
    """
    spark = stable.sparkSession
    numbered = stable.withColumn("_kid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_kid"), _POSITION_BITS)
    pos = F.col("_kid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = numbered.groupBy(part.alias("_part")).agg((F.max(pos) + 1).alias("_size")).collect()
    offsets, running = [], 0
    for r in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((int(r["_part"]), running))
        running += int(r["_size"])
    if not offsets:
        return stable.withColumn(key, F.lit(None).cast("long")), 0
    # one row per non-empty partition: bounded by the partition count, not the data
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    out = numbered.withColumn("_part", part).join(F.broadcast(offset_df), "_part")
    keyed = out.withColumn(key, (F.lit(start) + F.col("_offset") + pos + 1).cast("long")).drop(
        "_kid", "_part", "_offset"
    )
    return keyed, running
