"""Stable assignment of documents to shards by jump consistent hashing.

A key jumps through ever higher shard numbers, each jump drawn from a generator
that the key seeds, and stays where the next jump would leave the range. There
is no ring table, and when a shard is appended only the keys that jump into it
move: about one in ``shards + 1``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a shard that are numbered at the same time.
PARTS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key; a NULL key is a key of its own.

    Each jump from shard ``b`` goes to ``floor((b + 1) / u)``, with ``u`` in
    (0, 1] drawn from the key and ``b``. A key makes about ``ln(shards)`` jumps;
    the bound on steps is beyond any key that can occur.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    steps = min(shards, 64 + math.ceil(4 * math.log(shards)))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        u = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        after = F.least(F.floor((at + 1) / u), F.lit(shards).cast("long"))
        return F.when(at < shards, F.struct(at.alias("at"), after.alias("next"))).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump, lambda s: s["at"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard, and place within the shard, of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``,
    ``shard``, ``slot`` (from 0 without gaps in each shard) and ``grown_shard``,
    the shard when there is one more. The ``doc_id`` and the number of shards
    alone decide the shard, so equal texts under different ids may part and
    repeated rows stay together. A NULL text counts as empty.

    A shard is numbered in parts, so that no task sorts a whole shard; the
    parts' sizes, ``shards * PARTS`` rows at most, are broadcast.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
    )
    rows = rows.select(
        "*",
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int").alias("part"),
    )
    return number_slots(rows, "shard", "part", ["doc_id", "text_crc32"]).drop("part")


def number_slots(rows: DataFrame, group: str, part: str, order: list[str]) -> DataFrame:
    """Adds ``slot``: a number from 0 without gaps within ``group``, by part and then by ``order``."""
    from pyspark.sql import Window

    sizes = rows.groupBy(group, part).agg(F.count(F.lit(1)).alias("part_rows"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, part, F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("part_start"))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(*order))
    numbered = rows.withColumn("part_row", within)
    return numbered.join(F.broadcast(starts), [group, part]).withColumn("slot", F.col("part_start") + F.col("part_row") - 1).drop("part_start", "part_row")
