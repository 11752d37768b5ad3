"""A stored table with one row per key, split into parts by a hash of the key.

A batch is merged by rewriting only the parts that its keys fall into; all other
files stay. A merge becomes visible when its line in the commit log is written,
so a stopped merge leaves the previous table, and a repeated one changes nothing.
One writer at a time is assumed.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "version long, parts int, note string, files array<struct<part: int, path: string, rows: long>>"
PART = "_part"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, source: str = "parquet") -> DataFrame:
    """The table at ``path``, or no rows where the path doesn't exist yet; other errors are raised."""
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


@dataclass
class TableState:
    """The newest committed version: its number of parts, the caller's note, and path and rows of each part."""

    version: int = -1
    parts: int = 0
    note: str | None = None
    files: dict[int, tuple[str, int]] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.files.values())


class KeyedTable:
    """One row per value of ``key``; among rows of a key the greatest by the ``order`` columns stays.

    Equal rows count once, so the table doesn't depend on how rows are cut into
    batches or how often a batch comes, provided that ``order`` tells a key's rows
    apart. NULL is a key like any other, and a NULL in ``order`` is the smallest value.
    Once parts hold over twice ``rows_per_part`` rows, the table is split anew, into at most
    ``MAX_PARTS``, so that the commit log stays small.
    """

    MAX_PARTS = 10_000
    MAX_REPEATS = 1000

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, key: str, order: Sequence[str], rows_per_part: int = 250_000
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = order
        self.rows_per_part = rows_per_part

    def state(self) -> TableState:
        log = read_or_empty(self.spark, f"{self.root}/commits", COMMIT_SCHEMA, "json")
        last = log.orderBy(F.desc("version")).select("version", "parts", "note").first()
        if last is None:
            return TableState()
        files = (
            log.where(F.col("parts") == last["parts"])
            .select("version", F.inline("files"))
            .groupBy("part")
            .agg(F.max_by(F.struct("path", "rows"), "version").alias("file"))
            .collect()
        )
        return TableState(last["version"], last["parts"], last["note"], {r["part"]: tuple(r["file"]) for r in files})

    def read(self, state: TableState | None = None) -> DataFrame:
        return self._read_parts(state or self.state(), None)

    def _read_parts(self, state: TableState, parts: set[int] | None) -> DataFrame:
        paths = [path for part, (path, _) in sorted(state.files.items()) if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _newest(self, rows: DataFrame, *within: str) -> DataFrame:
        columns = self.schema.fieldNames()
        best = F.max_by(F.struct(*columns), F.struct(*self.order))
        return rows.groupBy(*within, self.key).agg(best.alias("_row")).select(*within, "_row.*")

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int")

    def merge(self, batch: DataFrame, note: str | None = None, state: TableState | None = None, stored: bool = False) -> TableState:
        """Merge ``batch`` and commit it with ``note``; without a note, an empty batch commits nothing.

        A ``stored`` batch gives the same rows each time it is read. Its keys are counted first, so that its rows
        move only once where few keys repeat.
        Returns the new state, which spares the next merge reading the log if passed as ``state``.
        """
        state = state or self.state()
        fresh = batch.select(self.schema.fieldNames())
        keys = fresh.groupBy(self.key).agg(F.count(F.lit(1)).alias("_n")).persist() if stored else None
        if keys is None or not self._few_repeat(keys):
            if keys is not None:
                keys.unpersist()
            # one row per key before rows move, so that a key with very many records is no burden to its part
            fresh = keys = self._newest(fresh).persist()
        try:
            parts = state.parts
            if not state.files or state.rows > 2 * self.rows_per_part * parts:
                needed = math.ceil((state.rows + keys.count()) / self.rows_per_part)
                parts = max(parts, 1, min(needed, self.MAX_PARTS))
            touched = {r[0] for r in keys.select(self._part(parts)).distinct().collect()}
            if not touched and note is None:
                return state
            split_anew = parts != state.parts
            files = {}
            if touched or (split_anew and state.files):
                old = self._read_parts(state, None if split_anew else touched)
                files = self._write(old.unionByName(fresh), parts, parts if split_anew else len(touched))
            change = TableState(state.version + 1, parts, note if note is not None else state.note, files)
            self._commit(change)
        finally:
            keys.unpersist()
        kept = {} if split_anew else state.files
        return replace(change, files=kept | files)

    def _few_repeat(self, keys: DataFrame) -> bool:
        """Whether most records are the only ones of their key, and no key has more than ``MAX_REPEATS``."""
        found = keys.agg(F.count(F.lit(1)).alias("keys"), F.sum("_n").alias("records"), F.max("_n").alias("most")).first()
        return (found["most"] or 0) <= self.MAX_REPEATS and (found["records"] or 0) <= 2 * found["keys"]

    def _write(self, rows: DataFrame, parts: int, tasks: int) -> dict[int, tuple[str, int]]:
        """Write the newest row of each key, a folder per part; the grouping needs no exchange besides that by part."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        placed = rows.withColumn(PART, self._part(parts)).repartition(tasks, PART)
        self._newest(placed, PART).write.partitionBy(PART).parquet(folder)
        sizes = self.spark.read.parquet(folder).groupBy(PART).count().collect()
        return {r[PART]: (f"{folder}/{PART}={r[PART]}", r["count"]) for r in sizes}

    def _commit(self, state: TableState) -> None:
        files = [(part, path, rows) for part, (path, rows) in state.files.items()]
        line = self.spark.createDataFrame([(state.version, state.parts, state.note, files)], COMMIT_SCHEMA)
        line.coalesce(1).write.mode("append").json(f"{self.root}/commits")
