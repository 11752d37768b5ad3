"""What each run adds to and removes from the enrollment fact, for copies kept elsewhere.

Rows are seen with the ids and values that users know instead of surrogate keys. Two
runs share the files of months that didn't change, so only the other files are read.
Changes are stored apart for each run. A copy notes which runs it has, fetches the
others and is the same however often it does so.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate import model
from stellate.plans.published import published_store
from stellate.plans.warehouse import FACT_SCHEMA, Manifest, WarehouseStore

SEEN = ["enrollment_id", "student_id", "course_id", "instructor_id", "enrollment_date", "semester", "grade", "credits"]
LOG_SCHEMA = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("attempt", T.StringType()), T.StructField("path", T.StringType())])
_TYPES = {d.natural: T.StructField(d.natural, T.StringType()) for d in model.TYPE2} | {f.name: f for f in FACT_SCHEMA}


def _seen(store: WarehouseStore, m: Manifest, paths: set[str]) -> DataFrame:
    """The fact rows of some of a run's files with the ids that their keys stand for."""
    rows = store.spark.read.schema(FACT_SCHEMA).parquet(*sorted(paths)) if paths else store.spark.createDataFrame([], FACT_SCHEMA)
    for dim in model.TYPE2:
        rows = rows.join(store.read(m, dim.table).select(dim.surrogate, dim.natural), dim.surrogate)
    return rows.select(SEEN)


def changes_between(store: WarehouseStore, before: Manifest | None, after: Manifest) -> DataFrame:
    """Each distinct fact row whose number of copies differs, with the ``change`` in copies."""
    old, new = (set(m.paths.get(model.FACT_TABLE, [])) if m else set() for m in (before, after))
    rows = _seen(store, after, new - old).withColumn("change", F.lit(1))
    if before:
        rows = rows.union(_seen(store, before, old - new).withColumn("change", F.lit(-1)))
    return rows.groupBy(SEEN).agg(F.sum("change").alias("change")).where("change != 0")


def _noted(store: WarehouseStore, folder: str) -> list[tuple]:
    """Run date, attempt and path of each run noted in ``folder``, oldest first; one small row per run."""
    return sorted(map(tuple, store.read_json(folder, LOG_SCHEMA)))


def _note(spark: SparkSession, folder: str, runs: list[tuple]) -> None:
    spark.createDataFrame(runs, LOG_SCHEMA).coalesce(1).write.mode("append").json(folder)


def store_changes(store: WarehouseStore) -> list[tuple]:
    """Stores the changes of every published run that has none yet; run date, attempt and path of all."""
    log = f"{store.gen_root}/fact_changes/log"
    known = {attempt for _, attempt, _ in _noted(store, log)}
    before = None
    for m in store.manifests():
        if m.attempt not in known:
            path = f"{store.gen_root}/fact_changes/{m.run_date.isoformat()}-{uuid.uuid4().hex[:12]}"
            changes_between(store, before, m).write.parquet(path)
            _note(store.spark, log, [(m.run_date, m.attempt, path)])
        before = m
    return _noted(store, log)


def read_changes(store: WarehouseStore, runs: list[tuple]) -> DataFrame:
    """The stored changes of ``runs`` behind their ``run_date``."""
    schema = T.StructType([*(_TYPES[name] for name in SEEN), T.StructField("change", T.LongType())])
    out = store.spark.createDataFrame([], schema).select(F.lit(None).cast("date").alias("run_date"), "*")
    for day, _, path in runs:
        out = out.union(store.spark.read.schema(schema).parquet(path).select(F.lit(day).alias("run_date"), "*"))
    return out


def follow_fact(store: WarehouseStore, folder: str) -> DataFrame:
    """Brings the copy of the fact in ``folder`` up to date: its distinct rows with their number of ``copies``.

    Only the changes of runs that the copy lacks are read. It is written anew next to
    the old one and noted last, so a stopped call leaves the copy as it was.
    """
    spark = store.spark
    noted = _noted(store, f"{folder}/log")
    have = {attempt for _, attempt, _ in noted}
    missing = [run for run in store_changes(store) if run[1] not in have]
    current = noted[-1][2] if noted else None
    if missing:
        rows = read_changes(store, missing).drop("run_date").withColumnRenamed("change", "copies")
        if current:
            rows = rows.union(spark.read.parquet(current))
        current = f"{folder}/rows-{uuid.uuid4().hex[:12]}"
        rows.groupBy(SEEN).agg(F.sum("copies").alias("copies")).where("copies != 0").write.parquet(current)
        _note(spark, f"{folder}/log", [(day, attempt, current) for day, attempt, _ in missing])
    if current is None:
        return read_changes(store, []).drop("run_date").withColumnRenamed("change", "copies")
    return spark.read.parquet(current)


def fact_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each run changed in the fact: one row per run and distinct enrollment row, with the change in copies."""
    store = published_store(spark, source_dir)
    return read_changes(store, store_changes(store))
