"""Single dimensions, loaded apart from the rest of the warehouse where that is needed.

A warehouse run publishes all its tables or none. So a snapshot that one dimension
can't merge also keeps the others back, although their own rows are sound.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate import model
from stellate.operators.scd import STATE, LoadConflict, scd1_merge, scd2_merge, type1_columns
from stellate.plans.published import published_store
from stellate.plans.warehouse import WarehouseStore, default_root, dimension_schema
from stellate.session import tune_for_warehouse
from stellate.sources.tables import read_table, run_dates, snapshot

log = logging.getLogger("stellate.load")


def load_dimension(spark: SparkSession, source_dir: str, dim: model.Dimension) -> DataFrame:
    """The dimension after every snapshot that it can merge: as published, or replayed if a run failed."""
    tune_for_warehouse(spark)
    store = published_store(spark, source_dir)
    return replay_dimension(store, source_dir, dim) if store.failed_runs() else store.tables()[dim.table]


def open_versions_before(spark: SparkSession, source_dir: str, dim: model.Dimension, day: dt.date) -> DataFrame:
    """Open versions of a Type 2 dimension after the snapshots before ``day``.

    They are read from the warehouse if it has published all these runs, else the
    dimension is replayed up to that day; nothing else is loaded.
    """
    tune_for_warehouse(spark)
    store = WarehouseStore(spark, default_root(spark, source_dir))
    published = [m for m in store.manifests() if m.run_date < day]
    if published and [m.run_date for m in published] == [d for d in run_dates(spark, source_dir) if d < day]:
        return store.read_open(published[-1], dim)
    return replay_dimension(store, source_dir, dim, before=day).where("is_current")


def replay_dimension(store: WarehouseStore, source_dir: str, dim: model.Dimension, before: dt.date | None = None) -> DataFrame:
    """Merges the dimension's snapshots (those ``before`` a day) in order from an empty table; one with a conflict is left out."""
    spark = store.spark
    root = f"{store.gen_root}/replays/{dim.table}-{uuid.uuid4().hex}"
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    current, closed, max_key = spark.createDataFrame([], dimension_schema(dim)), [], 0
    for day in run_dates(spark, source_dir):
        if before is not None and day >= before:
            break
        rows, path = snapshot(read_table(spark, source_dir, dim.source), day), f"{root}/{day.isoformat()}"
        try:
            if dim.kind == 1:
                merged = scd1_merge(current, rows, dim, run_ts, max_key).select(*type1_columns(dim), F.lit("open").alias(STATE))
            else:
                merged = scd2_merge(current, rows, dim, day, run_ts, max_key).rows
        except LoadConflict as exc:
            log.warning("%s left out: %s", day, exc)
            continue
        merged.write.parquet(path)
        written = spark.read.parquet(path)
        current = written.where(F.col(STATE) == "open").drop(STATE)
        closed.append(written.where(F.col(STATE) == "closed").drop(STATE))
        max_key = max(max_key, written.agg(F.max(dim.surrogate)).first()[0] or 0)
    for part in closed:
        current = current.unionByName(part)
    return current
