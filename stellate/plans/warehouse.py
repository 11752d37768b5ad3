"""The rerunnable enrollment warehouse load.

Each run date D stages the snapshot rows of D and the enrollments received
before D, merges the department (Type 1) and the course, instructor and
student (Type 2) dimensions, rebuilds the calendar and the fact, checks the
result and only then publishes it.

Storage layout under a warehouse root (all plain Parquet and JSON)::

    <root>/generations/               one JSON row per reset; the latest is live
    <root>/gen=<g>/runs/<D>/<attempt>/ tables written by one attempt of run D
    <root>/gen=<g>/manifests/         one JSON row per published run

A manifest lists the folders that make up each table after its run, the key
counters and the row counts of each step. Type 2 dimensions are stored as the
open versions of the run plus the closed versions appended by every run so
far, so a run rewrites only the open versions. Nothing is updated in place:
an attempt writes new folders and becomes visible when its manifest is
written, so a failed attempt leaves the previously published state, and a
rerun resumes from the first date without a manifest. A reset starts a new,
empty generation. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate import model
from stellate.functions.dates import calendar
from stellate.operators import checks
from stellate.operators.facts import bind_fact, course_lookup, unmatched_reasons
from stellate.operators.scd import STATE, LoadConflict, scd1_merge, scd2_merge, type1_columns, type2_columns
from stellate.plans.fact_refresh import StoredFact, changed_courses, few_changes, refresh_fact, write_months
from stellate.session import ensure_checkpoint_dir, tune_for_warehouse
from stellate.sources.tables import feed_before, read_table, run_dates, snapshot

AUDIT_FIELDS = [
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
]
VERSION_FIELDS = [
    T.StructField("effective_date", T.DateType()),
    T.StructField("expiry_date", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
]


def dimension_schema(dim: model.Dimension) -> T.StructType:
    fields = [T.StructField(dim.surrogate, T.LongType())]
    fields += [T.StructField(c, t) for c, t in dim.types.items()]
    if dim.kind == 2:
        fields += VERSION_FIELDS
    return T.StructType(fields + AUDIT_FIELDS)


CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date_sk", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("fiscal_quarter", T.IntegerType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("enrollment_sk", T.LongType()),
        T.StructField("enrollment_id", T.StringType()),
        T.StructField("student_sk", T.LongType()),
        T.StructField("course_sk", T.LongType()),
        T.StructField("instructor_sk", T.LongType()),
        T.StructField("date_sk", T.IntegerType()),
        T.StructField("enrollment_date", T.DateType()),
        T.StructField("semester", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("credits", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {d.table: dimension_schema(d) for d in model.DIMENSIONS}
TABLE_SCHEMAS[model.CALENDAR_TABLE] = CALENDAR_SCHEMA
TABLE_SCHEMAS[model.FACT_TABLE] = FACT_SCHEMA

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("paths", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("closed_paths", T.MapType(T.StringType(), T.StringType())),
        T.StructField("max_keys", T.MapType(T.StringType(), T.LongType())),
        T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
    ]
)

FAILED_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("failed_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)


log = logging.getLogger("stellate.load")


class _Steps:
    """Wall-clock time of each load step, logged for the run record."""

    def __init__(self, run_date: dt.date):
        self.run_date = run_date
        self.last = time.perf_counter()
        self.times: dict[str, float] = {}

    def done(self, step: str) -> None:
        now = time.perf_counter()
        self.times[step] = now - self.last
        log.info("run %s: %s took %.2fs", self.run_date, step, now - self.last)
        self.last = now


class CheckFailed(RuntimeError):
    """A pre-publish check found violations; the run is not published."""


@dataclass
class Manifest:
    run_date: dt.date
    attempt: str
    paths: dict[str, list[str]]
    max_keys: dict[str, int]
    counts: dict[str, int] = field(default_factory=dict)
    closed_paths: dict[str, str] = field(default_factory=dict)


def _load_code_digest() -> str:
    """Digest of the modules that decide what a load writes.

    Stored state is only resumed by the same load rules: a changed merge, key
    or fact rule starts a warehouse of its own.
    """
    from stellate.functions import dates, measures
    from stellate.operators import facts, keys, scd
    from stellate.plans import fact_refresh
    from stellate.sources import tables

    h = hashlib.sha1()
    for mod in (model, dates, measures, facts, keys, scd, tables, fact_refresh):
        with open(mod.__file__, "rb") as fh:
            h.update(fh.read())
    with open(__file__, "rb") as fh:
        h.update(fh.read())
    return h.hexdigest()[:12]


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse root for one source folder (and load code) under the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/stellate-warehouse/{_load_code_digest()}/{digest}"


class WarehouseStore:
    """Published warehouse state under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = self._current_generation()

    # generations and manifests -------------------------------------------------
    def read_json(self, path: str, schema: T.StructType) -> list:
        """The rows of a small table of notes; none if it doesn't exist yet."""
        try:
            return self.spark.read.schema(schema).json(path).collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise

    def _current_generation(self) -> str:
        rows = self.read_json(
            f"{self.root}/generations", T.StructType([T.StructField("generation", T.StringType())])
        )
        return max((r["generation"] for r in rows), default="0")

    @property
    def gen_root(self) -> str:
        return f"{self.root}/gen={self.generation}"

    def reset(self) -> None:
        """Drop every warehouse table and key counter: later runs start empty.

        Old files are left where they are; the new generation simply does not
        see them.
        """
        new_gen = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        self.spark.createDataFrame([(new_gen,)], "generation string").coalesce(1).write.mode("append").json(
            f"{self.root}/generations"
        )
        self.generation = new_gen

    def manifests(self) -> list[Manifest]:
        """Published runs, oldest first (one small row per run)."""
        rows = self.read_json(f"{self.gen_root}/manifests", MANIFEST_SCHEMA)
        latest: dict[dt.date, object] = {}
        for r in rows:
            prev = latest.get(r["run_date"])
            if prev is None or r["published_at"] > prev["published_at"]:
                latest[r["run_date"]] = r
        out = []
        for d in sorted(latest):
            r = latest[d]
            out.append(
                Manifest(
                    run_date=r["run_date"],
                    attempt=r["attempt"],
                    paths={k: list(v) for k, v in (r["paths"] or {}).items()},
                    max_keys=dict(r["max_keys"] or {}),
                    counts=dict(r["counts"] or {}),
                    closed_paths=dict(r["closed_paths"] or {}),
                )
            )
        return out

    def manifest(self, run_date: dt.date | None = None) -> Manifest | None:
        ms = self.manifests()
        if run_date is not None:
            ms = [m for m in ms if m.run_date <= run_date]
        return ms[-1] if ms else None

    def publish(self, m: Manifest) -> None:
        row = (
            m.run_date,
            m.attempt,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            m.paths,
            m.closed_paths,
            m.max_keys,
            m.counts,
        )
        self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.gen_root}/manifests"
        )

    def record_failure(self, run_date: dt.date, reason: str) -> None:
        """Remember a run that failed on its data, so a resumed load moves past it."""
        row = (run_date, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), reason)
        self.spark.createDataFrame([row], FAILED_RUN_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.gen_root}/failed_runs"
        )

    def failed_runs(self) -> list:
        return self.read_json(f"{self.gen_root}/failed_runs", FAILED_RUN_SCHEMA)

    # tables -------------------------------------------------------------------
    def read(self, m: Manifest | None, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        paths = [] if m is None else m.paths.get(table, [])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_open(self, m: Manifest | None, dim: model.Dimension) -> DataFrame:
        """Open versions of a Type 2 dimension (the first folder of its list)."""
        schema = TABLE_SCHEMAS[dim.table]
        if m is None or not m.paths.get(dim.table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(m.paths[dim.table][0])

    def tables(self, m: Manifest | None = None) -> dict[str, DataFrame]:
        m = m if m is not None else self.manifest()
        return {t: self.read(m, t) for t in model.WAREHOUSE_TABLES}


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` and return its row count, observed during the write (no second pass)."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    try:
        return int(obs.get["rows"])
    except Exception:
        # the optimizer can drop the observation when the plan folds to an empty relation
        return df.sparkSession.read.schema(df.schema).parquet(path).count()


def run_load(
    spark: SparkSession,
    source_dir: str,
    store: WarehouseStore,
    run_date: dt.date,
    run_ts: dt.datetime | None = None,
    *,
    base: Manifest | None | str = "latest",
    publish: bool = True,
    feed: DataFrame | None = None,
    with_fact: bool = True,
    calendar_start: dt.date = model.CALENDAR_START,
    calendar_end: dt.date = model.CALENDAR_END,
) -> Manifest:
    """Load one run date on top of ``base`` (by default the last published run before it).

    A date that is published already stays as it is, unless ``base`` is given.
    ``feed`` replaces the enrollments that the source received before the date, and
    the whole fact with them; else the fact of ``base`` is brought up to date. Without
    ``with_fact``, the run has no fact, and the next one that has binds the whole feed.
    Returns the manifest of the attempt. Raises :class:`LoadConflict` or
    :class:`CheckFailed` without publishing when the run cannot be loaded.
    """
    tune_for_warehouse(spark)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if base == "latest":
        prev = store.manifest(run_date)
        if prev and prev.run_date == run_date:
            return prev
    else:
        prev = base
    attempt = uuid.uuid4().hex[:12]
    folder = f"{store.gen_root}/runs/{run_date.isoformat()}/{attempt}"
    paths: dict[str, list[str]] = {}
    closed_paths: dict[str, str] = dict(prev.closed_paths) if prev else {}
    max_keys: dict[str, int] = dict(prev.max_keys) if prev else {}
    counts: dict[str, int] = {}
    steps = _Steps(run_date)

    # staging: snapshot rows of D and the feed received before D
    staged = {}
    for dim in model.DIMENSIONS:
        rows = snapshot(read_table(spark, source_dir, dim.source), run_date)
        staged[dim.source] = rows
    whole_feed = feed is not None
    if feed is None:
        feed = feed_before(read_table(spark, source_dir, model.FEED), run_date)

    # The four dimension merges are independent: submit their Spark jobs from
    # parallel threads so small merges overlap instead of queueing.
    def merge_departments() -> dict:
        dep = model.DEPARTMENTS
        dep_state = scd1_merge(
            store.read(prev, dep.table), staged[dep.source], dep, run_ts, max_keys.get(dep.table, 0)
        ).select(type1_columns(dep))
        dep_path = f"{folder}/{dep.table}"
        obs = Observation()
        dep_state.observe(
            obs, F.count(F.lit(1)).alias("rows"), F.max(dep.surrogate).alias("mx")
        ).write.mode("errorifexists").parquet(dep_path)
        try:
            n, mx = int(obs.get["rows"]), obs.get["mx"]
        except Exception:
            agg = spark.read.parquet(dep_path).agg(F.count(F.lit(1)), F.max(dep.surrogate)).first()
            n, mx = int(agg[0]), agg[1]
        return {
            "table": dep.table,
            "paths": [dep_path],
            "max_key": int(mx or 0),
            "counts": {f"{dep.table}.rows": n, f"{dep.table}.current_rows": n},
        }

    def merge_type2(dim: model.Dimension) -> dict:
        step = scd2_merge(
            store.read_open(prev, dim), staged[dim.source], dim, run_date, run_ts, max_keys.get(dim.table, 0)
        )
        # open and closed rows leave in one job, one folder per state
        table_path = f"{folder}/{dim.table}"
        obs = Observation()
        step.rows.observe(
            obs,
            F.count_if(F.col(STATE) == "open").alias("open"),
            F.count_if(F.col(STATE) == "closed").alias("closed"),
        ).write.mode("errorifexists").partitionBy(STATE).parquet(table_path)
        try:
            open_n, closed_n = int(obs.get["open"]), int(obs.get["closed"])
        except Exception:
            # the optimizer can drop the observation when the plan folds to an empty relation
            agg = spark.read.parquet(table_path).agg(
                F.count_if(F.col(STATE) == "open"), F.count_if(F.col(STATE) == "closed")
            ).first()
            open_n, closed_n = int(agg[0] or 0), int(agg[1] or 0)
        open_path = f"{table_path}/{STATE}=open" if open_n else None
        closed_path = f"{table_path}/{STATE}=closed"
        prev_rows = prev.counts.get(f"{dim.table}.rows", 0) if prev else 0
        return {
            "table": dim.table,
            "open_path": open_path,
            "closed_path": closed_path if closed_n else None,
            "max_key": max_keys.get(dim.table, 0) + step.opened_count,
            "counts": {
                f"{dim.table}.opened": step.opened_count,
                f"{dim.table}.closed": closed_n,
                f"{dim.table}.current_rows": open_n,
                f"{dim.table}.rows": prev_rows + step.opened_count,
            },
        }

    def build_calendar() -> int:
        return _write_counted(calendar(spark, calendar_start, calendar_end).coalesce(1), cal_path)

    # The four dimension merges and the calendar are independent: submit their
    # Spark jobs from parallel threads so small jobs overlap instead of queueing.
    cal_path = f"{folder}/{model.CALENDAR_TABLE}"
    with ThreadPoolExecutor(max_workers=len(model.DIMENSIONS) + 1) as pool:
        cal_future = pool.submit(build_calendar)
        futures = [pool.submit(merge_departments), *(pool.submit(merge_type2, d) for d in model.TYPE2)]
        conflicts = [str(f.exception()) for f in futures if isinstance(f.exception(), LoadConflict)]
        if conflicts:
            raise LoadConflict("; ".join(conflicts))
        results = [f.result() for f in futures]
        cal_n = cal_future.result()
    for r in results:
        counts.update(r["counts"])
        max_keys[r["table"]] = r["max_key"]
        if "paths" in r:
            paths[r["table"]] = r["paths"]
            continue
        if r["closed_path"]:
            closed_paths[f"{r['table']}|{run_date.isoformat()}|{attempt}"] = r["closed_path"]
        history = sorted(p for k, p in closed_paths.items() if k.startswith(f"{r['table']}|"))
        paths[r["table"]] = [r["open_path"], *history] if r["open_path"] else []
    paths[model.CALENDAR_TABLE] = [cal_path]
    counts[f"{model.CALENDAR_TABLE}.rows"] = cal_n
    counts[f"{model.CALENDAR_TABLE}.current_rows"] = cal_n
    steps.done("dimensions and calendar")

    # fact: staged enrollments bound to the open versions just written; the
    # checks of the dimensions and the calendar run meanwhile
    m = Manifest(run_date, attempt, paths, max_keys, counts, closed_paths)
    settled = [t for t in model.WAREHOUSE_TABLES if t != model.FACT_TABLE]
    if not with_fact:
        verify(store, m, settled)
        steps.done("checks")
        if publish:
            store.publish(m)
        return m
    check_pool = ThreadPoolExecutor(max_workers=3)
    dims_checked = check_pool.submit(verify, store, m, settled)
    opens = {d.table: store.read_open(m, d) for d in model.TYPE2}
    unmatched = unmatched_reasons(
        feed, *(opens[d.table] for d in (model.STUDENTS, model.COURSES, model.INSTRUCTORS)),
        staged[model.COURSES.source], calendar_start, calendar_end,
    )
    dropped = check_pool.submit(unmatched.groupBy("reason").count().collect)
    lookup = course_lookup(opens[model.COURSES.table], staged[model.COURSES.source])

    def bind(records: DataFrame) -> DataFrame:
        return bind_fact(
            records,
            opens[model.STUDENTS.table],
            opens[model.INSTRUCTORS.table],
            lookup,
            store.read(m, model.CALENDAR_TABLE),
            run_ts,
            instructors_rows=counts[f"{model.INSTRUCTORS.table}.current_rows"],
            courses_rows=counts[f"{model.COURSES.table}.current_rows"],
        )

    staged_rows = check_pool.submit(feed.count)
    fact_path = f"{folder}/{model.FACT_TABLE}"
    if whole_feed or prev is None or not prev.paths.get(model.FACT_TABLE) or not few_changes(counts):
        fact = StoredFact(*write_months(bind(feed), fact_path, 0))
    else:
        # only what a changed version, changed course rows or new records bear on is bound again
        before = course_lookup(store.read_open(prev, model.COURSES), snapshot(read_table(spark, source_dir, model.COURSES.source), prev.run_date))
        courses = changed_courses(before, lookup)
        changed_ids, old_keys = {"course_id": courses}, {"course_sk": before.join(courses, "course_id").select("course_sk").distinct()}
        for dim in (model.STUDENTS, model.INSTRUCTORS):
            changed_ids[dim.natural] = opens[dim.table].where(F.col(dim.surrogate) > prev.max_keys.get(dim.table, 0)).select(dim.natural)
            old_keys[dim.surrogate] = store.read_open(prev, dim).join(changed_ids[dim.natural], dim.natural).select(dim.surrogate)
        stored = StoredFact(prev.paths[model.FACT_TABLE], prev.counts[f"{model.FACT_TABLE}.rows"], prev.max_keys.get(model.FACT_TABLE, 0))
        fact = refresh_fact(stored, lambda p: spark.read.schema(FACT_SCHEMA).parquet(*p), feed, bind, prev.run_date, changed_ids, old_keys, fact_path)
    paths[model.FACT_TABLE] = fact.paths
    max_keys[model.FACT_TABLE] = fact.max_key
    counts[f"{model.FACT_TABLE}.rows"] = fact.rows
    counts[f"{model.FACT_TABLE}.current_rows"] = fact.rows
    counts["staged.enrollments"] = staged_rows.result()
    by_reason = {r["reason"]: r["count"] for r in dropped.result()}
    counts["dropped.enrollments"] = sum(by_reason.values())
    counts.update({f"dropped.enrollments.{reason}": n for reason, n in by_reason.items()})
    steps.done(model.FACT_TABLE)
    try:
        verify(store, m, [model.FACT_TABLE])
        dims_checked.result()
    finally:
        check_pool.shutdown(wait=True)
    steps.done("checks")
    if publish:
        store.publish(m)
        steps.done("publish")
    return m


def check_results(
    store: WarehouseStore, m: Manifest, tables: list[str] | tuple[str, ...] = model.WAREHOUSE_TABLES
) -> dict[str, DataFrame]:
    """The four pre-publish checks on the tables of manifest ``m``.

    ``tables`` limits the checks to some tables; the check of the fact's dimension keys runs
    when the fact is among them.
    """
    data = store.tables(m)
    dims = [d for d in model.TYPE2 if d.table in tables]
    out = {
        "not_null": checks.null_counts(data, {t: c for t, c in model.REQUIRED_COLUMNS.items() if t in tables}),
        "unique": checks.duplicate_values(data, [(t, c) for t, c in model.UNIQUE_COLUMNS if t in tables]),
    }
    if dims:
        out["one_current"] = checks.multiple_current(data, dims)
    if model.FACT_TABLE in tables:
        out["references"] = checks.missing_references(data[model.FACT_TABLE], data, model.FACT_REFERENCES)
    return out


_PROBLEMS = {
    "not_null": ("null_count > 0", "NULL in a required column"),
    "unique": (None, "repeated key"),
    "one_current": (None, "several open versions"),
    "references": ("missing_rows > 0", "fact reference without a dimension row"),
}


def verify(
    store: WarehouseStore, m: Manifest, tables: list[str] | tuple[str, ...] = model.WAREHOUSE_TABLES
) -> None:
    """Raise :class:`CheckFailed` unless every check on ``tables`` is clean (one Spark job)."""
    found = None
    for name, df in check_results(store, m, tables).items():
        cond, problem = _PROBLEMS[name]
        part = (df.where(cond) if cond else df).select(F.lit(problem).alias("problem"))
        found = part if found is None else found.unionByName(part)
    bad = sorted({r["problem"] for r in found.distinct().collect()})
    if bad:
        raise CheckFailed(f"run {m.run_date} not published: {', '.join(bad)}")


def load_or_record(spark: SparkSession, source_dir: str, store: WarehouseStore, run_date: dt.date, **options) -> None:
    """:func:`run_load`; a run that its data fails leaves the published state as it is, and its reason is kept."""
    try:
        run_load(spark, source_dir, store, run_date, **options)
    except (CheckFailed, LoadConflict) as exc:
        log.warning("run %s not published: %s", run_date, exc)
        store.record_failure(run_date, str(exc))


def full_load(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    run_ts: dt.datetime | None = None,
    until: dt.date | None = None,
    fact_from: dt.date | None = None,
) -> WarehouseStore:
    """Load every snapshot date in order, resuming after the last published run; runs before ``fact_from`` without a fact."""
    tune_for_warehouse(spark)
    store = WarehouseStore(spark, root or default_root(spark, source_dir))
    finished = [m.run_date for m in store.manifests()] + [r["run_date"] for r in store.failed_runs()]
    last = max(finished, default=None)
    for d in run_dates(spark, source_dir):
        if until is not None and d > until:
            break
        if last is not None and d <= last:
            continue
        load_or_record(spark, source_dir, store, d, run_ts=run_ts, with_fact=fact_from is None or d >= fact_from)
    return store


def load_counts(store: WarehouseStore) -> DataFrame:
    """Rows and current rows of every warehouse table after each published run."""
    rows = []
    for m in store.manifests():
        for t in model.WAREHOUSE_TABLES:
            rows.append((m.run_date, t, m.counts.get(f"{t}.rows"), m.counts.get(f"{t}.current_rows")))
    return store.spark.createDataFrame(
        rows, "run_date date, table_name string, rows bigint, current_rows bigint"
    )


__all__ = [
    "CheckFailed",
    "LoadConflict",
    "Manifest",
    "WarehouseStore",
    "check_results",
    "default_root",
    "full_load",
    "load_counts",
    "load_or_record",
    "run_load",
    "type2_columns",
    "verify",
]
