"""Loading the warehouse from delivered CSV files.

The files of one delivery date belong together: they are staged by the rules of
the extract jobs, merged into the dimensions as one run and replace the fact. A
delivery with a merge that fails leaves the warehouse as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate import model
from stellate.plans.warehouse import WarehouseStore, load_or_record
from stellate.session import ensure_checkpoint_dir, tune_for_warehouse
from stellate.sources.records import find_records, folder_lines
from stellate.sources.staging import EXTRACTS, bad_lines, judged_lines, staged_rows
from stellate.sources.tables import read_table, table_path


def read_csv_folder(spark: SparkSession, folder: str, delivered_on: dt.date) -> DataFrame:
    """The records of a folder of CSV extracts (``students.csv`` or ``students_1.csv``) as one delivery.

    A record whose quoted fields hold line breaks is one ``line``, numbered by its first
    line; one that never ends has a NULL ``line``.
    """
    name = F.when(F.col("file_name").contains("_"), F.col("file_name")).otherwise(F.regexp_replace("file_name", r"\.csv$", "_1.csv"))
    records = find_records(folder_lines(spark, folder))
    return records.select(name.alias("file_name"), F.col("first_line").alias("line_no"), F.col("text").alias("line"), F.lit(delivered_on).alias("delivered_on"))


def load_deliveries(lines: DataFrame, root: str) -> WarehouseStore:
    """Loads every delivery of ``lines`` by date into a new warehouse under ``root``.

    Staged rows are kept in ``root``/staged, and the bad lines of rejected files
    in ``root``/rejected_lines. Each run's manifest records staged and loaded
    rows; a failed delivery is recorded with its reason.
    """
    spark = lines.sparkSession
    tune_for_warehouse(spark)
    judged_lines(lines).write.parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    bad_lines(judged).write.parquet(f"{root}/rejected_lines")
    staged = f"{root}/staged"
    for entity in EXTRACTS:
        rows = staged_rows(judged, entity, keep=("delivered_on",)).withColumnRenamed("delivered_on", "snapshot_date")
        rows.write.parquet(table_path(staged, entity))
    store = WarehouseStore(spark, root)
    for (day,) in sorted(judged.select("delivered_on").distinct().collect()):
        feed = read_table(spark, staged, model.FEED).where(F.col("snapshot_date") == F.lit(day))
        load_or_record(spark, staged, store, day, feed=feed.withColumn("load_seq", F.lit(None).cast("long")))
    return store


def delivered_enrollments(store: WarehouseStore) -> DataFrame:
    """The fact after the last delivery with the ids and student version that its keys stand for."""
    m = store.manifest()
    student = store.read(m, model.STUDENTS.table).select(
        "student_sk",
        "student_id",
        F.col("department_id").alias("student_department_id"),
        F.col("effective_date").alias("student_effective_date"),
    )
    return (
        store.read(m, model.FACT_TABLE)
        .join(store.read(m, model.COURSES.table).select("course_sk", "course_id"), "course_sk")
        .join(store.read(m, model.INSTRUCTORS.table).select("instructor_sk", "instructor_id"), "instructor_sk")
        .join(student, "student_sk")
        .select(
            "enrollment_id", "student_id", "student_department_id", "student_effective_date", "course_id", "instructor_id",
            "date_sk", "enrollment_date", "semester", "grade", "credits",
        )
    )


def load_delivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all delivered files into a warehouse of their own; its enrollments after the last delivery."""
    root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stellate-deliveries/{uuid.uuid4().hex}"
    return delivered_enrollments(load_deliveries(read_table(spark, source_dir, "delivered_files"), root))
