"""Typed staging of delivered CSV extract files.

The files arrive as raw lines (``file_name, line_no, line, delivered_on``).
Line 1 of each file is its header. A data line is split on commas outside
double quotes; a quoted field loses its quotes and has doubled quotes
collapsed, an unquoted empty field is NULL and a quoted empty field is the
empty string. Everything runs as built-in column expressions, so lines are
parsed where they are stored and only the per-file verdict is shuffled.

A line is bad when it is blank, has a field count other than its header's,
or breaks a column rule (length limit, 32-bit integer, ISO date). One bad
line rejects its whole file.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.session import ensure_checkpoint_dir
from stellate.sources.tables import read_table


@dataclass(frozen=True)
class SourceColumn:
    header: str  # name in the file header
    name: str  # staged column name
    kind: str  # "text", "int" or "date"
    limit: int | None = None  # maximum characters for text


# Source file layouts: header names in file order, staged names, types and limits.
EXTRACTS: dict[str, tuple[SourceColumn, ...]] = {
    "departments": (
        SourceColumn("DepartmentID", "department_id", "text", 50),
        SourceColumn("DepartmentName", "department_name", "text", 100),
    ),
    "courses": (
        SourceColumn("CourseID", "course_id", "text", 50),
        SourceColumn("CourseName", "course_name", "text", 200),
        SourceColumn("Credits", "credits", "int"),
        SourceColumn("DepartmentID", "department_id", "text", 50),
    ),
    "instructors": (
        SourceColumn("InstructorID", "instructor_id", "text", 50),
        SourceColumn("InstructorName", "instructor_name", "text", 200),
        SourceColumn("DepartmentID", "department_id", "text", 50),
    ),
    "students": (
        SourceColumn("StudentID", "student_id", "text", 50),
        SourceColumn("FirstName", "first_name", "text", 100),
        SourceColumn("LastName", "last_name", "text", 100),
        SourceColumn("Gender", "gender", "text", 20),
        SourceColumn("DOB", "dob", "date"),
        SourceColumn("Email", "email", "text", 200),
        SourceColumn("DepartmentID", "department_id", "text", 50),
    ),
    "enrollments": (
        SourceColumn("EnrollmentID", "enrollment_id", "text", 50),
        SourceColumn("StudentID", "student_id", "text", 50),
        SourceColumn("CourseID", "course_id", "text", 50),
        SourceColumn("InstructorID", "instructor_id", "text", 50),
        SourceColumn("EnrollmentDate", "enrollment_date", "date"),
        SourceColumn("Semester", "semester", "text", 100),
        SourceColumn("Grade", "grade", "text", 10),
    ),
}

# A field up to its comma: unquoted text and quoted pieces, in which a doubled quote is text.
FIELD = r'((?:[^",]++|"[^"]*+(?:""[^"]*+)*+")*+),'
# A comma that is followed by an even number of quotes lies outside quotes. Only lines with an odd quote need this slow search.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INT_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Files whose headers are broadcast to the lines; beyond it the join shuffles
# on the file name and adaptive execution splits oversized files.
HEADER_BROADCAST_LIMIT = 1_000_000


def entity_of(file_name: Column) -> Column:
    """The file name text before its first '_'."""
    return F.regexp_extract(file_name, "^([^_]*)_", 1)


def raw_fields(line: Column) -> Column:
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.when(quotes % 2 == 0, split_fields(line)).otherwise(F.split(line, FIELD_SPLIT, -1))


def decode_field(raw: Column) -> Column:
    """Unquote one raw field: NULL when empty and unquoted, '' when quoted and empty."""
    quoted = raw.rlike(r'(?s)^".*"$') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(raw == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(raw)


def _is_int(v: Column) -> Column:
    digits = F.regexp_replace(v, r"^[+-]", "")
    return (
        v.rlike(INT_PATTERN)
        & (F.length(F.regexp_replace(digits, "^0+", "")) <= 10)
        & (F.regexp_replace(digits, "^0+(?=.)", "").cast("decimal(12,0)") * F.when(v.startswith("-"), -1).otherwise(1)).between(INT_MIN, INT_MAX)
    )


def _is_date(v: Column) -> Column:
    return v.rlike(DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()


def split_fields(text: Column) -> Column:
    """The raw fields of a text with paired quotes, found from left to right."""
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD), F.lit(1))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields decoded by header name and its first problem.

    Columns: ``file_name, line_no, delivered_on, entity, values`` (map from
    header name to decoded field), ``problem`` and ``column`` (NULL when the
    line is good).
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.split(F.col("line"), ",", -1).alias("header"))
    # One header per file: broadcast it when the file count allows, so a file
    # holding a large share of all lines is never gathered into one task.
    if headers.count() <= HEADER_BROADCAST_LIMIT:
        headers = F.broadcast(headers)
    data = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left").withColumn("entity", entity_of(F.col("file_name")))
    data = data.withColumn("raw", raw_fields(F.col("line"))).withColumn("fields", F.transform("raw", decode_field))
    judged = judge_fields(data, blank=F.trim("line") == "")
    return judged.select("file_name", "line_no", "delivered_on", "entity", "values", "problem", "column")


def judge_fields(data: DataFrame, blank: Column, whole: Column | None = None) -> DataFrame:
    """Adds ``values`` by header name, and the first ``problem`` with its ``column``, to rows of ``entity``, ``header`` and ``fields``.

    ``whole`` is false for records without a proper end.
    """
    counted = F.size("fields") == F.size("header")
    data = data.withColumn("values", F.when(counted, F.map_from_arrays(F.col("header"), F.col("fields"))))

    def found(name: str, column: Column | None = None) -> Column:
        return F.struct(F.lit(name).alias("p"), (F.lit(None) if column is None else column).cast("string").alias("c"))

    problem = F.when(F.lit(False) if whole is None else ~whole, found("unclosed")).when(blank, found("blank"))
    problem = problem.when(~F.coalesce(counted, F.lit(False)), found("field_count"))
    for entity, cols in EXTRACTS.items():
        in_entity = F.col("entity") == entity

        def v(c: SourceColumn) -> Column:
            return F.col("values").getItem(c.header)

        too_long = F.coalesce(
            *[F.when(F.length(v(c)) > c.limit, F.lit(c.header)) for c in cols if c.limit is not None],
            F.lit(None).cast("string"),
        )
        bad_int = F.coalesce(
            *[F.when(v(c).isNotNull() & ~_is_int(v(c)), F.lit(c.header)) for c in cols if c.kind == "int"],
            F.lit(None).cast("string"),
        )
        bad_date = F.coalesce(
            *[F.when(v(c).isNotNull() & ~_is_date(v(c)), F.lit(c.header)) for c in cols if c.kind == "date"],
            F.lit(None).cast("string"),
        )
        problem = (
            problem.when(in_entity & too_long.isNotNull(), found("too_long", too_long))
            .when(in_entity & bad_int.isNotNull(), found("bad_integer", bad_int))
            .when(in_entity & bad_date.isNotNull(), found("bad_date", bad_date))
        )
    return data.withColumn("_problem", problem).withColumns({"problem": F.col("_problem.p"), "column": F.col("_problem.c")}).drop("_problem")


def file_verdicts(judged: DataFrame) -> DataFrame:
    """Per file: bad lines, first bad line and data lines."""
    return judged.groupBy("file_name", "entity").agg(
        F.min("delivered_on").alias("delivered_on"),
        F.count_if(F.col("problem").isNotNull()).cast("long").alias("bad_lines"),
        F.min(F.when(F.col("problem").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
        F.count(F.lit(1)).alias("data_lines"),
    )


def staged_rows(judged: DataFrame, entity: str, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed rows of the entity's files that hold no bad line, behind the columns ``keep`` of their lines."""
    cols = EXTRACTS[entity]
    mine = judged.where(F.col("entity") == entity)
    rejected = mine.where(F.col("problem").isNotNull()).select("file_name").distinct()
    good = mine.join(rejected, "file_name", "left_anti")

    def typed(c: SourceColumn) -> Column:
        v = F.col("values").getItem(c.header)
        if c.kind == "int":
            return v.cast("int").alias(c.name)
        if c.kind == "date":
            return F.to_date(v, "yyyy-MM-dd").alias(c.name)
        return v.alias(c.name)

    return good.select(*keep, *[typed(c) for c in cols])


def bad_lines(judged: DataFrame, number: str = "line_no") -> DataFrame:
    return judged.where(F.col("problem").isNotNull()).select("file_name", number, "problem", "column")


def rejected_files(judged: DataFrame) -> DataFrame:
    return (
        file_verdicts(judged)
        .where(F.col("bad_lines") > 0)
        .select("file_name", "entity", "delivered_on", "bad_lines", "first_bad_line", "data_lines")
    )


def stage_entity(lines: DataFrame, entity: str, out_dir: str) -> DataFrame:
    """Stage one entity's files under ``out_dir``: typed rows, rejected files with their bad lines, line counts.

    Returns the staged rows as written.
    """
    spark = lines.sparkSession
    mine = lines.where(F.col("file_name").startswith(f"{entity}_"))
    judged = judged_lines(mine).persist()
    staged = staged_rows(judged, entity)
    staged.write.parquet(os.path.join(out_dir, "rows"))
    # rejected files, and their bad lines one row each (a file may have many)
    rejected_files(judged).write.parquet(os.path.join(out_dir, "rejected"))
    bad_lines(judged).write.parquet(os.path.join(out_dir, "rejected_lines"))
    file_verdicts(judged).write.parquet(os.path.join(out_dir, "line_counts"))
    judged.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "rows"))


def quarantine(lines: DataFrame, out_dir: str) -> DataFrame:
    """Copy every line of rejected files to a quarantine table; return the rejected files."""
    judged = judged_lines(lines)
    rejected = rejected_files(judged)
    lines.join(rejected.select("file_name"), "file_name", "left_semi").write.parquet(os.path.join(out_dir, "lines"))
    return rejected


def new_staging_folder(spark: SparkSession, entity: str) -> str:
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/stellate-staging/{entity}/{uuid.uuid4().hex[:12]}"


def _stage_job(entity: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        lines = read_table(spark, source_dir, "extract_lines")
        return stage_entity(lines, entity, new_staging_folder(spark, entity))

    job.__name__ = f"stage_{entity}_csv"
    job.__doc__ = f"Validate and stage the {entity} extract files; rows of files without a bad line."
    return job


stage_departments_csv = _stage_job("departments")
stage_courses_csv = _stage_job("courses")
stage_instructors_csv = _stage_job("instructors")
stage_students_csv = _stage_job("students")
stage_enrollments_csv = _stage_job("enrollments")


def reject_bad_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files that a bad line rejects; their lines are copied to a quarantine table."""
    lines = read_table(spark, source_dir, "extract_lines")
    return quarantine(lines, new_staging_folder(spark, "quarantine"))


def check_extract_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data line that breaks the source layout, with the first rule it breaks."""
    return bad_lines(judged_lines(read_table(spark, source_dir, "extract_lines")))
