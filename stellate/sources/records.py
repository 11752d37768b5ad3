"""CSV records whose quoted fields hold line breaks.

Where a record ends depends on all quotes before it: a line starts a record only if an
even number of them went before. So lines are counted in blocks. Each block notes
whether its quotes are odd and, for both cases, the last line that starts a record.
Running over these notes, a few for each file, tells how every block begins, and then
each line finds its record. No task sorts a whole file.

Double quotes open and close quoting anywhere in a field and are dropped. Inside them,
commas and line breaks are text and a doubled quote is one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.session import ensure_checkpoint_dir
from stellate.sources.staging import EXTRACTS, bad_lines, judge_fields, new_staging_folder, split_fields, staged_rows
from stellate.sources.tables import read_table

#: Lines of a stored table that are numbered together.
BLOCK_LINES = 100_000
#: A record with more line breaks than this holds a text over its limit.
MOST_BREAKS = max(sum(c.limit or 0 for c in columns) for columns in EXTRACTS.values())


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the CSV files in ``folder`` by blocks: ``file_name``, ``block``, ``place`` in the block and ``line``."""
    return spark.read.text(folder, pathGlobFilter="*.csv").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def table_lines(lines: DataFrame) -> DataFrame:
    """Numbered lines (``file_name``, ``line_no``, ``line``) by blocks, like ``folder_lines``."""
    return lines.select("file_name", F.floor((F.col("line_no") - 1) / BLOCK_LINES).alias("block"), F.col("line_no").alias("place"), "line")


def find_records(lines: DataFrame) -> DataFrame:
    """One row per record: ``file_name``, ``first_line`` and ``last_line`` from 1, ``text``, and whether it is ``whole``.

    A record that is still quoted when its file ends, or that has more than
    ``MOST_BREAKS`` line breaks, isn't whole and has no text: a stray quote can turn the
    rest of a large file into one record, which must not be gathered.
    """
    within = Window.partitionBy("file_name", "block").orderBy("place")
    up_to, before = within.rowsBetween(Window.unboundedPreceding, 0), within.rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    lines = lines.withColumn("quotes", quotes.cast("long")).select(
        "*",
        F.row_number().over(within).cast("long").alias("row"),
        (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("odd"),
    )
    # the last start of a record so far, if the block begins outside (0) or inside (1) quotes
    starts = [F.max(F.when(F.col("odd") == begins, F.col("row"))) for begins in (0, 1)]
    lines = lines.select("*", *(s.over(up_to).alias(f"start{i}") for i, s in enumerate(starts)))
    blocks = lines.groupBy("file_name", "block").agg(
        F.max("row").alias("rows"), F.sum("quotes").alias("quotes"), *(F.max(f"start{i}").alias(f"start{i}") for i in (0, 1))
    )

    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "*",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("passed"),
        (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("inside"),
    )
    start = F.when(F.col("inside") == 0, F.col("start0")).otherwise(F.col("start1"))
    blocks = blocks.select("file_name", "block", "passed", "inside", F.max(F.col("passed") + start).over(earlier).alias("open_since"))

    line_no = F.col("passed") + F.col("row")
    first = F.coalesce(F.col("passed") + start, F.col("open_since"))
    ends_inside = (F.col("inside") + F.col("odd") + F.col("quotes")) % 2
    placed = lines.join(blocks, ["file_name", "block"]).select("file_name", first.alias("first_line"), line_no.alias("line_no"), "line", ends_inside.alias("inside"))
    short = F.col("line_no") - F.col("first_line") <= MOST_BREAKS
    records = placed.groupBy("file_name", "first_line").agg(
        F.max("line_no").alias("last_line"),
        (F.min("inside") == 0).alias("closed"),
        F.sort_array(F.collect_list(F.when(short, F.struct("line_no", "line")))).alias("lines"),
    )
    whole = F.col("closed") & (F.col("last_line") - F.col("first_line") <= MOST_BREAKS)
    text = F.when(whole, F.array_join(F.col("lines.line"), "\n"))
    return records.select("file_name", "first_line", "last_line", text.alias("text"), whole.alias("whole"))


def _unquoted(raw: Column) -> Column:
    """A field without its quotes: NULL if it is empty and has none."""
    pieces = F.split(raw, '"', -1)
    # between two quoted pieces, nothing stands for a doubled quote
    text = F.transform(pieces, lambda piece, i: F.when((i % 2 == 0) & (i > 0) & (i < F.size(pieces) - 1) & (piece == ""), '"').otherwise(piece))
    return F.when(raw == "", F.lit(None)).when(F.contains(raw, F.lit('"')), F.array_join(text, "")).otherwise(raw)


def judge_records(records: DataFrame) -> DataFrame:
    """Every data record with its ``fields`` in header order, its ``values`` by header name and its first ``problem``.

    The first record of a file is its header. The entity is the file's name before the
    first ``_``; files of no known entity are left out. Problems are those of single
    lines, and ``unclosed`` for records that aren't whole.
    """
    entity = F.substring_index("file_name", "_", 1)
    fields = F.transform(split_fields(F.col("text")), _unquoted)
    parsed = records.withColumn("entity", entity).where(F.col("entity").isin(*EXTRACTS)).withColumn("fields", fields)
    headers = parsed.where("first_line = 1").select("file_name", F.col("fields").alias("header"))
    return judge_fields(parsed.where("first_line > 1").join(headers, "file_name", "left"), blank=F.trim("text") == "", whole=F.col("whole"))


def stage_records(lines: DataFrame, out_dir: str) -> DataFrame:
    """Stages the files of ``lines`` (from ``table_lines`` or ``folder_lines``) under ``out_dir``.

    Writes one typed table per entity (``students`` and so on), ``rejected`` with the
    first lines of the bad records of each rejected file, and ``records``. Returns the
    data records of all files without a bad one: ``file_name``, ``first_line``,
    ``last_line``, ``entity`` and ``fields``.
    """
    spark = lines.sparkSession
    find_records(lines).write.parquet(f"{out_dir}/records")
    judge_records(spark.read.parquet(f"{out_dir}/records")).write.parquet(f"{out_dir}/judged")
    judged = spark.read.parquet(f"{out_dir}/judged")
    bad_lines(judged, "first_line").write.parquet(f"{out_dir}/rejected")
    for name in EXTRACTS:
        staged_rows(judged, name, keep=("file_name", "first_line", "last_line")).write.parquet(f"{out_dir}/{name}")
    rejected = spark.read.parquet(f"{out_dir}/rejected").select("file_name").distinct()
    return judged.join(rejected, "file_name", "left_anti").select("file_name", "first_line", "last_line", "entity", "fields")


def stage_wrapped_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages delivered CSV files in which a record can span lines."""
    ensure_checkpoint_dir(spark)
    return stage_records(table_lines(read_table(spark, source_dir, "wrapped_files")), new_staging_folder(spark, "records"))
