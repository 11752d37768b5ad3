"""Prepares a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents: a stage that
fails can be run again from what the one before it stored. Rows keep all their
columns up to the last stage, which returns packed token sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import credentials, decontamination, language, packing, shingle_join
from stellate.llm.jobs import TOKENIZER
from stellate.llm.tokens import read_tokenizer, tokenizer_path
from stellate.session import ensure_checkpoint_dir, tune_for_texts
from stellate.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no language, that is NULL texts and texts without a letter; notes the language of those that have none."""
    tune_for_texts(spark)
    samples = language.sample_languages(docs, F.lit(True))
    if not samples:  # nothing to tell languages by
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, samples, whole_rows=True).where(F.col("lang_pred") != language.UNKNOWN)
    noted = F.coalesce("document.lang", "lang_pred").alias("lang")
    return found.select([noted if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    tune_for_texts(spark)
    copies = shingle_join.join_documents(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark passage."""
    tune_for_texts(spark)
    leaks = decontamination.find_benchmark_passages(docs, read_table(spark, source_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; the documents stay, also those that share an id."""
    tune_for_texts(spark)
    found = credentials.scan_credentials(docs, owner="source").select(
        F.col("doc_id").alias("found_id"), F.col("repository").alias("found_text"), F.concat("base_spans", "live_spans").alias("secret_spans")
    )
    found = found.where(F.size("secret_spans") > 0).dropDuplicates(["found_id", "found_text"])
    clean = credentials.redact("text", F.coalesce("secret_spans", F.array().cast(found.schema["secret_spans"].dataType)))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.md5("text") == F.col("found_text"))
    clean = docs.join(found, same, "left").withColumn("text", clean)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of at most 1024 tokens, ready for training."""
    tune_for_texts(spark)
    return packing.pack_documents(docs, read_tokenizer(tokenizer_path(TOKENIZER)))


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("credentials", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents; what each stage stored stays in a new folder under the checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
