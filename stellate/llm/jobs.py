"""Training-data jobs over a folder of source tables: each takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import (
    collocations,
    credentials,
    decontamination,
    filter_audit,
    language,
    packing,
    prefix_counts,
    quality_rules,
    sharding,
    shingle_join,
    toxicity,
    training_order,
    vector_join,
)
from stellate.llm.tokens import read_tokenizer, tokenizer_path
from stellate.session import ensure_checkpoint_dir
from stellate.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces in packed sequences of at most 1024 tokens, each piece with its checksum."""
    pieces = packing.pack_documents(read_table(spark, source_dir, "documents"), read_tokenizer(tokenizer_path(TOKENIZER)))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard when a 17th is appended."""
    placed = sharding.assign_shards(read_table(spark, source_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document and of each of its prefixes, and where it would be cut to fit 1024 tokens."""
    counts = prefix_counts.count_tokens(read_table(spark, source_dir, "documents"), read_tokenizer(tokenizer_path(TOKENIZER)), budget=1024)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "budget_chars", "count_changes")


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; the rest are held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _remainder(4) == 2
    samples = language.sample_languages(docs, ~held_out)
    found = language.identify_languages(docs, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_letter")


def score_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the rest are held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _remainder(3) == 1
    model = toxicity.learn_toxicity(docs, read_table(spark, source_dir, "labels"), ~held_out)
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, with the spans of those that look live."""
    found = credentials.scan_credentials(read_table(spark, source_dir, "documents"), owner="source")
    return found.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2(credentials.spans_text("base_spans"), 256).alias("base_sha256"),
        credentials.spans_text(F.concat("base_spans", "live_spans")).alias("spans"),
    )


def store_training_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens written to shards in training order, with the place of each sequence."""
    docs = read_table(spark, source_dir, "documents")
    return training_order.write_training_order(docs, read_tokenizer(tokenizer_path(TOKENIZER)), ensure_checkpoint_dir(spark))


def _remainder(folds: int) -> Column:
    """Fold of a document: the remainder of a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def group_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the group that near copies of it form."""
    return shingle_join.join_documents(read_table(spark, source_dir, "documents"))


def link_similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group they form."""
    return vector_join.join_vectors(read_table(spark, source_dir, "embeddings"))


def find_leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items found in them."""
    return decontamination.find_benchmark_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def mine_document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language, each at least 30 times in the documents."""
    return collocations.mine_phrases(read_table(spark, source_dir, "documents"), limit=2000, least=30)


def judge_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept, by rules learnt from the labels."""
    judged = quality_rules.judge_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def audit_document_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order they could run."""
    return filter_audit.audit_text_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
