"""Jobs over the text tables of a data folder: functions of ``(spark, data_dir)`` that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm import alignment, decontamination, language_model, languages, licenses, near_duplicates, packing, quality, repeated_text, secrets, token_counts
from cinelens.sources.tables import load_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word and line measures, and whether line-first cleaning keeps it."""
    return quality.judge_documents(load_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials: counts per kind, and the spans of all."""
    return secrets.scan_documents(load_table(spark, data_dir, "documents"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(load_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages found in documents, one row per document and overlap."""
    return decontamination.benchmark_leaks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of copies and near copies."""
    return near_duplicates.duplicate_classes(load_table(spark, data_dir, "documents"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and the digest of the rest."""
    return repeated_text.remove_repeats(load_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a bigram model trained on six sevenths of the documents."""
    return language_model.score_documents(load_table(spark, data_dir, "documents"))


def token_counts_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens before and after its failed lines are deleted."""
    return token_counts.count_tokens(load_table(spark, data_dir, "documents"))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's stated licences."""
    return licenses.license_scan(load_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.alignment_scores(load_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the labels of two thirds of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = load_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    return languages.predict(docs, ~F.col("held_out"), ["doc_id", "held_out"])
