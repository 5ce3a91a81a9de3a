"""Text-preparation jobs: each reads the tables of one folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (compression_quality, decontamination, imatch, language, line_dedup, linear_grouping, longest_match, packing,
               phrase_graph, shingle_join)
from . import personal_data as personal_data_search
from .common import held_out


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens; one row per piece."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def packed_whole_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in few sequences of at most 4,096 tokens, cut only where longer than that; one row per piece."""
    return linear_grouping.pack_whole_documents(read_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of standard formats, and all spans."""
    found = personal_data_search.find_personal_data(read_table(spark, base_dir, "documents"))
    kinds = F.transform("format_spans", lambda s: s["kind"])
    of_kind = [F.size(F.filter(kinds, lambda kind: kind == k)).cast("long").alias(f"n_{name}")
               for k, name in enumerate(personal_data_search.KINDS)]
    text = personal_data_search.spans_text
    return found.select("doc_id", *of_kind, F.sha2(text(F.col("format_spans")), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = compression_quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    scores = compression_quality.score_quality(docs, model)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return longest_match.count_tokens(read_table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edited form of it, with their likeness."""
    return imatch.fingerprint_documents(read_table(spark, base_dir, "documents"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark passage, allowing for small edits."""
    return decontamination.find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id among its near duplicates."""
    return shingle_join.similar_documents(read_table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that repeats an earlier one but for at most one character, with that earlier line."""
    return line_dedup.repeated_lines(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    found = language.identify_languages(docs, language.fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's first 2,000 phrases of two to five words that occur together beyond chance."""
    return phrase_graph.collocations(read_table(spark, base_dir, "documents"))
