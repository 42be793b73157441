"""Queries that apply the corpus operators to full stored tables. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.html_extraction import extract_main_text
from tallyflow.llm.license_templates import BASE_NAME_TEMPLATES, TEMPLATES
from tallyflow.llm.licenses import scan_licenses
from tallyflow.llm.line_dedup import remove_repeated_line_runs
from tallyflow.llm.near_duplicates import group_near_duplicates
from tallyflow.llm.quality_rules import STATISTIC_FIELDS, apply_quality_rules
from tallyflow.llm.recipe import build_standard_mix
from tallyflow.llm.substring_dedup import remove_repeated_substrings
from tallyflow.llm.suffix_dedup import remove_repeated_bytes
from tallyflow.llm.tables import load


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% bigram Jaccard similarity and mark the first of each as kept."""
    return group_near_duplicates(load(spark, data_dir, "documents"), shingle_words=2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(load(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and overlapping word count."""
    docs, benchmark = (
        load(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "n_overlap_words"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and hash the remaining text."""
    cleaned = remove_repeated_substrings(load(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return the remaining text."""
    cleaned = remove_repeated_line_runs(load(spark, data_dir, "documents"))
    n_runs = size("removed_runs").cast("bigint").alias("n_removed_runs")
    return cleaned.select("doc_id", "n_removed_lines", n_runs, "text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings repeated anywhere in the corpus and hash the remaining bytes."""
    return remove_repeated_bytes(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    flagged = apply_quality_rules(load(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return flagged.select("doc_id", *STATISTIC_FIELDS, "base_failed", "kept", n_removed)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard training mix, with one row per sampled document and epoch."""
    return build_standard_mix(load(spark, data_dir, "documents")).select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "n_tokens_taken"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_template_ids = [TEMPLATES.index(name) for name in BASE_NAME_TEMPLATES]
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(base_template_ids)
    )
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )
