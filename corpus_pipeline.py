"""Build a training mix from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All but the last return the `documents` schema; extra columns are
ignored. Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`, processes long texts
without truncation and returns no rows for empty input. A null `lang` or `source` is treated as a
regular value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyflow.llm.columns import WORD_PATTERN
from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.line_dedup import remove_repeated_line_runs
from tallyflow.llm.near_duplicates import group_near_duplicates
from tallyflow.llm.quality_rules import apply_quality_rules
from tallyflow.llm.recipe import build_standard_mix
from tallyflow.llm.tables import load, deduplicate_by_doc_id, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive and boilerplate-heavy texts."""
    return _recompute_n_chars(apply_quality_rules(docs.select(*COLUMNS)).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left with no words.

    Texts that were already null or empty pass through unchanged.
    """
    cleaned = remove_repeated_line_runs(docs.select(*COLUMNS))
    return _recompute_n_chars(
        cleaned.filter((col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group. Null and empty texts are not grouped."""
    return _filter_by_doc_ids(docs, group_near_duplicates(docs).filter("kept"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    report = find_contamination(docs, load(spark, sf_dir, "benchmark"))
    return _filter_by_doc_ids(docs, report.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix, one row per document and epoch, excluding null and empty texts."""
    return build_standard_mix(docs.select(*COLUMNS))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)


def _filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(docs.select(*COLUMNS)).join(
        selected_docs.select("doc_id"), "doc_id", "left_semi"
    )
