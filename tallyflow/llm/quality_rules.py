"""Quality rules based on text statistics and per-host boilerplate line frequency.

Implemented entirely with built-in Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.functions.text import empty_if_null
from tallyflow.llm.columns import (
    WORD_PATTERN,
    split_lines,
    bind_once,
    remove_line_spans,
    word_ngrams,
    split_words,
)
from tallyflow.llm.tables import deduplicate_by_doc_id, stored
from tallyflow.operators.frames import compute_once
from tallyflow.operators.skew import salted_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

STATISTIC_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
RESULT_FIELDS = ("base_failed", "removed_lines", "depleted", "kept")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept."""

    min_words: int = 10
    max_repeat_percent: int = 20
    """Maximum percentage of words covered by 5-grams that repeat within the text."""
    max_line_documents: int = 5
    max_line_share: float = 0.005
    """A line is boilerplate if its per-host document frequency exceeds both this count and share."""
    max_line_documents_at_any_share: int = 20
    """Above this count a line is always boilerplate, so a large host cannot dilute its share."""
    min_left_chars: int = 20
    min_left_share: float = 0.2
    """A document is `depleted` if removing boilerplate leaves less than this length or share."""


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text` and flag documents that pass the rules in `kept`.

    Lines are compared after lowercasing and removing whitespace and digits, and are counted once
    per document. A line that is empty after normalisation is never boilerplate. Adds the
    `STATISTIC_FIELDS` of the original text, `base_failed` (too few words or too many repeated
    words), `removed_lines` (spans of zero-based line numbers), `depleted`, and `kept` (neither
    failed nor depleted).

    Null text stays null. Null and empty texts have no words and are rejected. Long texts are not
    truncated. Null hosts are grouped as one host. Null and duplicate ids are handled by
    `deduplicate_by_doc_id`. Other columns pass through unless they collide with an added column.
    Empty input returns no rows.
    """
    docs = deduplicate_by_doc_id(docs)
    boilerplate_stats = _compute_boilerplate_stats(docs, host, limits)
    with_stats = docs.drop(*STATISTIC_FIELDS, *RESULT_FIELDS).select(
        "*", inline(array(_compute_statistics("text")))
    )
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    flagged = with_stats.join(boilerplate_stats, "doc_id", "left").withColumns(
        {
            "text": remove_line_spans(col("text"), col("removed_lines")),
            "removed_lines": coalesce("removed_lines", array()),
            "depleted": coalesce("depleted", lit(False)),
            "base_failed": (col("n_words") < limits.min_words) | too_repetitive,
        }
    )
    return flagged.withColumn("kept", ~(col("base_failed") | col("depleted")))


def _compute_statistics(text_col: str) -> Column:
    text = empty_if_null(text_col)
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            bind_once(non_blank_lines, _count_duplicates),
            bind_once(
                word_ngrams(words, REPEAT_WINDOW), _count_words_in_repeated_ngrams
            ),
        )
        return struct(
            *[n.cast("bigint").alias(name) for name, n in zip(STATISTIC_FIELDS, values)]
        )

    return bind_once(split_words(text), build_stats)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    def find_repeat_offsets(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(sorted_ngrams, i + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(offsets: Column) -> Column:
        new_word_counts = transform(
            offsets,
            lambda offset, i: least(offset - get(offsets, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        windows, lambda words, i: struct(words.alias("words"), i.alias("at"))
    )
    n_covered = bind_once(
        bind_once(sort_array(indexed_ngrams), find_repeat_offsets), count_covered_words
    )
    return when(_count_duplicates(windows) > 0, n_covered).otherwise(0)


def _compute_boilerplate_stats(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    """Return (`doc_id`, `removed_lines`, `depleted`) for documents that contain boilerplate."""
    docs_with_host = docs.select("doc_id", xxhash64(host).alias("host"), "text")
    lines = stored(_hash_lines(docs_with_host))
    doc_frequency = col("documents")
    exceeds_hard_limit = doc_frequency > limits.max_line_documents_at_any_share
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(count_distinct("doc_id").alias("documents"))
        .filter(exceeds_hard_limit | (doc_frequency > limits.max_line_documents))
    )
    host_counts = docs_with_host.groupBy("host").agg(count("*").alias("host_documents"))
    boilerplate = salted_join(
        stored(frequent_lines), host_counts, ["host"], spread_by="line"
    ).filter(
        exceeds_hard_limit
        | (doc_frequency > limits.max_line_share * col("host_documents"))
    )

    removed_lines = salted_join(
        lines, boilerplate, ["host", "line"], "doc_id", how="left_semi"
    )
    span = struct(col("number").alias("start"), (col("number") + 1).alias("end"))
    remaining_chars = col("text_chars") - F.sum("chars")
    min_chars = greatest(
        lit(limits.min_left_chars), limits.min_left_share * col("text_chars")
    )
    stats = removed_lines.groupBy("doc_id", "text_chars").agg(
        sort_array(collect_list(span)).alias("removed_lines"),
        (remaining_chars < min_chars).alias("depleted"),
    )
    return stats.drop("text_chars")


def _hash_lines(docs: DataFrame) -> DataFrame:
    normalised = lower(regexp_replace("text", r"[\x20\x09\x0B-\x0D0-9]+", ""))
    hashed_lines = transform(
        split_lines(normalised),
        lambda line, line_number: struct(
            line_number.alias("number"),
            xxhash64(line).alias("line"),
            length(line).alias("chars"),
        ),
    )
    with_lines = compute_once(
        docs.select("doc_id", "host", hashed_lines.alias("lines")), "lines"
    )
    text_chars = aggregate("lines.chars", lit(0), lambda acc, x: acc + x)
    with_length = with_lines.withColumn("text_chars", text_chars)
    return with_length.select("doc_id", "host", "text_chars", inline("lines")).filter(
        "chars > 0"
    )
