"""Detect license names and notices in documents using diagonal voting.

Each word n-gram in a document is hashed and joined with the template n-grams and their positions.
Each hit votes for a *diagonal*: its document position minus its template position. An exact copy
puts all votes on one diagonal, while insertions and deletions shift later votes to a nearby one.
Implemented entirely with built-in Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.llm.columns import lower_ascii, bind_once, word_ngrams, split_words
from tallyflow.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyflow.llm.tables import select_texts

# Digits, ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
NAME_NGRAM_SIZE = 2
NOTICE_NGRAM_SIZE = 4
# Limit the total template size because the templates are broadcast.
MAX_TEMPLATE_CHARS = 4_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    max_drift: int = 4,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words` and license `matches` in text order.

    Each match has `start` and `end` (zero-based word positions, `end` exclusive), `label`,
    `template` (its index in `templates`) and `score`: the number of matching words divided by the
    length of the template or the span, whichever is longer. Exact templates require a score of 1 on
    a single diagonal. Notices require `min_score`, with gaps of at most `max_drift` words between
    diagonals.

    Null and empty texts have no words and no matches. Long texts are not truncated, and all
    overlapping matches are reported. Null and duplicate ids are handled by `deduplicate_by_doc_id`,
    and other columns are ignored. Empty input produces no rows.
    """
    texts = select_texts(docs)
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates)
    hits = _extract_ngrams(texts, "doc_id").join(broadcast(template_ngrams), "hash")
    spans = _merge_diagonals(_group_hits_by_diagonal(hits), max_drift)
    matched_spans = spans.filter(
        col("score") >= when(col("is_exact"), 1.0).otherwise(min_score)
    )
    match = struct("start", "end", "label", "template", "score")
    matches = matched_spans.groupBy("doc_id").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    word_counts = texts.select(
        "doc_id",
        size(split_words("text", WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    return word_counts.join(matches, "doc_id", "left").withColumn(
        "matches", coalesce("matches", array())
    )


def _extract_ngrams(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `text` into n-grams of both sizes, with columns `gram`, `place` and `hash`."""
    ngrams_by_size = bind_once(
        split_words(lower_ascii("text"), WORD_PATTERN),
        lambda words: array(
            word_ngrams(words, NAME_NGRAM_SIZE), word_ngrams(words, NOTICE_NGRAM_SIZE)
        ),
    )
    ngram_arrays = texts.select(
        *passthrough_cols, explode(ngrams_by_size).alias("grams")
    )
    ngrams = ngram_arrays.select(
        *passthrough_cols, posexplode("grams").alias("place", "gram")
    )
    return ngrams.withColumn("hash", xxhash64("gram"))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    fields = [
        lit(list(values)).alias(name)
        for name, values in zip(LicenseTemplate._fields, zip(*templates))
    ]
    template_rows = spark.range(1, numPartitions=1).select(
        posexplode(arrays_zip(*fields)).alias("template", "row")
    )
    templates_with_sizes = template_rows.select("template", "row.*").withColumns(
        {
            "length": size(split_words("text", WORD_PATTERN)),
            "width": when(col("is_exact"), NAME_NGRAM_SIZE).otherwise(
                NOTICE_NGRAM_SIZE
            ),
        }
    )
    if too_short := templates_with_sizes.filter("length < width").first():
        raise ValueError(
            f"the template {too_short.text!r} has fewer than {too_short.width} words"
        )
    ngrams = _extract_ngrams(
        templates_with_sizes, "template", "label", "is_exact", "length", "width"
    )
    template_ngrams = ngrams.filter(size(split("gram", " ")) == col("width"))
    return template_ngrams.withColumnsRenamed(
        {"place": "template_place", "gram": "template_gram"}
    )


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the template positions of exactly matching n-grams for each diagonal."""
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    verified_position = when(col("gram") == col("template_gram"), col("template_place"))
    return hits.groupBy(
        "doc_id", "template", "label", "is_exact", "length", "width", diagonal
    ).agg(collect_list(verified_position).alias("voters"))


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands and compute each band's span and score."""
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(window)
    flagged = votes.withColumn("opens", col("is_exact") | (drift > max_drift))
    covered_positions = flatten(
        transform("voters", lambda pos: sequence(pos, pos + col("width") - 1))
    )
    matched_words = flagged.withColumn(
        "band", count_if("opens").over(window)
    ).withColumn("template_word", explode(array_distinct(covered_positions)))
    doc_position = col("template_word") + col("diagonal")
    bands = matched_words.groupBy(
        "doc_id", "template", "label", "is_exact", "length", "band"
    ).agg(
        F.min(doc_position).alias("start"),
        (F.max(doc_position) + 1).alias("end"),
        least(
            *[size(collect_set(pos)) for pos in (doc_position, "template_word")]
        ).alias("common"),
    )
    max_length = greatest("length", col("end") - col("start"))
    return bands.withColumn("score", col("common") / max_length)
