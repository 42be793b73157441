"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Implemented entirely with built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.llm.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    split_lines,
    remove_line_spans,
)
from tallyflow.llm.suffix_array import SuffixArray
from tallyflow.llm.tables import deduplicate_by_doc_id, stored
from tallyflow.operators.ordered import OrderedGroups, running_sum
from tallyflow.operators.skew import salted_join


def remove_repeated_line_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove from `text` every run of at least `min_lines` lines that duplicates an earlier run.

    `min_lines` defaults to 1 because a single line may be a whole paragraph or document.

    Runs are ordered by `doc_id`, then by starting line, and are detected on the original input.
    Comparison ignores leading and trailing whitespace. Blank lines neither count toward nor break a
    run, and are removed if the lines on both sides are removed. Adds `removed_runs` (merged spans
    of removed line numbers, zero-based, `end` exclusive) and `n_removed_lines`.

    Null and empty texts are unchanged, and long texts are not truncated. Null and duplicate ids are
    handled by `deduplicate_by_doc_id`. Other columns pass through unless an added column has the
    same name. Empty input produces no rows.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    docs = deduplicate_by_doc_id(docs)
    suffix_array = SuffixArray.of(
        _build_candidate_sequences(stored(_assign_line_ids(docs)), min_lines)
    )
    runs = _collect_removed_runs(_later_copies(suffix_array, min_lines))
    docs_with_runs = docs.drop("removed_runs").join(runs, "doc_id", "left")
    removed_runs = coalesce("removed_runs", array())
    return docs_with_runs.withColumns(
        {
            "text": remove_line_spans(col("text"), removed_runs),
            "removed_runs": removed_runs,
            "n_removed_lines": aggregate(
                removed_runs,
                lit(0).cast("bigint"),
                lambda acc, run: acc + run["end"] - run["start"],
            ),
        }
    )


def _assign_line_ids(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's `number`, `place` among non-blank lines and hash id `symbol`."""

    def hash_line(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(btrim(line, lit(WHITE_SPACE)))
        return when(
            line.rlike(WORD_PATTERN),
            struct(line_number.alias("number"), line_hash.alias("symbol")),
        )

    lines = array_compact(transform(split_lines("text"), hash_line))
    exploded = docs.select("doc_id", posexplode(lines).alias("place", "line"))
    return exploded.select("doc_id", "place", "line.*")


def _build_candidate_sequences(lines: DataFrame, min_lines: int) -> DataFrame:
    """Build sequences of repeated lines, splitting at unique lines, which end any common prefix."""
    repeated_symbols = lines.groupBy("symbol").count().filter(col("count") > 1)
    repeated_lines = _with_run_id(
        salted_join(lines, repeated_symbols, ["symbol"], "doc_id", how="left_semi")
    )
    run_window = Window.partitionBy("doc_id", "run")
    with_run_lengths = repeated_lines.withColumns(
        {
            "remaining": F.max("place").over(run_window) - col("place") + 1,
            "length": count("*").over(run_window),
        }
    )
    return with_run_lengths.filter(col("length") >= min_lines).drop("run", "length")


def _with_run_id(lines: DataFrame) -> DataFrame:
    """Add a `run` id shared by lines at consecutive positions in a document."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    return lines.withColumn("run", col("place") - row_number)


def _later_copies(suffix_array: SuffixArray, min_lines: int) -> DataFrame:
    """Return each suffix with `copied`, the length of the run it repeats from an earlier position.

    An interval is a maximal range of the suffix array in which adjacent suffixes share a prefix of
    at least `min_lines` lines. Its minimum longest common prefix (LCP) is the longest run that
    starts at every suffix in the interval.
    """
    is_interval_start = col("common") < min_lines
    intervals = OrderedGroups([], ["rank"]).scan(
        stored(suffix_array.common_prefixes()),
        interval=running_sum(is_interval_start.cast("bigint")),
    )
    interval_suffixes = stored(
        salted_join(suffix_array.suffixes, intervals, ["rank"], "doc_id")
    )
    start = struct("doc_id", "place")
    interval_stats = interval_suffixes.groupBy("interval").agg(
        F.min(start).alias("first"),
        F.min(when(is_interval_start, col("remaining")).otherwise(col("common"))).alias(
            "length"
        ),
    )
    is_duplicate = (start != col("first")) & (col("length") >= min_lines)
    duplicate_length = when(is_duplicate, col("length")).otherwise(0)
    return salted_join(
        interval_suffixes, interval_stats, ["interval"], "doc_id"
    ).select("doc_id", "place", "number", duplicate_length.alias("copied"))


def _collect_removed_runs(suffixes: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy("doc_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_max_end = suffixes.withColumn(
        "reach", F.max(col("place") + col("copied")).over(running_window)
    )
    removed_lines = _with_run_id(with_max_end.filter(col("reach") > col("place")))
    runs = removed_lines.groupBy("doc_id", "run").agg(
        F.min("number").alias("start"), (F.max("number") + 1).alias("end")
    )
    return runs.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed_runs")
    )
