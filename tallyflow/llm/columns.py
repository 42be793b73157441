"""Column expressions over words and lines. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    concat_ws,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Split text into words, returning an empty array for null input."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n", -1)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a lambda."""
    return transform(array(value), func)[0]


def word_ngrams(words: Column, width: int) -> Column:
    """Return space-joined n-grams of `width` words. `words` must be cheap to evaluate."""
    first_words = F.slice(words, 1, greatest(size(words) - (width - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(
            " ", word, *[words[i + offset] for offset in range(1, width)]
        ),
    )


def remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines in each [`start`, `end`) span. Spans must be sorted and disjoint."""

    def join_remaining_lines(lines: Column) -> Column:
        def slice_lines(start: Column, end: Column) -> Column:
            indices = F.slice(sequence(start, end), 1, end - start)
            return transform(indices, lambda i: lines[i])

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(lines))
        return concat_ws("\n", flatten(zip_with(starts, ends, slice_lines)))

    return when(
        size(spans) > 0, bind_once(split_lines(text), join_remaining_lines)
    ).otherwise(text)
