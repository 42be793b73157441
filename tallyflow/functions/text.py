"""String trimming, null handling, hashing and normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    conv,
    encode,
    lit,
    nullif,
    pandas_udf,
    regexp_extract_all,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE)) == ""


def trim_controls(text: Column) -> Column:
    """Strip every character up to U+0020 from both ends; plain `trim` would leave tabs."""
    return btrim(text, lit(CONTROLS_AND_SPACE))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def polynomial_hash(text: Column) -> Column:
    """Compute the unsigned 32-bit hash `h = 31 * h + unit` over the text's UTF-16 code units.

    Web front ends compute the same hash, so buckets derived from it match live routing.
    """
    code_units = regexp_extract_all(F.hex(encode(text, "UTF-16BE")), lit(".{4}"), 0)
    return aggregate(
        code_units,
        lit(0).cast("bigint"),
        lambda acc, unit: (acc * 31 + conv(unit, 16, 10).cast("bigint")) % 2**32,
    )


def fold_spelling(text: Column) -> Column:
    """Normalize text by removing accents, lowercasing and trimming spaces.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct values to
    limit the Python overhead.
    """

    def normalize(value: str) -> str:
        decomposed = unicodedata.normalize("NFD", value)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        return unaccented.lower().strip(" ")

    @pandas_udf("string")
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.map(normalize, na_action="ignore")

    return normalize_udf(text)
