"""Select one row per key.

These use aggregates rather than windows: partial aggregation reduces each key to one row per task
before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by the `order` expressions."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted ascending by the `order` expressions."""
    return _select_row_per_key(df, keys, order, max_by)


def with_is_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column flagging the first row per key; it is false for null keys.

    The last column of `order` must uniquely identify the row. The flag is joined back on that id
    instead of on the key, so the join cannot be skewed.
    """
    id_col = order[-1]
    first_rows = first_per_key(
        df.select(*keys, *order).dropna(subset=list(keys)), keys, order
    )
    flags = first_rows.select(id_col, lit(True).alias(output_col))
    return (
        df.join(flags, id_col, "left")
        .select(*df.columns, output_col)
        .fillna({output_col: False})
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_row")
    )
    return selected_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
