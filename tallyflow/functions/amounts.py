"""Monetary amounts as exact decimals, so that totals do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

AMOUNT_TYPE = "decimal(18,6)"
EXACT_TOTAL_TYPE = "decimal(28,6)"
ROUNDED_TOTAL_TYPE = "decimal(24,2)"

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_decimal_number(text: Column) -> Column:
    """Check whether the text is a number such as `-12.5`, `.5`, `5.` or `1e3`, but not `NaN`."""
    return text.rlike(_DECIMAL_NUMBER)


def parse_amount(text: Column) -> Column:
    """Parse a decimal rounded to six places; null if invalid or at least 10^12 in magnitude."""
    # The decimal cast throws or hangs on exponents like 1e-999999999, so check the magnitude
    # as a double first.
    magnitude = when(is_decimal_number(text), F.abs(text.try_cast("double")))
    return (
        when(magnitude < 1e-7, "0").when(magnitude <= 1e12, text).try_cast(AMOUNT_TYPE)
    )


def round_to_cents(total: Column) -> Column:
    """Round an exact total to cents, half away from zero."""
    return total.cast(ROUNDED_TOTAL_TYPE)


def exact_sum(amount: Column | str) -> Column:
    """Sum the amounts without rounding, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(EXACT_TOTAL_TYPE)
