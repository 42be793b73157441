"""Approximate distinct counts using small, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, when, xxhash64

# 2^13 registers give a standard error of about 1.1% in 4 KB. Small sets are counted exactly.
_LOG2_REGISTERS = 13


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    # Hash the values first, because the sketch library skips empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)


def estimate_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return hll_sketch_estimate(distinct_sketch(value))
