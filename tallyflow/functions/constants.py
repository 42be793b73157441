"""Small lookup tables inlined as map literals."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays


def look_up(mapping: Mapping, key: Column) -> Column:
    """Return the value for `key` in `mapping`, or null if the key is missing."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]
