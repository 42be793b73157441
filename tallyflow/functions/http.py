"""Parsers for cookies, query parameters and cache directives in logged requests.

Spark's `str_to_map` throws on duplicate keys and `parse_url` rejects malformed URLs, both of which
occur in real traffic.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

_SPACE = r"[\p{IsWhite_Space}\x{FEFF}]"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_MAX_SECONDS = 2**31 - 1


def raw_cookie(header: Column, name: str) -> Column:
    """Extract the undecoded value of the last cookie with this name, or '' if absent."""
    pattern = rf"(?s)\A(?:.*;)?{_SPACE}*+\Q{name}\E=([^;]*[^;{_SPACE}])?"
    return regexp_extract(header, pattern, 1)


def raw_parameter(url: Column, name: str) -> Column:
    """Extract the undecoded value of the first query parameter with this name, or '' if absent."""
    pattern = rf"\A[^?#]*+\?(?:[^#]*?&)??\Q{name}\E(?:=([^&#]*+)|[&#]|\z)"
    return regexp_extract(url, pattern, 1)


def percent_decode(value: Column, plus_is_space: bool = False) -> Column:
    """Decode `%XX` escapes as UTF-8, returning malformed values unchanged."""
    escaped = value if plus_is_space else replace(value, lit("+"), lit("%2B"))
    # The decoder emits replacement characters for invalid UTF-8 instead of failing. Mask those
    # already in the input, so that any in the output indicate a decoding error.
    masked = regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_malformed = value.rlike(r"%(?!\p{XDigit}{2})") | try_url_decode(masked).contains(
        _REPLACEMENT_CHARACTER
    )
    is_plain = ~(value.contains("%") | value.contains("+"))
    return when(is_plain | is_malformed, value).otherwise(try_url_decode(escaped))


def shared_cache_lifetime(cache_control: Column, default_seconds: int) -> Column:
    """Return a response's shared cache TTL in seconds from its Cache-Control header."""

    def parse_ttl(directive: str) -> Column:
        digits = regexp_extract(
            cache_control, rf"(?i)(?:\A|,)\s*+{directive}=(\d++)", 1
        )
        return digits.try_cast("double")

    ttl = coalesce(parse_ttl("s-maxage"), parse_ttl("max-age"), lit(default_seconds))
    capped_ttl = least(ttl, lit(_MAX_SECONDS)).cast("int")
    return when(cache_control.rlike("(?i)no-store"), 0).otherwise(capped_ttl)
