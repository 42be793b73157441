"""Request deduplication and user attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyflow.functions.http import percent_decode, raw_cookie, raw_parameter

# Header and cookie/query field that carry the user id, and the subject for unidentified requests.
USER_HEADER = "x-user-id"
USER_FIELD = "userId"
ANONYMOUS = "anonymous"


def deduplicate_requests(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `request_id` and `columns` once per request; duplicate log rows are exact copies."""
    return log.select("request_id", *columns).distinct()


def header(name: str) -> Column:
    return col("headers")[name]


def has_address() -> Column:
    return col("remote_addr") != ""


def with_subject(log: DataFrame) -> DataFrame:
    """Add `subject`, the request's first non-empty user identifier, and `found_in`, its source."""
    extracted = log.withColumns(
        {
            "_cookie": raw_cookie(header("cookie"), USER_FIELD),
            "_query": raw_parameter(col("url"), USER_FIELD),
        }
    )
    cookie, query = col("_cookie"), col("_query")
    sources = {
        "header": (header(USER_HEADER), header(USER_HEADER)),
        "cookie": (cookie, percent_decode(cookie)),
        "query": (query, percent_decode(query, plus_is_space=True)),
        "address": (col("remote_addr"), col("remote_addr")),
    }
    subjects = [when(raw != "", decoded) for raw, decoded in sources.values()]
    source_names = [when(raw != "", name) for name, (raw, _) in sources.items()]
    return extracted.select(
        *log.columns,
        coalesce(*subjects, lit(ANONYMOUS)).alias("subject"),
        coalesce(*source_names, lit("none")).alias("found_in"),
    )
