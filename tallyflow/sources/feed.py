"""Sales feeds: HTTP GET endpoints that return a JSON array of recent sales."""

import time
from collections.abc import Callable, Iterator, Sequence
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tallyflow.lineage.recorder import Dataset
from tallyflow.operators.frames import create_literal_df
from tallyflow.storage.workspace import materialize

Fetch = Callable[[str], tuple[int | None, str | None]]

_TIMEOUT_SECONDS = 30


class Feed(Protocol):
    datasets: Sequence[Dataset]

    def responses(self) -> DataFrame:
        """Return `poll_id`, `polled_at`, `url`, `status` and `body`; ids increase over time."""


class RecordedFeed:
    """A feed that replays previously captured responses."""

    def __init__(self, polls_df: DataFrame, name: str = "feed_polls"):
        self.datasets = [Dataset("recorded", name)]
        self._polls = polls_df

    def responses(self) -> DataFrame:
        return self._polls


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body; both are None if there is no response."""
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status or 200, response.read().decode(charset, "replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, LookupError):
        return None, None


class HttpFeed:
    """A feed that polls live endpoints in parallel on the executors on each `responses` call."""

    def __init__(
        self, spark: SparkSession, urls: Sequence[str], fetch: Fetch = http_get
    ):
        self.datasets = [Dataset("http", url.partition("?")[0]) for url in urls]
        self._spark = spark
        self._urls = list(urls)
        self._fetch = fetch

    def responses(self) -> DataFrame:
        fetch = self._fetch

        def poll_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, url in enumerate(batch["url"].to_pylist()):
                    status, body = fetch(url)
                    yield (
                        batch.slice(index, 1)
                        .append_column("status", pa.array([status], pa.int32()))
                        .append_column("body", pa.array([body], pa.string()))
                    )

        schema = "poll_id bigint, url string"
        polls_df = create_literal_df(
            self._spark, enumerate(self._urls, start=time.time_ns()), schema
        )
        responses_df = polls_df.mapInArrow(
            poll_urls, f"{schema}, status int, body string"
        )
        # Materialize so that task retries do not repeat requests, which could return other data.
        return materialize(responses_df.withColumn("polled_at", current_timestamp()))
