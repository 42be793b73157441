"""Streaming job that updates the totals and leaderboard tables from the event log."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.amounts import EXACT_TOTAL_TYPE
from tallyflow.lineage.recorder import Dataset, LineageRecorder, RunOutcome
from tallyflow.monitoring.publishing import to_metric_samples, get_metrics_table
from tallyflow.operators.frames import create_literal_df, repartition_scan
from tallyflow.sales.events import decode_events, is_accepted, fill_missing_keys
from tallyflow.sales.leaderboards import Leaderboards
from tallyflow.sales.rankings import CITY_SALESMAN_SOURCE_KEYS
from tallyflow.session import run_concurrently
from tallyflow.storage.tables import BatchTable
from tallyflow.streaming.jobs import DEFAULT_TRIGGER_INTERVAL, StreamJob

JOB_NAME = "processing-stream"

_QUARANTINE_SCHEMA = """
    log_offset bigint, event_key string, event_value string, verdict string, events bigint"""
_SUMMARY_SCHEMA = f"""
    {_QUARANTINE_SCHEMA}, city string, salesman string, source string, amount {EXACT_TOTAL_TYPE}"""


class ProcessingJob(StreamJob):
    """Adds every decodable event to the all-time totals, regardless of age, amount sign or id.

    `log` identifies the input dataset for lineage. `after_batch` is called with the leaderboards
    and the batch id after each batch is applied, and again if the batch is retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: Dataset,
        leaderboards: Leaderboards | None = None,
        lineage: LineageRecorder | None = None,
        after_batch: Callable[[Leaderboards, int], None] | None = None,
    ):
        super().__init__(spark, folder)
        self.boards = leaderboards or Leaderboards(spark, folder)
        self.lineage = lineage or LineageRecorder(spark, f"{folder}/lineage")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
        self.metrics = get_metrics_table(spark, f"{folder}/metrics")
        self._summaries = BatchTable(spark, f"{folder}/summaries", _SUMMARY_SCHEMA)
        self._log = log
        self._after_batch = after_batch
        self._outcome = RunOutcome(sales=0)

    @contextmanager
    def running(
        self, stream: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> Iterator[StreamingQuery]:
        outputs = [Dataset.at_path(table.path) for table in self.boards.tables.values()]
        with self.lineage.run(JOB_NAME, [self._log], outputs) as self._outcome:
            self._outcome.sales = 0
            with super().running(stream, every) as query:
                yield query

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summaries.append(_summarize_events(repartition_scan(batch_df)), batch_id)
        summary = self._summaries.read_batch(batch_id)
        sales = summary.filter(is_accepted())
        rejects = summary.filter(~is_accepted())
        run_concurrently(
            self.spark,
            lambda: self.boards.add(sales, batch_id),
            lambda: self.quarantine.append(rejects, batch_id),
            lambda: self._count(summary, batch_id),
        )
        if self._after_batch:
            self._after_batch(self.boards, batch_id)

    def _count(self, summary: DataFrame, batch_id: int) -> None:
        verdict_rows = summary.groupBy(is_accepted(), "verdict").sum("events").collect()
        self._outcome.sales += sum(
            count for accepted, _, count in verdict_rows if accepted
        )
        counts = [(verdict, count) for _, verdict, count in verdict_rows]
        metrics_df = create_literal_df(
            self.spark, counts, "verdict string, events_read bigint"
        )
        self.metrics.append(
            to_metric_samples(metrics_df, JOB_NAME, ["verdict"]), batch_id
        )


def _summarize_events(events: DataFrame) -> DataFrame:
    """Sum sales by key and retain the raw rejected events for downstream steps.

    A single aggregation produces both, so the batch is decoded once and never fully materialized.
    """
    rejected_event = when(~is_accepted(), struct(*events.columns)).alias("rejected")
    return (
        fill_missing_keys(decode_events(events))
        .groupBy("verdict", *CITY_SALESMAN_SOURCE_KEYS, rejected_event)
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("events"))
        .select("*", "rejected.*")
    )
