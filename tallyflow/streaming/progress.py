"""Convert streaming query progress reports into metric samples."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallyflow.monitoring.publishing import to_metric_samples, get_metrics_table
from tallyflow.operators.frames import create_literal_df, union_all

SAMPLE_EVERY_SECONDS = 15

_BATCH_METRICS_SCHEMA = """
    sampled_at timestamp, stream_batch_id bigint, stream_input_rows bigint,
    stream_rows_read_total bigint, stream_rows_per_second double,
    stream_batch_duration_seconds double"""
_HEALTH_METRICS_SCHEMA = """
    sampled_at timestamp, up int, stream_backlog_rows bigint, stream_state_rows bigint,
    stream_state_bytes bigint"""


class ProgressMonitor:
    """Records a streaming query's health and throughput in a metrics table for dashboard panels.

    Spark retains progress for the last 100 batches by default, so sample at least that often to
    avoid gaps. A new monitor resumes from the stored samples. `table_state` returns the row and
    byte counts of state that the job keeps in tables; these are added to the state store totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job: str,
        table_state: Callable[[], tuple[int, int]] = lambda: (0, 0),
    ):
        self._spark = spark
        self._table_state = table_state
        self._job = job
        self.table = get_metrics_table(spark, path)
        self._last_batch_id, self._rows_read = self._stored_position()

    def watch(
        self, query: StreamingQuery, get_source_size: Callable[[], int | None]
    ) -> None:
        """Sample metrics until the query terminates, then record a final sample marking it down."""
        try:
            while not query.awaitTermination(SAMPLE_EVERY_SECONDS):
                self.sample(query, get_source_size())
        finally:
            self.sample(query, get_source_size())

    def sample(self, query: StreamingQuery, num_source_rows: int | None = None) -> None:
        """Record query health, state size and metrics for each batch completed since the last call.

        Also record the backlog if the source row count is known.
        """
        batch_metrics = []
        for progress in query.recentProgress:
            if (
                progress.batchId <= self._last_batch_id
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._last_batch_id = progress.batchId
            self._rows_read += progress.numInputRows
            batch_metrics.append(
                (
                    datetime.fromisoformat(progress.timestamp),
                    progress.batchId,
                    progress.numInputRows,
                    self._rows_read,
                    progress.processedRowsPerSecond,
                    progress.durationMs["triggerExecution"] / 1_000,
                )
            )
        backlog = (
            None
            if num_source_rows is None
            else max(num_source_rows - self._rows_read, 0)
        )
        health = (
            datetime.now(UTC),
            int(query.isActive),
            backlog,
            *self._state_size(query),
        )
        progress_df = self._samples(batch_metrics, _BATCH_METRICS_SCHEMA)
        self.table.append(
            union_all(progress_df, self._samples([health], _HEALTH_METRICS_SCHEMA))
        )

    def _state_size(self, query: StreamingQuery) -> tuple[int, int]:
        num_rows, num_bytes = self._table_state()
        for state in query.lastProgress.stateOperators if query.lastProgress else ():
            num_rows = num_rows + state.numRowsTotal
            num_bytes = num_bytes + state.memoryUsedBytes
        return num_rows, num_bytes

    def _samples(self, rows: list[tuple], schema: str) -> DataFrame:
        return to_metric_samples(
            create_literal_df(self._spark, rows, schema), self._job, []
        )

    def _stored_position(self) -> tuple[int, int]:
        if not self.table.batch_ids():
            return -1, 0
        value = col("sample_value").cast("bigint")
        metric = col("metric")
        position_df = self.table.read().agg(
            F.max(when(metric == "stream_batch_id", value).otherwise(-1)),
            F.max(when(metric == "stream_rows_read_total", value).otherwise(0)),
        )
        return tuple(position_df.first())
