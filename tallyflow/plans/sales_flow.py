"""Entry point for the full sales pipeline: sources, event log, totals, leaderboards and exports."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tallyflow.lineage.recorder import LineageRecorder, LineageSettings
from tallyflow.plans.ingestion import Ingestion, Sources
from tallyflow.plans.processing import ProcessingJob
from tallyflow.sales import serving
from tallyflow.sales.leaderboards import Leaderboards
from tallyflow.sales.records import TABLE_SOURCE
from tallyflow.session import run_concurrently
from tallyflow.sources.event_log import FileEventLog
from tallyflow.storage.folders import Folder


class SalesFlow:
    """Incrementally updates the rankings under `output`, persisting job state under `state`.

    Both folders are versioned by generation number. A backfill starts a new, empty generation
    without deleting any data, and readers see the old rankings until the new ones are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        output: str,
        state: str,
        max_table_rows: int | None = None,
        lineage: LineageSettings = LineageSettings(),
        after_batch: Callable[[Leaderboards, int], None] | None = None,
    ):
        self._spark = spark
        self._sources = sources
        self._output = Folder(spark, output)
        self._state = Folder(spark, state)
        self._max_table_rows = max_table_rows
        self._after_batch = after_batch
        self.lineage = LineageRecorder(spark, self._state.child("lineage"), lineage)

    def run(self) -> Leaderboards:
        """Ingest and process new sales, then export both rankings. Idempotent without new data."""
        spark = self._spark
        generation = self._current_generation()
        state_path = self._state.child(f"generation={generation}")
        output_path = self._output.child(f"generation={generation}")
        log = FileEventLog(spark, f"{state_path}/event_log")
        leaderboards = Leaderboards(spark, f"{output_path}/tables")

        Ingestion(
            spark,
            self._sources,
            log,
            f"{state_path}/ingestion",
            self.lineage,
            self._max_table_rows,
        ).drain()
        ProcessingJob(
            spark,
            f"{state_path}/processing",
            log.dataset,
            leaderboards,
            self.lineage,
            self._after_batch,
        ).catch_up(log.stream())
        run_concurrently(
            spark,
            lambda: serving.export_city_ranking(leaderboards, f"{output_path}/exports"),
            lambda: serving.export_country_ranking(
                leaderboards, f"{output_path}/exports"
            ),
        )
        self._output.publish_text(f"serving={generation}", output_path)
        return leaderboards

    def backfill(self, source: str | None = TABLE_SOURCE) -> Leaderboards:
        """Rebuild all results from the sources, starting with empty state.

        All table rows are reset to pending and tagged with `source`; None keeps the existing tags.
        """
        generation = max(self._state.numbers("opened"), default=0) + 1
        self._state.publish_text(f"opened={generation}", "")
        if self._sources.outbox:
            self._sources.outbox.reset(source)
        self._state.publish_text(f"ready={generation}", "")
        return self.run()

    def _current_generation(self) -> int:
        generation = max(self._state.numbers("opened"), default=0)
        if generation and not self._state.has(f"ready={generation}"):
            # The table may or may not have been reset, so no generation's totals are guaranteed
            # to be consistent with its published flags.
            raise RuntimeError(
                "a backfill stopped while resetting the table; run it again"
            )
        return generation


def get_served_leaderboards(spark: SparkSession, output: str) -> Leaderboards:
    """Return the result tables of the latest generation with a completed run."""
    folder = Folder(spark, output)
    generation = max(folder.numbers("serving"), default=0)
    return Leaderboards(spark, folder.child(f"generation={generation}/tables"))
