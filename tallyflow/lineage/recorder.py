"""Record lineage events at the start and end of job runs."""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyflow import __version__
from tallyflow.sources.recorded import SCHEMAS
from tallyflow.storage.folders import Folder

DEFAULT_NAMESPACE = "tallyflow"
DEFAULT_PRODUCER = f"urn:tallyflow:{__version__}"

_log = logging.getLogger(__name__)


class Dataset(NamedTuple):
    """A dataset identifier: its storage system (`namespace`) and its name in that system."""

    namespace: str
    name: str

    @classmethod
    def at_path(cls, path: str) -> "Dataset":
        return cls("filesystem", path)


class LineageSettings(NamedTuple):
    """Recorder settings. `namespace` distinguishes jobs with the same name at different sites."""

    namespace: str = DEFAULT_NAMESPACE
    producer: str = DEFAULT_PRODUCER
    enabled: bool = True


@dataclass
class RunOutcome:
    """Metrics that a run reports on completion."""

    sales: int | None = None


class LineageRecorder:
    """Writes each run event to its own small file so that multiple jobs can share a folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: LineageSettings = LineageSettings(),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._settings = settings

    @contextmanager
    def run(
        self,
        job_name: str,
        inputs: Sequence[Dataset],
        outputs: Sequence[Dataset],
        run_id: str | None = None,
    ) -> Iterator[RunOutcome]:
        """Record START on entry and COMPLETE or FAIL on exit. FAIL events list no datasets."""
        run_metadata = {
            "run_id": run_id or str(uuid.uuid4()),
            "job_namespace": self._settings.namespace,
            "job_name": job_name,
            "producer": self._settings.producer,
            "inputs": [dataset._asdict() for dataset in inputs],
            "outputs": [dataset._asdict() for dataset in outputs],
        }
        self._record("START", run_metadata)
        outcome = RunOutcome()
        try:
            yield outcome
        except BaseException:
            self._record("FAIL", run_metadata | {"inputs": [], "outputs": []})
            raise
        self._record("COMPLETE", run_metadata | {"sales": outcome.sales})

    def events(self) -> DataFrame:
        """Read all recorded events using the `lineage_events` schema plus a `sales` column."""
        schema = f"{SCHEMAS['lineage_events']}, sales bigint"
        return self._spark.read.schema(schema).json(self._folder.path)

    def _record(self, event_type: str, run_metadata: dict) -> None:
        if not self._settings.enabled:
            return
        event = {
            **run_metadata,
            "event_type": event_type,
            "event_time": datetime.now(UTC).isoformat(),
        }
        try:
            self._folder.publish_text(f"{uuid.uuid4().hex}.json", json.dumps(event))
        except Exception:
            # A lineage store outage must not interrupt sales processing.
            _log.warning(
                "could not record %s of %s",
                event_type,
                run_metadata["job_name"],
                exc_info=True,
            )
