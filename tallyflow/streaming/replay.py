"""Replay a recorded table through a streaming job to rebuild its state or test restart recovery."""

from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx

from tallyflow.operators.merge import have_same_rows
from tallyflow.storage.folders import Folder
from tallyflow.streaming.jobs import StreamJob

DEFAULT_NUM_BATCHES = 3

Job = TypeVar("Job", bound=StreamJob)


class Replay:
    """Splits a table into batches (`waves`) and feeds them one at a time to a file stream source.

    Each row goes to the first batch whose upper bound is at least its `position`; the final batch
    has no upper bound. The table is staged once, and each batch is released by renaming it into
    the source folder. An existing replay of the same table is resumed; a replay of a different
    table raises `FileExistsError`.
    """

    def __init__(
        self, df: DataFrame, folder: str, position: Column, bounds: Sequence[int]
    ):
        self.waves = range(len(bounds) + 1)
        self._rows = df
        self._folder = Folder(df.sparkSession, f"{folder}/replay")
        batch_index = sum(((position > bound).cast("int") for bound in bounds), lit(0))
        writer = df.withColumn("wave", batch_index).write.partitionBy("wave")
        if not self._folder.publish("held", writer.parquet):
            reader = df.sparkSession.read.schema(df.schema)
            if not have_same_rows(
                df, reader.parquet(self._folder.path, recursiveFileLookup=True)
            ):
                raise FileExistsError(f"{folder} holds the replay of another table")

    @classmethod
    def evenly(
        cls,
        df: DataFrame,
        folder: str,
        position: Column,
        waves: int = DEFAULT_NUM_BATCHES,
    ) -> "Replay":
        """Create a replay of `waves` similarly sized batches, ordered by an integer `position`."""
        return cls(df, folder, position, compute_batch_bounds(df, position, waves))

    def stream(self) -> DataFrame:
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(self._folder.child("wave=*"))

    def release(self, batch_index: int) -> None:
        """Move one batch's files into the source folder, if any are still staged."""
        if self._folder.has(f"held/wave={batch_index}"):
            self._folder.rename(f"held/wave={batch_index}", f"wave={batch_index}")

    def play(self, job: Job, waves: Iterable[int] | None = None) -> Job:
        """Start the job, process each of `waves` (default: all) as one micro-batch, then stop."""
        with job.running(self.stream()) as query:
            for batch_index in self.waves if waves is None else waves:
                self.release(batch_index)
                query.processAllAvailable()
        return job

    def play_with_restart(self, job_factory: Callable[[], Job]) -> Job:
        """Replay all batches, running the last in a new job that recovers from persisted state."""
        self.play(job_factory(), self.waves[:-1])
        return self.play(job_factory(), self.waves[-1:])


def compute_batch_bounds(
    df: DataFrame, position: Column, waves: int = DEFAULT_NUM_BATCHES
) -> list[int]:
    """Return the `position` bounds that split `df` into `waves` similarly sized batches.

    Each batch except the last gets an inclusive upper bound.
    """
    quantiles = [i / waves for i in range(1, waves)]
    return df.agg(percentile_approx(position, quantiles, 100)).first()[0] or [0] * len(
        quantiles
    )


def compute_midpoint(df: DataFrame, column: str) -> int:
    """Return the midpoint of the column's minimum and maximum, rounded down."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return 0 if min_value is None else (min_value + max_value) // 2
