"""Storage for accepted votes, partitioned by election and voter hash bucket."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, sha2, xxhash64

from tallyflow.operators.frames import create_empty_df
from tallyflow.session import get_shuffle_partitions
from tallyflow.storage.folders import Folder
from tallyflow.storage.tables import BATCH, BatchTable
from tallyflow.voting.ballots import VOTE_SCHEMA

VOTER_BUCKETS = 16


class VoteArchive:
    """A vote store in which each election can be read or overwritten independently.

    The partition layout is `batch=N/election=KEY/bucket=B`. The key is a hash of the election ID,
    so any ID yields a valid directory name. Reads use the latest batch for each election.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = VOTER_BUCKETS
    ):
        self._spark = spark
        self._buckets = num_buckets
        schema = f"{VOTE_SCHEMA}, election string, bucket int"
        self._table = BatchTable(
            spark, path, schema, partition_by=["election", "bucket"]
        )

    def write(self, votes: DataFrame) -> None:
        """Write the votes, replacing all previously stored votes for the same elections."""
        bucket = pmod(xxhash64("voter_id"), lit(self._buckets))
        bucketed = votes.withColumns(
            {"election": sha2("election_id", 256), "bucket": bucket}
        )
        # Range partitioning writes one file per small partition and splits large ones across tasks.
        num_partitions = get_shuffle_partitions(self._spark)
        self._table.append(
            bucketed.repartitionByRange(
                num_partitions, "election", "bucket", "voter_id"
            )
        )

    def read(self, election_id: str | None = None) -> DataFrame:
        """Read all votes, or one election's votes without listing files in other partitions."""
        partition_paths = self._current_folders()
        if election_id is not None:
            election_key = hashlib.sha256(election_id.encode()).hexdigest()
            partition_paths = {
                key: path
                for key, path in partition_paths.items()
                if key == election_key
            }
        if not partition_paths:
            return create_empty_df(self._spark, self._table.schema).drop("election")
        reader = self._spark.read.schema(self._table.schema).option(
            "basePath", self._table.path
        )
        return reader.parquet(*partition_paths.values()).drop(BATCH, "election")

    def export(self, election_id: str | None, path: str) -> None:
        """Export one or all elections to a new directory for auditing or cold storage."""
        self.read(election_id).write.partitionBy("bucket").parquet(path)

    def _current_folders(self) -> dict[str, str]:
        latest_paths = {}
        for batch_id in self._table.batch_ids():
            batch_folder = Folder(self._spark, f"{self._table.path}/{BATCH}={batch_id}")
            for key in batch_folder.values("election"):
                latest_paths[key] = batch_folder.child(f"election={key}")
        return latest_paths
