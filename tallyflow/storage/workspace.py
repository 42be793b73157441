"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyflow.session import is_local
from tallyflow.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tallyflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_work_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return the folder for a job's tables: `path`, or a unique path under the checkpoint root."""
    return path or f"{get_checkpoint_root(spark)}/tallyflow-{uuid.uuid4().hex}"


def resolve_empty_work_folder(spark: SparkSession, path: str | None = None) -> str:
    """Like `resolve_work_folder`, but require an empty folder so no stale tables are read."""
    if path and Folder(spark, path).size():
        raise FileExistsError(f"{path} is in use, and this job needs an empty folder")
    return resolve_work_folder(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that Spark gets accurate size statistics.

    Use this for DataFrames carried across loop iterations. A checkpoint inherits its plan's size
    estimate, and each join multiplies the estimates. After about twenty iterations the estimate has
    so many digits that computing it takes longer than the job itself.
    """
    spark = rows.sparkSession
    path = resolve_work_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
