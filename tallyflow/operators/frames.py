"""Small helpers for building and shaping DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or metrics as a local relation of known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).where(lit(False)).select().to(schema.toNullable())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_once(df: DataFrame, *columns: str) -> DataFrame:
    """Ensure that the given expensive columns are evaluated only once per row.

    Catalyst pushes a later filter below an ordinary projection by inlining the column's whole
    expression, once per reference. It cannot do that to the output of a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan evenly across all cores before expensive parsing.

    A modest input has about one split per core, and its rows may all lie in the row group of a
    single split. A large input has many more splits, and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > 2 * cores else df.repartition(cores)


def latest(df: DataFrame, column: str) -> Column:
    """Return the column's maximum over all rows as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over an Arrow batch's rows as tuples, via pandas as it is several times faster."""
    pdf = batch.to_pandas(integer_object_nulls=True)
    return zip(*(pdf[name].tolist() for name in pdf))
