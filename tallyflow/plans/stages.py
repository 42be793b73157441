"""Run each ingestion and processing stage in isolation to measure its input and output."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyflow.functions.amounts import exact_sum
from tallyflow.monitoring.publishing import to_metric_samples, get_metrics_table
from tallyflow.operators.frames import union_all
from tallyflow.sales.csv_lines import parse_csv_records
from tallyflow.sales.events import SALE_COLUMNS, logged_sales
from tallyflow.sales.feed_rules import get_deduplicated_records
from tallyflow.sales.inbox_rules import split_by_format, get_first_versions
from tallyflow.sales.json_arrays import parse_json_files
from tallyflow.sales.records import filter_valid_sales
from tallyflow.sales.table_rules import table_sales
from tallyflow.session import run_concurrently
from tallyflow.storage.tables import store
from tallyflow.storage.workspace import materialize

JOB_NAME = "sales-stages"

_STAGES = {
    "table": table_sales,
    "csv": lambda files: filter_valid_sales(parse_csv_records(files)),
    "json": lambda files: filter_valid_sales(parse_json_files(files)),
    "feed": lambda responses: filter_valid_sales(get_deduplicated_records(responses)),
    "decode": logged_sales,
}


def measure_stages(
    table: DataFrame,
    file_versions: DataFrame,
    responses: DataFrame,
    log: DataFrame,
    folder: str,
) -> DataFrame:
    """Write each stage's sales under `folder`, then publish and return one metrics row per stage.

    Metrics are computed from the committed files rather than with accumulators, so retried tasks
    are not double-counted.
    """
    spark = table.sparkSession
    files = split_by_format(get_first_versions(file_versions))
    inputs = {
        "table": table.filter(~col("published")),
        "csv": files.csv,
        "json": files.json,
        "feed": responses,
        "decode": log,
    }
    stage_tasks = [
        partial(_run_stage, name, input_df, folder) for name, input_df in inputs.items()
    ]
    metrics_df = materialize(
        union_all(*run_concurrently(spark, *stage_tasks))
        .groupBy("stage")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("units_read", "sales_out", "amount_out")
            ]
        )
    )
    get_metrics_table(spark, f"{folder}/metrics").append(
        to_metric_samples(metrics_df, JOB_NAME, ["stage"])
    )
    return metrics_df


def _run_stage(name: str, units: DataFrame, folder: str) -> DataFrame:
    sales = store(_STAGES[name](units).select(*SALE_COLUMNS), f"{folder}/sales/{name}")
    input_metrics = units.agg(count("*").alias("units_read"))
    output_metrics = sales.agg(
        count("*").alias("sales_out"), exact_sum("amount").alias("amount_out")
    )
    return union_all(input_metrics, output_metrics).withColumn("stage", lit(name))
