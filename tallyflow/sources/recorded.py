"""Recorded input tables for the reports, each stored as `NAME.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.operators.frames import create_empty_df, repartition_scan
from tallyflow.storage.folders import Folder

SCHEMAS = {
    "sales_source": """
        sale_id string, city string, salesman string, amount decimal(12,2), event_time timestamp,
        source string, published boolean""",
    "inbox_files": "file_id bigint, file_name string, modified_at timestamp, content string",
    "feed_polls": "poll_id bigint, polled_at timestamp, url string, status int, body string",
    "sales_log": "log_offset bigint, appended_at timestamp, event_key string, event_value string",
    "lineage_events": """
        run_id string, event_type string, event_time timestamp, job_namespace string,
        job_name string, producer string, inputs array<struct<namespace string, name string>>,
        outputs array<struct<namespace string, name string>>""",
    "metric_samples": """
        sampled_at timestamp, metric string, series_labels map<string,string>,
        sample_value double""",
    "edge_requests": """
        request_id bigint, requested_at timestamp, host string, target string, method string,
        url string, headers map<string,string>, remote_addr string, status int, latency_ms int,
        cache_control string, body_hash string, shadow_of bigint, reviewed_bot boolean""",
    "store_ops": """
        seq bigint, logged_at timestamp, store string, op string, item_key string, removed int,
        body string""",
    "signups": """
        user_id string, auth_provider string, auth_provider_id string, email string, phone string,
        created_at timestamp, identity_hash string, voter_id string""",
    "elections": """
        election_id string, name string, status string, starts_at timestamp, ends_at timestamp""",
    "vote_attempts": """
        vote_id string, election_id string, voter_id string, vote_payload string,
        submitted_at timestamp, receipt_hash string, token_expires_at timestamp""",
    "sealed_ballots": "vote_id string, marks array<struct<a bigint, b bigint>>",
    "election_options": "election_id string, options array<string>",
    "trustee_keys": "share_id string, election_id string, key_share bigint",
    "delivery_events": """
        event_id bigint, event_type string, event_time timestamp, received_at timestamp,
        order_id bigint, courier_id bigint, restaurant_id bigint, lat double, lon double,
        dest_lat double, dest_lon double, amount decimal(12,2)""",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its fixed schema, raising if the table does not exist."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of raw documents and repartition it across all cores."""
    return repartition_scan(load(spark, data_dir, table))


def load_or_empty(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if Folder(spark, str(data_dir)).has(f"{table}.parquet"):
        return load(spark, data_dir, table)
    return create_empty_df(spark, StructType.fromDDL(SCHEMAS[table]))
