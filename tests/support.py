"""Helpers for building small test inputs and comparing results with DuckDB."""

import io
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.operators.frames import create_literal_df
from tallyflow.sources.recorded import SCHEMAS

START = datetime(2026, 6, 1, 12, tzinfo=UTC)
JSON_COLUMNS = {"record_json", "event_value", "payload", "document", "value_json"}


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after `START`."""
    return START + timedelta(seconds=seconds)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with a recorded table's schema, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_literal_df(
        spark, [[row.get(c) for c in columns] for row in rows], SCHEMAS[table_name]
    )


def write_tables(
    spark: SparkSession, data_dir: str, tables: Mapping[str, list[dict]]
) -> None:
    """Write every recorded table to `data_dir` as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        df = table(spark, table_name, tables.get(table_name, []))
        pq.write_table(df.toArrow(), f"{data_dir}/{table_name}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, with timestamps in UTC."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def metres_between(point_a: Iterable[float], point_b: Iterable[float]) -> int:
    """Compute the great-circle distance between two (lat, lon) points from their chord length."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        *(to_unit_vector(*map(math.radians, point)) for point in (point_a, point_b))
    )
    return round(2 * 6_371_000 * math.asin(min(chord / 2, 1)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the recorded tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the DuckDB query result, and return the row count."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual, connection.sql(statement).to_arrow_table())
    return len(actual)


def query(statement: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return sort_rows(_to_tuples(connection.sql(statement).to_arrow_table()))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and unordered rows; compare doubles to nine digits and JSON by value."""
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _normalize_rows(arrow_table: pa.Table) -> list[tuple]:
    json_mask = [name in JSON_COLUMNS for name in arrow_table.column_names]
    rows = [
        tuple(
            _canonical_json(value) if is_json else value
            for value, is_json in zip(row, json_mask)
        )
        for row in _to_tuples(arrow_table)
    ]
    return sort_rows(rows)


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
