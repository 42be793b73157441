"""JDBC access to the sales table and the result tables.

Executors read and write rows in parallel. Changes are first written to a staging table, then
applied to the target table in a single transaction of standard, set-based SQL.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.functions.amounts import ROUNDED_TOTAL_TYPE
from tallyflow.lineage.recorder import Dataset
from tallyflow.sales.records import TABLE_SOURCE
from tallyflow.sales.table_rules import (
    MAX_ID_LENGTH,
    MAX_NAME_LENGTH,
    MAX_SOURCE_LENGTH,
    OUTBOX_ORDER,
    STORED_AMOUNT_TYPE,
    get_pending_sales,
)
from tallyflow.sources.recorded import SCHEMAS

# The event log allows longer names than the sales table, and the result tables must fit them.
_TEXT_TYPE = "VARCHAR(4000)"
_CITY_COLUMN_DDL = f"city {_TEXT_TYPE} NOT NULL"
_RANKING_COLUMNS_DDL = f"""
    salesman {_TEXT_TYPE} NOT NULL, source {_TEXT_TYPE} NOT NULL,
    total_amount {ROUNDED_TOTAL_TYPE} NOT NULL"""
TABLE_DEFINITIONS = {
    "sales_source": f"""
        sale_id VARCHAR({MAX_ID_LENGTH}) PRIMARY KEY,
        city VARCHAR({MAX_NAME_LENGTH}) NOT NULL,
        salesman VARCHAR({MAX_NAME_LENGTH}) NOT NULL,
        amount {STORED_AMOUNT_TYPE} NOT NULL,
        event_time TIMESTAMP NOT NULL,
        source VARCHAR({MAX_SOURCE_LENGTH}) NOT NULL DEFAULT '{TABLE_SOURCE}',
        published BOOLEAN NOT NULL DEFAULT FALSE""",
    "city_sales_totals": f"{_CITY_COLUMN_DDL}, {_RANKING_COLUMNS_DDL}, PRIMARY KEY (city, salesman, source)",
    "salesman_totals": f"{_RANKING_COLUMNS_DDL}, PRIMARY KEY (salesman, source)",
    "top_sales_per_city": f"{_CITY_COLUMN_DDL} PRIMARY KEY, {_RANKING_COLUMNS_DDL}",
    "top_salesman_country": f"id INT PRIMARY KEY, {_RANKING_COLUMNS_DDL}",
}


class Database:
    """A JDBC database client. The JDBC driver must be on Spark's classpath.

    `connections` limits Spark's concurrent connections. Table names come from configuration and
    are interpolated into SQL without escaping.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.url = url
        self._spark = spark
        self._properties = dict(properties or {})
        self._connections = connections

    def create_tables(self) -> None:
        """Create the sales table and the four result tables if they do not exist."""
        existing = set()
        with self._connection() as connection:
            catalog_and_schema = connection.getCatalog(), connection.getSchema()
            tables = connection.getMetaData().getTables(*catalog_and_schema, "%", None)
            while tables.next():
                existing.add(tables.getString("TABLE_NAME").lower())
        missing = [name for name in TABLE_DEFINITIONS if name not in existing]
        self.execute(
            *[f"CREATE TABLE {name} ({TABLE_DEFINITIONS[name]})" for name in missing]
        )

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table or subquery, in parallel range partitions of `split_on` if given."""
        reader = self._spark.read
        if split_on:
            with self._connection() as connection:
                query = f"SELECT min({split_on}), max({split_on}) FROM {table}"
                bounds = connection.createStatement().executeQuery(query)
                bounds.next()
                lower_bound = bounds.getString(1)
                upper_bound = bounds.getString(2)
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_on,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self._connections,
                )
        return reader.option("fetchsize", 10_000).jdbc(
            self.url, table, properties=self._properties
        )

    def execute(self, *statements: str, parameters: Sequence[str] = ()) -> None:
        """Run the statements in one transaction, binding the same string parameters to each."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement = connection.prepareStatement(sql)
                    for position, value in enumerate(parameters, start=1):
                        statement.setString(position, value)
                    statement.executeUpdate()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def insert_new(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose key is not already in the table."""
        with self.staged(df, keys) as staging:
            self.execute(_build_insert_missing_sql(table, staging, df.columns, keys))

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], drop_others: bool = False
    ) -> None:
        """Upsert rows by key; with `drop_others`, replace the entire contents of the table."""
        with self.staged(df, keys) as staging:
            is_staged = (
                f"EXISTS (SELECT 1 FROM {staging} s WHERE {_build_key_condition(keys)})"
            )
            self.execute(
                f"DELETE FROM {table} t"
                + ("" if drop_others else f" WHERE {is_staged}"),
                _build_insert_missing_sql(table, staging, df.columns, keys),
            )

    @contextmanager
    def staged(self, df: DataFrame, keys: Sequence[str]) -> Iterator[str]:
        """Stage `df` in a new indexed table and yield its name. Task retries may duplicate rows."""
        staging = f"tallyflow_{uuid.uuid4().hex}"
        column_types = [
            f"{name} {_TEXT_TYPE}" for name, dtype in df.dtypes if dtype == "string"
        ]
        writer = df.write.options(
            createTableColumnTypes=", ".join(column_types) or None,
            numPartitions=self._connections,
        )
        writer.jdbc(self.url, staging, properties=self._properties)
        try:
            self.execute(
                f"CREATE INDEX {staging}_key ON {staging} ({_quote_columns(keys)})"
            )
            yield staging
        finally:
            self.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _connection(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


class JdbcOutbox:
    """A database-backed outbox that pushes down the filter, sort and limit for pending rows."""

    def __init__(self, database: Database, table: str = "sales_source"):
        # Use only the JDBC subprotocol; the rest of the URL may contain credentials.
        self.dataset = Dataset(database.url.split(":")[1], table)
        self._database = database
        self._table = table

    def read(self) -> DataFrame:
        df = self._database.read(self._table, split_on="event_time")
        return df.to(StructType.fromDDL(SCHEMAS["sales_source"]))

    def pending(self, oldest: int | None = None) -> DataFrame:
        if oldest is None:
            return get_pending_sales(self.read())
        df = self._database.read(
            f"(SELECT * FROM {self._table} WHERE NOT published "
            f"ORDER BY {', '.join(OUTBOX_ORDER)} FETCH FIRST {oldest:d} ROWS ONLY) oldest"
        )
        return get_pending_sales(df.to(StructType.fromDDL(SCHEMAS["sales_source"])))

    def insert_new(self, df: DataFrame) -> None:
        self._database.insert_new(self._table, df, ["sale_id"])

    def mark_published(self, sale_ids_df: DataFrame) -> None:
        with self._database.staged(
            sale_ids_df.select("sale_id"), ["sale_id"]
        ) as staging:
            self._database.execute(
                f"UPDATE {self._table} SET published = TRUE "
                f'WHERE sale_id IN (SELECT "sale_id" FROM {staging})'
            )

    def reset(self, source: str | None) -> None:
        reset_sql = f"UPDATE {self._table} SET published = FALSE"
        if source is None:
            self._database.execute(reset_sql)
        else:
            self._database.execute(f"{reset_sql}, source = ?", parameters=[source])


def _build_insert_missing_sql(
    table: str, staging: str, columns: Sequence[str], keys: Sequence[str]
) -> str:
    return (
        f"INSERT INTO {table} ({', '.join(columns)}) SELECT DISTINCT {_quote_columns(columns)} "
        f"FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {_build_key_condition(keys)})"
    )


def _build_key_condition(keys: Sequence[str]) -> str:
    return " AND ".join(f't.{key} = s."{key}"' for key in keys)


def _quote_columns(columns: Sequence[str]) -> str:
    # Spark quotes column names when it creates a staging table, making them case-sensitive.
    return ", ".join(f'"{name}"' for name in columns)
