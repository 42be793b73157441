"""Validate sales against the sales table's constraints and load the valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tallyflow.operators.groups import first_per_key
from tallyflow.sales.table_rules import to_table_rows, get_constraint_violations
from tallyflow.session import run_concurrently
from tallyflow.sources.outbox import Outbox
from tallyflow.storage.tables import store
from tallyflow.storage.workspace import materialize


def load_sales(
    outbox: Outbox, sales: DataFrame, order_by: str, quarantine_path: str
) -> None:
    """Insert the first valid sale for each new id, ordered by `order_by`, as pending.

    Invalid sales are written to `quarantine_path` with their constraint violations. Existing rows
    are never updated, so reloading the same sales leaves the table unchanged.
    """
    validated = materialize(
        sales.withColumn("broken_rules", get_constraint_violations())
    )
    is_valid = size("broken_rules") == 0
    deduplicated = first_per_key(
        validated.filter(is_valid).drop("broken_rules"), ["sale_id"], [order_by]
    )
    run_concurrently(
        sales.sparkSession,
        lambda: store(validated.filter(~is_valid), quarantine_path),
        lambda: outbox.insert_new(to_table_rows(deduplicated)),
    )
