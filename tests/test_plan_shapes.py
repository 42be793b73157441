"""Test the physical plan properties that the jobs depend on to scale."""

import inspect
import re

import pytest

from tallyflow import catalog
from tallyflow.sales import rankings
from tallyflow.sales.events import logged_sales
from tallyflow.sales.leaderboards import Leaderboards, upsert_totals
from tallyflow.sales.table_rules import get_pending_sales
from tallyflow.sources.recorded import load
from tallyflow.storage.lookup import COMPACTION_THRESHOLD
from tests.support import get_query_plan, collect_sorted_rows

ENTRIES = catalog.discover_queries()
READ_ONLY = [
    name
    for name, entry in ENTRIES.items()
    if "output" not in inspect.signature(entry.run).parameters
]


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", READ_ONLY)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(spark, odd_tables, name):
    plan = get_query_plan(ENTRIES[name].run(spark, odd_tables))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_city_ranking_prunes_columns_and_avoids_window(spark, odd_tables):
    plan = get_query_plan(ENTRIES["top_sales_per_city"].run(spark, odd_tables))
    assert (
        "struct<city:string,salesman:string,amount:decimal(12,2),source:string>" in plan
    )
    assert "Window" not in plan and "partial_min_by" in plan
    assert count_shuffles(plan) == 2


def test_ranks_only_cities_in_batch(spark, folder):
    leaderboards = Leaderboards(spark, folder)
    sales_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id % 50) AS city",
        "string(id) AS salesman",
        "'DB' AS source",
        "decimal(id) amount",
    )
    for batch_id in range(COMPACTION_THRESHOLD):
        upsert_totals(leaderboards.city_totals, sales_df, batch_id)

    leaders_df = rankings.city_leaders(
        leaderboards.totals_in_cities_of(sales_df.filter("salesman = '7'"))
    )
    operator_tree = get_query_plan(leaders_df).partition("\n\n")[0]
    assert operator_tree.rindex("SortAggregate") < operator_tree.index("LeftSemi")
    assert len(leaders_df.inputFiles()) == 1
    assert collect_sorted_rows(leaders_df) == [
        ("7", "157", "DB", 157 * COMPACTION_THRESHOLD)
    ]


def test_oldest_pending_sales_query_avoids_full_sort(spark, odd_tables):
    plan = get_query_plan(
        get_pending_sales(load(spark, odd_tables, "sales_source"), oldest=500)
    )
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0
    assert re.search(r"PushedFilters: .*published", plan)


def test_filtering_decoded_events_does_not_reparse_json(spark, odd_tables):
    sales_df = logged_sales(load(spark, odd_tables, "sales_log")).filter(
        "amount > 0 AND city <> ''"
    )
    plan = get_query_plan(sales_df)
    assert plan.count("from_json(") == 1 and plan.count("split(") == 1


def test_orders_without_hot_key_are_shuffled_once(spark, odd_tables):
    plan = get_query_plan(ENTRIES["confirm_orders"].run(spark, odd_tables))
    assert count_shuffles(plan.partition("===== Subqueries")[0]) == 1
