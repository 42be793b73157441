"""Test leaderboard rules on hand-picked sales, and leader history against a brute-force reference."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyflow.operators.frames import create_literal_df
from tallyflow.sales import history, rankings
from tests.support import collect_sorted_rows

CENT = Decimal("0.01")


def make_sales_df(spark, sales, scale=6):
    """Build a single-city sales DataFrame from (salesman, source, amount) tuples in log order."""
    rows = [
        (offset, "X", *key, Decimal(amount))
        for offset, (*key, amount) in enumerate(sales)
    ]
    key_schema = "log_offset bigint, city string, salesman string, source string"
    return create_literal_df(spark, rows, f"{key_schema}, amount decimal(18,{scale})")


@pytest.mark.parametrize(
    ("sales", "leader"),
    [
        (
            [("Bea", "DB", "10"), ("Ada", "WS", "10"), ("Ada", "DB", "10")],
            ("Ada", "DB", "10"),
        ),
        ([("Ada", "DB", "10.001"), ("Bea", "DB", "10.004")], ("Ada", "DB", "10")),
        (
            [("Ada", "DB", "6"), ("Ada", "WS", "6"), ("Bea", "DB", "7")],
            ("Bea", "DB", "7"),
        ),
        ([("Ada", "DB", "0.004")] * 3, ("Ada", "DB", "0.01")),
        ([("Ada", "DB", "-2"), ("Bea", "DB", "-1.005")], ("Bea", "DB", "-1.01")),
        (
            [("ada", "DB", "1"), ("Émile", "DB", "1"), ("Zoe", "DB", "1")],
            ("Zoe", "DB", "1"),
        ),
    ],
    ids=[
        "ties",
        "cents decide",
        "sources apart",
        "sum first",
        "all negative",
        "code points",
    ],
)
def test_selects_city_and_country_leaders(spark, sales, leader):
    sales_df = make_sales_df(spark, sales)
    expected = (*leader[:2], Decimal(leader[2]))
    city_df = rankings.city_leaders(
        rankings.aggregate_totals(sales_df, rankings.CITY_SALESMAN_SOURCE_KEYS)
    )
    country_df = rankings.country_leader(
        rankings.aggregate_totals(sales_df, rankings.SALESMAN_SOURCE_KEYS)
    )
    assert collect_sorted_rows(city_df) == [("X", *expected)]
    assert collect_sorted_rows(country_df) == [(1, *expected)]


def expected_leader_changes(sales):
    totals, changes = Counter(), []
    for offset, (salesman, source, amount) in enumerate(sales):
        totals[salesman, source] += Decimal(amount)
        negated_total, leader_key = min(
            (-total.quantize(CENT, ROUND_HALF_UP), key) for key, total in totals.items()
        )
        if not changes or changes[-1][2:4] != leader_key:
            changes.append((offset, "X", *leader_key, -negated_total))
    return changes


def test_refund_restores_previous_leader(spark):
    sales = [
        ("Bea", "DB", "80"),
        ("Ada", "DB", "100"),
        ("Ada", "DB", "5"),
        ("Ada", "DB", "-50"),
    ]
    changes_df = history.find_leader_changes(make_sales_df(spark, sales, scale=2))
    assert collect_sorted_rows(
        changes_df, "log_offset", "salesman", "total_amount"
    ) == [
        (0, "Bea", 80),
        (1, "Ada", 100),
        (3, "Bea", 80),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_keys_inactive_for_many_slices_can_regain_lead(spark, many_slices, seed):
    rng, sales = random.Random(seed), []
    for n in range(200):
        sparse_key_sale = (
            f"s{rng.randrange(70)}",
            "DB",
            rng.choice(["9", "-9", "0.005", "3"]),
        )
        sales += [sparse_key_sale, ("busy", "DB", "-500" if n % 2 else "500")]
    changes_df = history.find_leader_changes(make_sales_df(spark, sales))
    assert collect_sorted_rows(changes_df) == expected_leader_changes(sales)
