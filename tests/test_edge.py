import math

import pytest
from pyspark.sql.functions import col

from tallyflow.edge import rollout, routing
from tallyflow.edge.queries import weighted_assignment
from tallyflow.operators.frames import create_literal_df
from tests.support import query, collect_sorted_rows, table


@pytest.mark.parametrize(
    ("switches", "expected"),
    [
        (
            rollout.RolloutConfig(21),
            ["legacy: default legacy route", "legacy: explicit override"],
        ),
        (
            rollout.RolloutConfig(22),
            ["new: percentage rollout 22%", "legacy: explicit override"],
        ),
        (
            rollout.RolloutConfig(0, True),
            ["new: feature flag", "legacy: explicit override"],
        ),
        (
            rollout.RolloutConfig(0, True, allow_override=False),
            ["new: feature flag"] * 2,
        ),
    ],
)
def test_rollout_config_controls_backend_assignment(spark, switches, expected):
    # Both requests are anonymous, so they fall into bucket 21.
    requests = [
        {"request_id": 1},
        {"request_id": 2, "headers": [("cookie", "backend=legacy")]},
    ]
    assigned_df = rollout.assign_backends(
        table(spark, "edge_requests", requests), switches
    )
    assert [
        f"{backend}: {reason}"
        for *_, backend, reason in collect_sorted_rows(assigned_df)
    ] == expected


def test_every_request_is_routed_by_its_host(spark, data_dir):
    allowed_routes = {
        "static.shop.example": [("simple", "origin")],
        "api.shop.example": [("failover", "secondary")],
        "web.shop.example": [("weighted", "blue"), ("weighted", "green")],
    }
    request_hosts = query(
        "SELECT DISTINCT request_id, host FROM edge_requests", data_dir
    )
    routed_rows = collect_sorted_rows(weighted_assignment(spark, data_dir))
    for row, (request_id, host) in zip(routed_rows, request_hosts, strict=True):
        assert row[0] == request_id
        assert row[1:] in allowed_routes.get(host, [(None, None)])
    weighted_destinations = [
        destination for _, policy, destination in routed_rows if policy == "weighted"
    ]
    assert (
        abs(weighted_destinations.count("blue") - 0.8 * len(weighted_destinations))
        <= 2 * math.sqrt(len(weighted_destinations)) + 1
    )


def test_routing_follows_policy_table_and_is_deterministic_per_request(spark):
    rules = [
        ("h0", "failover", 1, "first", None, True),
        ("h0", "failover", 2, "unused", None, True),
        ("h1", "failover", 1, "down", None, False),
        ("h1", "failover", 2, "last resort", None, False),
        ("h2", "weighted", 1, "drained", 0, True),
        ("h2", "weighted", 2, "one", 1, True),
        ("h2", "weighted", 3, "three", 3, True),
    ]
    policies_df = create_literal_df(spark, rules, routing.POLICY_SCHEMA)
    requests_df = spark.range(30_000).selectExpr(
        "id AS request_id", "'h' || id % 3 AS host"
    )
    routed_df = routing.assign_destinations(requests_df, policies_df)
    expected = {"first": 10_000, "last resort": 10_000, "one": 2_500, "three": 7_500}
    assert dict(
        collect_sorted_rows(routed_df.groupBy("destination").count())
    ) == pytest.approx(expected, abs=200)

    in_subset = col("request_id") < 500
    routed_subset_df = routing.assign_destinations(
        requests_df.filter(in_subset).repartition(3), policies_df
    )
    assert collect_sorted_rows(routed_subset_df) == collect_sorted_rows(
        routed_df.filter(in_subset)
    )
