"""Test report edge cases on small synthetic datasets with hand-calculated expected results."""

import json
from decimal import Decimal

import pytest

from tallyflow import catalog
from tallyflow.operators import graph
from tallyflow.operators.frames import create_literal_df
from tests.support import START, at, collect_sorted_rows, write_tables


@pytest.fixture
def reports(spark, folder):
    """Provide a factory that writes input tables and returns a function to run a report by name."""

    def make_report_runner(**tables):
        write_tables(spark, folder, tables)
        return lambda name, *columns: collect_sorted_rows(
            catalog.discover_queries()[name].run(spark, folder), *columns
        )

    return make_report_runner


def samples(metric, values, **labels):
    labels = {"job": "api-service", **labels}
    return [
        {
            "metric": metric,
            "series_labels": labels,
            "sampled_at": at(second),
            "sample_value": value,
        }
        for second, value in values
    ]


def test_gauge_expires_at_exactly_five_minutes(reports):
    run_report = reports(
        metric_samples=samples("up", [(0, 0), (0, 1)], instance="a")
        + samples("up", [(1, 0), (30, float("nan")), (420.5, 1)], instance="b")
        + samples("jvm_memory_used_bytes", [(420, 2**20)], area="heap", id="old")
        + samples("jvm_memory_used_bytes", [(400, 2**19)] * 2, area="heap", id="young")
        + samples("jvm_memory_used_bytes", [(420, 2**30)], area="nonheap")
        + samples(
            "process_cpu_usage",
            [(420, 0.5)],
            **{"a=b": "c,\\", "empty": "", "none": None},
        )
    )
    states = [(at(60 * minute), "UP") for minute in range(5)] + [(at(300), "DOWN")]
    assert run_report("service_up", "step_at", "state") == states
    assert run_report("heap_mb") == [("api-service", at(420), 1.5)]
    assert run_report("cpu_usage", "series") == [
        (r"a\=b=c\,\\,empty=,job=api-service,none",)
    ]
    assert run_report("service_outages") == [
        ("api-service", "b", at(1), at(420.5), 1, 419)
    ]


def test_counter_restarts_from_zero_after_reset(reports):
    counts = [(0, 100), (20, 130), (40, 6), (60, 10)]
    metric = "http_server_requests_seconds_count"
    run_report = reports(
        metric_samples=samples(metric, counts, uri="/api/top", method="GET")
    )
    # The sample at second 0 is exactly a minute old, so only the two-minute window includes it.
    assert run_report("api_requests_per_min") == [(at(60), 60 * (6 + 4) / 40, 1)]
    assert run_report("http_request_rate") == [
        ("api-service", "GET", "", at(60), (30 + 6 + 4) / 60)
    ]


def test_thirty_minute_dashboard_looks_back_to_older_samples(reports):
    run_report = reports(metric_samples=samples("up", [(0, 1), (32 * 60 + 59, 0)]))
    assert run_report("dashboard_refresh", "step_at", "panel_value") == [
        (at(180), 1),
        (at(240), 1),
    ]


def test_payment_at_exactly_fifteen_minutes_confirms_order(reports):
    event_specs = [
        (1, "order.created", 0, 10),
        (1, "payment.failed", 0, 10),
        (1, "payment.completed", 900, 10),
        (1, "order.delivered", 950, None),
        (2, "order.created", 0, 10),
        (2, "payment.completed", -1, 10),
        (2, "payment.completed", 900.001, 10),
        (3, "order.created", 100, 10),
        (4, "order.created", 101, 10),
        (5, "payment.completed", 0, 10),
        (6, "order.created", 0, 10),
        (6, "payment.completed", 0, 9),
    ]
    events = [
        {
            "event_id": n,
            "order_id": order_id,
            "event_type": event_type,
            "event_time": at(second),
        }
        | {"amount": amount and Decimal(amount), "received_at": at(1_000)}
        for n, (order_id, event_type, second, amount) in enumerate(event_specs)
    ]
    run_report = reports(delivery_events=events * 2)
    assert run_report("confirm_orders") == [
        (1, at(0), "confirmed", at(900), 1),
        (2, at(0), "expired", None, 0),
        (3, at(100), "expired", None, 0),
        (4, at(101), "waiting", None, 0),
        (6, at(0), "confirmed", at(0), 0),
    ]
    statuses = [
        "matched",
        "charged_again",
        "unpaid",
        "unpaid",
        "no_order",
        "wrong_amount",
    ]
    assert run_report("payment_reconciliation", "order_id", "status") == list(
        enumerate(statuses, 1)
    )
    assert run_report("order_lifecycle")[:3] == [
        (1, 1, "created", at(0), at(900), True),
        (1, 2, "paid", at(900), at(950), True),
        (1, 3, "delivered", at(950), None, False),
    ]


def test_position_expires_at_exactly_five_minutes(reports):
    pings = [(1, 0, 10.0), (2, 1, 20.0), (2, 1, 21.0), (2, 0.5, 22.0), (2, 9, 90.5)]
    events = [
        {
            "event_id": n,
            "event_type": "courier.location",
            "courier_id": courier_id,
            "lat": lat,
        }
        | {"lon": 0.0, "event_time": at(second), "received_at": at(300)}
        for n, (courier_id, second, lat) in enumerate(pings)
    ]
    assert reports(delivery_events=events)("latest_positions") == [(2, at(1), 21, 0)]


def store_ops(*operations):
    """Build two identical log records per (second, op, item_key[, extra_fields]) tuple."""
    return 2 * [
        {"seq": seq, "store": "s", "logged_at": at(second), "op": op, "item_key": key}
        | dict(*extra_fields)
        for seq, (second, op, key, *extra_fields) in enumerate(operations)
    ]


def test_cache_entry_expires_at_exactly_twenty_seconds(reports):
    ops = store_ops(
        (0, "hit", "products:a"),
        (0, "write", "products:a"),
        (19.999, "hit", "products:a"),
        (20, "hit", "products:a"),
        (1, "write", "products:b"),
        (2, "put", "b"),
        (3, "hit", "products:b"),
        (4, "write", "products:c"),
        (5, "delete", "products:c", {"removed": 1}),
        (6, "hit", "products:c"),
        (7, "delete", "products:c", {"removed": -1}),
        (8, "miss", "products:c"),
    )
    run_report = reports(store_ops=ops)
    reasons = [
        (0, "never_written"),
        (3, "expired"),
        (6, "outdated"),
        (9, "invalidated"),
    ]
    assert run_report("stale_cache_hits", "seq", "reason") == reasons
    assert run_report("cache_live_entries") == [("s", "products:b", 4, at(21))]
    assert run_report("cache_log_stats") == [("s", 5, 1, 3, 1, Decimal("0.833"))]


def test_ack_before_create_is_ignored(reports):
    ops = store_ops(
        (0, "ack", "early"),
        (1, "create", "retried"),
        (2, "create", "early"),
        (3, "take", "retried"),
        (60, "create", "done"),
        (61, "retry", "retried"),
        (62, "ack", "done"),
        (120, "take", "done"),
    )
    run_report = reports(store_ops=ops)
    assert run_report(
        "message_backlog", "message_id", "status", "attempts", "queue_place"
    ) == [
        ("done", "acknowledged", 0, None),
        ("early", "queued", 0, 2),
        ("retried", "queued", 1, 1),
    ]
    assert run_report("queue_depth") == [
        ("s", at(0), 2, 0, 1, 1),
        ("s", at(60), 1, 1, 2, 0),
    ]


def test_later_patch_overwrites_field_even_with_null(reports):
    bodies = [
        '{"name": "Bell", "price": 4, "stock": 2}',
        '{"price": null, "id": "x"}',
        "",
        "[1]",
    ]
    ops = store_ops(*[(n, "put", "p", {"body": body}) for n, body in enumerate(bodies)])
    (product,) = reports(store_ops=ops)("apply_patches")
    assert product[:-1] == ("p", "Bell", None, 2, ["name", "price", "stock"], at(2))


def test_only_status_200_is_ok(reports):
    requests = [
        {"request_id": n, "status": status}
        for n, status in enumerate([200, 201, 304, 429, None])
    ]
    assert reports(edge_requests=requests * 2)("response_outcomes") == [
        ("", 5, 1, 1, 2, 1)
    ]


def test_failure_takes_precedence_on_tie_and_propagates_through_cycles(reports):
    def make_datasets(names):
        return [{"namespace": "n", "name": name} for name in names]

    event_specs = [
        ("load", "r1", "START", 0, "a", "bb"),
        ("load", "r1", "COMPLETE", 1, "a", "b"),
        ("load", "r2", "COMPLETE", 5, "", "b"),
        ("load", "r2", "FAIL", 5, "", ""),
        ("sum", "r3", "START", 0, "bd", "c"),
        ("loop", "r4", "FAIL", 0, "", ""),
        ("loop", "r5", "COMPLETE", 1, "c", "d"),
    ]
    run_report = reports(
        lineage_events=[
            {
                "job_namespace": "n",
                "job_name": job,
                "run_id": run_id,
                "event_type": event_type,
            }
            | {
                "event_time": at(second),
                "inputs": make_datasets(inputs),
                "outputs": make_datasets(outputs),
            }
            for job, run_id, event_type, second, inputs, outputs in event_specs
        ]
    )
    stale_datasets = [("n", "b", 0, 1), ("n", "c", 1, 1), ("n", "d", 2, 1)]
    assert run_report("lineage_failure_impact") == stale_datasets
    assert run_report("lineage_jobs") == [
        ("n", "load", 2, 1, 1, 0, "r2", "FAIL", at(1)),
        ("n", "loop", 2, 1, 1, 0, "r5", "COMPLETE", at(1)),
        ("n", "sum", 1, 0, 0, 1, "r3", "RUNNING", None),
    ]
    assert run_report("lineage_edges")[:2] == [
        ("n", "load", "input", "n", "a", 1, at(1)),
        ("n", "load", "output", "n", "b", 2, at(5)),
    ]


def test_impact_search_materializes_only_reachable_nodes(spark, monkeypatch):
    row_counts = []
    original_materialize = graph.materialize_as_table

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize_as_table", materialize_and_count)
    inputs_df, outputs_df = (
        spark.range(5_000).selectExpr("id link", f"id + {n} node") for n in (0, 1)
    )
    seeds_df = create_literal_df(spark, [("job", 4_999)], "start string, end bigint")
    reachable_df = graph.find_reachable_nodes(seeds_df, inputs_df, outputs_df)
    assert (
        collect_sorted_rows(reachable_df) == [("job", 4_999, 0), ("job", 5_000, 1)]
        and sum(row_counts) == 2
    )


def test_invalid_ballot_consumes_receipt_but_voter_can_retry(reports):
    signups = [
        {
            "user_id": f"u{n}",
            "voter_id": f"v{n}",
            "identity_hash": identity_hash,
            "created_at": at(n),
        }
        | {"auth_provider": "mail", "auth_provider_id": account_id}
        for n, (account_id, identity_hash) in enumerate(
            zip("abca", ["ann", "ben", "ann", None])
        )
    ]
    elections = [
        {"election_id": "e", "starts_at": at(0), "ends_at": at(6)},
        {"election_id": "f"},
    ]
    attempt_overrides = [
        {"token_expires_at": at(0), "receipt_hash": "r"},
        {"receipt_hash": "r"},
        {},
        {"vote_payload": '{"choice": "y"}'},
        {"voter_id": "v2"},
        {"voter_id": "v1", "vote_payload": '{"choice": "z"}'},
        {"voter_id": "v1"},
        {"election_id": "f", "vote_payload": "{'choice': 'x'}"},
    ]
    attempts = [
        {
            "vote_id": str(n),
            "election_id": "e",
            "voter_id": "v0",
            "vote_payload": '{"choice": "x"}',
        }
        | {"submitted_at": at(n), "token_expires_at": at(99), **overrides}
        for n, overrides in enumerate(attempt_overrides)
    ]
    run_report = reports(
        signups=signups, elections=elections, vote_attempts=attempts * 2
    )
    assert run_report("resolve_identities") == [
        ("u0", "u0", True, "v0", True),
        ("u1", "u1", True, "v1", True),
        ("u2", "u2", True, "v0", False),
        ("u3", "u0", False, None, False),
    ]
    flags = (
        "expired_token",
        "repeated_receipt",
        "unknown_voter",
        "outside_dates",
        "valid",
    )
    first_true_indices = [
        row[1:].index(True) for row in run_report("vote_integrity", "vote_id", *flags)
    ]
    assert first_true_indices == [0, 1, 4, 4, 2, 4, 3, 4]
    counted_votes = [("2", "2"), ("3", "2"), ("5", "5"), ("7", "7")]
    assert run_report("first_vote_only", "vote_id", "counted_vote_id") == counted_votes
    assert run_report("election_tally") == [
        ("e", True, "x", 1, True),
        ("e", True, "z", 1, True),
        ("f", False, "", 1, False),
    ]
    assert run_report("election_overlap") == [("e", "f", 1, 2)]


def test_audits_reconcile_event_log_with_source_table(reports):
    def make_event(sale_id, amount, **overrides):
        sale = {
            "saleId": sale_id,
            "city": "X",
            "salesman": "Ada",
            "amount": amount,
            "source": "DB",
        }
        return json.dumps(sale | {"eventTime": START.isoformat()} | overrides)

    payloads = [
        make_event("a", 1),
        make_event("a", 1),
        make_event("b", 2),
        make_event("c", 1),
    ]
    payloads.append(make_event("d" * 65, 4, city=None, eventTime="noon"))
    log_rows = [
        {"log_offset": n, "appended_at": at(10 * n), "event_value": payload}
        for n, payload in enumerate(payloads)
    ]
    source_rows = [
        {"sale_id": sale_id, "city": "X", "salesman": "Ada", "amount": Decimal(1)}
        | {"published": sale_id != "c"}
        for sale_id in "abce"
    ]
    run_report = reports(sales_log=log_rows, sales_source=source_rows)
    statuses = [row[1] for row in run_report("reconcile_outbox_log")]
    assert statuses == ["equal", "different", "unflagged", "log_only", "lost"]
    assert run_report("redelivery_overcount") == [("Ada", "DB", 5, 1, 9, 8)]
    assert run_report("sales_arrival_lag") == [("DB", START.date(), 5, 1, 10, 30, 30)]
    violations = [
        (1, "repeated_id"),
        (4, "long_id"),
        (4, "null_city"),
        (4, "null_time"),
    ]
    assert run_report("check_constraints", "log_offset", "rule") == violations
    assert run_report("stream_city_totals") == [
        ("X", "Ada", "DB", 5),
        ("null", "Ada", "DB", 4),
    ]
