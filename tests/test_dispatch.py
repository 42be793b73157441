"""Check dispatch and nearby courier search against brute-force references over all pairs."""

import itertools
import random
from datetime import timedelta

from tallyflow.delivery import sql
from tallyflow.delivery.dispatch import match_orders
from tallyflow.delivery.queries import nearby_couriers
from tallyflow.operators import matching
from tallyflow.operators.frames import create_literal_df
from tallyflow.sources.recorded import load
from tests.support import (
    START,
    assert_matches_sql,
    at,
    metres_between,
    collect_sorted_rows,
    table,
    write_tables,
)

INTERVAL = timedelta(minutes=5)


def expected_dispatch(events):
    orders, couriers_by_window = {}, {}
    for event in sorted(
        events, key=lambda event: (event["event_time"], event["event_id"])
    ):
        window_end = START + ((event["event_time"] - START) // INTERVAL + 1) * INTERVAL
        location = event["lat"], event["lon"]
        is_valid = (
            None not in location and abs(location[0]) <= 90 and abs(location[1]) <= 180
        )
        if event["event_type"] == "order.created" and event["order_id"] is not None:
            orders.setdefault(
                event["order_id"], (window_end, location if is_valid else None)
            )
        if (
            event["event_type"] == "courier.location"
            and event["courier_id"] is not None
        ):
            if is_valid:
                couriers_by_window.setdefault(window_end, {})[
                    event["courier_id"]
                ] = location

    candidate_pairs = sorted(
        (
            metres_between(order_location, courier_location),
            order_id,
            courier_id,
            window_end,
        )
        for order_id, (window_end, order_location) in orders.items()
        if order_location
        for courier_id, courier_location in couriers_by_window.get(
            window_end, {}
        ).items()
    )
    matches, assigned_couriers = {}, set()
    for metres, order_id, courier_id, window_end in candidate_pairs:
        if (
            metres <= 3_000
            and order_id not in matches
            and (courier_id, window_end) not in assigned_couriers
        ):
            matches[order_id] = courier_id, metres
            assigned_couriers.add((courier_id, window_end))
    no_match = (None, None)
    return sorted(
        (order_id, window_end, *matches.get(order_id, no_match))
        for order_id, (window_end, _) in orders.items()
    )


def assert_dispatch_matches_reference(events_df):
    assert collect_sorted_rows(match_orders(events_df)) == expected_dispatch(
        events_df.toArrow().to_pylist()
    )


def test_dispatch_matches_reference_on_full_tables(spark, data_dir):
    assert_dispatch_matches_reference(load(spark, data_dir, "delivery_events"))


def test_dispatch_matches_reference_on_dense_locations(spark):
    rng = random.Random(4)

    def generate_locations(count):
        """Generate indexed grid points; a third are identical, and many distances tie."""
        grid_points = [
            (rng.randrange(40) / 1_000, rng.randrange(40) / 1_000) for _ in range(count)
        ]
        return enumerate(grid_points[n if n % 3 else 0] for n in range(count))

    events = [
        {"event_type": event_type, id_column: n, "lat": lat, "lon": lon}
        for event_type, id_column in (
            ("order.created", "order_id"),
            ("courier.location", "courier_id"),
        )
        for n, (lat, lon) in generate_locations(450)
    ]
    rows = [
        {**event, "event_id": n, "event_time": at(0)} for n, event in enumerate(events)
    ]
    assert_dispatch_matches_reference(table(spark, "delivery_events", rows))


def test_greedy_matching_handles_skewed_sites_and_tied_costs(spark, many_slices):
    rng = random.Random(5)
    periods, sites = range(40), "aaaabcdef"
    left_rows, right_rows = (
        [(p, rng.choice(sites), n) for p in periods for n in range(size if p else 99)]
        for size in (12, 9)
    )
    costs = {
        edge: rng.randrange(12)
        for edge in itertools.product(periods, "abcdef", "abcdef")
        if rng.random() < 0.5
    }
    # Give the large period unique costs; ties would force its rows to be matched one at a time.
    costs |= {edge: 20 + n for n, edge in enumerate(costs) if edge[0] == 0}
    candidate_pairs = sorted(
        (period, costs[period, left_site, right_site], left_id, right_id)
        for (period, left_site, left_id), (
            right_period,
            right_site,
            right_id,
        ) in itertools.product(left_rows, right_rows)
        if period == right_period and (period, left_site, right_site) in costs
    )
    expected, matched_nodes = [], set()
    for period, cost, left_id, right_id in candidate_pairs:
        if matched_nodes.isdisjoint(
            nodes := {(period, "left", left_id), (period, "right", right_id)}
        ):
            expected.append((period, cost, left_id, right_id))
            matched_nodes |= nodes

    schema = "period bigint, site string, id bigint"
    node_dfs = [
        create_literal_df(spark, rows, schema) for rows in (left_rows, right_rows)
    ]
    edges_df = create_literal_df(
        spark,
        [(*edge, cost) for edge, cost in costs.items()],
        "period bigint, left_site string, right_site string, cost bigint",
    )
    assert (
        collect_sorted_rows(matching.greedy_matching(*node_dfs, edges_df)) == expected
    )


def test_nearby_couriers_matches_sql_with_colocated_couriers(spark, folder):
    rng = random.Random(6)
    depot = {"lat": 10.0, "lon": 10.0}
    events = [
        {"courier_id": n, "event_time": at(rng.randrange(90)), **depot}
        for n in range(600)
    ]
    events += [
        {
            "courier_id": n,
            "event_time": at(rng.randrange(300)),
            "lat": 10.0,
            "lon": 10.02,
        }
        for n in range(12)
    ]
    events += [
        {"order_id": n, "event_time": at(n * 4), "lat": 10.0, "lon": 10 + n % 4 / 100}
        for n in range(120)
    ]
    for n, event in enumerate(events):
        event_type = "order.created" if "order_id" in event else "courier.location"
        event.update(event_id=n, event_type=event_type)
    write_tables(spark, folder, {"delivery_events": events})
    assert_matches_sql(nearby_couriers(spark, folder), sql.NEARBY_COURIERS, folder)
