"""Test the skew-safe operators against brute-force references on input spanning many slices."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, row_number, spark_partition_id, when

from tallyflow.functions.geo import place
from tallyflow.functions.times import SECOND
from tallyflow.operators import graph, merge, ordered, proximity
from tallyflow.operators.anchored_windows import compute_anchored_windows
from tallyflow.operators.frames import create_literal_df
from tallyflow.operators.intervals import interval_join
from tallyflow.operators.skew import many_to_many_join, salted_join
from tallyflow.session import temporary_settings
from tests.support import at, sort_rows, metres_between, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def rng():
    return random.Random(3)


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_window_functions(spark, rng, keys):
    key_choices = ["hot"] * 6 + [None] * 3 + list("abcde")
    mark_choices = [None] * 80 + [1, 2, 3]
    data = [
        (rng.choice(key_choices), n, rng.randint(-5, 5), rng.choice(mark_choices))
        for n in range(600)
    ]
    df = create_literal_df(spark, data, "key string, n int, value int, mark int")
    value = col("value")
    mark = col("mark")
    order_by = [-col("n")]

    scanned_df = ordered.OrderedGroups(keys, order_by).scan(
        df,
        place=ordered.row_number(),
        so_far=ordered.running_sum(value),
        total=ordered.group_sum(value),
        least=ordered.group_min(mark),
        previous=ordered.last_before(mark),
        following=ordered.next_value(value),
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(
        df.select(
            "*",
            row_number().over(window),
            F.sum(value).over(window),
            F.sum(value).over(Window.partitionBy(*keys)),
            F.min(mark).over(Window.partitionBy(*keys)),
            last(mark, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lead(value).over(window),
        )
    )


@pytest.mark.parametrize("size", [0, 3, 5_000])
def test_row_numbers_are_consecutive_across_slices(spark, size):
    numbered_df = ordered.numbered(spark.range(size), [-col("id")], "place")
    assert collect_sorted_rows(numbered_df) == [(n, size - n) for n in range(size)]


def test_scan_distributes_hot_key_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", when(col("id") % 2 == 0, col("id")))
    groups = ordered.OrderedGroups(["key"], ["id"], sized_by=df)
    scanned_df = groups.scan(df, place=ordered.row_number())
    assert largest_task_share(scanned_df.filter("place > 0")) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, how):
    keys = ["hot"] * 8 + ["unmatched"] * 4 + [None] * 4 + list("abc")
    df = create_literal_df(
        spark, [(rng.choice(keys), n) for n in range(300)], "key string, id int"
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, value int")
    joined_df = salted_join(df, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", col("id") * (col("id") % 2))
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert largest_task_share(df.join(key_counts_df, "key")) > 0.5
        assert largest_task_share(salted_join(df, key_counts_df, ["key"], "id")) < 0.25


def test_many_to_many_join_handles_skew_on_both_sides(spark):
    left_df = spark.range(200).selectExpr("id AS a", "if(id < 100, 0, id) AS key")
    right_df = spark.range(200).selectExpr(
        "id AS b", "if(id < 150, id % 2 * 120, id) AS key"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = many_to_many_join(left_df, right_df, "key", spread_by=("a", "b"))
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "key")
        )
        assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize(("bound", "kept"), [(3, [3, 5]), (1, range(8))])
def test_prefilter_applies_only_for_small_batches(spark, monkeypatch, bound, kept):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", bound)
    monkeypatch.setattr(merge, "MAX_LISTED_PERIODS", bound)
    table_df = spark.range(8)
    batch_df = create_literal_df(spark, [(3,), (5,), (None,)], "id bigint")
    assert collect_sorted_rows(merge.prefilter_by_keys(table_df, batch_df, ["id"])) == [
        (n,) for n in kept
    ]
    assert collect_sorted_rows(
        merge.prefilter_by_periods(table_df, batch_df, "id")
    ) == [(n,) for n in kept]


def test_anchored_windows_match_brute_force(spark, rng):
    events = [("steady", at(rng.randrange(20_000) / 1_000)) for _ in range(1_500)]
    events += [("burst", at(rng.randrange(1_300) / 1_000)) for _ in range(2_500)]
    events += [("even", at(n / 4)) for n in range(900)]
    events += [("sparse", at(rng.randrange(5_000) / 10)) for _ in range(600)] + [
        ("one", at(0))
    ]
    expected, window_starts = Counter(), {}
    for key, time in sorted(events):
        if key not in window_starts or (time - window_starts[key]).total_seconds() >= 1:
            window_starts[key] = time
        expected[key, window_starts[key]] += 1

    events_df = create_literal_df(spark, events, "name string, time timestamp")
    windows_df = compute_anchored_windows(events_df, "name", "time", SECOND)
    assert collect_sorted_rows(windows_df) == sort_rows(
        (*window, size) for window, size in expected.items()
    )


@pytest.mark.parametrize("growth", [graph.MAX_DOUBLING_GROWTH, 0.5])
def test_shortest_paths_match_breadth_first_search(spark, rng, monkeypatch, growth):
    monkeypatch.setattr(graph, "MAX_DOUBLING_GROWTH", growth)
    links = [([n], [n + 1]) for n in range(11)] + [
        ([4], [4]),
        ([8], [5]),
        ([], [0]),
        ([3], []),
    ]
    links += [
        (rng.sample(range(20, 32), 3), rng.sample(range(20, 32), 3)) for _ in range(5)
    ]
    expected = []
    for start in range(32):
        visited, frontier = {start}, {start}
        for hops in range(1, 32):
            frontier = {
                n
                for sources, targets in links
                if frontier.intersection(sources)
                for n in targets
            } - visited
            visited |= frontier
            expected += [(start, end, hops) for end in frontier]

    inputs, outputs = (
        [
            (link, node)
            for link, endpoints in enumerate(links)
            for node in endpoints[side]
        ]
        for side in (0, 1)
    )
    link_dfs = [
        create_literal_df(spark, rows, "link int, node int")
        for rows in (inputs, outputs)
    ]
    assert collect_sorted_rows(graph.shortest_paths(*link_dfs)) == sort_rows(expected)


def test_connected_components(spark):
    chain, star = range(150), range(200, 260)
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], n) for n in star),
        (301, 300),
        (300, 301),
    ]
    edges_df = create_literal_df(spark, edges, "a bigint, b bigint")
    components = defaultdict(list)
    for node, component in collect_sorted_rows(graph.connected_components(edges_df)):
        components[component].append(node)
    assert sorted(components.values()) == [list(chain), list(star), [300, 301]]


def test_interval_join_matches_brute_force(spark, rng):
    points = [
        (rng.choice("ab"), n, at(rng.randrange(-50, 400) * 450)) for n in range(300)
    ]
    starts = [rng.randrange(-50, 400) * 450 for _ in range(60)]
    durations = [-450, 0, 450, 900, 4_500, 90_000, 4e9]
    intervals = [
        (rng.choice("abc"), at(start), at(start + rng.choice(durations)))
        for start in starts
    ]
    intervals.append(("a", at(-3e9), at(0)))
    joined_df = interval_join(
        create_literal_df(spark, points, "key string, id int, time timestamp"),
        create_literal_df(
            spark, intervals, "key string, since timestamp, until timestamp"
        ),
        ["key"],
        "time",
        "id",
    )
    assert collect_sorted_rows(joined_df, "id", "since", "until") == sort_rows(
        (n, start, end)
        for key, n, time in points
        for interval_key, start, end in intervals
        if key == interval_key and start <= time < end
    )


@pytest.mark.parametrize("per_cell", [2, proximity.POINTS_PER_CELL])
def test_nearest_neighbours_match_brute_force(spark, rng, per_cell):
    def generate_points(count):
        for n in range(count):
            lat, lon, max_offset = rng.choice(
                [(0, 180, 0.04), (89.98, 0, 180), (-30, -51, 0.004)]
            )
            lat += rng.uniform(-1, 1) * min(max_offset, 0.02)
            lon = (lon + rng.uniform(-1, 1) * max_offset + 180) % 360 - 180
            yield n, n % 2, round(lat, 3), round(lon, 3)

    probes = list(generate_points(90))
    points = list(generate_points(120))
    expected = []
    for probe_id, period, *coords in probes:
        candidates = sorted(
            (metres_between(coords, p[2:]), p[0]) for p in points if p[1] == period
        )
        ranked = enumerate(candidates[:5], start=1)
        expected += [
            (probe_id, point_id, distance, rank)
            for rank, (distance, point_id) in ranked
            if distance <= 3_000
        ]

    probes_df, points_df = (
        create_literal_df(
            spark, rows, f"{id_col} int, period int, lat double, lon double"
        ).select(id_col, "period", place("lat", "lon").alias("place"))
        for id_col, rows in (("probe", probes), ("point", points))
    )
    radii = proximity.compute_search_radii(points_df, 3_000, per_cell)
    assert (len(radii) > 1) == (per_cell == 2)
    neighbours_df = proximity.find_nearest_neighbours(
        probes_df, points_df, ("probe", "point"), 5, radii
    )
    assert collect_sorted_rows(neighbours_df) == sort_rows(expected)
