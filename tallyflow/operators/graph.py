"""Reachability and connected components as iterative joins, materialized at every iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyflow.operators.frames import union_all
from tallyflow.operators.merge import unseen
from tallyflow.operators.skew import HotKeys, many_to_many_join, salted_join
from tallyflow.storage.workspace import materialize_as_table

# Path doubling is used only while it yields at most this many candidates per known pair.
MAX_DOUBLING_GROWTH = 16


def shortest_paths(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return (`start`, `end`, `hops`) for distinct nodes where `end` is reachable from `start`.

    Both DataFrames have (`link`, `node`), and a link connects each of its inputs to each of its
    outputs in one hop. They are read repeatedly, so materialize them first. Cycles are supported,
    and there is no depth limit.

    Each iteration extends the longest known paths by all known paths, doubling the depth covered.
    If a high-degree node would make that produce too many duplicate pairs, the iteration advances
    by one hop instead, which visits each link only once per start node.
    """
    link_inputs = inputs.select(col("node").alias("end"), "link")
    link_outputs = outputs.select("link", col("node").alias("end"))

    def traverse_links(reached_links: DataFrame, hops: int) -> DataFrame:
        reached_nodes = many_to_many_join(
            reached_links, link_outputs, "link", spread_by=("start", "end")
        )
        return reached_nodes.select("start", "end", lit(hops).alias("hops"))

    def select_shortest(paths: DataFrame) -> DataFrame:
        non_loop_paths = paths.filter(col("start") != col("end"))
        return non_loop_paths.groupBy("start", "end").agg(F.min("hops").alias("hops"))

    depth = 1
    direct_paths = traverse_links(link_inputs.withColumnRenamed("end", "start"), depth)
    known_paths = new_paths = materialize_as_table(select_shortest(direct_paths))
    while True:
        prefixes = new_paths.filter(col("hops") == depth).select(
            "start", col("end").alias("middle")
        )
        suffixes = known_paths.withColumnRenamed("start", "middle")
        candidate_count, known_count = _estimate_join_size(prefixes, suffixes, "middle")
        if not candidate_count:
            return known_paths
        if candidate_count <= MAX_DOUBLING_GROWTH * known_count:
            joined_df = many_to_many_join(
                prefixes, suffixes, "middle", spread_by=("start", "end")
            )
            extended_paths = joined_df.withColumn("hops", col("hops") + depth)
            depth *= 2
        else:
            frontier = prefixes.withColumnRenamed("middle", "end")
            reached_links = many_to_many_join(
                frontier, link_inputs, "end", spread_by=("start", "link")
            )
            depth += 1
            extended_paths = traverse_links(
                reached_links.select("start", "link").distinct(), depth
            )
        new_paths = materialize_as_table(
            unseen(select_shortest(extended_paths), known_paths, ["start", "end"])
        )
        known_paths = known_paths.unionByName(new_paths)


def find_reachable_nodes(
    starts: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return (`start`, `end`, `hops`) for all nodes reachable from each `end` in `starts`.

    `starts` holds (`start`, `end`) pairs, which are included at zero hops. The graph format is the
    same as for `shortest_paths`. The breadth-first search advances one hop per iteration, so
    unreachable parts of the graph add no work.
    """
    link_inputs = inputs.select(col("node").alias("end"), "link")
    link_outputs = outputs.select("link", col("node").alias("end"))
    hot_keys, hops = HotKeys(link_inputs, ["end"]), 0
    visited = frontier = materialize_as_table(
        starts.distinct().withColumn("hops", lit(hops))
    )
    while not frontier.isEmpty():
        hops += 1
        reached_links = (
            hot_keys.join(link_inputs, frontier, spread_by="link")
            .select("start", "link")
            .distinct()
        )
        reached_nodes = reached_links.join(link_outputs, "link").select(
            "start", "end", lit(hops).alias("hops")
        )
        frontier = materialize_as_table(
            unseen(reached_nodes.distinct(), visited, ["start", "end"])
        )
        visited = visited.unionByName(frontier)
    return visited


def _estimate_join_size(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[float, int]:
    """Return the row count the join would produce and the row count of `right`."""
    tagged_keys = union_all(
        left.select(key, lit(True).alias("is_left")), right.select(key)
    )
    key_counts = tagged_keys.groupBy(key).agg(
        count("is_left").cast("double").alias("left"),
        count_if(isnull("is_left")).alias("right"),
    )
    return tuple(
        key_counts.agg(F.sum(col("left") * col("right")), F.sum("right")).first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for the undirected edges (`a`, `b`), ignoring self-loops.

    A component is labelled with an arbitrary one of its nodes. The graph is contracted until no
    edges remain. Each iteration merges every node into the highest-degree node among itself and its
    neighbours, so stars collapse in one step. Ties are broken by a hash reseeded per iteration,
    which shrinks chains by a constant factor
    (Boegeholz, Brand and Todor: In-database connected component analysis, 2020).
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = materialize_as_table(
            _select_top_ranked_neighbours(edges, seed=len(mappings))
        )
        mappings.append(mapping)
        relabelled_edges = edges
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            labels = mapping.toDF(endpoint, f"new_{endpoint}")
            relabelled_edges = salted_join(
                relabelled_edges,
                labels,
                [endpoint],
                spread_by=other_endpoint,
                sized_by=edges,
            )
        edges = _deduplicate_edges(
            relabelled_edges.select("new_a", "new_b").toDF("a", "b")
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        joined_df = salted_join(
            mapping, final_labels, ["component"], "node", how="left"
        )
        components = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize_as_table(components) if mappings else components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_as_table(canonical_edges.filter(col("a") != col("b")).distinct())


def _select_top_ranked_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    degrees = symmetric_edges.groupBy("neighbour").agg(count("*").alias("degree"))
    candidates = salted_join(
        symmetric_edges, degrees, ["neighbour"], spread_by="node"
    ).unionByName(degrees.withColumn("node", col("neighbour")))
    rank = struct("degree", xxhash64(lit(seed), "neighbour"), "neighbour")
    return candidates.groupBy("node").agg(F.max(rank)["neighbour"].alias("component"))
