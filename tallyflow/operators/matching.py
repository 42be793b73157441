"""Greedy one-to-one matching, lowest cost first, using iterative joins and running sums.

The members of each side are grouped into *sites*, and costs are defined between sites. A thousand
orders at one restaurant therefore need one link per courier, not a thousand. Members of a site
differ only in their id, so they are matched in id order.

In each iteration, the members of one side (the proposers) propose to their best site on the other
side (the acceptors). An acceptor site accepts proposals in order, up to the first candidate that
proposed elsewhere but could still propose here later. These matches are final regardless of later
iterations. The sides then swap roles.
"""

from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyflow.operators.frames import create_literal_df, union_all
from tallyflow.operators.merge import unseen
from tallyflow.operators.ordered import OrderedGroups, row_number, running_sum
from tallyflow.operators.skew import HotKeys, salted_join
from tallyflow.session import run_concurrently
from tallyflow.storage.workspace import materialize_as_table

_LINK_COLUMNS = ["period", "cost", "left_site", "right_site"]
_MATCH_COLUMNS = ["period", "cost", "left_id", "right_id"]


def greedy_matching(
    left_members: DataFrame, right_members: DataFrame, links: DataFrame
) -> DataFrame:
    """Return matches (`period`, `cost`, `left_id`, `right_id`), chosen greedily in that order.

    A pair is accepted unless one of its members is already matched in the period. Members have
    (`period`, `site`, `id`), and links have (`period`, `cost`, `left_site`, `right_site`).
    """
    spark = links.sparkSession
    links = materialize_as_table(links.select(*_LINK_COLUMNS))
    left = _Side("left", left_members)
    right = _Side("right", right_members)
    roles = [(left, right), (right, left)]
    run_concurrently(
        spark, *[partial(side.count_load, links, other) for side, other in roles]
    )

    matches = [
        create_literal_df(
            spark, [], ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
        )
    ]
    for acceptors, proposers in cycle(roles):
        links = materialize_as_table(
            proposers.with_heads(acceptors.with_heads(links.select(*_LINK_COLUMNS)))
        )
        if links.isEmpty():
            return union_all(*matches)
        new_matches = materialize_as_table(
            _find_guaranteed_matches(acceptors, proposers, links)
        )
        run_concurrently(
            spark,
            *[partial(side.strike_off, new_matches, links) for side in (left, right)],
        )
        matches.append(new_matches)


class _Side:
    """One side of the matching: its unmatched members (`waiting`) and its column names."""

    def __init__(self, name: str, members: DataFrame):
        self.site = f"{name}_site"
        self.id = f"{name}_id"
        self.head = f"{name}_head"
        self.key = ["period", self.site]
        self.waiting = members.select("period", "site", "id").toDF(*self.key, self.id)
        self.hot: HotKeys | None = None

    def count_load(self, links: DataFrame, other: "_Side") -> None:
        """Detect `hot` sites, weighted by their own members plus the members of linked sites."""
        site_counts = other.waiting.groupBy(*other.key).count()
        candidate_counts = salted_join(
            links, site_counts, other.key, spread_by=self.site
        )
        load_df = union_all(candidate_counts, self.waiting.withColumn("count", lit(1)))
        self.hot = HotKeys(load_df, self.key, weight="count")

    def with_heads(self, links: DataFrame) -> DataFrame:
        """Keep links whose site has unmatched members, and add the site's lowest unmatched id."""
        min_ids = self.waiting.groupBy(*self.key).agg(F.min(self.id).alias(self.head))
        return self.hot.join(links, min_ids, spread_by="cost")

    def strike_off(self, matches: DataFrame, links: DataFrame) -> None:
        """Remove members that are matched or whose site has no remaining links."""
        linked_sites = links.select(*self.key).distinct()
        linked_members = self.hot.join(
            self.waiting, linked_sites, self.id, how="left_semi"
        )
        self.waiting = materialize_as_table(
            unseen(linked_members, matches, ["period", self.id])
        )


def _find_guaranteed_matches(
    acceptors: _Side, proposers: _Side, links: DataFrame
) -> DataFrame:
    """Return the matches that no other pair can preempt in greedy order.

    At an acceptor site, each link blocks later proposals until its first member proposes there
    (`lifts_doubt`). A proposer with two acceptor sites tied on cost clears no blocker, since the id
    tie-break can change after every match. A site's very first candidate is matched regardless,
    provided it proposes there.
    """
    best_link = F.min(struct("cost", acceptors.head, acceptors.site))
    max_tied_head = F.max(struct(-col("cost"), acceptors.head))[acceptors.head]
    preferred_sites = links.groupBy(*proposers.key).agg(
        best_link.alias("best"),
        when(best_link[acceptors.head] == max_tied_head, F.min(proposers.head)).alias(
            "sure_id"
        ),
    )
    proposals = proposers.hot.join(
        proposers.waiting, preferred_sites, proposers.id
    ).select(
        "period",
        "best.*",
        proposers.id,
        (col(proposers.id) == col("sure_id")).alias("lifts_doubt"),
    )
    blockers = links.select(
        *acceptors.key, "cost", col(proposers.head).alias(proposers.id)
    )
    entries = union_all(
        blockers.withColumn("applies", lit(0)), proposals.withColumn("applies", lit(1))
    )
    running_counts = OrderedGroups(
        acceptors.key, ["cost", proposers.id, "applies"], acceptors.hot
    ).scan(
        entries,
        place=running_sum(col("applies")),
        raised=running_sum(1 - col("applies")),
        lifted=running_sum(when(col("lifts_doubt"), 1).otherwise(0)),
    )
    accepted_proposals = running_counts.filter(
        "applies = 1 AND (raised = lifted OR raised = 1 AND place = 1)"
    )
    ranked_acceptors = OrderedGroups(acceptors.key, [acceptors.id], acceptors.hot).scan(
        acceptors.waiting, place=row_number()
    )
    return accepted_proposals.join(ranked_acceptors, [*acceptors.key, "place"]).select(
        *_MATCH_COLUMNS
    )
