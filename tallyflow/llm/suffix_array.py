"""Suffix array and longest common prefix (LCP) construction by prefix doubling on DataFrames.

Each level sorts and ranks the distinct pairs (rank of a suffix, rank of the suffix `depth`
positions later), which doubles the prefix length by which suffixes are sorted (Manber and Myers:
Suffix arrays, a new method for on-line string searches, 1993). Identical suffixes share a rank, so
a sequence with a million duplicates is sorted as a single row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyflow.llm.tables import stored
from tallyflow.operators.ordered import OrderedGroups, last_before
from tallyflow.operators.skew import salted_join

_EMPTY = -(2**63)
_RANK_PAIR_COLUMNS = ["head", "tail"]


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes with their `rank`. Ranks follow lexicographic order but are not consecutive."""

    suffixes: DataFrame
    levels: list[DataFrame]
    """Level n holds the rank of each prefix of length 2^(n + 1) and the ranks of its two halves."""

    @classmethod
    def of(cls, symbols: DataFrame) -> "SuffixArray":
        """Sort all suffixes of the sequences in (`doc_id`, `place`, `symbol`, `remaining`).

        A sequence occupies consecutive positions in one document. `remaining` counts its symbols
        from the current one to the end, inclusive. Symbols are bigints. Other columns pass through.
        """
        pairs = stored(
            _build_rank_pairs(symbols.withColumnRenamed("symbol", "rank"), 1)
        )
        max_length = pairs.agg(F.max("remaining")).first()[0] or 0
        levels, prev_n_ranks = [], None
        while True:
            ranks = stored(_rank_distinct_pairs(pairs))
            n_ranks = ranks.count()
            # Converged: if this level adds no distinct ranks, deeper levels cannot either.
            if n_ranks == prev_n_ranks:
                return cls(pairs.withColumnRenamed("head", "rank").drop("tail"), levels)
            # Force a sort-merge join: ranks compress so well that Spark would broadcast huge tables.
            levels.append(ranks.drop("copies").hint("merge"))
            depth, prev_n_ranks = 2 ** len(levels), n_ranks
            suffixes = salted_join(
                pairs,
                levels[-1],
                _RANK_PAIR_COLUMNS,
                "doc_id",
                sized_by=ranks,
                weight="copies",
            ).drop(*_RANK_PAIR_COLUMNS)
            if depth >= max_length:
                return cls(stored(suffixes), levels)
            pairs = stored(_build_rank_pairs(suffixes, depth))

    def common_prefixes(self) -> DataFrame:
        """Return the LCP length of each distinct suffix and its predecessor, as (`rank`, `common`).

        Each pair is compared from the highest level down. If the heads match, their length is added
        to the LCP and the tails are compared at the next level; otherwise the heads are.
        """
        rank_order = OrderedGroups([], ["rank"])
        pairs = rank_order.scan(
            self.levels[-1].select("rank"), other=last_before(col("rank"))
        )
        pairs = pairs.withColumns({"own": col("rank"), "common": lit(0)})
        for level, ranks in reversed(list(enumerate(self.levels))):
            for side in ("own", "other"):
                halves = ranks.select("rank", struct(*_RANK_PAIR_COLUMNS)).toDF(
                    side, f"{side}_halves"
                )
                pairs = pairs.join(halves, side, "left")
            same_head = col("own_halves.head") == col("other_halves.head")
            next_ranks = {
                side: when(same_head, col(f"{side}_halves.tail")).otherwise(
                    col(f"{side}_halves.head")
                )
                for side in ("own", "other")
            }
            # Give exhausted suffixes a non-matching join key that is unique per row to avoid skew.
            sentinel_key = -1 - col("rank")
            pairs = pairs.select(
                "rank",
                (col("common") + when(same_head, 2**level).otherwise(0)).alias(
                    "common"
                ),
                *[
                    coalesce(when(rank != _EMPTY, rank), sentinel_key).alias(side)
                    for side, rank in next_ranks.items()
                ],
            )
        return pairs.select("rank", "common")


def _build_rank_pairs(suffixes: DataFrame, depth: int) -> DataFrame:
    lead_rank = lead("rank", depth).over(Window.partitionBy("doc_id").orderBy("place"))
    tail = when(col("remaining") > depth, lead_rank).otherwise(_EMPTY)
    return suffixes.withColumn("tail", tail).withColumnRenamed("rank", "head")


def _rank_distinct_pairs(pairs: DataFrame) -> DataFrame:
    pair_counts = pairs.groupBy(*_RANK_PAIR_COLUMNS).agg(count("*").alias("copies"))
    return pair_counts.orderBy(*_RANK_PAIR_COLUMNS).withColumn(
        "rank", monotonically_increasing_id()
    )
