"""Sample a corpus to target mixture weights using hierarchical token budget allocation.

A node's supply is its token count times the maximum number of epochs. Each parent splits its budget
by weight, and a child's shortfall is redistributed to its siblings. A shortfall only propagates to
an ancestor's siblings when that ancestor's whole subtree is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from tallyflow.functions.constants import look_up
from tallyflow.llm.columns import split_words
from tallyflow.llm.tables import deduplicate_by_doc_id, stored
from tallyflow.operators.ordered import OrderedGroups, group_sum, running_sum
from tallyflow.operators.skew import salted_join

# Weights are scaled to millionths so that budget allocation uses exact integer arithmetic.
_WEIGHT_SCALE = 10**6
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: its grouping column and the relative weights of its values."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    """The weight for null and for any value not in `weights`."""

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"a weight of {self.column} is negative")

    def weight_of(self, name: Column) -> Column:
        scaled = {
            key: round(weight * _WEIGHT_SCALE) for key, weight in self.weights.items()
        }
        default = lit(round(self.default * _WEIGHT_SCALE))
        return (coalesce(look_up(scaled, name), default) if scaled else default).cast(
            "bigint"
        )


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample `total_tokens` tokens (default: the corpus total) using the weights in `levels`.

    Each leaf cycles through its documents, in an order determined by `seed` and the epoch, until
    its budget is filled. The result has one row per sample: the document with its zero-based
    `epoch`, `n_tokens`, and `n_tokens_taken`, which is smaller only for a leaf's last sample. The
    budget is met exactly unless `max_epochs` full passes supply too few tokens. `tokens` is the
    per-document token count and defaults to the word count.

    A null level value forms its own node. Documents with no tokens (such as null or empty text) and
    subtrees with zero weight are never sampled. Long texts are not truncated. Ties are broken by
    name and id. Null and duplicate ids are handled by `deduplicate_by_doc_id`. Other columns pass
    through unless they collide with an added column. Empty input returns no rows.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mix needs a level, an epoch, and a budget that is not negative"
        )
    docs = deduplicate_by_doc_id(docs)
    path = array(*[col(level.column).cast("string") for level in levels])
    token_count = (size(split_words("text")) if tokens is None else tokens).cast(
        "bigint"
    )
    doc_sizes = stored(
        docs.select("doc_id", path.alias("path"), token_count.alias("n_tokens"))
    )
    doc_sizes = doc_sizes.filter(col("n_tokens") > 0)
    leaves = stored(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("leaf_tokens"))
    )
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("leaf_tokens")).first()[0] or 0
    budgets = leaves.join(
        allocate_token_budgets(leaves, levels, total_tokens, max_epochs), "path"
    )
    samples = _sample_documents(doc_sizes, budgets, seed)
    return docs.drop("epoch", "n_tokens", "n_tokens_taken").join(samples, "doc_id")


def allocate_token_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: int,
) -> DataFrame:
    """Return (`path`, `budget`) for each leaf (`path`, `leaf_tokens`) with a positive weight."""
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight_of(col("path")[depth]) > 0)
    root_cols = [array().cast("array<string>"), lit(total_tokens).cast("bigint")]
    budgets = leaves.sparkSession.range(1).select(*root_cols)
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            (F.sum("leaf_tokens") * max_epochs).alias("supply")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight_of(col("path")[depth]),
            }
        )
        with_parent_budget = salted_join(
            nodes, budgets.toDF("parent", "available"), ["parent"], "path"
        )
        budgets = stored(_allocate_to_children(with_parent_budget, sized_by=nodes))
    return budgets


def _allocate_to_children(nodes: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Split each parent's `available` tokens among its children, capping each at its `supply`.

    Children are ordered by supply-to-weight ratio. A child is exhausted if it cannot cover its
    share of the budget left by earlier siblings. The others split the remainder, with rounding
    applied to the cumulative sum so that no tokens are lost.
    """
    supply, weight = col("supply"), col("weight")
    siblings = OrderedGroups(["parent"], [supply / weight, "path"], sized_by)
    ranked = siblings.scan(
        nodes,
        supplied=running_sum(supply),
        weighed=running_sum(weight),
        weights=group_sum(weight),
    )
    remaining_tokens = (col("available") - col("supplied") + supply).cast(
        _WIDE_DECIMAL_TYPE
    )
    remaining_weight = (col("weights") - col("weighed") + weight).cast(
        _WIDE_DECIMAL_TYPE
    )
    flagged = ranked.withColumn(
        "exhausted", supply * remaining_weight <= remaining_tokens * weight
    )

    is_exhausted = col("exhausted")
    uncapped_weight = when(is_exhausted, 0).otherwise(weight)
    with_totals = siblings.scan(
        flagged,
        spent=group_sum(when(is_exhausted, supply).otherwise(0)),
        reached=running_sum(uncapped_weight),
        open_weights=group_sum(uncapped_weight),
    )

    def cumulative_budget(cumulative_weight: Column) -> Column:
        remainder = (col("available") - col("spent")).cast(_WIDE_DECIMAL_TYPE)
        return call_function("div", remainder * cumulative_weight, col("open_weights"))

    share = cumulative_budget(col("reached")) - cumulative_budget(
        col("reached") - weight
    )
    return with_totals.select(
        "path", when(is_exhausted, supply).otherwise(share).alias("budget")
    )


def _sample_documents(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Sample documents to fill each leaf's budget.

    Full epochs include every document, so only the last epoch needs sorting.
    """
    epoch_plans = budgets.selectExpr(
        "path",
        "budget div leaf_tokens AS last_epoch",
        "budget % leaf_tokens AS last_budget",
    )
    with_plan = salted_join(doc_sizes, epoch_plans, ["path"], "doc_id")
    with_sort_key = with_plan.withColumn(
        "lot", xxhash64(lit(seed), "last_epoch", "doc_id")
    )
    leaf_groups = OrderedGroups(["path"], ["lot", "doc_id"], doc_sizes)
    with_totals = leaf_groups.scan(with_sort_key, drawn=running_sum(col("n_tokens")))

    remaining_budget = col("last_budget") - col("drawn") + col("n_tokens")
    epochs = explode(sequence(lit(0), col("last_epoch").cast("int")))
    tokens_taken = least(
        "n_tokens", when(col("epoch") == col("last_epoch"), remaining_budget)
    )
    samples = with_totals.withColumn("epoch", epochs).withColumn(
        "n_tokens_taken", tokens_taken
    )
    return samples.filter("n_tokens_taken > 0").select(
        "doc_id", "epoch", "n_tokens", "n_tokens_taken"
    )
