"""Aggregations for vote tallies, voter overlap and turnout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    size,
    sort_array,
    when,
)

from tallyflow.functions import strict_json
from tallyflow.functions.sketches import distinct_sketch
from tallyflow.functions.text import empty_if_null
from tallyflow.functions.times import utc_day
from tallyflow.operators.frames import compute_once
from tallyflow.storage.workspace import materialize


def with_choice(votes: DataFrame) -> DataFrame:
    """Add a `choice` column from the JSON payload. It is null unless the field is a string."""
    parsed = votes.withColumn("members", strict_json.parse_object(col("vote_payload")))
    raw_choice = strict_json.get_member(col("members"), "choice")
    choice = when(strict_json.is_string(raw_choice), strict_json.as_text(raw_choice))
    return compute_once(parsed, "members").select(
        *votes.columns, choice.alias("choice")
    )


def tally(votes: DataFrame) -> DataFrame:
    """Count votes per election and choice, separating unreadable ballots and flagging leaders."""
    # Most payloads are identical, so aggregate first and parse only the distinct ones.
    distinct_ballots = votes.groupBy("election_id", "vote_payload").count()
    counts = materialize(
        with_choice(distinct_ballots)
        .groupBy(
            "election_id",
            col("choice").isNotNull().alias("readable"),
            empty_if_null("choice").alias("choice"),
        )
        .agg(F.sum("count").alias("votes"))
    )
    max_votes = counts.groupBy("election_id", "readable").agg(
        F.max("votes").alias("votes")
    )
    leaders = max_votes.withColumn("is_leading", col("readable"))
    flagged = counts.join(leaders, ["election_id", "readable", "votes"], "left")
    return flagged.select(*counts.columns, "is_leading").fillna({"is_leading": False})


def shared_voters(votes: DataFrame) -> DataFrame:
    """Count the intersection and union of voters for each pair of overlapping elections.

    Voters are first grouped by the set of elections they voted in, so pairs are generated once per
    distinct set rather than once per voter. Set size is bounded by the number of elections.
    """
    election_sets = (
        votes.groupBy("voter_id")
        .agg(sort_array(collect_set("election_id")).alias("elections"))
        .groupBy("elections")
        .count()
    )
    elections_from_position = F.slice(
        "elections", col("position") + 1, size("elections")
    )
    pairs = materialize(
        election_sets.select(
            "*", posexplode("elections").alias("position", "election_a")
        )
        .select(
            "election_a", explode(elections_from_position).alias("election_b"), "count"
        )
        .groupBy("election_a", "election_b")
        .agg(F.sum("count").alias("shared_voters"))
    )
    is_self_pair = col("election_a") == col("election_b")
    turnout = pairs.filter(is_self_pair).select("election_a", "shared_voters")
    return (
        pairs.filter(~is_self_pair)
        .join(turnout.toDF("election_a", "voters_a"), "election_a")
        .join(turnout.toDF("election_b", "voters_b"), "election_b")
        .selectExpr(
            *pairs.columns, "voters_a + voters_b - shared_voters AS either_voters"
        )
    )


def estimate_cumulative_turnout(attempts: DataFrame) -> DataFrame:
    """Return attempt counts and approximate cumulative distinct voters per election and day.

    Each day is aggregated into a HyperLogLog sketch, and the sketches are merged cumulatively.
    """
    keys = ["election_id", "voter_id"]
    daily_stats = (
        attempts.dropna(subset=keys)
        .select("vote_id", *keys, utc_day("submitted_at").alias("vote_day"))
        .distinct()
        .groupBy("election_id", "vote_day")
        .agg(
            count("*").alias("attempts"),
            distinct_sketch(col("voter_id")).alias("voters"),
        )
    )
    cumulative_sketch = hll_union_agg("voters").over(
        Window.partitionBy("election_id").orderBy("vote_day")
    )
    return daily_stats.withColumn(
        "voters_so_far", hll_sketch_estimate(cumulative_sketch)
    ).drop("voters")
