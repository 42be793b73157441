"""Bot detection: score client addresses with a model trained on labelled traffic."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    log1p,
    pmod,
    sha2,
    stddev_pop,
    unix_micros,
    xxhash64,
)

from tallyflow.edge.audits import API_KEY_HEADER, API_PREFIX
from tallyflow.edge.requests import (
    USER_HEADER,
    has_address,
    header,
    deduplicate_requests,
)
from tallyflow.functions.times import SECOND
from tallyflow.storage.workspace import materialize

DEFAULT_BOT_SCORE = 0.5

_USER_AGENT_BUCKETS = 32


def score_addresses(log: DataFrame) -> DataFrame:
    """Return each client address with its bot probability and its label, if any.

    A hash-based split excludes 25% of the addresses from training (`held_out`), so that the model
    can be evaluated on unseen labels.
    """
    profiles = materialize(build_sender_profiles(log))
    training = profiles.filter(col("label").isNotNull() & ~col("held_out")).select(
        "features", col("label").cast("double").alias("is_bot")
    )
    if training.select("is_bot").distinct().count() < 2:
        return profiles.drop("features").withColumn("score", lit(DEFAULT_BOT_SCORE))

    model = LogisticRegression(
        labelCol="is_bot", regParam=0.05, maxIter=30, tol=1e-4
    ).fit(training)
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(profiles).select(
        "remote_addr", "requests", "label", "held_out", score
    )


def build_sender_profiles(log: DataFrame) -> DataFrame:
    """Build one feature vector per client address from request volume, timing and type."""
    indicators = _request_indicators()
    agent_bucket = pmod(xxhash64(header("user-agent")), lit(_USER_AGENT_BUCKETS)).alias(
        "agent"
    )
    requests = deduplicate_requests(
        log.filter(has_address()),
        "remote_addr",
        "reviewed_bot",
        (unix_micros("requested_at") / SECOND).alias("second"),
        agent_bucket,
        *[indicator.alias(name) for name, indicator in indicators.items()],
    )
    count = F.count("*")
    features = array(
        F.log(count),
        log1p(stddev_pop("second")),
        log1p((F.max("second") - F.min("second")) / count),
        *[count_if(name) / count for name in indicators],
        *[
            expr(f"count_if(agent = {bucket}) / count(*)")
            for bucket in range(_USER_AGENT_BUCKETS)
        ],
    )
    return requests.groupBy("remote_addr").agg(
        count.alias("requests"),
        F.max("reviewed_bot").alias("label"),
        (sha2("remote_addr", 256) < "4").alias("held_out"),
        array_to_vector(features).alias("features"),
    )


def _request_indicators() -> dict[str, Column]:
    status, url = col("status"), col("url")
    return {
        "not_found": status == 404,
        "refused": status.isin(401, 403),
        "limited": status == 429,
        "reads": col("method") == "GET",
        "probes": col("method") == "HEAD",
        "calls_api": url.startswith(API_PREFIX),
        "has_query": url.contains("?"),
        "has_cookie": header("cookie").isNotNull(),
        "has_user": header(USER_HEADER).isNotNull(),
        "has_key": header(API_KEY_HEADER).isNotNull(),
    }
