"""Product cache statistics, live entries and stale hit detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    greatest,
    lit,
    max_by,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tallyflow.functions.times import SECOND, shift_time
from tallyflow.operators.frames import union_all
from tallyflow.operators.ordered import WindowMeasure, OrderedGroups, last_before
from tallyflow.operators.skew import salted_join

# Cache entry time to live, and the prefix added to a product ID to form its cache key.
ENTRY_TTL = 20 * SECOND
PRODUCT_KEY_PREFIX = "products:"


def compute_cache_stats(ops_df: DataFrame) -> DataFrame:
    """Compute per-cache counters. Invalidations count only entries that were actually removed."""
    hits = col("hits")
    misses = col("misses")
    removed = col("removed")
    invalidations = when(_is_op("delete", "clear") & (removed > 0), removed).otherwise(
        0
    )
    hit_ratio = zeroifnull(try_divide(hits.cast("decimal(19,0)"), hits + misses))
    return (
        ops_df.filter(_is_op("hit", "miss", "write", "delete", "clear"))
        .select("seq", "store", "op", "removed")
        .distinct()
        .groupBy("store")
        .agg(
            count_if(_is_op("hit")).alias("hits"),
            count_if(_is_op("miss")).alias("misses"),
            count_if(_is_op("write")).alias("writes"),
            F.sum(invalidations).alias("invalidations"),
        )
        .withColumn("hit_ratio", hit_ratio.cast("decimal(4,3)"))
    )


def get_live_entries(ops_df: DataFrame, ttl: int = ENTRY_TTL) -> DataFrame:
    """Return the entries not expired, deleted or cleared as of the log's latest timestamp."""
    seq = col("seq")
    expiry = shift_time("logged_at", ttl)
    now = timestamp_micros(
        lit(ops_df.agg(unix_micros(F.max("logged_at"))).first()[0] or 0)
    )
    # Operations before the earliest unexpired write cannot affect the result, so filter them out.
    min_seq_df = ops_df.filter(
        _is_op("write") & (col("logged_at") > shift_time(now, -ttl))
    ).agg(F.min(seq))
    recent_df = ops_df.filter(seq >= lit(min_seq_df.first()[0]))

    entries_df = (
        recent_df.filter(_is_op("write", "delete") & col("item_key").isNotNull())
        .groupBy("store", "item_key")
        .agg(
            F.max(seq).alias("write_seq"),
            max_by(when(_is_op("write"), expiry), seq).alias("expires_at"),
        )
        .filter(col("expires_at") > now)
    )
    clears_df = (
        recent_df.filter(_is_op("clear"))
        .groupBy("store")
        .agg(F.max(seq).alias("clear_seq"))
    )
    return (
        salted_join(
            entries_df,
            clears_df,
            ["store"],
            "write_seq",
            how="left",
            sized_by=recent_df,
        )
        .filter(col("clear_seq").isNull() | (col("clear_seq") < col("write_seq")))
        .drop("clear_seq")
    )


def find_stale_hits(ops_df: DataFrame, ttl: int = ENTRY_TTL) -> DataFrame:
    """Find hits on entries that were never written, or were invalidated, expired or outdated.

    Three window scans ordered by `seq` annotate each hit with the preceding operations on its
    entry, its cache and its product. Non-hit rows act as markers and are dropped after each scan.
    """
    seq, key = col("seq"), col("item_key")
    cache_key = when(_is_op("put"), concat(lit(PRODUCT_KEY_PREFIX), key)).otherwise(key)
    keyed_df = ops_df.filter(key.isNotNull() | _is_op("clear")).withColumn(
        "item_key", cache_key
    )

    def filter_ops(*op_types: str) -> DataFrame:
        return keyed_df.filter(_is_op(*op_types)).select(
            seq, "logged_at", "store", "op", key
        )

    def last_seq(op_type: str) -> WindowMeasure:
        return last_before(when(_is_op(op_type), seq))

    def add_last_seq(hits_df: DataFrame, op_type: str, partition_key: str) -> DataFrame:
        groups = OrderedGroups(
            [partition_key], [seq], sized_by=filter_ops("hit", op_type)
        )
        events_df = union_all(hits_df, filter_ops(op_type).distinct())
        return groups.scan(events_df, **{f"{op_type}_seq": last_seq(op_type)}).filter(
            _is_op("hit")
        )

    accesses_df = filter_ops("hit", "write", "delete")
    entry_groups = OrderedGroups(["store", "item_key"], [seq], sized_by=accesses_df)
    hits_df = entry_groups.scan(
        entry_groups.without_copies(accesses_df),
        write_seq=last_seq("write"),
        delete_seq=last_seq("delete"),
        expires_at=last_before(when(_is_op("write"), shift_time("logged_at", ttl))),
    ).filter(_is_op("hit"))
    hits_df = add_last_seq(add_last_seq(hits_df, "clear", "store"), "put", "item_key")

    write_seq = col("write_seq")
    reason = (
        when(write_seq.isNull(), "never_written")
        .when(greatest("delete_seq", "clear_seq") > write_seq, "invalidated")
        .when(col("logged_at") >= col("expires_at"), "expired")
        .when(col("put_seq") > write_seq, "outdated")
    )
    return hits_df.select(seq, "store", key, write_seq, reason.alias("reason")).dropna(
        subset="reason"
    )


def _is_op(*op_types: str) -> Column:
    return col("op").isin(*op_types)
