"""Near-duplicate clustering using MinHash LSH with tensored banding and exact Jaccard verification.

Buckets are never expanded into all pairs:

1. Documents with identical shingle sets are collapsed to a canonical document (the smallest id).
2. Each canonical document is compared with one *pivot*, the most central document in any of its
   buckets. This links a near-duplicate cluster of any size with one comparison per member.
3. Buckets that still span several clusters are resolved exactly: `_find_cross_cluster_candidates`
   returns the few pairs of their documents that could meet the threshold.

The `family` columns hold the cluster ids from step 2.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    row_number,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.llm.batches import split_batches, map_batches
from tallyflow.llm.minhash import (
    PARITY_WORDS,
    LshBanding,
    shingle_hashes,
    shingle_set,
    compute_sketches,
)
from tallyflow.llm.packed import make_entry_dtype, make_entries, find_shared_entries
from tallyflow.llm.tables import stored, select_texts
from tallyflow.operators.graph import connected_components
from tallyflow.operators.skew import salted_join

_HALF = make_entry_dtype(doc_id=np.int64, n_copies=np.int64, is_left=bool)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Cluster documents by linking pairs with a shingle Jaccard similarity of at least `threshold`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms one shingle. The result has one row per document: `doc_id`,
    `n_shingles`, `component_id` (the smallest id in its connected component) and `kept` (whether
    that is its own id). There are no false positive links, and each similar pair is found with
    probability at least `banding.collision_chance`.

    Null, empty and blank texts have no shingles or links. Long texts are not truncated. Null and
    duplicate ids are handled by `deduplicate_by_doc_id`. Other columns are ignored. Empty input
    returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(docs)
    sketches = stored(compute_sketches(texts, shingle_words, banding))
    canonical_map = stored(_with_canonical_docs(sketches))
    canonical_sketches = sketches.join(
        canonical_map.filter("doc_id = original").drop("n_shingles"), "doc_id"
    )
    bucket_members = stored(
        _assign_lsh_buckets(canonical_sketches, banding, sketches.count())
    )
    candidates = stored(
        texts.join(bucket_members.select("doc_id").distinct(), "doc_id")
    )
    verify_pairs = partial(_confirmed, candidates, shingle_words, min_similarity)

    clusters = connected_components(
        verify_pairs(stored(_build_pivot_pairs(bucket_members))).select("a", "b")
    )
    unresolved_docs = candidates.join(
        _find_docs_in_mixed_buckets(bucket_members, clusters), "doc_id"
    )
    prefixes = _select_prefix_shingles(unresolved_docs, shingle_words, min_similarity)
    prefixes = stored(prefixes.join(sketches.select("doc_id", "parity"), "doc_id"))
    cross_cluster_edges = verify_pairs(
        stored(_find_cross_cluster_candidates(prefixes, min_similarity))
    )
    merged_clusters = connected_components(
        cross_cluster_edges.select("family_a", "family_b").toDF("a", "b")
    )
    return _assign_group_ids(canonical_map, clusters, merged_clusters)


def _with_canonical_docs(sketches: DataFrame) -> DataFrame:
    """Map each document to its canonical id (`original`) and duplicate count (`n_copies`).

    The canonical id is the smallest id with the same non-empty shingle set.
    """
    fingerprints = sketches.select("doc_id", "n_shingles", "fingerprint")
    canonical_ids = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n_copies"))
    )
    return salted_join(
        fingerprints, canonical_ids, ["fingerprint"], "doc_id", how="left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(first, doc_id) AS original",
        "nvl(n_copies, 1) AS n_copies",
    )


def _assign_lsh_buckets(
    sketches: DataFrame, banding: LshBanding, n_docs: int
) -> DataFrame:
    """Return (`bucket`, `doc_id`, `centrality`) for each LSH table where a document may collide.

    A half-key unique to one document makes all table keys built from it unique, so those are
    skipped. Centrality favours a cluster's source text, which tends to share the most half-keys and
    have the most copies.
    """

    def generate_half_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            keys = batch["halves"].flatten().to_numpy().view(np.uint64)
            counts = batch["halves"].value_lengths()
            doc_fields = {name: np.repeat(batch[name], counts) for name in doc_cols}
            is_left = np.arange(len(keys)) // banding.halves % 2 == 0
            yield make_entries(_HALF, key=keys, is_left=is_left, **doc_fields)

    doc_cols = ("doc_id", "n_copies")
    n_half_keys = 2 * banding.halves * n_docs
    shared_keys = find_shared_entries(
        sketches.select(*doc_cols, "halves"), generate_half_keys, _HALF, n_half_keys
    )
    keys_by_doc = shared_keys.groupBy(*doc_cols).agg(
        collect_list(when(col("is_left"), col("key"))).alias("lefts"),
        collect_list(when(~col("is_left"), col("key"))).alias("rights"),
    )
    table_keys = transform(
        "lefts", lambda left: transform("rights", lambda right: xxhash64(left, right))
    )
    n_buckets = (size("lefts") * size("rights")).cast("bigint")
    centrality = shiftleft(n_buckets, 40) + col("n_copies")
    scored = keys_by_doc.withColumn("centrality", centrality)
    return scored.select(
        explode(flatten(table_keys)).alias("bucket"), "doc_id", "centrality"
    )


def _build_pivot_pairs(bucket_members: DataFrame) -> DataFrame:
    """Pair each document (`a`) with the most central document (`b`) in any of its buckets."""
    pivots = bucket_members.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id")).alias("pivot")
    )
    with_pivots = salted_join(bucket_members, pivots, ["bucket"], "doc_id")
    pairs = with_pivots.groupBy("doc_id").agg(F.max("pivot")["doc_id"]).toDF("a", "b")
    return pairs.filter("a != b")


def _confirmed(
    texts: DataFrame, width: int, least: Fraction, pairs: DataFrame
) -> DataFrame:
    """Filter `pairs` to rows where documents `a` and `b` have exact Jaccard similarity >= `least`."""

    def is_similar(text: bytes, other_text: bytes) -> bool:
        shingles_a = shingle_set(text, width)
        shingles_b = shingle_set(other_text, width)
        overlap = len(shingles_a & shingles_b)
        return overlap >= least * (len(shingles_a) + len(shingles_b) - overlap)

    def filter_similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            mask = map(
                is_similar, batch["text"].to_pylist(), batch["other_text"].to_pylist()
            )
            yield batch.drop_columns(["text", "other_text"]).filter(list(mask))

    binary_texts = texts.select("doc_id", col("text").cast("binary"))
    with_other_text = salted_join(
        pairs, binary_texts.toDF("b", "other_text"), ["b"], spread_by="a"
    )
    text_pairs = with_other_text.join(binary_texts.toDF("a", "text"), "a").select(
        *pairs.columns, "text", "other_text"
    )
    return map_batches(text_pairs, filter_similar, pairs.schema)


def _find_docs_in_mixed_buckets(
    bucket_members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return (`doc_id`, `family`) for documents that share a bucket with another cluster."""
    with_cluster = bucket_members.join(
        clusters.toDF("doc_id", "family"), "doc_id", "left"
    ).select("bucket", "doc_id", coalesce("family", "doc_id").alias("family"))
    bucket_flags = with_cluster.groupBy("bucket").agg(
        (F.min("family") < F.max("family")).alias("is_mixed")
    )
    mixed_members = salted_join(
        with_cluster,
        bucket_flags.filter("is_mixed"),
        ["bucket"],
        "doc_id",
        sized_by=bucket_members,
    )
    return mixed_members.select("doc_id", "family").distinct()


def _find_cross_cluster_candidates(prefixes: DataFrame, least: Fraction) -> DataFrame:
    """Return candidates (`a`, `family_a`, `b`, `family_b`) covering all similar cross-cluster pairs.

    Two similar documents both have their rarest common shingle in their prefix (see
    `_select_prefix_shingles`), and each is within the other's size bound, `room`. At most one of
    them is in that shingle's dominant cluster, so members of a large cluster are never paired with
    each other. The smaller document is also within its own size bound, which prunes pairs that only
    share a long passage. Finally, pairs are filtered on the Hamming distance of their parity bits.
    """
    cluster_counts = prefixes.groupBy("shingle", "family").count()
    dominant = cluster_counts.groupBy("shingle").agg(
        F.max(struct("count", "family"))["family"].alias("dominant")
    )
    non_dominant = salted_join(prefixes, dominant, ["shingle"], "doc_id").filter(
        "family != dominant"
    )

    may_be_smaller = col("room") >= col("size")
    doc = struct("doc_id", "family", "size", "room", "parity")
    size_join_keys = when(may_be_smaller, lit([True, False])).otherwise(lit([True]))
    candidates = salted_join(
        prefixes.select("shingle", may_be_smaller.alias("lane"), doc.alias("one")),
        non_dominant.select(
            "shingle", explode(size_join_keys).alias("lane"), doc.alias("other")
        ),
        ["shingle", "lane"],
        spread_by="one",
    ).filter(
        "one.family != other.family AND one.size <= other.room AND other.size <= one.room"
    )
    hamming_distance = sum(
        bit_count(col("one.parity")[i].bitwiseXOR(col("other.parity")[i]))
        for i in range(PARITY_WORDS)
    )
    num, denom = least.as_integer_ratio()
    candidates = candidates.filter(
        hamming_distance * (denom + num)
        <= expr("one.size + other.size") * (denom - num)
    )
    ordered_pair = (F.least("one", "other"), greatest("one", "other"))
    pairs = candidates.select(
        *[side[name] for side in ordered_pair for name in ("doc_id", "family")]
    )
    return pairs.toDF("a", "family_a", "b", "family_b").distinct()


def _select_prefix_shingles(docs: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Select the shingles that could be the rarest one shared by a similar cross-cluster pair.

    The pair's overlap is then limited to that shingle and the more frequent ones, which gives an
    upper bound, `room`, on the other document's size (prefix filtering; Xiao et al.: Efficient
    similarity joins for near duplicate detection, 2008).
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, sizes = shingle_hashes(batch["text"], width)
            doc_fields = {
                "doc_id": batch["doc_id"],
                "family": batch["family"],
                "size": sizes,
            }
            columns = {
                name: np.repeat(values, sizes) for name, values in doc_fields.items()
            }
            yield pa.record_batch(columns | {"shingle": hashes.view(np.int64)})

    schema = "doc_id bigint, family bigint, size bigint, shingle bigint"
    shingles = stored(map_batches(docs, explode_shingles, schema))
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"),
        (F.min("family") < F.max("family")).alias("crosses"),
    )
    cross_cluster = salted_join(
        shingles, frequencies.filter("crosses"), ["shingle"], "doc_id"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    ranked = cross_cluster.withColumn(
        "overlap", row_number().over(frequency_window).cast("bigint")
    )
    num, denom = least.as_integer_ratio()
    return ranked.filter(f"overlap * {denom} >= size * {num}").select(
        *shingles.columns,
        expr(f"overlap * {num + denom} div {num} - size").alias("room"),
    )


def _assign_group_ids(
    copies: DataFrame, clusters: DataFrame, merged_clusters: DataFrame
) -> DataFrame:
    """Label each document with the smallest id in its group, via its canonical id and cluster."""
    membership = clusters.toDF("original", "family").join(
        merged_clusters.select(col("node").alias("original")), "original", "full"
    )
    membership = membership.withColumn("family", coalesce("family", "original"))
    grouped = salted_join(
        membership,
        merged_clusters.toDF("family", "group"),
        ["family"],
        "original",
        "left",
    )
    grouped = stored(
        grouped.select("original", coalesce("group", "family").alias("group"))
    )
    min_ids = grouped.groupBy("group").agg(F.min("original").alias("first"))
    with_min_id = salted_join(grouped, min_ids, ["group"], "original")
    component_id = coalesce("first", "original")
    return salted_join(copies, with_min_id, ["original"], "doc_id", how="left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )
