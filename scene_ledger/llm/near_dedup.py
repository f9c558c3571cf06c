"""Near-duplicate detection by weighted Jaccard similarity of word shingles.

Exact duplicates are collapsed first. The BagMinHash signatures of the distinct texts are split into
LSH bands, texts with a matching band share a bucket, and each text is compared with the first text
of its buckets.

Buckets with more than two texts have too many remaining pairs to compare exhaustively. Their texts
are regrouped by their rarest shared shingles (prefix filtering): the overlap cannot contain a rarer
shingle, which prunes nearly all pairs below the threshold and none that reach it (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008). Each iteration compares a group's
members with a few pivots, merges matching clusters and removes the pivots, until no group spans
multiple clusters. No candidate pair is missed, and a large group of near duplicates, or of texts
that only share a passage, costs a few comparisons per member.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.llm.bag_minhash import Multiset, compute_signatures
from scene_ledger.llm.batches import iter_chunks, map_partitions, apply_row_udf
from scene_ledger.llm.checkpoints import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from scene_ledger.llm.documents import (
    KEY,
    KEY_SCHEMA,
    document_key,
    text_bytes,
    join_annotations,
    with_struct_fields,
)
from scene_ledger.llm.hashing import (
    GOLDEN_RATIO_64,
    SpanHasher,
    concat_ranges,
    tokenize_words,
)
from scene_ledger.llm.linking import label_connected_components
from scene_ledger.operators.columns import with_computed_once
from scene_ledger.operators.skew import salted_join

# Expected number of pivots sampled per group in the first iterations, and in each later one.
_FIRST_DRAWS, _LATER_DRAWS = (0, 64), 4096
_MEMBERS_PER_SALT = 256
_VALUES_PER_BATCH = 1 << 14


def near_duplicate_classes(docs: DataFrame, **settings) -> DataFrame:
    """Add `class_id`, the minimum id in each near-duplicate cluster, and flag it with `is_first`.

    Clusters are connected components of similar texts; see `find_near_duplicates` for the settings
    and the similarity measure. A null or blank text forms its own cluster. A cluster with no ids
    gets a synthetic id above 2**62. See `documents` for other edge cases.
    """
    # Compute each row's id before the join, so the join only carries text if the caller needs it.
    docs_with_id = docs.withColumn("class_id", document_key()[0])
    matched_id = F.col("is_first.class_id")
    result = F.struct(
        F.coalesce(matched_id, "class_id").alias("class_id"),
        matched_id.isNull().alias("is_first"),
    )
    return with_struct_fields(
        join_annotations(
            docs_with_id, find_near_duplicates(docs, **settings), "is_first"
        ),
        result,
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the first row of each cluster in `near_duplicate_classes`, with columns unchanged.

    Duplicate rows and near duplicates are removed by the same key, so text is shuffled only once.
    """
    rows = docs.select(*document_key(), F.struct("*").alias("row"))
    key_window = Window.partitionBy(*KEY).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    deduplicated = rows.withColumn("turn", F.row_number().over(key_window)).filter(
        "turn = 1"
    )
    annotated = join_annotations(
        deduplicated,
        find_near_duplicates(docs, **settings),
        "copy",
        list(map(F.col, KEY)),
    )
    return annotated.filter(F.isnull("copy")).select("row.*")


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Return the `KEY` and `class_id` of each document that is not the first in its cluster.

    Two texts are similar if the Jaccard similarity of their shingles, weighted by occurrence
    count, is at least `threshold`. Words are split on ASCII whitespace and lowercased. A text
    shorter than a shingle counts as one shingle. Every match is verified exactly.
    LSH misses a pair at the threshold with probability `(1 - threshold**band_size) ** bands`,
    which is 3 in a million by default.
    """
    keyed_docs = docs.select(*document_key(), text_bytes().alias("body"))
    schema = f"content binary, buckets array<long>, {KEY_SCHEMA}"
    sketches = map_partitions(
        keyed_docs, partial(_compute_sketches, shingle_words, bands, band_size), schema
    )
    sketches = checkpoint(sketches.withColumn("node", F.monotonically_increasing_id()))
    first_doc = F.min(F.struct(*KEY, "node", "buckets")).alias("first")
    distinct_texts = sketches.groupBy("content").agg(
        first_doc, (F.count("*") > 1).alias("copied")
    )
    distinct_texts = checkpoint(distinct_texts.select("content", "copied", "first.*"))

    node_buckets = distinct_texts.select("node", F.explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    bucket_members = checkpoint(
        salted_join(node_buckets, buckets.filter("n > 1"), ["bucket"]).drop("bucket")
    )
    nodes = bucket_members.groupBy("node").agg((F.max("n") > 2).alias("crowded"))
    candidate_keys = distinct_texts.select(*KEY, "node").join(nodes, "node")
    candidates = keyed_docs.join(candidate_keys, list(KEY)).dropDuplicates(
        candidate_keys.columns
    )
    bag = apply_row_udf(
        partial(_to_shingle_set, SpanHasher(), shingle_words),
        "array<long>",
        F.col("body"),
    )
    bags = checkpoint(candidates.select(*candidate_keys.columns, bag.alias("bag")))
    labels = _label_clusters(bucket_members, bags, threshold)

    doc_key = F.struct(*KEY)
    canonical_keys = (
        labels.join(bags, "node").groupBy("label").agg(F.min(doc_key).alias("leader"))
    )
    labeled_texts = distinct_texts.join(
        salted_join(labels, canonical_keys, ["label"]), "node", "left"
    )
    canonical_key = F.coalesce("leader", doc_key).alias("leader")
    clusters = labeled_texts.filter("copied OR leader IS NOT NULL").select(
        "content", canonical_key
    )
    rows = salted_join(sketches.select("content", *KEY), clusters, ["content"])
    duplicates = rows.filter(doc_key != F.col("leader"))
    return duplicates.groupBy(*KEY).agg(F.min("leader.id").alias("class_id"))


def _count_shingles(hasher: SpanHasher, size: int, text: bytes) -> Multiset:
    """Return the sorted distinct shingle hashes of a text and their occurrence counts."""
    body, bounds = tokenize_words(text.decode(errors="replace").lower().encode())
    return np.unique(
        hasher.grams(body, bounds, min(size, len(bounds) - 1)), return_counts=True
    )


def _compute_sketches(
    size: int, bands: int, band_size: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    hasher = SpanHasher()
    signature_size = bands * band_size
    shingled_texts = (
        (_count_shingles(hasher, size, text), *key)
        for *key, text in rows
        if text.strip()
    )
    for batch in iter_chunks(
        shingled_texts, lambda text: len(text[0][0]) + signature_size, _VALUES_PER_BATCH
    ):
        multisets, *key = map(list, zip(*batch))
        banded = (
            compute_signatures(multisets, signature_size)
            .view(np.int64)
            .reshape(-1, bands, band_size)
        )
        content_hashes = [
            xxhash.xxh3_128_digest(b"".join(multiset)) for multiset in multisets
        ]
        yield content_hashes, list(np.bitwise_xor.reduce(banded, axis=2)), *key


def _to_shingle_set(hasher: SpanHasher, size: int, text: bytes) -> np.ndarray:
    """Convert a text's shingle multiset to a set with one distinct element per occurrence."""
    shingles, counts = _count_shingles(hasher, size, text)
    occurrence = concat_ranges(np.zeros_like(counts), counts).astype(np.uint64)
    return (np.repeat(shingles, counts) + occurrence * GOLDEN_RATIO_64).view(np.int64)


def _label_clusters(
    bucket_members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Assign a cluster `label` to each `node` that has at least one match.

    Args:
        bucket_members: One row per `node` and bucket, with the bucket's `pivot` and size `n`.
        bags: Each node's shingle `bag`, and whether any of its buckets is `crowded` (n > 2).
    """
    large_bucket_pairs = (
        bucket_members.filter("n > 2")
        .groupBy("node")
        .agg(F.min("pivot").alias("pivot"))
    )
    pairs = large_bucket_pairs.union(
        bucket_members.filter("n = 2").select("node", "pivot")
    ).filter("node != pivot")
    pending = _group_by_rare_shingles(bags.filter("crowded"), threshold)
    labels = pairs.toDF("node", "label").limit(0)
    for seed, sample_size in enumerate(chain(_FIRST_DRAWS, repeat(_LATER_DRAWS))):
        labeled = pending.join(labels, "node", "left")
        random_value = (
            F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), "node"), 11) / 2.0**53
        )
        candidates, metrics = checkpoint_with_metrics(
            _with_candidate_pivots(
                labeled, random_value * F.col("size") < sample_size, threshold
            ),
            pairs=F.sum(F.size("partners")),
            waiting=F.count_if(~F.col("is_pivot")),
        )
        if metrics["pairs"] or not seed:
            pairs = pairs.union(candidates.select("node", F.explode("partners")))
            referenced_bags = _filter_referenced_sets(pairs, bags) if seed else bags
            edges, n_edges = checkpoint_with_count(
                _similar(pairs, referenced_bags, threshold)
            )
            labels = (
                label_connected_components(edges.union(labels)) if n_edges else labels
            )
        if not metrics["waiting"]:
            return labels
        pairs = pairs.limit(0)
        pending = candidates.filter("NOT is_pivot").select(*pending.columns)


def _jaccard(overlap: Column, weight: Column, other_weight: Column) -> Column:
    return overlap / (weight + other_weight - overlap)


def _group_by_rare_shingles(bags: DataFrame, threshold: float) -> DataFrame:
    """Apply prefix filtering to assign each `node` to every `group` that may contain a match.

    A group is the set of `size` texts that contain a given shingle, so a shared line or passage
    produces only one group. `sharable` is the part of a node's `weight` that comes from this
    group's shingles and more frequent ones, which is an upper bound on the overlap.
    """
    postings = bags.select(
        "node", F.size("bag").alias("weight"), F.explode("bag").alias("element")
    )
    shingle_groups = postings.groupBy("element").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    shared_postings = salted_join(
        postings, shingle_groups.filter("size > 1"), ["element"]
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("size"), "group")
    max_overlap = F.sum(F.count("*")).over(frequency_window).alias("sharable")
    grouped = shared_postings.groupBy("node", "weight", "group", "size").agg(
        max_overlap
    )
    return checkpoint(grouped.filter(F.col("sharable") / F.col("weight") >= threshold))


def _with_candidate_pivots(
    members: DataFrame, is_sampled: Column, threshold: float
) -> DataFrame:
    """Return the members of groups that span multiple clusters, each with its candidate pivots.

    A group's pivots are the member with the fewest rarer shingles, plus the sampled members.
    """
    node = F.col("node")
    weight = F.col("weight")
    max_overlap = F.col("sharable")
    label = F.coalesce("label", "node")
    member_info = F.struct(
        (weight - max_overlap).alias("rarer"), node, weight, label.alias("label")
    )
    pivots = F.array_union(
        F.array(F.min(member_info)), F.collect_list(F.when(is_sampled, member_info))
    )
    n_salts = F.ceil(F.col("size") / _MEMBERS_PER_SALT)
    groups = members.groupBy("group", n_salts.alias("salts")).agg(
        F.count("*").alias("size"),
        F.min("weight").alias("lightest"),
        pivots.alias("pivots"),
        (F.min(label) != F.max(label)).alias("mixed"),
    )
    is_pivot = F.array_contains("pivots.node", node).alias("is_pivot")
    salt_values = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    candidates = (
        members.withColumn("salt", F.pmod(F.hash("node"), n_salts))
        .drop("size")
        .join(groups.filter("mixed").withColumn("salt", salt_values), ["group", "salt"])
        .filter(
            _jaccard(max_overlap, weight, F.greatest("lightest", max_overlap))
            >= threshold
        )
        .select("*", is_pivot)
    )

    def may_match(pivot: Column) -> Column:
        max_pair_overlap = F.least(max_overlap, pivot["weight"] - pivot["rarer"])
        is_new_pair = (pivot["label"] != label) & (
            ~F.col("is_pivot") | (pivot["node"] < node)
        )
        return is_new_pair & (
            _jaccard(max_pair_overlap, weight, pivot["weight"]) >= threshold
        )

    candidate_pivots = F.filter("pivots", may_match)["node"].alias("partners")
    return candidates.select(
        "group", "size", node, weight, max_overlap, "is_pivot", candidate_pivots
    )


def _filter_referenced_sets(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Keep only the shingle sets referenced by `pairs`.

    Later iterations involve few texts, so checkpointing their ids lets the join avoid a shuffle.
    """
    referenced_nodes = pairs.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    return bags.join(checkpoint(referenced_nodes), "node", "semi")


def _similar(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct (`node`, `pivot`) pairs whose similarity is at least `threshold`."""
    node_bags = pairs.distinct().join(bags.select("node", "bag"), "node")
    pivot_bags = bags.selectExpr("node AS pivot", "bag AS pivot_bag")
    overlap = F.size(F.array_intersect("bag", "pivot_bag"))
    joined = with_computed_once(
        salted_join(node_bags, pivot_bags, ["pivot"], sampled=pairs), overlap=overlap
    )
    similarity = _jaccard(F.col("overlap"), F.size("bag"), F.size("pivot_bag"))
    return joined.filter(similarity >= threshold).select("node", "pivot")
