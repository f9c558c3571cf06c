"""Tests for MinHash signatures and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scene_ledger.llm import near_dedup, queries
from scene_ledger.llm.bag_minhash import compute_signatures
from scene_ledger.llm.linking import label_connected_components
from scene_ledger.llm.near_dedup import near_duplicate_classes
from tests.llm.corpus import make_documents_df, replace_words, generate_text


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = (text or "").lower().encode().split()
        starts = range(max(len(words) - 4, bool(words)))
        bags[doc_id] = Counter(tuple(words[start : start + 5]) for start in starts)
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    posting_lists = {tuple(ids) for ids in inverted_index.values()}
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        overlap = sum(
            min(bags[a][shared], bags[b][shared]) for shared in bags[a].keys() & bags[b]
        )
        if 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def compute_actual_clusters(spark, rows: list[tuple]) -> dict[int, int]:
    actual = near_duplicate_classes(make_documents_df(spark, rows)).collect()
    assert all(row.is_first == (row.doc_id == row.class_id) for row in actual)
    return {row.doc_id: row.class_id for row in actual}


@pytest.mark.parametrize(
    "left, right",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5], [7]),
        ([1000, 3, 1], [600, 90, 0]),
        ([1] * 300, [2] * 300),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(200):
        elements = rng.integers(2**64, size=len(left), dtype=np.uint64)
        multisets = [(elements[w > 0], w[w > 0]) for w in np.array([left, right])]
        left_signature, right_signature = compute_signatures(multisets, 128)
        assert (compute_signatures(multisets[1:], 128) == right_signature).all()
        estimates.append(np.mean(left_signature == right_signature))
    jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.012)
    assert np.var(estimates) == pytest.approx(jaccard * (1 - jaccard) / 128, rel=0.35)


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    base = generate_text(0, 200)
    phrase = generate_text(1, 10) + " "
    texts = [None, "", " ", "two words", "Two\nWORDS", "two", base, base, base.title()]
    texts += [
        replace_words(base, *rng.sample(range(200), rng.randint(2, 8)))
        for _ in range(60)
    ]
    chain_base = generate_text(2, 200)
    texts += [replace_words(chain_base, *range(4, end, 6)) for end in range(4, 200, 18)]
    texts += [phrase * repeats for repeats in (3, 10, 11, 30)]
    at_threshold = generate_text(3, 49)
    texts += [
        at_threshold,
        replace_words(at_threshold, 20),
        generate_text(4, 48),
        replace_words(generate_text(4, 48), 20),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    expected = brute_force_clusters(rows)
    assert expected[rows[-4][0]] == expected[rows[-3][0]]
    assert expected[rows[-2][0]] != expected[rows[-1][0]]
    assert compute_actual_clusters(spark, rows) == expected


def test_finds_duplicate_pairs_missed_by_first_pivot(spark):
    prefix = generate_text(0, 300)
    suffixes = [generate_text(seed, 60) for seed in range(1, 26)]
    rows = list(
        enumerate(f"{prefix} {suffix} end{i}" for suffix in suffixes for i in range(2))
    )
    result_df = near_duplicate_classes(
        make_documents_df(spark, rows), bands=1, band_size=1
    )
    assert {
        row.doc_id: row.class_id for row in result_df.collect()
    } == brute_force_clusters(rows)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs verified in each pass."""
    pair_counts = []
    original_verify = near_dedup._similar

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_similar", count_and_verify)
    return pair_counts


def test_large_groups_need_few_comparisons_per_document(spark, compared):
    base = generate_text(0, 150)
    prefix = generate_text(1, 150)
    texts = [replace_words(base, i % 150, mark=f"copy{i}x") for i in range(400)]
    texts += [f"{prefix} {generate_text(seed, 30)}" for seed in range(2, 402)]
    clusters = compute_actual_clusters(spark, list(enumerate(texts)))
    assert clusters == {doc_id: 0 if doc_id < 400 else doc_id for doc_id in range(800)}
    assert 399 <= sum(compared) < 4 * len(texts)


def test_documents_just_below_threshold_avoid_all_pairs_comparison(spark, compared):
    rng = random.Random(3)
    base = generate_text(0, 150)
    edits = (rng.sample(range(150), i % 6) for i in range(300))
    rows = [
        (n, replace_words(base, *positions, mark=f"m{n % 40}x"))
        for n, positions in enumerate(edits)
    ]
    assert compute_actual_clusters(spark, rows) == brute_force_clusters(rows)
    assert sum(compared) < 10 * len(rows)


def test_connected_components_merge_with_few_edges_per_task(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(-1, n) for n in range(100, 160)]
    edges = random.Random(0).sample([*chain, *star, (77, 78), (78, 77)], 102)
    labels_df = label_connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(2), 8
    )
    components = (
        labels_df.groupBy("label").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        [-1, *range(100, 160)],
        [*range(41)],
        [77, 78],
    ]


def test_query_matches_brute_force(spark, samples):
    folder = str(samples / "sf0.01")
    rows = queries.read_corpus_table(spark, folder).select("doc_id", "text").collect()
    actual = queries.minhash_near_dedup(spark, folder).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(rows)
