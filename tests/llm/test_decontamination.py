"""Tests for benchmark decontamination: SimHash fingerprints, the Hamming index and matching."""

import random
import re

import pytest
from pyspark.sql import functions as F

from scene_ledger.llm import queries
from scene_ledger.llm.decontamination import WINDOW_SIZES, find_benchmark_items
from scene_ledger.llm.simhash import window_fingerprints, with_block_keys
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    replace_words,
    generate_text,
)


def make_benchmark_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "item_id long, text string")


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("sizes", [WINDOW_SIZES, (5, 47)])
def test_fingerprints_equal_bitwise_majority_of_word_hashes(spark, sizes):
    words_df = spark.createDataFrame(
        [(generate_text(0, 70).split(),), ([],)], "words array<string>"
    )
    hashes = words_df.select(
        F.transform("words", lambda word: F.xxhash64(word))
    ).first()[0]

    def compute_simhash(word_hashes: list[int]) -> int:
        bit_counts = (
            sum(word_hash >> bit & 1 for word_hash in word_hashes) for bit in range(64)
        )
        return to_signed_int64(
            sum(
                (2 * count > len(word_hashes)) << bit
                for bit, count in enumerate(bit_counts)
            )
        )

    windows = [(start, size) for size in sizes for start in range(71 - size)]
    actual = window_fingerprints(words_df, sizes).drop("words").collect()
    assert sorted(actual) == sorted(
        (i, n, compute_simhash(hashes[i : i + n])) for i, n in windows
    )


def test_simhash_codegen_stays_below_jit_method_size_limit(spark, capsys):
    words_df = spark.createDataFrame([(["word"],)], "words array<string>")
    with_block_keys(window_fingerprints(words_df, WINDOW_SIZES)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    rng = random.Random(radius)
    schema = "pair int, size int, fingerprint long"
    originals = [rng.getrandbits(64) for _ in range(500)]
    perturbed = [
        bits ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for bits in originals
    ]
    index_df, probe_df = (
        spark.createDataFrame(
            [(pair_id, 15, to_signed_int64(bits)) for pair_id, bits in enumerate(side)],
            schema,
        )
        for side in (originals, perturbed)
    )
    joined_df = with_block_keys(index_df, radius).join(
        with_block_keys(probe_df), ["pair", "block_key"]
    )
    assert joined_df.select("pair").distinct().count() == 500


@pytest.mark.parametrize("max_entries", [1_000_000, 2_000])
def test_detects_benchmark_items_without_false_positives(spark, max_entries):
    short = generate_text(1, 16)
    medium = generate_text(2, 50)
    long = generate_text(3, 200)
    items = [
        (1, short),
        (1, short),
        (2, medium),
        (3, long),
        (None, "Zq yx"),
        (5, None),
        (6, "?!"),
    ]
    template = generate_text(4, 30) + " {} " + generate_text(5, 30)
    cases = [
        (short, [(1, 1.0)]),
        (template.format(medium.upper().replace(" ", ",\n")), [(2, 1.0)]),
        (f"{long} {generate_text(6, 30_000)} {short}", [(1, 1.0), (3, 1.0)]),
        (template.format(replace_words(medium, 25)), [(2, 41 / 46)]),
        (
            template.format(replace_words(long, 100, mark="two more words")),
            [(3, 191 / 196)],
        ),
        (template.format("zq. Yx"), [(None, 1.0)]),
        (template.format(" ".join(reversed(medium.split()))), []),
        (template.format(" ".join(long.split()[:120])), []),
        (template.format("zq and yx"), []),
        (None, []),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    result_df = find_benchmark_items(
        docs_df, make_benchmark_df(spark, items), max_broadcast_entries=max_entries
    )
    actual = index_by_doc_id(result_df)
    for doc_id, (_, expected) in enumerate(cases):
        assert (actual[doc_id].contaminated, actual[doc_id].matches) == (
            bool(expected),
            expected,
        )


def test_shingles_are_weighted_by_frequency_in_item(spark):
    phrase = generate_text(1, 10) + " "
    docs_df = make_documents_df(
        spark, [(repeats, phrase * repeats) for repeats in (4, 9)]
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, phrase * 4 + " ".join(phrase.split()[:6]))]
    )
    actual = index_by_doc_id(find_benchmark_items(docs_df, benchmark_df))
    assert (actual[4].matches, actual[9].matches) == ([(1, 36 / 42)], [(1, 1.0)])


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_benchmark_items(
        make_documents_df(spark, [(1, generate_text(0, 20))]),
        make_benchmark_df(spark, []),
    )
    assert result_df.select("contaminated", "matches").collect() == [(False, [])]


def test_query_flags_documents_containing_benchmark_items(spark, samples):
    folder = str(samples / "sf0.01")

    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = queries.read_corpus_table(spark, folder, table).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.upper())) for row in rows}

    items = read_normalized_texts("benchmark")
    actual = index_by_doc_id(queries.benchmark_decontamination(spark, folder))
    assert any(row.contaminated for row in actual.values())
    for doc_id, text in read_normalized_texts("documents").items():
        expected_ids = sorted(
            item_id for item_id, item in items.items() if item in text
        )
        assert [match.item_id for match in actual[doc_id].matches] == expected_ids
