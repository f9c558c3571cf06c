"""Tests that all operators and pipeline stages handle nulls, duplicates and extra columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scene_ledger.llm import queries
from scene_ledger.llm.decontamination import find_benchmark_items
from scene_ledger.llm.language_id import identify_languages, train_language_id_model
from scene_ledger.llm.near_dedup import near_duplicate_classes
from scene_ledger.llm.quality_rules import judge_quality
from scene_ledger.llm.secret_scan import scan_secrets
from scene_ledger.llm.sentence_pieces import encode_pieces
from scene_ledger.llm.substring_dedup import remove_repeated_words
from scene_ledger.llm.suffix_dedup import remove_repeated_bytes
from scene_ledger.llm.token_counts import count_tokens
from scene_ledger.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.corpus import generate_text

ITEM = generate_text(1, 12)
COPIED = generate_text(2, 100)
# The password is a dummy test value.
REPEATED_TEXT = f"http://a.net/ {generate_text(3, 100)} password=made-up-1"
ROWS = [
    (1, REPEATED_TEXT, "en", "a"),
    (1, REPEATED_TEXT, "en", "a"),
    (1, COPIED, None, None),
    (None, COPIED, "en", "a"),
    (None, f"{generate_text(4, 30_000)} {ITEM}", "en", None),
    (None, None, None, None),
    (2, "", "de", "b"),
]
CONFLICTING_COLUMNS = """id tie body offset copied words start size node label bucket content line token
    count _salt Kept class_id is_first matches contaminated secrets n_words clean_text removed_spans
    kept_text token_ids n_tokens lang_pred score address host rule verdict with.dot""".split()


def judged_urls(docs):
    rules_df = docs.sparkSession.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    return filter_urls(
        docs.withColumnsRenamed({"doc_id": "page_id", "text": "url"}), rules_df
    )


def make_benchmark_df(spark):
    return spark.createDataFrame([(1, ITEM)], "item_id long, text string")


# Each entry is (operator, SQL predicate on its output, row numbers expected to match).
OPERATORS = {
    "urls": (judged_urls, "verdict = 'block'", [0, 1]),
    "items": (
        lambda df: find_benchmark_items(df, make_benchmark_df(df.sparkSession)),
        "contaminated",
        [4],
    ),
    "classes": (near_duplicate_classes, "NOT is_first AND class_id = 1", [3]),
    "words": (remove_repeated_words, "size(removed_spans) > 0", [3]),
    "secrets": (scan_secrets, "size(secrets) > 0", [0, 1]),
    "pieces": (
        lambda df: encode_pieces(df, queries.default_piece_model()),
        "n_tokens = 0",
        [5, 6],
    ),
    "quality": (judge_quality, "NOT kept", [5, 6]),
    "bytes": (remove_repeated_bytes, "size(removed_spans) > 0", [2, 3]),
    "languages": (
        lambda df: identify_languages(df, train_language_id_model(df)),
        "lang_pred = 'und'",
        [5, 6],
    ),
}
ROWS_DROPPED_BY_STAGE = {
    "quality_rules": [5, 6],
    "near_dedup": [1, 3],
    "decontamination": [4],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    schema = "number int, doc_id long, text string, lang string, source string"
    docs_df = spark.createDataFrame(
        [(number, *row) for number, row in enumerate(ROWS)], schema
    )
    extra_cols = (
        F.create_map(F.lit(name), F.lit(1)).alias(name) for name in CONFLICTING_COLUMNS
    )
    docs_df = docs_df.select("*", *extra_cols).coalesce(2)
    docs_df.write.parquet(str(path / "documents.parquet"))
    docs_df.limit(0).write.parquet(str(path / "nothing.parquet"))
    make_benchmark_df(spark).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_input_row(spark, folder, name):
    operator, condition, expected = OPERATORS[name]
    result_df = operator(queries.read_corpus_table(spark, folder))
    name_counts = Counter(column.lower() for column in result_df.columns)
    assert set(name_counts.values()) == {1} and name_counts.keys() >= {
        name.lower() for name in CONFLICTING_COLUMNS
    }
    rows = result_df.withColumn("meets", F.expr(condition)).collect()
    assert sorted((row.number, row.meets) for row in rows) == [
        (n, n in expected) for n in range(7)
    ]
    assert all(row["id"] == {"id": 1} for row in rows)

    empty_result_df = operator(queries.read_corpus_table(spark, folder, "nothing"))
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


def test_token_counts_include_every_row(spark, folder):
    def collect_token_counts(table: str) -> list:
        docs_df = queries.read_corpus_table(spark, folder, table)
        return sorted(count_tokens(docs_df, queries.default_piece_model()).collect())

    assert [
        (row.n_docs, row.total_docs) for row in collect_token_counts("documents")
    ] == [(2, 7)] * 3 + [(1, 7)]
    assert collect_token_counts("nothing") == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_schema(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = queries.read_corpus_table(spark, folder)
    result_df = stage(spark, docs_df, folder)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs_df.dtypes
    expected = [
        number
        for number in range(7)
        if number not in ROWS_DROPPED_BY_STAGE.get(name, [])
    ]
    assert sorted(row.number for row in result_df.collect()) == expected
    assert (
        stage(
            spark, queries.read_corpus_table(spark, folder, "nothing"), folder
        ).collect()
        == []
    )
