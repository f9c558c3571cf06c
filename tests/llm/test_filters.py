"""Tests for the URL and quality filters, using edge cases and reference SQL."""

import random

import duckdb
import pytest

from scene_ledger.llm import queries, reference_sql, url_filter
from scene_ledger.llm.quality_rules import drop_low_quality, judge_quality
from scene_ledger.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.corpus import index_by_doc_id, generate_text

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/1",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ),
    *(
        "http://example.net:80/en/",
        "http://x.org/a.net/",
        "http://É.org/fr/#x",
        "a?u=b://c.net/\n",
    ),
    *(
        "https://casino.example.org/fr/1",
        "https://CASINO.org/",
        "https://casinos.org/?ads",
    ),
]
REFERENCE_SQL_CASES = [
    (queries.url_filter, reference_sql.URL_VERDICTS, "pages"),
    (queries.quality_rules, reference_sql.QUALITY_VERDICTS, "documents"),
]


def make_pages_df(spark, urls: list):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_source_documents_df(spark, rows: list[tuple]):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, source string, text string"
    )


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    rng = random.Random(0)
    lines = [generate_text(seed, seed) for seed in range(40)] + [
        "Page 1",
        "PAGE\t2\r",
        " ",
        "<é> ###\x0b",
    ]
    texts = ["\n".join(rng.choices(lines, k=i % 9)) for i in range(60)]
    texts += [None, "a " * 60, generate_text(0, 50_000)]
    rows = [(rng.choice(["a", "b", None]), text) for text in texts]
    make_source_documents_df(spark, rows).write.parquet(
        str(folder / "documents.parquet")
    )
    make_pages_df(spark, EDGE_CASE_URLS).write.parquet(str(folder / "pages.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "query, sql, table", REFERENCE_SQL_CASES, ids=["urls", "quality"]
)
def test_query_matches_reference_sql(spark, samples, odd_folder, query, sql, table):
    for folder in (str(samples / "sf0.01"), odd_folder):
        with duckdb.connect() as connection:
            connection.register(
                table, queries.read_corpus_table(spark, folder, table).toArrow()
            )
            expected, result_df = connection.sql(sql), query(spark, folder)
            assert result_df.columns == expected.columns
            assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_patterns_match_with_or_without_indexable_token(spark):
    rules = [
        ("pattern", "block", "bet"),
        ("pattern", "block", "/img/*.gif^"),
        ("pattern", "allow", "^alphabet^"),
        ("pattern", "block", "(a+b)\\"),
        ("pattern", "block", "z*z*z*z*z*z*q"),
        ("site", "block", "Tie.org"),
        ("site", "allow", "tie.org"),
        *[
            ("pattern", "block", None),
            ("pattern", "block", ""),
            ("other", "block", "org"),
        ],
        ("pattern", None, "org"),
    ]
    cases = {
        "http://sportsBETting.org": ("bet", "block"),
        "http://alphabet.org/bet": ("^alphabet^", "allow"),
        "http://a.org/img/2/x.GIF?1": ("/img/*.gif^", "block"),
        "http://a.org/img/x.gift": (None, "unknown"),
        "http://a.org/(a+b)\\": ("(a+b)\\", "block"),
        "http://www.tie.org": ("tie.org", "allow"),
        "http://tie.organic/": (None, "unknown"),
        "http://a.org/" + "z" * 100_000: (None, "unknown"),
    }
    rules = spark.createDataFrame(rules, RULE_SCHEMA)
    result_df = filter_urls(make_pages_df(spark, list(cases)), rules, "unknown")
    assert {row.url: (row.rule, row.verdict) for row in result_df.collect()} == cases


def test_rules_are_indexed_by_rarest_token(spark, monkeypatch):
    checkpointed_dfs = []
    monkeypatch.setattr(
        url_filter, "checkpoint", lambda df: checkpointed_dfs.append(df) or df
    )
    rules_df = spark.createDataFrame(
        [("site", "block", "shop.example.com/en/")], RULE_SCHEMA
    )
    filter_urls(
        make_pages_df(spark, ["x://example.com/en/"] * 3 + ["x://shop.example.com/"]),
        rules_df,
    )
    assert [row.token for row in checkpointed_dfs[0].collect()] == ["shop"]


def test_strips_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    footer = generate_text(1000, 60)
    duplicate_text = generate_text(2000, 60)
    rows = [("a", f"Page {n}\n{generate_text(n, 60)}\n\n{footer}") for n in range(4)]
    rows += [
        ("a", f"{generate_text(9, 10)}\n{footer.replace('a', 'A')}"),
        ("b", footer),
    ]
    rows += [("b", duplicate_text)] * 9
    actual = index_by_doc_id(judge_quality(make_source_documents_df(spark, rows)))
    assert [actual[n].clean_text for n in range(4)] == [
        f"{generate_text(n, 60)}\n" for n in range(4)
    ]
    assert [doc_id for doc_id, row in actual.items() if not row.kept] == [4]
    assert not actual[4].base_failed
    assert all(actual[n].clean_text == actual[n].text for n in range(5, len(rows)))


def test_drop_low_quality_evaluates_udf_once(spark, capsys):
    filtered_df = drop_low_quality(
        make_source_documents_df(
            spark, [("a", generate_text(0, 60)), ("a", "too short"), ("a", None)]
        )
    )
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert filtered_df.collect() == [(0, "a", generate_text(0, 60))]
