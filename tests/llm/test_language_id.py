"""Tests for language identification: held-out accuracy, n-gram backoff and training sample size."""

import re
import zlib
from statistics import mean

import pytest

from scene_ledger.llm import queries
from scene_ledger.llm.language_id import identify_languages, train_language_id_model
from tests.llm.corpus import index_by_doc_id, make_documents_df, generate_text

LABELLED_SAMPLES = [
    ("en", "The weather is nice, and the children are playing in the garden."),
    ("de", "Das Wetter ist schön, und die Kinder spielen in dem Garten."),
    ("ru", "Погода хорошая, и дети играют в саду."),
    (None, "unlabelled words"),
    ("fr", None),
    ("fr", "12345"),
]


def make_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lang string, text string")


def predict_expected_language(text: str, model: dict) -> tuple[str, float]:
    languages = sorted({lang for lang, _, _ in model})

    def get_known_features(word: str) -> list[tuple]:
        for size in (0, 5, 4, 3, 2, 1):
            ngrams = [
                f" {word} "[start : start + size]
                for start in range(len(word) + 3 - size)
            ]
            features = [(size, ngram) for ngram in (ngrams if size else [word])]
            known = [
                feature
                for feature in features
                if any((lang, *feature) in model for lang in languages)
            ]
            if known:
                return known

    word_features = [
        get_known_features(word) for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    likelihoods = {
        lang: 10
        ** mean(
            mean(model.get((lang, *feature), -7) for feature in features)
            for features in word_features
        )
        for lang in languages
    }
    best_lang = max(languages, key=likelihoods.get)
    return best_lang, pytest.approx(
        likelihoods[best_lang] / sum(likelihoods.values()), rel=1e-5
    )


def test_scores_match_reference_word_to_ngram_backoff(spark):
    model_df = train_language_id_model(make_labelled_df(spark, LABELLED_SAMPLES))
    log_freqs = {row[:3]: row.log_frequency for row in model_df.collect()}
    assert 10 ** log_freqs["en", 0, "the"] == pytest.approx(3 / 12)
    assert {lang for lang, _, _ in log_freqs} == {"en", "de", "ru"}
    texts = [
        "THE garden",
        "Kindergarten",
        "играет",
        "in",
        "漢字",
        "und the, и x",
        generate_text(0, 3000),
    ]
    docs_df = make_documents_df(spark, list(enumerate([*texts, None, "", "12 ?!"])))
    actual = [
        row[2:]
        for row in identify_languages(docs_df, model_df).orderBy("doc_id").collect()
    ]
    assert actual == [
        *(predict_expected_language(text, log_freqs) for text in texts),
        *[("und", 0.0)] * 3,
    ]
    assert [lang for lang, _ in actual[:3]] == ["en", "de", "ru"]


def test_tokenization_keeps_combining_marks_in_words(spark):
    acute = "\N{COMBINING ACUTE ACCENT}"
    model_df = train_language_id_model(
        make_labelled_df(spark, [("hi", "हिन्दी, भाषा"), ("fr", f"e{acute}te{acute}")])
    )
    words = {row.feature for row in model_df.filter("gram_size = 0").collect()}
    assert words == {"हिन्दी", "भाषा", f"e{acute}te{acute}"}
    docs_df = make_documents_df(spark, [(1, "भाषा"), (2, f"{acute} 1{acute}")])
    actual = index_by_doc_id(identify_languages(docs_df, model_df))
    assert (actual[1].lang_pred, actual[2].lang_pred) == ("hi", "und")


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [("big", generate_text(seed, 10)) for seed in range(500)] + [
        ("long", generate_text(0, 2000))
    ]
    model_df = train_language_id_model(
        make_labelled_df(spark, rows), max_training_chars=2000
    )
    vocab_sizes = dict(
        model_df.filter("gram_size = 0").groupBy("lang").count().collect()
    )
    assert 50 < vocab_sizes["big"] < 200 and vocab_sizes["long"] > 1000


def test_predicts_undetermined_without_training_data(spark):
    model_df = train_language_id_model(make_labelled_df(spark, []))
    result_df = identify_languages(make_documents_df(spark, [(1, "text")]), model_df)
    assert result_df.first()[2:] == ("und", 0.0)


def test_held_out_accuracy_exceeds_threshold(spark, samples):
    folder = str(samples / "sf0.01")
    ground_truth = index_by_doc_id(queries.read_corpus_table(spark, folder))
    actual = queries.language_id(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in actual
    )
    assert len(actual) == len(ground_truth) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert (
        mean(
            row.lang_pred == ground_truth[row.doc_id].lang
            for row in actual
            if row.held_out
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "some words", "xx" if zlib.crc32(b"%d" % n) % 4 == 2 else "en")
        for n in range(40)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert {row[2:] for row in queries.language_id(spark, str(tmp_path)).collect()} == {
        ("en", 1.0)
    }
