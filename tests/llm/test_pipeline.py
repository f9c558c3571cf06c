"""End-to-end pipeline test on a corpus that exercises every stage."""

import corpus_pipeline
from scene_ledger.llm.queries import default_piece_model
from scene_ledger.llm.sentence_pieces import decode_pieces
from tests.llm.corpus import replace_words, generate_text


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_item = generate_text(100, 30)
    bodies = [generate_text(seed, 120) for seed in range(4)]
    # The API key is a dummy test value.
    texts = [
        bodies[0],
        "too short",
        replace_words(bodies[0], 60),
        f"{bodies[1]} {benchmark_item}",
    ]
    texts += [f"{bodies[2]} api_key: made-up-123 end", bodies[3], bodies[3]]
    texts_with_header = [f"Home | About\n{text}" for text in texts]
    rows = [
        (doc_id, text, "en", "site", len(text))
        for doc_id, text in enumerate(texts_with_header)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = decode_pieces(encoded_df, default_piece_model()).collect()
    expected = {0: bodies[0], 4: f"{bodies[2]} [SECRET] end", 5: bodies[3]}
    assert {row.doc_id: row.decoded_text for row in actual} == expected
    assert all(
        row.text == row.decoded_text and row.n_chars == len(row.text) for row in actual
    )
