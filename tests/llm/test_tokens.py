"""Test encoding against SentencePiece, decoding by round trip, and token counts by brute force."""

import math
import random
import struct
import weakref
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scene_ledger.llm import queries, sentence_pieces
from scene_ledger.llm.piece_model import PieceModel
from scene_ledger.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from scene_ledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import index_by_doc_id, make_documents_df, generate_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "\n\t\r",
    "<s>x</s><unk><0x41>",
    "🙂漢\x00",
    " " * 37 + "x",
    "a▁b",
]


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(queries.default_piece_model().removeprefix("file://")).read_bytes()


@pytest.fixture(scope="module")
def codec(model_file) -> SentencePieceCodec:
    return SentencePieceCodec(model_file)


@pytest.fixture(scope="module")
def original(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_file)


def build_unigram_model_file(extra_pieces: list[str]) -> bytes:
    """Build a serialized unigram model with byte fallback and the default whitespace rules."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(0)
    texts = ["▁", "a", "b", "c", "▁a", "ab", "bc", "▁abc", *extra_pieces]
    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    pieces += [encode_piece(text, -rng.uniform(1, 6), 1) for text in texts]
    return b"".join(pieces) + encode_field(2, b"\x98\x02\x01") + encode_field(3, b"")


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text(" ab\n▁é", max_size=60), min_size=1, max_size=5)
)
def test_codec_matches_sentencepiece_without_verification(codec, original, texts):
    ids, _ = codec.encode(pa.array(texts), verify=False)
    assert ids.to_pylist() == [original.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("extra_pieces", [[], ["c▁a"]])
def test_codec_reproduces_unigram_scores_and_whitespace_rules(extra_pieces):
    model_bytes = build_unigram_model_file(extra_pieces)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbcc  é", k=size)) for size in range(80)] + [
        "<s>",
        "  ",
    ]
    unigram = SentencePieceCodec(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    ids, _ = unigram.encode(pa.array(texts), verify=False)
    assert ids.to_pylist() == reference.encode(texts)
    assert unigram.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]
    assert all(unigram.encode(pa.array(texts), verify=True)[1].to_pylist())


def test_verification_flags_and_corrects_mismatches():
    model_bytes = build_unigram_model_file([])
    texts = ["ab", "", "a <0x41> c", "bc"]
    ids, parity = SentencePieceCodec(model_bytes).encode(pa.array(texts), verify=True)
    assert parity.to_pylist() == [True, True, False, True]
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_bytes).encode(
        texts
    )


def test_rejects_invalid_model_files(model_file):
    for content in (b"", b"plain text", model_file[:1001]):
        with pytest.raises(ValueError):
            PieceModel.parse(content)


def test_edge_case_and_long_texts_round_trip(spark, original):
    texts = [None, generate_text(0, 200_000), "x" * 100_000, *EDGE_CASE_TEXTS]
    model = queries.default_piece_model()
    encoded = encode_pieces(make_documents_df(spark, list(enumerate(texts))), model)
    for row in decode_pieces(encoded, model).collect():
        text = row.text or ""
        assert row.token_ids == original.encode(text)
        assert row.decoded_text == text.replace("▁", " ")
        assert row.n_tokens == len(row.token_ids)
        assert (row.parity, row.round_trip) == (True, "▁" not in text)


def test_memory_is_released_after_each_batch_and_after_codec_is_freed(
    spark, monkeypatch
):
    def track_codec(codec: SentencePieceCodec, texts: pa.Array) -> pa.Array:
        codecs.add(codec)
        return texts

    codecs = weakref.WeakSet()
    live_codec_counts = []
    batches = [pa.array(["a"]), pa.array(["b"])]
    monkeypatch.setattr(
        sentence_pieces,
        "release_freed_memory",
        lambda: live_codec_counts.append(len(codecs)),
    )
    model = queries.default_piece_model()
    udf_func = sentence_pieces._make_codec_udf(
        spark.range(0), model, track_codec, "string"
    ).func
    assert list(udf_func(iter(batches))) == batches
    assert live_codec_counts == [1, 1, 0]


def test_decoding_skips_nulls_and_special_tokens(spark, original):
    ids = [original.bos_id(), None, *original.encode("two words"), original.eos_id()]
    df = spark.createDataFrame([(ids,), (None,)], "token_ids array<int>")
    decoded = decode_pieces(df, queries.default_piece_model())
    assert [row.decoded_text for row in decoded.collect()] == ["two words", ""]


def test_encoding_and_token_count_queries_match_sentencepiece(spark, samples, original):
    folder = str(samples / "sf0.01")
    docs_by_id = index_by_doc_id(queries.read_corpus_table(spark, folder))
    encoded = queries.sentencepiece_encoding(spark, folder).collect()
    assert len(encoded) == len(docs_by_id) and all(
        row.parity and row.round_trip for row in encoded
    )
    assert all(
        row.token_ids == original.encode(docs_by_id[row.doc_id].text) for row in encoded
    )
    lengths = [row.n_tokens for row in encoded]
    histogram = queries.token_counts(spark, folder)
    assert dict(histogram.select("n_tokens", "truncated_tokens").collect()) == {
        limit: sum(min(length, limit) for length in lengths) for limit in lengths
    }


def test_histogram_totals_and_quantiles_match_brute_force(spark):
    rng = random.Random(0)
    lengths = sorted(
        [0, 0, 7, 7, 4095, 4096, 10**9, *(rng.randrange(20_000) for _ in range(193))]
    )
    rows = [(length or None,) for length in lengths]
    histogram = length_histogram(spark.createDataFrame(rows, "n_tokens long"))
    for row in histogram.collect():
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert row[1:4] == (
            lengths.count(row.n_tokens),
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert (row.total_docs, row.total_tokens) == (200, sum(lengths))

    limits = [0, 1, 7, 4096, 5000, 2 * 10**9]
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    assert sorted(truncated_totals(histogram, limits).collect()) == [
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in limits
    ]
    assert sorted(length_quantiles(histogram, quantiles).collect()) == [
        (quantile, lengths[max(math.ceil(quantile * 200) - 1, 0)])
        for quantile in quantiles
    ]
