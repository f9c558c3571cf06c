"""SentencePiece encoding and decoding using the `tokenizers` library, without a shuffle.

In most models no piece crosses a word boundary, so a text's token ids are the concatenation of its
words' ids. Each distinct word in a batch is then encoded once, using multiple threads. This also
makes it cheap to verify every result against the `sentencepiece` library instead of sampling.
"""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scene_ledger.llm.batches import release_freed_memory, iter_slices
from scene_ledger.llm.documents import text_or_empty, with_struct_fields
from scene_ledger.llm.piece_model import SPACE_MARKER, PieceModel, disable_normalizer

MAX_MODEL_BYTES = 64 << 20

_BATCH_BYTES = 8 << 20
_WORD_CHUNK_BYTES = 256 << 10
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode_pieces(
    docs: DataFrame, model_path: str, verify: bool = True, threads: int = 2
) -> DataFrame:
    """Tokenize each text and add `token_ids` and `n_tokens`, without BOS or EOS tokens.

    With `verify`, also add `parity`, whether the `sentencepiece` library produces the same ids (its
    ids are used on a mismatch), and `round_trip`, whether they decode to the exact input. The round
    trip fails if normalization changes the text or it contains U+2581, which is read as a space.
    `threads` takes effect only the first time a Python worker encodes.

    Each row is encoded independently, regardless of its id. Null or empty text has no tokens.
    Special token strings such as `<s>` are treated as ordinary text.
    """
    return_type = "token_ids array<int>, n_tokens long"
    if verify:
        return_type += ", parity boolean, round_trip boolean"

    def encode_batch(codec: SentencePieceCodec, texts: pa.Array) -> pa.Array:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        ids, parity = codec.encode(texts, verify)
        fields = {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
        if verify:
            release_freed_memory()
            fields |= {
                "parity": parity,
                "round_trip": pc.equal(codec.decode(ids), texts),
            }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    valid_text = F.make_valid_utf8(text_or_empty())
    return with_struct_fields(
        docs, _make_codec_udf(docs, model_path, encode_batch, return_type)(valid_text)
    )


def decode_pieces(rows: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids` into a new `decoded_text` column.

    A null array decodes to an empty string. Null ids and BOS/EOS tokens are skipped. Invalid UTF-8
    bytes become U+FFFD, and an out-of-vocabulary id raises an error.
    """
    decode_udf = _make_codec_udf(rows, model_path, SentencePieceCodec.decode, "string")
    return rows.withColumn(
        "decoded_text", decode_udf(F.coalesce("token_ids", F.array()))
    )


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays that contain no nulls."""

    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._tokenizer = model.tokenizer()
        self._normalizer = model.normalizer()
        self._original = SentencePieceProcessor(model_proto=content)
        self._original_for_words = SentencePieceProcessor(
            model_proto=disable_normalizer(content)
        )
        self._prefix = " " if model.dummy_prefix else ""
        self._by_word = not model.spans_words()
        self._surfaces = pa.array(model.surfaces(), pa.binary())

    def encode(self, texts: pa.Array, verify: bool) -> tuple[pa.ListArray, pa.Array]:
        """Return each text's token ids and a parity flag, false if verification finds a mismatch."""
        # Each step uses several times the input size, so release memory in between to limit the peak.
        words, text_offsets, parity = self._normal_words(texts, verify)
        release_freed_memory()
        words = words.dictionary_encode()
        release_freed_memory()
        encoded_chunks = [
            self._encode_words(chunk.to_pylist(), verify)
            for chunk in iter_slices(words.dictionary, _WORD_CHUNK_BYTES)
        ]
        release_freed_memory()
        ids_by_word = pa.chunked_array(
            [ids for ids, _ in encoded_chunks], _TOKEN_IDS_TYPE
        ).combine_chunks()
        ids = ids_by_word.take(words.indices)
        is_mismatch = np.concatenate(
            [np.zeros(0, bool), *(flags for _, flags in encoded_chunks)]
        )
        mismatch_indices = np.flatnonzero(is_mismatch[words.indices.to_numpy()])
        parity[text_offsets.searchsorted(mismatch_indices, "right") - 1] = False
        return pa.ListArray.from_arrays(
            ids.offsets.take(text_offsets), ids.values
        ), pa.array(parity)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids.flatten()).fill_null(b"")
        )
        byte_strings = pc.binary_join(surfaces, b"").to_pylist()
        texts = [
            raw.decode(errors="replace").removeprefix(self._prefix)
            for raw in byte_strings
        ]
        return pa.array(texts, pa.string())

    def _normal_words(self, texts: pa.Array, verify: bool) -> tuple:
        """Normalize and split texts, returning words, offsets and per-text normalization parity."""
        raw = texts.to_pylist()
        normalized = [self._normalized(text) for text in raw]
        parity = np.ones(len(raw), bool)
        if verify and self._normalizer:
            expected = [
                self._original.normalize(text).replace(SPACE_MARKER, " ")
                for text in raw
            ]
            parity, normalized = (
                np.array([a == b for a, b in zip(normalized, expected)]),
                expected,
            )
        return *self._words(normalized), parity

    def _normalized(self, text: str) -> str:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return text and self._prefix + text.replace(SPACE_MARKER, " ")

    def _words(self, texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return a flat array of words, including leading spaces, and each text's offsets in it."""
        byte_strings = [text.encode() for text in texts]
        joined = b"".join(byte_strings)
        text_offsets = np.cumsum([0, *map(len, byte_strings)])
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._by_word:
            is_space = np.frombuffer(joined, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, joined))
        )
        return words, word_offsets.searchsorted(text_offsets)

    def _encode_words(
        self, words: list[str], verify: bool
    ) -> tuple[pa.ListArray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        actual = [encoding.ids for encoding in encodings]
        expected = (
            self._original_for_words.encode(words, num_threads=1) if verify else actual
        )
        return pa.array(expected, _TOKEN_IDS_TYPE), np.array(
            [a != b for a, b in zip(actual, expected)]
        )


def _make_codec_udf(
    rows: DataFrame,
    model_path: str,
    batch_fn: Callable[[SentencePieceCodec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    """Return an Arrow UDF that builds the codec once per task from a Spark-readable model file."""
    spark = rows.sparkSession
    files = spark.read.format("binaryFile").load(model_path)
    model_rows = (
        files.filter(F.col("length") <= MAX_MODEL_BYTES).select("content").take(2)
    )
    if len(model_rows) != 1:
        raise ValueError(
            f"{model_path} is not one file of 1 to {MAX_MODEL_BYTES} bytes"
        )
    PieceModel.parse(bytes(model_rows[0].content))
    model_broadcast = spark.sparkContext.broadcast(bytes(model_rows[0].content))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for batch in batches:
            codec = codec or SentencePieceCodec(model_broadcast.value)
            for chunk in iter_slices(batch, _BATCH_BYTES):
                yield from iter_slices(batch_fn(codec, chunk))
                release_freed_memory()
        codec = batch = chunk = None
        release_freed_memory()

    return F.arrow_udf(apply, return_type)
