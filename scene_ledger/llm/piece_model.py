"""Parse a SentencePiece model file and convert it for the `tokenizers` library."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Protobuf field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _SIZED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a unigram or BPE model with word-prefix markers; raise `ValueError` otherwise."""
        model = _fields(model_bytes)
        trainer_spec, normalizer_spec = (
            _last(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            Piece(
                entry.get(_TEXT, b"").decode(),
                *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
                entry.get(_KIND, _NORMAL),
            )
            for entry in map(_last, model[_PIECES])
        ]
        if not any(piece.kind == _UNKNOWN for piece in pieces):
            raise ValueError(
                "not a SentencePiece model: it has no piece for unknown text"
            )
        if trainer_spec.get(_ALGORITHM, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _MARK_SPACES, True
        ):
            raise ValueError(
                "only models that put a marker before each word are supported"
            )
        return cls(
            pieces,
            is_unigram=trainer_spec.get(_ALGORITHM, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for text that already has `normalizer` and the dummy prefix applied."""
        unk_id = [piece.kind for piece in self.pieces].index(_UNKNOWN)
        # Input spaces become markers, so a leading space stops special pieces from matching text.
        tokens = [
            f" {piece.text}" if piece.kind in (_UNKNOWN, _CONTROL) else piece.text
            for piece in self.pieces
        ]
        if self.is_unigram:
            vocab = [(token, piece.score) for token, piece in zip(tokens, self.pieces)]
            model = models.Unigram(vocab, unk_id, self.byte_fallback)
        else:
            model = models.BPE(
                {token: token_id for token_id, token in enumerate(tokens)},
                self._merges(),
                unk_token=tokens[unk_id],
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        return tokenizer

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the character map and whitespace normalizer, or return None if neither applies."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def spans_words(self) -> bool:
        """Return whether any piece crosses a word boundary."""
        inner_marker = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
        return any(inner_marker.search(piece.text) for piece in self.pieces)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {_UNKNOWN: self.unknown_surface, _CONTROL: b""}
        return [
            (
                bytes([int(text[1:-1], 16)])
                if kind == _BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merges of two pieces into a third, sorted by descending score.

        SentencePiece breaks ties by merging the leftmost pair, which keeps extending the left
        piece, so longer left pieces sort first.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == _NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(merges, key=lambda pair: (-scores["".join(pair)], -len(pair[0])))


def disable_normalizer(model_bytes: bytes) -> bytes:
    """Return the serialized model with normalization disabled, for already normalized text.

    Appending the overrides is enough, because later protobuf fields replace earlier ones.
    """
    overrides = (
        _CHARACTER_MAP << 3 | _SIZED,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
    )
    return model_bytes + bytes([_NORMALIZER << 3 | _SIZED, len(overrides), *overrides])


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        wire_type = tag & 7
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = _FIXED_BYTES.get(wire_type)
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _SIZED
                else (fixed_size, offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError(
                    "not a SentencePiece model: a field is malformed or cut off"
                )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _last(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("not a SentencePiece model: a number is cut off")
