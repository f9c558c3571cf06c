"""Vectorized 64-bit hashing of text spans, deterministic across machines."""

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# The multipliers of the SplitMix64 finalizer.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_SPACE = ord(" ")


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that decorrelates their bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span in constant time."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def running_sums(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the prefix sums that `hashes` needs from an array of unsigned symbols."""
        if len(symbols) >= len(self._powers):
            capacity = len(symbols) * 5 // 4 + 1
            self._powers = np.full(capacity, GOLDEN_RATIO_64).cumprod()
            self._inverses = np.full(capacity, _GOLDEN_RATIO_MOD_INVERSE).cumprod()
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        (symbols * self._powers[: len(symbols)]).cumsum(out=prefix_sums[1:])
        return prefix_sums

    def hashes(
        self, prefix_sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of each span. End offsets are exclusive."""
        return mix((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])

    def grams(self, text: bytes, offsets: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return the hash of every n-gram, given the byte offsets of the token boundaries."""
        prefix_sums = self.running_sums(
            np.frombuffer(text, np.uint8)[offsets[0] : offsets[-1]]
        )
        relative_offsets = offsets - offsets[0]
        return self.hashes(
            prefix_sums, relative_offsets[:-ngram_size], relative_offsets[ngram_size:]
        )


def tokenize_words(text: bytes) -> tuple[bytes, np.ndarray]:
    """Split on ASCII whitespace and return the space-terminated words and their boundary offsets."""
    normalized = b" ".join([*text.split(), b""])
    return normalized, np.flatnonzero(
        np.frombuffer(b" " + normalized, np.uint8) == _SPACE
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    return np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())
