"""Tokenize batches of texts into words and shingles, represented as arrays of 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from netledger.llm.batches import concat_ranges

# Lookup tables of the UTF-8 bytes that belong to words: all but ASCII whitespace, or all but ASCII non-alphanumerics.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator (Steele et al. 2014).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class Shingles(NamedTuple):
    """The shingle ``hashes`` of a batch, concatenated in text order, and the shingle ``counts`` per text."""

    hashes: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def starts(self) -> np.ndarray:
        """Return each text's start offset in ``hashes``."""
        return np.cumsum(self.counts) - self.counts

    def locate(self, indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat shingle indexes to row indexes and positions within each text."""
        rows = np.searchsorted(np.cumsum(self.counts), indexes, "right")
        return rows, indexes - self.starts()[rows]

    def distinct(self) -> "Shingles":
        """Return each text's shingles, sorted and deduplicated."""
        hashes, starts = self.hashes.copy(), self.starts()
        for start, count in zip(starts.tolist(), self.counts.tolist()):
            hashes[start : start + count].sort()
        duplicates = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, starts)
        duplicate_counts = np.bincount(
            self.locate(duplicates)[0], minlength=len(self.counts)
        )
        return Shingles(np.delete(hashes, duplicates), self.counts - duplicate_counts)


class TokenizedBatch:
    """A batch of texts split into words, with ASCII letters lowercased. A null text has no words.

    Words are indexed across the batch: text ``i`` has ``counts[i]`` words, starting at ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self._data = b" ".join([b"", *encoded, b" " * 8]).lower()
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        is_word_byte = np.frombuffer(self._data.translate(word_bytes), bool)
        word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = word_bounds[::2]
        self._ends = word_bounds[1::2]
        text_bounds = np.searchsorted(word_bounds, self._text_starts) // 2
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``stem_bytes`` bytes if given."""
        lengths = np.minimum(self._ends - self._starts, stem_bytes or len(self._data))
        uint64_windows = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending]
                ^ (uint64_windows[self._starts[pending] + offset] & mask)
            )
            pending = np.flatnonzero(lengths > offset + 8)
        for word_index, start in zip(pending.tolist(), self._starts[pending].tolist()):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + lengths[word_index]]
            )
        return hashes

    def shingles(self, width: int, keep_short: bool = False) -> Shingles:
        """Return all ``width``-word shingles in order. With ``keep_short``, a shorter non-empty text yields one."""
        counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, keep_short)
        )
        pad_positions = np.repeat(self.firsts + self.counts, width - 1)
        padded_hashes = np.insert(self.hashes(), pad_positions, 0)
        window_hashes = np.zeros(max(len(padded_hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded_hashes[offset : offset + len(window_hashes)]
        starts = self.firsts + (width - 1) * np.arange(len(counts))
        return Shingles(mix64(window_hashes[concat_ranges(starts, counts)]), counts)

    def strings(self, word_indexes: np.ndarray) -> pa.Array:
        """Return the words at the given indexes as strings."""
        lengths = self._ends[word_indexes] - self._starts[word_indexes]
        utf8_bytes = np.frombuffer(self._data, np.uint8)[
            concat_ranges(self._starts[word_indexes], lengths)
        ]
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(word_indexes), pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
        )

    def spans(
        self, rows: np.ndarray, positions: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given shingles within their texts."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) >> 6 == 0b10
        )

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        first = self.firsts[rows] + positions
        origin = to_code_points(self._text_starts[rows])
        return (
            to_code_points(self._starts[first]) - origin,
            to_code_points(self._ends[first + width - 1]) - origin,
        )
