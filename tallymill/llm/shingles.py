"""Vectorized hashing of words and word shingles for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.tasks import lengths_to_offsets, text_bytes

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str) -> Column:
    """Return a column expression that extracts the array of words from a text."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class WordBatch(NamedTuple):
    """The words of a batch of texts, stored as flat arrays."""

    folded: bytes  # Lowercased texts with every separator replaced by a space.
    starts: np.ndarray  # Start offset of each word in ``folded``.
    ends: np.ndarray
    hashes: np.ndarray
    offsets: (
        np.ndarray
    )  # Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``.

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def shingles(
        self, width: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word position and hash of every ``width``-word shingle within a text.

        With ``short_texts``, a text with fewer than ``width`` words yields one shingle of all its
        words. Its hash is the same as if ``width`` were equal to that text's word count.
        """
        n_words = len(self.hashes)
        lengths = np.diff(self.offsets)
        remaining_words = np.repeat(self.offsets[1:], lengths) - np.arange(n_words)
        padded_hashes = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        shingle_hashes = np.zeros(n_words, np.uint64)
        for step in reversed(range(width)):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes += padded_hashes[step : step + n_words] * (
                remaining_words > step
            )
        is_shingle_start = remaining_words >= width
        if short_texts:
            is_shingle_start[self.offsets[:-1][lengths > 0]] = True
        return np.flatnonzero(is_shingle_start), mix64(shingle_hashes[is_shingle_start])


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words and hash each word. Null texts yield no words."""
    data, offsets = text_bytes(texts)
    normalized = (
        np.insert(data, offsets[1:], _SPACE).tobytes().translate(_NORMALIZATION_TABLE)
        + b" " * 8
    )
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return WordBatch(
        normalized, starts, ends, _hash_spans(normalized, starts, ends), word_offsets
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Requires 7 bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = np.arange(chunk_offsets[-1]) - np.repeat(
        chunk_offsets[:-1], chunk_counts
    )
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * chunk_indices
    excess_bytes = np.maximum(chunk_starts + 8 - np.repeat(ends, chunk_counts), 0)
    chunk_hashes = mix64(
        mix64(uint64_view[chunk_starts] << (8 * excess_bytes).view(np.uint64))
        + chunk_indices.view(np.uint64)
    )
    return np.diff(np.cumsum(chunk_hashes)[chunk_offsets[1:] - 1], prepend=np.uint64(0))
