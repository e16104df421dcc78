"""Batch tokenization with a cache that avoids re-tokenizing repeated words.

Most tokenizers never merge across the space before a word or the period or comma after one. For
those tokenizers, texts are split into segments at these boundaries and each worker caches the
result per segment. The output matches tokenizing the whole text, at a fraction of the cost.
"""

import functools
import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymill.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    prepare_session,
    text_bytes,
)

# Larger batches contain more repeated words, so deduplication saves more work.
TOKENIZER_BATCH_BYTES = 8 * 1024 * 1024

_MAX_DEFINITION_BYTES = 64 * 1024 * 1024
_REMEMBERED_BYTES = 40 * 1024 * 1024
_SEGMENTS_PER_CALL = 256

# Pre-tokenizer pattern used by word-level vocabularies. Its matches never contain whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Preprocessing steps that always split at segment boundaries.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)
# Preprocessing steps whose output is the same whether or not the text is segmented first.
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Last two UTF-8 bytes of each non-ASCII whitespace character in current or older Unicode versions.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}"
]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so executors do not need access to the file."""
    if os.path.getsize(path) > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer definition")
    prepare_session(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_preprocessing_steps(config: dict) -> list[dict]:
    """Return the normalizers and pre-tokenizers of a parsed definition, in order."""

    def flatten(step: dict | None) -> list[dict]:
        if step and step["type"] == "Sequence":
            children = step.get("normalizers") or step.get("pretokenizers") or []
            return [leaf for child in children for leaf in flatten(child)]
        return [step] if step else []

    return flatten(config["normalizer"]) + flatten(config["pre_tokenizer"])


def supports_segmentation(config: dict) -> bool:
    """Return whether tokenizing by segment is known to match tokenizing the whole text."""

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    steps = get_preprocessing_steps(config)
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded segments of all texts and the per-text segment offsets.

    A segment starts at a space or line feed that follows a non-whitespace character, and at a
    period or comma that follows an ASCII letter.
    """
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _WIDE_SPACE_ENDINGS)]] = False
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    segments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
    return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _release_memory() -> None:
    """Release unused memory so the Arrow and NumPy allocators do not each retain peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class SegmentCache:
    """Applies a function to text segments and memoizes the results in an LRU cache."""

    def __init__(self, compute: Callable[[list[str]], pa.Array], may_cut: bool):
        self._compute, self._may_cut = compute, may_cut
        self._segments = pa.array([], pa.large_string())
        self._values = compute([])

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return one value per segment and per-text segment offsets. Nulls are treated as empty."""
        if not self._may_cut:
            return self._compute(texts.fill_null("").to_pylist()), np.arange(
                len(texts) + 1
            )
        segments, offsets = _segments(texts)
        _release_memory()
        values = self._values_of(segments.dictionary)
        _release_memory()
        return values.take(segments.indices), offsets

    def _values_of(self, distinct_segments: pa.Array) -> pa.Array:
        batch_indices = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._segments) + np.arange(len(cache_misses))
        computed = self._compute(
            distinct_segments.take(cache_misses).to_numpy(zero_copy_only=False).tolist()
        )
        values = pa.concat_arrays([self._values, computed]).take(cache_indices)

        # Move this batch's segments to the front so the least recently used entries are evicted.
        lru_segments = pa.concat_arrays(
            [distinct_segments, self._segments.filter(batch_indices < 0)]
        )
        lru_values = pa.concat_arrays([values, self._values.filter(batch_indices < 0)])
        capacity = (
            len(lru_segments)
            * _REMEMBERED_BYTES
            // max(lru_segments.nbytes + lru_values.nbytes, 1)
        )
        self._segments, self._values = lru_segments[:capacity], lru_values[:capacity]
        return values


class Encoder:
    """Encodes texts to the same token ids as ``tokenizers`` with ``add_special_tokens=False``."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self._memo = SegmentCache(
            self._encode_each, supports_segmentation(json.loads(definition))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` appended to each text, and per-text offsets."""
        token_lists, segment_offsets = self._memo(texts)
        token_offsets = token_lists.offsets.to_numpy()[segment_offsets].astype(np.int64)
        ids = np.insert(token_lists.flatten().to_numpy(), token_offsets[1:], end_id)
        return ids, token_offsets + np.arange(len(token_offsets))

    def _encode_each(self, segments: list[str]) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        lengths = np.zeros(len(segments), np.int64)
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            chunk = segments[start : start + _SEGMENTS_PER_CALL]
            encoding = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        return to_list_array(np.concatenate(ids), lengths_to_offsets(lengths))


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, which is reused across tasks."""
    return Encoder(definition)
