"""BPE token counting without materializing token ids."""

import functools
import heapq
import json
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tasks import rebatch_by_text_size, lengths_to_offsets
from tallymill.llm.tokenization import (
    TOKENIZER_BATCH_BYTES,
    SegmentCache,
    load_tokenizer,
    get_preprocessing_steps,
    broadcast_tokenizer,
    supports_segmentation,
)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` per row, in one pass without a shuffle.

    The tokenizer must be a byte-level BPE in the ``tokenizers`` JSON format. Counts match that
    library with ``add_special_tokens=False``; a special token within a text counts as one token.

    Null and empty texts have zero bytes and zero tokens. Texts are never truncated.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _require_plain_byte_bpe(json.loads(definition.value))

    def count_partition_tokens(batches):
        counter = _get_token_counter(definition.value)
        for batch in rebatch_by_text_size(batches, TOKENIZER_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "n_tokens", counter(batch["text"])
            )

    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    rows = docs.select(F.col("doc_id").cast("long"), n_bytes, "text")
    counts = rows.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def merged_length(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the symbol count after repeatedly merging the lowest-ranked adjacent pair.

    Uses a doubly linked list of symbols and a min-heap of candidate pairs, with ties broken left
    to right, so n symbols take O(n log n). Stale heap entries are skipped.
    """
    n_symbols, get_rank = len(symbols), ranks.get
    # Append an empty sentinel that never merges. At index -1 it also precedes the first symbol.
    symbols = [*symbols, ""]
    next_index = list(range(1, n_symbols + 2))
    prev_index = list(range(-1, n_symbols))
    pair_ranks = map(get_rank, zip(symbols, symbols[1:]))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapq.heapify(heap)

    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heapq.heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heapq.heappush(heap, (rank, left))
    return n_symbols - n_merges


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or not any(
            step["type"] == "ByteLevel" for step in get_preprocessing_steps(config)
        )
        or any(
            map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "token counts need a byte-level BPE that is defined by its merges alone"
        )


class _TokenCounter:
    """Counts BPE tokens, using ``tokenizers`` only for normalization and pre-tokenization."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._memo = SegmentCache(self._count_each, supports_segmentation(config))

    def __call__(self, texts: pa.Array) -> pa.Array:
        counts, offsets = self._memo(texts)
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    def _count_each(self, segments: list[str]) -> pa.Array:
        return pa.array(np.fromiter(map(self._count, segments), np.int64))

    def _count(self, segment: str) -> int:
        parts = self._added.split(segment)
        n_tokens = len(parts) - 1
        for part in filter(None, parts):
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                n_tokens += merged_length(
                    [*word[:-1], word[-1] + self._word_end], self._ranks
                )
        return n_tokens


@functools.lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> _TokenCounter:
    return _TokenCounter(definition)
