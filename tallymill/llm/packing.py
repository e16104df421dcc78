"""Order-preserving packing of documents into training sequences using minimum-cost cut points."""

import functools
import math
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.shards import DOCS_PER_SHARD, partition_into_shards
from tallymill.llm.tasks import to_list_array, rebatch_by_text_size
from tallymill.llm.tokenization import (
    TOKENIZER_BATCH_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)

_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, token_ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""
_ID_TYPE = np.dtype("<u4")

# Sentence endings mark a boundary only when followed by whitespace; hard breaks always do.
_SENTENCE_ENDINGS = (".", "!", "?", "…", '."', '!"', '?"', ".)")
_HARD_BREAKS = ("\n", "。", "！", "？")


@dataclass(frozen=True)
class Packing:
    """Sequence format and penalties for cutting within a document, measured in padding tokens."""

    length: int = 1024
    end_id: int = 0
    pad_id: int = 0
    sentence_cut_penalty: int = 16
    forced_cut_penalty: int = 128
    docs_per_shard: int = DOCS_PER_SHARD


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: Packing = Packing()
) -> DataFrame:
    """Tokenize and pack documents, returning ``sequence_id, n_tokens, token_ids, pieces`` per sequence.

    Reading sequences by ascending id yields every token once, in ``doc_id`` order; sequence ids are
    not contiguous across shards. ``token_ids`` holds little-endian 32-bit integers, padded to the
    full length unless ``n_tokens`` is a power of two. ``pieces`` maps them to their source documents.

    Cuts fall on document or sentence boundaries, and inside a sentence only if it is longer than a
    sequence. They minimise padding plus penalties exactly within each 8 MB batch of text, which
    bounds task memory at the cost of one partially filled sequence in a few thousand.

    A null or empty text produces only the end token, and a long text spans several sequences.
    Duplicate rows are all packed. Null ids sort first, equal ids are ordered by text within each
    shard, and cost ties are broken in favour of later cuts. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    tokenizer_definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_shard(batches):
        encoder = encoder_for(tokenizer_definition.value)
        num_sequences = 0
        for batch in rebatch_by_text_size(batches, TOKENIZER_BATCH_BYTES):
            first_sequence_id = (batch["shard"][0].as_py() << 32) + num_sequences
            sequences = _pack_batch(batch, encoder, config, first_sequence_id)
            num_sequences += len(sequences)
            yield sequences

    return partition_into_shards(docs, config.docs_per_shard).mapInArrow(
        pack_shard, _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per document piece.

    Returns ``sequence_id, doc_id, start, length, doc_tokens, offset, token_ids, ids_crc32``.
    ``start`` is the piece's token offset in its document; ``offset`` is its offset in the sequence.
    """
    byte_offset, byte_length = (
        (F.col(name) * _ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", F.inline("pieces"), "token_ids")
    pieces = pieces.withColumn(
        "token_ids", F.substring("token_ids", byte_offset + 1, byte_length)
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Find the minimum-cost cuts from the first position to the last, at most ``max_length`` apart.

    The token count is fixed, so minimising padding is equivalent to a cost of ``max_length`` per
    sequence. The optimal predecessor of each position is then the lowest-cost position within
    ``max_length``. A monotonic queue tracks this sliding-window minimum, so the dynamic program runs
    in linear time.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    candidates = deque([0])
    for i in range(1, len(positions)):
        window_start = positions[i] - max_length
        while positions[candidates[0]] < window_start:
            candidates.popleft()
        best = predecessors[i] = candidates[0]
        cost = costs[i] = costs[best] + max_length + penalties[i]
        while costs[candidates[-1]] >= cost:
            candidates.pop()
        candidates.append(i)

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


@functools.lru_cache(maxsize=1)
def _classify_boundary_tokens(
    encoder: Encoder,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks indexed by token id for sentence endings, hard breaks and leading whitespace."""
    token_ids = range(max(encoder.tokenizer.get_vocab().values()) + 1)
    texts = [
        *encoder.tokenizer.decode_batch([[token_id] for token_id in token_ids]),
        "",
    ]
    flags = [
        (
            text.endswith(_SENTENCE_ENDINGS),
            text.endswith(_HARD_BREAKS),
            text[:1].isspace(),
        )
        for text in texts
    ]
    return tuple(np.array(mask) for mask in zip(*flags))


def _find_candidate_cuts(
    token_ids: np.ndarray, doc_offsets: np.ndarray, encoder: Encoder, config: Packing
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    is_ending, is_break, has_space = (
        mask.take(token_ids, mode="clip") for mask in _classify_boundary_tokens(encoder)
    )
    penalties = np.full(len(token_ids) + 1, -1, np.int32)
    penalties[1:-1][
        is_break[:-1] | (is_ending[:-1] & has_space[1:])
    ] = config.sentence_cut_penalty
    penalties[doc_offsets] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    stride = math.gcd(config.length, 16)
    for oversized_index in np.flatnonzero(np.diff(boundaries) > config.length):
        start, stop = boundaries[oversized_index : oversized_index + 2]
        penalties[start + stride : stop : stride] = config.forced_cut_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pack_batch(
    batch: pa.RecordBatch, encoder: Encoder, config: Packing, first_sequence_id: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(batch["text"], config.end_id)
    candidate_cuts = _find_candidate_cuts(token_ids, doc_offsets, encoder, config)
    cuts = np.array(find_optimal_cuts(*candidate_cuts, config.length))

    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(offsets, starts, side="right") - 1
        for offsets in (doc_offsets, cuts)
    )
    pieces = pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "offset": starts - cuts[sequence_idx],
        }
    )
    sequences = np.split(token_ids, cuts[1:-1])
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(sequences)),
            "n_tokens": np.diff(cuts),
            "token_ids": pa.array(
                [_pad_tokens(tokens, config) for tokens in sequences], pa.binary()
            ),
            "pieces": to_list_array(
                pieces.to_struct_array(), np.searchsorted(piece_offsets, cuts)
            ),
        }
    )


def _pad_tokens(tokens: np.ndarray, config: Packing) -> bytes:
    pad_length = 0 if len(tokens).bit_count() == 1 else config.length - len(tokens)
    padding = config.pad_id.to_bytes(_ID_TYPE.itemsize, "little") * pad_length
    return tokens.astype(_ID_TYPE).tobytes() + padding
