"""Test that sequence packing preserves all tokens in order and chooses minimum-cost cuts."""

import zlib
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.packing import (
    Packing,
    find_optimal_cuts,
    pack_documents,
    explode_pieces,
)
from tallymill.llm.queries import BYTE_TOKENIZER
from tallymill.llm.tokenization import resolve_tokenizer_path
from tallymill.session import overridden
from tests.llm.support import (
    sort_by_id,
    get_reference_token_ids,
    make_edge_case_documents,
    prose,
    table,
)
from tests.support import assert_rows, rows


def run_packing(spark, docs, **options):
    return pack_documents(
        table(spark, docs), resolve_tokenizer_path(BYTE_TOKENIZER), Packing(**options)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=10)
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps):
    positions = np.cumsum([0, *(step for step, _ in steps)]).tolist()
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        paddings = [10 - (stop - start) for start, stop in pairwise(cuts)]
        return (
            sum(paddings) + sum(map(penalties.get, cuts))
            if min(paddings) >= 0
            else np.inf
        )

    interior_cuts = (
        cuts for n in range(len(steps)) for cuts in combinations(positions[1:-1], n)
    )
    optimal_cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (optimal_cuts[0], optimal_cuts[-1]) == (0, positions[-1])
    assert compute_cost(optimal_cuts) == min(
        compute_cost([0, *cuts, positions[-1]]) for cuts in interior_cuts
    )


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_sequences_contain_every_token_once_in_order(spark, docs):
    reconstructed = []
    for _, length, data, pieces in rows(
        run_packing(spark, docs, length=48, pad_id=9, docs_per_shard=4)
    ):
        ids, next_offset = np.frombuffer(data, "<u4").tolist(), 0
        assert ids[length:] == ([] if length.bit_count() == 1 else [9] * (48 - length))
        for doc_id, start, size, doc_tokens, offset in pieces:
            if start == 0:
                reconstructed.append((doc_id, doc_tokens, []))
            assert (offset, start) == (next_offset, len(reconstructed[-1][2]))
            reconstructed[-1][2].extend(ids[offset : offset + size])
            next_offset += size
        assert next_offset == length <= 48
    expected = [
        (i, [*get_reference_token_ids(BYTE_TOKENIZER, text), 0])
        for i, text in sort_by_id(docs)
    ]
    assert reconstructed == [(doc_id, len(ids), ids) for doc_id, ids in expected]


@pytest.mark.parametrize("penalty, lengths", [(1, [7, 3, 4, 7]), (20, [7, 7, 7])])
def test_splits_at_sentence_boundary_only_when_it_reduces_cost(spark, penalty, lengths):
    docs = [(doc_id, "One two. Three four.") for doc_id in range(3)]
    pieces_df = explode_pieces(
        run_packing(spark, docs, length=11, sentence_cut_penalty=penalty)
    )
    assert [
        length for *_, length in rows(pieces_df, "doc_id", "start", "length")
    ] == lengths


def test_packing_is_independent_of_row_order_and_batch_size(spark):
    rng = Random(5)
    docs = [(number * number, prose(rng, 20)) for number in range(700)]
    expected = rows(run_packing(spark, docs, length=128, docs_per_shard=300))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_rows(
            run_packing(spark, docs[::-1], length=128, docs_per_shard=300), expected
        )


def test_packs_sample_documents_with_low_padding_overhead(spark, sample_dir):
    docs = rows(queries.load_table(spark, sample_dir, "documents"), "doc_id", "text")
    tokens_by_doc = {
        i: np.array([*get_reference_token_ids(BYTE_TOKENIZER, text), 0], "<u4")
        for i, text in docs
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.95 * 1024 * len({piece.sequence_id for piece in pieces})
