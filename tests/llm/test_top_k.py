"""Test histogram-based top-k selection against a full sort of all scores."""

import math
from random import Random

import pyarrow as pa
import pytest

from tallymill.llm import queries, top_k
from tallymill.llm.top_k import MAX_SCORE, quantize, top_k_search
from tests.llm.support import table
from tests.support import assert_matches_sql, assert_rows, rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def compute_expected_top_k(query_rows, corpus, k, exclude_own_id=True):
    expected = []
    for query_id, query in query_rows:
        candidates = [
            (i, vector)
            for i, vector in corpus
            if not (exclude_own_id and i == query_id)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return expected


def test_handles_ties_duplicates_and_variable_length_vectors_across_tiles(spark):
    rng = Random(1)
    corpus = [
        (i, [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))]) for i in range(60)
    ]
    corpus += [(100 + i, [2, 2, 2]) for i in range(30)] + corpus[:3]
    query_rows = corpus[::7] + corpus[:1]
    invalid_rows = [(None, [9, 9]), (200, None), (201, [9, None])]
    input_dfs = (
        table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
        for valid_rows in (query_rows, corpus)
    )
    result_df = top_k_search(
        *input_dfs, k=6, bits_per_pass=2, queries_per_tile=4, rows_per_tile=16
    )
    assert_rows(result_df, compute_expected_top_k(query_rows, corpus, 6))


def test_handles_fewer_than_k_rows_and_scores_exceeding_double_precision(spark):
    corpus = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), 3])]
    vectors_df = table(spark, corpus, VECTORS_SCHEMA)
    result_df = top_k_search(
        vectors_df, vectors_df, k=5, exclude_own_id=False, bits_per_pass=16
    )
    assert_rows(
        result_df, compute_expected_top_k(corpus, corpus, 5, exclude_own_id=False)
    )


def test_quantization_rounds_down_and_large_scores_saturate(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [-math.inf]]
    input_rows = enumerate([[0.999, -0.001], [1e30], [-1e30], [], *invalid_embeddings])
    vectors_df = quantize(
        table(spark, input_rows, "vec_id long, embedding array<float>")
    )
    assert rows(vectors_df)[::3] == [(0, (63, -1)), (3, ())]
    result_df = top_k_search(
        vectors_df.where("vec_id = 1"), vectors_df, bits_per_pass=16
    )
    assert rows(result_df) == [
        (1, 1, 0, MAX_SCORE),
        (1, 2, 3, 0),
        (1, 3, 2, -MAX_SCORE),
    ]


@pytest.mark.parametrize("corpus", [[], [(1, [3])]], ids=["empty", "only the query"])
def test_returns_no_rows_without_candidates(spark, corpus):
    vectors_df = table(spark, corpus, VECTORS_SCHEMA)
    assert rows(top_k_search(vectors_df, vectors_df)) == []


def test_tile_limits_tied_candidates_to_requested_count():
    query = pa.table(
        {"row": [0], "vec_id": [-1], "vector": [[1]], "low": [1], "wanted": [3]}
    )
    duplicates = pa.table({"vec_id": range(999, -1, -1), "vector": [[1]] * 1000})
    assert top_k._select_tile_candidates(True, query, duplicates)[
        "vec_id"
    ].to_pylist() == [0, 1, 2]


def test_sample_nearest_embeddings_match_reference_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, queries.NEAREST_EMBEDDINGS_SQL, sample_dir)
