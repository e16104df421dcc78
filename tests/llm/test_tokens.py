"""Test token IDs, counts and files against the ``tokenizers`` library run on unsegmented text."""

import functools
import json
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries, token_counts, tokenization
from tallymill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallymill.llm.token_counts import count_tokens, merged_length
from tallymill.llm.token_files import (
    ParquetLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tallymill.llm.tokenization import (
    Encoder,
    supports_segmentation,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    get_reference_token_ids,
    make_edge_case_documents,
    prose,
    table,
)
from tests.support import assert_rows, part_files, physical_plan, rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2009\u2028\u3000'sé\u0301.,7Σ中à",
    "ab",
    " the",
]
edge_case_text_strategy = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2)
)


@functools.cache
def tools(name: str):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    return Encoder(tokenizer_json), token_counts._TokenCounter(tokenizer_json)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(texts=st.lists(edge_case_text_strategy.map("".join) | st.none(), max_size=6))
def test_segmentation_preserves_token_ids_and_counts(name, texts):
    encoder, counter = tools(name)
    expected = [get_reference_token_ids(name, text) for text in texts]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets)[1:-1]] == [
        e + [1] for e in expected
    ]
    assert counter(pa.array(texts, pa.string())).to_pylist() == list(map(len, expected))


def test_skips_segmentation_when_tokenizer_can_match_across_spaces():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text("utf-8"))
    assert supports_segmentation(config)
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    assert not supports_segmentation(config)
    ids, _ = Encoder(json.dumps(config)).encode(pa.array(["a b", None]), end_id=0)
    assert ids.tolist() == [*get_reference_token_ids(BYTE_TOKENIZER, "c"), 0, 0]


def test_segment_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 200)
    cache_misses = []

    def compute_lengths(segments):
        cache_misses.extend(segments)
        return pa.array(map(len, segments), pa.int64())

    cache = tokenization.SegmentCache(compute_lengths, may_cut=True)
    for text in [
        "often rare",
        *(f"often {number}" for number in range(30)),
        "often rare",
    ]:
        assert sum(cache(pa.array([text]))[0].to_pylist()) == len(text)
    assert (cache_misses.count("often"), cache_misses.count(" rare")) == (1, 2)


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("ab", max_size=30), st.randoms(use_true_random=False))
def test_heap_based_bpe_merge_matches_linear_scan(word, rng):
    pairs = [
        (left, right)
        for left in ("a", "b", "aa", "ab")
        for right in ("a", "b", "aa", "ba")
    ]
    ranks = {pair: rank for rank, pair in enumerate(rng.sample(pairs, 9))}
    symbols = list(word)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert merged_length(list(word), ranks) == len(symbols)


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_token_counts_match_reference(spark, docs):
    sizes = [
        (i, len((t or "").encode()), len(get_reference_token_ids(BYTE_TOKENIZER, t)))
        for i, t in docs
    ]
    result_df = count_tokens(
        table(spark, docs), resolve_tokenizer_path(BYTE_TOKENIZER), limit=3
    )
    assert_rows(result_df, [(*row, row[-1] > 3) for row in sizes])


def test_count_tokens_rejects_unsupported_model_types(spark, tmp_path):
    (tmp_path / "pieces.json").write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(table(spark, []), f"{tmp_path}/pieces.json")


def build_expected_token_stream(docs) -> list[tuple]:
    start, expected = 0, []
    for doc_id, text in sort_by_id(docs):
        ids = [*get_reference_token_ids(WORD_TOKENIZER, text), 1]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return expected


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_token_files_round_trip(spark, tmp_path, docs):
    layout = ParquetLayout(docs_per_shard=3)
    write_token_files(
        table(spark, docs),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        layout,
    )
    assert_rows(
        read_token_files(spark, str(tmp_path)), build_expected_token_stream(docs)
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_pushdown_and_range_reads(
    spark, tmp_path, encoding, stored_as
):
    rng, output_dir = Random(2), str(tmp_path)
    docs = [(number * 7 % 600, prose(rng, 60)) for number in range(600)]
    layout = ParquetLayout(
        encoding, row_group_bytes=8000, page_bytes=1000, docs_per_shard=200
    )
    write_token_files(
        table(spark, docs),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        layout,
    )

    files = [pq.ParquetFile(path) for path in part_files(tmp_path / "documents")]
    assert [i for file in files for i in file.read()["doc_id"].to_pylist()] == list(
        range(600)
    )
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    id_column, token_column = (
        files[0].metadata.row_group(0).column(position) for position in (0, 4)
    )
    assert (
        stored_as in token_column.encodings
        and "DELTA_BINARY_PACKED" in id_column.encodings
    )
    assert id_column.has_column_index and token_column.has_offset_index

    filtered_df = read_token_files(spark, output_dir).where("doc_id = 345")
    assert_rows(filtered_df, build_expected_token_stream(docs)[345:346])
    plan = physical_plan(filtered_df.drop("token_ids"))
    assert "EqualTo(doc_id,345)" in plan and "token_ids" not in plan

    all_tokens = [
        token
        for *_, doc_tokens in build_expected_token_stream(docs)
        for token in doc_tokens
    ]
    for start, stop in [(5, 6), (100, len(all_tokens) // 2), (len(all_tokens), 10**9)]:
        actual = rows(
            read_token_range(spark, output_dir, start, stop), "start", "token_ids"
        )
        assert [
            token for _, doc_tokens in actual for token in doc_tokens
        ] == all_tokens[start:stop]


def test_sample_document_token_ids_and_counts_match_reference(spark, sample_dir):
    docs = rows(queries.load_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in build_expected_token_stream(docs)
    ]
    assert_rows(queries.stored_token_ids(spark, sample_dir), expected)
    counts_df = queries.document_token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens"
    )
    assert_rows(
        counts_df,
        [(i, len(get_reference_token_ids(BYTE_TOKENIZER, text))) for i, text in docs],
    )


def test_encodes_sliced_arrow_array():
    ids, _ = tools(BYTE_TOKENIZER)[0].encode(pa.array(EDGE_CASE_TEXTS)[6:7], end_id=0)
    assert ids.tolist() == [
        *get_reference_token_ids(BYTE_TOKENIZER, EDGE_CASE_TEXTS[6]),
        0,
    ]
