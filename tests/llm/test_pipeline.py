"""Test the pipeline on a synthetic corpus with a test case for each stage."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from tallymill.llm.queries import BYTE_TOKENIZER
from tests.llm.support import sort_by_id, get_reference_token_ids, prose, table
from tests.support import assert_rows, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

LONG, TWICE, NO_ID, NO_LANG, LEAKED = (
    prose(Random(seed), length) for seed, length in enumerate([30_000, 90, 90, 90, 90])
)
EDGE_CASE_ROWS = [
    *[
        (1, LONG, "aa"),
        (2, TWICE, "aa"),
        (2, TWICE, "aa"),
        (None, NO_ID, "aa"),
        (3, NO_LANG, None),
    ],
    *[
        (4, None, "aa"),
        (None, None, None),
        (5, "", "aa"),
        (6, "", None),
        (None, LEAKED, "aa"),
    ],
    (7, prose(Random(5), 900, "gur zwo pf ach ist ek"), "bb"),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [row for row in EDGE_CASE_ROWS if not row[1]],
    "near_dedup": [(2, TWICE, "aa"), (6, "", None)],
    "decontamination": [(None, LEAKED, "aa")],
}


def write_corpus(spark, corpus_dir, docs, benchmark_items) -> str:
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    syllables = {"aa": "ta re mi so la ne", "bb": "gur zwo pf ach ist ek"}
    clean_docs = [
        (i, prose(rng, 400, syllables[lang]), lang)
        for i, lang in enumerate(["aa", "bb"] * 15)
    ]
    benchmark_text = prose(rng, 30, syllables["aa"])
    clean_docs += [(30, prose(rng, 900, syllables["aa"]) + " " + benchmark_text, None)]
    dirty_docs = [
        (40, "1234 ...", "aa"),
        (41, None, "bb"),
        (42, clean_docs[0][1], "aa"),
        clean_docs[2],
    ]
    dirty_docs += [
        (43, clean_docs[1][1] + " zwo", "bb"),
        (44, f"{benchmark_text} tare mi", "aa"),
    ]

    pieces_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, dirty_docs + clean_docs, [(0, benchmark_text)]),
    )
    actual = rows(pieces_df, "sequence_id", "offset", "token_ids")
    packed_ids = np.frombuffer(b"".join(ids for *_, ids in actual), "<u4").tolist()
    assert packed_ids == [
        t
        for _, text, _ in clean_docs
        for t in [*get_reference_token_ids(BYTE_TOKENIZER, text), 0]
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []


@pytest.mark.parametrize("name", DROPPED_ROWS_BY_STAGE)
def test_each_filter_stage_handles_edge_case_rows(spark, tmp_path, either_scale, name):
    corpus_dir = write_corpus(spark, tmp_path, [], [(0, LEAKED), (1, None), (None, "")])
    docs_df = table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    expected = list(EDGE_CASE_ROWS)
    for row in DROPPED_ROWS_BY_STAGE[name]:
        expected.remove(row)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df, table(spark, expected, DOCUMENTS_SCHEMA))


def test_packing_handles_edge_case_rows(spark):
    pieces_df = corpus_pipeline.pack(
        spark, table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA), ""
    )
    packed_bytes = b"".join(
        ids for *_, ids in rows(pieces_df, "sequence_id", "offset", "token_ids")
    )
    texts = [text for _, text in sort_by_id([row[:2] for row in EDGE_CASE_ROWS])]
    expected = [
        token
        for text in texts
        for token in [*get_reference_token_ids(BYTE_TOKENIZER, text), 0]
    ]
    assert np.frombuffer(packed_bytes, "<u4").tolist() == expected


def test_language_filter_keeps_nonempty_documents_in_unlabeled_corpus(spark):
    docs = [(doc_id, text, None) for doc_id, text, _ in EDGE_CASE_ROWS]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, table(spark, docs, DOCUMENTS_SCHEMA), ""
    )
    assert_rows(
        filtered_df, table(spark, [doc for doc in docs if doc[1]], DOCUMENTS_SCHEMA)
    )
