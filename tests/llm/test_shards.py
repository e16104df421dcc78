"""Test that shards preserve every row in ID order and stay balanced under key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.llm import shards
from tallymill.llm.queries import WORD_TOKENIZER
from tallymill.llm.shards import partition_into_shards
from tallymill.llm.token_files import ParquetLayout, read_token_files, write_token_files
from tallymill.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import sort_by_id, get_reference_token_ids, table
from tests.support import rows

BASE_DOCUMENTS = [(doc_id, f"text {doc_id}") for doc_id in range(600)]
CORPORA = {
    "null id": BASE_DOCUMENTS + [(None, f"other {number}") for number in range(400)],
    "repeated row": BASE_DOCUMENTS + [(300, "same")] * 400,
    "only crowded ids": [(None, None), (2**63 - 2, ""), (2**63 - 1, "last")] * 200,
    "ids that no double tells apart": [
        (2**62 + doc_id, text) for doc_id, text in BASE_DOCUMENTS
    ],
}


def collect_sharded_rows(spark, docs) -> list[tuple]:
    sharded_df = partition_into_shards(table(spark, docs), docs_per_shard=50)
    return list(map(tuple, sharded_df.select(F.spark_partition_id(), "*").collect()))


@pytest.mark.parametrize("docs", CORPORA.values(), ids=CORPORA)
def test_shards_are_complete_sorted_and_balanced(spark, docs):
    partition_ids, shard_ids, doc_ids, texts = zip(*collect_sharded_rows(spark, docs))
    assert Counter(zip(doc_ids, texts)) == Counter(docs)
    assert list(doc_ids) == [doc_id for doc_id, _ in sort_by_id(docs)]
    assert partition_ids == shard_ids
    assert max(Counter(shard_ids).values()) < 125


def test_sharding_of_skewed_ids_is_independent_of_row_order(spark):
    docs = CORPORA["null id"] + [(300, "same")] * 170
    assert collect_sharded_rows(spark, docs) == collect_sharded_rows(spark, docs[::-1])


def test_shard_size_grows_when_shard_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(shards, "MOST_SHARDS", 5)
    actual = collect_sharded_rows(spark, [(7, "same")] * 1000)
    assert Counter(shard for _, shard, *_ in actual) == dict.fromkeys(range(5), 200)


def test_token_offsets_are_contiguous_with_skewed_ids(spark, tmp_path):
    docs = BASE_DOCUMENTS[:20] + [(9, "same"), (None, "no id")] * 25
    layout = ParquetLayout(docs_per_shard=10)
    write_token_files(
        table(spark, docs),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        layout,
    )
    actual = rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "token_ids"
    )
    assert [doc_id for _, doc_id, _ in actual] == [
        doc_id for doc_id, _ in sort_by_id(docs)
    ]
    assert [start for start, *_ in actual] == [
        0,
        *(offset + len(ids) for offset, _, ids in actual[:-1]),
    ]
    expected = Counter(
        (doc_id, *get_reference_token_ids(WORD_TOKENIZER, text), 1)
        for doc_id, text in docs
    )
    assert Counter((doc_id, *ids) for _, doc_id, ids in actual) == expected
