"""Test that invalid UTF-8 bytes, e.g. in a page cast from another encoding, are read as U+FFFD."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm.decontamination import contamination
from tallymill.llm.language_id import fit_dictionaries, identify_languages
from tallymill.llm.packing import pack_documents
from tallymill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallymill.llm.tasks import well_formed
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokenization import resolve_tokenizer_path
from tallymill.llm.warc import scan_archives, write_archives
from tests.llm.support import get_reference_token_ids, table, words
from tests.support import assert_rows, rows

# Synthetic test data, deliberately corrupted.
MALFORMED_UTF8 = [
    b"caf\xe9 au lait \xff\xfe est bon",
    b"cut \xe2\x82 off \xf0\x9f",
    b"\x80 half \xed\xa0\x80",
]
REPAIRED_ROWS = [
    (doc_id, raw.decode(errors="replace")) for doc_id, raw in enumerate(MALFORMED_UTF8)
]


@pytest.fixture
def docs(spark):
    raw_df = table(spark, enumerate(MALFORMED_UTF8), "doc_id long, text binary")
    return raw_df.withColumn("text", F.col("text").cast("string"))


def test_only_malformed_batches_are_copied():
    valid_batch = pa.array(["é", None])
    assert well_formed(valid_batch) is valid_batch
    mixed_batch = pa.array([b"skipped", None, b"\xc3", b"\xa9", "é".encode()]).view(
        pa.string()
    )
    assert well_formed(mixed_batch[1:]).to_pylist() == [None, "�", "�", "é"]


def test_language_id_handles_malformed_text(spark, docs):
    dictionaries = fit_dictionaries(docs.withColumn("lang", F.col("doc_id")))
    expected_df = identify_languages(table(spark, REPAIRED_ROWS), dictionaries)
    assert_rows(identify_languages(docs, dictionaries), expected_df)


def test_token_counting_and_packing_handle_malformed_text(spark, docs):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    sizes = [
        (i, len(MALFORMED_UTF8[i]), len(get_reference_token_ids(BYTE_TOKENIZER, text)))
        for i, text in REPAIRED_ROWS
    ]
    assert_rows(count_tokens(docs, path).drop("over_limit"), sizes)
    assert_rows(
        pack_documents(docs, path), pack_documents(table(spark, REPAIRED_ROWS), path)
    )


def test_token_files_handle_malformed_text(spark, docs, tmp_path):
    write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    expected = [
        (i, (*get_reference_token_ids(WORD_TOKENIZER, text), 1))
        for i, text in REPAIRED_ROWS
    ]
    assert (
        rows(read_token_files(spark, str(tmp_path)), "doc_id", "token_ids") == expected
    )


def test_malformed_text_matches_itself_as_benchmark_item(docs):
    result_df = contamination(docs, docs.withColumnRenamed("doc_id", "item_id"))
    expected = [(i, len(words(text)), (i,)) for i, text in REPAIRED_ROWS]
    assert rows(result_df, "doc_id", "n_hit", "item_ids") == expected


def test_archives_preserve_raw_payload_bytes(spark, docs, tmp_path):
    pages_df = docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
    write_archives(pages_df, str(tmp_path))
    expected = [
        (text.replace(" ", "%20"), MALFORMED_UTF8[i]) for i, text in REPAIRED_ROWS
    ]
    assert_rows(scan_archives(spark, str(tmp_path)).select("url", "payload"), expected)
