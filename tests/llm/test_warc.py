"""Tests for WARC round trips and record recovery from deliberately corrupted archives."""

import gzip
import io
import tracemalloc
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries, warc
from tallymill.llm.warc_records import encode_record, salvage, sha1_base32
from tests.llm.support import table
from tests.support import assert_matches_sql, assert_rows, rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    record_id: object, block: bytes, gzip_level: int | None = None
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return encode_record(fields, block, gzip_level)


def run_salvage(data: bytes, max_bytes: int = 10**6):
    return list(salvage(io.BytesIO(data), 0, len(data), max_bytes))


def assert_contiguous_coverage(spans, size):
    assert [spans[0][0], spans[-1][1]] == [0, size]
    assert all(previous[1] == current[0] for previous, current in pairwise(spans))


@pytest.mark.parametrize("gzip_level", [None, 4])
def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, gzip_level):
    duplicate_html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    long_html = "long " * 600_000
    pages = [
        (1, "http://a/x y\r\nWARC-Type: no", duplicate_html),
        (3, "u", duplicate_html),
        (3, "u", duplicate_html),
    ]
    pages += [
        (None, "u", duplicate_html),
        (4, None, None),
        (5, "u", ""),
        (6, "u", long_html),
    ]
    archive_dir = f"{tmp_path}/two words"
    warc.write_archives(table(spark, pages, PAGES_SCHEMA), archive_dir, 1, gzip_level)

    fields = ["fields['warc-page-id']", "fields['warc-refers-to-page-id']"]
    actual_df = warc.scan_archives(spark, archive_dir).selectExpr(
        *fields,
        "record_type",
        "url",
        "string(payload)",
        "payload_bytes",
        "payload_digest",
    )
    size_and_digest = {
        text: (len(text.encode()), sha1_base32(text.encode()))
        for text in (duplicate_html, "", long_html)
    }
    expected = [
        (
            "1",
            "3",
            "revisit",
            "http://a/x%20y%0D%0AWARC-Type:%20no",
            "",
            *size_and_digest[duplicate_html],
        ),
        (None, "3", "revisit", "u", "", *size_and_digest[duplicate_html]),
        *[
            (
                "3",
                None,
                "response",
                "u",
                duplicate_html,
                *size_and_digest[duplicate_html],
            )
        ]
        * 2,
        (
            "4",
            None,
            "response",
            "about:blank",
            "",
            0,
            "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        ),
        ("5", None, "response", "u", "", *size_and_digest[""]),
        ("6", None, "response", "u", long_html, *size_and_digest[long_html]),
    ]
    assert_rows(actual_df, expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, pages, PAGES_SCHEMA), archive_dir)


def test_archive_is_standard_gzip_and_revisit_references_response(spark, tmp_path):
    warc.write_archives(
        table(spark, [(1, "u", "x"), (2, "v", "x")], PAGES_SCHEMA), str(tmp_path)
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in sorted(tmp_path.iterdir())
    )
    revisit, response = (span.records[0] for span in run_salvage(decompressed))
    assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
    assert response.block.startswith(b"HTTP/1.1 200 OK\r\n")


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/none")
    assert rows(warc.scan_archives(spark, f"{tmp_path}/none")) == []


@pytest.mark.parametrize(
    "broken, reason",
    [
        (b"noise \x1f\x8b\x08 WARC/1.0\r\nnoise", "no version line"),
        (
            make_warc_record("b", b"middle").replace(b"middle", b"muddle"),
            "wrong digest",
        ),
        (
            make_warc_record("b", b"middle").replace(b"Length: 6", b"Length: 60"),
            "wrong length",
        ),
        (
            make_warc_record("b", b"middle").replace(b"Length: 6", b"Length: 6000000"),
            "too large",
        ),
        (
            make_warc_record("b", b"middle").replace(b"Length: 6", b"Length: six"),
            "malformed header",
        ),
        (
            make_warc_record("b", b"middle").replace(b"WARC-Date", b"WARC-Data"),
            "missing header field",
        ),
        (make_warc_record("b", b"middle")[:25], "malformed header"),
        (make_warc_record("b", b"middle", 6)[:-8] + bytes(8), "corrupt gzip member"),
        (make_warc_record("b", bytes(2 * 10**6), 6), "too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_quarantines_only_invalid_bytes(broken, reason):
    before = make_warc_record("a", b"first", 6)
    after = make_warc_record("c", b"last")
    first, gap, last = run_salvage(before + broken + after)
    assert (first.records[0].block, last.records[0].block) == (b"first", b"last")
    assert gap == (len(before), len(before) + len(broken), [], reason)


def test_parses_folded_headers_md5_digests_and_multi_record_members():
    external_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <a>\r\nWARC-Date: then\r\n"
        b"Note: two\r\n lines\r\nWARC-Block-Digest: md5:0cc175b9c0f1b6a831c399e269772661\r\n"
        b"Content-Length: 1\r\n\r\na\r\n\r\n"
    )
    [member] = run_salvage(gzip.compress(external_record * 2))
    assert [record.fields["note"] for record in member.records] == ["two lines"] * 2


def test_recovers_valid_records_from_gzip_member_with_corrupt_record(spark, tmp_path):
    first = make_warc_record(1, b"one")
    corrupt = make_warc_record(2, b"middle").replace(b"middle", b"muddle")
    member = gzip.compress(first + corrupt + make_warc_record(3, b"three"))
    (tmp_path / "whole.warc.gz").write_bytes(member + make_warc_record(4, b"four", 6))
    scanned_df = warc.scan_archives(spark, str(tmp_path))
    assert rows(warc.get_recovered_records(scanned_df), "payload") == [
        (b"four",),
        (b"one",),
        (b"three",),
    ]
    expected_reason = (
        f"wrong digest in unpacked bytes {len(first)}-{len(first + corrupt)}"
    )
    assert rows(warc.get_quarantined_gaps(scanned_df).drop("path")) == [
        (0, len(member), expected_reason)
    ]


@pytest.mark.parametrize(
    "stated", [b"9000000", b"900000000"], ids=["within", "beyond the file"]
)
def test_detects_wrong_content_length_with_bounded_memory(stated):
    corrupt = make_warc_record(1, b"middle").replace(b"Length: 6", b"Length: " + stated)
    data = corrupt + bytes(10**7) + make_warc_record(2, b"last")
    tracemalloc.start()
    gap, last = run_salvage(data, 10**9)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (gap.damage, last.records[0].block) == ("wrong length", b"last")
    assert peak_bytes < 10**6


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.sampled_from([None, 6]), st.integers(0, 1200), st.integers(0, 400), st.binary()
)
def test_recovers_all_intact_records_after_splice(
    gzip_level, offset, num_removed, inserted_bytes
):
    blocks = [b"payload %d " % i * 5 for i in range(8)]
    encoded = [make_warc_record(i, block, gzip_level) for i, block in enumerate(blocks)]
    archive = b"".join(encoded)
    corrupt_archive = (
        archive[:offset] + inserted_bytes + archive[offset + num_removed :]
    )
    scanned_spans = run_salvage(corrupt_archive)
    record_ranges = pairwise(accumulate(map(len, encoded), initial=0))
    intact_blocks = {
        b
        for b, (start, end) in zip(blocks, record_ranges)
        if end <= offset or start >= offset + num_removed
    }
    assert (
        intact_blocks
        <= {r.block for span in scanned_spans for r in span.records}
        <= set(blocks)
    )
    assert_contiguous_coverage(scanned_spans, len(corrupt_archive))


def test_file_split_across_tasks_yields_same_records(spark, tmp_path):
    nested = make_warc_record("inner", b"not a record of the file") * 5
    parts = [
        make_warc_record(1, b"one", 6),
        make_warc_record(2, nested),
        b"junk" * 200,
        make_warc_record(3, b"three", 6),
    ]
    data = b"".join(parts) + make_warc_record(4, b"cut off", 6)[:-12]
    (tmp_path / "mixed.warc").write_bytes(data)

    scanned_df = warc.scan_archives(spark, f"{tmp_path}/*.warc", split_bytes=300)
    spans = rows(scanned_df.selectExpr("offset", "offset + length", "payload"))
    assert [payload for *_, payload in spans if payload] == [b"one", nested, b"three"]
    assert_contiguous_coverage(spans, len(data))

    gaps_df = warc.salvage_archives(spark, f"{tmp_path}/*.warc", f"{tmp_path}/out")
    _, junk_offset, _, truncated_offset = accumulate(map(len, parts))
    assert rows(gaps_df.drop("path")) == [
        (junk_offset, 800, "no version line"),
        (truncated_offset, len(data) - truncated_offset, "truncated gzip member"),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/status=recovered").count() == 3


def test_archived_pages_matches_sql_on_sample_data(spark, sample_dir):
    actual_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(actual_df, queries.ARCHIVED_PAGES_SQL, sample_dir)


def test_archived_pages_matches_sql_with_skewed_payloads(
    spark, tmp_path, large_scale_plans
):
    pages = [
        (page_id, "u", None if page_id % 3 else f"p{page_id % 40}")
        for page_id in range(300)
    ]
    table(spark, pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    actual_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(actual_df, queries.ARCHIVED_PAGES_SQL, tmp_path)
