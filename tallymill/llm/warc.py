"""Write web pages to WARC archives and read archives back, tolerating corruption.

Tasks stream the files through PyArrow filesystems, so local, HDFS, S3 and GCS paths are supported.
"""

import functools
import io
import itertools
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.tasks import BATCH_BYTES, prepare_session
from tallymill.llm.warc_records import (
    Record,
    ScannedRange,
    encode_record,
    salvage,
    sha1_base32,
)
from tallymill.plans.joins import selective_join
from tallymill.plans.scratch import materialize
from tallymill.sources.filesystem import find, make_folder, qualify_path

# WARC extension fields that store page ids.
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"

SPLIT_BYTES = 2 * 1024**3
MAX_RECORD_BYTES = 1024**3

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 4 * 1024 * 1024
_ROWS_PER_BATCH = 1024
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\s*$")
_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 4,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to a folder with no existing archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisit records that refer to it. Rows tied for
    that id are all responses, and null ids sort lowest. Null html becomes an empty payload, a null
    URL becomes ``about:blank``, and long pages are not truncated. Other columns are ignored. An
    empty input produces an empty folder.

    Each task writes a hidden temporary file and renames it on completion, so a retried task
    overwrites its earlier output.
    """
    spark = pages.sparkSession
    if find(spark, folder, "*.warc*"):
        raise FileExistsError(f"{folder} holds archives already")
    prepare_session(spark)
    make_folder(spark, folder)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8("url").alias("url")
    df = pages.select(F.col("page_id").cast("long"), url, payload.alias("payload"))
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    with_originals = selective_join(df, originals, ["content"], "left").drop(
        "content", "copies"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = functools.partial(
        _write_archive, qualify_path(spark, folder), date, gzip_level
    )
    write_stats = with_originals.mapInArrow(
        lambda batches: write_fn(batches), "records long"
    )
    n_files, n_records = write_stats.agg(
        F.count("*"), F.zeroifnull(F.sum("records"))
    ).first()
    _log.info("wrote %d records to %d archives in %s", n_records, n_files, folder)


def scan_archives(
    spark: SparkSession,
    source: str,
    split_bytes: int = SPLIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Scan the archives at a path or glob, returning a row per valid record or corrupt range.

    All rows have ``path, offset, length``, and together they cover every byte. Corrupt ranges give
    the reason in ``damage``. Records have ``record_type, url, fields, http_headers, payload``,
    ``payload_bytes`` and ``payload_digest``; for a revisit, the last two describe the referenced
    payload.

    Uncompressed records and gzip members can be mixed. Each record's gzip checksum, header, length
    and block digest are validated, and records that decompress to more than ``max_record_bytes``
    are also reported as corrupt. Files larger than ``split_bytes`` are split across tasks, and a
    corrupt range that crosses a split boundary is reported as adjacent ranges. Empty files and
    folders produce no rows.

    A partially corrupt gzip member yields its valid records and one corrupt range, all with the
    member's offset and length. ``damage`` then lists the decompressed byte ranges that were lost.
    """
    prepare_session(spark)
    files = spark.read.format("binaryFile").load(source).select("path", "length")
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = files.withColumn("start", F.explode(starts))
    splits = splits.withColumn("stop", F.least(F.col("start") + split_bytes, "length"))
    n_splits, max_start = splits.agg(F.count("*"), F.max("start")).first()
    if max_start:
        splits = _align_splits(splits.repartition(n_splits), max_record_bytes)
    read_fn = functools.partial(_read_splits, max_record_bytes)
    return splits.repartition(max(n_splits, 1)).mapInArrow(
        lambda batches: read_fn(batches), from_arrow_schema(_SCAN_SCHEMA)
    )


def get_recovered_records(scanned: DataFrame) -> DataFrame:
    """Return the valid records from a scan."""
    return scanned.where(F.col("damage").isNull()).drop("damage")


def get_quarantined_gaps(scanned: DataFrame) -> DataFrame:
    """Return ``path, offset, length, damage`` for the corrupt byte ranges in a scan."""
    return scanned.where(F.col("damage").isNotNull()).select(
        "path", "offset", "length", "damage"
    )


def salvage_archives(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write valid records to ``status=recovered`` and corrupt ranges to ``status=quarantined``.

    The archives are read once. Returns the corrupt ranges, read back from the Parquet output.
    """
    status = F.when(F.col("damage").isNull(), "recovered").otherwise("quarantined")
    scanned = scan_archives(spark, source).withColumn("status", status)
    scanned.write.partitionBy("status").parquet(output)
    output_df = spark.read.schema(scanned.schema).parquet(output)
    return get_quarantined_gaps(output_df.where(F.col("status") == "quarantined"))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and a path within it."""
    scheme, authority, fs_path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", path).groups(
        ""
    )
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}{quote(fs_path)}"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _write_archive(
    folder: str, date: str, gzip_level: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if (first_page := next(pages, None)) is None:
        return
    task, (fs, base_path) = TaskContext.get(), _resolve_filesystem(folder)
    filename = f"part-{task.partitionId():05d}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    temp_path = f"{base_path}/.{filename}.{task.taskAttemptId()}"
    n_records = 0
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
        for page in itertools.chain([first_page], pages):
            archive.write(encode_record(*_build_page_record(date, **page), gzip_level))
            n_records += 1
    fs.move(temp_path, f"{base_path}/{filename}")
    yield pa.record_batch({"records": [n_records]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, object], bytes]:
    """Build the header fields and content block of a page's response or revisit record."""
    digest = sha1_base32(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{target_page_id}:{digest}').urn}>"
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original in (None, page_id):
        return fields, http_headers + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        ORIGINAL_PAGE_ID_FIELD: original,
    }
    return fields | revisit_fields, http_headers


def _scan_split(split: dict, most_bytes: int) -> Iterator[ScannedRange]:
    fs, path = _resolve_filesystem(split["path"])
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
        yield from salvage(file, split["start"], split["stop"], most_bytes)


def _align_splits(splits: DataFrame, most_bytes: int) -> DataFrame:
    """Advance each split's start past any record that extends into it from an earlier split.

    Otherwise the tail of that record would be reported as corrupt, and an archive nested in its
    payload would be misread as top-level records.
    """

    def add_end_offsets(batches):
        for split in _iter_rows(batches):
            is_last = split["stop"] == split["length"]
            ends = (
                ()
                if is_last
                else (scanned.stop for scanned in _scan_split(split, most_bytes))
            )
            yield pa.RecordBatch.from_pylist([split | {"reach": max(ends, default=0)}])

    schema = "path string, length long, start long, stop long, reach long"
    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.greatest("start", F.max("reach").over(preceding))
    return materialize(
        splits.mapInArrow(add_end_offsets, schema).withColumn("start", start)
    )


def _read_splits(
    most_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in _iter_rows(batches):
        for start, stop, records, error in _scan_split(split, most_bytes):
            location = {"path": split["path"], "offset": start, "length": stop - start}
            if error:
                _log.warning(
                    "%s: bytes %d to %d: %s", split["path"], start, stop, error
                )
                rows.append(location | {"damage": error})
            rows += [location | _record_to_row(record) for record in records]
            buffered_bytes += sum(len(record.block) for record in records)
            if buffered_bytes >= BATCH_BYTES or len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _record_to_row(record: Record) -> dict[str, object]:
    fields = record.fields
    http_headers = b""
    payload = record.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, *body = re.split(rb"\r?\n\r?\n", record.block, maxsplit=1)
        payload = b"".join(body)
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_headers)
        size = int(length_match[1]) if length_match else None
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "http_headers": http_headers.decode("latin-1") or None,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
