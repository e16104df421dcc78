"""Byte-level encoding, validation and recovery of WARC records (ISO 28500)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_FIELD_PATTERN = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_END_OF_RECORD = b"\r\n\r\n"
_READ_CHUNK_BYTES = 16 * 1024
# Longer blocks are loaded only if a record terminator follows, so a bad length wastes no memory.
_MAX_UNCHECKED_LENGTH = 1024 * 1024


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


class ScannedRange(NamedTuple):
    """A byte range of a file, with its valid records and a description of any corruption."""

    start: int
    stop: int
    records: list[Record]
    damage: str | None = None


class _CorruptRecordError(Exception):
    """Raised when the bytes being read are not a valid record."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member."""
    headers = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + _END_OF_RECORD
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def salvage(
    file: BinaryIO, start: int, stop: int, most_bytes: int
) -> Iterator[ScannedRange]:
    """Yield ranges covering every byte from ``start`` to ``stop``; the last record may end later.

    After a validation failure, scanning resumes at the next gzip member or version line that starts
    a valid record. The skipped bytes are reported as one corrupt range with the first error. The
    contents of a decompressed gzip member are scanned the same way, so a single range may have
    both records and ``damage``.
    """
    return _scan_range(
        file, start, stop, partial(_read_plain_or_gzip, file, most_bytes)
    )


def _scan_range(
    file: BinaryIO, start: int, stop: int, read_at: Callable[[int], ScannedRange]
) -> Iterator[ScannedRange]:
    position, corrupt_range = start, None
    while position < stop:
        try:
            scanned = read_at(position)
        except _CorruptRecordError as exc:
            corrupt_range = corrupt_range or ScannedRange(position, stop, [], str(exc))
            position = _find_next_start(file, position + 1, stop)
            continue
        if corrupt_range:
            yield corrupt_range._replace(stop=position)
        yield scanned
        position, corrupt_range = scanned.stop, None
    if corrupt_range:
        yield corrupt_range


def _find_next_start(file: BinaryIO, position: int, stop: int) -> int:
    for offset in range(position, stop, _READ_CHUNK_BYTES):
        file.seek(offset)
        if match := _RECORD_START_PATTERN.search(
            file.read(_READ_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return offset + match.start()
    return stop


def _read_uncompressed(file: BinaryIO, most_bytes: int, position: int) -> ScannedRange:
    file.seek(position)
    record = _read_record(file, most_bytes)
    return ScannedRange(position, file.tell(), [record])


def _read_plain_or_gzip(file: BinaryIO, most_bytes: int, position: int) -> ScannedRange:
    """Read the uncompressed record or gzip member at ``position``; raise if no record is valid."""
    file.seek(position)
    if file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_uncompressed(file, most_bytes, position)
    file.seek(position)
    content = _inflate_member(file, most_bytes)
    member = io.BytesIO(content)
    ranges = list(
        _scan_range(
            member, 0, len(content), partial(_read_uncompressed, member, most_bytes)
        )
    )
    records = [record for r in ranges for record in r.records]
    if not records:
        raise _CorruptRecordError(ranges[0].damage if ranges else "no version line")
    errors = [
        f"{r.damage} in unpacked bytes {r.start}-{r.stop}" for r in ranges if r.damage
    ]
    return ScannedRange(position, file.tell(), records, "; ".join(errors) or None)


def _inflate_member(file: BinaryIO, most_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    chunks = []
    remaining_bytes = most_bytes
    while not decompressor.eof:
        if not (compressed := file.read(_READ_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            chunks.append(decompressor.decompress(compressed, remaining_bytes + 1))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if (remaining_bytes := remaining_bytes - len(chunks[-1])) < 0:
            raise _CorruptRecordError("too large")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks)


def _read_record(file: BinaryIO, most_bytes: int) -> Record:
    if not _VERSION_LINE.fullmatch(file.readline(_MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    fields = _read_fields(file, most_bytes)
    if not all(map(fields.get, _REQUIRED_FIELDS)):
        raise _CorruptRecordError("missing header field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    if (length := int(fields["content-length"])) > most_bytes:
        raise _CorruptRecordError("too large")
    if length > _MAX_UNCHECKED_LENGTH and not _record_ends_after(file, length):
        raise _CorruptRecordError("wrong length")
    block = file.read(length)
    if file.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
        raise _CorruptRecordError("wrong length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong digest")
    return Record(fields, block)


def _record_ends_after(file: BinaryIO, length: int) -> bool:
    start = file.tell()
    file.seek(min(start + length, file.seek(0, io.SEEK_END)))
    terminator = file.read(len(_END_OF_RECORD))
    file.seek(start)
    return terminator == _END_OF_RECORD


def _read_fields(file: BinaryIO, most_bytes: int) -> dict[str, str]:
    fields = {}
    name = None
    limit = file.tell() + most_bytes
    while (line := file.readline(limit - file.tell())) != b"\r\n":
        if match := _FIELD_PATTERN.fullmatch(line):
            name, value = match[1].decode().lower(), match[2]
            # A repeated required field indicates a truncated header running into the next record.
            if name in _REQUIRED_FIELDS and name in fields:
                raise _CorruptRecordError("malformed header")
        elif name and line.startswith((b" ", b"\t")):
            value = line
        else:
            raise _CorruptRecordError("malformed header")
        fields[name] = (
            f"{fields.get(name, '')} {value.strip().decode(errors='replace')}".strip(
                " "
            )
        )
    return fields


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check a block against a Base32 or hex digest. Unsupported algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (base32_digest, digest.hex())
