"""Create WARC (ISO 28500) web archives and list their records.

In this module an archive is a DataFrame with one row per file: ``file_name`` and binary ``content``.
Use ``replicas`` to read files of any size from directories.
"""

import base64
import gzip
import hashlib
import io
import itertools
import re
import zlib
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
)

from gridload.llm.tasks import Columns, map_batches, map_partitions

RECORD_COLUMNS = """replica string, file_name string, offset long, length long, digest string,
    is_sound boolean, target_uri string"""

_VERSION_PREFIX, _GZIP_MAGIC, _BLANK_LINE = b"WARC/1.", b"\x1f\x8b\x08", b"\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]+\r\n)+\r\n")
_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)[ \t]*\r$", re.MULTILINE)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_COMPRESSED_NAME_PATTERN = re.compile(r"(?i)\.gz(\.open)?$")
# Most records are small, so reads start small and grow to the per-record buffer limit.
_FIRST_READ, _LONGEST_READ = 2**12, 2**20
_RECORDS_PER_BATCH = 4096


class Record(NamedTuple):
    """A byte range in a file, with its SHA-256 ``digest``.

    ``is_sound`` is true if the range is a single well-formed record whose checksums match.
    """

    offset: int
    length: int
    digest: str
    is_sound: bool
    target_uri: str | None


def archive_pages(
    pages: DataFrame, fetched_at: str, file_bytes: int = 2**22, compress: bool = False
) -> DataFrame:
    """Pack pages (``page_id``, ``url``, ``html``) into content-addressed WARC files.

    Each row becomes a resource record dated ``fetched_at``. Adjacent rows share a file of about
    ``file_bytes``, so no shuffle is needed. Null HTML is empty, and a null URL is ``about:blank``.
    """

    def pack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (record for batch in batches for record in batch[0].to_pylist())
        for first in records:
            content = bytearray()
            for record in itertools.chain([first], records):
                content += gzip.compress(record, mtime=0) if compress else record
                if len(content) >= file_bytes:
                    break
            name = f"pages-{hashlib.sha256(content).hexdigest()[:24]}.warc{'.gz' * compress}"
            yield {"file_name": [name], "content": [content]}

    records = pages.select(
        _build_resource_record(fetched_at).cast("binary").alias("record")
    )
    return map_partitions(records, pack_files, "file_name string, content binary")


def list_records(files: DataFrame) -> DataFrame:
    """List each ``Record`` in plain or compressed files, with its ``replica`` and ``file_name``.

    Every byte belongs to exactly one record. Unparseable bytes form an invalid record that extends
    to the start of the next one. A file with null or empty content yields one of length 0.
    """

    def parse_files(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in batch.to_pylist():
            archive = ArchiveFile(
                io.BytesIO(row.pop("content")), row["file_name"] or ""
            )
            yield from to_column_batches(archive.records(0, archive.size), row)

    return map_batches(
        files.select("replica", "file_name", "content"), parse_files, RECORD_COLUMNS
    )


def to_column_batches(records: Iterator[Record], metadata: dict) -> Iterator[Columns]:
    """Yield records in bounded columnar batches, adding ``metadata`` as constant columns."""
    while batch := list(itertools.islice(records, _RECORDS_PER_BATCH)):
        metadata_cols = {name: [value] * len(batch) for name, value in metadata.items()}
        yield metadata_cols | dict(zip(Record._fields, zip(*batch)))


class ArchiveFile:
    """A bounded-memory reader for an open WARC file. Each compressed record is a gzip member."""

    def __init__(self, file: BinaryIO, name: str):
        self._file = file
        self.size = file.seek(0, io.SEEK_END)
        self._read = _parse_plain_record
        self._opening = _VERSION_PREFIX
        if _COMPRESSED_NAME_PATTERN.search(name):
            self._read = _parse_gzip_member
            self._opening = _GZIP_MAGIC

    def records(self, offset: int, stop: int) -> Iterator[Record]:
        """Yield the record at ``offset`` and all subsequent records that start before ``stop``."""
        while True:
            length, is_valid, target_uri = self._read(self._chunks(offset, self.size))
            end = (
                self._next_opening(offset + 1, self.size)
                if length is None
                else offset + length
            )
            hasher = hashlib.sha256()
            for chunk in self._chunks(offset, end):
                hasher.update(chunk)
            yield Record(offset, end - offset, hasher.hexdigest(), is_valid, target_uri)
            if (offset := end) >= stop:
                return

    def first_sound(self, start: int, stop: int) -> int | None:
        """Return the offset of the first valid record in a range (even a nested one), or None."""
        while (start := self._next_opening(start, stop)) < stop:
            if self._read(self._chunks(start, self.size)).is_sound:
                return start
            start += 1
        return None

    def _next_opening(self, start: int, stop: int) -> int:
        buffer, overlap = b"", len(self._opening) - 1
        for chunk in self._chunks(start, min(stop + overlap, self.size)):
            buffer = buffer[-overlap:] + chunk
            start = start + len(chunk)
            if (match_idx := buffer.find(self._opening)) >= 0:
                return start - len(buffer) + match_idx
        return stop

    def _chunks(self, start: int, stop: int) -> Iterator[bytes]:
        size = _FIRST_READ
        while start < stop:
            self._file.seek(start)
            yield self._file.read(min(size, stop - start))
            start = start + size
            size = min(2 * size, _LONGEST_READ)


class _ParseResult(NamedTuple):
    """Parsed record metadata. ``length`` is None if it cannot be determined from the framing."""

    length: int | None = None
    is_sound: bool = False
    target_uri: str | None = None


def _parse_plain_record(chunks: Iterator[bytes]) -> _ParseResult:
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if _BLANK_LINE in buffer or len(buffer) >= _LONGEST_READ:
            break
    header = _HEADER_PATTERN.match(buffer)
    if not header:
        return _ParseResult()
    fields = {
        k.lower(): v
        for k, v in _FIELD_PATTERN.findall(header[0].decode(errors="replace"))
    }
    target_uri = fields.get("warc-target-uri")
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return _ParseResult(target_uri=target_uri)
    algo, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    hasher = hashlib.new(algo if algo in _DIGEST_ALGORITHMS else "sha1")
    remaining = int(length)
    trailer = b""
    for chunk in itertools.chain([buffer[header.end() :]], chunks):
        hasher.update(chunk[:remaining])
        trailer += chunk[remaining : remaining + len(_BLANK_LINE)]
        remaining = max(remaining - len(chunk), 0)
        if len(trailer) >= len(_BLANK_LINE):
            break
    if not trailer.startswith(_BLANK_LINE):
        return _ParseResult(target_uri=target_uri)
    is_valid = algo not in _DIGEST_ALGORITHMS or expected.rstrip("=") in _encode_digest(
        hasher.digest()
    )
    return _ParseResult(
        header.end() + int(length) + len(_BLANK_LINE), is_valid, target_uri
    )


def _parse_gzip_member(chunks: Iterator[bytes]) -> _ParseResult:
    decompressor, bytes_read = zlib.decompressobj(zlib.MAX_WBITS | 16), 0

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal bytes_read
        while not decompressor.eof and (chunk := next(chunks, None)):
            bytes_read += len(chunk)
            while chunk and not decompressor.eof:
                yield decompressor.decompress(chunk, _LONGEST_READ)
                chunk = decompressor.unconsumed_tail

    try:
        result = _parse_plain_record(content := decompress_chunks())
        deque(content, maxlen=0)
    except zlib.error:
        return _ParseResult()
    length = bytes_read - len(decompressor.unused_data)
    return result._replace(length=length) if decompressor.eof else _ParseResult()


def _encode_digest(digest: bytes) -> tuple[str, str]:
    """Return the hex and unpadded lowercase Base32 encodings of a digest."""
    return digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")


def _build_resource_record(fetched_at: str) -> Column:
    block = coalesce("html", lit(""))
    target_uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\r\n]", "")
    id_hash = md5(concat_ws(" ", "page_id", target_uri, lit(fetched_at)))
    uuid = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    headers = (
        "WARC/1.1",
        "WARC-Type: resource",
        "WARC-Record-ID: <urn:uuid:%s>",
        "WARC-Date: %s",
        "WARC-Target-URI: %s",
        "WARC-Block-Digest: sha256:%s",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %s",
    )
    values = uuid, lit(fetched_at), target_uri, sha2(block, 256), octet_length(block)
    blank_line = lit(_BLANK_LINE.decode())
    return concat(
        format_string("\r\n".join(headers), *values), blank_line, block, blank_line
    )
