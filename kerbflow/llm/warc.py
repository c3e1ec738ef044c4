"""Read the records of WARC files (ISO 28500) as hashed byte spans.

Files named ``*.warc`` or ``*.warc.gz`` (one gzip member per record) are streamed through
``pyarrow.fs``, so neither a file nor a record has to fit in memory. Unparseable bytes form a span
with a null ``record_id`` that extends to the next valid record, so every byte belongs to exactly
one span.
"""

import hashlib
import io
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from kerbflow import filesystem
from kerbflow.llm.execution import Batches, map_batches

SPAN_SCHEMA = "file string, offset long, length long, record_id string, sha256 string"

_SPAN_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
_PLAIN_START = b"WARC/"
_GZIP_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r?$")
_RECORD_ID = re.compile(rb"(?im)^warc-record-id:[ \t]*(\S+)")
_MAX_HEADER_BYTES = 1 << 18
_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 22

_RecordParser = Callable[[io.BufferedReader, int, int], tuple[int, bytes] | None]


def read_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Read WARC files recursively as ``SPAN_SCHEMA`` rows; ``file`` is relative to ``folder``."""
    reader = spark.read.format("binaryFile")
    files = reader.load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    scan = partial(_scan_files, folder=filesystem.qualify_uri(spark, folder))
    return map_batches(files.select("_metadata.file_path"), scan, SPAN_SCHEMA)


def _scan_files(batches: Batches, folder: str) -> Batches:
    _, root = FileSystem.from_uri(folder)
    for file_uri in (
        uri for batch in batches for uri in batch["file_path"].to_pylist()
    ):
        fs, path = FileSystem.from_uri(quote(file_uri, safe=string.printable))
        relative_path = path.removeprefix(root).lstrip("/")
        is_gzipped = relative_path.endswith(".gz")
        record_format = (
            (_GZIP_START, _parse_gzip_record)
            if is_gzipped
            else (_PLAIN_START, _parse_plain_record)
        )
        with fs.open_input_file(path) as source:
            spans = _iter_spans(
                io.BufferedReader(source, _BUFFER_BYTES), source.size(), *record_format
            )
            for rows in batched(((relative_path, *span) for span in spans), 10_000):
                columns = list(map(pa.array, zip(*rows), _SPAN_TYPES))
                yield pa.record_batch(
                    columns, ["file", "offset", "length", "record_id", "sha256"]
                )


def _iter_spans(
    stream: io.BufferedReader, size: int, marker: bytes, parse_record: _RecordParser
) -> Iterator[tuple[int, int, str | None, str]]:
    def build_span(
        start: int, end: int, header: bytes = b""
    ) -> tuple[int, int, str | None, str]:
        digest = hashlib.sha256()
        for chunk in _read_chunks(stream, start, end):
            digest.update(chunk)
        id_match = _RECORD_ID.search(header)
        return (
            start,
            end - start,
            id_match and id_match[1].decode(errors="replace"),
            digest.hexdigest(),
        )

    last_end = position = 0
    while position < size:
        if record := parse_record(stream, position, size):
            if last_end < position:
                yield build_span(last_end, position)
            yield build_span(position, *record)
            last_end = position = record[0]
        else:
            position = _find_marker(stream, marker, position + 1, size)
    if last_end < size:
        yield build_span(last_end, size)


def _read_chunks(stream: io.BufferedReader, start: int, end: int) -> Iterator[bytes]:
    stream.seek(start)
    return (
        stream.read(min(_CHUNK_BYTES, end - offset))
        for offset in range(start, end, _CHUNK_BYTES)
    )


def _find_marker(stream: io.BufferedReader, marker: bytes, start: int, end: int) -> int:
    """Return the offset of the next ``marker``, or ``end`` if there is none."""
    overlap = b""
    for chunk in _read_chunks(stream, start, end):
        if (index := (overlap + chunk).find(marker)) >= 0:
            return start - len(overlap) + index
        start = start + len(chunk)
        overlap = chunk[1 - len(marker) :]
    return end


def _parse_plain_record(
    stream: io.BufferedReader, start: int, size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``start``; None if invalid or truncated."""
    header_end = _find_marker(
        stream, _BLANK_LINE, start, min(start + _MAX_HEADER_BYTES, size)
    )
    header = b"".join(_read_chunks(stream, start, header_end))
    length_match = _CONTENT_LENGTH.search(header)
    if not _VERSION_LINE.match(header) or not length_match:
        return None
    block_end = header_end + len(_BLANK_LINE) + int(length_match[1])
    end = block_end + len(_BLANK_LINE)
    is_terminated = (
        end <= size and b"".join(_read_chunks(stream, block_end, end)) == _BLANK_LINE
    )
    return (end, header) if is_terminated else None


def _parse_gzip_record(
    stream: io.BufferedReader, start: int, size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and WARC header of the gzip member at ``start``.

    Returns None if the member is corrupt, is truncated or does not contain a record.
    """
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    end = start
    for chunk in _read_chunks(stream, start, size):
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        end += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof:
            is_record = _VERSION_LINE.match(prefix)
            return (end, prefix.partition(_BLANK_LINE)[0]) if is_record else None
    return None
