"""Read and write WARC files (ISO 28500) as DataFrames with one binary ``record`` per row."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, xxhash64

from evenhand.functions.memory import raise_malloc_threshold
from evenhand.llm.batches import (
    SLICE_LENGTH,
    map_column,
    named,
    find_run_starts,
    unpack_binary,
)

Headers = Sequence[tuple[str, str]]

_GZIP_WBITS = 31
_RECORD_END = b"\r\n\r\n"
_RECORD_START = b"\nWARC/1."
_BLANK_LINE = re.compile(rb"\n\r*+(?:\n|\Z)")
_BASE32_PAIRS = list(
    map("".join, product("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", repeat=2))
)


def split_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Split a WARC or HTTP message into its start line, ordered headers and body."""
    blank_line = _BLANK_LINE.search(message)
    headers = []
    header_end, body_start = (
        blank_line.span() if blank_line else (len(message), len(message))
    )
    start_line, *lines = message[:header_end].decode(errors="replace").split("\n")
    for line in lines:
        if line[0] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return start_line.strip(), headers, message[body_start:]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    bits = int.from_bytes(hashlib.sha1(content).digest())
    return "sha1:" + "".join(
        [_BASE32_PAIRS[bits >> shift & 1023] for shift in range(150, -1, -10)]
    )


def is_digest_mismatch(expected: str | None, content: bytes) -> bool:
    """Return True if a hex or Base32 digest uses a known algorithm but mismatches ``content``."""
    algorithm, _, value = (expected or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return False
    return value.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


@dataclass(frozen=True)
class Record:
    """A WARC record's ordered headers and content block."""

    headers: Headers
    block: bytes

    @cached_property
    def fields(self) -> dict[str, str]:
        """Header values keyed by lowercased name."""
        return headers_to_dict(self.headers)

    @property
    def is_intact(self) -> bool:
        """Whether the block matches its digest, if it has one."""
        return not is_digest_mismatch(self.fields.get("warc-block-digest"), self.block)

    @classmethod
    def parse(cls, raw: bytes | None) -> Record | None:
        """Parse a WARC record. Return None if it is malformed or its Content-Length is wrong."""
        version, headers, body = split_message(raw or b"")
        length = _parse_content_length(headers)
        if not version.startswith("WARC/") or length is None or len(body) < length:
            return None
        return None if body[length:].strip(b"\r\n") else cls(headers, body[:length])

    def serialize(self) -> bytes:
        """Serialize as WARC 1.1, recomputing Content-Length. CR and LF in headers become spaces."""
        lines = [
            f"{name}: {value}"
            for name, value in self.headers
            if name.lower() != "content-length"
        ]
        if "\r" in (header_text := "".join(lines)) or "\n" in header_text:
            lines = [line.replace("\r", " ").replace("\n", " ") for line in lines]
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"])
        return b"".join([header.encode(), _RECORD_END, self.block, _RECORD_END])


def _parse_content_length(headers: Headers) -> int | None:
    for name, length in headers:
        if name.lower() == "content-length":
            return int(length) if length.isdecimal() and len(length) < 19 else None
    return None


def _gzip_members(records: pa.Array) -> list[list[bytes]]:
    """Compress each record as a gzip member, omitting the trailing zero byte.

    That is the high byte of the record length. At 16 MB or more, an extra empty member supplies it.
    """
    raise_malloc_threshold()
    members = (zlib.compress(record, 1, _GZIP_WBITS) for record in records.to_pylist())
    return [
        [(m + zlib.compress(b"", 1, _GZIP_WBITS) if m[-1] else m)[:-1] for m in members]
    ]


def write_warc(
    records: DataFrame,
    output_dir: str,
    record: str = "record",
    records_per_file: int = 20_000,
) -> None:
    """Write ``.warc.gz`` files to a new directory, one gzip member per record. Nulls are skipped.

    Output goes through Spark's text writer, so a retried task commits its files only once.
    """
    non_null_records = records.select(named(record).alias("record")).filter(
        "record IS NOT NULL"
    )
    members = map_column(
        non_null_records, "record", _gzip_members, "member binary", keep=[]
    )
    writer = members.selectExpr("cast(member AS string)").write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )

    spark = records.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(output_dir)):
        if (name := status.getPath().getName()).endswith(".txt"):
            target = hadoop_path(output_dir, name.removesuffix(".txt") + ".warc.gz")
            if not fs.rename(status.getPath(), target):
                raise OSError(
                    f"Could not rename {name} in {output_dir}; readers would pass it over."
                )


def _split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Split bytes into records by Content-Length. Malformed data extends to the next record."""
    chunks, buffer = iter(chunks), bytearray()

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(b"" if chunk is None else chunk)
        return chunk is not None

    def find_marker(marker: bytes, start: int) -> int:
        while (position := buffer.find(marker, start)) < 0:
            start = max(start, len(buffer) - len(marker))
            if not read_next_chunk():
                return len(buffer)
        return position

    while buffer or read_next_chunk():
        header_end = find_marker(_RECORD_END, 0)
        version, headers, _ = split_message(buffer[:header_end])
        length = _parse_content_length(headers) if version.startswith("WARC/") else None
        end = (
            find_marker(
                _RECORD_START,
                0 if length is None else header_end + len(_RECORD_END) + length,
            )
            + 1
        )
        if (record := bytes(buffer[:end])).strip():
            yield record
        del buffer[:end]


def _iter_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple[int, memoryview]]:
        current_file_id = None
        for batch in batches:
            file_ids, (content, offsets) = batch["file"].to_numpy(), unpack_binary(
                batch["chunk"], np.uint8
            )
            for start_row, end_row in pairwise(
                [*find_run_starts(file_ids), len(file_ids)]
            ):
                # Every chunk is prefixed with a separator. Skip it at the start of a file, where
                # the source had none.
                start = offsets[start_row] + (
                    0 if file_ids[start_row] == current_file_id else len(_RECORD_START)
                )
                current_file_id = file_ids[start_row]
                for offset in range(start, offsets[end_row], SLICE_LENGTH):
                    yield current_file_id, content[
                        offset : min(offset + SLICE_LENGTH, offsets[end_row])
                    ].data

    buffer, buffered_bytes = [], 0
    for _, file_chunks in groupby(iter_chunks(), itemgetter(0)):
        for record in _split_records(map(itemgetter(1), file_chunks)):
            buffer.append(record)
            if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_LENGTH:
                yield pa.record_batch({"record": buffer})
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch({"record": buffer})


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read ordered ``(file, chunk)`` rows, splitting compressed files by record instead of line."""
    compressed = spark.read.text(
        path, lineSep=_RECORD_START.decode(), pathGlobFilter="*.gz"
    ).selectExpr(
        "xxhash64(_metadata.file_path) AS file", "cast(value AS binary) AS chunk"
    )
    uncompressed = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc")
    chunks = compressed.union(uncompressed.select(xxhash64("path"), "content"))
    return chunks.withColumn("chunk", concat(lit(_RECORD_START), "chunk"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc.gz`` and ``.warc`` files at ``path``, one file per task.

    Compressed files are streamed regardless of size; uncompressed files are loaded into memory.
    Malformed data is also returned as rows, which :meth:`Record.parse` rejects.
    """
    return _read_chunks(spark, path).mapInArrow(_iter_record_batches, "record binary")


# Maps each index column to its source header.
_INDEXED_HEADERS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "concurrent_to": "warc-concurrent-to",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "content_type": "content-type",
    "source_payload_digest": "warc-source-payload-digest",
    "block_digest": "warc-block-digest",
}


def index_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Parse each record into its main headers, an ``intact`` flag and its ``block``.

    A record is intact if it is well-formed and matches its block digest. For null or malformed
    records, ``intact`` is false and all other columns are null.
    """

    def parse_batch(raw_records: pa.Array) -> list[list]:
        parsed = list(map(Record.parse, raw_records.to_pylist()))
        return [
            *(
                [rec and rec.fields.get(name) for rec in parsed]
                for name in _INDEXED_HEADERS.values()
            ),
            [rec is not None and rec.is_intact for rec in parsed],
            [rec and rec.block for rec in parsed],
        ]

    schema = ", ".join(
        [
            *[f"{name} string" for name in _INDEXED_HEADERS],
            "intact boolean",
            "block binary",
        ]
    )
    return map_column(records, record, parse_batch, schema, keep=[])
