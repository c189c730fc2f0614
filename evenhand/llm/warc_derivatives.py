"""Generate linked metadata and plain-text conversion records from WARC response records."""

from __future__ import annotations

import hashlib
import io
import json
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from evenhand.llm.batches import map_column
from evenhand.llm.markup import Page, parse_page
from evenhand.llm.warc import (
    Record,
    headers_to_dict,
    is_digest_mismatch,
    digest,
    split_message,
)

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# Number of leading bytes scanned for a charset declaration, per the HTML standard.
_CHARSET_SNIFF_BYTES = 1024
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_URL_NAMESPACE = uuid.NAMESPACE_URL.bytes
_DEFAULT_DATE = "1970-01-01T00:00:00Z"


def _dechunk_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers store the decoded body but keep the header; such bodies are returned unchanged.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return b"".join(chunks) or body
    return b"".join(chunks)


def _decompress_payload(payload: bytes, encoding: str, max_bytes: int) -> bytes | None:
    if encoding in ("", "identity"):
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(wbits)
            try:
                content = decompressor.decompress(payload, max_bytes)
            except zlib.error:
                continue
            return content if decompressor.eof else None
    return None


def _decode_content(content: bytes, content_type: str) -> str:
    match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, _CHARSET_SNIFF_BYTES
    )
    try:
        text = content.decode(match[1].decode() if match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    return text.removeprefix("\ufeff")


def _read_payload(
    payload: bytes, http_fields: dict, max_bytes: int
) -> tuple[Page | None, str | None]:
    """Parse the payload, returning ``(page, None)`` on success or ``(None, problem)`` on failure."""
    content_type = http_fields.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, "not_text"
    content = _decompress_payload(
        payload, http_fields.get("content-encoding", "").lower(), max_bytes
    )
    if content is None:
        return None, "unreadable_encoding"
    text = _decode_content(content, content_type)
    return parse_page(text) if media_type in _HTML_TYPES else Page(None, text, []), None


def _uuid5_urn(name: str) -> str:
    """Return the UUIDv5 URN for ``name`` without constructing a ``UUID`` object."""
    sha = hashlib.sha1(_URL_NAMESPACE + name.encode()).hexdigest()
    variant = "89ab"[int(sha[16], 16) % 4]
    return f"<urn:uuid:{sha[:8]}-{sha[8:12]}-5{sha[13:16]}-{variant}{sha[17:20]}-{sha[20:32]}>"


def _derive_records(raw: bytes | None, max_bytes: int) -> list[tuple]:
    source = Record.parse(raw)
    if source is None:
        return [(None, None, None, None, "malformed_record", None)]
    if source.fields.get("warc-type", "").lower() != "response":
        return []

    if source.block.startswith(b"HTTP/"):
        status_line, http_headers, raw_body = split_message(source.block)
        http_fields = headers_to_dict(http_headers)
        is_chunked = "chunked" in http_fields.get("transfer-encoding", "").lower()
        payload = _dechunk_body(raw_body) if is_chunked else raw_body
        page, problem = _read_payload(payload, http_fields, max_bytes)
    else:
        status_line, http_headers, page, problem = None, [], None, "not_http"
        raw_body = payload = source.block

    block_digest, payload_digest = map(
        source.fields.get, ("warc-block-digest", "warc-payload-digest")
    )
    payload_mismatch = is_digest_mismatch(
        payload_digest, payload
    ) and is_digest_mismatch(payload_digest, raw_body)
    if payload_mismatch or not source.is_intact:
        problem = "digest_mismatch"
    block_digest, payload_digest = block_digest or digest(
        source.block
    ), payload_digest or digest(payload)
    source_id = source.fields.get("warc-record-id") or _uuid5_urn(digest(raw))
    uri = source.fields.get("warc-target-uri")

    def build_row(
        warc_type: str, content_type: str, block: bytes, concurrent_to: str | None
    ) -> tuple:
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": _uuid5_urn(f"{warc_type} {source_id}"),
            "WARC-Date": source.fields.get("warc-date") or _DEFAULT_DATE,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Source-Block-Digest": block_digest,
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        record = Record([header for header in headers.items() if header[1]], block)
        return (
            warc_type,
            headers["WARC-Record-ID"],
            source_id,
            uri,
            problem,
            record.serialize(),
        )

    conversions = []
    if page:
        text = page.text.encode(errors="replace")
        conversions.append(
            build_row("conversion", "text/plain; charset=utf-8", text, None)
        )
    metadata = {
        "warc_headers": source.headers,
        "http_status_line": status_line,
        "http_headers": http_headers,
        "payload_length": len(payload),
        "title": page and page.title,
        "links": page.links if page else [],
        "problem": problem,
    }
    conversion_id = conversions[0][1] if conversions else None
    metadata_row = build_row(
        "metadata", "application/json", json.dumps(metadata).encode(), conversion_id
    )
    return [metadata_row, *conversions]


def build_derivatives(
    records: DataFrame, record_col: str = "record", max_inflated_bytes: int = 64 << 20
) -> DataFrame:
    """Convert each WARC response into a ``metadata`` and a plain-text ``conversion`` record.

    Both reference the response in ``WARC-Refers-To`` and copy its target URI, date and digests.
    The metadata record references the conversion in ``WARC-Concurrent-To``, and its JSON block
    contains all of the response's WARC and HTTP headers in order, plus the page title and links.
    Record IDs are derived from the response ID, so they are stable across reruns and task retries.
    Runs in a single pass with no shuffle.

    Missing IDs and digests are computed, and a missing date defaults to the Unix epoch.
    Non-response records are skipped, rows are not deduplicated, other columns are ignored, and
    empty input returns no rows. An empty page produces an empty conversion record. ``problem`` is
    null or one of:

    - ``malformed_record``: the input is null, truncated or not a WARC record. One row is emitted,
      with all other columns null.
    - ``not_http``, ``not_text``, ``unreadable_encoding`` (also used when the decompressed body
      would exceed ``max_inflated_bytes``): only the metadata record is emitted.
    - ``digest_mismatch``: the response failed digest validation. It is still converted.

    Returns:
        A DataFrame with ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``problem``
        and the serialized ``record`` for :func:`evenhand.llm.warc.write_warc`.
    """

    def derive_batch(column: pa.Array) -> list[list]:
        return [
            [_derive_records(raw, max_inflated_bytes) for raw in column.to_pylist()]
        ]

    schema = (
        "derived array<struct<warc_type: string, record_id: string, refers_to: string, "
        "target_uri: string, problem: string, record: binary>>"
    )
    return map_column(records, record_col, derive_batch, schema, keep=[]).select(
        inline("derived")
    )
