"""Tests that derived WARC records reference their responses and files round-trip byte for byte.

All responses are synthetic, and some are deliberately corrupted.
"""

import gzip
import hashlib
import json
import random
import zlib

import pytest

from evenhand.llm.markup import Page, parse_page
from evenhand.llm.warc import (
    Record,
    _read_chunks,
    digest,
    index_records,
    read_warc,
    write_warc,
)
from evenhand.llm.warc_derivatives import build_derivatives

HTML = (
    '<!DOCTYPE html><TITLE>Caf&eacute;</TITLE><script>var p = "</p>";</script><!-- <p>ad</p> -->'
    "<p>One <b>bold</b>  é<br>2 < 3<li><a title='a>b' href=\"/x?a=1&amp;b=2\">Link</a>"
)
TEXT = "One bold é\n2 < 3\nLink"


def make_response_record(record_id, body, *http_headers, warc=()):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "\r\n"]).encode() + body
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", record_id), *warc]
    return Record(headers, block).serialize()


def records(table, raw_records):
    return table("record binary", [(raw,) for raw in raw_records])


@pytest.mark.parametrize(
    "unclosed", ["", "<!--", "<script>", "<a ", '<a b="', "<title>"]
)
def test_parse_page_ignores_trailing_unclosed_markup(unclosed):
    assert parse_page(HTML + unclosed * 200_000) == Page("Café", TEXT, ["/x?a=1&b=2"])


def test_parses_character_references_of_any_length():
    # Synthetic overlong character references.
    out_of_range, zero_padded = f"&#{'9' * 5_000};", f"&#{'0' * 5_000}65;"
    page = parse_page(
        f'<a href="{zero_padded}">{out_of_range}{zero_padded}&#0;&#1114109;'
    )
    assert page == Page(None, "\ufffdA\ufffd\U0010fffd", ["A"])


def test_derivatives_preserve_links_headers_and_digests(table):
    payload_digest = "sha256:" + hashlib.sha256(HTML.encode()).hexdigest()
    warc = [
        ("WARC-Date", "2025-02-03T04:05:06Z"),
        ("WARC-Target-URI", "https://example.org/"),
        ("WARC-Payload-Digest", payload_digest),
    ]
    raw = make_response_record(
        "<urn:1>", HTML.encode(), "Vary: a", "Vary: b,", "  c", warc=warc
    )
    rows = build_derivatives(
        records(table, [raw, raw]).selectExpr("*", "1 AS derived")
    ).collect()
    assert rows[:2] == rows[2:]
    metadata, conversion = (Record.parse(row.record) for row in rows[:2])
    for derived in (metadata, conversion):
        assert derived.fields["warc-refers-to"] == "<urn:1>"
        assert set(warc[:2]) < set(derived.headers)
        assert derived.fields["warc-source-payload-digest"] == payload_digest
        assert derived.fields["warc-source-block-digest"] == digest(
            Record.parse(raw).block
        )
        assert derived.fields["warc-block-digest"] == digest(derived.block)
    assert metadata.fields["warc-concurrent-to"] == conversion.fields["warc-record-id"]
    assert conversion.block.decode() == TEXT
    metadata_json = json.loads(metadata.block)
    assert metadata_json["warc_headers"] == [
        list(header) for header in Record.parse(raw).headers
    ]
    assert metadata_json["http_headers"] == [["Vary", "a"], ["Vary", "b, c"]]
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_handles_edge_case_and_malformed_responses(table):
    gzipped = gzip.compress(b"<p>zipped")
    long_text = "word " * 1_000_000
    chunked_body = b"4\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:4],
        len(gzipped) - 4,
        gzipped[4:],
    )
    raw_records = [
        make_response_record(
            "chunked",
            chunked_body,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        make_response_record("latin", "<meta charset=iso-8859-1>é".encode("latin-1")),
        make_response_record(
            "long", long_text.encode(), "Content-Type: text/plain; charset=unheard-of"
        ),
        make_response_record("empty", b""),
        make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        make_response_record(
            "bomb", gzip.compress(bytes(100_000)), "Content-Encoding: gzip"
        ),
        make_response_record(
            "altered", b"now", warc=[("WARC-Payload-Digest", digest(b"then"))]
        ),
        Record(
            [("WARC-Type", "response"), ("WARC-Record-ID", "dns")], b"no http"
        ).serialize(),
        Record([("WARC-Type", "request")], b"GET /").serialize(),
        *[None, b"", make_response_record("cut", b"a body")[:-8]],
    ]
    rows = build_derivatives(
        records(table, raw_records), max_inflated_bytes=1_000
    ).collect()
    texts = {
        r.refers_to: Record.parse(r.record).block
        for r in rows
        if r.warc_type == "conversion"
    }
    expected = {
        "chunked": "zipped",
        "latin": "é",
        "long": long_text,
        "empty": "",
        "altered": "now",
    }
    assert texts == {record_id: text.encode() for record_id, text in expected.items()}
    error_rows = [row for row in rows if row.problem and row.warc_type != "conversion"]
    assert [(row.refers_to, row.problem) for row in error_rows] == [
        ("image", "not_text"),
        ("bomb", "unreadable_encoding"),
        ("altered", "digest_mismatch"),
        ("dns", "not_http"),
        *[(None, "malformed_record")] * 3,
    ]


def test_files_round_trip_with_one_gzip_member_per_record(
    spark, table, tmp_path, tiny_batches
):
    rng = random.Random(1)
    bodies = [
        b"",
        make_response_record("inner", b"x") * 2,
        b"\n" * 500,
        bytes(17 << 20),
    ]
    bodies += [rng.randbytes(rng.randrange(3_000)) for _ in range(50)]
    raw_records = sorted(
        make_response_record(f"<urn:{i}>", body) for i, body in enumerate(bodies)
    )
    write_warc(
        records(table, [*raw_records, None]), f"{tmp_path}/out", records_per_file=5
    )
    records_df = read_warc(spark, f"{tmp_path}/out")
    assert sorted(row.record for row in records_df.collect()) == raw_records
    assert index_records(records_df).filter("intact").count() == len(raw_records)

    members = []
    for path in tmp_path.glob("out/*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == raw_records


def test_reader_recovers_after_corrupt_data(spark, tmp_path):
    truncated = make_response_record("c", b"333")[:-6]
    content = (
        b"stray bytes\n"
        + make_response_record("a", b"1")
        + make_response_record("b", b"2")
        + truncated
    )
    (tmp_path / "damaged.warc").write_bytes(content)
    index = (
        index_records(read_warc(spark, str(tmp_path)))
        .select("record_id", "intact")
        .collect()
    )
    assert index == [(None, False), ("a", True), ("b", True), (None, False)]


def test_empty_table(spark, table, tmp_path):
    write_warc(build_derivatives(records(table, [])), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").collect() == []


def test_compressed_files_are_split_by_record_not_by_line(spark, tmp_path):
    raw_records = [
        make_response_record(f"<urn:{i}>", b"a line\n" * 1_000) for i in range(3)
    ]
    (tmp_path / "lines.warc.gz").write_bytes(gzip.compress(b"".join(raw_records)))
    assert _read_chunks(spark, str(tmp_path)).count() == len(raw_records)
    assert [
        row.record for row in read_warc(spark, str(tmp_path)).collect()
    ] == raw_records
