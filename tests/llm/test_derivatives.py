"""Tests for derived WARC records and archive I/O. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pyarrow as pa
import pytest

from postroom.llm.derivatives import MAX_INFLATED_BYTES, derive_records
from postroom.llm.markup import page_text
from postroom.llm.warc import format_record, parse_record, read_archives, write_archives
from postroom.session import settings
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_scalable_plan,
    collect_column,
    evaluate,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)

PAGE_HTML = """<html><head><title>Caf&eacute; news</title><meta name=author content="A &amp; B">
<script>var a = "<a href='/hidden'>";</script></head><body><!-- <p>gone</p> -->
<p>First  <b>line</b></p><a href='/next?a=1&amp;b=2'> Next page</a><img src=logo.png></body></html>"""
PAGE_TEXT = "Café news\nFirst line\nNext page"
HTML_CONTENT_TYPE_HEADER = "Content-Type: text/html"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_response(
    name: str, body: bytes, *headers: str, **overrides: str | None
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 All fine", *headers, "", ""]).encode() + body
    fields = {
        "Type": "response",
        "Record_ID": f"<urn:test:{name}>",
        "Target_URI": f"https://site.example/{name}",
        "Date": "2024-01-02T03:04:05Z",
        "IP_Address": "192.0.2.1",
        "Block_Digest": sha1(block),
        "Payload_Digest": sha1(body),
    }
    return format_record(
        {
            f"WARC-{key.replace('_', '-')}": value
            for key, value in (fields | overrides).items()
        },
        block,
    )


def make_records_df(spark, records: list[bytes | None]):
    return create_df(
        spark, {"record": "binary"}, [{"record": record} for record in records]
    )


def collect_derived_records(spark, *records: bytes | None) -> list[dict]:
    return collect_sorted_rows(
        derive_records(with_conflicting_columns(make_records_df(spark, list(records)))),
        "refers_to",
        "warc_type",
        "problem",
    )


def test_conversion_and_metadata_records_reference_source_response(spark):
    source = make_warc_response(
        "page",
        PAGE_HTML.encode(),
        HTML_CONTENT_TYPE_HEADER,
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
        "X-Folded: one\r\n\ttwo",
    )
    source_header, source_block = parse_record(source)
    conversion, duplicate, metadata, _ = collect_derived_records(spark, source, source)
    assert conversion == duplicate and conversion["record_id"] != metadata["record_id"]
    for row in (conversion, metadata):
        derived_header, derived_block = parse_record(row["record"])
        assert (
            derived_header.get("WARC-Type") == row["warc_type"]
            and derived_header.get("WARC-Record-ID") == row["record_id"]
        )
        assert (
            derived_header.get("WARC-Refers-To")
            == row["refers_to"]
            == "<urn:test:page>"
        )
        assert (
            derived_header.get("WARC-Target-URI")
            == row["target_uri"]
            == "https://site.example/page"
        )
        assert derived_header.get("WARC-Date") == row["date"] == "2024-01-02T03:04:05Z"
        assert (
            derived_header.get("WARC-Block-Digest")
            == row["block_digest"]
            == sha1(derived_block)
        )
        assert (
            derived_header.get("WARC-Source-Block-Digest")
            == row["source_block_digest"]
            == sha1(source_block)
        )
        assert (row["source_payload_digest"], row["problem"]) == (
            sha1(PAGE_HTML.encode()),
            None,
        )

    assert parse_record(conversion["record"])[1].decode() == PAGE_TEXT
    envelope = json.loads(parse_record(metadata["record"])[1])["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(source_header.pairs)
    assert http["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "All fine",
    }
    assert http["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a=1", "b=2"],
        "X-Folded": "one two",
    }
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Café news",
            "Metas": [{"name": "author", "content": "A & B"}],
        },
        "Links": [
            {"path": "A@/href", "url": "/next?a=1&b=2", "text": "Next page"},
            {"path": "IMG@/src", "url": "logo.png"},
        ],
    }


def test_decodes_response_bodies(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"".join(
        b"%x;note\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (gzipped[:20], gzipped[20:], b"")
    )
    cases = {
        "chunked": (
            PAGE_TEXT,
            chunked,
            HTML_CONTENT_TYPE_HEADER,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        "header": ("é", b"<p>\xe9", f"{HTML_CONTENT_TYPE_HEADER}; charset=ISO-8859-1"),
        "meta": ("я", b"<meta charset='windows-1251'>\xff", HTML_CONTENT_TYPE_HEADER),
        "mark": ("é", "é".encode("utf-16"), HTML_CONTENT_TYPE_HEADER),
        "unknown": ("a�", b"a\xff", f"{HTML_CONTENT_TYPE_HEADER}; charset=base64"),
        "plain": ("<kept>  as is", b"<kept>  as is", "Content-Type: text/plain"),
        "empty": ("", b"", HTML_CONTENT_TYPE_HEADER),
        "long": (
            "word\n" * 199_999 + "word",
            b"<p>word" * 200_000,
            HTML_CONTENT_TYPE_HEADER,
        ),
    }
    rows = collect_derived_records(
        spark, *[make_warc_response(name, *args) for name, (_, *args) in cases.items()]
    )
    texts = {
        row["refers_to"]: parse_record(row["record"])[1]
        for row in rows
        if row["warc_type"] == "conversion"
    }
    assert texts == {
        f"<urn:test:{name}>": text.encode() for name, (text, *_) in cases.items()
    }
    assert {row["problem"] for row in rows} == {None}


def test_decodes_brotli_zstd_and_chained_content_encodings(spark):
    brotli, zstd = [
        pa.compress(PAGE_HTML.encode(), codec, asbytes=True)
        for codec in ("brotli", "zstd")
    ]
    bodies = {
        "br": brotli,
        "ZSTD": zstd,
        "br, gzip": gzip.compress(brotli),
        "identity": PAGE_HTML.encode(),
    }
    rows = collect_derived_records(
        spark,
        *[
            make_warc_response(
                "a", body, HTML_CONTENT_TYPE_HEADER, f"Content-Encoding: {encoding}"
            )
            for encoding, body in bodies.items()
        ],
    )
    texts = [
        parse_record(row["record"])[1].decode()
        for row in rows
        if row["warc_type"] == "conversion"
    ]
    assert texts == [PAGE_TEXT] * len(bodies)


@pytest.mark.parametrize("coding, codec", [("br", "brotli"), ("zstd", "zstd")])
def test_reports_truncated_invalid_and_oversized_compressed_bodies(
    spark, coding, codec
):
    compress = pa.Codec(codec, compression_level=1).compress
    truncated = compress(PAGE_HTML.encode(), asbytes=True)[:-9]
    oversized = compress(bytes(MAX_INFLATED_BYTES + 1), asbytes=True)
    records = [
        make_warc_response(
            "a", body, HTML_CONTENT_TYPE_HEADER, f"Content-Encoding: {coding}"
        )
        for body in (truncated, PAGE_HTML.encode(), oversized)
    ]
    actual = [
        (row["warc_type"], row["problem"])
        for row in collect_derived_records(spark, *records)
    ]
    assert actual == [("metadata", "the compressed body is broken or too large")] * len(
        records
    )


def test_reports_malformed_records(spark):
    valid_record = make_warc_response("whole", b"text", HTML_CONTENT_TYPE_HEADER)
    malformed = [
        None,
        b"",
        b"junk",
        valid_record[:-9],
        valid_record + b"more",
        make_warc_response("nameless", b"", Record_ID=None),
    ]
    recoverable = [
        make_warc_response(
            "a",
            b"\x89PNG",
            "Content-Type: image/png",
            Block_Digest=None,
            Target_URI=None,
        ),
        make_warc_response(
            "b", b"not gzip", HTML_CONTENT_TYPE_HEADER, "Content-Encoding: gzip"
        ),
        make_warc_response(
            "c", b"text", HTML_CONTENT_TYPE_HEADER, Block_Digest=sha1(b"other")
        ),
    ]
    rows = collect_derived_records(
        spark,
        *malformed,
        *recoverable,
        make_warc_response("asked", b"", Type="request"),
    )
    assert all(
        row["problem"] and row["record"] is None for row in rows[: len(malformed)]
    )
    assert [(row["warc_type"], row["problem"]) for row in rows[len(malformed) :]] == [
        ("metadata", None),
        ("metadata", "the compressed body is broken or too large"),
        ("conversion", "wrong block digest"),
        ("metadata", "wrong block digest"),
    ]


def test_empty_input_and_no_shuffle(spark):
    result = derive_records(make_records_df(spark, []))
    assert_scalable_plan(result)
    assert result.count() == 0 and "Exchange" not in get_query_plan(result)


def test_extracts_text_from_malformed_html(spark):
    pages = [
        None,
        "",
        "a < b <i title='x>y'>c",
        "<P>one<BR/>two<script>never closed",
        "&#" + "9" * 5000,
        "<" * 50_000,
    ]
    assert evaluate(spark, page_text, pages) == [
        None,
        "",
        "a < b c",
        "one\ntwo",
        *pages[4:],
    ]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archive_round_trip_is_lossless(spark, tmp_path, tiny_pieces, compression):
    responses = [
        make_warc_response(str(i), bytes(range(256)) + b"\r\n" * i) for i in range(20)
    ]
    records = [
        *responses,
        make_warc_response("archive", b"".join(responses)),
        format_record({"WARC-Type": "resource"}, b""),
    ]
    write_archives(
        make_records_df(spark, [*records, None]).repartition(2),
        str(tmp_path / "out"),
        compression,
    )
    assert collect_column(
        read_archives(spark, str(tmp_path / "out")), "record"
    ) == sorted(records)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        make_warc_response("first", b"short"),
        make_warc_response("large", bytes(17 << 20)),
        make_warc_response("last", b""),
    ]
    write_archives(
        make_records_df(spark, records).coalesce(1), str(tmp_path / "new archives")
    )
    (archive,) = (tmp_path / "new archives").glob("*.warc.gz")
    members, remaining = [], archive.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [sha1(member) for member in members if member] == [
        sha1(record) for record in records
    ]
    assert read_archives(spark, str(archive)).count() == len(records)


def test_empty_archive_round_trip(spark, tmp_path):
    write_archives(make_records_df(spark, [None]), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).count() == 0


def test_reads_multi_member_gzip_and_split_uncompressed_archives(spark, tmp_path):
    records = [
        make_warc_response(str(i), PAGE_HTML.encode(), HTML_CONTENT_TYPE_HEADER)
        for i in range(40)
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:10]))
    )
    (tmp_path / "divided.warc").write_bytes(b"".join(records[10:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert collect_column(read_archives(spark, str(tmp_path)), "record") == sorted(
            records
        )
