"""Tests for WARC files and their derivatives. All responses, valid or corrupt, are synthetic."""

import gzip
import json
import zlib

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows
from tillworks.llm import derivatives, queries, warc
from tillworks.llm.warc import Record, headers_to_dict
from tillworks.operators.frames import literal_frame

PAGE_HTML = '<title>Café</title><meta name=a content="b"><p>Thé &amp; <a href="/x?a&amp;b">pain</a><p>2'
EXPECTED_TEXT = "Thé & pain\n2"
HTML_CONTENT_TYPE_HEADER = "Content-Type: text/html"


def response(body, *header_lines, status="200 OK", number=1):
    block = "\r\n".join([f"HTTP/1.1 {status}", *header_lines, "", ""]).encode() + body
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "WARC-Target-URI": "https://example.org/é",
        "WARC-Block-Digest": warc.digest(block),
        "WARC-Payload-Digest": "sha256:00",
    }
    return Record(list(headers.items()), block)


def test_derivatives_preserve_source_identity_headers_and_digests():
    source = response(
        PAGE_HTML.encode(),
        HTML_CONTENT_TYPE_HEADER,
        "Set-Cookie: a",
        "Set-Cookie: b",
        " c",
    )
    metadata, conversion = derivatives.derive(source)
    for record in (metadata, conversion):
        headers = headers_to_dict(record.headers)
        assert headers["warc-refers-to"] == "<urn:test:1>"
        assert headers["warc-target-uri"] == "https://example.org/é"
        assert headers["warc-date"] == "2020-02-03T04:05:06Z"
        assert headers["warc-source-block-digest"] == warc.digest(source.block)
        assert headers["warc-source-payload-digest"] == "sha256:00"
        assert headers["warc-block-digest"] == warc.digest(record.block)
    assert (
        headers_to_dict(metadata.headers)["warc-concurrent-to"]
        == headers["warc-record-id"]
    )

    envelope = json.loads(metadata.block)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(source.headers)
    assert [check["Verified"] for check in envelope["Digests"].values()] == [
        True,
        False,
    ]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b c"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "a", "content": "b"}]},
        "Links": [{"path": "A@/href", "url": "/x?a&b"}],
    }


def encode_chunked(body):
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (body[:9], body[9:], b"")
    )


@pytest.mark.parametrize(
    ("body", "lines", "text"),
    [
        (PAGE_HTML.encode(), [], EXPECTED_TEXT),
        (
            PAGE_HTML.encode("latin-1"),
            [f"{HTML_CONTENT_TYPE_HEADER}; charset=ISO-8859-1"],
            EXPECTED_TEXT,
        ),
        (
            PAGE_HTML.encode("utf-16"),
            [f"{HTML_CONTENT_TYPE_HEADER}; charset=nonsense"],
            EXPECTED_TEXT,
        ),
        (
            "<meta charset=koi8-r>да".encode("koi8-r"),
            [f"{HTML_CONTENT_TYPE_HEADER}; charset=hex"],
            "да",
        ),
        (
            zlib.compress(PAGE_HTML.encode()),
            [HTML_CONTENT_TYPE_HEADER, "Content-Encoding: deflate"],
            EXPECTED_TEXT,
        ),
        (
            zstandard.compress(PAGE_HTML.encode()),
            [HTML_CONTENT_TYPE_HEADER, "Content-Encoding: zstd"],
            EXPECTED_TEXT,
        ),
        (
            encode_chunked(gzip.compress(PAGE_HTML.encode())),
            [HTML_CONTENT_TYPE_HEADER, "Transfer-Encoding: gzip, chunked"],
            EXPECTED_TEXT,
        ),
        (
            PAGE_HTML.encode(),
            [HTML_CONTENT_TYPE_HEADER, "Transfer-Encoding: chunked"],
            EXPECTED_TEXT,
        ),
        (b" <p>as is ", ["Content-Type: text/plain"], " <p>as is "),
        (b"", [HTML_CONTENT_TYPE_HEADER], ""),
        (b"\x1fbroken", [HTML_CONTENT_TYPE_HEADER, "Content-Encoding: gzip"], None),
        (b"\x89PNG", ["Content-Type: image/png"], None),
    ],
    ids=range(12),
)
def test_payloads_are_decompressed_and_decoded(body, lines, text):
    _, *conversions = derivatives.derive(response(body, *lines))
    assert [record.block.decode() for record in conversions] == (
        [] if text is None else [text]
    )


def test_only_successful_responses_are_converted():
    assert (
        len(
            derivatives.derive(
                response(b"<p>gone", HTML_CONTENT_TYPE_HEADER, status="404 Not Found")
            )
        )
        == 1
    )
    assert len(derivatives.derive(Record([("WARC-Type", "response")], b""))) == 1
    assert (
        derivatives.derive(Record([("WARC-Type", "request")], b"GET / HTTP/1.1")) == []
    )


@pytest.mark.parametrize("n_lost", [3, 30])
def test_truncated_gzip_file_raises(tmp_path, n_lost):
    (path := tmp_path / "a.warc.gz").write_bytes(
        (response(b"").compressed() * 2)[:-n_lost]
    )
    with pytest.raises(ValueError, match="damaged"):
        list(warc.iter_records(path.as_uri()))


def test_edge_case_records_round_trip_and_produce_derivatives(spark, tmp_path):
    long_text = "word " * 2_000_000
    delimiter_text = "a\r\n\r\nWARC/1.1\r\n"
    texts = ["", long_text, delimiter_text, delimiter_text]
    plain_text_header = "Content-Type: text/plain"
    records = [
        response(text.encode(), plain_text_header, number=len(text)) for text in texts
    ]
    malformed_records = [
        (None, None),
        ([("WARC-Type", "request"), ("X", None), ("Y", "a\nb")], b"\x00"),
    ]
    records_df = with_conflicting_columns(
        literal_frame(spark, records + malformed_records, warc.SCHEMA)
    ).repartition(2)
    warc.write_records(records_df, crawl_dir := str(tmp_path / "crawl"))

    stored = warc.read_records(spark, crawl_dir).select(warc.header("y"), "block")
    expected_blocks = [(None, record.block) for record in records]
    assert_rows_equal(stored, [*expected_blocks, (None, b""), ("a%0Ab", b"\x00")])
    derived = queries.derived_records(spark, crawl_dir)
    conversions = derived.filter("warc_type = 'conversion'").select(
        "refers_to", "content"
    )
    assert_rows_equal(
        conversions, [(f"<urn:test:{len(text)}>", text) for text in texts]
    )
    assert_rows_equal(queries.derived_records(spark, crawl_dir), derived)


def test_reads_external_warc_files_and_rejects_truncated_files(spark, tmp_path):
    (crawl_dir := tmp_path / "a crawl").mkdir()
    assert collect_rows(queries.derived_records(spark, str(crawl_dir))) == []

    uncompressed = gzip.decompress(
        response(PAGE_HTML.encode(), HTML_CONTENT_TYPE_HEADER).compressed()
    )
    (crawl_dir / "one.warc").write_bytes(uncompressed * 2)
    (crawl_dir / "two.warc.gz").write_bytes(gzip.compress(uncompressed * 3))
    manifest = derivatives.build(spark, str(crawl_dir), str(tmp_path / "derived"))
    expected = [
        (kind, count) for kind in ("metadata", "conversion") for count in (2, 3)
    ]
    assert_rows_equal(manifest.select("kind", "n_records"), expected)

    (crawl_dir / "cut.warc").write_bytes(uncompressed[:-20])
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        derivatives.build(spark, str(crawl_dir), str(tmp_path / "again"))
    assert not (tmp_path / "again" / "manifest").exists()
