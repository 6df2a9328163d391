"""Derive metadata (WAT) and plain-text (WET) archives from WARC response records.

Every derived record references its response in ``WARC-Refers-To`` and keeps its URI and date. The
metadata contains all of the response's WARC and HTTP headers, plus its digests and their
verification results. IDs and dates depend only on the source, so a rerun writes the same records.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import files, markup, warc
from tillworks.llm.http_messages import Response, parse_response
from tillworks.llm.tasks import Batches, map_batches
from tillworks.llm.warc import Headers, Record

SUFFIXES = {"metadata": "wat", "conversion": "wet"}
HTML_TYPES = ("text/html", "application/xhtml+xml")
# The attribute that holds the linked URL, by tag.
LINK_ATTRIBUTES = {
    "a": "href",
    "link": "href",
    "img": "src",
    "script": "src",
    "iframe": "src",
}


def build(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write a WAT and a WET file for each archive in ``source``, in one pass with no shuffle.

    Returns the target's manifest: ``file``, its ``source`` file, its ``kind`` and ``n_records``,
    excluding the leading ``warcinfo`` record. The manifest is empty if there are no archives.
    Raises `FileExistsError` if the target already has one. See `derive` for the per-record rules.
    """
    target = files.create_output_dir(spark, target)

    def convert_archives(batches: Batches) -> Iterator[list]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            stem, counts = files.task_attempt_filename(), [0, 0]
            filenames = [f"{stem}.warc.{suffix}.gz" for suffix in SUFFIXES.values()]
            wat, wet = (files.open_to_write(f"{target}/{name}") for name in filenames)
            with wat, wet:
                for file, kind in zip((wat, wet), SUFFIXES, strict=True):
                    file.write(_build_warcinfo_record(path, kind).compressed())
                for derived_records in map(derive, warc.iter_records(path)):
                    for i, record in enumerate(derived_records):
                        (wat, wet)[i].write(record.compressed())
                        counts[i] += 1
            yield [filenames, [path] * 2, list(SUFFIXES), counts]

    schema = "file string, source string, kind string, n_records bigint"
    files.write_manifest(
        map_batches(warc.list_files(spark, source), convert_archives, schema), target
    )
    return files.read_manifest(spark, target)


def derive(source: Record) -> list[Record]:
    """Return a response's metadata record, followed by its conversion record if it has one.

    Other record types return an empty list. Only successful HTML or plain-text HTTP responses get
    a conversion record, which contains all visible text, untruncated, and may be empty. If the
    payload cannot be decoded, the error is recorded in the metadata. Headers missing from the
    response are omitted. Responses are not deduplicated.
    """
    fields = warc.headers_to_dict(source.headers)
    if fields.get("warc-type", "").lower() != "response":
        return []
    response = parse_response(source.block)
    digests = {"Block": _verify_digest(fields.get("warc-block-digest"), source.block)}
    payload_metadata = {"Actual-Content-Length": len(source.block)}
    text = None
    if response:
        digests["Payload"] = _verify_digest(
            fields.get("warc-payload-digest"), response.payload
        )
        payload_metadata["HTTP-Response-Metadata"], text = _analyze_response(response)
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": _headers_to_dict(source.headers),
        "Digests": digests,
        "Payload-Metadata": payload_metadata,
    }

    source_key = f"{fields.get('warc-record-id')} {digests['Block']['Value']}"
    record_ids = {kind: _record_id(f"{kind} of {source_key}") for kind in SUFFIXES}

    def build_record(
        kind: str, content_type: str, content: str, concurrent_to: str | None
    ) -> Record:
        block = content.encode()
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_ids[kind],
            "WARC-Date": fields.get("warc-date"),
            "WARC-Target-URI": fields.get("warc-target-uri"),
            "WARC-Refers-To": fields.get("warc-record-id"),
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": (
                fields.get("warc-truncated") if kind == "conversion" else None
            ),
            **{
                f"WARC-Source-{part}-Digest": digest["Value"]
                for part, digest in digests.items()
            },
            "WARC-Block-Digest": warc.digest(block),
            "Content-Type": content_type,
        }
        return Record(
            [field for field in headers.items() if field[1] is not None], block
        )

    metadata_json = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    )
    if text is None:
        return [build_record("metadata", "application/json", metadata_json, None)]
    return [
        build_record(
            "metadata", "application/json", metadata_json, record_ids["conversion"]
        ),
        build_record("conversion", "text/plain; charset=utf-8", text, None),
    ]


def _analyze_response(response: Response) -> tuple[dict, str | None]:
    """Extract a response's metadata and its plain text, if any."""
    version, status, reason, headers, payload = response
    metadata = {
        "Response-Message": {"Version": version, "Status": status, "Reason": reason},
        "Headers": _headers_to_dict(headers),
        "Entity-Length": len(payload),
    }
    media_type = response.media_type() or (
        "text/html" if payload.lstrip()[:1] == b"<" else ""
    )
    if status // 100 != 2 or media_type not in (*HTML_TYPES, "text/plain"):
        return metadata, None
    try:
        text = response.text()
    except ValueError as error:
        return metadata | {"Conversion-Error": str(error)}, None
    if media_type not in HTML_TYPES:
        return metadata, text

    page, links, metas = markup.parse(text), [], []
    for tag, raw_attrs in page.other_tags:
        if tag == "meta":
            metas.append(markup.attributes(raw_attrs))
        elif (attr := LINK_ATTRIBUTES.get(tag)) and (
            url := markup.attributes(raw_attrs).get(attr)
        ):
            links.append({"path": f"{tag.upper()}@/{attr}", "url": url})
    metadata["HTML-Metadata"] = {
        "Head": {"Title": page.title, "Metas": metas},
        "Links": links,
    }
    return metadata, "\n".join(page.blocks())


def _verify_digest(declared: str | None, data: bytes) -> dict:
    """Verify the declared digest, or compute one if missing. ``Verified`` is null if unchecked."""
    algorithm, _, expected = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return {"Value": declared or warc.digest(data), "Verified": None}
    actual = hashlib.new(algorithm, data).digest()
    expected = expected.rstrip("=")
    is_valid = expected == actual.hex() or expected == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
    return {"Value": declared, "Verified": is_valid}


def _headers_to_dict(headers: Headers) -> dict[str, str | list[str]]:
    """Group headers by name. A repeated header maps to a list of its values."""
    grouped = {}
    for name, value in headers:
        grouped.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in grouped.items()
    }


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_warcinfo_record(path: str, kind: str) -> Record:
    """Build a derived file's ``warcinfo`` record, using the date of the first source record."""
    first_headers = warc.headers_to_dict(
        next(warc.iter_records(path), Record([], b"")).headers
    )
    headers = [
        ("WARC-Type", "warcinfo"),
        ("WARC-Record-ID", _record_id(f"{kind} file of {path}")),
        ("WARC-Date", first_headers.get("warc-date", "1970-01-01T00:00:00Z")),
        ("Content-Type", "application/warc-fields"),
    ]
    body = f"software: tillworks\r\ndescription: {kind} records of {path.rpartition('/')[2]}\r\n"
    return Record(headers, body.encode())
