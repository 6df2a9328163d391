"""Parse archived HTTP responses into status, headers and raw payload, and decode their text."""

import codecs
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

from zstandard import ZstdDecompressor, ZstdError

from tillworks.llm.warc import Headers, headers_to_dict, parse_fields

# A payload that decompresses to this size or more is treated as a compression bomb.
MAX_BODY_BYTES = 2**27

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_LINE_PATTERN = re.compile(r"(HTTP/\S+) +(\d{3}) *(.*)")
_CHUNK_HEADER_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Response(NamedTuple):
    version: str
    status: int
    reason: str
    headers: Headers
    payload: bytes

    def media_type(self) -> str:
        return (
            headers_to_dict(self.headers)
            .get("content-type", "")
            .partition(";")[0]
            .strip()
            .lower()
        )

    def text(self) -> str:
        """Decode the payload to text. Raises `ValueError` if content or transfer decoding fails."""
        fields, body = headers_to_dict(self.headers), self.payload
        encodings = f"{fields.get('content-encoding', '')},{fields.get('transfer-encoding', '')}"
        for encoding in reversed(encodings.lower().replace(",", " ").split()):
            body = _decode_body(encoding, body)

        bom_charsets = [
            name for bom, name in _BOM_ENCODINGS.items() if body.startswith(bom)
        ]
        declared_charsets = _CHARSET_PATTERN.findall(
            f"{fields.get('content-type')} {body[:1024].decode('latin-1')}"
        )
        for charset in bom_charsets + declared_charsets:
            with suppress(LookupError, UnicodeError):
                name = codecs.lookup(charset).name
                text = body.decode(
                    "cp1252" if name in ("iso8859-1", "ascii") else name, "replace"
                )
                return (
                    text if name == "utf-8" else text.encode(errors="replace").decode()
                )
        return body.decode(errors="replace")


def parse_response(block: bytes) -> Response | None:
    """Parse a WARC record block as an HTTP response, or return None if it is not one."""
    separator = _HEADER_END_PATTERN.search(block)
    status_line, *lines = (
        block[: separator.start()].decode(errors="replace").rstrip().split("\n")
    )
    if not (status := _STATUS_LINE_PATTERN.match(status_line.strip())):
        return None
    return Response(
        status[1],
        int(status[2]),
        status[3],
        parse_fields(lines),
        block[separator.end() :],
    )


def _decode_body(encoding: str, body: bytes) -> bytes:
    try:
        match encoding:
            case "identity":
                return body
            case "chunked":
                return _decode_chunked(body)
            case "gzip" | "x-gzip" | "deflate":
                has_header = body[:1] == b"\x1f" or int.from_bytes(body[:2]) % 31 == 0
                wbits = zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
                body = zlib.decompressobj(wbits).decompress(body, MAX_BODY_BYTES)
            case "zstd":
                body = ZstdDecompressor().stream_reader(body).read(MAX_BODY_BYTES)
            case _:
                raise ValueError(f"unknown coding {encoding}")
    except (zlib.error, ZstdError) as error:
        raise ValueError(f"broken coding {encoding}") from error
    if len(body) == MAX_BODY_BYTES:
        raise ValueError("compression bomb")
    return body


def _decode_chunked(body: bytes) -> bytes:
    """Dechunk a body, or return it as is if unchunked: some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER_PATTERN.match(body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    return b"".join(chunks) if header or chunks else body
