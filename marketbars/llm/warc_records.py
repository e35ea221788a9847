"""Encode and decode WARC 1.1 response records and revisit records for duplicate payloads."""

import gzip
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_RECORD_END = b"\r\n\r\n"


class PageIdentity(NamedTuple):
    """Fields that identify a record. `tag` and `repeat` distinguish pages with the same ID."""

    page_id: int | None
    url: str | None
    tag: int
    repeat: int = 0

    def record_id(self) -> str:
        """Return a deterministic record ID."""
        return f"<{uuid5(NAMESPACE_URL, f'page:{self.page_id}:{self.tag}:{self.repeat}').urn}>"

    def target(self) -> str:
        """Return the target URI, percent-encoding characters that could break a header line."""
        return quote(self.url, _VISIBLE_ASCII) if self.url else _PLACEHOLDER_URL


class Record(NamedTuple):
    """A parsed record. Size and digest describe the full payload, even though revisits omit it."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)


def encode(
    page: PageIdentity, payload: bytes, date: str, original: PageIdentity | None = None
) -> bytes:
    """Encode a page as one gzip member: a revisit if `original` is given, otherwise a response."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original.record_id()
        fields["WARC-Refers-To-Target-URI"] = original.target()
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = original.page_id
    return gzip.compress(
        _encode_header(_VERSION, fields) + block + _RECORD_END, 6, mtime=0
    )


def decode(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records written by `encode`, raising `ValueError` on a digest mismatch."""
    with gzip.open(archive) as stream:
        while version := stream.readline():
            if version.rstrip() != _VERSION.encode():
                raise ValueError(
                    f"A record starts with {version[:20]!r}, not with {_VERSION}"
                )
            fields = _read_header_fields(iter(stream.readline, b""))
            block = stream.read(int(fields["Content-Length"]))
            if (
                _digest(block) != fields["WARC-Block-Digest"]
                or stream.read(4) != _RECORD_END
            ):
                raise ValueError(f"The block of {fields['WARC-Record-ID']} is damaged")
            yield _parse_record(fields, block)


def _parse_record(fields: Mapping[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(_RECORD_END)
    is_revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"]
    if not is_revisit and _digest(payload) != digest:
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return Record(
        page_id=page_id and int(page_id),
        url=(
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        record_type=fields["WARC-Type"],
        refers_to=refers_to and int(refers_to),
        payload_bytes=int(
            _read_header_fields(iter(http_header.splitlines()[1:]))["Content-Length"]
        ),
        payload_digest=b32decode(digest.removeprefix("sha1:")).hex(),
        payload=None if is_revisit else payload,
    )


def _digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse header fields up to the first blank line."""
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields
