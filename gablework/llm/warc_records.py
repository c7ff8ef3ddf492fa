"""Format and parse WARC 1.1 response records and identical-payload revisit records."""

from __future__ import annotations

import base64
import hashlib
from urllib.parse import quote

# Standard WARC profile for revisits that omit a payload already stored in an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Used when the URL is missing, because every record requires a target URI.
PLACEHOLDER_URL = "about:invalid"

_DOUBLE_CRLF = b"\r\n\r\n"
# Characters allowed unescaped in a URI, in addition to letters, digits and "_.-~".
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a revisit record if it has an ``original``, otherwise as a response."""
    original = page["original"]
    payload = page["payload"] or b""
    sha1 = page["sha1"] if original else hashlib.sha1(payload).digest()
    n_bytes = page["n_bytes"] if original else len(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": n_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _DOUBLE_CRLF


def parse_record(record: bytes) -> dict:
    """Parse a record, validating its length and, for a response, its payload digest."""
    header, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    payload = (
        body[:length].partition(_DOUBLE_CRLF)[2]
        if fields["WARC-Type"] == "response"
        else None
    )
    is_digest_valid = payload is None or hashlib.sha1(
        payload
    ).digest() == base64.b32decode(digest)
    if not (
        version == "WARC/1.1" and body[length:] == _DOUBLE_CRLF and is_digest_valid
    ):
        raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged.")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "original_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _encode_target_uri(url: str | None) -> str:
    return quote(url or PLACEHOLDER_URL, _URI_SAFE_CHARS)
