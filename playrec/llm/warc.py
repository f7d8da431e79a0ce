"""Derived WARC records: metadata and plain text for archived web responses.

Each response record gives two records that refer to it: a ``metadata`` record with what its headers say,
and a ``conversion`` record with its text. Both keep the response's address and date, have digests of
their own, and get ids that depend only on the response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT = re.compile(rb"\r?\n\r?\n")
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_SKIPPED = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.DOTALL | re.IGNORECASE)
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    r"|section|table|td|th|title|tr|ul)\b[^>]*>",
    re.IGNORECASE,
)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)

SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "content_type string, block_digest string, source_digest string, record binary"
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(data: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and named fields, in order; a line that starts with white space continues the one above."""
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", data.decode("utf-8", "replace")).splitlines() or [""]
    fields = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip().lower(), value.strip()) for name, _, value in fields]


def _cut(data: bytes) -> tuple[bytes, bytes]:
    head, *rest = _SPLIT.split(data, maxsplit=1)
    return head, rest[0] if rest else b""


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks as one piece; one that is not in chunks, or no longer, stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length
        at += 2 if body[at : at + 2] == b"\r\n" else body[at : at + 1] == b"\n"
    # Archives cut long responses off, so the last chunk may be missing.
    return b"".join(parts) if parts and at >= len(body) else body


def _inflated(body: bytes, encoding: str) -> bytes | None:
    """A compressed body's content, as far as it is whole; None for encodings without a decoder here."""
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return None
    # Archives often keep the header of a body that they have stored decompressed.
    for kind in (zlib.MAX_WBITS | 32, *([-zlib.MAX_WBITS] if encoding == "deflate" else [])):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(kind)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            if not parts:
                continue
        return b"".join(parts)
    return body


def content(payload: bytes, fields: dict[str, str]) -> bytes:
    """A response's content without its transfer and content encodings; empty if one is unknown."""
    body = _unchunked(payload) if "chunked" in fields.get("transfer-encoding", "").lower() else payload
    for encoding in reversed(fields.get("content-encoding", "").lower().split(",")):
        body = _inflated(body, encoding.strip())
        if body is None:
            return b""
    return body


def plain_text(payload: bytes, content_type: str) -> str:
    """A payload's text, one line per block; markup is removed from HTML only."""
    if content_type and not re.search(r"text|html|xml|json", content_type, re.IGNORECASE):
        return ""
    named = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        text = payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    if "html" in content_type.lower() or not content_type:
        text = unescape(_TAG.sub("", _BREAK.sub("\n", _SKIPPED.sub(" ", text))))
    lines = (" ".join(line.split()) for line in text.splitlines())
    return "\n".join(line for line in lines if line)


def derive(record: bytes) -> list[tuple]:
    """The metadata and conversion records of one response record; none for other records."""
    head, block = _cut(record)
    version, named = _headers(head)
    fields = dict(named)
    if not version.startswith("WARC/") or fields.get("warc-type", "").lower() != "response":
        return []
    length = fields.get("content-length", "")
    block = block[: int(length)] if length.isdigit() else block
    http, payload = _cut(block)
    status, http_named = _headers(http)
    http_fields = dict(http_named)
    source, uri = fields.get("warc-record-id", ""), fields.get("warc-target-uri", "")
    payload_digest = fields.get("warc-payload-digest") or digest(payload)
    notes = [("http-status", (status.split() + ["", ""])[1]), ("source-block-digest", fields.get("warc-block-digest", ""))]
    notes += [(f"http-{name}", value) for name, value in http_named]
    text = plain_text(content(payload, http_fields), http_fields.get("content-type", ""))
    made = []
    for kind, content_type, body in (
        ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in notes if v)),
        ("conversion", "text/plain", text),
    ):
        data = body.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        lines = {
            "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source, "WARC-Target-URI": uri,
            "WARC-Date": fields.get("warc-date", ""), "WARC-Block-Digest": digest(data),
            "WARC-Source-Payload-Digest": payload_digest, "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        written = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v) + "\r\n"
        made.append(
            (record_id, kind, source, uri, lines["WARC-Date"], content_type, lines["WARC-Block-Digest"],
             payload_digest, written.encode() + data + b"\r\n\r\n")
        )
    return made


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records for every response in ``record_col`` (whole WARC records).

    ``record`` is the new record as it stands in a WARC file; the other columns repeat its headers.
    Chunked, gzip and deflate bodies are decoded first; text in another encoding stays empty.
    Null values and records of other types give nothing. Repeated responses give repeated records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        kinds = [pa.string()] * (len(names) - 1) + [pa.binary()]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = [r for v in batch.column(0)[start : start + 256] if v.is_valid for r in derive(v.as_py())]
                columns = list(zip(*rows, strict=True)) or [[]] * len(names)
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return responses.select(F.col(f"`{record_col}`").cast("binary")).mapInArrow(run, SCHEMA)
