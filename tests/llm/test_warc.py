"""Derived records of made-up web responses in the encodings that servers send."""

import gzip
import zlib

import pytest

from playrec.llm.warc import derive

PAGE = "<html><p>Füchse &amp; Hasen</p><p>second block</p></html>".encode()


def response(body, *headers):
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", *headers]
    block = "\r\n".join(lines).encode() + b"\r\n\r\n" + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def chunked(body, size=11, end=b"0\r\n\r\n"):
    cut = [body[k : k + size] for k in range(0, len(body), size)]
    return b"".join(f"{len(c):x};part\r\n".encode() + c + b"\r\n" for c in cut) + end


def text_of(record):
    return derive(record)[1][-1].split(b"\r\n\r\n", 1)[1].decode().strip()


RAW = zlib.compressobj(wbits=-15)
DEFLATED = RAW.compress(PAGE) + RAW.flush()


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (PAGE, []),
        (gzip.compress(PAGE), ["Content-Encoding: gzip"]),
        (gzip.compress(PAGE[:20]) + gzip.compress(PAGE[20:]), ["Content-Encoding: x-gzip"]),
        (zlib.compress(PAGE), ["Content-Encoding: deflate"]),
        (DEFLATED, ["Content-Encoding: deflate"]),
        (chunked(PAGE), ["Transfer-Encoding: chunked"]),
        (chunked(PAGE, end=b""), ["Transfer-Encoding: chunked"]),
        (chunked(gzip.compress(PAGE)), ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),
        (PAGE, ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),
    ],
)
def test_text_of_encoded_bodies(body, headers):
    assert text_of(response(body, *headers)) == "Füchse & Hasen\nsecond block"


def test_unknown_encodings_give_no_text():
    assert text_of(response(b"\x8b\x02\x80abc", "Content-Encoding: br")) == ""


def test_repeated_headers_are_all_kept():
    notes = derive(response(PAGE, "Set-Cookie: a=1", "Set-Cookie: b=2"))[0][-1].decode()
    assert "http-set-cookie: a=1\r\n" in notes and "http-set-cookie: b=2\r\n" in notes
