"""Codec, packing plan, page text and archive records, without Spark."""

import time
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from playrec.llm import html_text
from playrec.llm.html_text import main_text
from playrec.llm.packing import Capacity, plan_packing
from playrec.llm.token_codec import BLOCK_IDS, decode_segment, encode_segment
from playrec.llm.tokens import END_ID, WordTokenizer
from playrec.llm.warc import derive, digest


@pytest.mark.parametrize("n", [1, 2, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1, 3 * BLOCK_IDS + 7])
def test_token_segments_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 65535, n), np.full(n, 65534), rng.zipf(1.3, n) % 500):
        docs, counts, found = decode_segment(encode_segment(np.array([7]), np.array([n]), ids))
        assert docs.tolist() == [7] and counts.tolist() == [n] and (found == ids).all()


def test_blocks_are_read_alone_and_checked():
    ids = np.arange(3 * BLOCK_IDS) % 999
    data = encode_segment(np.array([1]), np.array([len(ids)]), ids)
    assert (decode_segment(data, range(1, 2))[2] == ids[BLOCK_IDS : 2 * BLOCK_IDS]).all()
    damaged = data[:-1] + bytes([data[-1] ^ 1])
    assert (decode_segment(damaged, range(0, 2))[2] == ids[: 2 * BLOCK_IDS]).all()
    with pytest.raises(ValueError, match="damaged block 2"):
        decode_segment(damaged)


def test_word_lookup_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    # Made-up texts with odd white space, special tokens and combining marks.
    texts = [None, "", " \n", "a<|endoftext|>b", "a\x1cb c\xa0d", "don't 's", "É ́A ΣΑΣ", "<|STARTOFTEXT|> x", "x y x"]
    ids, counts = WordTokenizer(path).encode(texts)
    expected = [[*plain.encode(t or "", add_special_tokens=False).ids, END_ID] for t in texts]
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("capacity", [Capacity(), Capacity(documents=3), Capacity(attention=4096**2 // 2 + 4096**2 // 2)])
def test_packing_plan_respects_every_capacity(capacity):
    rng = np.random.default_rng(1)
    lengths, numbers = np.unique(rng.integers(1, 4097, 3000), return_counts=True)
    bins: dict[int, list[tuple[int, int]]] = {}
    placed = dict.fromkeys(lengths.tolist(), 0)
    for length, rank, count, first, offset in plan_packing(dict(zip(lengths.tolist(), numbers.tolist())), capacity):
        assert rank == placed[length]
        placed[length] += count
        for k in range(count):
            bins.setdefault(first + k, []).append((offset, length))
    assert list(placed.values()) == numbers.tolist()
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity.tokens and len(pieces) <= capacity.documents
        assert sum(length**2 for _, length in pieces) <= capacity.attention
    if capacity == Capacity():
        assert len(bins) <= 1.02 * -(-int((lengths * numbers).sum()) // capacity.tokens)


def test_main_text_keeps_the_article_only():
    # A made-up page.
    body = "This sentence, like the others, is long enough to be read as text. "
    page = f"""<html><head><title>t</title><script>var a="<p>x</p>";</script></head><body>
    <nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class="side-bar sidebar"><p>{body * 3}</div>
    <article><header><h1>The  headline</h1></header><p>{body}<b>{body}</b><p>Yes.<p>Fish &amp; chips<br>{body}</p>
    <div class="comments"><p>{body}</p></div></article><form><p>{body}</p></form><footer>&copy; x</footer>"""
    text = body.strip()
    assert main_text(page) == f"The headline\n\n{text} {text}\n\nYes.\n\nFish & chips {text}"
    assert [main_text(t) for t in (None, "", "<nav>a</nav>", "<")] == ["", "", "", "<"]


def test_main_text_keeps_every_section():
    # A made-up page.
    body = "This sentence, like the others, is long enough to be read as text."
    parts = ["Headline", *[body] * 4, "Part two", *[body] * 6]
    first, second = ("".join(f"<p>{t}</p>" for t in part) for part in (parts[1:5], parts[6:]))
    page = f"<body><article><section><h1>Headline</h1>{first}</section><section><h2>Part two</h2>{second}</section></article>"
    assert main_text(page).split("\n\n") == parts


def test_paths_decide_where_names_say_nothing(monkeypatch):
    # A made-up page of nameless elements.
    body = "This sentence, like the others, is long enough to be read as text."
    page = f"""<div><ul><li><a href=/>Home</a><li><a href=/n>News</a><li>More</ul></div>
    <div><h1><a href=/1>Headline</a></h1><p>{body}</p><p>{body} {body}</p><table><tr><td>1<td>2</table></div>
    <div><span>All rights reserved</span></div>"""
    assert main_text(page).split("\n\n") == ["Headline", body, f"{body} {body}", "1", "2"]
    monkeypatch.setattr(html_text, "path_scores", lambda found: {b.path: 1.0 for b in found})
    assert "All rights reserved" in main_text(page)


def test_main_text_keeps_blocks_whole():
    # A made-up page: unknown elements, a control, linked blocks and a stray quote.
    body = "This sentence, like the others, is long enough to be read as text."
    page = f"""<article><header><h1><a href=/1>Headline</a></h1></header><p data-x=it's>{body} An <acronym>HTML</acronym>
    <x-note>page</x-note><picture><img src=a></picture>.<button>Copy</button></p><p><a href=/2>{body}</a></p>
    <p>It's {body}</p><ul><li><a href=/3>Next</a><li><a href=/4>Last</a></ul></article>"""
    assert main_text(page).split("\n\n") == ["Headline", f"{body} An HTML page.", body, f"It's {body}"]


@pytest.mark.parametrize("part", ["<a ", "<div>", '<a b=">" ', "<button>", "</div ", "<p data=it's>x", "<b title='"])
def test_broken_pages_take_time_in_proportion(part):
    # Made-up pages; at the square of their length they would take minutes.
    start = time.perf_counter()
    main_text("<p>x</p>" + part * 50_000 + ">")
    assert time.perf_counter() - start < 30


@pytest.mark.parametrize(
    "start",
    [
        "<script>for(i=0;i<n;i++) x+=i;</script><div>",
        "<script>a='<b title=\"';</script><div>",
        '<div class="overflow-hidden">',
        '<div class="hidden md:block">',
        '<div class="has-sidebar">',
        '<div class="layout sidebar-left">',
    ],
)
def test_main_text_survives_scripts_and_wrappers(start):
    # Made-up pages.
    body = "This sentence, like the others, is long enough to be read as text."
    rest = f'<div hidden><p>{body}</p></div><div class="comments"><p>{body * 20}</p></div><script>x</script>'
    assert main_text(f"<body>{start}<h1>Headline</h1><p>{body}</p><p>{body}</p></div>{rest}") == f"Headline\n\n{body}\n\n{body}"


def test_records_refer_to_their_response():
    # A made-up archive record.
    payload = b"<p>One &amp; two<script>x</script><p>three"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://x/\r\n"
    record = head + b"Content-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"
    metadata, conversion = derive(record)
    assert (metadata[1], conversion[1]) == ("metadata", "conversion")
    assert {r[2] for r in (metadata, conversion)} == {"<urn:a>"} and metadata[0] != conversion[0]
    assert conversion[7] == digest(payload) and b"One & two\nthree" in conversion[8]
    assert b"http-content-type: text/html" in metadata[8]
    assert derive(record) == [metadata, conversion] and derive(b"") == derive(record.replace(b"response", b"request")) == []
