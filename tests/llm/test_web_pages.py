"""Reading archived pages: encodings, odd markup and time that grows with length alone.

All pages are made up for the tests."""

import gzip
import re
import time
import zlib

import pytest

from txwatch.llm import warc

PAGE = "<title>A &amp; b</title><p>Grüße <a class=x href='/1?a=1&amp;b=2'>one</a> <!-- no --><script>var a = '<p>';</script>end"
SCHEMA = "record_id string, target_uri string, date string, block binary, payload_digest string, content int"


def chunked(data, size=7):
    parts = [data[i : i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x;x=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def test_encoded_bodies_and_known_digests(spark):
    data = PAGE.encode()
    raw = zlib.compressobj(wbits=-15)
    bodies = [
        (data, ""), (chunked(data), "Transfer-Encoding: chunked\r\n"), (gzip.compress(data), "Content-Encoding: gzip\r\n"),
        (chunked(gzip.compress(data[:50]) + gzip.compress(data[50:])), "transfer-encoding: Chunked\r\nContent-Encoding: gzip\r\n"),
        (zlib.compress(data), "Content-Encoding: deflate\r\n"), (raw.compress(data) + raw.flush(), "Content-Encoding: deflate\r\n"),
        (data, "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n"),  # decoded before it was stored
    ]
    rows = [(f"<urn:{i}>", "u", "d", f"HTTP/1.1 200 OK\r\n{head}\r\n".encode() + body, "sha1:X" if i == 1 else None, 1) for i, (body, head) in enumerate(bodies)]
    rows += [rows[0], (None, None, None, None, None, None)]
    got = warc.derivatives(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = [r for r in got if r.warc_type == "conversion"]
    assert [r.content for r in texts] == ["A & b\nGrüße one end"] * 8 + [""]
    assert [r.source_digest for r in texts[:2]] == [warc.sha1(data), "sha1:X"]
    assert all('"links": ["/1?a=1&b=2"]' in r.content for r in got[: 2 * 8 : 2])
    assert warc.derivatives(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("unit", ["<!--", "<a ", "<script>", "<title", "<title>", "<p ", "<", "</", "<a href", "<a href='", "<!-- <style> ", "href= "])
def test_a_million_characters_take_under_a_second(unit):
    for page in (unit * (1_000_000 // len(unit)), unit * (1_000_000 // len(unit)) + ">"):
        began = time.process_time()
        warc.plain_text(page), warc.title(page), warc.links(page)
        assert time.process_time() - began < 1


def test_hidden_parts_against_one_pattern():
    pattern = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
    parts = ["<!--", "-->", "<script>", "</SCRIPT >", "<style a>", "</style>", "x", "<p>", "</script"]
    for n in range(9**4):
        page = "".join(parts[n // 9**i % 9] for i in range(4))
        assert warc.without_hidden(page) == pattern.sub("", page)
