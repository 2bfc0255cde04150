"""WARC derivatives: metadata and plain-text records from archived responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

HIDDEN = re.compile(r"<!--|<(?:script|style|noscript|template)\b", re.I)
CLOSING = {"<!--": re.compile("-->")} | {
    f"<{name}": re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")
}
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|head)\b[^>]*>", re.I)
TAG = re.compile(r"<[^>]*>")
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
TITLE = re.compile(r"<title[^>]*>", re.I)
ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
HREF = re.compile(r"\bhref\s*=\s*", re.I)
LINK = re.compile(r""""([^"]*)"|'([^']*)'|([^\s>]+)""")
CHARSET = re.compile(r"charset\s*=\s*\"?([\w.:-]+)", re.I)
FIELDS = (
    "record_id string, warc_type string, refers_to string, target_uri string, date string, "
    "content_type string, source_digest string, block_digest string, content string, record binary"
)


def sha1(data: bytes) -> str:
    """A digest in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def without_hidden(page: str) -> str:
    """The page without comments, scripts and styles. One that is never closed stays; its
    kind is not looked for again, so the time grows with the page's length alone."""
    shown, at, unclosed = [], 0, set()
    while opening := HIDDEN.search(page, at):
        kind = opening[0].lower()
        closing = None if kind in unclosed else CLOSING[kind].search(page, opening.end())
        if closing is None:
            unclosed.add(kind)
        shown.append(page[at : opening.start() if closing else opening.end()])
        at = closing.end() if closing else opening.end()
    return "".join([*shown, page[at:]])


def plain_text(page: str) -> str:
    """The text of an HTML page: a line for each block, without scripts, styles and tags."""
    page = without_hidden(page)
    # No tag ends after the last bracket, so the patterns need not look there.
    last = page.rfind(">") + 1
    page = TAG.sub("", BREAK.sub("\n", page[:last])) + page[last:]
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(page))).strip()


def title(page: str) -> str | None:
    """The first title that is closed."""
    opening = TITLE.search(page, 0, page.rfind(">") + 1)
    closing = opening and CLOSING["<title"].search(page, opening.end())
    return html.unescape(page[opening.end() : closing.start()]).strip() if closing else None


def links(page: str) -> list[str]:
    """Where the page's anchors lead, in order."""
    found = []
    for anchor in ANCHOR.finditer(page, 0, page.rfind(">") + 1):
        href = HREF.search(page, *anchor.span())
        value = href and LINK.match(page, href.end())
        if value:
            found.append(html.unescape(next(v for v in value.groups() if v is not None)))
    return found


def split_response(block: bytes) -> tuple[str, list[list[str]], bytes]:
    """Status line, header names and values in order, and body of an HTTP response.
    A block without a header's end is all body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [[x.strip() for x in line.split(":", 1)] for line in lines if ":" in line], body


def unchunked(body: bytes) -> bytes:
    """The data of a chunked body; what follows a broken chunk is left out."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def inflated(body: bytes, raw: bool = False) -> bytes:
    """A gzip or deflate body unpacked, as far as it is whole; another body as it is."""
    parts, rest = [], body
    try:
        while rest:
            unpack = zlib.decompressobj(-zlib.MAX_WBITS if raw else zlib.MAX_WBITS | 32)
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data
    except zlib.error:
        if not parts:
            return body if raw else inflated(body, raw=True)
    return b"".join(parts)


def payload(body: bytes, headers: list[list[str]]) -> bytes:
    """The body without the transfer and content encodings that its headers name. Archives
    often store bodies that are decoded already, so one that does not fit stays."""
    named = {k.lower(): v.lower() for k, v in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        body = unchunked(body) or body
    if named.get("content-encoding", "") in ("gzip", "x-gzip", "deflate"):
        body = inflated(body)
    return body


def decoded(body: bytes, headers: list[list[str]]) -> str:
    """The body as text in the charset that the headers name, or UTF-8."""
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    charset = CHARSET.search(kind)
    try:
        return body.decode(charset[1] if charset else "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def record(fields: dict[str, str | None], content: bytes) -> bytes:
    """One WARC 1.0 record; fields without a value are left out."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.0\r\n{head}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response: `metadata` (JSON with the source's HTTP status,
    headers, title and links) and `conversion` (the page's plain text).

    `responses` has record_id, target_uri, date and block (the HTTP response as bytes), and
    may have payload_digest; other columns are ignored. Chunked, gzip and deflate bodies are
    decoded. Both records refer to the response's record_id and carry its payload_digest, or
    where that is null or missing the digest of the body as stored; their own ids follow from it, so a rerun makes the same
    records. A null or empty block gives an empty text, a null record_id an id made from
    URI, date and block and no reference, null URIs and dates are left out of the headers.
    Repeated rows give repeated records. An empty table gives an empty table.
    Columns: see FIELDS; `record` is the whole WARC record, ready to be concatenated.
    """

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FIELDS.split(", ")]
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = []
                for source, uri, date, block, known in zip(*(c.to_pylist() for c in batch.slice(k, 500).columns), strict=True):
                    block = block or b""
                    status, headers, body = split_response(block)
                    page, digest = decoded(payload(body, headers), headers), known or sha1(body)
                    about = {
                        "status": status,
                        "headers": headers,
                        "title": title(page),
                        "links": links(page),
                    }
                    outputs = (
                        ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
                    )
                    origin = source or f"{uri} {date} {sha1(block)}"
                    for kind, content_type, content in outputs:
                        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}')}>"
                        data = content.encode(errors="replace")
                        fields = {
                            "WARC-Type": kind,
                            "WARC-Record-ID": own,
                            "WARC-Refers-To": source,
                            "WARC-Target-URI": uri,
                            "WARC-Date": date,
                            "WARC-Source-Payload-Digest": digest,
                            "WARC-Block-Digest": sha1(data),
                            "Content-Type": content_type,
                        }
                        rows.append((own, kind, source, uri, date, content_type, digest, sha1(data), data.decode(), record(fields, data)))
                columns = zip(*rows, strict=True)
                kinds = [pa.binary() if n == "record" else pa.string() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    known = "payload_digest" if "payload_digest" in responses.columns else "cast(null as string)"
    rows = responses.selectExpr("record_id", "target_uri", "date", "cast(block as binary)", known)
    return rows.mapInArrow(convert, FIELDS)
