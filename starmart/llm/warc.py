"""Derive metadata and plain-text records from WARC response records.

A web archive keeps fetched pages as ``response`` records.  Two derivatives serve text pipelines: a
``metadata`` record with the page's headers, title and links as JSON, and a ``conversion`` record
with its plain text.  Both name the response they come from in ``WARC-Refers-To`` and carry its
target, date and payload digest, so each text can be traced to the bytes it was made from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(r"<(!--|/?[a-zA-Z][a-zA-Z0-9]*|[/!?])")
_BLOCKS = {*"p div br li ul ol tr table section article nav header footer title pre blockquote body head h1 h2 h3 h4 h5 h6".split()}
_COMMENT_END = re.compile("-->")
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")}
_HREF = re.compile(r"\bhref\s*=\s*([\"']?)", re.I)
_VALUE = {"": re.compile(r"[^\s>]+"), '"': re.compile('[^"]*(?=")'), "'": re.compile("[^']*(?=')")}
_SPACES = re.compile(r"[^\S\n]{2,}|[^\S\n ]")  # all but single spaces, which stay
_LINE_BREAKS = re.compile(r"[\r\n]+")
_RECORD = "page_id long, warc_type string, record_id string, refers_to string, target_uri string, payload_digest string, block_digest string, content_length long, record binary"
_COLUMNS = [x.split()[0] for x in _RECORD.split(", ")]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record.  Line breaks inside a header's value become spaces."""
    lines = [f"{k}: {_LINE_BREAKS.sub(' ', v)}" for k, v in headers.items()] + [f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """Visible text of an HTML page, a line per block of it, its title and its links.

    The page is read once, from front to back.  An end that one search did not find is not searched
    again, so comments, elements or tags that never close cost no more than others.
    """
    pieces, links, title, never = [], [], None, set()

    def find(end: re.Pattern, at: int) -> re.Match | None:
        found = None if end in never else end.search(page, at)
        if not found:
            never.add(end)
        return found

    at = 0
    while markup := _MARKUP.search(page, at):
        pieces.append(page[at : markup.start()])
        name = markup[1].lower()
        end = find(_COMMENT_END, markup.end()) if name == "!--" else find(_ENDS[name], markup.end()) if name in _ENDS and name != "title" else None
        if end:
            pieces.append(" ")
            at = end.end()
            continue
        close = page.find(">", markup.end())
        if close < 0:  # neither this tag nor any later one ends
            at = markup.start()
            break
        if name.strip("/") in _BLOCKS:
            pieces.append("\n")
        if name == "title" and title is None and (end := find(_ENDS[name], close)):
            title = page[close + 1 : end.start()]
        if name == "a" and (href := _HREF.search(page, markup.end(), close)):
            value = _VALUE[href[1]].match(page, href.end()) or _VALUE[""].match(page, href.end())
            if value:
                links.append(html.unescape(value[0]))
                close = max(close, page.find(">", value.end())) if href[1] else close
        at = close + 1
    pieces.append(page[at:])
    lines = map(str.strip, _SPACES.sub(" ", html.unescape("".join(pieces))).split("\n"))
    return "\n".join(filter(None, lines)), html.unescape(title).strip() if title is not None else None, links


def _response(page_id: int | None, url: str | None, page: str | None, date: str) -> tuple:
    payload = (page or "").encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {url}')}>"
    headers = {
        "WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url or "",
        "WARC-Payload-Digest": digest(payload), "WARC-Block-Digest": digest(block), "Content-Type": "application/http;msgtype=response",
    }
    return page_id, "response", name, None, url, headers["WARC-Payload-Digest"], headers["WARC-Block-Digest"], len(block), build_record(headers, block)


def derive(page_id: int | None, response: bytes) -> list[tuple]:
    """The metadata and the conversion record of a response record."""
    source, block = parse_record(response)
    http, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = http.decode("latin-1").split("\r\n")
    page = payload.decode("utf-8", "replace")
    text, title, links = read_page(page)
    envelope = {
        "warc-headers": source, "http-status": status, "http-headers": dict(x.split(": ", 1) for x in lines if ": " in x),
        "title": title, "links": links,
    }
    found = []
    for kind, content, data in (
        ("metadata", "application/json", json.dumps(envelope, ensure_ascii=False).encode()),
        ("conversion", "text/plain", text.encode()),
    ):
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source['WARC-Record-ID'])}>"
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": source["WARC-Record-ID"], "WARC-Date": source["WARC-Date"],
            "WARC-Target-URI": source["WARC-Target-URI"], "WARC-Payload-Digest": source["WARC-Payload-Digest"], "WARC-Block-Digest": digest(data), "Content-Type": content,
        }
        found.append((page_id, kind, name, source["WARC-Record-ID"], source["WARC-Target-URI"], source["WARC-Payload-Digest"], headers["WARC-Block-Digest"], len(data), build_record(headers, data)))
    return found


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], _COLUMNS)


def response_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as response records, fetched at ``date``.

    Other columns are ignored.  A null url gives an empty target, a null page an empty payload.
    """

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 200):
                yield _rows([_response(r["page_id"], r["url"], r["html"], date) for r in batch.slice(a, 200).to_pylist()])

    return pages.select("page_id", "url", "html").mapInArrow(archive, _RECORD)


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records, metadata and conversion, for each response record.

    ``responses`` needs ``page_id`` and ``record``, a whole WARC record; a null one gives none.
    ``refers_to``, ``target_uri`` and ``payload_digest`` are the response's own.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 200):
                yield _rows([x for r in batch.slice(a, 200).to_pylist() for x in derive(r["page_id"], r["record"])])

    return responses.select("page_id", "record").where("record is not null").mapInArrow(convert, _RECORD)
