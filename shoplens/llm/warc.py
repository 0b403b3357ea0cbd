"""Records derived from web archives: metadata and plain text for each archived response.

For every WARC response record one or two records are made. Both name the response in
``WARC-Refers-To`` and keep its address and date. The metadata record holds the
response's status, its HTTP headers and digests; the conversion record, which images and other
binary content lack, holds the page as plain text. Ids are derived from the response's id, so a rerun gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import ship_package

VERSION = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"

#: How the first line of a record begins in all versions, and the line end before it.
ANY_VERSION = b"WARC/1."
LINE_END = b"\r\n"

#: No row can hold more.
MOST_BYTES = (1 << 31) - 1

LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*(?:\r\n|$)", re.I)

UNSEEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|title|noscript|template)\b.*?(?:</\1\s*>|$)", re.I | re.S)

#: What else a head holds. Its end tag may be left out, and the body's start tag too; then nothing but tags is left in it.
HEAD = re.compile(r"<head\b", re.I)
HEAD_END = re.compile(r"</head\s*>|(?=<body\b)", re.I)
BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|"
    r"option|p|pre|section|table|td|th|tr|ul)\b[^<>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")
CHUNK_SIZE = re.compile(rb"[ \t]*([0-9a-fA-F]{1,15})[^\r\n]*\r\n")

#: Content types that are text, besides all of text/.
TEXT_TYPES = ("application/xhtml+xml", "application/xml", "application/json", "application/rss+xml", "application/atom+xml")
BLANKS = re.compile(r"[ \t\r\f\v ]+")

DERIVED = "record_id string, warc_type string, refers_to string, target_uri string, block_digest string, content_length bigint, record string"


def plain_text(page: str) -> str:
    """All visible text of a page, one block on each line."""
    page = UNSEEN.sub(" ", page)
    head = HEAD.search(page)
    end = head and HEAD_END.search(page, head.end())
    if end:
        page = page[: head.start()] + " " + page[end.end() :]
    return tidy_lines(html.unescape(TAG.sub("", BREAK.sub("\n", page.replace("\n", " ")))))


def tidy_lines(text: str) -> str:
    """``text`` without empty lines and repeated blanks."""
    lines = (BLANKS.sub(" ", line).strip() for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def unchunked(body: bytes) -> bytes:
    """A body sent in chunks, without their sizes; as it is if an archive has already joined them."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts and at >= len(body) else body


def decoded_body(body: bytes, headers: dict[str, str]) -> bytes | None:
    """The content of a response without chunks and compression; null if it can't be read."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = unchunked(body)
    for coding in reversed(headers.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if coding in ("gzip", "x-gzip", "deflate"):
            for form in (47, -15):  # with a gzip or zlib header, and without any
                try:
                    body = zlib.decompressobj(form).decompress(body)
                    break
                except zlib.error:
                    continue  # an archive may have unpacked it and kept the header
        elif coding not in ("", "identity"):
            return None
    return body


def response_text(body: bytes, headers: dict[str, str]) -> str | None:
    """The plain text of a response; null for images and all else that is no text."""
    kind, _, options = headers.get("content-type", "text/html").partition(";")
    kind = kind.strip().lower()
    content = decoded_body(body, headers) if kind.startswith("text/") or kind in TEXT_TYPES else None
    if content is None:
        return None
    charset = re.search(r"charset=[\"']?([\w-]+)", options, re.I)
    try:
        text = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that does not exist
        text = content.decode("utf-8", "replace")
    return plain_text(text) if "html" in kind or "xml" in kind else tidy_lines(text.replace("\r\n", "\n"))


def digest(data: bytes) -> str:
    """SHA-1 in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers_and_rest(data: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Header lines before the first empty line, and what follows it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return [(name.strip(), value.strip()) for name, colon, value in pairs if colon], rest


def derived(record: bytes | None) -> list[dict]:
    """The metadata record for a response and, if it is text, the conversion record; nothing for other records, null and damaged ones."""
    fields, block = headers_and_rest((record or b"").removeprefix(VERSION.encode()))
    warc = {name.lower(): value for name, value in fields}
    length = warc.get("content-length", "")
    if warc.get("warc-type") != "response" or "warc-record-id" not in warc or not length.isdecimal() or len(block) < int(length):
        return []
    block = block[: int(length)]
    status = block.partition(b"\r\n")[0].decode("utf-8", "replace")
    source, body = headers_and_rest(block)
    text = response_text(body, {name.lower(): value for name, value in source})
    notes = [("http-status", status), *((f"http-{name.lower()}", value) for name, value in source),
             ("source-block-digest", warc.get("warc-block-digest") or digest(block)),
             ("source-payload-digest", warc.get("warc-payload-digest") or digest(body))]
    metadata = _record(warc, "metadata", "application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in notes))
    return [metadata] if text is None else [metadata, _record(warc, "conversion", "text/plain", text)]


def _record(source: dict[str, str], kind: str, content_type: str, text: str) -> dict:
    content = text.encode("utf-8", "replace")
    refers_to = source["warc-record-id"]
    row = {
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>", "warc_type": kind, "refers_to": refers_to,
        "target_uri": source.get("warc-target-uri"), "block_digest": digest(content), "content_length": len(content),
    }
    head = {
        "WARC-Type": kind, "WARC-Record-ID": row["record_id"], "WARC-Refers-To": refers_to, "WARC-Target-URI": row["target_uri"],
        "WARC-Date": source.get("warc-date"), "WARC-Block-Digest": row["block_digest"], "Content-Type": content_type,
        "Content-Length": str(len(content)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return row | {"record": VERSION + lines + "\r\n" + content.decode()}


def derived_records(records: DataFrame) -> DataFrame:
    """The derived records of ``records(record binary)``, each with its headers as columns and whole as ``record``."""

    def derive(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = [row for record in batch.column(0)[start : start + 500] for row in derived(record.as_py())]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return records.select("record").mapInArrow(derive, DERIVED)


def record_size(record: bytes) -> int:
    """Size of a record by its own Content-Length, without the empty lines that end it; 0 where there is none."""
    head, gap, _ = record.partition(b"\r\n\r\n")
    length = LENGTH.search(head) if gap and head.startswith(ANY_VERSION) else None
    return len(head) + len(gap) + int(length[1]) if length else 0


def whole_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an archive that was cut before each line that looks like a record's first.

    A record that is shorter than its Content-Length is joined with the pieces after it, if
    one of them ends where the record should. Otherwise it is damaged and stays as it is.
    """
    held: deque[bytes] = deque()
    total = 0
    for piece in chain(pieces, [None]):
        if piece is not None:
            held.append(piece)
            total += len(piece)
        while held:
            size = record_size(held[0])
            if total < size <= MOST_BYTES and piece is not None:
                break
            taken = reached = 0
            while reached < size and taken < len(held):
                reached += len(held[taken])
                taken += 1
            record = b"".join(islice(held, taken)) if size <= reached else b""
            if not record or record[size:].strip(LINE_END):
                taken, record = 1, held[0]
            for _ in range(taken):
                total -= len(held.popleft())
            yield record[:size] + RECORD_END.encode() if 0 < size <= len(record) else record


def _join_pieces(batches):
    rows = ((row["file"], row["start"], row["value"]) for batch in batches for part in range(0, len(batch), 500)
            for row in batch.slice(part, 500).to_pylist())
    for (_, start), part in groupby(rows, key=lambda row: row[:2]):
        # Only a file's first record has no line end before it, so that its first line is still whole.
        pieces = ((b"" if start == 0 and at == 0 else ANY_VERSION) + value + LINE_END for at, (_, _, value) in enumerate(part))
        for record in whole_records(pieces):
            if record.strip():
                yield pa.RecordBatch.from_pydict({"record": pa.array([record], pa.binary())})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files of version 1.0 or 1.1, plain or compressed, as ``record binary``; large plain files are read in parts.

    Files are cut where a line begins like a record's first. Where a page holds such a line, its
    pieces are joined again by the record's length, unless two parts of a file meet at that very line.
    """
    ship_package(spark)
    pieces = spark.read.text(path, lineSep=(LINE_END + ANY_VERSION).decode()).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("value"))
    return pieces.mapInArrow(_join_pieces, "record binary")


def write_warc(derived: DataFrame, path: str) -> None:
    """Write the column ``record`` of ``derived`` as compressed WARC files, a new folder at ``path``."""
    derived.select("record").write.text(path, compression="gzip", lineSep=RECORD_END)
