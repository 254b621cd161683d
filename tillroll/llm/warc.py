"""Derivative records of archived web responses.

Each WARC response record yields a metadata record, which preserves the
source's WARC and HTTP header fields and digests, and for text content a
conversion record with the page's plain text.  Both refer to the source record
by its identifier, target and date, and the metadata record names the
conversion.  Identifiers derive from the source's, so a repeated run gives the
same records.

Defined results for odd input: null, cut-off and unparseable records, and
records other than responses, have no derivatives; a response without an HTTP
head is taken as plain content; empty bodies yield an empty conversion record;
an unusable character set is read as UTF-8; an unclosed tag, comment or script
ends with the page; repeated records yield repeated derivatives; an empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
          "block_digest string, record binary")
# Markup that is never closed ends with the page, so each pattern passes over it once.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BLOCK = re.compile(r"<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|blockquote|pre)"
                   r"|br|hr)\b[^>]*>?", re.I)
TAG = re.compile(r"</?[a-z!?][^>]*>?", re.I)
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    page = TAG.sub("", BLOCK.sub("\n", HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def head_fields(head: bytes) -> list[tuple[str, str]]:
    """Names and values of header lines after the first; continued lines are joined."""
    # Only line feeds end a line; other separators can be part of a value.
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\n")[1:]
    return [(name.strip(), value.strip()) for name, found, value in (x.partition(":") for x in lines) if found]


def decoded(body: bytes, http: dict[str, str]) -> bytes:
    """A response's body without transfer and content encodings; as it is if they are broken."""
    if http.get("transfer-encoding", "").lower() == "chunked":
        parts, at = [], 0
        while (size := re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n").match(body, at)) and int(size[1], 16):
            parts.append(body[size.end() : size.end() + int(size[1], 16)])
            at = size.end() + int(size[1], 16)
        body = b"".join(parts) or body
    try:
        encoding = http.get("content-encoding", "").lower()
        return gzip.decompress(body) if "gzip" in encoding else zlib.decompress(body) if encoding == "deflate" else body
    except (OSError, EOFError, zlib.error):
        return body


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def build_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    fields = [*fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def derivatives(record: bytes | None) -> list[tuple]:
    """Metadata and conversion records of one response record, as rows of the result."""
    head, found, rest = (record or b"").partition(b"\r\n\r\n")
    source = head_fields(head)
    warc = {n.lower(): v for n, v in source}
    length = warc.get("content-length", "")
    if not (found and head.startswith(b"WARC/") and warc.get("warc-type", "").lower() == "response"
            and warc.get("warc-record-id") and re.fullmatch("[0-9]{1,18}", length) and int(length) <= len(rest)):
        return []
    block = rest[: int(length)]
    http_head, found, body = block.partition(b"\r\n\r\n")
    if not (found and http_head.startswith(b"HTTP/")):
        http_head, body = b"", block
    answer = head_fields(http_head)
    http = {n.lower(): v for n, v in answer}
    kind = http.get("content-type", "text/html" if b"<" in body[:1024] else "text/plain").lower()

    refers_to, target, date = warc["warc-record-id"], warc.get("warc-target-uri", ""), warc.get("warc-date", "")
    shared = [("WARC-Refers-To", refers_to), ("WARC-Target-URI", target), ("WARC-Date", date),
              ("WARC-Refers-To-Target-URI", target), ("WARC-Refers-To-Date", date)]
    names = {t: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {t}')}>" for t in ("metadata", "conversion")}

    made = []
    notes = [*((f"source-{n}", v) for n, v in source), *((f"http-{n}", v) for n, v in answer)]
    if http_head:
        notes.insert(0, ("http-status-line", http_head.split(b"\n")[0].rstrip(b"\r").decode("utf-8", "replace")))
    if kind.startswith("text/") or "html" in kind or "xml" in kind:
        body = decoded(body, http)
        named = CHARSET.search(kind.encode()) or CHARSET.search(body[:2048])
        try:
            page = body.decode(named[1].decode() if named else "utf-8", "replace")
        except (LookupError, UnicodeError):
            page = body.decode("utf-8", "replace")
        text = (page if kind.startswith("text/plain") else plain_text(page)).encode()
        made.append(("conversion", "text/plain; charset=utf-8", text))
        notes.append(("conversion-record", names["conversion"]))
    made.insert(0, ("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in notes).encode()))
    return [(names[t], t, refers_to, target, date, digest(content), build_record(
        [("WARC-Type", t), ("WARC-Record-ID", names[t]), *shared, ("Content-Type", mime)], content))
        for t, mime, content in made]


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records of all response records (complete WARC records as binary)."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = [part.split()[0] for part in SCHEMA.split(", ")]
        schema = pa.schema([(n, pa.binary() if n == "record" else pa.string()) for n in names])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = [dict(zip(names, row)) for record in batch["record"].slice(start, 256)
                        for row in derivatives(record.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return responses.select(F.col(record_col).cast("binary").alias("record")).mapInArrow(run, SCHEMA)
