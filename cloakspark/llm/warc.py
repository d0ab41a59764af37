"""Metadata and plain-text records made from archived web responses (WARC 1.0).

For each ``response`` record two more are built, as web archives publish them beside the originals: a ``metadata``
record, JSON with the source's headers, digests, title and links, and a ``conversion`` record with the page's text.
Both point to the response by WARC-Refers-To and keep its URI and date. Record ids are derived from the response's
id, so a repeated run, or a task run again after a lost executor, gives the same records.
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
from pyspark.sql import functions as F

# An unclosed comment or script runs to the end of the page, so each pattern reads a page once.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table"
    r"|td|th|tr|ul)\b[^<>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_TITLE = re.compile(r"<title\b[^<>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<a\s(?:[^<>]*?\s)?href\s*=\s*["']?([^"'\s<>]+)""", re.I)

FIELDS = ["warc_type", "record_id", "refers_to", "target_uri", "date", "content_type", "block_digest", "source_digest"]
SCHEMA = ", ".join(f"{f} string" for f in FIELDS) + ", content_length bigint, content string, record string"


def page_text(page: str) -> str:
    """The visible text of an HTML page: one line per block, entities decoded, white space folded."""
    text = _TAG.sub("", _BREAKS.sub("\n", re.sub(r"\s+", " ", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(content: bytes) -> str:
    """A digest in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _headers(text: str | None) -> dict[str, str | list[str]]:
    """HTTP header fields by name, with a list of values where a field is repeated, such as Set-Cookie.

    The status line and malformed lines are left out. Names that differ in case only are one field, named as at first.
    """
    fields: dict[str, tuple[str, list[str]]] = {}
    for name, colon, value in (line.partition(":") for line in (text or "").splitlines()[1:]):
        if colon:
            fields.setdefault(name.strip().lower(), (name.strip(), []))[1].append(value.strip())
    return {name: values[0] if len(values) == 1 else values for name, values in fields.values()}


def _record(kind: str, source: dict, content_type: str, content: str, source_digest: str) -> dict:
    body = content.encode()
    name = source["record_id"] or f"{source['target_uri']} {source['date']} {source_digest}"
    row = {
        "warc_type": kind,
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}')}>",
        "refers_to": source["record_id"],
        "target_uri": source["target_uri"],
        "date": source["date"],
        "content_type": content_type,
        "block_digest": digest(body),
        "source_digest": source_digest,
        "content_length": len(body),
        "content": content,
    }
    fields = {
        "WARC-Type": kind,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Date": row["date"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Block-Digest": row["block_digest"],
        "Content-Type": content_type,
        "Content-Length": row["content_length"],
    }
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return row | {"record": "\r\n".join(["WARC/1.0", *lines, "", content])}


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f, pa.string()) for f in FIELDS] + [("content_length", pa.int64()), ("content", pa.string()), ("record", pa.string())])
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = []
            for source in batch.slice(at, 256).to_pylist():
                page = source["payload"] or ""
                source_digest = source["payload_digest"] or digest(page.encode())
                title = _TITLE.search(page)
                about = {
                    "headers": _headers(source["http_headers"]),
                    "links": [html.unescape(link) for link in _LINK.findall(page)],
                    "payload_digest": source_digest,
                    "payload_length": len(page.encode()),
                    "title": " ".join(html.unescape(title[1]).split()) if title else None,
                }
                about = json.dumps(about, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
                rows.append(_record("metadata", source, "application/json", about, source_digest))
                rows.append(_record("conversion", source, "text/plain", page_text(page), source_digest))
            yield pa.RecordBatch.from_pylist(rows, schema)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows per response, a ``metadata`` and a ``conversion`` record, as fields and as the whole ``record``.

    ``responses`` has the text columns ``record_id``, ``target_uri``, ``date``, ``http_headers`` (status line and
    fields), ``payload`` (HTML) and ``payload_digest``. A missing digest is computed from the payload, other nulls
    leave their header out, and a null payload counts as an empty page. Repeated responses give repeated records with
    the same ids. Other columns are ignored. Nothing is shuffled.
    """
    names = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
    return responses.select(*(F.col(n).cast("string") for n in names)).mapInArrow(_derive, SCHEMA)


def write_records(records: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC files, one per task, into a new folder."""
    ended = records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    ended.text(path)
