"""WARC derivatives: metadata and plain-text conversion records from response records.

Each response gives a metadata record with its HTTP headers, digests and links
out, and, if it is text, a conversion record with the readable text.  Both refer
to the response by its record id and to each other, so a reader can go from any
of the three to the others.  Ids follow from the response's id, and a second run
gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import column, with_carried

#: Elements whose content no reader sees, by the pattern of what closes them.
_HIDDEN = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "noscript", "template", "head", "title")}
_BLOCKS = frozenset("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table section article header footer nav blockquote pre hr".split())
_NAME = re.compile(r"(/?)([A-Za-z0-9]+)")
_TITLE = re.compile(r"(?i)<title\b[^<>]*>")
_LINK = re.compile(r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""")
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
#: Bytes that text does not hold and compressed data nearly always does.
_CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")

_RESULTS = {
    "warc_type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(), "concurrent_to": pa.string(),
    "target_uri": pa.string(), "block_digest": pa.string(), "record": pa.binary(),
}


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """One row per derived record; the other columns of its response come along.

    ``record`` holds a whole WARC response record, as it is or as a gzip member; the result's
    ``record`` is a whole record too, uncompressed.  A response that is not text gives only
    metadata.  A value that is NULL or is no readable response record gives nothing.  Text in
    an unknown or wrong character set is read with replacement characters.  Chunks, gzip and
    deflate are undone before text is read; text in another compression gives only metadata.
    Digests are those of the payload as stored.  Other columns named like a result are replaced.
    """
    carry = [c for c in responses.columns if c not in {record, *_RESULTS}]
    rows = responses.select(F.struct(*[column(c) for c in carry], F.lit(True).alias("none")).alias("carried"), column(record).alias("record"))

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):  # derived records may be as long as their sources
                part = batch.slice(start, 256)
                origin, out = [], []
                for i, value in enumerate(part.column(1).to_pylist()):
                    derived = derivatives(value) if value else []
                    out += derived
                    origin += [i] * len(derived)
                columns = [pa.array([d[name] for d in out], kind) for name, kind in _RESULTS.items()]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(origin, pa.int32())), *columns], ["carried", *_RESULTS])

    kinds = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'string'}" for name, kind in _RESULTS.items())
    out = rows.mapInArrow(derive, with_carried(rows, kinds))
    return out.select(*[column(c, "carried") for c in carry], *_RESULTS)


def derivatives(record: bytes) -> list[dict]:
    """The metadata record and, for text, the conversion record of a response record."""
    try:
        record = gzip.decompress(record) if record[:2] == b"\x1f\x8b" else record
    except (OSError, EOFError):
        return []
    head, _, block = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not version.startswith("WARC/") or _last(fields, "warc-type") != "response" or "warc-record-id" not in fields:
        return []
    length = _last(fields, "content-length")
    block = block[: int(length)] if length.isdigit() else block
    http, _, payload = block.partition(b"\r\n\r\n")
    status, headers = _fields(http)
    kind = _last(headers, "content-type", "text/html").lower()
    source, uri = _last(fields, "warc-record-id"), _last(fields, "warc-target-uri")
    meta_id, text_id = (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {t}')}>" for t in ("metadata", "conversion"))
    plain = _uncoded(payload, headers) if kind.startswith(("text/", "application/xhtml")) else None
    is_text = plain is not None
    body = plain.decode(_charset(kind), "replace") if is_text else ""
    is_html = is_text and ("html" in kind)
    opened = _TITLE.search(body) if is_html else None
    closed = _HIDDEN["title"].search(body, opened.end()) if opened else None
    metadata = {
        "status": status,
        "headers": headers,
        "source": fields,
        "payload-digest": digest(payload),
        "title": html.unescape(body[opened.end() : closed.start()]).strip() if closed else None,
        "links": list(dict.fromkeys(html.unescape(x) for x in _LINK.findall(body))) if is_html else [],
    }
    out = [_record("metadata", "application/json", meta_id, text_id if is_text else None, source, uri, fields, json.dumps(metadata, ensure_ascii=False))]
    if is_text:
        out.append(_record("conversion", "text/plain; charset=utf-8", text_id, meta_id, source, uri, fields, plain_text(body) if is_html else body))
    return out


def plain_text(page: str) -> str:
    """The readable text of a page, a line for each block."""
    lines = (" ".join(line.split()) for line in html.unescape(_without_markup(page)).split("\n"))
    return "\n".join(line for line in lines if line)


def _without_markup(page: str) -> str:
    """The page with a line break for each block's tag and a space for other markup.

    Goes from tag to tag and searches in vain for each kind of end only once, so malformed
    pages take no longer than others.
    """
    pieces, at, unclosed = [], 0, set()

    def end_of(kind: str, begin: int) -> int:
        if kind in unclosed:
            return -1
        if kind in _HIDDEN:
            found = _HIDDEN[kind].search(page, begin)
            end = found.end() if found else -1
        else:
            place = page.find(kind, begin)
            end = place + len(kind) if place >= 0 else -1
        if end < 0:
            unclosed.add(kind)
        return end

    while (begin := page.find("<", at)) >= 0:
        pieces.append(page[at:begin])
        closing, name = found.groups() if (found := _NAME.match(page, begin + 1)) else ("", "")
        name = name.lower()
        hidden = "-->" if page.startswith("<!--", begin) else name if name in _HIDDEN and not closing else None
        end = end_of(hidden, begin) if hidden else -1
        if end < 0:
            end = end_of(">", begin)
        if end < 0:
            return "".join([*pieces, page[begin:]])
        pieces.append("\n" if name in _BLOCKS else " ")
        at = end
    return "".join([*pieces, page[at:]])


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record with these fields, without those that are None."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _record(kind: str, media: str, own: str, sibling: str | None, source: str, uri: str, fields: dict[str, list[str]], content: str) -> dict:
    block = content.encode(errors="replace")
    named = {
        "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Date": _last(fields, "warc-date", None), "WARC-Target-URI": uri,
        "WARC-Refers-To": source, "WARC-Concurrent-To": None if kind == "conversion" else sibling, "WARC-Block-Digest": digest(block), "Content-Type": media,
    }
    return {
        "warc_type": kind, "record_id": own, "refers_to": source, "concurrent_to": sibling, "target_uri": uri,
        "block_digest": named["WARC-Block-Digest"], "record": write_record(named, block),
    }


def _fields(head: bytes) -> tuple[str, dict[str, list[str]]]:
    """The first line, and by name in lower case the values of all fields in their order."""
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields: dict[str, list[str]] = {}
    for line in lines:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    return first.strip(), fields


def _last(fields: dict[str, list[str]], name: str, default: str | None = "") -> str | None:
    return fields[name][-1] if name in fields else default


def _uncoded(payload: bytes, headers: dict[str, list[str]]) -> bytes | None:
    """The payload without its content and transfer codings, or None if it cannot be read.

    Some crawlers store the payload decoded and leave the headers; such a payload stays as it is.
    """
    named = [value for name in ("content-encoding", "transfer-encoding") for value in headers.get(name, [])]
    for coding in reversed([c.strip().lower() for c in ",".join(named).split(",")]):
        if coding == "chunked":
            payload = _joined(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            payload = _inflated(payload)
        elif coding not in ("", "identity") and _CONTROL.search(payload):
            return None
        if payload is None:
            return None
    return payload


def _joined(data: bytes) -> bytes:
    """The content of all chunks, as far as the data goes; data that is not in chunks as it is."""
    chunks, at = [], 0
    while size := _CHUNK.match(data, at):
        end = size.end() + int(size[1], 16)
        if end == size.end():
            return b"".join(chunks)
        if end < len(data) and data[end : end + 1] not in b"\r\n":
            break
        chunks.append(data[size.end() : end])
        at = end + (2 if data[end : end + 2] == b"\r\n" else 1)
    return b"".join([*chunks, data[at:]])


def _inflated(data: bytes) -> bytes | None:
    """Gzip members or a deflate stream unpacked, as far as the data goes; text that is not packed
    as it is; None for anything else."""
    begun = b""
    for window in (47, -15):  # with a gzip or zlib header, then without any
        out, at, whole = [], 0, False
        try:
            while at < len(data):
                stream = zlib.decompressobj(window)
                while at < len(data) and not stream.eof:
                    piece = data[at : at + 65_536]
                    out.append(stream.decompress(piece))
                    at += len(piece) - len(stream.unused_data)
                whole = stream.eof
        except zlib.error:  # damaged, or other bytes after the end
            pass
        if whole and (window > 0 or at == len(data)):  # text can begin like a stream without a header
            return b"".join(out)
        begun = begun or b"".join(out)
    return (begun or None) if _CONTROL.search(data) else data


def _charset(kind: str) -> str:
    named = _CHARSET.search(kind)
    try:
        "".encode(named[1]) if named else None
    except LookupError:
        return "utf-8"
    return named[1] if named else "utf-8"
