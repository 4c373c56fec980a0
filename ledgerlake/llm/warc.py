"""Metadata and plain-text records derived from the responses of a web archive.

Each response yields two records that name it in ``WARC-Refers-To``: a metadata
record with all of the response's WARC fields, HTTP headers and digests, and, where
the body is text, a conversion record with the page as plain text.  Record ids follow from the response's id, so a repeated
run writes the same records.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from hashlib import sha1
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col, free_name

RECORD = "struct<type:string,record_id:string,refers_to:string,headers:map<string,string>,content:string>"

_UNSEEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)")
_BREAKS = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|div|dd|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tr|ul)\b[^>]*>")
_TAGS = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
#: Media types whose bodies are text, beside those with +xml or +json.
_TEXT_TYPES = re.compile(r"\s*(?:text/|application/(?:[\w.-]+\+)?(?:xml|json|javascript)\b)")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")


def html_text(html: str) -> str:
    """The visible text of a page, one line for each block."""
    text = _UNSEEN.sub(" ", html).replace("\r", " ").replace("\n", " ")
    text = unescape(_TAGS.sub("", _BREAKS.sub("\n", text)))
    return _LINES.sub("\n", _SPACES.sub(" ", text)).strip()


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body
        if size == 0:
            break
        out.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(out)


def _inflated(body: bytes, window: int) -> bytes:
    """What can be read of a compressed body, also where it was cut off or is damaged further on."""
    out, reader, at = [], zlib.decompressobj(window), 0
    while at < len(body):
        piece = body[at : at + 4096]
        try:
            out.append(reader.decompress(piece))
        except zlib.error:
            break
        at += len(piece) - len(reader.unused_data)
        if reader.eof:
            reader = zlib.decompressobj(window)
    return b"".join(out)


def _decoded(body: bytes, encodings: str) -> bytes | None:
    """The body with its content encodings undone, or ``None`` if one of them is not known here."""
    for name in reversed([e.strip() for e in encodings.lower().split(",")]):
        if name in ("gzip", "x-gzip"):
            body = _inflated(body, 31)
        elif name == "deflate":
            # Many servers leave out the zlib header that the standard asks for.
            has_header = len(body) > 1 and body[0] & 15 == 8 and (body[0] << 8 | body[1]) % 31 == 0
            body = _inflated(body, 15 if has_header else -15)
        elif name not in ("", "identity"):
            return None
    return body


def http_parts(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of an HTTP message; without a header block all of it is payload."""
    head, found, body = message.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], message
    lines = head.decode("latin-1").split("\r\n")
    return lines[0], [(k.strip(), v.strip()) for k, s, v in (x.partition(":") for x in lines[1:]) if s], body


def page_text(headers: list[tuple[str, str]], payload: bytes) -> str | None:
    """The payload as text: encodings undone, tags removed if it is HTML.  ``None`` if it is no text or can't be read."""
    named = {k.lower(): v for k, v in headers}
    kind = named.get("content-type", "text/html").lower()
    if not _TEXT_TYPES.match(kind):
        return None
    if named.get("transfer-encoding", "").lower() == "chunked":
        payload = _unchunked(payload)
    payload = _decoded(payload, named.get("content-encoding", ""))
    if payload is None:
        return None
    charset = re.search(r"charset=[\"']?([\w.:-]+)", kind) or re.search(r"<meta[^>]+charset=[\"']?([\w.:-]+)", payload[:2048].decode("latin-1"))
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    return html_text(text) if "html" in kind else text


def derive(headers: dict[str, str] | None, block: bytes | None) -> list[dict]:
    """The metadata record of one response and, if it is text, the conversion record; nothing for other record types."""
    # Field names may be written in any case.
    source = {k.lower(): v for k, v in (headers or {}).items()}
    if (source.get("warc-type") or "response").lower() != "response":
        return []
    refers_to = source.get("warc-record-id") or ""
    status, http_headers, payload = http_parts(block or b"")
    own = digest(payload)
    stated = source.get("warc-payload-digest")
    fields = [("http-status", status)] + [(f"http-{k.lower()}", v) for k, v in http_headers]
    fields += [(f"source-{k}", v) for k, v in source.items() if v]
    fields += [("source-block-digest", source.get("warc-block-digest") or digest(block or b""))]
    fields += [("source-payload-digest", stated or own), ("source-digest-verified", str(stated in (None, own)).lower())]
    contents = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
        "conversion": ("text/plain; charset=utf-8", page_text(http_headers, payload)),
    }
    out = []
    for kind, (content_type, content) in contents.items():
        if content is None:
            continue
        raw = content.encode()
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
        kept = {k: source[k.lower()] for k in ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address") if source.get(k.lower())}
        own_headers = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": refers_to, **kept}
        own_headers |= {"WARC-Block-Digest": digest(raw), "Content-Type": content_type, "Content-Length": str(len(raw))}
        out.append({"type": kind, "record_id": name, "refers_to": refers_to, "headers": list(own_headers.items()), "content": content})
    return out


def _derived(headers: Column, block: Column) -> Column:
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    arrow_type = to_arrow_type(_parse_datatype_string(f"array<{RECORD}>"))

    def of(headers: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = zip(headers.to_pylist(), blocks.to_pylist(), strict=True)
        return pa.array([derive(dict(h or []), b) for h, b in pairs], arrow_type)

    of.__annotations__ = {"headers": pa.Array, "blocks": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, f"array<{RECORD}>")(headers, block)


def derive_records(responses: DataFrame, headers_col: str = "headers", block_col: str = "block") -> DataFrame:
    """A metadata and, for text, a conversion row for each response, with the fields of ``RECORD`` beside the row's other columns.

    ``headers_col`` is a map of WARC header fields, ``block_col`` the HTTP
    message as bytes.  A null or empty block gives a conversion record without
    text; images and other bodies that are no text give none.  A response without an id is referred to by an empty string.  Records
    of other types give no rows.  Columns that are named like result fields are
    replaced.
    """
    made = free_name(responses, "derived")
    fields = ["type", "record_id", "refers_to", "headers", "content"]
    rows = responses.withColumn(made, F.explode(_derived(col(headers_col), col(block_col)))).drop(block_col, *fields)
    return rows.select(*[col(c) for c in rows.columns if c != made], f"{made}.*")


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition."""
    names = F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"]))
    record = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(names, "\r\n"), F.lit("\r\n\r\n"), F.col("content"))
    # Each record ends in two empty lines, which is what stands between the rows of the file.
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
