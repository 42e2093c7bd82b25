"""Derive metadata (WAT-style) and plain-text (WET-style) records from WARC response records."""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from postroom.llm.markup import (
    extract_text,
    extract_page_metadata,
    strip_hidden_elements,
)
from postroom.llm.warc import (
    CorruptRecordError,
    HeaderFields,
    is_digest_mismatch,
    digest,
    format_record,
    parse_record,
)
from postroom.llm.words import iter_chunks

# Guards against decompression bombs. A body that expands beyond this size is reported as a problem.
MAX_INFLATED_BYTES = 1 << 28

_TEXT_COLUMNS = """
    warc_type record_id refers_to target_uri date block_digest source_block_digest source_payload_digest problem
""".split()
_SCHEMA = pa.schema(
    {**dict.fromkeys(_TEXT_COLUMNS, pa.string()), "record": pa.binary()}
)

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    raise CorruptRecordError("the chunks of the body are broken")


def _inflate(body: bytes) -> bytes | None:
    # Servers send deflate both with and without the zlib header.
    for window_bits in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    return None


def _decompress_with_codec(body: bytes, codec: str) -> bytes | None:
    decompressed = bytearray()
    try:
        with pa.input_stream(pa.py_buffer(body), compression=codec) as stream:
            while len(decompressed) <= MAX_INFLATED_BYTES and (
                chunk := stream.read(1 << 18)
            ):
                decompressed += chunk
    except OSError:
        return None
    return bytes(decompressed) if len(decompressed) <= MAX_INFLATED_BYTES else None


# Decompressors by HTTP content coding. Each returns None if the body is corrupt or too large.
_DECOMPRESSORS = {
    "gzip": _inflate,
    "x-gzip": _inflate,
    "deflate": _inflate,
    "br": partial(_decompress_with_codec, codec="brotli"),
    "zstd": partial(_decompress_with_codec, codec="zstd"),
    "identity": bytes,
}


def _decompress(body: bytes, content_encoding: str) -> bytes:
    """Decode the content codings in reverse, since the header lists them in the order they were applied."""
    for coding in reversed(content_encoding.lower().replace(",", " ").split()):
        if coding not in _DECOMPRESSORS:
            raise CorruptRecordError(f"unsupported content coding {coding}")
        if (body := _DECOMPRESSORS[coding](body)) is None:
            raise CorruptRecordError("the compressed body is broken or too large")
    return body


def _decode(body: bytes, content_type: str) -> str:
    """Decode the body, trying the byte order mark, the header charset, the page's declared charset, then UTF-8."""
    bom_encodings = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for encoding in bom_encodings + _CHARSET_PATTERN.findall(
        f"{content_type} {body[:1024].decode('latin-1')}"
    ):
        try:
            return body.decode(encoding, "replace").encode(errors="replace").decode()
        except (LookupError, ValueError):
            continue
    return body.decode(errors="replace")


class _Response:
    """A parsed WARC response. `text` is the decoded body, if textual; `problems` lists decoding and digest errors."""

    def __init__(self, header: HeaderFields, block: bytes):
        self.header, self.block = header, block
        http_header, *body_parts = (
            _HEADER_END_PATTERN.split(block, 1)
            if block.startswith(b"HTTP/")
            else (b"", block)
        )
        self.http = HeaderFields(http_header)
        self.payload = b"".join(body_parts)
        self.text = None
        self.is_html = False
        self.problems = []
        try:
            self._read_body()
        except CorruptRecordError as error:
            self.problems.append(str(error))
        if is_digest_mismatch(header.get("WARC-Block-Digest"), block):
            self.problems.append("wrong block digest")
        # Archives differ on whether the payload digest is computed before or after dechunking, so accept either.
        if all(
            is_digest_mismatch(header.get("WARC-Payload-Digest"), candidate)
            for candidate in (self.payload, *body_parts)
        ):
            self.problems.append("wrong payload digest")
        self.block_digest = header.get("WARC-Block-Digest") or digest(block)
        self.payload_digest = header.get("WARC-Payload-Digest") or digest(self.payload)

    def _read_body(self) -> None:
        if self.payload and "chunked" in self.http.get("Transfer-Encoding", "").lower():
            self.payload = _decode_chunked(self.payload)
        content_type = self.http.get("Content-Type", "").lower()
        if content_type.startswith(("text/", "application/xhtml")):
            body = self.payload and _decompress(
                self.payload, self.http.get("Content-Encoding", "")
            )
            self.text, self.is_html = (
                _decode(body, content_type),
                "html" in content_type,
            )

    def envelope(self, visible_html: str | None) -> bytes:
        version, status, reason = (self.http.start_line.split(None, 2) + [""] * 3)[:3]
        response_metadata = {
            "Response-Message": {
                "Version": version,
                "Status": status,
                "Reason": reason,
            },
            "Headers": self.http.as_dict(),
            "Entity-Length": len(self.payload),
            "Entity-Digest": self.payload_digest,
        }
        if visible_html is not None:
            response_metadata["HTML-Metadata"] = extract_page_metadata(visible_html)
        payload_metadata = {
            "Actual-Content-Length": len(self.block),
            "Block-Digest": self.block_digest,
        }
        envelope = {
            "Format": self.header.start_line,
            "WARC-Header-Metadata": self.header.as_dict(),
            "Payload-Metadata": payload_metadata
            | {"HTTP-Response-Metadata": response_metadata},
        }
        return json.dumps({"Envelope": envelope}).encode()

    def derive(self, visible_html: str | None, text: str | None) -> Iterator[dict]:
        """Yield a row for the metadata record and, unless `text` is None, one for the conversion record."""
        blocks = {"metadata": ("application/json", self.envelope(visible_html))}
        if text is not None:
            blocks["conversion"] = ("text/plain; charset=utf-8", text.encode())
        source = {
            "refers_to": self.header.get("WARC-Record-ID"),
            "target_uri": self.header.get("WARC-Target-URI"),
            "date": self.header.get("WARC-Date"),
            "source_block_digest": self.block_digest,
            "source_payload_digest": self.payload_digest,
            "problem": "; ".join(self.problems) or None,
        }
        for warc_type, (content_type, block) in blocks.items():
            block_digest = digest(block)
            record_id = (
                "<"
                + uuid.uuid5(
                    uuid.NAMESPACE_URL,
                    f"{source['refers_to']} {warc_type} {block_digest}",
                ).urn
                + ">"
            )
            fields = {
                "WARC-Type": warc_type,
                "WARC-Record-ID": record_id,
                "WARC-Refers-To": source["refers_to"],
                "WARC-Target-URI": source["target_uri"],
                "WARC-Date": source["date"],
                "WARC-Truncated": (
                    self.header.get("WARC-Truncated")
                    if warc_type == "conversion"
                    else None
                ),
                "WARC-Source-Block-Digest": self.block_digest,
                "WARC-Source-Payload-Digest": self.payload_digest,
                "WARC-Block-Digest": block_digest,
                "Content-Type": content_type,
            }
            derived = {
                "warc_type": warc_type,
                "record_id": record_id,
                "block_digest": block_digest,
            }
            yield source | derived | {"record": format_record(fields, block)}


def _derive_batch(records: list[bytes | None]) -> Iterator[dict]:
    responses = []
    for record in records:
        try:
            header, block = parse_record(record or b"")
            if header.get("WARC-Type", "").lower() != "response":
                continue
            if not header.get("WARC-Record-ID"):
                raise CorruptRecordError("a response without an id")
            responses.append(_Response(header, block))
        except CorruptRecordError as error:
            yield {"problem": str(error), "source_block_digest": digest(record or b"")}
    visible_html = strip_hidden_elements(
        pa.array(
            [response.text if response.is_html else None for response in responses],
            pa.large_string(),
        )
    )
    for response, page, text in zip(
        responses, visible_html.to_pylist(), extract_text(visible_html)
    ):
        yield from response.derive(page, text if response.is_html else response.text)


def derive_records(records: DataFrame) -> DataFrame:
    """Convert each response in the `record` column to a `metadata` record and, if it is text, a `conversion` record.

    The metadata record is JSON with the response's WARC and HTTP headers, its digests and, for HTML, the title, meta
    tags and links. The conversion record holds the extracted text in UTF-8. Both reference the response in
    `WARC-Refers-To` and carry its URI, date and digests. Record ids are derived from content, so reruns and duplicate
    rows produce the same ids.

    Each output row has the serialized `record` along with `warc_type`, `record_id`, `refers_to`, `target_uri`, `date`,
    `block_digest`, `source_block_digest`, `source_payload_digest`, and a `problem` if the source has a digest mismatch
    or an undecodable body. An empty page produces an empty conversion record. Null, empty or corrupt input produces a
    row with only a `problem` and the digest of the input bytes. Other record types are skipped and other columns are
    ignored. No shuffle is required.
    """

    def derive_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "record"):
            yield pa.RecordBatch.from_pylist(
                list(_derive_batch(chunk["record"].to_pylist())), _SCHEMA
            )

    schema = ", ".join([*[f"{name} string" for name in _TEXT_COLUMNS], "record binary"])
    return records.select("record").mapInArrow(derive_partition, schema)
