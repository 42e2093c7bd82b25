"""Read and write web archives (WARC 1.0 and 1.1, ISO 28500) as DataFrames with a binary `record` column."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, substring

from postroom.sources.folders import Folder

BLANK_LINE = b"\r\n\r\n"

_VERSION_PREFIX = b"WARC/1."
_EXTENSIONS = {"gzip": ".warc.gz", "none": ".warc"}
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or its content does not match its headers."""


class HeaderFields:
    """A parsed start line and header fields, preserving field order and duplicates."""

    def __init__(self, raw_header: bytes):
        try:
            text = raw_header.decode()
        except UnicodeDecodeError:
            text = raw_header.decode("latin-1")
        self.start_line, *lines = [
            line.strip(" \t\r")
            for line in _HEADER_FOLD_PATTERN.sub(" ", text).split("\n")
        ]
        fields = [
            line.replace("\r", " ").split(":", 1) for line in lines if ":" in line
        ]
        self.pairs = [(name.strip(" \t"), value.strip(" \t")) for name, value in fields]
        self._firsts = {name.lower(): value for name, value in reversed(self.pairs)}

    def get(self, name: str, default: str | None = None) -> str | None:
        return self._firsts.get(name.lower(), default)

    def as_dict(self) -> dict[str, str | list[str]]:
        """Map each field name to its value, or to a list of values if the field is repeated."""
        values_by_name: dict[str, list[str]] = {}
        for name, value in self.pairs:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in values_by_name.items()
        }


def _split_record(record: bytes) -> tuple[HeaderFields, bytes, int | None]:
    raw_header, separator, body = record.partition(BLANK_LINE)
    fields = HeaderFields(raw_header)
    match = _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("Content-Length", ""))
    return (
        fields,
        body,
        (
            int(match[0])
            if match and separator and raw_header.startswith(_VERSION_PREFIX)
            else None
        ),
    )


def parse_record(record: bytes) -> tuple[HeaderFields, bytes]:
    """Parse a record into its header fields and content block."""
    fields, body, length = _split_record(record)
    if length is None:
        raise CorruptRecordError("no WARC header with a length")
    if len(body) < length or body[length:].strip():
        raise CorruptRecordError("the block is not as long as the header says")
    return fields, body[:length]


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null or empty fields and adding `Content-Length`."""
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value],
    ]
    return b"".join(
        [
            "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(expected: str | None, data: bytes) -> bool:
    """Return True if a hex or Base32 digest does not match the data. Unknown algorithms return False."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble records that were split because their content block contains the record delimiter."""
    fragments = []
    remaining_bytes = 0
    current_file = None
    for batch in batches:
        records = []
        for file, fragment in zip(
            batch["file"].to_pylist(), batch["piece"].to_pylist()
        ):
            if fragments and (remaining_bytes <= 0 or file != current_file):
                records.append(_join_fragments(fragments, remaining_bytes))
                fragments = []
            if fragments:
                fragments.append(BLANK_LINE + _VERSION_PREFIX + fragment)
                remaining_bytes -= len(fragments[-1])
            else:
                fragments = [_VERSION_PREFIX + fragment.removeprefix(_VERSION_PREFIX)]
                current_file = file
                _, body, length = _split_record(fragments[0])
                remaining_bytes = (length or 0) - len(body)
        yield pa.record_batch({"record": pa.array(records, pa.binary())})
    if fragments:
        yield pa.record_batch({"record": [_join_fragments(fragments, remaining_bytes)]})


def _join_fragments(fragments: list[bytes], remaining_bytes: int) -> bytes:
    return b"".join([*fragments, BLANK_LINE if remaining_bytes == 0 else b""])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files under `path`, streaming one record at a time.

    Large uncompressed files are split across tasks. A record that contains a nested archive and crosses a split
    boundary is returned as corrupt fragments. Compressed files are never split.
    """
    fragments = spark.read.text(path, lineSep=(BLANK_LINE + _VERSION_PREFIX).decode())
    fragments = fragments.select(
        col("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("piece"),
    )
    return fragments.mapInArrow(_reassemble_records, "record binary")


def _gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record as a separate gzip member, ensuring that each result ends in a zero byte."""
    members = (
        gzip.compress(record.as_py(), compresslevel=6, mtime=0) for record in records
    )
    # A member ends with the high byte of its uncompressed size. From 16 MiB that is nonzero, so append an empty member.
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [member + empty_member if member[-1] else member for member in members],
        pa.binary(),
    )


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null records to a new directory, as one `.warc.gz` file per task (`.warc` for compression "none").

    Each record is a separate gzip member, so other tools can index an archive and seek to a record by offset.
    Files are renamed to their final extension after Spark has committed them all.
    """
    if compression not in _EXTENSIONS:
        raise ValueError(f"the compression must be one of {', '.join(_EXTENSIONS)}")
    encoded = col("record")
    line_sep = BLANK_LINE.decode()
    if compression == "gzip":
        encoded = arrow_udf(_gzip_members, "binary")(encoded)
        line_sep = "\0"
    # The text writer appends a separator to every row, so strip the records' common suffix and use it as the separator.
    stripped = substring("record", 1, F.length("record") - len(line_sep)).cast("string")
    records.dropna(subset="record").select(encoded.alias("record")).select(
        stripped
    ).write.text(path, "none", line_sep)
    folder = Folder(records.sparkSession, path)
    for file in records.sparkSession.read.text(path).inputFiles():
        name = file.rpartition("/")[2]
        (folder / name).rename(
            folder / (name.removesuffix(".txt") + _EXTENSIONS[compression])
        )
