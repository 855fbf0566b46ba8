"""Read WARC files (ISO 28500) and parse their records into columns."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HEADER_TERMINATOR = "\r\n\r\n"
_CONTENT_LENGTH_REGEX = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 2**24


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with ``file`` and ``record`` columns.

    Each task loads one raw file into memory and decompresses it record by record. A truncated or
    corrupt file yields the records before the error, followed by one null record.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_split_warc_batches, "file STRING, record BINARY")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into a row of fields, dropping all other columns.

    The fields are ``record_id``, ``type``, ``url``, ``date``, ``profile``, ``payload_digest`` and
    ``truncated``. An HTTP response block is split into ``status``, ``headers`` (an array of
    ``name`` and ``value`` structs) and ``payload``. Any other block is returned whole as the
    payload. Missing or malformed fields are null, and a null record yields an all-null row.
    """
    # Casts preserve bytes and substring_index searches bytes, so the payload is never decoded.
    raw_record = F.col("record").cast("string")
    prefixes = (
        F.substring_index(raw_record, _HEADER_TERMINATOR, count) for count in (1, 2)
    )
    # Use a generator instead of a projection so that later filters do not re-extract the headers.
    prefixes_df = records.select(
        "record", F.inline(F.array(F.struct(*prefixes))).alias("first", "both")
    )
    block_start = F.octet_length("first") + len(_HEADER_TERMINATOR)
    block_header = F.decode(
        F.substr(F.col("both").cast("binary"), block_start + 1), "ISO-8859-1"
    )
    headers_df = prefixes_df.select(
        "record",
        block_start.alias("block_start"),
        F.make_valid_utf8("first").alias("warc"),
        F.when(block_header.startswith("HTTP/"), block_header).alias("http"),
    )

    def extract_field(name: str) -> Column:
        pattern = rf"\r\n(?i:{name}):(?:[ \t]*\r\n(?=[ \t]))?[ \t]*([^\r]*)"
        return F.nullif(F.rtrim(F.regexp_extract("warc", pattern, 1)), F.lit(""))

    http_header_length = F.zeroifnull(F.length("http") + len(_HEADER_TERMINATOR))
    payload_length = (
        extract_field("Content-Length").try_cast("int") - http_header_length
    )
    return headers_df.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("type"),
        F.btrim(extract_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("date"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        extract_field("WARC-Truncated").alias("truncated"),
        F.regexp_extract("http", r"^\S+ +(\d{3})", 1).try_cast("int").alias("status"),
        _parse_headers(F.col("http")).alias("headers"),
        F.substring(
            "record", F.col("block_start") + http_header_length + 1, payload_length
        ).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    return F.get(
        F.filter(headers, lambda header: F.lower(header["name"]) == name.lower()), 0
    )["value"]


def _parse_headers(header_text: Column) -> Column:
    """Parse header names and values, skipping the status line and unfolding continuation lines."""

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(F.trim(name).alias("name"), value.alias("value"))

    lines = F.split(F.regexp_replace(header_text, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )


def _split_warc_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(path: str, records: list[bytes | None]) -> pa.RecordBatch:
        file_paths = pa.array([path] * len(records), pa.string())
        return pa.record_batch(
            {"file": file_paths, "record": pa.array(records, pa.binary())}
        )

    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records, buffered_bytes = [], 0
            for record in _split_warc_records(content.as_py()):
                records.append(record)
                buffered_bytes += len(record or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield build_batch(path, records)
                    records, buffered_bytes = [], 0
            yield build_batch(path, records)


def _split_warc_records(content: bytes) -> Iterator[bytes | None]:
    """Split a file by each record's Content-Length, since a payload may itself look like a record."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines: list[bytes] = []
    try:
        for line in stream:
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                header = b"".join([*header_lines, line])
                length_match = _CONTENT_LENGTH_REGEX.search(header)
                if not (
                    header.startswith(b"WARC/")
                    and length_match
                    and int(length_match[1]) < 2**31
                ):
                    break
                block = stream.read(int(length_match[1]))
                if len(block) < int(length_match[1]):
                    break
                yield header + block
                header_lines = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
    else:
        if header_lines:
            yield None
