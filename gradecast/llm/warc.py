"""Write web pages as WARC 1.1 files with one gzip member per record, and index and read such files.

A catalogue stores each record's location as (file_name, position, offset, length, record_id, url), with 0-based
positions. The byte ranges within a file are contiguous.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.llm.batches import map_rows
from gradecast.llm.task_files import (
    create_output_folder,
    open_random_access,
    published,
    qualify_path,
)

CATALOGUE_SCHEMA = "file_name string, position bigint, offset bigint, length bigint, record_id string, url string"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


class WarcRecord(NamedTuple):
    """A parsed WARC record with lowercase header names."""

    headers: dict[str, str]
    block: bytes


def get_record_key(headers: dict[str, str]) -> tuple[str | None, str | None]:
    """Return the (record_id, url) key that identifies a record in the catalogue."""
    return headers.get("warc-record-id"), headers.get("warc-target-uri")


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write (url, html) as resource records into a new ``folder``, one file per partition, and return the catalogue.

    The catalogue is written last, to the same folder. Every row becomes a record with a unique id. A null html value
    produces an empty block, a null url omits WARC-Target-URI, and invalid URI characters are percent-encoded.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        if (first := next(rows, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
        offset = 0
        with published(f"{folder}/{name}") as file:
            for position, page in enumerate(chain([first], rows)):
                url = page["url"] and quote(page["url"], _URI_CHARACTERS)
                record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {name} {position}').urn}>"
                length = file.write(
                    _encode_record(record_id, date, url, page["html"] or b"")
                )
                yield name, position, offset, length, record_id, url
                offset += length

    catalogue = map_rows(
        pages.select("url", F.col("html").cast("binary")),
        write_partition,
        CATALOGUE_SCHEMA,
    )
    catalogue.write.parquet(f"{folder}/catalogue")
    return pages.sparkSession.read.schema(CATALOGUE_SCHEMA).parquet(
        f"{folder}/catalogue"
    )


def index_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalogue of the ``*.warc.gz`` files in a folder. Corrupt byte ranges have a null record id."""
    folder = qualify_path(spark, folder)

    def scan_files(files: Iterator[dict]) -> Iterator[tuple]:
        for name in (row["file_name"] for row in files):
            with open_random_access(f"{folder}/{name}") as file:
                for position, (offset, end, headers) in enumerate(
                    _scan_record_ranges(file)
                ):
                    yield name, position, offset, end - offset, *get_record_key(headers)

    return map_rows(list_warc_files(spark, folder), scan_files, CATALOGUE_SCHEMA)


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file_name, size) for each WARC file without reading its contents."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size"),
    )


def read_warc(catalogue: DataFrame, folder: str) -> DataFrame:
    """Read (record_id, url, block) for each catalogue row. The block is null if the record is missing or invalid."""
    folder = qualify_path(catalogue.sparkSession, folder)

    def read_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row, member in read_ranges({**row, "folder": folder} for row in rows):
            record = decode(member or b"")
            yield row["record_id"], row["url"], record and record.block

    return map_rows(
        catalogue, read_partition, "record_id string, url string, block binary"
    )


def read_ranges(rows: Iterator[dict]) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each (folder, file_name, offset, length) row with its bytes up to EOF, or None if the file is missing."""
    for location, file_rows in groupby(
        rows, lambda row: f"{row['folder']}/{row['file_name']}"
    ):
        try:
            file = open_random_access(location)
        except FileNotFoundError:
            yield from ((row, None) for row in file_rows)
            continue
        with file:
            yield from (
                (row, file.read_at(row["length"], min(row["offset"], file.size())))
                for row in file_rows
            )


def decode(member: bytes) -> WarcRecord | None:
    """Decode exactly one gzip member. Return None if its checksum, framing, length or block digest is invalid."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        content = decompressor.decompress(member)
    except zlib.error:
        return None
    return (
        _parse_record(content)
        if decompressor.eof and not decompressor.unused_data
        else None
    )


def _parse_record(content: bytes) -> WarcRecord | None:
    raw_headers, _, body = content.partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    record = WarcRecord(headers, body[:-4])
    has_valid_framing = body.endswith(b"\r\n\r\n") and headers.get(
        "content-length"
    ) == str(len(record.block))
    return (
        record
        if version.startswith("WARC/")
        and has_valid_framing
        and not _has_digest_mismatch(record)
        else None
    )


def _has_digest_mismatch(record: WarcRecord) -> bool:
    """Check whether the declared digest (hex or Base32) uses a supported algorithm and does not match the block."""
    algorithm, _, declared = (
        record.headers.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, record.block).digest()
    return declared.rstrip("=") not in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )


def _encode_record(record_id: str, date: str, url: str | None, block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    raw_headers = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{raw_headers}\r\n".encode() + block + b"\r\n\r\n",
        wbits=_GZIP_WBITS,
    )


def _scan_record_ranges(
    file: pa.NativeFile,
) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield (offset, end, headers) for each record in a file. Corrupt byte ranges are yielded with empty headers."""
    offset = last_valid_end = 0
    while offset < file.size():
        record, end = _read_record_at(file, offset)
        if record is None:
            offset = _find_next_gzip_member(file, offset + 1)
            continue
        if last_valid_end < offset:
            yield last_valid_end, offset, {}
        yield offset, end, record.headers
        offset = last_valid_end = end
    if last_valid_end < file.size():
        yield last_valid_end, file.size(), {}


def _read_record_at(file: pa.NativeFile, offset: int) -> tuple[WarcRecord | None, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    file.seek(offset)
    try:
        while not decompressor.eof and (chunk := file.read(_READ_BYTES)):
            parts.append(decompressor.decompress(chunk))
    except zlib.error:
        return None, offset
    return (
        _parse_record(b"".join(parts)) if decompressor.eof else None
    ), file.tell() - len(decompressor.unused_data)


def _find_next_gzip_member(file: pa.NativeFile, offset: int) -> int:
    for start in range(offset, file.size(), _READ_BYTES):
        if (
            match_offset := file.read_at(_READ_BYTES + len(_GZIP_MAGIC), start).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return start + match_offset
    return file.size()
