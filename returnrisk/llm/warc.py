"""Write web pages to WARC files and list their records, tolerating corruption.

Files follow ISO 28500 with one gzip member per record. Executors stream them through PyArrow
filesystems, so the directory must be accessible to all executors, and memory use is independent of
file size.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from returnrisk.llm.batches import iter_chunks, apply_in_chunks
from returnrisk.operators.shipping import ship_package
from returnrisk.operators.staging import checkpoint
from returnrisk.sources import storage

READ_BYTES = 8 << 10
HEADER_BYTES = 64 << 10
BATCH_RECORDS = 4096

_GZIP_MAGIC = b"\x1f\x8b\x08"
_NAMING_FIELD = re.compile(rb"(?im)^WARC-(Record-ID|Target-URI): *([^\r\n]*)")
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("digest", pa.binary()),
        ("intact", pa.bool_()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
    ]
)


class Record(NamedTuple):
    """A byte range and its SHA-256: either a record with a valid checksum or corrupt data."""

    offset: int
    length: int
    digest: bytes
    intact: bool
    record_id: str | None
    target_uri: str | None


def build_resource_record(
    page_id: int | None, url: str | None, html: str | None, date: datetime
) -> bytes:
    """Serialize a page as a WARC record. Null HTML is empty; a null URL is ``about:blank``."""
    block = (html or "").encode()
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    block_digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{target_uri} {page_id} {block_digest}")
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{block_digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, directory: str, num_archives: int, date: datetime
) -> DataFrame:
    """Hash-partition pages into WARC files; return ``archive``, ``records``, ``bytes`` per file.

    ``pages`` has ``page_id``, ``url`` and ``html``, and ``date`` is the capture time in UTC. Rows
    are deduplicated because record IDs must be unique, and empty input writes no files. Output is
    byte-for-byte deterministic. Each file is written to a temporary path and renamed when complete,
    so failed or duplicate task attempts are safe.
    """
    directory = storage.qualify_path(pages.sparkSession, directory)

    def compress_pages(rows: pa.Array) -> list[bytes]:
        records = (
            build_resource_record(**page, date=date) for page in rows.to_pylist()
        )
        return [gzip.compress(record, compresslevel=6, mtime=0) for record in records]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_chunks(batch)
            for row in chunk.to_pylist()
        )
        for archive_id, archive_rows in groupby(rows, itemgetter("number")):
            filename = f"pages-{archive_id:05}.warc.gz"
            num_records = 0
            fs, dir_path = resolve_filesystem(directory)
            fs.create_dir(dir_path)
            temp_path = f"{dir_path}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as out:
                for member, _ in groupby(archive_rows, itemgetter("member")):
                    out.write(member)
                    num_records += 1
                size = out.tell()
            fs.move(temp_path, f"{dir_path}/{filename}")
            yield pa.record_batch(
                {"archive": [filename], "records": [num_records], "bytes": [size]}
            )

    # Compress pages on the map side and shuffle them only once.
    page = F.struct(
        "page_id", *(F.make_valid_utf8(name).alias(name) for name in ("url", "html"))
    )
    archive_id = F.pmod(F.xxhash64(page), F.lit(num_archives)).alias("number")
    members = pages.select(
        archive_id,
        "page_id",
        apply_in_chunks(compress_pages, page, "binary").alias("member"),
    )
    sorted_members = members.repartition("number").sortWithinPartitions(
        *members.columns
    )
    return checkpoint(
        sorted_members.mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
    )


def list_records(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``archive`` and the :class:`Record` fields for all ``*.warc.gz`` under a directory.

    ``archive`` is the path relative to the directory. Every byte belongs to exactly one row, so an
    empty file produces no rows. After corrupt data, reading resumes at the next valid record.
    """
    ship_package(spark)
    directory = storage.qualify_path(spark, directory)

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, file_path = resolve_filesystem(path)
            archive = file_path.removeprefix(resolve_filesystem(directory)[1]).lstrip(
                "/"
            )
            with fs.open_input_file(file_path) as file:
                records = read_records(file)
                while rows := [
                    (archive, *record) for record in islice(records, BATCH_RECORDS)
                ]:
                    yield pa.record_batch(
                        list(zip(*rows, strict=True)), schema=_RECORD_SCHEMA
                    )

    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc.gz"}
    reader = spark.read.format("binaryFile").options(**options)
    paths = reader.load([directory] if storage.exists(spark, directory) else []).select(
        "path"
    )
    return paths.mapInArrow(scan_archives, from_arrow_schema(_RECORD_SCHEMA))


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def read_records(file: pa.NativeFile) -> Iterator[Record]:
    """Split a file into valid gzip members and the corrupt byte ranges around them."""
    last_valid_end = start = 0
    while start < file.size():
        if record := _read_member(file, start):
            if last_valid_end < start:
                yield _build_corrupt_record(file, last_valid_end, start)
            yield record
            last_valid_end = start = start + record.length
        else:
            start = _find_next_gzip_magic(file, start + 1)
    if last_valid_end < start:
        yield _build_corrupt_record(file, last_valid_end, start)


def _read_member(file: pa.NativeFile, start: int) -> Record | None:
    decompressor = zlib.decompressobj(31)
    digest = hashlib.sha256()
    prefix = b""
    end = start
    while not decompressor.eof:
        if not (compressed := file.read_at(READ_BYTES, end)):
            return None
        try:
            prefix += decompressor.decompress(compressed)[: HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        bytes_consumed = len(compressed) - len(decompressor.unused_data)
        digest.update(compressed[:bytes_consumed])
        end += bytes_consumed
    fields = _NAMING_FIELD.findall(prefix.partition(b"\r\n\r\n")[0])
    headers = {name.lower(): value.decode(errors="replace") for name, value in fields}
    record_id = headers.get(b"record-id")
    target_uri = headers.get(b"target-uri")
    return Record(start, end - start, digest.digest(), True, record_id, target_uri)


def _find_next_gzip_magic(file: pa.NativeFile, start: int) -> int:
    for offset in range(start, file.size(), READ_BYTES):
        if (
            index := file.read_at(READ_BYTES + len(_GZIP_MAGIC), offset).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return offset + index
    return file.size()


def _build_corrupt_record(file: pa.NativeFile, start: int, end: int) -> Record:
    digest = hashlib.sha256()
    for offset in range(start, end, READ_BYTES):
        digest.update(file.read_at(min(READ_BYTES, end - offset), offset))
    return Record(start, end - start, digest.digest(), False, None, None)
