"""Write, index and read web archives (WARC 1.1).

An archive compressed as a single gzip stream is not splittable, so one task has to read all of it.
``normalize`` decompresses it once, rewrites each record as a separate gzip member and writes a sidecar
offset index. ``read_records`` can then read even a single archive in parallel.

Tasks open archives through ``pyarrow.fs``, so the directories must be accessible to both PyArrow and
Spark: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright import files
from tablewright.llm.columns import null_to_empty
from tablewright.llm.execution import (
    checkpoint_and_clean_shuffle,
    repartition_if_small,
    ship_package,
)
from tablewright.operators.joins import lookup_join
from tablewright.runtime import get_shuffle_partitions

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"

_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's base-32 alphabet and the RFC 4648 alphabet.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20

_SUMMARY_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def base32_sha1(payload: Column) -> Column:
    """Return the WARC payload digest: SHA-1 encoded as upper-case base 32."""
    digest = F.sha1(payload)
    encoded_chunks = (
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*encoded_chunks), _SPARK_DIGITS, _BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per page to a new directory, with a single gzip stream per task.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id (nulls sort lowest) is written
    as a ``response``, and the others as ``revisit`` records without a payload. Rows that share that id
    are also responses. Ids are stored in ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``, which are
    omitted when null. A null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    Other columns are ignored.
    """
    payloads = repartition_if_small(
        pages.select(id_column, url_column, null_to_empty(html_column)).toDF(
            "id", "url", "html"
        )
    )
    payloads = payloads.withColumn("content", F.sha2("html", 256))
    record_hash = F.md5(F.to_json(F.struct("id", "url", "content")))
    payloads = payloads.withColumn(
        "record_id",
        F.regexp_replace(
            record_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
    )
    captures = checkpoint_and_clean_shuffle(
        payloads.where(F.octet_length("html") >= min_revisit_bytes).select(
            "content", "id", "record_id"
        )
    )
    originals = captures.groupBy("content").agg(
        F.max(F.struct("id", "record_id")).alias("original"), F.count("*")
    )
    duplicate_groups = checkpoint_and_clean_shuffle(
        originals.toDF("content", "original", "count").where("count > 1").drop("count")
    )
    joined_df = lookup_join(
        payloads,
        duplicate_groups,
        "content",
        "left",
        spread_by=["record_id"],
        keys_like=captures,
    )
    records = joined_df.select(_format_record(captured_at or datetime.now(UTC)))
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        output_dir, compression="gzip", lineSep=_RECORD_END
    )


def _format_record(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull() & ~F.col("original.id").eqNullSafe(
        F.col("id")
    )
    content_length = F.octet_length("html")
    http_header_block = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": content_length,
        },
    )
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    target_uri = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(target_uri, F.lit("about:blank")),
        "WARC-Page-ID": F.col("id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("html"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Page-ID": F.when(is_revisit, F.col("original.id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header_block) + F.octet_length(payload),
    }
    return F.concat(
        _format_header_block("WARC/1.1", headers), http_header_block, payload
    )


def _format_header_block(first_line: str, headers: dict[str, Column]) -> Column:
    """Format a header block: ``first_line``, the non-null headers and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_RECORD_END))


def normalize(
    spark: SparkSession, source: str, target: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each ``*.gz`` file directly under ``source`` as an indexed ``<name>.warc.gz`` in ``target``.

    An input may contain any number of gzip members. Records are copied byte for byte and streamed, so
    neither a file nor a record has to fit in memory. A file with no records produces an empty archive,
    and a corrupt file raises an error that names it. The index has one tab-separated line per record:
    offset, length, record type and record id. It is committed last, so a failed task leaves no partial
    output visible to ``read_records``.

    Returns:
        One row per file: ``source``, ``archive``, and the archive's ``records`` and ``bytes``.

    Raises:
        ValueError: Before anything is written, if an archive would overwrite an input or another archive.
    """
    ship_package(spark)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _normalize_file(**paths, level=compression_level)
                for paths in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)

    return checkpoint_and_clean_shuffle(
        _list_archive_paths(spark, source, target).mapInArrow(
            normalize_partition, from_arrow_schema(_SUMMARY_SCHEMA)
        )
    )


def _list_archive_paths(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Return the URIs of each ``source`` file and its output ``archive``."""
    # Tasks would resolve a bare path on their local disk, whereas Spark uses its default file system.
    target_dir = files.qualify_path(spark, target)
    if target_dir == files.qualify_path(spark, source):
        raise ValueError(f"the archives would replace their inputs in {source}")
    source_path = F.col("_metadata.file_path")
    archive_name = F.regexp_replace(
        F.substring_index(source_path, "/", -1), r"(\.warc)?\.gz$", ARCHIVE_SUFFIX
    )
    source_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    paths = source_files.select(
        source_path,
        F.concat_ws("/", F.lit(quote(target_dir, safe="/:@")), archive_name),
    ).toDF("source", "archive")
    if collision := paths.groupBy("archive").count().where("count > 1").first():
        raise ValueError(f"two files would both become {collision.archive}")
    return paths


def _normalize_file(source: str, archive: str, level: int) -> dict:
    filesystem, path = _get_fs_and_path(source)
    record_count = offset = 0
    with (
        filesystem.open_input_stream(path, compression=None) as source_file,
        _open_atomic_write(archive + INDEX_SUFFIX) as index_file,
        _open_atomic_write(archive) as archive_file,
    ):
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=source_file, mode="rb"), _BUFFER_BYTES
        )
        try:
            while header_block := _read_header_block(stream):
                headers = _parse_headers(header_block)
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                chunks = _iter_record_chunks(
                    header_block, stream, int(headers["content-length"])
                )
                length = sum(
                    archive_file.write(compressor.compress(chunk)) for chunk in chunks
                ) + archive_file.write(compressor.flush())
                index_fields = (
                    "".join(headers.get(name, "").split())
                    for name in ("warc-type", "warc-record-id")
                )
                index_file.write(
                    "\t".join([str(offset), str(length), *index_fields]).encode()
                    + b"\n"
                )
                record_count, offset = record_count + 1, offset + length
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{source} is damaged after {record_count} records: {error!r}"
            ) from error
    return {
        "source": source,
        "archive": archive,
        "records": record_count,
        "bytes": offset,
    }


def _read_header_block(stream: BinaryIO) -> bytes:
    """Read the next record's header block, including its terminating blank line. Return empty bytes at EOF."""
    line = stream.readline(_BUFFER_BYTES)
    while line.isspace():
        line = stream.readline(_BUFFER_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    lines = [line]
    while lines[-1].strip():
        lines.append(stream.readline(_BUFFER_BYTES))
    return b"".join(lines)


def _iter_record_chunks(
    header_block: bytes, stream: BinaryIO, remaining_bytes: int
) -> Iterator[bytes]:
    yield header_block
    while remaining_bytes > 0:
        if not (chunk := stream.read(min(remaining_bytes, _BUFFER_BYTES))):
            raise EOFError("a record is shorter than its Content-Length")
        remaining_bytes -= len(chunk)
        yield chunk
    yield _RECORD_END.encode()


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse the headers after the first line into a dict keyed by lower-case name, joining folded lines."""
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``archive``, ``offset``, ``length``, ``record_type`` and ``record_id`` of every indexed record."""
    reader = spark.read.schema(
        "offset long, length long, record_type string, record_id string"
    )
    entries = reader.option("pathGlobFilter", f"*{INDEX_SUFFIX}").csv(
        archive_dir, sep="\t", quote="", mode="FAILFAST"
    )
    path = F.col("_metadata.file_path")
    return entries.select(
        F.left(path, F.length(path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def read_records(index_df: DataFrame, span_bytes: int = 4 << 20) -> DataFrame:
    """Read records by offset, given the output of ``read_index`` or any subset of its rows.

    Each archive is split into spans of ``span_bytes``. One task reads all records of a span, in order.

    Returns:
        ``archive``, ``offset``, ``headers`` and ``http_headers`` (both keyed by lower-case name), and
        ``payload``: the HTTP body, or the whole content block of a non-HTTP record.
    """
    ship_package(index_df.sparkSession)
    byte_ranges = F.sort_array(F.collect_list(F.struct("offset", "length"))).alias(
        "places"
    )
    spans = index_df.groupBy(
        "archive", F.floor(F.col("offset") / span_bytes).alias("span")
    ).agg(byte_ranges)
    # These tiny rows trigger large reads, so repartition explicitly to stop Spark coalescing partitions.
    repartitioned_df = spans.repartition(
        get_shuffle_partitions(index_df.sparkSession), F.xxhash64("archive", "span")
    )
    return repartitioned_df.mapInArrow(_fetch_spans, from_arrow_schema(_RECORD_SCHEMA))


def _fetch_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for archive, byte_ranges in zip(
            batch["archive"].to_pylist(), batch["places"], strict=True
        ):
            for offset, member in _read_gzip_members(archive, byte_ranges.as_py()):
                record = zlib.decompress(member, _GZIP_WBITS)
                records.append(
                    {"archive": archive, "offset": offset} | _parse_record(record)
                )
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_gzip_members(
    archive: str, byte_ranges: list[dict]
) -> Iterator[tuple[int, bytes]]:
    """Fetch a span with a single read and yield the offset and bytes of each gzip member."""
    filesystem, path = _get_fs_and_path(archive)
    span_offset = byte_ranges[0]["offset"]
    with filesystem.open_input_file(path) as file:
        span = file.read_at(
            byte_ranges[-1]["offset"] + byte_ranges[-1]["length"] - span_offset,
            span_offset,
        )
    for byte_range in byte_ranges:
        start = byte_range["offset"] - span_offset
        yield byte_range["offset"], span[start : start + byte_range["length"]]


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    headers = _parse_headers(_read_header_block(stream))
    block = stream.read(int(headers["content-length"]))
    if not headers.get("content-type", "").startswith("application/http"):
        return {"headers": headers, "http_headers": {}, "payload": block}
    http_header_block, _, payload = block.partition(_RECORD_END.encode())
    return {
        "headers": headers,
        "http_headers": _parse_headers(http_header_block),
        "payload": payload,
    }


def _get_fs_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def _open_atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Open a temporary file and move it to ``uri`` on success. Task retries write identical bytes."""
    filesystem, path = _get_fs_and_path(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
