"""Write pages to web archives (WARC 1.1), make whole-file gzip archives seekable, and read records by index.

Spark's text writer, like many tools, compresses a file as a single gzip stream, which can only be read sequentially.
`normalise_archives` decompresses such a stream once, writes each record as a separate gzip member, and stores each
member's offset in a sidecar index. This allows random access to records and lets many tasks read one archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from os.path import commonprefix
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import map_partitions_to_rows, iter_rows
from creditloom.llm.staging import broadcast_if_small, stored
from creditloom.sources import files
from creditloom.sources.tables import require_distinct_dirs

ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"
RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_LINE_END, _BLANK_LINE = "\r\n", "\r\n\r\n"
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to whole-file gzip archives in a new `output_dir`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Null HTML becomes an empty payload, a null URL becomes `about:blank`,
    and a null id stays null and sorts lowest. Duplicate rows produce duplicate records, and empty input produces an
    archive with no records. Pages are never truncated. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        _base32_sha1(payload).alias("digest"),
    )
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    df = df.join(
        broadcast_if_small(stored(duplicates.drop("copies"))), "digest", "left"
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": _escape_line_breaks(F.coalesce("url", F.lit("about:blank"))),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    records = df.withColumn("block", block).select(
        F.concat(_build_header("WARC/1.1", warc_fields), "block").cast("string")
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": _BLANK_LINE,
    }
    records.write.options(**options).text(output_dir)


def normalise_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite each `*.gz` archive under `source` to `target` with one gzip member per record and a sidecar index.

    Each archive keeps its relative path, with the suffix normalised to `.warc.gz`. If two output paths would collide,
    a ValueError is raised before anything is written.

    Returns one row per archive: `source`, `archive`, `n_records`, `n_bytes`, and an `error` if it is corrupt, in which
    case the records before the corruption are kept. Archives are streamed one record at a time, and records are
    preserved byte for byte. Files are renamed into place only when complete, the index last, so failed or repeated
    tasks are safe. The directories may be on any file system that Arrow supports.
    """
    require_distinct_dirs(spark, source, target)
    source, target = files.qualify_path(spark, source), files.qualify_path(
        spark, target
    )
    if source.startswith(f"{target}/"):
        raise ValueError(
            f"cannot write the archives of {source} into a folder around it"
        )

    def resolve_output_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (path,) in iter_rows(batches):
            *dirs, filename = path.split("/")
            subdirs = dirs[len(commonprefix([source.split("/"), dirs])) :]
            yield path, "/".join(
                [
                    *subdirs,
                    filename.removesuffix(".gz").removesuffix(".warc") + ARCHIVE_SUFFIX,
                ]
            )

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path, relative_path in resolve_output_paths(batches):
            yield path, f"{target}/{relative_path}", *_normalise_archive(
                path, target, relative_path, compression_level
            )

    # Spark bin-packs files into partitions by size, and does not read their contents when only the path is selected.
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.gz", recursiveFileLookup=True)
        .load(source)
    )
    paths = listing.select("path").where(~F.col("path").startswith(f"{target}/"))
    by_name = map_partitions_to_rows(
        paths, "path string, name string", resolve_output_paths
    ).groupBy("name")
    if (
        collision := by_name.agg(
            F.min("path").alias("one"), F.max("path").alias("other")
        )
        .where("one < other")
        .first()
    ):
        raise ValueError(
            f"{collision.one} and {collision.other} would both become {collision.name}"
        )
    schema = (
        "source string, archive string, n_records bigint, n_bytes bigint, error string"
    )
    return stored(map_partitions_to_rows(paths, schema, normalise_partition))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the record index of normalised archives: `archive`, `offset`, `length`, `record_type` and `url`."""
    reader = spark.read.schema(
        "archive string, offset bigint, length bigint, record_type string, url string"
    )
    index = reader.options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", recursiveFileLookup=True
    ).json(archive_dir)
    return index.withColumn(
        "archive",
        F.concat(F.lit(f"{files.qualify_path(spark, archive_dir)}/"), "archive"),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`. Filter the index first to fetch a subset.

    Each row has `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, the `payload` without any HTTP
    header, and `payload_digest`, the base32 SHA-1 computed from the payload as read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for archive, members in groupby(
            iter_rows(batches), key=lambda member: member[0]
        ):
            file_system, path = _resolve_filesystem(archive)
            with io.BufferedReader(
                file_system.open_input_file(path), _BUFFER_BYTES
            ) as stream:
                for _, offset, length in members:
                    stream.seek(offset)
                    yield _record_to_row(gzip.decompress(stream.read(length)))

    schema = (
        "record_id string, record_type string, page_id bigint, url string, refers_to_record string, "
        "payload binary, payload_digest string"
    )
    return map_partitions_to_rows(
        index.select("archive", "offset", "length"), schema, read_partition
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the size and digest of each record's full payload and, for revisits, the original page in `refers_to`.

    These columns are null for a revisit whose response is not in `records`.
    """
    payload_bytes = F.length("payload").cast("bigint").alias("payload_bytes")
    summary = stored(records.select("*", payload_bytes).drop("payload"))
    responses = summary.where(F.col("record_type") == RESPONSE)
    responses = responses.select(
        "record_id", "page_id", "payload_bytes", "payload_digest"
    ).distinct()
    revisits = summary.where(F.col("record_type") == REVISIT).drop(
        "payload_bytes", "payload_digest"
    )
    targets = responses.withColumnsRenamed(
        {"record_id": "refers_to_record", "page_id": "refers_to"}
    )
    resolved = revisits.join(targets, "refers_to_record", "left")
    non_revisits = summary.where(~F.col("record_type").eqNullSafe(REVISIT))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(columns)


def _normalise_archive(
    source: str, target: str, relative_path: str, compression_level: int
) -> tuple[int, int, str | None]:
    """Normalise one archive to `relative_path` under `target`, and return its record count, byte size and any error."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(f"{target}/{relative_path}")
    parent_dir = target_path.rpartition("/")[0]
    target_fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    n_records, offset, error = 0, 0, None
    with (
        gzip.open(
            source_fs.open_input_stream(source_path, None, _BUFFER_BYTES)
        ) as source_stream,
        target_fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive_stream,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, None, _BUFFER_BYTES
        ) as index_stream,
    ):
        try:
            while record := _read_next_record(source_stream):
                fields, header, block = record
                member = gzip.compress(
                    header + block + _BLANK_LINE.encode(), compression_level, mtime=0
                )
                entry = {
                    "archive": relative_path,
                    "offset": offset,
                    "length": len(member),
                }
                entry |= {
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive_stream.write(member)
                index_stream.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error = f"after {n_records} records: {exc}"
    target_fs.move(temp_path, target_path)
    target_fs.move(temp_path + INDEX_SUFFIX, target_path + INDEX_SUFFIX)
    return n_records, offset, error


def _read_next_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """Return the next record's fields (keyed by lowercase name), raw header and content block, or None at EOF."""
    while (line := stream.readline(_BUFFER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record cannot start with {line[:20]!r}")
    lines, fields = [line], {}
    while (line := stream.readline()).strip():
        lines.append(line)
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t\r\n")
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(block := stream.read(int(length))) < int(length):
        raise ValueError("a record lacks its length or is cut short")
    return fields, b"".join([*lines, line]), block


def _record_to_row(record: bytes) -> tuple:
    fields, _, block = _read_next_record(io.BytesIO(record))
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE.encode())[2] if is_http else block
    page_id = fields.get("warc-page-id", "")
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        payload,
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    file_system, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{unquote(root).rstrip('/')}/{path}"


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header column, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(_LINE_END, F.lit(first_line), *lines), F.lit(_BLANK_LINE)
    ).cast("binary")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and digest, so revisits can derive it and task retries reproduce it."""
    hex_digest = F.md5(F.concat_ws(":", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_line_breaks(url: Column) -> Column:
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _base32_sha1(data: Column) -> Column:
    """Return the base32 SHA-1 of `data`. Ten hex digits map to eight base32 digits, which `conv` writes as 0-9, A-V."""
    groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )
