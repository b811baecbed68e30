"""Write WARC archives, convert them to a splittable layout, and read them.

An archive compressed as a single gzip stream can only be read sequentially, by one task.
:func:`normalise_archives` decompresses it once, rewrites each record as a separate gzip member and
stores the offsets in a sidecar index. Spark can then filter the index and fetch arbitrary records
in parallel.

Tasks stream files through PyArrow, so folders must be on a file system it supports: a shared mount,
HDFS, S3 or GCS. Each file is written to a hidden temporary path and renamed to a deterministic
final name once complete, so task retries do not create duplicates.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract,
    struct,
    substring,
    substring_index,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embergrid.llm.batches import iter_slices
from embergrid.llm.frames import null_to_empty, bloom_filter_join, text_digest
from embergrid.llm.warc_format import (
    RECORD_END,
    WarcError,
    format_record,
    read_block,
    read_header,
    split_http,
)
from embergrid.sources.filesystem import Location
from embergrid.sources.text_files import SUCCESS_MARKER

# Revisit records add header overhead, so smaller payloads are not worth deduplicating.
MIN_REVISIT_BYTES = 1000
GZIP_LEVEL = 3
# Archive split size. Records that start in the same split are fetched by the same task.
SPLIT_BYTES = 4 * 2**20

INDEX_SCHEMA = "file string, offset long, length long, record_type string, url string"
RECORD_SCHEMA = (
    "file string, offset long, fields map<string,string>, http string, payload binary"
)

_ARCHIVE, _SIDECAR = ".warc.gz", ".index.jsonl"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2**20
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RADIX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = GZIP_LEVEL,
) -> int:
    """Write one WARC record per page to a new folder and return the record count.

    Each partition becomes one archive, compressed as a single gzip stream. The payload is ``html``
    encoded as UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    rows with the largest ``page_id`` become response records and the rest become revisit records;
    null ids sort lowest. The ids are stored in ``Page-ID`` and ``Refers-To-Page-ID``. Spaces and
    control characters in ``url`` are percent-encoded, and a null URL becomes ``about:blank``.
    Other columns are ignored.
    """
    target = _create_output_folder(pages.sparkSession, folder)
    uri = str(target)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in iter_slices(batch["payload"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        count = 0
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        with _published(
            f"{uri}/part-{TaskContext.get().partitionId():05d}{_ARCHIVE}"
        ) as archive:
            for chunk in chain([first_chunk], chunks):
                records = b"".join(
                    _format_page_record(page, date) for page in chunk.to_pylist()
                )
                archive.write(compressor.compress(records))
                count += len(chunk)
            archive.write(compressor.flush())
        yield pa.record_batch({"records": [count]})

    captures = _with_original_captures(pages, min_revisit_bytes, date)
    return _write_and_commit(
        target, captures.mapInArrow(write_partition, "records long")
    )


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = GZIP_LEVEL
) -> int:
    """Rewrite ``.warc.gz`` files from a folder or glob to a new folder, with sidecar indexes.

    Headers and content blocks are preserved byte for byte, regardless of the input's gzip member
    boundaries. Records are streamed, so they need not fit in memory. A corrupt archive fails the
    job with an error naming the file. Returns the record count.
    """
    target = _create_output_folder(spark, folder)
    uri = str(target)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                _normalise_archive(unquote(path), uri, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.record_batch({"records": pa.array(counts, pa.int64())})

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_ARCHIVE}")
        .load(source)
    )
    return _write_and_commit(
        target, files.select("path").mapInArrow(normalise, "records long")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes, with one :data:`INDEX_SCHEMA` row per record."""
    if not (Location(spark, folder) / SUCCESS_MARKER).exists():
        raise FileNotFoundError(f"{folder} is not a complete folder of archives")
    reader = spark.read.schema(INDEX_SCHEMA).options(
        pathGlobFilter=f"*{_SIDECAR}", mode="FAILFAST"
    )
    return reader.json(folder)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by :func:`read_index` rows, as :data:`RECORD_SCHEMA`.

    ``fields`` holds the WARC headers keyed by lowercase name, and ``http`` the HTTP header, if any.
    """
    uri = str(Location(index.sparkSession, folder))
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in _fetch_records(
            uri, (entry for batch in batches for entry in batch.to_pylist())
        ):
            records.append(record)
            buffered_bytes += len(record["payload"]) + sum(
                map(len, record["fields"].values())
            )
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Index rows are much smaller than their records, so stop AQE from coalescing these partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("file", "offset", "length")
        .repartition(num_partitions, "file", floor(col("offset") / SPLIT_BYTES))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def describe_captured_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata and HTML from records written by :func:`write_archives`.

    For responses, ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the
    payload. For revisits, ``html`` is null and both values are read from the headers, which
    describe the response identified by ``refers_to``.
    """
    fields = col("fields")
    is_response = fields["warc-type"] == "response"
    content_length = regexp_extract(
        "http", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    header_digest = _base32_to_hex(
        substring_index(fields["warc-payload-digest"], ":", -1)
    )
    return records.select(
        fields["page-id"].cast("long").alias("page_id"),
        when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, F.sha1("payload"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )


def _base32_to_hex(sha1: Column) -> Column:
    digits = translate(sha1, _BASE32, _RADIX_32)
    groups = (conv(substring(digits, pos, 8), 32, 16) for pos in range(1, 32, 8))
    return lower(concat(*(lpad(group, 10, "0") for group in groups)))


def _with_original_captures(
    pages: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    """Return each page's ``capture`` and ``payload``, and the ``original`` capture for revisits."""
    page_id = col("page_id").cast("long")
    url = coalesce("url", lit("about:blank"))
    id_hash = md5(concat_ws(" ", lit(date), page_id, url, F.hex("digest")))
    captures = pages.select(
        "page_id", "url", "html", text_digest("html").alias("digest")
    ).select(
        struct(page_id.alias("page_id"), url.alias("url"), id_hash.alias("name")).alias(
            "capture"
        ),
        null_to_empty("html").cast("binary").alias("payload"),
        "digest",
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = ~col("original.page_id").eqNullSafe(col("capture.page_id"))
    return bloom_filter_join(captures, originals, ["digest"], "left").select(
        "capture", "payload", when(is_revisit, col("original")).alias("original")
    )


def _format_page_record(page: dict, date: str) -> bytes:
    capture = page["capture"]
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _record_id(capture: dict) -> str:
    return f"<{uuid.UUID(capture['name'], version=3).urn}>"


def _target_uri(capture: dict) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), capture["url"])


def _normalise_archive(source: str, folder: str, level: int) -> int:
    # Hash the full path, since archives in different folders may have the same name.
    path_hash = hashlib.sha256(source.encode()).hexdigest()[:16]
    stem = f"{source.rpartition('/')[2].removesuffix(_ARCHIVE)[:48]}-{path_hash}"
    fs, path = _resolve_file_system(source)
    count = offset = 0
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), _BUFFER_BYTES
        ) as stream,
        _published(f"{folder}/{stem}{_SIDECAR}") as sidecar,
        _published(f"{folder}/{stem}{_ARCHIVE}") as archive,
    ):
        try:
            while header := read_header(stream):
                raw_header, fields = header
                compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
                chunks = chain([raw_header], read_block(stream, fields), [RECORD_END])
                length = sum(
                    archive.write(compressor.compress(chunk)) for chunk in chunks
                )
                length += archive.write(compressor.flush())
                entry = {
                    "file": stem + _ARCHIVE,
                    "offset": offset,
                    "length": length,
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                count, offset = count + 1, offset + length
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise WarcError(
                f"{source} is damaged after {count} records: {error}"
            ) from error
    return count


def _fetch_records(folder: str, entries: Iterator[dict]) -> Iterator[dict]:
    for file, file_entries in groupby(entries, key=lambda entry: entry["file"]):
        fs, path = _resolve_file_system(f"{folder}/{file}")
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
            for entry in file_entries:
                archive.seek(entry["offset"])
                member = io.BytesIO(
                    zlib.decompress(archive.read(entry["length"]), _GZIP_FORMAT)
                )
                _, fields = read_header(member)
                http, payload = split_http(fields, b"".join(read_block(member, fields)))
                yield entry | {"fields": fields, "http": http, "payload": payload}


def _resolve_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (``file:/a b``, ``s3a://bucket/key``) to a file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.S
    ).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


@contextmanager
def _published(location: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_file_system(location)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _create_output_folder(spark: SparkSession, folder: str) -> Location:
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()
    return target


def _write_and_commit(folder: Location, counts: DataFrame) -> int:
    """Trigger the write tasks, add the success marker and return the total record count."""
    total = counts.agg(F.sum("records")).first()[0] or 0
    (folder / SUCCESS_MARKER).write_text("")
    return total
