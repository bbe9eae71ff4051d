"""Write pages as deduplicated WARC archives and read archives in byte-range splits.

A gzip file is normally not splittable. In a WARC archive each record is a separate gzip member, so
a task can read any byte range: it scans for the gzip magic bytes, validates each candidate by
decoding it, and reads the records that start inside its range.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.llm.batches import iter_chunks
from martloom.llm.documents import text_or_empty
from martloom.llm.staging import join_stored, store
from martloom.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    build_gzip_member,
    read_records_in_range,
    sha1_base32,
)
from martloom.operators.sizing import shuffle_partitions
from martloom.storage.folders import Folder
from martloom.storage.scratch import scratch_scope

RESPONSE, REVISIT = "response", "revisit"

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = (
    "file string, offset long, record_id string, record_type string, url string, "
    "captured_at string, page_id long, refers_to_record string, payload_digest string, "
    "payload binary"
)
_CHUNK_BYTES = 4 * 1024 * 1024


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to the new folder `path`.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest ID is written as a response
    and the rest as revisits that refer to it. Null IDs sort last, and rows tied for the smallest ID
    are all responses. Duplicate rows produce duplicate records, a null URL is written as
    `about:blank`, and other columns are ignored. The folder appears only once the write completes.
    """
    target_dir = Folder(pages.sparkSession, path.rstrip("/"))
    if target_dir.exists():
        raise FileExistsError(f"{path} already exists")
    staging_dir = Folder(
        target_dir.spark, f"{target_dir.path}.{uuid.uuid4().hex}.draft"
    )
    payload = text_or_empty("html").cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    first_page = F.min(
        struct(col("page_id").isNull().alias("lacks_id"), "page_id", "url")
    )
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_page.alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with scratch_scope():
        payloads = join_stored(
            payloads, store(originals), ["content"], ["page_id", "url"], "left"
        )
        members = payloads.mapInArrow(
            partial(_serialize_page_batches, date, compression_level), "member binary"
        )
        # Spark's text writer leaves bytes unchanged and commits each task's file exactly once. The
        # line separator restores the trailing zero byte stripped during serialization.
        members.select(col("member").cast("string")).write.text(
            staging_dir.path, "none", "\0"
        )
    for name in staging_dir.names():
        if name.startswith("part-"):
            (staging_dir / name).commit_as(
                staging_dir / (name.removesuffix(".txt") + _SUFFIX)
            )
    staging_dir.commit_as(target_dir)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Read all records from the `.warc.gz` files at or under `path`, in splits of `split_bytes`.

    Returns `file`, `offset`, `record_id`, `record_type`, `url`, `captured_at`, `page_id`,
    `refers_to_record`, `payload_digest` (base32 SHA-1) and `payload`. A revisit has a null payload
    and the digest of its original. Empty files produce no rows, and a corrupt file fails the read.
    Files are opened with pyarrow, so any file system it supports can be used.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    ).where(col("length") > 0)
    ranges = files.select(
        col("_metadata.file_path").alias("file"),
        "length",
        explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias("start"),
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_fn = partial(_read_ranges, split_bytes, to_arrow_schema(schema))
    return ranges.repartition(shuffle_partitions(spark), "file", "start").mapInArrow(
        read_fn, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from `read_warc`, linking each revisit to its response.

    Replaces `payload` with `payload_bytes` (the full payload size) and `refers_to` (the page ID of
    a revisit's response). Both are null for a revisit whose response is missing from `records`.
    """
    captures = store(
        records.where(col("record_type").isin(RESPONSE, REVISIT))
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("payload")
    )
    responses = captures.where(col("record_type") == RESPONSE)
    revisits = captures.where(col("record_type") == REVISIT).drop("payload_bytes")
    originals = (
        responses.select(
            col("record_id").alias("refers_to_record"), "page_id", "payload_bytes"
        )
        .join(revisits.select("refers_to_record").distinct(), "refers_to_record")
        .groupBy("refers_to_record")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    resolved = join_stored(
        revisits, store(originals), ["refers_to_record"], ["file", "offset"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _serialize_page_batches(
    date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "payload", _CHUNK_BYTES):
        members = [
            _serialize_page(page, date, level)[:-1] for page in chunk.to_pylist()
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _serialize_page(page: dict, date: str, level: int) -> bytes:
    """Serialize a page as a gzipped WARC record. The output always ends with a zero byte."""
    payload = page["payload"]
    original = page["original"]
    record_id = _make_record_id(page, page["content"], date)
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if original is None or original["page_id"] == page["page_id"]:
        block += payload
    else:
        headers |= {
            "WARC-Type": REVISIT,
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["content"], date),
            "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
            "WARC-Refers-To-Date": date,
        }
    member = build_gzip_member(headers, block, level)
    if member.endswith(b"\0"):
        return member
    # A gzip member ends with the high byte of its uncompressed size, which is nonzero from 16 MiB.
    # Append a small padding record so the output still ends with a zero byte.
    padding_headers = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": _make_record_id(page, record_id, date),
        "WARC-Date": date,
        "WARC-Concurrent-To": record_id,
    }
    return member + build_gzip_member(padding_headers, b"", level)


def _make_record_id(page: dict, content_key: str, date: str) -> str:
    """Build a deterministic record ID that revisits and retried tasks can recompute."""
    name = f"{page['page_id']} {page['url']} {content_key} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_ranges(
    split_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for record in _read_range(
            split["file"], split["length"], split["start"], split_bytes
        ):
            rows.append(_record_to_row(split["file"], record))
            buffered_bytes += len(record.block) + record.end - record.start
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_range(
    uri: str, file_size: int, start: int, length: int
) -> Iterator[WarcRecord]:
    file_system, path = FileSystem.from_uri(uri)
    with io.BufferedReader(file_system.open_input_file(path), 1024 * 1024) as file:
        try:
            yield from read_records_in_range(file, file_size, start, start + length)
        except CorruptArchiveError as exc:
            raise CorruptArchiveError(f"{uri}: {exc}") from exc


def _record_to_row(uri: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    payload = None if get_header("warc-type") == REVISIT else record.payload
    header_digest = get_header("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "file": uri,
        "offset": record.start,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "url": get_header("warc-target-uri"),
        "captured_at": get_header("warc-date"),
        "page_id": int(get_header("page-id")) if get_header("page-id") else None,
        "refers_to_record": get_header("warc-refers-to"),
        "payload_digest": header_digest if payload is None else sha1_base32(payload),
        "payload": payload,
    }
