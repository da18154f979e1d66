"""Read and write WARC archives as seekable Zstandard bundles with deduplicated payloads.

A bundle is a series of independent Zstandard frames, each containing whole records, followed by a
seek table in the Zstandard seekable format. Standard `zstd` decompresses it to a plain WARC file,
while a reader with a record's frame and offset only needs to decompress that frame.

An archive is a directory with `bundles/` and a Parquet `index/` of record ids. Each task attempt
writes uniquely named bundles, and only those that Spark commits to the index are read. A failed or
retried task therefore leaves at worst an orphaned bundle.
"""

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    sha1,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statlake.llm.words import ARROW_BATCH_SIZE_SETTING
from statlake.operators.joins import MAX_BROADCAST_ROWS, join_around_hot_keys
from statlake.sources.folders import (
    ensure_checkpoint_dir,
    resolve_folder_uri,
    new_scratch_path,
)

# The Zstandard seekable format: a skippable frame of (compressed, decompressed) sizes and a footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_HEADER_FORMAT = "<II"
SEEK_FOOTER_FORMAT = "<IBI"
SEEK_FOOTER_BYTES = struct.calcsize(SEEK_FOOTER_FORMAT)

# Defined by the WARC 1.1 specification.
WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

# WARC-Target-URI is required, even for a page without a URL.
PLACEHOLDER_URL = "about:blank"

REPEATS_PER_ROW = 10_000
RECORDS_PER_TASK = 4_000

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def _make_record_id(
    page_id: int | None, url: str | None, digest: bytes, repeat: int
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url!r} {page_id} {digest.hex()} {repeat}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL's whitespace, control and non-ASCII characters for use in a header."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _format_header_block(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record id and bytes: a revisit if it has an `original`, else a response."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header_block("HTTP/1.1 200 OK", http_headers) + (
        page["payload"] or b""
    )
    digest = page["digest"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], digest, page["repeat"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest, 0
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _format_header_block(WARC_VERSION, fields) + block + BLANK_LINE,
    )


def _parse_header_block(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(BLANK_LINE, offset)
    lines = data[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(BLANK_LINE)


def parse_record(frame: bytes, offset: int) -> dict:
    """Parse the record at `offset` in a decompressed frame, verifying the digest of any payload."""
    if not frame.startswith(WARC_VERSION.encode(), offset):
        raise ValueError(f"No WARC record starts at offset {offset}")
    fields, block_start = _parse_header_block(frame, offset)
    http_headers, payload_start = _parse_header_block(frame, block_start)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    payload = None
    if fields["WARC-Type"] == "response":
        payload = frame[payload_start : block_start + int(fields["Content-Length"])]
        if hashlib.sha1(payload).digest() != base64.b32decode(digest):
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} doesn't match its digest"
            )
    page_ids = {
        name: int(value) for name, value in fields.items() if name.endswith("Page-ID")
    }
    return {
        "page_id": page_ids.get("Page-ID"),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
    }


def read_seek_table(source: pa.NativeFile) -> np.ndarray:
    """Return the start offset of each frame in a bundle, plus the end offset of the last frame."""
    end = source.size() - SEEK_FOOTER_BYTES
    n_frames, _, magic = struct.unpack(
        SEEK_FOOTER_FORMAT, source.read_at(SEEK_FOOTER_BYTES, end)
    )
    if magic != SEEKABLE_MAGIC:
        raise ValueError("The bundle doesn't end with a seek table")
    sizes = np.frombuffer(
        source.read_at(8 * n_frames, end - 8 * n_frames), "<u4"
    ).reshape(n_frames, 2)
    return np.concatenate([[0], np.cumsum(sizes[:, 0], dtype=np.int64)])


def _build_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list]]:
    """Serialize pages into uncompressed frames, yielding each frame with its index entries."""
    content, entries = bytearray(), []
    for page in pages:
        record_id, record = format_record(page, date)
        location = {"offset": len(content), "length": len(record)}
        entries.append({"record_id": record_id, "page_id": page["page_id"], **location})
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return one row per page, replacing duplicate payloads with a reference to the `original`."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
        octet_length(payload).alias("payload_bytes"),
    )
    sort_keys = [isnull("page_id").alias("lacks_id"), "page_id", "url"]

    # With map-side aggregation, each task shuffles even the most frequent payload only once.
    responses = (
        pages.groupBy("digest", "payload_bytes")
        .agg(F.min(F.struct(*sort_keys, "payload")).alias("first"))
        .select(
            "digest", "payload_bytes", "first.page_id", "first.url", "first.payload"
        )
        .withColumn("repeat", lit(0).cast("bigint"))
    )

    # Revisit records don't need payloads. Exact duplicate rows are distinguished by `repeat`.
    page_counts = (
        pages.groupBy("digest", "payload_bytes", "page_id", "url").count().checkpoint()
    )
    originals = (
        page_counts.groupBy("digest")
        .agg(
            F.min(F.struct(*sort_keys)).alias("original"),
            F.sum("count").alias("copies"),
        )
        .where(col("copies") > 1)
        .checkpoint()
    )
    if originals.count() <= MAX_BROADCAST_ROWS:
        duplicates = page_counts.join(broadcast(originals), "digest")
    else:
        duplicates = join_around_hot_keys(
            page_counts, originals, ["digest"], "inner", counted_in="copies"
        )
    max_repeat = col("count") - 1
    block = col("block")
    revisits = (
        duplicates.withColumn(
            "block", explode(sequence(lit(0), max_repeat, lit(REPEATS_PER_ROW)))
        )
        .withColumn(
            "repeat",
            explode(sequence(block, least(block + REPEATS_PER_ROW - 1, max_repeat))),
        )
        .where((col("repeat") > 0) | (F.struct(*sort_keys) != col("original")))
        .drop("count", "copies", "block")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def write_archive(
    pages: DataFrame,
    output_dir: str,
    *,
    fetched_at: datetime | None = None,
    frame_bytes: int = 1 << 19,
    frames_per_bundle: int = 4096,
) -> DataFrame:
    """Write a WARC record for every row of `pages` (page_id, url, html) and return the new index.

    The payload is the UTF-8 encoded html, or empty if html is null. Among rows with the same
    payload, the first by page_id (nulls last) and then URL becomes the response record. The rest,
    including exact duplicates of that row, become revisit records referring to it. Empty input
    produces an archive without bundles.

    A frame is flushed once it reaches `frame_bytes`; smaller frames make point lookups cheaper but
    compress less well. Records are dated `fetched_at` (UTC), which defaults to now. Executors
    access `output_dir` through PyArrow, so it may be a mounted directory, HDFS, S3 or GCS. Large
    pages are never split across records, and other columns are ignored regardless of their names.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    spark.conf.set(*ARROW_BATCH_SIZE_SETTING)
    bundles_uri = resolve_folder_uri(spark, f"{output_dir}/bundles")
    date = f"{fetched_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bundles_dir = FileSystem.from_uri(bundles_uri)
        fs.create_dir(bundles_dir)
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        frames = _build_frames(rows, date, frame_bytes)
        for first_frame in frames:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            sizes = []
            with fs.open_output_stream(
                f"{bundles_dir}/{bundle_name}", compression=None
            ) as sink:
                for content, entries in chain(
                    [first_frame], islice(frames, frames_per_bundle - 1)
                ):
                    location = {"bundle": bundle_name, "frame": len(sizes)}
                    sizes.append(
                        (sink.write(compressor.compress(content)), len(content))
                    )
                    yield pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], INDEX_SCHEMA
                    )
                seek_table = np.array(sizes, "<u4").tobytes()
                seek_table += struct.pack(
                    SEEK_FOOTER_FORMAT, len(sizes), 0, SEEKABLE_MAGIC
                )
                sink.write(
                    struct.pack(SEEK_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
                    + seek_table
                )

    index = _deduplicate_payloads(pages).mapInArrow(
        write_bundles, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{output_dir}/index")
    return spark.read.parquet(f"{output_dir}/index")


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered to the `record_id` values in `record_ids`.

    Only frames containing a requested record are read. A revisit record has a null `payload` but
    keeps the original's size and digest, and its `refers_to` is the page_id of the response record.
    """
    bundles_uri = resolve_folder_uri(spark, f"{archive_dir}/bundles")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bundles_dir = FileSystem.from_uri(bundles_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as source:
                frame_offsets = read_seek_table(source)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    size = frame_offsets[frame_idx + 1] - frame_offsets[frame_idx]
                    frame = zstandard.decompress(
                        source.read_at(size, frame_offsets[frame_idx])
                    )
                    records = [
                        parse_record(frame, entry["offset"]) for entry in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)

    index = spark.read.parquet(f"{archive_dir}/index")
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    # Index entries are far smaller than their records, so Spark cannot size the partitions itself.
    return (
        index.select("bundle", "frame", "offset")
        .repartition(index.count() // RECORDS_PER_TASK + 1, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_frames, from_arrow_schema(RECORDS_SCHEMA))
    )


def archive_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive `pages`, then read the bundles back and return each record's metadata."""
    output_dir = output_dir or new_scratch_path(spark)
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), output_dir)
    return read_archive(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
