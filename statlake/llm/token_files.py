"""Random-access storage for a corpus's token ids, in bit-plane-shuffled, compressed chunks.

Frequent tokens have small ids, so the high bits of ids compress far better than the low bits. Each
chunk of ids is transposed into planes, one per byte or per bit, and each plane is compressed
independently with Zstandard. The file layout is as follows (all numbers are little-endian):

    planes           compressed planes, in chunk order
    chunk index      uint64: the start offset of every plane, and the end offset of the last
    document index   per document: doc_id int64, has_id uint8, n_tokens int64
    footer           magic, bytes per id, bits per plane, ids per chunk, chunk count, document count

A dataset is a directory containing `files/` and a Parquet `manifest/`. Every task attempt writes a
uniquely named file, and only files that Spark commits to the manifest belong to the dataset. A
failed or retried task therefore leaves at worst an orphaned file that is never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from statlake.llm.encoding import TextEncoder
from statlake.llm.words import ARROW_BATCH_SIZE_SETTING
from statlake.sources.folders import resolve_folder_uri, new_scratch_path

MAGIC = b"TOKPLN01"
FOOTER_FORMAT = "<8sBBIQQ"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

IDS_PER_BATCH = 1 << 20


def shuffle_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose ids into a row of bytes per byte (`plane_bits` 8) or bit (1), lowest first."""
    planes = np.ascontiguousarray(ids.view(np.uint8).reshape(len(ids), ids.itemsize).T)
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return planes


def unshuffle_planes(planes: np.ndarray, plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct `count` ids from the planes produced by `shuffle_planes`."""
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view(f"<u{len(planes)}").ravel()


class TokenFileWriter:
    """Streams documents into a token file, buffering one chunk and the indexes in memory."""

    def __init__(
        self, sink: pa.NativeFile, dtype: np.dtype, plane_bits: int, chunk_ids: int
    ):
        self._sink = sink
        self._plane_bits = plane_bits
        self._chunk_ids = chunk_ids
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, dtype)
        self._offsets = [0]
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]
        self._chunks = 0

    def add(self, doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, given their `token_counts` and concatenated token `ids`."""
        entries = np.empty(len(token_counts), DOCUMENT_DTYPE)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["n_tokens"] = token_counts
        self._documents.append(entries)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> np.ndarray:
        """Flush the last chunk, write the indexes and footer, and return the document index."""
        if len(self._pending):
            self._write_chunk()
        documents = np.concatenate(self._documents)
        layout = self._pending.itemsize, self._plane_bits, self._chunk_ids
        self._sink.write(np.array(self._offsets, "<u8").tobytes())
        self._sink.write(documents.tobytes())
        self._sink.write(
            struct.pack(FOOTER_FORMAT, MAGIC, *layout, self._chunks, len(documents))
        )
        return documents

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_ids])
        for plane in shuffle_planes(chunk, self._plane_bits):
            bytes_written = self._sink.write(self._compressor.compress(plane.tobytes()))
            self._offsets.append(self._offsets[-1] + bytes_written)
        self._chunks += 1


class TokenFileReader:
    """Reads any range of ids from a token file, decompressing only the chunks that overlap it."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = source.size() - FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := source.read_at(FOOTER_BYTES, footer_offset)
        ).startswith(MAGIC):
            raise ValueError("Not a complete token file")
        fields = struct.unpack(FOOTER_FORMAT, footer)
        _, id_bytes, self._plane_bits, self._chunk_ids, n_chunks, n_documents = fields
        self._planes = id_bytes * 8 // self._plane_bits

        n_offsets = n_chunks * self._planes + 1
        index_size = 8 * n_offsets + DOCUMENT_DTYPE.itemsize * n_documents
        indexes = source.read_at(index_size, footer_offset - index_size)
        self._offsets = np.frombuffer(indexes, "<u8", n_offsets).astype(np.int64)
        self.documents = np.frombuffer(
            indexes, DOCUMENT_DTYPE, n_documents, 8 * n_offsets
        )
        self.n_tokens = int(self.documents["n_tokens"].sum())

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `start:stop`."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(f"No ids {start}:{stop} in a file of {self.n_tokens}")
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._chunk(i) for i in range(first_chunk, -(-stop // self._chunk_ids))
        ]
        return np.concatenate(chunks)[offset : offset + stop - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self._offsets[
            chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
        ]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = np.split(data, offsets[1:-1] - offsets[0])
        planes = np.array(
            [np.frombuffer(zstandard.decompress(f), np.uint8) for f in frames]
        )
        count = min(self._chunk_ids, self.n_tokens - chunk_index * self._chunk_ids)
        return unshuffle_planes(planes, self._plane_bits, count)


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    *,
    end_id: int = 2,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize `documents` (doc_id, text) into a new dataset, and return its manifest.

    Writes one file per shuffle partition, covering ascending doc_id ranges. A null text is treated
    as empty and encoded as just `end_id`. Null doc_ids sort first; rows with duplicate doc_ids are
    all written, ordered by text hash. Empty input produces a dataset with no token files. Executors
    access `output_dir` through PyArrow, so it may be a mounted directory, HDFS, S3 or GCS. Long
    texts span multiple chunks, and other columns are ignored regardless of name.
    """
    if plane_bits not in (1, 8):
        raise ValueError("Planes are 1 or 8 bits wide")
    spark = documents.sparkSession
    spark.conf.set(*ARROW_BATCH_SIZE_SETTING)
    encoder = TextEncoder(spark, end_id, tokenizer_path)
    files_uri = resolve_folder_uri(spark, f"{output_dir}/files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_no = TaskContext.get().partitionId()
        name = f"tokens-{file_no:06d}-{uuid.uuid4().hex}.bin"
        fs, files_dir = FileSystem.from_uri(files_uri)
        fs.create_dir(files_dir)
        with fs.open_output_stream(f"{files_dir}/{name}") as sink:
            writer = TokenFileWriter(sink, encoder.dtype, plane_bits, chunk_ids)
            for batch, ids, token_counts in encoder.encode(
                chain([first_batch], batches)
            ):
                writer.add(batch["doc_id"], token_counts, ids)
            index = writer.finish()
            manifest_entry = {
                "file_no": file_no,
                "name": name,
                "n_documents": len(index),
                "n_tokens": int(index["n_tokens"].sum()),
                "n_bytes": sink.tell(),
            }
        yield pa.RecordBatch.from_pylist([manifest_entry])

    sort_cols = ["doc_id", xxhash64("text")]
    (
        documents.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            write_partition,
            "file_no bigint, name string, n_documents bigint, n_tokens bigint, n_bytes bigint",
        )
        .write.parquet(f"{output_dir}/manifest")
    )
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset as one row per document: doc_id, start, n_tokens, ids_crc32 and ids.

    `start` is the document's token offset in the whole dataset. The CRC-32 is computed over its ids
    as little-endian 32-bit integers, regardless of their stored width.
    """
    files_uri = resolve_folder_uri(spark, f"{dataset_dir}/files")

    def read_documents(
        reader: TokenFileReader, file_start: int
    ) -> Iterator[pa.RecordBatch]:
        bounds = np.concatenate([[0], np.cumsum(reader.documents["n_tokens"])])
        batch_starts = np.unique(bounds[:-1] // IDS_PER_BATCH, return_index=True)[1]
        for start, stop in zip(
            batch_starts, [*batch_starts[1:], len(reader.documents)]
        ):
            entries = reader.documents[start:stop]
            offsets = bounds[start : stop + 1] - bounds[start]
            ids = reader.read(bounds[start], bounds[stop]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": file_start + bounds[start:stop],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(tokens) for tokens in np.split(ids, offsets[1:-1])
                    ],
                    "ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
                }
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, files_dir = FileSystem.from_uri(files_uri)
        for batch in batches:
            for file in batch.to_pylist():
                with fs.open_input_file(f"{files_dir}/{file['name']}") as source:
                    yield from read_documents(TokenFileReader(source), file["start"])

    # An unpartitioned window is safe here: the manifest has only one small row per writer task.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file_no"))
    manifest = spark.read.parquet(f"{dataset_dir}/manifest")
    return (
        manifest.select("name", (cumulative_tokens - col("n_tokens")).alias("start"))
        .repartition(max(manifest.count(), 1))
        .mapInArrow(
            read_files,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>",
        )
    )


def token_file_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `documents` as token files, then read back each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark)
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), output_dir)
    return read_token_files(spark, output_dir).drop("ids")
