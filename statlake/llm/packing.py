"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue, scheduled by deficit round-robin. In every round a queue adds its
quantum to its deficit; once the deficit reaches its turn size, it emits that many tokens and
carries over the remainder. The quanta sum to the sequence length, so each sequence holds one
round's worth. Large sources get a turn in every round, while small ones accumulate deficit over
several rounds to avoid fragmentation.

Documents can be split at any token, so the round of each turn follows from the queue's quantum
alone. Scheduling therefore reduces to a sort and a running sum over the turns, for any number of
sources, and no task depends on another's deficits. Text is never shuffled, and tokens only once.
"""

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from statlake.llm.encoding import TextEncoder
from statlake.llm.words import ARROW_BATCH_SIZE_SETTING, slice_by_bytes
from statlake.operators.joins import join_lookup
from statlake.operators.ordering import sum_preceding
from statlake.sources.folders import new_scratch_path

SEQUENCE_LENGTH = 2048

# Turns are sorted in window partitions of this many rounds.
ROUNDS_PER_EPOCH = 256

TOKENIZED_SCHEMA = (
    "doc_id bigint, source string, text_hash bigint, doc_tokens bigint, ids binary"
)
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, source string"
)


def _build_source_queues(
    doc_offsets: DataFrame,
    weights: Mapping[str, float],
    sequence_length: int,
    min_turn_tokens: int,
) -> DataFrame:
    """Compute each source's `queue` start offset, `quantum`, `turn` size and initial `deficit`."""
    weight = lit(None).cast("double")
    if weights:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([*map(float, weights.values())])
        )
        weight = try_element_at(weight_map, "source.source")
    queues = (
        doc_offsets.groupBy("source")
        .agg(F.min("before").alias("queue"), F.sum("doc_tokens").alias("total"))
        .withColumn("weight", weight)
        .checkpoint()
    )

    # Unweighted sources share at least one token per round, so their queues always drain.
    total = col("total")
    unweighted_total = queues.filter(isnull("weight")).agg(F.sum(total)).first()[0] or 1
    remainder = max((1 - sum(weights.values())) * sequence_length, 1.0)
    quantum = coalesce(
        col("weight") * sequence_length, total / unweighted_total * remainder
    )
    min_turn = when(isnull("weight"), least(total, lit(min_turn_tokens))).otherwise(1)
    turn = least(greatest(quantum, min_turn), lit(sequence_length))

    # Stagger the initial deficits so that equally small queues don't all emit in the same round.
    deficit = pmod(xxhash64("source"), lit(2**32)) / 2**32 * (turn - quantum)
    return queues.withColumns({"quantum": quantum, "turn": turn, "deficit": deficit})


def schedule_round_robin(queued_docs: DataFrame) -> DataFrame:
    """Schedule each `row` as segments, with a document offset `start` and output offset `place`.

    Each input row has `doc_tokens` tokens starting at offset `first` in its `queue`, along with the
    queue's `total`, `quantum`, `turn` and initial `deficit`. A queue's last turn may be short, and
    is emitted as soon as the deficit covers it. Each round serves queues in ascending order.
    """
    doc_start = col("first")
    turn_size = col("turn")
    turn_index = col("number")
    doc_end = doc_start + col("doc_tokens")

    def get_offset(n_turns: Column) -> Column:
        return least(greatest(floor(n_turns * turn_size), doc_start), doc_end)

    credit_needed = least((turn_index + 1) * turn_size, col("total")) - col("deficit")
    due_round = greatest(ceil(credit_needed / col("quantum")) - 1, lit(0))
    doc_turns = sequence(floor(doc_start / turn_size), floor(doc_end / turn_size) + 1)
    segments = (
        queued_docs.withColumn("number", explode(doc_turns))
        .select(
            "row",
            (get_offset(turn_index) - doc_start).alias("start"),
            (get_offset(turn_index + 1) - get_offset(turn_index)).alias("length"),
            when(turn_size == col("quantum"), turn_index)
            .otherwise(due_round)
            .alias("round"),
            (col("queue") + get_offset(turn_index)).alias("in_line"),
        )
        .filter(col("length") > 0)
        .withColumn("epoch", floor(col("round") / ROUNDS_PER_EPOCH))
    )
    epoch_sizes = segments.groupBy("epoch").agg(F.sum("length").alias("size"))
    epoch_offsets = sum_preceding(epoch_sizes, ["epoch"], "size", "epoch_start")
    running_total = F.sum("length").over(
        Window.partitionBy("epoch").orderBy("round", "in_line")
    )
    position = col("epoch_start") + running_total - col("length")
    return segments.join(epoch_offsets, "epoch").select(
        "row", "start", position.alias("place")
    )


def _cut_pieces(
    documents: pa.RecordBatch, seq_len: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents into pieces at segment starts (`stretches`) and at sequence boundaries."""
    packed = b"".join(documents["ids"].to_numpy(zero_copy_only=False))
    ids = np.frombuffer(packed, dtype).astype("<u4")
    doc_tokens = documents["doc_tokens"].to_numpy()
    segments = documents["stretches"]
    doc_starts = np.cumsum(doc_tokens) - doc_tokens

    turn_starts, turn_positions = (
        field.to_numpy() for field in segments.flatten().flatten()
    )
    turn_starts = turn_starts + np.repeat(doc_starts, segments.value_lengths())
    # A turn is never longer than a sequence, so it crosses at most one sequence boundary.
    boundaries = turn_starts + seq_len - turn_positions % seq_len
    boundaries = boundaries[boundaries < np.append(turn_starts[1:], len(ids))]

    starts = np.sort(np.concatenate([turn_starts, boundaries]))
    stops = np.append(starts[1:], len(ids))
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    turn_indices = np.searchsorted(turn_starts, starts, "right") - 1
    positions = turn_positions[turn_indices] + starts - turn_starts[turn_indices]
    view = memoryview(ids)
    checksums = (zlib.crc32(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist()))
    columns = {
        "doc_id": documents["doc_id"].take(doc_indices),
        "start": starts - doc_starts[doc_indices],
        "length": stops - starts,
        "ids_crc32": np.fromiter(checksums, np.int64, len(starts)),
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": positions // seq_len,
        "offset": positions % seq_len,
        "source": documents["source"].take(doc_indices),
        "ids": pa.ListArray.from_arrays(np.append(starts, len(ids)), ids.view("<i4")),
    }
    return pa.record_batch(columns)


def pack_documents(
    documents: DataFrame,
    *,
    weights: Mapping[str, float] | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
    min_turn_tokens: int = 16,
    with_ids: bool = True,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize `documents` (doc_id, source, text) and assign every token to exactly one piece.

    A piece is `length` tokens of a document starting at token `start`, with their `ids` and the
    CRC-32 of those ids as little-endian 32-bit integers. It is placed at `offset` in `sequence_id`.
    Sequences are numbered from 0, and all but the last are full. If `with_ids` is false, only the
    layout and checksums are returned.

    `weights` maps sources to their fraction of a sequence; unweighted sources split the remainder
    in proportion to their size. Without weights, every sequence thus follows the corpus mixture.
    An exhausted source's share goes to the others. An unweighted source allotted fewer than
    `min_turn_tokens` per sequence emits that many at a time, so its output always stays within one
    turn of its allotment.

    Queues are ordered by doc_id, so the result doesn't depend on input partitioning. Null text is
    treated as empty and yields only `end_id`; long texts span multiple sequences. A null source
    forms its own queue, null and duplicate ids are packed like any other row, and other columns are
    ignored. Empty input produces no pieces.
    """
    spark = documents.sparkSession
    weights = weights or {}
    spark.conf.set(*ARROW_BATCH_SIZE_SETTING)
    if weights and (min(weights.values()) <= 0 or sum(weights.values()) > 1 + 1e-9):
        raise ValueError("Weights must be positive and add up to at most 1")
    if min_turn_tokens < 1:
        raise ValueError("A turn must have at least one token")

    encoder = TextEncoder(spark, end_id, tokenizer_path)
    dtype = encoder.dtype

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, counts in encoder.encode(batches):
            packed = [
                token_ids.tobytes()
                for token_ids in np.split(ids, np.cumsum(counts)[:-1])
            ]
            yield (
                rows.drop_columns("text")
                .append_column("doc_tokens", pa.array(counts))
                .append_column("ids", pa.array(packed, pa.binary()))
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["ids"]):
                pieces = _cut_pieces(batch[row_slice], sequence_length, dtype)
                yield pieces if with_ids else pieces.drop_columns("ids")

    # Materialize the tokens so row ids are stable and scheduling can read just the token counts.
    scratch_path = new_scratch_path(spark)
    tokenized = (
        documents.select(
            col("doc_id").cast("bigint"),
            col("source").cast("string"),
            xxhash64("text").alias("text_hash"),
            "text",
        )
        .mapInArrow(tokenize, TOKENIZED_SCHEMA)
        .withColumn("row", monotonically_increasing_id())
    )
    tokenized.write.option("parquet.block.size", 16 << 20).parquet(scratch_path)
    tokenized = spark.read.schema(tokenized.schema).parquet(scratch_path)

    # Wrap source in a struct to make the join key null-safe.
    doc_sizes = tokenized.drop("ids").withColumn("source", struct("source"))
    sort_keys = ["source", "doc_id", "text_hash", "row"]
    doc_offsets = sum_preceding(
        doc_sizes, sort_keys, "doc_tokens", "before"
    ).checkpoint()
    queues = _build_source_queues(
        doc_offsets, weights, sequence_length, min_turn_tokens
    )
    queued_docs = join_lookup(doc_offsets, queues, ["source"], "inner")

    segments = (
        schedule_round_robin(
            queued_docs.withColumn("first", col("before") - col("queue"))
        )
        .repartition("row")
        .groupBy("row")
        .agg(sort_array(collect_list(struct("start", "place"))).alias("stretches"))
    )
    schema = f"{PIECES_SCHEMA}, ids array<int>" if with_ids else PIECES_SCHEMA
    return tokenized.join(segments.hint("merge"), "row").mapInArrow(
        split_documents, schema
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `input_ids`, `n_tokens` and piece start offsets.

    Short sequences are padded to `sequence_length` unless their length is a power of two, which
    training kernels accept without padding.
    """
    n_tokens = col("n_tokens")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(sequence_length - n_tokens)
    padding = array_repeat(lit(pad_id), pad_length.cast("int"))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), padding).alias("input_ids"),
            "n_tokens",
            col("pieces.offset").alias("piece_offsets"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the piece layout of `documents` in 2048-token sequences with the corpus mixture."""
    return pack_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), with_ids=False
    )
