r"""Chat formatting for training: one text per conversation, with a loss mask.

Each turn is formatted as `<|im_start|>role\ntext<|im_end|>\n`. To prevent marker injection, roles
and texts are escaped by adding a backslash wherever `<` is followed by zero or more backslashes
and then `|`. Nothing else in a text changes, and removing that backslash restores the original.

Each task assembles a whole batch of turns at once. It computes the length and offset of every
segment, then scatters markers, roles and texts into one preallocated Arrow buffer, which becomes
the output column without another copy.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    floor,
    isnotnull,
    lag,
    lit,
    octet_length,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from statlake.llm.words import ARROW_BATCH_SIZE_SETTING, concat_ranges, slice_by_bytes
from statlake.operators.joins import MAX_BROADCAST_ROWS
from statlake.sources.folders import ensure_checkpoint_dir

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?){ROLE_END}(.*?){re.escape(TURN_END)}", re.DOTALL
)

FORMATTED_SCHEMA = (
    "conv_id bigint, is_split boolean, section bigint, part bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start bigint, end bigint>>"
)
DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), r"<(\\*+)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Reverse the marker escaping applied during formatting."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into its original (role, text) pairs."""
    return [
        (unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
        for role, text in TURN_PATTERN.findall(formatted)
    ]


def _get_string_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of `strings` as a view of their Arrow buffer."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[1]]


def assemble(turns: pa.RecordBatch) -> pa.RecordBatch:
    """Format sorted, escaped turns, starting a new output row at each `is_first` turn."""
    segments = [TURN_START, turns["role"], ROLE_END, turns["text"], TURN_END]
    segments = [
        pa.repeat(seg, len(turns)) if isinstance(seg, str) else seg for seg in segments
    ]

    # One row per turn and one column per segment, so row-major order matches the output order.
    sizes = np.column_stack([pc.binary_length(seg) for seg in segments]).astype(
        np.int64
    )
    offsets = np.cumsum(sizes).reshape(sizes.shape) - sizes
    buffer = pa.allocate_buffer(sizes.sum())
    output = np.frombuffer(buffer, np.uint8)
    # The scatter index is eight times the size of the data it moves, so build it in chunks.
    for rows in slice_by_bytes(turns["text"]):
        for column, segment in enumerate(segments):
            output[concat_ranges(offsets[rows, column], sizes[rows, column])] = (
                _get_string_bytes(segment[rows])
            )

    first_turns = np.flatnonzero(turns["is_first"])
    n_turns = np.diff(first_turns, append=len(turns))
    bounds = pa.py_buffer(np.append(offsets[first_turns, 0], len(output)))
    texts = pa.LargeStringArray.from_buffers(len(first_turns), bounds, buffer).cast(
        pa.string()
    )

    # Loss spans are code point offsets from the start of their output row.
    char_counts = np.column_stack([pc.utf8_length(seg) for seg in segments]).astype(
        np.int64
    )
    starts = np.cumsum(char_counts).reshape(char_counts.shape) - char_counts
    starts -= np.repeat(starts[first_turns, 0], n_turns)[:, None]
    loss_turns = np.flatnonzero(turns["is_trained"])
    spans = pa.StructArray.from_arrays(
        [starts[loss_turns, 3], starts[loss_turns, 4]], ["start", "end"]
    )
    span_bounds = np.searchsorted(loss_turns, np.append(first_turns, len(turns)))
    return (
        turns.select(["conv_id", "is_split", "section", "part"])
        .take(first_turns)
        .append_column("n_turns", pa.array(n_turns))
        .append_column("text", texts)
        .append_column("loss_spans", pa.ListArray.from_arrays(span_bounds, spans))
    )


def _assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble each batch, carrying its last, possibly incomplete part over to the next batch."""
    pending = []
    for batch in batches:
        turns = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(turns["is_first"])[-1]
        if last_start:
            yield assemble(turns[:last_start])
        pending = [turns[last_start:]]
    yield from map(assemble, pending)


def format_conversations(
    conversations: DataFrame,
    *,
    trained_role: str = "assistant",
    max_bytes: int = 4 << 20,
    section_turns: int = 4096,
) -> DataFrame:
    """Format `conversations` (conv_id, turn, role, text) into `text` and `loss_spans`.

    Each span is the end-exclusive (start, end) code point range of a `trained_role` turn's text.

    Each conversation produces one row unless it exceeds `max_bytes`. Oversized conversations are
    flagged `is_split` and split at turn boundaries: first into sections of `section_turns` turn
    numbers, which are distributed across tasks, then into parts of about `max_bytes`. Concatenate
    the rows in (`section`, `part`) order to reconstruct the conversation.

    Null roles and texts are treated as empty, and rows with a null conv_id form one conversation.
    Turns are not deduplicated. Ties in `turn` are broken by role and then text, and null turns
    sort last. Other columns are ignored, regardless of their names.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    conversations.sparkSession.conf.set(*ARROW_BATCH_SIZE_SETTING)
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    turn_bytes = (
        octet_length(role) + octet_length(text) + len(TURN_START + ROLE_END + TURN_END)
    )
    turns = conversations.select(
        col("conv_id").cast("bigint"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        turn_bytes.cast("bigint").alias("size"),
    )

    oversized_ids = (
        turns.groupBy(col("conv_id").alias("long_id"))
        .agg((F.sum("size") > max_bytes).alias("is_split"))
        .where(col("is_split"))
        .checkpoint()
    )
    if oversized_ids.count() <= MAX_BROADCAST_ROWS:
        oversized_ids = broadcast(oversized_ids)
    section_id = coalesce(floor(col("turn") / section_turns), lit(2**63 - 1))

    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    byte_offset = F.sum("size").over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # The first newline terminates the role, so percent-encode any newlines inside it.
    encoded_role = regexp_replace(regexp_replace("role", "%", "%25"), "\n", "%0A")
    return (
        turns.join(oversized_ids, col("conv_id").eqNullSafe(col("long_id")), "left")
        .fillna({"is_split": False})
        .withColumn("section", when(col("is_split"), section_id).otherwise(0))
        .withColumn("part", floor(coalesce(byte_offset, lit(0)) / max_bytes))
        .withColumn("is_first", ~col("part").eqNullSafe(lag("part").over(turn_window)))
        .select(
            "conv_id",
            "is_split",
            "section",
            "part",
            "is_first",
            (col("role") == trained_role).alias("is_trained"),
            _escape(encoded_role).alias("role"),
            _escape(col("text")).alias("text"),
        )
        .mapInArrow(_assemble_batches, FORMATTED_SCHEMA)
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return dict(
        zip(DIGESTS_SCHEMA.names, (conv_id, n_turns, *digests, formatted_chars))
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    r"""Compute one row of digests per formatted conversation, for validation against the source.

    `turns_sha256` covers `role\ntext\n` for every turn. `loss_sha256` and `loss_chars` cover the
    unescaped text in the loss spans. Unsplit conversations are hashed without a shuffle. The parts
    of a split conversation stream through a single task in order, because SHA-256 is sequential.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        rows = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, DIGESTS_SCHEMA)

    def digest_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.filter(batch["is_split"]).to_struct_array()
            for rows in digest_batches([batch.filter(pc.invert(batch["is_split"]))]):
                digests = rows.to_struct_array()
                yield pa.record_batch(
                    {"done": digests, "left": pa.nulls(len(digests), parts.type)}
                )
            yield pa.record_batch(
                {"done": pa.nulls(len(parts), pa.struct(DIGESTS_SCHEMA)), "left": parts}
            )

    # Hash unsplit conversations and set split parts aside in one pass to avoid formatting twice.
    ensure_checkpoint_dir(formatted.sparkSession)
    digest_schema = from_arrow_schema(DIGESTS_SCHEMA)
    formatted = formatted.select(*StructType.fromDDL(FORMATTED_SCHEMA).names)
    combined_schema = (
        StructType()
        .add("done", digest_schema)
        .add("left", formatted.schema.toNullable())
    )
    first_pass = formatted.mapInArrow(digest_unsplit, combined_schema).checkpoint()
    split_digests = (
        first_pass.where(isnotnull("left"))
        .select("left.*")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(digest_batches, digest_schema)
    )
    return first_pass.where(isnotnull("done")).select("done.*").union(split_digests)
