"""Token alignment between two tokenizers, for cross-vocabulary distillation or transplantation.

Tokenizer A is a byte-level BPE from the `tokenizers` library, and B is a SentencePiece model with
byte fallback. Text is split into *groups* at the byte offsets where both tokenizers end a token.
Within a group, every A token is *linked* to every B token.

Both libraries report character offsets for each token, which give coarse boundaries. These are
imprecise when a character spans several tokens: A assigns the whole character to each of them,
while B assigns it to the last byte token. Such boundaries are refined using the decoded bytes.

Neither tokenizer merges a word with the whitespace or period that follows it. Texts are therefore
split into *segments* at those positions, and each worker caches the alignment of every distinct
segment. Text is never shuffled.
"""

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from statlake.llm.encoding import rebatch
from statlake.llm.words import ARROW_BATCH_SIZE_SETTING, concat_ranges, slice_by_bytes
from statlake.sources.folders import ensure_checkpoint_dir, new_scratch_path

DEFAULT_BPE = "byte_bpe_50k.json"
DEFAULT_PIECES = "piece_bpe_32k.model"

# Bytes of text per segment cache lookup, and the size at which a worker resets its cache.
LOOKUP_BYTES = 6 << 20
MEMORY_BYTES = 48 << 20

# Segments are encoded in batches, after a dummy prefix so that none is treated as a text's start.
BYTES_PER_CALL = 32 << 10
DUMMY_PREFIX = b" a"

# Bits per field in the packed 64-bit sort key: A id, B id and row index within the batch.
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1

GROUPS_PER_BATCH = 1 << 17

# In groups with more links than this, ids are deduplicated and counted before they are paired.
SMALL_LINK_COUNT = 1024

# Number of id pair counts that a task buffers before flushing them to Spark.
MAX_PAIRS_IN_MEMORY = 1 << 20


def _flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n non-null strings and their n + 1 boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _split_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `values` at `bounds` into a binary array, without copying the data."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _build_bpe_byte_table(bpe: Tokenizer) -> list[bytes]:
    """Return each id's bytes. Printable bytes encode as themselves, the rest from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    to_latin_1 = dict(enumerate(non_printable, 0x100))
    tokens = (
        bpe.id_to_token(token_id) or ""
        for token_id in range(max(bpe.get_vocab().values()) + 1)
    )
    return [
        token.translate(to_latin_1).encode("latin-1", "replace") for token in tokens
    ]


def _build_piece_byte_table(sp_model: SentencePieceProcessor) -> list[bytes]:
    """Return each id's bytes, decoding U+2581 as a space and `<0xHH>` as that byte."""
    return [
        (
            bytes.fromhex(piece[3:5])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(sp_model.id_to_piece, range(sp_model.get_piece_size()))
        )
    ]


def _find_token_end_offsets(
    decoded: pa.Array, coarse_ends: np.ndarray, text: np.ndarray
) -> np.ndarray | None:
    """Return each token's end byte offset, or None if `decoded` does not reproduce the text.

    A reported offset is exact unless the next token starts inside a character. In that case, the
    token ends at the last exact offset plus the number of bytes decoded since.
    """
    decoded_bytes, bounds = _flatten_strings(decoded)
    if not np.array_equal(decoded_bytes, text):
        return None
    is_exact = np.append(decoded_bytes[bounds[1:-1]] & 0xC0 != 0x80, True)
    last_exact = np.maximum.accumulate(np.where(is_exact, np.arange(len(decoded)), 0))
    return coarse_ends[last_exact] + bounds[1:] - bounds[last_exact + 1]


class TokenAligner:
    """Aligns whole texts in Spark tasks. Only the driver needs the two tokenizer files."""

    def __init__(self, spark: SparkSession, bpe_path: str, pieces_path: str) -> None:
        bpe = Tokenizer.from_file(bpe_path)
        sp_model = SentencePieceProcessor(model_file=pieces_path)
        bpe.no_truncation()
        bpe.no_padding()
        # A post-processor would trim spaces from the reported offsets.
        bpe.post_processor = None
        a_bytes, b_bytes = _build_bpe_byte_table(bpe), _build_piece_byte_table(sp_model)

        merged_whitespace = b"".join(
            re.findall(rb"(?<=[^\0- ])\s", b"\0".join(b_bytes))
        )
        self._separators = [byte for byte in b" \n" if byte not in merged_whitespace]
        merged_punctuation = b"".join(
            re.findall(rb"(?<=[a-z])[.,]", b"\0".join(b_bytes))
        )
        self._marks = [byte for byte in b".," if byte not in merged_punctuation]
        splitter = bpe.pre_tokenizer
        splits_words = (
            isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
        )
        if not splits_words or ord(" ") not in self._separators:
            raise ValueError(
                "Both tokenizers must cut before a space that follows a word"
            )
        if max(len(a_bytes), len(b_bytes)) > ID_MASK:
            raise ValueError(f"A vocabulary may have at most {ID_MASK} ids")

        # Workers reuse a broadcast value across tasks, so the segment cache (`known`) persists too.
        a_bytes, b_bytes = (
            pa.array(table, pa.large_binary()) for table in (a_bytes, b_bytes)
        )
        self._shared = spark.sparkContext.broadcast(
            SimpleNamespace(
                bpe=bpe, pieces=sp_model, a_bytes=a_bytes, b_bytes=b_bytes, known=None
            )
        )

    def align(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align batches of (doc_id, text), yielding batches of (doc_id, tokens, group_bytes)."""
        for batch in rebatch(batches, LOOKUP_BYTES):
            texts = batch["text"].cast(pa.large_binary())
            segments, bounds = self._segments(texts)
            cache_indices = self._remember(segments.dictionary)
            segment_ids = segments.indices
            # A copy of just this batch's entries is small enough to stay in the CPU cache.
            entries = self._shared.value.known.drop_columns("segment").take(
                cache_indices
            )
            for rows in slice_by_bytes(texts):
                row_bounds = bounds[rows.start : rows.stop + 1]
                columns = {"doc_id": batch["doc_id"][rows]}
                for name in ("tokens", "group_bytes"):
                    packed, offsets = _flatten_strings(
                        entries[name].take(segment_ids[row_bounds[0] : row_bounds[-1]])
                    )
                    columns[name] = _split_bytes(
                        packed, offsets[row_bounds - row_bounds[0]]
                    ).cast(pa.binary())
                yield pa.record_batch(columns)

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Prefix non-empty texts with a space; return their segments and per-text offsets."""
        prefixed = [
            b" " + text if text else b""
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        data, bounds = _flatten_strings(pa.array(prefixed, pa.large_binary()))
        splits = np.flatnonzero(data <= 0x20)
        splits = splits[np.isin(data[splits], self._separators)]
        # All non-ASCII whitespace starts with 0xC2 or 0xE1-0xE3. Skipping a split is always safe.
        prev1, prev2, prev3 = (data[np.maximum(splits - lag, 0)] for lag in (1, 2, 3))
        follows_word = (
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[splits[follows_word]] = is_boundary[bounds] = True
        has_trailing_punct = (
            np.isin(prev1, self._marks) & (prev2 >= ord("a")) & (prev2 <= ord("z"))
        )
        is_boundary[splits[has_trailing_punct] - 1] = True
        splits = np.flatnonzero(is_boundary)
        return _split_bytes(data, splits).dictionary_encode(), np.searchsorted(
            splits, bounds
        )

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `segments`, aligning and caching any misses."""
        shared = self._shared.value
        if shared.known is None or shared.known.nbytes > MEMORY_BYTES:
            shared.bpe.encode_special_tokens = True
            shared.known = self._align_segments(segments[:0])
        indices = (
            pc.index_in(shared.known["segment"], value_set=segments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(segments), -1)
        cache_indices[indices[indices >= 0]] = np.flatnonzero(indices >= 0)

        # Split the tokenizer calls so that leading punctuation directly follows DUMMY_PREFIX and
        # nothing follows a text's trailing whitespace.
        uncached = segments.filter(pa.array(cache_indices < 0))
        stops = {rows.stop for rows in slice_by_bytes(uncached, BYTES_PER_CALL)}
        for pattern, shift in (
            (r"\A[.,]", 0),
            (r"(?s)([\x00- ]|\xC2.|[\xE1-\xE3]..)\z", 1),
        ):
            indices = pc.indices_nonzero(pc.match_substring_regex(uncached, pattern))
            stops.update(index + shift for index in indices.to_pylist())
        stops = sorted(stops)
        new_batches = [
            self._align_segments(uncached[start:stop])
            for start, stop in zip([0, *stops], stops)
        ]

        cache_indices[cache_indices < 0] = len(shared.known) + np.arange(len(uncached))
        shared.known = pa.concat_batches([shared.known, *new_batches])
        return cache_indices

    def _align_segments(self, segments: pa.Array) -> pa.RecordBatch:
        """Compute `tokens` and `group_bytes` for each segment.

        A segment that does not round-trip gets no tokens and a single zero-length group.
        """
        shared = self._shared.value
        data, bounds = _flatten_strings(segments)
        data, bounds = np.concatenate(
            [np.frombuffer(DUMMY_PREFIX, np.uint8), data]
        ), bounds + len(DUMMY_PREFIX)
        text = data.tobytes().decode(errors="replace")
        a_encoding = shared.bpe.encode(text, add_special_tokens=False)
        # B adds its own leading space and excludes it from the character offsets.
        b_encoding = shared.pieces.encode(text[1:], return_type="offset_mapping")
        a_ids = np.array(a_encoding.ids, "<i4")
        b_ids = np.array(b_encoding["ids"], "<i4")

        text_bytes = np.frombuffer(text.encode() + b" ", np.uint8)
        char_starts = np.flatnonzero(text_bytes & 0xC0 != 0x80)
        a_coarse = char_starts[[end for _, end in a_encoding.offsets]]
        b_coarse = char_starts[1:][[end for _, end in b_encoding["offsets"]]]
        a_ends = _find_token_end_offsets(shared.a_bytes.take(a_ids), a_coarse, data)
        b_ends = _find_token_end_offsets(shared.b_bytes.take(b_ids), b_coarse, data)

        if a_ends is not None and b_ends is not None:
            group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
            group_ids = np.searchsorted(group_ends, np.concatenate([a_ends, b_ends]))
            tokens = np.concatenate([a_ids, ~b_ids])[
                np.argsort(group_ids, kind="stable")
            ]
            token_offsets = sum(
                np.searchsorted(ends, bounds, "right") for ends in (a_ends, b_ends)
            )
            tokens = _split_bytes(tokens, token_offsets)
            group_bytes = np.diff(group_ends, prepend=0).astype("<i4")
            group_bytes = _split_bytes(
                group_bytes, np.searchsorted(group_ends, bounds, "right")
            )
        elif len(segments) > 1:
            halves = segments[: len(segments) // 2], segments[len(segments) // 2 :]
            return pa.concat_batches([self._align_segments(half) for half in halves])
        else:
            placeholders = ([value] * len(segments) for value in (b"", bytes(4)))
            tokens, group_bytes = (
                pa.array(values, pa.large_binary()) for values in placeholders
            )
        return pa.record_batch(
            {"segment": segments, "tokens": tokens, "group_bytes": group_bytes}
        )


def _clear_unaligned_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Clear `tokens` and `group_bytes` in rows that contain a zero-length group."""
    sizes, bounds = _flatten_strings(rows["group_bytes"])
    if not len(empty_groups := np.flatnonzero(sizes.view("<i4") == 0)):
        return rows
    is_unaligned = np.zeros(len(rows), bool)
    is_unaligned[np.searchsorted(bounds, 4 * empty_groups, "right") - 1] = True
    cleared = [
        pc.if_else(is_unaligned, b"", rows[name]) for name in ("tokens", "group_bytes")
    ]
    return pa.record_batch([rows["doc_id"], *cleared], rows.schema.names)


def align_tokens(
    documents: DataFrame, *, bpe_path: str | None = None, pieces_path: str | None = None
) -> DataFrame:
    """Align each row of `documents` (doc_id, text), returning doc_id, `tokens` and `group_bytes`.

    Both binary columns are packed little-endian 32-bit integers; `explode_token_groups` unpacks
    them. For each group, `tokens` holds the A ids followed by the bitwise complements of the B
    ids, which are negative.

    A encodes the text with a leading space, while B adds that space itself. Special token strings
    are treated as plain text. The paths default to DEFAULT_BPE and DEFAULT_PIECES under
    TOKENIZER_DIR. A text has no tokens if it is null, empty or does not round-trip through both
    tokenizers, e.g. when it contains U+2581. Long texts are aligned in full, a few segments at a
    time. Rows with null or duplicate ids are aligned normally, and other columns are ignored.
    """
    spark = documents.sparkSession
    spark.conf.set(*ARROW_BATCH_SIZE_SETTING)
    aligner = TokenAligner(
        spark,
        bpe_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BPE),
        pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES),
    )
    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: map(_clear_unaligned_rows, aligner.align(batches)),
        "doc_id bigint, tokens binary, group_bytes binary",
    )


@dataclass(frozen=True)
class Groups:
    """Consecutive groups, with A tokens at `starts:middles` and B tokens at `middles:stops`."""

    tokens: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    middles: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, packed: pa.Array) -> Iterator["Groups"]:
        """Yield the groups of a packed `tokens` column, up to GROUPS_PER_BATCH at a time."""
        data, bounds = _flatten_strings(packed)
        tokens = data.view("<i4")
        edges = np.flatnonzero(np.diff(tokens < 0, prepend=True, append=False))
        for start in range(0, len(edges) - 1, 2 * GROUPS_PER_BATCH):
            batch_edges = edges[start : start + 2 * GROUPS_PER_BATCH + 1]
            groups_per_row = np.diff(np.searchsorted(batch_edges[:-1:2], bounds // 4))
            rows = np.repeat(np.arange(len(packed)), groups_per_row)
            yield cls(
                tokens, rows, batch_edges[:-1:2], batch_edges[1::2], batch_edges[2::2]
            )

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted, packed (A id, B id, row) keys and the link count for each key."""

        def pack_keys(
            a_ids: np.ndarray, b_tokens: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            return (a_ids.astype(np.int64) << ID_BITS | ~b_tokens) << ID_BITS | rows

        n_a = self.middles - self.starts
        n_b = self.stops - self.middles
        for group in np.flatnonzero(n_a * n_b > SMALL_LINK_COUNT):
            sides = np.split(
                self.tokens[self.starts[group] : self.stops[group]], [n_a[group]]
            )
            (a_ids, a_counts), (b_tokens, b_counts) = map(np.unique_counts, sides)
            keys = pack_keys(a_ids[:, None], b_tokens[::-1], self.rows[group])
            yield keys.ravel(), np.outer(a_counts, b_counts[::-1]).ravel()
            n_a[group] = 0

        links_per_a = np.repeat(n_b, n_a)
        a_ids = np.repeat(self.tokens[concat_ranges(self.starts, n_a)], links_per_a)
        b_tokens = self.tokens[concat_ranges(np.repeat(self.middles, n_a), links_per_a)]
        yield np.unique(
            pack_keys(a_ids, b_tokens, np.repeat(self.rows, n_a * n_b)),
            return_counts=True,
        )


def _merge_counts(
    counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (sorted distinct keys, counts) pairs into one such pair, summing counts by key."""
    if len(counts) == 1:
        return counts[0]
    empty = np.empty(0, np.int64)
    keys, values = map(np.concatenate, zip((empty, empty), *counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[run_starts]], np.add.reduceat(values[order], run_starts)


def _extract_linked_pairs(
    packed: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pair key, row index and link count of each row's linked pairs, sorted by key."""
    keys, link_counts = _merge_counts(
        [chunk for groups in Groups.of(packed) for chunk in groups.links()]
    )
    return keys >> ID_BITS, keys & ID_MASK, link_counts


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that only a single long row can exceed GROUPS_PER_BATCH groups."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_bytes(batch["tokens"], 8 * GROUPS_PER_BATCH)
        )


def explode_token_groups(aligned: DataFrame) -> DataFrame:
    """Return one row per group: doc_id, `byte_start`, `byte_end`, `a_ids` and `b_ids`.

    Byte offsets refer to the text with its added leading space.
    """

    def build_list_array(
        values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        offsets = np.append(0, np.cumsum(stops - starts))
        return pa.ListArray.from_arrays(
            offsets, values[concat_ranges(starts, stops - starts)]
        )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            sizes, bounds = _flatten_strings(batch["group_bytes"])
            byte_offsets = np.append(0, np.cumsum(sizes.view("<i4")))
            n_seen = 0
            for groups in Groups.of(batch["tokens"]):
                group_ids = n_seen + np.arange(len(groups.rows))
                n_seen = n_seen + len(groups.rows)
                row_starts = byte_offsets[bounds[groups.rows] // 4]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(groups.rows),
                        "byte_start": byte_offsets[group_ids] - row_starts,
                        "byte_end": byte_offsets[group_ids + 1] - row_starts,
                        "a_ids": build_list_array(
                            groups.tokens, groups.starts, groups.middles
                        ),
                        "b_ids": build_list_array(
                            ~groups.tokens, groups.middles, groups.stops
                        ),
                    }
                )

    span_schema = "doc_id bigint, byte_start bigint, byte_end bigint"
    return aligned.mapInArrow(
        unpack_batches, f"{span_schema}, a_ids array<int>, b_ids array<int>"
    )


def count_linked_pairs(aligned: DataFrame) -> DataFrame:
    """Build the translation table: the number of `documents` for each linked (`a_id`, `b_id`).

    `is_best` marks the pairs with the highest count for their A id. Duplicate rows are counted
    separately. The table size is bounded by the vocabularies, and map-side aggregation means that
    a task emits each of its pairs about once.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_buffered = [], 0
        for batch in _split_batches(batches):
            pair_keys, _, _ = _extract_linked_pairs(batch["tokens"])
            counts.append(np.unique(pair_keys, return_counts=True))
            if (
                n_buffered := n_buffered + len(counts[-1][0])
            ) > 2 * MAX_PAIRS_IN_MEMORY:
                counts = [_merge_counts(counts)]
                if (n_buffered := len(counts[0][0])) > MAX_PAIRS_IN_MEMORY:
                    yield pa.record_batch(list(counts.pop()), ["pair", "documents"])
                    n_buffered = 0
        yield pa.record_batch(list(_merge_counts(counts)), ["pair", "documents"])

    pair_key = col("pair")
    max_doc_count = F.max("documents").over(Window.partitionBy("a_id"))
    return (
        aligned.select("tokens")
        .mapInArrow(count_pairs, "pair bigint, documents bigint")
        .groupBy(
            shiftright(pair_key, ID_BITS).cast("int").alias("a_id"),
            pair_key.bitwiseAND(ID_MASK).cast("int").alias("b_id"),
        )
        .agg(F.sum("documents").alias("documents"))
        .withColumn("is_best", col("documents") == max_doc_count)
    )


class GroupDigests:
    """Counts each row's tokens and groups, and hashes its ids serialized as `a1,a2|b1;a3|b2,b3`."""

    def __init__(self) -> None:
        self._spellings = pa.array([], pa.large_binary())

    def __call__(self, packed: pa.Array) -> dict[str, Iterable]:
        hashers = [hashlib.sha256() for _ in range(len(packed))]
        n_a, n_b, n_groups = np.zeros((3, len(packed)), np.int64)
        for groups in Groups.of(packed):
            serialized, bounds = self._spell(groups)
            row_starts = np.flatnonzero(np.diff(groups.rows, prepend=-1))
            rows = groups.rows[row_starts]
            offsets = np.append(
                bounds[groups.starts[row_starts] - groups.starts[0]], len(serialized)
            )
            for row, start, stop in zip(
                rows.tolist(), offsets.tolist(), offsets[1:].tolist()
            ):
                # Skip the separator before a row's first token.
                hashers[row].update(serialized[start + (not n_groups[row]) : stop])
            n_a[rows] += np.add.reduceat(groups.middles - groups.starts, row_starts)
            n_b[rows] += np.add.reduceat(groups.stops - groups.middles, row_starts)
            n_groups[rows] += np.diff(row_starts, append=len(groups.rows))
        digests = [
            hasher.hexdigest() if count else ""
            for hasher, count in zip(hashers, n_groups)
        ]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups_sha256": digests}

    def _spell(self, groups: Groups) -> tuple[np.ndarray, np.ndarray]:
        """Serialize each token as its separator and id, returning the bytes and their offsets."""
        base_offset = groups.starts[0]
        tokens = groups.tokens[base_offset : groups.stops[-1]]
        indices = 3 * np.maximum(tokens, ~tokens)
        indices[groups.middles - base_offset] += 1
        indices[groups.starts - base_offset] += 2
        if indices.max() >= len(self._spellings):
            n_ids = 1 << int(indices.max() // 3).bit_length()
            token_strings = [
                f"{sep}{token_id}" for token_id in range(n_ids) for sep in ",|;"
            ]
            self._spellings = pa.array(token_strings, pa.large_binary())
        return _flatten_strings(self._spellings.take(indices))


def score_alignments(
    aligned: DataFrame, pairs: DataFrame, *, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Score each aligned row's links against the translation table `pairs`.

    Returns doc_id, the counts `n_a`, `n_b`, `n_groups` and `n_links`, `n_best` (the number of links
    that are a best pair), `count_sum` (`documents` summed over all links) and a digest of the
    groups. Rows without tokens get zeros and an empty digest. Pairs missing from the table count
    as 0.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast so that they do not become
    hot join keys. The rest are joined, so the limit does not affect the result.
    """
    spark = aligned.sparkSession
    ensure_checkpoint_dir(spark)
    pair_key = shiftleft(col("a_id").cast("bigint"), ID_BITS) + col("b_id")
    pairs = pairs.select(pair_key.alias("pair"), "documents", "is_best").checkpoint()

    # Bucket pairs by the bit length of their count and take whole buckets to avoid a global sort.
    bit_length = length(F.bin("documents"))
    min_bits, capacity = 64, max_broadcast_pairs
    for bits, bucket_size in sorted(
        pairs.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (capacity := capacity - bucket_size) >= 0:
            min_bits = bits
    frequent_pairs = pairs.filter(bit_length >= min_bits).toArrow().sort_by("pair")
    # Append a sentinel larger than any key so that binary searches always stay in bounds.
    columns = (
        np.append(column, sentinel)
        for column, sentinel in zip(frequent_pairs.columns, (2**62, 0, False))
    )
    broadcast_pairs = spark.sparkContext.broadcast(tuple(columns))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent_keys, doc_counts, is_best), digest = (
            broadcast_pairs.value,
            GroupDigests(),
        )
        for batch in _split_batches(batches):
            keys, rows, link_counts = _extract_linked_pairs(batch["tokens"])
            indices = np.searchsorted(frequent_keys, keys)
            is_frequent = frequent_keys[indices] == keys
            totals = np.zeros((3, len(batch)), np.int64)
            weights = (
                1,
                is_frequent & is_best[indices],
                is_frequent * doc_counts[indices],
            )
            for total, weight in zip(totals, weights):
                np.add.at(total, rows, link_counts * weight)

            rare_indices = np.flatnonzero(~is_frequent)
            rare_indices = rare_indices[np.argsort(rows[rare_indices], kind="stable")]
            rare_links = pa.ListArray.from_arrays(
                np.searchsorted(rows[rare_indices], np.arange(len(batch) + 1)),
                pa.StructArray.from_arrays(
                    [keys[rare_indices], link_counts[rare_indices]], ["pair", "links"]
                ),
            )
            sums = dict(zip(("n_links", "n_best", "count_sum"), totals))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **digest(batch["tokens"]),
                    **sums,
                    "rare": rare_links,
                }
            )

    schema = """
        doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string,
        n_links bigint, n_best bigint, count_sum bigint,
        rare array<struct<pair: bigint, links: bigint>>"""
    # Checkpoint to keep the generated row ids stable; they distinguish duplicate or null doc_ids.
    scored = aligned.select("doc_id", "tokens").mapInArrow(score_batches, schema)
    scored = scored.withColumn("row", monotonically_increasing_id()).checkpoint()
    rare_scores = (
        scored.select("row", inline("rare"))
        .join(pairs.filter(bit_length < min_bits), "pair")
        .groupBy("row")
        .agg(
            F.sum(col("links") * col("is_best").cast("int")).alias("rare_best"),
            F.sum(col("links") * col("documents")).alias("rare_sum"),
        )
    )
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (col("n_best") + zeroifnull("rare_best")).alias("n_best"),
        (col("count_sum") + zeroifnull("rare_sum")).alias("count_sum"),
        "groups_sha256",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all `documents` and score each against the corpus-wide translation table."""
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(
        "group_bytes"
    )
    scratch_path = new_scratch_path(spark)
    aligned.write.option("parquet.block.size", 16 << 20).parquet(
        scratch_path, compression="zstd"
    )
    aligned = spark.read.schema(aligned.schema).parquet(scratch_path)
    return score_alignments(aligned, count_linked_pairs(aligned))
