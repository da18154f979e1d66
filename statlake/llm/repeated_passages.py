"""Exact cross-document passage deduplication using a sparse suffix array.

A full suffix array has an entry for every word. Here, every window of `min_words` words selects one
anchor based only on its content: its minimizer, the start of the shingle with the smallest hash.
Identical windows select the same relative position, so the suffixes at these anchors (about one
word in twenty) are enough to find every repeat of that length (Grabowski and Raniszewski, "Sampled
suffix array with minimizers", 2017).

Spark sorts the suffixes. Adjacent suffixes have the longest common prefixes, and matches are then
extended to the left one word at a time. Each suffix stores only the words covered by its own
windows; longer repeats appear as overlapping windows, which are merged at the end.

The sort uses range partitioning to avoid skew: even a passage that occurs in a third of all
documents is spread across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    sort_array,
    struct,
    xxhash64,
)

from statlake.llm.words import (
    ARROW_BATCH_SIZE_SETTING,
    Shingles,
    Words,
    mix64,
    concat_ranges,
    slice_by_bytes,
)
from statlake.operators.joins import join_around_hot_keys
from statlake.sources.folders import ensure_checkpoint_dir

ANCHOR_WORDS = 8
ANCHORS_PER_BATCH = 10_000

SUFFIXES_SCHEMA = (
    "doc_id bigint, text_hash bigint, key bigint, position bigint, "
    "least_left smallint, most_left smallint, before binary, after binary"
)
WINDOWS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start_word bigint, end_word bigint, "
    "first_doc bigint, last_doc bigint, fingerprint bigint"
)


def select_anchors(
    shingles: Shingles, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimizers of all windows of `width` shingles, taking the leftmost on ties.

    Also returns the minimum and maximum offset from each anchor back to the start of its windows.
    """
    # Sliding minimum by doubling: spans of 1, 2, 4, ... shingles, then two overlapping spans.
    min_hashes = shingles.hashes
    min_indices = np.arange(len(shingles.hashes))
    span = 1
    while span < width:
        step = min(span, width - span)
        right_is_less = min_hashes[step:] < min_hashes[:-step]
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        min_indices = np.where(right_is_less, min_indices[step:], min_indices[:-step])
        span = span + step

    window_starts = concat_ranges(
        shingles.bounds[:-1], np.maximum(np.diff(shingles.bounds) - width + 1, 0)
    )
    minimizers = min_indices[window_starts]
    first_indices = np.flatnonzero(np.diff(minimizers, prepend=-1))
    last_indices = np.flatnonzero(np.diff(minimizers, append=-1))
    anchors = minimizers[first_indices]
    return (
        anchors,
        anchors - window_starts[last_indices],
        anchors - window_starts[first_indices],
    )


def _pack_hashes(word_hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack sequences of 32-bit word hashes into binary values that keep their order in Spark."""
    offsets = np.concatenate([[0], np.cumsum(4 * counts)]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(word_hashes.astype(">u4").tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _unpack_hashes(values: pa.Array, width: int) -> np.ndarray:
    """Unpack hash sequences into matrix rows, padded with 0 (never a valid word hash)."""
    padded = np.array(values.to_pylist(), f"S{4 * width}")
    return padded.view(">u4").reshape(len(values), width).astype(np.uint64)


def _extract_suffixes(
    documents: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors whose key is in `keys`, with the context before and after their shingle."""
    words = Words(documents["text"])
    shingles = words.shingles(ANCHOR_WORDS)
    word_hashes = np.maximum(words.hashes() >> np.uint64(32), 1)
    selected = np.array(select_anchors(shingles, min_words - ANCHOR_WORDS + 1))
    keys = shingles.hashes.view(np.int64)
    selected = selected[:, np.isin(keys[selected[0]], documents["keys"].flatten())]

    for batch_start in range(0, selected.shape[1], ANCHORS_PER_BATCH):
        anchors, min_left, max_left = selected[
            :, batch_start : batch_start + ANCHORS_PER_BATCH
        ]
        doc_indices = np.searchsorted(shingles.bounds, anchors, "right") - 1
        positions = anchors - shingles.bounds[doc_indices]
        word_indices = words.bounds[doc_indices] + positions
        n_after = min_words - ANCHOR_WORDS - min_left
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_indices),
                "text_hash": documents["text_hash"].take(doc_indices),
                "key": keys[anchors],
                "position": positions,
                "least_left": min_left.astype(np.int16),
                "most_left": max_left.astype(np.int16),
                "before": _pack_hashes(
                    word_hashes[-concat_ranges(1 - word_indices, max_left)], max_left
                ),
                "after": _pack_hashes(
                    word_hashes[concat_ranges(word_indices + ANCHOR_WORDS, n_after)],
                    n_after,
                ),
            }
        )


def _match_windows(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Find windows shared across documents in sorted suffixes, with their first and last doc_id.

    The first and last key of a batch may continue in other batches. A window with such a key and
    no earlier document in this batch is unresolved, and is emitted with its `fingerprint`.
    """
    context_len = min_words - ANCHOR_WORDS
    before = _unpack_hashes(suffixes["before"], context_len)
    after = _unpack_hashes(suffixes["after"], context_len)
    keys, doc_ids, positions, min_left, max_left = (
        suffixes[name].to_numpy()
        for name in ("key", "doc_id", "position", "least_left", "most_left")
    )
    is_boundary_key = (keys == keys[0]) | (keys == keys[-1])

    # Extend right: longest common prefix (LCP) with the previous suffix, excluding the shingle.
    match_lengths = np.logical_and.accumulate(after[1:] == after[:-1], axis=1).sum(
        axis=1
    )
    lcp = np.concatenate([[-1], np.where(keys[1:] == keys[:-1], match_lengths, -1)])

    matches, left_hashes = [], keys.view(np.uint64)
    for left in range(context_len + 1):
        rows = np.flatnonzero((min_left <= left) & (left <= max_left))
        # Group adjacent suffixes with a long enough LCP into runs, then split by left context.
        run_ids = np.cumsum(lcp < context_len - left)[rows].astype(np.uint64)
        _, group_ids = np.unique(left_hashes[rows] + run_ids, return_inverse=True)
        first_doc, last_doc = np.empty((2, len(rows)), np.int64)
        first_doc[group_ids] = last_doc[group_ids] = doc_ids[rows]
        np.minimum.at(first_doc, group_ids, doc_ids[rows])
        np.maximum.at(last_doc, group_ids, doc_ids[rows])
        first_doc = first_doc[group_ids]
        last_doc = last_doc[group_ids]

        is_unresolved = is_boundary_key[rows] & (doc_ids[rows] == first_doc)
        right_context = after[rows[is_unresolved], : context_len - left]
        right_hashes = mix64(
            right_context << np.uint64(16)
            | np.arange(context_len - left, dtype=np.uint64)
        )
        fingerprints = np.zeros(len(rows), np.int64)
        fingerprints[is_unresolved] = (
            left_hashes[rows[is_unresolved]] + right_hashes.sum(axis=1)
        ) | 1

        windows = np.stack(
            [rows, positions[rows] - left, first_doc, last_doc, fingerprints]
        )
        matches.append(windows[:, is_unresolved | (first_doc < last_doc)])
        if left < context_len:
            left_hashes = mix64(left_hashes + before[:, left])

    # Merge consecutive resolved windows that have the same suffix and `is_first` value.
    windows = np.concatenate(matches[::-1], axis=1)
    rows, starts, first_doc, last_doc, fingerprints = windows[
        :, np.argsort(windows[0], kind="stable")
    ]
    is_first = doc_ids[rows] == first_doc
    extends_previous = (
        (np.diff(rows) == 0) & (np.diff(starts) == 1) & ~np.diff(is_first)
    )
    extends_previous &= (fingerprints[1:] | fingerprints[:-1]) == 0
    first_indices = np.flatnonzero(
        np.concatenate([[True], ~extends_previous])[: len(rows)]
    )
    last_indices = np.flatnonzero(
        np.concatenate([~extends_previous, [True]])[: len(rows)]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows[first_indices]],
            "text_hash": suffixes["text_hash"].take(rows[first_indices]),
            "start_word": starts[first_indices],
            "end_word": starts[last_indices] + min_words,
            "first_doc": first_doc[first_indices],
            "last_doc": last_doc[first_indices],
            "fingerprint": pa.array(
                fingerprints[first_indices], mask=fingerprints[first_indices] == 0
            ),
        }
    )


def find_repeated_passages(documents: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Find passages in `documents` (doc_id, text) whose `min_words` windows occur in other docs.

    A passage spans words `start_word:end_word` of its text, and `text_hash` (xxhash64)
    distinguishes texts with the same doc_id. `is_first` is true if no smaller doc_id contains its
    windows. Overlapping or adjacent passages with the same `is_first` value are merged. Words are
    split on whitespace, lowercased and compared by hash.

    Repeats within one doc_id are ignored, including duplicate rows. Rows with a null doc_id are
    skipped, null or short texts have no passages, and long texts are not truncated. Other columns
    are ignored.
    """
    if min_words <= ANCHOR_WORDS:
        raise ValueError(f"A passage must be longer than {ANCHOR_WORDS} words")
    ensure_checkpoint_dir(documents.sparkSession)
    documents.sparkSession.conf.set(*ARROW_BATCH_SIZE_SETTING)
    documents = documents.select(col("doc_id").cast("bigint"), "text").dropna()

    def extract_anchor_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                shingles = Words(batch["text"][rows]).shingles(ANCHOR_WORDS)
                anchors, _, _ = select_anchors(shingles, min_words - ANCHOR_WORDS + 1)
                doc_indices = np.searchsorted(shingles.bounds, anchors, "right") - 1
                keys = shingles.hashes[anchors].view(np.int64)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows].take(doc_indices), "key": keys}
                )

    def build_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                yield from _extract_suffixes(batch[rows], min_words)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_match_windows(batch, min_words) for batch in batches)

    # A suffix whose anchor key occurs in only one document cannot match, so don't build its context.
    anchors = documents.mapInArrow(
        extract_anchor_keys, "doc_id bigint, key bigint"
    ).checkpoint()
    shared_keys = (
        anchors.groupBy("key")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            count("*").alias("count"),
        )
        .filter(col("is_shared"))
        .checkpoint()
    )
    shared_keys_by_doc = (
        join_around_hot_keys(
            anchors, shared_keys, ["key"], "left_semi", counted_in="count"
        )
        .groupBy("doc_id")
        .agg(collect_set("key").alias("keys"))
    )

    sort_cols = ["key", "after", "doc_id", "position"]
    windows = (
        documents.join(shared_keys_by_doc.hint("shuffle_hash"), "doc_id")
        .withColumn("text_hash", xxhash64("text"))
        .mapInArrow(build_suffixes, SUFFIXES_SCHEMA)
        # Range partitioning scans all suffixes to sample bounds; avoid computing them twice.
        .checkpoint()
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(match_batches, WINDOWS_SCHEMA)
        .checkpoint()
    )

    # Each batch emits an unresolved window for only one document, however many contain it.
    unresolved = windows.filter(isnotnull("fingerprint"))
    doc_id_bounds = (
        unresolved.groupBy("fingerprint")
        .agg(F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
        .checkpoint()
    )
    cross_batch_windows = unresolved.drop("first_doc", "last_doc").join(
        doc_id_bounds, "fingerprint"
    )
    repeats = (
        windows.filter(isnull("fingerprint"))
        .unionByName(cross_batch_windows)
        .filter(col("first_doc") < col("last_doc"))
        .withColumn("is_first", col("doc_id") == col("first_doc"))
    )

    partition_cols = ["doc_id", "text_hash", "is_first"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("opens", col("start_word") > prev_max_end)
        .withColumn("passage", count_if("opens").over(window_spec))
        .groupBy(*partition_cols, "passage")
        .agg(
            F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word")
        )
        .select("doc_id", "start_word", "end_word", "is_first", "text_hash")
    )


def remove_repeated_passages(documents: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove passages that also occur under a smaller doc_id, preserving all rows and columns.

    Each passage is removed with its trailing whitespace, so a full duplicate becomes an empty
    text. Rows in which `find_repeated_passages` finds no such passage are unchanged.
    """
    duplicate_spans = (
        find_repeated_passages(documents, min_words=min_words)
        .filter(~col("is_first"))
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list(array("start_word", "end_word"))).alias("cuts"))
    )

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = texts.to_pylist()
        for row in np.flatnonzero(spans.is_valid()):
            text = results[row]
            starts = np.append(Words(texts[row : row + 1]).starts, len(text))
            bounds = [0, *starts[np.ravel(spans[row].as_py())], len(text)]
            results[row] = "".join(
                text[a:b] for a, b in zip(bounds[0::2], bounds[1::2])
            )
        return pa.array(results, pa.string())

    return (
        documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
        )
        .join(duplicate_spans, ["doc_id", "text_hash"], "left")
        .select(
            col("row").withField("text", remove_spans("row.text", "cuts")).alias("row")
        )
        .select("row.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words shared across `documents`, flagging first occurrences."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_repeated_passages(documents).drop("text_hash")
