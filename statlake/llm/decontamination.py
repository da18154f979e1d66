"""Benchmark contamination detection using MinHash containment search.

Containment is the fraction of a benchmark item's word shingles that appear in a document. An item's
smallest hashes are a uniform sample of its shingles, so the fraction of them found in a document
estimates containment, regardless of the document's length or the distance between the matches
(Koslicki and Zabeti, 2019). As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size,
and each partition has its own sketch size and minimum number of matching hashes. Candidates are
then verified exactly against all of the item's shingles.

Document text is never shuffled, and no single machine holds the whole benchmark: a bounded-size
filter selects the few document hashes that may match an item, and only those are joined.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from statlake.llm.key_filter import KeyFilter
from statlake.llm.words import ARROW_BATCH_SIZE_SETTING, Words, slice_by_bytes
from statlake.operators.joins import join_around_hot_keys
from statlake.sources.folders import ensure_checkpoint_dir

# Upper bound on a sketch's false negative rate for documents that meet the containment threshold.
MISS_PROBABILITY = 1e-6

ITEMS_SCHEMA = "item_id bigint, width bigint, shingles array<bigint>, sketch_size bigint, needed bigint"


def _min_shared_shingles(n_shingles: int, threshold: float) -> int:
    return max(1, math.ceil(threshold * n_shingles - 1e-9))


def sketch_plan(largest: int, threshold: float) -> tuple[int, int]:
    """Return the sketch size and minimum matching hashes for items of up to `largest` shingles.

    A document at the threshold falls short of the minimum with probability at most
    MISS_PROBABILITY, and never does if the item is too small for that many hashes to be missing.
    The sketch grows until the minimum is at least half the expected number of matches.
    """
    max_missing = largest - _min_shared_shingles(largest, threshold)
    for size in count(1):
        probabilities = (
            math.comb(size, matches)
            * threshold**matches
            * (1 - threshold) ** (size - matches)
            for matches in range(size)
        )
        min_matches = max(
            size - max_missing,
            sum(cdf <= MISS_PROBABILITY for cdf in accumulate(probabilities)),
        )
        if min_matches >= threshold * size / 2:
            return size, min_matches


def _sketch_items(
    benchmark: DataFrame, threshold: float, shingle_words: int, min_item_words: int
) -> DataFrame:
    """Deduplicate and sketch the benchmark items, assigning each a unique `item` id.

    Shingle hashes are sorted, so the first `sketch_size` of them form the sketch.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_sketch_plan = cache(sketch_plan)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                words = Words(batch["text"][rows], str.isalnum)
                valid_indices = np.flatnonzero(words.counts >= max(min_item_words, 1))
                widths = np.minimum(words.counts[valid_indices], shingle_words)
                shingles_by_width = {
                    width: words.shingles(width) for width in set(widths.tolist())
                }
                shingle_sets = [
                    np.unique(shingles_by_width[w].of(i)).view(np.int64)
                    for i, w in zip(valid_indices, widths)
                ]

                plans = np.zeros((len(shingle_sets), 2), np.int64)
                for plan, size in zip(plans, map(len, shingle_sets)):
                    plan[:] = cached_sketch_plan(
                        1 << (size - 1).bit_length(), threshold
                    )
                    if size <= plan[0]:
                        plan[:] = size, _min_shared_shingles(size, threshold)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"][rows].take(valid_indices),
                        "width": widths,
                        "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                        "sketch_size": plans[:, 0],
                        "needed": plans[:, 1],
                    }
                )

    texts = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
    items = texts.mapInArrow(sketch_batches, ITEMS_SCHEMA)
    return items.withColumn("item", monotonically_increasing_id()).checkpoint()


def _row_key() -> Column:
    """Hash doc_id and text into a row key. Including the id avoids skew from duplicate texts."""
    return xxhash64(col("doc_id").cast("bigint"), "text")


def _find_candidate_shingles(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Return the document shingles that may match an item, with a unique `row` id per document."""
    widths = [width for (width,) in items.select("width").distinct().collect()]
    shingle_filter = KeyFilter(items.select(explode("shingles")))

    def filter_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                words = Words(batch["text"][rows], str.isalnum)
                hits = [np.empty((0, 2), np.int64)]
                for shingles in map(words.shingles, widths):
                    hit_indices = np.flatnonzero(shingle_filter.passes(shingles.hashes))
                    doc_indices = (
                        np.searchsorted(shingles.bounds, hit_indices, "right") - 1
                    )
                    hits.append(
                        np.column_stack(
                            [doc_indices, shingles.hashes[hit_indices].view(np.int64)]
                        )
                    )
                doc_indices, keys = np.unique(np.concatenate(hits), axis=0).T
                doc_indices, doc_starts = np.unique(doc_indices, return_index=True)
                keys = pa.ListArray.from_arrays(np.append(doc_starts, len(keys)), keys)
                yield batch[rows].drop_columns("text").take(doc_indices).append_column(
                    "keys", keys
                )

    return (
        documents.select(
            col("doc_id").cast("bigint"), _row_key().alias("row_key"), "text"
        )
        .mapInArrow(
            filter_shingles, "doc_id bigint, row_key bigint, keys array<bigint>"
        )
        .withColumn("row", monotonically_increasing_id())
        .checkpoint()
        .select("row", "doc_id", "row_key", explode("keys").alias("key"))
    )


def _find_verified_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_item_words: int = 2,
) -> DataFrame:
    """Return the (document row, item) pairs verified to meet the containment threshold."""
    if not 0.1 <= threshold <= 1:
        raise ValueError("The threshold must be from 0.1 to 1")
    ensure_checkpoint_dir(documents.sparkSession)
    documents.sparkSession.conf.set(*ARROW_BATCH_SIZE_SETTING)
    items = _sketch_items(benchmark, threshold, shingle_words, min_item_words)
    hits = _find_candidate_shingles(documents, items)

    # Prefix filtering: a document that matches `needed` sketch hashes must match one outside the
    # `needed - 1` most frequent. Skipping those keeps common phrases from exploding the join.
    frequency_window = Window.partitionBy("item").orderBy(desc("count"), "key")
    probes = (
        items.withColumn("key", explode(F.slice("shingles", 1, col("sketch_size"))))
        .select("item", "needed", "key")
        .join(hits.groupBy("key").count(), "key")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= col("needed"))
        .select("key", "item")
    )
    candidates = (
        join_around_hot_keys(hits, probes, ["key"], "inner").drop("key").distinct()
    )

    item_shingles = F.size("shingles").cast("bigint").alias("item_shingles")
    pair_columns = ["row", "doc_id", "row_key", "item", "item_id"]
    return (
        join_around_hot_keys(candidates.checkpoint(), items, ["item"], "inner")
        .select(*pair_columns, item_shingles, explode("shingles").alias("key"))
        .join(hits.select("row", "key"), ["row", "key"], "left_semi")
        .groupBy(*pair_columns, "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(col("shared_shingles") >= threshold * col("item_shingles") - 1e-9)
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Match each row of `documents` (doc_id, text) to the `benchmark` items it contains.

    `containment` is the exact fraction of the item's distinct shingles found in the document.
    `settings` accepts `threshold` (0.8), `shingle_words` (5) and `min_item_words` (2). Words are
    case-insensitive alphanumeric runs, so changed punctuation or line breaks do not hide a match.

    An item shorter than a shingle is treated as one shingle. Items under `min_item_words` are
    skipped, since a single word is not evidence of contamination. Null or empty texts never match,
    and long texts are searched in full. Benchmark rows are deduplicated. Documents with null or
    duplicate ids are searched normally, and other columns are ignored.
    """
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    matches = _find_verified_matches(documents, benchmark, **settings)
    return matches.select(
        "doc_id", "item_id", "shared_shingles", "item_shingles", containment
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Drop the rows of `documents` flagged by `find_contamination`, preserving all columns.

    A filter of contaminated row keys limits the anti join to the few rows that may match.
    """
    contaminated_keys = (
        _find_verified_matches(documents, benchmark, **settings)
        .select("row_key")
        .distinct()
        .checkpoint()
    )
    is_candidate = KeyFilter(contaminated_keys).may_hold(_row_key())
    keyed_columns = _row_key().alias("row_key"), struct("*").alias("row")
    candidates = documents.filter(is_candidate).select(*keyed_columns)
    false_positives = candidates.join(contaminated_keys, "row_key", "left_anti").select(
        "row.*"
    )
    return documents.filter(~is_candidate).union(false_positives)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs with a containment of at least 0.8."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_contamination(
        documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
