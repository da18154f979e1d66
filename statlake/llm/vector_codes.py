"""Product quantization (PQ) of vectors to one byte per subvector, using a cached grid index.

Components are scaled to integers, each vector is split into equal-length subvectors, and each
subvector is replaced by the index of the nearest centroid in its codebook (Jégou et al., 2011).
All arithmetic is on integers, so the codes don't depend on how the rows are partitioned.

A coarse grid over each subspace avoids a brute-force search. Each task computes the candidate
centroids once per cell: those whose minimum distance to the cell's bounding box is at most the
smallest maximum distance of any centroid. Exact distances are computed only for these candidates.

Vectors are never shuffled. Each training iteration shuffles one partial sum per centroid and task.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    forall,
    lit,
    lower,
    size,
    struct,
    try_sum,
)

from statlake.llm.words import concat_ranges
from statlake.operators.joins import join_around_hot_keys
from statlake.sources.folders import ensure_checkpoint_dir

# Approximate number of grid cells per centroid within a codebook's bounding box.
CELLS_PER_ENTRY = 32

# A task clears a subspace's cell cache once it exceeds this size, and recomputes cells on demand.
MAX_CACHED_CELLS = 1 << 15

ROWS_PER_BATCH = 2048


class CodebookGridIndex:
    """Exact nearest-centroid search over one codebook, caching the candidates per grid cell."""

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = entries
        cells_per_axis = max(
            2, (CELLS_PER_ENTRY * len(entries)) ** (1 / entries.shape[1])
        )
        self._side = max(1, round(np.median(np.ptp(entries, axis=0)) / cells_per_axis))
        self._contenders: dict[bytes, bytes] = {}
        self.evaluations = 0

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Return a (cell, centroid) mask of the centroids that distance bounds cannot prune.

        A centroid that could only tie is kept, since ties go to the lower index.
        """
        min_dist, max_dist = np.zeros((2, len(cells), len(self._entries)), np.int64)
        for lower_bounds, components in zip(cells.T * self._side, self._entries.T):
            below = lower_bounds[:, None] - components
            above = components - (lower_bounds[:, None] + self._side - 1)
            min_dist += np.maximum(below, above).clip(min=0) ** 2
            max_dist += np.minimum(below, above) ** 2
        return min_dist <= max_dist.min(axis=1, keepdims=True)

    def _contenders_of(self, points: np.ndarray) -> np.ndarray:
        """Return a (point, centroid) mask of the candidate centroids for each point's cell."""
        cells = np.ascontiguousarray(points // self._side)
        keys = cells.view(f"V{cells[0].nbytes}").ravel().tolist()
        if len(self._contenders) > MAX_CACHED_CELLS:
            self._contenders.clear()
        if uncached := {
            key: row for row, key in enumerate(keys) if key not in self._contenders
        }:
            bit_sets = np.packbits(
                self._undominated(cells[list(uncached.values())]), axis=1
            )
            self._contenders.update(zip(uncached, map(bytes, bit_sets)))
        bit_sets = np.frombuffer(b"".join(map(self._contenders.get, keys)), np.uint8)
        return np.unpackbits(
            bit_sets.reshape(len(keys), -1), axis=1, count=len(self._entries)
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (lowest on ties) and squared distance."""
        rows, candidates = np.nonzero(self._contenders_of(points))
        self.evaluations += len(rows)
        differences = points[rows] - self._entries[candidates]
        distances = np.einsum("ij,ij->i", differences, differences)
        row_starts = np.searchsorted(rows, np.arange(len(points)))
        min_dist = np.minimum.reduceat(distances, row_starts)
        nearest_indices = np.where(
            distances == min_dist[rows], candidates, len(self._entries)
        )
        return np.minimum.reduceat(nearest_indices, row_starts), min_dist


def _split_subvectors(
    vectors: pa.Array, n_parts: int, width: int, scale: int
) -> np.ndarray:
    """Scale vectors to an integer array of shape (rows, n_parts, width), zero-padded if short."""
    lengths = vectors.value_lengths().to_numpy()
    dim = n_parts * width
    if lengths.max(initial=0) > dim:
        raise ValueError(
            f"A vector is longer than the {dim} components of the codebooks"
        )
    # Clipping to this bound keeps squared distances from overflowing, even to a cell's far corner.
    bound = math.isqrt((2**63 - 1) // dim) // 4
    components = vectors.flatten().to_numpy().astype(np.float64).clip(-bound, bound)
    quantized = np.zeros(len(vectors) * dim, np.int64)
    positions = concat_ranges(np.arange(len(vectors)) * dim, lengths)
    quantized[positions] = np.floor(components * scale).clip(-bound, bound)
    return quantized.reshape(len(vectors), n_parts, width)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids of shape (n_parts, n_entries, width), quantized as floor(scale * x)."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Hash all centroid components in order, to identify the codebooks that produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def assign(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (rows, subvectors, codes, per-row quantization error) for each batch slice."""
        grids = [
            CodebookGridIndex(centroids) for centroids in self.entries if len(centroids)
        ]
        n_parts, _, width = self.entries.shape
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH)
                subvectors = _split_subvectors(
                    rows["embedding"], n_parts, width, self.scale
                )
                assignments = [
                    grid.nearest(subvectors[:, i]) for i, grid in enumerate(grids)
                ]
                codes, distances = np.array(assignments).transpose(1, 2, 0)
                yield rows, subvectors, codes, distances.sum(axis=1)

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its PQ code, using the midpoint of each quantization bin."""
        n_parts, _, width = self.entries.shape

        @arrow_udf("array<double>")
        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(
                b"".join(codes.fill_null(bytes(n_parts)).to_pylist()), np.uint8
            )
            quantized = self.entries[
                np.arange(n_parts), indices.reshape(-1, n_parts)
            ].ravel()
            offsets = np.arange(len(codes) + 1) * n_parts * width
            components = pa.array((quantized + 0.5) / self.scale)
            return pa.ListArray.from_arrays(offsets, components, mask=codes.is_null())

        return reconstruct_vectors(code)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(
        forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    )


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Update each centroid to the floored mean of its assigned subvectors, if it has any."""
    n_parts, n_entries, width = codebooks.entries.shape
    n_clusters = n_parts * n_entries

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_clusters, width), np.int64)
        counts = np.zeros(n_clusters, np.int64)
        for _, subvectors, codes, _ in codebooks.assign(batches):
            cluster_ids = (codes + np.arange(n_parts) * n_entries).ravel()
            np.add.at(totals, cluster_ids, subvectors.reshape(-1, width))
            counts += np.bincount(cluster_ids, minlength=n_clusters)
        used = np.flatnonzero(np.repeat(counts, width))
        yield pa.record_batch(
            {
                "component": used,
                "total": totals.ravel()[used],
                "members": counts[used // width],
            }
        )

    component_sums = (
        vectors.mapInArrow(
            compute_partial_sums, "component bigint, total bigint, members bigint"
        )
        .groupBy("component")
        .agg(F.sum(col("total").cast("decimal(28)")), F.sum("members"))
    )
    centroids = codebooks.entries.copy()
    for component, total, count in component_sums.collect():
        centroids.flat[component] = int(total) // count
    return replace(codebooks, entries=centroids)


def fit_codebooks(
    embeddings: DataFrame,
    *,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Fit one codebook per subspace on all `embeddings` (vec_id, embedding) with Lloyd's algorithm.

    Centroids are initialized from the rows with the `n_entries` smallest ids, or from all rows if
    there are fewer. Ties are broken by vector, and null ids sort last. Rows whose vector is null or
    has a null or non-finite component are excluded; duplicates are kept. Vectors are zero-padded to
    a common length divisible by `n_parts`. Components are clipped so that squared distances fit in
    64 bits.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError(
            "A codebook has 1 to 256 entries, so that an index is one byte"
        )
    vectors = _filter_valid_embeddings(embeddings.select("vec_id", "embedding"))
    max_dim = vectors.agg(F.max(size("embedding"))).first()[0] or 1
    seeds = (
        vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    subvectors = _split_subvectors(
        seeds["embedding"].combine_chunks(), n_parts, -(-max_dim // n_parts), scale
    )

    codebooks = Codebooks(np.ascontiguousarray(subvectors.transpose(1, 0, 2)), scale)
    for _ in range(rounds):
        codebooks = _update_centroids(vectors.select("embedding"), codebooks)
    return codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, *extra_cols: str
) -> DataFrame:
    """Encode each valid row of `embeddings`, returning vec_id, `extra_cols`, `code` and `error`.

    The code has one byte per subvector: the index of the nearest centroid, or the lowest on ties.
    The error is the squared distance in quantized units, summed over the subvectors. Invalid
    vectors are dropped as in `fit_codebooks`, duplicates are kept, and other columns are ignored.
    """
    vectors = _filter_valid_embeddings(
        embeddings.select("vec_id", *extra_cols, "embedding")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, codes, errors in codebooks.assign(batches):
            packed = pa.array(
                [code.tobytes() for code in codes.astype(np.uint8)], pa.binary()
            )
            encoded = rows.drop_columns("embedding").append_column("code", packed)
            yield encoded.append_column("error", pa.array(errors))

    passthrough_ddl = vectors.drop("embedding").schema.toDDL()
    return vectors.mapInArrow(
        encode_batches, f"{passthrough_ddl}, code binary, error bigint"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte PQ code, its quantization error and its label's total error.

    Null labels form a single group, and a total that overflows 64 bits is null.
    """
    ensure_checkpoint_dir(spark)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = fit_codebooks(embeddings)

    # Wrap the label in a struct to make the join key null-safe.
    encoded = encode_vectors(embeddings, codebooks, "label").withColumn(
        "label", struct("label")
    )
    encoded = encoded.checkpoint()
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    return join_around_hot_keys(encoded, label_errors, ["label"], "inner").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
