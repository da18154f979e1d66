"""Test product quantization against a brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from statlake.llm import vector_codes
from statlake.llm.vector_codes import (
    CodebookGridIndex,
    compressed_vectors,
    encode_vectors,
    fit_codebooks,
)
from tests.llm.texts import table
from tests.tables import to_multiset

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def nearest(points, entries):
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_quantize(rows):
    valid_rows = sorted(
        (
            row
            for row in rows
            if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
        ),
        key=lambda row: row[:2],
    )
    subvectors = np.floor(256 * np.array([row[1] for row in valid_rows])).astype(int)
    subvectors = subvectors.reshape(len(valid_rows), 16, -1).transpose(1, 0, 2)
    codebooks = subvectors[:, :64].copy()
    for points, codebook in zip(subvectors, codebooks):
        for _ in range(2):
            codes, _ = nearest(points, codebook)
            for cluster in set(codes):
                codebook[cluster] = (
                    points[codes == cluster].sum(axis=0) // (codes == cluster).sum()
                )
    codes, distances = np.array([*map(nearest, subvectors, codebooks)]).transpose(
        1, 2, 0
    )
    errors = distances.sum(axis=1).tolist()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return [
        (vec_id, bytes(code.tolist()).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(valid_rows, codes, errors)
    ]


def compress(spark, data_dir, rows):
    table(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(data_dir / "embeddings.parquet")
    )
    return compressed_vectors(spark, str(data_dir))


@pytest.mark.parametrize(("spread", "width"), [(3, 2), (40, 4), (10_000, 1), (200, 12)])
def test_grid_index_matches_brute_force_search(monkeypatch, spread, width):
    monkeypatch.setattr(vector_codes, "MAX_CACHED_CELLS", 500)
    rng = np.random.default_rng(1)
    entries = rng.integers(-spread, spread, (64, width))
    index = CodebookGridIndex(entries)
    for _ in range(4):
        points = rng.integers(-2 * spread, 2 * spread, (700, width))
        assert np.array_equal(index.nearest(points), nearest(points, entries))


def test_grid_index_caches_cells_and_prunes_distance_computations(monkeypatch):
    rng = np.random.default_rng(2)
    entries, points = (
        np.floor(rng.normal(0, 32, (n, 4))).astype(int) for n in (64, 5000)
    )
    index = CodebookGridIndex(entries)
    first_result = index.nearest(points)
    assert index.evaluations < 64 * len(points) / 3
    monkeypatch.delattr(CodebookGridIndex, "_undominated")
    assert np.array_equal(index.nearest(points), first_result)


@pytest.mark.parametrize("n_rows", [5, 300])
def test_codes_match_brute_force_reference(spark, tmp_path, small_batches, n_rows):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-6, 6, (n_rows, 32)) / 100).tolist()
    rows = [(3 * n, vector, [1, 2, None][n % 3]) for n, vector in enumerate(vectors)]
    invalid_vectors = [
        [value, *vectors[0][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(-n, vector, 1) for n, vector in enumerate([None, *invalid_vectors], 1)]
    rows += [rows[2], (1, vectors[0], 2), (4, [0.0] * 32, None)]
    assert to_multiset(compress(spark, tmp_path, rows)) == to_multiset(
        reference_quantize(rows)
    )


def test_encodes_ragged_vectors_and_extreme_values(spark, tmp_path):
    rows = [(1, [0.5] * 20, 0), (2, [], 0), (3, [1e300, -1e300], 1), (None, [0.25], 1)]
    actual = compress(spark, tmp_path, rows).collect()
    assert [(len(row.code), row.error) for row in actual] == [(32, 0)] * 4


def test_all_null_embeddings_produce_no_codes(spark, tmp_path):
    assert compress(spark, tmp_path, [(1, None, 0)]).count() == 0


def test_reconstruction_error_matches_reported_error(spark):
    vectors = np.random.default_rng(4).normal(0, 0.2, (200, 8))
    embeddings = table(
        spark,
        [(n, embedding, 0) for n, embedding in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    codebooks = fit_codebooks(embeddings, n_parts=4, n_entries=16)
    decoded = encode_vectors(embeddings, codebooks).withColumn(
        "code", codebooks.decode("code")
    )
    for vec_id, vector, error in decoded.collect():
        fixed_point_vector = np.floor(256 * vectors[vec_id])
        assert ((256 * np.array(vector) - 0.5 - fixed_point_vector) ** 2).sum() == error
