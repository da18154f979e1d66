"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. Oversized
leaves are split into subtrees, each fitted in a task, so more rows produce more leaves rather than
larger ones. Queries use best-bin-first search: a priority queue holds the unexplored branches, and
the most promising is expanded next (Muja and Lowe, 2014). A sample of probe queries is searched
exactly, and the number of leaves to visit is increased until they reach the target recall.

Leaves are packed into cells of bounded size, and each query is routed only to the cells containing
its leaves. A task loads one cell at a time and streams its queries, so neither side is broadcast or
collected.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from statlake.llm.words import concat_ranges
from statlake.sources.folders import ensure_checkpoint_dir

QUERIES_PER_PRODUCT = 256

# A leaf is split into a subtree once it exceeds this multiple of the target leaf size.
LEAF_OVERFLOW_FACTOR = 4

# A matrix product may round equal vectors differently, so candidates within this tolerance of the
# top-k cutoff are rescored too.
ROUNDING_TOLERANCE = 1e-12

MATCHES_SCHEMA = "query_id bigint, vec_id bigint, leaf bigint, score double"
SUBTREES_SCHEMA = "leaf bigint, centroids array<double>, children array<bigint>"


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled losslessly by powers of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-300)


def _spherical_k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `k` unit-length centroids with Lloyd's algorithm, dropping empty clusters."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(10):
        labels = np.argmax(points @ centroids.T, axis=1)
        centroids = _l2_normalize((np.unique(labels)[:, None] == labels) @ points)
    return centroids


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with a unit centroid per node. Node 0 is the root; leaves have no children.

    Leaves are numbered depth first, so leaves with close numbers tend to be close in vector space.
    """

    centroids: np.ndarray
    children: list[range]
    leaf_numbers: dict[int, int]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        branching: int,
        leaf_size: int,
        max_nodes: float = math.inf,
    ) -> "KMeansTree":
        """Split distinct unit vectors until all leaves fit `leaf_size` or `max_nodes` is hit."""
        rng = np.random.default_rng(0)
        centroids, children, leaf_numbers = [np.zeros(sample.shape[1])], [range(0)], {}
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            k = min(
                branching,
                math.ceil(len(points) / leaf_size),
                max_nodes - len(centroids),
            )
            child_centroids = (
                _spherical_k_means(points, k, rng) if k > 1 else points[:1]
            )
            labels = np.argmax(points @ child_centroids.T, axis=1)
            if len(clusters := np.unique(labels)) == 1:
                leaf_numbers[node] = len(leaf_numbers)
                continue
            children[node] = range(len(centroids), len(centroids) + len(clusters))
            stack += [
                (child, points[labels == i])
                for child, i in zip(children[node], clusters)
            ]
            centroids += list(child_centroids[clusters])
            children += [range(0)] * len(clusters)
        return cls(np.array(centroids), children, leaf_numbers)

    def grafted(self, subtrees: pa.Table) -> "KMeansTree":
        """Return a new tree with each `leaf` replaced by a subtree's `centroids` and `children`."""
        centroids = [self.centroids]
        children = list(self.children)
        leaf_to_node = {leaf: node for node, leaf in self.leaf_numbers.items()}
        for leaf, subtree_centroids, subtree_children in zip(*subtrees.columns):
            spans = (
                subtree_children.values.to_numpy().reshape(-1, 2) + len(children) - 1
            )
            children[leaf_to_node[leaf.as_py()]], *rest = (
                range(*span) for span in spans.tolist()
            )
            children += rest
            centroids.append(
                subtree_centroids.values.to_numpy().reshape(len(spans), -1)[1:]
            )

        leaf_numbers, stack = {}, [0]
        while stack:
            stack += children[node := stack.pop()]
            if not children[node]:
                leaf_numbers[node] = len(leaf_numbers)
        return KMeansTree(np.concatenate(centroids), children, leaf_numbers)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                labels = np.argmax(vectors[rows] @ self.centroids[children].T, axis=1)
                stack += [(children[i], rows[labels == i]) for i in np.unique(labels)]
            else:
                leaves[rows] = self.leaf_numbers[node]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order for `query`.

        A branch's cost is the sum, along its path, of how much farther each child is from the query
        than the nearest child of the same node. This makes branches at different depths comparable.
        """
        queue = [(0.0, 0)]
        while queue:
            cost, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = -self.centroids[children.start : children.stop] @ query
                for branch in zip(
                    (cost + distances - distances.min()).tolist(), children
                ):
                    heapq.heappush(queue, branch)
            else:
                yield self.leaf_numbers[node]


class IndexCell:
    """An index shard (vec_id, leaf, embedding) that a task holds in memory to answer queries."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        rows = rows.sort_by("leaf")
        self._ids = rows["vec_id"].to_numpy()
        self._leaves = rows["leaf"].to_numpy()
        self._vectors = _to_scaled_matrix(rows["embedding"])
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._units = self._vectors / self._norms[:, None]

    def nearest(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's top `k` in its `leaves`, or in all leaves if that column is absent."""
        for offset in range(0, len(queries), QUERIES_PER_PRODUCT):
            batch = queries.slice(offset, QUERIES_PER_PRODUCT)
            query_ids, vectors = batch["vec_id"].to_numpy(), _to_scaled_matrix(
                batch["embedding"]
            )
            if "leaves" in batch.schema.names:
                estimates = self._visit(_l2_normalize(vectors), batch["leaves"])
            else:
                estimates = _l2_normalize(vectors) @ self._units.T
            estimates[query_ids[:, None] == self._ids] = -np.inf

            top_k = [self._best(*query, k) for query in zip(vectors, estimates)]
            rows, scores = map(np.concatenate, zip(*top_k))
            yield pa.record_batch(
                {
                    "query_id": np.repeat(
                        query_ids, [len(matches) for matches, _ in top_k]
                    ),
                    "vec_id": self._ids[rows],
                    "leaf": self._leaves[rows],
                    "score": scores,
                }
            )

    def _visit(self, queries: np.ndarray, leaves: pa.Array) -> np.ndarray:
        """Compute cosine similarities within each query's leaves, one matrix product per leaf."""
        estimates = np.full((len(queries), len(self._ids)), -np.inf)
        leaf_ids = leaves.flatten().to_numpy()
        query_indices = np.repeat(np.arange(len(queries)), leaves.value_lengths())
        for leaf in np.unique(leaf_ids):
            leaf_slice = slice(*np.searchsorted(self._leaves, [leaf, leaf + 1]))
            rows = query_indices[leaf_ids == leaf]
            estimates[rows, leaf_slice] = queries[rows] @ self._units[leaf_slice].T
        return estimates

    def _best(
        self, query: np.ndarray, estimates: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        kth = max(len(estimates) - k, 0)
        rows = np.flatnonzero(
            estimates > np.partition(estimates, kth)[kth] - ROUNDING_TOLERANCE
        )
        dot_products = (self._vectors[rows] * query).sum(axis=1)
        scores = dot_products / (self._norms[rows] * np.linalg.norm(query))
        order = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[order], scores[order]


def _get_valid_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, and deduplicate by vec_id."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vectors = embeddings.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    ).select(
        col("vec_id").cast("bigint"),
        vector,
        is_query.eqNullSafe(True).alias("is_query"),
    )
    return vectors.groupBy("vec_id").agg(
        F.min(vector).alias("embedding"), F.max("is_query").alias("is_query")
    )


def _hash_to_unit_interval() -> Column:
    """Hash vec_id to a deterministic value in [0, 1)."""
    return pmod(xxhash64("vec_id"), lit(2**40)) / 2**40


def _sample_rows(rows: DataFrame, size: int) -> pa.RecordBatch | None:
    """Sample up to `size` rows by a hash of vec_id. Pre-filtering keeps the top-k merge small."""
    candidates = rows.filter(_hash_to_unit_interval() * rows.count() < 2 * size + 100)
    sample = (
        candidates.orderBy(_hash_to_unit_interval(), "vec_id")
        .limit(size)
        .select("vec_id", "embedding")
    )
    return next(iter(sample.toArrow().combine_chunks().to_batches()), None) or None


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Rank each query's matches and keep the top `k`. Spark also applies the limit map-side."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _calibrate_visits(
    index: DataFrame, tree: KMeansTree, probes: pa.RecordBatch, k: int, recall: float
) -> int:
    """Find the fewest leaf visits where probe recall minus two standard errors reaches `recall`."""

    def search_exhaustively(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from IndexCell(batch).nearest(probes, k)

    ground_truth = _keep_top_k(index.mapInArrow(search_exhaustively, MATCHES_SCHEMA), k)
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )

    # For each probe, the number of leaf visits needed to reach each true neighbour.
    visits_needed = []
    for query_id, query in zip(
        probes["vec_id"].to_pylist(), _to_scaled_matrix(probes["embedding"])
    ):
        targets, visit_order = true_leaves.get(query_id, [0]), enumerate(
            tree.best_bins(query), 1
        )
        hits = ((leaf, visit) for visit, leaf in visit_order if leaf in targets)
        visits_needed.append(
            list(map(dict(islice(hits, len(set(targets)))).get, targets))
        )
    visits_needed = np.array(visits_needed)

    for visits in np.unique(visits_needed):
        recalls = (visits_needed <= visits).mean(axis=1)
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            break
    return int(visits)


def _assign_leaves_to_cells(
    sizes: np.ndarray, cell_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first cell and cell count. Small leaves share a cell; large ones split."""
    first_cells = np.zeros(len(sizes), np.int64)
    cell = 0
    n_rows = 0
    for leaf, size in enumerate(sizes):
        if n_rows + size > cell_rows:
            cell = cell + math.ceil(n_rows / cell_rows)
            n_rows = 0
        first_cells[leaf], n_rows = cell, n_rows + size
    return first_cells, -(-sizes // cell_rows)


def _assign_vectors_to_leaves(
    vectors: DataFrame, tree: KMeansTree
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with their assigned `leaf`, and the row count of each leaf."""

    @arrow_udf("bigint")
    def assign_leaf(embedding: pa.Array) -> pa.Array:
        return pa.array(tree.file(_to_scaled_matrix(embedding)))

    index = vectors.select(
        "vec_id", "embedding", assign_leaf("embedding").alias("leaf")
    ).checkpoint()
    sizes = np.zeros(len(tree.leaf_numbers), np.int64)
    for leaf, count in index.groupBy("leaf").count().collect():
        sizes[leaf] = count
    return index, sizes


def _build_index(
    vectors: DataFrame,
    branching: int,
    leaf_size: int,
    max_sample: int,
    max_tree_bytes: int,
) -> tuple[KMeansTree, DataFrame, np.ndarray]:
    """Fit a tree and split oversized leaves. Return the tree, indexed vectors and leaf sizes."""

    def normalize_and_deduplicate(embeddings: pa.Array) -> np.ndarray:
        return np.unique(_l2_normalize(_to_scaled_matrix(embeddings)), axis=0)

    sample = normalize_and_deduplicate(_sample_rows(vectors, max_sample)["embedding"])
    tree = KMeansTree.fit(sample, branching, leaf_size)
    while True:
        index, sizes = _assign_vectors_to_leaves(vectors, tree)
        # Divide the remaining node budget among the oversized leaves in proportion to their size.
        oversized = np.where(sizes > LEAF_OVERFLOW_FACTOR * leaf_size, sizes, 0)
        remaining_nodes = max_tree_bytes // sample[0].nbytes - len(tree.children)
        node_budgets = oversized * remaining_nodes // max(oversized.sum(), 1)
        if not (node_budgets > 2).any():
            return tree, index, sizes

        def fit_subtree(rows: pa.Table) -> pa.Table:
            points = normalize_and_deduplicate(rows["embedding"].combine_chunks())
            leaf = rows["leaf"][0]
            max_nodes = int(node_budgets[leaf.as_py()])
            subtree_leaf_size = max(
                leaf_size, LEAF_OVERFLOW_FACTOR * len(points) // max_nodes
            )
            subtree = KMeansTree.fit(points, branching, subtree_leaf_size, max_nodes)
            spans = [
                bound for span in subtree.children for bound in (span.start, span.stop)
            ]
            centroids = subtree.centroids.ravel()
            return pa.table(
                {"leaf": [leaf], "centroids": [centroids], "children": [spans]}
            )

        sample_fractions = lit(
            np.where(node_budgets > 2, max_sample / np.maximum(sizes, 1), 0)
        )
        sampled = index.filter(
            _hash_to_unit_interval() < sample_fractions[col("leaf").cast("int")]
        )
        subtrees = (
            sampled.groupBy("leaf").applyInArrow(fit_subtree, SUBTREES_SCHEMA).toArrow()
        )
        expanded_tree = tree.grafted(subtrees.sort_by("leaf"))
        if len(expanded_tree.children) == len(tree.children):
            return tree, index, sizes
        tree = expanded_tree


def _search(
    queries: DataFrame,
    tree: KMeansTree,
    index: DataFrame,
    sizes: np.ndarray,
    k: int,
    visits: int,
    cell_rows: int,
) -> DataFrame:
    """Route each query to the cells of its first `visits` leaves, and keep its top `k` matches."""
    first_cell, n_cells = _assign_leaves_to_cells(sizes, cell_rows)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(_to_scaled_matrix(batch["embedding"])):
                bins = tree.best_bins(query)
                leaves = list(islice(bins, visits))
                while sizes[leaves].sum() <= k and len(leaves) < len(sizes):
                    leaves.append(next(bins))
                leaves = np.sort(leaves)
                cells, offsets = np.unique(
                    concat_ranges(first_cell[leaves], n_cells[leaves]), True
                )
                leaf_ids = np.repeat(leaves, n_cells[leaves])
                by_cell = pa.ListArray.from_arrays(
                    np.append(offsets, len(leaf_ids)), leaf_ids
                )
                copies = batch.take(np.full(len(cells), row))
                yield copies.append_column("cell", pa.array(cells)).append_column(
                    "leaves", by_cell
                )

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_cell_id = None
        index_batches = []
        cell = None
        for batch in batches:
            cell_runs = np.unique(
                batch["cell"].to_numpy(), return_index=True, return_counts=True
            )
            for cell_id, offset, count in zip(*cell_runs):
                if cell_id != current_cell_id:
                    current_cell_id = cell_id
                    index_batches = []
                    cell = None
                rows = batch.slice(offset, count)
                if n_index_rows := rows["leaves"].null_count:
                    index_batches.append(rows[:n_index_rows])
                if n_index_rows < count and index_batches:
                    cell = cell or IndexCell(pa.concat_batches(index_batches))
                    yield from cell.nearest(rows[n_index_rows:], k)

    leaf = col("leaf").cast("int")
    assigned_cell = lit(first_cell)[leaf] + pmod(xxhash64("vec_id"), lit(n_cells)[leaf])
    routed_queries = queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, cell bigint, leaves array<bigint>"
    )
    matches = (
        index.withColumn("cell", assigned_cell)
        .unionByName(routed_queries, allowMissingColumns=True)
        .repartition("cell")
        .sortWithinPartitions("cell", isnotnull("leaves"))
        .mapInArrow(search_cells, MATCHES_SCHEMA)
    )
    return _keep_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def find_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    *,
    k: int = 5,
    recall: float = 0.95,
    branching: int = 32,
    leaf_size: int = 64,
    max_sample: int = 32_768,
    max_tree_bytes: int = 64 << 20,
    max_probes: int = 256,
    cell_rows: int = 4096,
) -> DataFrame:
    """Find the `k` nearest other rows for each `is_query` row of `embeddings` (vec_id, embedding).

    Returns query_id, rank, vec_id and the exact cosine similarity as `score`. Ties go to the
    smaller id. The tree and each subtree are fitted on at most about `max_sample` vectors. Leaves
    hold about `leaf_size` rows, provided the centroids, which are shipped to every task, fit in
    `max_tree_bytes`. Up to `max_probes` queries are searched exactly to calibrate `recall`; if that
    covers all queries, the recall is guaranteed. Every vector is indexed, and every query visits
    enough leaves to find `k` matches.

    Rows are dropped if the id or vector is null, or if the vector is zero or has a null or
    non-finite component. Duplicate ids keep their minimum vector. Cosine similarity is undefined
    across vector lengths, so each length is searched separately. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = _get_valid_vectors(embeddings, is_query).checkpoint()

    result = spark.createDataFrame(
        [], "query_id bigint, rank int, vec_id bigint, score double"
    )
    result = result.limit(0)
    vector_dim = F.size("embedding")
    for (dim,) in (
        vectors.filter(col("is_query")).select(vector_dim).distinct().collect()
    ):
        dim_vectors = vectors.filter(vector_dim == dim)
        queries = dim_vectors.filter(col("is_query")).drop("is_query")
        tree, index, sizes = _build_index(
            dim_vectors, branching, leaf_size, max_sample, max_tree_bytes
        )
        visits = _calibrate_visits(
            index, tree, _sample_rows(queries, max_probes), k, recall
        )
        result = result.union(
            _search(queries, tree, index, sizes, k, visits, cell_rows)
        )
    return result


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in `embeddings` for each vec_id divisible by 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_neighbours(embeddings, col("vec_id") % 50 == 0)
