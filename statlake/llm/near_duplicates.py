"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Each document is represented as a set of word shingles weighted by 1 + ln(occurrences), so
repetition counts without letting a heavily repeated line dominate. Two documents are linked if
their probability Jaccard similarity meets the threshold. Without repeated shingles, this equals the
standard Jaccard similarity. See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally
consistent sampling and the Jaccard index of probability distributions" (2018).

Buckets are never capped or expanded into all pairs:

1. Exact duplicates are collapsed into one document before any comparison.
2. Each document is verified against the most central document it shares a bucket with. This
   resolves a near-duplicate cluster of any size with one comparison per member.
3. In large neighbourhoods, documents that cannot gain a link are pruned, such as those that share
   only boilerplate.
4. The remaining comparisons run in size-bounded tiles, which emit only links that merge two groups.

This takes dozens of shuffles, most carrying only a few ids per document. Each shuffle costs one
file per pair of map and reduce tasks, so every step except the tile comparisons is coalesced to
`n_tasks` partitions, based on the corpus size rather than the session's partition count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    log,
    md5,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from statlake.llm.key_filter import KeyFilter
from statlake.llm.words import (
    GOLDEN_GAMMA,
    ARROW_BATCH_SIZE_SETTING,
    Words,
    mix64,
    slice_by_bytes,
)
from statlake.operators.joins import MAX_BROADCAST_ROWS, join_around_hot_keys
from statlake.operators.sizing import estimate_task_count
from statlake.sources.folders import ensure_checkpoint_dir

# Allow for floating-point error so that a similarity exactly at the threshold still matches.
TOLERANCE = 1e-9

# A tile compares two blocks. Each document counts as at least MIN_SHINGLES, which also bounds the
# number of rows per block.
BLOCK_SHINGLES = 250_000
MIN_SHINGLES = 250
COLUMNS_PER_PRODUCT = 2048

# Salt the leader join so each replica of a leader is compared with at most about this many documents.
FOLLOWERS_PER_COPY = 10_000

# Target workload per task, used to derive the partition count.
SHINGLES_PER_TASK = 2_500_000

BUCKET_KEYS_SCHEMA = (
    "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
)
SHINGLE_BAGS_SCHEMA = "doc_id bigint, shingles array<bigint>"

WeightedSet = tuple[np.ndarray, np.ndarray]


def build_weighted_set(shingles: np.ndarray) -> WeightedSet:
    """Return a document's distinct shingles in ascending order, with their weights."""
    distinct, occurrences = np.unique(shingles, return_counts=True)
    return distinct, 1 + np.log(occurrences)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the probability Jaccard similarity of two weighted sets.

    This is the sum over shared elements i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    """
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], True, return_indices=True
    )
    x, y = left[1][left_idx], right[1][right_idx]
    # When sorted by x / y, the maximum is the y term up to element i and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left[1].sum() - np.cumsum(x)
    y_prefix_sum = right[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def prob_min_hash(sets: list[WeightedSet], size: int) -> np.ndarray:
    """Compute a ProbMinHash signature with `size` slots for each set.

    The collision probability of each slot equals the sets' probability Jaccard similarity.

    Each element arrives at random slots in a Poisson process, seeded by its hash and with its
    weight as the rate. Each slot keeps its earliest arrival. An element is dropped once its time
    passes that of every slot in its set, so most elements of a long document arrive only once.
    Elements are processed together, with more arrivals per iteration as fewer remain active.
    """
    elements, rates = map(np.concatenate, zip(*sets))
    set_idx = np.repeat(np.arange(len(sets)), [len(shingles) for shingles, _ in sets])
    last_times = np.zeros(len(elements))
    min_times = np.full(len(sets) * size, np.inf)
    signatures = np.zeros(len(sets) * size, np.uint64)

    n_arrivals = 0
    while len(elements):
        steps = np.arange(
            n_arrivals, n_arrivals + max(1, n_arrivals // 2), dtype=np.uint64
        )
        n_arrivals += len(steps)
        bits = mix64(elements + steps[:, None] * np.uint64(GOLDEN_GAMMA))
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        slots = set_idx * size + ((bits.view(np.int64) & 0xFFFFFF) * size >> 24)

        np.minimum.at(min_times, slots.ravel(), times.ravel())
        step_idx, element_idx = np.nonzero(times == min_times[slots])
        signatures[slots[step_idx, element_idx]] = elements[element_idx]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[set_idx]
        )
        elements = elements[active]
        rates = rates[active]
        set_idx = set_idx[active]
        last_times = times[-1, active]
    return signatures.reshape(-1, size)


def _compute_similarity_bounds(
    left: list[WeightedSet], right: list[WeightedSet]
) -> np.ndarray:
    """Return an upper bound on the similarity of each pair of sets from `left` and `right`.

    If fractions a and b of their weights are on common elements, the bound is 1 / (1/a + 1/b - 1),
    which is exact for equal weights. Both fractions are matrix products, computed in column chunks.
    """
    sides = [[np.concatenate(part) for part in zip(*sets)] for sets in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    if left is right:
        elements, doc_counts = np.unique(sides[0][0], return_counts=True)
        common = elements[doc_counts > 1]

    sparse_matrices = []
    for sets, (elements, weights) in zip((left, right), sides):
        rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles, _ in sets])
        fractions = weights / np.bincount(rows, weights)[rows]
        matched = np.flatnonzero(np.isin(elements, common))
        sparse_matrices.append(
            (
                len(sets),
                rows[matched],
                np.searchsorted(common, elements[matched]),
                fractions[matched],
            )
        )

    left_overlap, right_overlap = np.full((2, len(left), len(right)), 1e-12, np.float32)
    for start in range(0, len(common), COLUMNS_PER_PRODUCT):
        width = min(COLUMNS_PER_PRODUCT, len(common) - start)
        matrices = []
        for height, rows, columns, fractions in sparse_matrices:
            in_chunk = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = fractions[
                in_chunk
            ]
        left_overlap += matrices[0] @ np.sign(matrices[1]).T
        right_overlap += np.sign(matrices[0]) @ matrices[1].T
    # Add a safety margin well above float32 rounding error.
    return 1 / (1 / left_overlap + 1 / right_overlap - 1) + 1e-3


def _find_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the edges of a spanning forest over the tile's groups that have similar members."""
    sets = [
        build_weighted_set(shingles.values.to_numpy()) for shingles in tile["shingles"]
    ]
    blocks = tile["block"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    left = np.flatnonzero(blocks == tile["left_block"][0].as_py())
    right = np.flatnonzero(blocks == tile["right_block"][0].as_py())

    links = []
    if len(left) and len(right) and groups.min() < groups.max():
        left_sets = [sets[row] for row in left]
        right_sets = left_sets if left[0] == right[0] else [sets[row] for row in right]
        for row, is_candidate in zip(
            left, _compute_similarity_bounds(left_sets, right_sets) >= threshold
        ):
            for candidate in right[is_candidate & (groups[right] != groups[row])]:
                if groups[candidate] == groups[row]:
                    continue
                if (
                    probability_jaccard(sets[row], sets[candidate])
                    >= threshold - TOLERANCE
                ):
                    links.append((groups[row], groups[candidate]))
                    groups[groups == groups[candidate]] = groups[row]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` in `links` (node, other) to `root`, its component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected components in MapReduce
    and beyond", 2014), so even long chains converge in a few rounds and the edge count never grows.
    """
    endpoints = greatest("node", "other").alias("node"), F.least("node", "other").alias(
        "root"
    )
    edges = links.filter(col("node") != col("other")).select(*endpoints).checkpoint()
    n_tasks = max(
        estimate_task_count(edges.count()),
        links.sparkSession.sparkContext.defaultParallelism,
    )
    edges = edges.repartition(n_tasks).checkpoint()
    node = col("node")
    root = col("root")
    least = col("least")
    while True:
        symmetric = edges.unionByName(
            edges.select(root.alias("node"), node.alias("root"))
        )
        nodes = symmetric.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("n")
        )
        nodes = nodes.filter(least < node).coalesce(n_tasks).checkpoint()
        # Converged when every component is a star: any node with a smaller neighbour has degree 1.
        if nodes.filter(col("n") > 1).count() == 0:
            return edges

        # Large star: connect each node's larger neighbours to its smallest neighbour.
        edges = (
            edges.join(nodes.withColumnRenamed("node", "root"), "root", "left")
            .select("node", coalesce(least, root).alias("root"))
            .coalesce(n_tasks)
            .checkpoint()
        )
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
        edges = (
            edges.join(min_neighbours, "node")
            .select(
                when(root == least, node).otherwise(root).alias("node"),
                least.alias("root"),
            )
            .distinct()
            .coalesce(n_tasks)
            .checkpoint()
        )


def _build_neighbourhoods(distinct_texts: DataFrame, n_tasks: int) -> DataFrame:
    """Merge shared LSH buckets by `leader`, so that every candidate pair has a leader in common.

    A document's centrality is the total size of its buckets, and a bucket's leader is its most
    central member. Nearly all buckets of a cluster have the same leader, regardless of band.
    """
    members = distinct_texts.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    shared_buckets = shared_buckets.coalesce(n_tasks).checkpoint()
    members = (
        join_around_hot_keys(
            members, shared_buckets, ["bucket"], "inner", counted_in="count"
        )
        .coalesce(n_tasks)
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sum("count").alias("centrality"), collect_list("bucket").alias("buckets")
        )
        .select(
            "doc_id", "n_shingles", "centrality", explode("buckets").alias("bucket")
        )
        .coalesce(n_tasks)
        .checkpoint()
    )
    rank_key = struct("centrality", col("doc_id").alias("leader"))
    leaders = (
        members.groupBy("bucket")
        .agg(F.max(rank_key).alias("standing"), count("*").alias("count"))
        .coalesce(n_tasks)
        .checkpoint()
    )
    return (
        join_around_hot_keys(members, leaders, ["bucket"], "inner", counted_in="count")
        .coalesce(n_tasks)
        .select("doc_id", "n_shingles", "standing.leader", "standing.centrality")
        .distinct()
        .coalesce(n_tasks)
        .checkpoint()
    )


def _assign_leader_groups(
    neighbourhoods: DataFrame, bags: DataFrame, threshold: float, n_tasks: int
) -> DataFrame:
    """Set each document's `group` to its most central leader if similar, else to its own doc_id."""

    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            [build_weighted_set(bag.values.to_numpy()) for bag in pair]
            for pair in zip(left, right)
        )
        return pa.array([probability_jaccard(*pair) for pair in pairs], pa.float64())

    is_similar = (
        compute_similarity("shingles", "leader_shingles") >= threshold - TOLERANCE
    )
    group = when(is_similar, col("leader")).otherwise(col("doc_id"))
    # A leader's centrality is an upper bound on its follower count.
    salt = pmod(xxhash64("doc_id"), ceil(col("best.centrality") / FOLLOWERS_PER_COPY))
    followers = (
        neighbourhoods.groupBy("doc_id")
        .agg(F.max(struct("centrality", "leader")).alias("best"))
        .select("doc_id", "best.leader", salt.alias("copy_no"))
        .coalesce(n_tasks)
        .checkpoint()
    )
    salted_keys = followers.select("leader", "copy_no").distinct().coalesce(n_tasks)
    leader_bags = salted_keys.join(
        bags.toDF("leader", "leader_shingles"), "leader"
    ).coalesce(n_tasks)
    return (
        followers.join(bags, "doc_id")
        .coalesce(n_tasks)
        .join(leader_bags, salted_keys.columns)
        .coalesce(n_tasks)
        .select("doc_id", group.alias("group"))
        .checkpoint()
    )


def _filter_candidate_members(
    members: DataFrame,
    bags: DataFrame,
    threshold: float,
    block_shingles: int,
    n_tasks: int,
) -> DataFrame:
    """Return the neighbourhood members that could still link to another group, with their `load`.

    Similarity is bounded by the fraction of either document's weight on common shingles. For
    neighbourhoods larger than one block, it is cheaper to prune documents with too little weight on
    shingles shared with other groups than to compare them.
    """
    members = members.withColumn("load", greatest("n_shingles", lit(MIN_SHINGLES)))
    members = members.coalesce(n_tasks).checkpoint()
    spans_groups = (F.min("group") < F.max("group")).alias("is_mixed")
    is_oversized = (F.sum("load") > block_shingles).alias("is_crowded")
    multi_group = (
        members.groupBy("leader")
        .agg(spans_groups, is_oversized, count("*").alias("count"))
        .filter(col("is_mixed"))
        .coalesce(n_tasks)
        .checkpoint()
    )
    members = join_around_hot_keys(
        members, multi_group, ["leader"], "inner", counted_in="count"
    )
    members = members.drop("count").coalesce(n_tasks).checkpoint()
    oversized_members = members.filter(col("is_crowded"))
    if not (n_rows := oversized_members.count()):
        return members

    doc_groups = (
        oversized_members.select("doc_id", "group").distinct().coalesce(n_tasks)
    )
    weights = (
        bags.join(
            broadcast(doc_groups) if n_rows <= MAX_BROADCAST_ROWS else doc_groups,
            "doc_id",
        )
        .select("doc_id", "group", explode("shingles").alias("shingle"))
        .groupBy("doc_id", "group", "shingle")
        .agg((1 + log(count("*"))).alias("weight"))
        .coalesce(n_tasks)
    )
    shared_shingles = (
        weights.groupBy("shingle").agg(spans_groups).filter(col("is_mixed"))
    )
    shared_shingles = shared_shingles.coalesce(n_tasks).checkpoint()
    shared_fraction = F.sum(when(col("is_mixed"), col("weight"))) / F.sum("weight")
    candidate_ids = (
        weights.join(shared_shingles, "shingle", "left")
        .coalesce(n_tasks)
        .groupBy("doc_id")
        .agg(shared_fraction.alias("share"))
        .filter(col("share") >= threshold - 2 * TOLERANCE)
    )
    candidates = oversized_members.join(candidate_ids, "doc_id", "left_semi").coalesce(
        n_tasks
    )
    return members.filter(~col("is_crowded")).unionByName(candidates).checkpoint()


def _link_groups(
    members: DataFrame,
    bags: DataFrame,
    threshold: float,
    block_shingles: int,
    n_tasks: int,
) -> DataFrame:
    """Find links between the groups of each neighbourhood by comparing their members in tiles.

    Blocks of a neighbourhood's largest group (`settled_group`) are compared with the blocks of the
    remaining members, but not with each other.
    """
    largest_load = col("largest.load")
    layouts = (
        members.groupBy("leader", "group")
        .agg(F.sum("load").alias("load"), count("*").alias("count"))
        .groupBy("leader")
        .agg(
            F.max(struct("load", "group")).alias("largest"),
            F.sum("load").alias("load"),
            F.sum("count").alias("count"),
        )
        .select(
            "leader",
            "count",
            col("largest.group").alias("settled_group"),
            ceil(largest_load / block_shingles).alias("n_settled"),
            ceil((col("load") - largest_load) / block_shingles).alias("n_loose"),
        )
        .filter(col("n_loose") > 0)
        .coalesce(n_tasks)
        .checkpoint()
    )

    in_largest_group = col("group") == col("settled_group")
    n_remaining = col("n_loose")
    n_largest = col("n_settled")
    id_hash = xxhash64("doc_id")
    block = when(in_largest_group, n_remaining + pmod(id_hash, n_largest)).otherwise(
        pmod(id_hash, n_remaining)
    )
    n_partners = when(in_largest_group, n_remaining).otherwise(n_remaining + n_largest)
    return (
        join_around_hot_keys(members, layouts, ["leader"], "inner", counted_in="count")
        .coalesce(n_tasks)
        .select(
            "doc_id",
            "group",
            "leader",
            block.alias("block"),
            n_partners.alias("n_partners"),
        )
        .join(bags, "doc_id")
        .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
        .withColumn("left_block", F.least("block", "partner"))
        .withColumn("right_block", greatest("block", "partner"))
        .groupBy("leader", "left_block", "right_block")
        .applyInArrow(
            lambda tile: _find_links_in_tile(tile, threshold),
            "node bigint, other bigint",
        )
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 26,
    band_slots: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per doc_id, with the smallest doc_id in its cluster as `class_id`.

    Clusters are the connected components of the similarity graph. Every link is verified exactly.
    With the default bands, the false negative rate is 1 in 30,000 at the threshold and negligible
    at a similarity of 0.9. Words are split on whitespace and lowercased.

    A text with fewer than `shingle_words` words is a single shingle. Null, empty and blank texts
    form one cluster. Rows with a null doc_id are excluded. Rows that share a doc_id are treated as
    one document, represented by the text with the smallest MD5 `digest`. Long texts are not
    truncated, and other columns are ignored regardless of their names.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents.sparkSession.conf.set(*ARROW_BATCH_SIZE_SETTING)
    documents = documents.select(col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    documents = documents.withColumn("digest", unhex(md5(coalesce("text", lit("")))))

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_seeds = mix64(np.arange(1, bands * band_slots + 1, dtype=np.uint64))
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                bags = _build_shingle_bags(batch["text"][rows], shingle_words)
                signatures = prob_min_hash(
                    [build_weighted_set(bag) for bag in bags], len(slot_seeds)
                )
                keys = (
                    mix64(signatures ^ slot_seeds).reshape(-1, band_slots).sum(axis=1)
                )
                offsets = np.arange(len(bags) + 1) * bands
                yield (
                    batch[rows]
                    .drop_columns("text")
                    .append_column("n_shingles", pa.array(map(len, bags), pa.int64()))
                    .append_column(
                        "buckets",
                        pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
                    )
                )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                bags = _build_shingle_bags(batch["text"][rows], shingle_words)
                shingles = pa.array(
                    [bag.view(np.int64) for bag in bags], pa.list_(pa.int64())
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "shingles": shingles}
                )

    sketches = (
        documents.mapInArrow(compute_sketches, BUCKET_KEYS_SCHEMA)
        .groupBy("doc_id")
        .agg(F.min(struct("digest", "n_shingles", "buckets")).alias("text"))
        .select("doc_id", "text.*")
        .checkpoint()
    )
    total_load = (
        sketches.agg(F.sum(greatest("n_shingles", lit(MIN_SHINGLES)))).first()[0] or 1
    )
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(total_load / (SHINGLES_PER_TASK * n_cores))
    sketches = sketches.coalesce(n_tasks)
    representative = F.min(struct("doc_id", "n_shingles", "buckets")).alias("first")
    distinct_texts = (
        sketches.groupBy("digest")
        .agg(representative, count("*").alias("copies"))
        .select("digest", "copies", "first.*")
        .coalesce(n_tasks)
        .checkpoint()
    )
    neighbourhoods = _build_neighbourhoods(distinct_texts, n_tasks)

    # Recompute shingles for verification only for documents that share a bucket.
    representatives = distinct_texts.select("doc_id", "digest")
    candidates = representatives.join(neighbourhoods, "doc_id", "left_semi").coalesce(
        n_tasks
    )
    if neighbourhoods.count() <= MAX_BROADCAST_ROWS:
        candidates = broadcast(candidates)
    else:
        # Use a Bloom filter to drop nearly all non-candidate texts before the shuffle.
        id_hash = xxhash64("doc_id")
        documents = documents.filter(
            KeyFilter(neighbourhoods.select(id_hash)).may_hold(id_hash)
        )
    bags = (
        documents.join(candidates, ["doc_id", "digest"], "left_semi")
        .select("doc_id", "text")
        .dropDuplicates(["doc_id"])
        .coalesce(n_tasks)
        .mapInArrow(compute_shingles, SHINGLE_BAGS_SCHEMA)
        .checkpoint()
    )

    groups = _assign_leader_groups(neighbourhoods, bags, threshold, n_tasks)
    members = neighbourhoods.join(groups, "doc_id")
    members = _filter_candidate_members(
        members, bags, threshold, block_shingles, n_tasks
    )
    links = _link_groups(members, bags, threshold, block_shingles, n_tasks)
    roots = connected_components(groups.toDF("node", "other").unionByName(links))

    nodes = distinct_texts.select(col("doc_id").alias("node"), "digest", "copies")
    clusters = nodes.join(roots, "node", "left").coalesce(n_tasks).checkpoint()
    digests = sketches.select("doc_id", "digest")
    assignments = join_around_hot_keys(
        digests, clusters, ["digest"], "inner", counted_in="copies"
    )
    return assignments.select(
        "doc_id", coalesce("root", "node").alias("class_id"), "digest"
    )


def _build_shingle_bags(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles, including repeats. Texts without words get a sentinel shingle."""
    shingles = Words(texts).shingles(width, keep_short=True)
    bags = map(shingles.of, range(len(texts)))
    return [bag if len(bag) else np.ones(1, np.uint64) for bag in bags]


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate `documents`, keeping the full row with the smallest doc_id in each cluster.

    See `find_near_duplicates` for `options` and edge cases. All rows with a null doc_id are kept.
    """
    clusters = find_near_duplicates(documents, **options)
    canonical_keys = clusters.filter(col("doc_id") == col("class_id")).select(
        "doc_id", "digest"
    )
    rows = documents.select(
        "doc_id",
        unhex(md5(coalesce("text", lit("")))).alias("digest"),
        struct("*").alias("row"),
    )
    # Duplicate rows are combined map-side, and the join reuses the same shuffle.
    deduplicated = rows.dropDuplicates(["doc_id", "digest"]).join(
        canonical_keys, ["doc_id", "digest"], "left_semi"
    )
    return deduplicated.select("row.*").union(documents.filter(isnull("doc_id")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, keyed by its smallest doc_id."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicates(documents).select("doc_id", "class_id")
