"""Compare near-duplicate clusters against a brute-force all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from statlake.llm import near_duplicates as module
from statlake.llm.near_duplicates import (
    connected_components,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_classes,
    prob_min_hash,
    probability_jaccard,
)
from statlake.llm.words import mix64
from statlake.sources.folders import ensure_checkpoint_dir
from tests.llm.texts import generate_words, shingles, table


def reference_probability_jaccard(x: dict, y: dict) -> float:
    weight_pair_counts = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(
            n * max(a / x_weight, b / y_weight)
            for (a, b), n in weight_pair_counts.items()
        )
        for (x_weight, y_weight), count in weight_pair_counts.items()
        if x_weight and y_weight
    )


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingle_weights = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        counts = Counter(shingles(words) or [tuple(words)])
        shingle_weights[doc_id] = {
            hash(key): 1 + math.log(count) for key, count in counts.items()
        }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for (a, x), (b, y) in combinations(shingle_weights.items(), 2):
        if cluster_ids[a] != cluster_ids[b] and not x.keys().isdisjoint(y):
            if reference_probability_jaccard(x, y) >= 0.8 - 1e-9:
                min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
                cluster_ids = {
                    key: min_id if cluster_id == max_id else cluster_id
                    for key, cluster_id in cluster_ids.items()
                }
    return cluster_ids


def generate_weighted_pair(seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(seed)
    elements = np.sort(mix64(np.arange(60, dtype=np.uint64) + np.uint64(1000 * seed)))
    return [
        (elements[indices], rng.uniform(1, 9, 50))
        for indices in (slice(0, 50), slice(10, 60))
    ]


@pytest.mark.parametrize("seed", range(4))
def test_signatures_approximate_probability_jaccard(seed):
    pair = generate_weighted_pair(seed)
    expected = reference_probability_jaccard(
        *(dict(zip(*weighted_set)) for weighted_set in pair)
    )
    assert probability_jaccard(*pair) == pytest.approx(expected)
    first, second = prob_min_hash(pair, 8192)
    assert np.mean(first == second) == pytest.approx(expected, abs=0.025)


def test_signature_is_independent_of_other_sets_in_batch():
    first, second = generate_weighted_pair(1)
    singleton = first[0][:1], first[1][:1]
    assert (
        prob_min_hash([singleton, second, first], 130)[2]
        == prob_min_hash([first], 130)[0]
    ).all()


@pytest.mark.parametrize(
    "block_shingles, max_broadcast", [(250_000, 100_000), (1_500, -1)]
)
def test_clusters_match_brute_force_for_variants_chains_and_boilerplate(
    spark, small_batches, monkeypatch, block_shingles, max_broadcast
):
    monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(5)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            generate_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    base = generate_words(rng, 150)
    boilerplate = generate_words(rng, 80)
    line = generate_words(rng, 8)
    chain = [generate_words(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2))
    bodies = [
        *chain,
        *[base] * 30,
        *(replace_random_words(base, rng.randrange(1, 8)) for _ in range(80)),
        *(boilerplate + generate_words(rng, rng.randrange(5, 40)) for _ in range(60)),
        *(line * 50 + generate_words(rng, 60) for _ in range(4)),
        *(generate_words(rng, 100) for _ in range(20)),
    ]
    rng.shuffle(bodies)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(bodies)}

    actual_df = find_near_duplicates(
        table(spark, texts.items()), block_shingles=block_shingles
    )
    expected = brute_force_clusters(texts)
    assert sorted(actual_df.select("doc_id", "class_id").collect()) == sorted(
        expected.items()
    )
    assert 60 < len(set(expected.values())) < 160


def test_clusters_match_brute_force_on_generated_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert dict(
        near_duplicate_classes(spark, data_dir).collect()
    ) == brute_force_clusters(texts)


def test_connected_components_on_path_and_star_graphs(spark):
    ensure_checkpoint_dir(spark)
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 540)),
        (7, 7),
        (800, 800),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges * 2, "node bigint, other bigint")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 540), 999]
    ]
    assert sorted(roots_df.collect()) == expected


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    long_text = " ".join(generate_words(random.Random(2), 200_000))
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "Two words"), (4, "Two words"), (5, "two  WORDS"), (6, "other words")],
        *[(7, long_text), (8, long_text + " more")],
        *[(9, "one id"), (9, "two texts"), (None, "no id"), (None, "no id")],
    ]
    documents = table(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        4: 1,
        6: 1,
        7: 1,
        9: 1,
        None: 2,
    }


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_small_input_uses_few_tasks_despite_many_shuffle_partitions(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(6)
    base = generate_words(rng, 100)
    texts = {n: " ".join(base + generate_words(rng, 3 * n)) for n in range(12)}
    documents = table(session, texts.items())
    original_checkpoint = type(documents).checkpoint
    partition_counts = []

    def record_partition_count(df):
        checkpointed_df = original_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(type(documents), "checkpoint", record_partition_count)
    actual_df = find_near_duplicates(documents).select("doc_id", "class_id")
    assert dict(actual_df.collect()) == brute_force_clusters(texts)
    # Only the sketch and tile checkpoints use the session's full shuffle partition count.
    assert sum(count > 2 * cores for count in partition_counts) <= 2
