"""Test the segment scan against a reference, and the model on held-out and synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from statlake.llm.toxicity import (
    PRIOR_COUNTS,
    PassageNullModel,
    drop_toxic,
    fit_toxicity_model,
    is_held_out,
    find_maximal_segments,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.texts import generate_words, table

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic toxic terms: two whole words, and a stem that takes any suffix.
SLURS, STEM = ["zonk", "wuzz"], "qyx"


def reference_maximal_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    segment = offset + a, offset + b - 1, sum(scores[a:b])
    return [
        *reference_maximal_segments(scores[:a], offset),
        segment,
        *reference_maximal_segments(scores[b:], offset + b),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def test_evidence_increases_with_passages_and_decreases_with_length():
    null_model = PassageNullModel(rate=0.01, decay=1.0)
    assert 0 == null_model.evidence(100, []) < null_model.evidence(100, [6.0])
    assert null_model.evidence(100, [6.0]) < null_model.evidence(100, [6.0, 6.0])
    assert null_model.evidence(100_000, [6.0]) < null_model.evidence(100, [6.0])
    evidence_values = [
        null_model.evidence(10_000, [score]) for score in np.arange(1, 12, 0.1)
    ]
    assert evidence_values == sorted(evidence_values)


def generate_toxic_text(rng: random.Random, n_words: int, n_slurs: int) -> str:
    words = generate_words(rng, n_words)
    for index in rng.sample(range(n_words), n_slurs):
        words[index] = rng.choice([*SLURS, STEM + words[index]])
    return " ".join(words)


@pytest.fixture(scope="module")
def family():
    """Return the benign words shared by a cluster of near-duplicate texts labelled toxic."""
    return generate_words(random.Random(9), 100)


@pytest.fixture(scope="module")
def model(spark, family):
    rng = random.Random(0)
    texts = [generate_toxic_text(rng, 100, 4 * (n % 8 == 0)) for n in range(400)]
    texts += [" ".join([*family, *SLURS, *generate_words(rng, 1)]) for _ in range(200)]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(600)]
    edge_case_labels = [(None, 1), (1, None), (8, 0), (8, 1), (600, 0), (7777, 1)]
    documents = table(
        spark, [*enumerate(texts), (600, None), (1, texts[1]), (None, "no id")]
    )
    return fit_toxicity_model(
        documents, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_model_generalizes_to_unseen_texts_and_words(spark, model, family):
    rng = random.Random(1)
    unseen_text = " ".join(
        STEM.upper() + word if i % 20 == 0 else word
        for i, word in enumerate(generate_words(rng, 80))
    )
    toxic = [unseen_text, *(generate_toxic_text(rng, 150, 4) for _ in range(30))]
    clean = [
        None,
        "",
        "!?",
        " ".join(family),
        *(generate_toxic_text(rng, 20 * n + 1, 0) for n in range(30)),
    ]
    scores = sorted(
        score_toxicity(table(spark, enumerate(toxic + clean)), model).collect()
    )
    assert [row.predicted for row in scores] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= row.score <= 1 for row in scores)


def test_log_odds_and_scores_match_python_reference(spark):
    rng = random.Random(7)
    # These synthetic terms are too short to have stems, so each is scored from its own counts.
    insults = ["zq", "xw"]
    texts = [
        generate_words(rng, 25) + rng.choices(insults, k=3 * (n % 6 == 0))
        for n in range(300)
    ]
    texts[1].append("zq")
    for words in texts:
        rng.shuffle(words)
    documents = table(spark, enumerate(map(" ".join, texts)))
    labels = spark.createDataFrame(
        [(n, int(n % 6 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents, labels)

    toxic_counts, clean_counts = Counter(), Counter()
    for doc_id, words in enumerate(texts):
        for word, term_frequency in Counter(words).items():
            (clean_counts if doc_id % 6 else toxic_counts)[word] += (
                2 - 1 / term_frequency
            )
    toxic_total = toxic_counts.total() + 1
    clean_total = clean_counts.total() + 1
    log_odds = {}
    for word in insults:
        evidence = toxic_counts[word] + PRIOR_COUNTS * toxic_total / (
            toxic_total + clean_total
        )
        toxic_rate = evidence / (toxic_counts[word] + clean_counts[word] + PRIOR_COUNTS)
        log_odds[word] = math.log(
            toxic_rate / (1 - toxic_rate) * clean_total / toxic_total
        )
    entries = model.lexicon.entries
    assert dict(zip(entries["form"], entries["log_odds"])) == pytest.approx(log_odds)

    for row in score_toxicity(documents, model).collect():
        words = texts[row.doc_id]
        scores = [
            (
                log_odds[word] / words[: i + 1].count(word)
                if word in insults
                else -model.lexicon.word_cost
            )
            for i, word in enumerate(words)
        ]
        evidence = model.chance.evidence(
            len(words), [score for *_, score in reference_maximal_segments(scores)]
        )
        margin = model.intercept + model.slope * math.log1p(evidence)
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    first = "Zonk bebebe, wuzz zonk"
    second = "wuzz! Wuzz dadada zonk"
    text = " ".join(
        [
            *generate_words(rng, 100_000),
            first,
            *generate_words(rng, 100_000),
            second,
            "😀",
        ]
    )
    (row,) = score_toxicity(table(spark, [(1, text)]), model).collect()
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_drop_toxic_preserves_clean_rows(spark, model):
    documents = table(
        spark, [(1, "zonk wuzz zonk wuzz"), (1, "fine"), (1, "fine"), (None, None)]
    )
    assert drop_toxic(documents, model).collect() == documents.collect()[1:]
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, labels):
    documents = table(spark, [(1, "zonk wuzz"), (2, None)])
    model = fit_toxicity_model(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.predicted for row in score_toxicity(documents, model).collect()] == [
        0,
        0,
    ]


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, data_dir)
        .filter(col("held_out"))
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    toxic = col("toxic")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = when(is_held_out(col("doc_id")), 1 - toxic).otherwise(toxic)
    labels = spark.read.parquet(str(data_dir / "labels.parquet"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_scores, flipped_label_scores = (
        [row.score for row in sorted(toxicity_scores(spark, str(path)).collect())]
        for path in (data_dir, tmp_path)
    )
    assert (
        flipped_label_scores == pytest.approx(baseline_scores)
        and len(set(baseline_scores)) > 10
    )
