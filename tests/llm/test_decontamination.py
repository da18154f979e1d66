"""Compare containment search against a brute-force check of all document-item pairs."""

import random

import pytest

from statlake.llm import key_filter
from statlake.llm.decontamination import drop_contaminated, find_contamination
from statlake.operators.joins import join_around_hot_keys
from tests.llm.texts import generate_words, shingles, table
from tests.tables import to_multiset

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("threshold, filter_words", [(0.8, 1 << 20), (0.5, 100)])
def test_finds_exact_edited_and_split_items_of_varying_length(
    spark, monkeypatch, threshold, filter_words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", filter_words)
    rng = random.Random(0)
    items = [
        generate_words(rng, n)
        for n in (3, 5, 6, 9, 14, 20, 21, 36, 37, 60, 130, 700)
        for _ in range(2)
    ]
    items.append(["again"] * 60)

    bodies = [generate_words(rng, n) for n in (0, 4, 300)]
    for item in items * 6:
        edited_item = [word if rng.random() > 0.02 else "changed" for word in item]
        split_index = rng.randrange(len(item)) if rng.random() < 0.3 else 0
        filler = [generate_words(rng, rng.choice([0, 7, 500])) for _ in range(3)]
        bodies.append(
            filler[0]
            + edited_item[:split_index]
            + filler[1]
            + edited_item[split_index:]
            + filler[2]
        )
    bodies.append(
        generate_words(rng, 150_000) + items[8] + generate_words(rng, 50_000) + items[2]
    )

    expected = []
    for doc_id, body in enumerate(bodies):
        doc_shingles = {*shingles(body), *shingles(body, 3)}
        for item_id, item_shingles in enumerate(
            set(shingles(item) or [tuple(item)]) for item in items
        ):
            if (
                containment := len(doc_shingles & item_shingles) / len(item_shingles)
            ) >= threshold:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(doc_shingles & item_shingles),
                        len(item_shingles),
                        containment,
                    )
                )

    documents = table(spark, enumerate(map(" ".join, bodies)))
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    actual_df = find_contamination(documents, benchmark, threshold=threshold)
    assert sorted(actual_df.collect()) == expected
    assert 100 < len(expected) < len(bodies) and min(row[4] for row in expected) < 0.9


def test_ignores_case_and_punctuation_and_keeps_clean_edge_case_rows(spark):
    item = "Which of the following rivers flows north?"
    benchmark = spark.createDataFrame(
        [(1, item), (1, item), (2, None), (3, ""), (None, "yes")], ITEMS_SCHEMA
    )
    leaked_text = "Q: WHICH of the\nfollowing | rivers -- flows north."
    documents = table(
        spark,
        [
            (1, leaked_text),
            (None, leaked_text),
            (1, "yes"),
            (1, "yes"),
            (2, None),
            (3, ""),
        ],
    )
    actual_df = find_contamination(documents, benchmark).select("doc_id", "item_id")
    assert to_multiset(actual_df) == to_multiset([(1, 1), (None, 1)])
    assert drop_contaminated(documents, benchmark).collect() == documents.collect()[2:]

    assert drop_contaminated(documents, benchmark.limit(0)).count() == 6
    assert find_contamination(table(spark, []), benchmark).collect() == []


def test_finds_fragmented_items_with_hot_keys(spark, monkeypatch):
    monkeypatch.setitem(join_around_hot_keys.__kwdefaults__, "hot_key_rows", 3)
    rng, items, texts = random.Random(1), [], []
    for n_words, n_fragments in [(60, 3), (130, 6), (260, 12)] * 100:
        item = generate_words(rng, n_words)
        offsets = [n_words * i // n_fragments for i in range(n_fragments + 1)]
        items.append(" ".join(item))
        texts.append(
            (" x" * 1200 + " ").join(
                " ".join(item[a:b]) for a, b in zip(offsets, offsets[1:])
            )
        )
    rows = [*enumerate(texts), *[(0, texts[0])] * 5]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    actual_df = find_contamination(table(spark, rows), benchmark)
    assert to_multiset(actual_df.select("doc_id", "item_id")) == to_multiset(
        (doc_id, doc_id) for doc_id, _ in rows
    )
