"""Compare repeated passage detection against a brute-force index of all sliding windows."""

import random
from collections import defaultdict

import pytest

from statlake.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
    repeated_passages,
)
from tests.llm.texts import generate_words, shingles, table


def brute_force_repeated_passages(
    texts: dict[int, str], min_words: int
) -> list[tuple[int, int, int, bool]]:
    windows_by_doc = {
        key: shingles((text or "").lower().split(), min_words)
        for key, text in texts.items()
    }
    doc_ids_by_window = defaultdict(set)
    for doc_id, doc_windows in windows_by_doc.items():
        for window in doc_windows:
            doc_ids_by_window[window].add(doc_id)

    passages = defaultdict(list)
    for doc_id, doc_windows in windows_by_doc.items():
        for start, window in enumerate(doc_windows):
            if len(doc_ids_by_window[window]) > 1:
                spans = passages[doc_id, doc_id == min(doc_ids_by_window[window])]
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = start + min_words
                else:
                    spans.append([start, start + min_words])
    return sorted(
        (key[0], *span, key[1]) for key, spans in passages.items() for span in spans
    )


def generate_overlapping_texts(rng: random.Random) -> dict[int, str]:
    """Build texts from source excerpts. Two repetitive sources force tied and repeated anchors."""
    sources = [
        generate_words(rng, 120),
        generate_words(rng, 40),
        rng.choices("ab", [9, 1], k=200),
        ["x", "y"] * 40,
    ]
    texts = {}
    for doc_id in range(60):
        words = []
        for source in rng.choices(sources, k=rng.randrange(4)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.randrange(10, 60)] + generate_words(
                rng, rng.randrange(3)
            )
        texts[doc_id] = " ".join(words)
    return texts


@pytest.mark.parametrize("min_words", [9, 20])
def test_passages_match_brute_force_across_batches_and_partitions(
    spark, small_batches, min_words
):
    texts = generate_overlapping_texts(random.Random(min_words))
    actual_df = find_repeated_passages(table(spark, texts.items()), min_words=min_words)
    expected = brute_force_repeated_passages(texts, min_words)
    assert (
        sorted(actual_df.drop("text_hash").collect()) == expected and len(expected) > 30
    )


def test_passages_match_brute_force_within_one_batch(spark):
    texts = generate_overlapping_texts(random.Random(0))
    actual_df = find_repeated_passages(table(spark, texts.items()), min_words=24)
    assert sorted(
        actual_df.drop("text_hash").collect()
    ) == brute_force_repeated_passages(texts, 24)


def test_passages_match_brute_force_on_generated_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        repeated_passages(spark, data_dir).collect()
    ) == brute_force_repeated_passages(texts, 50)


def test_removes_only_later_duplicates_of_at_least_fifty_words(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, unshared_text, long_text = (
        " ".join(generate_words(rng, n)) for n in (50, 49, 60, 300_000)
    )
    cases = [
        (1, f"{at_threshold} one {below_threshold}", ...),
        (
            2,
            f"Début 😀\n{at_threshold.upper()}\ntwo {below_threshold} end",
            f"Début 😀\ntwo {below_threshold} end",
        ),
        (2, "same id, other text", ...),
        *[(3, f"{unshared_text} {unshared_text}", ...)] * 2,
        *[(4, long_text, ...), (5, long_text, ""), (5, long_text, "")],
        *[(None, at_threshold, ...), (6, None, ...), (7, "", ...)],
    ]
    documents = table(spark, [case[:2] for case in cases])
    expected_df = table(
        spark, [(doc_id, old if new is ... else new) for doc_id, old, new in cases]
    )
    cleaned_df = remove_repeated_passages(documents)
    assert cleaned_df.columns == documents.columns
    assert sorted(cleaned_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert find_repeated_passages(table(spark, [])).collect() == []
