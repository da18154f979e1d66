"""Test that skew handling preserves results for frequent duplicates, clusters and passages."""

import random
from functools import partial

import pytest

from statlake.llm import near_duplicates, repeated_passages, web_archives
from statlake.operators.joins import join_around_hot_keys
from tests.llm.texts import generate_words, table
from tests.tables import to_multiset


@pytest.fixture(autouse=True)
def keys_are_hot_from_ten_rows(monkeypatch):
    skew_join = partial(join_around_hot_keys, hot_key_rows=10)
    for module in (near_duplicates, repeated_passages, web_archives):
        monkeypatch.setattr(module, "join_around_hot_keys", skew_join)


def test_assigns_class_ids_to_large_and_small_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FOLLOWERS_PER_COPY", 100)
    rng = random.Random(3)
    duplicate_base, variant_base, pair_base, boilerplate = (
        generate_words(rng, 100) for _ in range(4)
    )
    clusters = [
        [duplicate_base] * 30,
        [variant_base + generate_words(rng, 2) for _ in range(30)],
        [pair_base, pair_base + generate_words(rng, 1)],
        *([boilerplate + generate_words(rng, 20)] for _ in range(30)),
    ]
    texts, expected = [], []
    for cluster in clusters:
        expected += [len(texts)] * len(cluster)
        texts += map(" ".join, cluster)

    actual_df = near_duplicates.find_near_duplicates(
        table(spark, list(enumerate(texts)))
    )
    assert to_multiset(actual_df.select("doc_id", "class_id")) == to_multiset(
        enumerate(expected)
    )


def test_finds_all_occurrences_of_common_and_rare_passages(spark):
    rng = random.Random(4)
    passages = [generate_words(rng, 60)] * 30 + [generate_words(rng, 70)] * 2
    rows = [
        (n, " ".join([f"start{n}", *words, f"end{n}"]))
        for n, words in enumerate(passages)
    ]
    actual_df = repeated_passages.find_repeated_passages(table(spark, rows)).drop(
        "text_hash"
    )
    expected = [
        (n, 1, 1 + len(words), n in (0, 30)) for n, words in enumerate(passages)
    ]
    assert to_multiset(actual_df) == to_multiset(expected)


def test_revisits_refer_to_first_page_for_common_and_rare_payloads(
    spark, output, monkeypatch
):
    monkeypatch.setattr(web_archives, "MAX_BROADCAST_ROWS", -1)
    # The pages are synthetic.
    payloads = ["<p>Not found</p>"] * 30 + ["<p>Twice</p>"] * 2 + ["<p>Once</p>"]
    rows = [(n, f"https://pages.invalid/{n}", html) for n, html in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    web_archives.write_archive(pages, output)

    first_occurrences = enumerate(map(payloads.index, payloads))
    expected = [
        (n, None if n == first_id else first_id) for n, first_id in first_occurrences
    ]
    records = web_archives.read_archive(spark, output)
    assert to_multiset(records.select("page_id", "refers_to")) == to_multiset(expected)
