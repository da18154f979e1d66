"""Test language identification against a pure Python reference model and held-out labels."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from statlake.llm.languages import (
    _sample_by_language,
    fit_language_model,
    identify_languages,
    keep_languages,
    language_predictions,
)
from tests.llm.texts import table

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "ptkaiu", "bb": "bdgaeo", "cc": "mnsäiж"}


def generate_sentence(rng, lang, n_words):
    words = (
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(1, 7)))
        for _ in range(n_words)
    )
    return ", ".join(words).capitalize() + "."


def extract_char_ngrams(word, order):
    if order < 2:
        return list(word) if order else [word]
    return [
        f" {word} "[start : start + order] for start in range(len(word) + 3 - order)
    ]


def extract_words(text):
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def reference_predict_language(training, text):
    """Return the most likely language of the text and its probability."""
    counts = defaultdict(lambda: defaultdict(Counter))
    for doc_text, lang in {(doc_text, lang) for _, doc_text, lang in training if lang}:
        for word in extract_words(doc_text):
            for order in range(6):
                counts[order][lang].update(extract_char_ngrams(word, order))
    scores = dict.fromkeys(sorted(counts[0]), 0.0)
    for word in extract_words(text):
        for order in (0, 5, 4, 3, 2, 1):
            counts_by_lang = counts[order]
            known_ngrams = [
                ngram
                for ngram in extract_char_ngrams(word, order)
                if any(ngram in c for c in counts_by_lang.values())
            ]
            min_prob = 0.5 / max(c.total() for c in counts_by_lang.values())
            for lang in scores:
                probs = [
                    counts_by_lang[lang][ngram] / counts_by_lang[lang].total()
                    or min_prob
                    for ngram in known_ngrams
                ]
                scores[lang] += sum(map(math.log, probs)) / max(len(known_ngrams), 1)
            if known_ngrams:
                break
    best_lang = max(scores, key=lambda lang: round(scores[lang], 9))
    probability = 1 / sum(
        math.exp(score - scores[best_lang]) for score in scores.values()
    )
    return (best_lang, probability) if extract_words(text) else ("und", 0.0)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(3)
    langs = ["aa"] * 12 + ["bb"] * 6 + ["cc"] * 3
    rows = [
        (doc_id, generate_sentence(rng, lang, 12), lang)
        for doc_id, lang in enumerate(langs)
    ]
    return [*rows, rows[0], (90, None, "dd"), (91, "12 34", "ee"), (92, "zzz", None)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(table(spark, training, LABELLED_DOCS_SCHEMA))


def test_predictions_match_python_reference(spark, training, model, small_batches):
    rng = random.Random(4)
    texts = [
        generate_sentence(rng, lang, n)
        for lang in ALPHABETS
        for n in (1, 1, 1, 1, 2, 3, 9)
    ]
    texts += [
        None,
        "",
        " 42! ",
        "xyz",
        "xtx",
        "A",
        "kipa",
        "kipa",
        "PTK bdg",
        training[3][1],
    ]
    predictions = (
        identify_languages(table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ["aa", "bb", "cc"]
    for text, row in zip(texts, predictions, strict=True):
        lang, probability = reference_predict_language(training, text)
        assert (text, row.lang_pred, row.score) == (
            text,
            lang,
            pytest.approx(probability),
        )


def test_known_word_takes_precedence_over_char_ngrams(spark):
    training = [(1, "abab baba aabb bbaa", "aa"), (2, "abba xyz xxy yyx", "bb")]
    model = fit_language_model(table(spark, training, LABELLED_DOCS_SCHEMA))
    actual_df = identify_languages(table(spark, [(1, "abba"), (2, "ababab")]), model)
    assert [row.lang_pred for row in actual_df.orderBy("doc_id").collect()] == [
        "bb",
        "aa",
    ]


def test_scores_long_text_without_truncation(model):
    rng = random.Random(5)
    prefix = generate_sentence(rng, "aa", 60_000)
    suffix = generate_sentence(rng, "bb", 200_000)
    scores = model.scores(pa.array([prefix, suffix, f"{prefix} {suffix}"]))
    assert scores[2] == pytest.approx(scores[0] + scores[1])
    assert scores.argmax(axis=1).tolist() == [0, 1, 1]


def test_sample_is_bounded_and_covers_every_language(spark):
    rng = random.Random(6)
    rows = [(i, generate_sentence(rng, "aa", 20), "aa") for i in range(300)]
    rows += [(300 + i, generate_sentence(rng, "bb", 2000), "bb") for i in range(5)]
    languages, sample_df = _sample_by_language(
        table(spark, rows, LABELLED_DOCS_SCHEMA), 4000
    )
    sizes_df = sample_df.groupBy("language").agg(
        F.sum(octet_length("text")), count("*")
    )
    (_, common_lang_bytes, _), (_, _, n_long_texts) = sorted(sizes_df.collect())
    assert (
        languages == ["aa", "bb"]
        and 2000 <= common_lang_bytes < 2200
        and n_long_texts == 1
    )


def test_language_filter_preserves_matching_rows(spark, model):
    rng = random.Random(7)
    matching_row = (1, generate_sentence(rng, "cc", 9))
    documents = table(
        spark,
        [
            matching_row,
            matching_row,
            (None, matching_row[1]),
            (2, generate_sentence(rng, "aa", 9)),
        ],
    )
    filtered_df = keep_languages(documents, model, ["cc"])
    assert filtered_df.columns == documents.columns and filtered_df.count() == 3


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, []), model).count() == 0
    untrained = fit_language_model(table(spark, [], LABELLED_DOCS_SCHEMA))
    assert identify_languages(table(spark, [(1, "kipa")]), untrained).collect() == [
        (1, "und", 0)
    ]


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = spark.read.parquet(str(data_dir / "documents.parquet")).select(
        "doc_id", "lang"
    )
    rows = language_predictions(spark, str(data_dir)).join(labels, "doc_id").collect()
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels.count() and all(0 <= row.score <= 1 for row in rows)
    assert sum(held_out_correct) >= 0.97 * len(held_out_correct) > 100
