"""Word-based language identification with character n-gram backoff.

A word seen in training is scored by its log frequency in each language. An out-of-vocabulary word
is padded with a space on both sides and scored by the mean over its longest known character
n-grams, backing off to shorter ones down to unigrams (Jauhiainen et al., 2016). A text's score for
each language is the sum of its word scores.

The model is fitted on a size-bounded sample and shipped to the executors, so scoring needs no
shuffle.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from statlake.llm.toxicity import is_held_out
from statlake.llm.words import (
    ARROW_BATCH_SIZE_SETTING,
    CharacterBuffer,
    concat_ranges,
    iter_text_chunks,
)

UNDETERMINED = "und"

# Feature order 0 denotes whole words; order n denotes character n-grams.
WORDS = 0

# Sanity check: more distinct labels than there are written languages indicates a bad label column.
MAX_LANGUAGES = 10_000


def _in_word(char: str) -> bool:
    """Return whether `char` is a letter or a combining mark (used for vowels in many scripts)."""
    return unicodedata.category(char)[0] in "LM"


def _extract_features(
    characters: CharacterBuffer, word_idx: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes of the given order and each source word's position in `word_idx`."""
    word_starts = characters.firsts[word_idx]
    word_ends = characters.stops[word_idx]
    if order == WORDS:
        return characters.hashes(word_starts, word_ends), np.arange(len(word_idx))
    # Don't pad unigrams: a lone space would match every word, regardless of script.
    padding = min(order - 1, 1)
    counts = np.maximum(word_ends - word_starts + 2 * padding - order + 1, 0)
    starts = concat_ranges(word_starts - padding, counts)
    return characters.hashes(starts, starts + order), np.repeat(
        np.arange(len(word_idx)), counts
    )


class FeatureFrequencies:
    """A sparse table of per-language log frequencies for features of one order.

    A feature unseen in a language is smoothed to the frequency of half an occurrence in the largest
    language. Log frequencies are stored as gains over that floor, so unseen features need no entry.
    """

    def __init__(self, counts: pa.Table) -> None:
        counts = counts.sort_by([("key", "ascending"), ("language", "ascending")])
        self._languages = counts["language"].to_numpy()
        occurrences = counts["count"].to_numpy()
        totals = np.bincount(self._languages, occurrences)
        floor = math.log(0.5 / totals.max(initial=1))
        self._gains = np.log(occurrences / totals[self._languages]) - floor
        self._keys, starts = np.unique(counts["key"].to_numpy(), return_index=True)
        self._bounds = np.append(starts, len(occurrences))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of known features in `hashes` and their indices in the table."""
        keys = hashes.view(np.int64)
        table_idx = np.searchsorted(self._keys, keys)
        in_bounds = np.flatnonzero(table_idx < len(self._keys))
        matched = in_bounds[self._keys[table_idx[in_bounds]] == keys[in_bounds]]
        return matched, table_idx[matched]

    def add_gains(
        self,
        scores: np.ndarray,
        text_idx: np.ndarray,
        feature_idx: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each feature's weighted gains to its text's row of `scores`, in place."""
        starts = self._bounds[feature_idx]
        counts = self._bounds[feature_idx + 1] - starts
        entries = concat_ranges(starts, counts)
        flat_idx = (
            np.repeat(text_idx, counts) * scores.shape[1] + self._languages[entries]
        )
        gains = np.repeat(weights, counts) * self._gains[entries]
        scores += np.bincount(flat_idx, gains, scores.size).reshape(scores.shape)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and one frequency table per feature order, in backoff sequence."""

    languages: list[str]
    frequencies: dict[int, FeatureFrequencies]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the summed word log frequencies per text and language, up to a constant."""
        scores = np.zeros((len(texts), len(self.languages)))
        for rows, _, characters in iter_text_chunks(texts, _in_word):
            word_to_text = np.repeat(
                np.arange(len(characters.counts)), characters.counts
            )
            unscored = np.arange(len(word_to_text))
            for order, table in self.frequencies.items():
                hashes, word_idx = _extract_features(characters, unscored, order)
                matched, feature_idx = table.find(hashes)
                word_idx = word_idx[matched]
                n_matches = np.bincount(word_idx, minlength=len(unscored))
                text_idx = word_to_text[unscored[word_idx]]
                table.add_gains(
                    scores[rows], text_idx, feature_idx, 1 / n_matches[word_idx]
                )
                unscored = unscored[n_matches == 0]
        return scores

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language, `lang_pred`, and its probability, `score`."""

        @arrow_udf("struct<lang_pred string, score double>")
        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = self.scores(texts)
            probs = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            # Round so that floating-point summation order cannot break ties.
            labels = pa.array(self.languages).take(scores.round(9).argmax(axis=1))
            has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            return pa.StructArray.from_arrays(
                [
                    pc.if_else(has_letter, labels, UNDETERMINED),
                    pc.if_else(has_letter, probs, 0.0),
                ],
                ["lang_pred", "score"],
            )

        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        return predict_batch(text) if self.languages else unknown


def _sample_by_language(
    labelled: DataFrame, max_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and a stratified sample that splits `max_bytes` equally among them.

    Whole texts are sampled by content hash and deduplicated. A language's last text may exceed its
    quota, and every language gets at least one text.
    """
    texts = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        col("lang").cast("string"),
        "text",
        octet_length("text").cast("bigint").alias("bytes"),
        (pmod(xxhash64("text"), lit(2**52)) / 2**52).alias("draw"),
    )
    stats = sorted(
        texts.groupBy("lang").agg(F.sum("bytes"), F.min("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    quota_bytes = max_bytes / max(len(stats), 1)

    # Downsample first so each window partition holds about twice the quota, even for large languages.
    thresholds = labelled.sparkSession.createDataFrame(
        [
            (lang, lang_idx, max(2 * quota_bytes / total_bytes, min_draw))
            for lang_idx, (lang, total_bytes, min_draw) in enumerate(stats)
        ],
        "lang string, language int, max_draw double",
    )
    language_window = Window.partitionBy("language").orderBy("draw", "text")
    sample = (
        texts.join(broadcast(thresholds), "lang")
        .filter(col("draw") <= col("max_draw"))
        .distinct()
        .withColumn("bytes_before", F.sum("bytes").over(language_window) - col("bytes"))
        .filter(col("bytes_before") < quota_bytes)
    )
    return [lang for lang, *_ in stats], sample.select("language", "text")


def fit_language_model(
    labelled: DataFrame, *, longest_gram: int = 5, max_training_bytes: int = 8 << 20
) -> LanguageModel:
    """Fit a model on per-language word and character n-gram counts from `labelled` (text, lang).

    Training uses about `max_training_bytes` of whole texts, split equally across languages where
    enough data exists. This also bounds the model size, as features are never pruned. Rows with a
    null language or no letters are ignored, and duplicate rows count once.
    """
    labelled.sparkSession.conf.set(*ARROW_BATCH_SIZE_SETTING)
    languages, sample = _sample_by_language(labelled, max_training_bytes)
    orders = [WORDS, *range(longest_gram, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for *_, characters in iter_text_chunks(texts, _in_word):
                    for order in orders:
                        hashes, _ = _extract_features(
                            characters, np.arange(len(characters.firsts)), order
                        )
                        keys, counts = np.unique(
                            hashes.view(np.int64), return_counts=True
                        )
                        columns = [
                            pa.repeat(value, len(keys)) for value in (language, order)
                        ]
                        yield pa.record_batch(
                            [*columns, keys, counts],
                            ["language", "order", "key", "count"],
                        )

    counts = (
        sample.mapInArrow(
            count_features, "language int, order bigint, key bigint, count bigint"
        )
        .groupBy("language", "order", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    tables = {
        order: FeatureFrequencies(counts.filter(pc.field("order") == order))
        for order in orders
    }
    return LanguageModel(languages, tables)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, `lang_pred` and `score` for each row of `documents` (doc_id, text).

    The score is the language's probability, assuming independent words and a uniform prior. Scoring
    is case-insensitive, and ties go to the language that sorts first. Null texts and texts without
    letters get `und` with score 0, as do all texts if the model has no languages. Long texts are
    scored in chunks, without truncation. Duplicate rows are kept, and other columns are ignored.
    """
    documents.sparkSession.conf.set(*ARROW_BATCH_SIZE_SETTING)
    predictions = documents.select(
        "doc_id", model.predict(col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str],
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted to be in one of `languages` with a score of at least `min_score`."""
    documents.sparkSession.conf.set(*ARROW_BATCH_SIZE_SETTING)
    prediction = model.predict(col("text"))
    is_confident = prediction["score"] >= min_score
    return documents.filter(prediction["lang_pred"].isin(languages) & is_confident)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all `documents` with a model trained without the 20% holdout set."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = is_held_out(col("doc_id"))
    model = fit_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
