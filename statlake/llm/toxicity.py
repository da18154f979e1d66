"""Detect statistically significant toxic passages using maximal-scoring segments.

Each word is scored by its log-odds of occurring in toxic versus clean text, so neutral words get a
small penalty and abusive words a large positive score. A linear scan finds all maximal-scoring
passages (Ruzzo and Tompa, 1999). In clean text the top score follows an extreme-value distribution,
which accounts for text length and allows combining passages (Karlin and Altschul, 1990 and 1993).

Unlike a document-level average, this detects and locates a single toxic paragraph in a long text.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    explode,
    left,
    lit,
    log,
    lower,
    pmod,
    size,
    split,
    sqrt,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from statlake.llm.words import ARROW_BATCH_SIZE_SETTING, Words, mix64, slice_by_bytes
from statlake.sources.folders import ensure_checkpoint_dir

# Abusive words are inflected and compounded, so prefixes generalize to out-of-vocabulary words.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Pseudocounts in the Dirichlet prior of a word or stem, which is centered on its next shorter stem.
PRIOR_COUNTS = 2.0

# A word or stem is significant if its log-odds minus two standard errors reach this threshold.
MIN_LOG_ODDS = 1.5

# Minimum penalty per neutral word, so that distant passages don't merge.
MIN_WORD_COST = 0.02

PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
PREDICTION_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(PASSAGE_TYPE)})


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Find all maximal-scoring segments (first, last, score) in one pass over the positive scores.

    A segment is maximal if all its proper subsegments score lower, and no enclosing segment has
    that property.
    """
    prefix_sums = np.cumsum(scores)
    positive = np.flatnonzero(scores > 0)
    lows = (prefix_sums - scores)[positive].tolist()
    highs = prefix_sums[positive].tolist()

    # Each segment points to the nearest earlier one with a lower starting prefix sum, which keeps
    # the scan linear.
    segments = []
    for last, low, high in zip(positive.tolist(), lows, highs):
        first, link = last, len(segments) - 1
        while link >= 0:
            prev_first, _, prev_low, prev_high, prev_link = segments[link]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del segments[link:]
            link = prev_link
        segments.append((first, last, low, high, link))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


class Lexicon:
    """Log-odds lookup by word and stem. Unknown words fall back to their longest known stem.

    `entries` has the columns `form`, `stem_length` (0 for a whole word) and `log_odds`.
    """

    def __init__(self, entries: pd.DataFrame, word_cost: float) -> None:
        self.entries = entries
        self.word_cost = word_cost
        self._tables = {}
        for length in (*STEM_LENGTHS, 0):
            group = entries[entries["stem_length"] == length]
            if len(group):
                hashes = Words(pa.array(group["form"], pa.string())).hashes()
                scores = np.where(
                    group["log_odds"] >= MIN_LOG_ODDS, group["log_odds"], -word_cost
                )
                order = np.argsort(hashes)
                self._tables[length] = hashes[order], scores[order]

    def scan(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Yield each text's word count and its maximal passages as (start, end, log-odds)."""
        for rows in slice_by_bytes(texts):
            words = Words(texts[rows], str.isalnum)
            scores = np.full(len(words.starts), -self.word_cost)
            for length, (known_hashes, known_scores) in self._tables.items():
                hashes = words.hashes(length or None)
                indices = np.searchsorted(known_hashes, hashes).clip(
                    max=len(known_hashes) - 1
                )
                hits = np.flatnonzero(known_hashes[indices] == hashes)
                scores[hits] = known_scores[indices[hits]]

            # As in training, repeats are weak evidence: weight the n-th occurrence in a text by 1/n.
            hits = np.flatnonzero(scores > 0)
            occurrences = Counter()
            doc_indices = np.searchsorted(words.bounds, hits, "right")
            for hit, key in zip(
                hits, zip(doc_indices.tolist(), words.hashes()[hits].tolist())
            ):
                occurrences[key] += 1
                scores[hit] /= occurrences[key]

            for first, stop in zip(words.bounds, words.bounds[1:]):
                starts, ends = words.starts[first:stop], words.ends[first:stop]
                segments = find_maximal_segments(scores[first:stop])
                yield stop - first, [
                    (starts[a], ends[b], score) for a, b, score in segments
                ]


@dataclass(frozen=True)
class PassageNullModel:
    """Null distribution of passage scores in clean text.

    A clean text of n words is expected to have `rate * n * exp(-decay * s)` passages scoring >= s.
    """

    rate: float
    decay: float

    def surprise(self, n_words: int, log_odds: float) -> float:
        """Return the negative log of a passage's E-value (expected count under the null model)."""
        return self.decay * log_odds - math.log(self.rate * n_words)

    def evidence(self, n_words: int, log_odds: list[float]) -> float:
        """Return the joint significance of the top passages: -ln p of the best sum statistic."""
        if not len(log_odds):
            return 0.0
        total, *rest = sorted(
            (self.surprise(n_words, score) for score in log_odds), reverse=True
        )
        # The top score follows a Gumbel distribution; in the far tail, p approaches the E-value.
        best = total if total > 30 else -math.log(-math.expm1(-math.exp(-total)))
        for count, neg_log_e in enumerate(rest, 2):
            total += neg_log_e + math.log(count)
            # For a large sum t of r passages, the tail is exp(-t) t^(r-1) / (r! (r-1)!).
            if total > count * (count - 1):
                log_factor = (
                    (count - 1) * math.log(total)
                    - math.lgamma(count + 1)
                    - math.lgamma(count)
                )
                best = max(best, total - log_factor)
        return best


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a lexicon, a passage null model and logistic calibration."""

    lexicon: Lexicon
    chance: PassageNullModel
    intercept: float
    slope: float

    def judge(self, text: Column, max_e_value: float = 0.05) -> Column:
        """Return a struct column with the text's `score` (0 to 1) and significant `passages`.

        Each passage has code-point offsets (end exclusive) and an E-value of at most
        `max_e_value`. A null or empty text has no passages and gets the lowest score.
        """

        @arrow_udf(from_arrow_type(PREDICTION_TYPE))
        def predict(texts: pa.Array) -> pa.Array:
            rows = []
            for n_words, segments in self.lexicon.scan(texts):
                evidence = self.chance.evidence(
                    n_words, [score for *_, score in segments]
                )
                logit = self.intercept + self.slope * math.log1p(evidence)
                passages = [
                    (start, end, score, math.exp(-neg_log_e))
                    for start, end, score in segments
                    if (neg_log_e := self.chance.surprise(n_words, score))
                    >= -math.log(max_e_value)
                ]
                rows.append(((1 + math.tanh(logit / 2)) / 2, passages))
            return pa.array(rows, PREDICTION_TYPE)

        return predict(text)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample training texts, keeping about one per near-duplicate cluster regardless of size."""
    labels = labels.dropna(subset=["doc_id", "toxic"])
    # Downsample first so that the limit's final merge stays small for any number of labels.
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sampled_labels = (
        labels.where(sample_key * labels.count() < 2 * max_examples)
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )

    @arrow_udf("array<bigint>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        signatures = []
        for rows in slice_by_bytes(texts):
            shingles = Words(texts[rows]).shingles(5, keep_short=True)
            salted = mix64(
                shingles.hashes + np.arange(3, dtype=np.uint64)[:, None]
            ).view(np.int64)
            signatures += [
                doc_hashes.min(axis=1, initial=2**63 - 1)
                for doc_hashes in np.hsplit(salted, shingles.bounds[1:-1])
            ]
        return pa.array(signatures, pa.list_(pa.int64()))

    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("keys", compute_minhashes("text"))
        .checkpoint()
    )
    keys = examples.select("doc_id", "toxic", explode("keys").alias("key"))
    first_docs = keys.groupBy("toxic", "key").agg(F.min("doc_id").alias("doc_id"))
    duplicates = keys.join(
        broadcast(first_docs), ["toxic", "key", "doc_id"], "left_anti"
    )
    return examples.join(
        broadcast(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).drop("keys")


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    """Count words by label, and keep those that are significant or have a significant stem."""
    words = explode(split(lower("text"), r"[^\p{L}\p{N}]+")).alias("word")
    toxic, clean = col("toxic"), col("clean")
    # Repeats within a text are weak evidence, so together they weigh less than the first occurrence.
    counts = (
        examples.select("doc_id", toxic.cast("int"), words)
        .where(col("word") != "")
        .groupBy("doc_id", "toxic", "word")
        .agg((2 - 1 / F.count("*")).alias("weight"))
        .groupBy("word")
        .agg(
            F.sum(col("weight") * toxic).alias("toxic"),
            F.sum(col("weight") * (1 - toxic)).alias("clean"),
        )
        .checkpoint()
    )
    totals = [
        (total or 0) + 1 for total in counts.agg(F.sum(toxic), F.sum(clean)).first()
    ]
    base_rate = totals[0] / sum(totals)
    base_log_odds = math.log(totals[0] / totals[1])

    smoothed = toxic + PRIOR_COUNTS * base_rate, clean + PRIOR_COUNTS * (1 - base_rate)
    std_error = sqrt(1 / smoothed[0] + 1 / smoothed[1])
    is_significant = (
        log(smoothed[0] / smoothed[1]) - base_log_odds - 2 * std_error >= MIN_LOG_ODDS
    )

    # Count each distinct word once per stem, so that a single frequent slur doesn't dominate it.
    lengths = F.filter(
        lit(list(STEM_LENGTHS)), lambda length: length <= F.length("word")
    )
    stems = transform(lengths, lambda length: left("word", length))
    toxic_rate = toxic / (toxic + clean)
    stemmed = counts.withColumn("stem", explode(stems))
    toxic_stems = (
        stemmed.groupBy("stem")
        .agg(F.sum(toxic_rate).alias("toxic"), F.sum(1 - toxic_rate).alias("clean"))
        .where(is_significant)
    )
    vocabulary = (
        stemmed.join(toxic_stems, "stem", "left_semi")
        .unionByName(counts.where(is_significant), allowMissingColumns=True)
        .groupBy("word", "toxic", "clean")
        .agg(F.min(F.length("stem")).alias("shortest_stem"))
    )
    return _estimate_posteriors(vocabulary.toArrow().to_pandas(), *totals)


def _estimate_posteriors(
    vocabulary: pd.DataFrame, total_toxic: float, total_clean: float
) -> Lexicon:
    """Estimate log-odds for each word and its stems, starting at the shortest significant stem.

    Each form's posterior toxic rate is the prior mean for the next longer form.
    """
    words = vocabulary["word"]
    word_counts = vocabulary["toxic"] + vocabulary["clean"]
    posterior = pd.Series(
        total_toxic / (total_toxic + total_clean), vocabulary.index, float
    )

    def build_entries(forms: pd.Series, stem_length: int) -> pd.DataFrame:
        # Cap the posterior to avoid overconfidence when nested stems repeat the same evidence.
        toxic_rate = posterior.clip(upper=0.99)
        log_odds = np.log(toxic_rate / (1 - toxic_rate) * total_clean / total_toxic)
        return pd.DataFrame(
            {"form": forms, "stem_length": stem_length, "log_odds": log_odds}
        )

    stem_entries = []
    for length in STEM_LENGTHS:
        has_stem = (vocabulary["shortest_stem"] <= length) & (words.str.len() >= length)
        rates_by_stem = (vocabulary["toxic"] / word_counts).groupby(words.str[:length])
        smoothed = rates_by_stem.transform("sum") + PRIOR_COUNTS * posterior
        posterior = (smoothed / (rates_by_stem.transform("size") + PRIOR_COUNTS)).where(
            has_stem, posterior
        )
        stem_entries.append(
            build_entries(words.str[:length], length)[has_stem].drop_duplicates("form")
        )
    posterior = (vocabulary["toxic"] + PRIOR_COUNTS * posterior) / (
        word_counts + PRIOR_COUNTS
    )
    word_entries = build_entries(words, 0)

    # Pool all non-abusive words into one class, whose log-odds are slightly negative.
    abusive = vocabulary[word_entries["log_odds"] >= MIN_LOG_ODDS]
    p_neutral_given_toxic = 1 - abusive["toxic"].sum() / total_toxic
    p_neutral_given_clean = 1 - abusive["clean"].sum() / total_clean
    word_cost = max(
        MIN_WORD_COST, math.log(p_neutral_given_clean / p_neutral_given_toxic)
    )
    return Lexicon(pd.concat([*stem_entries, word_entries]), word_cost)


def _fit_null_model(clean_scans: pd.DataFrame) -> PassageNullModel:
    """Fit the extreme-value distribution to clean passage scores using peaks over threshold.

    Exact log-odds would give a decay of 1, so one matching pseudo-observation serves as the prior.
    """
    excesses = np.concatenate(
        [[1.0], *(scores - MIN_LOG_ODDS for scores in clean_scans["log_odds"])]
    )
    excesses = excesses[excesses >= 0]
    decay = min(1 / excesses.mean(), 1.0)
    passages_per_word = len(excesses) / (clean_scans["n_words"].sum() + 1)
    return PassageNullModel(passages_per_word * math.exp(decay * MIN_LOG_ODDS), decay)


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit intercept and slope by Newton's method, with two clean zero-evidence texts as a prior."""
    features = np.column_stack(
        [np.ones(len(evidence) + 2), np.log1p([*evidence, 0, 0])]
    )
    targets = np.append(labels, [0, 0])
    weights = np.zeros(2)
    l2_penalty = 0.1
    for _ in range(50):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (targets - predicted) - l2_penalty * weights
        )
    return weights


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on the full texts of `documents` (doc_id, text) that have `labels` (doc_id, toxic).

    At most `max_examples` documents are sampled by a hash of their id, which also bounds the data
    broadcast and collected. Null ids and labels are ignored. An id with multiple labels is toxic if
    any label is, and an id with multiple texts uses the first in sort order. With no examples, or
    too few for any word to be significant, all texts get the same score.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents.sparkSession.conf.set(*ARROW_BATCH_SIZE_SETTING)
    examples = _sample_training_examples(documents, labels, max_examples)
    lexicon = _fit_lexicon(examples)

    @arrow_udf("struct<n_words bigint, log_odds array<double>>")
    def score_passages(texts: pa.Array) -> pa.Array:
        rows = [
            (n, [score for *_, score in segments])
            for n, segments in lexicon.scan(texts)
        ]
        return pa.array(
            rows, pa.struct({"n_words": pa.int64(), "log_odds": pa.list_(pa.float64())})
        )

    scans = examples.select("toxic", score_passages("text").alias("scan")).select(
        "toxic", "scan.*"
    )
    scans = scans.toArrow().to_pandas()
    null_model = _fit_null_model(scans[~scans["toxic"]])
    evidence = np.array(
        [*map(null_model.evidence, scans["n_words"], scans["log_odds"])]
    )
    return ToxicityModel(
        lexicon, null_model, *_fit_logistic(evidence, scans["toxic"].to_numpy())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score, predicted (0 or 1) and passages for each row of `documents`.

    Long texts are not truncated, and null or empty texts get the lowest score. Rows with null or
    duplicate ids are scored normally, and other columns are ignored regardless of name.
    """
    return documents.select("doc_id", model.judge(col("text")).alias("verdict")).select(
        "doc_id",
        "verdict.score",
        (col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        "verdict.passages",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, unchanged and without a shuffle."""
    return documents.where(model.judge(col("text"))["score"] < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all `documents` with a model trained without the 20% `held_out` split."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = is_held_out(col("doc_id"))
    model = fit_toxicity_model(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        size("passages").alias("n_passages"),
    )
