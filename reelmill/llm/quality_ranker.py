"""Quality scoring from pairwise preferences, using the Bradley-Terry model.

A document's merit is a weighted sum of its text features, and the probability that one document is preferred to another
is the logistic function of their merit difference. The weights minimise the logistic loss on feature differences.
Merit is only defined up to a constant, so the acceptance threshold is a quantile of the merit distribution.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    floor,
    lit,
    nvl2,
    pmod,
    sequence,
    struct,
    tanh,
    when,
    xxhash64,
)

from reelmill.llm import arrays
from reelmill.llm.frames import (
    repartition_small_scan,
    hash_sample,
    join_materialized,
    map_texts,
)
from reelmill.llm.logistic import fit_logistic
from reelmill.llm.text_stats import TextStats
from reelmill.sources.scratch import materialize, materialize_with_metrics

MAX_PAIRS = 50_000
ACCEPT_THRESHOLD = 0.3
MAX_ABS_MERIT = 30
BINS_PER_MERIT_UNIT = 100

SENTENCE_PUNCTUATION = ".,;:?"
OTHER_PUNCTUATION = "".join(sorted(set(string.punctuation) - set(SENTENCE_PUNCTUATION)))


def extract_text_features(texts: pa.Array) -> pa.ListArray:
    """Extract language-independent length, spelling and repetition features; null for a text with no words."""
    stats = TextStats(texts)
    n_words = np.maximum(stats.n_words, 1)
    n_chars = np.maximum(stats.total(stats.word_lengths), 1)
    n_lines, n_dup_lines = stats.lines()
    word_counts = arrays.value_counts(stats.words)
    predicates = (
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_lower,
        pc.utf8_is_alpha,
    )
    word_flags = [
        predicate(stats.vocabulary).to_numpy(zero_copy_only=False)
        for predicate in predicates
    ]
    word_flags += [
        stats.word_lengths == 1,
        stats.word_lengths <= 3,
        stats.word_lengths > 20,
    ]
    ratios = [
        *(stats.total(flags) / n_words for flags in word_flags),
        *(
            stats.count_chars(chars) / n_chars
            for chars in (SENTENCE_PUNCTUATION, OTHER_PUNCTUATION, string.digits)
        ),
        *(stats.repeated_words(ngram_size) / n_words for ngram_size in (3, 8)),
        np.diff(arrays.get_offsets(word_counts)) / n_words,
        arrays.reduce_rows(
            arrays.flatten_values(word_counts),
            arrays.get_offsets(word_counts),
            np.maximum,
        )
        / n_words,
        n_dup_lines / np.maximum(n_lines, 1),
    ]
    log_lengths = np.log(
        [
            n_words,
            np.minimum(n_words, 50),
            n_chars / n_words,
            n_words / np.maximum(n_lines, 1),
        ]
    )
    features = np.vstack([ratios, np.sqrt(ratios), log_lengths]).T.astype(np.float32)
    return pc.if_else(stats.n_words > 0, arrays.matrix_to_list_array(features), None)


def _extract_document_features(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs).select(
        "doc_id",
        map_texts(extract_text_features, "text", "array<float>").alias("features"),
    )


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model whose offset puts merit 0 midway between the preferred and non-preferred documents.

    All fields are plain numbers, so the model can be serialised to JSON and applied to other corpora.
    """

    weights: Sequence[float] = ()
    offset: float = 0.0

    def merits(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the ``merit`` of its full ``text``. Texts with no words get the minimum merit."""
        return self.weigh(_extract_document_features(docs))

    def weigh(self, features: DataFrame) -> DataFrame:
        """Like ``merits``, but for rows with precomputed ``features``."""
        terms = (col("features")[i] * weight for i, weight in enumerate(self.weights))
        bounded = MAX_ABS_MERIT * tanh(sum(terms, lit(self.offset)) / MAX_ABS_MERIT)
        return features.select(
            "doc_id",
            nvl2("features", bounded, lit(-MAX_ABS_MERIT - 1.0)).alias("merit"),
        )


def preferences_from_grades(
    grades: DataFrame, n_rounds: int = 8, bucket_size: int = 4
) -> DataFrame:
    """Build (``better``, ``worse``) id pairs from rows of ``doc_id`` and ``grade``.

    Each round hashes the documents into small buckets and pairs the best and worst of each bucket if their grades
    differ. The number of pairs is therefore linear in the row count rather than quadratic.
    """
    graded = grades.select("doc_id", "grade").dropna()
    n_buckets = graded.count() // bucket_size + 1
    replicated = graded.withColumn("draw", explode(sequence(lit(1), lit(n_rounds))))
    row_hash = xxhash64("doc_id", "draw")
    sort_key = struct("grade", row_hash, "doc_id")
    extremes = replicated.groupBy("draw", pmod(row_hash, lit(n_buckets))).agg(
        F.max(sort_key).alias("top"), F.min(sort_key).alias("last")
    )
    pairs = extremes.filter(col("top.grade") > col("last.grade"))
    return pairs.select(
        col("top.doc_id").alias("better"), col("last.doc_id").alias("worse")
    )


def _fit(features: DataFrame, preferences: DataFrame, max_pairs: int) -> Ranker:
    """Fit a ranker. Pairs are sampled first, so only their documents' features are collected to the driver."""
    pairs = materialize_with_metrics(preferences.select("better", "worse").dropna())
    sample = materialize(
        hash_sample(pairs.rows, ["better", "worse"], max_pairs, pairs.count)
    )
    sampled_ids = materialize_with_metrics(
        sample.select(explode(array("better", "worse")).alias("doc_id")).distinct()
    )
    sampled_features = join_materialized(features, sampled_ids, ["doc_id"], "left_semi")
    feature_table = (
        sampled_features.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .dropna()
        .toArrow()
    )
    pair_table = sample.toArrow().sort_by(
        [("better", "ascending"), ("worse", "ascending")]
    )
    indices = pa.table(
        {
            side: pc.index_in(pair_table[side], feature_table["doc_id"])
            for side in pair_table.column_names
        }
    ).drop_null()
    if not len(indices):
        return Ranker()
    vectors = arrays.flatten_values(feature_table["features"].combine_chunks()).reshape(
        len(feature_table), -1
    )
    better, worse = (vectors[side.to_numpy()].astype(float) for side in indices.columns)
    scale = np.maximum(np.sqrt(np.square(better - worse).mean(axis=0)), 0.05)
    weights = fit_logistic((better - worse) / scale, np.ones(len(indices))) / scale
    return Ranker(weights.tolist(), float(-(better + worse).mean(axis=0) @ weights / 2))


def train(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Train a ranker on at most ``max_pairs`` (``better``, ``worse``) id pairs. See ``merits`` for edge cases."""
    return _fit(_extract_document_features(docs), preferences, max_pairs)


def merits(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Train on at most ``max_pairs`` of the ``preferences`` and return the ``merit`` of each row's full ``text``.

    Texts that are null or have no words get the minimum merit. Pairs that reference such a text, a null id or an
    unknown id are ignored. If no pairs remain, all other texts get merit 0. Duplicate rows are preserved.
    """
    features = materialize(_extract_document_features(docs))
    return _fit(features, preferences, max_pairs).weigh(features)


def _quantize_merit(merit_col: str = "merit") -> Column:
    """Map merit to fixed-width bins, which bounds the histogram size."""
    return floor(col(merit_col) * BINS_PER_MERIT_UNIT).alias("step")


def _histogram(df: DataFrame, weight: Column) -> tuple[np.ndarray, np.ndarray]:
    bin_totals = (
        df.filter(col("merit") >= -MAX_ABS_MERIT)
        .groupBy(_quantize_merit())
        .agg(F.sum(weight))
    )
    return tuple(np.array(sorted(bin_totals.collect()), np.int64).reshape(-1, 2).T)


def find_best_quantile(scored: DataFrame, grades: DataFrame) -> float:
    """Find the merit quantile that best separates documents with ``grade`` 0 (below it) from grade 1 (above it)."""
    graded = scored.join(grades.select("doc_id", "grade").dropna().distinct(), "doc_id")
    bins, gains = _histogram(graded, when(col("grade") > 0, -1).otherwise(1))
    split_index = int(arrays.lengths_to_offsets(gains).argmax())
    if split_index in (0, len(bins)):
        return float(split_index > 0)
    all_bins, counts = _histogram(scored, lit(1))
    return (
        counts[all_bins < bins[split_index - 1 : split_index + 1].mean()].sum()
        / counts.sum()
    )


def apply_quantile_threshold(
    scored: DataFrame, quantile: float, accept_threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``predicted`` and a ``score`` from 0 to 1 that reaches ``accept_threshold`` at the given merit ``quantile``.

    The quantile is computed over all rows that have words. Rows tied at the threshold are all accepted.
    """
    bins, counts = _histogram(scored, lit(1))
    split_index = np.searchsorted(
        np.cumsum(counts), round(quantile * counts.sum()), "right"
    )
    merit_threshold = (
        bins[split_index] / BINS_PER_MERIT_UNIT
        if split_index < len(bins)
        else MAX_ABS_MERIT + 1
    )
    # The epsilon keeps a merit equal to the threshold from being rounded to just below it.
    logit = (
        col("merit")
        - float(merit_threshold)
        + 1e-9
        + math.log(accept_threshold / (1 - accept_threshold))
    )
    score = 1 / (1 + exp(-logit))
    return scored.withColumns(
        {"score": score, "predicted": (score >= accept_threshold).cast("int")}
    )


def classify(
    docs: DataFrame, grades: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Return ``doc_id``, ``merit``, ``score`` and ``predicted`` per document, training on a subset graded 0 or 1.

    Null grades and other columns are ignored. If all grades are 0, nothing is accepted; if all are 1, or there are
    none, every text with at least one word is accepted. Empty input returns an empty result.
    """
    scored = merits(docs, preferences_from_grades(grades), max_pairs)
    return apply_quantile_threshold(scored, find_best_quantile(scored, grades))
