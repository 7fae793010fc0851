"""Language identification using prediction by partial matching (PPM).

Spark counts the byte n-grams of all labelled documents, and the counts are used to build one static context tree per
language. Each text is assigned the language whose tree encodes it in the fewest bits. Texts are lowercased first.

Counts are never pruned. Trees within the size limit are sent to the tasks in full. For larger trees, only the code
lengths of frequent n-grams are sent, and those of each text's rare n-grams are looked up with a join.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    zip_with,
)

from reelmill.llm import arrays
from reelmill.llm.context_trees import (
    extract_byte_ngrams,
    build_code_length_table,
    build_full_trees,
)
from reelmill.llm.frames import (
    repartition_small_scan,
    join_materialized,
    map_texts,
    iter_text_batches,
    text_or_empty,
    row_as_struct,
)
from reelmill.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

UNDETERMINED = "und"
DEFAULT_ORDER = 3
MAX_NGRAMS_PER_TASK = 2_000_000
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts by ``lang`` and ``gram``. ``task_grams`` limits memory use and does not affect results."""

    counts: MaterializedResult
    languages: Sequence[str]
    order: int
    task_grams: int

    @property
    def fits_a_task(self) -> bool:
        return self.order < 2 or self.counts.count <= self.task_grams

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``gram`` with its code length per language in ``bits``."""
        return build_code_length_table(
            materialize_with_metrics(ngrams),
            self.counts,
            self.languages,
            self.order,
            self.task_grams,
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    by_language = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for batch in iter_text_batches(by_language):
        ngrams, counts = pc.value_counts(
            extract_byte_ngrams(batch["text"], order)[0]
        ).flatten()
        yield pa.record_batch(
            {
                "lang": pa.repeat(batch["lang"][0], len(ngrams)),
                "gram": ngrams,
                "count": counts,
            }
        )


def train(
    docs: DataFrame, order: int = DEFAULT_ORDER, task_grams: int = MAX_NGRAMS_PER_TASK
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on the full ``text`` of rows with a non-null ``lang``.

    Counts are pre-aggregated before the shuffle. Duplicate rows are counted each time they occur. A language whose
    texts are all null or empty is excluded from the model.
    """
    if not 0 <= order <= 6 or task_grams < 1:
        raise ValueError(
            "order must lie between 0 and 6, and task_grams must be positive"
        )
    labelled = repartition_small_scan(docs).filter(col("lang").isNotNull())
    texts = labelled.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram bigint, count bigint",
    )
    counts = materialize_with_metrics(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
        languages=collect_set("lang"),
    )
    return LanguageModel(counts, sorted(counts.figures["languages"]), order, task_grams)


def _count_scored_bytes(texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the number of scored bytes in each text, or 0 if it contains no letters."""
    return np.diff(offsets) * pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )


def _build_predictions(
    bits: np.ndarray, byte_counts: np.ndarray, languages: Sequence[str]
) -> pa.StructArray:
    """Build one ``PREDICTION_SCHEMA`` struct per text from ``bits``, a matrix of shape (languages, texts)."""
    has_prediction = (byte_counts > 0) & bool(languages)
    columns = {
        "lang_pred": pa.array([UNDETERMINED, *languages]).take(
            (bits.argmin(0) + 1) * has_prediction
        ),
        "score": has_prediction / np.exp2(bits.min(0) - bits).sum(0),
        "bits_per_byte": pa.array(
            bits.min(0) / np.maximum(byte_counts, 1), mask=~has_prediction
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _predict_with_full_trees(model: LanguageModel) -> Column:
    """Return a column that predicts the language of each row's text without a shuffle."""
    languages, order = model.languages, model.order
    trees = build_full_trees(model.counts.rows.toArrow(), languages, order)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        ngrams, offsets = extract_byte_ngrams(texts, order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        bits = [
            arrays.reduce_rows(tree.code_lengths(distinct_ngrams)[indices], offsets)
            for tree in trees
        ]
        return _build_predictions(
            np.array(bits or [np.zeros(len(texts))]),
            _count_scored_bytes(texts, offsets),
            languages,
        )

    return map_texts(predict_batch, "text", PREDICTION_SCHEMA)


def _select_frequent_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Select up to ``max_ngrams`` of the most frequent n-grams, using a count histogram with four bins per doubling."""
    binned = counts.groupBy("gram").agg(
        (-floor(4 * log2(F.sum("count")))).alias("rarity")
    )
    bins, bin_sizes = zip(*sorted(binned.groupBy("rarity").count().collect()))
    selected_bins = bins[: np.searchsorted(np.cumsum(bin_sizes), max_ngrams, "right")]
    return binned.filter(col("rarity").isin(*selected_bins)).select("gram")


def _score_frequent_ngrams(
    docs: DataFrame, model: LanguageModel, passthrough_col: Column | str
) -> DataFrame:
    """Return each row's ID (``number``), text ``size``, ``bits`` for frequent n-grams and unscored ``rare`` n-grams."""
    order = model.order
    num_languages = len(model.languages)
    lookup_table = (
        model.code_lengths(
            _select_frequent_ngrams(
                model.counts.rows, model.task_grams // num_languages
            )
        )
        .toArrow()
        .sort_by("gram")
    )
    frequent_ngrams = lookup_table["gram"].to_numpy()
    code_lengths = np.vstack(
        [
            arrays.flatten_values(lookup_table["bits"].combine_chunks()).reshape(
                -1, num_languages
            ),
            np.zeros(num_languages),
        ]
    ).T

    def score_batch(texts: pa.Array) -> pa.StructArray:
        ngrams, offsets = extract_byte_ngrams(texts, order)
        encoded = pa.array(ngrams).dictionary_encode()
        indices = arrays.search_sorted(frequent_ngrams, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        columns = {
            "size": _count_scored_bytes(texts, offsets),
            "bits": arrays.matrix_to_list_array(
                np.column_stack(
                    [
                        arrays.reduce_rows(lang_bits[indices], offsets)
                        for lang_bits in code_lengths
                    ]
                )
            ),
            "rare": arrays.filter_values(
                arrays.to_list_array(offsets, ngrams), indices == len(frequent_ngrams)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    scores_col = map_texts(
        score_batch,
        "text",
        "struct<size: bigint, bits: array<double>, rare: array<bigint>>",
    )
    partial_scores = repartition_small_scan(docs).select(
        passthrough_col,
        monotonically_increasing_id().alias("number"),
        scores_col.alias("coded"),
    )
    return materialize(partial_scores.select("*", "coded.*").drop("coded"))


def _predict_with_join(partial_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Score rare n-grams and add the prediction as ``verdict``. Salt the join, as unseen n-grams can be hot keys."""
    languages = model.languages
    rare_ngrams = partial_scores.select("number", explode("rare").alias("gram"))
    scored_ngrams = join_materialized(
        rare_ngrams,
        materialize_with_metrics(
            model.code_lengths(rare_ngrams.select("gram").distinct())
        ),
        ["gram"],
        "inner",
        ["number"],
    )
    bits_per_language = array(*(F.sum(col("bits")[i]) for i in range(len(languages))))
    joined = join_materialized(
        partial_scores,
        materialize_with_metrics(
            scored_ngrams.groupBy("number").agg(bits_per_language.alias("rare_bits"))
        ),
        ["number"],
        "left",
    )
    total_bits = coalesce(
        zip_with(
            "bits",
            "rare_bits",
            lambda frequent_bits, rare_bits: frequent_bits + rare_bits,
        ),
        "bits",
    )

    def predict_batch(bits: pa.Array, byte_counts: pa.Array) -> pa.Array:
        return _build_predictions(
            arrays.flatten_values(bits).reshape(-1, len(languages)).T,
            byte_counts.to_numpy(),
            languages,
        )

    return joined.withColumn(
        "verdict", arrow_udf(predict_batch, PREDICTION_SCHEMA)(total_bits, "size")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full ``text``, returning ``doc_id``, ``lang_pred``, posterior ``score`` and ``bits_per_byte``.

    Ties are broken alphabetically. A text that is null or has no letters gets ``und``, score 0 and null bits, as does
    every text if the model has no languages. Duplicate rows and rows with a null ID are processed normally, other
    columns are ignored, and empty input gives empty output.
    """
    if model.fits_a_task:
        predictions = repartition_small_scan(docs).select(
            "doc_id", _predict_with_full_trees(model).alias("verdict")
        )
    else:
        predictions = _predict_with_join(
            _score_frequent_ngrams(docs, model, "doc_id"), model
        )
    return predictions.select("doc_id", "verdict.*")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Return the original rows confidently classified as one of ``languages`` (default: all model languages).

    Texts that exceed ``max_bits_per_byte`` even in their best-scoring language are rejected. A model with no languages
    cannot classify anything, so it only drops texts that contain no letters.
    """

    def passes_filter(prediction: Column) -> Column:
        is_target_language = prediction["lang_pred"].isin(
            list(model.languages if languages is None else languages)
        )
        return (
            is_target_language
            & (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte)
        )

    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    if model.fits_a_task:
        return repartition_small_scan(docs).filter(
            passes_filter(_predict_with_full_trees(model))
        )
    partial_scores = _score_frequent_ngrams(docs, model, row_as_struct(docs))
    rejected_ids = (
        _predict_with_join(partial_scores, model)
        .filter(~passes_filter(col("verdict")).eqNullSafe(True))
        .select("number")
    )
    return join_materialized(
        partial_scores, materialize_with_metrics(rejected_ids), ["number"], "left_anti"
    ).select("row.*")
