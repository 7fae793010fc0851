"""Select PII spans from the candidates and redact them.

Detection and redaction are row-wise, so they need no shuffle and never split or truncate text. Offsets are zero-based
code point positions with exclusive ends. Null or empty text has no spans, duplicate rows are preserved, and empty input
produces empty output.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from reelmill.functions.binding import let
from reelmill.llm.frames import repartition_small_scan, hash_sample, text_or_empty
from reelmill.llm.logistic import fit_logistic, sigmoid
from reelmill.llm.pii.boosting import TreeEnsemble
from reelmill.llm.pii.candidates import (
    KINDS,
    extract_span_features,
    is_base,
    is_valid,
    get_kind_index,
    find_candidate_spans,
)
from reelmill.llm.pii.expressions import paged_substring, split_into_pages, prefix_scan
from reelmill.sources.scratch import materialize_with_metrics

MAX_CANDIDATES = 20_000


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, the slope and intercept that calibrate their log odds, and a probability threshold per kind."""

    ensemble: TreeEnsemble
    calibration: tuple[float, float]
    thresholds: list[float]

    def probabilities(self, vectors_col: str) -> Column:
        """Return the calibrated probability for each feature vector in ``vectors_col``, or 1 for a null vector."""
        slope, intercept = self.calibration
        log_odds = f"{slope!r}D * {self.ensemble.sql('vector')} + {intercept!r}D"
        return expr(
            f"transform({vectors_col}, vector -> if(vector is null, 1D, 1 / (1 + exp(-({log_odds})))))"
        )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column evaluated once per row. A plain projection would be inlined into every later reference and loop."""
    return df.withColumn(name, explode(array(value)))


def _with_candidates(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``candidates`` (valid base matches and all loose matches) and ``vectors`` (features of the loose matches)."""
    df = _with_column_evaluated_once(df, "text", text_or_empty(text_col))
    candidates_df = _with_column_evaluated_once(
        df,
        "candidates",
        F.filter(
            find_candidate_spans(col("text")),
            lambda span: ~is_base(span) | is_valid(span),
        ),
    )
    paged_df = _with_column_evaluated_once(
        candidates_df,
        "paged",
        when(size("candidates") > 0, split_into_pages(col("text"))),
    )
    vectors = transform(
        "candidates",
        lambda span: when(~is_base(span), extract_span_features(span, col("paged"))),
    )
    return _with_column_evaluated_once(paged_df, "vectors", vectors)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold in 0.5, 0.55, ... 0.95 that meets the target precision, or 0.95 if none does."""
    thresholds = np.arange(10, 20) / 20
    qualifying = (
        threshold
        for threshold in thresholds
        if labels[probs >= threshold].sum()
        >= target_precision * (probs >= threshold).sum()
    )
    return float(next(qualifying, thresholds[-1]))


def _span_bounds(span: Column) -> Column:
    return struct(*(span[field].cast("int").alias(field) for field in ("start", "end")))


def _is_within_any_span(span: Column, spans_col: str) -> Column:
    is_contained = exists(
        spans_col,
        lambda other: (other["start"] <= span["start"]) & (span["end"] <= other["end"]),
    )
    return coalesce(is_contained, lit(False))


def train(
    annotated_df: DataFrame,
    target_precision: float = 0.95,
    max_candidates: int = MAX_CANDIDATES,
) -> PiiDetector:
    """Train a detector on rows of ``text`` and its annotated PII ``spans``, each with a ``start`` and an ``end``.

    A candidate is labelled positive if it lies within an annotated span. If one matches the span exactly, its sub-spans
    are excluded, since a word in a street address is no evidence for a name. At most ``max_candidates`` are sampled.
    Those from three quarters of the texts fit the trees; the rest are held out to calibrate them and to tune each
    kind's threshold for ``target_precision``. Without training candidates, the detector accepts only the base formats.
    """
    df = _with_candidates(
        annotated_df.select("spans", col("text").alias("given")), "given"
    )
    df = _with_column_evaluated_once(
        df,
        "matched",
        array_intersect(
            transform("spans", _span_bounds), transform("candidates", _span_bounds)
        ),
    )
    candidates_df = df.select(
        "text", "spans", "matched", inline(arrays_zip("candidates", "vectors"))
    )
    span = col("candidates")
    is_subspan = _is_within_any_span(span, "matched") & ~array_contains(
        "matched", _span_bounds(span)
    )
    candidates_df = candidates_df.dropna(subset="vectors").filter(~is_subspan)
    metadata_cols = (
        pmod(F.hash("text"), lit(4)) == 0,
        _is_within_any_span(span, "spans"),
        get_kind_index(span),
    )
    encoded_example = concat(
        array(*(column.cast("int") for column in metadata_cols)), "vectors"
    )
    examples = materialize_with_metrics(
        candidates_df.select(
            xxhash64("text", span).alias("key"), encoded_example.alias("numbers")
        )
    )
    sampled_df = hash_sample(examples.rows, ["key"], max_candidates, examples.count)
    sample = np.array([row.numbers for row in sampled_df.collect()])
    if len(sample) == 0 or sample[:, 0].all():
        return PiiDetector(TreeEnsemble([0.0]), (1.0, 0.0), [1.0] * len(KINDS))

    is_holdout, labels, kinds, features = (
        sample[:, 0] == 1,
        sample[:, 1],
        sample[:, 2],
        sample[:, 3:],
    )
    ensemble = TreeEnsemble.fit(features[~is_holdout], labels[~is_holdout])
    design_matrix = np.column_stack(
        [ensemble.odds(features[is_holdout]), np.ones(is_holdout.sum())]
    )
    calibration = (
        fit_logistic(design_matrix, labels[is_holdout])
        if is_holdout.any()
        else np.array([1.0, 0.0])
    )
    probs, labels, kinds = (
        sigmoid(design_matrix @ calibration),
        labels[is_holdout],
        kinds[is_holdout],
    )
    thresholds = [
        _select_threshold(probs[kinds == kind], labels[kinds == kind], target_precision)
        for kind in range(len(KINDS))
    ]
    return PiiDetector(ensemble, tuple(calibration.tolist()), thresholds)


def _preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last. Spans must be sorted by start."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _select_spans(detector: PiiDetector) -> Column:
    """Select all base spans and accepted loose spans not covered by an earlier one, sorted by start, longest first."""

    def to_scored_span(span: Column, probability: Column) -> Column:
        fields = {
            "start": span["start"],
            "longest": -span["end"],
            "is_loose": ~is_base(span),
            "likeliest": -probability,
        }
        fields |= {"kind": get_kind_index(span), "end": span["end"]}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def to_output_span(span: Column) -> Column:
        fields = {
            "kind": lit(list(KINDS))[span["kind"]],
            "start": span["start"],
            "end": span["end"],
        }
        fields |= {"is_base": ~span["is_loose"], "probability": -span["likeliest"]}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def drop_covered_loose_spans(spans: Column) -> Column:
        return let(
            _preceding_max_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, index: ~span["is_loose"] | (span["end"] > max_ends[index]),
            ),
        )

    scored_spans = zip_with(
        "candidates", detector.probabilities("vectors"), to_scored_span
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: -span["likeliest"] >= lit(detector.thresholds)[span["kind"]],
    )
    return transform(
        let(sort_array(accepted_spans), drop_covered_loose_spans), to_output_span
    )


def _with_spans(
    docs: DataFrame, detector: PiiDetector
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the rows with ``spans`` added, and a mapping to the input columns, aliased to avoid name collisions."""
    aliases = {name: f"given_{index}" for index, name in enumerate(docs.columns)}
    df = _with_candidates(
        repartition_small_scan(docs).toDF(*aliases.values()), aliases["text"]
    )
    return _with_column_evaluated_once(df, "spans", _select_spans(detector)), {
        name: col(alias) for name, alias in aliases.items()
    }


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``is_base`` and ``probability``)."""
    df, input_cols = _with_spans(docs.select("doc_id", "text"), detector)
    return df.select(input_cols["doc_id"].alias("doc_id"), "spans")


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Text without spans, including null, and all other
    columns are unchanged.
    """
    df, input_cols = _with_spans(docs, detector)
    spans, pages = col("spans"), col("paged")

    def build_redacted_text(max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            preceding_text = paged_substring(pages, max_ends[index], span["start"])
            return when(
                span["start"] >= max_ends[index], concat(preceding_text, placeholder)
            )

        trailing_text = paged_substring(pages, element_at(max_ends, -1), length("text"))
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    input_cols["text"] = when(
        size(spans) > 0, let(_preceding_max_ends(spans), build_redacted_text)
    ).otherwise(input_cols["text"])
    return df.select(*(value.alias(name) for name, value in input_cols.items()))
