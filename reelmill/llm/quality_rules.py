"""Rule-based quality filtering using tokeniser fertility.

Public vocabularies were trained on ordinary prose, so other text tokenises abnormally: noise into very short tokens,
unsupported characters into single bytes, and boilerplate into the same few tokens. These three metrics are computed
over a document's words for each vocabulary. A document is rejected if a metric exceeds the hard limits of its script
or falls outside the tolerance band of its language and script, which is fitted to documents near that group's median.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    first,
    floor,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from reelmill.llm import arrays
from reelmill.llm.frames import (
    repartition_small_scan,
    join_materialized,
    map_texts,
    row_as_struct,
)
from reelmill.llm.text_stats import TextStats
from reelmill.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    PIECE_BPE,
    TiktokenVocabulary,
    read_vocabulary,
)
from reelmill.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SKETCH_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_METRICS = ("chars_per_token", "fallback_share", "entropy")

# Unicode scripts that get their own band. Words without letters are "Common"; words in unlisted scripts are "Other".
SCRIPTS = (
    "Common",
    "Other",
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Georgian",
    "Ethiopic",
    "Hangul",
    "Han",
    "Hiragana",
    "Katakana",
)

# Minimum bytes per token and maximum fallback share for prose, under its best-fitting vocabulary. Token length is
# measured in UTF-8 bytes here, since heavily accented prose has as few characters per token as ASCII noise.
# Ethiopic and other rare scripts have no limits, because the vocabularies split even their prose into single bytes.
HARD_LIMITS_BY_SCRIPT = {
    script: (1.3, 0.5)
    for script in SCRIPTS
    if script not in ("Common", "Other", "Ethiopic")
}

# The token entropy of prose grows with length and plateaus near that of a uniform distribution over this many tokens.
ENTROPY_PLATEAU = 256
# Metrics are noisier for short texts: at this token count a band is twice as wide as for a long text.
SHORT_TOKENS = 64


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules, hard limits and tolerance bands.

    A band is fitted to a group's core: the texts within ``least_reach`` of the median on every metric. It extends
    ``spreads`` times the spread from the core's median. ``least_reach`` is the minimum (lower, upper) tolerance, which
    keeps the band from collapsing in a very uniform group. The spread is twice the distance to the nearer quartile, so
    it is robust to one-sided outliers. Duplicates, and near duplicates with the same sketch, count once. If distinct
    low-quality texts make up half of a group, they become its baseline.

    Regardless of group size, a text must contain a letter, reach ``min_entropy`` and satisfy the ``outer_limits`` of
    its script; texts that fail are excluded from band fitting. A language with fewer than ``min_group`` texts in a
    script falls back to the script's band. If the script also has too few texts, only the fixed rules apply.
    """

    vocabularies: Sequence[str] = (PIECE_BPE, MULTILINGUAL_RANKS)
    min_words: int = 20
    max_repeat_percent: int = 30
    spreads: float = 3.0
    # Asymmetric: a low fallback share is always acceptable, and prose that quotes another language has high entropy.
    least_reach: Sequence[tuple[float, float]] = ((0.4, 0.4), (1.0, 0.1), (0.06, 0.15))
    min_group: int = 30
    min_entropy: float = 0.4
    outer_limits: Mapping[str, tuple[float, float]] = field(
        default_factory=HARD_LIMITS_BY_SCRIPT.copy, hash=False
    )


class _SentencePieceTokenizer:
    """SentencePiece tokeniser. Byte pieces count as fallback tokens."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        self.is_fallback = np.array(
            [
                self.model.is_byte(token_id)
                for token_id in range(self.model.get_piece_size())
            ]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            self.model.encode(arrays.to_python_list(words), num_threads=1),
            pa.list_(pa.int32()),
        )


class _ByteLevelTokenizer:
    """Byte-level tokeniser. Tokens that contain no complete character count as fallback tokens."""

    def __init__(self, path: str):
        self.model = TiktokenVocabulary(path)
        self.sizes = np.array([len(token) for token in self.model.tokens])
        self.is_fallback = np.array(
            [not token.decode(errors="ignore") for token in self.model.tokens]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        ids = np.array(
            self.model.encode(" ".join(["", *arrays.to_python_list(words)])), np.int32
        )
        word_offsets = arrays.get_byte_buffer(words)[1] + np.arange(len(words) + 1)
        return arrays.to_list_array(
            np.searchsorted(arrays.lengths_to_offsets(self.sizes[ids]), word_offsets),
            ids,
        )


class _TextProfiler:
    """Computes quality metrics for batches of texts. Each word is tokenised separately, with a leading space."""

    SCHEMA = (
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}, "
        "word_bytes: bigint, script: string, sketch: bigint, "
        f"fertility: array<struct<n_tokens: bigint, {', '.join(f'{name}: double' for name in FERTILITY_METRICS)}>>>"
    )

    def __init__(self, paths: Sequence[str]):
        self.vocabularies = [
            (
                _SentencePieceTokenizer
                if path.endswith(".model")
                else _ByteLevelTokenizer
            )(path)
            for path in paths
        ]
        # All letters are in the first four Unicode planes.
        chars = "".join(map(chr, range(0x40000)))
        self.script_of_char = np.zeros(len(chars), np.uint8)
        for script_id, name in enumerate(["Letter", *SCRIPTS[2:]], 1):
            for match in regex.finditer(rf"\p{{{name}}}+", chars):
                self.script_of_char[slice(*match.span())] = script_id

    def measure(self, texts: pa.Array) -> pa.StructArray:
        stats = TextStats(texts)
        n_chars = stats.total(stats.word_lengths)
        tokens = [
            arrays.expand_indices(stats.words, encode(stats.vocabulary))
            for encode in self._word_ids
        ]
        fertilities = [
            self._fertility(ids, vocabulary.is_fallback, n_chars)
            for vocabulary, ids in zip(self.vocabularies, tokens)
        ]
        indices_by_text = (
            np.arange(len(fertilities) * len(texts))
            .reshape(len(fertilities), -1)
            .T.ravel()
        )
        offsets = np.arange(len(texts) + 1) * len(fertilities)
        metrics = {
            "n_words": stats.n_words,
            "word_chars": n_chars,
            "n_symbols": stats.count_chars(SYMBOLS),
            "n_dup_lines": stats.lines()[1],
            "n_repeat_words": stats.repeated_words(REPEAT_WINDOW),
            "word_bytes": stats.total(
                np.diff(arrays.get_byte_buffer(stats.vocabulary)[1])
            ),
            "script": self._main_script(stats),
            "sketch": self._sketch(tokens[0]),
            "fertility": arrays.to_list_array(
                offsets, pa.concat_arrays(fertilities).take(indices_by_text)
            ),
        }
        return pa.record_batch(metrics).to_struct_array()

    @cached_property
    def _word_ids(self) -> list[arrays.BatchCache]:
        return [
            arrays.BatchCache(vocabulary.encode) for vocabulary in self.vocabularies
        ]

    def _main_script(self, stats: TextStats) -> pa.Array:
        """Return each text's dominant script, weighting words by their character count."""
        code_points = np.frombuffer(
            "".join(arrays.to_python_list(stats.vocabulary)).encode("utf-32-le"),
            np.uint32,
        )
        char_scripts = self.script_of_char.take(code_points, mode="clip")
        word_scripts = arrays.reduce_rows(
            char_scripts, arrays.lengths_to_offsets(stats.word_lengths), np.maximum
        )
        script_ids = np.union1d(word_scripts.astype(int), [0])
        weights = [
            stats.total(stats.word_lengths * (word_scripts == script) * (script > 0))
            for script in script_ids
        ]
        return pa.array(SCRIPTS).take(script_ids[np.argmax(weights, axis=0)])

    @staticmethod
    def _sketch(ids: pa.ListArray) -> np.ndarray:
        """Return each text's maximum token n-gram hash. As in MinHash, the match probability is the Jaccard index."""
        offsets = arrays.get_offsets(ids)
        starts, ngram_hashes = arrays.window_hashes(
            arrays.mix_hash(arrays.flatten_values(ids)), offsets, SKETCH_WINDOW
        )
        return arrays.reduce_rows(
            ngram_hashes.view(np.int64), np.searchsorted(starts, offsets), np.maximum
        )

    @staticmethod
    def _fertility(
        ids: pa.ListArray, is_fallback: np.ndarray, n_chars: np.ndarray
    ) -> pa.StructArray:
        offsets = arrays.get_offsets(ids)
        counts = arrays.value_counts(ids)
        n_tokens = np.maximum(np.diff(offsets), 1)
        freqs = arrays.flatten_values(counts)
        entropy = (
            np.log2(n_tokens)
            - arrays.reduce_rows(freqs * np.log2(freqs), arrays.get_offsets(counts))
            / n_tokens
        )
        metrics = {
            "n_tokens": np.diff(offsets),
            "chars_per_token": n_chars / n_tokens,
            "fallback_share": arrays.reduce_rows(
                is_fallback.take(arrays.flatten_values(ids)), offsets
            )
            / n_tokens,
            "entropy": entropy / np.log2(1 + 1 / (1 / n_tokens + 1 / ENTROPY_PLATEAU)),
        }
        return pa.record_batch(metrics).to_struct_array()


def _get_metric_specs(
    rules: QualityRules,
) -> list[tuple[Column, str, tuple[float, float]]]:
    """Return (fertility struct, metric name, minimum tolerance) for each vocabulary and metric."""
    fertilities = [col("fertility")[i] for i in range(len(rules.vocabularies))]
    return [
        (fertility, *spec)
        for fertility in fertilities
        for spec in zip(FERTILITY_METRICS, rules.least_reach)
    ]


def _is_within_tolerance(
    fertility: Column,
    name: str,
    low: Column,
    high: Column,
    tolerance: Sequence[Column | float],
) -> Column:
    """Check whether a metric is between ``low`` and ``high``, with a tolerance that widens for short texts."""
    scale = 1 + sqrt(try_divide(lit(SHORT_TOKENS), fertility["n_tokens"]))
    return fertility[name].between(
        low - tolerance[0] * scale, high + tolerance[1] * scale
    )


def _compute_quartiles(rules: QualityRules, condition: Column) -> Column:
    """Compute each metric's exact quartiles over rows matching ``condition``. Rounding keeps group histograms small."""
    rounded = (
        floor(fertility[name] * 1000) / 1000
        for fertility, name, _ in _get_metric_specs(rules)
    )
    return array(
        *(percentile(when(condition, value), [0.25, 0.5, 0.75]) for value in rounded)
    )


def _compute_metric_band(metric_index: int, rules: QualityRules) -> Column:
    """Compute a metric's band as [low, high, lower tolerance, upper tolerance]."""
    _, name, min_tolerance = _get_metric_specs(rules)[metric_index]
    overall = col("overall")[metric_index]
    q1, median, q3 = (coalesce(col("core")[metric_index], overall)[i] for i in range(3))
    spread = 2 * least(median - q1, q3 - median)
    # If most texts are low quality, prose lies above them at the upper quartile, so the band must include it.
    high = median if name == "fallback_share" else greatest(median, overall[2])
    return array(
        median,
        high,
        *(greatest(rules.spreads * spread, lit(minimum)) for minimum in min_tolerance),
    )


def _compute_group_bands(
    profiled: DataFrame, key: str, rules: QualityRules
) -> MaterializedResult:
    """Compute bands for each sufficiently large group from its ``overall`` and ``core`` quartiles."""
    deduplicated = (
        profiled.filter(isnull("fixed_rule"))
        .groupBy(key, "sketch")
        .agg(F.min("fertility").alias("fertility"))
    )
    groups = deduplicated.groupBy(key).agg(
        _compute_quartiles(rules, lit(True)).alias("overall"), count("*").alias("size")
    )
    large_groups = materialize_with_metrics(
        groups.filter(col("size") >= rules.min_group).drop("size")
    )
    in_core = lit(True)
    for metric_index, (fertility, name, min_tolerance) in enumerate(
        _get_metric_specs(rules)
    ):
        median = col("overall")[metric_index][1]
        in_core &= _is_within_tolerance(fertility, name, median, median, min_tolerance)
    flagged = join_materialized(
        deduplicated, large_groups, [key], "inner", salt_by=["sketch"]
    ).withColumn("in_core", in_core)
    quartiles = first("overall").alias("overall"), _compute_quartiles(
        rules, col("in_core")
    ).alias("core")
    bands = array(
        *(_compute_metric_band(i, rules) for i in range(len(_get_metric_specs(rules))))
    )
    return materialize_with_metrics(
        flagged.groupBy(key).agg(*quartiles).select(key, bands.alias(f"{key}_bands"))
    )


def _first_failed_fixed_rule(rules: QualityRules) -> Column:
    """Return the name of the first corpus-independent rule that a document fails, or null if all pass."""
    bytes_per_token = try_divide("word_bytes", array_min("fertility.n_tokens"))
    limits = from_json(
        lit(json.dumps(dict(rules.outer_limits))), "map<string, array<double>>"
    )[col("script")]
    return (
        when(col("base_failed"), "base")
        .when(array_min("fertility.entropy") < rules.min_entropy, "entropy")
        .when(col("script") == "Common", "no_letters")
        .when(bytes_per_token < limits[0], "chars_per_token")
        .when(array_min("fertility.fallback_share") > limits[1], "fallback_share")
    )


def _first_failed_rule(rules: QualityRules) -> Column:
    """Return the name of the first rule that a document fails, or null if all pass."""
    checks = []
    bands = coalesce("language_bands", "script_bands")
    for metric_index, (fertility, name, _) in enumerate(_get_metric_specs(rules)):
        low, high, *tolerance = (bands[metric_index][i] for i in range(4))
        checks.append(
            (name, ~_is_within_tolerance(fertility, name, low, high, tolerance))
        )
    return coalesce("fixed_rule", *(when(failed, name) for name, failed in checks))


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, *passthrough_cols: Column
) -> DataFrame:
    """Materialize the metrics once, fit bands to them, and check each document against the rules."""
    lang = col("lang") if "lang" in docs.columns else lit(None)
    metrics = map_texts(
        _TextProfiler(rules.vocabularies).measure, "text", _TextProfiler.SCHEMA
    )
    n_words = col("figures.n_words")
    n_repeat_words = col("figures.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    profiled = materialize(
        repartition_small_scan(docs)
        .select(
            *passthrough_cols, "doc_id", lang.alias("lang"), metrics.alias("figures")
        )
        .select("*", "figures.*", base_failed.alias("base_failed"))
        .withColumn("language", xxhash64("lang", "script"))
        .withColumn("fixed_rule", _first_failed_fixed_rule(rules))
        .drop("lang", "figures", "word_bytes")
    )
    with_bands = profiled
    for key in ("language", "script"):
        with_bands = join_materialized(
            with_bands,
            _compute_group_bands(profiled, key, rules),
            [key],
            "left",
            salt_by=["doc_id"],
        )
    return with_bands.withColumn("broken_rule", _first_failed_rule(rules)).withColumn(
        "kept", isnull("broken_rule")
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the rules for each row of ``doc_id``, ``text`` and optional ``lang``; other columns are ignored.

    The result has the base counts and ``base_failed``, then ``kept``, ``broken_rule``, the dominant ``script`` and
    the ``fertility`` under each vocabulary. ``entropy`` is normalised by that expected of prose of the same length.

    A null or empty text has no words and fails the base rules. A null ``lang`` is treated as its own language.
    Duplicate rows and null ids are evaluated normally. Band limits are inclusive. Empty input returns an empty result.
    """
    evaluated = _evaluate_rules(docs, rules)
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "broken_rule",
        "script",
        "fertility",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged. Texts are not shuffled to join them to their results."""
    return (
        _evaluate_rules(docs, rules, row_as_struct(docs)).filter("kept").select("row.*")
    )
