"""Compute code lengths with prediction by partial matching (PPM; Cleary and Witten, 1984), using Moffat's escape method C.

N-gram counts are rows of ``lang``, ``gram`` and ``count``. Small models are loaded as full trees in a single task's
memory. Models of any size can be sharded by branch and evaluated in Spark, with identical results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from reelmill.llm import arrays
from reelmill.operators.joins import repartition_for_parallelism
from reelmill.sources.scratch import MaterializedResult

# Sentinel bytes that never occur in UTF-8: start-of-text padding, and a placeholder context that matches no text.
PADDING, ELSEWHERE = 0xFF, 0xFE
TWO_BYTE_MASK = 0xFFFF


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the lowercased texts and each text's offsets.

    Each n-gram packs a byte and the ``order`` preceding bytes into one integer, earliest byte most significant.
    """
    buffer, offsets = arrays.get_byte_buffer(pc.utf8_lower(texts))
    ngrams = buffer.astype(np.int64)
    for lag in range(1, order + 1):
        lagged = np.roll(buffer, lag)
        lagged[
            arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
        ] = PADDING
        ngrams.view(np.uint8)[lag::8] = lagged
    return ngrams, offsets


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (1 << 8 * num_bytes) - 1


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth, stored as sorted arrays. Each statistics array ends with a sentinel 0 for unseen keys."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    totals_in_parent: np.ndarray


class ContextTree:
    """A static PPM model for one language, holding next-byte counts for every context of up to ``order`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, node = np.unique(level_ngrams >> 8, return_inverse=True)
            parent_counts = level_counts
            if depth:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    arrays.search_sorted(parent.grams, _last_bytes(level_ngrams, depth))
                ]
            node_stats = (
                np.bincount(node, weights, len(contexts) + 1)
                for weights in (level_counts, None, parent_counts)
            )
            self.levels.append(
                _TreeLevel(
                    level_ngrams, np.append(level_counts, 0), contexts, *node_stats
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context.

        If the byte is unseen in a context, the model escapes to the next shorter context, with an escape count equal
        to the number of distinct bytes seen. Those bytes are then excluded, so all 256 probabilities sum to one.
        """
        probability = np.ones(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        excluded_total = excluded_distinct = 0
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams, depth + 1)
            node = arrays.search_sorted(level.contexts, suffixes >> 8)
            count = level.counts[arrays.search_sorted(level.grams, suffixes)]
            total = level.totals[node] - excluded_total
            distinct = level.kinds[node] - excluded_distinct
            is_active = is_pending & (distinct > 0)
            probability[is_active] *= (
                np.where(count > 0, count, distinct)[is_active]
                / (total + distinct)[is_active]
            )
            is_pending &= count == 0
            excluded_total = level.totals_in_parent[node]
            excluded_distinct = level.kinds[node]
        probability[is_pending] /= 256 - excluded_distinct[is_pending]
        return -np.log2(probability)


def _get_language_counts(counts: pa.Table, lang: str) -> tuple[np.ndarray, np.ndarray]:
    lang_counts = counts.filter(pc.equal(counts["lang"], lang))
    return lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()


def build_full_trees(
    counts: pa.Table, languages: Sequence[str], order: int
) -> list[ContextTree]:
    """Build a full context tree for each language."""
    return [
        ContextTree(*_get_language_counts(counts, lang), order) for lang in languages
    ]


def _build_partial_tree(
    branches: pa.Table, byte_pairs: pa.Table, lang: str, order: int
) -> ContextTree:
    """Build a tree that is exact for the given branches, pooling other counts to keep the top two levels complete."""
    (ngrams, counts), (pairs, pair_counts) = _get_language_counts(
        branches, lang
    ), _get_language_counts(byte_pairs, lang)
    pooled = ELSEWHERE << 16 | np.concatenate([pairs, ngrams & TWO_BYTE_MASK])
    return ContextTree(
        np.concatenate([ngrams, pooled]),
        np.concatenate([counts, pair_counts, -counts]),
        order,
    )


def build_code_length_table(
    queries: MaterializedResult,
    counts: MaterializedResult,
    languages: Sequence[str],
    order: int,
    ngrams_per_shard: int,
) -> DataFrame:
    """Return each ``gram`` in ``queries`` with its code length per language as ``bits``. Requires ``order`` >= 2.

    A branch holds all contexts that end in the same two bytes: at order 3, at most 65,536 n-grams per language.
    Branches are hash-partitioned into shards of about ``ngrams_per_shard`` n-grams. Every shard also receives all
    byte-pair counts, which are likewise limited to 65,536 per language.
    """
    pair = col("gram").bitwiseAND(TWO_BYTE_MASK).alias("gram")
    byte_pairs = (
        counts.rows.groupBy("lang", pair).agg(F.sum("count").alias("count")).toArrow()
    )

    def evaluate_shard(shard_queries: pa.Table, branches: pa.Table) -> pa.Table:
        ngrams = shard_queries["gram"].to_numpy()
        bits = [
            _build_partial_tree(branches, byte_pairs, lang, order).code_lengths(ngrams)
            for lang in languages
        ]
        return pa.table(
            {"gram": ngrams, "bits": arrays.matrix_to_list_array(np.column_stack(bits))}
        )

    branch = shiftright("gram", 8).bitwiseAND(TWO_BYTE_MASK)
    shard = pmod(
        F.hash(branch), lit((queries.count + counts.count) // ngrams_per_shard + 1)
    )
    grouped_queries, grouped_counts = (
        repartition_for_parallelism(
            side.rows.withColumn("shard", shard), "shard"
        ).groupBy("shard")
        for side in (queries, counts)
    )
    return grouped_queries.cogroup(grouped_counts).applyInArrow(
        evaluate_shard, "gram bigint, bits array<double>"
    )
