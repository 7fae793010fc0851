"""Nearest-neighbour search by multi-index hashing (Norouzi et al., 2012) over learned codes (Gong and Lazebnik, 2011).

A vector's binary code holds the signs of its principal components after a rotation learned to minimise quantisation
error. Codes are split into substrings, each with its own hash table. By the pigeonhole principle, two codes within a
Hamming radius are within a fraction of that radius in at least one substring, so probing the tables finds every such
code. The candidates are then re-ranked by exact Euclidean distance.

The index is sharded by id hash, so duplicate vectors cannot cause skew, and every query block is searched against
every shard. Vectors are excluded from both the index and the queries if they are null or all zero, contain a null or
non-finite component, have a null id, or do not have the most common dimension. Rows with the same id are deduplicated,
keeping the smallest distance.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
)

from reelmill.llm import arrays
from reelmill.llm.frames import hash_sample
from reelmill.operators.joins import repartition_for_parallelism
from reelmill.operators.picking import top_n_per_key
from reelmill.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger("reelmill")

CODE_BITS = 64
SHARD_ROWS = 65_536
BLOCK_QUERIES = 32_768
MAX_TRAINING_ROWS = 10_000
CALIBRATION_QUERIES = 200
ROTATION_STEPS = 50
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, hamming int"


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes with one bit per column of ``projection``."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Coder":
        """Fit by iterative quantisation (ITQ), alternately binarising the data and solving for the best rotation.

        The sample is deduplicated, median-centred and L2-normalised so that duplicates and outliers cannot dominate.
        """
        sample = np.unique(sample, axis=0)
        centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
        normalised = (sample - centre) / np.where(norms > 0, norms, 1)
        axes = np.linalg.eigh(normalised.T @ normalised)[1][:, -CODE_BITS:]
        components = normalised @ axes
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(axes.shape[1],) * 2)
        )[0]
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(
                components.T @ np.where(components @ rotation > 0, 1.0, -1.0)
            )
            rotation = u @ vt
        return cls(centre, axes @ rotation)

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = ((vectors - self.centre) @ self.projection > 0).astype(np.uint64)
        return (
            (signs << np.arange(self.bits, dtype=np.uint64)).sum(axis=1).view(np.int64)
        )


class _SubstringHashTable:
    """A hash table of a shard's rows, keyed by the ``width``-bit code substring starting at bit ``shift``."""

    def __init__(self, codes: np.ndarray, shift: int, width: int):
        self.shift, self.width = shift, width
        keys = self._substring(codes)
        self.rows = np.argsort(keys)
        self.sizes = np.bincount(keys, minlength=1 << width)
        self.starts = arrays.lengths_to_offsets(self.sizes)
        popcounts = np.bitwise_count(np.arange(1 << width))
        self.flips = np.argsort(popcounts, kind="stable")
        self.flips_below = arrays.lengths_to_offsets(np.bincount(popcounts))

    def probe(self, code: np.int64, radius: int) -> np.ndarray:
        keys = (
            self._substring(code)
            ^ self.flips[: self.flips_below[min(radius, self.width) + 1]]
        )
        return self.rows[arrays.concat_ranges(self.starts[keys], self.sizes[keys])]

    def _substring(self, codes: np.ndarray) -> np.ndarray:
        return codes >> self.shift & (1 << self.width) - 1


def hamming(codes: np.ndarray, code: np.int64) -> np.ndarray:
    return np.bitwise_count((codes ^ code).view(np.uint64))


class MultiIndex:
    """Hash tables over substrings of about log2(rows) bits, giving about one row per bucket."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.codes = codes
        num_tables = -(-bits // max(len(codes).bit_length(), 4))
        offsets = [bits * i // num_tables for i in range(num_tables + 1)]
        self.tables = [
            _SubstringHashTable(codes, start, end - start)
            for start, end in zip(offsets, offsets[1:])
        ]

    def within(self, code: np.int64, radius: int) -> np.ndarray:
        """Return the indices of exactly those rows within Hamming distance ``radius`` of ``code``.

        With radius = tables * sub_radius + remainder, a code is outside the radius if it differs by more than
        ``sub_radius`` bits in each of the first ``remainder + 1`` substrings and by at least that many in all others.
        """
        sub_radius, remainder = divmod(radius, len(self.tables))
        is_candidate = np.zeros(len(self.codes), bool)
        for i, table in enumerate(self.tables):
            is_candidate[table.probe(code, sub_radius - (i > remainder))] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[hamming(self.codes[candidates], code) <= radius]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return (
        arrays.flatten_values(pa.chunked_array(vectors).combine_chunks())
        .astype(float)
        .reshape(-1, dimension)
    )


def _rank_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return, for each row, the number of earlier rows with an identical vector."""
    indices = np.arange(len(vectors) + 1)
    group_ids = (
        arrays.to_binary_array(vectors.ravel(), indices * vectors.shape[1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.argsort(group_ids, kind="stable")
    ranks = np.empty(len(vectors), int)
    ranks[order] = (
        indices[:-1]
        - arrays.lengths_to_offsets(np.bincount(group_ids))[group_ids[order]]
    )
    return ranks


def _search_tile(
    shard: pa.Table, query_block: pa.Table, coder: Coder, count: int, radius: int | None
) -> pa.Table:
    """Find each query's nearest neighbours in one shard within ``radius``, or by brute force if ``radius`` is None."""
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    codes = shard["code"].to_numpy()
    vectors, queries = (
        _to_matrix(side["embedding"], len(coder.centre))
        for side in (shard, query_block)
    )
    max_candidates = count + len(ids) - len(np.unique(ids))
    # Ties are broken by smallest id, so duplicate vectors beyond the limit can never be in the top k.
    is_eligible = _rank_duplicates(vectors) <= max_candidates
    ids = ids[is_eligible]
    codes = codes[is_eligible]
    vectors = vectors[is_eligible]
    index = None if radius is None else MultiIndex(codes, coder.bits)
    matches = [(ids[:0], ids[:0], np.zeros(0), np.zeros(0, np.int32))]
    for query_id, code, query in zip(
        query_block["vec_id"].to_numpy(), query_block["code"].to_numpy(), queries
    ):
        rows = np.arange(len(ids)) if radius is None else index.within(code, radius)
        rows = rows[ids[rows] != query_id]
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        if len(rows) > max_candidates:
            within_cutoff = (
                distances <= np.partition(distances, max_candidates)[max_candidates]
            )
            rows = rows[within_cutoff]
            distances = distances[within_cutoff]
        order = np.argsort(distances, kind="stable")[:max_candidates]
        top_k = order[
            np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:count]
        ]
        matches.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                distances[top_k],
                hamming(codes[rows[top_k]], code),
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))),
        ["query_id", "vec_id", "score", "hamming"],
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding"
    )


def _encode_vectors(vectors: DataFrame, coder: Coder) -> MaterializedResult:
    def encode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(coder.codes(_to_matrix(batch, len(coder.centre))))

    valid_df = _filter_valid_vectors(vectors).filter(
        size("embedding") == len(coder.centre)
    )
    return materialize_with_metrics(
        valid_df.withColumn("code", arrow_udf(encode_batch, "bigint")("embedding"))
    )


@dataclass(frozen=True)
class HammingIndex:
    """An index of valid vectors and their codes, with the search ``radius`` and the ``recall`` measured at it."""

    coded: MaterializedResult
    coder: Coder
    shard_rows: int
    radius: int = 0
    recall: float = 1.0

    def search(self, queries: DataFrame, count: int = 10) -> DataFrame:
        """Return each query's ``count`` approximate nearest neighbours (all, if fewer exist), excluding its own id.

        The result has ``query_id``, ``rank``, ``vec_id``, the exact distance as ``score``, and the ``hamming`` distance.
        Ties are broken by smallest id. Queries with too few matches are retried with a larger radius.
        """
        pending = _encode_vectors(queries, self.coder)
        radius = self.radius
        results = []
        while radius < self.coder.bits and pending.count:
            matches = materialize(self._nearest(pending, count, radius))
            completed_ids = matches.filter(col("rank") == count).select("query_id")
            pending = materialize_with_metrics(
                pending.rows.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            results.append(
                matches.join(completed_ids, "query_id", "left_semi")
                if pending.count
                else matches
            )
            radius += radius // 2 + 2
        if pending.count or not results:
            results.append(self._nearest(pending, count, radius))
        return reduce(DataFrame.unionByName, results)

    def brute_force(self, queries: DataFrame, count: int = 10) -> DataFrame:
        """Run an exact version of ``search`` by comparing each query with every row."""
        return self._nearest(_encode_vectors(queries, self.coder), count, None)

    def _nearest(
        self, queries: MaterializedResult, count: int, radius: int | None
    ) -> DataFrame:
        num_cores = queries.rows.sparkSession.sparkContext.defaultParallelism
        num_blocks = queries.count // BLOCK_QUERIES + 1
        num_shards = max(
            self.coded.count // self.shard_rows + 1, num_cores // num_blocks
        )

        def group_by_tile(
            rows: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ):
            bucketed_df = rows.withColumn(
                bucket_col, pmod(F.hash("vec_id"), lit(num_buckets))
            )
            replicated_df = bucketed_df.withColumn(
                replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            return repartition_for_parallelism(replicated_df, "shard", "block").groupBy(
                "shard", "block"
            )

        unique_queries = queries.rows.groupBy("vec_id").agg(
            F.min(struct("embedding", "code")).alias("vector")
        )
        tiles = group_by_tile(
            self.coded.rows, "shard", num_shards, "block", num_blocks
        ).cogroup(
            group_by_tile(
                unique_queries.select("vec_id", "vector.*"),
                "block",
                num_blocks,
                "shard",
                num_shards,
            )
        )
        coder = self.coder
        matches = tiles.applyInArrow(
            lambda shard, block: _search_tile(shard, block, coder, count, radius),
            MATCHES_SCHEMA,
        )
        nearest = top_n_per_key(matches, ["query_id"], ["score", "vec_id"], count)
        return nearest.select(
            "query_id", col("position").alias("rank"), "vec_id", "score", "hamming"
        )


def _compute_ground_truth_radii(
    encoded: MaterializedResult, coder: Coder, count: int, num_queries: int
) -> np.ndarray:
    """Return the Hamming distances from sampled rows to their exact nearest neighbours, using one scan of the index."""
    queries = hash_sample(
        encoded.rows, ["code", "vec_id"], num_queries, encoded.count
    ).toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_tile(
                pa.table(batch), queries, coder, count, None
            ).to_batches()

    nearest = top_n_per_key(
        encoded.rows.mapInArrow(search_partition, MATCHES_SCHEMA),
        ["query_id"],
        ["score", "vec_id"],
        count,
    )
    return nearest.toArrow()["hamming"].to_numpy()


def build_index(
    vectors: DataFrame,
    count: int = 10,
    target_recall: float = 0.97,
    fit_rows: int = MAX_TRAINING_ROWS,
    num_calibration_queries: int = CALIBRATION_QUERIES,
    shard_rows: int = SHARD_ROWS,
) -> HammingIndex:
    """Index all valid rows of ``vec_id`` and ``embedding``. An empty index returns no matches.

    The rotation is learned from at most ``fit_rows`` rows. Up to ``num_calibration_queries`` rows are then searched
    against all rows by brute force to choose the smallest radius that achieves ``target_recall`` on their ``count``
    exact nearest neighbours.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(size("embedding").alias("dimension")).count()
    dimension, total = dimension_counts.orderBy(desc("count"), "dimension").first() or (
        1,
        0,
    )
    sample = materialize_with_metrics(
        hash_sample(
            valid_df.filter(size("embedding") == dimension), ["vec_id"], fit_rows, total
        )
    )
    coder = Coder.fit(_to_matrix(sample.rows.toArrow()["embedding"], dimension))
    index = HammingIndex(_encode_vectors(vectors, coder), coder, shard_rows)
    distances = _compute_ground_truth_radii(
        index.coded, coder, count, num_calibration_queries
    )
    if len(distances):
        radius = int(np.quantile(distances, target_recall, method="inverted_cdf"))
        index = replace(
            index, radius=radius, recall=float((distances <= radius).mean())
        )
    log.info(
        "indexed %d vectors: radius %d of %d bits, recall %.3f",
        total,
        index.radius,
        coder.bits,
        index.recall,
    )
    return index
