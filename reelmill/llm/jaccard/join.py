"""Jaccard similarity join and near-duplicate clustering.

1. Count the shingles each document shares with others in a single pass. Most documents have an entirely unique
   prefix and are pruned. Identical sets are deduplicated to one representative.
2. Build prefixes for the remaining sets in ascending document frequency order.
3. Assign sets with overlapping prefixes to a common bucket (the ``hub`` column). Each bucket is split into blocks of
   bounded size, and each pair of blocks forms a tile that is joined within one task.

For clustering, a cheap MinHash pass runs before step 3 and joins sets with equal hashes. It connects most of any large
near-duplicate cluster in linear time, so the exact pass only compares sets that are not yet connected.

In all functions, a text that is null or has no words has an empty set and matches nothing. Rows with the same
``doc_id`` are one document; if their texts differ, the one with the most shingles is used. Rows with a null ``doc_id``
and other columns are ignored, and empty input gives empty output. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from reelmill.llm.frames import (
    repartition_small_scan,
    ensure_deterministic_order,
    join_materialized,
    map_texts,
    text_or_empty,
    row_as_struct,
)
from reelmill.llm.jaccard import frequencies, tiles
from reelmill.llm.jaccard.frequencies import FINGERPRINT_COLUMNS
from reelmill.llm.jaccard.shingles import SimilarityConfig, build_shingle_sets
from reelmill.operators.graphs import connected_components
from reelmill.operators.joins import get_shuffle_parallelism
from reelmill.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

BLOCK_SHINGLES = 500_000
BLOCK_SETS = 2048
MIN_BLOCK_SETS = 32


class SimilarityJoinResult(NamedTuple):
    """``pairs`` of representatives (``low``, ``high``, ``jaccard``), and each document's ``representative``."""

    pairs: DataFrame
    members: DataFrame


class _BlockSizes(NamedTuple):
    """Block weights: ``even`` is the target that spreads a skewed bucket over all tasks; ``most`` is the task limit."""

    even: float
    most: int


def _assign_representatives(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's profile with its ``representative``, the smallest ID with the same non-empty set."""
    profiles = materialize(
        frequencies.profile_documents(
            ensure_deterministic_order(texts), similarity.width
        )
    )
    by_fingerprint = profiles.filter(
        (col("shared") >= col("size")) & (col("size") > 0)
    ).groupBy(*FINGERPRINT_COLUMNS)
    duplicates = by_fingerprint.agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    joined = join_materialized(
        profiles,
        materialize_with_metrics(duplicates),
        FINGERPRINT_COLUMNS,
        "left",
        salt_by=["doc_id"],
    )
    return joined.withColumn("representative", coalesce("first", "doc_id"))


def _build_join_entries(
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> MaterializedResult:
    """Return the representatives that could match, with shingles, prefix, initial ``label`` and block ``weight``."""
    has_min_overlap = (col("size") > 0) & (
        100 * col("shared") >= similarity.percent * col("size")
    )
    representatives = members.filter(
        has_min_overlap & (col("doc_id") == col("representative"))
    )
    candidates = materialize_with_metrics(
        representatives.select("doc_id", "size", "rows", FINGERPRINT_COLUMNS[0]),
        size=F.sum("size"),
        given=F.sum("rows"),
    )

    def shingle_and_fingerprint(batch: pa.Array) -> pa.StructArray:
        shingle_sets = build_shingle_sets(batch, similarity.width)
        return pa.StructArray.from_arrays(
            [shingle_sets, frequencies.compute_fingerprints(shingle_sets)[0]],
            ["shingles", "sum"],
        )

    shingle_struct = map_texts(
        shingle_and_fingerprint, "text", "struct<shingles: array<bigint>, sum: bigint>"
    )
    shingled = join_materialized(texts, candidates, ["doc_id"], "inner").select(
        "doc_id", FINGERPRINT_COLUMNS[0], inline(array(shingle_struct))
    )
    shingle_sets = shingled.filter(col("sum") == col(FINGERPRINT_COLUMNS[0])).select(
        "doc_id", "shingles"
    )
    if candidates.figures["given"] != candidates.count:
        shingle_sets = shingle_sets.dropDuplicates(["doc_id"])
    entries = frequencies.build_frequency_prefixes(
        shingle_sets, candidates.figures["size"] or 0, similarity
    )
    columns = {
        "label": col("doc_id"),
        "weight": greatest("size", lit(block_shingles // BLOCK_SETS)),
    }
    return materialize_with_metrics(
        entries.withColumns(columns), weight=F.sum("weight")
    )


def _compute_block_sizes(
    entries: MaterializedResult, block_shingles: int
) -> _BlockSizes:
    total_weight = entries.figures["weight"] or 1
    weight_per_task = total_weight / min(
        get_shuffle_parallelism(entries.rows.sparkSession),
        entries.count / MIN_BLOCK_SETS + 1,
    )
    return _BlockSizes(float(min(weight_per_task, block_shingles)), block_shingles)


def _join_tiles(
    blocked_entries: DataFrame,
    join_fn: Callable,
    similarity: SimilarityConfig,
    schema: str,
) -> DataFrame:
    """Apply ``join_fn`` to each tile: rows with the same ``hub`` and unordered ``block``/``other_block`` pair."""
    tile_keys = {
        "first": least("block", "other_block"),
        "second": greatest("block", "other_block"),
    }
    entries = blocked_entries.select(
        "hub",
        "block",
        "other_block",
        "doc_id",
        "label",
        "oddness",
        "prefix",
        "shingles",
    )
    # Tile sizes are skewed. Range partitioning balances them; hash partitioning could put several large ones in a task.
    partitioned = entries.withColumns(tile_keys).repartitionByRange(
        get_shuffle_parallelism(entries.sparkSession), "hub", *tile_keys
    )
    return partitioned.groupBy("hub", *tile_keys).applyInArrow(
        lambda tile_entries: join_fn(tile_entries, similarity), schema
    )


def _block_by_min_hash(entries: DataFrame, block_sizes: _BlockSizes) -> DataFrame:
    """Bucket sets by MinHash. Salt skewed buckets into blocks, replicating the lowest-``oddness`` set to each."""
    bucketed = entries.withColumn("hub", explode("min_hashes"))
    bucket_stats = bucketed.groupBy("hub").agg(
        ceil(F.sum("weight") / greatest(F.max("weight"), lit(block_sizes.even))).alias(
            "blocks"
        ),
        min_by("doc_id", "oddness").alias("centre"),
    )
    with_stats = join_materialized(
        bucketed,
        materialize_with_metrics(bucket_stats.filter(col("blocks") > 1)),
        ["hub"],
        "left",
        salt_by=["doc_id"],
    )
    salted_block = array(pmod(xxhash64("doc_id", "hub"), coalesce("blocks", lit(1))))
    blocks = when(
        col("doc_id") == col("centre"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(salted_block)
    return with_stats.withColumn("block", explode(blocks)).withColumn(
        "other_block", col("block")
    )


def _assign_prefix_buckets(entries: DataFrame) -> DataFrame:
    """Assign each set to its prefix buckets. ``leads`` marks those where it could be the smaller set of a match.

    A token's bucket is the minimum label of the sets containing it, so even a long prefix maps to few buckets. A token
    is skipped if all those sets have the same label, or if none of them has it in the indexed part of its prefix.
    """
    postings = entries.select(
        "doc_id",
        "label",
        "weight",
        "indexed",
        posexplode("prefix").alias("place", "token"),
    )
    any_indexed = bool_or(col("place") < col("indexed")).alias("leads")
    token_stats = postings.groupBy("token").agg(
        F.min("label").alias("hub"), F.max("label").alias("last"), any_indexed
    )
    token_buckets = materialize_with_metrics(
        token_stats.filter("leads and hub != last").select("token", "hub")
    )
    bucketed = join_materialized(
        postings, token_buckets, ["token"], "inner", salt_by=["doc_id"]
    )
    return materialize(
        bucketed.groupBy("doc_id", "hub", "label", "weight").agg(any_indexed)
    )


def _block_by_prefix(entries: DataFrame, block_sizes: _BlockSizes) -> DataFrame:
    """Co-locate every pair of sets that have different labels and pass the prefix filter.

    Two sets need no comparison if they share a label or if ``leads`` is false for both. In a skewed bucket, the largest
    such group by weight fills ``pure`` blocks, which are only paired with the ``mixed`` blocks of the remaining sets.
    """
    bucket_assignments = _assign_prefix_buckets(entries)
    group_keys = when(col("leads"), array("label")).otherwise(array("label", lit(None)))
    weight_aggs = F.sum("weight").alias("sum"), F.max("weight").alias("largest")
    group_stats = (
        bucket_assignments.withColumn("party", explode(group_keys))
        .groupBy("hub", "party")
        .agg(*weight_aggs)
    )
    total_weight = F.sum(when(col("party").isNotNull(), col("sum")))
    max_group_weight = F.max("sum")
    # Smaller blocks balance the load better, but each set is replicated once per block that its block is paired with.
    balanced_size = sqrt(
        greatest(total_weight - max_group_weight, lit(block_sizes.even))
        * block_sizes.even
    )
    block_size = greatest(least(balanced_size, lit(block_sizes.most)), F.max("largest"))
    bucket_stats = group_stats.groupBy("hub").agg(
        total_weight.alias("total"),
        max_by("party", "sum").alias("party"),
        ceil(max_group_weight / block_size).alias("pure"),
        ceil((total_weight - max_group_weight) / block_size).alias("mixed"),
    )
    skewed_buckets = materialize_with_metrics(
        bucket_stats.filter(col("total") > block_sizes.even)
    )
    with_stats = join_materialized(
        bucket_assignments, skewed_buckets, ["hub"], "left", salt_by=["doc_id"]
    ).fillna({"pure": 0, "mixed": 1})
    is_pure = (col("pure") > 0) & coalesce(col("label") == col("party"), ~col("leads"))
    salt = xxhash64("doc_id", "hub")
    num_mixed_blocks = col("mixed")
    block = when(is_pure, num_mixed_blocks + pmod(salt, "pure")).otherwise(
        pmod(salt, num_mixed_blocks)
    )
    num_paired_blocks = when(is_pure, num_mixed_blocks).otherwise(
        num_mixed_blocks + col("pure")
    )
    block_assignments = materialize_with_metrics(
        with_stats.select(
            "doc_id", "hub", block.alias("block"), num_paired_blocks.alias("partners")
        )
    )
    blocked_entries = join_materialized(entries, block_assignments, ["doc_id"], "inner")
    return blocked_entries.withColumn(
        "other_block", explode(sequence(lit(0), col("partners") - 1))
    )


def _find_label_merges(
    blocked_entries: DataFrame, similarity: SimilarityConfig
) -> MaterializedResult:
    """Map each ``label`` to the smallest label in its connected ``component``, omitting unchanged labels."""
    edges = _join_tiles(
        blocked_entries,
        tiles.merge_connected_labels,
        similarity,
        "low bigint, high bigint",
    )
    components = connected_components(edges, "low", "high", locality="high").toDF(
        "label", "component"
    )
    return materialize_with_metrics(components.filter(col("label") != col("component")))


def _relabel(df: DataFrame, merges: MaterializedResult) -> DataFrame:
    joined = join_materialized(df, merges, ["label"], "left", salt_by=["doc_id"])
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _prepare(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> tuple[DataFrame, DataFrame, _BlockSizes]:
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    texts = repartition_small_scan(texts.dropna(subset="doc_id"))
    members = _assign_representatives(texts, similarity)
    entries = _build_join_entries(texts, members, similarity, block_shingles)
    return members, entries.rows, _compute_block_sizes(entries, block_shingles)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the cluster's smallest ID) and ``representative`` per ``doc_id``.

    ``block_shingles`` limits memory use per task and does not affect the result.
    """
    members, entries, block_sizes = _prepare(docs, similarity, block_shingles)
    min_hash_merges = _find_label_merges(
        _block_by_min_hash(entries, block_sizes), similarity
    )
    prefix_merges = _find_label_merges(
        _block_by_prefix(_relabel(entries, min_hash_merges), block_sizes), similarity
    )
    labelled = _relabel(
        _relabel(members.withColumn("label", col("representative")), min_hash_merges),
        prefix_merges,
    )
    return labelled.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("label").alias("component_id"),
        "representative",
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct sets. Quadratic in cluster size, unlike ``cluster_near_duplicates``."""
    members, entries, block_sizes = _prepare(docs, similarity, block_shingles)
    blocked_entries = _block_by_prefix(entries, block_sizes)
    pairs = _join_tiles(
        blocked_entries,
        tiles.find_tile_pairs,
        similarity,
        "low bigint, high bigint, jaccard double",
    )
    return SimilarityJoinResult(
        pairs.distinct(), members.select("doc_id", "representative")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows for the smallest ``doc_id`` in each cluster, plus any rows with a null ``doc_id``."""
    clusters = cluster_near_duplicates(docs, similarity)
    duplicate_ids = materialize_with_metrics(
        clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return join_materialized(
        docs.select("doc_id", row_as_struct(docs)),
        duplicate_ids,
        ["doc_id"],
        "left_anti",
    ).select("row.*")
