"""Candidate pair generation for similarity joins, with oversized blocks handled separately.

Potentially similar texts share a block. Templated titles ("Episode 1.2") make a few blocks so large
that pairing their members would take quadratic time. Texts in these blocks are returned unpaired,
for a fallback method that costs more per text but is robust to skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from reelmill.operators.joins import skew_join, union_by_name
from reelmill.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class BlockingCandidates:
    """Candidate pairs and the texts left unpaired.

    ``pairs`` (query, entry) may contain duplicates. ``crowd`` (text, is_query) holds the texts in oversized
    blocks, or is None if there are no such blocks.
    """

    pairs: DataFrame
    crowd: DataFrame | None


def generate_block_candidates(
    queries: DataFrame, entries: DataFrame, pairs_per_text: Column
) -> BlockingCandidates:
    """Join the ``(text, block)`` rows of both sides on ``block``, skipping oversized blocks.

    A block is oversized if its pair count would exceed the sum of its members' ``pairs_per_text``.
    The number of pairs therefore grows linearly with the number of texts.
    """
    members = union_by_name(
        queries.withColumn("is_query", lit(True)),
        entries.withColumn("is_query", lit(False)),
    )
    n_pairs = count_if("is_query").cast("double") * count_if(~col("is_query"))
    block_stats = members.groupBy("block").agg(
        n_pairs.alias("n_pairs"), F.sum(pairs_per_text).alias("budget")
    )
    is_oversized = col("n_pairs") > col("budget")
    # Few blocks have members on both sides, so filtering to them leaves few texts to shuffle downstream.
    shared_blocks = materialize_with_metrics(
        block_stats.filter("n_pairs > 0"), n_crowded=count_if(is_oversized)
    )

    def filter_by_block(df: DataFrame, condition: Column) -> DataFrame:
        return skew_join(
            df, shared_blocks.rows.filter(condition), ["block"], "left_semi"
        )

    # The planner estimates exploded rows at their pre-explode size, so hint a sort-merge join to prevent a broadcast.
    pairs = skew_join(
        filter_by_block(queries, ~is_oversized).withColumnRenamed("text", "query"),
        filter_by_block(entries, ~is_oversized)
        .withColumnRenamed("text", "entry")
        .hint("merge"),
        ["block"],
    )
    oversized_members = None
    if shared_blocks.figures["n_crowded"]:
        oversized_members = materialize(
            filter_by_block(members, is_oversized).select("text", "is_query").distinct()
        )
    return BlockingCandidates(pairs.select("query", "entry"), oversized_members)
