"""Multiset (bag) difference and sampling, with duplicates counted and null-safe equality.

A multiset is represented as distinct rows with a ``copies`` count. Spark's ``exceptAll`` expands all
copies of a row in one task; here they are expanded in chunks across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64

from reelmill.operators.joins import repartition_for_parallelism

COPIES_PER_CHUNK = 100_000
HASH_RANGE = 2**53


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows more frequent in ``left`` than ``right``, with the excess as ``copies``. Columns match by position."""
    signed_counts = left.withColumn("copies", lit(1)).union(
        right.withColumn("copies", lit(-1))
    )
    return (
        signed_counts.groupBy(*left.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )


def explode_copies(multiset: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Explode a multiset to one row per copy, numbered from 1 in ``copy_no``."""
    copies = col("copies")
    start = col("chunk_start")
    single_chunk = multiset.filter(copies <= chunk).withColumn("chunk_start", lit(1))
    multi_chunk = multiset.filter(copies > chunk).withColumn(
        "chunk_start", explode(sequence(lit(1), copies, lit(chunk)))
    )
    chunks = single_chunk.unionByName(
        repartition_for_parallelism(multi_chunk, *multi_chunk.columns)
    )
    copy_numbers = sequence(start, least(start + (chunk - 1), copies))
    return chunks.withColumn("copy_no", explode(copy_numbers)).drop(
        "copies", "chunk_start"
    )


def sample_multiset(multiset: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample each copy with probability ``size / bag_rows``, giving about ``size`` rows, or all if there are fewer.

    Sampling hashes the row, its copy number and the seed, so it is independent of partitioning and
    row order, and deterministic across task retries.
    """
    copies = explode_copies(multiset)
    hash_fraction = (
        pmod(xxhash64(lit(seed), *copies.columns), lit(HASH_RANGE)) / HASH_RANGE
    )
    with_total = copies.withColumn("bag_rows", multiset.agg(F.sum("copies")).scalar())
    return with_total.filter(hash_fraction * col("bag_rows") < size).drop("copy_no")
