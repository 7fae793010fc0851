"""Skew-tolerant join, union and repartitioning helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

# Hot keys are split into salt buckets of at most 1 / SALT_BUCKETS_PER_TASK of an average task's rows.
SALT_BUCKETS_PER_TASK = 2


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to keep the cluster busy."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, which tends to be too high."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of ``left_df`` by its ``salt_by`` columns.

    An extra pass over ``left_df`` counts rows per key. Each hot key gets salts in proportion to its share of the rows,
    and only hot keys are replicated in ``right_df``. There are fewer hot keys than salt buckets, which bounds the
    broadcast. Unlike ``skew_join``, this does not depend on adaptive query execution (AQE). Salting is skipped
    when ``right_df`` is small enough to broadcast, since ``left_df`` is then not shuffled at all.
    """
    if (
        estimate_size_in_bytes(right_df)
        <= left_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return left_df.join(broadcast(right_df), list(keys), how)
    n_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(left_df.sparkSession)
    # A struct is never null, so the joins below push no filter into this count and it is computed once.
    join_key = struct(*keys)
    key_counts_df = left_df.groupBy(join_key.alias("_hot_key")).agg(
        count("*").alias("_rows")
    )
    n_salts = ceil(
        try_divide(col("_rows") * n_buckets, key_counts_df.agg(F.sum("_rows")).scalar())
    )
    hot_keys_df = broadcast(
        key_counts_df.select("_hot_key", n_salts.alias("_salts")).filter(
            col("_salts") > 1
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, join_key == col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
        )

    salts_per_key = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*salt_by), salts_per_key)
    all_salts = explode(sequence(lit(0).cast("bigint"), salts_per_key - 1))
    return (
        with_salt(left_df, row_salt)
        .join(with_salt(right_df, all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which AQE can always split a hot key of ``left_df`` across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later step relies
    on the join's partitioning. That fails whenever an input or the output is grouped by the same key,
    which is the usual case. Adding a join column derived from the key forces dedicated shuffles
    for the join. A side that turns out to be small is still broadcast.

    Spark measures skew in compressed bytes, which hides skew caused by duplicate rows, so deduplicate first.
    """
    key_hash = F.hash(col(keys[0]).cast("string"))
    joined_df = left_df.withColumn("_echo", key_hash).join(
        right_df.withColumn("_echo", key_hash), [*keys, "_echo"], how
    )
    return joined_df.drop("_echo")


def repartition_for_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by the given columns so that a compute-heavy step uses all cores.

    The partition count is explicit because AQE would otherwise coalesce the partitions based on their size in bytes.
    """
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *columns)


def filter_new_keys(df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``target_df``. Duplicate and null keys in the target are safe."""
    return df.join(target_df.select(key).distinct(), key, "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def flag_key_presence(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per non-null key in any source, with a flag per source indicating whether it contains the key.

    This replaces any combination of semi and anti joins with one shuffle, and duplicates are aggregated map-side.
    """
    tagged_df = union_by_name(
        *(df.select(key, lit(name).alias("source")) for name, df in sources.items())
    )
    flags = [bool_or(col("source") == name).alias(name) for name in sources]
    return tagged_df.filter(col(key).isNotNull()).groupBy(key).agg(*flags)
