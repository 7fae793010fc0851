"""Row numbers and lag values without sorting a whole key, or a whole table, in one task.

``with_previous_value`` and ``with_row_number_per_key`` take a ``bucket``: an expression that splits a key's rows into
contiguous ranges of the sort order, such as a timestamp truncated to the hour. Rows are sorted only within their
bucket, and at most two rows per bucket enter the window over the whole key.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from reelmill.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition id in the upper bits.
INDEX_BITS = 33


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add a ``previous`` column with the ``value`` of the preceding row of the same key, or null for the first row."""
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    flagged_df = df.withColumn("_bucket", bucket).withColumns(
        {
            "previous": lag(value).over(bucket_window),
            "_opens": lag(lit(False), default=True).over(bucket_window),
            "_closes": lead(lit(False), default=True).over(bucket_window),
        }
    )
    # The first and last rows of a key's buckets share one window partition (null bucket); other rows keep their bucket.
    inner_bucket = when(~(col("_opens") | col("_closes")), col("_bucket"))
    cross_bucket_lag = lag(value).over(
        Window.partitionBy(*keys, inner_bucket).orderBy(*order)
    )
    previous = when(col("_opens"), cross_bucket_lag).otherwise(col("previous"))
    return flagged_df.withColumn("previous", previous).drop(
        "_bucket", "_opens", "_closes"
    )


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    at_most: Column | None = None,
) -> DataFrame:
    """Add the 1-based row number within each key as ``position``, and the key's row count as ``positions``.

    With ``at_most``, only rows up to that position are returned, and later buckets are never sorted.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    key_window = Window.partitionBy(*keys)
    bucket_sizes_df = bucketed_df.groupBy(*keys, "_bucket").agg(
        count("*").alias("_size")
    )
    # A struct is never null, so the join keeps null keys and adds no filter that would make its input plans diverge.
    join_key = struct(*keys, "_bucket")
    offsets_df = bucket_sizes_df.select(
        join_key.alias("_group"),
        (F.sum("_size").over(key_window.orderBy("_bucket")) - col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(key_window).alias("positions"),
    )
    if at_most is not None:
        offsets_df = offsets_df.filter(col("_offset") < at_most)
    position = col("_offset") + row_number().over(
        Window.partitionBy("_group").orderBy(*order)
    )
    numbered_df = (
        bucketed_df.withColumn("_group", join_key)
        .join(offsets_df, "_group")
        .withColumn("position", position)
    )
    if at_most is not None:
        numbered_df = numbered_df.filter(col("position") <= at_most)
    return numbered_df.drop("_group", "_bucket", "_offset")


def number_and_count_rows(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the rows with a gapless, 1-based ``position``, and the row count, for a total order with no natural buckets.

    Range partitioning balances the sort for any value distribution. Its boundaries are resampled on
    every run, so the sorted result is materialized. Only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(
        "position", offset + col("_place") % 2**INDEX_BITS
    ).drop("_place"), sum(partition_sizes.values())


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``position``. See ``number_and_count_rows``."""
    return number_and_count_rows(df, order)[0]
