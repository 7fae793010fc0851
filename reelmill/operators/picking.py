"""First, last and top-N rows per key. Rows are pruned map-side before the shuffle, so hot keys are cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from reelmill.functions.text import quoted_col


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    sort_key = order[0] if len(order) == 1 else struct(*order)
    agg_exprs = [
        agg_func(quoted_col(name), sort_key).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, which must be non-null and tie only between duplicate rows."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``, which must be non-null and tie only between duplicate rows."""
    return _select_row_per_key(df, keys, order, max_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based ``position``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit in every map
    task, so each task shuffles at most ``n`` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)
