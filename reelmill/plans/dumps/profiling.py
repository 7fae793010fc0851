"""Profiling statistics for title dumps."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
)

from reelmill.functions.ids import is_title_id
from reelmill.functions.text import NULL_MARKER, nullify_markers
from reelmill.operators.columns import with_title_key
from reelmill.operators.joins import union_by_name, get_shuffle_parallelism
from reelmill.plans.dumps.cleaning import is_original

TEXT_COLUMNS = (
    "titleid",
    "ordering",
    "title",
    "region_code",
    "lang_code",
    "types",
    "attributes",
    "isoriginaltitle",
)

# Valid values that many file readers parse as null.
NULL_LIKE_VALUES = ("NA", "N/A", "None", "null", "NULL", "nan", "NaN")

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
SKETCH_MERGE_GROUPS = 64

# An ID is a hot key if its rows would make up this fraction of an average task.
SKEWED_TASK_SHARE = 0.25
# A hot key also needs this fraction of all rows, which bounds sketch size and hot key count at any parallelism.
LEAST_HOT_SHARE = 0.0001


def profile_columns(dumps: DataFrame) -> DataFrame:
    """Count null, empty, null-marker, null-like and other values per dump and text column."""

    def build_column_metrics(name: str) -> Column:
        value = col(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(value.isNull()).alias("n_null"),
            count_if(value == "").alias("n_empty"),
            count_if(value == NULL_MARKER).alias("n_marked"),
            count_if(value.isin(*NULL_LIKE_VALUES)).alias("n_lookalike"),
            F.max(length(value)).alias("max_length"),
        )

    dump_metrics = dumps.groupBy("dump_date").agg(
        count("*").alias("n_rows"),
        array(*map(build_column_metrics, TEXT_COLUMNS)).alias("columns"),
    )
    count_cols = ["n_null", "n_empty", "n_marked", "n_lookalike"]
    n_other = col("n_rows") - sum(map(col, count_cols))
    return dump_metrics.select("dump_date", "n_rows", inline("columns")).select(
        "dump_date", "column_name", *count_cols, n_other.alias("n_other"), "max_length"
    )


def _get_aliases(dumps: DataFrame) -> DataFrame:
    """Return the rows with valid IDs, normalising missing names and regions to null."""
    return dumps.filter(is_title_id("titleid")).select(
        col("titleid").alias("title_id"),
        is_original().alias("is_original"),
        nullify_markers("region_code").alias("region"),
        nullify_markers("title").alias("name"),
    )


def _profile_per_id(aliases: DataFrame) -> DataFrame:
    """Compute alias statistics per ID, without a shuffle if the input is partitioned by ``title_id``.

    Otherwise rows are distributed by name, and the per-ID aggregation receives only partial totals and region codes.
    """
    alias_counts = aliases.groupBy("title_id", "name", "region").agg(
        count("*").alias("n_rows"), count_if("is_original").alias("n_originals")
    )
    has_name = col("name").isNotNull()
    # Nulls sort last, so the highest row number of a non-null region equals the name's region count.
    position = row_number().over(
        Window.partitionBy("title_id", "name").orderBy(asc_nulls_last("region"))
    )
    region_count = when(col("region").isNotNull(), col("position")).otherwise(0)
    return (
        alias_counts.withColumn("position", position)
        .groupBy("title_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_if(has_name & (col("position") == 1)).alias("n_titles"),
            size(collect_set("region")).cast("bigint").alias("n_regions"),
            F.min(when(has_name, struct(-region_count, "name")))["name"].alias(
                "widest_title"
            ),
            (F.max("n_originals") > 0).alias("has_original"),
        )
    )


def profile_aliases(dumps: DataFrame) -> DataFrame:
    """Return each valid ID's row, name and region counts, most widely used name, and whether it has an original.

    All counts share one shuffle by ID. A long-running series has one name per episode and would cause skew, so
    hot keys are detected first and excluded from that repartition. The sketch's choice of keys does not affect the result.
    """
    min_support = max(
        SKEWED_TASK_SHARE / get_shuffle_parallelism(dumps.sparkSession), LEAST_HOT_SHARE
    )
    hot_keys = _find_frequent_values(
        dumps.select("titleid").dropna(), "titleid", min_support
    ).filter(is_title_id("titleid"))
    is_hot_key = col("titleid").isin([row.titleid for row in hot_keys.collect()])
    regular_aliases = _get_aliases(dumps.filter(~is_hot_key))
    skewed_aliases = _get_aliases(dumps.filter(is_hot_key))
    return union_by_name(
        _profile_per_id(regular_aliases.repartition("title_id")),
        _profile_per_id(skewed_aliases),
    )


def estimate_cardinality(dumps: DataFrame) -> DataFrame:
    """Return each dump's row count and HyperLogLog estimates of distinct IDs, titles and cumulative IDs."""
    sketches = dumps.groupBy("dump_date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(nullify_markers("titleid"), HLL_PRECISION).alias("ids"),
        hll_sketch_agg(nullify_markers("title"), HLL_PRECISION).alias("titles"),
    )
    # The unpartitioned window is safe: it processes only one sketch of a few kilobytes per day.
    ids_to_date = hll_union_agg("ids").over(Window.orderBy("dump_date"))
    return sketches.select(
        "dump_date",
        "n_rows",
        hll_sketch_estimate("ids").alias("approx_ids"),
        hll_sketch_estimate("titles").alias("approx_titles"),
        hll_sketch_estimate(ids_to_date).alias("approx_ids_to_date"),
    )


def _find_frequent_values(rows: DataFrame, name: str, min_support: float) -> DataFrame:
    """Find all values of a non-null column with relative frequency >= ``min_support``, and none below half that.

    Frequent-items sketches are shuffled instead of raw values and merged in two stages. The error is at most
    3.5 / max_items_tracked of the row count, and sketches are sized to keep it below a quarter of ``min_support``.
    """
    max_items_tracked = math.ceil(16 / min_support)
    k = math.ceil(2 / min_support)
    sketches = (
        rows.withColumn("merger", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate({name}, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n_rows"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregation over zero sketches would fail.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    top_items = merged.select(
        "n_rows", inline(expr(f"approx_top_k_estimate(sketch, {k})"))
    )
    frequent_items = top_items.filter(
        col("count") >= 0.75 * min_support * col("n_rows")
    )
    return frequent_items.select(
        col("item").alias(name), col("count").alias("approx_rows")
    )


def find_frequent_titles(dumps: DataFrame, min_support: float) -> DataFrame:
    """Find all title keys in at least a ``min_support`` fraction of titled rows, and none below half that."""
    title_keys = with_title_key(
        dumps.select("title").filter(col("title") != NULL_MARKER)
    )
    return _find_frequent_values(title_keys, "title_key", min_support)
