"""Incremental aggregation of the detail service's failure rate over a 24-hour sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from reelmill.plans.replies.reading import get_field, parse_replies

RATE_SCHEMA = (
    "window_start timestamp_ntz, n_replies bigint, n_failed bigint, failure_rate double"
)
WINDOW_LENGTH = "24 hours"
WINDOW_STEP = "6 hours"


def flag_failed_responses(responses: DataFrame) -> DataFrame:
    """Return each response's ID, fetch time and ``has_failed`` flag, set if it is unparsable or has no type."""
    return parse_replies(responses).select(
        "response_id", "fetched_at", get_field("TYPE").isNull().alias("has_failed")
    )


def count_by_window(flagged_responses: DataFrame) -> DataFrame:
    """Count responses and failures per non-empty sliding window. The input must already be deduplicated."""
    return (
        flagged_responses.groupBy(window("fetched_at", WINDOW_LENGTH, WINDOW_STEP))
        .agg(count("*").alias("n_replies"), count_if("has_failed").alias("n_failed"))
        .select(col("window.start").alias("window_start"), "n_replies", "n_failed")
    )


def merge_rates(counts: DataFrame) -> DataFrame:
    """Sum the partial counts for each window and compute its ``failure_rate``."""
    return (
        counts.groupBy("window_start")
        .agg(F.sum("n_replies").alias("n_replies"), F.sum("n_failed").alias("n_failed"))
        .withColumn("failure_rate", col("n_failed") / col("n_replies"))
    )
