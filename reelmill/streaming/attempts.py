"""Incremental daily usage aggregation and sessionization of lookup attempts, which may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    when,
)

from reelmill.functions.times import timestamp_ntz_lit, time_bucket
from reelmill.operators.joins import union_by_name
from reelmill.operators.picking import top_n_per_key
from reelmill.plans.lookups.ledger import lookup_date
from reelmill.sources.table import Table
from reelmill.streaming.running import PARTITION_COLUMN, Batch, previous_day

ACCOUNT_DAY_KEYS = ["account_id", "lookup_date"]
USAGE_SCHEMA = (
    "account_id bigint, lookup_date date, n_attempts bigint, earliest array<timestamp_ntz>, "
    "remaining bigint, exhausted_at timestamp_ntz"
)

SESSION_SCHEMA = "account_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_attempts bigint, n_stored bigint"
SESSION_GAP = timedelta(seconds=60)


def aggregate_daily_usage(attempts: DataFrame, daily_limit: int) -> DataFrame:
    """Aggregate deduplicated attempts into counts and earliest timestamps per account and day, for ``merge_usage``."""
    dated_attempts = attempts.select("account_id", lookup_date(), "looked_up_at")
    counts = dated_attempts.groupBy(*ACCOUNT_DAY_KEYS).agg(
        count("*").alias("n_attempts")
    )
    earliest_attempts = top_n_per_key(
        dated_attempts, ACCOUNT_DAY_KEYS, ["looked_up_at"], daily_limit
    )
    return union_by_name(
        counts,
        earliest_attempts.select(
            *ACCOUNT_DAY_KEYS, array("looked_up_at").alias("earliest")
        ),
    )


def merge_usage(usage: DataFrame, daily_limit: int) -> DataFrame:
    """Merge partial usage aggregates into one row per account and day.

    ``earliest`` retains only the day's first ``daily_limit`` timestamps: a late-arriving attempt can only
    move ``exhausted_at`` earlier, so later timestamps are never needed.
    """
    return (
        usage.groupBy(*ACCOUNT_DAY_KEYS)
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.slice(
                sort_array(flatten(collect_list("earliest"))), 1, daily_limit
            ).alias("earliest"),
        )
        .withColumn("remaining", greatest(daily_limit - col("n_attempts"), lit(0)))
        .withColumn("exhausted_at", get("earliest", daily_limit - 1))
    )


def build_partial_sessions(attempts: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated attempts into ``SESSION_GAP``-wide buckets, each of which belongs to one session."""
    partial_sessions = attempts.groupBy(
        "account_id", time_bucket("looked_up_at", SESSION_GAP).alias("slot")
    ).agg(
        F.min("looked_up_at").alias("started_at"),
        F.max("looked_up_at").alias("ended_at"),
        count("*").alias("n_attempts"),
        count_if(col("status") == "stored").alias("n_stored"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each account's sessions that are at most ``SESSION_GAP`` apart.

    The window holds at most two rows per time bucket of the affected days, regardless of the account's volume.
    """
    account_window = Window.partitionBy("account_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    current_start = col("started_at")
    return (
        sessions.withColumn(
            "opens",
            when(current_start - max_previous_end <= lit(SESSION_GAP), None).otherwise(
                current_start
            ),
        )
        .withColumn("started_at", F.max("opens").over(account_window))
        .groupBy("account_id", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_stored").alias("n_stored"),
        )
    )


def find_affected_days(sessions_table: Table, batch: Batch) -> list[str]:
    """Return the batch's dates plus the end dates of stored sessions within ``SESSION_GAP`` of its time range."""
    if not sessions_table.exists():
        return list(batch.parts)
    min_time, max_time = batch.rows.agg(
        F.min("looked_up_at"), F.max("looked_up_at")
    ).first()
    if min_time is None:
        return []
    candidates = sessions_table.read(
        part
        for part in sessions_table.partitions()
        if part >= previous_day(min(batch.parts))
    )
    is_within_gap = (col("ended_at") >= timestamp_ntz_lit(min_time - SESSION_GAP)) & (
        col("started_at") <= timestamp_ntz_lit(max_time + SESSION_GAP)
    )
    return list(
        {
            *batch.parts,
            *(
                str(day)
                for (day,) in candidates.filter(is_within_gap)
                .select(PARTITION_COLUMN)
                .distinct()
                .collect()
            ),
        }
    )
