"""Usage and quota queries on the ledger of lookup attempts. Duplicate rows count as one attempt."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from reelmill.functions.times import time_bucket
from reelmill.operators.joins import skew_join, union_by_name
from reelmill.operators.ordering import with_previous_value

# The detail service's per-account quota and rate limit, and the number of ids looked up per run.
DAILY_LIMIT = 100
MIN_CALL_INTERVAL = timedelta(seconds=0.1)
BATCH_SIZE = 50


def lookup_date() -> Column:
    """Return the date on which an attempt counts against the quota."""
    return to_date("looked_up_at").alias("lookup_date")


def _get_rate_compliant_attempts(
    ledger: DataFrame, min_interval: timedelta
) -> DataFrame:
    """Return the times of each account's first attempt and those at least ``min_interval`` after the previous one.

    Only the first attempt in a time bucket of width ``min_interval`` can qualify, so bursts are aggregated
    to one row per bucket before sorting.
    """
    buckets = ledger.groupBy(
        "account_id", time_bucket("looked_up_at", min_interval).alias("slot")
    ).agg(
        F.min("looked_up_at").alias("looked_up_at"),
        F.max("looked_up_at").alias("last_at"),
    )
    hour_bucket = time_bucket("looked_up_at", timedelta(hours=1))
    lagged = with_previous_value(
        buckets, ["account_id"], hour_bucket, ["looked_up_at"], col("last_at")
    )
    return lagged.filter(
        coalesce(col("looked_up_at") - col("previous") >= lit(min_interval), lit(True))
    )


def compute_daily_usage(
    ledger: DataFrame, daily_limit: int, min_interval: timedelta
) -> DataFrame:
    """Count attempts, distinct ids, stored movies, and quota and rate limit violations per account and day."""
    usage = (
        ledger.distinct()
        .groupBy("account_id", lookup_date())
        .agg(
            count("*").alias("n_attempts"),
            countDistinct("title_id").alias("n_ids"),
            count_if(col("status") == "stored").alias("n_stored"),
        )
    )
    compliant_counts = (
        _get_rate_compliant_attempts(ledger, min_interval)
        .groupBy("account_id", lookup_date())
        .agg(count("*").alias("n_paced"))
    )
    return usage.join(compliant_counts, ["account_id", "lookup_date"], "left").select(
        *usage.columns,
        greatest(col("n_attempts") - daily_limit, lit(0)).alias("n_over_limit"),
        (col("n_attempts") - coalesce("n_paced", lit(0))).alias("n_too_fast"),
    )


def find_redundant_lookups(ledger: DataFrame) -> DataFrame:
    """Return the ids that were looked up again after being resolved as a movie or another title type."""

    def first_attempt_time(*statuses: str) -> Column:
        return F.min(when(col("status").isin(*statuses), col("looked_up_at")))

    settled_at = first_attempt_time("stored", "other_type")
    refetched_ids = (
        ledger.groupBy("title_id")
        .agg(
            settled_at.alias("settled_at"),
            when(first_attempt_time("stored") == settled_at, "stored")
            .otherwise("other_type")
            .alias("settled_as"),
            F.max("looked_up_at").alias("last_wasted_at"),
        )
        .filter("last_wasted_at > settled_at")
    )
    return (
        skew_join(ledger.distinct(), refetched_ids, ["title_id"])
        .filter("looked_up_at > settled_at")
        .groupBy("title_id", "settled_at", "settled_as")
        .agg(
            count("*").alias("n_wasted"),
            F.max("last_wasted_at").alias("last_wasted_at"),
        )
    )


def get_remaining_quota(
    ledger: DataFrame,
    day: Column,
    daily_limit: int,
    accounts: Sequence[int] | None = None,
) -> DataFrame:
    """Return the accounts with remaining quota (``room``) on ``day``, which is output as ``lookup_date``.

    ``accounts`` overrides the accounts found in the ledger and may include ones that have never been used.
    """
    if accounts is not None:
        configured_accounts = ledger.sparkSession.createDataFrame(
            [(account,) for account in accounts], "account_id bigint"
        )
        ledger = union_by_name(
            ledger.filter(col("account_id").isin(*accounts)), configured_accounts
        )
    attempt = when(
        to_date("looked_up_at") == col("lookup_date"),
        struct("title_id", "status", "looked_up_at"),
    )
    return (
        ledger.withColumn("lookup_date", day)
        .groupBy("account_id", "lookup_date")
        .agg((daily_limit - countDistinct(attempt)).alias("room"))
        .filter("room > 0")
    )


def subtract_reservations(
    quotas: DataFrame, reservations: DataFrame, ledger: DataFrame, day: date
) -> DataFrame:
    """Reduce the quotas for ``day`` by reserved calls missing from the ledger, since those may have been made."""
    key_columns = ("account_id", "title_id")
    reserved = reservations.filter(col("lookup_date") == day).select(*key_columns)
    unrecorded = reserved.exceptAll(
        ledger.filter(to_date("looked_up_at") == day).distinct().select(*key_columns)
    )
    joined = quotas.join(unrecorded.groupBy("account_id").count(), "account_id", "left")
    return (
        joined.withColumn("room", col("room") - coalesce("count", lit(0)))
        .filter("room > 0")
        .drop("count")
    )


def latest_attempt_time(ledger: DataFrame) -> Column:
    """Return the timestamp of the latest attempt, or null if the ledger is empty."""
    return ledger.agg(F.max("looked_up_at")).scalar()


def latest_attempt_date(ledger: DataFrame) -> Column:
    """Return the date of the latest attempt, or null if the ledger is empty."""
    return latest_attempt_time(ledger).cast("date")
