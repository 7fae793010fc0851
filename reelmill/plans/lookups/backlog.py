"""Identify and prioritise the IDs that still need a lookup."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    countDistinct,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    make_dt_interval,
    nullif,
    pmod,
    sequence,
    struct,
    substring,
    when,
)

from reelmill.functions.ids import seeded_hash
from reelmill.operators.bags import multiset_difference
from reelmill.operators.joins import flag_key_presence
from reelmill.operators.ordering import with_global_row_number, with_row_number_per_key
from reelmill.operators.picking import top_n_per_key
from reelmill.plans.listings.programmes import get_current_listings
from reelmill.plans.lookups.ledger import latest_attempt_date
from reelmill.plans.matching.titles import count_cinemas_per_id, get_ids_for_listings
from reelmill.sources.scratch import materialize, materialize_with_metrics

BACKLOG_TABLES = ("title_ids", "movie_records", "lookup_ledger")
SEED = 42
# Hashes are uniformly distributed, so their leading hex digits split any backlog into 4,096 balanced buckets.
BUCKET_DIGITS = 3
ACCOUNT_BUCKETS = 64
# Details of currently showing films are refreshed after one week.
MAX_AGE_HOURS = 168


def get_stored_ids(movies: DataFrame) -> DataFrame:
    """Return the ``title_id`` of every row in the movie table."""
    return movies.select(col("titleid").alias("title_id"))


def count_missing_id_copies(ids: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each ``titleid`` with more rows in the ID table than the movie table, with the excess as ``copies``."""
    return multiset_difference(
        ids.select("title_id").toDF("titleid"), get_stored_ids(movies)
    )


def open_ids(
    ids: DataFrame, movies: DataFrame, ledger: DataFrame, **marks: DataFrame
) -> DataFrame:
    """Return the distinct IDs that have no movie record and have never been looked up.

    Each entry in ``marks`` adds a boolean column of that name, indicating whether its DataFrame contains the ID.
    """
    processed_ids = get_stored_ids(movies).union(ledger.select("title_id"))
    flagged_ids = flag_key_presence(
        {"is_known": ids, "is_closed": processed_ids, **marks}, "title_id"
    )
    return flagged_ids.filter("is_known and not is_closed").select("title_id", *marks)


def get_lookup_candidates(
    ids: DataFrame, movies: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the IDs with no movie record, excluding known non-movies, with attempt statistics and a ``reason``."""
    flagged_ids = flag_key_presence(
        {"is_known": ids, "is_stored": get_stored_ids(movies)}, "title_id"
    )
    attempts = (
        ledger.distinct()
        .groupBy("title_id")
        .agg(
            count("*").alias("n_attempts"),
            F.max("looked_up_at").alias("last_attempt_at"),
            bool_or(col("status") == "stored").alias("was_stored"),
            bool_or(col("status") == "other_type").alias("is_no_movie"),
        )
    )
    reason = (
        when(col("n_attempts") == 0, "new")
        .when(col("was_stored"), "lost")
        .otherwise("retry")
    )
    return (
        flagged_ids.filter("is_known and not is_stored")
        .join(attempts, "title_id", "left")
        .filter("is_no_movie is not true")
        .fillna(0, ["n_attempts"])
        .select("title_id", reason.alias("reason"), "n_attempts", "last_attempt_at")
    )


def _backoff_days() -> Column:
    """Return the exponential backoff in days: one after the first failure, doubling with each further attempt."""
    return F.pow(2, col("n_attempts") - 1)


def compute_retry_times(
    ids: DataFrame,
    movies: DataFrame,
    ledger: DataFrame,
    now: Column,
    max_wait_days: int | None = None,
) -> DataFrame:
    """Return the IDs with unsuccessful lookups, with their next retry time (``due_at``) and an ``is_due`` flag.

    Exponential backoff means an ID that keeps failing uses progressively less of the quota. A retry
    that would fall after ``date.max`` is never due and has a null ``due_at``.
    """
    wait_days = least(_backoff_days(), lit(max_wait_days))
    last_attempt_at = col("last_attempt_at")
    due_at = when(
        wait_days <= datediff(lit(date.max), last_attempt_at),
        last_attempt_at + make_dt_interval(wait_days.cast("int")),
    )
    return (
        get_lookup_candidates(ids, movies, ledger)
        .dropna(subset="last_attempt_at")
        .withColumn("due_at", due_at)
        .withColumn("is_due", coalesce(col("due_at") <= now, lit(False)))
    )


def sample_batch(pending_ids: DataFrame, batch_size: int, seed: int) -> DataFrame:
    """Sample exactly ``batch_size`` of the distinct pending IDs (all if fewer), deterministically for a given seed."""
    return pending_ids.orderBy(seeded_hash("title_id", seed), "title_id").limit(
        batch_size
    )


def sample_batch_showing_first(
    pending_ids: DataFrame, batch_size: int, seed: int
) -> DataFrame:
    """Sample like ``sample_batch``, but prioritise IDs flagged ``is_showing`` and add their ``position``."""
    order = [desc("is_showing"), seeded_hash("title_id", seed), "title_id"]
    batch = top_n_per_key(
        pending_ids.orderBy(*order).limit(batch_size), [], order, batch_size
    )
    return batch.select("title_id", "position", "is_showing")


def assign_to_accounts(
    pending_ids: DataFrame, remaining_quotas: DataFrame, seed: int
) -> DataFrame:
    """Assign pending IDs to accounts round-robin until IDs or quota run out; ``turn`` is 1-based per account.

    IDs are ordered by ``n_cinemas`` descending, if that column exists, then by seeded hash. The total quota
    grows with the number of accounts, so IDs and free slots both get distributed row numbers and are joined on
    ``position``, instead of being pulled into a single partition by a limit.
    """
    materialized_quotas = materialize_with_metrics(
        remaining_quotas, total=coalesce(F.sum("room"), lit(0))
    )
    account_rounds = materialized_quotas.rows.withColumn(
        "turn", explode(sequence(lit(1), "room"))
    )
    slots = with_row_number_per_key(
        account_rounds,
        [],
        struct("turn", pmod(F.hash("account_id"), ACCOUNT_BUCKETS)),
        ["account_id"],
    )
    hashed_ids = pending_ids.withColumn("hash", seeded_hash("title_id", seed))
    priority = -col("n_cinemas") if "n_cinemas" in pending_ids.columns else lit(0)
    bucket = struct(
        priority.alias("urgency"), substring("hash", 1, BUCKET_DIGITS).alias("digits")
    )
    queue = with_row_number_per_key(
        hashed_ids,
        [],
        bucket,
        ["hash", "title_id"],
        at_most=lit(materialized_quotas.figures["total"]),
    )
    assignments = queue.join(slots.drop("positions"), "position")
    return assignments.select(
        *pending_ids.columns, "lookup_date", "account_id", "position", "turn"
    )


def build_lookup_schedule(
    pending_ids: DataFrame, kinds: DataFrame, ledger: DataFrame, daily_limit: int
) -> DataFrame:
    """Return each pending ID's queue position and planned date, assuming every account uses its full daily limit."""
    kind_priority = (
        when(col("kind") == "movie", 0).when(col("kind").isNull(), 1).otherwise(2)
    )
    queue = with_global_row_number(
        pending_ids.join(kinds, "title_id", "left"),
        [kind_priority, desc_nulls_last("start_year"), "title_id"],
    )
    daily_capacity = ledger.agg(
        nullif(countDistinct("account_id") * daily_limit, lit(0))
    ).scalar()
    days_ahead = ceil(col("position") / daily_capacity).cast("int")
    return queue.select(
        "title_id",
        "position",
        date_add(latest_attempt_date(ledger), days_ahead).alias("planned_date"),
    )


def compute_current_reach(showing_log: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each currently showing ID with ``n_cinemas``, the number of cinemas whose latest scrape lists its title."""
    listings = materialize(get_current_listings(showing_log))
    return count_cinemas_per_id(get_ids_for_listings(ids, listings), listings)


def with_reach(pending_ids: DataFrame, reach: DataFrame) -> DataFrame:
    """Add ``n_cinemas`` to distinct IDs, defaulting to 0 for those not currently showing."""
    return pending_ids.join(reach, "title_id", "left").fillna(0, ["n_cinemas"])


def find_stale_showing_films(
    reach: DataFrame,
    showing_log: DataFrame,
    movies: DataFrame,
    ledger: DataFrame,
    max_age: timedelta,
) -> DataFrame:
    """Find stored films from ``compute_current_reach`` whose last successful lookup is unknown or older than ``max_age``."""
    last_refreshes = (
        ledger.filter(col("status") == "stored")
        .groupBy("title_id")
        .agg(F.max("looked_up_at").alias("last_stored_at"))
    )
    age = showing_log.agg(F.max("scraped_at")).scalar() - col("last_stored_at")
    return (
        reach.join(get_stored_ids(movies).distinct(), "title_id", "left_semi")
        .join(last_refreshes, "title_id", "left")
        .filter(coalesce(age > lit(max_age), lit(True)))
        .select("title_id", "last_stored_at", "n_cinemas")
    )


def build_daily_queue(
    showing_log: DataFrame,
    ids: DataFrame,
    movies: DataFrame,
    ledger: DataFrame,
    lookup_date: date,
) -> DataFrame:
    """Return the IDs due for lookup on ``lookup_date``, with their ``reason`` (new, retry or stale) and ``n_cinemas``."""
    reach = materialize(compute_current_reach(showing_log, ids))
    is_new = col("n_attempts") == 0
    is_due = datediff(lit(lookup_date), "last_attempt_at") >= _backoff_days()
    reason = when(is_new, "new").otherwise("retry").alias("reason")
    missing_films = (
        get_lookup_candidates(ids, movies, ledger)
        .filter(is_new | is_due)
        .select("title_id", reason)
    )
    stale_films = find_stale_showing_films(
        reach, showing_log, movies, ledger, timedelta(hours=MAX_AGE_HOURS)
    )
    return with_reach(
        missing_films.union(stale_films.select("title_id", lit("stale"))), reach
    )
