"""Jobs that plan, run and audit detail lookups.

An id is open if it is in the id table but in neither the movie table nor the ledger.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit

from reelmill.functions.times import timestamp_ntz_lit, utc_now
from reelmill.operators.bags import sample_multiset, explode_copies
from reelmill.plans.listings.programmes import get_current_listings
from reelmill.plans.lookups import backlog, batches, ledger
from reelmill.plans.lookups.backlog import BACKLOG_TABLES, MAX_AGE_HOURS, SEED
from reelmill.plans.lookups.ledger import BATCH_SIZE, DAILY_LIMIT, MIN_CALL_INTERVAL
from reelmill.plans.lookups.service import DetailService, call_service
from reelmill.plans.matching.titles import get_ids_for_listings
from reelmill.sources.inputs import read_input, read_inputs
from reelmill.sources.scratch import materialize
from reelmill.sources.workspace import Workspace


def backlog_bag_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the movie table's ids from the id table's with EXCEPT ALL semantics, so duplicates and nulls count."""
    missing_counts = backlog.count_missing_id_copies(
        *read_inputs(spark, data_dir, "title_ids", "movie_records")
    )
    return explode_copies(missing_counts).select("titleid")


def sample_backlog(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a uniform random sample of about ``size`` rows from ``backlog_bag_difference``.

    The sample is deterministic for a given seed and input. ``backlog_rows`` is the total backlog size.
    """
    missing_counts = backlog.count_missing_id_copies(
        *read_inputs(spark, data_dir, "title_ids", "movie_records")
    )
    return sample_multiset(missing_counts, size, seed).withColumnRenamed(
        "bag_rows", "backlog_rows"
    )


def ledger_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that need a lookup, excluding those already identified as non-movies.

    The reason is new (never attempted), lost (previously found, but missing from the movie table) or retry.
    """
    return backlog.get_lookup_candidates(*read_inputs(spark, data_dir, *BACKLOG_TABLES))


def retry_schedule(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    max_wait_days: int | None = None,
) -> DataFrame:
    """Schedule retries of failed or lost lookups with exponential backoff: one day, doubling with each attempt.

    ``is_due`` indicates whether the retry is due as of ``now`` (default: the time of the ledger's latest attempt).
    The backoff is uncapped unless ``max_wait_days`` is set.
    """
    ids, movies, attempts = read_inputs(spark, data_dir, *BACKLOG_TABLES)
    as_of = timestamp_ntz_lit(now) if now else ledger.latest_attempt_time(attempts)
    return backlog.compute_retry_times(ids, movies, attempts, as_of, max_wait_days)


def quota_batch(
    spark: SparkSession, data_dir: str, daily_limit: int = DAILY_LIMIT, seed: int = SEED
) -> DataFrame:
    """Assign open ids to service accounts, up to each account's remaining quota on the ledger's latest day."""
    ids, movies, attempts = read_inputs(spark, data_dir, *BACKLOG_TABLES)
    quotas = ledger.get_remaining_quota(
        attempts, ledger.latest_attempt_date(attempts), daily_limit
    )
    return backlog.assign_to_accounts(
        backlog.open_ids(ids, movies, attempts), quotas, seed
    ).drop("position", "turn")


def showing_first_batch(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Select the next batch of open ids, prioritising titles that are currently showing."""
    ids, movies, attempts, showing_log = read_inputs(
        spark, data_dir, *BACKLOG_TABLES, "showing_log"
    )
    pending_ids = backlog.open_ids(
        ids,
        movies,
        attempts,
        is_showing=get_ids_for_listings(ids, get_current_listings(showing_log)),
    )
    return backlog.sample_batch_showing_first(pending_ids, size, seed)


def schedule_backlog(
    spark: SparkSession, data_dir: str, daily_limit: int = DAILY_LIMIT
) -> DataFrame:
    """Queue all open ids and compute each one's planned lookup date from the accounts' daily limits.

    Known movies come first, then ids of unknown kind, then the rest; each group is sorted by year descending.
    """
    ids, movies, attempts, kinds = read_inputs(
        spark, data_dir, *BACKLOG_TABLES, "title_kinds"
    )
    return backlog.build_lookup_schedule(
        backlog.open_ids(ids, movies, attempts), kinds, attempts, daily_limit
    )


def stale_showing_films(
    spark: SparkSession, data_dir: str, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """List stored films that are currently showing and due for a refresh, with their cinema counts."""
    showing_log, ids, movies, attempts = read_inputs(
        spark, data_dir, "showing_log", *BACKLOG_TABLES
    )
    return backlog.find_stale_showing_films(
        backlog.compute_current_reach(showing_log, ids),
        showing_log,
        movies,
        attempts,
        timedelta(hours=max_age_hours),
    )


def enrich_movie_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = BATCH_SIZE,
    seed: int = SEED,
    run_time: datetime | None = None,
    account_id: int = 1,
) -> DataFrame:
    """Run one lookup batch: sample open ids, read their latest landed replies and store the movies.

    Every id gets a ledger row regardless of outcome, so it is not sampled again. ``run_time`` (default:
    now) identifies the batch; a rerun is idempotent and only completes interrupted work.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return batches.summarise_outcomes(
        batches.run_batch(workspace, size, seed, run_time or utc_now(), account_id)
    )


def enrich_showing_films(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date | None = None,
    daily_limit: int = DAILY_LIMIT,
    seed: int = SEED,
) -> DataFrame:
    """Run a day's lookups from one queue of new, failed and stale ids, prioritised by cinema count.

    Each account in the ledger is assigned ids up to its remaining quota on ``run_day`` (default: the day after the
    latest attempt). Their latest landed replies are read, movies are stored under the requested id, and every lookup
    is recorded in the ledger. The remaining ids are deferred. Rerunning a day only completes interrupted work.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    run_day = (
        run_day
        or workspace.read_or_empty("lookup_ledger")
        .agg(date_add(F.max("looked_up_at"), 1))
        .first()[0]
    )
    return batches.run_daily_lookups(
        workspace, run_day or utc_now().date(), daily_limit, seed
    )


def fetch_details_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    daily_limit: int = DAILY_LIMIT,
    seed: int = SEED,
    retries: bool = False,
    showing_first: bool = False,
    service: DetailService | None = None,
) -> DataFrame:
    """Call the detail service for open ids on all accounts in parallel, within today's quota and the rate limit.

    The URL and API keys come from REELMILL_DETAIL_URL and REELMILL_API_KEY_<account>. Each call is recorded
    in the ledger, and its reply is landed in ``detail_responses``, from which ``upsert_movie_records`` loads
    the movies. With ``retries``, ids that are due according to ``retry_schedule`` are included. With
    ``showing_first``, ids are prioritised by cinema count. Calls are written to ``lookup_reservations`` before they
    are made, so calls from an interrupted run still count against the quota.
    """
    service = service or DetailService.from_environment()
    workspace = Workspace(spark, data_dir, out_dir)
    now = utc_now()
    landing_dir = workspace.landing_folder("detail_responses")
    ids, movies, attempts = map(workspace.read_or_empty, BACKLOG_TABLES)
    pending_ids = backlog.open_ids(ids, movies, attempts)
    if retries:
        due_retries = backlog.compute_retry_times(
            ids, movies, attempts, timestamp_ntz_lit(now)
        ).filter("is_due")
        pending_ids = pending_ids.union(due_retries.select("title_id"))
    if showing_first:
        pending_ids = backlog.with_reach(
            pending_ids,
            backlog.compute_current_reach(workspace.read_or_empty("showing_log"), ids),
        )
    quotas = ledger.get_remaining_quota(
        attempts, lit(now.date()), daily_limit, service.accounts
    )
    reservations = workspace.table("lookup_reservations")
    if reservations.exists():
        quotas = ledger.subtract_reservations(
            quotas, reservations.read(), attempts, now.date()
        )
    assignments = materialize(backlog.assign_to_accounts(pending_ids, quotas, seed))
    reservations.append(assignments.select("lookup_date", "account_id", "title_id"))
    calls = call_service(assignments, service)
    # Write the ledger first: after a crash, a lost reply shows up in ledger_backlog, but unrecorded calls would not.
    ledger_entries = calls.withColumnRenamed("fetched_at", "looked_up_at").select(
        *batches.LEDGER_COLUMNS
    )
    workspace.report(
        "fetch_details_live",
        n_calls=workspace.copy_of("lookup_ledger").append(ledger_entries),
    )
    calls.select("response_id", "title_id", "fetched_at", "body").write.parquet(
        landing_dir, "append"
    )
    return calls


def lookup_usage_daily(
    spark: SparkSession, data_dir: str, daily_limit: int = DAILY_LIMIT
) -> DataFrame:
    """Report how many lookups exceeded the daily quota or the rate limit, per account and day."""
    return ledger.compute_daily_usage(
        read_input(spark, data_dir, "lookup_ledger"), daily_limit, MIN_CALL_INTERVAL
    )


def wasted_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that were looked up again after they had already been resolved."""
    return ledger.find_redundant_lookups(read_input(spark, data_dir, "lookup_ledger"))
