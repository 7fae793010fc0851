"""Streaming jobs. Each reads all unprocessed files, updates its table, and stops.

When rerun with the same ``out_dir``, a job resumes from its checkpoint, even after a crash.
``files_per_batch`` limits the micro-batch size and does not affect the result. ``buckets`` is the number of
hash partitions used when creating a table that is not partitioned by date.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from reelmill.operators.columns import with_title_key
from reelmill.operators.joins import filter_new_keys, salted_join
from reelmill.operators.picking import first_per_key, last_per_key
from reelmill.plans.catalogue.loading import id_table
from reelmill.plans.dumps.cleaning import get_first_occurrences, get_original_titles
from reelmill.plans.listings.pages import (
    PAGE_ORDER,
    get_latest_programmes,
    explode_programmes,
    was_fetched,
)
from reelmill.plans.lookups.backlog import BACKLOG_TABLES, open_ids
from reelmill.plans.lookups.ledger import DAILY_LIMIT
from reelmill.plans.matching.titles import get_catalogue_keys
from reelmill.plans.replies.reading import (
    MOVIE,
    REPLY_ORDER,
    get_field,
    parse_replies,
    build_quarantine_rows,
)
from reelmill.sources.scratch import materialize
from reelmill.sources.workspace import Workspace
from reelmill.streaming import attempts, failures
from reelmill.streaming.running import (
    NUM_BUCKETS,
    PARTITION_COLUMN,
    Batch,
    bucket_partition,
    add_date_partition,
    read_stream_table,
    previous_day,
    merge_batch,
    process_deduplicated_batches,
    process_available_batches,
)

MOVIE_SCHEMA = "title_id string, fetched_at timestamp_ntz, response_id bigint, fields map<string, string>"
PROGRAMME_SCHEMA = "cinema_id bigint, page_id bigint, scraped_at timestamp_ntz, title_keys array<string>"
REQUEST_SCHEMA = "title_id string, first_listed_at timestamp_ntz, cinema_id bigint"


def stream_title_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new title IDs from the available dumps to the ID table, and return all rows added so far.

    Dumps must arrive complete and in date order, since appended rows are never updated.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = id_table(workspace)

    def write_batch(batch: Batch) -> None:
        table.append(
            filter_new_keys(batch.rows.drop(PARTITION_COLUMN), table.read(), "title_id")
        )

    original_titles = get_original_titles(workspace.stream("title_akas"))
    process_available_batches(
        workspace,
        "stream_title_ids",
        original_titles,
        lambda df: add_date_partition(get_first_occurrences(df), "first_dump"),
        write_batch,
    )
    return (
        table.read()
        .dropna(subset="first_dump")
        .select("title_id", "title", "first_dump")
    )


def stream_movie_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert each movie's latest record into ``live_movies``; a late-arriving response never overwrites a newer one.

    Unparsable responses are quarantined in ``live_reply_quarantine``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    movies_table = workspace.table("live_movies")
    quarantine_table = workspace.table("live_reply_quarantine")
    is_unparsable = col("fields").isNull()
    is_movie = (get_field("TYPE") == MOVIE) & get_field("TITLEID").isNotNull()

    def transform_batch(parsed_responses: DataFrame) -> DataFrame:
        keyed_responses = parsed_responses.withColumn(
            "title_id", coalesce(get_field("TITLEID"), "title_id")
        )
        partition = when(is_movie, bucket_partition(movies_table, "title_id", buckets))
        return keyed_responses.withColumns(
            {"body": when(is_unparsable, col("body")), PARTITION_COLUMN: partition}
        )

    def write_batch(batch: Batch) -> None:
        rejected = add_date_partition(
            build_quarantine_rows(batch.rows.filter(is_unparsable)), "fetched_at"
        )
        days = [
            str(day)
            for (day,) in rejected.select(PARTITION_COLUMN).distinct().collect()
        ]
        merge_batch(
            quarantine_table, Batch(batch.number, rejected, days), DataFrame.distinct
        )
        records = batch.rows.filter(is_movie).select(
            "title_id", *REPLY_ORDER, "fields", PARTITION_COLUMN
        )
        merge_batch(
            movies_table,
            replace(batch, rows=records),
            lambda df: last_per_key(df, ["title_id"], REPLY_ORDER),
        )

    responses = parse_replies(
        workspace.stream("detail_responses", files_per_batch)
    ).filter(is_unparsable | is_movie)
    process_available_batches(
        workspace, "stream_movie_records", responses, transform_batch, write_batch
    )
    return read_stream_table(movies_table, MOVIE_SCHEMA).select(
        "title_id",
        "response_id",
        "fetched_at",
        get_field("TITLE").alias("title"),
        get_field("USERRATING").alias("rating"),
    )


def stream_now_playing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert each cinema's current programme into ``live_programmes``, from its latest successfully fetched page.

    A newer page replaces the whole programme, even if it lists no titles; failed and older fetches are ignored.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    programmes_table = workspace.table("live_programmes")

    def transform_batch(pages: DataFrame) -> DataFrame:
        return get_latest_programmes(pages).select(
            "*", bucket_partition(programmes_table, "cinema_id", buckets)
        )

    def write_batch(batch: Batch) -> None:
        merge_batch(
            programmes_table,
            batch,
            lambda df: last_per_key(df, ["cinema_id"], PAGE_ORDER),
        )

    fetched_pages = (
        workspace.stream("cinema_pages", files_per_batch)
        .filter(was_fetched())
        .drop("url")
    )
    process_available_batches(
        workspace, "stream_now_playing", fetched_pages, transform_batch, write_batch
    )
    return explode_programmes(read_stream_table(programmes_table, PROGRAMME_SCHEMA))


def stream_lookup_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Enqueue a request in ``lookup_requests`` when a cinema lists a title whose ID has never been looked up.

    Each ID has one request, referencing its earliest listing; late-arriving rows may update it but never duplicate it.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    requests_table = workspace.table("lookup_requests")
    order_by = ("first_listed_at", "cinema_id")
    ids, movies, ledger = map(workspace.read, BACKLOG_TABLES)
    pending_keys = materialize(
        get_catalogue_keys(ids).join(open_ids(ids, movies, ledger), "title_id")
    )

    def get_earliest_listings(df: DataFrame, key: str = "title_id") -> DataFrame:
        return first_per_key(df, [key], order_by)

    def transform_batch(listings: DataFrame) -> DataFrame:
        matches = salted_join(
            pending_keys,
            get_earliest_listings(listings, "title_key"),
            ["title_key"],
            ["title_id"],
        )
        return get_earliest_listings(matches.select("title_id", *order_by)).select(
            "*", bucket_partition(requests_table, "title_id", buckets)
        )

    showing_log = workspace.stream("showing_log", files_per_batch).withColumnRenamed(
        "scraped_at", "first_listed_at"
    )
    process_available_batches(
        workspace,
        "stream_lookup_requests",
        with_title_key(showing_log),
        transform_batch,
        lambda batch: merge_batch(requests_table, batch, get_earliest_listings),
    )
    return read_stream_table(requests_table, REQUEST_SCHEMA)


def stream_lookup_quota(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    daily_limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Track each account's daily attempt count, remaining quota and quota exhaustion time in ``lookup_quota``."""
    workspace = Workspace(spark, data_dir, out_dir)
    usage_table = workspace.table("lookup_quota")

    def write_batch(batch: Batch) -> None:
        usage_batch = replace(
            batch, rows=attempts.aggregate_daily_usage(batch.rows, daily_limit)
        )
        merge_batch(
            usage_table,
            usage_batch,
            lambda df: add_date_partition(
                attempts.merge_usage(df, daily_limit), "lookup_date"
            ),
        )

    ledger = workspace.stream("lookup_ledger", files_per_batch)
    process_deduplicated_batches(
        workspace, "stream_lookup_quota", ledger, "looked_up_at", write_batch
    )
    return read_stream_table(usage_table, attempts.USAGE_SCHEMA).drop("earliest")


def stream_lookup_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each account's lookups into ``lookup_runs``, with the time range and number of movies found.

    A session ends after more than a minute of inactivity. A late-arriving attempt that bridges two sessions merges them.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sessions_table = workspace.table("lookup_runs")

    def write_batch(batch: Batch) -> None:
        sessions_batch = Batch(
            batch.number,
            attempts.build_partial_sessions(batch.rows),
            attempts.find_affected_days(sessions_table, batch),
        )
        merge_batch(
            sessions_table,
            sessions_batch,
            lambda df: add_date_partition(attempts.merge_sessions(df), "ended_at"),
        )

    ledger = workspace.stream("lookup_ledger", files_per_batch)
    process_deduplicated_batches(
        workspace, "stream_lookup_runs", ledger, "looked_up_at", write_batch
    )
    return read_stream_table(sessions_table, attempts.SESSION_SCHEMA)


def stream_reply_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the failure rate over 24-hour windows sliding every 6 hours in ``reply_failures``, to detect outages.

    A response counts as failed if it is unparsable or has no type. Duplicate deliveries are counted once.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rates_table = workspace.table("reply_failures")

    def write_batch(batch: Batch) -> None:
        affected_days = [*batch.parts, *map(previous_day, batch.parts)]
        counts_batch = Batch(
            batch.number, failures.count_by_window(batch.rows), affected_days
        )
        merge_batch(
            rates_table,
            counts_batch,
            lambda df: add_date_partition(failures.merge_rates(df), "window_start"),
        )

    flagged_responses = failures.flag_failed_responses(
        workspace.stream("detail_responses", files_per_batch)
    )
    process_deduplicated_batches(
        workspace, "stream_reply_failures", flagged_responses, "fetched_at", write_batch
    )
    return read_stream_table(rates_table, failures.RATE_SCHEMA)
