"""Idempotent lookup batches that can resume after a failure at any step.

A batch updates two tables, so its results are first written to a write-ahead journal in a single commit.
Pending journal entries are then applied to the movie table and the ledger, which also completes any
earlier batch that was interrupted.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from reelmill.functions.times import timestamp_ntz_lit
from reelmill.operators.joins import filter_new_keys, union_by_name
from reelmill.plans.lookups.backlog import (
    BACKLOG_TABLES,
    build_daily_queue,
    sample_batch,
    open_ids,
    assign_to_accounts,
)
from reelmill.plans.lookups.ledger import MIN_CALL_INTERVAL, get_remaining_quota
from reelmill.plans.movies.storing import append_records, movie_table, not_yet_stored
from reelmill.plans.replies.reading import get_field, look_up_latest_replies
from reelmill.sources.scratch import materialize, materialize_with_metrics
from reelmill.sources.workspace import Workspace

LEDGER_COLUMNS = ("title_id", "status", "looked_up_at", "account_id")


class Journal:
    """Write-ahead log of the results of each ``run``, applied to the movie table and the ledger."""

    def __init__(self, workspace: Workspace):
        self.movies = movie_table(workspace)
        self.ledger = workspace.copy_of("lookup_ledger")
        self.table = workspace.table("lookup_journal")
        self.figures = {"n_attempts": 0, "n_stored": 0}

    def holds(self, run_id: str) -> bool:
        return self.table.exists() and not self.outcomes(run_id).isEmpty()

    def outcomes(self, run_id: str) -> DataFrame:
        return self.table.read().filter(col("run") == run_id)

    def tried(self) -> DataFrame:
        """Return the ``title_id`` of every attempt, including those not yet applied to the ledger."""
        return union_by_name(
            *(
                table.read().select("title_id")
                for table in (self.ledger, self.table)
                if table.exists()
            )
        )

    def record(self, outcomes: DataFrame, run_id: str) -> None:
        """Commit lookup results to the journal. Rows need ``record_id``, ``looked_up_at`` and ``account_id``."""
        metadata_columns = {
            "run": lit(run_id),
            "batch_no": lit(self.table.version().number + 1),
        }
        self.table.append(outcomes.drop("body").withColumns(metadata_columns))

    def catch_up(self, run_id: str) -> None:
        """Apply pending batches to the movie table and then to the ledger, which tracks the last applied batch."""
        last_applied_batch = self.ledger.version().batch or 0
        latest_batch = self.table.version().number
        if last_applied_batch < latest_batch:
            pending = self.table.read().filter(col("batch_no") > last_applied_batch)
            new_records = not_yet_stored(
                pending.filter(col("status") == "stored"), self.movies
            )
            self.figures["n_stored"] += append_records(self.movies, new_records, run_id)
            self.figures["n_attempts"] += self.ledger.append(
                pending.select(*LEDGER_COLUMNS), batch=latest_batch
            )


def run_batch(
    workspace: Workspace, size: int, seed: int, run_time: datetime, account_id: int
) -> DataFrame:
    """Run the lookup batch for ``run_time``, unless it is already in the journal, and return its results."""
    journal = Journal(workspace)
    run_id = f"batch {run_time.isoformat()}"
    metrics = {}
    if not journal.holds(run_id):
        pending_ids = open_ids(
            workspace.read("title_ids"),
            workspace.read("movie_records"),
            journal.tried(),
        )
        sampled_ids = sample_batch(pending_ids, size, seed).withColumn(
            "n_backlog", pending_ids.agg(count("*")).scalar()
        )
        batch = materialize_with_metrics(
            sampled_ids, n_backlog=coalesce(F.max("n_backlog"), lit(0))
        )
        metadata_columns = {
            "record_id": get_field("TITLEID"),
            "looked_up_at": timestamp_ntz_lit(run_time),
            "account_id": lit(account_id).cast("bigint"),
        }
        outcomes = look_up_latest_replies(
            batch.rows.select("title_id"), workspace.read("detail_responses")
        )
        journal.record(outcomes.withColumns(metadata_columns), run_id)
        metrics = batch.figures
    journal.catch_up(run_id)
    workspace.report("enrich_movie_details", **metrics, **journal.figures)
    return journal.outcomes(run_id)


def run_daily_lookups(
    workspace: Workspace, day: date, daily_limit: int, seed: int
) -> DataFrame:
    """Run the lookups for ``day`` within each account's quota, unless already journaled, and return the full queue."""
    journal, run_id = Journal(workspace), f"day {day}"
    journal.catch_up(run_id)
    showing_log, ids, movies, attempts = map(
        workspace.read, ("showing_log", *BACKLOG_TABLES)
    )
    queue = materialize(build_daily_queue(showing_log, ids, movies, attempts, day))
    if not journal.holds(run_id):
        assignments = assign_to_accounts(
            queue, get_remaining_quota(attempts, lit(day), daily_limit), seed
        )
        scheduled_at = timestamp_ntz_lit(datetime.combine(day, time.min)) + (
            col("turn") - 1
        ) * lit(MIN_CALL_INTERVAL)
        requests = materialize(
            assignments.select(
                *queue.columns, "account_id", scheduled_at.alias("looked_up_at")
            )
        )
        outcomes = look_up_latest_replies(requests, workspace.read("detail_responses"))
        journal.record(outcomes.withColumn("record_id", col("title_id")), run_id)
        journal.catch_up(run_id)
    workspace.report("enrich_showing_films", **journal.figures)
    processed = journal.outcomes(run_id)
    deferred = filter_new_keys(queue, processed, "title_id").withColumn(
        "status", lit("deferred")
    )
    rating = when(col("status") == "stored", get_field("USERRATING")).alias("rating")
    return union_by_name(processed, deferred).select(*queue.columns, "status", rating)


def summarise_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each id's status and, for stored movies, the record's id, title, year and rating."""
    field_mapping = {
        "record_id": "TITLEID",
        "title": "TITLE",
        "year": "YEAR",
        "rating": "USERRATING",
    }
    is_stored = col("status") == "stored"
    return outcomes.select(
        "title_id",
        "status",
        *(
            when(is_stored, get_field(key)).alias(name)
            for name, key in field_mapping.items()
        ),
    )
