"""Jobs that load landed replies into the movie table and report on its films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.operators.joins import flag_key_presence
from reelmill.operators.picking import last_per_key
from reelmill.plans.movies import films, storing
from reelmill.plans.replies.reading import REPLY_ORDER, get_movie_replies
from reelmill.sources.inputs import read_input
from reelmill.sources.scratch import materialize_with_metrics
from reelmill.sources.workspace import Workspace


def _read_latest_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.get_latest_films(read_input(spark, data_dir, "movie_records"))


def append_evolving_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Append movie replies to the movie table with schema evolution, adding a column for each new field.

    Replies are written oldest first in ``batches`` commits, and none is stored twice. Returns each column's
    non-null counts for pre-existing and appended rows, read back from the table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = storing.movie_table(workspace)
    new_records = storing.unstored_movies(workspace.read("detail_responses"), table)
    n_appended = storing.append_records(table, new_records, "append", batches)
    workspace.report("append_evolving_movies", n_appended=n_appended)
    return storing.column_fill(table.read())


def upsert_movie_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each film's latest reply into the movie table, leaving one current row per film.

    The returned ``action`` is inserted, updated or unchanged (comparing title, rating and votes), or kept
    for a film with no reply.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = storing.movie_table(workspace)
    before_merge = table.read()
    storing.merge_records(
        table, get_movie_replies(workspace.read("detail_responses")), "upsert"
    )
    return storing.merge_actions(before_merge, table.read())


def backfill_movie_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill catalogue ids missing from the movie table, using landed movie replies with a matching id.

    Uses the latest such reply, even if later lookups failed. Returns the records written by all backfill
    runs and reports the number of ids still missing.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = storing.movie_table(workspace)
    stored_ids = table.read().select(col("TITLEID").alias("title_id"))
    flagged_ids = flag_key_presence(
        {"is_known": workspace.read("title_ids"), "is_stored": stored_ids}, "title_id"
    )
    backlog = materialize_with_metrics(
        flagged_ids.filter("is_known and not is_stored").select("title_id")
    )
    valid_replies = get_movie_replies(workspace.read("detail_responses")).filter(
        "record_id = title_id"
    )
    latest_replies = last_per_key(valid_replies, ["title_id"], REPLY_ORDER).join(
        backlog.rows, "title_id"
    )
    n_stored = storing.append_records(table, latest_replies, "backfill")
    workspace.report(
        "backfill_movie_details",
        n_stored=n_stored,
        n_remaining=backlog.count - n_stored,
    )
    return (
        table.read()
        .filter(col("_SOURCE.run") == "backfill")
        .select(
            "TITLEID",
            "_SOURCE.response_id",
            "_SOURCE.fetched_at",
            "TITLE",
            "YEAR",
            "USERRATING",
        )
        .toDF("title_id", "response_id", "fetched_at", "title", "year", "rating")
    )


def typed_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``typed_movies`` table: one row per film with parsed numbers, dates and genre arrays."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish(
        "typed_movies",
        films.cast_film_columns(
            films.get_latest_films(workspace.read("movie_records"))
        ),
    )


def source_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's ratings by source, normalized to a 0-100 scale for comparison."""
    return films.explode_source_scores(_read_latest_films(spark, data_dir))


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and average their ratings by genre and decade, with totals that count each film once."""
    return films.summarise_by_genre_decade(_read_latest_films(spark, data_dir))


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, size: int = 10, min_votes: int = 100
) -> DataFrame:
    """Rank the top-rated films in each genre, excluding those with too few votes for a reliable rating."""
    return films.get_top_rated_per_genre(
        _read_latest_films(spark, data_dir), size, min_votes
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of each genre's ratings, as a benchmark for individual films."""
    return films.estimate_genre_quantiles(_read_latest_films(spark, data_dir))


def people_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ratings for each director and actor, as an indicator of how their unrated films may score."""
    return films.aggregate_ratings_by_person(_read_latest_films(spark, data_dir))
