"""Jobs that classify, flatten, validate and track changes in detail service replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, size

from reelmill.plans.movies.storing import column_names
from reelmill.plans.replies import checks, reading, tracing
from reelmill.sources.inputs import read_all_columns, read_input
from reelmill.sources.scratch import materialize
from reelmill.sources.workspace import Workspace


def classify_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each reply a status: stored (a movie), other_type, error or unparsable.

    Statuses are written to ``reply_outcomes``. Unparsable bodies are written to ``reply_quarantine`` with a
    rejection reason. If two keys differ only in case, the reason names both.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    outcomes = workspace.publish(
        "reply_outcomes", reading.outcomes(workspace.read("detail_responses"))
    )
    workspace.publish(
        "reply_quarantine",
        reading.build_quarantine_rows(outcomes.filter("status = 'unparsable'")),
    )
    return outcomes.drop("fetched_at", "body")


def flatten_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parsable reply into one row per field, so new keys need no schema change."""
    replies = read_input(spark, data_dir, "detail_responses").distinct()
    return reading.explode_fields(reading.parse_replies(replies)).drop("fetched_at")


def detail_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in movie replies, when they were seen, and which have no target column."""
    replies = read_input(spark, data_dir, "detail_responses")
    return checks.profile_fields(
        replies, column_names(read_all_columns(spark, data_dir, "movie_records"))
    )


def validate_detail_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report every missing or malformed id, title, year, runtime, rating, vote count and release date.

    Movie replies with no violations are written to ``valid_replies``, and the rest to ``invalid_replies``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    replies = workspace.read("detail_responses")
    movie_replies = reading.get_movie_replies(replies.distinct())
    validated = materialize(
        movie_replies.select(
            *replies.columns, checks.field_violations().alias("violations")
        )
    )
    is_valid = size("violations") == 0
    workspace.publish("valid_replies", validated.filter(is_valid).drop("violations"))
    return workspace.publish("invalid_replies", validated.filter(~is_valid)).select(
        "response_id", inline("violations")
    )


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a film's rating between consecutive rated replies."""
    return tracing.find_rating_changes(read_input(spark, data_dir, "detail_responses"))


def resolve_id_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged ids, for which the service returns a different id, to their canonical id.

    Left unresolved, these ids look like missing films. Cyclic redirect chains are flagged as loops.
    """
    return tracing.resolve_redirect_targets(
        read_input(spark, data_dir, "detail_responses")
    )
