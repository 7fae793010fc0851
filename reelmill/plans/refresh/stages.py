"""Stages of the daily refresh. Each is idempotent and reads the output of upstream stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from reelmill.operators.joins import filter_new_keys, skew_join
from reelmill.plans.catalogue.loading import append_new_ids, id_table
from reelmill.plans.dumps.cleaning import get_first_occurrences, get_original_titles
from reelmill.plans.listings.pages import get_latest_programmes, explode_programmes
from reelmill.plans.lookups.backlog import get_stored_ids
from reelmill.plans.matching.titles import get_ids_for_listings
from reelmill.plans.movies.films import get_latest_films
from reelmill.plans.movies.storing import append_records, movie_table
from reelmill.plans.replies.reading import look_up_latest_replies
from reelmill.sources.scratch import materialize, materialize_with_metrics
from reelmill.sources.workspace import Workspace


def load_ids(workspace: Workspace) -> dict[str, int]:
    """Incrementally append new ids from dumps that are new or have grown since ``loaded_dumps`` was written."""
    dumps = workspace.read("title_akas")
    loaded_dumps = workspace.table("loaded_dumps")
    row_counts = materialize(dumps.groupBy("dump_date").agg(count("*").alias("n_rows")))
    if loaded_dumps.exists():
        dumps = dumps.filter(
            col("dump_date").isin(
                [
                    dump_date
                    for dump_date, _ in row_counts.subtract(
                        loaded_dumps.read()
                    ).collect()
                ]
            )
        )
    metrics = append_new_ids(
        get_first_occurrences(get_original_titles(dumps)), id_table(workspace)
    )
    loaded_dumps.replace(row_counts)
    return metrics


def match_programmes(workspace: Workspace) -> dict[str, int]:
    """Write each cinema's current listings and their matching title ids."""
    listings = workspace.table("current_listings")
    matches = workspace.table("current_matches")
    n_listings = listings.replace(
        explode_programmes(get_latest_programmes(workspace.read("cinema_pages")))
    )
    n_matches = matches.replace(
        get_ids_for_listings(workspace.read("title_ids"), listings.read())
    )
    return {"n_listings": n_listings, "n_matches": n_matches}


def store_details(workspace: Workspace, run_id: str) -> dict[str, int]:
    """For each matched id with no record, store its latest reply under the requested id if it is a movie."""
    movies = movie_table(workspace)
    matched_ids = (
        workspace.table("current_matches").read().select("title_id").distinct()
    )
    missing_ids = materialize_with_metrics(
        filter_new_keys(matched_ids, get_stored_ids(movies.read()), "title_id")
    )
    movie_replies = look_up_latest_replies(
        missing_ids.rows, workspace.read("detail_responses")
    ).filter(col("status") == "stored")
    n_stored = append_records(
        movies, movie_replies.withColumn("record_id", col("title_id")), run_id
    )
    return {"n_wanted": missing_ids.count, "n_stored": n_stored}


def write_report(workspace: Workspace, run_id: str) -> DataFrame:
    """Write one row per current title with its best rating and counts of cinemas, ids and ids stored by this run."""
    is_fetched = (col("_SOURCE.run") == run_id).alias("is_fetched")
    films = get_latest_films(
        movie_table(workspace)
        .read()
        .select("record_no", "titleid", "userrating", is_fetched)
    )
    match_stats = (
        skew_join(
            workspace.table("current_matches").read(), films, ["title_id"], "left"
        )
        .groupBy("title_key")
        .agg(
            count("*").alias("n_ids"),
            count_if("is_fetched").alias("n_fetched"),
            F.max("rating").alias("best_rating"),
        )
    )
    cinema_counts = (
        workspace.table("current_listings")
        .read()
        .groupBy("title_key")
        .agg(count("*").alias("n_cinemas"))
    )
    return workspace.publish(
        "daily_report",
        cinema_counts.join(match_stats, "title_key", "left").fillna(
            0, ["n_ids", "n_fetched"]
        ),
    )
