"""Tests for classifying responses and loading them into the movie table. The corrupt responses are synthetic."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

from reelmill.plans.lookups.jobs import enrich_movie_details
from reelmill.plans.movies import jobs, sql
from reelmill.plans.refresh.jobs import daily_refresh
from reelmill.plans.replies import jobs as reply_jobs
from reelmill.plans.shared_sql import FILMS_CTE
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_tables,
    write_film_inputs,
    load,
    read_job_metrics,
    run_sql,
    crash_at_commit,
    read_output_table,
)

WRITERS = (
    jobs.append_evolving_movies,
    jobs.upsert_movie_records,
    jobs.backfill_movie_details,
    daily_refresh,
    enrich_movie_details,
)


def make_response(response_id: int, **fields) -> tuple:
    body = json.dumps({"titleID": "tt0000001", "Type": "movie", **fields})
    return response_id, "tt0000001", datetime(2024, 3, response_id), body


def load_response_records(data_dir) -> dict:
    return {
        row["response_id"]: brute_force.parse_json_record(row["body"])
        for row in load(data_dir, "detail_responses")
    }


def test_unparsable_responses_are_quarantined_with_raw_body(spark, odd, out):
    reply_jobs.classify_responses(spark, odd, out)
    quarantine_df = read_output_table(spark, out, "reply_quarantine")
    records = load_response_records(odd)
    bodies = {
        (row["response_id"], row["body"]) for row in load(odd, "detail_responses")
    }
    assert_same_rows(
        quarantine_df.select("response_id", "body"),
        [row for row in bodies if records[row[0]] is None],
    )
    assert "keys equal ignoring case: Type, TYPE" in {
        row.fault for row in quarantine_df.collect()
    }


def test_validation_splits_movie_responses_into_valid_and_invalid(spark, odd, out):
    invalid_ids = {
        row.response_id
        for row in reply_jobs.validate_detail_records(spark, odd, out).collect()
    }
    movie_response_ids = {
        response_id
        for response_id, record in load_response_records(odd).items()
        if record and record.get("TYPE") == "movie"
    }
    assert_same_rows(
        read_output_table(spark, out, "invalid_replies").select("response_id"),
        zip(invalid_ids),
    )
    assert_same_rows(
        read_output_table(spark, out, "valid_replies").select("response_id"),
        zip(movie_response_ids - invalid_ids),
    )


def test_append_is_idempotent_across_crashes_and_reruns(spark, odd, out):
    with crash_at_commit("movie_records", occurrence=3):
        jobs.append_evolving_movies(spark, odd, out)
    for _ in range(2):
        assert_matches_sql(
            jobs.append_evolving_movies(spark, odd, out),
            odd,
            sql.APPEND_EVOLVING_MOVIES_SQL,
        )
    assert read_job_metrics(out, "append_evolving_movies")[-1] == {"n_appended": 0}
    stored_df = read_output_table(spark, out, "movie_records").select(
        "RECORD_NO", "_SOURCE"
    )
    sources = [row[1] for row in sorted(stored_df.collect())]
    assert list(filter(None, sources)) == sorted(filter(None, sources))


def test_copy_of_maintained_table_tracks_ingested_responses(spark, tmp_path, out):
    data_dir = write_film_inputs(tmp_path / "data", {1: '{"Budget": 1}'})
    jobs.append_evolving_movies(spark, data_dir, data_dir)
    jobs.append_evolving_movies(
        spark, write_film_inputs(tmp_path / "data", {2: '{"Awards": 2}'}), out
    )
    stored_df = read_output_table(spark, out, "movie_records")
    assert_same_rows(
        stored_df.select("RECORD_NO", "_SOURCE.response_id"), [(1, 1), (2, 2)]
    )
    new_fields_df = reply_jobs.detail_schema_drift(spark, data_dir).filter(
        "not in_target"
    )
    assert_same_rows(new_fields_df.select("field"), [("AWARDS",)])


def test_upsert_is_atomic_and_idempotent(spark, odd, out):
    with crash_at_commit("movie_records", occurrence=2):
        jobs.upsert_movie_records(spark, odd, out)
    assert read_output_table(spark, out, "movie_records").count() == len(
        load(odd, "movie_records")
    )
    assert_matches_sql(
        jobs.upsert_movie_records(spark, odd, out), odd, sql.UPSERT_MOVIE_RECORDS_SQL
    )
    merged_df = read_output_table(spark, out, "movie_records")
    assert {
        row.action for row in jobs.upsert_movie_records(spark, odd, out).collect()
    } == {"kept", "unchanged"}
    assert_same_rows(read_output_table(spark, out, "movie_records"), merged_df)


def test_in_place_upsert_is_visible_to_reports_and_ignores_stale_responses(
    spark, tmp_path
):
    newer_response = make_response(
        5, userRating="8.0", Ratings=[{"Source": "Poll", "Value": "8/10"}]
    )
    data_dir = write_input_tables(
        tmp_path / "data",
        detail_responses=[newer_response],
        movie_records=[(1, "tt0000001")],
    )
    jobs.upsert_movie_records(spark, data_dir, data_dir)
    jobs.upsert_movie_records(
        spark,
        write_input_tables(tmp_path / "late", detail_responses=[make_response(2)]),
        data_dir,
    )
    assert_same_rows(
        jobs.source_ratings(spark, data_dir), [("tt0000001", 1, "Poll", "8/10", 80.0)]
    )


def test_backfill_is_idempotent_across_crashes_and_reruns(spark, odd, out):
    with crash_at_commit("movie_records", occurrence=2, after=True):
        jobs.backfill_movie_details(spark, odd, out)
    backfilled_df = jobs.backfill_movie_details(spark, odd, out)
    assert_matches_sql(backfilled_df, odd, sql.BACKFILL_MOVIE_DETAILS_SQL)
    backlog = {row["title_id"] for row in load(odd, "title_ids")} - {None}
    backlog -= {row["titleid"] for row in load(odd, "movie_records")}
    assert read_job_metrics(out, "backfill_movie_details") == [
        {"n_stored": 0, "n_remaining": len(backlog) - backfilled_df.count()}
    ]


def test_rating_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    ratings_by_genre = defaultdict(list)
    for film in run_sql(
        data, f"WITH {FILMS_CTE} SELECT * FROM films WHERE rating IS NOT NULL"
    ).to_pylist():
        for genre in film["genres"]:
            ratings_by_genre[genre].append(film["rating"])
    quantile_rows = jobs.approx_rating_quantiles(spark, data).collect()
    assert {row.genre: row.n_rated for row in quantile_rows} == {
        genre: len(values) for genre, values in ratings_by_genre.items()
    }
    for genre, n, *estimates in quantile_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), estimates):
            assert estimate in ratings_by_genre[genre]
            assert (
                sum(value < estimate for value in ratings_by_genre[genre])
                <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(value <= estimate for value in ratings_by_genre[genre])
                >= (quantile - 0.01) * n - 1
            )
