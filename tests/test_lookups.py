"""Tests for sampling, allocating and executing detail lookups."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from reelmill.functions.times import utc_now
from reelmill.plans.lookups import jobs, sql
from reelmill.plans.lookups.service import DetailService
from reelmill.plans.movies.jobs import typed_movies, upsert_movie_records
from reelmill.plans.shared_sql import OPEN_IDS_CTE
from reelmill.streaming.jobs import stream_movie_records
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    write_input_tables,
    write_film_inputs,
    load,
    read_job_metrics,
    run_sql,
    crash_at_commit,
    read_output_table,
)

RUN_TIME = datetime(2024, 4, 1, 9)


def pending_ids_in_order(data_dir, seed: int = 42) -> list[str]:
    ids = run_sql(data_dir, f"WITH {OPEN_IDS_CTE} SELECT * FROM open_ids")[
        "title_id"
    ].to_pylist()
    return sorted(
        ids, key=lambda title_id: md5(f"{title_id}{seed}".encode()).hexdigest()
    )


def test_sample_is_deterministic_subset_of_backlog(spark, data):
    backlog = to_multiset(run_sql(data, sql.BACKLOG_BAG_DIFFERENCE_SQL).to_pylist())
    sample = jobs.sample_backlog(spark, data).collect()
    assert 20 <= len(sample) <= 85
    assert to_multiset(row[:1] for row in sample) <= backlog
    assert {row.backlog_rows for row in sample} == {backlog.total()}
    assert_same_rows(jobs.sample_backlog(spark, data), sample)
    assert (
        to_multiset(
            jobs.sample_backlog(spark, data, size=backlog.total()).select("titleid")
        )
        == backlog
    )


@pytest.mark.parametrize("daily_limit", [100, 2, 0])
def test_quota_batch_fills_remaining_account_quota_without_exceeding_it(
    spark, data, daily_limit
):
    attempts = set(to_multiset(load(data, "lookup_ledger")))
    latest_date = max(attempt[2] for attempt in attempts).date()
    used_quota = Counter(
        attempt[3] for attempt in attempts if attempt[2].date() == latest_date
    )
    remaining_quota = (
        Counter({attempt[3]: daily_limit for attempt in attempts}) - used_quota
    )
    batch = jobs.quota_batch(spark, data, daily_limit).collect()
    expected_ids = pending_ids_in_order(data)[: remaining_quota.total()]
    assert_same_rows(
        [row[:2] for row in batch],
        [(title_id, latest_date) for title_id in expected_ids],
    )
    assert Counter(row.account_id for row in batch) <= remaining_quota


@pytest.mark.parametrize(
    "table, occurrence",
    [("lookup_journal", 1), ("movie_records", 2), ("lookup_ledger", 2)],
)
def test_restarted_batch_does_not_duplicate_records_or_attempts(
    spark, odd, out, table, occurrence
):
    with crash_at_commit(table, occurrence, after=True):
        jobs.enrich_movie_details(spark, odd, out, run_time=RUN_TIME)
    outcomes_df = jobs.enrich_movie_details(spark, odd, out, run_time=RUN_TIME)
    assert_matches_sql(outcomes_df, odd, sql.ENRICH_MOVIE_DETAILS_SQL)
    attempts = [
        (row.title_id, row.status, RUN_TIME, 1) for row in outcomes_df.collect()
    ]
    assert_same_rows(
        read_output_table(spark, out, "lookup_ledger"),
        load(odd, "lookup_ledger") + attempts,
    )
    stored_df = outcomes_df.filter("status = 'stored'").select("record_id", "title")
    appended_df = read_output_table(spark, out, "movie_records").dropna(
        subset="_SOURCE"
    )
    assert_same_rows(appended_df.select("TITLEID", "TITLE"), stored_df)
    assert not stored_df.isEmpty()


def test_next_batch_samples_new_ids_and_completes_interrupted_batch(spark, odd, out):
    with crash_at_commit("lookup_journal", after=True):
        jobs.enrich_movie_details(spark, odd, out, size=4, seed=7)
    second_batch_df = jobs.enrich_movie_details(spark, odd, out, size=4, seed=7)
    pending_ids = pending_ids_in_order(odd, seed=7)
    assert_same_rows(second_batch_df.select("title_id"), zip(pending_ids[4:8]))
    (metrics,) = read_job_metrics(out, "enrich_movie_details")
    assert (metrics["n_backlog"], metrics["n_attempts"]) == (len(pending_ids) - 4, 8)


def test_batch_of_failed_lookups_completes_without_movie_table(spark, tmp_path):
    responses = [(1, "a", RUN_TIME, '{"Error":"x"}')]
    data_dir = write_input_tables(
        tmp_path, title_ids=[("a", "A"), ("b", "B")], detail_responses=responses
    )
    outcomes_df = jobs.enrich_movie_details(spark, data_dir).select(
        "title_id", "status"
    )
    assert_same_rows(outcomes_df, [("a", "error"), ("b", "missing")])


def test_live_lookups_respect_daily_quota_and_rate_limit(spark, tmp_path, monkeypatch):
    def fake_transport(url):
        title_id, api_key = url.split("/")[-2:]
        if title_id.endswith("3"):
            return None, None
        return 200, json.dumps(
            {"titleID": title_id, "Type": "movie", "Account": api_key[-1]}
        )

    monkeypatch.setenv(
        "REELMILL_DETAIL_URL", "https://details.example/{title_id}/{api_key}"
    )
    for account_id in (1, 2):
        # Dummy API keys for testing.
        monkeypatch.setenv(f"REELMILL_API_KEY_{account_id}", f"made-up-{account_id}")
    service = replace(DetailService.from_environment(), transport=fake_transport)
    data_dir = write_input_tables(
        tmp_path,
        title_ids=[(f"tt{number:07}", "Film") for number in range(40)],
        lookup_ledger=[
            ("tt0000000", "error", RUN_TIME, account_id) for account_id in (1, 2)
        ],
        movie_records=[],
    )
    calls = jobs.fetch_details_live(
        spark, data_dir, data_dir, daily_limit=8, service=service
    ).collect()
    assert {call.title_id for call in calls} == set(pending_ids_in_order(data_dir)[:16])
    assert len({call.response_id for call in calls}) == 16
    assert {(call.title_id.endswith("3"), call.status) for call in calls} == {
        (True, "missing"),
        (False, "stored"),
    }
    assert all(
        json.loads(call.body)["Account"] == str(call.account_id)
        for call in calls
        if call.body
    )
    assert_same_rows(load(data_dir, "detail_responses"), [call[:4] for call in calls])
    usage = jobs.lookup_usage_daily(spark, data_dir, daily_limit=8).collect()
    assert sum(row.n_attempts for row in usage) == 18
    assert not any(row.n_over_limit or row.n_too_fast for row in usage)
    assert jobs.fetch_details_live(
        spark, data_dir, data_dir, daily_limit=8, service=service
    ).isEmpty()


def test_live_lookups_retry_failures_only_after_backoff(spark, tmp_path):
    def make_attempt(title_id, status, days_ago):
        return title_id, status, utc_now() - timedelta(days=days_ago), 1

    ledger = [
        make_attempt("due", "error", 1.5),
        make_attempt("lost", "stored", 1.5),
        make_attempt("series", "other_type", 9),
    ]
    ledger += [
        make_attempt("twice", "error", 1.5),
        make_attempt("twice", "missing", 3),
        make_attempt("recent", "error", 0.5),
    ]
    data_dir = write_input_tables(
        tmp_path,
        title_ids=[(row[0], "Film") for row in [*ledger, ("new",)]],
        lookup_ledger=ledger,
    )
    # Dummy API key for testing.
    service = DetailService(
        "https://details.example/{title_id}",
        lambda account_id: "made-up",
        lambda url: (200, "{}"),
    )
    calls_df = jobs.fetch_details_live(spark, data_dir, retries=True, service=service)
    assert_same_rows(calls_df.select("title_id"), zip(["due", "lost", "new"]))


def test_sends_no_requests_when_response_table_is_not_writable(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, title_ids=[("a", "A")])
    (tmp_path / "detail_responses.parquet").touch()
    with pytest.raises(NotADirectoryError):
        jobs.fetch_details_live(
            spark,
            data_dir,
            data_dir,
            service=DetailService("unused", str, accounts=[1]),
        )
    assert not (tmp_path / "lookup_ledger").exists()


def make_recording_service(log_file) -> DetailService:
    """Create a fake service, with a dummy API key, that logs each request and returns a movie for every ID."""

    def fake_transport(url):
        with open(log_file, "a") as log:
            log.write(url + "\n")
        return 200, json.dumps({"titleID": url, "Type": "movie"})

    return DetailService(
        "{title_id}", lambda account_id: "made-up", fake_transport, [1]
    )


def test_requests_from_interrupted_run_count_against_daily_quota(spark, tmp_path, out):
    data_dir = write_input_tables(
        tmp_path / "data",
        title_ids=[(f"tt{number:07}", "Film") for number in range(20)],
    )
    service = make_recording_service(tmp_path / "calls")
    with crash_at_commit("lookup_ledger", occurrence=2):
        jobs.fetch_details_live(spark, data_dir, out, daily_limit=5, service=service)
    for daily_limit in (5, 7, 7):
        jobs.fetch_details_live(
            spark, data_dir, out, daily_limit=daily_limit, service=service
        )
        assert len((tmp_path / "calls").read_text().split()) == daily_limit


def test_showing_films_are_fetched_first_and_reach_downstream_jobs_via_output_dir(
    spark, tmp_path, out
):
    title_ids = [(f"tt{number:07}", f"Film {number}") for number in range(30)]
    showing_log = [
        (1, RUN_TIME, "Film 11"),
        (1, RUN_TIME, "Film 22"),
        (2, RUN_TIME, "Film 22"),
    ]
    data_dir = write_film_inputs(
        tmp_path / "data", {}, title_ids=title_ids, showing_log=showing_log
    )
    service = make_recording_service(tmp_path / "calls")
    jobs.fetch_details_live(
        spark, data_dir, out, daily_limit=2, showing_first=True, service=service
    )
    assert (tmp_path / "calls").read_text().split() == ["tt0000022", "tt0000011"]
    for job in (upsert_movie_records, stream_movie_records):
        assert_same_rows(
            job(spark, data_dir, out).select("title_id"),
            [("tt0000011",), ("tt0000022",)],
        )


def test_exponential_backoff_is_unbounded_unless_capped(spark, tmp_path):
    ledger = [
        (str(n), "error", RUN_TIME - timedelta(hours=hours), 1)
        for n in (1, 9, 1200)
        for hours in range(n)
    ]
    data_dir = write_input_tables(
        tmp_path,
        title_ids=[row[:1] for row in ledger],
        lookup_ledger=ledger,
        movie_records=[],
    )
    for max_backoff_days, delays in ((None, (1, 256, None)), (30, (1, 30, 30))):
        schedule_df = jobs.retry_schedule(
            spark, data_dir, RUN_TIME + timedelta(days=1), max_backoff_days
        )
        expected = [
            (delay and RUN_TIME + timedelta(days=delay), delay == 1) for delay in delays
        ]
        assert [
            row[-2:] for row in schedule_df.orderBy("n_attempts").collect()
        ] == expected


@pytest.mark.parametrize(
    "table, occurrence", [("lookup_journal", 1), ("movie_records", 2)]
)
def test_daily_enrichment_of_showing_films_is_idempotent(
    spark, tmp_path, out, table, occurrence
):
    lookup_date = date(2024, 3, 20)
    previous_evening = datetime(2024, 3, 19, 23)
    failure_ages_days = {"tt0000003": (1, 1.1), "tt0000005": (0, 1)}
    data_dir = write_film_inputs(
        tmp_path / "data",
        {
            1: '{"userRating": "9.0"}',
            2: "{cut off",
            3: '{"userRating": 6.50}',
            4: "{}",
            5: "{}",
        },
        movie_records=[
            {"record_no": n, "titleid": f"tt{n:07}", "userrating": "5.0"}
            for n in (1, 2)
        ],
        lookup_ledger=[
            (title_id, "error", previous_evening - timedelta(age), 7)
            for title_id, ages in failure_ages_days.items()
            for age in ages
        ],
        showing_log=[
            (10 + cinema_no, previous_evening, f"film {film_no}")
            for cinema_no in range(3)
            for film_no in range(1, cinema_no + 2)
        ],
    )
    with crash_at_commit(table, occurrence, after=True):
        jobs.enrich_showing_films(spark, data_dir, out, daily_limit=3)
    for run_date in (None, lookup_date):
        assert_same_rows(
            jobs.enrich_showing_films(spark, data_dir, out, run_date, daily_limit=3),
            [
                ("tt0000001", "stale", 4, "stored", "9.0"),
                ("tt0000002", "stale", 3, "unparsable", None),
                ("tt0000003", "retry", 2, "stored", "6.50"),
                ("tt0000004", "new", 1, "deferred", None),
            ],
        )
    ratings_df = typed_movies(spark, out).select("title_id", "rating")
    assert_same_rows(
        ratings_df, [("tt0000001", 9.0), ("tt0000002", 5.0), ("tt0000003", 6.5)]
    )
    assert read_output_table(spark, out, "movie_records").count() == 4
    assert tuple(max(jobs.lookup_usage_daily(spark, out, 3).collect())) == (
        7,
        lookup_date,
        3,
        3,
        2,
        0,
        0,
    )
