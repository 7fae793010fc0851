"""Tests that streaming jobs match batch results regardless of file order, micro-batch boundaries and crashes."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from reelmill.sources.inputs import SCHEMAS
from reelmill.sources.table import Table
from reelmill.sources.workspace import Workspace
from reelmill.streaming import jobs, sql
from tests import brute_force
from tests.odd_tables import DUMP_DATES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_tables,
    create_df,
    load,
    crash_at_commit,
    read_output_table,
)

STREAM_CASES = [
    (
        jobs.stream_movie_records,
        "detail_responses",
        "live_movies",
        sql.STREAM_MOVIE_RECORDS_SQL,
    ),
    (jobs.stream_now_playing, "cinema_pages", "live_programmes", None),
    (
        jobs.stream_lookup_requests,
        "showing_log",
        "lookup_requests",
        sql.STREAM_LOOKUP_REQUESTS_SQL,
    ),
    (
        jobs.stream_lookup_quota,
        "lookup_ledger",
        "lookup_quota",
        sql.STREAM_LOOKUP_QUOTA_SQL,
    ),
    (
        jobs.stream_lookup_runs,
        "lookup_ledger",
        "lookup_runs",
        sql.STREAM_LOOKUP_RUNS_SQL,
    ),
    (
        jobs.stream_reply_failures,
        "detail_responses",
        "reply_failures",
        sql.STREAM_REPLY_FAILURES_SQL,
    ),
]


@pytest.mark.parametrize(
    "job, source, table, statement",
    STREAM_CASES,
    ids=[case[2] for case in STREAM_CASES],
)
def test_stream_matches_batch_despite_out_of_order_data_and_crashes(
    spark, odd, tmp_path, out, job, source, table, statement
):
    rows = load(odd, source)
    data_dir = write_input_tables(
        tmp_path / "data",
        **{name: rows[::3] if name == source else load(odd, name) for name in SCHEMAS},
    )
    for after_commit in (False, True):
        with crash_at_commit(table, after=after_commit):
            job(spark, data_dir, out)
    for batch in (rows[1::3], rows[2::3] + rows[:9]):
        write_input_tables(tmp_path / "data", **{source: batch})
    result_df = job(spark, data_dir, out, files_per_batch=1)
    if statement:
        assert_matches_sql(result_df, odd, statement)
    else:
        assert_same_rows(result_df, brute_force.current_programmes(rows))


def test_now_playing_matches_brute_force_on_sample_data(spark, sample):
    expected = brute_force.current_programmes(load(sample, "cinema_pages"))
    assert_same_rows(jobs.stream_now_playing(spark, sample), expected)


def test_dumps_are_ingested_incrementally_and_replay_is_idempotent(
    spark, odd, tmp_path, out
):
    def write_dumps(dump_dates):
        return write_input_tables(
            tmp_path / "data",
            title_akas=[
                r for r in load(odd, "title_akas") if r["dump_date"] in dump_dates
            ],
        )

    data_dir = write_input_tables(
        tmp_path / "data", title_ids=load(odd, "title_ids")[:10]
    )
    with crash_at_commit("title_ids", occurrence=2, after=True):
        jobs.stream_title_ids(spark, write_dumps(DUMP_DATES[:1]), out)
    jobs.stream_title_ids(spark, write_dumps(DUMP_DATES[1:3]), out)
    assert_matches_sql(
        jobs.stream_title_ids(spark, write_dumps(DUMP_DATES[3:]), out),
        data_dir,
        sql.STREAM_TITLE_IDS_SQL,
    )


def test_unparsable_responses_are_quarantined_once(spark, odd, out):
    jobs.stream_movie_records(spark, odd, out)
    responses = load(odd, "detail_responses")
    unparsable = {
        (row["response_id"], row["body"])
        for row in responses
        if brute_force.parse_json_record(row["body"]) is None
    }
    assert_same_rows(
        read_output_table(spark, out, "live_reply_quarantine").select(
            "response_id", "body"
        ),
        unparsable,
    )


def test_late_attempt_merges_two_runs(spark, tmp_path, out):
    start, middle, end = (
        datetime(2024, 3, 1, 23, 59) + timedelta(seconds=60 * step) for step in range(3)
    )
    data_dir = write_input_tables(
        tmp_path / "data",
        lookup_ledger=[("a", "stored", start, 1), ("c", "error", end, 1)],
    )
    assert jobs.stream_lookup_runs(spark, data_dir, out).count() == 2
    write_input_tables(tmp_path / "data", lookup_ledger=[("b", "stored", middle, 1)])
    assert_same_rows(
        jobs.stream_lookup_runs(spark, data_dir, out), [(1, start, end, 3, 2)]
    )


def test_crash_after_deduplication_state_commit_loses_no_rows(spark, tmp_path, out):
    first, second = (("a", "error", datetime(2024, 3, 1, hour), 1) for hour in (1, 2))
    data_dir = write_input_tables(tmp_path / "data", lookup_ledger=[first])
    jobs.stream_lookup_quota(spark, data_dir, out)
    write_input_tables(tmp_path / "data", lookup_ledger=[first, second, second])
    with crash_at_commit("seen/stream_lookup_quota", after=True):
        jobs.stream_lookup_quota(spark, data_dir, out)
    assert jobs.stream_lookup_quota(spark, data_dir, out).first().n_attempts == 2


def test_stream_reads_appends_to_maintained_ledger(spark, tmp_path, out):
    ledger = Table(spark, str(tmp_path / "lookup_ledger"))
    for hour in (1, 2):
        ledger.append(
            create_df(
                spark, "lookup_ledger", [("a", "error", datetime(2024, 3, 1, hour), 1)]
            )
        )
        assert (
            jobs.stream_lookup_quota(spark, str(tmp_path), out).first().n_attempts
            == hour
        )


def test_stream_switches_to_workspace_copy_of_ledger(spark, tmp_path, out):
    first, second = (("a", "error", datetime(2024, 3, 1, hour), 1) for hour in (1, 2))
    data_dir = write_input_tables(tmp_path / "data", lookup_ledger=[first])
    jobs.stream_lookup_quota(spark, data_dir, out)
    Workspace(spark, data_dir, out).copy_of("lookup_ledger").append(
        create_df(spark, "lookup_ledger", [second])
    )
    assert jobs.stream_lookup_quota(spark, data_dir, out).first().n_attempts == 2


def test_stream_ignores_uncommitted_ledger_writes(spark, tmp_path, out):
    ledger = Table(spark, str(tmp_path / "lookup_ledger"))
    ledger.append(
        create_df(spark, "lookup_ledger", [("a", "error", datetime(2024, 3, 1, 1), 1)])
    )
    with crash_at_commit("lookup_ledger"):
        ledger.append(
            create_df(
                spark, "lookup_ledger", [("b", "error", datetime(2024, 3, 1, 1), 1)]
            )
        )
    for job in (jobs.stream_lookup_quota, jobs.stream_lookup_runs):
        assert job(spark, str(tmp_path), out).first().n_attempts == 1


@pytest.mark.parametrize(
    "job, source, table, statement",
    STREAM_CASES[3:],
    ids=[case[2] for case in STREAM_CASES[3:]],
)
def test_single_day_batch_prunes_earlier_partitions(
    spark, tmp_path, out, job, source, table, statement
):
    def write_events(*times: datetime) -> str:
        attempts = [("a", "error", time, 1) for time in times]
        responses = [(hash(time), "a", time) for time in times]
        return write_input_tables(
            tmp_path / "data",
            **{source: attempts if source == "lookup_ledger" else responses},
        )

    job(
        spark, write_events(*(datetime(2024, 3, day, 12) for day in (1, 5, 9, 20))), out
    )
    earlier_files = {
        path: path.read_bytes() for path in Path(out).rglob("part=2024-03-0*/*.parquet")
    }
    # Temporarily corrupt the earlier partitions so the batch fails if it reads them.
    for path in earlier_files:
        path.write_bytes(b"unreadable")
    data_dir = write_events(datetime(2024, 3, 20, 12, 1))
    job(spark, data_dir, out)
    for path, content in earlier_files.items():
        path.write_bytes(content)
    assert len(earlier_files) >= 6
    assert_matches_sql(job(spark, data_dir, out), data_dir, statement)


def test_late_attempts_extend_multi_day_run(spark, tmp_path, out):
    attempts = [
        ("a", "error", datetime(2024, 3, 1, 23, 58) + timedelta(minutes=step), 1)
        for step in range(4500)
    ]
    for batch in (
        attempts[3:2000] + attempts[2001:],
        attempts[:3],
        attempts[2000:2001],
    ):
        runs_df = jobs.stream_lookup_runs(
            spark, write_input_tables(tmp_path / "data", lookup_ledger=batch), out
        )
    assert_same_rows(runs_df, [(1, attempts[0][2], attempts[-1][2], 4500, 0)])


def test_open_ids_are_computed_once_and_batch_rewrites_only_affected_buckets(
    spark, tmp_path, out
):
    def write_showings(title_numbers) -> str:
        return write_input_tables(
            tmp_path / "data",
            showing_log=[
                (1, datetime(2024, 3, 1), str(number)) for number in title_numbers
            ],
        )

    ids = [(f"id {number}", str(number)) for number in range(50)]
    write_input_tables(
        tmp_path / "data", title_ids=ids, movie_records=[], lookup_ledger=[]
    )
    write_showings(range(20))
    with patch.object(jobs, "open_ids", wraps=jobs.open_ids) as open_ids_spy:
        jobs.stream_lookup_requests(
            spark, write_showings(range(20, 50)), out, files_per_batch=1, buckets=4
        )
    requests_table = Table(spark, f"{out}/lookup_requests")
    dirs_before = set(requests_table.version().folders)
    assert jobs.stream_lookup_requests(spark, write_showings([7]), out).count() == 50
    assert (
        open_ids_spy.call_count,
        len(dirs_before),
        len(dirs_before & set(requests_table.version().folders)),
    ) == (1, 4, 3)
