"""Tests for title dump parsing, ingestion, history and approximate statistics."""

from collections import Counter

import pytest

from reelmill.plans.dumps import jobs, profiling, sql
from tests import brute_force
from tests.odd_tables import DUMP_DATES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_tables,
    get_executed_plan,
    create_df,
    load,
    read_output_table,
)

REQUIRED_COLUMNS = ("titleId", "title", "isOriginalTitle")


def parsed_files(data_dir):
    for file in sorted(load(data_dir, "title_files"), key=lambda file: file["file_id"]):
        header, *records = brute_force.split_records(
            file["content"], file["quoted"]
        ) or [None]
        valid_records = [
            record
            for record in records
            if record is not None and len(record) == len(header)
        ]
        yield file, header or [], valid_records, len(records) - len(valid_records)


def test_parses_files_and_quarantines_malformed_records(spark, data, out):
    expected_rows, expected_malformed = [], []
    for file, header, valid_records, n_malformed in parsed_files(data):
        if set(REQUIRED_COLUMNS) <= set(header):
            projected = [
                [record[header.index(name)] for name in REQUIRED_COLUMNS]
                for record in valid_records
            ]
            expected_rows += [
                (
                    file["file_id"],
                    *(None if text in ("", "\\N") else text for text in row),
                )
                for row in projected
            ]
            expected_malformed += [(file["file_id"],)] * n_malformed
    assert_same_rows(jobs.scan_title_files(spark, data, out), expected_rows)
    assert_same_rows(
        read_output_table(spark, out, "title_file_quarantine")
        .dropna()
        .select("file_id"),
        expected_malformed,
    )
    assert expected_rows and expected_malformed


def test_file_validation_assigns_first_matching_status(spark, data):
    expected, seen = [], set()
    for file, header, valid_records, n_malformed in parsed_files(data):
        checks = {
            "empty": not valid_records and not n_malformed,
            "bad_header": not set(REQUIRED_COLUMNS) <= set(header),
            "duplicate": (file["content"], file["quoted"]) in seen,
            "malformed": n_malformed,
            "ok": True,
        }
        seen.add((file["content"], file["quoted"]))
        expected.append(
            (
                file["file_id"],
                len(valid_records) + n_malformed,
                n_malformed,
                next(filter(checks.get, checks)),
            )
        )
    assert_same_rows(jobs.validate_title_files(spark, data), expected)


def test_reloading_a_date_overwrites_only_that_partition(spark, tmp_path, out):
    first_date, second_date = DUMP_DATES[:2]

    def make_row(row_no, dump_date):
        return {
            "row_no": row_no,
            "dump_date": dump_date,
            "title": "None",
            "region_code": "NA",
        }

    jobs.land_typed_titles(
        spark,
        write_input_tables(
            tmp_path / "a",
            title_akas=[make_row(1, first_date), make_row(2, second_date)],
        ),
        out,
    )
    reload_dir = write_input_tables(
        tmp_path / "b", title_akas=[make_row(3, second_date)]
    )
    landed_df = jobs.land_typed_titles(
        spark, reload_dir, out, null_marks={"title": ["None"]}
    )
    assert_same_rows(
        landed_df.select("row_no", "title", "region_code"),
        [(1, "None", "NA"), (3, None, "NA")],
    )
    assert "PartitionFilters: [isnotnull(dump_date" in get_executed_plan(
        landed_df.filter(landed_df.dump_date == first_date)
    )


def test_incremental_history_matches_full_rebuild(spark, odd, tmp_path, out):
    rows = load(odd, "title_akas")
    for batch_no, dates in enumerate(
        [
            DUMP_DATES[:1],
            DUMP_DATES[1:2],
            DUMP_DATES[1:2],
            DUMP_DATES[:4],
            DUMP_DATES[4:],
        ]
    ):
        data_dir = write_input_tables(
            tmp_path / str(batch_no),
            title_akas=[row for row in rows if row["dump_date"] in dates],
        )
        history_df = jobs.title_history(spark, data_dir, out)
    assert_matches_sql(history_df, odd, sql.TITLE_HISTORY_SQL)


def test_dump_without_valid_rows_removes_all_ids(spark, tmp_path):
    rows = [
        {
            "row_no": row_no,
            "dump_date": dump_date,
            "titleid": "tt0000001",
            "title": "A",
            "isoriginaltitle": flag,
        }
        for row_no, (dump_date, flag) in enumerate(zip(DUMP_DATES, "101"))
    ]
    changes_df = jobs.dump_changes(spark, write_input_tables(tmp_path, title_akas=rows))
    assert_same_rows(
        changes_df.select("dump_date", "change"),
        [(DUMP_DATES[1], "removed"), (DUMP_DATES[2], "added")],
    )


@pytest.mark.parametrize(
    "hot_share", [0.01, 0.3, 1], ids=["all hot", "one hot", "none hot"]
)
def test_alias_profiles_are_independent_of_hot_key_threshold(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(profiling, "LEAST_HOT_SHARE", hot_share)
    a, b, c, d = (f"tt{number:07}" for number in range(4))
    # Synthetic rows covering ties, missing titles and regions, and malformed IDs and flags.
    rows = [
        *((a, "Moon", region, "0") for region in ("US", None, "", "\\N")),
        *(
            (a, title, region, None)
            for title in ("moon", "Sun")
            for region in ("NA", " ")
        ),
        *((a, None, region, "yes") for region in ("FR", "BE", "CH")),
        *((b, None, "FR", None), (b, "", None, None), (b, "\\N", "FR", None)),
        *((c, "Sun", None, "1.0"), (c, " ", "", "0")),
        *((d, "Lune", None, "1"), (d, "Moon", "US", "0")),
        *(
            (title_id, "Moon", "US", "1")
            for title_id in (None, None, "", "\\N", "tt1", f"{a} ")
        ),
    ]
    dumps_df = create_df(
        spark,
        "titleid string, title string, region_code string, isoriginaltitle string",
        rows * 2,
    )
    assert_same_rows(
        profiling.profile_aliases(dumps_df),
        [
            (a, 22, 3, 6, "Sun", False),
            (b, 6, 0, 1, None, False),
            (c, 4, 2, 0, " ", True),
            (d, 4, 2, 1, "Moon", True),
        ],
    )
    assert profiling.profile_aliases(dumps_df.filter("titleid is null")).collect() == []


def test_cardinality_estimates_are_within_tolerance(spark, data):
    rows = load(data, "title_akas")

    def expected_distinct_count(column, records):
        return pytest.approx(
            len({row[column] for row in records} - {None, "", "\\N"}), rel=0.05, abs=2
        )

    estimates = jobs.approx_dump_cardinality(spark, data).collect()
    assert {row.dump_date for row in estimates} == {row["dump_date"] for row in rows}
    for dump_date, *metrics in estimates:
        dump_rows = [row for row in rows if row["dump_date"] == dump_date]
        cumulative_rows = [row for row in rows if row["dump_date"] <= dump_date]
        assert metrics == [
            len(dump_rows),
            expected_distinct_count("titleid", dump_rows),
            expected_distinct_count("title", dump_rows),
            expected_distinct_count("titleid", cumulative_rows),
        ]


def check_frequent_titles(spark, data_dir):
    titles = [
        row["title"] for row in load(data_dir, "title_akas") if row["title"] != "\\N"
    ]
    counts = Counter(filter(None, map(brute_force.title_key, titles)))
    error_bound = counts.total() / 1000
    estimates = dict(jobs.approx_frequent_titles(spark, data_dir).collect())
    assert estimates and estimates.keys() >= {
        key for key, count in counts.items() if count >= 2 * error_bound
    }
    assert all(
        counts[key] >= error_bound and abs(estimate - counts[key]) <= error_bound
        for key, estimate in estimates.items()
    )


def test_finds_all_frequent_titles(spark, data):
    check_frequent_titles(spark, data)


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    for file_no in range(4):
        titles = [f"rare {file_no} {number}" for number in range(30_000)]
        titles += [f"common {number}" for number in range(150) for _ in range(number)]
        write_input_tables(
            tmp_path,
            title_akas=[{"title": title} for title in titles[:: (-1) ** file_no]],
        )
    check_frequent_titles(spark, str(tmp_path))
