"""Tests for publishing tables to the Spark catalog and archiving landed data."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from reelmill.plans.movies.jobs import typed_movies
from reelmill.plans.upkeep import jobs, sql
from reelmill.sources import files, named
from reelmill.sources.table import Table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    write_input_tables,
    write_film_inputs,
    get_executed_plan,
    create_df,
    load,
    crash_at_commit,
    read_output_table,
)


@pytest.fixture
def database() -> str:
    return f"test_{uuid4().hex}"


def test_publish_replaces_previous_version_only_on_success(
    spark, odd, tmp_path, out, database
):
    jobs.publish_catalogue(spark, odd, out, database)
    updated_data_dir = write_film_inputs(tmp_path / "data", {1: "{}"})
    with patch.object(
        files.OwnedDirectory, "publish_as", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        jobs.publish_catalogue(spark, updated_data_dir, out, database)
    assert_matches_sql(
        spark.sql(jobs.PUBLISHED_PER_ID_QUERY.format(database=database)),
        odd,
        sql.PUBLISH_CATALOGUE_SQL,
    )
    assert_same_rows(
        pq.read_table(f"{out}/films-000001").to_pylist(), typed_movies(spark, odd)
    )

    result_df = jobs.publish_catalogue(spark, updated_data_dir, out, database)
    assert_same_rows(
        result_df, [("tt0000001", 1, 0, 1, "Film 1", None, None, datetime(2024, 3, 1))]
    )
    assert_same_rows(
        spark.newSession().table(f"{database}.ids"), [("tt0000001", "Film 1", 1, 1)]
    )
    assert_same_rows(
        pq.read_table(max(Path(out).glob("ids-*"))).to_pylist(),
        [("tt0000001", "Film 1", 1, 1)],
    )


def test_trial_run_republishes_every_table_without_recomputation(spark, odd):
    with patch.object(jobs, "publish_table", wraps=jobs.publish_table) as publish_spy:
        result_df = jobs.publish_catalogue(spark, odd)
    assert_matches_sql(result_df, odd, sql.PUBLISH_CATALOGUE_SQL)
    calls = [call.args for call in publish_spy.call_args_list]
    assert [name for _, _, name, _ in calls] == ["ids", "films", "listings"] * 2
    for (computed_df, *_), (republished_df, database, name, _) in zip(
        calls[:3], calls[3:]
    ):
        assert "Exchange" not in get_executed_plan(republished_df)
        published_df = spark.table(f"{database}.{name}")
        assert {Path(file).parent.name for file in published_df.inputFiles()} == {
            f"{name}-000002"
        }
        assert published_df.dtypes == computed_df.dtypes
        assert_same_rows(published_df, computed_df)


def test_report_includes_ids_from_any_published_table(spark, tmp_path):
    id_a, id_b, id_c, id_d = (f"tt{number:07}" for number in range(4))
    day1 = datetime(2024, 3, 1)
    day2 = datetime(2024, 3, 2)
    # The films are synthetic, including the malformed ids.
    ids = [
        (id_a, "Moon"),
        (id_a, "Moon"),
        (id_a, "Lune"),
        (id_b, None),
        (id_c, " "),
        ("bad", "Lune"),
        ("", "MOON "),
        (None, "Moon"),
    ]
    records = [
        (1, id_a, "Old", "1998"),
        (2, id_a, "New", "1999"),
        (3, id_b, "Sun"),
        (4, id_d, "N/A"),
        (5, "", "Void"),
        (6, None),
    ]
    showings = [
        (1, day1, "moon"),
        (1, day1, "moon"),
        (2, day2, " Lune"),
        (2, day2, None),
        (2, day2, " "),
    ]
    result_df = jobs.publish_catalogue(
        spark,
        write_input_tables(
            tmp_path, title_ids=ids, movie_records=records, showing_log=showings
        ),
    )
    assert_same_rows(
        result_df,
        [
            (id_a, 1, 1, 2, "Moon", 1999, None, day2),
            (id_b, 1, 1, 0, "Sun", None, None, None),
            (id_c, 1, 0, 0, " ", None, None, None),
            (id_d, 0, 1, 0, None, None, None, None),
            ("bad", 0, 0, 1, None, None, None, day2),
            ("", 0, 1, 1, "Void", None, None, day1),
        ],
    )


def test_publish_rejects_managed_table_or_schema_mismatch(spark, out, database):
    named.create_database(spark, database, out)
    spark.range(3).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(ValueError, match="external"):
        named.publish_table(spark.range(1), database, "theirs", out)
    named.publish_table(spark.range(2), database, "ours", out)
    with pytest.raises(TypeError, match="other columns"):
        named.publish_table(spark.range(1).toDF("other"), database, "ours", out)
    assert [
        spark.table(f"{database}.{name}").count() for name in ("theirs", "ours")
    ] == [3, 2]


def test_views_match_current_snapshot_for_every_write_mode(spark, out, database):
    tables = {
        name: Table(spark, f"{out}/{name}")
        for name in ("empty", "parted", "replaced", "widened")
    }
    tables["empty"].append(spark.range(0))
    for day in (1, 2, 2):
        tables["parted"].replace_partitions(
            create_df(spark, "day date, n int", [(date(2024, 3, day), day)]), "day"
        )
        tables["replaced"].replace(spark.range(day))
        tables["widened"].append(spark.range(1).toDF(f"day.{day}"))
    with crash_at_commit("widened"):
        tables["widened"].append(spark.range(5))
    assert sorted(named.register_table_views(spark, out, database)) == list(tables)
    for name, table in tables.items():
        assert_same_rows(spark.sql(f"SELECT * FROM {database}.{name}"), table.read())


def test_archiving_keeps_each_row_once_across_crashes_and_retention_changes(
    spark, odd, out, tmp_path
):
    archive_dir = str(tmp_path / "archive")

    def read_current_and_archived(name: str):
        current_df = read_output_table(spark, out, f"current_{name}")
        archived_df = read_output_table(spark, archive_dir, f"archived_{name}")
        return to_multiset(current_df.unionByName(archived_df).drop("landed_date"))

    jobs.archive_landed_data(spark, odd, out, 10, archive_dir)
    with crash_at_commit("current_cinema_pages"):
        jobs.archive_landed_data(spark, odd, out, 1, archive_dir)
    assert (
        read_current_and_archived("cinema_pages").keys()
        == to_multiset(load(odd, "cinema_pages")).keys()
    )
    jobs.archive_landed_data(spark, odd, out, 1, archive_dir)
    assert_matches_sql(
        jobs.archive_landed_data(spark, odd, out, 7, archive_dir),
        odd,
        sql.ARCHIVE_LANDED_DATA_SQL,
    )
    paths_before = sorted(tmp_path.rglob("*"))
    jobs.archive_landed_data(spark, odd, out, 7, archive_dir)
    assert sorted(tmp_path.rglob("*")) == paths_before
    for name in ("cinema_pages", "detail_responses"):
        assert read_current_and_archived(name) == to_multiset(
            to_multiset(load(odd, name)).keys()
        )


def test_archives_seven_day_old_rows_but_retains_latest_state(spark, tmp_path):
    movie_body = '{"titleID": "a", "Type": "movie"}'
    days = [datetime(2024, 3, day) for day in (1, 2, 3, 4, 10)]
    pages = list(
        zip(range(5), [1, 1, 2, 2, 2], ["url"] * 5, days, [200, 500, 200, 200, 200])
    )
    responses = [
        (0, "a", days[0], movie_body),
        (1, "a", days[1], None),
        (2, "a", days[2], None),
        (3, "b", days[4], None),
    ]
    counts_df = jobs.archive_landed_data(
        spark,
        write_input_tables(
            tmp_path, cinema_pages=pages, detail_responses=responses * 2
        ),
    )
    assert [row[2:] for row in sorted(counts_df.collect())] == [
        *((1, 1, 0), (1, 0, 1), (1, 0, 1), (1, 1, 0), (1, 1, 0)),
        *((2, 1, 0), (2, 0, 1), (2, 1, 0), (2, 1, 0)),
    ]
