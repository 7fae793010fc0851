"""Tests for tables, scratch storage, delimited files and rate-limited requests."""

import gzip
import random
import time
from email.message import Message
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from reelmill.sources import delimited, files, scratch, web
from reelmill.sources.inputs import read_input
from reelmill.sources.table import Table
from reelmill.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    write_input_tables,
    create_df,
    override_spark_conf,
    crash_at_commit,
)


@pytest.fixture
def table(spark, out):
    return Table(spark, f"{out}/things")


def test_append_resolves_columns_by_name_and_evolves_schema(spark, table):
    assert table.append(create_df(spark, "a string, b string", [("a1", "b1")])) == 1
    table.append(create_df(spark, "B string, a string", [("b2", "a2")]))
    table.append(create_df(spark, "`c.d` array<int>, a string", [([3], "a3")]))
    assert table.read().columns == ["a", "b", "c.d"]
    assert_same_rows(
        table.read(), [("a1", "b1", None), ("a2", "b2", None), ("a3", None, [3])]
    )


def test_append_rejects_column_type_change(spark, table):
    table.append(create_df(spark, "a string", [("x",)]))
    with pytest.raises(TypeError, match="a is string"):
        table.append(create_df(spark, "a int", [(1,)]))


def test_empty_append_writes_no_files(spark, table):
    table.append(spark.range(3))
    paths_before = sorted(Path(table.path).rglob("*"))
    assert table.append(spark.range(3).filter("id > 5")) == 0
    assert sorted(Path(table.path).rglob("*")) == paths_before


def test_read_distinguishes_missing_table_from_empty_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(0))
    assert table.read().columns == ["id"] and table.read().isEmpty()


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") * 2).alias("double")))
    assert_same_rows(table.read(), [(0,), (2,), (4,)])
    assert_same_rows(snapshot_df, [(0,), (1,), (2,)])


def test_failed_writes_preserve_previous_version(spark, table):
    table.replace(spark.range(3))
    with crash_at_commit("things"):
        table.replace(spark.range(9))
    fail_on_last_row = when(col("id") < 8, col("id")).otherwise(raise_error("bad row"))
    with pytest.raises(Exception, match="bad row"):
        table.append(spark.range(9).withColumn("id", fail_on_last_row))
    assert table.read().count() == 3
    assert len(table.unused_folders()) == 2


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, table):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if not TaskContext.get().attemptNumber():
                raise OSError("lost by the test")

    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        assert (
            table.append(
                spark.range(100, numPartitions=2).mapInArrow(
                    fail_first_attempt, "id bigint"
                )
            )
            == 100
        )
    assert_same_rows(table.read(), zip(range(100)))


def test_replace_partitions_overwrites_only_incoming_partitions(spark, table):
    table.replace_partitions(
        create_df(spark, "day int, text string", [(1, "old"), (2, "old")]), "day"
    )
    table.replace_partitions(
        create_df(spark, "day int, text string", [(2, "new"), (3, "new")]), "day"
    )
    assert_same_rows(table.read(), [(1, "old"), (2, "new"), (3, "new")])


def test_publish_text_never_overwrites_existing_file(spark, out):
    files.publish_text(spark, f"{out}/note", "first é")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{out}/note", "second")
    assert files.read_text(spark, f"{out}/note") == "first é"


def test_maintained_table_shadows_raw_input_without_modifying_it(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, title_ids=[("tt0000001", "One")])
    Workspace(spark, data_dir, data_dir).copy_of("title_ids").append(
        create_df(spark, "title_ids", [("tt0000002", "Two")])
    )
    assert read_input(spark, data_dir, "title_ids").count() == 2
    assert spark.read.parquet(f"{data_dir}/title_ids.parquet").count() == 1


def test_scratch_uses_configured_checkpoint_dir(spark):
    materialized = scratch.materialize_with_metrics(spark.range(5), top=F.max("id"))
    assert (materialized.count, materialized.figures) == (5, {"top": 4})
    assert Path(materialized.folder.path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_falls_back_to_warehouse_without_checkpoint_dir():
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    session = Mock(conf=conf, **{"sparkContext.getCheckpointDir.return_value": None})
    assert scratch.get_shared_dir(session) == "hdfs:///warehouse"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_arbitrary_text_round_trips_through_gzip_files(spark, out):
    rng = random.Random(9)
    values = [
        "".join(rng.choices('a🎬"\t\n\r\\ #,\0\x1c\x85\ufeff', k=rng.randrange(1, 7)))
        for _ in range(6000)
    ]
    rows = [*zip(values[::2], values[1::2]), (None, "long " * 50_000), ("\\N", None)]
    delimited.write_delimited(
        create_df(spark, "a string, b string", rows).repartition(3), out
    )
    assert len(list(Path(out).glob("*.tsv.gz"))) == 3
    assert_same_rows(
        delimited.read_delimited(spark, out, ["a", "b"], line_end="\n"), rows
    )


def test_quotes_are_literal_in_unquoted_files(spark, tmp_path):
    (tmp_path / "plain.tsv.gz").write_bytes(
        gzip.compress(b'a\tb\r\n"x\t1\r\ny"\t2\r\n')
    )
    df = delimited.read_delimited(spark, str(tmp_path), ["a", "b"], quoted=False)
    assert_same_rows(df, [('"x', "1"), ('y"', "2")])


def test_read_delimited_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.tsv").write_text("b\ta\n1\t2\n")
    with pytest.raises(Exception, match="header"):
        delimited.read_delimited(spark, str(tmp_path), ["a", "b"]).collect()


def test_file_order_is_preserved_across_files_and_splits(spark, tmp_path):
    for name, numbers in (("1.tsv", range(500)), ("2.tsv", range(500, 3000))):
        (tmp_path / name).write_text("\n".join(["n", *map(str, numbers)]))
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        df = delimited.read_delimited(spark, str(tmp_path), ["n"], quoted=False)
        sorted_rows = sorted(df.select(delimited.file_order(), "n").collect())
    assert [int(row.n) for row in sorted_rows] == list(range(3000))


def test_requests_are_rate_limited_per_lane_and_concurrent_across_lanes(spark):
    requests_df = create_df(
        spark,
        "lane int, number int",
        [(lane, number) for lane in range(60) for number in range(4)],
    )
    responses_df = web.execute_rate_limited_requests(
        requests_df,
        "lane",
        "number",
        lambda request: (200, repr(time.monotonic())),
        0.2,
    )
    rows = sorted(responses_df.collect())
    assert len(rows) == 240
    intervals = [
        float(b.text) - float(a.text) for a, b in pairwise(rows) if a.lane == b.lane
    ]
    assert min(intervals) >= 0.2
    last_start = max(row.called_at for row in rows if row.number == 0)
    first_end = min(row.called_at for row in rows if row.number == 3)
    assert (last_start - first_end).total_seconds() < 3
    assert_same_rows(responses_df, rows)


def test_slow_hosts_do_not_block_each_other(spark):
    requests_df = create_df(
        spark, "lane int, number int", [(lane, 1) for lane in range(80)]
    )
    responses = web.execute_rate_limited_requests(
        requests_df, "lane", "number", lambda request: (time.sleep(3), None), 0
    ).collect()
    start_times = [row.called_at for row in responses]
    assert (max(start_times) - min(start_times)).total_seconds() < 9


def test_http_429_triggers_backoff(spark):
    requests_df = create_df(spark, "lane int, number int", [(1, 1), (1, 2)])
    first, second = sorted(
        web.execute_rate_limited_requests(
            requests_df, "lane", "number", lambda request: (429, ""), 0.05
        ).collect()
    )
    assert (
        second.called_at - first.called_at
    ).total_seconds() >= 0.05 * web.OVERLOAD_BACKOFF_FACTOR


def test_http_get_returns_status_and_body_without_raising():
    headers = Message()
    headers["Content-Type"] = "text/html; charset=latin-1"
    url = "https://cinema.example/"
    outcomes = [
        addinfourl(BytesIO(b"caf\xe9"), headers, url, 200),
        HTTPError(url, 404, "gone", Message(), BytesIO(b"gone")),
        URLError("no route"),
        TimeoutError(),
    ]
    with patch.object(web, "urlopen", side_effect=outcomes):
        assert [web.http_get(url) for _ in outcomes] == [
            (200, "café"),
            (404, "gone"),
            (None, None),
            (None, None),
        ]
    assert web.http_get(Path(__file__).as_uri()) == (None, None)
