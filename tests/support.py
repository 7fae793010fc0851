"""Helpers for building small tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.sources import files
from reelmill.sources.inputs import SCHEMAS
from reelmill.sources.table import Table


def _arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts; ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_input_tables(data_dir: Path, **tables) -> str:
    """Append rows (tuples or dicts) to each named input table in ``data_dir`` as one Parquet file."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(SCHEMAS[name], rows),
            table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
        )
    return str(data_dir)


def write_film_inputs(data_dir: Path, bodies: dict[int, str], **tables) -> str:
    """Write input rows for currently showing films.

    ``bodies`` maps each film number (1 to 9) to a JSON object whose fields are added to its movie detail response.
    """
    rows = {name: [] for name in SCHEMAS}
    for film_no, body in bodies.items():
        title_id = f"tt{film_no:07}"
        title = f"Film {film_no}"
        timestamp = datetime(2024, 3, film_no)
        rows["title_ids"].append((title_id, title))
        rows["title_akas"].append(
            (
                film_no,
                timestamp.date(),
                title_id,
                "1",
                title,
                None,
                None,
                None,
                None,
                "1",
            )
        )
        rows["detail_responses"].append(
            (
                film_no,
                title_id,
                timestamp,
                f'{{"titleID":"{title_id}","Type":"movie",{body[1:]}',
            )
        )
        rows["cinema_pages"].append(
            (
                film_no,
                film_no,
                "url",
                timestamp,
                200,
                f'<div class="poster__footer">{title}</div>',
            )
        )
        rows["showing_log"].append((film_no, timestamp, title))
    return write_input_tables(
        data_dir,
        **{name: film_rows + tables.get(name, []) for name, film_rows in rows.items()},
    )


def load(data_dir, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset of tuples, rounding floats to nine significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, f"surplus: {extra[:5]}\nmissing: {missing[:5]}"


def assert_matches_sql(actual_df, data_dir, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.column_names
    for actual_field, expected_field in zip(
        to_arrow_schema(actual_df.schema), expected.schema
    ):
        assert actual_field.type.id == expected_field.type.id, actual_field.name
    assert_same_rows(actual_df, expected.to_pylist())


def read_job_metrics(out_dir, job_name: str) -> list[dict]:
    """Read the metrics reported by each run of a job, oldest first."""
    reports = [
        json.loads(path.read_text())
        for path in sorted((Path(out_dir) / "reports" / job_name).glob("*.json"))
    ]
    return [
        {name: value for name, value in report.items() if name != "reported_at"}
        for report in reports
    ]


@contextmanager
def override_spark_conf(spark, changes: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_at_commit(table_name: str, occurrence: int = 1, after: bool = False):
    """Inject a crash just before (or ``after``) the nth commit to a table and assert that the block raises it."""
    original_publish = files.publish_text
    commit_counter = count(1)

    def publish_or_crash(spark, path: str, text: str) -> None:
        should_crash = (
            f"/{table_name}/_versions/" in path and next(commit_counter) == occurrence
        )
        if after or not should_crash:
            original_publish(spark, path, text)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with patch.object(files, "publish_text", publish_or_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def read_output_table(spark, out_dir: str, table_name: str):
    """Read a versioned table from the output directory."""
    return Table(spark, f"{out_dir}/{table_name}").read()


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]
