"""Access to the inputs, output tables and run reports of jobs that write data."""

import json
import logging
import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.times import utc_now
from reelmill.sources import files
from reelmill.sources.inputs import (
    SCHEMAS,
    input_path,
    empty_dataframe,
    read_input,
    stream_input,
)
from reelmill.sources.scratch import create_scratch_dir
from reelmill.sources.table import Table

log = logging.getLogger("reelmill")

# Input tables to which the fetch jobs append files.
LANDED_TABLES = ("detail_responses", "cinema_pages")


class Workspace:
    """A job's inputs in ``data_dir`` and outputs in ``out_dir``, which may be the same directory.

    Without ``out_dir``, output goes to a scratch directory that is removed when the application exits.
    Source files are never modified in either case.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or create_scratch_dir(spark).path

    def table(self, name: str) -> Table:
        """Return the named versioned table in the output directory."""
        return Table(self.spark, posixpath.join(self.out_dir, name))

    def read(self, name: str) -> DataFrame:
        """Read an input table, including updates to its working copy and rows ingested by jobs."""
        if self.table(name).exists():
            return read_input(self.spark, self.out_dir, name)
        folders = [
            folder
            for folder in self._folders(name)
            if files.exists(self.spark, input_path(folder, name))
        ]
        return reduce(
            DataFrame.union,
            (
                read_input(self.spark, folder, name)
                for folder in folders or [self.data_dir]
            ),
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if there is no source data or committed table yet."""
        table_exists = self.table(name).exists() or self._original(name).exists()
        return self.read(name) if table_exists else self._delivered(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the same files as ``read``."""
        folders = [self.out_dir] if self.table(name).exists() else self._folders(name)
        streams = (
            stream_input(self.spark, folder, name, files_per_batch)
            for folder in folders
        )
        return reduce(DataFrame.union, streams)

    def copy_of(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> Table:
        """Return an input table's working copy, creating it on first use. It starts empty if the input is missing.

        ``transform`` converts source rows to the schema of the working copy.
        """
        table = self.table(name)
        if not table.exists():
            source_table = self._original(name)
            table.replace(
                source_table.read()
                if source_table.exists()
                else transform(self._delivered(name))
            )
        return table

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the committed snapshot."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def landing_folder(self, name: str) -> str:
        """Return an input table's landing directory under ``out_dir``, where batch and streaming jobs find new files."""
        path = input_path(self.out_dir, name)
        if files.is_file(self.spark, path):
            raise NotADirectoryError(
                f"{path} is a single file; new rows can only be landed in a folder"
            )
        return path

    def report(self, job_name: str, **metrics: float | None) -> None:
        """Log a run's metrics and write them as a JSON line under ``reports/<job_name>``."""
        now = utc_now()
        log.info(
            "%s: %s",
            job_name,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        path = posixpath.join(
            self.out_dir, "reports", job_name, f"{now:%Y%m%dT%H%M%S.%f}.json"
        )
        files.publish_text(
            self.spark,
            path,
            json.dumps({"reported_at": now.isoformat(), **metrics}) + "\n",
        )

    def _folders(self, name: str) -> list[str]:
        """Return the distinct base directories that may contain files for an input table."""
        folders = (
            (self.data_dir, self.out_dir) if name in LANDED_TABLES else (self.data_dir,)
        )
        return list(
            dict.fromkeys(files.qualify_path(self.spark, folder) for folder in folders)
        )

    def _original(self, name: str) -> Table:
        return Table(self.spark, posixpath.join(self.data_dir, name))

    def _delivered(self, name: str) -> DataFrame:
        if files.exists(self.spark, input_path(self.data_dir, name)):
            return read_input(self.spark, self.data_dir, name)
        log.warning("%s has no table %s; starting it empty", self.data_dir, name)
        return empty_dataframe(self.spark, SCHEMAS[name])
