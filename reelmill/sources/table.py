"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` deletes before it writes, and its ``append`` can fail partway. Here every write
goes to a new directory and is then committed by a numbered manifest listing the table's directories. A job
that fails at any point leaves the previous version intact. Concurrent writers are not supported.
"""

import json
import posixpath
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.functions.text import quoted_col
from reelmill.sources import files
from reelmill.sources.scratch import write_with_metrics


@dataclass(frozen=True)
class TableVersion:
    """A table's manifest: schema, data directories and last committed batch ID. Version 0 means no table exists."""

    number: int = 0
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    folders: list[str] = field(default_factory=list)
    batch: int | None = None


def merge_schema(schema: StructType, incoming_schema: StructType) -> StructType:
    """Return ``schema`` with any new incoming columns appended. Raise ``TypeError`` if a column changes type."""
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    for column in incoming_schema:
        incoming_type = column.dataType.simpleString()
        if existing_types.get(column.name.lower(), incoming_type) != incoming_type:
            raise TypeError(
                f"column {column.name} is {existing_types[column.name.lower()]}, but new rows hold {incoming_type}"
            )
    return StructType(
        [
            *schema,
            *(
                column
                for column in incoming_schema
                if column.name.lower() not in existing_types
            ),
        ]
    )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Table:
    """A versioned Parquet table at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        version_number = files.count_glob_matches(self.spark, self._version_file("*"))
        return (
            TableVersion(
                **json.loads(
                    files.read_text(self.spark, self._version_file(version_number))
                )
            )
            if version_number
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return files.exists(self.spark, self._version_file(1))

    def partitions(self) -> list[str]:
        """Return the partition values of a partitioned table, as they appear in its directory names."""
        return list(map(_parse_partition_value, self.version().folders))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes.

        If ``partitions`` is given (dates or numbers), only the matching directories are scanned.
        """
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema, folders = StructType.fromJson(version.schema), version.folders
        if partitions is not None:
            selected_partitions = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in selected_partitions
            ]
        paths = [posixpath.join(self.path, folder) for folder in folders]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*map(quoted_col, schema.names))

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Append rows by column name and return the row count. New columns extend the schema; missing ones are null.

        The ``batch`` ID is committed atomically with the rows, so that callers can detect a replayed batch.
        """
        version = self.version()
        schema = merge_schema(StructType.fromJson(version.schema), rows.schema)
        row_count, new_folders = self._write(rows)
        if row_count or not version.number:
            self._publish(version, schema, version.folders + new_folders, batch)
        return row_count

    def replace(self, rows: DataFrame, batch: int | None = None) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself, and return the row count."""
        version = self.version()
        row_count, new_folders = self._write(rows)
        self._publish(version, rows.schema, new_folders, batch)
        return row_count

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str,
        partitions: Iterable = (),
        batch: int | None = None,
    ) -> int:
        """Overwrite only the given partitions and those present in ``rows``, and return the number of rows written."""
        version = self.version()
        schema = merge_schema(StructType.fromJson(version.schema), rows.schema)
        row_count, new_folders = self._write(rows, partition_by)
        replaced_partitions = {
            *map(_parse_partition_value, new_folders),
            *map(str, partitions),
        }
        retained_folders = [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        self._publish(version, schema, retained_folders + new_folders, batch)
        return row_count

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier versions and failed writes, for a retention policy to clean up."""
        referenced_folders = {folder.split("/")[0] for folder in self.version().folders}
        names = files.list_matching_names(
            self.spark, posixpath.join(self.path, "_write=*")
        )
        return [
            posixpath.join(self.path, name)
            for name in names
            if name not in referenced_folders
        ]

    def folder_pattern(self) -> str:
        """Return a glob matching the current version's directories, excluding failed and superseded writes."""
        return posixpath.join(
            self.path, "{" + ",".join(self.version().folders or ["none"]) + "}"
        )

    def _version_file(self, version_number: int | str) -> str:
        return posixpath.join(self.path, "_versions", f"{version_number}.json")

    def _write(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> tuple[int, list[str]]:
        folder = files.OwnedDirectory(self.spark, self.path, "_write=id")
        row_count = write_with_metrics(rows, folder, partition_by)["count"]
        if not row_count:
            folder.remove()
            return 0, []
        if not partition_by:
            return row_count, [folder.name]
        partitions = files.list_matching_names(
            self.spark, posixpath.join(folder.path, f"{partition_by}=*")
        )
        return row_count, [
            posixpath.join(folder.name, partition) for partition in partitions
        ]

    def _publish(
        self,
        old_version: TableVersion,
        schema: StructType,
        folders: list[str],
        batch: int | None = None,
    ) -> None:
        new_version = TableVersion(
            old_version.number + 1,
            schema.jsonValue(),
            folders,
            old_version.batch if batch is None else batch,
        )
        files.publish_text(
            self.spark,
            self._version_file(new_version.number),
            json.dumps(asdict(new_version)),
        )
