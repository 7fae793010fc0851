"""Register job outputs as tables and views in the session catalog, for SQL users and downstream tools."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.functions.text import quote_identifier
from reelmill.sources import files
from reelmill.sources.table import Table

VERSION_DIGITS = 6
# Appends may have evolved a table's schema, so older files can be missing columns.
MERGE_SCHEMA_CLAUSE = "WITH ('mergeSchema' = 'true')"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database at ``location`` if it does not already exist in the catalog."""
    location_literal = _sql_string_literal(files.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location_literal}"
    )


def publish_table(rows: DataFrame, database: str, name: str, location: str) -> None:
    """Publish ``rows`` as a new version of the external Parquet table ``database.name``.

    Each version is staged, then renamed to the plain directory ``<location>/<name>-<version>`` once complete. The
    table location is then swapped atomically. Tools without catalog access should read the highest-numbered directory.
    """
    spark = rows.sparkSession
    qualified_name = f"{quote_identifier(database)}.{quote_identifier(name)}"
    table_exists = spark.catalog.tableExists(qualified_name)
    if table_exists and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
        raise ValueError(f"{qualified_name} exists and is not an external table")
    if table_exists and spark.table(qualified_name).dtypes != rows.dtypes:
        raise TypeError(f"{qualified_name} has other columns; drop it to publish these")
    staging_dir = files.OwnedDirectory(spark, location, "_draft")
    rows.write.parquet(staging_dir.path, "append")
    version_dirs = files.list_matching_names(
        spark, posixpath.join(location, f"{name}-{'[0-9]' * VERSION_DIGITS}")
    )
    next_version = (
        max(
            (int(version_dir[-VERSION_DIGITS:]) for version_dir in version_dirs),
            default=0,
        )
        + 1
    )
    version_path = staging_dir.publish_as(f"{name}-{next_version:0{VERSION_DIGITS}}")
    if table_exists:
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {_sql_string_literal(version_path)}"
        )
    else:
        spark.catalog.createTable(qualified_name, version_path, "parquet", rows.schema)


def _build_snapshot_query(table: Table) -> str:
    """Build a standalone Spark SQL query for the current version of a maintained table."""
    version = table.version()
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(version.schema)
    }
    if not version.folders:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {quote_identifier(name)}"
            for name, data_type in column_types.items()
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    partition_column = posixpath.basename(version.folders[0]).partition("=")[0]
    select_exprs = {name: quote_identifier(name) for name in column_types}
    if partition_column in column_types:
        partition_expr = "regexp_extract(_metadata.file_path, '=([^/=]*)/[^/]*$')"
        select_exprs[partition_column] = (
            f"try_cast({partition_expr} AS {column_types[partition_column]}) AS {quote_identifier(partition_column)}"
        )
    return f"SELECT {', '.join(select_exprs.values())} FROM parquet.{quote_identifier(table.folder_pattern())} {MERGE_SCHEMA_CLAUSE}"


def register_table_views(
    spark: SparkSession, tables_dir: str, database: str
) -> list[str]:
    """Register each maintained table in ``tables_dir`` as a same-named view in ``database`` and return the names.

    No data is copied. Each view is pinned to the table's current version until it is registered again.
    """
    tables_dir = files.qualify_path(spark, tables_dir)
    create_database(spark, database, tables_dir)
    tables = {
        name: Table(spark, posixpath.join(tables_dir, name))
        for name in files.list_matching_names(spark, f"{tables_dir}/*")
    }
    names = [name for name, table in tables.items() if table.exists()]
    for name in names:
        view = f"{quote_identifier(database)}.{quote_identifier(name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_build_snapshot_query(tables[name])}"
        )
    return names
