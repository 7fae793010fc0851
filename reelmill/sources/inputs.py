"""Read the input tables in a data directory using their declared schemas.

Each table is a Parquet file or directory named ``<name>.parquet``. Once a job has written a maintained table
``<name>`` to the same directory, it takes precedence.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import StructType

from reelmill.functions.film_values import RATINGS_SCHEMA
from reelmill.sources.table import Table

SCHEMAS = {
    "title_akas": (
        "row_no bigint, dump_date date, titleid string, ordering string, title string, region_code string, "
        "lang_code string, types string, attributes string, isoriginaltitle string"
    ),
    "title_files": "file_id bigint, file_name string, quoted boolean, content string",
    "title_kinds": "title_id string, kind string, start_year int",
    "title_ids": "title_id string, title string",
    "detail_responses": "response_id bigint, title_id string, fetched_at timestamp_ntz, body string",
    "movie_records": (
        "record_no bigint, titleid string, title string, year string, rated string, released string, "
        "runtime string, genre string, director string, actors string, plot string, country string, "
        "poster string, ratings array<struct<source: string, value: string>>, criticscore string, "
        "userrating string, uservotes string, type string, boxoffice string, response string"
    ),
    "lookup_ledger": "title_id string, status string, looked_up_at timestamp_ntz, account_id bigint",
    "cinemas": "cinema_id bigint, cinema_name string, city string, region_code string",
    "cinema_pages": (
        "page_id bigint, cinema_id bigint, url string, scraped_at timestamp_ntz, status int, html string"
    ),
    "showing_log": "cinema_id bigint, scraped_at timestamp_ntz, title string",
    "match_labels": "label_id bigint, listing_title string, title_id string, is_match boolean",
    "published_dumps": "file_id bigint, dump_date date, file_name string, content binary",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path to a table's source files."""
    return posixpath.join(data_dir, f"{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can treat as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    maintained_table = Table(spark, posixpath.join(data_dir, name))
    if not maintained_table.exists():
        return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
    df = maintained_table.read()
    if name == "movie_records":
        df = df.withColumn("ratings", from_json("ratings", RATINGS_SCHEMA))
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(
        *(
            col(field.name).cast(field.dataType).alias(field.name)
            for field in declared_schema
        )
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, including columns that are not in the declared schema."""
    maintained_table = Table(spark, posixpath.join(data_dir, name))
    return (
        maintained_table.read()
        if maintained_table.exists()
        else spark.read.parquet(input_path(data_dir, name))
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first. For a maintained table, only files already committed are read."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # By default, the file source ignores files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    maintained_table = Table(spark, posixpath.join(data_dir, name))
    # A plain path must be a directory, whereas a glob can also match a single file.
    source_glob = input_path(data_dir, f"{{{name}}}")
    return reader.parquet(
        maintained_table.folder_pattern() if maintained_table.exists() else source_glob
    )
