"""Jobs that publish the catalogue for downstream tools and archive landed data."""

import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmill.functions.ids import is_title_id
from reelmill.functions.text import quote_identifier
from reelmill.operators.joins import union_by_name
from reelmill.plans.catalogue.loading import as_inherited, one_row_per_id
from reelmill.plans.listings.pages import select_latest_pages
from reelmill.plans.matching.titles import find_exact_matches
from reelmill.plans.movies.films import get_latest_films, cast_film_columns
from reelmill.plans.upkeep.archiving import LandedTableSpec, select_latest_replies
from reelmill.sources.inputs import read_inputs
from reelmill.sources.named import create_database, publish_table
from reelmill.sources.scratch import create_scratch_dir
from reelmill.sources.table import Table
from reelmill.sources.workspace import Workspace

# Aggregate films and listings together, because a second full join would shuffle the entire result of the first.
PUBLISHED_PER_ID_QUERY = """
WITH per_id AS (SELECT title_id, count(*) AS n, min(title) AS title FROM {database}.ids GROUP BY title_id),
details AS (
    SELECT title_id, true AS is_film, title, release_year, rating, NULL AS last_listed_at FROM {database}.films
    UNION ALL
    SELECT title_id, false, NULL, NULL, NULL, last_listed_at FROM {database}.listings),
details_per_id AS (
    SELECT title_id, count_if(is_film) AS n_films, count_if(NOT is_film) AS n_listings, min(title) AS title,
        min(release_year) AS release_year, min(rating) AS rating, max(last_listed_at) AS last_listed_at
    FROM details GROUP BY title_id)
SELECT title_id, coalesce(i.n, 0) AS n_id_rows, coalesce(n_films, 0) AS n_film_rows,
    coalesce(n_listings, 0) AS n_listing_rows, coalesce(i.title, d.title) AS title, release_year, rating, last_listed_at
FROM per_id i FULL JOIN details_per_id d USING (title_id)
"""


def publish_catalogue(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str = "reelmill",
) -> DataFrame:
    """Publish ``ids``, ``films`` and ``listings`` as plain Parquet tables in a database, for SQL and dashboards.

    The tables hold repaired ids, typed films and listing matches. Each is replaced atomically by a new directory
    under ``location``. Returns a per-id summary queried from the three published tables. Without a location, the job
    does a trial run: it publishes to a throwaway database, then republishes to exercise table replacement.
    """
    ids, movies, showing_log = read_inputs(
        spark, data_dir, "title_ids", "movie_records", "showing_log"
    )
    tables = {
        "ids": one_row_per_id(as_inherited(ids).filter(is_title_id("title_id"))).drop(
            "first_dump"
        ),
        "films": cast_film_columns(get_latest_films(movies)),
        "listings": find_exact_matches(showing_log, ids),
    }
    is_trial = not location
    if is_trial:
        location = create_scratch_dir(spark).path
        database = f"{database}_trial_{uuid4().hex}"
    create_database(spark, database, location)
    for name, df in tables.items():
        publish_table(df, database, name, location)
    if is_trial:
        # Reuse the rows computed for the first version, whose directory is unchanged while the second is written.
        for name in tables:
            publish_table(
                spark.table(f"{quote_identifier(database)}.{name}"),
                database,
                name,
                location,
            )
    return spark.sql(PUBLISHED_PER_ID_QUERY.format(database=quote_identifier(database)))


def archive_landed_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_days: int = 7,
    archive_dir: str | None = None,
) -> DataFrame:
    """Split landed pages and replies into small current tables and archives, deduplicating redelivered rows.

    ``current_<table>`` retains the last ``keep_days`` days plus, regardless of age, the latest fetched page per cinema,
    reply per id and record per movie. All other rows go to ``archived_<table>`` in ``archive_dir`` (default: the output
    directory). Only changed date partitions are rewritten. Returns daily landed, current and archived row counts.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    pages = workspace.read("cinema_pages")
    replies = workspace.read("detail_responses")
    table_specs = {
        "cinema_pages": LandedTableSpec(
            pages, select_latest_pages(pages), has_copies=False
        ),
        "detail_responses": LandedTableSpec(
            replies, select_latest_replies(replies), has_copies=True
        ),
    }
    counts = []
    for name, spec in table_specs.items():
        archive = Table(
            spark, posixpath.join(archive_dir or workspace.out_dir, f"archived_{name}")
        )
        daily_counts = spec.split(
            keep_days, workspace.table(f"current_{name}"), archive
        )
        counts.append(daily_counts.select(lit(name).alias("table_name"), "*"))
    return union_by_name(*counts)
