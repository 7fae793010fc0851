"""Jobs that fetch and scrape cinema pages and track programmes over time."""

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from reelmill.operators.choice import RowSelection
from reelmill.operators.joins import filter_new_keys
from reelmill.plans.listings import fetching, pages, programmes
from reelmill.sources.inputs import read_input
from reelmill.sources.web import (
    RequestExecutor,
    Transport,
    http_get,
    execute_rate_limited_requests,
)
from reelmill.sources.workspace import Workspace


def _count_fetches(raw_pages: DataFrame) -> dict[str, int]:
    counts = raw_pages.agg(
        count("*").alias("n_pages"), count_if(~pages.was_fetched()).alias("n_failed")
    )
    return counts.first().asDict()


def fetch_pages_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_seconds: float = 1.0,
    transport: Transport = http_get,
    request_executor: RequestExecutor = execute_rate_limited_requests,
) -> DataFrame:
    """Fetch every cinema's now-showing page, waiting ``delay_seconds`` between requests to the same host.

    All results, including failures, are appended to ``cinema_pages`` with status, body and timestamp, and returned.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    landing_dir = workspace.landing_folder("cinema_pages")
    fetched_pages = fetching.refetch_pages(
        workspace.read("cinema_pages"), transport, delay_seconds, request_executor
    )
    fetched_pages.write.parquet(landing_dir, "append")
    workspace.report("fetch_pages_live", **_count_fetches(fetched_pages))
    return fetched_pages


def scrape_now_showing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tag: str = pages.TILE_TAG,
    css_class: str = pages.TILE_CLASS,
) -> DataFrame:
    """Extract film titles from fetched pages and append them, with their scrape time, to ``listings``.

    A title is the text of a ``tag`` element of class ``css_class``. Failed fetches are skipped and counted,
    and no page is parsed twice. A non-default tag or class writes to its own table, ``listings_<checksum of both>``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    is_default_selector = (tag.lower(), css_class) == (pages.TILE_TAG, pages.TILE_CLASS)
    table_name = (
        "listings"
        if is_default_selector
        else f"listings_{crc32(f'{tag.lower()}.{css_class}'.encode()):08x}"
    )
    raw_pages = workspace.read("cinema_pages")
    table = workspace.table(table_name)
    parsed_pages = workspace.table(f"{table_name}_pages")
    new_pages = raw_pages.filter(pages.was_fetched())
    if table.exists():
        if parsed_pages.version().batch != table.version().number:
            # Recover from a run that wrote its titles but stopped before marking their pages as parsed.
            parsed_pages.append(
                table.read().select("page_id").distinct(), table.version().number
            )
        new_pages = RowSelection(
            filter_new_keys(new_pages, parsed_pages.read(), "page_id"),
            "page_id",
            "scraped_at",
        ).among(new_pages)
    n_titles = table.append(pages.extract_listed_titles(new_pages, tag, css_class))
    parsed_pages.append(new_pages.select("page_id"), table.version().number)
    workspace.report(
        "scrape_now_showing", **_count_fetches(raw_pages), n_titles_added=n_titles
    )
    return table.read()


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cinema's good, empty and failed fetches; empty pages suggest a layout change."""
    return pages.summarise_fetch_health(read_input(spark, data_dir, "cinema_pages"))


def showing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each title played in each cinema; one scrape without the title ends a period."""
    return programmes.find_showing_runs(read_input(spark, data_dir, "showing_log"))


def programme_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles each cinema added or dropped between consecutive scrapes."""
    return programmes.find_programme_changes(read_input(spark, data_dir, "showing_log"))


def weekly_film_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's titles by the number of cinemas listing them, with the week-over-week change."""
    return programmes.compute_weekly_reach(read_input(spark, data_dir, "showing_log"))
