"""Fetch cinema now-showing pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, try_parse_url

from reelmill.operators.joins import skew_join
from reelmill.operators.ordering import with_global_row_number
from reelmill.operators.picking import last_per_key
from reelmill.plans.listings.pages import PAGE_ORDER
from reelmill.sources.web import (
    RequestExecutor,
    Transport,
    generate_base_ingestion_id,
    execute_rate_limited_requests,
)


def refetch_pages(
    pages: DataFrame,
    transport: Transport,
    delay_seconds: float,
    request_executor: RequestExecutor = execute_rate_limited_requests,
) -> DataFrame:
    """Refetch each cinema's page from its latest URL, waiting ``delay_seconds`` between requests to a host.

    A URL shared by several cinemas is requested only once.
    """
    latest_pages = last_per_key(pages, ["cinema_id"], PAGE_ORDER)
    cinemas = with_global_row_number(
        latest_pages.select("cinema_id", "url"), ["cinema_id"]
    )
    host = coalesce(lower(try_parse_url("url", lit("HOST"))), "url")
    requests = cinemas.select("url").distinct().withColumn("host", host)
    responses = request_executor(
        requests,
        "host",
        "url",
        lambda request: transport(request["url"]),
        delay_seconds,
    )
    return skew_join(cinemas, responses, ["url"]).select(
        (col("position") + generate_base_ingestion_id()).alias("page_id"),
        "cinema_id",
        "url",
        col("called_at").alias("scraped_at"),
        col("http_status").alias("status"),
        col("text").alias("html"),
    )
