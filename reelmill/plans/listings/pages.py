"""Extract film titles from raw cinema pages, filtering on metadata columns before parsing any HTML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from reelmill.functions.markup import extract_element_texts
from reelmill.functions.text import is_not_blank, strip, title_key
from reelmill.operators.choice import RowSelection
from reelmill.operators.picking import last_per_key

# The HTML element containing a film's title on a now-showing page.
TILE_TAG = "div"
TILE_CLASS = "poster__footer"

PAGE_ORDER = ("scraped_at", "page_id")


def was_fetched() -> Column:
    """Check for HTTP status 200; error pages and timeouts yield no listings, regardless of content."""
    return col("status").eqNullSafe(200)


def extract_listed_titles(
    pages: DataFrame, tag: str = TILE_TAG, css_class: str = TILE_CLASS
) -> DataFrame:
    """Return one row per title element of each fetched page, with its ``position`` and stripped text."""
    texts = posexplode(extract_element_texts("html", tag, css_class)).alias(
        "index", "text"
    )
    title_elements = pages.filter(was_fetched()).select(
        "page_id", "cinema_id", "scraped_at", texts
    )
    return title_elements.select(
        "page_id",
        (col("index") + 1).alias("position"),
        "cinema_id",
        "scraped_at",
        strip("text").alias("title"),
    )


def select_latest_pages(pages: DataFrame) -> RowSelection:
    """Select the latest successfully fetched page for each cinema."""
    fetched_pages = pages.filter(was_fetched()).select("cinema_id", *PAGE_ORDER)
    return RowSelection(
        last_per_key(fetched_pages, ["cinema_id"], PAGE_ORDER), "page_id", "scraped_at"
    )


def get_latest_programmes(pages: DataFrame) -> DataFrame:
    """Return each cinema's latest fetched page with its distinct ``title_keys``, which may be empty."""
    title_keys = array_except(
        transform(extract_element_texts("html", TILE_TAG, TILE_CLASS), title_key),
        array(lit("")),
    )
    latest_pages = select_latest_pages(pages).among(pages.filter(was_fetched()))
    return latest_pages.select(
        "cinema_id", "page_id", "scraped_at", title_keys.alias("title_keys")
    )


def explode_programmes(programmes: DataFrame) -> DataFrame:
    """Explode programmes into one row per cinema and title key."""
    return programmes.select(
        "cinema_id", explode("title_keys").alias("title_key"), "page_id", "scraped_at"
    )


def summarise_fetch_health(pages: DataFrame) -> DataFrame:
    """Return each cinema's good, empty and failed page counts, title count and latest fetch state."""
    texts = extract_element_texts(
        when(was_fetched(), col("html")), TILE_TAG, TILE_CLASS
    )
    pages_with_counts = pages.withColumn(
        "n_titles", size(F.filter(texts, is_not_blank))
    )
    state = (
        when(~was_fetched(), "failed")
        .when(col("n_titles") > 0, "good")
        .otherwise("empty")
    )
    return pages_with_counts.groupBy("cinema_id").agg(
        *(
            count_if(state == name).alias(f"n_{name}")
            for name in ("good", "empty", "failed")
        ),
        F.sum("n_titles").alias("n_titles"),
        F.max(when(state == "good", col("scraped_at"))).alias("last_good_at"),
        max_by(state, struct(*PAGE_ORDER)).alias("latest_state"),
    )
