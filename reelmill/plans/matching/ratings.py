"""Ratings by title. A title may match several films, so all matches are aggregated rather than picking one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lead,
    lit,
    to_date,
)

from reelmill.operators.columns import with_title_key
from reelmill.operators.joins import skew_join
from reelmill.operators.picking import last_per_key, top_n_per_key
from reelmill.plans.matching.titles import get_ids_for_listings
from reelmill.plans.replies.reading import REPLY_ORDER
from reelmill.sources.scratch import materialize


def aggregate_ratings_by_key(matches: DataFrame, films: DataFrame) -> DataFrame:
    """Aggregate distinct (id, key) matches into the id count, rated id count and rating range per title key."""
    return (
        skew_join(matches, films.select("title_id", "rating"), ["title_id"], "left")
        .groupBy("title_key")
        .agg(
            count("*").alias("n_ids"),
            count("rating").alias("n_rated"),
            F.min("rating").alias("lowest_rating"),
            F.max("rating").alias("highest_rating"),
        )
    )


def with_ratings(listings: DataFrame, ids: DataFrame, films: DataFrame) -> DataFrame:
    """Add ``n_ids``, ``n_rated`` and ``best_rating`` by title key, keeping unmatched rows."""
    rated = skew_join(
        listings,
        aggregate_ratings_by_key(get_ids_for_listings(ids, listings), films),
        ["title_key"],
        "left",
    )
    return rated.fillna(0, ["n_ids", "n_rated"]).select(
        *listings.columns,
        "n_ids",
        "n_rated",
        col("highest_rating").alias("best_rating")
    )


def get_top_rated_per_city(
    listings: DataFrame,
    cinemas: DataFrame,
    ids: DataFrame,
    films: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` highest-rated titles per city from distinct (cinema, key) listings."""
    city_titles = materialize(
        skew_join(listings, cinemas.select("cinema_id", "city").dropna(), ["cinema_id"])
        .groupBy("city", "title_key")
        .agg(count("*").alias("n_cinemas"))
    )
    rated = with_ratings(city_titles, ids, films).filter(col("best_rating").isNotNull())
    top_rated = top_n_per_key(
        rated, ["city"], [desc("best_rating"), "title_key"], top_n
    )
    return top_rated.select("city", "position", "title_key", "best_rating", "n_cinemas")


def get_ratings_as_of(
    showing_log: DataFrame, ids: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the rated id count and best rating per title key and show date, as of the end of that day.

    Observations are deduplicated to the latest per id and day, each valid until the next. Each is then exploded
    over its title's show dates in that interval, so windows and arrays hold at most one entry per day.
    """
    showings = materialize(
        with_title_key(showing_log)
        .select("title_key", to_date("scraped_at").alias("show_date"))
        .distinct()
    )
    daily_ratings = last_per_key(
        observations.withColumn("since", to_date("fetched_at")),
        ["title_id", "since"],
        REPLY_ORDER,
    )
    valid_until = lead("since").over(Window.partitionBy("title_id").orderBy("since"))
    rating_intervals = daily_ratings.select(
        "title_id", "rating", "since", valid_until.alias("until")
    )
    show_dates = showings.groupBy("title_key").agg(
        collect_list("show_date").alias("days")
    )
    dates_in_interval = F.filter(
        "days",
        lambda day: (day >= col("since")) & coalesce(day < col("until"), lit(True)),
    )
    ratings_as_of = (
        skew_join(
            skew_join(
                get_ids_for_listings(ids, showings), rating_intervals, ["title_id"]
            ),
            show_dates,
            ["title_key"],
        )
        .withColumn("show_date", explode(dates_in_interval))
        .groupBy("title_key", "show_date")
        .agg(count("*").alias("n_rated"), F.max("rating").alias("best_rating"))
    )
    return showings.join(ratings_as_of, ["title_key", "show_date"], "left").fillna(
        0, ["n_rated"]
    )
