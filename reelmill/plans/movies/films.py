"""Deduplication, type casting and reporting for the films in the movie table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
    substring,
    when,
)

from reelmill.functions import film_values
from reelmill.functions.text import is_full_match, nullify_markers
from reelmill.operators.picking import last_per_key, top_n_per_key

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def get_latest_films(movies: DataFrame) -> DataFrame:
    """Return the latest stored record for each film, keyed by ``title_id`` and with a numeric ``rating``.

    Columns that the caller does not use are pruned from the scan.
    """
    records = movies.withColumnRenamed("titleid", "title_id").filter(
        col("title_id").isNotNull()
    )
    return last_per_key(
        records.withColumn("rating", film_values.rating("userrating")),
        ["title_id"],
        ["record_no"],
    )


def cast_film_columns(films: DataFrame) -> DataFrame:
    """Parse string columns into numbers, dates and arrays. Unknown and malformed values become null."""
    return films.select(
        "title_id",
        nullify_markers("title", ("", film_values.UNKNOWN)).alias("title"),
        film_values.parse_year("year").alias("release_year"),
        film_values.parse_release_date("released").alias("released_on"),
        film_values.parse_runtime_minutes("runtime").alias("minutes"),
        "rating",
        film_values.parse_votes("uservotes").alias("votes"),
        film_values.parse_dollars("boxoffice").alias("box_office"),
        film_values.genres("genre").alias("genres"),
    )


def explode_source_scores(films: DataFrame) -> DataFrame:
    """Explode ``ratings`` into one row per entry, with its value normalized to a ``score`` from 0 to 100."""
    entries = films.select("title_id", posexplode("ratings").alias("index", "entry"))
    return entries.select(
        "title_id",
        (col("index") + 1).alias("position"),
        "entry.source",
        "entry.value",
        film_values.normalize_rating(col("entry.value")).alias("score"),
    )


def _explode_genres(films: DataFrame) -> DataFrame:
    return films.withColumn("genre", explode(film_values.genres("genre")))


def summarise_by_genre_decade(films: DataFrame) -> DataFrame:
    """Compute film count, rated count and mean rating by genre and decade, each including ALL and UNKNOWN.

    ALL is added as an extra genre because a cube over exploded rows would count a film once per genre in totals.
    """
    genres = col("genres")
    genres_or_unknown = when(size(genres) > 0, genres).otherwise(array(lit("UNKNOWN")))
    decade = when(
        is_full_match("year", film_values.YEAR_PATTERN),
        concat(substring("year", 1, 3), lit("0")),
    )
    return (
        films.withColumn("genres", film_values.genres("genre"))
        .withColumn("decade", explode(array(decade.otherwise("UNKNOWN"), lit("ALL"))))
        .withColumn("genre", explode(array_append(genres_or_unknown, "ALL")))
        .groupBy("genre", "decade")
        .agg(
            count("*").alias("n_films"),
            count("rating").alias("n_rated"),
            avg("rating").alias("mean_rating"),
        )
    )


def get_top_rated_per_genre(films: DataFrame, top_n: int, min_votes: int) -> DataFrame:
    """Return each genre's ``top_n`` films by rating with at least ``min_votes`` votes. Ties go to more votes."""
    with_votes = films.withColumn("votes", film_values.parse_votes("uservotes"))
    eligible = with_votes.filter(
        col("rating").isNotNull() & (col("votes") >= min_votes)
    )
    top_rated = top_n_per_key(
        _explode_genres(eligible),
        ["genre"],
        [desc("rating"), desc("votes"), "title_id"],
        top_n,
    )
    return top_rated.select("genre", "position", "title_id", "title", "rating", "votes")


def estimate_genre_quantiles(films: DataFrame) -> DataFrame:
    """Count each genre's rated films and estimate its rating quantiles using mergeable sketches."""
    quantiles = percentile_approx("rating", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        _explode_genres(films.dropna(subset="rating"))
        .groupBy("genre")
        .agg(
            count("*").alias("n_rated"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def aggregate_ratings_by_person(films: DataFrame) -> DataFrame:
    """Compute film counts, mean rating and top-rated film for each director and actor."""
    credits = films.unpivot(
        ["title_id", "rating"],
        ["director", col("actors").alias("actor")],
        "role",
        "names",
    )
    rating_sort_key = when(
        col("rating").isNotNull(), struct(-col("rating"), "title_id")
    )
    return (
        credits.withColumn("person", explode(film_values.parse_person_names("names")))
        .groupBy("role", "person")
        .agg(
            count("*").alias("n_films"),
            count("rating").alias("n_rated"),
            avg("rating").alias("mean_rating"),
            F.min(rating_sort_key)["title_id"].alias("best_title_id"),
        )
    )
