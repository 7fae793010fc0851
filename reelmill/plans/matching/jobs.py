"""Jobs that match listed titles to the catalogue and attach ratings to them.

Titles are joined on a normalised key: the trimmed, lower-cased title.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.listings.pages import get_latest_programmes, explode_programmes
from reelmill.plans.listings.programmes import get_current_listings
from reelmill.plans.matching import guide, ratings, titles
from reelmill.plans.movies.films import get_latest_films, cast_film_columns
from reelmill.plans.replies.reading import extract_rating_observations
from reelmill.sources.inputs import read_inputs
from reelmill.sources.scratch import materialize
from reelmill.sources.workspace import Workspace


def now_playing_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the titles on each cinema's latest fetched page with their best rating.

    ``n_ids`` is the number of catalogue ids with that title, or 0 if the title is unmatched. The
    report overwrites the ``now_playing`` table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    listings = materialize(
        explode_programmes(get_latest_programmes(workspace.read("cinema_pages"))).drop(
            "page_id"
        )
    )
    films = get_latest_films(workspace.read("movie_records"))
    return workspace.publish(
        "now_playing",
        ratings.with_ratings(listings, workspace.read("title_ids"), films),
    )


def now_playing_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each title in a cinema's latest scrape to a film, with its year, runtime, genres and rating.

    Listings contain annotations such as "(OV)" or "3D", local names and typos. The longest title variant that matches
    a film is used; ``matched_by`` is exact, without_notes, local_name, typo or none. Films that share a title are
    disambiguated by the listed year, or else by the title's use in the cinema's region; ``n_candidates`` counts the
    remaining candidates, and ties are broken as in ``resolve_listing_film``.
    """
    showing_log, cinemas, ids, akas, kinds, movies = read_inputs(
        spark,
        data_dir,
        "showing_log",
        "cinemas",
        "title_ids",
        "title_akas",
        "title_kinds",
        "movie_records",
    )
    return guide.build_programme_guide(
        get_current_listings(showing_log),
        cinemas,
        ids,
        akas,
        kinds,
        cast_film_columns(get_latest_films(movies)),
    )


def best_rated_per_city(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Return the ``size`` top-rated titles per city, based on each cinema's latest scrape."""
    showing_log, cinemas, ids, movies = read_inputs(
        spark, data_dir, "showing_log", "cinemas", "title_ids", "movie_records"
    )
    return ratings.get_top_rated_per_city(
        get_current_listings(showing_log), cinemas, ids, get_latest_films(movies), size
    )


def rating_as_of_showing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's best point-in-time rating for each show date, with no leakage from later replies."""
    showing_log, ids, replies = read_inputs(
        spark, data_dir, "showing_log", "title_ids", "detail_responses"
    )
    return ratings.get_ratings_as_of(
        showing_log, ids, extract_rating_observations(replies)
    )


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles shared by multiple ids, with the range of ratings that an incorrect match could return."""
    ids, movies = read_inputs(spark, data_dir, "title_ids", "movie_records")
    return ratings.aggregate_ratings_by_key(
        titles.get_catalogue_keys(ids), get_latest_films(movies)
    ).filter("n_ids > 1")


def match_listings_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed title to all catalogue ids with the same title key."""
    return titles.find_exact_matches(
        *read_inputs(spark, data_dir, "showing_log", "title_ids")
    )


def match_local_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cinema's titles against all aliases in ``title_akas``, since cinemas often use local titles.

    ``matched_by`` is the highest-priority match level: region (the cinema's own), original, other, or none.
    """
    return titles.find_local_matches(
        *read_inputs(spark, data_dir, "showing_log", "cinemas", "title_akas")
    )


def resolve_listing_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed title to one id, preferring movies and then recent years, and attach its rating."""
    showing_log, ids, kinds, movies = read_inputs(
        spark, data_dir, "showing_log", "title_ids", "title_kinds", "movie_records"
    )
    return titles.select_best_match_films(
        showing_log, ids, kinds, get_latest_films(movies)
    )


def fuzzy_match_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched titles, each with the nearest catalogue title within an edit distance of two, if any."""
    return titles.find_typo_matches(
        *read_inputs(spark, data_dir, "showing_log", "title_ids")
    )


def approx_title_candidates(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Suggest catalogue titles for unmatched listings, such as those with "(OV)" added, by trigram similarity.

    Similarity scores are exact, and every pair that meets the threshold is found.
    """
    return titles.find_similar_titles(
        *read_inputs(spark, data_dir, "showing_log", "title_ids"), threshold
    )
