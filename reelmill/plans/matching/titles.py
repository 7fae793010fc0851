"""Match listing titles to title ids.

Both sides are deduplicated before joining. A generic title can match a large part of the catalogue and a
wide release is listed by every cinema, so joining ids directly to cinemas would explode the row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    countDistinct,
    lit,
    struct,
    when,
)

from reelmill.functions.ids import is_title_id
from reelmill.functions.text import NULL_MARKER, title_key
from reelmill.operators.columns import with_title_key
from reelmill.operators.edit_distance import find_nearest_within_two_edits
from reelmill.operators.joins import salted_join, skew_join, union_by_name
from reelmill.operators.sieve import with_bloom_filter_flag
from reelmill.operators.trigram_join import trigram_similarity_join
from reelmill.plans.dumps.cleaning import is_original
from reelmill.plans.listings.programmes import summarise_listed_keys
from reelmill.sources.scratch import materialize, materialize_with_metrics

# Cap on the number of listing titles the Bloom filter is sized for, to keep its broadcast small.
# Above the cap, more false positives reach the exact join, but there are never false negatives.
BLOOM_EXPECTED_TITLES = 1_000_000


def get_catalogue_keys(ids: DataFrame) -> DataFrame:
    """Return the id table's distinct (``title_id``, ``title_key``) pairs where both values are present."""
    return with_title_key(
        ids.select("title_id", "title").filter(col("title_id").isNotNull())
    ).distinct()


def get_ids_for_listings(ids: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the distinct (id, title key) pairs whose key appears in ``listings``."""
    listing_keys = listings.select("title_key").distinct()
    return salted_join(
        get_catalogue_keys(ids), listing_keys, ["title_key"], ["title_id"], "left_semi"
    )


def find_exact_matches(listing_log: DataFrame, ids: DataFrame) -> DataFrame:
    """Return every id whose title key matches a listing, with how widely and recently it was listed.

    Few titles are ever listed, so a Bloom filter prunes the catalogue during the scan to reduce the shuffle.
    """
    listing_stats = materialize_with_metrics(summarise_listed_keys(listing_log))
    keyed_ids = ids.withColumn("title_key", title_key("title"))
    flagged_ids = with_bloom_filter_flag(
        keyed_ids,
        "may_be_listed",
        listing_stats.rows,
        "title_key",
        min(listing_stats.count, BLOOM_EXPECTED_TITLES),
    )
    return salted_join(
        get_catalogue_keys(flagged_ids.filter("may_be_listed")),
        listing_stats.rows,
        ["title_key"],
        ["title_id"],
    )


def match_priority_order() -> Column:
    """Return a sort key for same-title candidates joined to their kinds: movies first, then the most recent."""
    year = col("start_year")
    return struct(
        ~col("kind").eqNullSafe("movie"),
        year.isNull(),
        -year.cast("bigint"),
        "title_id",
        "start_year",
    )


def select_best_match_ids(
    listings: DataFrame, ids: DataFrame, kinds: DataFrame
) -> DataFrame:
    """Select the highest-priority candidate id for each matched title key."""
    return (
        skew_join(get_ids_for_listings(ids, listings), kinds, ["title_id"], "left")
        .groupBy("title_key")
        .agg(
            F.min(match_priority_order()).alias("best"),
            count("*").alias("n_candidates"),
        )
        .select("title_key", "best.title_id", "n_candidates", "best.start_year")
    )


def select_best_match_films(
    listing_log: DataFrame, ids: DataFrame, kinds: DataFrame, films: DataFrame
) -> DataFrame:
    """Select the best id for each matched title in the listing log and add its rating."""
    best_matches = select_best_match_ids(with_title_key(listing_log), ids, kinds)
    with_ratings = skew_join(
        best_matches, films.select("title_id", "rating"), ["title_id"], "left"
    )
    return with_ratings.select(*best_matches.columns, "rating")


def _aggregate_match_level(level: str, title_id: Column) -> Column:
    """Aggregate distinct ids into a struct of match level, count and id (if unique), or null if there are none."""
    n_ids = count(title_id)
    unique_id = when(n_ids == 1, F.min(title_id))
    match = struct(
        lit(level).alias("matched_by"),
        n_ids.alias("n_ids"),
        unique_id.alias("title_id"),
    )
    return when(n_ids > 0, match)


def get_aliases_for_listings(dumps: DataFrame, listings: DataFrame) -> DataFrame:
    """Return distinct (key, ``titleid``, region) aliases for listed keys, flagged if any row ``is_original``.

    Few aliases are ever listed, so a Bloom filter prunes the dumps in a single scan to reduce the shuffle.
    """
    listing_keys = materialize_with_metrics(listings.select("title_key").distinct())
    aliases = with_title_key(
        dumps.filter((col("title") != NULL_MARKER) & is_title_id("titleid"))
    )
    candidates = with_bloom_filter_flag(
        aliases, "may_be_listed", listing_keys.rows, "title_key", listing_keys.count
    ).filter("may_be_listed")
    distinct_aliases = candidates.groupBy("title_key", "titleid", "region_code").agg(
        bool_or(is_original()).alias("is_original")
    )
    return salted_join(
        materialize(distinct_aliases),
        listing_keys.rows,
        ["title_key"],
        ["titleid"],
        "left_semi",
    )


def find_local_matches(
    listing_log: DataFrame, cinemas: DataFrame, dumps: DataFrame
) -> DataFrame:
    """Match each cinema's titles to ids by regional alias, falling back to original title, then any alias."""
    listings = materialize(
        with_title_key(listing_log).select("cinema_id", "title_key").distinct()
    )
    aliases = materialize(get_aliases_for_listings(dumps, listings))
    title_id = col("titleid")
    regional_matches = aliases.groupBy("title_key", "region_code").agg(
        _aggregate_match_level("region", title_id).alias("regional")
    )
    original_id = when(col("is_original"), title_id)
    fallback_matches = (
        aliases.groupBy("title_key", "titleid")
        .agg(bool_or("is_original").alias("is_original"))
        .groupBy("title_key")
        .agg(
            coalesce(
                _aggregate_match_level("original", original_id),
                _aggregate_match_level("other", title_id),
            ).alias("general")
        )
    )
    with_region = skew_join(
        listings, cinemas.select("cinema_id", "region_code"), ["cinema_id"], "left"
    )
    with_regional_matches = skew_join(
        with_region, regional_matches, ["title_key", "region_code"], "left"
    )
    match = coalesce("regional", "general")
    return skew_join(
        with_regional_matches, fallback_matches, ["title_key"], "left"
    ).select(
        "cinema_id",
        "title_key",
        coalesce(match["matched_by"], lit("none")).alias("matched_by"),
        coalesce(match["n_ids"], lit(0)).alias("n_ids"),
        match["title_id"].alias("title_id"),
    )


def _get_unmatched_and_catalogue_keys(
    listing_log: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched listing keys (with ``n_cinemas``) and the catalogue keys, both keyed by ``text``."""
    keys = materialize(
        with_title_key(
            union_by_name(listing_log, ids.filter(col("title_id").isNotNull()))
        )
        .groupBy(col("title_key").alias("text"))
        .agg(
            countDistinct("cinema_id").alias("n_cinemas"),
            (count("title_id") > 0).alias("is_known"),
        )
    )
    return keys.filter("not is_known").drop("is_known"), keys.filter("is_known").select(
        "text"
    )


def find_typo_matches(listing_log: DataFrame, ids: DataFrame) -> DataFrame:
    """Return every unmatched listing title with the nearest catalogue title within edit distance 2, if any."""
    unmatched_keys, catalogue_keys = _get_unmatched_and_catalogue_keys(listing_log, ids)
    nearest = find_nearest_within_two_edits(
        unmatched_keys.select("text"), catalogue_keys
    )
    return unmatched_keys.withColumnRenamed("text", "title_key").join(
        nearest.toDF("title_key", "nearest_key", "distance"), "title_key", "left"
    )


def find_similar_titles(
    listing_log: DataFrame, ids: DataFrame, threshold: float
) -> DataFrame:
    """Pair unmatched listing titles with catalogue titles whose trigram similarity meets ``threshold``."""
    unmatched_keys, catalogue_keys = _get_unmatched_and_catalogue_keys(listing_log, ids)
    pairs = trigram_similarity_join(
        unmatched_keys.select("text"), catalogue_keys, threshold
    )
    return pairs.toDF("listing_key", "catalogue_key", "similarity")


def count_cinemas_per_id(matches: DataFrame, listings: DataFrame) -> DataFrame:
    """Count distinct cinemas per id, given deduplicated (id, key) matches and (cinema, key) listings.

    Each id starts from the cinema count of its most widely listed key. Only its secondary keys, if any,
    are joined to the listings, to add the cinemas that the top key does not cover.
    """
    cinema_counts = listings.groupBy("title_key").agg(count("*").alias("n_cinemas"))
    matches_with_counts = materialize(skew_join(matches, cinema_counts, ["title_key"]))
    top_keys = matches_with_counts.groupBy("title_id").agg(
        F.max("n_cinemas").alias("n_cinemas"),
        F.max(struct("n_cinemas", "title_key"))["title_key"].alias("widest_key"),
    )
    secondary_keys = skew_join(
        matches_with_counts, top_keys.drop("n_cinemas"), ["title_id"]
    ).filter("title_key != widest_key")
    secondary_cinemas = skew_join(secondary_keys, listings, ["title_key"]).select(
        "title_id", "cinema_id", col("widest_key").alias("title_key")
    )
    additional_cinemas = skew_join(
        secondary_cinemas.distinct(), listings, ["cinema_id", "title_key"], "left_anti"
    )
    partial_counts = union_by_name(
        top_keys.drop("widest_key"),
        additional_cinemas.select("title_id", lit(1).alias("n_cinemas")),
    )
    return partial_counts.groupBy("title_id").agg(F.sum("n_cinemas").alias("n_cinemas"))
