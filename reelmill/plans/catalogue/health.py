"""Completeness and consistency checks for the catalogue."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower

from reelmill.functions.text import NULL_MARKER
from reelmill.operators.columns import with_title_key
from reelmill.operators.graphs import connected_components
from reelmill.operators.joins import flag_key_presence, skew_join
from reelmill.sources.scratch import materialize


def summarise_id_overlap(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count ids by the combination of stages they appear in, with an example id for each combination."""
    return (
        flag_key_presence(stages, "title_id")
        .groupBy(*stages)
        .agg(count("*").alias("n_ids"), F.min("title_id").alias("example_id"))
    )


def compute_coverage_by_kind(
    ids_df: DataFrame, kinds_df: DataFrame, ledger_df: DataFrame, films_df: DataFrame
) -> DataFrame:
    """Count the ids per title kind, and how many were looked up, have a stored film and have a rating."""
    catalogue_df = flag_key_presence(
        {"is_known": ids_df, "is_tried": ledger_df}, "title_id"
    ).filter("is_known")
    stored_df = films_df.select("title_id", "rating", lit(True).alias("is_stored"))
    return (
        catalogue_df.join(kinds_df, "title_id", "left")
        .join(stored_df, "title_id", "left")
        .groupBy(coalesce(lower("kind"), lit("unknown")).alias("kind"))
        .agg(
            count("*").alias("n_ids"),
            count_if("is_tried").alias("n_tried"),
            count("is_stored").alias("n_stored"),
            count("rating").alias("n_rated"),
        )
        .withColumn("stored_share", col("n_stored") / col("n_ids"))
    )


def find_duplicate_clusters(dumps_df: DataFrame, kinds_df: DataFrame) -> DataFrame:
    """Return movies transitively linked by a shared title key and year, with their cluster id and size.

    Movies with the same title are each linked to the smallest id among them rather than pairwise, so the
    number of edges for a common title grows linearly with its number of films.
    """
    movies_df = kinds_df.filter(
        (col("kind") == "movie") & col("start_year").isNotNull()
    ).drop("kind")
    titles_df = dumps_df.filter(col("title") != NULL_MARKER).select(
        col("titleid").alias("title_id"), "title"
    )
    movie_titles_df = materialize(
        skew_join(with_title_key(titles_df).distinct(), movies_df, ["title_id"])
    )
    duplicate_keys_df = (
        movie_titles_df.groupBy("title_key", "start_year")
        .agg(F.min("title_id").alias("first_id"), F.max("title_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    edges_df = skew_join(
        movie_titles_df, duplicate_keys_df, ["title_key", "start_year"]
    )
    members_df = connected_components(
        edges_df, "title_id", "first_id", "start_year"
    ).toDF("title_id", "cluster_id")
    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return skew_join(members_df, cluster_sizes_df, ["cluster_id"]).select(
        "title_id", "cluster_id", "cluster_size"
    )
