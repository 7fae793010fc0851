"""Jobs that train a model, write its predictions and report holdout metrics.

The holdout set is 25% of the ids, selected by hash. Their labels are excluded from training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lower, sqrt, stddev_pop

from reelmill.plans.models import features
from reelmill.plans.models.fitting import (
    fit_and_classify,
    compute_roc_auc,
    fit_and_regress,
)
from reelmill.plans.movies.films import get_latest_films
from reelmill.sources.workspace import Workspace


def learn_listing_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on labelled pairs to match listings to ids despite typos, extra words and local titles.

    Writes a ``score`` from 0 to 1 for held-out and unlabelled pairs to the ``listing_match_scores`` table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    pair_features = features.build_pair_features(
        *map(workspace.read, ("match_labels", "title_akas", "title_kinds"))
    )
    predictions, iterations = fit_and_classify(
        pair_features, "label_id", "is_match", features.PAIR_TOKEN_COLUMNS
    )
    scored_pairs = predictions.withColumnRenamed("estimate", "score")
    scores = workspace.publish(
        "listing_match_scores",
        scored_pairs.withColumn("predicted", col("score") >= 0.5),
    )
    is_correct = (col("predicted") == col("is_match")).cast("int")
    metrics = scores.agg(
        count("is_match").alias("n_held_out"), avg(is_correct).alias("accuracy")
    )
    workspace.report(
        "learn_listing_match", iterations=iterations, **metrics.first().asDict()
    )
    return scores


def learn_movie_kind(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on dump features alone to predict which ids are movies, to help prioritise lookups.

    Writes a ``score`` from 0 to 1 for held-out ids and ids of unknown kind to the ``movie_kind_scores`` table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    labels = workspace.read("title_kinds").select(
        "title_id", (lower("kind") == "movie").alias("is_movie")
    )
    id_features = features.build_id_features(workspace.read("title_akas")).join(
        labels, "title_id", "left"
    )
    predictions, iterations = fit_and_classify(
        id_features, "title_id", "is_movie", features.ID_TOKEN_COLUMNS
    )
    scores = workspace.publish(
        "movie_kind_scores", predictions.withColumnRenamed("estimate", "score")
    )
    roc_auc = compute_roc_auc(scores, "title_id", "is_movie", "score")
    workspace.report("learn_movie_kind", iterations=iterations, area_under_roc=roc_auc)
    return scores


def learn_missing_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a regression model to predict missing ratings from genre, people, year, runtime, country and plot.

    Writes a ``predicted`` rating for held-out and unrated films to the ``predicted_ratings`` table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    film_features = features.build_film_features(
        get_latest_films(workspace.read("movie_records"))
    )
    predictions = fit_and_regress(
        film_features, "title_id", "rating", features.FILM_TOKEN_COLUMNS, 0.0, 10.0
    ).rows
    ratings = workspace.publish(
        "predicted_ratings", predictions.withColumnRenamed("estimate", "predicted")
    )
    metrics = ratings.agg(
        count("rating").alias("n_held_out"),
        sqrt(avg((col("predicted") - col("rating")) ** 2)).alias("rmse"),
        stddev_pop("rating").alias("rating_spread"),
    )
    workspace.report("learn_missing_ratings", **metrics.first().asDict())
    return ratings
