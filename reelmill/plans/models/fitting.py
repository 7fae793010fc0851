"""Train linear models and score held-out and unlabelled examples.

High-cardinality tokens such as directors or words cannot each have a coefficient. They are target-encoded
with aggregations and joins instead, which keeps the model at about a dozen features at any scale.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    substring,
    try_divide,
    when,
)

from reelmill.operators.joins import skew_join
from reelmill.operators.ordering import with_global_row_number
from reelmill.sources.scratch import materialize, materialize_with_metrics

NUM_FOLDS = 5
# Target encoding smoothing: the number of pseudo-observations at the mean target added for each token.
TOKEN_PRIOR = 3
RIDGE_PENALTY = 1e-4
# Each iteration is a full pass over the data, so stop once the relative change in loss falls below this.
TOLERANCE = 1e-4
MAX_ITERATIONS = 2**31 - 1


class PredictionResult(NamedTuple):
    """Predictions for held-out and unlabelled examples, and the number of training ``iterations``."""

    rows: DataFrame
    iterations: int


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, a deterministic 25% split by title id."""
    return substring(md5("title_id"), 1, 1).isin(*"0123")


def _with_target_encoding(
    examples: DataFrame, key_col: str, token_cols: Sequence[str], target_mean: float
) -> DataFrame:
    """Append one feature per token column to ``numbers``: the sum of its tokens' mean-centred target encodings.

    Training examples are encoded out-of-fold to prevent target leakage.
    """
    fold = when(col("target").isNull(), NUM_FOLDS).otherwise(
        pmod(F.hash("title_id"), NUM_FOLDS)
    )
    tokens = examples.select(
        key_col,
        "target",
        fold.alias("fold"),
        posexplode(array(*token_cols)).alias("bag", "token"),
    ).withColumn("token", explode(array_distinct("token")))

    def encode_out_of_fold(excluded_fold: int) -> Column:
        deviation = when(col("fold") != excluded_fold, col("target") - target_mean)
        return F.sum(deviation) / (count(deviation) + TOKEN_PRIOR)

    encodings = tokens.groupBy("token", "bag").agg(
        array(*map(encode_out_of_fold, range(NUM_FOLDS + 1))).alias("effects")
    )
    encoding = get("effects", "fold")
    sum_exprs = [
        F.sum(when(col("bag") == index, encoding)).alias(name)
        for index, name in enumerate(token_cols)
    ]
    encoded_features = (
        skew_join(tokens, materialize(encodings), ["token", "bag"], "left")
        .groupBy(key_col)
        .agg(*sum_exprs)
    )
    joined = (
        examples.drop(*token_cols)
        .join(encoded_features, key_col, "left")
        .fillna(0.0, list(token_cols))
    )
    return joined.withColumn("numbers", concat("numbers", array(*token_cols))).drop(
        *token_cols
    )


def _fit_and_predict(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    token_cols: Sequence[str],
    estimator: Estimator,
    inverse_link: Callable[[Column], Column],
    default_prediction: float,
) -> PredictionResult:
    target = when(~is_held_out(), col(label_col).cast("double"))
    materialized = materialize_with_metrics(
        examples.withColumn("target", target),
        mean=avg("target"),
        varies=F.min("target") < F.max("target"),
    )
    target_mean = materialized.figures["mean"]
    needs_prediction = col("target").isNull()
    if not materialized.figures["varies"]:
        baseline = lit(default_prediction if target_mean is None else target_mean)
        return PredictionResult(
            materialized.rows.filter(needs_prediction).select(
                key_col, label_col, baseline.alias("estimate")
            ),
            0,
        )
    encoded = materialize(
        _with_target_encoding(materialized.rows, key_col, token_cols, target_mean)
    )
    model = estimator.fit(
        encoded.filter(~needs_prediction)
        .select("target", array_to_vector("numbers"))
        .toDF("label", "features")
    )
    terms = [
        col("numbers")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    prediction = inverse_link(sum(terms, lit(model.intercept))).alias("estimate")
    return PredictionResult(
        encoded.filter(needs_prediction).select(key_col, label_col, prediction),
        model.summary.totalIterations,
    )


def fit_and_classify(
    examples: DataFrame, key_col: str, label_col: str, token_cols: Sequence[str]
) -> PredictionResult:
    """Fit a logistic regression and score the held-out and unlabelled examples.

    Each result row has the key, the label and the positive-class probability as ``estimate``.
    """
    estimator = LogisticRegression(
        maxIter=MAX_ITERATIONS, tol=TOLERANCE, regParam=RIDGE_PENALTY
    )
    return _fit_and_predict(
        examples,
        key_col,
        label_col,
        token_cols,
        estimator,
        lambda margin: 1 / (1 + exp(-margin)),
        0.5,
    )


def fit_and_regress(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    token_cols: Sequence[str],
    lower_bound: float,
    upper_bound: float,
) -> PredictionResult:
    """Fit a ridge regression and score the held-out and unlabelled examples.

    Each result row has the key, the label and an ``estimate`` clipped to the given bounds.
    """

    def clip(value: Column) -> Column:
        return least(greatest(value, lit(lower_bound)), lit(upper_bound))

    estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    return _fit_and_predict(
        examples,
        key_col,
        label_col,
        token_cols,
        estimator,
        clip,
        (lower_bound + upper_bound) / 2,
    )


def compute_roc_auc(
    predictions: DataFrame, key_col: str, label_col: str, score_col: str
) -> float | None:
    """Compute the exact ROC AUC, or return None if either class is absent.

    Uses the rank sum of the positive examples (Mann-Whitney U), giving tied scores their average rank.
    """
    score_groups = (
        with_global_row_number(
            predictions.dropna(subset=label_col), [score_col, key_col]
        )
        .groupBy(score_col)
        .agg(
            avg("position").alias("rank"),
            count_if(label_col).alias("n_true"),
            count("*").alias("n_all"),
        )
    )
    n_positive = F.sum("n_true").cast("double")
    u_statistic = F.sum(col("rank") * col("n_true")) - n_positive * (n_positive + 1) / 2
    return score_groups.agg(
        try_divide(u_statistic, n_positive * (F.sum("n_all") - n_positive))
    ).first()[0]
