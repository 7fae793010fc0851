"""Validation rules and schema profiling for movie replies."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, lit, struct, when

from reelmill.functions import film_values
from reelmill.functions.ids import is_title_id
from reelmill.functions.text import is_full_match
from reelmill.plans.replies.reading import get_field, explode_fields, get_movie_replies
from reelmill.sources.scratch import materialize_with_metrics


def _allow_unknown(rule: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: (value == film_values.UNKNOWN) | rule(value)


FIELD_RULES: dict[str, Callable[[Column], Column]] = {
    "TITLEID": is_title_id,
    "TITLE": lambda value: value != "",
    "YEAR": _allow_unknown(
        lambda value: is_full_match(value, film_values.YEAR_PATTERN)
    ),
    "RUNTIME": _allow_unknown(
        lambda value: is_full_match(value, film_values.RUNTIME_PATTERN)
    ),
    "USERRATING": _allow_unknown(
        lambda value: is_full_match(value, film_values.RATING_PATTERN)
    ),
    "USERVOTES": _allow_unknown(
        lambda value: is_full_match(value, film_values.GROUPED_DIGITS_PATTERN)
    ),
    "RELEASED": _allow_unknown(
        lambda value: film_values.parse_release_date(value).isNotNull()
    ),
}


def field_violations() -> Column:
    """Return an array of a parsed record's missing or invalid fields, with their values."""

    def check_field(name: str) -> Column:
        value = get_field(name)
        violation_type = when(value.isNull(), "missing").otherwise("invalid")
        violation = struct(
            lit(name).alias("field"),
            violation_type.alias("problem"),
            value.alias("value"),
        )
        return when(value.isNull() | ~FIELD_RULES[name](value), violation)

    return array_compact(array(*map(check_field, FIELD_RULES)))


def profile_fields(replies: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Profile movie replies by field and JSON type: frequency, first and last seen, and presence in the target."""
    field_stats = (
        explode_fields(get_movie_replies(replies.distinct()))
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("n_records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    # TYPE appears exactly once in every movie record, so its count gives the total without a second pass.
    materialized = materialize_with_metrics(
        field_stats, n_movies=F.sum(when(col("field") == "TYPE", col("n_records")))
    )
    return materialized.rows.join(
        target_columns, col("field") == col("column_name"), "left"
    ).select(
        "field",
        "json_type",
        "n_records",
        (col("n_records") / materialized.figures["n_movies"]).alias("share"),
        "first_seen",
        "last_seen",
        col("column_name").isNotNull().alias("in_target"),
    )
