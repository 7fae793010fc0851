"""Parse the string fields of a movie record into typed values. Input that doesn't fully match its format is null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    get,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    when,
)

from reelmill.functions.text import (
    DECIMAL_PATTERN,
    quoted_col,
    parse_comma_list,
    is_full_match,
)

# Value formats used by the detail service.
UNKNOWN = "N/A"
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
YEAR_PATTERN = "[0-9]{4}"
RUNTIME_PATTERN = "[0-9]+ min"
GROUPED_DIGITS_PATTERN = "[0-9][0-9,]*"
RATING_PATTERN = r"0*(?:[0-9](?:\.[0-9]+)?|10(?:\.0+)?)"
RELEASE_DATE_PATTERN = f"[0-9]{{2}} (?:{'|'.join(MONTHS)}) (?!0000){YEAR_PATTERN}"
RATINGS_SCHEMA = "array<struct<Source: string, Value: string>>"


def _parse_digits_if_matches(
    text: Column | str, pattern: str, data_type: str
) -> Column:
    return when(
        is_full_match(text, pattern),
        regexp_replace(text, "[^0-9]", "").try_cast(data_type),
    )


def rating(text: Column | str) -> Column:
    """Parse a rating such as ``7.1`` as a double, or return null if it is outside 0 to 10."""
    return when(
        is_full_match(text, RATING_PATTERN), quoted_col(text).try_cast("double")
    )


def parse_year(text: Column | str) -> Column:
    """Parse a year such as ``2019`` as an integer."""
    return _parse_digits_if_matches(text, YEAR_PATTERN, "int")


def parse_runtime_minutes(text: Column | str) -> Column:
    """Parse a runtime in minutes, e.g. ``95 min`` to 95."""
    return _parse_digits_if_matches(text, RUNTIME_PATTERN, "int")


def parse_votes(text: Column | str) -> Column:
    """Parse a vote count, e.g. ``1,297`` to 1297."""
    return _parse_digits_if_matches(text, GROUPED_DIGITS_PATTERN, "bigint")


def parse_dollars(text: Column | str) -> Column:
    """Parse a dollar amount, e.g. ``$4,277,160`` to 4277160."""
    return _parse_digits_if_matches(text, rf"\${GROUPED_DIGITS_PATTERN}", "bigint")


def parse_release_date(text: Column | str) -> Column:
    """Parse a date such as ``07 Mar 2019``, or return null if it is not a valid calendar date."""
    month = find_in_set(substring(text, 4, 3), lit(",".join(MONTHS)))
    iso_date = concat_ws(
        "-", substring(text, 8, 4), month.cast("string"), substring(text, 1, 2)
    )
    return when(is_full_match(text, RELEASE_DATE_PATTERN), iso_date.try_cast("date"))


def genres(text: Column | str) -> Column:
    """Parse genres such as ``Drama, Action`` into a sorted array of distinct lowercase names; empty if unknown."""
    return sort_array(parse_comma_list(lower(text), UNKNOWN.lower()))


def parse_person_names(text: Column | str) -> Column:
    """Parse a list of directors or actors into an array of distinct names; empty if unknown."""
    return parse_comma_list(text, UNKNOWN)


def normalize_rating(text: Column | str) -> Column:
    """Normalise a rating such as ``7.1/10``, ``74/100`` or ``85%`` to a scale of 0 to 100."""
    parts = split(replace(text, lit("%"), lit("/100")), "/")
    score = get(parts, 0).try_cast("double")
    scale = get(parts, 1).try_cast("double")
    is_valid = (
        is_full_match(text, f"{DECIMAL_PATTERN}(?:%|/{DECIMAL_PATTERN})")
        & (scale > 0)
        & (score <= scale)
    )
    return when(
        is_valid,
        when(scale == 100, score).otherwise(least(100 * score / scale, lit(100.0))),
    )
