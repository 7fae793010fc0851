"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_sub, lit, to_date, weekday

from reelmill.functions.text import quoted_col


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC first."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``, for fixed buckets of width ``interval``."""
    return call_function(
        "div", quoted_col(timestamp) - timestamp_ntz_lit(datetime.min), lit(interval)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    day = to_date(timestamp)
    return date_sub(day, weekday(day))
