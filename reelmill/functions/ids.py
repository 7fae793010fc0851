"""Column expressions for the title id and original-title flag of a dump row."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, when

from reelmill.functions.text import quoted_col, is_full_match

# A title id: two ASCII letters followed by seven or eight ASCII digits.
TITLE_ID_PATTERN = "[a-zA-Z]{2}[0-9]{7,8}"

NUMBER_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def is_title_id(text: Column | str) -> Column:
    """Check whether the entire string is a well-formed title id."""
    return is_full_match(text, TITLE_ID_PATTERN)


def parse_flag(text: Column | str) -> Column:
    """Parse a numeric flag: true if it equals 1 (``1``, ``01``, ``1.0``), false if it equals 0, otherwise null.

    Parsing by numeric value prevents one malformed token from affecting how other rows are read.
    """
    flag = quoted_col(text)
    number = when(is_full_match(flag, NUMBER_PATTERN), flag.try_cast("double"))
    return (
        when(flag == "0", False)
        .when(flag == "1", True)
        .when(number == 1, True)
        .when(number == 0, False)
    )


def seeded_hash(text: Column | str, seed: int) -> Column:
    """Return a pseudorandom sort key for ids that is deterministic across runs and engines."""
    return md5(concat(quoted_col(text), lit(str(seed))))
