"""Column expressions for plain text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    split,
    substring,
    transform,
    when,
)

# Unicode whitespace plus U+001C to U+001F. Spark's built-in trim() only removes U+0020.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Marker for missing values in title dumps.
NULL_MARKER = "\\N"
NULL_MARKERS = ("", NULL_MARKER)

DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: Column | str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks. A Column is returned as is."""
    return col(quote_identifier(name)) if isinstance(name, str) else name


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    text = quoted_col(text)
    # Fast path: btrim() scans the whole string, and checking the first and last characters avoids it for most titles.
    is_stripped = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        substring(text, -1, 1)
    )
    return when(is_stripped, text).otherwise(btrim(text, lit(WHITESPACE)))


def title_key(title: Column | str) -> Column:
    """Normalise a title for comparison by trimming and lowercasing it."""
    return lower(strip(title))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return _starts_with_visible_ascii(quoted_col(text)) | (
        btrim(text, lit(WHITESPACE)) != ""
    )


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``$``, the end anchor rejects a trailing newline."""
    return quoted_col(text).rlike(rf"\A(?:{pattern})\z")


def nullify_markers(text: Column | str, marks: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values listed in ``marks`` with null, leaving other values unchanged."""
    return (
        when(~quoted_col(text).isin(*marks), quoted_col(text))
        if marks
        else quoted_col(text)
    )


def parse_comma_list(text: Column | str, null_marker: str) -> Column:
    """Split a comma-separated list into distinct trimmed items, excluding blanks and ``null_marker``."""
    items = transform(split(coalesce(text, lit("")), ","), strip)
    return array_except(items, array(lit(""), lit(null_marker)))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase alphanumeric words. Null input returns an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points)."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
