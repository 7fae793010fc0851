"""Column expressions for parsing TSV text stored in a column.

Spark's CSV reader requires files to share a schema; these expressions allow a different one per text.
When ``quoted`` is true, a field starting with a double quote extends to its closing quote, and embedded
quotes are escaped by doubling. Otherwise quotes are literal. Backslash is never an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
UNQUOTED_CONTENT_PATTERN = r"(?:[^\t\r\n]++|\r(?!\n))*+"
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+{UNQUOTED_CONTENT_PATTERN}'
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:\t{FIELD_PATTERN})*+)(?:\r?\n|\z)"
TERMINATED_FIELD_PATTERN = rf'\G((?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^\t]*+)\t'
QUOTED_FIELD_PATTERN = rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"(.*)'


def split_records(content: Column, quoted: Column) -> Column:
    """Split text into non-empty records. A record with an unclosed quote consumes the remaining input."""
    records = when(
        quoted & content.contains('"'),
        regexp_extract_all(content, lit(RECORD_PATTERN), 1),
    )
    return array_remove(
        records.otherwise(split(coalesce(content, lit("")), r"\r?\n")), ""
    )


def split_fields(record: Column, quoted: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if a quote is unclosed."""
    fields = regexp_extract_all(
        concat(record, lit("\t")), lit(TERMINATED_FIELD_PATTERN), 1
    )
    return when(~(quoted & record.contains('"')), split(record, "\t")).when(
        array_join(fields, "\t") == record, fields
    )


def unquote(field: Column, quoted: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept."""
    content = replace(
        regexp_extract(field, QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, QUOTED_FIELD_PATTERN, 2)
    return when(quoted & field.startswith('"'), concat(content, suffix)).otherwise(
        field
    )
