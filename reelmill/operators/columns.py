"""Operators that add or rename columns without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from reelmill.functions.text import title_key, nullify_markers


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst inlines a projected expression into every filter that references it, so a parser would run
    several times per row. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def with_title_key(df: DataFrame) -> DataFrame:
    """Replace ``title`` with its ``title_key``, dropping rows whose title is null or blank."""
    return (
        with_column_computed_once(df, "title_key", title_key("title"))
        .filter("title_key != ''")
        .drop("title")
    )


def replace_null_markers(
    df: DataFrame, markers_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each listed column's null markers with null."""
    return df.withColumns(
        {
            name: nullify_markers(name, markers)
            for name, markers in markers_by_column.items()
        }
    )


def uppercase_column_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name, raising ``ValueError`` if any would collide."""
    original_names: dict[str, str] = {}
    for name in df.columns:
        if name.upper() in original_names:
            raise ValueError(
                f"columns {original_names[name.upper()]!r} and {name!r} are equal ignoring case"
            )
        original_names[name.upper()] = name
    return df.toDF(*original_names)
