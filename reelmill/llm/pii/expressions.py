"""Array and string expressions that run in near-linear time on long texts with many matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    when,
)

from reelmill.functions.binding import let

PAGE_CHARS = 512


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis and Steele, 1986)."""

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def get_stride_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(
        values, lambda array: aggregate(get_stride_exponents(array), array, apply_pass)
    )


def split_into_pages(text: Column) -> Column:
    """Split text into fixed-size pages, because a substring of the full text takes time linear in its offset."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)`` from ``split_into_pages`` output, clamped to the text bounds."""
    start = greatest(start, lit(0))
    length = greatest(end - start, lit(0))
    covering_pages = F.slice(
        pages,
        (start / PAGE_CHARS).cast("int") + 1,
        (length / PAGE_CHARS).cast("int") + 2,
    )
    return substring(array_join(covering_pages, ""), start % PAGE_CHARS + 1, length)
