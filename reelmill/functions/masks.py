"""Bitmasks that represent small sets, allowing partial hash aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, lit, pmod, sequence

MASK_BITS = 64


def bit_mask_agg(position: Column, condition: Column | bool = True) -> Column:
    """Aggregate into a bitmask, setting bit ``position`` modulo ``MASK_BITS`` for rows that meet ``condition``."""
    bit = pmod(position, MASK_BITS).cast("int")
    return bit_or(call_function("shiftleft", lit(condition).cast("bigint"), bit))


def bit_positions() -> Column:
    """Return an array of all bit positions, from 0 to ``MASK_BITS - 1``."""
    return sequence(lit(0), lit(MASK_BITS - 1))
