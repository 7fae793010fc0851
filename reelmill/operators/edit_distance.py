"""Exact nearest-match search within Levenshtein distance 2, using blocking to avoid a cross join."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from reelmill.operators.blocking import generate_block_candidates
from reelmill.operators.joins import skew_join, repartition_for_parallelism
from reelmill.operators.picking import first_per_key

MAX_EDITS = 2
NUM_SEGMENTS = 4

# An alignment is (first, second, shift, growth): the two segments of an entry that may be edited, the
# offset of the text between them, and the change in total length.
UNSHIFTED_ALIGNMENTS = [
    (first, second, 0, 0) for first, second in combinations(range(NUM_SEGMENTS), 2)
]
SHIFTED_ALIGNMENTS = sorted(
    {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for first_delta, second_delta in product((-1, 0, 1), repeat=2)
    }
)


def _build_segment_blocks(
    texts_df: DataFrame, alignments: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Build a blocking key per text and alignment by hashing everything outside the two edited segments.

    Two edits leave at least two of an entry's four segments unchanged, so a query within two edits of
    an entry shares a blocking key with it.
    """
    alignment_array = expr(
        f"array({', '.join(f'struct{alignment}' for alignment in alignments)})"
    )
    aligned_df = texts_df.withColumn("length", length("text")).select(
        "*", inline(alignment_array).alias("first", "second", "shift", "growth")
    )
    text = col("text")
    first = col("first")
    second = col("second")
    entry_length = col("length") - col("growth")

    def segment_start(segment: Column) -> Column:
        return (segment * entry_length / NUM_SEGMENTS).cast("int")

    prefix = left(text, segment_start(first))
    middle = substr(
        text,
        segment_start(first + 1) + col("shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = substr(text, segment_start(second + 1) + col("growth") + 1)
    block_key = xxhash64(entry_length, first, second, prefix, middle, suffix)
    return aligned_df.filter(entry_length > 0).select("text", block_key.alias("block"))


def _generate_deletion_variants(texts_df: DataFrame) -> DataFrame:
    """Generate all variants of each text with up to two characters deleted. Position 0 means no deletion."""
    text = col("text")
    first_pos = col("early")
    second_pos = col("late")

    def delete_char(source: Column, position: Column) -> Column:
        return concat(left(source, position - 1), substr(source, position + 1))

    return (
        repartition_for_parallelism(texts_df, "text")
        .withColumn("late", explode(sequence(lit(0), length(text))))
        .withColumn(
            "early", explode(sequence(lit(0), greatest(second_pos - 1, lit(0))))
        )
        .withColumn("variant", delete_char(delete_char(text, second_pos), first_pos))
    )


def _pair_oversized_blocks(oversized_df: DataFrame) -> DataFrame:
    """Return candidate pairs that include each query's nearest entry, regardless of how many entries are close.

    Texts within two edits share a deletion variant. Entries that produce a variant by deleting the same
    positions align with a query at the same cost, so only the lexicographically smallest is kept.
    """
    query_variants_df = _generate_deletion_variants(
        oversized_df.filter("is_query")
    ).select(col("text").alias("query"), "variant")
    entry_variants_df = _generate_deletion_variants(
        oversized_df.filter(~col("is_query"))
    )
    min_entries_df = entry_variants_df.groupBy("variant", "early", "late").agg(
        F.min("text").alias("entry")
    )
    return skew_join(
        query_variants_df, min_entries_df.hint("merge"), ["variant"]
    ).select("query", "entry")


def find_nearest_within_two_edits(
    queries_df: DataFrame,
    entries_df: DataFrame,
    max_pairs_per_text: Column | None = None,
) -> DataFrame:
    """Return the nearest ``entry`` and its ``distance`` for each ``query`` that has a match within two edits.

    Both inputs must have distinct, non-empty values in a ``text`` column. An edit inserts, deletes or replaces
    one code point, and ties go to the lexicographically smallest entry. By default, a block is paired directly
    as long as that is cheaper than generating the deletion variants of its members.
    """
    if max_pairs_per_text is None:
        max_pairs_per_text = 32 + F.pow(length("text"), 2) / 2
    candidates = generate_block_candidates(
        _build_segment_blocks(
            repartition_for_parallelism(queries_df, "text"), SHIFTED_ALIGNMENTS
        ),
        _build_segment_blocks(
            repartition_for_parallelism(entries_df, "text"), UNSHIFTED_ALIGNMENTS
        ),
        max_pairs_per_text,
    )
    pairs_df = candidates.pairs
    if candidates.crowd is not None:
        pairs_df = pairs_df.unionByName(_pair_oversized_blocks(candidates.crowd))
    distances_df = pairs_df.withColumn(
        "distance", levenshtein("query", "entry", MAX_EDITS)
    )
    return first_per_key(
        distances_df.filter(col("distance") >= 0), ["query"], ["distance", "entry"]
    )
