"""A Bloom filter for pruning rows at scan time when the set of lookup keys is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from reelmill.functions.masks import MASK_BITS, bit_mask_agg

MAX_BLOOM_WORDS = 4_000_000
KEYS_PER_WORD = 4
BITS_PER_KEY = 3


def with_bloom_filter_flag(
    df: DataFrame, flag_col: str, lookup_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Add a flag that is true for every row whose ``key`` is in ``lookup_df``, with a few false positives.

    ``n_keys`` sizes the filter, which is broadcast and has at most ``MAX_BLOOM_WORDS`` rows. Beyond tens of
    millions of keys the false positive rate rises, but there are never false negatives.
    """
    word_index = pmod(
        xxhash64(key), lit(min(n_keys // KEYS_PER_WORD + 1, MAX_BLOOM_WORDS))
    )
    bit_positions = [
        pmod(F.hash(key, lit(seed)), lit(MASK_BITS)) for seed in range(BITS_PER_KEY)
    ]
    set_bits_df = lookup_df.select(
        word_index.alias("_word"), explode(array(*bit_positions)).alias("bit")
    )
    bloom_filter_df = broadcast(
        set_bits_df.groupBy("_word").agg(bit_mask_agg(col("bit")).alias("_mask"))
    )
    might_contain = sum(getbit("_mask", bit) for bit in bit_positions).eqNullSafe(
        BITS_PER_KEY
    )
    return (
        df.join(bloom_filter_df, word_index == col("_word"), "left")
        .withColumn(flag_col, might_contain)
        .drop("_word", "_mask")
    )
