"""Trigram similarity join using prefix filtering on each text's rarest trigrams (Xiao et al., 2008).

Pairs are verified in the task that generates them, so only matches are shuffled. A text is shuffled once per prefix
trigram, a cost quadratic in its length, so texts over ``LONG_TEXT_THRESHOLD`` trigrams use a tiled cross join instead.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmill.functions.masks import MASK_BITS, bit_mask_agg
from reelmill.functions.text import trigrams
from reelmill.operators.columns import with_column_computed_once
from reelmill.operators.joins import (
    SALT_BUCKETS_PER_TASK,
    repartition_for_parallelism,
    union_by_name,
    get_shuffle_parallelism,
)
from reelmill.sources.scratch import materialize, materialize_with_metrics

ENTRIES_PER_SALT = 1000
ENTRIES_PER_PACK = 20_000
# Trigrams are counted and joined by hash slot, which bounds the broadcast sizes. Collisions only add candidates.
SLOTS = 2**18
LONG_TEXT_THRESHOLD = 2 * MASK_BITS
EPSILON = 1e-9
SALT_COLUMNS = ("query_salt", "entry_salt")


def _select_prefix_trigrams(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per text and hash ``slot`` of its rarest trigrams. Similar texts must share at least one.

    ``size`` is the text's trigram count and ``rest`` is the count from this trigram onwards. ``low`` and ``high``
    are the two halves of a bitmask of the text's trigram hashes.
    """

    def explode_trigram_slots(df: DataFrame) -> DataFrame:
        return df.withColumn("gram", explode(trigrams("text"))).withColumn(
            "slot", pmod(F.hash("gram"), SLOTS)
        )

    slot = col("slot")
    ranks_df = materialize(
        explode_trigram_slots(texts_df)
        .groupBy("slot")
        .agg((count("*") * SLOTS + slot).alias("rank"))
    )
    is_low = slot.bitwiseAND(MASK_BITS) == 0
    prefix_length = (
        col("size") - F.ceil(threshold * col("size") - EPSILON).cast("int") + 1
    )
    signatures_df = materialize(
        explode_trigram_slots(repartition_for_parallelism(texts_df, "text"))
        .join(broadcast(ranks_df), "slot")
        .groupBy("text", "is_query", "size")
        .agg(
            F.slice(sort_array(collect_list("rank")), 1, prefix_length).alias("rarest"),
            bit_mask_agg(slot, is_low).alias("low"),
            bit_mask_agg(slot, ~is_low).alias("high"),
        )
    )
    exploded_df = signatures_df.select("*", posexplode("rarest").alias("rarer", "rank"))
    prefixes_df = exploded_df.withColumns(
        {"slot": col("rank") % SLOTS, "rest": col("size") - col("rarer")}
    )
    return prefixes_df.drop("rarest", "rarer", "rank")


def _salt_both_sides(
    texts_df: DataFrame, n_salts: Column, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Salt queries and entries into ``n_salts`` by ``n_salts`` tiles per key, so each pair is in exactly one tile."""
    row_salt = pmod(xxhash64("text"), n_salts)
    all_salts = explode(sequence(lit(0).cast("bigint"), n_salts - 1))

    def salt_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = df.select(
            "*", row_salt.alias(f"{side}_salt"), all_salts.alias(f"{other_side}_salt")
        )
        return (
            repartition_for_parallelism(salted_df, *keys, *SALT_COLUMNS)
            .withColumnsRenamed({"text": side, "size": f"{side}_size"})
            .drop("is_query")
        )

    return salt_side(texts_df.filter("is_query"), "query", "entry"), salt_side(
        texts_df.filter("not is_query"), "entry", "query"
    )


def _min_overlap(threshold: float) -> Column:
    """Return the minimum number of trigrams a pair of these sizes must share to reach ``threshold``."""
    return F.ceil(
        threshold / (1 + threshold) * (col("query_size") + col("entry_size")) - EPSILON
    )


def _max_symmetric_difference(threshold: float) -> Column:
    """Return the maximum number of unshared trigrams a pair of these sizes can have and still reach ``threshold``."""
    return col("query_size") + col("entry_size") - 2 * _min_overlap(threshold)


def _find_short_text_candidates(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that share a prefix trigram and pass the bitmask filter, once per shared prefix trigram.

    Joining on rare trigrams ignores boilerplate that many texts share. A prefix trigram that is still frequent is
    salted, but only as much as its share of all pairs requires. Entries with the same total and remaining trigram
    counts are batched into a ``pack``, so one check of those counts can prune the whole batch.
    """
    prefixes_df = _select_prefix_trigrams(texts_df, threshold)
    n_entries = count_if(~col("is_query"))
    n_pairs = count_if("is_query").cast("double") * n_entries
    slot_counts_df = prefixes_df.groupBy("slot").agg(
        count("*").alias("n_texts"), n_pairs.alias("n_pairs")
    )
    slot_stats = materialize_with_metrics(
        slot_counts_df.filter("n_pairs > 0"),
        n_pairs=coalesce(F.sum("n_pairs"), lit(1.0)),
    )
    n_buckets = (
        col("n_pairs")
        / slot_stats.figures["n_pairs"]
        * SALT_BUCKETS_PER_TASK
        * get_shuffle_parallelism(texts_df.sparkSession)
    )
    n_salts = F.ceil(F.sqrt(least(col("n_texts") / ENTRIES_PER_SALT, n_buckets)))
    batch_id = pmod(F.hash("text"), F.ceil(col("n_texts") / ENTRIES_PER_PACK))
    queries_df, entries_df = _salt_both_sides(
        prefixes_df.join(broadcast(slot_stats.rows), "slot").withColumn(
            "pack", batch_id
        ),
        n_salts,
        "slot",
    )
    entry_struct = struct(
        "entry", col("low").alias("entry_low"), col("high").alias("entry_high")
    )
    batches_df = entries_df.groupBy(
        "slot", *SALT_COLUMNS, "entry_size", col("rest").alias("entry_rest"), "pack"
    ).agg(collect_list(entry_struct).alias("members"))
    low_hamming, high_hamming = (
        bit_count(col(half).bitwiseXOR(col(f"entry_{half}")))
        for half in ("low", "high")
    )
    return (
        batches_df.join(queries_df.hint("merge"), ["slot", *SALT_COLUMNS])
        .filter(least("rest", "entry_rest") >= _min_overlap(threshold))
        .withColumn("most_unshared", _max_symmetric_difference(threshold))
        .select("query", "low", "high", "most_unshared", inline("members"))
        .filter(low_hamming + high_hamming <= col("most_unshared"))
        .select("query", "entry")
    )


def _find_long_text_candidates(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass the length filter and the symmetric difference bound on trigram hashes, once each.

    Long texts saturate a short bitmask and nearly always share some rare trigrams, so all pairs are compared.
    """

    def with_trigram_hashes(df: DataFrame, text_col: str) -> DataFrame:
        hashes = transform(trigrams(text_col), lambda gram: F.hash(gram))
        return df.withColumn(f"{text_col}_hashes", array_distinct(hashes))

    queries_df, entries_df = _salt_both_sides(
        texts_df, lit(ceil(sqrt(get_shuffle_parallelism(texts_df.sparkSession))))
    )
    pairs_df = with_trigram_hashes(entries_df, "entry").join(
        with_trigram_hashes(queries_df, "query").hint("merge"), list(SALT_COLUMNS)
    )
    n_shared = F.size(array_intersect("query_hashes", "entry_hashes"))
    n_unshared = F.size("query_hashes") + F.size("entry_hashes") - 2 * n_shared
    passes_length_filter = least("query_size", "entry_size") >= _min_overlap(threshold)
    return pairs_df.filter(
        passes_length_filter & (n_unshared <= _max_symmetric_difference(threshold))
    ).select("query", "entry")


def _find_candidate_pairs(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that include every match, with few false positives.

    A query is either short or long. An entry counts as both if its size lets it match queries of both kinds.
    """
    sized_df = materialize(texts_df.withColumn("size", F.size(trigrams("text"))))
    size = col("size")
    size_ratio = when(col("is_query"), 1.0).otherwise(threshold)
    return union_by_name(
        _find_short_text_candidates(
            sized_df.filter(size * size_ratio <= LONG_TEXT_THRESHOLD + EPSILON),
            threshold,
        ),
        _find_long_text_candidates(
            sized_df.filter(size > LONG_TEXT_THRESHOLD * size_ratio), threshold
        ),
    )


def _with_jaccard_similarity(pairs_df: DataFrame) -> DataFrame:
    """Add the Jaccard ``similarity`` of each pair's trigram sets."""
    trigrams_df = pairs_df.withColumns(
        {"query_grams": trigrams("query"), "entry_grams": trigrams("entry")}
    )
    overlap_df = with_column_computed_once(
        trigrams_df, "n_shared", F.size(array_intersect("query_grams", "entry_grams"))
    )
    union_size = F.size("query_grams") + F.size("entry_grams") - col("n_shared")
    return overlap_df.select(
        "query", "entry", (col("n_shared") / union_size).alias("similarity")
    )


def trigram_similarity_join(
    queries_df: DataFrame, entries_df: DataFrame, threshold: float
) -> DataFrame:
    """Return every pair of ``query`` and ``entry`` whose trigram Jaccard ``similarity`` is at least ``threshold``.

    Both inputs must have distinct values in a ``text`` column. Nulls and texts under three characters never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must lie above 0 and not above 1, got {threshold}"
        )
    tagged_df = union_by_name(
        queries_df.withColumn("is_query", lit(True)),
        entries_df.withColumn("is_query", lit(False)),
    )
    texts_df = repartition_for_parallelism(
        tagged_df.filter(length("text") >= 3).select("text", "is_query"), "text"
    )
    return (
        _with_jaccard_similarity(_find_candidate_pairs(texts_df, threshold))
        .filter(col("similarity") >= threshold)
        .distinct()
    )
