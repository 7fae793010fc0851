"""Tests for the generic operators against pure-Python reference implementations, using skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    sha1,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmill.operators import (
    bags,
    columns,
    graphs,
    joins,
    ordering,
    picking,
    trigram_join,
)
from reelmill.operators.blocking import generate_block_candidates
from reelmill.operators.edit_distance import find_nearest_within_two_edits
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_executed_plan,
    create_df,
    override_spark_conf,
)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return (key, time, value) tuples with distinct times, a hot key on about half the rows and some null keys."""
    rng = random.Random(2)
    keys = ["hot"] * 4 + ["a", "b", "c", None]
    return [
        (rng.choice(keys), time, rng.choice([1, 2, None]))
        for time in rng.sample(range(2000), 300)
    ]


@pytest.fixture
def event_rows(spark, events):
    return create_df(spark, "key string, time int, value int", events).repartition(5)


def group_by_key(events) -> dict:
    groups = {}
    for event in sorted(events, key=lambda event: event[1]):
        groups.setdefault(event[0], []).append(event)
    return groups


def texts(spark, values):
    return create_df(spark, "text string", [(value,) for value in values])


def test_first_and_last_per_key_preserve_nulls(events, event_rows):
    groups = group_by_key(events).values()
    assert_same_rows(
        picking.first_per_key(event_rows, ["key"], ["time"]),
        [rows[0] for rows in groups],
    )
    assert_same_rows(
        picking.last_per_key(event_rows, ["key"], ["time"]),
        [rows[-1] for rows in groups],
    )


def test_top_n_per_key_limits_rows_before_shuffle(events, event_rows):
    top_df = picking.top_n_per_key(event_rows, ["key"], ["time"], 3)
    assert_same_rows(
        top_df,
        [
            (*row, n)
            for rows in group_by_key(events).values()
            for n, row in enumerate(rows[:3], 1)
        ],
    )
    assert "row_number(), 3, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("bucket_width", [1, 40, 10_000])
def test_lag_and_row_number_are_independent_of_bucket_width(
    events, event_rows, bucket_width
):
    bucket = floor(col("time") / bucket_width)
    groups = group_by_key(events)
    assert_same_rows(
        ordering.with_previous_value(
            event_rows, ["key"], bucket, ["time"], col("value")
        ),
        [
            (*row, prev_row[2])
            for rows in groups.values()
            for prev_row, row in zip([(None,) * 3, *rows], rows)
        ],
    )
    numbered_df = ordering.with_row_number_per_key(
        event_rows, ["key"], bucket, ["time"]
    )
    assert_same_rows(
        numbered_df.select("time", "position", "positions"),
        [
            (row[1], n, len(rows))
            for rows in groups.values()
            for n, row in enumerate(rows, 1)
        ],
    )


def test_row_number_per_key_respects_limit(events, event_rows):
    numbered_df = ordering.with_row_number_per_key(
        event_rows, [], floor(col("time") / 90), ["time"], at_most=lit(77)
    )
    earliest_times = sorted(time for _, time, _ in events)[:77]
    assert_same_rows(
        numbered_df.select("position", "time"), enumerate(earliest_times, 1)
    )


def test_global_row_number_is_consecutive_across_partitions(spark, events, event_rows):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.with_global_row_number(event_rows, [desc("time")])
    assert len(numbered_df.inputFiles()) > 4
    times = sorted((time for _, time, _ in events), reverse=True)
    assert_same_rows(numbered_df.select("position", "time"), enumerate(times, 1))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).withColumn("key", key)
    totals_df = (
        skewed_df.groupBy("key").agg(F.sum("id").alias("total")).filter("total % 3 = 0")
    )

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))

    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_spark_conf(spark, skew_conf):
        skew_join_df = aggregate_by_key(
            joins.skew_join(skewed_df, totals_df, ["key"], how)
        )
        plain_join_df = aggregate_by_key(skewed_df.join(totals_df, "key", how))
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert_same_rows(skew_join_df, plain_join_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, events, how):
    left_df = create_df(spark, "key string, time int, value int", events)
    right_df = create_df(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("absent", 5)],
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            joins.salted_join(left_df, right_df, ["key"], ["time"], how),
            left_df.join(right_df, "key", how),
        )


def test_salted_join_spreads_hot_key_across_partitions_with_default_conf(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    left_df = (
        spark.range(1_500_000).withColumn("key", key).withColumn("load", xxhash64("id"))
    )
    joined_df = joins.salted_join(
        left_df, spark.range(1_500_000).toDF("key"), ["key"], ["id"]
    )
    is_hot = (col("key") == 0).alias("is_hot")
    partition_stats = (
        joined_df.groupBy(spark_partition_id(), is_hot)
        .agg(F.count("*").alias("rows"), F.max("load"))
        .collect()
    )
    hot_key_counts = [stats.rows for stats in partition_stats if stats.is_hot]
    assert (
        sum(hot_key_counts) == 500_000
        and len(hot_key_counts) >= 3
        and max(hot_key_counts) <= 255_000
    )


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_df, bigint_df = (
        create_df(spark, schema, [(1,), (None,)])
        for schema in ("key int", "key bigint")
    )
    assert_same_rows(joins.skew_join(int_df, bigint_df, ["key"]), [(1,)])


def test_filter_new_keys_handles_nulls_and_duplicates_in_target(spark):
    new_df = joins.filter_new_keys(
        texts(spark, ["a", "b", "b"]), texts(spark, ["a", "a", None]), "text"
    )
    assert_same_rows(new_df, [("b",), ("b",)])


def test_key_presence_is_flagged_for_every_source(spark):
    flags_df = joins.flag_key_presence(
        {"left": texts(spark, ["a", "a", "b", None]), "right": texts(spark, ["b", ""])},
        "text",
    )
    assert_same_rows(
        flags_df, [("a", True, False), ("b", True, True), ("", False, True)]
    )


def test_uppercase_column_names_reports_both_colliding_columns(spark):
    assert columns.uppercase_column_names(spark.range(1).toDF("a.b")).columns == ["A.B"]
    with pytest.raises(ValueError, match="'Type' and 'TYPE'"):
        columns.uppercase_column_names(
            spark.range(1).select(lit(1).alias("Type"), lit(2).alias("TYPE"))
        )


def test_expensive_expression_is_not_inlined_into_filters(spark):
    df = columns.with_column_computed_once(
        spark.range(9), "digest", sha1(col("id").cast("string"))
    )
    assert (
        get_executed_plan(df.filter("digest > '1' and digest < 'e'")).count("sha1(")
        == 1
    )


def test_multiset_difference_preserves_duplicates_and_spreads_hot_value(spark):
    left = ["hot"] * 1000 + ["a", "a", "b", None, None, "c"]
    right = ["hot", "a", None, "c", "c", "d"]
    exploded_df = bags.explode_copies(
        bags.multiset_difference(texts(spark, left), texts(spark, right)), chunk=37
    )
    assert Counter(row.text for row in exploded_df.collect()) == Counter(
        left
    ) - Counter(right)
    assert (
        exploded_df.filter("text = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_sample_multiset_is_uniform_and_deterministic_per_seed(spark):
    df = create_df(
        spark,
        "text string, copies bigint",
        [(None, 10_000), *((f"{n:05}", 1) for n in range(20_000))],
    )
    sample_df = bags.sample_multiset(df, 3000, seed=1)
    prefix_counts = Counter(row.text and row.text[0] for row in sample_df.collect())
    assert all(880 < prefix_counts[prefix] < 1120 for prefix in (None, "0", "1"))
    assert_same_rows(bags.sample_multiset(df.repartition(7), 3000, seed=1), sample_df)
    assert to_multiset(bags.sample_multiset(df, 3000, seed=2)) != to_multiset(sample_df)


@pytest.mark.parametrize("scattered", [False, True])
def test_connected_components_handles_long_chain_hub_and_random_edges(spark, scattered):
    rng = random.Random(4)
    nodes = [
        f"{rng.choice('aé🎬～')}{number}" for number in rng.sample(range(900), 900)
    ]
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:500]),
    ]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(220)] + edges[:5]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = create_df(
        spark,
        "a string, b string, place int",
        [(*edge, rng.randrange(50) * scattered) for edge in edges],
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        result_df = graphs.connected_components(
            edges_df, "a", "b", "place", edges_in_memory=10 if scattered else 10_000
        )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for node, component in components.items()
            if len(component) > 1
        ],
    )


def test_resolve_pointer_chains_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(6)
    pointers = {node: node + 1 for node in range(300)}
    pointers |= {node: 150 for node in range(400, 600)}
    pointers |= {node: rng.randrange(1000, 1205) for node in range(1000, 1200)}
    pointers |= {2000: 2000, 2001: 2002, 2002: 2001, 2003: 2001}

    def resolve_chain(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    result_df = graphs.resolve_pointer_chains(
        create_df(spark, "a int, b int", pointers.items()), "a", "b"
    )
    assert_same_rows(result_df, [(node, *resolve_chain(node)) for node in pointers])


def test_oversized_block_generates_no_candidate_pairs(spark):
    def make_blocked_df(prefix):
        return create_df(
            spark,
            "text string, block int",
            [(f"{prefix}{n}", min(n, 1)) for n in range(100)],
        )

    candidates = generate_block_candidates(
        make_blocked_df("q"), make_blocked_df("e"), lit(5)
    )
    assert_same_rows(candidates.pairs, [("q0", "e0")])
    assert candidates.crowd.count() == 198


@pytest.mark.parametrize(
    "pairs_per_text", [0, 1, 10**9], ids=["all crowded", "some crowded", "none crowded"]
)
def test_nearest_within_two_edits_matches_brute_force(spark, pairs_per_text):
    rng = random.Random(7)
    alphabet = "ab🎬～"

    def apply_random_edits(value):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(["", *alphabet])
                + value[pos + rng.randrange(2) :]
            )
        return value

    entries = {
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 8, 9, 13, 14, 31])))
        for _ in range(200)
    }
    queries = {
        apply_random_edits(entry) for entry in sorted(entries) for _ in range(4)
    } - {""}
    result_df = find_nearest_within_two_edits(
        texts(spark, queries), texts(spark, entries), lit(pairs_per_text)
    )
    nearest_matches = [
        (query, *brute_force.find_nearest_match(query, entries)) for query in queries
    ]
    assert_same_rows(result_df, [row for row in nearest_matches if row[1] is not None])


@pytest.mark.parametrize(
    "threshold, entries_per_salt", [(0.6, 1000), (0.6, 5), (0.3, 1000), (0.9, 1000)]
)
def test_trigram_join_matches_brute_force(
    spark, monkeypatch, threshold, entries_per_salt
):
    monkeypatch.setattr(trigram_join, "ENTRIES_PER_SALT", entries_per_salt)
    rng = random.Random(8)
    entries = {
        "".join(rng.choices("abcdefgh🎬 ", k=rng.randrange(1, 25))) for _ in range(300)
    }
    entries |= {f"episode {number}" for number in range(300)}
    queries = {
        entry + rng.choice(["x", " (ov)", " - matinee"]) for entry in sorted(entries)
    } | {"ab"}
    pairs_df = trigram_join.trigram_similarity_join(
        texts(spark, queries), texts(spark, entries), threshold
    )
    expected_pairs = brute_force.similar_pairs(queries, entries, threshold)
    assert len(expected_pairs) > (500 if threshold <= 0.6 else 50)
    assert_same_rows(pairs_df, expected_pairs)


@pytest.mark.parametrize(
    "threshold, slots",
    [(0.6, trigram_join.SLOTS), (0.6, 50), (1.0, trigram_join.SLOTS)],
)
def test_trigram_join_handles_mixed_lengths_and_hash_collisions(
    spark, monkeypatch, threshold, slots
):
    monkeypatch.setattr(trigram_join, "SLOTS", slots)
    monkeypatch.setattr(trigram_join, "ENTRIES_PER_PACK", 7)
    chars = "".join(map(chr, random.Random(13).sample(range(0x4E00, 0x9000), 500)))
    trigram_counts = (1, 3, 5, 76, 77, 78, 127, 128, 129, 130, 213, 214, 215, 216, 360)
    entries = {
        chars[start : start + count + 2]
        for count in trigram_counts
        for start in (0, 1, 32)
    }
    pairs_df = trigram_join.trigram_similarity_join(
        texts(spark, entries), texts(spark, entries), threshold
    )
    assert_same_rows(pairs_df, brute_force.similar_pairs(entries, entries, threshold))


def test_candidate_filters_prune_most_pairs_without_false_negatives(spark):
    rng = random.Random(11)
    entries = {f"episode {number}" for number in range(1000, 1900, 3)}
    entries |= {
        "".join(rng.choices("abcdefgh ", k=length)) for length in range(3, 400, 7)
    }
    queries = {
        entry[: len(entry) * rng.randrange(6, 10) // 10] + entry[-2:] + "7"
        for entry in sorted(entries)
    }
    tagged_texts = [
        *((query, True) for query in queries),
        *((entry, False) for entry in entries),
    ]
    candidate_pairs = set(
        to_multiset(
            trigram_join._find_candidate_pairs(
                create_df(spark, "text string, is_query boolean", tagged_texts), 0.6
            )
        )
    )
    expected_pairs = {
        pair[:2] for pair in brute_force.similar_pairs(queries, entries, 0.6)
    }
    assert expected_pairs and expected_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(queries) * len(entries) / 10
