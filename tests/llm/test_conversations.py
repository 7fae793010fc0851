"""Test that conversations are fully assembled for any row order or partitioning. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from reelmill.llm import conversations
from reelmill.llm.frames import pin_partitions
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    override_spark_conf,
)

MESSAGE_SCHEMA = "conv_id bigint, turn int, role string, text string"
CHATS = {
    conv_id: [(turn, "user", f"{conv_id}.{turn}") for turn in range(conv_id % 9 + 1)]
    for conv_id in range(60)
}
ORDERED_MESSAGES = [
    (conv_id, *turn) for conv_id, turns in CHATS.items() for turn in turns
]
LAYOUTS = {
    "in order": ORDERED_MESSAGES,
    "backwards": ORDERED_MESSAGES[::-1],
    "one row late": ORDERED_MESSAGES[:20]
    + ORDERED_MESSAGES[21:]
    + ORDERED_MESSAGES[20:21],
    "at random": random.Random(3).sample(ORDERED_MESSAGES, len(ORDERED_MESSAGES)),
}
EXPECTED_CONVERSATIONS = [(conv_id, None, turns) for conv_id, turns in CHATS.items()]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_assembles_conversations_across_batches_and_partitions(spark, layout):
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        assert_same_rows(
            conversations.assemble_conversations(
                create_df(spark, MESSAGE_SCHEMA, LAYOUTS[layout])
            ),
            EXPECTED_CONVERSATIONS,
        )


@pytest.mark.parametrize("keys", [(), ("conv_id",), ("turn",)])
def test_assembles_conversations_after_shuffle(spark, keys):
    assert_same_rows(
        conversations.assemble_conversations(
            create_df(spark, MESSAGE_SCHEMA, ORDERED_MESSAGES).repartition(3, *keys)
        ),
        EXPECTED_CONVERSATIONS,
    )


def test_skips_broadcast_when_fragmented_ids_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BROADCAST_IDS", 5)
    assembled = conversations.assemble_conversations(
        create_df(spark, MESSAGE_SCHEMA, LAYOUTS["at random"])
    )
    assert_same_rows(assembled, EXPECTED_CONVERSATIONS)
    assert "Broadcast" not in get_executed_plan(assembled)


def test_contiguous_conversations_are_not_shuffled(spark, out):
    create_df(spark, MESSAGE_SCHEMA, ORDERED_MESSAGES).repartition(
        3, "conv_id"
    ).sortWithinPartitions("conv_id").write.parquet(out)
    assembled = conversations.assemble_conversations(spark.read.parquet(out))
    assert_same_rows(assembled, EXPECTED_CONVERSATIONS)
    assert "Exchange" not in get_executed_plan(assembled)


def test_pinned_partitions_are_stable_when_file_split_config_changes(spark, out):
    create_df(spark, MESSAGE_SCHEMA, ORDERED_MESSAGES).coalesce(1).write.option(
        "maxRecordsPerFile", 25
    ).parquet(out)
    with override_spark_conf(spark, {"spark.sql.files.minPartitionNum": "1"}):
        pinned = pin_partitions(spark.read.parquet(out))
        assembled = conversations.assemble_conversations(spark.read.parquet(out))
    with override_spark_conf(spark, {"spark.sql.files.minPartitionNum": "50"}):
        assert (
            spark.read.parquet(out).select(spark_partition_id()).distinct().count() > 1
        )
        assert pinned.select(spark_partition_id()).distinct().count() == 1
        assert_same_rows(assembled, EXPECTED_CONVERSATIONS)
