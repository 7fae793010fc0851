"""Aggregate message rows into one row per conversation.

Chat logs are usually clustered by conversation. Conversations with contiguous rows are grouped within their input
partition, which avoids shuffling their text. Only non-contiguous and oversized conversations are shuffled by id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reelmill.llm.frames import join_materialized, text_or_empty, pin_partitions
from reelmill.operators.ordering import with_row_number_per_key
from reelmill.sources.scratch import MaterializedResult, materialize_with_metrics

MAX_TURNS = 1024
# Maximum number of ids to broadcast. With more irregular conversations than this, the whole table is shuffled.
BROADCAST_IDS = 4_000_000
TURN_COLUMNS = ["turn", "role", "text"]


def _find_irregular_conversations(
    rows: DataFrame, max_turns: int
) -> MaterializedResult:
    """Find conversations that have a null id, are ``too_long``, or are not contiguous within a single partition."""
    indexed_df = rows.select("conv_id", monotonically_increasing_id().alias("place"))
    flags_df = indexed_df.groupBy("conv_id").agg(
        (count("*") > max_turns).alias("too_long"),
        (F.max("place") - F.min("place") >= count("*")).alias("scattered"),
    )
    irregular_df = flags_df.filter("too_long or scattered or conv_id is null").drop(
        "scattered"
    )
    return materialize_with_metrics(irregular_df, too_long=count_if("too_long"))


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by id. Each batch's last group is buffered because it may continue in the next batch."""

    def collect_turns(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        turns = pa.ListArray.from_arrays(
            offsets, rows.slice(0, offsets[-1]).select(TURN_COLUMNS).to_struct_array()
        )
        return pa.record_batch(
            {"conv_id": rows["conv_id"].take(offsets[:-1]), "turns": turns}
        )

    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        offsets = np.append(0, np.flatnonzero(np.diff(rows["conv_id"].to_numpy())) + 1)
        yield collect_turns(rows, offsets)
        buffered = [rows.slice(offsets[-1])]
    for rows in buffered:
        yield collect_turns(rows, np.array([0, len(rows)]))


def _group_within_partitions(rows: DataFrame) -> DataFrame:
    schema = rows.select(
        "conv_id", array(struct(*TURN_COLUMNS)).alias("turns")
    ).schema.toNullable()
    return rows.mapInArrow(_group_consecutive_rows, schema).select(
        "conv_id", lit(None).cast("int").alias("part"), "turns"
    )


def _group_with_shuffle(
    rows: DataFrame, irregular: MaterializedResult, max_turns: int
) -> DataFrame:
    # A struct makes the join key null-safe, so rows with a null conv_id still match.
    join_key = struct("conv_id").alias("conversation")
    turns_df = rows.select(join_key, *TURN_COLUMNS, lit(None).cast("int").alias("part"))
    if irregular.figures["too_long"]:
        long_keys = materialize_with_metrics(
            irregular.rows.filter("too_long").select(join_key)
        )
        short_df, long_df = (
            join_materialized(turns_df, long_keys, ["conversation"], how, ["turn"])
            for how in ("anti", "semi")
        )
        numbered_df = with_row_number_per_key(
            long_df, ["conversation"], floor(col("turn") / MAX_TURNS), TURN_COLUMNS
        )
        part = floor((col("position") - 1) / max_turns).cast("int")
        turns_df = short_df.unionByName(
            numbered_df.withColumn("part", part).select(*short_df.columns)
        )
    return turns_df.groupBy("conversation.conv_id", "part").agg(
        collect_list(struct(*TURN_COLUMNS)).alias("turns")
    )


def assemble_conversations(
    messages: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Group messages by ``conv_id`` into sorted ``turns``, regardless of input order; other columns are ignored.

    Conversations with more than ``max_turns`` turns are split into parts numbered from 0; otherwise ``part`` is null.
    Null roles and texts become empty strings. Null turn numbers sort first, ties are broken by role and text,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Empty input
    produces an empty result.
    """
    conv_id = col("conv_id").cast("bigint")
    text_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    rows = messages.select(conv_id.alias("conv_id"), "turn", *text_cols)
    pinned_df = pin_partitions(rows)
    irregular = _find_irregular_conversations(pinned_df, max_turns)
    if irregular.count > BROADCAST_IDS:
        conversations = _group_with_shuffle(rows, irregular, max_turns)
    elif irregular.count:
        irregular_ids = broadcast(irregular.rows.select("conv_id"))
        has_id = col("conv_id").isNotNull()
        regular_df = pinned_df.filter(has_id).join(irregular_ids, "conv_id", "anti")
        irregular_df = rows.join(irregular_ids, "conv_id", "semi").unionByName(
            rows.filter(~has_id)
        )
        conversations = _group_within_partitions(regular_df).unionByName(
            _group_with_shuffle(irregular_df, irregular, max_turns)
        )
    else:
        conversations = _group_within_partitions(pinned_df)
    return conversations.withColumn("turns", sort_array("turns"))
