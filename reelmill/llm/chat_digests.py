"""Digests of formatted conversations, used to validate a formatting run against its source data."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    isnull,
    length,
    lit,
    sha2,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reelmill.llm.chat_trees import ChatTemplate, build_chat_trees, decode_chat_trees
from reelmill.llm.conversations import MAX_TURNS
from reelmill.llm.frames import map_rows, iter_row_dicts

SIZE_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _merge_conversation_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sum the sizes and incrementally hash the text of multi-part conversations. Yield single-part ones unchanged."""
    for (conv_id, is_single_part), parts in groupby(
        iter_row_dicts(batches), itemgetter("conv_id", "is_whole")
    ):
        if is_single_part:
            yield from parts
            continue
        sizes, digests = dict.fromkeys(SIZE_COLUMNS, 0), {
            name: sha256() for name in DIGEST_COLUMNS
        }
        for part in parts:
            sizes = {name: size + part[name] for name, size in sizes.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        yield {
            "conv_id": conv_id,
            **sizes,
            **{name: digest.hexdigest() for name, digest in digests.items()},
        }


def compute_conversation_digests(
    messages_df: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Round-trip messages through chat trees and compute each conversation's sizes and SHA-256 digests.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text
    selected by the loss mask. A final shuffle is only needed when there are multi-part conversations.
    """
    template = ChatTemplate()
    parts_df = decode_chat_trees(
        build_chat_trees(messages_df, template, max_turns=max_turns), template
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    is_single_part = isnull("part")
    digest_inputs = dict(zip(DIGEST_COLUMNS, [array_join(lines, ""), col("loss_text")]))
    metrics_df = parts_df.select(
        "conv_id",
        "part",
        is_single_part.alias("is_whole"),
        F.size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
        *(
            when(is_single_part, sha2(text, 256)).otherwise(text).alias(name)
            for name, text in digest_inputs.items()
        ),
    )
    if (
        messages_df.groupBy("conv_id")
        .count()
        .filter(col("count") > max_turns)
        .isEmpty()
    ):
        return metrics_df.to(StructType.fromDDL(SCHEMA))
    return map_rows(
        metrics_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _merge_conversation_parts,
        SCHEMA,
    )
