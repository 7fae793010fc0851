"""Run streaming queries over all available input and merge their micro-batches into partitioned tables."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    lit,
    pmod,
    to_date,
)

from reelmill.sources.inputs import empty_dataframe
from reelmill.sources.scratch import materialize_with_metrics
from reelmill.sources.table import Table
from reelmill.sources.workspace import Workspace

PARTITION_COLUMN = "part"
NUM_BUCKETS = 16


@dataclass(frozen=True)
class Batch:
    """A micro-batch: its ID, its rows and the partitions it affects (``part`` values, either dates or hash buckets)."""

    number: int
    rows: DataFrame
    parts: Sequence[str]


def add_date_partition(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, to_date(time_col))


def previous_day(part: str) -> str:
    return str(date.fromisoformat(part) - timedelta(days=1))


def bucket_partition(table: Table, key: str, num_buckets: int) -> Column:
    """Return a key's hash bucket as ``part``, e.g. ``3-of-16``. A non-empty table keeps its existing bucket count."""
    num_buckets = next(
        (int(part.rpartition("-")[2]) for part in table.partitions()), num_buckets
    )
    return concat(pmod(F.hash(key), lit(num_buckets)), lit(f"-of-{num_buckets}")).alias(
        PARTITION_COLUMN
    )


def read_stream_table(table: Table, schema: str) -> DataFrame:
    """Read a stream's output table without the ``part`` column, or return an empty DataFrame if it does not exist yet."""
    return (
        table.read().drop(PARTITION_COLUMN)
        if table.exists()
        else empty_dataframe(table.spark, schema)
    )


def merge_batch(
    table: Table, batch: Batch, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite the batch's partitions with ``merge_fn`` applied to their existing and new rows. Skip a replayed batch."""
    if batch.parts and table.version().batch != batch.number:
        df = batch.rows
        if table.exists():
            df = table.read(batch.parts).unionByName(df, allowMissingColumns=True)
        table.replace_partitions(
            merge_fn(df).hint("rebalance", PARTITION_COLUMN),
            PARTITION_COLUMN,
            batch.parts,
            batch.number,
        )


def process_available_batches(
    workspace: Workspace,
    job_name: str,
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[Batch], None],
) -> None:
    """Transform and write each unprocessed micro-batch, then stop. ``transform_batch`` must add a ``part`` column.

    Progress is checkpointed under ``checkpoints/<job_name>``; after a crash the last batch may be replayed.
    Each batch is materialized once, so ``write_batch`` can reuse it without recomputation. It is read back in the
    caller's session, because the streaming session disables adaptive query execution (AQE).
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        materialized = materialize_with_metrics(
            transform_batch(df),
            parts=array_join(collect_set(col(PARTITION_COLUMN).cast("string")), " "),
        )
        transformed_df = workspace.spark.read.schema(materialized.rows.schema).parquet(
            materialized.folder.path
        )
        write_batch(
            Batch(batch_id, transformed_df, materialized.figures["parts"].split())
        )
        materialized.folder.remove()

    writer = stream.writeStream.trigger(availableNow=True).foreachBatch(process_batch)
    writer.start(
        checkpointLocation=posixpath.join(workspace.out_dir, "checkpoints", job_name)
    ).awaitTermination()


def process_deduplicated_batches(
    workspace: Workspace,
    job_name: str,
    stream: DataFrame,
    time_col: str,
    write_batch: Callable[[Batch], None],
) -> None:
    """Like ``process_available_batches``, but partition by date and deduplicate across batches with no lateness limit.

    Processed rows are tracked in ``seen/<job_name>``. That table is updated last, so a replay finds the same new rows.
    """
    seen_table = workspace.table(f"seen/{job_name}")

    def write_new_rows(batch: Batch) -> None:
        if batch.parts:
            write_batch(
                replace(batch, rows=batch.rows.subtract(seen_table.read(batch.parts)))
                if seen_table.exists()
                else batch
            )
            merge_batch(seen_table, batch, DataFrame.distinct)

    process_available_batches(
        workspace,
        job_name,
        stream,
        lambda df: add_date_partition(df.distinct(), time_col),
        write_new_rows,
    )
