"""DataFrame helpers shared by the corpus operators."""

import gc
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.functions.text import quoted_col
from reelmill.llm.arrays import iter_slices
from reelmill.operators.joins import estimate_size_in_bytes, salted_join
from reelmill.sources.scratch import MaterializedResult

BROADCAST_ROWS = 500_000
SMALL_SCAN_BYTES = 128 << 20
PYTHON_BATCH_ROWS = 256

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def row_as_struct(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct(*map(quoted_col, rows.columns)).alias("row")


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(text).cast("string"), lit("")))


def repartition_small_scan(docs: DataFrame) -> DataFrame:
    """Repartition a small scan that has too few files to use all cores. Other inputs are not shuffled."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_in_bytes(docs) <= SMALL_SCAN_BYTES
        and 0 < len(docs.inputFiles()) < num_cores
    ):
        return docs.repartition(num_cores, "doc_id")
    return docs


def ensure_deterministic_order(docs: DataFrame) -> DataFrame:
    """Make row order stable across task retries. Scans already are; shuffled rows are sorted within partitions."""
    is_shuffled = re.search(
        r"\bExchange\b", docs._jdf.queryExecution().executedPlan().toString()
    )
    return docs.sortWithinPartitions(*docs.columns) if is_shuffled else docs


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Freeze the physical plan so each partition has the same rows and order in every action. No data is persisted.

    Spark otherwise recomputes file splits for each action, based on the cluster's current number of cores.
    """
    spark = rows.sparkSession
    jdf = ensure_deterministic_order(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def _iter_bounded_batches(
    batches: Iterator[Batch], get_texts: Callable[[Batch], pa.Array]
) -> Iterator[Batch]:
    """Split a partition's batches into slices of bounded size.

    Python workers are reused across tasks and are not covered by the JVM memory limit, so models and caches from
    earlier tasks are garbage-collected first, and unused memory is released to the OS after each slice.
    """
    gc.collect()
    for batch in batches:
        for batch_slice in iter_slices(get_texts(batch)):
            yield batch[batch_slice]
            pa.default_memory_pool().release_unused()


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply a vectorised function to a text column in bounded slices. Each task gets its own copy of the function."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_bounded_batches(batches, lambda batch: batch):
            yield function(texts.cast(pa.string()))

    return arrow_udf(apply_to_slices, return_type)(text_or_empty(text))


def iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of each batch's ``text`` column."""
    return _iter_bounded_batches(batches, lambda batch: batch["text"])


def iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting at most ``PYTHON_BATCH_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), PYTHON_BATCH_ROWS):
            yield from batch.slice(start, PYTHON_BATCH_ROWS).to_pylist()


def map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    ddl: str,
) -> DataFrame:
    """Apply a function that takes a partition's record batches and yields output rows as dicts."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = function(batches)
        while chunk := list(islice(records, PYTHON_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return rows.mapInArrow(map_partition, ddl)


def join_materialized(
    rows: DataFrame,
    right: MaterializedResult,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join to a narrow materialized result, using a broadcast join if it is small and a shuffle join otherwise.

    Pass ``salt_by`` to salt the shuffle join when ``rows`` has skewed keys.
    """
    if right.count <= BROADCAST_ROWS:
        return rows.join(broadcast(right.rows), list(keys), how)
    return (
        salted_join(rows, right.rows, keys, salt_by, how)
        if salt_by
        else rows.join(right.rows, list(keys), how)
    )


def hash_sample(
    rows: DataFrame, keys: Sequence[str], size: int, total: int
) -> DataFrame:
    """Deterministically sample at most ``size`` of ``total`` rows. Pre-filtering keeps the final top-N merge small."""
    key_hash = xxhash64(*keys)
    return (
        rows.filter(pmod(key_hash, lit(max(total, 1))) < 2 * size)
        .orderBy(key_hash, *keys)
        .limit(size)
    )
