"""Connected components and pointer chain resolution in a logarithmic number of passes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from reelmill.operators.joins import skew_join
from reelmill.sources.scratch import materialize_with_metrics

MAX_EDGES_IN_MEMORY = 1_000_000
JUMPS_PER_PASS = 3


def _build_local_stars(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find in memory and return edges linking each node directly to the smallest node in its component."""
    nodes = pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
    high, low = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("high", "low")
    )
    root = np.arange(len(nodes))
    while (root[high] != root[low]).any():
        np.minimum.at(
            root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low])
        )
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, buffering about ``max_edges`` in memory at a time."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= max_edges:
            yield _build_local_stars(pa.Table.from_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _build_local_stars(pa.Table.from_batches(buffer))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours_df = edges_df.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined_df = skew_join(
        edges_df, min_neighbours_df.withColumnRenamed("node", "low"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect every node and all its smaller neighbours to the smallest of them."""
    joined_df = skew_join(
        edges_df, edges_df.groupBy("high").agg(F.min("low").alias("smallest")), ["high"]
    )
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(
    edges_df: DataFrame,
    source_col: str,
    target_col: str,
    locality: str,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return every ``node`` linked to another, with the smallest node of its component as ``component``.

    Edges with the same ``locality`` value are co-located, as far as they fit in a partition, and each task
    contracts its edges locally. The partial components are then merged by alternating large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    endpoints = [
        greatest(source_col, target_col).alias("high"),
        least(source_col, target_col).alias("low"),
    ]
    colocated_df = (
        edges_df.filter(col(source_col) != col(target_col))
        .hint("rebalance", locality)
        .select(*endpoints)
    )
    current = materialize_with_metrics(
        colocated_df.mapInArrow(
            lambda batches: _contract_partition_edges(batches, edges_in_memory),
            colocated_df.schema,
        )
    )
    while not _is_star_forest(current.rows):
        previous = current
        current = materialize_with_metrics(_small_star(_large_star(current.rows)))
        previous.folder.remove()
    leaves_df = current.rows.toDF("node", "component")
    return leaves_df.unionByName(
        leaves_df.select(col("component").alias("node"), "component").distinct()
    )


def _jump_pointers(paths_df: DataFrame, known_paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path that starts at its current endpoint."""
    next_paths_df = known_paths_df.toDF("reached", "further", "more_hops", "then_ends")
    return skew_join(paths_df, next_paths_df, ["reached"], "left").select(
        "node",
        coalesce("further", "reached").alias("reached"),
        (col("hops") + coalesce("more_hops", lit(0))).alias("hops"),
        coalesce("then_ends", lit(True)).alias("ends"),
    )


def resolve_pointer_chains(
    pointers_df: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return each ``node`` that has a pointer, with the ``last`` node of its chain and the number of ``hops`` to it.

    A node must have at most one pointer. ``last`` and ``hops`` are null if the chain enters a cycle. Each pass of
    pointer jumping multiplies the distance covered and processes only unresolved chains. While any acyclic
    chain is unresolved, a pass resolves at least one, so a pass that resolves none means only cycles remain.
    """
    initial_hops = lit(1).cast("bigint")
    unresolved_df = pointers_df.select(
        source_col, target_col, initial_hops, lit(False)
    ).toDF("node", "reached", "hops", "ends")
    resolved_df = unresolved_df.limit(0)
    while True:
        known_paths_df = resolved_df.union(unresolved_df)
        paths_df = unresolved_df
        for _ in range(JUMPS_PER_PASS):
            paths_df = _jump_pointers(paths_df, known_paths_df)
        pass_result = materialize_with_metrics(paths_df, ended=count_if("ends"))
        resolved_df = resolved_df.union(pass_result.rows.filter("ends"))
        unresolved_df = pass_result.rows.filter(~col("ends"))
        if pass_result.figures["ended"] in (0, pass_result.count):
            break
    is_resolved = col("ends")
    return resolved_df.union(unresolved_df).select(
        "node",
        when(is_resolved, col("reached")).alias("last"),
        when(is_resolved, col("hops")).alias("hops"),
    )
