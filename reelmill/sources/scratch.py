"""Materialize intermediate results as Parquet in the shared directory set by ``spark.checkpoint.dir``.

A materialized result survives executor loss, truncates the lineage, and gives the optimizer accurate size
statistics, so Spark broadcasts it only when it really is small.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmill.sources.files import OwnedDirectory


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors: the checkpoint directory if set, otherwise the warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_dir(spark: SparkSession) -> OwnedDirectory:
    """Create a subdirectory of the shared directory that is removed when the application exits."""
    scratch_dir = OwnedDirectory(spark, get_shared_dir(spark), "reelmill")
    scratch_dir.remove_at_exit()
    return scratch_dir


class RowCounter:
    """Count the rows at a point in a query plan using an observation, avoiding a separate action."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("count"))

    def count(self) -> int:
        """Return the count after the action completes. Runs a separate job only if the observation was optimized away."""
        return (
            self._observation.get["count"]
            if self._observation._jo.getRow().length()
            else self.rows.count()
        )


def write_with_metrics(
    rows: DataFrame,
    folder: OwnedDirectory,
    partition_by: str | None = None,
    **metrics: Column
) -> dict[str, Any]:
    """Write rows as Parquet and return their ``count`` and the given metrics, computed in the same pass."""
    observation = Observation()
    metric_cols = [
        expr.alias(name) for name, expr in {"count": F.count("*"), **metrics}.items()
    ]
    rows.observe(observation, *metric_cols).write.parquet(
        folder.path, "append", partition_by
    )
    return observation.get


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame backed by a scratch directory, with the metrics collected during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: OwnedDirectory


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Eagerly materialize a DataFrame, collecting its row count and the given metrics."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    observed = write_with_metrics(rows, scratch_dir, **metrics)
    return MaterializedResult(
        spark.read.schema(rows.schema).parquet(scratch_dir.path),
        observed.pop("count"),
        observed,
        scratch_dir,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame and read it back, so that downstream steps do not recompute it."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir.path, "append")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)
