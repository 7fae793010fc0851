"""Track changes to IDs and their titles across dumps.

After cleaning, each ID has at most one row per dump, so window partitions hold at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from reelmill.operators.joins import union_by_name
from reelmill.plans.dumps.cleaning import deduplicate_ids_per_dump


def _build_snapshots(dumps: DataFrame) -> DataFrame:
    """Return each dump's IDs and titles with the previous and next dump dates."""
    dates = (
        dumps.select("dump_date")
        .distinct()
        .agg(sort_array(collect_list("dump_date")).alias("dates"))
    )
    calendar = dates.select(
        "dates", posexplode("dates").alias("index", "dump_date")
    ).select(
        "dump_date",
        get("dates", col("index") - 1).alias("previous_dump"),
        get("dates", col("index") + 1).alias("next_dump"),
    )
    # Safe to broadcast: the calendar has at most one row per day, regardless of dump size.
    return (
        deduplicate_ids_per_dump(dumps)
        .drop("n_originals")
        .join(broadcast(calendar), "dump_date", "left")
    )


def diff_consecutive_dumps(dumps: DataFrame) -> DataFrame:
    """Return the IDs added, removed or retitled in each dump relative to the previous dump."""
    id_window = Window.partitionBy("title_id").orderBy("dump_date")
    snapshots = _build_snapshots(dumps).withColumns(
        {
            "seen_before": lag("dump_date").over(id_window),
            "title_before": lag("title").over(id_window),
            "seen_next": lead("dump_date").over(id_window),
        }
    )
    title = col("title")
    previous_title = col("title_before")
    null_title = lit(None).cast("string")

    def build_change(
        change_type: str, date_col: str, old_title: Column, new_title: Column
    ) -> Column:
        return struct(
            col(date_col).alias("dump_date"),
            col("title_id"),
            lit(change_type).alias("change"),
            old_title.alias("old_title"),
            new_title.alias("new_title"),
        )

    is_added = ~col("seen_before").eqNullSafe(col("previous_dump"))
    is_retitled = col("seen_before").isNotNull() & ~title.eqNullSafe(previous_title)
    is_removed_next = ~col("seen_next").eqNullSafe(col("next_dump"))
    upsert_event = when(
        is_added, build_change("added", "dump_date", null_title, title)
    ).when(is_retitled, build_change("retitled", "dump_date", previous_title, title))
    delete_event = when(
        is_removed_next, build_change("removed", "next_dump", title, null_title)
    )
    return snapshots.select(inline(array(upsert_event, delete_event))).dropna(
        subset="change"
    )


def _collapse_into_periods(snapshots: DataFrame) -> DataFrame:
    id_window = Window.partitionBy("title_id").orderBy("dump_date")
    is_consecutive = lag("next_dump").over(id_window) == col("dump_date")
    is_same_period = is_consecutive & lag("title").over(id_window).eqNullSafe(
        col("title")
    )
    return (
        snapshots.withColumn(
            "starts", when(is_same_period, None).otherwise(col("dump_date"))
        )
        .withColumn("valid_from", F.max("starts").over(id_window))
        .groupBy("title_id", "valid_from", "title")
        .agg(max_by("next_dump", "dump_date").alias("valid_to"))
        .select("title_id", "valid_from", "valid_to", "title")
    )


def build_title_periods(dumps: DataFrame) -> DataFrame:
    """Build the SCD Type 2 title history per ID; ``valid_to`` is the first dump date without that title."""
    return _collapse_into_periods(_build_snapshots(dumps))


def extend_periods(history: DataFrame, dumps: DataFrame) -> DataFrame:
    """Incrementally update ``history`` with the dumps newer than its latest date.

    Each open period is treated as a single snapshot row immediately preceding the first new dump.
    """
    high_watermark = history.agg(F.max(greatest("valid_from", "valid_to"))).scalar()
    new_dumps = dumps.filter(coalesce(col("dump_date") > high_watermark, lit(True)))
    open_periods = history.filter(col("valid_to").isNull()).select(
        "title_id",
        "title",
        col("valid_from").alias("dump_date"),
        new_dumps.agg(F.min("dump_date")).scalar().alias("next_dump"),
    )
    return union_by_name(
        history.dropna(subset="valid_to"),
        _collapse_into_periods(
            union_by_name(open_periods, _build_snapshots(new_dumps))
        ),
    )
