"""Track programmes over time from the log of scraped titles. A scrape is keyed by cinema and timestamp."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    floor,
    getbit,
    lit,
    size,
    sort_array,
    unix_date,
    when,
)

from reelmill.functions.masks import MASK_BITS, bit_positions, bit_mask_agg
from reelmill.functions.text import is_not_blank
from reelmill.functions.times import time_bucket, week_start
from reelmill.operators.columns import with_title_key
from reelmill.operators.joins import skew_join
from reelmill.operators.ordering import with_row_number_per_key, with_previous_value
from reelmill.sources.scratch import materialize

SCRAPE_KEY = ("cinema_id", "scraped_at")
SCRAPES_PER_BUCKET = 10_000


def get_current_listings(showing_log: DataFrame) -> DataFrame:
    """Return the distinct title keys in each cinema's latest scrape, or no rows if all its titles are blank."""
    latest_scrapes = materialize(
        showing_log.groupBy("cinema_id").agg(F.max("scraped_at").alias("scraped_at"))
    )
    return (
        with_title_key(skew_join(showing_log, latest_scrapes, SCRAPE_KEY, "left_semi"))
        .select("cinema_id", "title_key")
        .distinct()
    )


def summarise_listed_keys(showing_log: DataFrame) -> DataFrame:
    """Return the distinct cinema count and latest listing time for every title key in the log."""
    return (
        with_title_key(showing_log)
        .groupBy("title_key")
        .agg(
            countDistinct("cinema_id").alias("n_cinemas"),
            F.max("scraped_at").alias("last_listed_at"),
        )
    )


def _number_scrapes(showing_log: DataFrame) -> DataFrame:
    """Return the non-empty scrapes with their per-cinema row number (``position``) and total (``positions``)."""
    scrapes = showing_log.filter(is_not_blank("title")).select(*SCRAPE_KEY).distinct()
    hour_bucket = time_bucket("scraped_at", timedelta(hours=1))
    return materialize(
        with_row_number_per_key(scrapes, ["cinema_id"], hour_bucket, ["scraped_at"])
    )


def _with_scrape_time(
    df: DataFrame, scrapes: DataFrame, position: Column, output_col: str
) -> DataFrame:
    """Add the timestamp of the cinema's scrape at ``position``, dropping rows with no matching scrape."""
    scrape_times = scrapes.select(
        "cinema_id", "position", col("scraped_at").alias(output_col)
    )
    return skew_join(
        df.withColumn("position", position), scrape_times, ["cinema_id", "position"]
    ).drop("position")


def _build_scrape_transitions(showing_log: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Return one row per cinema, title key and pair of consecutive scrapes where either lists the key.

    Step n is the transition to the cinema's nth scrape; ``was_listed`` and ``is_listed`` flag the key's presence
    before and after it. Listings are shuffled as bitmasks with one bit per step, so a title that plays for weeks
    takes about one row, and a full programme is never collected or sorted.
    """
    position, step = col("position"), col("step")
    masks = (
        skew_join(with_title_key(showing_log), scrapes, SCRAPE_KEY)
        .withColumn("step", explode(array(position, position + 1)))
        .groupBy(
            "cinema_id",
            "positions",
            "title_key",
            (step - step % MASK_BITS).alias("first_step"),
        )
        .agg(
            bit_mask_agg(step, step > position).alias("before"),
            bit_mask_agg(step, step == position).alias("after"),
        )
    )
    transitions = masks.withColumn("offset", explode(bit_positions())).select(
        "cinema_id",
        "positions",
        "title_key",
        (col("first_step") + col("offset")).alias("step"),
        (getbit("before", "offset") == 1).alias("was_listed"),
        (getbit("after", "offset") == 1).alias("is_listed"),
    )
    return transitions.filter("was_listed or is_listed")


def find_programme_changes(showing_log: DataFrame) -> DataFrame:
    """Return the scrapes that differ from the cinema's previous scrape, with the added and dropped titles."""

    def collect_unlisted_keys(flag_col: str) -> Column:
        return sort_array(collect_list(when(~col(flag_col), col("title_key"))))

    scrapes = _number_scrapes(showing_log)
    step = col("step")
    changes = (
        _build_scrape_transitions(showing_log, scrapes)
        .filter(step.between(2, col("positions")))
        .groupBy("cinema_id", "step")
        .agg(
            collect_unlisted_keys("was_listed").alias("added"),
            collect_unlisted_keys("is_listed").alias("dropped"),
            count_if(col("was_listed") & col("is_listed")).alias("n_kept"),
        )
        .filter(size("added") + size("dropped") > 0)
    )
    timestamped = _with_scrape_time(changes, scrapes, step, "scraped_at")
    timestamped = _with_scrape_time(timestamped, scrapes, step - 1, "previous_at")
    return timestamped.select(
        "cinema_id", "scraped_at", "previous_at", "added", "dropped", "n_kept"
    )


def find_showing_runs(showing_log: DataFrame) -> DataFrame:
    """Find the runs of consecutive scrapes in which a cinema listed a title (gaps and islands).

    A title's start and end events alternate, so each end event closes the run opened by the previous row.
    """
    scrapes = _number_scrapes(showing_log)
    step = col("step")
    start_step = col("previous")
    run_ends = with_previous_value(
        _build_scrape_transitions(showing_log, scrapes).filter(
            "was_listed != is_listed"
        ),
        keys=["cinema_id", "title_key"],
        bucket=floor(step / SCRAPES_PER_BUCKET),
        order=["step"],
        value=step,
    ).filter("was_listed")
    timestamped = _with_scrape_time(run_ends, scrapes, start_step, "first_seen")
    timestamped = _with_scrape_time(timestamped, scrapes, step - 1, "last_seen")
    return timestamped.select(
        "cinema_id",
        "title_key",
        "first_seen",
        "last_seen",
        (step - start_step).alias("n_scrapes"),
        (step > col("positions")).alias("is_current"),
    )


def compute_weekly_reach(showing_log: DataFrame) -> DataFrame:
    """Compute each title key's weekly cinema count, share of active cinemas, rank and week-over-week change."""
    # Also count each listing under a null key to get the week's active cinema total in the same pass.
    counts = materialize(
        with_title_key(showing_log)
        .withColumn("title_key", explode(array("title_key", lit(None))))
        .groupBy(week_start("scraped_at").alias("week_start"), "title_key")
        .agg(countDistinct("cinema_id").alias("n_cinemas"))
    )
    # Derive ranks from a histogram of cinema counts to avoid sorting each week's titles.
    week_window = Window.partitionBy("week_start")
    cumulative_titles = F.sum("n_titles").over(week_window.orderBy(desc("n_cinemas")))
    ranks = (
        counts.groupBy("week_start", "n_cinemas")
        .agg(count("title_key").alias("n_titles"))
        .withColumn("week_rank", cumulative_titles - col("n_titles") + 1)
        .withColumn("share", col("n_cinemas") / F.max("n_cinemas").over(week_window))
    )
    previous_week_window = (
        Window.partitionBy("title_key")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    change = col("n_cinemas") - coalesce(
        F.max("n_cinemas").over(previous_week_window), lit(0)
    )
    titles = counts.dropna(subset="title_key").withColumn("change", change)
    return skew_join(titles, ranks, ["week_start", "n_cinemas"]).select(
        "week_start", "title_key", "n_cinemas", "share", "week_rank", "change"
    )
