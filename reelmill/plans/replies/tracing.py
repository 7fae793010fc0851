"""Track a film's rating changes and id redirects across successive replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, struct

from reelmill.operators.graphs import resolve_pointer_chains
from reelmill.operators.ordering import with_global_row_number, with_previous_value
from reelmill.operators.picking import last_per_key
from reelmill.plans.replies.reading import (
    REPLY_ORDER,
    get_field,
    parse_replies,
    extract_rating_observations,
)
from reelmill.sources.scratch import materialize

REPLIES_PER_BUCKET = 10_000


def find_rating_changes(replies: DataFrame) -> DataFrame:
    """Return replies whose rating differs from the movie's previous rated reply.

    Buckets are derived from a range sort, so a hot key is split even when its replies share a timestamp.
    """
    lagged = with_previous_value(
        with_global_row_number(
            extract_rating_observations(replies).distinct(), ["title_id", *REPLY_ORDER]
        ),
        keys=["title_id"],
        bucket=floor(col("position") / REPLIES_PER_BUCKET),
        order=REPLY_ORDER,
        value=struct("fetched_at", "rating"),
    )
    return lagged.filter(col("rating") != col("previous.rating")).select(
        "response_id",
        "title_id",
        "fetched_at",
        col("previous.fetched_at").alias("previous_at"),
        col("previous.rating").alias("old_rating"),
        col("rating").alias("new_rating"),
    )


def resolve_redirect_targets(replies: DataFrame) -> DataFrame:
    """Return the final redirect target for each id whose latest record points to a different id."""
    id_mappings = parse_replies(replies).select(
        "title_id", *REPLY_ORDER, get_field("TITLEID").alias("next_id")
    )
    latest = last_per_key(
        id_mappings.dropna(subset="next_id"), ["title_id"], REPLY_ORDER
    )
    redirects = materialize(
        latest.filter("title_id != next_id").select("title_id", "next_id")
    )
    final_targets = resolve_pointer_chains(redirects, "title_id", "next_id").toDF(
        "title_id", "final_id", "hops"
    )
    return redirects.join(final_targets, "title_id").select(
        "title_id",
        "next_id",
        "final_id",
        col("hops").cast("int"),
        col("final_id").isNull().alias("is_loop"),
    )
