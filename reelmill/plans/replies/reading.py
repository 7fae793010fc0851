"""Parse replies into records. Each body is parsed once; malformed ones get a status instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, when

from reelmill.functions import film_values
from reelmill.functions.records import (
    infer_json_type,
    may_contain_word,
    get_rejection_reason,
    parse_record_fields,
    extract_type_hints,
)
from reelmill.operators.choice import RowSelection
from reelmill.operators.columns import with_column_computed_once
from reelmill.operators.picking import last_per_key, top_n_per_key

REPLY_ORDER = ("fetched_at", "response_id")
MOVIE = "movie"


def get_field(name: str) -> Column:
    """Return the string value of a parsed reply's field, looked up by its upper-case name."""
    return col("fields")[name]


def reply_status() -> Column:
    """Classify a parsed reply as unparsable, error, stored (a movie) or other_type."""
    return (
        when(col("fields").isNull(), "unparsable")
        .when(get_field("TYPE").isNull(), "error")
        .when(get_field("TYPE") == MOVIE, "stored")
        .otherwise("other_type")
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``fields``, a map of each body's upper-cased keys to string values, or null if the body is unparsable."""
    return with_column_computed_once(
        replies, "fields", parse_record_fields(col("body"))
    )


def may_be_movie() -> Column:
    """Return a cheap pre-filter on the raw body that never rejects a movie reply."""
    return may_contain_word(col("body"), MOVIE)


def get_movie_replies(replies: DataFrame) -> DataFrame:
    """Return the parsed movie replies, with the id from the body as ``record_id``."""
    parsed = parse_replies(replies.filter(may_be_movie()))
    return parsed.filter(get_field("TYPE") == MOVIE).withColumn(
        "record_id", get_field("TITLEID")
    )


def extract_rating_observations(replies: DataFrame) -> DataFrame:
    """Extract valid movie ratings, keyed by the id in the reply body. Redelivered rows are not deduplicated."""
    return (
        get_movie_replies(replies)
        .select(
            col("record_id").alias("title_id"),
            *REPLY_ORDER,
            film_values.rating(get_field("USERRATING")).alias("rating"),
        )
        .dropna(subset=["title_id", "rating"])
    )


def look_up_latest_replies(requested_ids: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each distinct requested ``title_id`` to its latest parsed reply and status (missing if there is none).

    The latest replies are selected using only ids and timestamps, and their bodies are fetched afterwards.
    """
    latest = last_per_key(
        replies.select("title_id", *REPLY_ORDER), ["title_id"], REPLY_ORDER
    )
    selected = RowSelection(
        latest.join(requested_ids, "title_id", "left_semi"), "response_id", "fetched_at"
    ).among(replies)
    joined = requested_ids.join(
        top_n_per_key(selected, ["title_id"], ["response_id"], 1).drop("position"),
        "title_id",
        "left",
    )
    status = when(col("response_id").isNull(), "missing").otherwise(reply_status())
    return parse_replies(joined).withColumn("status", status)


def outcomes(replies: DataFrame) -> DataFrame:
    """Return one row per reply with its status, record id, type and error. Only unparsable replies keep a body."""
    return (
        parse_replies(replies)
        .select(
            "response_id",
            "title_id",
            "fetched_at",
            reply_status().alias("status"),
            get_field("TITLEID").alias("record_id"),
            get_field("TYPE").alias("record_type"),
            get_field("ERROR").alias("error_text"),
            when(col("fields").isNull(), col("body")).alias("body"),
        )
        .distinct()
    )


def build_quarantine_rows(unparsable: DataFrame) -> DataFrame:
    """Build quarantine rows for inspection, with each unparsable reply's full body and rejection reason."""
    rejection_reason = get_rejection_reason(col("body")).alias("fault")
    return unparsable.select(
        "response_id", "title_id", "fetched_at", "body", rejection_reason
    )


def explode_fields(parsed: DataFrame) -> DataFrame:
    """Explode parsed records into one row per field, with its name, JSON type, and text or JSON value."""
    with_type_hints = with_column_computed_once(
        parsed.dropna(subset="fields"), "outlines", extract_type_hints(col("body"))
    )
    exploded = with_type_hints.select(
        *REPLY_ORDER, "outlines", posexplode("fields").alias("index", "field", "text")
    )
    type_hint = get("outlines", "index")
    json_type = col("json_type")
    text = col("text")
    is_nested = json_type.isin("array", "object")
    return exploded.withColumn("json_type", infer_json_type(text, type_hint)).select(
        *REPLY_ORDER,
        "field",
        "json_type",
        when(json_type == "number", type_hint)
        .when(~is_nested, text)
        .alias("text_value"),
        when(is_nested, text).alias("json_value"),
    )
