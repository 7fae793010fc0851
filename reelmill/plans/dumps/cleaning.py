"""Clean and deduplicate raw dump rows into one original title per valid id."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, min_by, pmod, when

from reelmill.functions.ids import parse_flag, is_title_id
from reelmill.functions.text import NULL_MARKERS, is_full_match, nullify_markers
from reelmill.operators.columns import replace_null_markers
from reelmill.operators.joins import skew_join, union_by_name
from reelmill.operators.picking import first_per_key, top_n_per_key
from reelmill.sources.scratch import materialize

# "NA" is a valid region and "None" is a valid title, so by default only the publisher's own markers count as null.
DEFAULT_NULL_MARKERS = dict.fromkeys(
    ("title_id", "title", "region_code", "lang_code", "types", "attributes"),
    NULL_MARKERS,
)

ID_HASH_BUCKETS = 256


def is_original() -> Column:
    """Return whether a dump row is flagged as the original title."""
    # The simple comparison is pushed down to the Parquet reader and filters out most rows.
    return (col("isoriginaltitle") != "0") & parse_flag("isoriginaltitle")


def get_original_titles(dumps_df: DataFrame) -> DataFrame:
    """Return dump_date, row_no, title_id and title for the original-title rows that have a valid id."""
    return dumps_df.filter(is_original() & is_title_id("titleid")).select(
        "dump_date",
        "row_no",
        col("titleid").alias("title_id"),
        nullify_markers("title").alias("title"),
    )


def deduplicate_ids_per_dump(dumps_df: DataFrame) -> DataFrame:
    """Return one row per dump and id, with its first original title and the number of rows flagged as original."""
    return (
        get_original_titles(dumps_df)
        .groupBy("dump_date", "title_id")
        .agg(min_by("title", "row_no").alias("title"), count("*").alias("n_originals"))
    )


def get_first_occurrences(originals_df: DataFrame) -> DataFrame:
    """Return the earliest title per id in the output of ``get_original_titles``, with its date as ``first_dump``."""
    earliest_df = first_per_key(originals_df, ["title_id"], ["dump_date", "row_no"])
    return earliest_df.select("title_id", "title", col("dump_date").alias("first_dump"))


def filter_by_kind(ids_df: DataFrame, kinds_df: DataFrame, kind: str) -> DataFrame:
    """Return the ids whose kind in the publisher's type list exactly matches ``kind``."""
    return ids_df.join(kinds_df.filter(col("kind") == kind), "title_id", "left_semi")


def cast_dump_rows(
    dumps_df: DataFrame, null_markers: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Cast dump columns and replace null markers with nulls. ``null_markers`` overrides the defaults per column."""
    typed_df = dumps_df.select(
        "row_no",
        "dump_date",
        col("titleid").alias("title_id"),
        when(
            is_full_match("ordering", "[0-9]{1,9}"), col("ordering").try_cast("int")
        ).alias("ordering"),
        "title",
        "region_code",
        "lang_code",
        "types",
        "attributes",
        parse_flag("isoriginaltitle").alias("is_original"),
    )
    return replace_null_markers(
        typed_df, {**DEFAULT_NULL_MARKERS, **(null_markers or {})}
    )


def get_rejected_rows(dumps_df: DataFrame) -> DataFrame:
    """Return the rows that cleaning rejects as invalid or duplicate, each with the first ``reason`` that applies."""
    raw_df = dumps_df.select("row_no", "dump_date", "titleid", "isoriginaltitle")
    reason = (
        when(nullify_markers("titleid").isNull(), "missing_id")
        .when(~is_title_id("titleid"), "bad_id")
        .when(parse_flag("isoriginaltitle").isNull(), "bad_flag")
    )
    originals_df = raw_df.filter(is_original() & is_title_id("titleid"))
    duplicate_keys_df = (
        originals_df.groupBy("titleid", "dump_date")
        .agg(F.min("row_no").alias("first_row"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    duplicates_df = skew_join(
        originals_df, duplicate_keys_df, ["titleid", "dump_date"]
    ).filter("row_no > first_row")
    return union_by_name(
        raw_df.withColumn("reason", reason).dropna(subset="reason"),
        duplicates_df.select(*raw_df.columns, lit("repeat_original").alias("reason")),
    )


def _prefilter_head_rows(dumps_df: DataFrame, n_rows: int) -> DataFrame:
    """Return a prefix of each dump guaranteed to contain its first ``n_rows`` clean rows, without sorting the dump.

    Ids are hashed into a few buckets. The first original rows of different buckets have different ids, so
    ``n_rows`` of them are enough. A dump that fills fewer buckets is returned in full.
    """
    bucket = pmod(F.hash("title_id"), ID_HASH_BUCKETS + n_rows)
    first_rows_df = (
        get_original_titles(dumps_df)
        .groupBy("dump_date", bucket)
        .agg(F.min("row_no").alias("last_row"))
    )
    cutoffs_df = top_n_per_key(
        first_rows_df, ["dump_date"], ["last_row"], n_rows
    ).filter(col("position") == n_rows)
    # Safe to broadcast: there is at most one cutoff per day, regardless of dump size.
    joined_df = dumps_df.join(
        broadcast(cutoffs_df.select("dump_date", "last_row")), "dump_date", "left"
    )
    return materialize(
        joined_df.filter("last_row is null or row_no <= last_row").drop("last_row")
    )


def get_first_rows_by_stage(dumps_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows of each dump as delivered, after the flag filter, and after all cleaning."""
    raw_df = _prefilter_head_rows(
        dumps_df.select("dump_date", "row_no", "titleid", "title", "isoriginaltitle"),
        n_rows,
    )
    originals_df = raw_df.filter(is_original())
    stages = {
        "raw": raw_df,
        "original": originals_df,
        "clean": first_per_key(
            originals_df.filter(is_title_id("titleid")),
            ["dump_date", "titleid"],
            ["row_no"],
        ),
    }
    tagged_df = union_by_name(
        *(df.withColumn("stage", lit(stage)) for stage, df in stages.items())
    )
    first_rows_df = top_n_per_key(tagged_df, ["dump_date", "stage"], ["row_no"], n_rows)
    return first_rows_df.select("dump_date", "stage", "row_no", "titleid", "title")
