"""Jobs that parse, validate, clean and compare title dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.plans.dumps import cleaning, deliveries, history, profiling
from reelmill.sources.inputs import read_input, read_inputs
from reelmill.sources.scratch import materialize
from reelmill.sources.workspace import Workspace


def scan_title_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered title files, locating the ID, title and flag columns from each file's header.

    Valid records are written to ``title_file_rows``, which is returned. Records with the wrong field count
    or an unclosed quote go to ``title_file_quarantine``, so a malformed line does not affect other records.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    records = materialize(deliveries.parse_records(workspace.read("title_files")))
    is_valid = col("fault").isNull()
    workspace.publish(
        "title_file_quarantine",
        records.filter(~is_valid).select("file_id", "record_no", "fault", "record"),
    )
    return workspace.publish(
        "title_file_rows",
        records.filter(is_valid).select(
            "file_id", "titleid", "title", "isoriginaltitle"
        ),
    )


def validate_title_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered title file before loading it.

    Each file gets the first matching status: empty, bad_header, duplicate (of an earlier file), malformed, ok.
    """
    return deliveries.validate_files(read_input(spark, data_dir, "title_files"))


def land_typed_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    null_marks: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Write all dump rows with typed columns and normalised nulls, so downstream jobs need not parse text.

    The ``typed_titles`` table is partitioned by dump date; reloading a date overwrites only that partition.
    ``null_marks`` maps each column to the strings to treat as null.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.table("typed_titles")
    table.replace_partitions(
        cleaning.cast_dump_rows(workspace.read("title_akas"), null_marks), "dump_date"
    )
    return table.read()


def clean_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each dump to one row per valid ID, keeping the first title flagged as original."""
    return cleaning.deduplicate_ids_per_dump(read_input(spark, data_dir, "title_akas"))


def movies_only_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned IDs classified as movies, to avoid lookups for series and episodes."""
    dumps, kinds = read_inputs(spark, data_dir, "title_akas", "title_kinds")
    ids = cleaning.get_first_occurrences(cleaning.get_original_titles(dumps))
    return cleaning.filter_by_kind(ids, kinds, "movie").select("title_id", "title")


def quarantine_title_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dump rows rejected as invalid during cleaning to ``title_row_quarantine`` for auditing.

    The reason is missing_id, bad_id, bad_flag, or repeat_original for an ID's duplicate original in a dump.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish(
        "title_row_quarantine", cleaning.get_rejected_rows(workspace.read("title_akas"))
    )


def head_title_rows(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Preview the first rows of each dump at three stages (raw, original, clean) for manual inspection."""
    return cleaning.get_first_rows_by_stage(
        read_input(spark, data_dir, "title_akas"), size
    )


def dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs added, removed or retitled in each dump relative to the previous dump."""
    return history.diff_consecutive_dumps(read_input(spark, data_dir, "title_akas"))


def title_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``title_history``, an SCD Type 2 table of each ID's original titles.

    Incremental runs merge only dumps newer than the table's latest date, so dumps must arrive in date order.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    dumps = workspace.read("title_akas")
    table = workspace.table("title_history")
    table.replace(
        history.extend_periods(table.read(), dumps)
        if table.exists()
        else history.build_title_periods(dumps)
    )
    return table.read()


def profile_dump_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dump column's maximum length and its counts of nulls, null markers and null-like values."""
    return profiling.profile_columns(read_input(spark, data_dir, "title_akas"))


def title_alias_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ID's aliases and regions, flagging IDs that cleaning drops for having no original title."""
    return profiling.profile_aliases(read_input(spark, data_dir, "title_akas"))


def approx_dump_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IDs and titles per dump, plus cumulative distinct IDs, as a single-scan delivery check."""
    return profiling.estimate_cardinality(read_input(spark, data_dir, "title_akas"))


def approx_frequent_titles(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Find generic titles in at least a ``min_support`` fraction of dump rows, which would skew a join on title."""
    return profiling.find_frequent_titles(
        read_input(spark, data_dir, "title_akas"), min_support
    )
