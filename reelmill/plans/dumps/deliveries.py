"""Parse and validate delimited title files, each with its own header, and gzip-compressed dumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    when,
)

from reelmill.functions.tabular import split_fields, split_records, unquote
from reelmill.functions.text import nullify_markers
from reelmill.operators.columns import with_column_computed_once
from reelmill.sources.delimited import read_delimited, write_delimited
from reelmill.sources.scratch import materialize, create_scratch_dir

# The header of the publisher's dump, and the subset of its columns required in every title file.
DUMP_HEADER = (
    "titleId",
    "ordering",
    "title",
    "region",
    "language",
    "types",
    "attributes",
    "isOriginalTitle",
)
REQUIRED_COLUMNS = ("titleId", "title", "isOriginalTitle")


def _with_header(title_files_df: DataFrame) -> DataFrame:
    """Add each file's column names as ``header`` and its data rows as ``records``."""
    quoted = col("quoted")
    lines_df = with_column_computed_once(
        title_files_df, "lines", split_records(col("content"), quoted)
    )
    header = transform(
        split_fields(get("lines", 0), quoted), lambda name: unquote(name, quoted)
    )
    return with_column_computed_once(lines_df, "header", header).withColumn(
        "records", F.slice("lines", 2, size("lines"))
    )


def _has_required_columns() -> Column:
    return size(array_except(array(*map(lit, REQUIRED_COLUMNS)), "header")) == 0


def _record_error(fields: Column) -> Column:
    return when(fields.isNull(), "unclosed_quote").when(
        size(fields) != size("header"), "field_count"
    )


def parse_records(title_files_df: DataFrame) -> DataFrame:
    """Parse the files that have the required columns into one row per record.

    A valid record has the three required fields and a null ``fault``. A malformed one keeps its raw ``record`` text.
    """
    quoted = col("quoted")
    valid_files_df = _with_header(title_files_df).filter(_has_required_columns())
    records_df = valid_files_df.select(
        "file_id", "quoted", "header", posexplode("records").alias("index", "record")
    )
    fields_df = with_column_computed_once(
        records_df, "fields", split_fields(col("record"), quoted)
    )
    error = _record_error(col("fields"))
    parsed_df = fields_df.select(
        "file_id",
        "quoted",
        (col("index") + 1).alias("record_no"),
        error.alias("fault"),
        when(error.isNotNull(), col("record")).alias("record"),
        *(
            get("fields", array_position("header", name) - 1).alias(name.lower())
            for name in REQUIRED_COLUMNS
        ),
    )
    column_names = [name.lower() for name in REQUIRED_COLUMNS]
    unquoted_df = parsed_df.withColumns(
        {name: unquote(col(name), quoted) for name in column_names}
    )
    return unquoted_df.withColumns(
        {name: nullify_markers(name) for name in column_names}
    ).drop("quoted")


def validate_files(title_files_df: DataFrame) -> DataFrame:
    """Return each file's record count, malformed record count, and the first ``verdict`` that applies."""
    malformed_records = F.filter(
        "records",
        lambda record: ~size(split_fields(record, col("quoted"))).eqNullSafe(
            size("header")
        ),
    )
    # Detect duplicates by content hash so that file contents are read once and never shuffled.
    summaries_df = materialize(
        _with_header(title_files_df).select(
            "file_id",
            "quoted",
            sha2("content", 256).alias("digest"),
            _has_required_columns().alias("has_columns"),
            size("records").cast("bigint").alias("n_records"),
            size(malformed_records).cast("bigint").alias("n_malformed"),
        )
    )
    first_files_df = summaries_df.groupBy("digest", "quoted").agg(
        F.min("file_id").alias("file_id")
    )
    verdict = (
        when(col("n_records") == 0, "empty")
        .when(~col("has_columns"), "bad_header")
        .when(col("is_first").isNull(), "duplicate")
        .when(col("n_malformed") > 0, "malformed")
        .otherwise("ok")
    )
    flagged_df = summaries_df.join(
        first_files_df.select("file_id", lit(True).alias("is_first")), "file_id", "left"
    )
    return flagged_df.select(
        "file_id", "n_records", "n_malformed", verdict.alias("verdict")
    )


def round_trip_gzip_files(dumps_df: DataFrame) -> DataFrame:
    """Write dump rows as gzipped TSV files, the format dumps are delivered in, and read them back.

    Every line includes its date and row number, so neither the number of files nor their order matters.
    """
    spark = dumps_df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    write_delimited(dumps_df, scratch_dir.path)
    raw_df = read_delimited(spark, scratch_dir.path, dumps_df.columns, line_end="\n")
    return raw_df.select(
        *(col(field.name).cast(field.dataType) for field in dumps_df.schema)
    )


def parse_chunks(chunks_df: DataFrame, quoted: bool) -> DataFrame:
    """Parse decompressed download chunks with ``parse_records``, adding a ``row_no`` that sorts in file order."""
    chunk_key = struct("dump_date", "file_id", "piece").alias("file_id")
    records_df = parse_records(
        chunks_df.select(chunk_key, lit(quoted).alias("quoted"), "content")
    )
    row_no = struct("file_id.file_id", "file_id.piece", "record_no").alias("row_no")
    return records_df.select(
        "file_id.dump_date",
        row_no,
        "fault",
        "record",
        *map(str.lower, REQUIRED_COLUMNS),
    )


def get_rejected_files(chunks_df: DataFrame, quoted: bool) -> DataFrame:
    """Return the decompressed downloads that yield no records, with the file or header error as ``fault``."""
    first_chunks_df = _with_header(
        chunks_df.filter(col("piece") == 0).withColumn("quoted", lit(quoted))
    )
    error = coalesce(
        "fault", when(~_has_required_columns().eqNullSafe(True), "bad_header")
    )
    return first_chunks_df.select("dump_date", "file_id", error.alias("fault")).dropna(
        subset="fault"
    )
