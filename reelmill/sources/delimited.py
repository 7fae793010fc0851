"""Read and write TSV files with a header row, plain or gzip-compressed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    # Defaults to U+0000, which makes the reader drop that character inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Gzip is not splittable, so a single task has to read each file in full.
ROWS_PER_FILE = 2_000_000


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    quoted: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read every field as a string, failing if a file's header does not match ``columns``.

    With ``quoted``, double-quoted fields may contain tabs, line breaks and doubled quotes; otherwise
    quotes are literal. Line endings are auto-detected unless ``line_end`` is given. Empty fields are null.
    """
    schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema,
        quote='"' if quoted else "",
        multiLine=quoted,
        lineSep=line_end,
        enforceSchema=False,
    )


def write_delimited(df: DataFrame, path: str) -> None:
    """Append gzipped TSV files to ``path``, quoting fields as needed and using LF line endings."""
    writer = df.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, extension="tsv"
    )
    writer.csv(path, mode="append", compression="gzip", lineSep="\n")


def file_order() -> Column:
    """Return a sort key that orders rows by file path, then line. Must be selected directly after the scan."""
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
