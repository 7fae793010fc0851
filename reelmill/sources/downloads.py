"""Validate downloaded gzipped TSV files and split them into chunks for parallel processing.

Spark's built-in reader cannot do this: it either fails on a corrupt file or keeps the rows before the corruption.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, substring_index

from reelmill.functions.tabular import FIELD_PATTERN, UNQUOTED_CONTENT_PATTERN
from reelmill.operators.ordering import with_global_row_number

CHUNK_CHARS = 1 << 18
CHUNK_COLUMN_TYPES = {"piece": pa.int32(), "content": pa.string(), "fault": pa.string()}


def read_downloads(spark: SparkSession, path: str, dump_date: date) -> DataFrame:
    """Read a ``.tsv.gz`` file, or a directory of them, into the ``published_dumps`` schema, numbered in path order."""
    binary_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.tsv.gz").load(path)
    )
    file_ids = with_global_row_number(binary_files.select("path"), ["path"])
    # Safe to broadcast: there is one row per file, and the planner already holds the file listing.
    return binary_files.join(broadcast(file_ids), "path").select(
        col("position").alias("file_id"),
        lit(dump_date).alias("dump_date"),
        substring_index("path", "/", -1).alias("file_name"),
        "content",
    )


def _open_gzip(content: pa.Buffer) -> io.TextIOWrapper:
    return gzip.open(pa.BufferReader(content), "rt", encoding="utf-8", newline="")


def _detect_file_error(content: pa.Buffer | None) -> str | None:
    """Decompress the whole file, discarding the output, and return an error code or None if it is valid."""
    if not content:
        return "no_content"
    try:
        with _open_gzip(content) as stream:
            while stream.read(CHUNK_CHARS):
                pass
    except UnicodeDecodeError:
        return "not_utf8"
    except EOFError:
        return "cut_off"
    except (gzip.BadGzipFile, zlib.error):
        return "bad_gzip"
    return None


def _split_into_chunks(
    stream: io.TextIOWrapper, quoted: bool, chunk_chars: int
) -> Iterator[str]:
    """Yield chunks of about ``chunk_chars`` characters, split on record boundaries and prefixed with the header."""
    field_pattern = FIELD_PATTERN if quoted else UNQUOTED_CONTENT_PATTERN
    record_pattern = rf"{field_pattern}(?:\t{field_pattern})*+\r?\n"
    header_regex = re.compile(rf"(?:\r?\n)*+{record_pattern}")
    records_regex = re.compile(f"(?:{record_pattern})*+")
    header = buffer = ""
    # Grow the read size with the buffer to avoid quadratic rescanning of a very long or unterminated record.
    while block := stream.read(max(chunk_chars, len(buffer))):
        buffer += block
        if not header and (header_match := header_regex.match(buffer)):
            header = header_match[0]
            buffer = buffer[header_match.end() :]
        if header and (end := records_regex.match(buffer).end()):
            yield header + buffer[:end]
            buffer = buffer[end:]
    yield header + buffer


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], quoted: bool, chunk_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, value in enumerate(batch["content"]):
            content = value.as_buffer() if value.is_valid else None
            error = _detect_file_error(content)
            for chunk_index, chunk in enumerate(
                [None]
                if error
                else _split_into_chunks(_open_gzip(content), quoted, chunk_chars)
            ):
                result = batch.drop_columns("content").slice(row_index, 1)
                for (name, data_type), column_value in zip(
                    CHUNK_COLUMN_TYPES.items(), (chunk_index, chunk, error)
                ):
                    result = result.append_column(
                        name, pa.array([column_value], data_type)
                    )
                yield result


def decompress_downloads(
    downloads: DataFrame, quoted: bool, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Decompress files into numbered ``content`` chunks, each with the file's header, ``dump_date`` and ``file_id``.

    A missing, truncated, corrupt or non-UTF-8 file yields one row with an error code in ``fault`` and null content.
    """
    schema = "dump_date date, file_id bigint, piece int, content string, fault string"
    df = downloads.select("dump_date", "file_id", "content")
    return df.mapInArrow(
        lambda batches: _decompress_batches(batches, quoted, chunk_chars), schema
    )
