"""Split a landed table into current and archive tables, both partitioned by ``landed_date``."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, to_date, xxhash64

from reelmill.operators.choice import RowSelection
from reelmill.operators.joins import union_by_name
from reelmill.operators.picking import last_per_key
from reelmill.plans.replies.reading import REPLY_ORDER, get_movie_replies
from reelmill.sources.table import Table

LANDED_DATE_COLUMN = "landed_date"


def select_latest_replies(replies: DataFrame) -> RowSelection:
    """Select the latest reply for each requested id and the latest record for each movie."""
    movie_replies = (
        get_movie_replies(replies)
        .select(col("record_id").alias("title_id"), *REPLY_ORDER)
        .dropna()
    )
    latest = (
        last_per_key(df.select(*movie_replies.columns), ["title_id"], REPLY_ORDER)
        for df in (replies, movie_replies)
    )
    return RowSelection(union_by_name(*latest), "response_id", "fetched_at")


@dataclass(frozen=True)
class LandedTableSpec:
    """A landed table, its rows exempt from archiving (``lasting``), and whether to deduplicate by key (``has_copies``)."""

    rows: DataFrame
    lasting: RowSelection
    has_copies: bool

    def split(self, keep_days: int, current: Table, archive: Table) -> DataFrame:
        """Update both tables and return daily row counts for the input and for each table as read back.

        The archive is written first, so a failure between writes leaves expired rows in both tables rather than neither.
        """
        landed = self.rows.withColumn(LANDED_DATE_COLUMN, to_date(self.lasting.time))
        latest_date = landed.agg(F.max(LANDED_DATE_COLUMN)).first()[0] or date.max
        is_recent = col(LANDED_DATE_COLUMN) > latest_date - timedelta(days=keep_days)
        expired = landed.filter(~is_recent)
        self._update(archive, self.lasting.others(expired).select(*landed.columns))
        self._update(
            current, landed.filter(is_recent).unionByName(self.lasting.among(expired))
        )
        dfs_by_metric = {
            "n_landed": landed,
            "n_current": current.read(),
            "n_archived": archive.read(),
        }
        tagged_dates = union_by_name(
            *(
                df.select(LANDED_DATE_COLUMN, lit(True).alias(name))
                for name, df in dfs_by_metric.items()
            )
        )
        return tagged_dates.groupBy(LANDED_DATE_COLUMN).agg(
            *(count(name).alias(name) for name in dfs_by_metric)
        )

    def _fingerprints(self, df: DataFrame) -> set[tuple]:
        """Return each partition's date, distinct key count and key checksum, using only the date and key columns."""
        keys = df.select(LANDED_DATE_COLUMN, self.lasting.key).distinct()
        return set(
            keys.groupBy(LANDED_DATE_COLUMN)
            .agg(count("*"), bit_xor(xxhash64(self.lasting.key)))
            .collect()
        )

    def _update(self, table: Table, df: DataFrame) -> None:
        """Sync ``table`` to match ``df``, overwriting only the date partitions that differ."""
        changed_dates = set()
        if table.exists():
            changed_dates = {
                landed_date
                for landed_date, *_ in self._fingerprints(df)
                ^ self._fingerprints(table.read())
            }
            if not changed_dates:
                return
            df = df.filter(col(LANDED_DATE_COLUMN).isin(*changed_dates))
        if self.has_copies:
            # Range partitioning co-locates duplicates and limits the number of date partitions each task writes.
            df = df.repartitionByRange(
                LANDED_DATE_COLUMN, self.lasting.key
            ).dropDuplicates([LANDED_DATE_COLUMN, self.lasting.key])
        table.replace_partitions(df, LANDED_DATE_COLUMN, changed_dates)
