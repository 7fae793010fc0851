"""Key-based lookup of wide rows, such as pages and responses, that were selected using only their narrow columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, to_date

from reelmill.operators.sieve import with_bloom_filter_flag
from reelmill.sources.scratch import materialize_with_metrics

MAX_BROADCAST_KEYS = 1_000_000


class RowSelection:
    """A subset of a large table, identified by ``key`` and ``time`` and retrieved without shuffling the full table.

    Small key sets are broadcast. Larger ones need a shuffle join, so the table is pre-filtered during the scan: all
    rows from the latest day, where most selected rows are, pass, and older rows must match a Bloom filter of the
    older keys.
    """

    def __init__(self, selected: DataFrame, key: str, time_col: str):
        self.key, self.time = key, time_col
        self.chosen = materialize_with_metrics(
            selected.select(key, time_col), newest=F.max(to_date(time_col))
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are in the selection."""
        if self.chosen.count <= MAX_BROADCAST_KEYS:
            return df.join(broadcast(self._keys()), self.key, "left_semi")
        return self._sieved(df, True).join(self._keys(), self.key, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not in the selection."""
        if self.chosen.count <= MAX_BROADCAST_KEYS:
            return df.join(broadcast(self._keys()), self.key, "left_anti")
        return (
            self._sieved(df, True)
            .join(self._keys(), self.key, "left_anti")
            .unionByName(self._sieved(df, False))
        )

    def _keys(self) -> DataFrame:
        return self.chosen.rows.select(self.key)

    def _sieved(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        is_latest_day = to_date(self.time) == lit(self.chosen.figures["newest"])
        flagged = with_bloom_filter_flag(
            df,
            "_is_held",
            self.chosen.rows.filter(~is_latest_day),
            self.key,
            self.chosen.count,
        )
        return flagged.filter((is_latest_day | col("_is_held")) == keep_matches).drop(
            "_is_held"
        )
