"""Tests for loading, merging and repairing the ID table, including reruns and interrupted runs."""

import gzip

import pytest

from reelmill.plans.catalogue import sql
from reelmill.plans.dumps import deliveries
from reelmill.sources import downloads
from reelmill.sources.inputs import read_input
from tests import brute_force
from tests.support import (
    load,
)


@pytest.mark.parametrize("quoted", [True, False])
def test_chunk_size_does_not_affect_parsed_records(spark, odd, quoted):
    def parse_records(chunk_chars: int) -> list[tuple]:
        chunks_df = downloads.decompress_downloads(
            read_input(spark, odd, "published_dumps"), quoted, chunk_chars
        )
        return [
            row[2:]
            for row in deliveries.parse_chunks(chunks_df, quoted)
            .orderBy("row_no")
            .collect()
        ]

    assert parse_records(7) == parse_records(10**6) != []
