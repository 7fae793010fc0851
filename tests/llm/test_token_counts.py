"""Tests that token counts match the ``sentencepiece`` library."""

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from reelmill.llm import queries
from reelmill.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_texts,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load


@pytest.fixture(scope="module")
def count():
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.mark.parametrize(
    "word, ranks, merges",
    [
        ("", {}, 0),
        ("abcd", {"bc": 1, "ab": 2, "cd": 3}, 1),
        ("abcd", {"bc": 3, "ab": 1, "cd": 2, "abcd": 4}, 3),
        ("aaab", {"aa": 1, "ab": 1}, 2),
    ],
)
def test_merges_pairs_by_lowest_rank_then_leftmost_position(word, ranks, merges):
    assert count_merges(word, ranks) == merges


def test_counts_match_sentencepiece_on_random_texts_and_vocabulary(count):
    counter = TokenCounter()
    for texts in (generate_random_texts(1500), list(counter.ranks), [""]):
        assert counter.count(pa.array(texts)).to_pylist() == list(map(count, texts))


def test_count_tokens_handles_edge_cases(spark, count):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "n_tokens"
    )
    assert_same_rows(
        docs_df.select("doc_id", count_tokens("text")),
        enumerate(map(count, EDGE_CASE_TEXTS)),
    )
    assert create_documents_df(spark, []).select(count_tokens("text")).collect() == []


def test_token_counts_query_on_sample_data(spark, sample, count):
    sizes = [
        (doc["doc_id"], len(doc["text"].encode()), count(doc["text"]))
        for doc in load(sample, "documents")
    ]
    assert_same_rows(
        queries.token_counts(spark, sample), [(*row, row[2] > 4096) for row in sizes]
    )
