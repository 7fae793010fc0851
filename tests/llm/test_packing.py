"""Test that packing preserves every token ID and respects the token, segment and loss-token limits."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, compress

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmill.llm import packing, queries
from reelmill.llm.packing import SequenceLimits, Piece
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, create_df, load

EXAMPLE_SCHEMA = "doc_id bigint, ids array<int>, loss_mask array<boolean>"


def group_contiguous_chunks(chunks, key_col: str, offset_col: str) -> dict:
    """Group chunks by key in offset order, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        groups[chunk[key_col]].append(chunk)
    for group in groups.values():
        assert [chunk[offset_col] for chunk in group] == [
            0,
            *accumulate(chunk.length for chunk in group[:-1]),
        ]
    return groups


def tokenize_texts(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def concat_buffers(chunks, column: str, dtype) -> list:
    return np.frombuffer(b"".join(chunk[column] for chunk in chunks), dtype).tolist()


def test_complementary_examples_share_a_sequence():
    masks = [np.arange(50) < loss_tokens for loss_tokens in (40, 40, 10, 10)]
    examples = [
        Piece(doc_id, 50, 0, np.arange(50), mask) for doc_id, mask in enumerate(masks)
    ]
    sequences = packing.pack_stream(
        examples, SequenceLimits(100, 4, 50), max_padding=100
    )
    assert [[chunk.doc_id for chunk in sequence] for sequence in sequences] == [
        [0, 2],
        [1, 3],
    ]


@pytest.mark.parametrize("max_padding, sequences", [(2048, 3000), (8, 1612)])
def test_poorly_fitting_examples_are_split_only_when_padding_is_limited(
    max_padding, sequences
):
    examples = (Piece(doc_id, 1100, 0, np.arange(1100), None) for doc_id in range(3000))
    assert len(
        list(packing.pack_stream(examples, SequenceLimits(), max_padding))
    ) == pytest.approx(sequences, abs=3)


def test_packed_instruction_examples_respect_all_limits(spark):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=60)
    example_specs = [(rng.choice([3, 20, 70, 200]), rng.random()) for _ in range(1500)]
    rows = [
        (
            doc_id,
            [rng.randrange(70_000) for _ in range(size)],
            [pos >= size * prompt_fraction for pos in range(size)],
        )
        for doc_id, (size, prompt_fraction) in enumerate(example_specs)
    ]
    packed = packing.pack_examples(
        create_df(spark, EXAMPLE_SCHEMA, rows).coalesce(1), limits
    )
    chunks = packed.collect()
    chunks_by_doc = group_contiguous_chunks(chunks, "doc_id", "start")
    for doc_id, ids, mask in rows:
        assert (
            concat_buffers(chunks_by_doc[doc_id], "ids", "<u4"),
            concat_buffers(chunks_by_doc[doc_id], "loss_mask", bool),
        ) == (ids, mask)
        assert (len(chunks_by_doc[doc_id]) == 1) == (
            len(ids) <= limits.tokens and sum(mask) <= limits.loss_tokens
        )
    for sequence in group_contiguous_chunks(chunks, "sequence_id", "offset").values():
        mask = concat_buffers(sequence, "loss_mask", bool)
        assert (
            len(mask) <= limits.tokens
            and len(sequence) <= limits.segments
            and sum(mask) <= limits.loss_tokens
        )
    assert "Exchange" not in get_executed_plan(packed)


def test_packing_is_independent_of_shuffle_row_order(spark):
    rows = [(doc_id, [doc_id] * (doc_id % 7 + 1), None) for doc_id in range(200)]
    dfs = (
        create_df(spark, EXAMPLE_SCHEMA, ordered_rows).repartition(3, "doc_id")
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(
        *(packing.pack_examples(df, SequenceLimits(tokens=16)) for df in dfs)
    )


def test_pack_examples_handles_edge_cases(spark):
    rows = [
        (1, None, None),
        (2, [], []),
        (3, [5, None, 6], [False]),
        (None, [7], None),
        (4, [8], [None, False]),
    ]
    chunks = packing.pack_examples(
        with_conflicting_columns(
            create_df(spark, EXAMPLE_SCHEMA, rows + rows[-1:]), "tokens"
        )
    ).collect()
    actual = sorted(
        (concat_buffers([chunk], "ids", "<u4"), chunk.doc_id, chunk.loss_tokens)
        for chunk in chunks
    )
    assert actual == [([5, 6], 3, 1), ([7], None, 1), ([8], 4, 1), ([8], 4, 1)]


def test_pack_documents_handles_edge_cases(spark):
    chunks = packing.pack_documents(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_TEXTS), "ids", "offset"
        )
    ).collect()
    chunks_by_doc = group_contiguous_chunks(chunks, "doc_id", "start")
    assert [
        concat_buffers(chunks_by_doc[doc_id], "ids", "<u4")
        for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == tokenize_texts(EDGE_CASE_TEXTS)
    assert packing.pack_documents(create_documents_df(spark, [])).collect() == []


def test_builds_padded_training_sequences(spark):
    rows = [
        (1, [70_000, 2, 3], [False, True, True]),
        (None, [4, 5], [False, False]),
        (3, [6, 7, 8, 9], None),
    ]
    examples = create_df(spark, EXAMPLE_SCHEMA, rows).coalesce(1)
    chunks = packing.pack_examples(
        examples, SequenceLimits(tokens=6, segments=2, loss_tokens=4)
    )
    reordered = with_conflicting_columns(chunks, "pieces", "padding").orderBy(
        "offset", ascending=False
    )
    assert sorted(
        row[1:]
        for row in packing.build_training_sequences(reordered, pad_id=-1).collect()
    ) == [
        (
            [6, 7, 8, 9, 4, 5],
            [0, 1, 2, 3, 0, 1],
            [1, 1, 1, 1, 2, 2],
            [True] * 4 + [False] * 2,
            [3, None],
        ),
        (
            [70_000, 2, 3, -1, -1, -1],
            [0, 1, 2, 0, 0, 0],
            [1, 1, 1, 0, 0, 0],
            [False, True, True] + [False] * 3,
            [1],
        ),
    ]
    assert (
        packing.build_training_sequences(
            packing.pack_documents(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_loss_mask_includes_every_document_token(spark):
    sequences = packing.build_training_sequences(
        packing.pack_documents(create_documents_df(spark, EDGE_CASE_TEXTS))
    ).collect()
    loss_token_ids = [
        token_id
        for row in sequences
        for token_id in compress(row.input_ids, row.loss_mask)
    ]
    assert sorted(loss_token_ids) == sorted(
        token_id for ids in tokenize_texts(EDGE_CASE_TEXTS) for token_id in ids
    )
    assert all(
        {*map(len, row[1:5])} == {SequenceLimits().padded(sum(row.loss_mask))}
        for row in sequences
    )


def test_pads_to_max_length_unless_length_is_power_of_two():
    assert [SequenceLimits().padded(length) for length in (1, 3, 1024, 1025, 2048)] == [
        1,
        2048,
        1024,
        2048,
        2048,
    ]


def test_sample_chunks_match_reference_and_fill_sequences(spark, sample):
    docs = load(sample, "documents")
    chunks = queries.packed_pieces(spark, sample).collect()
    chunks_by_doc = group_contiguous_chunks(chunks, "doc_id", "start")
    sequences = group_contiguous_chunks(chunks, "sequence_id", "offset")
    for doc, ids in zip(docs, tokenize_texts(doc["text"] for doc in docs)):
        assert sum(chunk.length for chunk in chunks_by_doc[doc["doc_id"]]) == len(ids)
        for chunk in chunks_by_doc[doc["doc_id"]]:
            expected_ids = np.array(
                ids[chunk.start : chunk.start + chunk.length], "<u4"
            )
            assert (chunk.ids_crc32, chunk.doc_tokens) == (
                zlib.crc32(expected_ids),
                len(ids),
            )
    sequence_lengths = [
        sum(chunk.length for chunk in sequence) for sequence in sequences.values()
    ]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) >= 0.98 * 2048
