"""Sequence packing as vector bin packing (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Each piece of an example has a three-dimensional demand: tokens, one segment, and loss tokens. A sequence is filled
greedily by selecting, among the pieces that fit, the one whose demand has the largest dot product with the remaining
capacity.

Each task packs its own partition using a bounded buffer, so packing needs no shuffle. Results are deterministic across
task retries.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
)

from reelmill.llm import arrays
from reelmill.llm.bpe import BpeCodec
from reelmill.llm.frames import (
    repartition_small_scan,
    ensure_deterministic_order,
    iter_text_batches,
    text_or_empty,
)
from reelmill.llm.vocabularies import WORD_BPE

WINDOW_PIECES = 1024
SEQUENCES_PER_BATCH = 512
NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "loss_tokens",
    "padded_length",
)
PIECES_SCHEMA = (
    ", ".join(f"{name} bigint" for name in NUMERIC_COLUMNS)
    + ", ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")

    def padded(self, length: int) -> int:
        """Return the padded length: ``length`` if it is a power of two, otherwise the token limit."""
        return length if length.bit_count() == 1 else self.tokens


class Piece(NamedTuple):
    """A slice of an example's token ids beginning at ``start``. Without a mask, all tokens count toward the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    mask: np.ndarray | None

    def needs(self) -> tuple[int, int, int]:
        return (
            len(self.ids),
            1,
            len(self.ids) if self.mask is None else np.count_nonzero(self.mask),
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder; either may be empty."""
        if self.mask is None:
            size = min(max_tokens, max_loss_tokens)
            masks = (None, None)
        else:
            size = int(
                np.searchsorted(
                    np.cumsum(self.mask[:max_tokens]), max_loss_tokens, "right"
                )
            )
            masks = self.mask[:size], self.mask[size:]
        head = self._replace(ids=self.ids[:size], mask=masks[0])
        return head, self._replace(
            start=self.start + size, ids=self.ids[size:], mask=masks[1]
        )


class _PackingBuffer:
    """Buffer of pieces waiting to be packed. Each dimension is weighted by its share of the total demand."""

    def __init__(self, pieces: list[Piece], limits: SequenceLimits):
        self.pieces: list[Piece | None] = pieces
        self.waiting = len(pieces)
        self.capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self.needs = np.array([piece.needs() for piece in pieces], float).T.copy()
        self.weights = self.needs.mean(axis=1) / self.capacity**3

    def fill(self, max_padding: int) -> list[Piece]:
        """Remove and return the pieces for one sequence."""
        remaining, sequence = self.capacity.copy(), []
        while self.waiting and remaining[0] and remaining[1]:
            scores = (self.weights * remaining) @ self.needs
            feasible_scores = scores * (self.needs <= remaining[:, None]).all(axis=0)
            if feasible_scores[best := feasible_scores.argmax()]:
                remaining -= self.needs[:, best]
                sequence.append(self.pieces[best])
                self.pieces[best], self.needs[:, best] = None, 0
                self.waiting -= 1
                continue
            head, rest = self.pieces[best := scores.argmax()].cut(
                int(remaining[0]), int(remaining[2])
            )
            if remaining[0] <= max_padding or not len(head.ids):
                break
            remaining -= head.needs()
            sequence.append(head)
            self.pieces[best], self.needs[:, best] = rest, rest.needs()
        return sequence


def _split_to_limits(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for rest in examples:
        while len(rest.ids):
            head, rest = rest.cut(limits.tokens, limits.loss_tokens)
            # Copy the ids so that a buffered piece does not keep its source batch in memory.
            yield head._replace(ids=head.ids.astype("<u4"))


def pack_stream(
    examples: Iterable[Piece], limits: SequenceLimits, max_padding: int
) -> Iterator[list[Piece]]:
    """Yield packed sequences. A full buffer is only half drained, so later sequences also have a choice of pieces."""
    pieces = _split_to_limits(examples, limits)
    pending = []
    while pending := pending + list(islice(pieces, WINDOW_PIECES - len(pending))):
        buffer = _PackingBuffer(pending, limits)
        refill_threshold = WINDOW_PIECES // 2 if len(pending) == WINDOW_PIECES else 0
        while buffer.waiting > refill_threshold:
            yield buffer.fill(max_padding)
        pending = [piece for piece in buffer.pieces if piece]


def _iter_piece_rows(
    sequence_id: int, sequence: list[Piece], limits: SequenceLimits
) -> Iterator[tuple]:
    offset = 0
    padded_length = limits.padded(sum(len(piece.ids) for piece in sequence))
    for piece in sequence:
        length, _, loss_tokens = piece.needs()
        metadata = (
            piece.doc_id,
            piece.start,
            length,
            piece.doc_tokens,
            sequence_id,
            offset,
            loss_tokens,
            padded_length,
        )
        yield *metadata, piece.ids.tobytes(), (
            None if piece.mask is None else piece.mask.tobytes()
        )
        offset += length


def _iter_packed_batches(
    examples: Iterable[Piece], limits: SequenceLimits, max_padding: int | None
) -> Iterator[pa.RecordBatch]:
    sequences = pack_stream(
        examples, limits, limits.tokens if max_padding is None else max_padding
    )
    indexed = enumerate(sequences, TaskContext.get().partitionId() << 32)
    types = [pa.int64()] * len(NUMERIC_COLUMNS) + [pa.binary()] * 2
    while rows := [
        row
        for item in islice(indexed, SEQUENCES_PER_BATCH)
        for row in _iter_piece_rows(*item, limits)
    ]:
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), types)),
            [*NUMERIC_COLUMNS, "ids", "loss_mask"],
        )


def _pack(
    df: DataFrame,
    read_examples: Callable[..., Iterator[Piece]],
    limits: SequenceLimits,
    max_padding: int | None,
) -> DataFrame:
    ordered_df = ensure_deterministic_order(df)
    return ordered_df.mapInArrow(
        lambda batches: _iter_packed_batches(
            read_examples(batches), limits, max_padding
        ),
        PIECES_SCHEMA,
    )


def _to_numpy_rows(values: pa.ListArray) -> list[np.ndarray]:
    return np.split(arrays.flatten_values(values), arrays.get_offsets(values)[1:-1])


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: int | None = None,
) -> DataFrame:
    """Pack tokenised examples with columns ``doc_id``, ``ids`` and a boolean array ``loss_mask``.

    Returns one row per piece with its position in the example (``start``, ``length``, ``doc_tokens``) and in the
    sequence (``sequence_id``, ``offset``, ``padded_length``), its ``ids`` as little-endian unsigned 32-bit integers,
    its ``loss_mask`` as one byte per id, and the number of ``loss_tokens``. Sequence ids are unique but not
    consecutive.

    An example is split only if it exceeds a limit on its own, or if a sequence would otherwise have more than
    ``max_padding`` unused tokens. Null ids are dropped, and a null or empty list produces no piece. Missing mask values
    default to true. Every row is packed, including duplicates and rows with a null ``doc_id``. Ties between pieces are
    broken by input order.
    """
    non_null_tokens = F.filter(
        arrays_zip("ids", "loss_mask"), lambda token: token["ids"].isNotNull()
    )
    tokens_df = examples.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("ids", array()).alias("ids"),
        coalesce("loss_mask", array()).alias("loss_mask"),
    ).select("doc_id", non_null_tokens.alias("tokens"))
    loss_mask = transform("tokens.loss_mask", lambda flag: coalesce(flag, lit(True)))

    def read_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for doc_ids, id_rows, masks in (batch.columns for batch in batches):
            for doc_id, ids, mask in zip(
                doc_ids.to_pylist(), _to_numpy_rows(id_rows), _to_numpy_rows(masks)
            ):
                yield Piece(doc_id, len(ids), 0, ids, mask.copy())

    input_df = tokens_df.select("doc_id", "tokens.ids", loss_mask.alias("loss_mask"))
    return _pack(input_df, read_examples, limits, max_padding)


def pack_documents(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: int | None = 8,
    vocabulary: str = WORD_BPE,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and pack it as in ``pack_examples``, all in the same task.

    Every token counts toward the loss, so ``loss_mask`` is null. Null or empty text produces only ``end_id``.
    """
    codec = BpeCodec(vocabulary)

    def read_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in iter_text_batches(batches):
            id_rows = _to_numpy_rows(codec.encode(batch["text"].cast(pa.string())))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), id_rows):
                yield Piece(doc_id, len(ids) + 1, 0, np.append(ids, end_id), None)

    input_df = repartition_small_scan(docs).select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return _pack(input_df, read_examples, limits, max_padding)


def _unpack_binary_arrays(
    chunks: Column, numpy_dtype: str, element_type: str
) -> Column:
    """Concatenate an array of binary chunks and decode it into a single typed array."""

    def unpack(packed: pa.Array) -> pa.Array:
        buffer, offsets = arrays.get_byte_buffer(packed)
        return arrays.to_list_array(
            offsets // np.dtype(numpy_dtype).itemsize, buffer.view(numpy_dtype)
        )

    concatenated = aggregate(chunks, lit(b""), lambda acc, chunk: concat(acc, chunk))
    return arrow_udf(unpack, f"array<{element_type}>")(concatenated)


def build_training_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Assemble the pieces of a single packing run, given in any order, into one training row per ``sequence_id``.

    ``input_ids``, ``position_ids``, ``segment_ids`` and ``loss_mask`` all have the padded length. Positions restart at
    0 in each piece. Segment ids number the pieces from 1, and ``doc_ids`` lists their source examples, with null for a
    missing id. Padding has position 0 and segment 0 and is masked out of the loss. Extra columns are ignored, and empty
    input produces empty output.

    Requires one shuffle, which also mixes sequences from different input files. Each group holds only one sequence.
    """
    mask = coalesce("loss_mask", unhex(repeat(lit("01"), col("length").cast("int"))))
    piece = struct(
        "offset",
        "doc_id",
        col("length").cast("int").alias("length"),
        "ids",
        mask.alias("mask"),
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        (F.max("padded_length") - F.sum("length")).cast("int").alias("padding"),
    )

    def pad(values: Column, pad_value: int | bool) -> Column:
        return concat(values, array_repeat(lit(pad_value), col("padding")))

    positions = transform(
        "pieces.length", lambda length: F.sequence(lit(0), length - 1)
    )
    segments = transform(
        "pieces.length", lambda length, index: array_repeat(index + 1, length)
    )
    return sequences_df.select(
        "sequence_id",
        pad(_unpack_binary_arrays(col("pieces.ids"), "<i4", "int"), pad_id).alias(
            "input_ids"
        ),
        pad(flatten(positions), 0).alias("position_ids"),
        pad(flatten(segments), 0).alias("segment_ids"),
        pad(_unpack_binary_arrays(col("pieces.mask"), "bool", "boolean"), False).alias(
            "loss_mask"
        ),
        col("pieces.doc_id").alias("doc_ids"),
    )
