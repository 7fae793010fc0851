"""Token counting for SentencePiece BPE models, using a heap and a linked list to apply merges.

The lowest-ranked adjacent pair is popped until none is left. The count is the number of initial symbols minus the
number of merges, so no token id is ever looked up or emitted.
"""

from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from reelmill.llm import arrays
from reelmill.llm.frames import map_texts
from reelmill.llm.vocabularies import PIECE_BPE, read_vocabulary

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


def count_merges(word: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges applied to ``word``. Ranks start at 1; ties go to the leftmost pair.

    Symbols are identified by start position. ``next_pos`` and ``prev_pos`` form a doubly linked list of the remaining
    symbols. A heap entry is stale once those links no longer lead from its start to its end in two steps.
    """
    length, get_rank = len(word), ranks.get
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    heap = [
        (rank, start, start + 2)
        for start in range(length - 1)
        if (rank := get_rank(word[start : start + 2]))
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if not middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
        n_merges += 1
        if start and (rank := get_rank(word[prev_pos[start] : end])):
            heappush(heap, (rank, prev_pos[start], end))
        if end < length and (rank := get_rank(word[start : next_pos[end]])):
            heappush(heap, (rank, start, next_pos[end]))
    return n_merges


class TokenCounter:
    """Counts tokens in Arrow arrays. Requires a BPE model with byte fallback whose normaliser only prepends a space."""

    def __init__(self, path: str = PIECE_BPE):
        model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        probe = " ﬁ  A\t"
        preserves_text = model.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )
        if not preserves_text or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(
                "only models with byte fallback and without normalisation are supported"
            )
        scores = {
            model.id_to_piece(token_id).replace(SPACE_MARKER, " "): model.get_score(
                token_id
            )
            for token_id in range(model.get_piece_size())
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            )
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
        }
        self.ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self.alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        # No merge can span a byte pair that occurs in no piece, so it is safe to split there, on character boundaries.
        self.can_cut = np.ones((256, 256), bool)
        self.can_cut[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, scores)), np.uint8)
        self.can_cut[piece_bytes[:-1], piece_bytes[1:]] = False

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. Texts are split into segments, and BPE runs once per distinct segment."""
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, SPACE_MARKER, " "), ""
        )
        content, offsets = arrays.get_byte_buffer(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self.can_cut.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = (
            arrays.to_binary_array(content, segment_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        counts = self._stretch_counts(segments.dictionary).take(segments.indices)
        return pa.array(
            arrays.reduce_rows(
                counts.to_numpy(), np.searchsorted(segment_offsets, offsets)
            )
        )

    @cached_property
    def _stretch_counts(self) -> arrays.BatchCache:
        return arrays.BatchCache(
            lambda segments: pa.array(
                map(self._count, arrays.to_python_list(segments)), pa.int64()
            )
        )

    def _count(self, segment: str) -> int:
        n_symbols = len(segment)
        if not self.alphabet.issuperset(segment):
            n_symbols = sum(
                1 if char in self.alphabet else len(char.encode()) for char in segment
            )
        return n_symbols - count_merges(segment, self.ranks)


def count_tokens(text: Column | str, vocabulary: str = PIECE_BPE) -> Column:
    """Count the tokens that ``sentencepiece`` would produce for the full text, excluding BOS and EOS tokens.

    Null and empty texts return 0. Strings such as ``<s>`` are ordinary text, and an out-of-vocabulary character
    counts as one token per UTF-8 byte. There is no shuffle: duplicate rows and other columns are unaffected.
    """
    return map_texts(TokenCounter(vocabulary).count, text, "bigint")
