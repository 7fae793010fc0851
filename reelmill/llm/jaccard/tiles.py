"""Task-local similarity join over a bounded number of sets. Row and token sets are stored as Python integer bitsets."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from operator import and_

import numpy as np
import pyarrow as pa

from reelmill.llm import arrays
from reelmill.llm.jaccard.shingles import SimilarityConfig


def _to_bitset(mask: np.ndarray) -> int:
    return int.from_bytes(np.packbits(mask, bitorder="little"), "little")


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def prefix_filter(prefixes: Iterable[np.ndarray]) -> Iterator[int]:
    """For each prefix, yield a bitset of the earlier rows whose prefixes share a token with it."""
    inverted_index: dict[int, int] = {}
    for row, prefix in enumerate(prefixes):
        row_bit, candidates = 1 << row, 0
        for token in prefix.tolist():
            if postings := inverted_index.get(token):
                candidates |= postings
            inverted_index[token] = postings | row_bit if postings else row_bit
        yield candidates


class Tile:
    """Distinct sets from one ``block`` or a pair of blocks. For a pair, only sets from different blocks are compared.

    Sets are sorted by ``oddness`` (fraction of unique tokens), since those with the lowest are most likely to match.
    """

    def __init__(self, entries: pa.Table, similarity: SimilarityConfig):
        self.entries = entries.sort_by(
            [("oddness", "ascending"), ("doc_id", "ascending")]
        )
        self.similarity = similarity
        self.sets = self.entries["shingles"].combine_chunks()
        self.bounds = arrays.get_offsets(self.sets)
        self.sizes = np.diff(self.bounds).tolist()
        token_ids = arrays.flatten_values(arrays.dictionary_encode(self.sets)[0])
        is_shared = np.bincount(token_ids) > 1
        self.is_shared = is_shared[token_ids]
        self.token_bits = (np.cumsum(is_shared) - 1)[token_ids]
        self.tokens_of = cache(self._tokens_of)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield rows with a bitset of the earlier rows that pass every prefix filter and the overlap bound."""
        frequency_prefixes = self.entries["prefix"].combine_chunks()
        prefixes = [
            np.split(
                arrays.flatten_values(frequency_prefixes),
                arrays.get_offsets(frequency_prefixes)[1:-1],
            )
        ]
        prefixes += [
            self._hash_prefixes(seed) for seed in range(1, self.similarity.orders)
        ]
        sizes = np.diff(self.bounds)
        shared_counts = arrays.reduce_rows(self.is_shared, self.bounds)
        blocks = self.entries["block"].to_numpy()
        other_blocks = self.entries["other_block"].to_numpy()
        for row, filter_results in enumerate(zip(*map(prefix_filter, prefixes))):
            if candidate_rows := reduce(and_, filter_results):
                can_match = self.similarity.links(
                    np.minimum(shared_counts[:row], shared_counts[row]),
                    sizes[:row],
                    sizes[row],
                )
                yield row, candidate_rows & _to_bitset(
                    can_match & (blocks[:row] == other_blocks[row])
                )

    def overlap(self, row: int, other_row: int) -> int:
        """Return the intersection size if the two sets meet the similarity threshold, otherwise 0."""
        intersection_size = (
            self.tokens_of(row) & self.tokens_of(other_row)
        ).bit_count()
        return (
            intersection_size
            if self.similarity.links(
                intersection_size, self.sizes[row], self.sizes[other_row]
            )
            else 0
        )

    def _hash_prefixes(self, seed: int) -> Iterator[np.ndarray]:
        hashes = arrays.mix_hash(arrays.flatten_values(self.sets), seed)
        for start, size in zip(self.bounds, self.sizes):
            length = self.similarity.prefix_length(size)
            prefix_indices = (
                start
                + np.argpartition(hashes[start : start + size], length - 1)[:length]
            )
            yield self.token_bits[prefix_indices[self.is_shared[prefix_indices]]]

    def _tokens_of(self, row: int) -> int:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        bit_positions = self.token_bits[row_slice][self.is_shared[row_slice]]
        mask = np.zeros(bit_positions.max() + 1, bool)
        mask[bit_positions] = True
        return _to_bitset(mask)


def find_tile_pairs(entries: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return all matching pairs in a tile as ``low`` and ``high`` document IDs with their ``jaccard`` similarity."""
    tile = Tile(entries, similarity)
    doc_ids = tile.entries["doc_id"].to_numpy()
    sizes = np.array(tile.sizes)
    pairs = [
        pa.table({"low": doc_ids[:0], "high": doc_ids[:0], "jaccard": np.zeros(0)})
    ]
    for row, candidates in tile.candidates():
        overlaps = np.zeros(row, int)
        while candidates:
            other_row = _lowest_set_bit(candidates)
            overlaps[other_row] = tile.overlap(row, other_row)
            candidates &= candidates - 1
        matches = np.flatnonzero(overlaps)
        pair_ids = np.minimum(doc_ids[matches], doc_ids[row]), np.maximum(
            doc_ids[matches], doc_ids[row]
        )
        jaccard = overlaps[matches] / (sizes[matches] + sizes[row] - overlaps[matches])
        pairs.append(pa.table([*pair_ids, jaccard], ["low", "high", "jaccard"]))
    return pa.concat_tables(pairs).combine_chunks()


def merge_connected_labels(entries: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Run union-find on a tile, mapping each merged label (``high``) to the smallest in its component (``low``).

    Pairs that are already connected are skipped, so a near-duplicate cluster costs one verification per member.
    """
    tile = Tile(entries, similarity)
    labels = tile.entries["label"].to_pylist()
    parents = dict(zip(labels, labels))
    component_rows: dict[int, int] = defaultdict(int)
    for row, label in enumerate(labels):
        component_rows[label] |= 1 << row

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    for row, candidates in tile.candidates():
        while candidates := candidates & ~component_rows[find_root(labels[row])]:
            other_row = _lowest_set_bit(candidates)
            candidates &= candidates - 1
            if tile.overlap(row, other_row):
                low, high = sorted(
                    [find_root(labels[row]), find_root(labels[other_row])]
                )
                parents[high] = low
                component_rows[low] |= component_rows.pop(high)
    merged = np.array(
        [(find_root(label), label) for label in parents if parents[label] != label],
        np.int64,
    ).reshape(-1, 2)
    return pa.table(list(merged.T), ["low", "high"])
