"""Word shingling and Jaccard similarity thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelmill.llm import arrays


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and Jaccard threshold in ``percent``. ``orders`` only affects performance."""

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.width < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and orders must be positive, and percent between 1 and 100"
            )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees a common token with every matching set."""
        return size * (100 - self.percent) // 100 + 1

    def index_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees a common token with every matching set of equal or larger size."""
        return size * (100 - self.percent) // (100 + self.percent) + 1

    def links(self, overlap, size, other_size):
        """Return whether sets of these sizes sharing ``overlap`` tokens meet the threshold. Takes scalars or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    word_ids, vocabulary = arrays.dictionary_encode(
        arrays.split_words(pc.ascii_lower(texts))
    )
    vocabulary_bytes = arrays.to_python_list(vocabulary.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
    )[arrays.flatten_values(word_ids)]
    offsets = arrays.get_offsets(word_ids)
    pad_lengths = np.maximum(width - np.diff(offsets), 0) % width
    padded = np.insert(hashes, np.repeat(offsets[1:], pad_lengths), 0)
    offsets = offsets + arrays.lengths_to_offsets(pad_lengths)

    starts, shingles = arrays.window_hashes(padded, offsets, width)
    shingles = arrays.mix_hash(shingles).view(np.int64)
    offsets = np.searchsorted(starts, offsets)
    for start, end in zip(offsets[:-1], offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return arrays.filter_values(arrays.to_list_array(offsets, shingles), is_first[:-1])
