"""Vectorised helpers for use inside tasks. Rows of varying length are held as Arrow list arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
CACHE_BYTES = 32 << 20

# The multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given runs, one run after the other."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Flat values as rows that lie between the given bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def get_offsets(rows: pa.ListArray) -> np.ndarray:
    """The bounds of the rows within ``rows.flatten()``."""
    offsets = rows.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def flatten_values(rows: pa.ListArray) -> np.ndarray:
    """The values of all rows."""
    return rows.flatten().to_numpy(zero_copy_only=False)


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that each flat value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def reduce_rows(
    values: np.ndarray, bounds: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """Each row's values combined, by default summed; 0 for an empty row."""
    totals = np.zeros(len(bounds) - 1, values[:0].sum().dtype)
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = combine.reduceat(values, bounds[filled], dtype=totals.dtype)
    return totals


def filter_values(rows: pa.ListArray, keep: np.ndarray) -> pa.ListArray:
    """The same rows with only the marked flat values."""
    return to_list_array(
        lengths_to_offsets(keep)[get_offsets(rows)], rows.flatten().filter(keep)
    )


def dictionary_encode(rows: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """The rows as indices into their distinct values, and those values."""
    encoded = rows.flatten().dictionary_encode()
    return to_list_array(get_offsets(rows), encoded.indices), encoded.dictionary


def expand_indices(indices: pa.ListArray, table: pa.ListArray) -> pa.ListArray:
    """Each row with every index replaced by the values of that row of ``table``."""
    taken = table.take(indices.flatten())
    return to_list_array(get_offsets(taken)[get_offsets(indices)], taken.flatten())


def value_counts(rows: pa.ListArray) -> pa.ListArray:
    """How often each distinct value occurs in its row. Values are non-negative 32-bit integers."""
    keys = np.sort(get_parent_indices(get_offsets(rows)) << 32 | flatten_values(rows))
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return to_list_array(
        np.searchsorted(firsts, get_offsets(rows)), np.diff(firsts, append=len(keys))
    )


def search_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value in the sorted ``keys``, by binary search; ``len(keys)`` if it is absent."""
    places = np.searchsorted(keys, wanted)
    if len(keys):
        places[keys.take(places, mode="clip") != wanted] = len(keys)
    return places


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return pc.is_in(values, pa.array(twice)).to_numpy(zero_copy_only=False)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers, one to one, differently for each seed."""
    mixed = (values.astype(np.uint64) + np.uint64(seed + 1)) * GOLDEN
    mixed = (mixed ^ mixed >> np.uint64(30)) * MIX_1
    mixed = (mixed ^ mixed >> np.uint64(27)) * MIX_2
    return mixed ^ mixed >> np.uint64(31)


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of every run of ``width`` unsigned 64-bit hashes that lies within one row."""
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))
    count = max(len(hashes) - width + 1, 0)
    rolled = hashes[:count].copy()
    for step in range(1, width):
        rolled *= GOLDEN
        rolled += hashes[step : step + count]
    return starts, rolled[starts]


def get_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, and the bounds of each within them."""
    binary = strings.cast(pa.binary())
    offsets = np.frombuffer(
        binary.buffers()[1], np.int32, len(binary) + 1, 4 * binary.offset
    ).astype(np.int64)
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """One binary per row that holds the row's values as they lie in memory."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def to_python_list(values: pa.Array) -> list:
    """Like ``to_pylist`` for strings and binaries, but several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into runs of about ``limit`` bytes, which bounds a task's memory. No text is ever cut."""
    firsts = np.flatnonzero(
        np.diff(get_byte_buffer(texts)[1][:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs of anything but ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_values(parts, pc.binary_length(parts.flatten()).to_numpy() > 0)


class BatchCache:
    """A function from distinct keys to as many results that remembers about ``capacity`` bytes of both."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = CACHE_BYTES
    ):
        self.compute, self.capacity = compute, capacity
        self.keys = self.results = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self.keys is None or self.keys.nbytes + self.results.nbytes > self.capacity:
            self.keys, self.results = keys, self.compute(keys)
            return self.results
        places = pc.index_in(keys, self.keys).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.keys) + np.arange(len(new))
            self.results = pa.concat_arrays(
                [self.results, self.compute(keys.take(new))]
            )
            self.keys = pa.concat_arrays([self.keys, keys.take(new)])
        return self.results.take(places)
