"""Word and line statistics for a batch of texts, shared by the quality rules and the quality ranker."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm import arrays


class TextStats:
    """Per-text statistics for a batch. Word-level values are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words, self.vocabulary = arrays.dictionary_encode(
            arrays.split_words(texts)
        )
        self.codes, self.bounds = arrays.flatten_values(self.words), arrays.get_offsets(
            self.words
        )
        self.n_words = np.diff(self.bounds)
        self.word_lengths = pc.utf8_length(self.vocabulary).to_numpy()

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over each text's words."""
        return arrays.reduce_rows(word_values.take(self.codes), self.bounds)

    def count_chars(self, ascii_chars: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each text's words."""
        content, offsets = arrays.get_byte_buffer(self.vocabulary)
        byte_mask = np.isin(np.arange(256), list(ascii_chars.encode("ascii")))
        return self.total(arrays.reduce_rows(byte_mask.take(content), offsets))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
        lines, distinct_lines = arrays.dictionary_encode(
            pc.split_pattern(self.texts, "\n")
        )
        has_word = (
            pc.binary_length(pc.ascii_ltrim_whitespace(distinct_lines)).to_numpy() > 0
        )
        non_blank_lines = arrays.filter_values(
            lines, has_word[arrays.flatten_values(lines)]
        )
        n_lines = np.diff(arrays.get_offsets(non_blank_lines))
        return n_lines, n_lines - np.diff(
            arrays.get_offsets(arrays.value_counts(non_blank_lines))
        )

    def repeated_words(self, ngram_size: int) -> np.ndarray:
        """Count the words covered by a word n-gram that repeats within the text, comparing n-grams by 64-bit hash."""
        hashes = arrays.mix_hash(
            arrays.get_parent_indices(self.bounds) << 32 | self.codes
        )
        starts, ngram_hashes = arrays.window_hashes(hashes, self.bounds, ngram_size)
        duplicate_starts = starts[arrays.is_duplicated(ngram_hashes)]
        is_covered = np.zeros(len(hashes), bool)
        for offset in range(ngram_size):
            is_covered[duplicate_starts + offset] = True
        return arrays.reduce_rows(is_covered, self.bounds)
