"""Byte-pair encoding (BPE) and decoding using vectorised NumPy merge rounds.

Each task deduplicates the words in a slice of texts and stores their symbols in one flat array. Each round
merges the lowest-ranked pair of every word at once; ranks are found by binary search over the sorted pair keys.
Token ids and decoded texts match the ``tokenizers`` library for the same byte-level ``.json`` file.

All public functions are column expressions that need no shuffle. Null text is treated as empty and produces no ids.
Texts are never truncated, duplicate rows are preserved, and other columns are unchanged.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from reelmill.llm import arrays
from reelmill.llm.frames import map_texts
from reelmill.llm.vocabularies import WORD_BPE, read_vocabulary

# Byte-level vocabularies map these bytes to themselves and all other bytes to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNICODE_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 256)
)

# Preprocessing for lowercase word vocabularies. It drops whitespace, so words can be preprocessed independently.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PREPROCESSING_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin, Cyrillic, punctuation, kana, Han and Hangul characters whose composition, case mapping and category are
# stable across Unicode versions. Words with any other character fall back to the tokenizer file's own preprocessing.
NORMALIZATION_STABLE_CHARS = "!-~¡-ɏЀ-҂‐-‧ぁ-ゖァ-ヺ一-龥가-힣"


def _token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


class MergeTable:
    """BPE merge rules, given in rank order as rows of (left id, right id, merged id).

    ``size`` is the vocabulary size, and ``longest`` is an upper bound on token length in initial symbols.
    """

    def __init__(self, merges: np.ndarray, size: int, longest: int):
        left, right, self.merged = merges.T
        self.size = size
        self.longest = longest
        self.no_merge = len(merges)
        order = np.argsort(left * size + right)
        self.keys = (left * size + right)[order]
        self.ranks = np.append(order, self.no_merge).astype(np.int32)
        creation_rank = np.full(size, -1)
        np.maximum.at(creation_rank, self.merged, np.arange(len(merges)))
        # If no merge can create a higher-priority pair, all occurrences of a pair in a word can merge in one round.
        self.is_ordered = bool(
            (
                np.maximum(creation_rank[left], creation_rank[right])
                < np.arange(len(merges))
            ).all()
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge the symbols of non-empty words until no rule applies. Finished words are excluded from later rounds."""
        word_indices = np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        ranks = np.empty(len(symbols), np.int32)
        self._rank_pairs(symbols, offsets, np.arange(len(symbols)), ranks)
        finished_words = [word_indices[:0]]
        finished_ids = [arrays.to_list_array(offsets[:1], symbols[:0])]
        while len(word_indices):
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == self.no_merge
            finished_positions = arrays.concat_ranges(offsets[:-1][done], lengths[done])
            finished_words.append(word_indices[done])
            finished_ids.append(
                arrays.to_list_array(
                    arrays.lengths_to_offsets(lengths[done]),
                    symbols[finished_positions],
                )
            )

            is_candidate = ranks == np.repeat(np.where(done, -1, min_ranks), lengths)
            if self.is_ordered and lengths.max() > 4 * self.longest:
                is_candidate |= self._lowest_nearby(ranks)
            positions = self._choose(np.flatnonzero(is_candidate), ranks, offsets)
            symbols[positions] = self.merged[ranks[positions]]
            ranks[positions] = -1
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[finished_positions] = keep_mask[positions + 1] = False
            word_indices = word_indices[~done]
            lengths = arrays.reduce_rows(keep_mask, offsets)[~done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            offsets = arrays.lengths_to_offsets(lengths)

            merged = np.flatnonzero(ranks < 0)
            self._rank_pairs(
                symbols,
                offsets,
                np.concatenate([merged, merged[merged > 0] - 1]),
                ranks,
            )
        return pa.concat_arrays(finished_ids).take(
            np.argsort(np.concatenate(finished_words), kind="stable")
        )

    def _rank_pairs(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        ranks: np.ndarray,
    ) -> None:
        """Update the ranks of the pairs that start at ``positions``. Pairs never cross word boundaries."""
        keys = symbols[positions].astype(np.int64) * self.size + symbols.take(
            positions + 1, mode="clip"
        )
        ranks[positions] = self.ranks[arrays.search_sorted(self.keys, keys)]
        ranks[offsets[1:] - 1] = self.no_merge

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Flag pairs whose rank is a local minimum within the maximum token length, so no earlier merge affects them.

        Merging these too keeps the number of rounds from growing with word length for very long words.
        """
        block_mins = np.pad(
            np.minimum.reduceat(ranks, np.arange(0, len(ranks), self.longest)),
            1,
            "edge",
        )
        local_mins = np.minimum.reduce(
            [block_mins[:-2], block_mins[1:-1], block_mins[2:]]
        )
        return (ranks == np.repeat(local_mins, self.longest)[: len(ranks)]) & (
            ranks != self.no_merge
        )

    def _choose(
        self, positions: np.ndarray, ranks: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Select the pairs to merge this round. Where they overlap, as in "aaa", take every other one from the left."""
        if not self.is_ordered:
            return positions[
                np.diff(np.searchsorted(offsets, positions, "right"), prepend=0) > 0
            ]
        run_start = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        is_whole_run = ranks[run_start - 1] != ranks[run_start]
        return positions[is_whole_run & ((positions - run_start) % 2 == 0)]


class BpeCodec:
    """Encodes and decodes Arrow arrays with the byte-level BPE vocabulary in a ``tokenizers`` file."""

    def __init__(self, path: str = WORD_BPE):
        spec = json.loads(read_vocabulary(path))
        self._require_supported(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.preparation = {step: spec[step] for step in PREPROCESSING_CONFIG}
        self.joins_bytes = spec["decoder"] is not None

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.added).items()
        }
        self.spellings = pa.array(
            [
                self._spelling(id_to_token.get(token_id))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        max_token_length = max(map(len, vocabulary))
        self.merges = MergeTable(
            np.array(merges, np.int64).reshape(-1, 3),
            len(self.spellings),
            max_token_length,
        )
        chars = [
            chr(code_point)
            for code_point in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        self.inner_ids = np.array([vocabulary[char] for char in chars], np.int32)
        self.final_ids = np.array(
            [vocabulary[char + suffix] for char in chars], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added tokens in the text map directly to their ids."""
        if not any(
            pc.any(pc.match_substring_regex(texts, re.escape(token))).as_py()
            for token in self.added
        ):
            return self._encode_plain(texts)
        added_token_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})"
        )
        indices, parts = arrays.dictionary_encode(
            pa.array(map(added_token_re.split, arrays.to_python_list(texts)))
        )
        added_ids = pa.array(
            [[token_id] for token_id in self.added.values()], pa.list_(pa.int32())
        )
        matched_ids = added_ids.take(pc.index_in(parts, pa.array(list(self.added))))
        return arrays.expand_indices(
            indices, pc.coalesce(matched_ids, self._encode_plain(parts))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including added tokens. Null and unknown ids are skipped."""
        ids = ids.fill_null([])
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        rows = arrays.to_list_array(arrays.get_offsets(ids), token_bytes)
        if token_bytes.null_count:
            rows = arrays.filter_values(
                rows, token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )
        if not self.joins_bytes:
            return pc.binary_join(rows, b" ").view(pa.string())
        joined = arrays.to_python_list(pc.binary_join(rows, b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    @staticmethod
    def _require_supported(spec: dict) -> None:
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or (spec["decoder"] or {}).get("type", "ByteLevel") != "ByteLevel"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or (
                spec["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

    def _spelling(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        return (
            _token_to_bytes(token)
            if self.joins_bytes and token not in self.added
            else token.encode()
        )

    @cached_property
    def _preparer(self) -> Tokenizer:
        return Tokenizer.from_str(
            json.dumps(
                {
                    **self.preparation,
                    "model": {"type": "BPE", "vocab": {}, "merges": []},
                }
            )
        )

    @cached_property
    def _word_ids(self) -> arrays.BatchCache:
        return arrays.BatchCache(lambda words: self._merge(self._prepare_words(words)))

    def _encode_plain(self, texts: pa.Array) -> pa.ListArray:
        if self.preparation != PREPROCESSING_CONFIG:
            return self._merge(self._prepare(texts))
        indices, words = arrays.dictionary_encode(pc.ascii_split_whitespace(texts))
        return arrays.expand_indices(indices, self._word_ids(words))

    def _prepare(self, texts: pa.Array) -> pa.ListArray:
        """Normalise and pre-tokenise texts into byte strings. Merges apply only within each byte string."""
        normalizer = self._preparer.normalizer
        pre_tokenizer = self._preparer.pre_tokenizer
        normalized = map(
            normalizer.normalize_str if normalizer else str,
            arrays.to_python_list(texts),
        )
        pre_tokens = [
            [
                _token_to_bytes(token)
                for token, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
            for text in normalized
        ]
        return pa.array(pre_tokens, pa.list_(pa.binary()))

    def _prepare_words(self, words: pa.Array) -> pa.ListArray:
        """Preprocess like ``_prepare``, using a single regex pass for all words of normalisation-stable characters."""
        is_stable = pc.match_substring_regex(
            words, f"^[{NORMALIZATION_STABLE_CHARS}]*$"
        ).to_numpy(zero_copy_only=False)
        lines = "\n".join([*arrays.to_python_list(words.filter(is_stable)), ""]).lower()
        matches = pa.array(regex.findall(r"\n|" + WORD_PATTERN, lines), pa.string())
        is_pre_token = pc.not_equal(matches, "\n").to_numpy(zero_copy_only=False)
        rows = arrays.to_list_array(
            np.append(0, np.flatnonzero(~is_pre_token) + 1), matches.view(pa.binary())
        )
        combined = pa.concat_arrays(
            [
                arrays.filter_values(rows, is_pre_token),
                self._prepare(words.filter(~is_stable)),
            ]
        )
        return combined.take(
            np.where(is_stable, np.cumsum(is_stable), len(rows) + np.cumsum(~is_stable))
            - 1
        )

    def _merge(self, pre_tokens: pa.ListArray) -> pa.ListArray:
        indices, dictionary = arrays.dictionary_encode(pre_tokens)
        byte_buffer, offsets = arrays.get_byte_buffer(dictionary)
        symbols = self.inner_ids[byte_buffer]
        symbols[offsets[1:] - 1] = self.final_ids[byte_buffer[offsets[1:] - 1]]
        return arrays.expand_indices(indices, self.merges.apply(symbols, offsets))


def encode(text: Column | str, vocabulary: str = WORD_BPE) -> Column:
    """Encode text as token ids, without adding BOS or EOS tokens."""
    return map_texts(BpeCodec(vocabulary).encode, text, "array<int>")


def decode(ids: Column | str, vocabulary: str = WORD_BPE) -> Column:
    """Decode token ids to text, returning an empty string for null.

    If the tokenizer file has no decoder, tokens are joined with spaces.
    """
    codec = BpeCodec(vocabulary)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return codec.decode(batch)

    return arrow_udf(decode_batch, "string")(ids)


def encode_and_decode(text: Column | str, vocabulary: str = WORD_BPE) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, in one round trip to the Python worker."""
    return map_texts(
        BpeCodec(vocabulary).round_trip,
        text,
        "struct<ids: array<int>, decoded: string>",
    )
