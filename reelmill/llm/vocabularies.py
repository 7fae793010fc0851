"""Public tokenizer files. They are read on the driver and serialised with the tasks."""

import base64
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import tiktoken

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenisation pattern for the byte-level rank files, applied before BPE merging.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# That pattern overflows the stack on very long whitespace or non-whitespace runs, so they are encoded in chunks.
LONG_RUN_RE = re.compile(r"(\s{2048}|\S{2048})")


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class TiktokenVocabulary:
    """A byte-level vocabulary loaded from a ``.tiktoken`` rank file. Encodes any text losslessly."""

    def __init__(self, path: str):
        token_by_rank = {
            int(rank): token
            for token, rank in map(bytes.split, read_vocabulary(path).splitlines())
        }
        self.tokens = [
            base64.b64decode(token_by_rank.get(rank, b""))
            for rank in range(max(token_by_rank) + 1)
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        return tiktoken.Encoding(
            "ranks",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> list[int]:
        chunks = LONG_RUN_RE.split(text) if len(text) > 2048 else [text]
        return list(chain.from_iterable(map(self._encoding.encode_ordinary, chunks)))
