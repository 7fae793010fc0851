"""Small synthetic corpora for the tests."""

import os
import random
from pathlib import Path

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Tokenizer edge cases: contractions, case mappings, combining marks, unusual whitespace and special tokens.
FRAGMENTS = [
    *"abAB '1.,!\n\t\0\x1c\x85\xa0İΣßé́▁😀漢한가",
    "'s",
    "'ll",
    "aaaaaaa",
    " " * 5,
    " " * 20,
    "<|endoftext|>",
    "<|startoftext|>",
    "<s>",
    "<0x41>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "a" * 50_001,
    " " * 30_000,
    "word after word " * 20_000,
    "same",
    "same",
]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_random_texts(count: int) -> list[str]:
    """Generate ``count`` texts from random fragments and another ``count`` from random code points."""
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]
    code_point_ranges = range(0xD800), range(0x10000, 0x20000), [32]
    return texts + [
        "".join(chr(rng.choice(rng.choice(code_point_ranges))) for _ in range(20))
        for _ in range(count)
    ]


def create_documents_df(spark, texts, lang="en"):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, lang, "test", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df, *names: str):
    """Add columns whose names could collide with an operator's internal columns."""
    for name in ("row", "count", "size", "label", "odd.name", *names):
        df = df.withColumn(name, lit(f"my {name}"))
    return df


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
