"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
import random
import re
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelmill.llm import arrays, bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_random_texts,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import create_df, load

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def reference_encodings(name: str, texts: list[str | None]) -> list[dict]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        {
            "ids": encoding.ids,
            "decoded": tokenizer.decode(encoding.ids, skip_special_tokens=False),
        }
        for encoding in encodings
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_random_texts_match_reference(name):
    codec = bpe.BpeCodec(name)
    texts = generate_random_texts(1500)
    for batch in (texts[:2000], texts[1000:], [""]):
        assert codec.round_trip(pa.array(batch)).to_pylist() == reference_encodings(
            name, batch
        )


def test_normalization_stable_chars_match_reference_across_contexts():
    chars = re.findall(
        f"[{bpe.NORMALIZATION_STABLE_CHARS}]", "".join(map(chr, range(0xD800)))
    )
    texts = [f"a{char}b 1{char}. 가{char}{char}'s" for char in chars]
    assert bpe.BpeCodec().round_trip(
        pa.array(texts)
    ).to_pylist() == reference_encodings(TOKENIZER_FILES[0], texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_very_long_words_match_reference(name):
    rng = random.Random(2)
    alphabets = [
        "abcdefghijklmnopqrstuvwxyz",
        "ab",
        "-=.*!",
        ["th", "e", "in", "é", "o" * 300, "a" * 77, "ha" * 150],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (200, 3000)
    ]
    texts.append("".join(rng.choices(alphabets[0], k=300_000)))
    assert bpe.BpeCodec(name).round_trip(
        pa.array(texts)
    ).to_pylist() == reference_encodings(name, texts)


def test_merge_creating_higher_priority_pair_applies_one_occurrence_at_a_time():
    a, b, ab, aba = range(4)
    table = bpe.MergeTable(np.array([[ab, a, aba], [a, b, ab]]), size=4, longest=3)
    assert table.apply(
        np.array([a, b, a, b, a, b]), np.array([0, 4, 6])
    ).to_pylist() == [[aba, b], [ab]]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_separate_encode_and_decode_handle_edge_cases(spark, name):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "coded"
    )
    round_trip_df = docs.withColumn("ids", bpe.encode("text", name)).withColumn(
        "decoded", bpe.decode("ids", name)
    )
    rows = round_trip_df.orderBy("doc_id").select("ids", "decoded").collect()
    assert [row.asDict() for row in rows] == reference_encodings(name, EDGE_CASE_TEXTS)
    assert (
        create_documents_df(spark, [])
        .select(bpe.encode_and_decode("text", name))
        .collect()
        == []
    )


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[1]))
    truncated_ids = tokenizer.encode("a😀").ids[:-1]
    df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, -1, 99_999, 65],), (truncated_ids,)],
    )
    decoded = df.select(bpe.decode(col("ids"), TOKENIZER_FILES[1])).collect()
    assert [row[0] for row in decoded] == [
        "",
        "",
        "ab",
        tokenizer.decode(truncated_ids),
    ]


def test_rejects_unsupported_tokenizer_files(tmp_path):
    spec = json.loads(Path(tokenizer_file(TOKENIZER_FILES[0])).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(str(tmp_path / "other.json"))


def test_batch_cache_resets_when_full():
    cache = arrays.BatchCache(lambda keys: keys.cast(pa.int64()), capacity=60)
    for start in range(0, 30, 2):
        numbers = list(range(start, start + 3))
        assert cache(pa.array(map(str, numbers))).to_pylist() == numbers
        assert len(cache.keys) <= 7


def test_sample_digests_match_reference(spark, sample):
    docs = load(sample, "documents")
    actual = collect_by_id(queries.bpe_round_trip(spark, sample))
    for doc, expected in zip(
        docs,
        reference_encodings(TOKENIZER_FILES[0], [doc["text"] for doc in docs]),
        strict=True,
    ):
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, expected["ids"])), expected["decoded"])
        )
        assert tuple(actual[doc["doc_id"]]) == (
            doc["doc_id"],
            len(expected["ids"]),
            *digests,
        )
