"""Test code lengths against a reference PPM coder, and language identification on held-out documents."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import frames, language_id, queries
from reelmill.llm.context_trees import extract_byte_ngrams, build_full_trees
from reelmill.llm.language_id import MAX_NGRAMS_PER_TASK
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, load, override_spark_conf

TRAINING_TEXTS = ["abracadabra", "Cadabra à la carte", "a", ""]


def contexts(text: str, order: int):
    """Yield each byte of the lowercased text with its preceding contexts, longest first."""
    padded = b"\xff" * order + text.lower().encode()
    for pos in range(order, len(padded)):
        yield padded[pos], [padded[pos - depth : pos] for depth in range(order, -1, -1)]


def reference_bits(text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for byte, byte_contexts in (
        step
        for training_text in TRAINING_TEXTS
        for step in contexts(training_text, order)
    ):
        for context in byte_contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, byte_contexts in contexts(text, order):
        excluded = set()
        for context in byte_contexts:
            counts = {
                symbol: count
                for symbol, count in counts_by_context[context].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    "order, task_grams",
    [
        (0, 1),
        (3, MAX_NGRAMS_PER_TASK),
        (6, MAX_NGRAMS_PER_TASK),
        (2, 1),
        (3, 8),
        (6, 8),
    ],
)
def test_code_lengths_match_reference(spark, order, task_grams):
    texts = ["abra", "b", "la carte à dada", "zebra ж", "ABRACADABRA" * 3]
    model = language_id.train(
        create_documents_df(spark, TRAINING_TEXTS), order, task_grams
    )
    predictions = collect_by_id(
        language_id.identify_languages(create_documents_df(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        assert predictions[doc_id].bits_per_byte * len(text.encode()) == pytest.approx(
            reference_bits(text, order)
        )
    [tree] = build_full_trees(model.counts.rows.toArrow(), model.languages, order)
    for ngram in extract_byte_ngrams(pa.array(texts), order)[0]:
        assert np.exp2(
            -tree.code_lengths(ngram & ~255 | np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("task_grams", [MAX_NGRAMS_PER_TASK, 4])
def test_identify_languages_handles_edge_cases_and_ties(spark, task_grams):
    train_rows = [
        (1, "same words", "nl"),
        (2, "same words", "af"),
        (3, "unlabelled", None),
        (None, None, "xx"),
    ]
    model = language_id.train(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, train_rows), "gram"),
        task_grams=task_grams,
    )
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3"]),
        (None, "same"),
        (None, "same"),
        (4, "7"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, input_rows), "number", "bits", "verdict"
    )
    expected = [
        (
            (doc_id, "af", 0.5)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in input_rows
    ]
    assert_same_rows(
        language_id.identify_languages(docs, model).drop("bits_per_byte"), expected
    )
    assert (
        language_id.identify_languages(create_documents_df(spark, []), model).collect()
        == []
    )


def test_model_trained_on_empty_corpus(spark):
    model = language_id.train(create_documents_df(spark, []))
    docs = create_documents_df(spark, ["word", "123", None])
    assert {
        row.lang_pred for row in language_id.identify_languages(docs, model).collect()
    } == {"und"}
    assert list(collect_by_id(language_id.filter_languages(docs, model))) == [0]


@pytest.mark.parametrize("task_grams", [MAX_NGRAMS_PER_TASK, 20_000])
def test_known_languages_are_kept_and_others_rejected(spark, sample, task_grams):
    long_docs = [doc for doc in load(sample, "documents") if doc["n_chars"] > 300]
    model = language_id.train(
        create_df(spark, DOCUMENT_SCHEMA, long_docs[100:]), task_grams=task_grams
    )
    assert len(model.languages) == 4 and model.fits_a_task == (
        task_grams == MAX_NGRAMS_PER_TASK
    )
    unknown_language_docs = [
        (-1, "Совсем другой язык, которого модель не видела", "en"),
        (-2, None, "en"),
        (-3, "12 34", "en"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, long_docs[:100] + unknown_language_docs),
        "score",
        "number",
        "rare",
    )
    assert_same_rows(
        language_id.filter_languages(docs, model), docs.filter("doc_id >= 0")
    )
    assert {
        row.lang for row in language_id.filter_languages(docs, model, ["de"]).collect()
    } == {"de"}


def test_partitioned_model_matches_in_memory_model(spark, sample, monkeypatch):
    docs = queries.read_table(spark, sample)
    model = language_id.train(docs)
    expected = collect_by_id(language_id.identify_languages(docs, model))
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_by_id(
            language_id.identify_languages(
                docs, replace(model, task_grams=model.counts.count // 5)
            )
        )
    assert actual.keys() == expected.keys()
    for doc_id, row in expected.items():
        assert actual[doc_id].lang_pred == row.lang_pred
        np.testing.assert_allclose(
            np.array(actual[doc_id][2:], float), np.array(row[2:], float), rtol=1e-9
        )


def test_held_out_accuracy(spark, sample):
    predictions = collect_by_id(queries.languages(spark, sample))
    docs = load(sample, "documents")
    hits = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        len(predictions) == len(docs)
        and len(hits) > len(docs) / 4
        and np.mean(hits) >= 0.98
    )
