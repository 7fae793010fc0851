"""Test the pairwise quality ranker's held-out accuracy and edge-case handling."""

import json

import numpy as np
import pytest

from reelmill.llm import quality_ranker, queries
from reelmill.llm.logistic import fit_logistic, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, load

GRADE_SCHEMA = "doc_id bigint, grade int"


def test_weights_are_recovered_from_noisy_comparisons():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    wins = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    learned_weights = fit_logistic(
        differences * np.where(wins, 1, -1)[:, None], np.ones(len(wins))
    )
    assert learned_weights == pytest.approx(true_weights, abs=0.1)


def test_adjacent_preference_pairs_recover_full_ranking(spark):
    texts = [
        " ".join("***" if pos < noise else f"w{pos}" for pos in range(60))
        for noise in range(0, 60, 6)
    ]
    pairs = [(doc_id, doc_id + 1) for doc_id in range(0, 10, 2)] + [(None, 1), (3, 999)]
    scores = collect_by_id(
        quality_ranker.merits(
            create_documents_df(spark, texts),
            create_df(spark, "better bigint, worse bigint", pairs),
        )
    )
    assert sorted(scores, key=lambda doc_id: -scores[doc_id].merit) == list(range(10))


def test_deserialized_ranker_scores_unseen_documents(spark):
    texts = [
        " ".join("***" if pos < noise else f"w{pos}" for pos in range(60))
        for noise in range(0, 60, 6)
    ]
    docs = create_documents_df(spark, [*texts, None])
    pairs = create_df(spark, "better int, worse int", [(0, 1), (2, 3), (0, 10)])
    ranker = quality_ranker.train(docs.filter("doc_id < 4 or text is null"), pairs)
    restored_ranker = quality_ranker.Ranker(**json.loads(json.dumps(vars(ranker))))
    assert_same_rows(restored_ranker.merits(docs), quality_ranker.merits(docs, pairs))
    scores = collect_by_id(restored_ranker.merits(docs.filter("doc_id >= 4")))
    assert sorted(scores, key=lambda doc_id: -scores[doc_id].merit) == list(
        range(4, 11)
    )


def test_pairs_prefer_higher_grade_and_pair_count_is_bounded(spark):
    grades = create_df(
        spark,
        GRADE_SCHEMA,
        [(doc_id, doc_id % 3) for doc_id in range(300)] + [(300, None), (None, 1)],
    )
    pairs = quality_ranker.preferences_from_grades(grades).collect()
    assert 300 < len(pairs) <= 610 and all(
        better % 3 > worse % 3 for better, worse in pairs
    )


@pytest.mark.parametrize("quantile, accepted", [(0, 10), (0.3, 7), (0.5, 6), (1, 0)])
def test_quantile_threshold_accepts_ties(spark, quantile, accepted):
    scored = create_df(
        spark,
        "merit double",
        [(raw_score,) for raw_score in (-4, -3, -2, -1, 0.07, 0.07, 0.07, 1, 2, 3)],
    )
    rows = quality_ranker.apply_quantile_threshold(scored, quantile).collect()
    assert sum(row.predicted for row in rows) == accepted
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


@pytest.mark.parametrize(
    "grades, accepts_words",
    [([], True), ([(4, 1), (5, None)], True), ([(4, 0), (4, 0)], False)],
)
def test_classify_handles_edge_cases_without_preference_pairs(
    spark, grades, accepts_words
):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "features", "score", "merit"
    )
    rows = quality_ranker.classify(
        docs.union(docs), create_df(spark, GRADE_SCHEMA, grades)
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.predicted
        == (accepts_words and bool((EDGE_CASE_TEXTS[row.doc_id] or "").split()))
        for row in rows
    )


def test_classify_returns_no_rows_for_empty_input(spark):
    assert (
        quality_ranker.classify(
            create_documents_df(spark, []),
            create_df(spark, GRADE_SCHEMA, [(1, 0), (2, 1)]),
        ).collect()
        == []
    )


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    scores = collect_by_id(queries.quality_scores(spark, sample))
    labels = load(sample, "labels")
    held_out_labels = [label for label in labels if scores[label["doc_id"]].held_out]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        label | {"quality": 1 - label["quality"]} if label in held_out_labels else label
        for label in labels
    ]
    create_df(spark, "doc_id bigint, quality int", flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == scores
