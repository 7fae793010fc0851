"""Tests for model quality on held-out ids, label leakage and robustness to edge-case input."""

from hashlib import md5

import numpy as np
import pytest

from reelmill.plans.models import features, jobs
from reelmill.plans.shared_sql import FILMS_CTE, VALID_ID_EXPR
from tests.support import (
    assert_same_rows,
    write_input_tables,
    create_df,
    load,
    read_job_metrics,
    run_sql,
)


def held_out(title_id: str) -> bool:
    return md5(title_id.encode()).hexdigest()[0] in "0123"


def held_out_or_unlabeled(
    examples: list[dict], key_col: str, label_col: str
) -> list[tuple]:
    return [
        (row[key_col], row[label_col])
        for row in examples
        if held_out(row["title_id"]) or row[label_col] is None
    ]


def test_listing_match(spark, data, sample, out):
    predictions = jobs.learn_listing_match(spark, data, out).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        held_out_or_unlabeled(load(data, "match_labels"), "label_id", "is_match"),
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    accuracy = np.mean(
        [
            row.predicted == row.is_match
            for row in predictions
            if row.is_match is not None
        ]
    )
    assert read_job_metrics(out, "learn_listing_match")[0]["accuracy"] == pytest.approx(
        accuracy
    )
    assert read_job_metrics(out, "learn_listing_match")[0]["iterations"] > 0
    assert accuracy >= 0.8 or data != sample


def test_movie_kind(spark, data, sample, out):
    ids_query = (
        f"SELECT DISTINCT titleid AS title_id FROM title_akas WHERE {VALID_ID_EXPR}"
    )
    labels_query = f"SELECT title_id, lower(kind) = 'movie' AS is_movie FROM ({ids_query}) LEFT JOIN title_kinds USING (title_id)"
    predictions = jobs.learn_movie_kind(spark, data, out).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        held_out_or_unlabeled(
            run_sql(data, labels_query).to_pylist(), "title_id", "is_movie"
        ),
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    positive_scores, negative_scores = (
        [row.score for row in predictions if row.is_movie is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert read_job_metrics(out, "learn_movie_kind")[0][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.05)
    assert auc >= 0.8 or data != sample


def test_name_count_features_do_not_saturate(spark):
    rows = [
        {"titleid": "tt0000001", "title": str(i), "types": f"type {i % 90}"}
        for i in range(5000)
    ]
    (feature_row,) = features.build_id_features(
        create_df(spark, "title_akas", rows)
    ).collect()
    assert (
        np.expm1(feature_row.numbers[0]) == pytest.approx(5000, rel=0.4)
        and len(feature_row.name_types) == 90
    )


def test_missing_ratings(spark, data, sample, out):
    films = run_sql(
        data, f"WITH {FILMS_CTE} SELECT title_id, rating FROM films"
    ).to_pylist()
    predictions = jobs.learn_missing_ratings(spark, data, out).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        held_out_or_unlabeled(films, "title_id", "rating"),
    )
    assert all(0 <= row.predicted <= 10 for row in predictions)
    train_mean = np.mean(
        [
            film["rating"]
            for film in films
            if film["rating"] is not None and not held_out(film["title_id"])
        ]
    )
    y_true, y_pred = np.array(
        [row[1:] for row in predictions if row.rating is not None]
    ).T
    rmse, baseline_rmse = (
        np.sqrt(np.mean((y_true - estimate) ** 2)) for estimate in (y_pred, train_mean)
    )
    assert read_job_metrics(out, "learn_missing_ratings")[0]["rmse"] == pytest.approx(
        rmse
    )
    assert rmse <= 0.85 * baseline_rmse or data != sample


@pytest.mark.parametrize(
    "job, table, key, change",
    [
        (jobs.learn_listing_match, "match_labels", "title_id", {"is_match": True}),
        (jobs.learn_movie_kind, "title_kinds", "title_id", {"kind": "game"}),
        (jobs.learn_missing_ratings, "movie_records", "titleid", {"userrating": "1"}),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, odd, tmp_path, job, table, key, change
):
    tables = {
        name: load(odd, name)
        for name in ("match_labels", "title_akas", "title_kinds", "movie_records")
    }
    relabeled_rows = [
        {**row, **change} if row[key] is not None and held_out(row[key]) else row
        for row in tables[table]
    ]
    assert relabeled_rows != tables[table]
    data_dirs = odd, write_input_tables(tmp_path, **{**tables, table: relabeled_rows})
    scores_before, scores_after = (
        {row[0]: row[2] for row in job(spark, data_dir).collect()}
        for data_dir in data_dirs
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-6)
