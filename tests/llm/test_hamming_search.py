"""Test that probing is exact in Hamming space, and compare search results with brute force."""

import numpy as np
import pytest

from reelmill.llm import hamming_search, queries
from reelmill.llm.hamming_search import Coder, MultiIndex, build_index
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, to_multiset, create_df, load

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    result = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(matrix - matrix[ids == query_id]).sum(axis=1))
        nearest = sorted(
            zip(distances[ids != query_id].tolist(), ids[ids != query_id].tolist())
        )[:k]
        result += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return result


def recall(actual, expected) -> float:
    """Return the fraction of true neighbours retrieved with the correct distance."""
    hits = to_multiset((row[0], row[2], row[3]) for row in actual) & to_multiset(
        (row[0], row[2], row[3]) for row in expected
    )
    return hits.total() / len(expected)


@pytest.mark.parametrize("bits", [1, 13, 64])
def test_probing_finds_every_code_within_any_radius(bits):
    codes = (
        np.random.default_rng(1).integers(0, 2**64, 700, np.uint64)
        >> np.uint64(64 - bits)
    ).view(np.int64)
    index = MultiIndex(codes, bits)
    for code in codes[:3]:
        distances = np.array(
            [(int(other ^ code) % 2**64).bit_count() for other in codes]
        )
        for radius in range(bits + 2):
            assert (
                index.within(code, radius).tolist()
                == np.flatnonzero(distances <= radius).tolist()
            )


def test_learned_rotation_quantises_better_than_random_rotation(monkeypatch):
    sample = np.random.default_rng(2).normal(size=(300, 16)) * np.linspace(1, 3, 16)
    learned_projection = Coder.fit(sample).projection
    monkeypatch.setattr(hamming_search, "ROTATION_STEPS", 0)
    assert learned_projection.T @ learned_projection == pytest.approx(np.eye(16))
    assert (
        np.abs(sample @ learned_projection).sum()
        > 1.03 * np.abs(sample @ Coder.fit(sample).projection).sum()
    )


def test_outlier_does_not_cause_code_collisions():
    sample = np.random.default_rng(4).normal(size=(200, 32))
    sample[0] *= 1e30
    assert len(set(Coder.fit(sample).codes(sample))) == len(sample)


def test_recall_across_shards_with_many_duplicates(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(40, 96))[rng.integers(0, 40, 3000)] + 0.5 * rng.normal(
        size=(3000, 96)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(df, fit_rows=1000, shard_rows=700)
    actual = index.search(df.filter("vec_id % 50 = 0")).collect()
    expected = brute_force(vectors, range(0, 3000, 50))
    assert (
        index.radius < 24
        and len(actual) == len(expected)
        and recall(actual, expected) >= 0.9
    )
    assert_same_rows(
        index.brute_force(df.filter("vec_id % 50 = 0")).drop("hamming"), expected
    )


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        1: [1, 0],
        2: [0, 1],
        3: [0, -1],
        4: [-1, 0],
        5: [1, 0],
        6: [3e38, 3e38],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    rows = [
        *valid_vectors.items(),
        (2, [0, 1]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "code", "shard", "score"
    )
    assert_same_rows(
        build_index(vectors, count=1).search(vectors).drop("hamming"),
        brute_force(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = create_df(spark, VECTOR_SCHEMA, rows)
    assert build_index(vectors).search(vectors).collect() == []


def test_recall_on_sample_data(spark, sample):
    vectors = {row["vec_id"]: row["embedding"] for row in load(sample, "embeddings")}
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
    actual = queries.nearest_neighbours(spark, sample).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
