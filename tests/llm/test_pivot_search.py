"""Tests for exact top-k vector search with a pivot table."""

import numpy as np

from tests.llm.support import assert_matches_definition, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows
from tillworks.llm import pivot_search, queries
from tillworks.llm.corpus import read_table
from tillworks.operators.frames import literal_frame


def search(spark, records, k=3):
    df = literal_frame(spark, records, "vec_id bigint, embedding array<float>")
    vectors = pivot_search.quantize(with_conflicting_columns(df))
    is_query = vectors.vec_id % 5 == 0
    return pivot_search.top_k(vectors, is_query, k, query_block=4, candidate_block=16)


def brute_force_neighbors(records, k=3):
    padded = [
        np.floor(256 * np.float32([*vector, 0, 0, 0, 0][:4])) for _, vector in records
    ]
    scores = np.int64(padded) @ np.int64(padded).T
    for i, (query_id, _) in enumerate(records):
        candidates = [
            (-int(scores[i, j]), row[0]) for j, row in enumerate(records) if j != i
        ]
        for rank, (neg_score, vec_id) in enumerate(
            sorted(candidates)[:k] if query_id % 5 == 0 else []
        ):
            yield query_id, rank + 1, vec_id, -neg_score


def test_top_k_matches_brute_force_with_ties_duplicates_and_ragged_vectors(spark):
    rng = np.random.default_rng(1)
    valid = [(i, (rng.integers(-2, 3, 3) / 3).tolist()) for i in range(-10, 60)]
    valid += [
        (60, []),
        (65, [0.5]),
        (70, [1e5, 1e5, 0.0, 7.0]),
        valid[15],
        (71, [-1e-9] * 3),
    ]
    invalid = [None, [1.0, None], [float("nan")], [float("-inf"), 0.0], [3e38]]
    records = [
        *valid,
        (None, [9.0]),
        *((100 + 5 * i, vector) for i, vector in enumerate(invalid)),
    ]
    assert_rows_equal(search(spark, records), brute_force_neighbors(valid))


def test_top_k_prunes_distant_clusters_without_losing_neighbors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centers = np.vstack([np.eye(4), -np.eye(4)])
    points = centers[np.arange(320) % 8] + rng.normal(0, 0.02, (320, 4))
    records = list(enumerate(points.tolist()))
    original_fn = pivot_search.cells_in_reach
    cell_counts = []

    def counting_spy(*args):
        cell_counts.append((cells := original_fn(*args)).count())
        return cells

    monkeypatch.setattr(pivot_search, "cells_in_reach", counting_spy)
    assert_rows_equal(search(spark, records), brute_force_neighbors(records))
    n_cells = (64 // 4) * (320 // 16)
    assert cell_counts[0] < n_cells / 2


def test_top_k_matches_brute_force_with_many_identical_vectors(spark):
    rng = np.random.default_rng(4)
    records = [(i, rng.uniform(-1, 1, 3).tolist()) for i in range(40, 90)]
    records += [(i, [1.0, 1.0, 1.0]) for i in [*range(40), 0]]
    assert_rows_equal(search(spark, records), brute_force_neighbors(records))


def test_top_k_handles_fewer_than_k_candidates(spark):
    assert collect_rows(search(spark, [])) == []
    assert collect_rows(search(spark, [(0, [1.0]), (1, [-0.5])])) == [
        (0, 1, 1, -256 * 128)
    ]


def test_pivot_bounds_skip_most_dot_products_on_low_rank_data():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(5000, 4)) @ rng.normal(size=(4, 64))
    vectors = np.int64(256 * points / np.linalg.norm(points, axis=1, keepdims=True))
    distances = pivot_search.pivot_distances(
        vectors, pivot_search.choose_pivots(vectors[:500], 32)
    )
    ids = np.arange(len(vectors))
    block = pivot_search.CandidateBlock(ids, vectors, distances)
    for query_id in range(50):
        ranking = np.lexsort((ids, -(vectors @ vectors[query_id])))
        neighbors, _ = block.best(
            vectors[query_id], distances[query_id], ids != query_id, 5
        )
        assert neighbors.tolist() == ranking[ranking != query_id][:5].tolist()
    assert block.n_scored < 0.02 * 50 * len(vectors)


def test_nearest_vectors_matches_definition_on_sample(spark, sample):
    embeddings = read_table(spark, sample, "embeddings")
    result = queries.nearest_vectors(spark, sample)
    assert_matches_definition(result, "nearest_vectors", embeddings=embeddings)
