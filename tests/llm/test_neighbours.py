"""Test the nearest-neighbour block join against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from airshed.llm.neighbours import Quantised, find_nearest_neighbours
from airshed.session import create_small_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    }
    result = []
    for query_id, query in (row for row in valid_rows if row[0] % 20 == 0):
        candidates = [
            row
            for row in valid_rows
            if row[0] != query_id and len(row[1]) == len(query)
        ]
        scored = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("block_rows", [8_192, 16])
def test_matches_brute_force_on_edge_cases(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 12)) * rng.choice([1e-30, 0.9, 1, 1.1], (600, 1))
    vectors[::3] = vectors[1] = 2 * rng.normal(size=12)
    vectors[::6] += rng.normal(size=(100, 12)) * 1e-5
    vectors[7, 0] = 1e30
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    ones = [1.0] * 11
    rows += [
        rows[3],
        rows[20],
        (None, [9.0, *ones]),
        (620, None),
        (640, []),
        (660, [0.0] * 12),
        (680, [None, *ones]),
    ]
    rows += [(700, [math.nan, *ones]), (720, [-math.inf, *ones]), (740, [1.0])]
    rows += [(-20, [1.0, 2.0]), (-21, [2.0, 1.0]), (-22, [-1.0, 0.0])]

    embeddings = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    result = find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20, block_rows=block_rows
    )
    assert sorted(map(tuple, result.collect())) == brute_force_knn(rows, 20)


@pytest.mark.parametrize("dimension", [1, 64, 2_000])
def test_quantised_score_bounds_are_valid_and_tight(dimension):
    left, right = np.random.default_rng(dimension).standard_t(5, (2, 100, dimension))
    lower, upper = Quantised.of(left).score_bounds(Quantised.of(right))
    assert ((lower <= left @ right.T) & (left @ right.T <= upper)).all()
    assert (
        np.median(
            (upper - lower)
            / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        )
        < 0.1
    )
