import math

import numpy as np
import pytest

from takerate.llm import neighbours
from takerate.llm.neighbours import QuantizedVectors, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_neighbours_match_brute_force_across_blocks_scales_and_ties(
    make_docs, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 25)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(900, 16)) * rng.choice([1e-3, 1, 1e4], (900, 1))
    ).astype("f")
    vectors[::3] = vectors[0]
    vectors[1:90:3] = vectors[1] * (1 + 1e-6 * rng.normal(size=(30, 16)))
    vectors_df = make_docs(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)

    actual = nearest_neighbours(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, block_values=6400
    ).collect()

    expected = []
    for query_id in range(0, 900, 7):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest_ids = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        expected += [
            (query_id, rank, n, distances[n]) for rank, n in enumerate(nearest_ids, 1)
        ]
    assert [row[:3] for row in sorted(actual)] == [row[:3] for row in expected]
    assert [row.score for row in sorted(actual)] == pytest.approx(
        [row[3] for row in expected]
    )


def test_invalid_vectors_are_excluded(make_docs):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (3, [1.0]),
        (None, [3.0, 0.0]),
    ]
    vectors_df = make_docs(rows + list(enumerate(invalid_vectors, 10)), VECTORS_SCHEMA)
    assert sorted(nearest_neighbours(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, 5),
        (2, 1, 1, 5),
    ]


@pytest.mark.parametrize("length", [3, 64, 1500])
def test_quantized_distance_bounds_hold_and_are_tight(length):
    vectors = np.random.default_rng(2).normal(size=(60, length))
    quantized = QuantizedVectors(np.arange(60), vectors)
    lower, upper = quantized.distance_bounds(quantized)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)

    assert quantized.codes.dtype == np.int8
    assert ((lower <= distances) & (distances <= upper)).all()
    assert (upper - lower).mean() < 0.03 * distances.mean()
