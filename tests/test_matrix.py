"""Test sparse matrix-vector products against dense NumPy results."""

import math

import numpy as np
import pytest

from civitally.plans.matrix import matrix_power_iteration, matrix_vector_product
from tests.support import assert_same_rows


def add_elements(folder, cells, vector_entries, extra_rows=()):
    elements = [("matrix", *cell) for cell in cells] + [
        ("vector", None, *entry) for entry in vector_entries
    ]
    folder.add(
        "matrix_elements", [(n, *row) for n, row in enumerate([*elements, *extra_rows])]
    )


def test_product_sums_duplicate_entries_and_keeps_empty_rows(spark, folder, any_size):
    cells = [(1, 1, 2.0), (1, 1, 1.0), (1, 2, -1.0), (2, 3, 5.0)]
    invalid = [
        ("matrix", None, 8, 1.0),
        ("matrix", 8, 1, math.nan),
        ("vector", None, 8, math.inf),
        ("vector", 8, None, 1.0),
        ("tensor", 8, 8, 1.0),
    ]
    add_elements(
        folder, cells, [(1, 1.0), (1, 1.0), (2, 4.0)], [("vector", 9, 4, 0.0), *invalid]
    )
    product = matrix_vector_product(spark, folder.path)
    assert_same_rows(product, [(1, 2.0), (2, 0.0), (3, 0.0), (4, 0.0)])


def test_product_matches_numpy_with_dense_row_and_column(spark, folder, any_size):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 40)) * (rng.random((40, 40)) < 0.05)
    matrix[:, 0], matrix[1], vector = rng.normal(size=(3, 40))
    cells = [(int(i), int(j), matrix[i, j]) for i, j in zip(*matrix.nonzero())]
    add_elements(folder, cells, enumerate(vector))
    assert_same_rows(
        matrix_vector_product(spark, folder.path), enumerate(matrix @ vector)
    )


def test_power_iteration_matches_numpy(spark, folder, any_size):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 30)) * (rng.random((30, 30)) < 0.2)
    matrix[:, 0], matrix[7] = rng.normal(size=30), 0
    vector = rng.normal(size=30)
    # At these scales a naive product would overflow and the vector norm would underflow.
    cells = [(int(i), int(j), matrix[i, j] * 1e200) for i, j in zip(*matrix.nonzero())]
    add_elements(folder, cells, enumerate(vector * 1e-200))
    for _ in range(7):
        vector = matrix @ vector
        vector /= np.linalg.norm(vector)
    assert_same_rows(
        matrix_power_iteration(spark, folder.path, steps=7), enumerate(vector)
    )


@pytest.mark.parametrize("cells", [[(1, 2, 3.0)], [(1, 2, 0.1), (1, 2, -0.1)]])
def test_power_iteration_returns_zero_vector_for_zero_product(spark, folder, cells):
    add_elements(folder, cells, [(2, 1.0)])
    assert_same_rows(
        matrix_power_iteration(spark, folder.path, steps=3), [(1, 0.0), (2, 0.0)]
    )
