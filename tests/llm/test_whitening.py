import math
import random

import numpy as np
import pytest

from window_metrics.llm.whitening import cross_products, whitened

SCHEMA = "vec_id long, embedding array<float>, n string, component int"


def vectors(seed: int, rows: int, dimensions: int) -> list[list[float]]:
    """Vectors around a few centres, each dimension with a spread of its own."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dimensions)) * np.linspace(0.05, 1.5, dimensions)
    return (centres[rng.integers(0, 5, rows)] + rng.normal(size=(rows, dimensions)) * 0.1).astype(np.float32).tolist()


def frame(spark, rows):
    return spark.createDataFrame([(i, row, "x", 7) for i, row in enumerate(rows)], SCHEMA)


def test_cross_products_are_exact():
    rng = np.random.default_rng(2)
    values = rng.integers(-5_000, 70_000, (131, 6)) * np.array([1, 3, 1 << 30, 0, 1, 7])
    whole = values.astype(object)
    sums, products = cross_products(values)
    assert sums == whole.sum(axis=0).tolist()
    assert products == (whole.T @ whole).tolist()


def test_rows_equal_plain_whitening(spark):
    rows = vectors(1, 300, 12)
    odd = [None, [None, *rows[0][1:]], [math.nan, *rows[0][1:]], [math.inf, *rows[0][1:]], [], [1.0], rows[3], rows[3]]
    sound = {i: row for i, row in enumerate([*rows, *odd]) if i < 300 or row is rows[3]}
    grid = {i: [math.floor(1024 * entry) + 100_000 for entry in row] for i, row in sound.items()}
    n, sums = len(grid), [sum(column) for column in zip(*grid.values(), strict=True)]
    centred = np.array(list(grid.values())) - np.array(sums) / n
    values, parts = np.linalg.eigh(centred.T @ centred / n)

    got = whitened(frame(spark, [*rows, *odd]).repartition(3)).collect()
    assert len(got) == 8 * n
    assert {row["n"] for row in got} == {n}
    assert max(row["identity_error"] for row in got) < 1e-9
    entries = np.empty((n, 8))
    at = {i: place for place, i in enumerate(grid)}
    for row in got:
        component = row["component"]
        assert row["deviation"] == sum((n * x - total) ** 2 for x, total in zip(grid[row["vec_id"]], sums, strict=True))
        assert math.isclose(row["explained"], values[-component] / values.sum(), rel_tol=1e-9)
        entries[at[row["vec_id"]], component - 1] = row["whitened"]
    expected = centred @ parts[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    signs = np.sign((entries * expected).sum(axis=0))
    assert np.allclose(entries * signs, expected, atol=1e-9)


def test_large_entries_stay_exact(spark):
    rng = random.Random(4)
    rows = [[rng.uniform(-1e9, 1e9), rng.uniform(-1e9, 1e9)] for _ in range(50)]
    data = spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    grid = [[math.floor(1024 * entry) + 100_000 for entry in row] for row in rows]
    sums = [sum(column) for column in zip(*grid, strict=True)]
    found = {row["vec_id"]: int(row["deviation"]) for row in whitened(data).collect()}
    assert found == {i: sum((50 * x - total) ** 2 for x, total in zip(row, sums, strict=True)) for i, row in enumerate(grid)}


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 3, [[]]])
def test_nothing_to_tell_apart(spark, rows):
    assert whitened(frame(spark, rows)).collect() == []
