"""Nearest shapes: equal to a comparison of all pairs, whatever the block size."""

import numpy as np
import pytest

from wattlane.operators import similar


def all_pairs(rows, k):
    out = set()
    for group, i, a in rows:
        near = sorted((round(float(np.linalg.norm(np.subtract(a, b))), 6), j) for g, j, b in rows if g == group and j != i)
        out |= {(group, i, rank, j, d) for rank, (d, j) in enumerate(near[:k], 1)}
    return out


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_equals_comparison_of_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 5, (6, 4))
    # Steps of a quarter make equal distances and equal shapes common.
    rows = [("ab"[i % 7 == 0], i, [float(x) for x in centres[i % 6] + rng.integers(0, 4, 4) / 4]) for i in range(120)]
    rows += [("alone", 500, [1.0] * 4), ("two", 501, [1.0] * 4), ("two", 502, [2.0] * 4)]
    table = spark.createDataFrame(rows, "kind string, id bigint, shape array<double>")
    found = [tuple(r) for r in similar.nearest_shapes(table, "kind", 4, 3, block_rows).collect()]
    assert len(found) == len(set(found)) and set(found) == all_pairs(rows, 3)


def test_no_shapes(spark):
    table = spark.createDataFrame([], "kind string, id bigint, shape array<double>")
    assert similar.nearest_shapes(table, "kind", 4, 3).count() == 0
