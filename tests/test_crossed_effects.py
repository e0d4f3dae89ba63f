"""Two crossed effects against dense least squares."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfx.operators import crossed


def dense(rows: np.ndarray) -> tuple[float | None, float | None, int]:
    """Coefficient, clustered error and number of effects for rows (a, b, cluster, y, x)."""
    a, b, cluster, y, x = rows.T
    z = np.hstack([(a[:, None] == np.unique(a)).astype(float), (b[:, None] == np.unique(b)).astype(float)])
    effects = int(np.linalg.matrix_rank(z))
    project = z @ np.linalg.pinv(z)
    zx, zy = x - project @ x, y - project @ y
    if zx @ zx < 1e-9:
        return None, None, effects
    coef = zx @ zy / (zx @ zx)
    score = np.array([((zy - coef * zx) * zx)[cluster == c].sum() for c in np.unique(cluster)])
    n, g = len(rows), len(score)
    if g < 2 or n <= 1 + effects:
        return coef, None, effects
    return coef, np.sqrt(g / (g - 1) * (n - 1) / (n - 1 - effects) * (score @ score)) / (zx @ zx), effects


def fitted(spark, rows: np.ndarray) -> crossed.CrossedFit:
    table = spark.createDataFrame([(int(a), int(b), int(c), float(y), float(x)) for a, b, c, y, x in rows], "a long, b long, c long, y double, x double")
    return crossed.crossed_regression(table, "y", "x", "a", "b", cluster="c", count_effects=True)


@pytest.mark.parametrize("shape", ["chain", "two groups", "single rows"])
def test_against_dense(spark, shape):
    rng = np.random.default_rng(len(shape))
    if shape == "chain":
        # Each level of b is shared by two neighbours in a chain of 60 levels of a.
        a = np.repeat(np.arange(60), 6)
        b = a + np.tile([0, 0, 0, 1, 1, 1], 60)
    else:
        a, b = rng.integers(0, 8, 300), rng.integers(0, 9, 300)
        b = np.where(a < 4, b % 4, 4 + b % 5)
        if shape == "single rows":
            a[:20], b[:20] = np.arange(100, 120), np.arange(20) % 4
    x = rng.normal(size=len(a)) + 0.1 * a
    rows = np.stack([a, b, rng.integers(0, 25, len(a)), 0.7 * x + np.sin(a) + 0.3 * b + rng.normal(size=len(a)), x], 1)
    got = fitted(spark, rows)
    coef, se, effects = dense(rows)
    assert (got.coef, got.se, got.n_effects) == (pytest.approx(coef, rel=1e-7), pytest.approx(se, rel=1e-6), effects)
    assert got.steps <= 130


def test_nothing_left_to_estimate(spark):
    rows = np.array([(a, b, a, a + b, a - 2 * b) for a in range(4) for b in range(3)], float)
    assert fitted(spark, rows).coef is None
    few = np.array([(0, 0, 1, 1.0, 2.0), (0, 1, 1, 2.0, 5.0), (1, 0, 2, 3.0, 1.0), (1, 1, 2, 9.0, 3.0)])
    assert fitted(spark, few).se is None and fitted(spark, few).coef == pytest.approx(dense(few)[0])


def test_effects_are_found_per_level(spark):
    rng = np.random.default_rng(3)
    rows = [(a, b, float(rng.uniform(1, 2)), float(np.sin(a) + b * b)) for a in range(9) for b in range(4) if (a + b) % 3]
    cells = spark.createDataFrame(rows, "a long, b long, W double, y double")
    others, found, _ = crossed._effects(cells, "a", "b", 4, ["y"], 1e-10)
    of_a, of_b = (dict(map(tuple, t.collect())) for t in (others, found))
    assert (len(of_a), len(of_b)) == (9, 4)
    assert [of_a[a] + of_b[b] for a, b, _, _ in rows] == pytest.approx([y for *_, y in rows], abs=1e-7)
    assert crossed.linked_groups(cells, "a", "b", 4) == 1


def test_levels_with_common_partners_lie_together(spark):
    # 40 regions of 12 areas and 10 days; each area meets all days of its region.
    rows = [(100 * area + region, 100 * region + day) for area in range(12) for region in range(40) for day in range(10)]
    pieces = spark.createDataFrame(rows, "area long, day long")
    placed = crossed._side_by_side(pieces, "area", "day", 480, 20).withColumn("part", F.spark_partition_id()).cache()
    assert sorted(map(tuple, placed.select("area", "day").collect())) == sorted(rows)
    assert placed.select("area", "part").distinct().count() == 480
    # A day's partial sums come from one partition, or two where a region is cut; hashed areas would lie in up to 12.
    assert placed.select("day", "part").distinct().count() <= 2 * 400
    assert placed.select("part").distinct().count() > 10
