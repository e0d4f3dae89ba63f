"""The fixed-effects core against dense least squares: weights, unit slopes, gaps,
ordered dropping of collinear columns, partitioning, and the imputation SE."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from panelfx.operators import fe


def _panel(seed: int = 1, n_units: int = 25, n_periods: int = 12) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_units):
        for t in range(n_periods):
            if rng.random() < 0.15:
                continue  # gaps make the panel unbalanced
            cohort = [4, 7, None][i % 3]
            rows.append((i, t, i // 2, cohort, float(rng.normal()), float(rng.normal(2, 1)),
                         float(rng.uniform(0.2, 3.0))))
    p = pd.DataFrame(rows, columns=["unit", "period", "clu", "cohort", "e", "x", "w"])
    p["treated"] = p["cohort"].notna() & (p["period"] >= p["cohort"].fillna(99))
    p["rel"] = p["period"] - p["cohort"]
    p["y"] = 0.3 * p["unit"] % 1.7 + 0.1 * p["period"] + 0.5 * p["treated"] + 0.2 * p["x"] * (p["unit"] % 3) + p["e"]
    return p


def test_weighted_fit_with_unit_slopes(spark):
    p = _panel()
    df = spark.createDataFrame(p.astype({"cohort": "float64", "rel": "float64"})).withColumn(
        "d", F.col("treated").cast("double"))
    design = fe.Design(outcomes=["y"], shared="period", covariates=["d"], weight="w", cluster="clu",
                       absorb=fe.Absorb(cell="unit", group="unit", slope="x"))
    f = fe.fit(df, design)
    V = fe.contrast_vcov(f, fe.selector(f, "covariate"), k_params=1)
    absorb = np.hstack([bf.dummies(p["unit"]), bf.dummies(p["unit"]) * p["x"].to_numpy()[:, None]])
    X = np.hstack([bf.dummies(p["period"]), p["treated"].astype(float).to_numpy()[:, None]])
    beta, Vd, kept, _, _ = bf.dense_fit(X, p["y"].to_numpy(), w=p["w"].to_numpy(), absorb=absorb,
                                        cluster=p["clu"].to_numpy(), k_params=1)
    assert f.beta[-1, 0] == pytest.approx(beta[-1], rel=1e-9)
    assert np.sqrt(V[0, 0]) == pytest.approx(np.sqrt(Vd[-1, -1]), rel=1e-8)
    assert list(f.kept) == list(kept)


def test_ordered_dropping_and_partitions(spark):
    p = _panel(seed=2)
    pdf = p.astype({"cohort": "float64", "rel": "float64"})
    pdf["term"] = pdf["rel"].where(pdf["rel"] != -1)
    levels = sorted(pdf["term"].dropna().unique())
    X = np.hstack([bf.dummies(pdf["period"]), bf.event_indicators(pdf["term"], levels)])
    beta, _, kept, _, _ = bf.dense_fit(X, pdf["y"].to_numpy(), absorb=bf.dummies(pdf["unit"]))
    results = []
    for parts in (1, 3, 7):
        df = spark.createDataFrame(pdf).repartition(parts)
        f = fe.fit(df, fe.Design(outcomes=["y"], shared="period", terms=["term"], absorb=fe.Absorb("unit"),
                                 cluster="unit"), partitions=parts)
        assert list(f.kept) == list(kept)
        V = fe.contrast_vcov(f, fe.selector(f, "term"))
        results.append((f.beta[:, 0], np.diag(V)))
        got = f.beta[:, 0]
        both = ~np.isnan(beta)
        assert np.allclose(got[both], beta[both], atol=1e-9)
        assert np.isnan(got[~both]).all()
    for b, v in results[1:]:
        assert np.allclose(np.nan_to_num(b), np.nan_to_num(results[0][0]), atol=1e-10)
        assert np.allclose(v, results[0][1], atol=1e-10)


def test_dependent_columns_drop_in_declared_order():
    M = np.array([[2.0, 1.0, 3.0], [1.0, 1.0, 2.0], [3.0, 2.0, 5.0]])
    assert list(fe.ordered_cholesky_keep(M)) == [True, True, False]
    M2 = np.array([[1.0, 1.0, 0.0], [1.0, 1.0, 0.0], [0.0, 0.0, 2.0]])
    assert list(fe.ordered_cholesky_keep(M2)) == [True, False, True]


def test_tables_stay_small_whatever_the_batch():
    batches = [pd.DataFrame({"_grp": np.repeat(np.arange(k, k + 300), 7)}) for k in (0, 299)]
    tables = list(fe.whole_groups(iter(batches), 100))
    assert max(map(len, tables)) < 100 + 2 * 7
    assert pd.concat(tables)["_grp"].tolist() == pd.concat(batches)["_grp"].tolist()
    assert all(a["_grp"].iloc[-1] != b["_grp"].iloc[0] for a, b in zip(tables, tables[1:]))


def test_a_cohorts_units_never_meet_in_one_task(spark):
    rows = [(u, t, u % 3, float((7 * u + 3 * t) % 11)) for u in range(90) for t in range(5)]
    df = spark.createDataFrame(rows, "id long, year int, cohort int, y double")
    f = fe.fit(df, fe.Design(outcomes=["y"], shared="year", absorb=fe.Absorb("cohort"), cluster="id"))
    assert f.sums.count() == 3 * 5 and f.n_clusters == 90


def test_rows_stay_in_place_when_predicted(spark):
    df = spark.createDataFrame([(u, t, float(u + t)) for u in range(20) for t in range(4)], "id long, year int, y double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fitted = fe.fitted_part(fe.fit(df, fe.Design(outcomes=["y"], shared="year", absorb=fe.Absorb("id"))), df)
        assert "SortMergeJoin" not in fitted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
