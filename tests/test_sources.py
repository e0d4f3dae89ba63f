"""Scans and sinks: Stata files decoded in parallel, tab-separated round trip."""

from __future__ import annotations

import pandas as pd

from panelfx.sources import tables


def test_read_dta_round_trip(spark, tmp_path):
    # Made-up extracts written as two Stata files.
    a = pd.DataFrame({"pca_id": [1, 2], "time": [480, 481], "y": [0.5, float("nan")]})
    b = pd.DataFrame({"pca_id": [3], "time": [482], "y": [1.25]})
    a.to_stata(tmp_path / "part1.dta", write_index=False)
    b.to_stata(tmp_path / "part2.dta", write_index=False)
    got = tables.read_dta(spark, str(tmp_path / "*.dta"), "pca_id long, time long, y double").toPandas()
    got = got.sort_values("pca_id").reset_index(drop=True)
    assert got["pca_id"].tolist() == [1, 2, 3]
    assert got["time"].tolist() == [480, 481, 482]
    assert got["y"].iloc[0] == 0.5 and pd.isna(got["y"].iloc[1]) and got["y"].iloc[2] == 1.25


def test_tsv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, None)], "k int, s string, v double")
    path = tables.write_tsv(df, str(tmp_path / "out"))
    back = tables.read_tsv(spark, path, "k int, s string, v double").toPandas().sort_values("k")
    assert back["k"].tolist() == [1, 2]
    assert back["s"].iloc[0] == "a" and pd.isna(back["s"].iloc[1]) and pd.isna(back["v"].iloc[1])
