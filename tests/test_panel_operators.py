"""Small table helpers and column roles against pandas on made-up rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from conftest import normalise
from panelfx.operators import fe, panel


def test_as_panel_roles(spark):
    # Made-up readings: a never-treated unit coded 1000, one coded NULL, a NaN outcome.
    src = spark.createDataFrame(
        [("A", 10, 12, 1.0, 2.0, 7), ("A", 12, 12, float("nan"), 1.0, 7), ("B", 11, 1000, 3.0, None, 8),
         ("C", 13, None, 4.0, 1.5, 9)],
        "code string, t long, adopt int, out double, w double, grp long")
    got = panel.as_panel(src, panel.PanelSpec(unit="code", period="t", cohort="adopt", y="out", weight="w",
                                              cluster="grp")).toPandas()
    assert list(got.columns) == ["unit", "period", "cohort", "treated", "rel_time", "y", "weight", "cluster"]
    a = got.set_index(["unit", "period"])
    assert a.loc[("A", 10), "rel_time"] == -2 and not a.loc[("A", 10), "treated"]
    assert a.loc[("A", 12), "treated"] and math.isnan(a.loc[("A", 12), "y"])
    assert pd.isna(a.loc[("B", 11), "cohort"]) and not a.loc[("B", 11), "treated"]
    assert pd.isna(a.loc[("C", 13), "rel_time"])
    no_w = panel.as_panel(src, panel.PanelSpec(unit="code", period="t", cohort="adopt", y="out")).toPandas()
    assert (no_w["weight"] == 1.0).all() and (no_w["cluster"] == no_w["unit"]).all()


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, True), (2, None, False), (3, 4.0, True), (4, float("nan"), False)],
                               "k int, v double, treated boolean")
    assert sorted(r[0] for r in panel.complete_cases(df, ["v"]).collect()) == [1, 3]
    assert sorted(r[0] for r in panel.treatment_sample(df, True).collect()) == [1, 3]
    assert sorted(r[0] for r in panel.treatment_sample(df, False).collect()) == [2, 4]
    shares = panel.normalize_by_total(panel.complete_cases(df, ["v"]), "v").toPandas()
    assert shares["v_share"].tolist() == pytest.approx([1 / 3, 2 / 3])
    other = spark.createDataFrame([(1, 9.0, "x"), (3, 8.0, "y")], "k int, v double, tag string")
    joined = panel.side_by_side(df, other, ["k"]).toPandas()
    assert set(joined.columns) == {"k", "v_left", "treated", "v_right", "tag"}
    assert len(joined) == 4 and joined.set_index("k").loc[1, "v_right"] == 9.0
    both = panel.append_rows(df.select("k", "v"), other.select("k", "tag")).toPandas()
    assert len(both) == 6 and set(both.columns) == {"k", "v", "tag"}
    exp = pd.DataFrame({"k": [1, 2, 3, 4, 1, 3], "v": [2.0, None, 4.0, float("nan"), None, None],
                        "tag": [None, None, None, None, "x", "y"]})
    assert normalise(both[["k", "v", "tag"]]) == normalise(exp)


def test_dense_ids_without_reused_shuffles(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keys = spark.range(0, 300_000).selectExpr("hash(id) AS k").distinct()
        ids = panel.dense_ids(keys, "k", "n").toPandas().sort_values("k")
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert ids["n"].tolist() == list(range(1, len(ids) + 1))
