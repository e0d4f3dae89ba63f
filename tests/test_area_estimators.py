"""Estimators on the daily area panel against dense versions on made-up readings."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from conftest import assert_close
from panelfx.plans import area_estimates as ae
from panelfx.plans import area_panel as ap


@pytest.fixture(scope="module")
def panel(made_up) -> pd.DataFrame:
    con = duckdb.connect()
    for t in ("area_days", "areas"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{made_up}/{t}.parquet')")
    p = con.execute(ap.PREPARE_AREA_PANEL_SQL).df()
    p["cohort"] = p["cohort"].astype("float64")
    p["rel_time"] = p["rel_time"].astype("float64")
    p["date"] = pd.to_datetime(p["date"])
    return p


def rich(df: pd.DataFrame) -> np.ndarray:
    return np.hstack([bf.dummies(df["pca_month"]), bf.dummies(df["area_id"]) * df["x"].to_numpy()[:, None]])


def _dates(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(date=pd.to_datetime(df["date"]))


def test_residualize_rich_fe(spark, made_up, panel):
    obs = panel[panel["y"].notna()].reset_index(drop=True)
    Z = np.hstack([bf.dummies(obs["year"]), rich(obs)])

    def resid(v):
        return v - Z @ np.linalg.lstsq(Z, v, rcond=None)[0]
    exp = obs[["node_id", "date"]].assign(y_resid=resid(obs["y"].to_numpy()),
                                          d_resid=resid(obs["treated"].astype(float).to_numpy()))
    got = _dates(ae.residualize_rich_fe(spark, made_up).toPandas())
    assert_close(got, exp, ["node_id", "date"], ["y_resid", "d_resid"], tol=1e-7)


def test_weight_map_and_diagnosis(spark, made_up, panel):
    obs = panel[panel["y"].notna()].reset_index(drop=True)
    Z = np.hstack([bf.dummies(obs["year"]), rich(obs)])
    d = obs["treated"].astype(float).to_numpy()
    dr = d - Z @ np.linalg.lstsq(Z, d, rcond=None)[0]
    w = obs.assign(w=dr / (dr * dr).sum())
    assert w.loc[w["treated"], "w"].sum() == pytest.approx(1.0, abs=1e-8)
    cell = w.groupby([w["cohort"].fillna(-1), "period"]).agg(mean_weight=("w", "mean"), n_rows=("w", "size"))
    cell = cell.reset_index().rename(columns={"cohort": "c"})
    got = ae.twfe_weight_map(spark, made_up).toPandas()
    got["c"] = got["cohort"].fillna(-1)
    assert_close(got, cell, ["c", "period"], ["mean_weight", "n_rows"])
    for r in got.itertuples():
        status = "treated" if not pd.isna(r.cohort) and r.period >= r.cohort else "comparison"
        sign = "zero" if abs(r.mean_weight) < 1e-12 else ("positive" if r.mean_weight > 0 else "negative")
        assert r.label == f"{status}_{sign}"
    diag = ae.diagnose_area_panel(spark, made_up, out_dir=os.path.join(made_up, "_diag")).toPandas()
    diag["c"] = diag["cohort"].fillna(-1)
    assert_close(diag, got.drop(columns=["cohort"]), ["c", "period"], ["mean_weight", "n_rows"])


def _weighted_obs(panel):
    return panel[panel["y"].notna() & (panel["weight"] > 0)].reset_index(drop=True)


def test_es_twfe_weighted(spark, made_up, panel):
    wv = _weighted_obs(panel)
    lv = sorted(v for v in wv["rel_time"].dropna().unique() if -24 <= v <= 24 and v != -1)
    X = np.hstack([bf.dummies(wv["year"]), bf.event_indicators(wv["rel_time"], lv)])
    ny = wv["year"].nunique()
    args = dict(w=wv["weight"].to_numpy(), absorb=rich(wv), cluster=wv["cluster"].to_numpy())
    _, _, kept, _, _ = bf.dense_fit(X, wv["y"].to_numpy(), **args)
    beta, V, kept, _, _ = bf.dense_fit(X, wv["y"].to_numpy(), k_params=int(kept[ny:].sum()) + ny, **args)
    se = bf.se_of(beta, V, kept)
    exp = pd.DataFrame({"rel_time": lv, "coef": beta[ny:], "se": se[ny:]})
    assert_close(ae.es_twfe_weighted(spark, made_up).toPandas(), exp, ["rel_time"], ["coef", "se"], tol=1e-7)


def test_es_sunab_never(spark, made_up, panel):
    wv = _weighted_obs(panel)
    term = wv["cohort"].notna() & (wv["rel_time"] != -1)
    cells = sorted(set(zip(wv["cohort"][term], wv["rel_time"][term])))
    C = np.column_stack([((wv["cohort"] == g) & (wv["rel_time"] == e) & term).astype(float) for g, e in cells])
    X = np.hstack([bf.dummies(wv["year"]), C])
    beta, _, _, _, _ = bf.dense_fit(X, wv["y"].to_numpy(), w=wv["weight"].to_numpy(), absorb=rich(wv))
    bc = beta[wv["year"].nunique():]
    W = np.array([wv["weight"][(wv["cohort"] == g) & (wv["rel_time"] == e)].sum() for g, e in cells])
    rows = []
    for e in range(-12, 19):
        idx = [i for i, c in enumerate(cells) if c[1] == e and not np.isnan(bc[i])]
        rows.append((e, float(W[idx] / W[idx].sum() @ bc[idx]) if idx else None))
    exp = pd.DataFrame(rows, columns=["rel_time", "coef"])
    got = ae.es_sunab_never(spark, made_up).toPandas()
    assert_close(got, exp, ["rel_time"], ["coef"], tol=1e-7)
    assert (got["se"].dropna() > 0).all()


def test_att_gt_cross_section(spark, made_up, panel):
    wv = _weighted_obs(panel)
    yh = bf.untreated_fit(wv, unit="pca_month", period="year",
                          absorb_extra=bf.dummies(wv["area_id"]) * wv["x"].to_numpy()[:, None])
    r = wv.assign(res=wv["y"] - yh)
    r = r[r["res"].notna()]
    cell = r.assign(wr=r["weight"] * r["res"]).groupby([r["cohort"].fillna(-1).astype(int), "period"]).agg(
        wr=("wr", "sum"), w=("weight", "sum"))
    wm = {(int(k[0]), int(k[1])): v for k, v in (cell["wr"] / cell["w"]).items()}
    periods = sorted(int(p) for p in r["period"].unique())
    rows = []
    for g in sorted(int(c) for c in r["cohort"].dropna().unique()):
        for t in periods:
            b0 = g - 1 if t >= g else t - 1
            vals = [wm.get((g, t)), wm.get((g, b0)), wm.get((-1, t)), wm.get((-1, b0))]
            rows.append((g, t, t - g, None if any(v is None for v in vals) else vals[0] - vals[1] - vals[2] + vals[3]))
    exp = pd.DataFrame(rows, columns=["cohort", "period", "rel_time", "att"])
    assert_close(ae.att_gt_cross_section(spark, made_up).toPandas(), exp, ["cohort", "period"], ["att", "rel_time"],
                 tol=1e-7)


def test_fe_regression_crossed(spark, made_up, panel):
    wv = _weighted_obs(panel)
    X = wv["treated"].astype(float).to_numpy()[:, None]
    absorb = np.hstack([bf.dummies(wv["pca_month"]), bf.dummies(wv["datetime_region"])])
    beta, V, kept, _, _ = bf.dense_fit(X, wv["y"].to_numpy(), w=wv["weight"].to_numpy(), absorb=absorb,
                                       cluster=wv["cluster"].to_numpy(), k_params=1)
    got = ae.fe_regression_crossed(spark, made_up).first()
    assert got["coef"] == pytest.approx(beta[0], rel=1e-6)
    assert got["se"] == pytest.approx(np.sqrt(V[0, 0]), rel=1e-4)
    assert got["n_obs"] == len(wv)


def test_unfinished_table_is_written_anew(spark, tmp_path):
    path = str(tmp_path / "clean")
    spark.range(3).write.parquet(path)  # what a stopped job may leave
    assert ap._reuse_or_write(spark, lambda: spark.range(5), path).count() == 5
    assert ap._reuse_or_write(spark, lambda: spark.range(9), path).count() == 5


def test_area_comparison_table(spark, made_up):
    got = ae.estimate_area_panel_all(spark, made_up, out_dir=os.path.join(made_up, "_cmp")).toPandas()
    assert set(got["method"]) >= {"es_twfe_weighted", "es_sunab_never", "es_callaway", "es_imputation"}
    assert got["rel_time"].between(-12, 18).all()
    assert not got.duplicated(["method", "rel_time"]).any()
    ref = got[got["is_reference"]]
    assert (ref["coef"] == 0).all() and (ref["se"] == 0).all()
    single = ae.es_sunab_never(spark, made_up).toPandas().set_index("rel_time")
    mine = got[(got["method"] == "es_sunab_never") & ~got["is_reference"]].set_index("rel_time")
    assert np.allclose(mine["coef"], single.loc[mine.index, "coef"], atol=1e-9, equal_nan=True)
    assert set(got.loc[got["method"] == "es_callaway", "rel_time"]) >= set(range(0, 12))
    effects = got[got["method"] == "es_imputation"]
    assert sorted(effects["rel_time"]) == list(range(19)) and (effects["coef"].isna() == effects["se"].isna()).all()


def test_area_switchers_on_residuals(spark, made_up, panel):
    wv = _weighted_obs(panel)
    yh = bf.untreated_fit(wv, unit="pca_month", period="year",
                          absorb_extra=bf.dummies(wv["area_id"]) * wv["x"].to_numpy()[:, None])
    r = wv.assign(res=wv["y"] - yh)
    r = r[r["res"].notna()]
    cell = (r.assign(wr=r["weight"] * r["res"]).groupby(["area_id", "period"])
            .agg(wr=("wr", "sum"), w=("weight", "sum"), cohort=("cohort", "first")))
    cell["m"] = cell["wr"] / cell["w"]
    Y = cell["m"].unstack("period")
    coh = cell["cohort"].groupby("area_id").first()
    acc = {}
    for g in sorted(coh.dropna().unique()):
        for l in range(0, 19):
            t1, t0 = g + l, g - 1
            if t1 not in Y.columns or t0 not in Y.columns:
                continue
            ch = (Y[t1] - Y[t0]).dropna()
            tr = ch[coh.reindex(ch.index) == g]
            ct = ch[(coh.reindex(ch.index).isna()) | (coh.reindex(ch.index) > t1)]
            if len(tr) == 0 or len(ct) == 0:
                continue
            s, n = acc.get(l, (0.0, 0))
            acc[l] = (s + len(tr) * (tr.mean() - ct.mean()), n + len(tr))
    exp = pd.DataFrame([(l, s / n) for l, (s, n) in acc.items()], columns=["rel_time", "coef"])
    got = ae.estimate_area_panel_all(spark, made_up, out_dir=os.path.join(made_up, "_cmp2")).toPandas()
    mine = got[(got["method"] == "es_switchers") & ~got["is_reference"]][["rel_time", "coef"]]
    assert_close(mine, exp, ["rel_time"], ["coef"], tol=1e-7)


def test_area_callaway_event_study(spark, made_up, panel):
    wv = _weighted_obs(panel)
    yh = bf.untreated_fit(wv, unit="pca_month", period="year",
                          absorb_extra=bf.dummies(wv["area_id"]) * wv["x"].to_numpy()[:, None])
    r = wv.assign(res=wv["y"] - yh)
    r = r[r["res"].notna()].reset_index(drop=True)
    r["ck"] = r["cohort"].fillna(-1).astype(int)
    r["period"] = r["period"].astype(int)
    cell = r.assign(wr=r["weight"] * r["res"]).groupby(["ck", "period"]).agg(wr=("wr", "sum"), W=("weight", "sum"))
    cell["m"] = cell["wr"] / cell["W"]
    m = cell["m"].to_dict()
    n_g = r[r["ck"] >= 0].groupby("ck")["area_id"].nunique().to_dict()
    periods = sorted(r["period"].unique())
    comps = []
    for g in sorted(n_g):
        for t in periods[1:]:
            b = g - 1 if t >= g else t - 1
            keys = [(g, t), (g, b), (-1, t), (-1, b)]
            if all(k in m for k in keys):
                comps.append((g, t, b, t - g, m[keys[0]] - m[keys[1]] - m[keys[2]] + m[keys[3]]))
    comps = pd.DataFrame(comps, columns=["g", "t", "b", "e", "att"])
    comps["n"] = comps["g"].map(n_g)
    comps["a"] = comps["n"] / comps.groupby("e")["n"].transform("sum")
    coef = (comps["a"] * comps["att"]).groupby(comps["e"]).sum()
    # Row influence on theta(e): w (r - m) / W times the cell's signed role.
    r = r.join(cell[["m", "W"]], on=["ck", "period"])
    r["phi"] = r["weight"] * (r["res"] - r["m"]) / r["W"]
    role = {}
    for c in comps.itertuples():
        for key, sign in (((c.g, c.t), 1), ((c.g, c.b), -1), ((-1, c.t), -1), ((-1, c.b), 1)):
            role[(key, c.e)] = role.get((key, c.e), 0.0) + sign * c.a
    se = {}
    for e in sorted(comps["e"].unique()):
        coefs = np.array([role.get(((k, p), e), 0.0) for k, p in zip(r["ck"], r["period"])])
        psi = pd.Series(r["phi"].to_numpy() * coefs).groupby(r["cluster"].to_numpy()).sum()
        se[e] = float(np.sqrt((psi * psi).sum()))
    exp = pd.DataFrame({"rel_time": coef.index, "coef": coef.to_numpy(), "se": [se[e] for e in coef.index]})
    # Event times that no comparison reaches are listed without an estimate.
    every = pd.DataFrame({"rel_time": sorted({t - g for g in n_g for t in periods})})
    exp = every.merge(exp, how="left")
    exp = exp[exp["rel_time"].between(-12, 18)]
    got = ae.estimate_area_panel_all(spark, made_up, out_dir=os.path.join(made_up, "_cmp3")).toPandas()
    mine = got[got["method"] == "es_callaway"][["rel_time", "coef", "se"]]
    assert_close(mine, exp, ["rel_time"], ["coef", "se"], tol=1e-7)


def test_area_multiplier_bootstrap(spark, made_up):
    from statistics import NormalDist
    got = ae.area_multiplier_bootstrap_bands(spark, made_up, reps=1000, seed=5).toPandas().set_index("rel_time")
    again = ae.area_multiplier_bootstrap_bands(spark, made_up, reps=1000, seed=5).toPandas().set_index("rel_time")
    # Same draws; only the order of floating-point partial sums may differ between runs.
    assert np.allclose(got.to_numpy(), again.loc[got.index].to_numpy(), rtol=1e-10, atol=1e-12)
    table = ae.estimate_area_panel_all(spark, made_up, out_dir=os.path.join(made_up, "_cmp4")).toPandas()
    analytic = table[table["method"] == "es_callaway"].set_index("rel_time")
    both = got.join(analytic[["coef", "se"]], rsuffix="_a")
    assert np.allclose(both["coef"], both["coef_a"], atol=1e-9)
    rel = (both["se"] / both["se_a"] - 1).abs()
    assert (rel < 0.15).mean() > 0.9, rel.describe()
    crit = got["crit"].iloc[0]
    assert 1.9 <= crit <= NormalDist().inv_cdf(1 - 0.025 / len(got)) + 1e-9
