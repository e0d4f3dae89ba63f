"""Estimators on the annual panel against dense or brute-force versions on made-up tables."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from conftest import assert_close
from panelfx.plans import unit_estimates as ue
from panelfx.plans import unit_years as uyp


@pytest.fixture(scope="module")
def tables(made_up):
    uy = pd.read_parquet(f"{made_up}/unit_years.parquet")
    wp = pd.read_parquet(f"{made_up}/wave_plan.parquet")
    p = bf.prepare_unit_years(uy, wp)
    return {"p": p, "b": bf.balanced(p), "obs": p[p["y"].notna()].reset_index(drop=True)}


def _event_fit(data: pd.DataFrame, levels: list, mask=None):
    rel = data["rel_time"] if mask is None else data["rel_time"].where(mask)
    X = np.hstack([bf.dummies(data["year"]), bf.event_indicators(rel, levels)])
    ny = data["year"].nunique()
    beta, V, kept, _, _ = bf.dense_fit(X, data["y"].to_numpy(), absorb=bf.dummies(data["id"]),
                                       cluster=data["id"].to_numpy())
    k = int(kept[ny:].sum()) + ny
    beta, V, kept, _, _ = bf.dense_fit(X, data["y"].to_numpy(), absorb=bf.dummies(data["id"]),
                                       cluster=data["id"].to_numpy(), k_params=k)
    return beta, V, kept, ny


def test_balanced_sample_drops_gappy_units(tables):
    b = tables["b"]
    assert b.groupby("id")["year"].nunique().eq(36).all()
    assert b["y"].notna().all()
    assert tables["p"]["id"].nunique() > b["id"].nunique()


def test_static_twfe_and_weights(spark, made_up, tables):
    exp = bf.static_twfe(tables["b"])
    got = ue.static_twfe(spark, made_up).first()
    assert got["coef"] == pytest.approx(exp["coef"], rel=1e-9)
    assert got["se"] == pytest.approx(exp["se"], rel=1e-9)
    assert (got["n_obs"], got["n_units"]) == (exp["n_obs"], exp["n_units"])
    w = ue.twfe_row_weights(spark, made_up).toPandas().merge(tables["b"][["id", "year", "y"]], on=["id", "year"])
    assert (w["weight"] * w["y"]).sum() == pytest.approx(exp["coef"], rel=1e-9)
    assert w.loc[w["treated"], "weight"].sum() == pytest.approx(1.0, abs=1e-9)
    assert w["weight"].sum() == pytest.approx(0.0, abs=1e-9)


def test_residualize_two_way(spark, made_up, tables):
    b = tables["b"].assign(d=tables["b"]["treated"].astype(float))
    exp = b[["id", "year"]].assign(y_resid=bf.two_way(b, "y"), d_resid=bf.two_way(b, "d"))
    assert_close(ue.residualize_two_way(spark, made_up).toPandas(), exp, ["id", "year"], ["y_resid", "d_resid"])


def test_bacon(spark, made_up, tables):
    exp = bf.bacon(tables["b"]).fillna({"control_cohort": -1})
    got = ue.bacon_decomposition(spark, made_up).toPandas().fillna({"control_cohort": -1})
    assert_close(got, exp, ["treated_cohort", "control_cohort", "type"], ["estimate", "weight"])
    static = bf.static_twfe(tables["b"])["coef"]
    assert (got["weight"] * got["estimate"]).sum() == pytest.approx(static, rel=1e-9)
    summ = ue.bacon_summary(spark, made_up).toPandas()
    assert summ["weight"].sum() == pytest.approx(1.0)
    assert (summ["weight"] * summ["estimate"]).sum() == pytest.approx(static, rel=1e-9)
    assert summ.set_index("type")["n_pairs"].sum() == len(got)


def test_residual_slopes_and_fwl(spark, made_up, tables):
    b = tables["b"].assign(d=tables["b"]["treated"].astype(float))
    yr, dr = bf.two_way(b, "y"), bf.two_way(b, "d")
    got = ue.residual_slopes(spark, made_up).toPandas().set_index("treated")
    for flag in (False, True):
        m = b["treated"].to_numpy() == flag
        slope, icpt = np.polyfit(dr[m], yr[m], 1)
        assert got.loc[flag, "slope"] == pytest.approx(slope, rel=1e-8)
        assert got.loc[flag, "intercept"] == pytest.approx(icpt, rel=1e-8, abs=1e-10)
        assert got.loc[flag, "n"] == m.sum()
    fwl = ue.fwl_check(spark, made_up).toPandas().set_index("side")
    assert fwl.loc["direct", "coef"] == pytest.approx(fwl.loc["residual", "coef"], rel=1e-9)
    assert fwl.loc["direct", "coef"] == pytest.approx(bf.static_twfe(tables["b"])["coef"], rel=1e-9)


def test_twfe_cell_weights(spark, made_up, tables):
    b = tables["b"].assign(d=tables["b"]["treated"].astype(float))
    b = b.assign(dr=bf.two_way(b, "d"))
    t = b[b["treated"]]
    cell = t.groupby(["cohort", "year"])["dr"].sum()
    fe_tr = (cell / cell.sum()).rename("weight").reset_index().assign(kind="fe_tr")
    coh = t.groupby("cohort")["dr"].sum()
    fe_s = (coh / coh.sum()).rename("weight").reset_index().assign(kind="fe_s")
    fe_s["year"] = fe_s["cohort"]
    exp = pd.concat([fe_tr, fe_s])[["kind", "cohort", "year", "weight"]]
    got = ue.twfe_cell_weights(spark, made_up).toPandas()
    assert_close(got, exp, ["kind", "cohort", "year"], ["weight"])


def test_es_twfe_and_linear_contrast(spark, made_up, tables):
    obs = tables["obs"]
    levels = sorted(v for v in obs["rel_time"].dropna().unique() if v != -1)
    beta, V, kept, ny = _event_fit(obs, levels)
    se = bf.se_of(beta, V, kept)
    exp = pd.DataFrame({"rel_time": levels, "coef": beta[ny:], "se": se[ny:]})
    assert_close(ue.es_twfe(spark, made_up).toPandas(), exp, ["rel_time"], ["coef", "se"])
    idx = [ny + levels.index(e) for e in range(6)]
    a = np.zeros(len(beta))
    a[idx] = 1 / 6
    ak = a[kept]
    got = ue.linear_contrast(spark, made_up).first()
    assert got["estimate"] == pytest.approx(float(a[idx] @ beta[idx]), rel=1e-9)
    assert got["se"] == pytest.approx(float(np.sqrt(ak @ V @ ak)), rel=1e-8)
    assert got["n_terms"] == 6


def test_contamination_weight_laws(spark, made_up, tables):
    got = ue.contamination_weights(spark, made_up).toPandas()
    included = set(got["rel_time"])
    for e, part in got.groupby("rel_time"):
        own = part[part["cell_rel_time"] == e]["weight"].sum()
        ref = part[part["cell_rel_time"] == -1]["weight"].sum()
        assert own == pytest.approx(1.0, abs=1e-8)
        assert ref == pytest.approx(-1.0, abs=1e-8)
        for other in included - {e}:
            assert part[part["cell_rel_time"] == other]["weight"].sum() == pytest.approx(0.0, abs=1e-8)
    # One coefficient against the dense regression with a cell indicator as outcome.
    obs = tables["obs"]
    levels = sorted(v for v in obs["rel_time"].dropna().unique() if v != -1)
    g, l = 1998.0, 2
    X = np.hstack([bf.dummies(obs["year"]), bf.event_indicators(obs["rel_time"], levels)])
    cell = ((obs["cohort"] == g) & (obs["rel_time"] == l)).astype(float).to_numpy()
    beta, _, _, _, _ = bf.dense_fit(X, cell, absorb=bf.dummies(obs["id"]))
    ny = obs["year"].nunique()
    row = got[(got["rel_time"] == 0) & (got["cohort"] == g) & (got["cell_rel_time"] == l)]
    assert row["weight"].iloc[0] == pytest.approx(beta[ny + levels.index(0)], abs=1e-9)


def test_imputation_pretrends(spark, made_up, tables):
    obs = tables["obs"]
    u = obs[~obs["treated"]].reset_index(drop=True)
    beta, V, kept, ny = _event_fit(u, [-1, -2, -3, -4, -5], mask=u["rel_time"].between(-5, -1))
    got = ue.imputation_pretrends(spark, made_up).toPandas()
    exp = pd.DataFrame({"rel_time": [-1, -2, -3, -4, -5], "coef": beta[ny:]})
    assert_close(got, exp, ["rel_time"], ["coef"])
    assert (got["se"].dropna() > 0).all()


def test_es_stacked_filtered(spark, made_up, tables):
    obs = tables["obs"]
    first = obs["cohort"].min()
    rel = obs["year"] - obs["cohort"]
    s = obs[obs["year"].between(first - 5, first + 5) | rel.between(-5, 5)].reset_index(drop=True)
    assert not s.duplicated(["id", "year"]).any()
    s["rel_time"] = (s["year"] - s["cohort"]).where(lambda e: e.between(-5, 5) & (e != -1))
    levels = sorted(s["rel_time"].dropna().unique())
    beta, V, kept, ny = _event_fit(s, levels)
    exp = pd.DataFrame({"rel_time": levels, "coef": beta[ny:], "se": bf.se_of(beta, V, kept)[ny:]})
    assert_close(ue.es_stacked_filtered(spark, made_up).toPandas(), exp, ["rel_time"], ["coef", "se"])


def test_es_stacked(spark, made_up, tables):
    obs = tables["obs"]
    parts = []
    for g in sorted(obs["cohort"].dropna().unique()):
        keep = obs["year"].between(g - 5, g + 5) & ((obs["cohort"] == g) | obs["cohort"].isna()
                                                      | (obs["cohort"] > g + 5))
        parts.append(obs[keep].assign(stack_id=g, srel=obs["year"] - g))
    s = pd.concat(parts, ignore_index=True)
    term = s["srel"].where((s["cohort"] == s["stack_id"]) & (s["srel"] != -1))
    levels = sorted(term.dropna().unique())
    s = s.assign(rel_time=term)
    beta, V, kept, ny = _event_fit(s, levels)
    se = bf.se_of(beta, V, kept)
    exp = pd.DataFrame({"rel_time": levels, "coef": beta[ny:], "se": se[ny:]})
    assert_close(ue.es_stacked(spark, made_up).toPandas(), exp, ["rel_time"], ["coef", "se"])


def test_es_wooldridge(spark, made_up, tables):
    b = tables["b"]
    term = b["cohort"].notna() & (b["rel_time"] != -1)
    cells = sorted(set(zip(b["cohort"][term], b["rel_time"][term])))
    C = np.column_stack([((b["cohort"] == g) & (b["rel_time"] == e) & term).astype(float) for g, e in cells])
    X = np.hstack([bf.dummies(b["year"]), C])
    beta, _, _, _, _ = bf.dense_fit(X, b["y"].to_numpy(), absorb=bf.dummies(b["cohort"].fillna(-1)))
    bc = pd.DataFrame({"e": [c[1] for c in cells], "b": beta[b["year"].nunique():]}).dropna()
    exp = bc.groupby("e")["b"].mean().reset_index().rename(columns={"e": "rel_time", "b": "coef"})
    exp = exp[exp["rel_time"].between(-5, 5)]
    got = ue.es_wooldridge(spark, made_up).toPandas()
    assert_close(got, exp, ["rel_time"], ["coef"])
    assert (got["se"].dropna() > 0).all()


def test_etwfe_matches_its_regression(spark, made_up, tables):
    obs = tables["obs"]
    tr = obs["treated"].to_numpy()
    cells = sorted(set(zip(obs["cohort"][tr], obs["rel_time"][tr])))
    C = np.column_stack([((obs["cohort"] == g) & (obs["rel_time"] == e) & tr).astype(float) for g, e in cells])
    X = np.hstack([bf.dummies(obs["year"]), C])
    beta, _, _, _, _ = bf.dense_fit(X, obs["y"].to_numpy(), absorb=bf.dummies(obs["id"]))
    bc = pd.DataFrame({"e": [c[1] for c in cells], "b": beta[obs["year"].nunique():],
                       "n": C.sum(axis=0)}).dropna()
    exp = (bc.assign(bn=bc["b"] * bc["n"]).groupby("e").agg(bn=("bn", "sum"), n=("n", "sum")))
    exp = (exp["bn"] / exp["n"]).rename("coef").reset_index().rename(columns={"e": "rel_time"})
    assert_close(ue.etwfe_att(spark, made_up).toPandas(), exp, ["rel_time"], ["coef"])


def test_etwfe_equals_imputation_on_balanced_panel(spark, tmp_path):
    import synthetic
    synthetic.unit_tables(str(tmp_path), dirty=False)
    a = ue.etwfe_att(spark, str(tmp_path)).toPandas().set_index("rel_time")["coef"]
    b = ue.es_imputation(spark, str(tmp_path)).toPandas().set_index("rel_time")["coef"]
    assert np.allclose(a.sort_index(), b.reindex(a.index).sort_index(), atol=1e-9)


def test_weighted_ols(spark, made_up, tables):
    o = tables["obs"][tables["obs"]["wgt"] > 0]
    X = np.column_stack([np.ones(len(o)), o["treated"].astype(float), o["x"]])
    w = o["wgt"].to_numpy()
    XtW = X.T * w
    A = XtW @ X
    beta = np.linalg.solve(A, XtW @ o["y"].to_numpy())
    r = o["y"].to_numpy() - X @ beta
    N = len(o)
    s2 = (N / w.sum()) * (w * r * r).sum() / (N - 3)
    se = np.sqrt(np.diag(np.linalg.inv(A)) * s2)
    exp = pd.DataFrame({"term": ["_cons", "d", "x"], "coef": beta, "se": se})
    assert_close(ue.weighted_ols(spark, made_up).toPandas(), exp, ["term"], ["coef", "se"])


def test_fe_regression(spark, made_up, tables):
    o = tables["obs"][tables["obs"]["wgt"] > 0].reset_index(drop=True)
    X = np.column_stack([o["treated"].astype(float), o["x"]])
    absorb = np.hstack([bf.dummies(o["id"]), bf.dummies(o["year"])])
    beta, V, kept, _, _ = bf.dense_fit(X, o["y"].to_numpy(), w=o["wgt"].to_numpy(), absorb=absorb,
                                       cluster=o["id"].to_numpy(), k_params=2 + o["year"].nunique())
    exp = pd.DataFrame({"term": ["d", "x"], "coef": beta, "se": bf.se_of(beta, V, kept)})
    assert_close(ue.fe_regression(spark, made_up).toPandas(), exp, ["term"], ["coef", "se"])


def _first_stage(obs: pd.DataFrame) -> pd.DataFrame:
    yhat = bf.untreated_fit(obs)
    return obs.assign(y_hat=yhat, resid=obs["y"] - yhat)


def test_untreated_fit_and_imputation(spark, made_up, tables):
    fs = _first_stage(tables["obs"])
    got = ue.untreated_fit_residuals(spark, made_up).toPandas()
    assert_close(got, fs[["id", "year", "y_hat", "resid"]], ["id", "year"], ["y_hat", "resid"])
    u = got.merge(tables["obs"][["id", "year"]], on=["id", "year"])
    unt = u[~u["treated"] & u["resid"].notna()]
    assert unt.groupby("id")["resid"].sum().abs().max() < 1e-8
    assert unt.groupby("year")["resid"].sum().abs().max() < 1e-8
    t = fs[fs["treated"] & fs["resid"].notna()]
    exp = t.groupby("rel_time").agg(coef=("resid", "mean"), n_obs=("resid", "size")).reset_index()
    imp = ue.es_imputation(spark, made_up).toPandas()
    assert_close(imp, exp, ["rel_time"], ["coef", "n_obs"])
    assert (imp["se"] > 0).all()
    r = fs[fs["resid"].notna() & fs["rel_time"].notna()]
    exp2 = r.groupby("rel_time").agg(coef=("resid", "mean")).reset_index()
    two = ue.es_two_stage(spark, made_up).toPandas()
    assert_close(two, exp2, ["rel_time"], ["coef"])
    both = imp.merge(two, on="rel_time", suffixes=("_i", "_t"))
    assert np.allclose(both["coef_i"], both["coef_t"], atol=1e-9)


def test_two_stage_plain(spark, made_up, tables):
    fs = _first_stage(tables["obs"])
    r = fs[fs["resid"].notna() & fs["rel_time"].notna()].copy()
    coef = r.groupby("rel_time")["resid"].mean()
    r["u"] = r["resid"] - r["rel_time"].map(coef)
    G, N, K = r["id"].nunique(), len(r), r["rel_time"].nunique()
    m = G / (G - 1) * (N - 1) / (N - K)
    ss = r.groupby(["rel_time", "id"])["u"].sum().pow(2).groupby("rel_time").sum()
    n_e = r.groupby("rel_time").size()
    exp = pd.DataFrame({"coef": coef, "se": np.sqrt(m * ss) / n_e}).reset_index()
    assert_close(ue.es_two_stage_plain(spark, made_up).toPandas(), exp, ["rel_time"], ["coef", "se"])


def test_compare_to_truth(spark, made_up, tables):
    obs = tables["obs"].copy()
    slopes = uyp.INJECTED_SLOPES
    obs["true_effect"] = np.where(obs["treated"], obs["cohort"].map(slopes).fillna(0) * obs["rel_time"], 0.0)
    obs["y"] = obs["y"] + obs["true_effect"]
    fs = _first_stage(obs)
    t = fs[fs["treated"] & fs["resid"].notna()]
    exp = t.groupby("rel_time").agg(coef=("resid", "mean"), truth=("true_effect", "mean")).reset_index()
    exp["bias"] = exp["coef"] - exp["truth"]
    got = ue.compare_to_truth(spark, made_up).toPandas()
    assert_close(got, exp, ["rel_time"], ["coef", "truth", "bias"])


def test_callaway(spark, made_up, tables):
    att = bf.att_gt_panel(tables["b"])
    got = ue.att_gt_panel(spark, made_up).toPandas()
    assert_close(got, att, ["cohort", "year"], ["att", "rel_time", "n_treated", "n_control"])
    ev = ue.es_callaway(spark, made_up).toPandas()
    assert_close(ev, bf.es_callaway(att), ["rel_time"], ["coef", "n_cohorts"])
    assert (ev["se"].dropna() > 0).all()


def test_switchers_and_placebos(spark, made_up, tables):
    b = tables["b"]
    got = ue.es_switchers(spark, made_up).toPandas()
    assert_close(got, bf.es_switchers(b).rename(columns={"n": "n_switchers"}), ["rel_time"], ["coef", "n_switchers"])
    pl = ue.switcher_placebos(spark, made_up).toPandas()
    for kind in ("first_difference", "long_difference"):
        assert_close(pl[pl["kind"] == kind].drop(columns="kind"), bf.switcher_placebos(b, kind),
                     ["rel_time"], ["coef"])


def test_sunab_last(spark, made_up, tables):
    assert_close(ue.es_sunab_last(spark, made_up).toPandas(), bf.sunab_last(tables["b"]), ["rel_time"], ["coef"])


def test_cluster_bootstrap(spark, made_up, tables):
    a = ue.cluster_bootstrap_se(spark, made_up, reps=60, seed=11).toPandas().sort_values("rel_time")
    b = ue.cluster_bootstrap_se(spark, made_up, reps=60, seed=11).toPandas().sort_values("rel_time")
    assert a.equals(b)
    exp = bf.es_switchers(tables["b"])
    assert np.allclose(a["coef"].to_numpy(), exp["coef"].to_numpy(), atol=1e-9)
    # Brute force: resample units with replacement and recompute.
    rng = np.random.default_rng(0)
    units = tables["b"]["id"].unique()
    reps = []
    for _ in range(150):
        draw = rng.choice(units, size=len(units), replace=True)
        parts = [tables["b"][tables["b"]["id"] == u].assign(id=k) for k, u in enumerate(draw)]
        reps.append(bf.es_switchers(pd.concat(parts)).set_index("rel_time")["coef"])
    sd = pd.concat(reps, axis=1).std(axis=1)
    ratio = a.set_index("rel_time")["se"] / sd
    assert ((ratio > 0.6) & (ratio < 1.4)).all(), ratio


def test_multiplier_bootstrap(spark, made_up):
    got = ue.multiplier_bootstrap_bands(spark, made_up, reps=1000, seed=3).toPandas().set_index("rel_time")
    again = ue.multiplier_bootstrap_bands(spark, made_up, reps=1000, seed=3).toPandas().set_index("rel_time")
    assert got.equals(again)
    analytic = ue.es_callaway(spark, made_up).toPandas().set_index("rel_time")
    both = got.join(analytic, rsuffix="_a").dropna(subset=["se_a"])
    both = both[both["se_a"] > 0]
    rel = (both["se"] / both["se_a"] - 1).abs()
    assert (rel < 0.15).mean() > 0.9, rel.describe()
    k = len(got)
    bonf = NormalDist().inv_cdf(1 - 0.025 / k)
    crit = got["crit"].iloc[0]
    assert 1.9 <= crit <= bonf + 1e-9
    assert np.allclose(got["band_low"], got["coef"] - crit * got["se"])


def test_placebo_waves_are_reproducible(spark, made_up):
    a = uyp.assign_placebo_waves(spark, made_up, seed=5).toPandas().sort_values("id").reset_index(drop=True)
    b = uyp.assign_placebo_waves(spark, made_up, seed=5).toPandas().sort_values("id").reset_index(drop=True)
    c = uyp.assign_placebo_waves(spark, made_up, seed=6).toPandas().sort_values("id").reset_index(drop=True)
    assert a.equals(b)
    assert not a["grp"].equals(c["grp"])
    n = len(a)
    shares = {1: 0.3, 2: 0.3, 3: 0.2, 4: 0.2}
    counts = a["grp"].value_counts()
    for g, s in shares.items():
        assert abs(counts.get(g, 0) - s * n) <= 4 * np.sqrt(n * s * (1 - s))


def test_comparison_table(spark, made_up):
    got = ue.estimate_unit_years_all(spark, made_up).toPandas()
    assert set(got["method"]) == {"es_twfe", "es_stacked", "es_sunab_last", "es_wooldridge", "es_callaway",
                                  "es_switchers", "es_imputation", "es_two_stage"}
    assert got["rel_time"].between(-5, 5).all()
    assert not got.duplicated(["method", "rel_time"]).any()
    ref = got[got["is_reference"]]
    assert (ref["rel_time"] == -1).all() and (ref["coef"] == 0).all()
    # Only estimators measured against the period before adoption carry the zero row.
    assert set(ref["method"]) == {"es_twfe", "es_stacked", "es_sunab_last", "es_wooldridge", "es_switchers"}
    ok = got.dropna(subset=["coef", "se"])
    assert np.allclose(ok["ci_low"], ok["coef"] - 1.96 * ok["se"])
    single = ue.es_twfe(spark, made_up).toPandas().set_index("rel_time")
    mine = got[(got["method"] == "es_twfe") & ~got["is_reference"]].set_index("rel_time")
    assert np.allclose(mine["coef"], single.loc[mine.index, "coef"], atol=1e-9)


def test_chi2_tail():
    from panelfx.functions.stats import chi2_sf
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(11.070497693516351, 5) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(0.5, 4) == pytest.approx(0.9735009788392561, rel=1e-9)
    # Closed forms: df 3 is erfc(sqrt(x/2)) + sqrt(2x/pi) exp(-x/2); df 4 is exp(-x/2)(1 + x/2).
    for x in (0.3, 2.5, 7.0, 40.0):
        closed = math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
        assert chi2_sf(x, 3) == pytest.approx(closed, rel=1e-10)
        assert chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-10)
    assert chi2_sf(0.0, 2) == 1.0


def test_pretrend_wald_test(spark, made_up, tables):
    from panelfx.functions.stats import chi2_sf
    got = ue.pretrend_wald_test(spark, made_up).toPandas().set_index("test")
    obs = tables["obs"]
    u = obs[~obs["treated"]].reset_index(drop=True)
    beta, V, kept, ny = _event_fit(u, [-1, -2, -3, -4, -5], mask=u["rel_time"].between(-5, -1))
    b = beta[ny:][kept[ny:]]
    Vb = V[-len(b):, -len(b):]
    stat = float(b @ np.linalg.solve(Vb, b))
    assert got.loc["imputation_leads", "statistic"] == pytest.approx(stat, rel=1e-7)
    assert got.loc["imputation_leads", "df"] == len(b)
    assert got.loc["imputation_leads", "p_value"] == pytest.approx(chi2_sf(stat, len(b)), rel=1e-9)
    levels = sorted(v for v in obs["rel_time"].dropna().unique() if v != -1)
    beta, V, kept, ny = _event_fit(obs, levels)
    pos = [ny + levels.index(e) for e in (-5, -4, -3, -2)]
    kpos = [int(np.flatnonzero(np.flatnonzero(kept) == q)[0]) for q in pos]
    b = beta[pos]
    stat = float(b @ np.linalg.solve(V[np.ix_(kpos, kpos)], b))
    assert got.loc["twfe_leads", "statistic"] == pytest.approx(stat, rel=1e-7)
