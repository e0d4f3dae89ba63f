"""Plain pandas/NumPy versions of the estimators, written from their definitions.

They build full dummy matrices and solve them densely, so they only suit small
panels; the test suite compares the Spark jobs with them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

TOL = 1e-9


# --- preparation ----------------------------------------------------------------------

def prepare_unit_years(unit_years: pd.DataFrame, wave_plan: pd.DataFrame) -> pd.DataFrame:
    u = unit_years.drop_duplicates()
    u = u[u["grp"].notna()].merge(wave_plan[["grp", "first_year"]], on="grp", how="inner")
    out = pd.DataFrame({"id": u["id"].astype("int64"), "year": u["year"].astype("int64")})
    cohort = u["first_year"].astype("float64")
    out["cohort"] = cohort.to_numpy()
    out["treated"] = (cohort.notna() & (u["year"] >= cohort)).to_numpy()
    out["rel_time"] = (u["year"] - cohort).to_numpy()
    out["y"] = u["y"].astype("float64").to_numpy()
    out["x"] = u["x"].astype("float64").to_numpy()
    out["wgt"] = u["wgt"].astype("float64").to_numpy()
    return out.sort_values(["id", "year"]).reset_index(drop=True)


def balanced(p: pd.DataFrame) -> pd.DataFrame:
    years = p["year"].nunique()
    ok = p[p["y"].notna()].groupby("id")["year"].nunique()
    units = set(ok[ok == years].index)
    return p[p["id"].isin(units)].reset_index(drop=True)


# --- dense regression -------------------------------------------------------------------

def dummies(values) -> np.ndarray:
    codes, uniq = pd.factorize(pd.Series(values), sort=True)
    M = np.zeros((len(codes), len(uniq)))
    M[np.arange(len(codes)), codes] = 1.0
    return M


def dense_fit(X: np.ndarray, y: np.ndarray, w=None, absorb=None, cluster=None, k_params=None):
    """Weighted least squares on ``X`` (declared order) after projecting out ``absorb``.

    Columns that depend on earlier ones are dropped (NaN).  Returns beta, the cluster
    covariance of the kept columns (with G/(G-1)(N-1)/(N-K)), the kept mask and the
    within design and residuals.
    """
    n, P = X.shape
    w = np.ones(n) if w is None else np.asarray(w, float)
    sw = np.sqrt(w)
    Xw, yw = X * sw[:, None], y * sw
    if absorb is not None and absorb.shape[1]:
        Aw = absorb * sw[:, None]
        Xw = Xw - Aw @ np.linalg.lstsq(Aw, Xw, rcond=None)[0]
        yw = yw - Aw @ np.linalg.lstsq(Aw, yw, rcond=None)[0]
    kept = np.zeros(P, dtype=bool)
    basis = []
    for j in range(P):
        v = Xw[:, j]
        d0 = v @ v
        if d0 <= 0:
            continue
        r = v.copy()
        for q in basis:
            r -= (q @ r) * q
        if r @ r <= TOL * d0:
            continue
        kept[j] = True
        basis.append(r / np.sqrt(r @ r))
    beta = np.full(P, np.nan)
    Xk = Xw[:, kept]
    bk = np.linalg.lstsq(Xk, yw, rcond=None)[0]
    beta[kept] = bk
    e = yw - Xk @ bk
    V = None
    if cluster is not None:
        bread = np.linalg.inv(Xk.T @ Xk)
        scores = pd.DataFrame(Xk * e[:, None]).groupby(np.asarray(cluster)).sum().to_numpy()
        G = len(scores)
        K = int(kept.sum()) if k_params is None else k_params
        m = G / (G - 1) * (n - 1) / (n - K)
        V = m * bread @ (scores.T @ scores) @ bread
    return beta, V, kept, Xw, e / np.where(sw > 0, sw, 1)


def se_of(beta, V, kept) -> np.ndarray:
    se = np.full(len(beta), np.nan)
    if V is not None:
        se[kept] = np.sqrt(np.clip(np.diag(V), 0, None))
    return se


def event_indicators(rel_time: pd.Series, levels: list) -> np.ndarray:
    r = rel_time.to_numpy()
    return np.column_stack([(r == lv).astype(float) for lv in levels]) if levels else np.zeros((len(r), 0))


# --- TWFE diagnostics ---------------------------------------------------------------------

def two_way(b: pd.DataFrame, col: str) -> np.ndarray:
    v = b[col].astype(float)
    return (v - b.groupby("id")[col].transform("mean") - b.groupby("year")[col].transform("mean")
            + v.mean()).to_numpy()


def static_twfe(b: pd.DataFrame) -> dict:
    b = b.assign(d=b["treated"].astype(float))
    yr, dr = two_way(b, "y"), two_way(b, "d")
    sdd = (dr * dr).sum()
    coef = (dr * yr).sum() / sdd
    e = yr - coef * dr
    s = pd.Series(dr * e).groupby(b["id"].to_numpy()).sum().to_numpy()
    G, N, K = b["id"].nunique(), len(b), 1 + b["year"].nunique()
    m = G / (G - 1) * (N - 1) / (N - K)
    return {"coef": coef, "se": np.sqrt(m * (s * s).sum()) / sdd, "n_obs": N, "n_units": G}


def bacon(b: pd.DataFrame) -> pd.DataFrame:
    units = b.groupby("id")["cohort"].first()
    sizes = units.fillna(-1).value_counts()
    cohorts = sorted(c for c in units.dropna().unique())
    years = sorted(b["year"].unique())
    mean = b.groupby([b["cohort"].fillna(-1), "year"])["y"].mean()
    rows = []
    for k in cohorts:
        for ctrl in [c for c in cohorts if c != k] + ([None] if (units.isna()).any() else []):
            if ctrl is None:
                used, typ = years, "treated_vs_never"
            elif ctrl > k:
                used, typ = [t for t in years if t < ctrl], "earlier_vs_later"
            else:
                used, typ = [t for t in years if t >= ctrl], "later_vs_earlier"
            pre = [t for t in used if t < k]
            post = [t for t in used if t >= k]
            if not pre or not post:
                continue
            lk = -1 if ctrl is None else ctrl

            def change(c):
                return np.mean([mean[(c, t)] for t in post]) - np.mean([mean[(c, t)] for t in pre])
            est = change(k) - change(lk)
            raw = sizes[k] * sizes[lk] * len(pre) * len(post)
            rows.append((int(k), None if ctrl is None else int(ctrl), typ, est, raw))
    out = pd.DataFrame(rows, columns=["treated_cohort", "control_cohort", "type", "estimate", "weight"])
    out["weight"] = out["weight"] / out["weight"].sum()
    return out


# --- comparisons of cell means ----------------------------------------------------------------

def _unit_year(b: pd.DataFrame) -> pd.DataFrame:
    return b.pivot_table(index="id", columns="year", values="y", aggfunc="mean")


def att_gt_panel(b: pd.DataFrame) -> pd.DataFrame:
    Y = _unit_year(b)
    coh = b.groupby("id")["cohort"].first().reindex(Y.index)
    years = sorted(b["year"].unique())
    rows = []
    for g in sorted(coh.dropna().unique()):
        tr = coh == g
        for t in years[1:]:
            base = g - 1 if t >= g else t - 1
            ctrl = (coh.isna() | (coh > max(t, base))) & ~tr
            att = None
            if ctrl.any() and base in Y.columns:
                att = ((Y.loc[tr, t] - Y.loc[tr, base]).mean() - (Y.loc[ctrl, t] - Y.loc[ctrl, base]).mean())
            rows.append((int(g), int(t), int(t - g), att, int(tr.sum()), int(ctrl.sum())))
    return pd.DataFrame(rows, columns=["cohort", "year", "rel_time", "att", "n_treated", "n_control"])


def es_callaway(att: pd.DataFrame) -> pd.DataFrame:
    a = att[att["att"].notna()]
    every = pd.DataFrame({"rel_time": sorted(att["rel_time"].unique())})
    g = a.assign(wa=a["n_treated"] * a["att"]).groupby("rel_time").agg(
        s=("wa", "sum"), n=("n_treated", "sum"), n_cohorts=("cohort", "nunique")).reset_index()
    g["coef"] = g["s"] / g["n"]
    g = every.merge(g, on="rel_time", how="left").fillna({"n_cohorts": 0})
    return g[["rel_time", "coef", "n_cohorts"]]


def _switch_did(b: pd.DataFrame, spec) -> pd.DataFrame:
    """spec yields (key, g, t1, t0, control mask builder) tuples; size-weighted means of DIDs."""
    Y = _unit_year(b)
    coh = b.groupby("id")["cohort"].first().reindex(Y.index)
    acc = {}
    for key, g, t1, t0, ctrl_after in spec(sorted(coh.dropna().unique())):
        if t1 not in Y.columns or t0 not in Y.columns:
            continue
        tr = coh == g
        ctrl = (coh.isna() | (coh > ctrl_after)) & ~tr
        if not ctrl.any() or not tr.any():
            continue
        d = (Y.loc[tr, t1] - Y.loc[tr, t0]).mean() - (Y.loc[ctrl, t1] - Y.loc[ctrl, t0]).mean()
        s, n = acc.get(key, (0.0, 0))
        acc[key] = (s + tr.sum() * d, n + tr.sum())
    return pd.DataFrame([(k, s / n, n) for k, (s, n) in sorted(acc.items())], columns=["rel_time", "coef", "n"])


def es_switchers(b: pd.DataFrame) -> pd.DataFrame:
    return _switch_did(b, lambda cs: [(l, g, g + l, g - 1, g + l) for l in range(6) for g in cs])


def switcher_placebos(b: pd.DataFrame, kind: str) -> pd.DataFrame:
    if kind == "first_difference":
        return _switch_did(b, lambda cs: [(-l, g, g - l, g - l - 1, g) for l in range(1, 6) for g in cs])
    return _switch_did(b, lambda cs: [(-l, g, g - 1 - l, g - 1, g + l - 1) for l in range(1, 6) for g in cs])


def sunab_last(b: pd.DataFrame) -> pd.DataFrame:
    b = b[b["cohort"].notna()]
    Y = _unit_year(b)
    coh = b.groupby("id")["cohort"].first().reindex(Y.index)
    last = coh.max()
    years = set(Y.columns)
    acc = {}
    for g in sorted(coh.unique()):
        if g == last:
            continue
        for t in sorted(years):
            e = t - g
            if e == -1 or t >= last or (g - 1) not in years:
                continue
            tr, c = coh == g, coh == last
            d = (Y.loc[tr, t] - Y.loc[tr, g - 1]).mean() - (Y.loc[c, t] - Y.loc[c, g - 1]).mean()
            if np.isnan(d):
                continue
            s, n = acc.get(e, (0.0, 0))
            acc[e] = (s + tr.sum() * d, n + tr.sum())
    out = pd.DataFrame([(k, s / n) for k, (s, n) in sorted(acc.items())], columns=["rel_time", "coef"])
    return out[(out["rel_time"] >= -5) & (out["rel_time"] <= 5)]


# --- first stage on untreated rows ---------------------------------------------------------

def untreated_fit(obs: pd.DataFrame, unit: str = "id", period: str = "year", absorb_extra=None) -> np.ndarray:
    """y_hat from unit and period effects fitted on untreated rows; NaN where not identified."""
    D = np.hstack([dummies(obs[unit]), dummies(obs[period])] + ([absorb_extra] if absorb_extra is not None else []))
    u = ~obs["treated"].to_numpy()
    D0 = D[u]
    y0 = obs["y"].to_numpy()[u]
    coef = np.linalg.lstsq(D0, y0, rcond=None)[0]
    proj = np.linalg.pinv(D0) @ D0
    resid_norm = np.linalg.norm(D - D @ proj, axis=1)
    yhat = D @ coef
    yhat[resid_norm > 1e-7 * (1.0 + np.linalg.norm(D, axis=1))] = np.nan
    return yhat
