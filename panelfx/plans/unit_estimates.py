"""Diagnostics and event-study estimators on the annual unit panel.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  Results
whose size is set by event times or cohorts (coefficient tables) are assembled on
the driver from small solved systems; every pass over rows is a Spark job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.operators import diagnostics as dg
from panelfx.functions.stats import chi2_sf
from panelfx.operators import did, fe, imputation, panel
from panelfx.plans.unit_years import INJECTED_SLOPES, PANEL_SQL, WINDOW, stacked_panel, unit_panel
from panelfx.reuse import keep, small_table
from panelfx.session import run_folder
from panelfx.sources.tables import read_table, stage_table

Z95 = 1.96


def _df(spark: SparkSession, pdf: pd.DataFrame, schema: str) -> DataFrame:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return spark.createDataFrame([tuple(r) for r in pdf.itertuples(index=False)], schema)


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep(unit_panel(spark, data_dir).where(F.col("y").isNotNull()))


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced sample, kept for reuse within one estimator run."""
    return keep(panel.balanced_units(keep(unit_panel(spark, data_dir))))


# --- two-way residuals and TWFE diagnostics --------------------------------------

# The balanced annual panel and its two-way residuals in SQL; the diagnostics below
# build on it.  Units qualify with a non-NULL outcome in every year of the panel.
BALANCED_SQL = PANEL_SQL + """
, n_years AS (SELECT count(DISTINCT year) AS n FROM panel)
, full_units AS (
  SELECT id FROM panel WHERE y IS NOT NULL GROUP BY id
  HAVING count(DISTINCT year) = (SELECT n FROM n_years)
), bal AS (
  SELECT p.*, CAST(p.treated AS DOUBLE) AS d FROM panel p WHERE p.id IN (SELECT id FROM full_units)
), res AS (
  SELECT id, year, cohort, treated, y, d,
         y - avg(y) OVER (PARTITION BY id) - avg(y) OVER (PARTITION BY year) + avg(y) OVER () AS y_resid,
         d - avg(d) OVER (PARTITION BY id) - avg(d) OVER (PARTITION BY year) + avg(d) OVER () AS d_resid
  FROM bal
)
"""

RESIDUALIZE_TWO_WAY_SQL = BALANCED_SQL + "SELECT id, year, y_resid, d_resid FROM res"

STATIC_TWFE_SQL = BALANCED_SQL + """
, tot AS (
  SELECT sum(d_resid * y_resid) / sum(d_resid * d_resid) AS coef, sum(d_resid * d_resid) AS sdd,
         count(*) AS n, count(DISTINCT id) AS g, count(DISTINCT year) AS t
  FROM res
), scores AS (
  SELECT sum(d_resid * (y_resid - (SELECT coef FROM tot) * d_resid)) AS u FROM res GROUP BY id
)
SELECT coef,
       sqrt(g / (g - 1.0) * (n - 1.0) / (n - 1.0 - t) * (SELECT sum(u * u) FROM scores)) / sdd AS se,
       n AS n_obs, g AS n_units
FROM tot
"""

TWFE_ROW_WEIGHTS_SQL = BALANCED_SQL + """
SELECT id, year, treated, d_resid, d_resid / sum(d_resid * d_resid) OVER () AS weight FROM res
"""

RESIDUAL_SLOPES_SQL = BALANCED_SQL + """
SELECT treated, regr_slope(y_resid, d_resid) AS slope, regr_intercept(y_resid, d_resid) AS intercept,
       count(*) AS n
FROM res GROUP BY treated
"""

FWL_CHECK_SQL = BALANCED_SQL + """
, tot AS (SELECT sum(d_resid * y_resid) / sum(d_resid * d_resid) AS coef, count(*) AS n FROM res)
SELECT 'direct' AS side, coef, n AS n_obs FROM tot
UNION ALL SELECT 'residual', coef, n FROM tot
"""

BACON_PAIRS_SQL = BALANCED_SQL + """
, sizes AS (SELECT cohort, count(DISTINCT id) AS n FROM bal GROUP BY cohort)
, cells AS (SELECT cohort, year, avg(y) AS m FROM bal GROUP BY cohort, year)
, pairs AS (
  SELECT k.cohort AS k, l.cohort AS l, k.n AS nk, l.n AS nl FROM sizes k JOIN sizes l
    ON k.cohort IS NOT NULL AND k.cohort IS DISTINCT FROM l.cohort
), used AS (
  SELECT p.k, p.l, p.nk, p.nl, c.year, c.year >= p.k AS post,
         CASE WHEN p.l IS NULL THEN 'treated_vs_never' WHEN p.l > p.k THEN 'earlier_vs_later'
              ELSE 'later_vs_earlier' END AS type
  FROM pairs p JOIN (SELECT DISTINCT year FROM bal) c
    ON p.l IS NULL OR (p.l > p.k AND c.year < p.l) OR (p.l < p.k AND c.year >= p.l)
), diffs AS (
  SELECT u.k, u.l, u.type, u.nk, u.nl,
         count(*) FILTER (WHERE NOT u.post) AS t_pre, count(*) FILTER (WHERE u.post) AS t_post,
         avg(ck.m) FILTER (WHERE u.post) - avg(ck.m) FILTER (WHERE NOT u.post)
         - (avg(cl.m) FILTER (WHERE u.post) - avg(cl.m) FILTER (WHERE NOT u.post)) AS estimate
  FROM used u JOIN cells ck ON ck.cohort = u.k AND ck.year = u.year
              JOIN cells cl ON cl.cohort IS NOT DISTINCT FROM u.l AND cl.year = u.year
  GROUP BY u.k, u.l, u.type, u.nk, u.nl
), kept AS (SELECT *, nk * nl * t_pre * t_post AS raw_weight FROM diffs WHERE t_pre > 0 AND t_post > 0)
"""

BACON_DECOMPOSITION_SQL = BACON_PAIRS_SQL + """
SELECT CAST(k AS INT) AS treated_cohort, CAST(l AS INT) AS control_cohort, type, estimate,
       raw_weight / sum(raw_weight) OVER () AS weight
FROM kept
"""

BACON_SUMMARY_SQL = BACON_PAIRS_SQL + """
SELECT type, sum(raw_weight) / (SELECT sum(raw_weight) FROM kept) AS weight,
       sum(raw_weight * estimate) / sum(raw_weight) AS estimate, count(*) AS n_pairs
FROM kept GROUP BY type
"""

TWFE_CELL_WEIGHTS_SQL = BALANCED_SQL + """
, t AS (SELECT cohort, year, d_resid FROM res WHERE treated)
, fe_tr AS (SELECT 'fe_tr' AS kind, cohort, year, sum(d_resid) AS s FROM t GROUP BY cohort, year)
, fe_s AS (SELECT 'fe_s' AS kind, cohort, cohort AS year, sum(d_resid) AS s FROM t GROUP BY cohort)
SELECT kind, CAST(cohort AS INT) AS cohort, CAST(year AS INT) AS year, s / sum(s) OVER (PARTITION BY kind) AS weight
FROM (SELECT * FROM fe_tr UNION ALL SELECT * FROM fe_s)
"""


def residualize_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit- and year-demeaned outcome and treatment on the balanced panel."""
    r = dg.two_way_residuals(dg.with_d(balanced_panel(spark, data_dir)), ["y", "d"])
    return r.select("id", "year", "y_resid", "d_resid")


@small_table
def static_twfe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static TWFE treatment coefficient with a unit-clustered SE (balanced panel)."""
    return dg.static_twfe(balanced_panel(spark, data_dir))


def twfe_row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's implicit weight in the static TWFE coefficient."""
    return dg.twfe_row_weights(balanced_panel(spark, data_dir)).select("id", "year", "treated", "d_resid", "weight")


@small_table
def residual_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of residual outcome on residual treatment, by treatment status."""
    r = dg.two_way_residuals(dg.with_d(balanced_panel(spark, data_dir)), ["y", "d"])
    return dg.residual_slopes(r)


@small_table
def fwl_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct FE coefficient of treatment beside the residual-on-residual slope."""
    b = dg.with_d(balanced_panel(spark, data_dir))
    f = fe.fit(b, fe.Design(outcomes=["y"], covariates=["d"], shared="year", absorb=fe.Absorb("id")))
    r = dg.two_way_residuals(b, ["y", "d"])
    row = r.agg(F.sum(F.col("d_resid") * F.col("y_resid")), F.sum(F.col("d_resid") * F.col("d_resid")),
                F.count(F.lit(1))).first()
    direct = float(f.beta[-1, 0]) if f.kept[-1] else None
    resid = float(row[0] / row[1]) if row[1] else None
    return spark.createDataFrame([("direct", direct, f.n_obs), ("residual", resid, int(row[2]))],
                                 "side string, coef double, n_obs long")


@small_table
def bacon_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2x2 comparison behind the static TWFE coefficient, with its weight."""
    return dg.bacon_pairs(balanced_panel(spark, data_dir))


@small_table
def bacon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decomposition pooled by comparison type."""
    return dg.bacon_summary(dg.bacon_pairs(balanced_panel(spark, data_dir)))


@small_table
def twfe_cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TWFE weights on treated cohort-year cells (fe_tr) and on switching cells (fe_s)."""
    w = dg.twfe_row_weights(balanced_panel(spark, data_dir))
    return dg.twfe_cell_weights(w, "cohort", "year").select("kind", "cohort", "year", "weight")


@small_table
def diagnose_unit_years(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the TWFE diagnostics on the balanced annual panel; return the Bacon pairs.

    Writes row weights, the cohort-by-year weight map and residual slopes beside each
    other, and rejects a panel in which a unit-year repeats or has a gap.
    """
    b = balanced_panel(spark, data_dir)
    check = b.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("year").alias("k"),
                                (F.max("year") - F.min("year") + 1).alias("span"))
    bad = check.where((F.col("n") != F.col("k")) | (F.col("k") != F.col("span"))).limit(1).count()
    if bad:
        raise ValueError("panel rejected: a unit-year repeats or a unit has a gap")
    folder = out_dir or run_folder(spark, "diagnose_unit_years")
    weights = dg.twfe_row_weights(b)
    staged = stage_table(weights.select("id", "year", "cohort", "treated", "y", "d_resid", "weight"),
                         f"{folder}/row_weights")
    dg.weight_map(staged, "cohort", "year").write.mode("overwrite").parquet(f"{folder}/weight_map")
    r = dg.two_way_residuals(dg.with_d(b), ["y", "d"])
    dg.residual_slopes(r).write.mode("overwrite").parquet(f"{folder}/residual_slopes")
    return dg.bacon_pairs(b)


# --- regression event studies ---------------------------------------------------------

def _k_terms(f: fe.Fit) -> int:
    return int(sum(1 for i, k in enumerate(f.kinds) if k == "term" and f.kept[i])) + len(f.shared_levels)


def _event_fit(p: DataFrame, term_col: str = "_term") -> fe.Fit:
    return fe.fit(p, fe.Design(outcomes=["y"], shared="year", terms=[term_col], absorb=fe.Absorb("id"),
                               cluster="id"))


def _term_frame(f: fe.Fit, V: np.ndarray | None) -> pd.DataFrame:
    t = fe.term_table(f, V, "term")
    t["rel_time"] = [n[0] for n in t["name"]]
    return t[["rel_time", "coef", "se"]]


def es_twfe_fit(spark: SparkSession, data_dir: str) -> tuple[fe.Fit, np.ndarray]:
    p = _obs(spark, data_dir).withColumn("_term", F.when(F.col("rel_time") != -1, F.col("rel_time")))
    f = _event_fit(p)
    V = fe.contrast_vcov(f, fe.selector(f, "term"), k_params=_k_terms(f))
    return f, V


@small_table
def es_twfe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive event study: one indicator per event time, unit and year effects, unit-clustered SEs."""
    f, V = es_twfe_fit(spark, data_dir)
    return _df(spark, _term_frame(f, V), "rel_time int, coef double, se double")


@small_table
def linear_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of the naive event-study coefficients at event times 0..5, with its SE."""
    p = _obs(spark, data_dir).withColumn("_term", F.when(F.col("rel_time") != -1, F.col("rel_time")))
    f = _event_fit(p)
    a = np.zeros((f.n_regressors, 1))
    idx = [i for i, (k, n) in enumerate(zip(f.kinds, f.names)) if k == "term" and 0 <= n[0] <= 5]
    if len(idx) != 6 or not all(f.kept[i] for i in idx):
        return spark.createDataFrame([(None, None, len(idx))], "estimate double, se double, n_terms int")
    a[idx, 0] = 1.0 / 6.0
    V = fe.contrast_vcov(f, a, k_params=_k_terms(f))
    est = float(np.nansum(f.beta[idx, 0]) / 6.0)
    return spark.createDataFrame([(est, float(np.sqrt(V[0, 0])), 6)], "estimate double, se double, n_terms int")


@small_table
def contamination_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each cohort-by-event cell in each naive event-study coefficient."""
    p = (_obs(spark, data_dir).withColumn("_term", F.when(F.col("rel_time") != -1, F.col("rel_time")))
         .withColumn("_tc", F.col("cohort")).withColumn("_tl", F.col("rel_time")))
    f = fe.fit(p, fe.Design(outcomes=["y"], shared="year", terms=["_term"], absorb=fe.Absorb("id"),
                            cluster="id", tags=["_tc", "_tl"]))
    sel = fe.selector(f, "term")
    kept_cols = [j for j in range(sel.shape[1]) if sel[:, j].any()]
    sel = sel[:, kept_cols]
    proj = f.bread() @ sel[f.kept_index(), :]
    cells = fe.design_projection(f, proj).where(F.col("_tc").isNotNull())
    term_idx = [i for i, k in enumerate(f.kinds) if k == "term"]
    labels = [f.names[term_idx[j]][0] for j in kept_cols]
    stack = F.stack(F.lit(len(labels)), *[x for j, e in enumerate(labels) for x in (F.lit(int(e)), F.col(f"p{j}"))])
    return cells.select(stack.alias("rel_time", "weight"), F.col("_tc").cast("int").alias("cohort"),
                        F.col("_tl").cast("int").alias("cell_rel_time")).select(
        F.col("rel_time").cast("int"), "cohort", "cell_rel_time", "weight")


@small_table
def imputation_pretrends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead coefficients (event times -1..-5) estimated on untreated rows only."""
    p = (_obs(spark, data_dir).where(~F.col("treated"))
         .withColumn("_term", F.when(F.col("rel_time").between(-5, -1), F.col("rel_time"))))
    f = _event_fit(p)
    V = fe.contrast_vcov(f, fe.selector(f, "term"), k_params=_k_terms(f))
    t = _term_frame(f, V)
    full = pd.DataFrame({"rel_time": [-k for k in range(1, 6)]}).merge(t, on="rel_time", how="left")
    return _df(spark, full, "rel_time int, coef double, se double")


def _wald(f: fe.Fit, idx: list[int], label: str) -> tuple:
    """Joint cluster-robust Wald test that the coefficients at ``idx`` are all zero."""
    idx = [i for i in idx if f.kept[i]]
    if not idx:
        return (label, None, 0, None)
    A = np.zeros((f.n_regressors, len(idx)))
    A[idx, range(len(idx))] = 1.0
    V = fe.contrast_vcov(f, A, k_params=_k_terms(f))
    b = f.beta[idx, 0]
    stat = float(b @ np.linalg.lstsq(V, b, rcond=None)[0])
    return (label, stat, len(idx), chi2_sf(stat, len(idx)))


@small_table
def pretrend_wald_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint tests that pre-treatment coefficients are zero, clustered by unit.

    ``imputation_leads``: the leads -1..-5 of the imputation pre-trend regression on
    untreated rows.  ``twfe_leads``: the leads -2..-5 of the naive event study.  The
    statistic is ``b' V^-1 b`` with the cluster-robust covariance of the kept leads;
    the p-value is its chi-square tail with as many degrees of freedom as leads kept.
    """
    p = (_obs(spark, data_dir).where(~F.col("treated"))
         .withColumn("_term", F.when(F.col("rel_time").between(-5, -1), F.col("rel_time"))))
    f = _event_fit(p)
    rows = [_wald(f, [i for i, k in enumerate(f.kinds) if k == "term"], "imputation_leads")]
    g = _event_fit(_obs(spark, data_dir).withColumn("_term", F.when(F.col("rel_time") != -1, F.col("rel_time"))))
    leads = [i for i, (k, n) in enumerate(zip(g.kinds, g.names)) if k == "term" and -5 <= n[0] <= -2]
    rows.append(_wald(g, leads, "twfe_leads"))
    return spark.createDataFrame(rows, "test string, statistic double, df int, p_value double")


@small_table
def es_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead/lag regression on the stacked cohort windows with clean controls."""
    s = stacked_panel(spark, data_dir)
    term = F.when((F.col("cohort") == F.col("stack_id")) & (F.col("stack_rel_time") != -1)
                  & F.col("stack_rel_time").between(*WINDOW), F.col("stack_rel_time"))
    f = _event_fit(s.withColumn("_term", term))
    V = fe.contrast_vcov(f, fe.selector(f, "term"), k_params=_k_terms(f))
    return _df(spark, _term_frame(f, V), "rel_time int, coef double, se double")


def adoption_window_rows(p: DataFrame, before: int = 5, after: int = 5) -> DataFrame:
    """The rows around an adoption, each once: all units around the earliest cohort's first year, each later cohort around its own."""
    earliest = p.agg(F.min("cohort")).first()[0]
    near_first = F.col("year").between(F.lit(earliest) - before, F.lit(earliest) + after)
    return p.where(near_first | (F.col("year") - F.col("cohort")).between(-before, after))


@small_table
def es_stacked_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead/lag regression on the panel filtered once to the adoption windows, so that no row repeats.

    Event times without an estimate are listed with NULL.
    """
    term = F.when((F.col("rel_time") != -1) & F.col("rel_time").between(*WINDOW), F.col("rel_time"))
    f = _event_fit(keep(adoption_window_rows(_obs(spark, data_dir)).withColumn("_term", term)))
    found = _term_frame(f, fe.contrast_vcov(f, fe.selector(f, "term"), k_params=_k_terms(f)))
    every = pd.DataFrame({"rel_time": [e for e in range(WINDOW[0], WINDOW[1] + 1) if e != -1]})
    return _df(spark, every.merge(found, how="left"), "rel_time int, coef double, se double")


def _cohort_event_fit(p: DataFrame, absorb: fe.Absorb, term_cond) -> fe.Fit:
    q = (p.withColumn("_tg", F.when(term_cond, F.col("cohort")))
         .withColumn("_te", F.when(term_cond, F.col("rel_time"))))
    return fe.fit(q, fe.Design(outcomes=["y"], shared="year", terms=["_tg", "_te"], absorb=absorb, cluster="id"))


def _aggregate_cells(f: fe.Fit, weights: dict, keys: list[int], small: float | None = None) -> pd.DataFrame:
    """Per event time e: ``sum_g w(g,e) beta(g,e) / sum_g w(g,e)`` over non-NULL cells, SE from a'Va."""
    term_idx = [i for i, k in enumerate(f.kinds) if k == "term"]
    A = np.zeros((f.n_regressors, len(keys)))
    for j, e in enumerate(keys):
        cells = [i for i in term_idx if f.names[i][1] == e and f.kept[i] and weights.get(f.names[i], 0) > 0]
        tot = sum(weights[f.names[i]] for i in cells)
        for i in cells:
            A[i, j] = weights[f.names[i]] / tot
    has = A.any(axis=0)
    coef = np.where(has, np.nan_to_num(f.beta[:, 0]) @ A, np.nan)
    se = np.full(len(keys), np.nan)
    if has.any():
        V = fe.contrast_vcov(f, A[:, has], k_params=_k_terms(f), small_sample=small)
        se[has] = np.sqrt(np.clip(np.diag(V), 0, None))
    return pd.DataFrame({"rel_time": keys, "coef": coef, "se": se})


@small_table
def es_wooldridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-by-event regression with cohort and year effects, cohorts averaged by plan weight."""
    out = wooldridge_table(spark, balanced_panel(spark, data_dir), read_table(spark, data_dir, "wave_plan"))
    return _df(spark, out, "rel_time int, coef double, se double")


def wooldridge_table(spark: SparkSession, b: DataFrame, wave_plan: DataFrame) -> pd.DataFrame:
    b = b.withColumn("_cell", F.coalesce(F.col("cohort"), F.lit(-1)))
    has_never, last = panel.control_group(b)
    term = ~panel.is_control(has_never, last) & F.col("cohort").isNotNull() & (F.col("rel_time") != -1)
    f = _cohort_event_fit(b, fe.Absorb("_cell"), term)
    plan = {r["first_year"]: float(r["cohort_weight"])
            for r in wave_plan.where(F.col("first_year").isNotNull()).collect()}
    weights = {n: plan.get(n[0], 1.0) for n, k in zip(f.names, f.kinds) if k == "term"}
    keys = sorted({n[1] for n, k in zip(f.names, f.kinds) if k == "term" and WINDOW[0] <= n[1] <= WINDOW[1]})
    return _aggregate_cells(f, weights, keys)


@small_table
def etwfe_att(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended TWFE with post-treatment cohort-by-event cells, averaged by cell size."""
    p = _obs(spark, data_dir)
    f = _cohort_event_fit(p, fe.Absorb("id"), F.col("treated") & (F.col("rel_time") >= 0))
    sizes = {(r["cohort"], r["rel_time"]): float(r["n"]) for r in
             p.where(F.col("treated")).groupBy("cohort", "rel_time").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = {n: sizes.get(n, 0.0) for n, k in zip(f.names, f.kinds) if k == "term"}
    keys = sorted({n[1] for n, k in zip(f.names, f.kinds) if k == "term"})
    out = _aggregate_cells(f, weights, keys)
    return _df(spark, out, "rel_time int, coef double, se double")


@small_table
def weighted_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted least squares of y on an intercept, treatment and x, with conventional SEs."""
    p = _obs(spark, data_dir).where(F.col("wgt") > 0).withColumn("d", F.col("treated").cast("double"))
    f = fe.fit(p, fe.Design(outcomes=["y"], covariates=["d", "x"], weight="wgt", intercept=True))
    kk = f.kept_index()
    N, sw = f.n_obs, f.sum_w
    s2 = (N / sw) * f.rss() / (N - len(kk)) if N > len(kk) else np.nan
    se = np.full(f.n_regressors, np.nan)
    se[kk] = np.sqrt(np.diag(f.bread()) * s2)
    out = pd.DataFrame({"term": f.names, "coef": f.beta[:, 0], "se": se})
    return _df(spark, out, "term string, coef double, se double")


@small_table
def fe_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted regression on treatment and x absorbing unit and year effects, unit-clustered SEs."""
    p = _obs(spark, data_dir).where(F.col("wgt") > 0).withColumn("d", F.col("treated").cast("double"))
    f = fe.fit(p, fe.Design(outcomes=["y"], covariates=["d", "x"], shared="year", absorb=fe.Absorb("id"),
                            weight="wgt", cluster="id"))
    V = fe.contrast_vcov(f, fe.selector(f, "covariate"), k_params=2 + len(f.shared_levels))
    t = fe.term_table(f, V, "covariate").rename(columns={"name": "term"})
    return _df(spark, t, "term string, coef double, se double")


# --- imputation and two-stage -------------------------------------------------------

def _first_stage(spark: SparkSession, data_dir: str, p: DataFrame | None = None):
    p = p if p is not None else _obs(spark, data_dir)
    return imputation.first_stage(p)


def untreated_fit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit and year effects fitted on untreated rows; prediction and gap for every row."""
    _, rows = _first_stage(spark, data_dir)
    return rows.select("id", "year", "treated", "y_hat", "resid")


def _imputation(rows: DataFrame, f: fe.Fit) -> pd.DataFrame:
    keys = [r[0] for r in rows.where(F.col("treated") & F.col("resid").isNotNull())
            .select("rel_time").distinct().collect()]
    avg = imputation.horizon_rows(rows, keys)
    coefs = imputation.horizon_means(avg).toPandas().sort_values("rel_time")
    se = imputation.imputation_se(f, rows, avg, coefs, center="cell")
    return coefs.merge(se, on="rel_time", how="left")[["rel_time", "coef", "se", "n_obs"]]


@small_table
def es_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputation event study: mean imputed effect per event time, first-stage-aware SEs."""
    f, rows = _first_stage(spark, data_dir)
    return _df(spark, _imputation(rows, f), "rel_time int, coef double, se double, n_obs long")


def _two_stage(rows: DataFrame, f: fe.Fit) -> pd.DataFrame:
    keys = [r[0] for r in rows.where(F.col("resid").isNotNull() & F.col("rel_time").isNotNull())
            .select("rel_time").distinct().collect()]
    avg = imputation.horizon_rows(rows, keys, post_only=False)
    coefs = imputation.horizon_means(avg).toPandas().sort_values("rel_time")
    se = imputation.imputation_se(f, rows, avg, coefs, center="horizon")
    return coefs.merge(se, on="rel_time", how="left")


@small_table
def es_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-stage event study: mean first-stage residual per event time, corrected SEs."""
    f, rows = _first_stage(spark, data_dir)
    return _df(spark, _two_stage(rows, f)[["rel_time", "coef", "se"]], "rel_time int, coef double, se double")


def two_stage_plain(rows: DataFrame, unit: str = "id") -> DataFrame:
    """Second stage by hand with ordinary clustered SEs (first stage taken as known)."""
    r = rows.where(F.col("resid").isNotNull() & F.col("rel_time").isNotNull())
    means = r.groupBy("rel_time").agg(F.avg("resid").alias("coef"), F.count(F.lit(1)).alias("n_e"))
    tot = r.agg(F.count(F.lit(1)), F.count_distinct(unit), F.count_distinct("rel_time")).first()
    N, G, K = tot[0], tot[1], tot[2]
    m = (G / (G - 1) if G > 1 else 1.0) * ((N - 1) / (N - K) if N > K else 1.0)
    u = (r.join(means, "rel_time").withColumn("_u", F.col("resid") - F.col("coef"))
         .groupBy(unit, "rel_time").agg(F.sum("_u").alias("_s"))
         .groupBy("rel_time").agg(F.sum(F.col("_s") * F.col("_s")).alias("_ss")))
    return (means.join(u, "rel_time")
            .select(F.col("rel_time").cast("int"), "coef",
                    (F.sqrt(F.lit(m) * F.col("_ss")) / F.col("n_e")).alias("se")))


@small_table
def es_two_stage_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-stage residuals averaged per event time, with ordinary unit-clustered SEs."""
    _, rows = _first_stage(spark, data_dir)
    return two_stage_plain(rows)


@small_table
def compare_to_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias and coverage of the imputation event study against an injected known effect."""
    p = panel.inject_effect(_obs(spark, data_dir), INJECTED_SLOPES).withColumn("y", F.col("y_new"))
    f, rows = imputation.first_stage(p)
    est = _imputation(rows, f)
    truth = (rows.where(F.col("treated") & F.col("resid").isNotNull())
             .groupBy("rel_time").agg(F.avg("true_effect").alias("truth")).toPandas())
    out = est.merge(truth, on="rel_time", how="left")
    out["bias"] = out["coef"] - out["truth"]
    out["covered"] = (out["bias"].abs() <= Z95 * out["se"]).where(out["se"].notna(), None)
    return _df(spark, out[["rel_time", "coef", "truth", "bias", "covered"]],
               "rel_time int, coef double, truth double, bias double, covered boolean")


# --- comparisons of cohort means -------------------------------------------------------

def _cs(spark: SparkSession, b: DataFrame):
    cohorts, periods = did.cohorts_and_periods(b)
    targets = did.targets_frame(spark, did.att_gt_targets(cohorts, periods))
    outcomes = keep(did.unit_outcomes(b))
    comps = did.compare(did.change_cells(outcomes, targets), targets, exclude_self=True)
    return targets, outcomes, comps


@small_table
def att_gt_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callaway-Sant'Anna ATT(g, t) with not-yet-treated controls (balanced panel)."""
    _, _, comps = _cs(spark, balanced_panel(spark, data_dir))
    return comps.select(F.col("g").cast("int").alias("cohort"), F.col("key").cast("int").alias("year"),
                        (F.col("key") - F.col("g")).cast("int").alias("rel_time"), F.col("did").alias("att"),
                        F.sqrt("var").alias("se"), F.col("n_g").cast("long").alias("n_treated"),
                        F.col("n_c").cast("long").alias("n_control"))


def _event_view(comps: DataFrame) -> DataFrame:
    """Re-key group-time comparisons by event time e = t - g."""
    return comps.withColumn("key", (F.col("key") - F.col("g")).cast("int"))


def callaway_event(spark: SparkSession, b: DataFrame):
    _, outcomes, comps = _cs(spark, b)
    ev = _event_view(comps)
    coefs = did.size_weighted(ev)
    scores = did.event_scores(outcomes, ev, coefs)
    return coefs, scores


@small_table
def es_callaway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted event-time averages of ATT(g, t), with unit influence-score SEs.

    Event times at which no cohort has an estimate are listed with NULL and no cohorts.
    """
    _, outcomes, comps = _cs(spark, balanced_panel(spark, data_dir))
    ev = _event_view(comps)
    coefs = did.size_weighted(ev)
    se = did.score_se(did.event_scores(outcomes, ev, coefs))
    return (ev.select("key").distinct().join(coefs, "key", "left").join(se, "key", "left")
            .select(F.col("key").cast("int").alias("rel_time"), "coef", "se",
                    F.coalesce("n_cohorts", F.lit(0)).cast("int").alias("n_cohorts")))


@small_table
def es_sunab_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sun-Abraham against the last-treated cohort, cohorts weighted by size."""
    return sunab_last(spark, balanced_panel(spark, data_dir))


def sunab_last(spark: SparkSession, b: DataFrame) -> DataFrame:
    b = b.where(F.col("cohort").isNotNull())
    cohorts, periods = did.cohorts_and_periods(b)
    last = max(cohorts)
    have = set(periods)
    rows = [(t - g, g, t, g - 1, last) for g in cohorts if g != last for t in periods
            if t - g != -1 and t < last and g - 1 in have]
    targets = did.targets_frame(spark, rows)
    outcomes = keep(did.unit_outcomes(b))
    comps = did.compare(did.change_cells(outcomes, targets), targets, fixed_control=last)
    coefs = did.size_weighted(comps).where(F.col("key").between(*WINDOW))
    se = did.score_se(did.event_scores(outcomes, comps, coefs, fixed_control=last, fixed_shares=True))
    return coefs.join(se, "key", "left").select(F.col("key").cast("int").alias("rel_time"), "coef", "se")


def _switchers(spark: SparkSession, b: DataFrame, horizons=range(0, 6)):
    cohorts, periods = did.cohorts_and_periods(b)
    targets = did.targets_frame(spark, did.switcher_targets(cohorts, periods, horizons))
    outcomes = keep(did.unit_outcomes(b))
    return targets, outcomes


@small_table
def es_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switcher effects at horizons 0..5 against not-yet-treated units, SEs from influence scores."""
    b = balanced_panel(spark, data_dir)
    targets, outcomes = _switchers(spark, b)
    comps = did.compare(did.change_cells(outcomes, targets), targets)
    coefs = did.size_weighted(comps)
    se = did.score_se(did.event_scores(outcomes, comps, coefs))
    return coefs.join(se, "key", "left").select(F.col("key").cast("int").alias("rel_time"), "coef", "se",
                                                F.col("n_units").cast("long").alias("n_switchers"))


@small_table
def switcher_placebos(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-difference and long-difference placebos at lags 1..5 (reported at -l)."""
    b = balanced_panel(spark, data_dir)
    cohorts, periods = did.cohorts_and_periods(b)
    out = None
    for kind in ("first_difference", "long_difference"):
        rows = did.placebo_targets(cohorts, periods, range(1, 6), kind)
        if not rows:
            continue
        targets = did.targets_frame(spark, rows)
        outcomes = did.unit_outcomes(b)
        comps = did.compare(did.change_cells(outcomes, targets), targets)
        coefs = did.size_weighted(comps)
        se = did.score_se(did.event_scores(outcomes, comps, coefs))
        part = coefs.join(se, "key", "left").select(F.lit(kind).alias("kind"),
                                                    F.col("key").cast("int").alias("rel_time"), "coef", "se")
        out = part if out is None else out.unionByName(part)
    return out


@small_table
def cluster_bootstrap_se(spark: SparkSession, data_dir: str, reps: int = 100, seed: int = 12345) -> DataFrame:
    """Switcher effects with SEs from resampling units with replacement (one job for all replicates)."""
    b = balanced_panel(spark, data_dir)
    targets, outcomes = _switchers(spark, b)
    coefs = did.size_weighted(did.compare(did.change_cells(outcomes, targets), targets))
    boot = did.size_weighted(did.compare(did.change_cells(outcomes, targets, reps, seed), targets, n_reps=reps))
    spread = boot.groupBy("key").agg(F.stddev_samp("coef").alias("se"), F.count("coef").alias("n_reps"))
    return (coefs.join(spread, "key", "left")
            .select(F.col("key").cast("int").alias("rel_time"), "coef", "se", F.col("n_reps").cast("int")))


@small_table
def multiplier_bootstrap_bands(spark: SparkSession, data_dir: str, reps: int = 1000,
                               seed: int = 20240611) -> DataFrame:
    """Multiplier-bootstrap SEs and uniform 95% bands for the Callaway-Sant'Anna curve."""
    coefs, scores = callaway_event(spark, balanced_panel(spark, data_dir))
    c = coefs.where(F.col("rep") == 0).select("key", "coef").toPandas().sort_values("key")
    keys = [int(k) for k in c["key"]]
    dev = did.multiplier_replicates(scores, reps, seed)
    q75, q25 = np.percentile(dev, [75, 25], axis=0)
    se = (q75 - q25) / 1.349
    with np.errstate(divide="ignore", invalid="ignore"):
        tmax = np.nanmax(np.abs(dev / np.where(se > 0, se, np.nan)), axis=1)
    crit = float(np.nanpercentile(tmax, 95)) if np.isfinite(tmax).any() else np.nan
    out = pd.DataFrame({"rel_time": keys, "coef": c["coef"].to_numpy(), "se": se})
    out["crit"] = crit
    out["band_low"] = out["coef"] - crit * out["se"]
    out["band_high"] = out["coef"] + crit * out["se"]
    return _df(spark, out, "rel_time int, coef double, se double, crit double, band_low double, band_high double")


# --- all estimators side by side ---------------------------------------------------------

COMPARISON_SCHEMA = ("method string, rel_time int, coef double, se double, ci_low double, ci_high double, "
                     "is_reference boolean")


def comparison_rows(method: str, df: pd.DataFrame, window: tuple[int, int], reference: bool) -> pd.DataFrame:
    d = df[["rel_time", "coef", "se"]].copy()
    d = d[(d["rel_time"] >= window[0]) & (d["rel_time"] <= window[1])]
    d["is_reference"] = False
    if reference and window[0] <= -1 <= window[1] and -1 not in set(d["rel_time"]):
        d = pd.concat([d, pd.DataFrame({"rel_time": [-1], "coef": [0.0], "se": [0.0], "is_reference": [True]})])
    d["method"] = method
    d["ci_low"] = d["coef"] - Z95 * d["se"]
    d["ci_high"] = d["coef"] + Z95 * d["se"]
    return d[["method", "rel_time", "coef", "se", "ci_low", "ci_high", "is_reference"]]


@small_table
def estimate_unit_years_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every event-study estimator on the staged annual panel, in one table with 95% bands."""
    folder = out_dir or run_folder(spark, "estimate_unit_years")
    staged = stage_table(unit_panel(spark, data_dir), f"{folder}/panel")
    obs = staged.where(F.col("y").isNotNull())
    b = panel.balanced_units(staged)
    parts = []
    p = obs.withColumn("_term", F.when(F.col("rel_time") != -1, F.col("rel_time")))
    f = _event_fit(p)
    V = fe.contrast_vcov(f, fe.selector(f, "term"), k_params=_k_terms(f))
    parts.append(comparison_rows("es_twfe", _term_frame(f, V), WINDOW, True))
    s = panel.stack_windows(obs, pre=-WINDOW[0], post=WINDOW[1])
    term = F.when((F.col("cohort") == F.col("stack_id")) & (F.col("stack_rel_time") != -1)
                  & F.col("stack_rel_time").between(*WINDOW), F.col("stack_rel_time"))
    fs = _event_fit(s.withColumn("_term", term))
    Vs = fe.contrast_vcov(fs, fe.selector(fs, "term"), k_params=_k_terms(fs))
    parts.append(comparison_rows("es_stacked", _term_frame(fs, Vs), WINDOW, True))
    parts.append(comparison_rows("es_sunab_last", sunab_last(spark, b).toPandas(), WINDOW, True))
    wool = wooldridge_table(spark, b, read_table(spark, data_dir, "wave_plan"))
    parts.append(comparison_rows("es_wooldridge", wool, WINDOW, True))
    coefs, scores = callaway_event(spark, b)
    cs = coefs.join(did.score_se(scores), "key", "left").select(
        F.col("key").alias("rel_time"), "coef", "se").toPandas()
    parts.append(comparison_rows("es_callaway", cs, WINDOW, False))
    targets, outcomes = _switchers(spark, b)
    comps = did.compare(did.change_cells(outcomes, targets), targets)
    sc = did.size_weighted(comps)
    sw = sc.join(did.score_se(did.event_scores(outcomes, comps, sc)), "key", "left").select(
        F.col("key").alias("rel_time"), "coef", "se").toPandas()
    parts.append(comparison_rows("es_switchers", sw, WINDOW, True))
    f1, rows = imputation.first_stage(obs)
    rows = keep(rows)
    parts.append(comparison_rows("es_imputation", _imputation(rows, f1), WINDOW, False))
    parts.append(comparison_rows("es_two_stage", _two_stage(rows, f1), WINDOW, False))
    table = pd.concat(parts, ignore_index=True)
    out = _df(spark, table, COMPARISON_SCHEMA)
    out.write.mode("overwrite").parquet(f"{folder}/comparison")
    return out


# Keys that keep placebo draws apart in one fit: years and event times stay far below
# these spans, so draw * span + value never collides across draws.
DRAW_YEAR_SPAN = 10_000
DRAW_EVENT_SPAN = 1_000


def placebo_draw_panel(spark: SparkSession, data_dir: str, draws: int, seed: int) -> DataFrame:
    """All placebo draws of the annual panel as one table, with the known effect injected.

    Each draw re-assigns every real unit to a planned wave from a hash of
    (seed + draw, unit), the same draw ``assign_cohorts(seed + draw)`` makes, and the
    outcome gets the known effect.  Draw-specific keys: ``_du`` (draw, unit),
    ``_dy`` (draw, year) and ``_drel`` (draw, event time).
    """
    plan = read_table(spark, data_dir, "wave_plan")
    base = (read_table(spark, data_dir, "unit_years").where(F.col("grp").isNotNull())
            .dropDuplicates(["id", "year"]).select("id", "year", "y"))
    rows = base.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
    grp = panel.wave_of(plan, panel.uniform_hash((F.lit(int(seed)) + F.col("draw")).cast("int"), "id"))
    first = F.broadcast(plan.select("grp", F.col("first_year").cast("int").alias("cohort")))
    p = rows.withColumn("grp", grp.cast("int")).join(first, "grp", "left")
    p = p.withColumns({"treated": F.coalesce(F.col("year") >= F.col("cohort"), F.lit(False)),
                       "rel_time": (F.col("year") - F.col("cohort")).cast("int"),
                       "y": F.when(F.isnan("y"), F.lit(None)).otherwise(F.col("y"))})
    p = panel.inject_effect(p.where(F.col("y").isNotNull()), INJECTED_SLOPES).withColumn("y", F.col("y_new"))
    return p.withColumns({"_du": F.struct("draw", "id"),
                          "_dy": F.col("draw") * F.lit(DRAW_YEAR_SPAN) + F.col("year"),
                          "_drel": F.col("draw") * F.lit(DRAW_EVENT_SPAN) + F.col("rel_time")})


def _by_draw(frame: pd.DataFrame) -> pd.DataFrame:
    """Split a draw-keyed event time back into (draw, rel_time)."""
    k = frame["rel_time"].astype(int)
    draw = np.floor_divide(k + DRAW_EVENT_SPAN // 2, DRAW_EVENT_SPAN)
    return frame.assign(draw=draw, rel_time=k - draw * DRAW_EVENT_SPAN)


@small_table
def placebo_rollout_study(spark: SparkSession, data_dir: str, draws: int = 5, seed: int = 7) -> DataFrame:
    """Placebo rollouts on real units: random waves, a known injected effect, bias and coverage.

    All draws run as one table (the draw is a column): real units are assigned to the
    planned waves at random per draw, the known effect is added to their real outcome,
    one first-stage fit covers every draw (its system is block-diagonal by draw), and
    the imputation and two-stage estimators with their SEs come out per draw and event
    time.  Reported per estimator and event time 0..5: mean bias, RMSE and the share of
    draws whose 95% interval covers the truth.
    """
    p = keep(placebo_draw_panel(spark, data_dir, draws, seed))
    f, rows = imputation.first_stage(p, unit="_du", period="_dy")
    ok = F.col("resid").isNotNull()
    parts = []
    for name, post_only, center in (("es_imputation", True, "cell"), ("es_two_stage", False, "horizon")):
        use = ok & F.col("_drel").isNotNull() & (F.col("treated") if post_only else F.lit(True))
        keys = [int(r[0]) for r in rows.where(use).select("_drel").distinct().collect()]
        avg = imputation.horizon_rows(rows, keys, rel_time="_drel", post_only=post_only)
        coefs = imputation.horizon_means(avg, rel_time="_drel").toPandas().sort_values("rel_time")
        se = imputation.imputation_se(f, rows, avg, coefs, unit="_du", period="_dy", rel_time="_drel",
                                      center=center)
        est = coefs.merge(se, on="rel_time", how="left")
        truth = avg.groupBy(F.col("_drel").alias("rel_time")).agg(F.avg("true_effect").alias("truth")).toPandas()
        parts.append(_by_draw(est.merge(truth, on="rel_time")).assign(method=name))
    allr = pd.concat(parts, ignore_index=True)
    allr = allr[(allr["rel_time"] >= 0) & (allr["rel_time"] <= WINDOW[1])]
    allr["bias"] = allr["coef"] - allr["truth"]
    allr["covered"] = (allr["bias"].abs() <= Z95 * allr["se"]).astype(float)
    summary = allr.groupby(["method", "rel_time"]).agg(
        n_draws=("draw", "nunique"), mean_bias=("bias", "mean"),
        rmse=("bias", lambda v: float(np.sqrt(np.mean(np.square(v))))), coverage=("covered", "mean")).reset_index()
    return _df(spark, summary[["method", "rel_time", "n_draws", "mean_bias", "rmse", "coverage"]],
               "method string, rel_time int, n_draws long, mean_bias double, rmse double, coverage double")
