"""Diagnostics and event studies on the daily area panel with rich effects.

Rich effects are year indicators, area-by-calendar-month indicators (nested in the
area) and an area-specific slope on log load.  They are absorbed exactly by the
fixed-effects core (cells nested in areas), so no iteration is needed.  Each
public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.operators import diagnostics as dg
from panelfx.operators import crossed, did, fe, imputation
from panelfx.plans.area_imputation import imputed_effects
from panelfx.plans.area_panel import prepare_area_panel, staged_panel
from panelfx.plans.unit_estimates import Z95, _df, comparison_rows, COMPARISON_SCHEMA
from panelfx.reuse import keep, small_table
from panelfx.session import run_folder
from panelfx.sources.tables import stage_table

RICH = fe.Absorb(cell="pca_month", group="area_id", slope="x")
TWFE_WINDOW = (-24, 24)
REPORT_WINDOW = (-12, 18)


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep(staged_panel(spark, data_dir).where(F.col("y").isNotNull()))


def _weighted(p: DataFrame) -> DataFrame:
    return p.where(F.col("y").isNotNull() & (F.col("weight") > 0))


def rich_residuals(p: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows with ``y_resid`` and ``d_resid`` after projecting out the rich effects."""
    q = p.withColumn("d", F.col("treated").cast("double"))
    f = fe.fit(q, fe.Design(outcomes=["y", "d"], shared="year", absorb=RICH, weight=weight))
    out = fe.fitted_part(f, q, outcome=0).withColumn("y_resid", F.col("y") - F.col("_fit")).drop("_fit")
    out = fe.fitted_part(f, out, outcome=1).withColumn("d_resid", F.col("d") - F.col("_fit")).drop("_fit")
    return out


def residualize_rich_fe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and treatment net of year, area-by-month effects and area load slopes."""
    return rich_residuals(_obs(spark, data_dir)).select("node_id", "date", "y_resid", "d_resid")


def _row_weights(resid: DataFrame) -> DataFrame:
    sdd = resid.agg(F.sum(F.col("d_resid") * F.col("d_resid"))).first()[0]
    return resid.withColumn("weight_twfe", F.col("d_resid") / F.lit(sdd))


@small_table
def twfe_weight_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean implicit TWFE weight per cohort and month under rich effects, labelled."""
    w = _row_weights(rich_residuals(_obs(spark, data_dir))).withColumn("weight", F.col("weight_twfe"))
    return dg.weight_map(w, "cohort", "period").select("cohort", "period", "mean_weight", "n_rows", "label")


@small_table
def diagnose_area_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rich-effect TWFE diagnostics; writes row weights and residual slopes, returns the weight map.

    The share of treated rows with a negative weight is written beside them.
    """
    folder = out_dir or run_folder(spark, "diagnose_area_panel")
    staged = prepare_area_panel(spark, data_dir).where(F.col("y").isNotNull())
    w = _row_weights(rich_residuals(staged)).withColumn("weight", F.col("weight_twfe"))
    rows = stage_table(w.select("node_id", "date", "area_id", "cohort", "period", "treated", "y_resid", "d_resid",
                                "weight"), f"{folder}/row_weights")
    dg.residual_slopes(rows).write.mode("overwrite").parquet(f"{folder}/residual_slopes")
    (rows.where(F.col("treated")).agg(F.avg((F.col("weight") < 0).cast("double")).alias("negative_share"))
     .write.mode("overwrite").parquet(f"{folder}/negative_share"))
    return dg.weight_map(rows, "cohort", "period").select("cohort", "period", "mean_weight", "n_rows", "label")


def _k(f: fe.Fit) -> int:
    return int(sum(1 for i, k in enumerate(f.kinds) if k == "term" and f.kept[i])) + len(f.shared_levels)


def twfe_weighted_table(p: DataFrame) -> pd.DataFrame:
    lo, hi = TWFE_WINDOW
    q = p.withColumn("_term", F.when(F.col("rel_time").between(lo, hi) & (F.col("rel_time") != -1),
                                     F.col("rel_time")))
    f = fe.fit(q, fe.Design(outcomes=["y"], shared="year", terms=["_term"], absorb=RICH, weight="weight",
                            cluster="cluster"))
    V = fe.contrast_vcov(f, fe.selector(f, "term"), k_params=_k(f))
    t = fe.term_table(f, V, "term")
    t["rel_time"] = [n[0] for n in t["name"]]
    return t[["rel_time", "coef", "se"]]


@small_table
def es_twfe_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted naive event study within +-24 months under rich effects, cluster-robust SEs."""
    return _df(spark, twfe_weighted_table(_weighted(_obs(spark, data_dir))), "rel_time int, coef double, se double")


def sunab_never_table(p: DataFrame) -> pd.DataFrame:
    term = F.col("cohort").isNotNull() & (F.col("rel_time") != -1)
    q = p.withColumn("_tg", F.when(term, F.col("cohort"))).withColumn("_te", F.when(term, F.col("rel_time")))
    f = fe.fit(q, fe.Design(outcomes=["y"], shared="year", terms=["_tg", "_te"], absorb=RICH, weight="weight",
                            cluster="cluster"))
    sizes = {(r["_tg"], r["_te"]): float(r["w"]) for r in
             q.where(F.col("_tg").isNotNull()).groupBy("_tg", "_te").agg(F.sum("weight").alias("w")).collect()}
    lo, hi = REPORT_WINDOW
    keys = list(range(lo, hi + 1))
    term_idx = [i for i, k in enumerate(f.kinds) if k == "term"]
    A = np.zeros((f.n_regressors, len(keys)))
    for j, e in enumerate(keys):
        cells = [i for i in term_idx if f.names[i][1] == e and f.kept[i]]
        tot = sum(sizes.get(f.names[i], 0.0) for i in cells)
        for i in cells:
            if tot > 0:
                A[i, j] = sizes.get(f.names[i], 0.0) / tot
    has = A.any(axis=0)
    coef = np.where(has, np.nan_to_num(f.beta[:, 0]) @ A, np.nan)
    se = np.full(len(keys), np.nan)
    if has.any():
        V = fe.contrast_vcov(f, A[:, has], k_params=_k(f))
        se[has] = np.sqrt(np.clip(np.diag(V), 0, None))
    return pd.DataFrame({"rel_time": keys, "coef": coef, "se": se})


@small_table
def es_sunab_never(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sun-Abraham with never-treated controls, weights and rich effects; event times -12..18."""
    return _df(spark, sunab_never_table(_weighted(_obs(spark, data_dir))), "rel_time int, coef double, se double")


def first_stage_rows(p: DataFrame) -> tuple[fe.Fit, DataFrame]:
    """Unweighted rich-effect fit on untreated rows; ``r`` = outcome minus prediction (NULL if none)."""
    p = p.select("area_id", "pca_month", "year", "period", "cohort", "treated", "rel_time", "y", "x", "weight", "cluster")
    f, rows = imputation.first_stage(p, unit="area_id", period="year", absorb=RICH, cluster="cluster")
    return f, rows


def att_gt_cs_table(rows: DataFrame) -> DataFrame:
    """Group-time effects from weighted cell means of first-stage residuals, never-treated controls."""
    spark = rows.sparkSession
    r = rows.where(F.col("resid").isNotNull())
    w, e = F.col("weight"), F.col("resid")
    cells = r.groupBy("cohort", "period").agg(
        F.sum(w).alias("W"), F.sum(w * e).alias("S"), F.sum(w * w).alias("W2"),
        F.sum(w * w * e).alias("S2"), F.sum(w * w * e * e).alias("Q2"))
    cells = cells.withColumn("m", F.col("S") / F.col("W")).withColumn(
        "v", (F.col("Q2") - 2 * F.col("m") * F.col("S2") + F.col("m") * F.col("m") * F.col("W2"))
        / (F.col("W") * F.col("W")))
    cohorts, periods = did.cohorts_and_periods(r, "cohort", "period")
    rows_t = [(t, g, t, (g - 1 if t >= g else t - 1), 0) for g in cohorts for t in periods]
    tg = did.targets_frame(spark, rows_t)
    c = cells.select("cohort", "period", "m", "v")
    gt = c.where(F.col("cohort").isNotNull())
    nv = c.where(F.col("cohort").isNull()).drop("cohort")
    j = (tg.join(gt.withColumnsRenamed({"cohort": "g", "period": "y1", "m": "g1", "v": "vg1"}), ["g", "y1"], "left")
         .join(gt.withColumnsRenamed({"cohort": "g", "period": "y0", "m": "g0", "v": "vg0"}), ["g", "y0"], "left")
         .join(nv.withColumnsRenamed({"period": "y1", "m": "c1", "v": "vc1"}), ["y1"], "left")
         .join(nv.withColumnsRenamed({"period": "y0", "m": "c0", "v": "vc0"}), ["y0"], "left"))
    att = F.col("g1") - F.col("g0") - F.col("c1") + F.col("c0")
    se = F.sqrt(F.col("vg1") + F.col("vg0") + F.col("vc1") + F.col("vc0"))
    return j.select(F.col("g").cast("int").alias("cohort"), F.col("key").cast("int").alias("period"),
                    (F.col("key") - F.col("g")).cast("int").alias("rel_time"), att.alias("att"), se.alias("se"))


@small_table
def att_gt_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted group-time effects on first-stage residuals, never-treated controls."""
    _, rows = first_stage_rows(_weighted(_obs(spark, data_dir)))
    return att_gt_cs_table(rows)


def _cs_event(att: DataFrame, rows: DataFrame, cluster: str = "cluster") -> pd.DataFrame:
    """Event-time curve of the group-time effects with cluster-robust SEs (see ``_cs_scores``); NULL where no effect has an estimate."""
    coef, psi = _cs_scores(att, rows, cluster)
    se = psi.groupBy("rel_time").agg(F.sqrt(F.sum(F.col("psi") * F.col("psi"))).alias("se"))
    return att.select("rel_time").distinct().join(coef, "rel_time", "left").join(se, "rel_time", "left").select("rel_time", "coef", "se").toPandas()


def _cs_scores(att: DataFrame, rows: DataFrame, cluster: str = "cluster") -> tuple[DataFrame, DataFrame]:
    """Event-time curve of the group-time effects and each cluster's influence score on it.

    ``theta(e) = sum_g a_g ATT(g, g+e)`` with ``a_g = n_g / n_e`` (areas per cohort, held
    fixed).  Each ATT is a signed sum of four weighted cell means, and a row moves a
    cell mean by ``w (r - m) / W``.  Rows are first reduced to (cluster, cohort, period)
    sums; each reduced row is joined to its cell's signed role in every ``theta(e)`` (a
    broadcast table bounded by cohorts x periods).  The variance of ``theta(e)`` is the
    sum over clusters of the squared scores, so control cells shared by several cohorts
    and clusters that span cells are accounted for.  Returns (rel_time, coef) and
    (cluster, rel_time, psi).
    """
    r = rows.where(F.col("resid").isNotNull()).withColumn("_ck", F.coalesce(F.col("cohort"), F.lit(-1)))
    sizes = r.where(F.col("cohort").isNotNull()).groupBy("cohort").agg(F.count_distinct("area_id").alias("n_g"))
    a = att.where(F.col("att").isNotNull()).join(sizes, "cohort")
    a = a.join(a.groupBy("rel_time").agg(F.sum("n_g").alias("n_e")), "rel_time").withColumns({
        "a": F.col("n_g") / F.col("n_e"),
        "base": F.when(F.col("period") >= F.col("cohort"), F.col("cohort") - 1).otherwise(F.col("period") - 1)})
    coef = a.groupBy("rel_time").agg(F.sum(F.col("a") * F.col("att")).alias("coef"))
    never = F.lit(-1)
    roles = (a.select(F.col("cohort").alias("_ck"), "period", "rel_time", F.col("a").alias("c"))
             .unionByName(a.select(F.col("cohort").alias("_ck"), F.col("base").alias("period"), "rel_time",
                                   (-F.col("a")).alias("c")))
             .unionByName(a.select(never.alias("_ck"), "period", "rel_time", (-F.col("a")).alias("c")))
             .unionByName(a.select(never.alias("_ck"), F.col("base").alias("period"), "rel_time",
                                   F.col("a").alias("c")))
             .groupBy("_ck", "period", "rel_time").agg(F.sum("c").alias("c")))
    w, e = F.col("weight"), F.col("resid")
    cells = r.groupBy("_ck", "period").agg(F.sum(w).alias("W"), (F.sum(w * e) / F.sum(w)).alias("m"))
    pieces = r.groupBy(cluster, "_ck", "period").agg(F.sum(w).alias("Sw"), F.sum(w * e).alias("Swr"))
    phi = pieces.join(cells, ["_ck", "period"]).select(
        cluster, "_ck", "period", ((F.col("Swr") - F.col("m") * F.col("Sw")) / F.col("W")).alias("phi"))
    psi = (phi.join(F.broadcast(roles), ["_ck", "period"])
           .groupBy(cluster, "rel_time").agg(F.sum(F.col("phi") * F.col("c")).alias("psi")))
    return coef, psi


@small_table
def area_multiplier_bootstrap_bands(spark: SparkSession, data_dir: str, reps: int = 1000,
                                    seed: int = 20240611) -> DataFrame:
    """Multiplier-bootstrap SEs and uniform 95% bands for the area Callaway-Sant'Anna curve.

    The group-time effects are those of ``att_gt_cross_section`` (first-stage residuals,
    never-treated controls, weighted cell means), averaged by cohort size over event
    times -12..18.  Each replicate multiplies every cluster's influence score by an
    independent Mammen draw hashed from (seed, cluster, replicate), so the result does
    not depend on partitioning; only replicates x event times reach the driver.
    """
    _, rows = first_stage_rows(keep(_weighted(_obs(spark, data_dir))))
    coef, psi = _cs_scores(att_gt_cs_table(rows), rows)
    lo, hi = REPORT_WINDOW
    c = coef.where(F.col("rel_time").between(lo, hi)).toPandas().sort_values("rel_time")
    keys = [int(k) for k in c["rel_time"]]
    each = [F.coalesce(F.sum(F.when(F.col("rel_time") == k, F.col("psi"))), F.lit(0.0)) for k in keys]
    scores = did.Scores(psi.groupBy(F.col("cluster").cast("long").alias("unit")).agg(F.array(*each).alias("psi")), keys)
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


def _area_switchers(rows: DataFrame, horizons) -> pd.DataFrame:
    """Switcher effects on weight-weighted area-month means of first-stage residuals.

    Residuals net of year, area-by-month and area load-slope effects (fitted on
    untreated rows) replace the outcome; rows without a prediction are left out.
    """
    r = rows.where(F.col("resid").isNotNull())
    cellp = (r.groupBy("area_id", "period", "cohort")
             .agg((F.sum(F.col("weight") * F.col("resid")) / F.sum("weight")).alias("y")))
    cohorts, periods = did.cohorts_and_periods(cellp, "cohort", "period")
    spark = rows.sparkSession
    tg = did.targets_frame(spark, did.switcher_targets(cohorts, periods, horizons))
    outcomes = keep(did.unit_outcomes(cellp, unit="area_id", period="period"))
    comps = did.compare(did.change_cells(outcomes, tg), tg)
    coefs = did.size_weighted(comps)
    se = did.score_se(did.event_scores(outcomes, comps, coefs))
    return coefs.join(se, "key", "left").select(F.col("key").alias("rel_time"), "coef", "se").toPandas()


def _weighted_means(rows: DataFrame) -> pd.DataFrame:
    r = rows.where(F.col("resid").isNotNull() & F.col("rel_time").isNotNull())
    w = F.col("weight")
    cm = r.groupBy("rel_time").agg((F.sum(w * F.col("resid")) / F.sum(w)).alias("coef"), F.sum(w).alias("_W"))
    tot = r.agg(F.count(F.lit(1)), F.count_distinct("cluster"), F.count_distinct("rel_time")).first()
    N, G, K = tot[0], tot[1], tot[2]
    m = (G / (G - 1) if G > 1 else 1.0) * ((N - 1) / (N - K) if N > K else 1.0)
    u = (r.join(cm, "rel_time").withColumn("_u", w * (F.col("resid") - F.col("coef")))
         .groupBy("cluster", "rel_time").agg(F.sum("_u").alias("_s"))
         .groupBy("rel_time").agg(F.sum(F.col("_s") * F.col("_s")).alias("_ss")))
    return (cm.join(u, "rel_time").select("rel_time", "coef", (F.sqrt(F.lit(m) * F.col("_ss")) / F.col("_W"))
                                          .alias("se")).toPandas())


@small_table
def estimate_area_panel_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every event-study estimator on the staged area panel, one table, event times -12..18."""
    folder = out_dir or run_folder(spark, "estimate_area_panel")
    staged = prepare_area_panel(spark, data_dir)
    p = keep(_weighted(staged))
    parts = [comparison_rows("es_twfe_weighted", twfe_weighted_table(p), REPORT_WINDOW, True),
             comparison_rows("es_sunab_never", sunab_never_table(p), REPORT_WINDOW, True)]
    _, rows = first_stage_rows(p)
    rows = keep(rows)
    parts.append(comparison_rows("es_callaway", _cs_event(att_gt_cs_table(rows), rows), REPORT_WINDOW, False))
    parts.append(comparison_rows("es_switchers", _area_switchers(rows, range(0, REPORT_WINDOW[1] + 1)),
                                 REPORT_WINDOW, True))
    parts.append(comparison_rows("es_imputation", imputed_effects(p, REPORT_WINDOW[1], fit_weight=None), REPORT_WINDOW, False))
    parts.append(comparison_rows("es_two_stage_plain", _weighted_means(rows), REPORT_WINDOW, False))
    out = _df(spark, pd.concat(parts, ignore_index=True), COMPARISON_SCHEMA)
    out.write.mode("overwrite").parquet(f"{folder}/comparison")
    return out


@small_table
def fe_regression_crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment coefficient absorbing crossed area-by-month and region-by-day effects.

    The two effects are absorbed by conjugate gradients on cell moments
    (``panelfx.operators.crossed``), whose cost grows with cells, not levels.
    Clusters (area-month) need not nest in either effect.
    """
    p = _weighted(_obs(spark, data_dir)).withColumn("d", F.col("treated").cast("double"))
    fit = crossed.crossed_regression(p, "y", "d", "pca_month", "datetime_region", weight="weight", cluster="cluster")
    return spark.createDataFrame([("d", fit.coef, fit.se, fit.n_obs)], "term string, coef double, se double, n_obs long")


@small_table
def fe_regression_crossed_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unweighted regression on all rows with an outcome, whose standard error counts every absorbed effect."""
    p = keep(prepare_area_panel(spark, data_dir).where(F.col("y").isNotNull()).withColumn("d", F.col("treated").cast("double")))
    fit = crossed.crossed_regression(p, "y", "d", "pca_month", "datetime_region", cluster="cluster", count_effects=True)
    return spark.createDataFrame([("d", fit.coef, fit.se, fit.n_obs, fit.n_effects)], "term string, coef double, se double, n_obs long, n_effects long")


__all__ = ["residualize_rich_fe", "twfe_weight_map", "diagnose_area_panel", "es_twfe_weighted", "es_sunab_never",
           "area_multiplier_bootstrap_bands",
           "att_gt_cross_section", "estimate_area_panel_all", "fe_regression_crossed", "fe_regression_crossed_scaled", "Z95"]
