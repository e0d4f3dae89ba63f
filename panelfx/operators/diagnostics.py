"""Diagnostics of two-way fixed effects on balanced panels.

On a balanced panel the two-way projection is closed-form (unit, period and grand
means), so residuals, the static coefficient, implicit weights and the
Goodman-Bacon decomposition need only grouped means and joins.  Cohort-level steps
run on cohort-by-period aggregates, whose size is bounded by cohorts x periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZERO_WEIGHT_TOLERANCE = 1e-12


def two_way_residuals(p: DataFrame, cols: Sequence[str], unit: str = "id", period: str = "year") -> DataFrame:
    """Add ``<col>_resid = v - unit mean - period mean + grand mean`` for each column.

    Exact for balanced panels.  Unit and period means are aggregates joined back;
    the grand means are one aggregate row.
    """
    grand = p.agg(*[F.avg(c).alias(c) for c in cols]).first()
    um = p.groupBy(unit).agg(*[F.avg(c).alias(f"_um_{c}") for c in cols])
    pm = p.groupBy(period).agg(*[F.avg(c).alias(f"_pm_{c}") for c in cols])
    out = p.join(um, unit).join(pm, period)
    for c in cols:
        out = out.withColumn(f"{c}_resid", F.col(c) - F.col(f"_um_{c}") - F.col(f"_pm_{c}") + F.lit(grand[c]))
    return out.drop(*[f"_um_{c}" for c in cols], *[f"_pm_{c}" for c in cols])


def with_d(p: DataFrame, treated: str = "treated") -> DataFrame:
    return p.withColumn("d", F.col(treated).cast("int").cast("double"))


def static_twfe(p: DataFrame, unit: str = "id", period: str = "year") -> DataFrame:
    """Static TWFE coefficient of treatment with a unit-clustered SE (balanced panel).

    ``coef = sum(d~ y~)/sum(d~^2)``; ``se = sqrt(m sum_units (sum d~ e)^2)/sum(d~^2)`` with
    ``m = G/(G-1) (N-1)/(N-K)``, ``K = 1 + periods``.
    """
    r = two_way_residuals(with_d(p), ["y", "d"], unit, period)
    tot = r.agg(F.sum(F.col("d_resid") * F.col("y_resid")).alias("sdy"),
                F.sum(F.col("d_resid") * F.col("d_resid")).alias("sdd"),
                F.count(F.lit(1)).alias("n"), F.count_distinct(unit).alias("g"),
                F.count_distinct(period).alias("t")).first()
    sdd, sdy = tot["sdd"], tot["sdy"]
    spark = p.sparkSession
    schema = "coef double, se double, n_obs long, n_units long"
    if not sdd or abs(sdd) < 1e-300:
        return spark.createDataFrame([(None, None, tot["n"], tot["g"])], schema)
    coef = sdy / sdd
    score = (r.withColumn("_u", F.col("d_resid") * (F.col("y_resid") - F.lit(coef) * F.col("d_resid")))
             .groupBy(unit).agg(F.sum("_u").alias("_s"))
             .agg(F.sum(F.col("_s") * F.col("_s"))).first()[0])
    G, N, K = tot["g"], tot["n"], 1 + tot["t"]
    m = (G / (G - 1) if G > 1 else 1.0) * ((N - 1) / (N - K) if N > K else 1.0)
    se = (m * score) ** 0.5 / sdd
    return spark.createDataFrame([(float(coef), float(se), int(N), int(G))], schema)


def twfe_row_weights(p: DataFrame, unit: str = "id", period: str = "year") -> DataFrame:
    """Each row's implicit weight ``d~ / sum(d~^2)`` in the static TWFE coefficient."""
    r = two_way_residuals(with_d(p), ["d"], unit, period)
    sdd = r.agg(F.sum(F.col("d_resid") * F.col("d_resid"))).first()[0]
    return r.withColumn("weight", F.col("d_resid") / F.lit(sdd))


def residual_slopes(resid: DataFrame, treated: str = "treated") -> DataFrame:
    """OLS line of ``y_resid`` on ``d_resid`` separately by treatment status."""
    x, y = F.col("d_resid"), F.col("y_resid")
    return resid.groupBy(treated).agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                                      F.count(F.lit(1)).alias("n"))


def bacon_pairs(p: DataFrame, unit: str = "id", period: str = "year", cohort: str = "cohort") -> DataFrame:
    """Goodman-Bacon decomposition of the static TWFE coefficient (balanced panel).

    For treated cohort k and other group l: periods before l when l is later
    (earlier_vs_later), from l on when l is earlier (later_vs_earlier), all when l
    is never treated (treated_vs_never).  The estimate is the 2x2 difference of
    means; the weight is proportional to ``n_k n_l T_pre T_post``.
    Runs on cohort-by-period means; pairs are formed by an equi-join on the period.
    """
    cells = p.groupBy(cohort, period).agg(F.avg("y").alias("ybar"))
    sizes = p.groupBy(cohort).agg(F.count_distinct(unit).alias("n"))
    k = (cells.where(F.col(cohort).isNotNull()).join(sizes, cohort)
         .select(F.col(cohort).alias("k"), period, F.col("ybar").alias("yk"), F.col("n").alias("nk")))
    l_ = (cells.join(sizes, [cells[cohort].eqNullSafe(sizes[cohort])])
          .select(cells[cohort].alias("l"), period, F.col("ybar").alias("yl"), F.col("n").alias("nl")))
    pairs = k.join(l_, period).where(~F.col("k").eqNullSafe(F.col("l")))
    t = F.col(period)
    used = (F.when(F.col("l").isNull(), F.lit(True))
            .when(F.col("l") > F.col("k"), t < F.col("l"))
            .otherwise(t >= F.col("l")))
    kind = (F.when(F.col("l").isNull(), F.lit("treated_vs_never"))
            .when(F.col("l") > F.col("k"), F.lit("earlier_vs_later"))
            .otherwise(F.lit("later_vs_earlier")))
    post = t >= F.col("k")
    agg = (pairs.where(used).withColumn("type", kind)
           .groupBy("k", "l", "type")
           .agg(F.first("nk").alias("nk"), F.first("nl").alias("nl"),
                F.count_if(~post).alias("t_pre"), F.count_if(post).alias("t_post"),
                (F.avg(F.when(post, F.col("yk"))) - F.avg(F.when(~post, F.col("yk")))
                 - F.avg(F.when(post, F.col("yl"))) + F.avg(F.when(~post, F.col("yl")))).alias("estimate"))
           .where((F.col("t_pre") > 0) & (F.col("t_post") > 0))
           .withColumn("_raw", F.col("nk").cast("double") * F.col("nl") * F.col("t_pre") * F.col("t_post")))
    total = agg.agg(F.sum("_raw")).first()[0]
    return agg.select(F.col("k").cast("int").alias("treated_cohort"), F.col("l").cast("int").alias("control_cohort"),
                      "type", "estimate", (F.col("_raw") / F.lit(total)).alias("weight"))


def bacon_summary(pairs: DataFrame) -> DataFrame:
    """Pairs pooled by comparison type: total weight and weighted mean estimate."""
    return (pairs.groupBy("type")
            .agg(F.sum("weight").alias("weight"),
                 (F.sum(F.col("weight") * F.col("estimate")) / F.sum("weight")).alias("estimate"),
                 F.count(F.lit(1)).alias("n_pairs")))


def twfe_cell_weights(weights: DataFrame, cohort: str = "cohort", period: str = "year",
                      treated: str = "treated") -> DataFrame:
    """TWFE weights on treated cohort-period cells (fe_tr) and on switching cells (fe_s).

    fe_tr: ``N_c * mean d~`` of each treated cell, normalised over treated cells.
    fe_s: per cohort at its switch, the same summed from the switch on, normalised.
    """
    cells = (weights.where(F.col(treated)).groupBy(cohort, period)
             .agg(F.sum("d_resid").alias("_nd")))
    tot = cells.agg(F.sum("_nd")).first()[0]
    fe_tr = cells.select(F.lit("fe_tr").alias("kind"), cohort, period, (F.col("_nd") / F.lit(tot)).alias("weight"))
    switch = cells.where(F.col(period) >= F.col(cohort)).groupBy(cohort).agg(F.sum("_nd").alias("_s"))
    stot = switch.agg(F.sum("_s")).first()[0]
    fe_s = switch.select(F.lit("fe_s").alias("kind"), cohort, F.col(cohort).alias(period),
                         (F.col("_s") / F.lit(stot)).alias("weight"))
    return fe_tr.unionByName(fe_s)


def weight_map(rows: DataFrame, cohort: str = "cohort", period: str = "period") -> DataFrame:
    """Mean implicit weight per cohort and period, labelled treated/comparison and sign."""
    out = rows.groupBy(cohort, period).agg(F.avg("weight").alias("mean_weight"), F.count(F.lit(1)).alias("n_rows"))
    side = F.when(F.col(cohort).isNotNull() & (F.col(period) >= F.col(cohort)), F.lit("treated")).otherwise(
        F.lit("comparison"))
    sign = (F.when(F.abs("mean_weight") < F.lit(ZERO_WEIGHT_TOLERANCE), F.lit("_zero"))
            .when(F.col("mean_weight") > 0, F.lit("_positive")).otherwise(F.lit("_negative")))
    return out.withColumn("label", F.concat(side, sign))
