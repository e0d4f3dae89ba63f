"""Summary tables of a panel: overview, moments, rollups, trends, adoption curves.

All are hash aggregates with partial (map-side) and final phases; outputs are keyed
by cohorts, periods or groups, so their size does not grow with rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_away(c, digits: int):
    """Round half away from zero (``F.round`` uses HALF_UP on decimals, i.e. away from zero)."""
    return F.round(F.col(c) if isinstance(c, str) else c, digits)


def panel_overview(panel: DataFrame, unit: str = "area_id", period: str = "period",
                   cohort: str = "cohort", treated: str = "treated") -> DataFrame:
    """Six (name, value) rows: units, periods, cohorts, timing groups, rows, treated share.

    ``n_cohorts`` skips the never-treated group; ``n_timing_groups`` counts it.
    """
    row = panel.agg(
        F.count_distinct(unit).alias("n_units"),
        F.count_distinct(period).alias("n_periods"),
        F.count_distinct(cohort).alias("n_cohorts"),
        F.max(F.col(cohort).isNull().cast("int")).alias("has_never"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col(treated).cast("double")).alias("share"),
    )
    share = F.format_number(F.round(F.col("share").cast("decimal(20,10)"), 3), 3)
    share = F.regexp_replace(share, ",", "")
    timing = F.col("n_cohorts") + F.coalesce(F.col("has_never"), F.lit(0))
    wide = row.select(
        F.col("n_units").cast("string").alias("n_units"),
        F.col("n_periods").cast("string").alias("n_periods"),
        F.col("n_cohorts").cast("string").alias("n_cohorts"),
        timing.cast("string").alias("n_timing_groups"),
        F.col("n_rows").cast("string").alias("n_rows"),
        share.alias("treated_share"),
    )
    return wide.unpivot([], ["n_units", "n_periods", "n_cohorts", "n_timing_groups", "n_rows",
                             "treated_share"], "name", "value")


def moments_by_treatment(df: DataFrame, cols: Sequence[str], status: str = "market_operation",
                         labels: dict | None = None) -> DataFrame:
    """Mean and sample SD of many columns by treatment status (NULLs skipped)."""
    labels = labels or {1: "treated", 0: "untreated"}
    treat = None
    for value, label in labels.items():
        cond = F.col(status) == F.lit(value)
        treat = F.when(cond, F.lit(label)) if treat is None else treat.when(cond, F.lit(label))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    return df.withColumn("treat", treat).where(F.col("treat").isNotNull()).groupBy("treat").agg(*aggs)


def group_summary(df: DataFrame, value: str, by: str) -> DataFrame:
    """Count, mean, SD, min and max of ``value`` per group plus a grand total (a rollup)."""
    out = df.rollup(by).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    return out.select(by, (F.col("_gid") == 1).alias("is_total"), "n", "mean", "sd", "min", "max")


def cohort_exposure(panel: DataFrame, cohort: str = "cohort", treated: str = "treated") -> DataFrame:
    """Rows, mean treatment and its sample SD per cohort."""
    d = F.col(treated).cast("int").cast("double")
    return panel.groupBy(cohort).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(d).alias("mean_treated"),
                                     F.stddev_samp(d).alias("sd_treated"))


def cohort_trends(panel: DataFrame, cohort: str = "cohort", period: str = "year", outcome: str = "y",
                  cap: float | None = None) -> DataFrame:
    """Rows, mean, min and max outcome per cohort and period; optional cap on the max."""
    mx = F.max(outcome)
    if cap is not None:
        mx = F.least(mx, F.lit(cap))
    return panel.groupBy(cohort, period).agg(F.count(F.lit(1)).alias("n"), F.avg(outcome).alias("mean_y"),
                                             F.min(outcome).alias("min_y"), mx.alias("max_y"))


def adoption_curve(panel: DataFrame, period: str = "month_start", treated: str = "treated") -> DataFrame:
    """Rows, treated rows and treated share per period."""
    return (panel.groupBy(period)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(treated)).alias("n_treated"))
            .withColumn("treated_share", F.col("n_treated") / F.col("n_rows")))


def with_group_stats(df: DataFrame, by: Sequence[str], value: str, prefix: str = "cell") -> DataFrame:
    """Attach each row's group mean and row count.

    Computed as an aggregate joined back on the group key rather than a window, so a
    hot group is reduced map-side instead of being sorted into one task.
    """
    stats = df.groupBy(*by).agg(F.avg(value).alias(f"{prefix}_mean_{value}"),
                                F.count(F.lit(1)).alias(f"{prefix}_n"))
    return df.join(stats, [df[c].eqNullSafe(stats[c]) for c in by], "inner").drop(*[stats[c] for c in by])


def weighted_pool(df: DataFrame, by: Sequence[str], value: str, se: str, weight: str) -> DataFrame:
    """Weighted mean of estimates with the pooled SE ``sqrt(sum w^2 se^2 / sum w^2)``.

    The SE formula ignores covariances between pooled estimates; it is offered because
    published tables use it.  The SE is NULL when no pooled row has one.
    """
    w = F.col(weight)
    has_se = F.col(se).isNotNull()
    return df.groupBy(*by).agg(
        (F.sum(w * F.col(value)) / F.sum(w)).alias("estimate"),
        F.sqrt(F.sum(F.when(has_se, w * w * F.col(se) * F.col(se))) / F.sum(F.when(has_se, w * w))).alias("se"),
        F.count(F.lit(1)).alias("n_pooled"))


def duration_seconds(text: str, fmt_col: str) -> Column:
    """Seconds in ``mm:ss:mmm`` (fmt 'ms') or ``hh:mm:ss`` (fmt 'hms') text; NULL if unparsable."""
    t = F.trim(F.col(text))
    ok = t.rlike(r"^\d+:\d+:\d+$")
    a = F.split(t, ":").getItem(0).try_cast("double")
    b = F.split(t, ":").getItem(1).try_cast("double")
    c = F.split(t, ":").getItem(2).try_cast("double")
    ms = a * 60 + b + c / 1000
    hms = a * 3600 + b * 60 + c
    return F.when(ok & (F.col(fmt_col) == F.lit("ms")), ms).when(ok & (F.col(fmt_col) == F.lit("hms")), hms)


def first_rows(df: DataFrame, by: Sequence[str], n: int | None = None, levels: dict | None = None) -> DataFrame:
    """Sort by value or declared level order and optionally keep the first ``n`` rows."""
    keys = []
    for c in by:
        if levels and c in levels:
            keys.append(F.array_position(F.array(*[F.lit(v) for v in levels[c]]), F.col(c)))
        else:
            keys.append(F.col(c))
    out = df.orderBy(*keys)
    return out.limit(n) if n is not None else out
