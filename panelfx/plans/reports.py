"""Jobs over reported estimates and recorded timings (``estimate_rows``, ``bench_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.functions.columns import band, parse_rel_time, parse_term_cohort, se_from
from panelfx.operators import describe, panel
from panelfx.session import checkpoint_root, run_folder
from panelfx.sources.tables import read_table, write_tsv


PARSE_ESTIMATE_TERMS_SQL = r"""
WITH t AS (SELECT est_id, lower(trim(method)) AS method, trim(term) AS term FROM estimate_rows)
SELECT est_id, method,
  CAST(CASE
    WHEN term = 'effect' THEN 0
    WHEN regexp_matches(term, '^cohort::(-?\d+):rel_time::(-?\d+)$')
      THEN TRY_CAST(regexp_extract(term, '^cohort::(-?\d+):rel_time::(-?\d+)$', 2) AS INT)
    WHEN regexp_matches(term, '^rel_time::(-?\d+)$') THEN TRY_CAST(regexp_extract(term, '^rel_time::(-?\d+)$', 1) AS INT)
    WHEN regexp_matches(term, '^lead(\d+)$') THEN -TRY_CAST(regexp_extract(term, '^lead(\d+)$', 1) AS INT)
    WHEN regexp_matches(term, '^lag(\d+)$') THEN TRY_CAST(regexp_extract(term, '^lag(\d+)$', 1) AS INT)
    WHEN regexp_matches(term, '^placebo_(\d+)$') THEN -TRY_CAST(regexp_extract(term, '^placebo_(\d+)$', 1) AS INT)
    WHEN regexp_matches(term, '^dynamic_(\d+)$') THEN TRY_CAST(regexp_extract(term, '^dynamic_(\d+)$', 1) AS INT)
    WHEN regexp_matches(term, '^Tp(\d+)$') THEN TRY_CAST(regexp_extract(term, '^Tp(\d+)$', 1) AS INT)
    WHEN regexp_matches(term, '^Tm(\d+)$') THEN -TRY_CAST(regexp_extract(term, '^Tm(\d+)$', 1) AS INT)
  END AS INT) AS rel_time,
  CASE WHEN regexp_matches(term, '^cohort::(-?\d+):rel_time::(-?\d+)$')
    THEN TRY_CAST(regexp_extract(term, '^cohort::(-?\d+):rel_time::(-?\d+)$', 1) AS INT) END AS term_cohort
FROM t
"""


def parse_estimate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time and cohort read from coefficient names of the different tools."""
    rows = read_table(spark, data_dir, "estimate_rows")
    return rows.select("est_id", F.lower(F.trim("method")).alias("method"),
                       parse_rel_time("term").alias("rel_time"), parse_term_cohort("term").alias("term_cohort"))


CONFIDENCE_BANDS_SQL = """
SELECT est_id, estimate, se, estimate - 1.96 * se AS ci_low, estimate + 1.96 * se AS ci_high FROM (
  SELECT est_id, estimate,
         coalesce(std_error, CASE WHEN variance >= 0 THEN sqrt(variance) END) AS se
  FROM estimate_rows)
"""


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bands from the standard error, or from the root of the variance."""
    rows = read_table(spark, data_dir, "estimate_rows").withColumn("se", se_from("std_error", "variance"))
    lo, hi = band("estimate", "se")
    return rows.select("est_id", "estimate", "se", lo.alias("ci_low"), hi.alias("ci_high"))


#: Names of the estimators, in the order in which figures and tables list them.
METHOD_LABELS = {
    "twfe": "Naive TWFE Event Study",
    "stacked": "Stacked Regression",
    "sunab": "Sun and Abraham",
    "wooldridge": "Wooldridge",
    "callaway": "Callaway and Sant'Anna",
    "switchers": "de Chaisemartin and D'Haultfoeuille",
    "imputation": "Borusyak, Jaravel, Spiess",
    "two_stage": "Gardner",
}

RECORDED_ESTIMATES_REPORT_SQL = f"""
WITH terms AS ({PARSE_ESTIMATE_TERMS_SQL}), bands AS ({CONFIDENCE_BANDS_SQL}),
names(place, method, method_label) AS (VALUES {", ".join(f"({k}, '{m}', '{label.replace(chr(39), chr(39) * 2)}')" for k, (m, label) in enumerate(METHOD_LABELS.items()))})
SELECT e.est_id, row_number() OVER (ORDER BY n.place NULLS LAST, e.run_label, t.rel_time NULLS LAST, e.est_id) AS position,
       n.method_label, e.run_label, t.rel_time, e.estimate, b.ci_low, b.ci_high
FROM estimate_rows e JOIN terms t USING (est_id) JOIN bands b USING (est_id) LEFT JOIN names n ON n.method = t.method
"""


def recorded_estimates_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All recorded coefficients with their method's name and band, numbered in the order of ``METHOD_LABELS``.

    Unknown methods come last, without a name.  Also written as a tab-separated file in that order.
    """
    method = F.lower(F.trim("method"))
    place = F.nullif(F.array_position(F.array(*[F.lit(m) for m in METHOD_LABELS]), method), F.lit(0))
    lo, hi = band("estimate", "se")
    rows = (read_table(spark, data_dir, "estimate_rows").withColumn("se", se_from("std_error", "variance"))
            .withColumn("rel_time", parse_rel_time("term")).withColumn("place", place))
    # Fields are compared one after the other; est_id is unique, so what follows it is only carried.
    order = F.struct(F.col("place").isNull().alias("unnamed"), "place", "run_label", F.col("rel_time").isNull().alias("untimed"), "rel_time", "est_id",
                     F.get(F.array(*[F.lit(v) for v in METHOD_LABELS.values()]), (F.col("place") - 1).cast("int")).alias("method_label"),
                     "estimate", lo.alias("ci_low"), hi.alias("ci_high"))
    numbered = panel.dense_ids(rows.select(order.alias("row")), "row", "position")
    out = numbered.select("row.est_id", "position", "row.method_label", "row.run_label", "row.rel_time", "row.estimate", "row.ci_low", "row.ci_high")
    write_tsv(out.orderBy("position"), f"{out_dir or run_folder(spark, 'estimates_report')}/estimates.tsv")
    return out


POOLED_ESTIMATES_SQL = """
WITH kept AS (
  SELECT run_label, term, estimate, weight,
         coalesce(std_error, CASE WHEN variance >= 0 THEN sqrt(variance) END) AS se
  FROM estimate_rows WHERE estimate IS NOT NULL AND NOT isnan(estimate) AND weight > 0 AND NOT isnan(weight)
)
SELECT run_label, term, sum(weight * estimate) / sum(weight) AS estimate,
       sqrt(sum(weight * weight * se * se) FILTER (WHERE se IS NOT NULL)
            / sum(weight * weight) FILTER (WHERE se IS NOT NULL)) AS se,
       count(*) AS n_pooled
FROM kept GROUP BY run_label, term
"""


def pooled_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted pooling of a run's estimates of the same term."""
    rows = read_table(spark, data_dir, "estimate_rows")
    w = F.col("weight")
    kept = (rows.where(F.col("estimate").isNotNull() & ~F.isnan("estimate") & (w > 0) & ~F.isnan(w))
            .withColumn("se", se_from("std_error", "variance")))
    return describe.weighted_pool(kept, ["run_label", "term"], "estimate", "se", "weight")


BENCHMARK_REPORT_SQL = """
WITH parsed AS (
  SELECT dataset, method, lower(trim(language)) AS lang,
         CASE WHEN regexp_full_match(trim(time_text), '\\d+:\\d+:\\d+') THEN
           CASE dataset
             WHEN 'simulated' THEN CAST(split_part(trim(time_text), ':', 1) AS DOUBLE) * 60
                                 + CAST(split_part(trim(time_text), ':', 2) AS DOUBLE)
                                 + CAST(split_part(trim(time_text), ':', 3) AS DOUBLE) / 1000
             WHEN 'empirical' THEN CAST(split_part(trim(time_text), ':', 1) AS DOUBLE) * 3600
                                 + CAST(split_part(trim(time_text), ':', 2) AS DOUBLE) * 60
                                 + CAST(split_part(trim(time_text), ':', 3) AS DOUBLE)
           END END / num_eval AS seconds
  FROM bench_runs
)
SELECT dataset, method, r_seconds, stata_seconds,
       CASE WHEN r_seconds <> 0 THEN stata_seconds / r_seconds END AS ratio
FROM (SELECT dataset, method, avg(seconds) FILTER (WHERE lang = 'r') AS r_seconds,
             avg(seconds) FILTER (WHERE lang = 'stata') AS stata_seconds
      FROM parsed GROUP BY dataset, method)
"""


def benchmark_table(bench_runs: DataFrame) -> DataFrame:
    fmt = F.when(F.col("dataset") == "simulated", F.lit("ms")).when(F.col("dataset") == "empirical", F.lit("hms"))
    parsed = (bench_runs.withColumn("_fmt", fmt)
              .withColumn("seconds", describe.duration_seconds("time_text", "_fmt") / F.col("num_eval"))
              .withColumn("lang", F.lower(F.trim("language"))))
    out = parsed.groupBy("dataset", "method").agg(
        F.avg(F.when(F.col("lang") == "r", F.col("seconds"))).alias("r_seconds"),
        F.avg(F.when(F.col("lang") == "stata", F.col("seconds"))).alias("stata_seconds"))
    ratio = F.when(F.col("r_seconds") != 0, F.col("stata_seconds") / F.col("r_seconds"))
    return out.withColumn("ratio", ratio)


def benchmark_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Recorded estimator timings, R beside Stata per dataset and method; written as TSV."""
    table = benchmark_table(read_table(spark, data_dir, "bench_runs"))
    write_tsv(table, out_path or f"{checkpoint_root(spark)}/benchmark_report/side_by_side.tsv")
    return table
