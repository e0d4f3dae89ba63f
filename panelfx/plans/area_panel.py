"""Jobs over the daily area readings (tables ``area_days`` and ``areas``).

Raw readings are validated and de-duplicated (``ingest_area_days``), turned into
the staged estimation panel (``prepare_area_panel``) and summarised.  Each public
function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelfx.functions.columns import month_index, month_start, recode_never
from panelfx.operators import describe, panel
from panelfx.session import checkpoint_root
from panelfx.sources import ingest
from panelfx.sources.tables import read_table, write_tsv

# Clean readings in SQL: valid rows, latest version per (node_id, date).
CLEAN_SQL = """
WITH chk AS (
  SELECT d.*, a.area_id, upper(trim(d.pca_abbrev99)) AS code
  FROM area_days d LEFT JOIN areas a ON a.pca_abbrev = upper(trim(d.pca_abbrev99))
), valid AS (
  SELECT * FROM chk WHERE area_id IS NOT NULL AND year(date) = year AND month(date) = month
), clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id, date ORDER BY loaded_at DESC, reading_id DESC) AS rn
    FROM valid) WHERE rn = 1
), area_panel AS (
  SELECT node_id, area_id, CAST(date AS DATE) AS date, year, month,
         12 * (year - 1960) + month - 1 AS period, make_date(year, month, 1) AS month_start,
         CASE WHEN mkt_ym IN (0, 1000) THEN NULL ELSE mkt_ym END AS cohort,
         market_operation = 1 AS treated,
         12 * (year - 1960) + month - 1 - (CASE WHEN mkt_ym IN (0, 1000) THEN NULL ELSE mkt_ym END) AS rel_time,
         CASE WHEN isnan(log_ideal_trade_surplus) THEN NULL ELSE log_ideal_trade_surplus END AS y,
         log_load AS x, wgt AS weight, pca_modate AS cluster, pca_month, datetime_region,
         market_operation, ideal_trade_surplus, imperf_netgen_cost
  FROM clean
)
"""


def clean_readings(spark: SparkSession, data_dir: str, keep_roles: bool = False,
                   columns: list[str] | None = None) -> DataFrame:
    return ingest.clean_readings(read_table(spark, data_dir, "area_days"), read_table(spark, data_dir, "areas"),
                                 keep_roles=keep_roles, columns=columns)


INGEST_AREA_DAYS_SQL = CLEAN_SQL + """
SELECT reading_id, node_id, area_id, code AS pca_abbrev, CAST(date AS DATE) AS date, market_operation,
       CASE WHEN isnan(log_ideal_trade_surplus) THEN NULL ELSE log_ideal_trade_surplus END AS log_ideal_trade_surplus,
       ideal_trade_surplus, imperf_netgen_cost, log_load, wgt, pca_modate, datetime_region, pca_month, loaded_at
FROM clean
"""


def _stage_key(spark: SparkSession, data_dir: str) -> str:
    """Key of the staged tables: the input folder and a fingerprint of its reading files.

    Files are listed with the ``binaryFile`` source (paths, sizes and modification
    times only; contents are not read), so new or changed inputs get a new key and a
    restart on unchanged inputs finds its committed tables.
    """
    base = data_dir.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load([f"{base}/area_days*", f"{base}/areas*"])
               .select("path", "length", F.col("modificationTime").cast("long").alias("mtime")))
    sig = listing.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "mtime"))).first()
    return hashlib.sha1(f"{base}|{sig[0]}|{sig[1]}".encode()).hexdigest()[:16]


def _reuse_or_write(spark: SparkSession, build, path: str) -> DataFrame:
    """Reload a finished table at ``path``, or build and write it first.

    A one-row table beside it is written once the table is complete; without it, what a
    stopped job has left at ``path`` is written anew.
    """
    try:
        spark.read.parquet(f"{path}_complete")
    except AnalysisException:
        build().write.mode("overwrite").parquet(path)
        spark.range(1).write.mode("overwrite").parquet(f"{path}_complete")
    return spark.read.parquet(path)


def staged_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean readings, written once for all jobs on the same input."""
    path = f"{out_dir or f'{checkpoint_root(spark)}/ingest/{_stage_key(spark, data_dir)}'}/clean"
    return _reuse_or_write(spark, lambda: ingest.clean_readings(read_table(spark, data_dir, "area_days"), read_table(spark, data_dir, "areas")), path)


def ingest_area_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw readings, keep the latest version per (node_id, date), write clean and quarantine.

    Writes ``clean`` and ``quarantine`` (rejected rows with a reason) under
    ``out_dir`` (default: under the checkpoint root, keyed by the input folder) and
    a one-row ``counts`` table of duplicate deliveries, re-sends and rejects.  The
    clean table is deterministic, so a rerun or restart yields the same rows.
    """
    out_dir = out_dir or f"{checkpoint_root(spark)}/ingest/{_stage_key(spark, data_dir)}"
    raw = read_table(spark, data_dir, "area_days")
    areas = read_table(spark, data_dir, "areas")
    clean = staged_readings(spark, data_dir, out_dir)
    ingest.quarantine(raw, areas).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = ingest.ingest_counts(raw, areas)
    spark.createDataFrame([counts]).write.mode("overwrite").parquet(f"{out_dir}/counts")
    return clean


def build_area_panel(clean: DataFrame) -> DataFrame:
    """Estimation roles from clean readings (which carry year, month and adoption month)."""
    period = month_index("year", "month")
    cohort = recode_never("mkt_ym")
    treated = F.col("market_operation") == F.lit(1)
    implied = F.coalesce(period >= cohort, F.lit(False))
    return clean.select(
        "node_id", "area_id", "date", F.col("year").cast("int"), F.col("month").cast("int"),
        period.alias("period"), month_start("year", "month").alias("month_start"),
        cohort.alias("cohort"), treated.alias("treated"), (period - cohort).cast("int").alias("rel_time"),
        (treated != implied).alias("mismatch"),
        F.col("log_ideal_trade_surplus").alias("y"), F.col("log_load").alias("x"),
        F.col("wgt").alias("weight"), F.col("pca_modate").alias("cluster"), "pca_month", "datetime_region")


# Clean-reading columns the estimation panel is built from.
SOURCE_COLUMNS = ["node_id", "area_id", "date", "year", "month", "mkt_ym", "market_operation",
                  "log_ideal_trade_surplus", "log_load", "wgt", "pca_modate", "pca_month", "datetime_region"]

PANEL_COLUMNS = ["node_id", "area_id", "date", "year", "month", "period", "month_start", "cohort", "treated",
                 "rel_time", "mismatch", "y", "x", "weight", "cluster", "pca_month", "datetime_region"]


def area_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimation panel of the area readings (not staged)."""
    return build_area_panel(clean_readings(spark, data_dir, keep_roles=True, columns=SOURCE_COLUMNS))


PREPARE_AREA_PANEL_SQL = CLEAN_SQL + """
SELECT node_id, area_id, date, year, month, period, month_start, cohort, treated, rel_time,
       treated <> coalesce(period >= cohort, false) AS mismatch, y, x, weight, cluster, pca_month, datetime_region
FROM area_panel
"""


def staged_panel(spark: SparkSession, data_dir: str, stage_path: str | None = None) -> DataFrame:
    """The estimation panel, written once for all jobs on the same input."""
    stage_path = stage_path or f"{checkpoint_root(spark)}/area_panel/{_stage_key(spark, data_dir)}"
    return _reuse_or_write(spark, lambda: area_panel(spark, data_dir), f"{stage_path}/panel")


def prepare_area_panel(spark: SparkSession, data_dir: str, stage_path: str | None = None) -> DataFrame:
    """Stage the area estimation panel and return the staged rows.

    The staged table sits under the checkpoint root keyed by the input folder; a
    restarted job finds the committed table and resumes from it.  The count of rows
    whose reported treatment disagrees with the adoption month is written beside it.
    """
    stage_path = stage_path or f"{checkpoint_root(spark)}/area_panel/{_stage_key(spark, data_dir)}"
    staged = staged_panel(spark, data_dir, stage_path)
    (staged.agg(F.count_if("mismatch").alias("mismatch_rows"), F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(f"{stage_path}/mismatch_report"))
    return staged


AREA_OVERVIEW_REPORT_SQL = CLEAN_SQL + """
SELECT 'n_units' AS name, CAST(count(DISTINCT area_id) AS VARCHAR) AS value FROM area_panel
UNION ALL SELECT 'n_periods', CAST(count(DISTINCT period) AS VARCHAR) FROM area_panel
UNION ALL SELECT 'n_cohorts', CAST(count(DISTINCT cohort) AS VARCHAR) FROM area_panel
UNION ALL SELECT 'n_timing_groups',
  CAST(count(DISTINCT cohort) + max(CASE WHEN cohort IS NULL THEN 1 ELSE 0 END) AS VARCHAR) FROM area_panel
UNION ALL SELECT 'n_rows', CAST(count(*) AS VARCHAR) FROM area_panel
UNION ALL SELECT 'treated_share', printf('%.3f', round(avg(CAST(treated AS INT))::DECIMAL(20, 10), 3)) FROM area_panel
"""


def area_overview_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overview of the staged area panel; also writes overview, moments and adoption TSVs."""
    staged = prepare_area_panel(spark, data_dir)
    overview = describe.panel_overview(staged, unit="area_id", period="period")
    out_dir = out_dir or f"{checkpoint_root(spark)}/area_report/{_stage_key(spark, data_dir)}"
    write_tsv(overview, f"{out_dir}/overview.tsv")
    write_tsv(moments_by_treatment(spark, data_dir), f"{out_dir}/moments.tsv")
    write_tsv(describe.adoption_curve(staged), f"{out_dir}/adoption.tsv")
    return overview


MOMENTS_BY_TREATMENT_SQL = CLEAN_SQL + """
SELECT CASE market_operation WHEN 1 THEN 'treated' ELSE 'untreated' END AS treat, count(*) AS n_rows,
  avg(ideal_trade_surplus) AS mean_ideal_trade_surplus, stddev_samp(ideal_trade_surplus) AS sd_ideal_trade_surplus,
  avg(imperf_netgen_cost) AS mean_imperf_netgen_cost, stddev_samp(imperf_netgen_cost) AS sd_imperf_netgen_cost,
  avg(y) AS mean_log_ideal_trade_surplus, stddev_samp(y) AS sd_log_ideal_trade_surplus
FROM area_panel WHERE market_operation IN (0, 1) GROUP BY 1
"""

MOMENT_COLUMNS = ["ideal_trade_surplus", "imperf_netgen_cost", "log_ideal_trade_surplus"]


def moments_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample SD of surplus, cost and log surplus for treated and untreated days."""
    return describe.moments_by_treatment(staged_readings(spark, data_dir), MOMENT_COLUMNS, "market_operation")


COHORT_EXPOSURE_SQL = CLEAN_SQL + """
SELECT cohort, count(*) AS n_rows, avg(CAST(treated AS INT)) AS mean_treated,
       stddev_samp(CAST(treated AS INT)) AS sd_treated
FROM area_panel GROUP BY cohort
"""


def cohort_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean treatment and its SD per adoption cohort."""
    return describe.cohort_exposure(staged_panel(spark, data_dir))


ADOPTION_CURVE_SQL = CLEAN_SQL + """
SELECT month_start, count(*) AS n_rows, count(*) FILTER (WHERE treated) AS n_treated,
       count(*) FILTER (WHERE treated) / count(*) AS treated_share
FROM area_panel GROUP BY month_start
"""


def adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, treated rows and treated share per calendar month."""
    return describe.adoption_curve(staged_panel(spark, data_dir), "month_start", "treated")


TIMING_GROUP_RANK_SQL = """
WITH a AS (SELECT area_id, CASE WHEN mkt_ym IN (0, 1000) THEN NULL ELSE mkt_ym END AS cohort FROM areas)
SELECT area_id, cohort,
       CASE WHEN cohort IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY cohort) AS INT) END AS timing_rank
FROM a
"""


def timing_group_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each area's adoption month; never-treated areas get none."""
    units = panel.recode_areas(read_table(spark, data_dir, "areas"))
    return panel.dense_rank_cohorts(units, "cohort").select("area_id", "cohort", "timing_rank")


DENSE_AREA_IDS_SQL = """
SELECT upper(trim(pca_abbrev99)) AS pca_abbrev,
       row_number() OVER (ORDER BY upper(trim(pca_abbrev99))) AS pca_id, count(*) AS n_rows
FROM area_days GROUP BY 1
"""


def dense_area_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive ids for the area codes seen in the readings, in code order."""
    codes = read_table(spark, data_dir, "area_days").select(F.upper(F.trim("pca_abbrev99")).alias("pca_abbrev"))
    counts = codes.groupBy("pca_abbrev").agg(F.count(F.lit(1)).alias("n_rows"))
    ids = panel.dense_ids(counts, "pca_abbrev", "pca_id")
    return ids.join(counts, "pca_abbrev").select("pca_abbrev", "pca_id", "n_rows")


RECODE_NEVER_TREATED_SQL = """
WITH a AS (SELECT area_id, CASE WHEN mkt_ym IN (0, 1000) THEN NULL ELSE mkt_ym END AS cohort FROM areas)
SELECT area_id, cohort, coalesce(cohort, 0) AS cohort_zero, coalesce(cohort, 1000) AS cohort_thousand,
       cohort IS NULL AS never_treated
FROM a
"""


def recode_never_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption months with never-treated as NULL, and the 0 and 1000 codings."""
    units = panel.recode_areas(read_table(spark, data_dir, "areas"))
    return units.select("area_id", "cohort", F.coalesce("cohort", F.lit(0)).cast("int").alias("cohort_zero"),
                        F.coalesce("cohort", F.lit(1000)).cast("int").alias("cohort_thousand"),
                        F.col("cohort").isNull().alias("never_treated"))


ESTIMABLE_SAMPLE_SQL = CLEAN_SQL + """
, obs AS (SELECT * FROM area_panel WHERE y IS NOT NULL)
SELECT node_id, date, area_id, year, pca_month, treated, y FROM obs
WHERE NOT treated OR (year IN (SELECT year FROM obs WHERE NOT treated)
                      AND pca_month IN (SELECT pca_month FROM obs WHERE NOT treated))
"""


def estimable_rows(panel_df: DataFrame, effects: list[str], treated: str = "treated") -> DataFrame:
    """Rows whose fixed-effect levels all occur among untreated rows (untreated rows kept).

    One left-semi join per effect against the distinct untreated levels; the level
    lists are aggregates, small next to the rows.
    """
    untreated = panel_df.where(~F.col(treated))
    treated_rows = panel_df.where(F.col(treated))
    for e in effects:
        treated_rows = treated_rows.join(untreated.select(e).distinct(), e, "left_semi")
    return untreated.unionByName(treated_rows)


def estimable_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-panel rows whose year and area-by-calendar-month levels are seen untreated."""
    obs = staged_panel(spark, data_dir).where(F.col("y").isNotNull())
    return estimable_rows(obs, ["year", "pca_month"]).select(
        "node_id", "date", "area_id", "year", "pca_month", "treated", "y")
