"""Jobs over the annual unit panel (tables ``unit_years``, ``wave_plan``, ``unit_years_wide``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL
constants state, for DuckDB over the raw tables, what some of these jobs return;
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.operators import describe, panel
from panelfx.session import run_folder
from panelfx.sources.tables import read_table, stage_table

# Slopes of the known effect injected per cohort (effect = slope * event time when treated).
INJECTED_SLOPES = {1989: 0.5, 1998: 0.3, 2007: 0.1}

# Event-time window shown for the annual panel.
WINDOW = (-5, 5)

# The prepared annual panel in SQL; the other statements build on it.
PANEL_SQL = """
WITH panel AS (
  SELECT DISTINCT u.id, u.year, w.first_year AS cohort,
         coalesce(u.year >= w.first_year, false) AS treated,
         u.year - w.first_year AS rel_time,
         CASE WHEN u.year BETWEEN 1989 AND 1996 THEN 1 WHEN u.year BETWEEN 1997 AND 2006 THEN 2
              WHEN u.year BETWEEN 2007 AND 2015 THEN 3 END AS regime,
         CASE WHEN isnan(u.y) THEN NULL ELSE u.y END AS y, u.x, u.wgt
  FROM unit_years u JOIN wave_plan w ON u.grp = w.grp
)
"""


def unit_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared annual panel (not staged)."""
    return panel.prepare_unit_years(read_table(spark, data_dir, "unit_years"),
                                    read_table(spark, data_dir, "wave_plan"))


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with a non-NULL outcome in every year present: the balanced sample."""
    return panel.balanced_units(unit_panel(spark, data_dir))


# --- preparation -------------------------------------------------------------------

PREPARE_UNIT_YEARS_SQL = PANEL_SQL + "SELECT * FROM panel"


def prepare_unit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered annual panel, stage the prepared panel, return the staged rows.

    The validation report is written beside the staged panel; later jobs reload the
    staged Parquet instead of recomputing it.
    """
    folder = run_folder(spark, "unit_years")
    raw = read_table(spark, data_dir, "unit_years")
    panel.validate_unit_panel(raw).write.mode("overwrite").parquet(f"{folder}/validation")
    return stage_table(unit_panel(spark, data_dir), f"{folder}/panel")


VALIDATE_UNIT_PANEL_SQL = """
WITH per_year AS (
  SELECT id, year, count(*) AS n, count(*) FILTER (WHERE grp IS NULL) AS ng,
         count(*) FILTER (WHERE y IS NULL OR isnan(y)) AS ny
  FROM unit_years GROUP BY id, year
), per_unit AS (
  SELECT id, count(*) FILTER (WHERE n > 1) AS duplicate_year,
         max(year) - min(year) + 1 - count(*) AS gap,
         sum(ng) AS missing_group, sum(ny) AS missing_outcome
  FROM per_year GROUP BY id
), groups AS (
  SELECT id, count(DISTINCT grp) - 1 AS varying_group FROM unit_years GROUP BY id
), long AS (
  SELECT p.id, 'duplicate_year' AS issue, duplicate_year AS n FROM per_unit p
  UNION ALL SELECT id, 'gap', gap FROM per_unit
  UNION ALL SELECT id, 'missing_group', missing_group FROM per_unit
  UNION ALL SELECT id, 'missing_outcome', missing_outcome FROM per_unit
  UNION ALL SELECT id, 'varying_group', varying_group FROM groups
)
SELECT id, issue, CAST(n AS BIGINT) AS n FROM long WHERE n > 0
"""


def validate_unit_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-unit problems of the delivered annual panel."""
    return panel.validate_unit_panel(read_table(spark, data_dir, "unit_years"))


UNIT_YEAR_GRID_SQL = """
WITH units AS (SELECT id, min(grp) AS grp FROM unit_years GROUP BY id),
years AS (SELECT DISTINCT year FROM unit_years),
counts AS (SELECT id, year, count(*) AS n FROM unit_years GROUP BY id, year)
SELECT u.id, y.year, u.grp, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM units u CROSS JOIN years y LEFT JOIN counts c ON c.id = u.id AND c.year = y.year
"""


def unit_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit across every year, with the count of delivered rows (0 marks a gap)."""
    return panel.panel_grid(read_table(spark, data_dir, "unit_years"))


ATTACH_COHORT_WEIGHTS_SQL = PANEL_SQL + """
SELECT p.id, p.year, p.cohort, w.cohort_weight
FROM panel p LEFT JOIN wave_plan w ON w.first_year = p.cohort
"""


def attach_cohort_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's cohort averaging weight from the wave plan."""
    out = panel.attach_weights(unit_panel(spark, data_dir), read_table(spark, data_dir, "wave_plan"))
    return out.select("id", "year", "cohort", F.col("cohort_weight").cast("double"))


MARK_CONTROL_COHORTS_SQL = PANEL_SQL + """
SELECT id, year, cohort IS NULL AS never_treated,
       coalesce(cohort = (SELECT max(cohort) FROM panel), false) AS last_treated
FROM panel
"""


def mark_control_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Never-treated and last-treated flags per row."""
    return panel.control_flags(unit_panel(spark, data_dir)).select("id", "year", "never_treated", "last_treated")


EVENT_TIME_INDICATORS_SQL = PANEL_SQL + """
SELECT id, year,
  coalesce(CAST(rel_time = -5 AS INT), 0) AS lead_5, coalesce(CAST(rel_time = -4 AS INT), 0) AS lead_4,
  coalesce(CAST(rel_time = -3 AS INT), 0) AS lead_3, coalesce(CAST(rel_time = -2 AS INT), 0) AS lead_2,
  coalesce(CAST(rel_time = 0 AS INT), 0) AS lag_0, coalesce(CAST(rel_time = 1 AS INT), 0) AS lag_1,
  coalesce(CAST(rel_time = 2 AS INT), 0) AS lag_2, coalesce(CAST(rel_time = 3 AS INT), 0) AS lag_3,
  coalesce(CAST(rel_time = 4 AS INT), 0) AS lag_4, coalesce(CAST(rel_time = 5 AS INT), 0) AS lag_5
FROM panel
"""


def event_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead and lag indicators for event times -5..5, omitting -1."""
    out = panel.event_dummies(unit_panel(spark, data_dir), leads=5, lags=5)
    return out.select("id", "year", *[f"lead_{k}" for k in range(5, 1, -1)], *[f"lag_{k}" for k in range(6)])


COHORT_EVENT_TERMS_SQL = PANEL_SQL + """
, ctl AS (SELECT count(*) FILTER (WHERE cohort IS NULL) AS n_never, max(cohort) AS last FROM panel)
SELECT id, year,
  CASE WHEN has_term THEN cohort END AS term_cohort, CASE WHEN has_term THEN rel_time END AS term_rel_time
FROM (
  SELECT p.*, (cohort IS NOT NULL AND rel_time <> -1 AND
               NOT (CASE WHEN ctl.n_never > 0 THEN cohort IS NULL ELSE coalesce(cohort = ctl.last, false) END))
              AS has_term
  FROM panel p, ctl
)
"""


def cohort_event_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-by-event-time regression term per row (NULL for control rows and the omitted event time -1)."""
    return panel.cohort_event_terms(unit_panel(spark, data_dir)).select("id", "year", "term_cohort", "term_rel_time")


EVENT_WINDOW_ROWS_SQL = PANEL_SQL + """
SELECT id, year, cohort, treated, rel_time, y FROM panel
WHERE rel_time BETWEEN -5 AND 5 OR cohort IS NULL
"""


def event_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows within event times -5..5 plus never-treated rows."""
    return panel.filter_window(unit_panel(spark, data_dir), *WINDOW).select(
        "id", "year", "cohort", "treated", "rel_time", "y")


RESHAPE_LOAD_LONG_SQL = """
SELECT id, CAST(substr(name, 5) AS INT) AS year, load
FROM unit_years_wide UNPIVOT INCLUDE NULLS (load FOR name IN (COLUMNS('^load[0-9]{4}$')))
"""


def reshape_load_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide yearly load table as one row per unit and year."""
    wide = read_table(spark, data_dir, "unit_years_wide")
    return panel.reshape_long(wide, ["id"], "load", "load").select(F.col("id").cast("long"), "year", "load")


COHORT_TRENDS_WIDE_SQL = PANEL_SQL + """
SELECT year,
  avg(y) FILTER (WHERE cohort = 1989) AS mean_y_1989, avg(y) FILTER (WHERE cohort = 1998) AS mean_y_1998,
  avg(y) FILTER (WHERE cohort = 2007) AS mean_y_2007, avg(y) FILTER (WHERE cohort IS NULL) AS mean_y_never
FROM panel WHERE y IS NOT NULL GROUP BY year
"""


def cohort_trends_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outcome per year with one column per cohort (1989, 1998, 2007, never)."""
    p = unit_panel(spark, data_dir).where(F.col("y").isNotNull())
    return panel.reshape_wide(p, "year", "cohort", "y", [1989, 1998, 2007, None], name="mean_y_{level}")


COHORT_TRENDS_SQL = PANEL_SQL + """
SELECT cohort, year, count(*) AS n, avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y
FROM panel WHERE y IS NOT NULL GROUP BY cohort, year
"""


def cohort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean, min and max outcome per cohort and year."""
    p = unit_panel(spark, data_dir).where(F.col("y").isNotNull())
    return describe.cohort_trends(p, "cohort", "year", "y")


OUTCOME_SUMMARY_ROLLUP_SQL = PANEL_SQL + """
SELECT cohort, false AS is_total, count(*) AS n, avg(y) AS mean, stddev_samp(y) AS sd, min(y) AS min, max(y) AS max
FROM panel WHERE y IS NOT NULL GROUP BY cohort
UNION ALL
SELECT NULL, true, count(*), avg(y), stddev_samp(y), min(y), max(y) FROM panel WHERE y IS NOT NULL
"""


def outcome_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome count, mean, SD, min and max by cohort plus a grand total row."""
    p = unit_panel(spark, data_dir).where(F.col("y").isNotNull())
    return describe.group_summary(p, "y", "cohort")


COHORT_PERIOD_MEANS_PER_ROW_SQL = PANEL_SQL + """
SELECT id, year, cohort, y, avg(y) OVER (PARTITION BY cohort, year) AS cell_mean_y,
       count(*) OVER (PARTITION BY cohort, year) AS cell_n
FROM panel WHERE y IS NOT NULL
"""


def cohort_period_means_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with the mean outcome and row count of its cohort-year cell."""
    p = unit_panel(spark, data_dir).where(F.col("y").isNotNull()).select("id", "year", "cohort", "y")
    out = describe.with_group_stats(p, ["cohort", "year"], "y", prefix="cell")
    return out.select("id", "year", "cohort", "y", F.col("cell_mean_y"), F.col("cell_n"))


INJECT_KNOWN_EFFECT_SQL = PANEL_SQL + """
SELECT id, year, cohort, rel_time, y + te AS y_new, te AS true_effect FROM (
  SELECT *, CASE WHEN treated THEN (CASE cohort WHEN 1989 THEN 0.5 WHEN 1998 THEN 0.3 WHEN 2007 THEN 0.1
                                    ELSE 0.0 END) * rel_time ELSE 0.0 END AS te
  FROM panel WHERE y IS NOT NULL)
"""


def injected_panel(spark: SparkSession, data_dir: str, outcome_name: str = "y_new") -> DataFrame:
    """The prepared panel (non-NULL outcomes) with the known effect added."""
    p = unit_panel(spark, data_dir).where(F.col("y").isNotNull())
    return panel.inject_effect(p, INJECTED_SLOPES)


def inject_known_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual outcome plus a known effect, keeping the effect as ``true_effect``."""
    return injected_panel(spark, data_dir).select("id", "year", "cohort", "rel_time", "y_new", "true_effect")


def assign_placebo_waves(spark: SparkSession, data_dir: str, seed: int = 20240611) -> DataFrame:
    """Random, reproducible assignment of the real units to the planned waves."""
    return panel.assign_cohorts(read_table(spark, data_dir, "unit_years"),
                                read_table(spark, data_dir, "wave_plan"), seed)


STACKED_EVENT_PANEL_SQL = PANEL_SQL + """
, cohorts AS (SELECT DISTINCT cohort AS g FROM panel WHERE cohort IS NOT NULL)
SELECT c.g AS stack_id, p.id, p.year, p.cohort, p.year - c.g AS stack_rel_time,
       coalesce(p.cohort = c.g AND p.year >= c.g, false) AS stack_treated, p.y
FROM panel p JOIN cohorts c ON p.year BETWEEN c.g - 5 AND c.g + 5
  AND (p.cohort = c.g OR p.cohort IS NULL OR p.cohort > c.g + 5)
WHERE p.y IS NOT NULL
"""


def stacked_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    p = unit_panel(spark, data_dir).where(F.col("y").isNotNull())
    return panel.stack_windows(p, pre=-WINDOW[0], post=WINDOW[1])


def stacked_event_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event-window sub-panel per cohort with clean controls, stacked."""
    return stacked_panel(spark, data_dir).select(
        F.col("stack_id").cast("int"), "id", "year", "cohort", "stack_rel_time", "stack_treated", "y")
