"""Panel preparation and shaping: roles, validation, grids, indicators, windows, stacks.

Every function maps DataFrames to DataFrames.  Lookup tables that are joined here
(wave plans, cohort lists) are bounded by the number of adoption waves or periods,
never by rows, so Catalyst/AQE broadcast them on their measured size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfx.functions.columns import (event_time, nan_to_null, period_bucket, recode_never,
                                       treatment_flag)
from panelfx.session import ensure_checkpoint_dir

# Calendar regimes of the annual panel: 1 = 1989-1996, 2 = 1997-2006, 3 = 2007-2015.
REGIME_STARTS = (1989, 1997, 2007)
REGIME_ENDS = (1996, 2006, 2015)


def collect_small(df: DataFrame, column: str) -> list:
    """Distinct sorted values of a column that counts calendar periods, cohorts or waves."""
    rows = df.select(column).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda v: (v is None, v))


def prepare_unit_years(unit_years: DataFrame, wave_plan: DataFrame) -> DataFrame:
    """Stage the annual panel: one row per (id, year) with adoption roles.

    Exact duplicate deliveries count once.  Rows whose wave code is NULL or not in the
    plan are dropped; the cohort is the wave's first treated year (NULL = never).
    """
    waves = wave_plan.select("grp", F.col("first_year").cast("int").alias("cohort"))
    rows = (unit_years.where(F.col("grp").isNotNull())
            .dropDuplicates(["id", "year"])
            .join(waves, "grp", "inner"))
    return rows.select(
        F.col("id").cast("long").alias("id"),
        F.col("year").cast("int").alias("year"),
        F.col("cohort"),
        treatment_flag("year", "cohort").alias("treated"),
        event_time("year", "cohort").alias("rel_time"),
        period_bucket("year", REGIME_STARTS, REGIME_ENDS).alias("regime"),
        nan_to_null("y").alias("y"),
        F.col("x").cast("double").alias("x"),
        F.col("wgt").cast("double").alias("wgt"),
    )


def validate_unit_panel(unit_years: DataFrame, unit: str = "id", period: str = "year",
                        group: str = "grp", outcome: str = "y") -> DataFrame:
    """Per unit, the count of each problem found; units without problems are absent.

    Issues: duplicate_year (periods with several rows), gap (missing periods between
    the first and last), missing_group, varying_group (distinct codes minus one) and
    missing_outcome (NULL or NaN).  The panel is valid without duplicate_year or gap.
    """
    y = F.col(outcome)
    per_period = (unit_years.groupBy(unit, period)
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col(group).isNull()).alias("n_null_group"),
                       F.count_if(y.isNull() | F.isnan(y)).alias("n_null_y")))
    per_unit = (per_period.groupBy(unit)
                .agg(F.count_if(F.col("n") > 1).alias("duplicate_year"),
                     (F.max(period) - F.min(period) + 1 - F.count(F.lit(1))).cast("long").alias("gap"),
                     F.sum("n_null_group").cast("long").alias("missing_group"),
                     F.sum("n_null_y").cast("long").alias("missing_outcome")))
    groups = (unit_years.groupBy(unit)
              .agg((F.count_distinct(group) - 1).cast("long").alias("varying_group")))
    wide = per_unit.join(groups, unit, "inner")
    issues = ["duplicate_year", "gap", "missing_group", "varying_group", "missing_outcome"]
    long = wide.unpivot([unit], issues, "issue", "n")
    return (long.where(F.col("n") > 0)
            .select(F.col(unit).cast("long").alias("id"), "issue", F.col("n").cast("long").alias("n")))


def panel_grid(unit_years: DataFrame, unit: str = "id", period: str = "year",
               group: str = "grp") -> DataFrame:
    """Every unit crossed with every period present, with delivered-row counts.

    The period list is bounded by the time span and is exploded per unit (no cross
    join); counts come from one aggregate joined on the full key.
    """
    years = collect_small(unit_years, period)
    units = unit_years.groupBy(unit).agg(F.min(group).alias("grp"))
    grid = units.select(unit, "grp", F.explode(F.array(*[F.lit(v) for v in years])).alias(period))
    counts = unit_years.groupBy(unit, period).agg(F.count(F.lit(1)).alias("n_rows"))
    return (grid.join(counts, [unit, period], "left")
            .select(F.col(unit).cast("long").alias("id"), F.col(period).cast("int").alias("year"),
                    F.col("grp").cast("int").alias("grp"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))


def attach_weights(panel: DataFrame, wave_plan: DataFrame) -> DataFrame:
    """Left-join each cohort's averaging weight from the wave plan."""
    weights = (wave_plan.where(F.col("first_year").isNotNull())
               .groupBy(F.col("first_year").cast("int").alias("cohort"))
               .agg(F.first("cohort_weight").alias("cohort_weight")))
    return panel.join(weights, "cohort", "left")


def control_flags(panel: DataFrame, cohort: str = "cohort") -> DataFrame:
    """Mark never-treated rows and rows of the last-treated cohort."""
    last = panel.agg(F.max(cohort)).first()[0]
    return (panel.withColumn("never_treated", F.col(cohort).isNull())
            .withColumn("last_treated", F.coalesce(F.col(cohort) == F.lit(last), F.lit(False))))


def event_dummies(panel: DataFrame, leads: int = 5, lags: int = 5, rel_time: str = "rel_time") -> DataFrame:
    """Lead and lag indicators for event times -leads..lags, omitting -1.

    Rows outside the window or never treated have all indicators 0.
    """
    e = F.col(rel_time)
    cols = [F.coalesce((e == F.lit(-k)).cast("int"), F.lit(0)).alias(f"lead_{k}")
            for k in range(leads, 1, -1)]
    cols += [F.coalesce((e == F.lit(k)).cast("int"), F.lit(0)).alias(f"lag_{k}")
             for k in range(0, lags + 1)]
    return panel.select("*", *cols)


def control_group(panel: DataFrame, cohort: str = "cohort") -> tuple[bool, int | None]:
    """Whether never-treated units exist, and the last cohort (one aggregate row)."""
    row = panel.agg(F.count_if(F.col(cohort).isNull()), F.max(cohort)).first()
    return row[0] > 0, row[1]


def is_control(panel_has_never: bool, last_cohort: int | None, cohort: str = "cohort") -> Column:
    """Control rows: never-treated units if any exist, else the last cohort."""
    if panel_has_never:
        return F.col(cohort).isNull()
    return F.coalesce(F.col(cohort) == F.lit(last_cohort), F.lit(False))


def cohort_event_terms(panel: DataFrame, cohort: str = "cohort", rel_time: str = "rel_time",
                       ref: int = -1) -> DataFrame:
    """Cohort-by-event-time term per row; control-group and reference rows get NULL.

    The control group is the never-treated units if any exist, else the last cohort.
    """
    has_never, last = control_group(panel, cohort)
    has_term = ~is_control(has_never, last, cohort) & F.col(cohort).isNotNull() & (F.col(rel_time) != F.lit(ref))
    return (panel.withColumn("term_cohort", F.when(has_term, F.col(cohort)).cast("int"))
            .withColumn("term_rel_time", F.when(has_term, F.col(rel_time)).cast("int")))


def filter_window(panel: DataFrame, lo: int, hi: int, rel_time: str = "rel_time",
                  cohort: str = "cohort", keep_never: bool = True) -> DataFrame:
    """Rows with event time in [lo, hi], plus never-treated rows as controls."""
    cond = F.col(rel_time).between(lo, hi)
    if keep_never:
        cond = cond | F.col(cohort).isNull()
    return panel.where(cond)


def reshape_long(wide: DataFrame, ids: Sequence[str], stub: str, value_name: str,
                 period_name: str = "year") -> DataFrame:
    """Turn columns ``<stub><period>`` into rows (id..., period, value)."""
    value_cols = [c for c in wide.columns if c.startswith(stub) and c[len(stub):].isdigit()]
    long = wide.unpivot(list(ids), value_cols, "_col", value_name)
    return long.select(*ids, F.substring(F.col("_col"), len(stub) + 1, 100).cast("int").alias(period_name),
                       F.col(value_name).cast("double").alias(value_name))


def reshape_wide(df: DataFrame, index: str, key: str, value: str, levels: Sequence,
                 name: str = "{value}_{level}") -> DataFrame:
    """One column per declared level of ``key`` (NULL level allowed), mean of ``value``."""
    out = df.groupBy(index)
    aggs = []
    for level in levels:
        match = F.col(key).isNull() if level is None else (F.col(key) == F.lit(level))
        label = "never" if level is None else level
        aggs.append(F.avg(F.when(match, F.col(value))).alias(name.format(value=value, level=label)))
    return out.agg(*aggs)


def uniform_hash(seed: int | Column, key: str) -> Column:
    """Reproducible uniform draw in [0, 1) from (seed, key), independent of partitioning.

    ``seed`` may be a column (an int column hashes like the same int literal).
    """
    h = F.xxhash64(seed if isinstance(seed, Column) else F.lit(int(seed)), F.col(key))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def wave_of(wave_plan: DataFrame, u: Column) -> Column:
    """The wave whose slice of [0, 1) holds ``u``; slices follow the plan's normalised shares.

    The plan has a handful of waves and is collected.
    """
    plan = sorted(wave_plan.select("grp", "share").collect(), key=lambda r: r["grp"])
    total = sum(r["share"] for r in plan)
    expr = F.lit(plan[-1]["grp"])
    cum = 0.0
    bounds = []
    for r in plan[:-1]:
        cum += r["share"] / total
        bounds.append((cum, r["grp"]))
    for bound, grp in reversed(bounds):
        expr = F.when(u < F.lit(bound), F.lit(grp)).otherwise(expr)
    return expr


def assign_cohorts(units: DataFrame, wave_plan: DataFrame, seed: int, unit: str = "id") -> DataFrame:
    """Assign units to waves at random with the plan's shares, reproducibly from a seed.

    Each unit's draw is a hash of (seed, unit), so the result does not depend on row
    order or partitioning.  The plan has a handful of waves and is collected.
    """
    expr = wave_of(wave_plan, uniform_hash(seed, unit))
    drawn = units.select(F.col(unit).cast("long").alias("id")).distinct().withColumn("grp", expr.cast("int"))
    first = wave_plan.select("grp", F.col("first_year").cast("int").alias("first_year"))
    return drawn.join(first, "grp", "left").select("id", "grp", "first_year")


def inject_effect(panel: DataFrame, slopes: Mapping[int, float], cohort: str = "cohort",
                  rel_time: str = "rel_time", treated: str = "treated", outcome: str = "y") -> DataFrame:
    """Add a known effect ``slope(cohort) * rel_time`` on treated rows; keep it as true_effect."""
    slope = F.lit(0.0)
    for g, s in slopes.items():
        slope = F.when(F.col(cohort) == F.lit(g), F.lit(float(s))).otherwise(slope)
    effect = F.when(F.col(treated), slope * F.col(rel_time)).otherwise(F.lit(0.0))
    return (panel.withColumn("true_effect", effect.cast("double"))
            .withColumn("y_new", F.col(outcome) + F.col("true_effect")))


def stack_windows(panel: DataFrame, pre: int, post: int, unit: str = "id", period: str = "year",
                  cohort: str = "cohort") -> DataFrame:
    """One event-window sub-panel per adoption cohort with clean controls, stacked.

    Stack g holds rows with period in [g-pre, g+post] of cohort g and of units whose
    cohort is NULL or later than g+post.  Each row is exploded to the few stacks whose
    window covers it and equi-joined to the cohort list: no theta or cross join.
    """
    cohorts = panel.where(F.col(cohort).isNotNull()).select(F.col(cohort).alias("stack_id")).distinct()
    cand = panel.withColumn("stack_id", F.explode(F.sequence(F.col(period) - F.lit(post),
                                                             F.col(period) + F.lit(pre))))
    stacked = cand.join(cohorts, "stack_id", "inner")
    g = F.col("stack_id")
    keep = (F.col(cohort) == g) | F.col(cohort).isNull() | (F.col(cohort) > g + F.lit(post))
    return (stacked.where(keep)
            .withColumn("stack_rel_time", (F.col(period) - g).cast("int"))
            .withColumn("stack_treated", F.coalesce((F.col(cohort) == g) & (F.col(period) >= g), F.lit(False))))


def balanced_units(panel: DataFrame, unit: str = "id", period: str = "year", outcome: str = "y") -> DataFrame:
    """Restrict to units with a non-NULL outcome in every period present in the panel."""
    n_periods = panel.agg(F.count_distinct(period)).first()[0]
    complete = (panel.where(F.col(outcome).isNotNull())
                .groupBy(unit).agg(F.count_distinct(period).alias("_n"))
                .where(F.col("_n") == F.lit(n_periods)).select(unit))
    return panel.join(complete, unit, "left_semi")


def recode_areas(areas: DataFrame) -> DataFrame:
    """Areas with the never-treated codes (NULL, 0, 1000) normalised to a NULL cohort."""
    return areas.select("area_id", recode_never("mkt_ym").alias("cohort"))


def dense_rank_cohorts(units: DataFrame, cohort: str = "cohort") -> DataFrame:
    """Dense rank of each unit's cohort among distinct non-NULL cohorts; NULL stays NULL.

    The distinct cohorts are few (bounded by the number of periods); they are ranked
    with a window over that small table and joined back.
    """
    ranks = (units.where(F.col(cohort).isNotNull()).select(cohort).distinct()
             .withColumn("timing_rank", F.row_number().over(Window.orderBy(cohort)).cast("int")))
    return units.join(ranks, cohort, "left")


def dense_ids(df: DataFrame, key: str, id_name: str) -> DataFrame:
    """Consecutive ids 1..n in key order, computed without a single-partition window.

    Keys are range-partitioned and sorted; each partition's offset is the number of
    keys in earlier partitions (a small per-partition count table).
    """
    keys = df.select(key).distinct()
    # Range bounds are sampled, so the partitioning is computed once and stored: counting and
    # numbering must see the same partitions.
    ensure_checkpoint_dir(df.sparkSession)
    ordered = keys.repartitionByRange(key).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(key))
    return (ordered.withColumn("_local", local)
            .join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .select(key, (F.col("_offset") + F.col("_local")).cast("long").alias(id_name)))


# --- column roles and small table helpers -----------------------------------------------

@dataclass(frozen=True)
class PanelSpec:
    """Source column for each role of an estimation panel (``None`` = not in the source).

    ``treated`` is taken as reported when given, else derived from period and cohort.
    ``never_codes`` are cohort codes that mean never treated (besides NULL).
    """
    unit: str
    period: str
    cohort: str
    y: str
    treated: str | None = None
    weight: str | None = None
    cluster: str | None = None
    never_codes: tuple = (0, 1000)


def as_panel(df: DataFrame, spec: PanelSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Select, rename and cast source columns into the canonical roles.

    Returns ``unit, period, cohort, treated, rel_time, y, weight, cluster`` plus ``keep``:
    cohort is NULL for never-treated units, ``y`` has NaN turned into NULL, ``weight``
    defaults to 1 and ``cluster`` to the unit.
    """
    cohort = recode_never(spec.cohort, spec.never_codes)
    period = F.col(spec.period).cast("int")
    treated = (F.coalesce(F.col(spec.treated).cast("boolean"), F.lit(False)) if spec.treated
               else treatment_flag(period, cohort))
    return df.select(
        F.col(spec.unit).alias("unit"), period.alias("period"), cohort.alias("cohort"), treated.alias("treated"),
        event_time(period, cohort).alias("rel_time"), nan_to_null(F.col(spec.y).cast("double")).alias("y"),
        (F.col(spec.weight).cast("double") if spec.weight else F.lit(1.0)).alias("weight"),
        F.col(spec.cluster or spec.unit).alias("cluster"), *keep)


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL (or NaN) in ``cols``."""
    return df.dropna(subset=list(cols))


def treatment_sample(panel: DataFrame, treated: bool, flag: str = "treated") -> DataFrame:
    """The treated rows (``treated=True``) or the untreated ones."""
    return panel.where(F.col(flag) if treated else ~F.col(flag))


def side_by_side(left: DataFrame, right: DataFrame, on: Sequence[str],
                 suffixes: tuple[str, str] = ("_left", "_right")) -> DataFrame:
    """Left-join two keyed tables, suffixing the non-key columns they share."""
    shared = (set(left.columns) & set(right.columns)) - set(on)
    lft = left.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    rgt = right.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    return lft.join(rgt, list(on), "left")


def normalize_by_total(df: DataFrame, value: str, total_of: str | None = None, name: str | None = None) -> DataFrame:
    """Divide ``value`` by the whole-table sum of ``total_of`` (default: of ``value``).

    The total is one aggregate brought back as a scalar; NULL when the total is 0.
    """
    total = df.agg(F.sum(total_of or value)).first()[0]
    out = F.lit(None).cast("double") if not total else F.col(value) / F.lit(float(total))
    return df.withColumn(name or f"{value}_share", out)


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
