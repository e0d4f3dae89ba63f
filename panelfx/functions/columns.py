"""Column expressions used across the library.  All are native Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes that mean "never treated" in adoption-month columns: missing, 0 and 1000.
NEVER_TREATED_CODES = (0, 1000)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Turn floating NaN into SQL NULL (Spark keeps NaN as a value)."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since 1960-01 (so 2000-01 is 480)."""
    return (F.lit(12) * (col(year) - F.lit(1960)) + col(month) - F.lit(1)).cast("int")


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month of ``year`` and ``month``."""
    return F.make_date(col(year), col(month), F.lit(1))


def month_start_of_index(index: str | Column) -> Column:
    """First day of the month given a month index (months since 1960-01)."""
    return F.add_months(F.make_date(F.lit(1960), F.lit(1), F.lit(1)), col(index))


def month_label(index: str | Column) -> Column:
    """Display a month index as ``yyyy-MM``."""
    return F.date_format(month_start_of_index(index), "yyyy-MM")


def treatment_flag(period: str | Column, cohort: str | Column) -> Column:
    """Treated from the adoption period on; never-treated (NULL cohort) is False."""
    return F.coalesce(col(period) >= col(cohort), F.lit(False))


def event_time(period: str | Column, cohort: str | Column) -> Column:
    """Periods since adoption; NULL for never-treated units."""
    return (col(period) - col(cohort)).cast("int")


def recode_never(cohort: str | Column, codes: Sequence[int] = NEVER_TREATED_CODES) -> Column:
    """Normalise never-treated codes (NULL, 0, 1000) to NULL."""
    c = col(cohort)
    return F.when(c.isin(*codes), F.lit(None)).otherwise(c).cast("int")


def code_never(cohort: str | Column, code: int) -> Column:
    """Code never-treated (NULL) as ``code``, as some estimators expect."""
    return F.coalesce(col(cohort), F.lit(code)).cast("int")


def period_bucket(period: str | Column, starts: Sequence[int], ends: Sequence[int]) -> Column:
    """Label calendar regimes 1..n from inclusive [start, end] ranges; NULL outside.

    When ranges overlap, the later rule wins.
    """
    p = col(period)
    out = F.lit(None).cast("int")
    for k, (lo, hi) in enumerate(zip(starts, ends), start=1):
        out = F.when(p.between(lo, hi), F.lit(k)).otherwise(out)
    return out


def composite_key(*cols: str | Column, sep: str = "_") -> Column:
    """Join columns into one interaction key; NULL if any part is NULL."""
    parts = [col(c).cast("string") for c in cols]
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    return F.when(any_null, F.lit(None).cast("string")).otherwise(F.concat_ws(sep, *parts))


def recode_labels(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """Map values to labels with a ``when`` chain; NULL when nothing matches."""
    c = col(c)
    out = None
    for value, label in mapping.items():
        out = F.when(c == F.lit(value), F.lit(label)) if out is None else out.when(c == F.lit(value), F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


# Coefficient-name forms written by different estimator tools, with the sign each implies.
# Each entry: (regular expression with the integer in group 1, sign applied to it).
TERM_PATTERNS = (
    (r"^rel_time::(-?\d+)$", 1),
    (r"^lead(\d+)$", -1),
    (r"^lag(\d+)$", 1),
    (r"^placebo_(\d+)$", -1),
    (r"^dynamic_(\d+)$", 1),
    (r"^Tp(\d+)$", 1),
    (r"^Tm(\d+)$", -1),
)
COHORT_TERM_PATTERN = r"^cohort::(-?\d+):rel_time::(-?\d+)$"


def parse_rel_time(term: str | Column) -> Column:
    """Event time named by a coefficient term; NULL for terms that name none."""
    t = F.trim(col(term))
    out = F.when(t == F.lit("effect"), F.lit(0))
    out = out.when(t.rlike(COHORT_TERM_PATTERN),
                   F.regexp_extract(t, COHORT_TERM_PATTERN, 2).try_cast("int"))
    for pattern, sign in TERM_PATTERNS:
        value = F.regexp_extract(t, pattern, 1).try_cast("int")
        out = out.when(t.rlike(pattern), value * F.lit(sign))
    return out.otherwise(F.lit(None)).cast("int")


def parse_term_cohort(term: str | Column) -> Column:
    """Cohort named by a coefficient term such as ``cohort::1998:rel_time::2``."""
    t = F.trim(col(term))
    return F.when(t.rlike(COHORT_TERM_PATTERN),
                  F.regexp_extract(t, COHORT_TERM_PATTERN, 1).try_cast("int")).cast("int")


def se_from(std_error: str | Column, variance: str | Column) -> Column:
    """Standard error, or the root of a non-negative variance when it is missing."""
    v = col(variance)
    return F.coalesce(col(std_error), F.when(v >= 0, F.sqrt(v)))


def band(coef: str | Column, se: str | Column, z: float = 1.96) -> tuple[Column, Column]:
    """``coef -/+ z * se``; NULL when either is NULL."""
    return col(coef) - F.lit(z) * col(se), col(coef) + F.lit(z) * col(se)


def bool_to_int(c: str | Column) -> Column:
    return col(c).cast("int").cast("double")
