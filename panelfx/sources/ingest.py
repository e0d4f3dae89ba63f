"""Ingest raw daily area readings: validate, keep the latest version, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.functions.columns import nan_to_null, recode_never

CLEAN_COLUMNS = ["reading_id", "node_id", "area_id", "pca_abbrev", "date", "market_operation",
                 "log_ideal_trade_surplus", "ideal_trade_surplus", "imperf_netgen_cost", "log_load", "wgt",
                 "pca_modate", "datetime_region", "pca_month", "loaded_at"]

# Columns compared, in order, to pick the surviving version of a reading key:
# the latest load time wins, ties go to the largest delivery id.
VERSION_ORDER = ["loaded_at", "reading_id"]


def check_readings(area_days: DataFrame, areas: DataFrame) -> DataFrame:
    """Attach the matching area and a rejection reason (NULL for valid rows).

    The area code is compared after trimming and upper-casing.  The areas table is
    keyed by code and small next to the readings, so Spark broadcasts it by size and
    the hot area never goes through a skewed shuffle.
    """
    lookup = areas.select(F.col("pca_abbrev").alias("_code"), "area_id")
    rows = area_days.withColumn("_code", F.upper(F.trim(F.col("pca_abbrev99"))))
    joined = rows.join(lookup, "_code", "left")
    bad_date = ~((F.year("date") == F.col("year")) & (F.month("date") == F.col("month")))
    reason = (F.when(F.col("area_id").isNull(), F.lit("unknown_area"))
              .when(F.coalesce(bad_date, F.lit(True)), F.lit("date_mismatch")))
    return joined.withColumn("reject_reason", reason)


def latest_versions(valid: DataFrame) -> DataFrame:
    """One row per (node_id, date): the latest ``loaded_at``, ties to the largest ``reading_id``.

    A ``max`` over a struct led by the version columns is one aggregate with a
    map-side partial phase (sort-based, as its buffer is a struct), so exact copies and
    re-sends collapse before the shuffle and no window or self-join is needed.
    """
    payload = [c for c in valid.columns if c not in ("node_id", "date")]
    ordered = VERSION_ORDER + [c for c in payload if c not in VERSION_ORDER]
    best = valid.groupBy("node_id", "date").agg(F.max(F.struct(*ordered)).alias("_v"))
    return best.select("node_id", "date", *[F.col(f"_v.{c}").alias(c) for c in ordered])


ROLE_COLUMNS = ["year", "month", "mkt_ym"]


def clean_readings(area_days: DataFrame, areas: DataFrame, keep_roles: bool = False,
                   columns: list[str] | None = None) -> DataFrame:
    """The clean readings table: valid rows, latest version per (node_id, date).

    With ``keep_roles`` the calendar parts and adoption month are kept for staging the
    estimation panel.  ``columns`` narrows the payload carried through the version
    choice to what the caller uses, so the scan and the shuffle stay narrow; the
    surviving version is the same (rows tied on load time and delivery id are copies).
    """
    checked = check_readings(area_days, areas).where(F.col("reject_reason").isNull())
    exprs = {c: F.col(c) for c in CLEAN_COLUMNS}
    exprs["pca_abbrev"] = F.col("_code")
    exprs["log_ideal_trade_surplus"] = nan_to_null("log_ideal_trade_surplus")
    if keep_roles:
        exprs.update({"year": F.col("year"), "month": F.col("month"), "mkt_ym": recode_never("mkt_ym")})
    order = CLEAN_COLUMNS + (ROLE_COLUMNS if keep_roles else [])
    if columns is not None:
        wanted = set(columns) | {"node_id", "date", *VERSION_ORDER}
        order = [c for c in order if c in wanted]
    best = latest_versions(checked.select(*[exprs[c].alias(c) for c in order]))
    return best.select(*order)


def quarantine(area_days: DataFrame, areas: DataFrame) -> DataFrame:
    """Rejected rows as delivered, with the reason."""
    checked = check_readings(area_days, areas).where(F.col("reject_reason").isNotNull())
    return checked.select(*area_days.columns, "reject_reason")


def ingest_counts(area_days: DataFrame, areas: DataFrame) -> dict:
    """Counts of exact duplicate deliveries, corrected re-sends and rejected rows (one job)."""
    checked = check_readings(area_days, areas)
    row = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("reading_id").alias("deliveries"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_distinct(F.when(F.col("reject_reason").isNull(), F.col("reading_id"))).alias("valid_deliveries"),
        F.count_distinct(F.when(F.col("reject_reason").isNull(),
                                F.struct("node_id", "date"))).alias("valid_keys"),
    ).first()
    return {
        "rows": row["rows"],
        "duplicate_deliveries": row["rows"] - row["deliveries"],
        "resends": row["valid_deliveries"] - row["valid_keys"],
        "rejected": row["rejected"],
        "clean_rows": row["valid_keys"],
    }
