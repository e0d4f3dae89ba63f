"""Small made-up input tables for the tests, written as Parquet into a folder.

Every value here is invented for the tests.  The tables carry the awkward rows the
jobs must handle: exact duplicate deliveries, corrected re-sends, gaps, NULL and NaN
outcomes, unknown or badly cased area codes, odd weights and never-treated units.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

WAVES = [(1, 1989, 0.3, 1.0, "early"), (2, 1998, 0.3, 1.0, "middle"), (3, 2007, 0.2, 1.0, "late"),
         (4, None, 0.2, 1.0, "never")]


def _write(folder: str, name: str, frame: pd.DataFrame, schema: pa.Schema) -> None:
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), f"{folder}/{name}.parquet")


def unit_tables(folder: str, seed: int = 3, n_units: int = 30, with_never: bool = True,
                dirty: bool = True, noise: float = 0.5) -> None:
    """Write ``unit_years``, ``wave_plan`` and ``unit_years_wide`` into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    rng = np.random.default_rng(seed)
    years = np.arange(1980, 2016)
    waves = WAVES if with_never else WAVES[:3]
    grp_of = np.array([waves[i % len(waves)][0] for i in range(n_units)], dtype=object)
    first = {w[0]: w[1] for w in WAVES}
    slope = {1: 0.5, 2: 0.3, 3: 0.1}
    rows = []
    for i in range(n_units):
        uid = 5000 + 7 * i
        a = rng.normal(0, 0.5)
        g = grp_of[i]
        for t in years:
            fy = first[g]
            treated = fy is not None and t >= fy
            eff = slope.get(g, 0.0) * (t - fy) if treated else 0.0
            y = a + 0.05 * (t - 1980) + eff + rng.normal(0, noise)
            rows.append([uid, int(t), g, y, rng.normal(8, 1), float(rng.uniform(0.5, 2.0))])
    uy = pd.DataFrame(rows, columns=["id", "year", "grp", "y", "x", "wgt"])
    if dirty:
        uy.loc[uy.index[40], "y"] = None
        uy.loc[uy.index[333], "y"] = float("nan")
        uy.loc[uy.index[700], "y"] = None
        drop = uy.index[[75, 76, 500]]
        uy = uy.drop(drop)
        uy = pd.concat([uy, uy.iloc[[10, 200, 201, 650]]], ignore_index=True)
        extra = uy[uy["id"] == 5000].copy()
        extra["id"] = 9001
        extra["grp"] = None
        extra2 = uy[uy["id"] == 5007].copy()
        extra2["id"] = 9002
        extra2["grp"] = 9
        uy = pd.concat([uy, extra, extra2], ignore_index=True)
    uy = uy.sample(frac=1.0, random_state=seed).reset_index(drop=True)
    uy["grp"] = uy["grp"].astype("Int32")
    _write(folder, "unit_years", uy, pa.schema([("id", pa.int64()), ("year", pa.int32()), ("grp", pa.int32()),
                                                ("y", pa.float64()), ("x", pa.float64()), ("wgt", pa.float64())]))
    wp = pd.DataFrame(WAVES, columns=["grp", "first_year", "share", "cohort_weight", "label"])
    wp["first_year"] = wp["first_year"].astype("Int32")
    _write(folder, "wave_plan", wp, pa.schema([("grp", pa.int32()), ("first_year", pa.int32()),
                                               ("share", pa.float64()), ("cohort_weight", pa.float64()),
                                               ("label", pa.string())]))
    ids = sorted(uy["id"].unique())
    wide = pd.DataFrame({"id": ids})
    for t in years:
        col = rng.normal(7, 1, len(ids))
        col[rng.random(len(ids)) < 0.05] = np.nan
        wide[f"load{t}"] = col
    _write(folder, "unit_years_wide", wide,
           pa.schema([("id", pa.int64())] + [(f"load{t}", pa.float64()) for t in years]))


AREAS = [(101, "AAAAA", "RG01", 486), (102, "BBBBB", "RG01", 486), (103, "CCCCC", "RG02", 492),
         (104, "DDDDD", "RG02", 492), (105, "EEEEE", "RG01", 498), (106, "FFFFF", "RG02", None),
         (107, "GGGGG", "RG01", 0), (108, "HHHHH", "RG02", 1000)]


def area_tables(folder: str, seed: int = 5) -> None:
    """Write ``area_days`` and ``areas`` into ``folder`` (months 2000-01 to 2001-12)."""
    os.makedirs(folder, exist_ok=True)
    rng = np.random.default_rng(seed)
    areas = pd.DataFrame(AREAS, columns=["area_id", "pca_abbrev", "region_code", "mkt_ym"])
    areas["mkt_ym"] = areas["mkt_ym"].astype("Int32")
    areas["first_report"] = dt.date(1999, 6, 1)
    areas["notes"] = [None, "note", None, "x" * 3000, None, None, "y", None]
    _write(folder, "areas", areas, pa.schema([("area_id", pa.int64()), ("pca_abbrev", pa.string()),
                                              ("region_code", pa.string()), ("mkt_ym", pa.int32()),
                                              ("first_report", pa.date32()), ("notes", pa.string())]))
    rows = []
    rid = 10_000
    day0 = dt.date(2000, 1, 1)
    for area_id, code, region, mkt in AREAS:
        cohort = mkt if mkt not in (None, 0, 1000) else None
        a = rng.normal(0, 0.3)
        slope = rng.normal(0.2, 0.05)
        for node in range(2):
            node_id = area_id * 10 + node
            for year in (2000, 2001):
                for month in range(1, 13):
                    period = 12 * (year - 1960) + month - 1
                    for day in (3, 12, 24):
                        d = dt.date(year, month, day)
                        x = rng.normal(8, 0.5)
                        treated = cohort is not None and period >= cohort
                        y = a + slope * x + 0.01 * (period - 480) + (0.3 if treated else 0.0) + rng.normal(0, 0.2)
                        rid += 1
                        rows.append(dict(
                            reading_id=rid, node_id=node_id, pca_abbrev99=code, date=d, year=year, month=month,
                            mkt_ym=cohort, market_operation=int(treated), log_ideal_trade_surplus=y,
                            ideal_trade_surplus=float(np.exp(y)), imperf_netgen_cost=float(rng.uniform(10, 60)),
                            log_load=x, wgt=float(rng.uniform(0.5, 3.0)), pca_modate=area_id * 1000 + period,
                            datetime_region=int(region[2:]) * 100_000 + (d - day0).days,
                            pca_month=area_id * 100 + month,
                            loaded_at=dt.datetime(year, month, day, 6, 0) + dt.timedelta(days=1),
                            source_file=f"extract_{year}.csv"))
    ad = pd.DataFrame(rows)
    # Odd rows: codes in lower case or padded, NULL and NaN outcomes, odd weights,
    # a flipped treatment flag, an unknown code, a date that disagrees with year/month,
    # exact duplicate deliveries and corrected re-sends loaded later.
    ad.loc[5, "pca_abbrev99"] = " aaaaa"
    ad.loc[300, "pca_abbrev99"] = "ccccc  "
    ad.loc[[7, 400], "log_ideal_trade_surplus"] = None
    ad.loc[8, "log_ideal_trade_surplus"] = float("nan")
    ad.loc[9, "wgt"] = 0.0
    ad.loc[10, "wgt"] = -1.0
    ad.loc[11, "wgt"] = None
    ad.loc[500, "market_operation"] = 1 - ad.loc[500, "market_operation"]
    bad = ad.iloc[[20, 21]].copy()
    bad["reading_id"] = [900001, 900002]
    bad.iloc[0, bad.columns.get_loc("pca_abbrev99")] = "ZZZZZ"
    bad.iloc[1, bad.columns.get_loc("month")] = (bad.iloc[1]["month"] % 12) + 1
    bad.iloc[1, bad.columns.get_loc("node_id")] = 9999
    dup = ad.iloc[[30, 31, 600]].copy()
    resend = ad.iloc[[40, 41, 800]].copy()
    resend["reading_id"] = [800001, 800002, 800003]
    resend["loaded_at"] = resend["loaded_at"] + pd.Timedelta(days=40)
    resend["log_ideal_trade_surplus"] = resend["log_ideal_trade_surplus"] + 1.0
    tie = ad.iloc[[50]].copy()
    tie["reading_id"] = 800100
    tie["log_ideal_trade_surplus"] = -5.0
    ad = pd.concat([ad, bad, dup, resend, tie], ignore_index=True)
    ad = ad.sample(frac=1.0, random_state=seed).reset_index(drop=True)
    ad["mkt_ym"] = ad["mkt_ym"].astype("Int32")
    _write(folder, "area_days", ad, pa.schema([
        ("reading_id", pa.int64()), ("node_id", pa.int64()), ("pca_abbrev99", pa.string()), ("date", pa.date32()),
        ("year", pa.int32()), ("month", pa.int32()), ("mkt_ym", pa.int32()), ("market_operation", pa.int32()),
        ("log_ideal_trade_surplus", pa.float64()), ("ideal_trade_surplus", pa.float64()),
        ("imperf_netgen_cost", pa.float64()), ("log_load", pa.float64()), ("wgt", pa.float64()),
        ("pca_modate", pa.int64()), ("datetime_region", pa.int64()), ("pca_month", pa.int64()),
        ("loaded_at", pa.timestamp("us")), ("source_file", pa.string())]))


def report_tables(folder: str) -> None:
    """Write ``estimate_rows`` and ``bench_runs`` into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    est = pd.DataFrame([
        (1, "run_a", " Sun-Abraham ", "rel_time::-3", 0.1, 0.05, None, 100, None, 2.0),
        (2, "run_a", "sunab", "rel_time::-3", 0.3, None, 0.0004, 100, None, 1.0),
        (3, "run_a", "sunab", "lead3", None, 0.1, None, 100, None, 1.0),
        (4, "run_b", "DID_M", "placebo_2", -0.2, None, None, 50, None, 1.0),
        (5, "run_b", "did_m", "dynamic_4", 0.8, 0.2, None, 50, None, 0.0),
        (6, "run_c", "BJS", "tau3", 0.5, None, -1.0, 70, None, None),
        (7, "run_c", "gardner", "Tp1", 0.4, 0.1, None, 70, None, 3.0),
        (8, "run_c", "gardner", "Tm2", -0.1, 0.1, None, 70, None, 3.0),
        (9, "run_d", "cs", "effect", 0.2, 0.05, None, 10, None, 1.0),
        (10, "run_d", "cs", "ATT", 0.2, 0.05, None, 10, None, 1.0),
        (11, "run_e", "wooldridge", "cohort::1998:rel_time::2", 0.6, 0.2, None, 10, 1998, 1.0),
        (12, "run_e", "wooldridge", "cohort::2007:rel_time::-4", 0.0, 0.2, None, 10, 2007, 1.0),
        (13, "run_e", "twfe", "lag2", 0.3, 0.1, None, 10, None, 2.0),
        (14, "run_e", "twfe", " lag2 ", 0.5, 0.3, None, 10, None, 2.0),
    ], columns=["est_id", "run_label", "method", "term", "estimate", "std_error", "variance", "n_obs", "cohort",
                "weight"])
    est["cohort"] = est["cohort"].astype("Int32")
    _write(folder, "estimate_rows", est, pa.schema([
        ("est_id", pa.int64()), ("run_label", pa.string()), ("method", pa.string()), ("term", pa.string()),
        ("estimate", pa.float64()), ("std_error", pa.float64()), ("variance", pa.float64()), ("n_obs", pa.int64()),
        ("cohort", pa.int32()), ("weight", pa.float64())]))
    bench = pd.DataFrame([
        (1, "r", "simulated", "sunab", "00:00:153", 1), (2, "R ", "simulated", "csdid", "00:01:442", 1),
        (3, "stata", "simulated", "sunab", "00:04:000", 1), (4, "Stata", "simulated", "csdid", "00:11:000", 2),
        (5, "r", "empirical", "sunab", "00:02:04", 1), (6, "stata", "empirical", "sunab", "06:00:40", 1),
        (7, "r", "empirical", "gardner", None, 1), (8, "stata", "empirical", "gardner", "00:00:19", 1),
        (9, "r", "empirical", "bjs", "garbled", 1), (10, "r", "simulated", "gardner", "00:00:000", 1),
        (11, "stata", "simulated", "gardner", "00:04:000", 1),
    ], columns=["bench_id", "language", "dataset", "method", "time_text", "num_eval"])
    _write(folder, "bench_runs", bench, pa.schema([
        ("bench_id", pa.int64()), ("language", pa.string()), ("dataset", pa.string()), ("method", pa.string()),
        ("time_text", pa.string()), ("num_eval", pa.int32())]))
