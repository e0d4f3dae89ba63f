"""Shared fixtures: one local Spark session, the test-data root and the made-up tables."""

from __future__ import annotations

import datetime
import math
import os

import pandas as pd
import pytest

import synthetic
from panelfx.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", 4, checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd copy when present)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def made_up(tmp_path_factory) -> str:
    """Folder with the made-up unit, area and report tables."""
    folder = str(tmp_path_factory.mktemp("tables"))
    synthetic.unit_tables(folder)
    synthetic.area_tables(folder)
    synthetic.report_tables(folder)
    return folder


def normalise(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples: floats rounded, NULL/NaN as None, midnight timestamps as dates."""
    rows = []
    for rec in frame.itertuples(index=False):
        out = []
        for v in rec:
            if hasattr(v, "item") and not isinstance(v, pd.Timestamp):
                v = v.item()
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, bool):
                out.append(v)
            elif isinstance(v, (int, float)):
                r = round(float(v), digits)
                out.append(0.0 if r == 0 else r)
            elif isinstance(v, pd.Timestamp):
                out.append(v.date() if v == v.normalize() else v.to_pydatetime())
            elif isinstance(v, datetime.datetime):
                out.append(v.date() if v.time() == datetime.time(0) else v)
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_close(got: pd.DataFrame, exp: pd.DataFrame, on: list[str], cols: list[str], tol: float = 1e-8):
    """Same keys on both sides; values equal within ``tol`` (NULL only where NULL)."""
    m = got.merge(exp, on=on, how="outer", suffixes=("", "_exp"), indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"][on + ["_merge"]].head()
    for c in cols:
        a = pd.to_numeric(m[c], errors="coerce").astype(float)
        b = pd.to_numeric(m[c + "_exp"], errors="coerce").astype(float)
        assert (a.isna() == b.isna()).all(), (c, m[a.isna() != b.isna()][on + [c, c + "_exp"]].head())
        diff = (a - b).abs()[a.notna()]
        scale = 1.0 + b.abs()[a.notna()]
        assert (diff <= tol * scale).all(), (c, float(diff.max()))
