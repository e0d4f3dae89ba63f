"""Estimates do not change when weights are rescaled, units relabelled or rows reordered."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelfx.plans import area_estimates as ae
from panelfx.plans import unit_estimates as ue


def _rewrite(src: str, dst: str, name: str, change) -> None:
    table = pq.read_table(f"{src}/{name}.parquet")
    frame = change(table.to_pandas())
    pq.write_table(pa.Table.from_pandas(frame, schema=table.schema, preserve_index=False), f"{dst}/{name}.parquet")


@pytest.fixture(scope="module")
def altered(made_up, tmp_path_factory) -> str:
    """The made-up tables with weights times 3.7, unit and area ids relabelled, rows reversed."""
    dst = str(tmp_path_factory.mktemp("altered"))
    for f in os.listdir(made_up):
        if f.endswith(".parquet"):
            shutil.copy(f"{made_up}/{f}", f"{dst}/{f}")
    _rewrite(made_up, dst, "area_days", lambda d: d.assign(wgt=d["wgt"] * 3.7).iloc[::-1])
    _rewrite(made_up, dst, "areas", lambda d: d.assign(area_id=d["area_id"] * 7 + 1000))
    _rewrite(made_up, dst, "unit_years", lambda d: d.assign(id=d["id"] * 3 + 11).iloc[::-1])
    return dst


def _same(a, b, cols, key="rel_time"):
    a = a.toPandas().sort_values(key).reset_index(drop=True)
    b = b.toPandas().sort_values(key).reset_index(drop=True)
    assert list(a[key]) == list(b[key])
    for c in cols:
        assert np.allclose(a[c].astype(float), b[c].astype(float), rtol=1e-8, atol=1e-10, equal_nan=True), c


@pytest.mark.parametrize("job", [ae.es_twfe_weighted, ae.es_sunab_never])
def test_area_regressions(spark, made_up, altered, job):
    _same(job(spark, made_up), job(spark, altered), ["coef", "se"])


def test_area_cross_section_and_crossed(spark, made_up, altered):
    _same(ae.att_gt_cross_section(spark, made_up), ae.att_gt_cross_section(spark, altered), ["att"],
          key=["cohort", "period"])
    _same(ae.fe_regression_crossed(spark, made_up), ae.fe_regression_crossed(spark, altered), ["coef", "se"],
          key="term")


@pytest.mark.parametrize("job", [ue.es_twfe, ue.es_callaway, ue.es_imputation, ue.es_switchers])
def test_unit_estimators(spark, made_up, altered, job):
    _same(job(spark, made_up), job(spark, altered), ["coef", "se"])
