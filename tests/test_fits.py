"""Least-squares fits against DuckDB for every column but p, and p against Student's t."""

from __future__ import annotations

import pandas as pd
import pytest

from kipimo.operators.stats import student_t_two_sided_p
from kipimo.plans import reports
from tests.compare import assert_same

FITS = {
    "density_inclusion_fit": (reports.density_inclusion_fit, reports.DENSITY_INCLUSION_FIT_WITHOUT_P_SQL),
    "regional_growth_fit": (reports.regional_growth_fit, reports.REGIONAL_GROWTH_FIT_WITHOUT_P_SQL),
    "county_inclusion_pace": (reports.county_inclusion_pace, reports.COUNTY_INCLUSION_PACE_WITHOUT_P_SQL),
}


@pytest.mark.parametrize("name", sorted(FITS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fit(spark, request, duck001, duck_odd, folder, name):
    job, sql = FITS[name]
    tables_dir = request.getfixturevalue(folder)
    con = duck001 if folder == "sf001" else duck_odd
    fit = job(spark, tables_dir).cache()
    rel = con.sql(sql)
    assert_same(fit.drop("p"), rel.fetchall(), rel.columns)
    rows = fit.collect()
    want = student_t_two_sided_p(pd.Series([r["t"] for r in rows], dtype="float64"),
                                 pd.Series([float(r["n"] - 2) for r in rows]))
    for r, p in zip(rows, want):
        assert (r["p"] is None) == (r["t"] is None)
        if r["p"] is not None:
            assert r["p"] == pytest.approx(p)
            assert 0.0 <= r["p"] <= 1.0
