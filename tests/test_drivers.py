"""Growth and inclusion drivers and the forecast, against DuckDB, NumPy and the last year's figures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kipimo.operators.stats import student_t_two_sided_p
from kipimo.plans import clean, drivers
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_growth_drivers(spark, request, duck001, duck_odd, folder):
    rel = {"sf001": duck001, "odd": duck_odd}[folder].sql(drivers.GROWTH_DRIVERS_SQL)
    growth = drivers.growth_drivers(spark, request.getfixturevalue(folder)).cache()
    assert_same_parts(growth.collect())
    assert [c for c in growth.columns] == rel.columns
    ours = {(r[0], r[1]): r[2:] for r in map(tuple, growth.collect())}
    theirs = {(r[0], r[1]): r[2:] for r in rel.fetchall()}
    assert ours.keys() == theirs.keys()
    for key, parts in theirs.items():
        assert [p is None for p in parts] == [p is None for p in ours[key]]
        if parts[0] is not None:
            assert ours[key] == pytest.approx(parts, rel=1e-7, abs=1e-6)


def assert_same_parts(rows):
    """The three parts add up to the change."""
    assert rows
    for r in rows:
        if r.change_kes_b is not None:
            assert r.from_accounts_kes_b + r.from_usage_kes_b + r.from_size_kes_b == pytest.approx(r.change_kes_b, abs=1e-6)


def _fit(rows: pd.DataFrame) -> dict:
    z = (rows - rows.mean()) / rows.std()
    x = np.column_stack([z[list(drivers.DRIVERS)], np.ones(len(z))])
    beta, *_ = np.linalg.lstsq(x, z["y"], rcond=None)
    left, free = z["y"] - x @ beta, len(z) - 4
    t = beta / np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (left @ left) / free)
    p = student_t_two_sided_p(pd.Series(t), pd.Series([float(free)] * 4))
    return {d: (len(z), np.corrcoef(z["y"], z[d])[0, 1], beta[i], t[i], p[i]) for i, d in enumerate(drivers.DRIVERS)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inclusion_drivers(spark, request, duck001, duck_odd, folder):
    tables = request.getfixturevalue(folder)
    rel = {"sf001": duck001, "odd": duck_odd}[folder].sql(drivers.DRIVER_ROWS_SQL)
    rows = drivers.driver_rows(spark, tables)
    assert_same(rows, rel.fetchall(), rel.columns)
    expected = _fit(rows.toPandas())
    found = {r[0]: tuple(r[1:]) for r in drivers.inclusion_drivers(spark, tables).collect()}
    assert found.keys() == expected.keys()
    for driver, values in expected.items():
        assert found[driver] == pytest.approx(values, rel=1e-6)


def test_undefined_fits_are_null(spark):
    schema = "y double, agent_density double, income double, rural double"
    fit = lambda rows: [tuple(r) for r in drivers.standardised_fit(spark.createDataFrame(rows, schema), "y", drivers.DRIVERS).collect()]
    assert [r[1:] for r in fit([])] == [(0, None, None, None, None)] * 3
    dependent = fit([(0.1 * i % 0.7, float(i), 2.0 * i + 1, float(i % 2)) for i in range(9)])
    assert all(r[2] is not None and r[3:] == (None, None, None) for r in dependent)
    constant = fit([(0.1 * i % 0.7, float(i), float(i * i), 1.0) for i in range(9)])
    assert constant[2][2] is None and all(r[3:] == (None, None, None) for r in constant)


def test_forecast(spark, sf001):
    rows = drivers.forecast_county_value(spark, sf001).toPandas()
    assert not rows.duplicated(["county_id", "year", "month"]).any()
    assert rows.forecast_kes_b.notna().all() and (rows.forecast_kes_b >= 0).all()
    monthly = clean.cleaned_latest(spark, sf001).groupBy("county_id", "year", "month").sum("txn_value_kes_b").toPandas()
    known = monthly[monthly.iloc[:, 3].notna()]
    for year in (2024, 2025):
        months = known[known.year < year].groupby("county_id").size()
        assert set(rows[rows.year == year].county_id) == set(months[months >= 24].index)
    last = known[known.year == 2023].rename(columns={known.columns[3]: "last"})[["county_id", "month", "last"]]
    test = rows[(rows.year == 2024) & rows.actual_kes_b.notna()].merge(last, on=["county_id", "month"])
    error = (test.forecast_kes_b - test.actual_kes_b).abs().sum() / (test["last"] - test.actual_kes_b).abs().sum()
    assert error <= 0.6


def test_forecast_of_odd_series(spark):
    """A county without value, one with a long gap before the year, and one with too few months."""
    rows = [(1, 2020 + i // 12, i % 12 + 1, 0.0) for i in range(48)]
    rows += [(2, 2000 + i // 12, i % 12 + 1, 100.0 - i) for i in range(30)]
    rows += [(3, 2023, m, 5.0) for m in range(1, 13)] + [(3, 2022, 1, None)]
    monthly = spark.createDataFrame(rows, "county_id long, year int, month int, value double")
    found = drivers.forecast_year(monthly, 2024).collect()
    assert sorted({r.county_id for r in found}) == [1, 2] and len(found) == 24
    assert all(r.forecast_kes_b == 0 for r in found)
    later = monthly.unionByName(spark.createDataFrame([(1, 2024, 1, 9.0)], monthly.schema))
    assert sorted(drivers.forecast_year(later, 2024).collect()) == sorted(found)
