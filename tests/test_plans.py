"""Physical plans: no Python evaluation in the reports, pruned scans of the returns."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from kipimo.plans import checks, reports

RETURNS_COLUMNS = 15

PRUNED = {
    "seasonality": reports.seasonality,
    "monthly_trend": reports.monthly_trend,
    "quarterly_volume": reports.quarterly_volume,
    "account_utilisation": reports.account_utilisation,
    "monthly_yoy_growth": reports.monthly_yoy_growth,
    "fill_monthly_gaps": reports.fill_monthly_gaps,
    "provider_market_share": reports.provider_market_share,
    "provider_county_reach": reports.provider_county_reach,
}

NO_PYTHON = {
    **PRUNED,
    "value_growth": reports.value_growth,
    "most_excluded_areas": reports.most_excluded_areas,
    "excluded_areas_with_density": reports.excluded_areas_with_density,
    "indicator_correlations": reports.indicator_correlations,
    "county_year_rollup": reports.county_year_rollup,
    "duplicate_returns_report": reports.duplicate_returns_report,
    "check_primary_keys": checks.check_primary_keys,
    "null_counts": checks.null_counts,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(NO_PYTHON))
def test_plan_stays_in_the_jvm(spark, sf0001, name):
    plan = _plan(NO_PYTHON[name](spark, sf0001))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("name", sorted(PRUNED))
def test_returns_scan_reads_only_needed_columns(spark, sf0001, name):
    plan = _plan(PRUNED[name](spark, sf0001))
    schemas = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "Submitted_At" in s]
    assert schemas
    for schema in schemas:
        assert len(schema.split(",")) < RETURNS_COLUMNS, schema
