"""The five facts against DuckDB statements of their rows, and their dense ids.

Fact ids are 1..n in an open order, so the rows are compared without the id
and the id column is checked on its own: distinct, with no gaps.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kipimo.plans import clean, star
from tests.compare import assert_same

FACTS = {
    "fact_mobile_transactions": (
        "txn_id",
        lambda s, d: star.fact_mobile_transactions_table(clean.cleaned_latest(s, d),
                                                         star.dim_date_table(clean.cleaned_returns(s, d))),
        star.FACT_MOBILE_TRANSACTIONS_ROWS_SQL),
    "fact_county_inclusion": (
        "inclusion_id",
        lambda s, d: star.fact_county_inclusion_table(clean.cleaned_county(s, d), clean.cleaned_agents(s, d)),
        star.FACT_COUNTY_INCLUSION_ROWS_SQL),
    "fact_demographic_exclusion": (
        "demo_id",
        lambda s, d: star.fact_demographic_exclusion_table(
            clean.cleaned_segments(s, d), star.dim_demographic_table(clean.cleaned_segments(s, d))),
        star.FACT_DEMOGRAPHIC_EXCLUSION_ROWS_SQL),
    "fact_annual_kpis": (
        "kpi_id", lambda s, d: star.fact_annual_kpis_table(clean.cleaned_kpis(s, d)),
        star.FACT_ANNUAL_KPIS_ROWS_SQL),
    "fact_finaccess_trends": (
        "finaccess_id", lambda s, d: star.fact_finaccess_trends_table(clean.cleaned_survey(s, d)),
        star.FACT_FINACCESS_TRENDS_ROWS_SQL),
}


def _check(spark, con, tables_dir, name):
    id_col, build, sql = FACTS[name]
    fact = build(spark, tables_dir)
    assert fact.columns[0] == id_col
    stats = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(id_col).alias("d"),
                     F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).first()
    assert stats["n"] == stats["d"]
    if stats["n"]:
        assert (stats["lo"], stats["hi"]) == (1, stats["n"])
    rel = con.sql(sql)
    assert_same(fact.drop(id_col), rel.fetchall(), rel.columns)


@pytest.mark.parametrize("name", sorted(FACTS))
def test_fact_rows(spark, duck001, sf001, name):
    _check(spark, duck001, sf001, name)


@pytest.mark.parametrize("name", sorted(FACTS))
def test_fact_rows_on_odd_tables(spark, duck_odd, odd, name):
    _check(spark, duck_odd, odd, name)


def test_waves_are_compared_with_the_wave_before(spark):
    # Rates made up for this test; the second wave of county 2 was entered twice with different rates.
    waves = [(1, y, a, 0.5) for y, a in ((2008, 0.267), (2012, 0.404), (2015, 0.667), (2018, 0.753))]
    waves += [(2, y, a, None) for y, a in ((2008, 0.267), (2012, 0.404), (2012, 0.5), (2015, 0.667), (2018, 0.753))]
    rates = ["formal_access_overall_pct", "informal_only_pct", "mobile_money_pct", "banked_pct", "sacco_pct", "mfi_pct", "insurance_pct"]
    survey = spark.createDataFrame(waves, "county_id long, survey_year int, formal_access_pct double, excluded_pct double").withColumns(
        {c: F.lit(0.1) for c in rates} | {"context_note": F.lit("x")})
    found = star.fact_finaccess_trends_table(survey).collect()
    change = lambda county: [r.inclusion_change_pp for r in sorted(found, key=lambda r: (r.survey_year, r.formal_access_pct)) if r.county_id == county]
    assert change(1) == [None, 0.137, 0.263, 0.086]
    assert change(2) == [None, 0.137, 0.233, None, 0.086]
    assert {r.excluded_change_pp for r in found if r.county_id == 2} == {None}
