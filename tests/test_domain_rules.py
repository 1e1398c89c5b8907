"""Domain rules on small made-up sheets: agent densities, headcounts, indices and wave changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kipimo.plans import clean, star

AGENT_SHEET = ("`County_Name` string, `County_ID` bigint, `Region` string, `Active_Agents_2024` bigint, "
               "`Population_2024` bigint, `Agents_per_10k_Pop` double, `Agents_per_1000_Adults` double, "
               "`Settlement_Type` string, `Agent_Density_Tier` string")
PATCH_SHEET = ("county_name string, county_id bigint, region string, active_agents_2024 bigint, "
               "population_2024 bigint, settlement_type string")


def test_agent_repair(spark):
    network = spark.createDataFrame([
        (" Alpha\t", 1, "Coast", 18200, 1200000, 1.0, 1.0, "Urban", "Low"),
        ("Alpha", 1, "Coast", 18200, 1200000, 9.9, 9.9, "Urban", "High"),
        ("Beta", 2, "Rift", 500, 0, None, None, "Rural", "High"),
        ("Gamma", 3, "Rift", 60, 10000, 0.0, 0.0, "Mixed", "Low"),
    ], AGENT_SHEET)
    patch = spark.createDataFrame([("Delta", 4, "Coast", 90, 10000, "Rural"),
                                   ("Gamma", 3, "Rift", 999, 10, "Mixed")], PATCH_SHEET)
    got = {r["county_name"]: r for r in clean.clean_agents(network, patch).collect()}
    assert sorted(got) == ["Alpha", "Beta", "Delta", "Gamma"]
    assert (got["Alpha"]["agents_per_10k_pop"], got["Alpha"]["agents_per_1000_adults"],
            got["Alpha"]["agent_density_tier"]) == (15.17, 27.58, "High")
    assert got["Beta"]["agents_per_10k_pop"] is None and got["Beta"]["agent_density_tier"] == "Low"
    assert got["Gamma"]["active_agents_2024"] == 60 and got["Gamma"]["agent_density_tier"] == "Medium"
    assert got["Delta"]["agents_per_10k_pop"] == 9.0 and got["Delta"]["agent_density_tier"] == "Medium"


def test_county_fact_headcount_and_gap(spark):
    county = spark.createDataFrame(
        [("Alpha", 1, "Coast", 0.62, 0.376, 0.7, 0.1, 0.55, 0.805, 315000, "No"),
         ("Beta", 2, "Rift", None, None, None, None, 0.5, None, 1000, "Yes")],
        "county_name string, county_id bigint, region string, formal_inclusion_pct double, exclusion_pct double, "
        "mobile_money_usage_pct double, informal_only_pct double, rural_inclusion_pct double, "
        "urban_inclusion_pct double, population_2024 bigint, high_inclusion_flag string")
    agents = spark.createDataFrame([("Alpha", 1, "Coast", 90, 10000, 9.0, 16.36, "Rural", "Medium")],
                                   "county_name string, county_id bigint, region string, active_agents_2024 bigint, "
                                   "population_2024 bigint, agents_per_10k_pop double, "
                                   "agents_per_1000_adults double, settlement_type string, agent_density_tier string")
    got = {r["county_name"]: r for r in star.county_inclusion_rows(county, agents).collect()}
    assert got["Alpha"]["excluded_population"] == 118440
    assert got["Alpha"]["urban_rural_gap_pct"] == 0.255 and got["Alpha"]["survey_year"] == 2024
    assert got["Alpha"]["agent_density_tier"] == "Medium"
    assert got["Beta"]["excluded_population"] is None and got["Beta"]["active_agents_2024"] is None


def test_relative_exclusion_index(spark):
    segs = spark.createDataFrame([(1, "Women", "Gender", 0.458), (1, "Men", "Gender", None)],
                                 "county_id bigint, segment string, category string, excluded_pct double")
    segs = segs.withColumns({c: F.lit(None).cast("double") for c in (
        "formal_inclusion_pct", "mobile_money_pct", "bank_account_pct", "sacco_pct", "est_population_m",
        "excluded_count_m")}).withColumns({"primary_barrier": F.lit(None).cast("string"),
                                           "data_source": F.lit("made up")})
    dim = star.dim_demographic_table(segs)
    got = {r["segment"]: r for r in star.demographic_exclusion_rows(segs, dim).collect()}
    assert got["Women"]["relative_exclusion_idx"] == 4.626
    assert got["Men"]["relative_exclusion_idx"] is None
    assert {r["segment"]: r["segment_id"] for r in dim.collect()} == {"Men": 1, "Women": 2}


def test_wave_changes_are_not_scaled_by_years(spark):
    waves = [(2006, 0.267), (2009, 0.404), (2013, 0.667), (2016, 0.753)]
    cols = ("formal_access_overall_pct", "informal_only_pct", "mobile_money_pct", "excluded_pct",
            "banked_pct", "sacco_pct", "mfi_pct", "insurance_pct")
    df = spark.createDataFrame([(7, y, a) for y, a in waves], "county_id bigint, survey_year int, formal_access_pct double")
    df = df.withColumns({c: F.lit(None).cast("double") for c in cols}).withColumn(
        "context_note", F.lit(None).cast("string"))
    got = [r["inclusion_change_pp"] for r in star.fact_finaccess_trends_table(df).orderBy("survey_year").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([0.137, 0.263, 0.086])
