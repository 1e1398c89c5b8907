"""Cleaning: raw sheets to typed, trimmed, repaired tables.

Each ``clean_*`` transform maps raw rows to cleaned rows lazily; the job of
the same name reads the raw table, cleans it and writes the result to the
warehouse, replacing earlier output. Other jobs call the transforms directly,
so they always work from the raw tables they were given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kipimo.functions import per_capita, per_subpopulation, round_half_even, strip_text, tier
from kipimo.operators.cleaning import (
    first_per_key,
    nan_to_null_columns,
    normalize_headers,
    rename_columns,
    strip_columns,
)
from kipimo.operators.relational import latest_per_key, merge_latest
from kipimo.operators.series import interpolate_linear
from kipimo.plans.sql_text import nan_sql, round_sql, strip_sql, with_ctes
from kipimo.sources.tables import read_raw, write_table

RETURN_KEY = ("provider", "county_id", "year", "month")
RETURN_ORDER = ("submitted_at", "return_id")
RETURN_MEASURES = ("active_agents", "registered_accounts_m", "active_accounts_m", "txn_volume_m",
                   "txn_value_kes_b", "avg_txn_size_kes", "agent_cico_volume_m",
                   "agent_cico_value_kes_b")

COUNTY_RATES = ("formal_inclusion_pct", "exclusion_pct", "mobile_money_usage_pct",
                "informal_only_pct", "rural_inclusion_pct", "urban_inclusion_pct")
SEGMENT_RATES = ("formal_inclusion_pct", "excluded_pct", "mobile_money_pct", "bank_account_pct",
                 "sacco_pct")
SURVEY_RATES = ("formal_access_pct", "formal_access_overall_pct", "informal_only_pct",
                "mobile_money_pct", "excluded_pct", "banked_pct", "sacco_pct", "mfi_pct",
                "insurance_pct")
KPI_GROWTH = ("yoy_value_growth_pct", "yoy_volume_growth_pct")

AGENT_COLUMNS = ("county_name", "county_id", "region", "active_agents_2024", "population_2024",
                 "agents_per_10k_pop", "agents_per_1000_adults", "settlement_type",
                 "agent_density_tier")

# Density rule: agents per 1,000 people (stored under its historical name
# agents_per_10k_pop), agents per 1,000 adults with adults 55% of people,
# and the tier cutoffs on the rounded density.
ADULT_SHARE = 0.55
DENSITY_PER = 1000
DENSITY_TIERS = ((10.0, "High"), (6.0, "Medium"))


# ---------------------------------------------------------------- transforms

def clean_returns(raw: DataFrame) -> DataFrame:
    """Lower-case headers, trim month names, NaN to NULL; every row kept."""
    df = normalize_headers(raw)
    df = nan_to_null_columns(df)
    df = strip_columns(df, ["month_name"])
    return df.withColumn("submitted_at", F.col("submitted_at").cast("timestamp"))


def latest_returns(cleaned: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The keyed returns table: per (provider, county, year, month) the latest submission.

    Latest means the greatest submitted_at, then the greatest return_id; exact
    copies count once. Merging is an aggregate, so it is order-independent and
    idempotent, and a key holding many resubmissions is combined map-side.
    """
    if existing is None:
        return latest_per_key(cleaned, RETURN_KEY, RETURN_ORDER)
    return merge_latest(existing, cleaned, RETURN_KEY, RETURN_ORDER)


def clean_county(raw: DataFrame) -> DataFrame:
    """Lower-case headers, swap the mislabelled id and name, cast, trim, NaN to NULL."""
    df = normalize_headers(raw)
    df = rename_columns(df, {"county_id": "county_name", "county_name": "county_id"})
    df = df.withColumns({"county_name": strip_text(F.col("county_name").cast("string")),
                         "county_id": F.col("county_id").cast("long"),
                         "region": strip_text("region")})
    df = nan_to_null_columns(df)
    return df.select("county_name", "county_id", "region", *COUNTY_RATES, "population_2024",
                     "high_inclusion_flag")


def clean_survey(raw: DataFrame) -> DataFrame:
    """Lower-case headers (every percent column), trim notes, NaN to NULL."""
    df = nan_to_null_columns(normalize_headers(raw))
    return strip_columns(df, ["context_note"])


def clean_segments(raw: DataFrame) -> DataFrame:
    """Lower-case headers, trim text, NaN to NULL; counts are never recomputed."""
    df = nan_to_null_columns(normalize_headers(raw))
    return strip_columns(df, ["segment", "category", "primary_barrier", "data_source"])


def clean_agents(network: DataFrame, patch: DataFrame) -> DataFrame:
    """Add patch counties, drop repeated keys, recompute both densities and the tier.

    Rows of both inputs are pooled and one row kept per (county_name,
    county_id); the agent-network row wins over a patch row of the same key.
    """
    text = ["county_name", "region", "settlement_type"]
    base_cols = ["county_name", "county_id", "region", "active_agents_2024", "population_2024",
                 "settlement_type"]
    net = strip_columns(normalize_headers(network), text).select(*base_cols)
    fix = strip_columns(normalize_headers(patch), text).select(*base_cols)
    pooled = (net.withColumn("_src", F.lit(0))
                 .unionByName(fix.withColumn("_src", F.lit(1))))
    kept = first_per_key(pooled, ["county_name", "county_id"], ["_src"]).drop("_src")
    density = per_capita("active_agents_2024", "population_2024", per=DENSITY_PER, places=2)
    adults = per_subpopulation("active_agents_2024", "population_2024", share=ADULT_SHARE,
                               per=DENSITY_PER, places=2)
    out = kept.withColumns({"agents_per_10k_pop": density, "agents_per_1000_adults": adults})
    out = out.withColumn("agent_density_tier", tier("agents_per_10k_pop", DENSITY_TIERS, "Low"))
    return out.select(*AGENT_COLUMNS)


def clean_kpis(raw: DataFrame) -> DataFrame:
    """Lower-case headers, NaN to NULL, zero-fill growth, interpolate inclusion per county."""
    df = nan_to_null_columns(normalize_headers(raw))
    df = df.fillna({c: 0.0 for c in KPI_GROWTH})
    df = interpolate_linear(df, "formal_inclusion_pct", "year", by=["county_id"],
                            out="formal_inclusion_pct_interp")
    return df.withColumn("formal_inclusion_pct_interp",
                         round_half_even("formal_inclusion_pct_interp", 4))


# ---------------------------------------------------------------- loaders

def cleaned_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_returns(read_raw(spark, tables_dir, "mobile_returns"))


def cleaned_latest(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest return per key; with ``columns``, only the key, the order and those columns.

    Naming the columns a job needs lets the scan read only them and keeps the
    packed rows that the aggregate sorts and shuffles narrow. Rows equal in
    return id are copies, so the key and the order alone decide which row is
    latest and the result is the same.
    """
    returns = cleaned_returns(spark, tables_dir)
    if columns is not None:
        fixed = [*RETURN_KEY, *RETURN_ORDER]
        returns = returns.select(*fixed, *[c for c in columns if c not in fixed])
    return latest_returns(returns)


def cleaned_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_county(read_raw(spark, tables_dir, "county_indicators"))


def cleaned_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_survey(read_raw(spark, tables_dir, "survey_waves"))


def cleaned_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_segments(read_raw(spark, tables_dir, "segment_exclusion"))


def cleaned_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_agents(read_raw(spark, tables_dir, "agent_network"),
                        read_raw(spark, tables_dir, "agent_patch"))


def cleaned_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_kpis(read_raw(spark, tables_dir, "annual_kpis"))


# Warehouse names of the cleaned tables, by short table name.
CLEAN_TABLES = {
    "monthly": ("clean_monthly_returns", cleaned_returns),
    "county": ("clean_county_indicators", cleaned_county),
    "agents": ("clean_agent_network", cleaned_agents),
    "demographics": ("clean_segment_exclusion", cleaned_segments),
    "survey": ("clean_survey_waves", cleaned_survey),
    "kpis": ("clean_annual_kpis", cleaned_kpis),
}


# ---------------------------------------------------------------- jobs

def write_cleaned(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Clean and store all six tables; the stored tables by short name."""
    return {short: write_table(build(spark, tables_dir), spark, name) for short, (name, build) in CLEAN_TABLES.items()}


def clean_monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw monthly returns and store them (replacing earlier output)."""
    return write_table(cleaned_returns(spark, tables_dir), spark, "clean_monthly_returns")


def clean_county_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the county sheet and store it."""
    return write_table(cleaned_county(spark, tables_dir), spark, "clean_county_indicators")


def clean_survey_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the survey-wave sheet and store it."""
    return write_table(cleaned_survey(spark, tables_dir), spark, "clean_survey_waves")


def clean_segment_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the segment sheet and store it."""
    return write_table(cleaned_segments(spark, tables_dir), spark, "clean_segment_exclusion")


def clean_agent_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the agent sheet with the patch rows and store it."""
    return write_table(cleaned_agents(spark, tables_dir), spark, "clean_agent_network")


def clean_annual_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the annual KPIs (zero-filled growth, interpolated inclusion) and store them."""
    return write_table(cleaned_kpis(spark, tables_dir), spark, "clean_annual_kpis")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the cleaned tables over the raw tables, as named CTEs.

CLEAN_RETURNS_CTE = f"""clean_returns AS (
  SELECT Return_ID AS return_id, Provider AS provider, County_ID AS county_id, Year AS year,
         Month AS month, {strip_sql('Month_Name')} AS month_name, Active_Agents AS active_agents,
         {nan_sql('Registered_Accounts_M')} AS registered_accounts_m,
         {nan_sql('Active_Accounts_M')} AS active_accounts_m, {nan_sql('Txn_Volume_M')} AS txn_volume_m,
         {nan_sql('Txn_Value_KES_B')} AS txn_value_kes_b, Avg_Txn_Size_KES AS avg_txn_size_kes,
         {nan_sql('Agent_CICO_Volume_M')} AS agent_cico_volume_m,
         {nan_sql('Agent_CICO_Value_KES_B')} AS agent_cico_value_kes_b, Submitted_At AS submitted_at
  FROM mobile_returns)"""

LATEST_RETURNS_CTE = """latest_returns AS (
  SELECT * FROM (SELECT DISTINCT * FROM clean_returns)
  QUALIFY row_number() OVER (PARTITION BY provider, county_id, year, month
                             ORDER BY submitted_at DESC, return_id DESC) = 1)"""

CLEAN_COUNTY_CTE = f"""clean_county AS (
  SELECT {strip_sql('CAST(County_ID AS VARCHAR)')} AS county_name, CAST(County_Name AS BIGINT) AS county_id,
         {strip_sql('Region')} AS region, {nan_sql('Formal_Inclusion_pct')} AS formal_inclusion_pct,
         {nan_sql('Exclusion_pct')} AS exclusion_pct, {nan_sql('Mobile_Money_Usage_pct')} AS mobile_money_usage_pct,
         {nan_sql('Informal_Only_pct')} AS informal_only_pct, {nan_sql('Rural_Inclusion_pct')} AS rural_inclusion_pct,
         {nan_sql('Urban_Inclusion_pct')} AS urban_inclusion_pct, Population_2024 AS population_2024,
         High_Inclusion_Flag AS high_inclusion_flag
  FROM county_indicators)"""

CLEAN_SURVEY_CTE = f"""clean_survey AS (
  SELECT County_ID AS county_id, Survey_Year AS survey_year, {nan_sql('Formal_Access_pct')} AS formal_access_pct,
         {nan_sql('Formal_Access_Overall_pct')} AS formal_access_overall_pct,
         {nan_sql('Informal_Only_pct')} AS informal_only_pct, {nan_sql('Mobile_Money_pct')} AS mobile_money_pct,
         {nan_sql('Excluded_pct')} AS excluded_pct, {strip_sql('Context_Note')} AS context_note,
         {nan_sql('Banked_pct')} AS banked_pct, {nan_sql('Sacco_pct')} AS sacco_pct, {nan_sql('MFI_pct')} AS mfi_pct,
         {nan_sql('Insurance_pct')} AS insurance_pct
  FROM survey_waves)"""

CLEAN_SEGMENTS_CTE = f"""clean_segments AS (
  SELECT County_ID AS county_id, {strip_sql('Segment')} AS segment, {strip_sql('Category')} AS category,
         {nan_sql('Formal_Inclusion_pct')} AS formal_inclusion_pct, {nan_sql('Excluded_pct')} AS excluded_pct,
         {nan_sql('Mobile_Money_pct')} AS mobile_money_pct, {nan_sql('Bank_Account_pct')} AS bank_account_pct,
         {nan_sql('Sacco_pct')} AS sacco_pct, {nan_sql('Est_Population_M')} AS est_population_m,
         {nan_sql('Excluded_Count_M')} AS excluded_count_m, {strip_sql('Primary_Barrier')} AS primary_barrier,
         {strip_sql('Data_Source')} AS data_source
  FROM segment_exclusion)"""

_DENSITY = "CAST(active_agents_2024 AS DOUBLE) / nullif(CAST(population_2024 AS DOUBLE), 0) * 1000"
_ADULTS = "CAST(active_agents_2024 AS DOUBLE) / nullif(CAST(population_2024 AS DOUBLE) * 0.55, 0) * 1000"

CLEAN_AGENTS_CTE = f"""agent_pool AS (
  SELECT {strip_sql('County_Name')} AS county_name, County_ID AS county_id, {strip_sql('Region')} AS region,
         Active_Agents_2024 AS active_agents_2024, Population_2024 AS population_2024,
         {strip_sql('Settlement_Type')} AS settlement_type, 0 AS src FROM agent_network
  UNION ALL
  SELECT {strip_sql('county_name')}, county_id, {strip_sql('region')}, active_agents_2024, population_2024,
         {strip_sql('settlement_type')}, 1 FROM agent_patch),
agent_kept AS (
  SELECT * FROM agent_pool
  QUALIFY row_number() OVER (PARTITION BY county_name, county_id
                             ORDER BY src, region NULLS FIRST, active_agents_2024 NULLS FIRST,
                                      population_2024 NULLS FIRST, settlement_type NULLS FIRST) = 1),
clean_agents AS (
  SELECT county_name, county_id, region, active_agents_2024, population_2024,
         {round_sql(_DENSITY, 2)} AS agents_per_10k_pop, {round_sql(_ADULTS, 2)} AS agents_per_1000_adults,
         settlement_type,
         CASE WHEN {round_sql(_DENSITY, 2)} >= 10 THEN 'High'
              WHEN {round_sql(_DENSITY, 2)} >= 6 THEN 'Medium' ELSE 'Low' END AS agent_density_tier
  FROM agent_kept)"""

_INTERP = """CASE WHEN k.formal_inclusion_pct IS NOT NULL THEN k.formal_inclusion_pct
                 WHEN p.year = k.year THEN p.y
                 WHEN n.year = k.year THEN n.y
                 WHEN p.y IS NOT NULL AND n.y IS NOT NULL
                   THEN p.y + (n.y - p.y) * CAST(k.year - p.year AS DOUBLE) / CAST(n.year - p.year AS DOUBLE)
                 ELSE coalesce(p.y, n.y) END"""

CLEAN_KPIS_CTE = f"""kpi_rows AS (
  SELECT County_ID AS county_id, Year AS year, Total_Txn_Value_KES_B AS total_txn_value_kes_b,
         coalesce({nan_sql('YoY_Value_Growth_pct')}, 0.0) AS yoy_value_growth_pct,
         Total_Txn_Volume_M AS total_txn_volume_m,
         coalesce({nan_sql('YoY_Volume_Growth_pct')}, 0.0) AS yoy_volume_growth_pct,
         Active_Agents AS active_agents, {nan_sql('Registered_Accounts_M')} AS registered_accounts_m,
         Active_Accounts_M AS active_accounts_m, {nan_sql('Formal_Inclusion_pct')} AS formal_inclusion_pct,
         {nan_sql('GDP_KES_T')} AS gdp_kes_t, {nan_sql('Mobile_Money_GDP_pct')} AS mobile_money_gdp_pct
  FROM annual_kpis),
kpi_known AS (
  SELECT county_id, year, max(formal_inclusion_pct) AS y FROM kpi_rows
  WHERE formal_inclusion_pct IS NOT NULL GROUP BY county_id, year),
clean_kpis AS (
  SELECT k.*, {round_sql(_INTERP, 4)} AS formal_inclusion_pct_interp
  FROM kpi_rows k
  ASOF LEFT JOIN kpi_known p ON k.county_id = p.county_id AND k.year >= p.year
  ASOF LEFT JOIN kpi_known n ON k.county_id = n.county_id AND k.year <= n.year)"""

CLEAN_MONTHLY_RETURNS_SQL = with_ctes(CLEAN_RETURNS_CTE) + "SELECT * FROM clean_returns"
LATEST_MONTHLY_RETURNS_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + "SELECT * FROM latest_returns"
CLEAN_COUNTY_INDICATORS_SQL = with_ctes(CLEAN_COUNTY_CTE) + "SELECT * FROM clean_county"
CLEAN_SURVEY_WAVES_SQL = with_ctes(CLEAN_SURVEY_CTE) + "SELECT * FROM clean_survey"
CLEAN_SEGMENT_EXCLUSION_SQL = with_ctes(CLEAN_SEGMENTS_CTE) + "SELECT * FROM clean_segments"
CLEAN_AGENT_NETWORK_SQL = with_ctes(CLEAN_AGENTS_CTE) + "SELECT * FROM clean_agents"
CLEAN_ANNUAL_KPIS_SQL = with_ctes(CLEAN_KPIS_CTE) + "SELECT * FROM clean_kpis"
