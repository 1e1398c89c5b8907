"""The star schema: four dimensions and five facts built from the cleaned tables.

Each ``*_table`` function builds one table lazily from cleaned inputs; the
``build_*`` job reads the raw tables, builds and stores the table. Surrogate
ids are dense 1..n (see ``dense_ids``); dimension ids follow a sort of the
natural key, so a fact built separately finds the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kipimo.functions import (
    date_key,
    headcount,
    month_name_of,
    period_label,
    quarter_of,
    rate_gap,
    relative_index,
    round_half_even,
)
from kipimo.operators.cleaning import conform_to_schema, first_per_key
from kipimo.operators.series import dense_ids, surrogate_key
from kipimo.plans import clean
from kipimo.plans.clean import (
    CLEAN_AGENTS_CTE,
    CLEAN_COUNTY_CTE,
    CLEAN_KPIS_CTE,
    CLEAN_RETURNS_CTE,
    CLEAN_SEGMENTS_CTE,
    CLEAN_SURVEY_CTE,
    LATEST_RETURNS_CTE,
)
from kipimo.plans.sql_text import round_sql, with_ctes
from kipimo.sources.tables import write_table
from kipimo.sources.warehouse import SPECS

SURVEY_YEAR = 2024
NATIONAL_EXCLUSION_RATE = 0.099


def _most_frequent(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per key, the most frequent non-NULL value of col; ties go to the smallest value."""
    counted = (df.where(F.col(col).isNotNull()).groupBy(key, col)
                 .agg(F.count(F.lit(1)).alias("_n")))
    best = first_per_key(counted, [key], [F.negative(F.col("_n")), F.col(col)])
    return best.select(key, col)


# ---------------------------------------------------------------- tables

def dim_region_table(county: DataFrame) -> DataFrame:
    """Distinct non-NULL regions numbered 1..n in code-point order."""
    regions = county.select(F.col("region").alias("region_name")).where(
        F.col("region_name").isNotNull()).distinct()
    return surrogate_key(regions, "region_id", order_by=["region_name"]).select("region_id", "region_name")


def dim_county_table(county: DataFrame) -> DataFrame:
    """One row per county id with its name, region, population and inclusion flag."""
    cols = ["county_id", "county_name", "region", "population_2024", "high_inclusion_flag"]
    return first_per_key(county.select(*cols), ["county_id"], cols[1:]).select(*cols)


def dim_date_table(returns: DataFrame) -> DataFrame:
    """One row per (year, month) present, with YYYYMM key, month name, quarter and label."""
    months = returns.select("year", "month").where(
        F.col("year").isNotNull() & F.col("month").isNotNull()).distinct()
    return months.select(date_key("year", "month").alias("date_id"), F.col("year").cast("int"),
                         F.col("month").cast("int"), month_name_of("month").alias("month_name"),
                         quarter_of("month").alias("quarter"),
                         period_label("year", "month").alias("period"))


def segment_attributes(segments: DataFrame) -> DataFrame:
    """Each segment with its most frequent category and barrier."""
    names = segments.select("segment").where(F.col("segment").isNotNull()).distinct()
    category = _most_frequent(segments, "segment", "category")
    barrier = _most_frequent(segments, "segment", "primary_barrier")
    return names.join(category, "segment", "left").join(barrier, "segment", "left")


def dim_demographic_table(segments: DataFrame) -> DataFrame:
    """The attributes of each segment, numbered by segment."""
    return surrogate_key(segment_attributes(segments), "segment_id", order_by=["segment"]).select(
        "segment_id", "segment", "category", "primary_barrier")


def mobile_transaction_rows(latest: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Latest returns with their date key and 'YYYY-MM' period (the fact without its id).

    dim_date holds one row per calendar month present, a bound fixed by the
    reporting calendar rather than by data volume, so it is broadcast.
    """
    keyed = latest.join(F.broadcast(dim_date.select("year", "month", "date_id")),
                        ["year", "month"], "left")
    keyed = keyed.withColumn("period", period_label("year", "month"))
    cols = [f.name for f in SPECS["fact_mobile_transactions"].schema.fields if f.name != "txn_id"]
    return keyed.select(*cols)


def fact_mobile_transactions_table(latest: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per latest return, numbered 1..n."""
    return dense_ids(mobile_transaction_rows(latest, dim_date), "txn_id")


def county_inclusion_rows(county: DataFrame, agents: DataFrame,
                          survey_year: int = SURVEY_YEAR) -> DataFrame:
    """County rates with agent figures, survey year, excluded population and rate gap.

    Distinct county rows are left-joined to the repaired agent rows by name: a
    county without agent data keeps NULL agent columns; several agent rows of
    one name each give a row. This is the fact without its id.
    """
    agent_cols = agents.select("county_name", "active_agents_2024", "agents_per_10k_pop",
                               "agent_density_tier", "settlement_type")
    joined = county.distinct().join(agent_cols, "county_name", "left")
    out = joined.withColumns({
        "survey_year": F.lit(survey_year).cast("int"),
        "urban_rural_gap_pct": rate_gap("urban_inclusion_pct", "rural_inclusion_pct", 4),
        "excluded_population": headcount("population_2024", "exclusion_pct"),
    })
    cols = [f.name for f in SPECS["fact_county_inclusion"].schema.fields if f.name != "inclusion_id"]
    return out.select(*cols)


def fact_county_inclusion_table(county: DataFrame, agents: DataFrame,
                                survey_year: int = SURVEY_YEAR) -> DataFrame:
    """The county inclusion fact, numbered 1..n."""
    return dense_ids(county_inclusion_rows(county, agents, survey_year), "inclusion_id")


def demographic_exclusion_rows(segments: DataFrame, dim: DataFrame,
                               baseline: float = NATIONAL_EXCLUSION_RATE,
                               survey_year: int = SURVEY_YEAR) -> DataFrame:
    """Segment rows with the segment key, survey year and relative exclusion index (no id)."""
    keyed = segments.join(dim.select("segment", "segment_id"), "segment", "left")
    out = keyed.withColumns({
        "survey_year": F.lit(survey_year).cast("int"),
        "relative_exclusion_idx": relative_index("excluded_pct", baseline, 3),
    })
    cols = [f.name for f in SPECS["fact_demographic_exclusion"].schema.fields if f.name != "demo_id"]
    return out.select(*cols)


def fact_demographic_exclusion_table(segments: DataFrame, dim: DataFrame,
                                     baseline: float = NATIONAL_EXCLUSION_RATE,
                                     survey_year: int = SURVEY_YEAR) -> DataFrame:
    """The segment exclusion fact, numbered 1..n."""
    return dense_ids(demographic_exclusion_rows(segments, dim, baseline, survey_year), "demo_id")


def annual_kpi_rows(kpis: DataFrame) -> DataFrame:
    """The annual KPI fact without its id."""
    spec = SPECS["fact_annual_kpis"].schema
    return conform_to_schema(kpis, type(spec)([f for f in spec.fields if f.name != "kpi_id"]))


def fact_annual_kpis_table(kpis: DataFrame) -> DataFrame:
    """Cleaned KPIs conformed by name to the stored table (the interpolated column is dropped)."""
    return dense_ids(annual_kpi_rows(kpis), "kpi_id")


def finaccess_trend_rows(survey: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Distinct survey rows with the change in access and exclusion since the county's wave before.

    Rows of one wave are never compared with each other: if they differ in a
    rate, the next wave has no change in it. ``earlier`` may hold rows of waves
    that are stored already. Differences are not scaled by the years between
    waves. This is the fact without its id.
    """
    rows, rates = survey.distinct(), ("formal_access_pct", "excluded_pct")
    known = rows.select("county_id", "survey_year", *rates)
    if earlier is not None:
        known = known.unionByName(earlier.select(*known.columns))
    # A wave's rate, or null unless all its rows have the same one.
    agreed = [F.when((F.count(r) == F.count("*")) & (F.min(r) == F.max(r)), F.min(r)).alias(r) for r in rates]
    before = Window.partitionBy("county_id").orderBy("survey_year")
    waves = known.groupBy("county_id", "survey_year").agg(*agreed).select(
        F.col("county_id").alias("_county"), F.col("survey_year").alias("_year"), *[F.lag(r).over(before).alias(f"_{r}") for r in rates])
    change = lambda r: round_half_even(F.col(r) - F.col(f"_{r}"), 4)
    out = rows.join(waves, F.col("county_id").eqNullSafe(F.col("_county")) & F.col("survey_year").eqNullSafe(F.col("_year"))).withColumns(
        {"inclusion_change_pp": change("formal_access_pct"), "excluded_change_pp": change("excluded_pct")})
    return out.select(*[f.name for f in SPECS["fact_finaccess_trends"].schema.fields if f.name != "finaccess_id"])


def fact_finaccess_trends_table(survey: DataFrame) -> DataFrame:
    """The survey trend fact, numbered 1..n."""
    return dense_ids(finaccess_trend_rows(survey), "finaccess_id")


def build_all(spark: SparkSession, tables_dir: str, cleaned: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All nine tables, from the raw tables or from cleaned ones (by the short names of ``CLEAN_TABLES``)."""
    given = cleaned or {short: build(spark, tables_dir) for short, (_, build) in clean.CLEAN_TABLES.items()}
    dim_date = dim_date_table(given["monthly"])
    dim_demo = dim_demographic_table(given["demographics"])
    return {
        "dim_region": dim_region_table(given["county"]),
        "dim_county": dim_county_table(given["county"]),
        "dim_date": dim_date,
        "dim_demographic": dim_demo,
        "fact_mobile_transactions": fact_mobile_transactions_table(clean.latest_returns(given["monthly"]), dim_date),
        "fact_county_inclusion": fact_county_inclusion_table(given["county"], given["agents"]),
        "fact_demographic_exclusion": fact_demographic_exclusion_table(given["demographics"], dim_demo),
        "fact_annual_kpis": fact_annual_kpis_table(given["kpis"]),
        "fact_finaccess_trends": fact_finaccess_trends_table(given["survey"]),
    }


def _store(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    return write_table(df, spark, f"build/{name}")


# ---------------------------------------------------------------- jobs

def build_dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the region dimension."""
    return _store(dim_region_table(clean.cleaned_county(spark, tables_dir)), spark, "dim_region")


def build_dim_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the county dimension."""
    return _store(dim_county_table(clean.cleaned_county(spark, tables_dir)), spark, "dim_county")


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the month dimension from the months present in the returns."""
    return _store(dim_date_table(clean.cleaned_returns(spark, tables_dir)), spark, "dim_date")


def build_dim_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the segment dimension."""
    return _store(dim_demographic_table(clean.cleaned_segments(spark, tables_dir)), spark,
                  "dim_demographic")


def build_fact_mobile_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the monthly transaction fact from the latest returns."""
    returns = clean.cleaned_returns(spark, tables_dir)
    fact = fact_mobile_transactions_table(clean.latest_returns(returns), dim_date_table(returns))
    return _store(fact, spark, "fact_mobile_transactions")


def build_fact_county_inclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the county inclusion fact."""
    fact = fact_county_inclusion_table(clean.cleaned_county(spark, tables_dir),
                                       clean.cleaned_agents(spark, tables_dir))
    return _store(fact, spark, "fact_county_inclusion")


def build_fact_demographic_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the segment exclusion fact."""
    segments = clean.cleaned_segments(spark, tables_dir)
    fact = fact_demographic_exclusion_table(segments, dim_demographic_table(segments))
    return _store(fact, spark, "fact_demographic_exclusion")


def build_fact_annual_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the annual KPI fact."""
    return _store(fact_annual_kpis_table(clean.cleaned_kpis(spark, tables_dir)), spark,
                  "fact_annual_kpis")


def build_fact_finaccess_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the survey trend fact."""
    return _store(fact_finaccess_trends_table(clean.cleaned_survey(spark, tables_dir)), spark,
                  "fact_finaccess_trends")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the dimensions whose ids are fixed by a sort.

DIM_REGION_CTE = """dim_region AS (
  SELECT row_number() OVER (ORDER BY region) AS region_id, region AS region_name
  FROM (SELECT DISTINCT region FROM clean_county WHERE region IS NOT NULL))"""
DIM_COUNTY_CTE = """dim_county AS (
  SELECT county_id, county_name, region, population_2024, high_inclusion_flag FROM clean_county
  QUALIFY row_number() OVER (PARTITION BY county_id ORDER BY county_name NULLS FIRST, region NULLS FIRST,
                             population_2024 NULLS FIRST, high_inclusion_flag NULLS FIRST) = 1)"""
DIM_DATE_CTE = """dim_date AS (
  SELECT CAST(year * 100 + month AS INTEGER) AS date_id, year, month,
         strftime(make_date(year, month, 1), '%B') AS month_name,
         CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter, printf('%d-%02d', year, month) AS period
  FROM (SELECT DISTINCT year, month FROM clean_returns WHERE year IS NOT NULL AND month IS NOT NULL))"""

SEGMENT_DIM_CTE = """seg_names AS (SELECT DISTINCT segment FROM clean_segments WHERE segment IS NOT NULL),
seg_cat AS (SELECT segment, category FROM (
              SELECT segment, category, count(*) AS n FROM clean_segments
              WHERE segment IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
            QUALIFY row_number() OVER (PARTITION BY segment ORDER BY n DESC, category) = 1),
seg_bar AS (SELECT segment, primary_barrier FROM (
              SELECT segment, primary_barrier, count(*) AS n FROM clean_segments
              WHERE segment IS NOT NULL AND primary_barrier IS NOT NULL GROUP BY ALL)
            QUALIFY row_number() OVER (PARTITION BY segment ORDER BY n DESC, primary_barrier) = 1),
seg_dim AS (SELECT s.segment, c.category, b.primary_barrier
            FROM seg_names s LEFT JOIN seg_cat c USING (segment) LEFT JOIN seg_bar b USING (segment))"""
DIM_DEMOGRAPHIC_CTE = """dim_demographic AS (
  SELECT row_number() OVER (ORDER BY segment) AS segment_id, segment, category, primary_barrier FROM seg_dim)"""

BUILD_DIM_REGION_SQL = with_ctes(CLEAN_COUNTY_CTE, DIM_REGION_CTE) + "SELECT * FROM dim_region"
BUILD_DIM_COUNTY_SQL = with_ctes(CLEAN_COUNTY_CTE, DIM_COUNTY_CTE) + "SELECT * FROM dim_county"
BUILD_DIM_DATE_SQL = with_ctes(CLEAN_RETURNS_CTE, DIM_DATE_CTE) + "SELECT * FROM dim_date"
BUILD_DIM_DEMOGRAPHIC_SQL = (with_ctes(CLEAN_SEGMENTS_CTE, SEGMENT_DIM_CTE, DIM_DEMOGRAPHIC_CTE)
                             + "SELECT * FROM dim_demographic")

# The facts' ids are dense 1..n in an open order, so these statements give each
# fact's rows without its id column; tests compare everything else and check
# the ids separately.
FACT_MOBILE_TRANSACTIONS_ROWS_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE, DIM_DATE_CTE) + """
SELECT d.date_id, r.provider, r.county_id, r.year, r.month, r.month_name, printf('%d-%02d', r.year, r.month) AS period,
       r.active_agents, r.registered_accounts_m, r.active_accounts_m, r.txn_volume_m, r.txn_value_kes_b,
       r.avg_txn_size_kes, r.agent_cico_volume_m, r.agent_cico_value_kes_b
FROM latest_returns r LEFT JOIN dim_date d USING (year, month)"""

FACT_COUNTY_INCLUSION_ROWS_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE) + f"""
SELECT c.county_id, c.county_name, c.region, 2024 AS survey_year, c.formal_inclusion_pct, c.exclusion_pct,
       c.mobile_money_usage_pct, c.informal_only_pct, c.rural_inclusion_pct, c.urban_inclusion_pct,
       {round_sql('c.urban_inclusion_pct - c.rural_inclusion_pct', 4)} AS urban_rural_gap_pct, c.population_2024,
       CAST({round_sql('CAST(c.population_2024 AS DOUBLE) * c.exclusion_pct', 0)} AS BIGINT) AS excluded_population,
       c.high_inclusion_flag, a.active_agents_2024, a.agents_per_10k_pop, a.agent_density_tier, a.settlement_type
FROM (SELECT DISTINCT * FROM clean_county) c LEFT JOIN clean_agents a ON c.county_name = a.county_name"""

FACT_DEMOGRAPHIC_EXCLUSION_ROWS_SQL = with_ctes(CLEAN_SEGMENTS_CTE, SEGMENT_DIM_CTE, DIM_DEMOGRAPHIC_CTE) + f"""
SELECT d.segment_id, s.county_id, s.segment, s.category, 2024 AS survey_year, s.formal_inclusion_pct,
       s.excluded_pct, s.mobile_money_pct, s.bank_account_pct, s.sacco_pct, s.est_population_m,
       s.excluded_count_m, {round_sql('s.excluded_pct / 0.099', 3)} AS relative_exclusion_idx,
       s.primary_barrier, s.data_source
FROM clean_segments s LEFT JOIN dim_demographic d USING (segment)"""

FACT_ANNUAL_KPIS_ROWS_SQL = with_ctes(CLEAN_KPIS_CTE) + """
SELECT county_id, year, total_txn_value_kes_b, yoy_value_growth_pct, total_txn_volume_m, yoy_volume_growth_pct,
       active_agents, registered_accounts_m, active_accounts_m, formal_inclusion_pct, gdp_kes_t,
       mobile_money_gdp_pct
FROM clean_kpis"""

FACT_FINACCESS_TRENDS_ROWS_SQL = with_ctes(CLEAN_SURVEY_CTE) + f"""
, rows AS (SELECT DISTINCT * FROM clean_survey),
waves AS (
  SELECT county_id, survey_year,
         CASE WHEN count(formal_access_pct) = count(*) AND count(DISTINCT formal_access_pct) = 1
              THEN min(formal_access_pct) END AS access,
         CASE WHEN count(excluded_pct) = count(*) AND count(DISTINCT excluded_pct) = 1 THEN min(excluded_pct) END AS excluded
  FROM rows GROUP BY county_id, survey_year),
before AS (
  SELECT county_id, survey_year, lag(access) OVER w AS access, lag(excluded) OVER w AS excluded
  FROM waves WINDOW w AS (PARTITION BY county_id ORDER BY survey_year))
SELECT county_id, survey_year, formal_access_pct, formal_access_overall_pct, informal_only_pct, mobile_money_pct,
       excluded_pct, banked_pct, sacco_pct, mfi_pct, insurance_pct, context_note,
       {round_sql('formal_access_pct - b.access', 4)} AS inclusion_change_pp,
       {round_sql('excluded_pct - b.excluded', 4)} AS excluded_change_pp
FROM rows JOIN before b USING (county_id, survey_year)"""


def build_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build one of the nine star tables from the raw tables, and only that one."""
    segments = lambda: clean.cleaned_segments(spark, tables_dir)
    returns = lambda: clean.cleaned_returns(spark, tables_dir)
    county = lambda: clean.cleaned_county(spark, tables_dir)
    builders = {
        "dim_region": lambda: dim_region_table(county()),
        "dim_county": lambda: dim_county_table(county()),
        "dim_date": lambda: dim_date_table(returns()),
        "dim_demographic": lambda: dim_demographic_table(segments()),
        "fact_mobile_transactions": lambda: fact_mobile_transactions_table(
            clean.latest_returns(returns()), dim_date_table(returns())),
        "fact_county_inclusion": lambda: fact_county_inclusion_table(
            county(), clean.cleaned_agents(spark, tables_dir)),
        "fact_demographic_exclusion": lambda: fact_demographic_exclusion_table(
            segments(), dim_demographic_table(segments())),
        "fact_annual_kpis": lambda: fact_annual_kpis_table(clean.cleaned_kpis(spark, tables_dir)),
        "fact_finaccess_trends": lambda: fact_finaccess_trends_table(clean.cleaned_survey(spark, tables_dir)),
    }
    return builders[name]()
