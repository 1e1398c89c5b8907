"""Profiling and validation jobs over the raw, cleaned and star tables.

Checks return findings as DataFrames; a check that must keep its findings
(the quarantine and the cleaning report) also writes them to the warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kipimo.functions import nan_to_null, strip_text
from kipimo.operators.cleaning import normalize_headers, strip_columns
from kipimo.operators.quality import (
    check_domain,
    check_foreign_key,
    check_fractions,
    check_lengths,
    check_not_null,
    check_primary_key,
    out_of_range_cells,
)
from kipimo.operators.stats import describe_numeric as describe_columns
from kipimo.operators.stats import null_counts as null_count_table
from kipimo.operators.stats import profile_columns as profile_table
from kipimo.operators.stats import value_frequencies
from kipimo.plans import clean, star
from kipimo.plans.clean import (
    CLEAN_AGENTS_CTE,
    CLEAN_COUNTY_CTE,
    CLEAN_RETURNS_CTE,
    CLEAN_SEGMENTS_CTE,
    CLEAN_SURVEY_CTE,
    LATEST_RETURNS_CTE,
)
from kipimo.plans.reports import COUNTY_FACT_CTE
from kipimo.plans.star import DIM_COUNTY_CTE, DIM_DATE_CTE, DIM_DEMOGRAPHIC_CTE, SEGMENT_DIM_CTE
from kipimo.plans.sql_text import strip_sql, with_ctes
from kipimo.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_raw, write_table
from kipimo.sources.warehouse import SPECS

# Text limits of the warehouse columns, in characters.
TEXT_LIMITS = {
    "region_name": 50, "county_name": 100, "region": 50, "high_inclusion_flag": 5,
    "month_name": 20, "period": 7, "segment": 100, "category": 50, "primary_barrier": 100,
    "data_source": 100, "agent_density_tier": 10, "settlement_type": 20, "context_note": 200,
}

RATE_TABLES = (
    ("county_indicators", clean.COUNTY_RATES),
    ("segment_exclusion", clean.SEGMENT_RATES),
    ("survey_waves", clean.SURVEY_RATES),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rate_inputs(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, object]]:
    """Cleaned rate tables with the label that identifies a row to a reader."""
    return {
        "county_indicators": (clean.cleaned_county(spark, tables_dir), strip_text("county_name")),
        "segment_exclusion": (clean.cleaned_segments(spark, tables_dir), strip_text("segment")),
        "survey_waves": (clean.cleaned_survey(spark, tables_dir),
                         F.col("survey_year").cast("string")),
    }


# ---------------------------------------------------------------- profiles

def profile_columns(spark: SparkSession, tables_dir: str, table: str = "mobile_returns") -> DataFrame:
    """Type, row count and filled count of every column of a raw table."""
    return profile_table(read_raw(spark, tables_dir, table))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells (NULL or NaN) per column of every raw table, one pass per table."""
    return _union([null_count_table(read_raw(spark, tables_dir, t), t) for t in RAW_TABLES])


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the monthly measures."""
    return describe_columns(clean.cleaned_latest(spark, tables_dir, clean.RETURN_MEASURES),
                            list(clean.RETURN_MEASURES))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the coded text columns with their frequency (trimmed, case kept)."""
    sources = [
        ("county_indicators", clean.cleaned_county(spark, tables_dir), ["region", "high_inclusion_flag"]),
        ("agent_network", clean.cleaned_agents(spark, tables_dir), ["settlement_type", "agent_density_tier"]),
        ("segment_exclusion", clean.cleaned_segments(spark, tables_dir), ["segment", "category"]),
        ("mobile_returns", clean.cleaned_returns(spark, tables_dir), ["month_name", "provider"]),
    ]
    frames = [value_frequencies(strip_columns(df, cols), cols, name) for name, df, cols in sources]
    return _union(frames)


# ---------------------------------------------------------------- checks on cleaned inputs

def check_county_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County names missing from the agent table, and agent names that match no county."""
    expected = clean.cleaned_county(spark, tables_dir)
    agents = clean.cleaned_agents(spark, tables_dir)
    return check_domain(agents, "county_name", expected, name="county_name")


def check_rate_fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and rate column: cells checked, cells outside 0..1 and the largest value."""
    inputs = _rate_inputs(spark, tables_dir)
    return _union([check_fractions(inputs[name][0], list(cols), name) for name, cols in RATE_TABLES])


def bad_rate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rate cell outside 0..1, one row per cell."""
    inputs = _rate_inputs(spark, tables_dir)
    return _union([out_of_range_cells(inputs[name][0], list(cols), name, "county_id", inputs[name][1])
                   for name, cols in RATE_TABLES])


def quarantine_bad_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every out-of-range rate cell to the quarantine table and return it."""
    return write_table(bad_rate_cells(spark, tables_dir), spark, "quarantine_bad_rates")


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated keys of each cleaned input, before modelling."""
    checks = [
        ("county_indicators", clean.cleaned_county(spark, tables_dir), ["county_id"], []),
        ("agent_network", clean.cleaned_agents(spark, tables_dir), ["county_id"], []),
        ("segment_exclusion", clean.cleaned_segments(spark, tables_dir), ["county_id", "segment"],
         ["segment"]),
        ("survey_waves", clean.cleaned_survey(spark, tables_dir), ["county_id", "survey_year"], []),
        ("annual_kpis", clean.cleaned_kpis(spark, tables_dir), ["county_id", "year"], []),
        ("mobile_returns", clean.cleaned_returns(spark, tables_dir),
         ["provider", "county_id", "year", "month"], ["provider"]),
    ]
    return _union([check_primary_key(df, keys, name, text) for name, df, keys, text in checks])


# ---------------------------------------------------------------- checks on the star tables

def _star_rows(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The nine tables without their generated ids (for checks that never read ids)."""
    county = clean.cleaned_county(spark, tables_dir)
    segments = clean.cleaned_segments(spark, tables_dir)
    returns = clean.cleaned_returns(spark, tables_dir)
    dim_date = star.dim_date_table(returns)
    dim_demo = star.dim_demographic_table(segments)
    return {
        "dim_region": star.dim_region_table(county),
        "dim_county": star.dim_county_table(county),
        "dim_date": dim_date,
        "dim_demographic": dim_demo,
        "fact_mobile_transactions": star.mobile_transaction_rows(clean.latest_returns(returns),
                                                                 dim_date),
        "fact_county_inclusion": star.county_inclusion_rows(county,
                                                            clean.cleaned_agents(spark, tables_dir)),
        "fact_demographic_exclusion": star.demographic_exclusion_rows(segments, dim_demo),
        "fact_annual_kpis": clean.cleaned_kpis(spark, tables_dir).drop("formal_inclusion_pct_interp"),
        "fact_finaccess_trends": clean.cleaned_survey(spark, tables_dir).distinct(),
    }


def required_column_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column of the given star tables."""
    return _union([check_not_null(df, [c for c in SPECS[name].required if c in df.columns], name)
                   for name, df in tables.items()])


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in the warehouse's required columns, zero counts included."""
    return required_column_nulls(star.build_all(spark, tables_dir))


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact key values without a dimension row (including returns for unknown counties)."""
    checks = [
        ("fact_mobile_transactions", "date_id", "dim_date", "date_id"),
        ("fact_county_inclusion", "county_id", "dim_county", "county_id"),
        ("fact_demographic_exclusion", "segment_id", "dim_demographic", "segment_id"),
        ("fact_mobile_transactions", "county_id", "dim_county", "county_id"),
    ]
    return _union([check_foreign_key(tables[fact], tables[dim], col, dcol, f"{fact}.{col}")
                   for fact, col, dim, dcol in checks])


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys that have no row in their dimension; no rows means the facts are consistent."""
    return foreign_key_orphans(_star_rows(spark, tables_dir))


def text_length_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Longest trimmed value and over-limit count of every limited text column."""
    return _union([check_lengths(df, {c: n for c, n in TEXT_LIMITS.items() if c in df.columns}, name)
                   for name, df in tables.items() if any(c in df.columns for c in TEXT_LIMITS)])


def check_text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than their warehouse column allows, per table and column."""
    return text_length_report(_star_rows(spark, tables_dir))


# ---------------------------------------------------------------- cleaning report

def _nan_cells(df: DataFrame, table: str) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return None
    wide = df.agg(*[F.count_if(F.isnan(c)).alias(f"_n{i}") for i, c in enumerate(doubles)])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit("nan_to_null").alias("step"),
                        F.lit(c.lower()).alias("column_name"),
                        F.col(f"_n{i}").cast("long").alias("rows_affected"))
               for i, c in enumerate(doubles)]
    return wide.select(F.inline(F.array(*entries)))


def _entry(df: DataFrame, table: str, step: str, column: str, count_col) -> DataFrame:
    return df.agg(count_col.cast("long").alias("rows_affected")).select(
        F.lit(table).alias("table_name"), F.lit(step).alias("step"), F.lit(column).alias("column_name"),
        "rows_affected")


def cleaning_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleaning check or fix with the number of rows or cells affected."""
    raw = {t: read_raw(spark, tables_dir, t) for t in RAW_TABLES}
    parts = []
    month = F.col("Month_Name")
    parts.append(_entry(raw["mobile_returns"], "mobile_returns", "trim_text", "month_name",
                        F.count_if(month.isNotNull() & (strip_text(month) != month))))
    parts += [p for p in (_nan_cells(raw[t], t) for t in RAW_TABLES) if p is not None]
    parts.append(_entry(raw["county_indicators"], "county_indicators", "swap_headers", "",
                        F.count(F.lit(1))))

    # Agent repair: rows added from the patch, values changed by recomputation, rows dropped.
    agents = clean.cleaned_agents(spark, tables_dir)
    network = strip_columns(normalize_headers(raw["agent_network"]),
                            ["county_name", "region", "settlement_type", "agent_density_tier"])
    net_keys = network.select("county_name", "county_id").distinct()
    added = agents.join(net_keys, ["county_name", "county_id"], "left_anti")
    parts.append(_entry(added, "agent_network", "add_patch_rows", "", F.count(F.lit(1))))
    new_vals = agents.select("county_name", "county_id", F.col("agents_per_10k_pop").alias("_d"),
                             F.col("agent_density_tier").alias("_t"))
    compared = network.join(new_vals, ["county_name", "county_id"], "left")
    parts.append(_entry(compared, "agent_network", "recompute", "agents_per_10k_pop",
                        F.count_if(~nan_to_null("agents_per_10k_pop").eqNullSafe(F.col("_d")))))
    parts.append(_entry(compared, "agent_network", "recompute", "agent_density_tier",
                        F.count_if(~F.col("agent_density_tier").eqNullSafe(F.col("_t")))))
    pooled = (raw["agent_network"].select(F.lit(1).alias("_one"))
              .unionByName(raw["agent_patch"].select(F.lit(1).alias("_one"))))
    pooled_n = pooled.agg(F.count(F.lit(1)).alias("_p"))
    kept_n = agents.agg(F.count(F.lit(1)).alias("_k"))
    parts.append(_dedupe_entry(pooled_n, kept_n))

    # KPI repairs: growth zero-filled, inclusion interpolated into NULL years.
    kpi_raw = normalize_headers(raw["annual_kpis"])
    for c in clean.KPI_GROWTH:
        parts.append(_entry(kpi_raw, "annual_kpis", "zero_fill", c,
                            F.count_if(F.col(c).isNull() | F.isnan(c))))
    kpis = clean.cleaned_kpis(spark, tables_dir)
    parts.append(_entry(kpis, "annual_kpis", "interpolate", "formal_inclusion_pct_interp",
                        F.count_if(F.col("formal_inclusion_pct").isNull()
                                   & F.col("formal_inclusion_pct_interp").isNotNull())))
    fixes = _union(parts).withColumn("outcome", F.lit("fixed"))

    rates = check_rate_fractions(spark, tables_dir).select(
        "table_name", F.lit("rate_out_of_range").alias("step"), "column_name",
        F.col("rows_out_of_range").alias("rows_affected"), F.lit("flagged").alias("outcome"))
    return fixes.unionByName(rates)


def _dedupe_entry(pooled_n: DataFrame, kept_n: DataFrame) -> DataFrame:
    """Rows dropped by the agent dedupe: pooled rows minus kept rows (two one-row aggregates)."""
    both = pooled_n.select(F.col("_p").alias("_x")).unionByName(
        kept_n.select(F.negative("_k").alias("_x")))
    return both.agg(F.sum("_x").cast("long").alias("rows_affected")).select(
        F.lit("agent_network").alias("table_name"), F.lit("dedupe").alias("step"),
        F.lit("").alias("column_name"), "rows_affected")


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the cleaning report, write it as a table and return it."""
    return write_table(cleaning_report_rows(spark, tables_dir), spark, "cleaning_report")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the checks return, over the raw tables.

CHECK_COUNTY_DOMAIN_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE) + """
, want AS (SELECT DISTINCT county_name FROM clean_county WHERE county_name IS NOT NULL),
have AS (SELECT DISTINCT county_name FROM clean_agents WHERE county_name IS NOT NULL)
SELECT county_name, 'missing' AS problem FROM want WHERE county_name NOT IN (SELECT county_name FROM have)
UNION ALL
SELECT county_name, 'unexpected' FROM have WHERE county_name NOT IN (SELECT county_name FROM want)"""

_RATE_SOURCES = (("county_indicators", "clean_county", "county_name"),
                 ("segment_exclusion", "clean_segments", "segment"),
                 ("survey_waves", "clean_survey", "CAST(survey_year AS VARCHAR)"))
_RATE_COLUMNS = dict(RATE_TABLES)
_RATE_CTES = (CLEAN_COUNTY_CTE, CLEAN_SEGMENTS_CTE, CLEAN_SURVEY_CTE)

CHECK_RATE_FRACTIONS_SQL = with_ctes(*_RATE_CTES) + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS rows_checked, "
    f"count(*) FILTER (WHERE {col} < 0 OR {col} > 1) AS rows_out_of_range, max({col}) AS max_value "
    f"FROM {cte}"
    for table, cte, _ in _RATE_SOURCES for col in _RATE_COLUMNS[table])

QUARANTINE_BAD_RATES_SQL = with_ctes(*_RATE_CTES) + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, county_id, {strip_sql(label)} AS row_label, '{col}' AS column_name, "
    f"{col} AS value FROM {cte} WHERE {col} < 0 OR {col} > 1"
    for table, cte, label in _RATE_SOURCES for col in _RATE_COLUMNS[table])

_KEY_CHECKS = (("county_indicators", "clean_county", ("county_id",)),
               ("agent_network", "clean_agents", ("county_id",)),
               ("segment_exclusion", "clean_segments", ("county_id", "segment")),
               ("survey_waves", "clean_survey", ("county_id", "survey_year")),
               ("annual_kpis", "annual_kpis", ("County_ID", "Year")),
               ("mobile_returns", "clean_returns", ("provider", "county_id", "year", "month")))


def _key_sql(table: str, source: str, keys: tuple[str, ...]) -> str:
    parts = [f"{strip_sql(k)}" if k in ("segment", "provider") else k for k in keys]
    text = " || '|' || ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)
    nulls = " OR ".join(f"{p} IS NULL" for p in parts)
    group = ", ".join(parts)
    return (f"SELECT '{table}' AS table_name, {text} AS key_value, count(*) AS rows FROM {source} "
            f"GROUP BY {group} HAVING count(*) > 1 OR bool_or({nulls})")


CHECK_PRIMARY_KEYS_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE, CLEAN_SEGMENTS_CTE, CLEAN_SURVEY_CTE,
                                   CLEAN_RETURNS_CTE) + "\nUNION ALL\n".join(
    _key_sql(t, s, k) for t, s, k in _KEY_CHECKS)


def _missing_sql(table: str) -> str:
    fields = RAW_SCHEMAS[table].fields
    def cond(f):
        if isinstance(f.dataType, T.DoubleType):
            return f'"{f.name}" IS NULL OR isnan("{f.name}")'
        return f'"{f.name}" IS NULL'
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {cond(f)}) AS missing "
        f"FROM {table}" for f in fields)


NULL_COUNTS_SQL = "\nUNION ALL\n".join(_missing_sql(t) for t in RAW_TABLES)

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, {i + 1} AS position, '{f.dataType.typeName()}' AS data_type, "
    f"count(*) AS row_count, count(*) FILTER (WHERE \"{f.name}\" IS NOT NULL"
    + (f" AND NOT isnan(\"{f.name}\")" if isinstance(f.dataType, T.DoubleType) else "")
    + ") AS non_null FROM mobile_returns"
    for i, f in enumerate(RAW_SCHEMAS["mobile_returns"].fields))

_FREQ = (("county_indicators", "clean_county", ("region", "high_inclusion_flag")),
         ("agent_network", "clean_agents", ("settlement_type", "agent_density_tier")),
         ("segment_exclusion", "clean_segments", ("segment", "category")),
         ("mobile_returns", "clean_returns", ("month_name", "provider")))

DISTINCT_VALUES_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE, CLEAN_SEGMENTS_CTE, CLEAN_RETURNS_CTE) + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {strip_sql(c)} AS value, count(*) AS rows "
        f"FROM {s} GROUP BY 3" for t, s, cols in _FREQ for c in cols)

_LENGTH_SOURCES = (
    ("dim_region", "(SELECT DISTINCT region AS region_name FROM clean_county WHERE region IS NOT NULL)",
     ("region_name",)),
    ("dim_county", "(SELECT * FROM clean_county QUALIFY row_number() OVER (PARTITION BY county_id) = 1)",
     ("county_name", "region", "high_inclusion_flag")),
    ("dim_date", "(SELECT DISTINCT strftime(make_date(year, month, 1), '%B') AS month_name, "
                 "printf('%d-%02d', year, month) AS period, year, month FROM clean_returns)",
     ("month_name", "period")),
    ("dim_demographic", "clean_segments", ("segment", "category", "primary_barrier")),
    ("fact_mobile_transactions", "(SELECT *, printf('%d-%02d', year, month) AS period FROM latest_returns)",
     ("month_name", "period")),
    ("fact_county_inclusion", "county_fact",
     ("county_name", "region", "high_inclusion_flag", "agent_density_tier", "settlement_type")),
    ("fact_demographic_exclusion", "clean_segments", ("segment", "category", "primary_barrier", "data_source")),
    ("fact_finaccess_trends", "(SELECT DISTINCT * FROM clean_survey)", ("context_note",)),
)

CHECK_TEXT_LENGTHS_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE, COUNTY_FACT_CTE, CLEAN_SEGMENTS_CTE,
                                   CLEAN_SURVEY_CTE, CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(coalesce(max(coalesce(length({strip_sql(c)}), 0)), 0) AS INTEGER) AS max_length, "
        f"count(*) FILTER (WHERE length({strip_sql(c)}) > {TEXT_LIMITS[c]}) AS rows_too_long FROM {s}"
        for t, s, cols in _LENGTH_SOURCES for c in cols)

DESCRIBE_NUMERIC_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, "
    f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS v FROM latest_returns)"
    for c in clean.RETURN_MEASURES)

_FK_CHECKS = (
    ("fact_mobile_transactions.date_id", "SELECT year * 100 + month AS k FROM latest_returns",
     "SELECT date_id AS k FROM dim_date"),
    ("fact_county_inclusion.county_id", "SELECT county_id AS k FROM county_fact",
     "SELECT county_id AS k FROM dim_county"),
    ("fact_demographic_exclusion.segment_id",
     "SELECT d.segment_id AS k FROM clean_segments s LEFT JOIN dim_demographic d USING (segment)",
     "SELECT segment_id AS k FROM dim_demographic"),
    ("fact_mobile_transactions.county_id", "SELECT county_id AS k FROM latest_returns",
     "SELECT county_id AS k FROM dim_county"),
)

CHECK_FOREIGN_KEYS_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE, DIM_DATE_CTE, CLEAN_COUNTY_CTE,
                                   CLEAN_AGENTS_CTE, COUNTY_FACT_CTE, DIM_COUNTY_CTE, CLEAN_SEGMENTS_CTE,
                                   SEGMENT_DIM_CTE, DIM_DEMOGRAPHIC_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, CAST(f.k AS BIGINT) AS missing_value, count(*) AS rows FROM ({fact}) f "
    f"WHERE f.k IS NULL OR NOT EXISTS (SELECT 1 FROM ({dim}) d WHERE d.k = f.k) GROUP BY f.k"
    for name, fact, dim in _FK_CHECKS)

# Required columns whose NULL count depends on the data; generated ids and the
# columns of the month and region dimensions are never NULL by construction.
_REQUIRED_SOURCES = {
    "dim_county": ("dim_county", ("county_id", "county_name", "region", "population_2024",
                                  "high_inclusion_flag")),
    "dim_demographic": ("dim_demographic", ("segment_id", "segment", "category")),
    "fact_mobile_transactions": ("(SELECT year * 100 + month AS date_id FROM latest_returns)", ("date_id",)),
    "fact_county_inclusion": ("county_fact", ("county_id",)),
    "fact_demographic_exclusion": (
        "(SELECT d.segment_id FROM clean_segments s LEFT JOIN dim_demographic d USING (segment))",
        ("segment_id",)),
    "fact_annual_kpis": ("clean_kpis", ("year",)),
    "fact_finaccess_trends": ("(SELECT DISTINCT * FROM clean_survey)", ("survey_year",)),
}


def _required_sql(table: str) -> str:
    source, counted = _REQUIRED_SOURCES.get(table, ("(SELECT 1)", ()))
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        + (f"count(*) FILTER (WHERE {c} IS NULL)" if c in counted else "0")
        + f" AS null_rows FROM {source if c in counted else '(SELECT 1)'}"
        for c in SPECS[table].required)


CHECK_REQUIRED_COLUMNS_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE, CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE,
                                       COUNTY_FACT_CTE, DIM_COUNTY_CTE, CLEAN_SEGMENTS_CTE, SEGMENT_DIM_CTE,
                                       DIM_DEMOGRAPHIC_CTE, clean.CLEAN_KPIS_CTE, CLEAN_SURVEY_CTE) + \
    "\nUNION ALL\n".join(_required_sql(t) for t in SPECS)
