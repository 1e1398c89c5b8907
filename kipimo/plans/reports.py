"""Reporting queries: the data behind the charts and dashboard pages.

Each function returns a lazy DataFrame computed from the raw tables in
``tables_dir`` (cleaned on the way). Parameters that a dashboard slicer would
set (year ranges, regions, categories, k) are keyword arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kipimo.functions import (
    MONTH_NAMES,
    as_percent,
    clipped_excess,
    percent_label,
    period_label,
    quarter_of,
    relative_index,
    round_half_even,
    safe_ratio,
    tier,
)
from kipimo.operators.cleaning import filter_members, filter_range, first_per_key, normalize_headers
from kipimo.operators.relational import top_k
from kipimo.operators.series import dense_ids, growth, interpolate_linear
from kipimo.operators.stats import (
    box_summary,
    correlation_matrix,
    describe_numeric,
    exact_quantiles,
    iqr_fences,
    linear_fit,
    pivot_sum,
)
from kipimo.plans import clean, star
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
from kipimo.sources.tables import read_raw

NATIONAL_EXCLUSION_RATE = star.NATIONAL_EXCLUSION_RATE
INCLUSION_TIERS = ((0.85, "High"), (0.75, "Medium"))
CORRELATION_COLUMNS = ("formal_inclusion_pct", "exclusion_pct", "mobile_money_usage_pct",
                       "rural_inclusion_pct", "urban_inclusion_pct", "population_2024",
                       "agents_per_10k_pop", "active_agents_2024")


# ---------------------------------------------------------------- shared inputs

def _kpis_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cleaned_kpis(spark, tables_dir).distinct()


def _county_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cleaned_county(spark, tables_dir).distinct()


def county_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county inclusion fact's rows (without ids) for reporting."""
    return star.county_inclusion_rows(clean.cleaned_county(spark, tables_dir),
                                      clean.cleaned_agents(spark, tables_dir))


def transaction_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly transaction fact's rows (without ids) for reporting."""
    returns = clean.cleaned_returns(spark, tables_dir)
    return star.mobile_transaction_rows(clean.latest_returns(returns), star.dim_date_table(returns))


def density_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct county rows inner-joined to the repaired agent rows by exact trimmed name."""
    county = _county_once(spark, tables_dir)
    agents = clean.cleaned_agents(spark, tables_dir).select(
        "county_name", "agents_per_10k_pop", "agent_density_tier", "active_agents_2024")
    return county.join(agents, "county_name", "inner")


# ---------------------------------------------------------------- growth and time

def value_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total transaction value per year with growth over the previous year present, in percent."""
    per_year = _kpis_once(spark, tables_dir).groupBy("year").agg(
        F.sum("total_txn_value_kes_b").cast("long").alias("total_value_kes_b"))
    # One row per reporting year: a window over the aggregate is bounded by the calendar.
    w = Window.orderBy("year")
    prev = F.lag("total_value_kes_b").over(w)
    return per_year.select("year", "total_value_kes_b",
                           (growth(F.col("total_value_kes_b"), prev) * 100).alias("growth_pct"))


def seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction volume as a year by month grid, January to December."""
    latest = clean.cleaned_latest(spark, tables_dir, ["txn_volume_m"])
    names = [m.lower() for m in MONTH_NAMES]
    return pivot_sum(latest, ["year"], "month", "txn_volume_m", list(range(1, 13)), names)


def gdp_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: total value, and value as a share of GDP in percent and as a label."""
    kpis = _kpis_once(spark, tables_dir)
    both = F.col("total_txn_value_kes_b").isNotNull() & F.col("gdp_kes_t").isNotNull()
    per_year = kpis.groupBy("year").agg(
        F.sum("total_txn_value_kes_b").cast("long").alias("value_kes_b"),
        F.sum(F.when(both, F.col("total_txn_value_kes_b"))).alias("_v"),
        F.sum(F.when(both, F.col("gdp_kes_t"))).alias("_g"))
    share = F.try_divide(F.col("_v").cast("double"), F.col("_g") * F.lit(1000.0)) * F.lit(100.0)
    return per_year.select("year", "value_kes_b", share.alias("gdp_share_pct")).withColumn(
        "share_label", percent_label("gdp_share_pct", already_percent=True))


def growth_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: first and last annual value, growth multiple and the year of fastest growth."""
    kpis = _kpis_once(spark, tables_dir).where(F.col("total_txn_value_kes_b").isNotNull())
    rows = kpis.select("county_id", "year", F.col("total_txn_value_kes_b").alias("v"))
    # A county's series has one row per reporting year, so its window partition stays small.
    w = Window.partitionBy("county_id").orderBy("year", "v")
    rows = rows.withColumn("g", growth(F.col("v"), F.lag("v").over(w)))
    out = rows.groupBy("county_id").agg(
        F.min(F.struct("year", "v")).alias("_first"),
        F.max(F.struct("year", "v")).alias("_last"),
        F.max(F.when(F.col("g").isNotNull(), F.struct("g", F.negative("year").alias("ny"))))
         .alias("_fast"))
    return out.select(
        "county_id", F.col("_first.year").alias("first_year"), F.col("_first.v").alias("first_value"),
        F.col("_last.year").alias("last_year"), F.col("_last.v").alias("last_value"),
        safe_ratio("_last.v", "_first.v").alias("multiple"),
        F.negative(F.col("_fast.ny")).cast("int").alias("fastest_year"))


def monthly_trend(spark: SparkSession, tables_dir: str, first_year: int = 2019,
                  last_year: int = 2024) -> DataFrame:
    """Monthly value, volume and number of returns within an inclusive year range."""
    latest = clean.cleaned_latest(spark, tables_dir, ["txn_value_kes_b", "txn_volume_m"])
    fact = filter_range(latest, "year", first_year, last_year).withColumn("period", period_label("year", "month"))
    return fact.groupBy("period", "year", "month").agg(
        F.sum("txn_value_kes_b").alias("value_kes_b"), F.sum("txn_volume_m").alias("volume_m"),
        F.count(F.lit(1)).alias("returns"))


def quarterly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction volume summed by year and quarter, quarters as columns q1..q4."""
    fact = clean.cleaned_latest(spark, tables_dir, ["txn_volume_m"]).withColumn("quarter", quarter_of("month"))
    return pivot_sum(fact, ["year"], "quarter", "txn_volume_m", [1, 2, 3, 4],
                     ["q1", "q2", "q3", "q4"])


def account_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered and active accounts at each year's end and the share that are active.

    Accounts are stocks: each provider and county contributes its return of the
    year's greatest month.
    """
    latest = clean.cleaned_latest(spark, tables_dir, ["registered_accounts_m", "active_accounts_m"]).select(
        "provider", "county_id", "year", "month", "registered_accounts_m", "active_accounts_m")
    year_end = first_per_key(latest, ["provider", "county_id", "year"], ["month"], last=True)
    per_year = year_end.groupBy("year").agg(F.sum("registered_accounts_m").alias("registered_m"),
                                            F.sum("active_accounts_m").alias("active_m"))
    return per_year.withColumn("utilisation", F.try_divide(F.col("active_m"), F.col("registered_m")))


# ---------------------------------------------------------------- areas

def most_excluded_areas(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k counties with the highest exclusion rate, in percent, ranked 1..k."""
    county = _county_once(spark, tables_dir).where(F.col("exclusion_pct").isNotNull())
    top = top_k(county, k, [F.desc("exclusion_pct"), F.asc("county_id")])
    return top.select("rank", "county_id", "county_name", "region",
                      as_percent("exclusion_pct").alias("exclusion_percent"))


def excluded_areas_with_density(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most excluded counties of the inclusion fact with their agent density and tier."""
    fact = county_fact_rows(spark, tables_dir).select(
        "county_id", "county_name", "region", "exclusion_pct", "agents_per_10k_pop",
        "agent_density_tier")
    once = first_per_key(fact, ["county_id"], ["county_name", "region", "exclusion_pct",
                                               "agents_per_10k_pop", "agent_density_tier"])
    once = once.where(F.col("exclusion_pct").isNotNull())
    top = top_k(once, k, [F.desc("exclusion_pct"), F.asc("county_id")])
    return top.select("rank", "county_id", "county_name", "region", "exclusion_pct",
                      "agents_per_10k_pop", "agent_density_tier")


def area_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most and the least excluded county per region and nationally (region NULL)."""
    county = _county_once(spark, tables_dir).where(F.col("exclusion_pct").isNotNull())
    grouped = county.rollup("region").agg(
        F.max(F.struct("exclusion_pct", F.negative("county_id").alias("nid"), "county_name"))
         .alias("_most"),
        F.min(F.struct("exclusion_pct", "county_id", "county_name")).alias("_least"),
        F.grouping_id().alias("_gid"))
    entries = F.array(
        F.struct(F.lit("most").alias("extreme"), F.negative("_most.nid").alias("county_id"),
                 F.col("_most.county_name").alias("county_name"),
                 F.col("_most.exclusion_pct").alias("exclusion_pct")),
        F.struct(F.lit("least").alias("extreme"), F.col("_least.county_id").alias("county_id"),
                 F.col("_least.county_name").alias("county_name"),
                 F.col("_least.exclusion_pct").alias("exclusion_pct")))
    region = F.when(F.col("_gid") == 0, F.col("region"))
    return grouped.select(region.alias("region"), F.inline(entries))


def area_scorecard(spark: SparkSession, tables_dir: str, regions: Sequence[str] = (),
                   inclusion_tiers: Sequence[tuple[float, str]] = INCLUSION_TIERS) -> DataFrame:
    """County scorecard with an inclusion tier and the agent density tier, for chosen regions.

    ``inclusion_tiers`` lists (least rate, label), the highest rate first; lower or unknown rates are "Low".
    """
    fact = filter_members(county_fact_rows(spark, tables_dir), "region",
                          [r.strip() for r in regions])
    return fact.select("county_id", "county_name", "region", "formal_inclusion_pct",
                       tier("formal_inclusion_pct", inclusion_tiers, "Low").alias("inclusion_tier"),
                       "agents_per_10k_pop", "agent_density_tier")


def access_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county and wave, the layers of access in percent; not normalised to 100."""
    survey = clean.cleaned_survey(spark, tables_dir).distinct()
    layers = {
        "banked": as_percent("banked_pct"),
        "mobile_only": clipped_excess((F.col("mobile_money_pct") - F.col("banked_pct")) * 100.0,
                                      F.lit(0.0)),
        "sacco": as_percent("sacco_pct"),
        "informal_only": as_percent("informal_only_pct"),
        "excluded": as_percent("excluded_pct"),
    }
    out = survey.select("county_id", "survey_year", *[v.alias(k) for k, v in layers.items()])
    total = F.col("banked") + F.col("mobile_only") + F.col("sacco") + F.col("informal_only") \
        + F.col("excluded")
    return out.withColumn("total", total)


def density_vs_inclusion(spark: SparkSession, tables_dir: str, regions: Sequence[str] = ()) -> DataFrame:
    """Per county: agent density and tier against formal inclusion in percent, for chosen regions."""
    return filter_members(density_join(spark, tables_dir), "region", list(regions)).select(
        "county_name", "region", "agents_per_10k_pop", "agent_density_tier",
        as_percent("formal_inclusion_pct").alias("inclusion_percent"), "population_2024")


def regional_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of county formal inclusion per region, ranked by descending median."""
    county = _county_once(spark, tables_dir)
    box = box_summary(county, "region", "formal_inclusion_pct")
    # One row per region: ranking the summary needs no partitioning.
    w = Window.orderBy(F.desc("median"), F.asc("region"))
    return box.select("region", F.row_number().over(w).cast("int").alias("rank"),
                      F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker",
                      "upper_whisker", "outliers")


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties whose formal inclusion lies beyond their region's 1.5-IQR fences."""
    county = _county_once(spark, tables_dir).where(F.col("formal_inclusion_pct").isNotNull())
    fences = iqr_fences(county, "region", "formal_inclusion_pct")
    v = F.col("formal_inclusion_pct")
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    flagged = county.join(fences, "region").withColumn("side", side).where(F.col("side").isNotNull())
    return flagged.select("region", "county_id", "county_name", "formal_inclusion_pct", "side")


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of eight county indicators (64 rows)."""
    return correlation_matrix(density_join(spark, tables_dir), CORRELATION_COLUMNS)


def density_inclusion_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of formal inclusion on agent density, per region and overall."""
    fit = linear_fit(density_join(spark, tables_dir), "agents_per_10k_pop", "formal_inclusion_pct",
                     by=["region"], overall=True)
    return fit.select("region", "n", "slope", "intercept", "r", "t", "p")


def regional_growth_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of inclusion change on agent growth across counties, per region and overall.

    The points are the county periods of ``agent_growth_vs_inclusion``; each
    county takes its region from the county dimension. A positive slope with a
    small p says counties that grew their agent network gained more inclusion.
    """
    pairs = agent_growth_vs_inclusion(spark, tables_dir)
    regions = star.dim_county_table(clean.cleaned_county(spark, tables_dir)).select("county_id", "region")
    points = pairs.join(regions, "county_id", "left")
    fit = linear_fit(points, "agent_growth", "inclusion_change", by=["region"], overall=True)
    return fit.select("region", "n", "slope", "intercept", "r", "t", "p")


def county_inclusion_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, the least-squares slope of formal access on survey year across its waves.

    The slope is the gain in formal access (a fraction) per year, so counties
    can be ranked by the pace of inclusion; r, t and p say how steady it is.
    Built from the cleaned survey waves, exact repeats once. A county's waves
    are few, so each fit is one small group of a single aggregate. Rates that
    aren't fractions, such as 84.8 for 0.848, are left out of the fit and
    counted in ``rates_set_aside``.
    """
    waves = clean.cleaned_survey(spark, tables_dir).distinct()
    fraction = F.col("formal_access_pct").between(0, 1)
    aside = waves.groupBy("county_id").agg(F.count_if(~fraction).alias("rates_set_aside"))
    waves = waves.withColumn("formal_access_pct", F.when(fraction, F.col("formal_access_pct")))
    fit = linear_fit(waves, "survey_year", "formal_access_pct", by=["county_id"], overall=False)
    return fit.join(aside, "county_id").select(
        "county_id", "n", F.col("slope").alias("access_gain_per_year"), "intercept", "r", "t", "p", "rates_set_aside")


# ---------------------------------------------------------------- national figures

def national_kpis(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Headline figures for one year: value, agents, inclusion rate, excluded population.

    The KPI rows and the county fact rows are stacked into one frame and reduced
    by a single aggregate, so the one-row answer needs no join.
    """
    kpis = _kpis_once(spark, tables_dir).where(F.col("year") == year).select(
        F.col("total_txn_value_kes_b").alias("_value"), F.col("active_agents").alias("_agents"))
    fact = county_fact_rows(spark, tables_dir)
    both = F.col("population_2024").isNotNull() & F.col("formal_inclusion_pct").isNotNull()
    fact = fact.select(
        F.when(both, F.col("population_2024") * F.col("formal_inclusion_pct")).alias("_wsum"),
        F.when(both, F.col("population_2024")).alias("_pop"),
        F.col("excluded_population").alias("_excl"))
    stacked = kpis.unionByName(fact, allowMissingColumns=True)
    return stacked.agg(
        F.lit(year).cast("int").alias("year"),
        F.sum("_value").cast("long").alias("total_value_kes_b"),
        F.sum("_agents").cast("long").alias("active_agents"),
        F.try_divide(F.sum("_wsum"), F.sum("_pop").cast("double")).alias("inclusion_rate"),
        F.sum("_excl").cast("long").alias("excluded_population"))


def inclusion_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Included and excluded people nationally, with their shares of the population."""
    fact = county_fact_rows(spark, tables_dir).where(
        F.col("population_2024").isNotNull() & F.col("excluded_population").isNotNull())
    totals = fact.agg(F.sum("population_2024").cast("long").alias("_pop"),
                      F.sum("excluded_population").cast("long").alias("_excl"))
    entries = F.array(
        F.struct(F.lit("excluded").alias("status"), F.col("_excl").alias("people")),
        F.struct(F.lit("included").alias("status"), (F.col("_pop") - F.col("_excl")).alias("people")))
    return totals.select("_pop", F.inline(entries)).select(
        "status", "people", safe_ratio("people", "_pop").alias("share"))


# ---------------------------------------------------------------- segments

def segment_exclusion_ranking(spark: SparkSession, tables_dir: str,
                              categories: Sequence[str] = (),
                              baseline: float = NATIONAL_EXCLUSION_RATE) -> DataFrame:
    """Segments ranked by population-weighted exclusion, with the national rate and index."""
    segments = clean.cleaned_segments(spark, tables_dir)
    dim = star.dim_demographic_table(segments)
    fact = star.demographic_exclusion_rows(segments, dim, baseline).distinct()
    both = F.col("excluded_pct").isNotNull() & F.col("est_population_m").isNotNull()
    rates = fact.groupBy("segment").agg(
        F.try_divide(F.sum(F.when(both, F.col("excluded_pct") * F.col("est_population_m"))),
                     F.sum(F.when(both, F.col("est_population_m")))).alias("excluded_pct"))
    chosen = filter_members(dim, "category", list(categories))
    out = chosen.select("segment", "category", "primary_barrier").join(rates, "segment", "left")
    # One row per segment: the ranking window runs over a small summary.
    w = Window.orderBy(F.desc_nulls_last("excluded_pct"), F.asc("segment"))
    return out.select("segment", "category", F.row_number().over(w).cast("int").alias("rank"),
                      "excluded_pct", F.lit(baseline).alias("national_rate"),
                      relative_index("excluded_pct", baseline, 3).alias("relative_index"),
                      "primary_barrier")


def category_shares(spark: SparkSession, tables_dir: str, categories: Sequence[str] = ()) -> DataFrame:
    """Per (chosen) category, population-weighted inclusion against exclusion, scaled to 100."""
    seg = filter_members(clean.cleaned_segments(spark, tables_dir), "category", list(categories)).distinct().where(
        F.col("formal_inclusion_pct").isNotNull() & F.col("excluded_pct").isNotNull()
        & F.col("est_population_m").isNotNull())
    sums = seg.groupBy("category").agg(
        F.sum(F.col("formal_inclusion_pct") * F.col("est_population_m")).alias("_i"),
        F.sum(F.col("excluded_pct") * F.col("est_population_m")).alias("_e"))
    total = F.col("_i") + F.col("_e")
    return sums.select("category", (F.lit(100.0) * F.try_divide(F.col("_i"), total)).alias("included_share"),
                       (F.lit(100.0) * F.try_divide(F.col("_e"), total)).alias("excluded_share"))


def county_exclusion_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county and category, the most and the least excluded segment, the gap, and its rank in the category.

    Rates outside 0..1 are left out. Counties are ranked through one sort over all
    tasks, from which each category's first place is taken.
    """
    seg = clean.cleaned_segments(spark, tables_dir).where(F.col("excluded_pct").between(0, 1))
    ends = seg.groupBy("county_id", F.lower("category").alias("category")).agg(
        F.min(F.struct(F.negative("excluded_pct").alias("rate"), "segment")).alias("most"),
        F.min(F.struct("excluded_pct", "segment")).alias("least"))
    gaps = ends.select(
        "county_id", "category", F.col("most.segment").alias("most_excluded"), F.negative("most.rate").alias("highest_pct"),
        F.col("least.segment").alias("least_excluded"), F.col("least.excluded_pct").alias("lowest_pct")).withColumn(
        "gap_pp", round_half_even(F.col("highest_pct") - F.col("lowest_pct"), 4))
    ranked = dense_ids(gaps, "_place", ["category", F.desc("gap_pp"), "county_id"])
    first = ranked.groupBy(F.col("category").alias("_category")).agg(F.min("_place").alias("_first"))
    # One row for each demographic category.
    return ranked.join(F.broadcast(first), F.col("category") == F.col("_category")).select(
        *gaps.columns, (F.col("_place") - F.col("_first") + 1).cast("int").alias("gap_rank"))


def barrier_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demographic category, excluded people by primary barrier and each barrier's share.

    Built from the cleaned segment rows (exact repeats once) with a known
    excluded count; a segment without a barrier counts under a NULL barrier.
    Categories overlap, so shares are within a category and never summed
    across categories.
    """
    seg = clean.cleaned_segments(spark, tables_dir).distinct().where(F.col("excluded_count_m").isNotNull())
    per = seg.groupBy("category", "primary_barrier").agg(F.sum("excluded_count_m").alias("excluded_m"),
                                                         F.count(F.lit(1)).alias("segments"))
    # One row per category and barrier: the category total is a small window, and
    # a window groups a NULL category with itself where a join would drop it.
    total = F.sum("excluded_m").over(Window.partitionBy("category"))
    return per.select("category", "primary_barrier", "excluded_m", F.col("segments").cast("long"),
                      F.try_divide(F.col("excluded_m"), total).alias("share"))


# ---------------------------------------------------------------- returns analytics

def county_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly returns rolled up to county and year: flows summed, stocks at year end.

    Two aggregates and no join: the first reduces each provider's year to its
    flow sums and its year-end stocks, the second adds the providers up.
    """
    latest = clean.cleaned_latest(spark, tables_dir, [
        "txn_volume_m", "txn_value_kes_b", "agent_cico_volume_m", "agent_cico_value_kes_b", "active_agents",
        "registered_accounts_m", "active_accounts_m"])
    per_provider = latest.groupBy("provider", "county_id", "year").agg(
        F.sum("txn_volume_m").alias("v"), F.sum("txn_value_kes_b").alias("x"),
        F.sum("agent_cico_volume_m").alias("cv"), F.sum("agent_cico_value_kes_b").alias("cx"),
        F.max(F.struct("month", "active_agents", "registered_accounts_m", "active_accounts_m"))
         .alias("_end"))
    return per_provider.groupBy("county_id", "year").agg(
        F.sum("v").alias("volume_m"), F.sum("x").alias("value_kes_b"),
        F.sum("cv").alias("cico_volume_m"), F.sum("cx").alias("cico_value_kes_b"),
        F.sum("_end.active_agents").cast("long").alias("active_agents"),
        F.sum("_end.registered_accounts_m").alias("registered_m"),
        F.sum("_end.active_accounts_m").alias("active_m"),
        F.count(F.lit(1)).alias("providers"))


def monthly_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county and month, value against the same month of the previous year."""
    latest = clean.cleaned_latest(spark, tables_dir, ["txn_value_kes_b"])
    cells = latest.groupBy("county_id", "year", "month").agg(F.sum("txn_value_kes_b").alias("value_kes_b"))
    # A (county, month) series has one cell per year, so the window partition is small.
    w = Window.partitionBy("county_id", "month").orderBy("year")
    prior = F.lag(F.struct("year", "value_kes_b")).over(w)
    cells = cells.withColumn("_p", prior)
    prev = F.when(F.col("_p.year") == F.col("year") - 1, F.col("_p.value_kes_b"))
    return cells.select("county_id", "year", "month", "value_kes_b",
                        prev.alias("prev_value_kes_b")).withColumn(
        "growth", growth(F.col("value_kes_b"), F.col("prev_value_kes_b")))


def annual_vs_monthly_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county's reported annual value against the sum of its monthly returns."""
    annual = _kpis_once(spark, tables_dir).select("county_id", "year", "total_txn_value_kes_b")
    monthly = county_year_rollup(spark, tables_dir).select("county_id", "year", "value_kes_b")
    both = annual.join(monthly, ["county_id", "year"], "full_outer")
    return both.select("county_id", "year", F.col("total_txn_value_kes_b").alias("annual_kes_b"),
                       F.col("value_kes_b").alias("monthly_kes_b"),
                       safe_ratio("value_kes_b", "total_txn_value_kes_b").alias("ratio"))


def fill_monthly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing monthly volume per provider and county, filled linearly in time."""
    latest = clean.cleaned_latest(spark, tables_dir, ["txn_volume_m"]).select(
        "provider", "county_id", "year", "month", "txn_volume_m")
    latest = latest.withColumn("_t", F.col("year") * 12 + F.col("month"))
    filled = interpolate_linear(latest, "txn_volume_m", "_t", by=["provider", "county_id"],
                                out="volume_filled")
    return filled.drop("_t")


def recompute_kpi_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year value and volume growth recomputed per county, beside the reported figure.

    The previous year is joined as a one-row-per-(county, year) summary; when
    that year holds two different rows the previous value is ambiguous and the
    growth is NULL.
    """
    rows = normalize_headers(read_raw(spark, tables_dir, "annual_kpis")).distinct().select(
        "county_id", "year", "total_txn_value_kes_b", "total_txn_volume_m", "yoy_value_growth_pct")
    prev = rows.groupBy("county_id", "year").agg(
        F.count(F.lit(1)).alias("_n"), F.max("total_txn_value_kes_b").alias("_pv"),
        F.max("total_txn_volume_m").alias("_pm"))
    prev = prev.select("county_id", (F.col("year") + 1).alias("year"), "_n", "_pv", "_pm")
    joined = rows.join(prev, ["county_id", "year"], "left")
    single = F.col("_n") == 1
    return joined.select(
        "county_id", "year",
        F.when(single, growth(F.col("total_txn_value_kes_b"), F.col("_pv"))).alias("value_growth"),
        F.when(single, growth(F.col("total_txn_volume_m"), F.col("_pm"))).alias("volume_growth"),
        F.col("yoy_value_growth_pct").alias("reported_value_growth"))


def top_counties_by_value(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each year, the k counties with the highest reported transaction value."""
    kpis = _kpis_once(spark, tables_dir).where(F.col("total_txn_value_kes_b").isNotNull()).select(
        "county_id", "year", "total_txn_value_kes_b")
    top = top_k(kpis, k, [F.desc("total_txn_value_kes_b"), F.asc("county_id")], by=["year"])
    names = star.dim_county_table(clean.cleaned_county(spark, tables_dir)).select(
        "county_id", "county_name")
    return top.join(names, "county_id", "left").select(
        "year", "rank", "county_id", "county_name", "total_txn_value_kes_b")


def provider_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, each provider's transaction value and volume and its share of the national total.

    Built from the latest return per key. Providers are ranked within the year
    by value (largest first), which shows how concentrated the market is.
    """
    latest = clean.cleaned_latest(spark, tables_dir, ["txn_value_kes_b", "txn_volume_m"])
    per = latest.groupBy("year", "provider").agg(F.sum("txn_value_kes_b").alias("value_kes_b"),
                                                 F.sum("txn_volume_m").alias("volume_m"),
                                                 F.count(F.lit(1)).alias("returns"))
    totals = per.groupBy("year").agg(F.sum("value_kes_b").alias("_tv"), F.sum("volume_m").alias("_tq"))
    # A year holds one row per provider, so ranking within it is a small window.
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("value_kes_b"), F.asc("provider"))
    return per.join(totals, "year").select(
        "year", F.row_number().over(w).cast("int").alias("rank"), "provider", "value_kes_b", "volume_m",
        "returns", F.try_divide(F.col("value_kes_b"), F.col("_tv")).alias("value_share"),
        F.try_divide(F.col("volume_m"), F.col("_tq")).alias("volume_share"))


def agent_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties with a Low agent density tier whose formal inclusion is below their region's median.

    A targeting list for new agent outlets: thin agent coverage and lagging
    inclusion together. The regional median is exact, over the counties that
    have both a rate and agent data; ``inclusion_gap`` is how far the county
    falls short of it. Counties of unknown density are not listed.
    """
    joined = density_join(spark, tables_dir).where(F.col("formal_inclusion_pct").isNotNull())
    medians = exact_quantiles(joined, "formal_inclusion_pct", [0.5], by=["region"]).select(
        "region", F.col("q0").alias("region_median_inclusion"))
    low = joined.where((F.col("agent_density_tier") == "Low") & F.col("agents_per_10k_pop").isNotNull()).join(medians, "region")
    return low.where(F.col("formal_inclusion_pct") < F.col("region_median_inclusion")).select(
        "county_id", "county_name", "region", "agents_per_10k_pop", "formal_inclusion_pct",
        "region_median_inclusion",
        (F.col("region_median_inclusion") - F.col("formal_inclusion_pct")).alias("inclusion_gap"))


def provider_county_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and year: counties served, the county bringing the most value, and its share.

    Built from the latest return per key. A provider whose value comes mostly
    from one county depends on that area; ties for the top county go to the
    smaller county id.
    """
    latest = clean.cleaned_latest(spark, tables_dir, ["txn_value_kes_b"])
    cells = latest.groupBy("provider", "year", "county_id").agg(F.sum("txn_value_kes_b").alias("v"))
    top = F.max(F.when(F.col("v").isNotNull(), F.struct("v", F.negative("county_id").alias("nid"))))
    per = cells.groupBy("provider", "year").agg(F.count(F.lit(1)).alias("counties"),
                                                F.sum("v").alias("value_kes_b"), top.alias("_top"))
    return per.select("provider", "year", F.col("counties").cast("long"), "value_kes_b",
                      F.negative(F.col("_top.nid")).alias("top_county_id"),
                      F.col("_top.v").alias("top_county_value_kes_b"),
                      F.try_divide(F.col("_top.v"), F.col("value_kes_b")).alias("top_county_share"))


def agent_growth_vs_inclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, between consecutive years with a known inclusion rate: agent growth against
    the change in formal inclusion.

    Built from the annual KPIs (exact repeats once) on rows where both active
    agents and formal inclusion are known; each row pairs a year with the
    county's previous such year, to test whether agent expansion goes with
    inclusion gains. Growth is relative, the inclusion change is a difference
    of fractions.
    """
    rows = _kpis_once(spark, tables_dir).where(
        F.col("active_agents").isNotNull() & F.col("formal_inclusion_pct").isNotNull()).select(
        "county_id", "year", "active_agents", "formal_inclusion_pct")
    # A county has one row per reporting year at most, so its window partition stays small.
    w = Window.partitionBy("county_id").orderBy("year", "active_agents", "formal_inclusion_pct")
    prev = F.lag(F.struct("year", "active_agents", "formal_inclusion_pct")).over(w)
    paired = rows.withColumn("_p", prev).where(F.col("_p").isNotNull())
    return paired.select(
        "county_id", F.col("_p.year").alias("from_year"), F.col("year").alias("to_year"),
        F.col("_p.active_agents").alias("agents_from"), F.col("active_agents").alias("agents_to"),
        growth(F.col("active_agents"), F.col("_p.active_agents")).alias("agent_growth"),
        (F.col("formal_inclusion_pct") - F.col("_p.formal_inclusion_pct")).alias("inclusion_change"))


def provider_reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider, county and year it reported in: months with a return against the twelve expected.

    Counts distinct reporting months among all returns (any submission counts),
    so gaps in what a provider files for a county stand out; ``first_missing``
    is the earliest month without a return, NULL when the year is complete.
    """
    months = read_raw(spark, tables_dir, "mobile_returns").select(
        F.col("Provider").alias("provider"), F.col("County_ID").alias("county_id"),
        F.col("Year").alias("year"), F.col("Month").alias("month")).where(F.col("month").between(1, 12))
    per = months.groupBy("provider", "county_id", "year").agg(
        F.count_distinct("month").alias("months_filed"), F.collect_set("month").alias("_m"))
    missing = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda m: ~F.array_contains(F.col("_m"), m))
    return per.select("provider", "county_id", "year", F.col("months_filed").cast("long"),
                      (F.lit(12) - F.col("months_filed")).cast("long").alias("months_missing"),
                      F.array_min(missing).alias("first_missing"))


LATE_AFTER_DAYS = 90


def reporting_lag(spark: SparkSession, tables_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per provider and reporting year: days from month end to submission, exact median and 90th
    percentile, and the share of returns filed more than ``late_after_days`` days late.

    Every submission counts (resubmissions included, exact repeats once), since
    each one is a filing the provider made. Rows that share a return id are
    copies, so de-duplicating on the id and the columns used here is the same
    as de-duplicating whole rows, and the scan reads only those columns.
    """
    returns = clean.cleaned_returns(spark, tables_dir).select(
        "return_id", "provider", "year", "month", "submitted_at").distinct()
    month_end = F.last_day(F.make_date("year", "month", F.lit(1)))
    lags = returns.select("provider", "year",
                          F.datediff(F.to_date("submitted_at"), month_end).alias("lag_days"))
    late = [F.avg(F.when(F.col("_v") > late_after_days, 1.0).otherwise(0.0)).alias("late_share")]
    q = exact_quantiles(lags, "lag_days", [0.5, 0.9], by=["provider", "year"], extra_aggs=late)
    return q.select("provider", "year", F.col("n").alias("returns"), F.col("q0").alias("median_lag_days"),
                    F.col("q1").alias("p90_lag_days"), "late_share")


def duplicate_returns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: rows, exact repeats, keys, resubmitted keys and extra submissions.

    Copies are counted by a whole-row aggregate first, which combines them
    map-side, so a row repeated across a large share of the table never lands
    whole in one task; the per-key and per-provider summaries then work on the
    de-duplicated rows.
    """
    raw = read_raw(spark, tables_dir, "mobile_returns")
    key = ["Provider", "County_ID", "Year", "Month"]
    whole = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = whole.groupBy(*key).agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                                      F.count_distinct("Return_ID").alias("_ids"))
    per_provider = per_key.groupBy(F.col("Provider").alias("provider")).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_distinct").cast("long").alias("_distinct"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_ids") > 1).alias("resubmitted_keys"),
        F.sum("_ids").cast("long").alias("_ids"))
    return per_provider.select(
        "provider", "rows", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
        F.col("keys").cast("long"), F.col("resubmitted_keys").cast("long"),
        (F.col("_ids") - F.col("keys")).alias("extra_submissions"))


def approx_txn_size_quantiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of average transaction size per year.

    ``percentile_approx`` returns input values with rank error at most
    n / accuracy, far inside a 1% rank tolerance, in bounded memory per year.
    """
    latest = clean.cleaned_latest(spark, tables_dir, ["avg_txn_size_kes"]).where(
        F.col("avg_txn_size_kes").isNotNull())
    q = F.percentile_approx("avg_txn_size_kes", [0.25, 0.5, 0.75, 0.9], accuracy)
    per_year = latest.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_year.select("year", "n", *[F.col("_q")[i].cast("long").alias(name)
                                         for i, name in enumerate(["q25", "q50", "q75", "q90"])])


def approx_reporting_counties(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counties per provider and year (HyperLogLog++), exact row counts."""
    raw = read_raw(spark, tables_dir, "mobile_returns")
    return raw.groupBy(F.col("Provider").alias("provider"), F.col("Year").alias("year")).agg(
        F.approx_count_distinct("County_ID", rsd).cast("long").alias("counties"),
        F.count(F.lit(1)).alias("returns"))


def describe_monthly_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the eight monthly measures over the latest returns."""
    return describe_numeric(clean.cleaned_latest(spark, tables_dir, clean.RETURN_MEASURES),
                            list(clean.RETURN_MEASURES))




# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what each report returns, over the raw tables.

KPIS_ONCE_CTE = "kpis_once AS (SELECT DISTINCT * FROM clean_kpis)"
COUNTY_ONCE_CTE = "county_once AS (SELECT DISTINCT * FROM clean_county)"
DENSITY_JOIN_CTE = """density_join AS (
  SELECT c.*, a.agents_per_10k_pop, a.agent_density_tier, a.active_agents_2024
  FROM county_once c JOIN clean_agents a ON c.county_name = a.county_name)"""
COUNTY_FACT_CTE = f"""county_fact AS (
  SELECT c.county_id, c.county_name, c.region, 2024 AS survey_year, c.formal_inclusion_pct, c.exclusion_pct,
         c.mobile_money_usage_pct, c.informal_only_pct, c.rural_inclusion_pct, c.urban_inclusion_pct,
         {round_sql('c.urban_inclusion_pct - c.rural_inclusion_pct', 4)} AS urban_rural_gap_pct,
         c.population_2024,
         CAST({round_sql('CAST(c.population_2024 AS DOUBLE) * c.exclusion_pct', 0)} AS BIGINT) AS excluded_population,
         c.high_inclusion_flag, a.active_agents_2024, a.agents_per_10k_pop, a.agent_density_tier, a.settlement_type
  FROM (SELECT DISTINCT * FROM clean_county) c LEFT JOIN clean_agents a ON c.county_name = a.county_name)"""
TXN_FACT_CTE = """txn_fact AS (
  SELECT year * 100 + month AS date_id, provider, county_id, year, month, month_name,
         printf('%d-%02d', year, month) AS period, txn_volume_m, txn_value_kes_b
  FROM latest_returns)"""

VALUE_GROWTH_SQL = with_ctes(CLEAN_KPIS_CTE, KPIS_ONCE_CTE) + """
, per_year AS (SELECT year, CAST(sum(total_txn_value_kes_b) AS BIGINT) AS total_value_kes_b
               FROM kpis_once GROUP BY year)
SELECT year, total_value_kes_b,
       (total_value_kes_b - lag(total_value_kes_b) OVER (ORDER BY year))
         / nullif(CAST(lag(total_value_kes_b) OVER (ORDER BY year) AS DOUBLE), 0) * 100 AS growth_pct
FROM per_year"""

SEASONALITY_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + "SELECT year, " + ", ".join(
    f"sum(txn_volume_m) FILTER (WHERE month = {i + 1}) AS {m.lower()}"
    for i, m in enumerate(MONTH_NAMES)) + " FROM latest_returns GROUP BY year"

GDP_SHARE_TREND_SQL = with_ctes(CLEAN_KPIS_CTE, KPIS_ONCE_CTE) + """
, per_year AS (
  SELECT year, CAST(sum(total_txn_value_kes_b) AS BIGINT) AS value_kes_b,
         CAST(sum(total_txn_value_kes_b) FILTER (WHERE total_txn_value_kes_b IS NOT NULL AND gdp_kes_t IS NOT NULL)
              AS DOUBLE)
           / nullif(sum(gdp_kes_t) FILTER (WHERE total_txn_value_kes_b IS NOT NULL AND gdp_kes_t IS NOT NULL)
                    * 1000.0, 0) * 100.0 AS gdp_share_pct
  FROM kpis_once GROUP BY year)
SELECT year, value_kes_b, gdp_share_pct,
       CASE WHEN gdp_share_pct IS NULL THEN NULL ELSE printf('%.1f', gdp_share_pct) || '%' END AS share_label
FROM per_year"""

GROWTH_HIGHLIGHTS_SQL = with_ctes(CLEAN_KPIS_CTE, KPIS_ONCE_CTE) + """
, rows AS (SELECT county_id, year, total_txn_value_kes_b AS v FROM kpis_once WHERE total_txn_value_kes_b IS NOT NULL),
g AS (SELECT *, (v - lag(v) OVER w) / nullif(CAST(lag(v) OVER w AS DOUBLE), 0) AS gr
      FROM rows WINDOW w AS (PARTITION BY county_id ORDER BY year, v))
SELECT county_id, CAST(min(year) AS INTEGER) AS first_year, arg_min(v, (year, v)) AS first_value,
       CAST(max(year) AS INTEGER) AS last_year, arg_max(v, (year, v)) AS last_value,
       CAST(arg_min(v, (year, v)) AS DOUBLE) AS _f, CAST(arg_max(v, (year, v)) AS DOUBLE) AS _l,
       CAST(arg_max(year, (gr, -year)) FILTER (WHERE gr IS NOT NULL) AS INTEGER) AS fastest_year
FROM g GROUP BY county_id"""
GROWTH_HIGHLIGHTS_SQL = ("SELECT county_id, first_year, first_value, last_year, last_value, "
                         "_l / nullif(_f, 0) AS multiple, fastest_year FROM (" + GROWTH_HIGHLIGHTS_SQL + ")")

MONTHLY_TREND_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE, TXN_FACT_CTE) + """
SELECT period, year, month, sum(txn_value_kes_b) AS value_kes_b, sum(txn_volume_m) AS volume_m,
       count(*) AS returns
FROM txn_fact WHERE year BETWEEN 2019 AND 2024 GROUP BY period, year, month"""

QUARTERLY_VOLUME_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE, TXN_FACT_CTE) + "SELECT year, " + \
    ", ".join(f"sum(txn_volume_m) FILTER (WHERE (month - 1) // 3 + 1 = {q}) AS q{q}" for q in range(1, 5)) + \
    " FROM txn_fact GROUP BY year"

ACCOUNT_UTILISATION_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
, year_end AS (SELECT * FROM latest_returns
               QUALIFY row_number() OVER (PARTITION BY provider, county_id, year ORDER BY month DESC) = 1),
per_year AS (SELECT year, sum(registered_accounts_m) AS registered_m, sum(active_accounts_m) AS active_m
             FROM year_end GROUP BY year)
SELECT year, registered_m, active_m, active_m / nullif(registered_m, 0) AS utilisation FROM per_year"""

MOST_EXCLUDED_AREAS_SQL = with_ctes(CLEAN_COUNTY_CTE, COUNTY_ONCE_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY exclusion_pct DESC, county_id) AS INTEGER) AS rank,
       county_id, county_name, region, exclusion_pct * 100.0 AS exclusion_percent
FROM county_once WHERE exclusion_pct IS NOT NULL
ORDER BY exclusion_pct DESC, county_id LIMIT 10"""

EXCLUDED_AREAS_WITH_DENSITY_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE, COUNTY_FACT_CTE) + """
, once AS (SELECT county_id, county_name, region, exclusion_pct, agents_per_10k_pop, agent_density_tier
           FROM county_fact
           QUALIFY row_number() OVER (PARTITION BY county_id
                                      ORDER BY county_name NULLS FIRST, region NULLS FIRST,
                                               exclusion_pct NULLS FIRST, agents_per_10k_pop NULLS FIRST,
                                               agent_density_tier NULLS FIRST) = 1)
SELECT CAST(row_number() OVER (ORDER BY exclusion_pct DESC, county_id) AS INTEGER) AS rank, *
FROM once WHERE exclusion_pct IS NOT NULL ORDER BY exclusion_pct DESC, county_id LIMIT 10"""

AREA_EXTREMES_SQL = with_ctes(CLEAN_COUNTY_CTE, COUNTY_ONCE_CTE) + """
, c AS (SELECT * FROM county_once WHERE exclusion_pct IS NOT NULL),
groups AS (SELECT region AS g, * FROM c UNION ALL SELECT NULL AS g, * FROM c),
ranked AS (SELECT g, county_id, county_name, exclusion_pct,
                  row_number() OVER (PARTITION BY g ORDER BY exclusion_pct DESC, county_id) AS top,
                  row_number() OVER (PARTITION BY g ORDER BY exclusion_pct ASC, county_id) AS bottom
           FROM groups)
SELECT g AS region, 'most' AS extreme, county_id, county_name, exclusion_pct FROM ranked WHERE top = 1
UNION ALL
SELECT g AS region, 'least' AS extreme, county_id, county_name, exclusion_pct FROM ranked WHERE bottom = 1"""

AREA_SCORECARD_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE, COUNTY_FACT_CTE) + """
SELECT county_id, county_name, region, formal_inclusion_pct,
       CASE WHEN formal_inclusion_pct >= 0.85 THEN 'High' WHEN formal_inclusion_pct >= 0.75 THEN 'Medium'
            ELSE 'Low' END AS inclusion_tier,
       agents_per_10k_pop, agent_density_tier
FROM county_fact"""

ACCESS_COMPOSITION_SQL = with_ctes(CLEAN_SURVEY_CTE) + """
, s AS (SELECT DISTINCT * FROM clean_survey),
l AS (SELECT county_id, survey_year, banked_pct * 100.0 AS banked,
             CASE WHEN (mobile_money_pct - banked_pct) * 100.0 < 0 THEN 0.0
                  ELSE (mobile_money_pct - banked_pct) * 100.0 END AS mobile_only,
             sacco_pct * 100.0 AS sacco, informal_only_pct * 100.0 AS informal_only,
             excluded_pct * 100.0 AS excluded
      FROM s)
SELECT *, banked + mobile_only + sacco + informal_only + excluded AS total FROM l"""

DENSITY_VS_INCLUSION_SQL = with_ctes(CLEAN_COUNTY_CTE, COUNTY_ONCE_CTE, CLEAN_AGENTS_CTE, DENSITY_JOIN_CTE) + """
SELECT county_name, region, agents_per_10k_pop, agent_density_tier,
       formal_inclusion_pct * 100.0 AS inclusion_percent, population_2024
FROM density_join"""

_BOX_CTE = """box AS (
  SELECT region, count(*) AS n,
         quantile_cont(formal_inclusion_pct, 0.25) AS q1, quantile_cont(formal_inclusion_pct, 0.5) AS median,
         quantile_cont(formal_inclusion_pct, 0.75) AS q3
  FROM county_once WHERE formal_inclusion_pct IS NOT NULL GROUP BY region),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM box)"""

REGIONAL_DISTRIBUTION_SQL = with_ctes(CLEAN_COUNTY_CTE, COUNTY_ONCE_CTE, _BOX_CTE) + """
SELECT f.region, CAST(row_number() OVER (ORDER BY f.median DESC, f.region) AS INTEGER) AS rank,
       f.n, f.q1, f.median, f.q3,
       min(c.formal_inclusion_pct) FILTER (WHERE c.formal_inclusion_pct >= f.lo) AS lower_whisker,
       max(c.formal_inclusion_pct) FILTER (WHERE c.formal_inclusion_pct <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE c.formal_inclusion_pct < f.lo OR c.formal_inclusion_pct > f.hi) AS outliers
FROM fences f JOIN county_once c ON c.region = f.region AND c.formal_inclusion_pct IS NOT NULL
GROUP BY f.region, f.n, f.q1, f.median, f.q3"""

IQR_OUTLIERS_SQL = with_ctes(CLEAN_COUNTY_CTE, COUNTY_ONCE_CTE, _BOX_CTE) + """
SELECT c.region, c.county_id, c.county_name, c.formal_inclusion_pct,
       CASE WHEN c.formal_inclusion_pct < f.lo THEN 'low' ELSE 'high' END AS side
FROM county_once c JOIN fences f ON c.region = f.region
WHERE c.formal_inclusion_pct < f.lo OR c.formal_inclusion_pct > f.hi"""

_PAIRS = ", ".join(f"('{a}', '{b}')" for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)
_LONG = " UNION ALL ".join(
    f"SELECT rid, '{c}' AS name, CAST({c} AS DOUBLE) AS v FROM src" for c in CORRELATION_COLUMNS)
INDICATOR_CORRELATIONS_SQL = with_ctes(CLEAN_COUNTY_CTE, COUNTY_ONCE_CTE, CLEAN_AGENTS_CTE, DENSITY_JOIN_CTE) + f"""
, src AS (SELECT row_number() OVER () AS rid, * FROM density_join),
long AS ({_LONG}),
pairs(x, y) AS (VALUES {_PAIRS}),
joined AS (SELECT p.x, p.y, a.v AS xv, b.v AS yv
           FROM pairs p JOIN long a ON a.name = p.x JOIN long b ON b.name = p.y AND b.rid = a.rid
           WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
stats AS (SELECT x, y, count(*) AS n, regr_sxx(yv, xv) AS sxx, regr_syy(yv, xv) AS syy,
                 regr_sxy(yv, xv) AS sxy FROM joined GROUP BY x, y)
SELECT p.x, p.y,
       CASE WHEN s.n < 2 OR s.sxx = 0 OR s.syy = 0 THEN NULL
            WHEN p.x = p.y THEN 1.0
            ELSE s.sxy / sqrt(s.sxx * s.syy) END AS r
FROM pairs p LEFT JOIN stats s ON s.x = p.x AND s.y = p.y"""

NATIONAL_KPIS_SQL = with_ctes(CLEAN_KPIS_CTE, KPIS_ONCE_CTE, CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE,
                              COUNTY_FACT_CTE) + """
SELECT 2024 AS year,
       (SELECT CAST(sum(total_txn_value_kes_b) AS BIGINT) FROM kpis_once WHERE year = 2024) AS total_value_kes_b,
       (SELECT CAST(sum(active_agents) AS BIGINT) FROM kpis_once WHERE year = 2024) AS active_agents,
       (SELECT sum(population_2024 * formal_inclusion_pct) / nullif(CAST(sum(population_2024) AS DOUBLE), 0)
        FROM county_fact WHERE population_2024 IS NOT NULL AND formal_inclusion_pct IS NOT NULL) AS inclusion_rate,
       (SELECT CAST(sum(excluded_population) AS BIGINT) FROM county_fact) AS excluded_population"""

INCLUSION_SPLIT_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE, COUNTY_FACT_CTE) + """
, t AS (SELECT CAST(sum(population_2024) AS BIGINT) AS pop, CAST(sum(excluded_population) AS BIGINT) AS excl
        FROM county_fact WHERE population_2024 IS NOT NULL AND excluded_population IS NOT NULL)
SELECT 'excluded' AS status, excl AS people, excl / nullif(CAST(pop AS DOUBLE), 0) AS share FROM t
UNION ALL
SELECT 'included', pop - excl, (pop - excl) / nullif(CAST(pop AS DOUBLE), 0) FROM t"""

CATEGORY_SHARES_SQL = with_ctes(CLEAN_SEGMENTS_CTE) + """
, s AS (SELECT DISTINCT * FROM clean_segments
        WHERE formal_inclusion_pct IS NOT NULL AND excluded_pct IS NOT NULL AND est_population_m IS NOT NULL),
t AS (SELECT category, sum(formal_inclusion_pct * est_population_m) AS i,
             sum(excluded_pct * est_population_m) AS e FROM s GROUP BY category)
SELECT category, 100.0 * i / nullif(i + e, 0) AS included_share, 100.0 * e / nullif(i + e, 0) AS excluded_share
FROM t"""

COUNTY_EXCLUSION_GAPS_SQL = with_ctes(CLEAN_SEGMENTS_CTE) + f"""
, s AS (SELECT county_id, lower(category) AS category, segment, excluded_pct FROM clean_segments
        WHERE excluded_pct BETWEEN 0 AND 1),
most AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY county_id, category ORDER BY excluded_pct DESC, segment) = 1),
least AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY county_id, category ORDER BY excluded_pct, segment) = 1),
gaps AS (SELECT county_id, category, m.segment AS most_excluded, m.excluded_pct AS highest_pct, l.segment AS least_excluded,
                l.excluded_pct AS lowest_pct, {round_sql('m.excluded_pct - l.excluded_pct', 4)} AS gap_pp
         FROM most m JOIN least l USING (county_id, category))
SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY gap_pp DESC, county_id) AS INTEGER) AS gap_rank FROM gaps"""

_SEGMENT_DIM_CTE = star.SEGMENT_DIM_CTE

SEGMENT_EXCLUSION_RANKING_SQL = with_ctes(CLEAN_SEGMENTS_CTE, _SEGMENT_DIM_CTE) + f"""
, rows AS (SELECT DISTINCT * FROM clean_segments),
rates AS (SELECT segment,
                 sum(excluded_pct * est_population_m) FILTER (WHERE excluded_pct IS NOT NULL AND est_population_m IS NOT NULL)
                 / nullif(sum(est_population_m) FILTER (WHERE excluded_pct IS NOT NULL AND est_population_m IS NOT NULL), 0)
                   AS excluded_pct
          FROM rows GROUP BY segment)
SELECT d.segment, d.category,
       CAST(row_number() OVER (ORDER BY r.excluded_pct DESC NULLS LAST, d.segment) AS INTEGER) AS rank,
       r.excluded_pct, 0.099 AS national_rate, {round_sql('r.excluded_pct / 0.099', 3)} AS relative_index,
       d.primary_barrier
FROM seg_dim d LEFT JOIN rates r USING (segment)"""

COUNTY_YEAR_ROLLUP_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
, flows AS (SELECT county_id, year, sum(txn_volume_m) AS volume_m, sum(txn_value_kes_b) AS value_kes_b,
                   sum(agent_cico_volume_m) AS cico_volume_m, sum(agent_cico_value_kes_b) AS cico_value_kes_b,
                   count(DISTINCT provider) AS providers
            FROM latest_returns GROUP BY county_id, year),
stocks AS (SELECT county_id, year, CAST(sum(active_agents) AS BIGINT) AS active_agents,
                  sum(registered_accounts_m) AS registered_m, sum(active_accounts_m) AS active_m
           FROM (SELECT * FROM latest_returns
                 QUALIFY row_number() OVER (PARTITION BY provider, county_id, year ORDER BY month DESC) = 1)
           GROUP BY county_id, year)
SELECT f.county_id, f.year, volume_m, value_kes_b, cico_volume_m, cico_value_kes_b, active_agents,
       registered_m, active_m, providers
FROM flows f JOIN stocks s USING (county_id, year)"""

MONTHLY_YOY_GROWTH_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
, cells AS (SELECT county_id, year, month, sum(txn_value_kes_b) AS value_kes_b
            FROM latest_returns GROUP BY county_id, year, month)
SELECT c.county_id, c.year, c.month, c.value_kes_b, p.value_kes_b AS prev_value_kes_b,
       (c.value_kes_b - p.value_kes_b) / nullif(p.value_kes_b, 0) AS growth
FROM cells c LEFT JOIN cells p ON p.county_id = c.county_id AND p.month = c.month AND p.year = c.year - 1"""

ANNUAL_VS_MONTHLY_GAP_SQL = with_ctes(CLEAN_KPIS_CTE, KPIS_ONCE_CTE, CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
, monthly AS (SELECT county_id, year, sum(txn_value_kes_b) AS value_kes_b FROM latest_returns GROUP BY ALL)
SELECT coalesce(a.county_id, m.county_id) AS county_id, coalesce(a.year, m.year) AS year,
       a.total_txn_value_kes_b AS annual_kes_b, m.value_kes_b AS monthly_kes_b,
       m.value_kes_b / nullif(CAST(a.total_txn_value_kes_b AS DOUBLE), 0) AS ratio
FROM (SELECT county_id, year, total_txn_value_kes_b FROM kpis_once) a
FULL OUTER JOIN monthly m ON a.county_id = m.county_id AND a.year = m.year"""

FILL_MONTHLY_GAPS_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
, r AS (SELECT provider, county_id, year, month, txn_volume_m, year * 12 + month AS t FROM latest_returns),
known AS (SELECT provider, county_id, t, txn_volume_m AS y FROM r WHERE txn_volume_m IS NOT NULL)
SELECT r.provider, r.county_id, r.year, r.month, r.txn_volume_m,
       CASE WHEN r.txn_volume_m IS NOT NULL THEN r.txn_volume_m
            WHEN p.y IS NOT NULL AND n.y IS NOT NULL
              THEN p.y + (n.y - p.y) * CAST(r.t - p.t AS DOUBLE) / CAST(n.t - p.t AS DOUBLE)
            ELSE coalesce(p.y, n.y) END AS volume_filled
FROM r
ASOF LEFT JOIN known p ON r.provider = p.provider AND r.county_id = p.county_id AND r.t >= p.t
ASOF LEFT JOIN known n ON r.provider = n.provider AND r.county_id = n.county_id AND r.t <= n.t"""

RECOMPUTE_KPI_GROWTH_SQL = """
WITH rows AS (SELECT DISTINCT County_ID AS county_id, Year AS year, Total_Txn_Value_KES_B AS v,
                     Total_Txn_Volume_M AS m, YoY_Value_Growth_pct AS reported,
                     YoY_Volume_Growth_pct, Active_Agents, Registered_Accounts_M, Active_Accounts_M,
                     Formal_Inclusion_pct, GDP_KES_T, Mobile_Money_GDP_pct
              FROM annual_kpis),
prev AS (SELECT county_id, year + 1 AS year, count(*) AS n, max(v) AS pv, max(m) AS pm FROM rows GROUP BY ALL)
SELECT r.county_id, r.year,
       CASE WHEN p.n = 1 THEN (r.v - p.pv) / nullif(CAST(p.pv AS DOUBLE), 0) END AS value_growth,
       CASE WHEN p.n = 1 THEN (r.m - p.pm) / nullif(CAST(p.pm AS DOUBLE), 0) END AS volume_growth,
       r.reported AS reported_value_growth
FROM rows r LEFT JOIN prev p ON p.county_id = r.county_id AND p.year = r.year"""

TOP_COUNTIES_BY_VALUE_SQL = with_ctes(CLEAN_KPIS_CTE, KPIS_ONCE_CTE, CLEAN_COUNTY_CTE) + """
, names AS (SELECT county_id, county_name FROM clean_county
            QUALIFY row_number() OVER (PARTITION BY county_id ORDER BY county_name NULLS FIRST, region NULLS FIRST,
                                       population_2024 NULLS FIRST, high_inclusion_flag NULLS FIRST) = 1),
ranked AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_txn_value_kes_b DESC, county_id)
                             AS INTEGER) AS rank, county_id, total_txn_value_kes_b
           FROM kpis_once WHERE total_txn_value_kes_b IS NOT NULL)
SELECT r.year, r.rank, r.county_id, n.county_name, r.total_txn_value_kes_b
FROM ranked r LEFT JOIN names n USING (county_id) WHERE r.rank <= 10"""

DUPLICATE_RETURNS_REPORT_SQL = """
WITH per_key AS (
  SELECT Provider AS provider, County_ID, Year, Month, count(DISTINCT Return_ID) AS ids FROM mobile_returns GROUP BY ALL),
totals AS (SELECT Provider AS provider, count(*) AS rows FROM mobile_returns GROUP BY ALL),
distinct_rows AS (SELECT Provider AS provider, count(*) AS d FROM (SELECT DISTINCT * FROM mobile_returns) GROUP BY ALL)
SELECT t.provider, t.rows, t.rows - d.d AS exact_repeats, k.keys, k.resubmitted_keys, k.ids - k.keys AS extra_submissions
FROM totals t JOIN distinct_rows d USING (provider)
JOIN (SELECT provider, count(*) AS keys, count(*) FILTER (WHERE ids > 1) AS resubmitted_keys,
             CAST(sum(ids) AS BIGINT) AS ids FROM per_key GROUP BY provider) k USING (provider)"""

PROVIDER_MARKET_SHARE_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
, per AS (SELECT year, provider, sum(txn_value_kes_b) AS value_kes_b, sum(txn_volume_m) AS volume_m,
                 count(*) AS returns FROM latest_returns GROUP BY year, provider),
tot AS (SELECT year, sum(value_kes_b) AS tv, sum(volume_m) AS tq FROM per GROUP BY year)
SELECT p.year,
       CAST(row_number() OVER (PARTITION BY p.year ORDER BY p.value_kes_b DESC NULLS LAST, p.provider) AS INTEGER)
         AS rank,
       p.provider, p.value_kes_b, p.volume_m, p.returns, p.value_kes_b / nullif(t.tv, 0) AS value_share,
       p.volume_m / nullif(t.tq, 0) AS volume_share
FROM per p JOIN tot t USING (year)"""

REPORTING_LAG_SQL = with_ctes(CLEAN_RETURNS_CTE) + f"""
, lags AS (SELECT provider, year,
                  date_diff('day', last_day(make_date(year, month, 1)), CAST(submitted_at AS DATE)) AS lag_days
           FROM (SELECT DISTINCT * FROM clean_returns))
SELECT provider, year, count(*) AS returns, quantile_cont(lag_days, 0.5) AS median_lag_days,
       quantile_cont(lag_days, 0.9) AS p90_lag_days,
       avg(CASE WHEN lag_days > {LATE_AFTER_DAYS} THEN 1.0 ELSE 0.0 END) AS late_share
FROM lags GROUP BY provider, year"""

AGENT_COVERAGE_GAPS_SQL = with_ctes(CLEAN_COUNTY_CTE, COUNTY_ONCE_CTE, CLEAN_AGENTS_CTE, DENSITY_JOIN_CTE) + """
, rated AS (SELECT * FROM density_join WHERE formal_inclusion_pct IS NOT NULL),
med AS (SELECT region, quantile_cont(formal_inclusion_pct, 0.5) AS m FROM rated GROUP BY region)
SELECT r.county_id, r.county_name, r.region, r.agents_per_10k_pop, r.formal_inclusion_pct,
       med.m AS region_median_inclusion, med.m - r.formal_inclusion_pct AS inclusion_gap
FROM rated r JOIN med ON r.region = med.region
WHERE r.agent_density_tier = 'Low' AND r.agents_per_10k_pop IS NOT NULL AND r.formal_inclusion_pct < med.m"""

BARRIER_BREAKDOWN_SQL = with_ctes(CLEAN_SEGMENTS_CTE) + """
, seg AS (SELECT DISTINCT * FROM clean_segments),
per AS (SELECT category, primary_barrier, sum(excluded_count_m) AS excluded_m, count(*) AS segments
        FROM seg WHERE excluded_count_m IS NOT NULL GROUP BY category, primary_barrier),
tot AS (SELECT category, sum(excluded_m) AS t FROM per GROUP BY category)
SELECT p.category, p.primary_barrier, p.excluded_m, p.segments, p.excluded_m / nullif(t.t, 0) AS share
FROM per p JOIN tot t ON p.category IS NOT DISTINCT FROM t.category"""

PROVIDER_COUNTY_REACH_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
, cells AS (SELECT provider, year, county_id, sum(txn_value_kes_b) AS v FROM latest_returns
            GROUP BY provider, year, county_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY provider, year ORDER BY v DESC, county_id) AS rk
           FROM cells WHERE v IS NOT NULL),
per AS (SELECT provider, year, count(*) AS counties, sum(v) AS value_kes_b FROM cells GROUP BY provider, year)
SELECT p.provider, p.year, p.counties, p.value_kes_b, r.county_id AS top_county_id, r.v AS top_county_value_kes_b,
       r.v / nullif(p.value_kes_b, 0) AS top_county_share
FROM per p LEFT JOIN ranked r ON r.provider = p.provider AND r.year = p.year AND r.rk = 1"""

AGENT_GROWTH_CTE = """growth_rows AS (
  SELECT county_id, py AS from_year, year AS to_year, pa AS agents_from, active_agents AS agents_to,
         (active_agents - pa) / nullif(CAST(pa AS DOUBLE), 0) AS agent_growth,
         formal_inclusion_pct - pi AS inclusion_change
  FROM (SELECT *, lag(year) OVER w AS py, lag(active_agents) OVER w AS pa, lag(formal_inclusion_pct) OVER w AS pi
        FROM kpis_once WHERE active_agents IS NOT NULL AND formal_inclusion_pct IS NOT NULL
        WINDOW w AS (PARTITION BY county_id ORDER BY year, active_agents, formal_inclusion_pct))
  WHERE py IS NOT NULL)"""
AGENT_GROWTH_VS_INCLUSION_SQL = with_ctes(CLEAN_KPIS_CTE, KPIS_ONCE_CTE, AGENT_GROWTH_CTE) + "SELECT * FROM growth_rows"

# The fits' p-value needs Student's t distribution, which DuckDB lacks, so these
# statements give every other column; tests check p against the t distribution.
_FIT_COLUMNS_SQL = """
SELECT region, n, slope, intercept, r,
       CASE WHEN n >= 3 AND r IS NOT NULL AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t
FROM (SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region, regr_count(y, x) AS n,
             CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
             CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0
                  THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END AS intercept,
             CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0
                  THEN regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) END AS r
      FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ROLLUP (region))"""

DENSITY_INCLUSION_FIT_WITHOUT_P_SQL = with_ctes(
    CLEAN_COUNTY_CTE, COUNTY_ONCE_CTE, CLEAN_AGENTS_CTE, DENSITY_JOIN_CTE) + """
, points AS (SELECT region, agents_per_10k_pop AS x, formal_inclusion_pct AS y FROM density_join)""" + _FIT_COLUMNS_SQL

REGIONAL_GROWTH_FIT_WITHOUT_P_SQL = with_ctes(
    CLEAN_KPIS_CTE, KPIS_ONCE_CTE, AGENT_GROWTH_CTE, CLEAN_COUNTY_CTE, star.DIM_COUNTY_CTE) + """
, points AS (SELECT d.region, g.agent_growth AS x, g.inclusion_change AS y
             FROM growth_rows g LEFT JOIN dim_county d USING (county_id))""" + _FIT_COLUMNS_SQL

COUNTY_INCLUSION_PACE_WITHOUT_P_SQL = with_ctes(CLEAN_SURVEY_CTE) + """
, pts AS (SELECT county_id, CAST(survey_year AS DOUBLE) AS x, formal_access_pct AS y
          FROM (SELECT DISTINCT * FROM clean_survey) WHERE formal_access_pct BETWEEN 0 AND 1),
aside AS (SELECT county_id, count(*) FILTER (formal_access_pct NOT BETWEEN 0 AND 1) AS rates_set_aside
          FROM (SELECT DISTINCT * FROM clean_survey) GROUP BY county_id),
agg AS (SELECT county_id, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
               regr_sxy(y, x) AS sxy, regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay FROM pts GROUP BY county_id),
fit AS (SELECT county_id, n,
               CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
               CASE WHEN n >= 2 AND sxx > 0 THEN ay - sxy / sxx * ax END AS intercept,
               CASE WHEN n >= 2 AND sxx > 0 THEN sxy / nullif(sqrt(sxx * syy), 0) END AS r FROM agg)
SELECT county_id, n, slope AS access_gain_per_year, intercept, r,
       CASE WHEN n >= 3 AND r IS NOT NULL AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t,
       rates_set_aside
FROM fit JOIN aside USING (county_id)"""

PROVIDER_REPORTING_COMPLETENESS_SQL = """
WITH m AS (SELECT DISTINCT Provider AS provider, County_ID AS county_id, Year AS year, Month AS month
           FROM mobile_returns WHERE Month BETWEEN 1 AND 12),
per AS (SELECT provider, county_id, year, count(*) AS months_filed, list(month) AS ms FROM m
        GROUP BY provider, county_id, year)
SELECT provider, county_id, year, months_filed, 12 - months_filed AS months_missing,
       CAST(list_min(list_filter(range(1, 13), lambda x: NOT list_contains(ms, x))) AS INTEGER) AS first_missing
FROM per"""
