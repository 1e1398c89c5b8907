"""What drives adoption and inclusion, and what to expect of the coming year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kipimo.operators.stats import pearson, t_test_p
from kipimo.plans import clean, reports
from kipimo.plans.clean import CLEAN_AGENTS_CTE, CLEAN_COUNTY_CTE, CLEAN_KPIS_CTE
from kipimo.plans.sql_text import with_ctes
from kipimo.session import ship_package


# ---------------------------------------------------------------- growth

def growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's growth in value, split into more active accounts, more use of each and larger transactions.

    The parts share the change by their logarithmic growth, so they add up to it.
    Rows without a county are national.
    """
    yearly = reports.county_year_rollup(spark, tables_dir).groupingSets(
        [["county_id", "year"], ["year"]], "county_id", "year").agg(
        F.sum("value_kes_b").alias("v"), F.sum("volume_m").alias("t"), F.sum("active_m").alias("a"))
    # A county has one row for each year, so its window partition stays small.
    by_year = Window.partitionBy("county_id").orderBy("year")
    pairs = yearly.withColumns({f"{c}0": F.lag(c).over(by_year) for c in ("year", "v", "t", "a")}).where("year0 = year - 1")
    known = reduce(Column.__and__, [F.col(c) > 0 for c in ("v", "t", "a", "v0", "t0", "a0")])
    change = F.col("v") - F.col("v0")
    mean = F.when(F.col("v") == F.col("v0"), F.col("v0")).otherwise(F.try_divide(change, F.ln(F.try_divide("v", "v0"))))

    def part(growth: Column) -> Column:
        return F.when(known, mean * F.ln(growth))

    usage, size = F.try_divide("t", "a"), F.try_divide("v", "t")
    return pairs.select(
        "county_id", "year", F.when(known, change).alias("change_kes_b"), part(F.try_divide("a", "a0")).alias("from_accounts_kes_b"),
        part(F.try_divide(usage, F.try_divide("t0", "a0"))).alias("from_usage_kes_b"),
        part(F.try_divide(size, F.try_divide("v0", "t0"))).alias("from_size_kes_b"))


# ---------------------------------------------------------------- inclusion

DRIVERS = ("agent_density", "income", "rural")
# Below this determinant of their correlations, one driver follows linearly from the others.
LEAST_DETERMINANT = 1e-12


def driver_rows(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Inclusion and its possible drivers, a row for each county and agent row with the same name."""
    gdp = clean.cleaned_kpis(spark, tables_dir).distinct().where(F.col("year") == year).groupBy("county_id").agg(
        F.avg("gdp_kes_t").alias("gdp"))
    agents = clean.cleaned_agents(spark, tables_dir).select("county_name", "agents_per_10k_pop", "settlement_type")
    rows = clean.cleaned_county(spark, tables_dir).distinct().join(agents, "county_name").join(gdp, "county_id", "left")
    return rows.select(
        F.col("formal_inclusion_pct").alias("y"), F.col("agents_per_10k_pop").alias("agent_density"),
        F.try_divide("gdp", F.col("population_2024").cast("double")).alias("income"),
        (F.col("settlement_type") == "Rural").cast("double").alias("rural")).where("y between 0 and 1").dropna()


def standardised_fit(rows: DataFrame, y: str, drivers: tuple[str, str, str]) -> DataFrame:
    """The least-squares fit of ``y`` on three drivers, all scaled to mean 0 and deviation 1.

    One aggregate gives the correlations, from which the coefficients follow:
    with scaled variables they solve R * beta = r. Output: one row for each
    driver with n, r_alone, beta, t and p, NULL where undefined.
    """
    ship_package(rows.sparkSession)
    a, b, c = drivers
    pairs = {(a, b): "ab", (a, c): "ac", (b, c): "bc"}
    sums = rows.agg(F.count("*").alias("n"), *[pearson(x, y).alias(f"y{i}") for i, x in enumerate(drivers)],
                    *[pearson(*pair).alias(name) for pair, name in pairs.items()])
    r = lambda i, j: F.col(pairs[tuple(drivers[k] for k in sorted((i, j)))])
    ab, ac, bc = F.col("ab"), F.col("ac"), F.col("bc")
    det = 1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc
    sums = sums.withColumn("det", F.when((F.col("n") >= 5) & (det > LEAST_DETERMINANT), det))

    def inverse(i: int, j: int) -> Column:
        """An element of the inverse of the drivers' correlation matrix."""
        k = 3 - i - j if i != j else None
        others = [m for m in range(3) if m != i]
        return (1 - r(*others) * r(*others) if i == j else r(i, k) * r(k, j) - r(i, j)) / F.col("det")

    beta = [sum((inverse(i, j) * F.col(f"y{j}") for j in range(1, 3)), inverse(i, 0) * F.col("y0")) for i in range(3)]
    sums = sums.withColumns({f"beta{i}": value for i, value in enumerate(beta)})
    unexplained = 1 - sum((F.col(f"beta{i}") * F.col(f"y{i}") for i in range(1, 3)), F.col("beta0") * F.col("y0"))
    fits = sums.select("n", F.inline(F.array(*[F.struct(
        F.lit(name).alias("driver"), F.col(f"y{i}").alias("r_alone"), F.col(f"beta{i}").alias("beta"),
        F.when(unexplained > LEAST_DETERMINANT, F.col(f"beta{i}") / F.sqrt(unexplained * inverse(i, i) / (F.col("n") - 4))).alias("t"))
        for i, name in enumerate(drivers)])))
    p = F.when(F.col("t").isNotNull(), t_test_p(F.col("t"), (F.col("n") - 4).cast("double")))
    return fits.select("driver", "n", "r_alone", "beta", "t", p.alias("p"))


def inclusion_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether agent density still goes with formal inclusion once income and rurality are held equal."""
    return standardised_fit(driver_rows(spark, tables_dir), "y", DRIVERS)


# ---------------------------------------------------------------- forecast

FORECAST_YEARS = (2024, 2025)
LEAST_MONTHS = 24
TREND_MONTHS = 36


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """Forecast a year's months from those before it: each county's line through its last three years, times the season.

    ``monthly`` has (county_id, year, month, value). A month's season is its share
    of the value that the lines give it, over all counties, since one county's
    few years tell it poorly. Forecasts below 0 become 0.
    """
    number = F.col("year") * 12 + F.col("month") - 1 - year * 12
    # A county has one row for each month, so its window partition stays small.
    county = Window.partitionBy("county_id")
    past = monthly.where((F.col("year") < year) & F.col("value").isNotNull()).withColumn("x", number.cast("double"))
    past = past.withColumns({"known": F.count("*").over(county), "last": F.max("x").over(county)})
    recent = past.where((F.col("known") >= LEAST_MONTHS) & (F.col("x") > F.col("last") - TREND_MONTHS))
    slope = F.coalesce(F.nanvl(F.regr_slope("value", "x"), F.lit(0.0)), F.lit(0.0))
    lines = recent.groupBy("county_id").agg(slope.alias("slope"), F.avg("x").alias("mid_x"), F.avg("value").alias("mid"))
    line = F.greatest(F.col("mid") + F.col("slope") * (F.col("x") - F.col("mid_x")), F.lit(0.0))
    season = recent.join(lines, "county_id").groupBy("month").agg(F.try_divide(F.sum("value"), F.sum(line)).alias("season"))
    months = lines.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn("x", (F.col("month") - 1).cast("double"))
    return months.join(F.broadcast(season), "month", "left").select(  # twelve rows
        "county_id", F.lit(year).alias("year"), "month",
        F.greatest(line * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("forecast_kes_b"))


def forecast_county_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county's monthly transaction value in the coming year, and in the last known one as a test."""
    monthly = clean.cleaned_latest(spark, tables_dir, ["txn_value_kes_b"]).groupBy("county_id", "year", "month").agg(
        F.sum("txn_value_kes_b").alias("value"))
    first, second = (forecast_year(monthly, year) for year in FORECAST_YEARS)
    return first.unionByName(second).join(monthly, ["county_id", "year", "month"], "left").select(
        "county_id", "year", "month", "forecast_kes_b", F.col("value").alias("actual_kes_b"))


# ---------------------------------------------------------------- reference SQL

GROWTH_DRIVERS_SQL = f"""WITH rollup_rows AS ({reports.COUNTY_YEAR_ROLLUP_SQL}),
yearly AS (
  SELECT county_id, year, value_kes_b AS v, volume_m AS t, active_m AS a FROM rollup_rows
  UNION ALL SELECT NULL, year, sum(value_kes_b), sum(volume_m), sum(active_m) FROM rollup_rows GROUP BY year),
pairs AS (
  SELECT n.county_id, n.year, n.v, n.t, n.a, o.v AS v0, o.t AS t0, o.a AS a0,
         n.v > 0 AND n.t > 0 AND n.a > 0 AND o.v > 0 AND o.t > 0 AND o.a > 0 AS known
  FROM yearly n JOIN yearly o ON n.county_id IS NOT DISTINCT FROM o.county_id AND n.year = o.year + 1),
means AS (SELECT *, CASE WHEN NOT known THEN NULL WHEN v = v0 THEN v0 ELSE (v - v0) / ln(v / v0) END AS l FROM pairs)
SELECT county_id, year, CASE WHEN known THEN v - v0 END AS change_kes_b,
       CASE WHEN known THEN l * ln(a / a0) END AS from_accounts_kes_b,
       CASE WHEN known THEN l * ln((t / a) / (t0 / a0)) END AS from_usage_kes_b,
       CASE WHEN known THEN l * ln((v / t) / (v0 / t0)) END AS from_size_kes_b
FROM means"""

DRIVER_ROWS_SQL = with_ctes(CLEAN_COUNTY_CTE, CLEAN_AGENTS_CTE, CLEAN_KPIS_CTE) + """
, gdp AS (SELECT county_id, avg(gdp_kes_t) AS gdp FROM (SELECT DISTINCT * FROM clean_kpis) WHERE year = 2024 GROUP BY county_id),
joined AS (
  SELECT c.formal_inclusion_pct AS y, a.agents_per_10k_pop AS agent_density, g.gdp / nullif(c.population_2024, 0) AS income,
         CASE WHEN a.settlement_type = 'Rural' THEN 1.0::DOUBLE WHEN a.settlement_type IS NOT NULL THEN 0.0 END AS rural
  FROM (SELECT DISTINCT * FROM clean_county) c JOIN clean_agents a USING (county_name) JOIN gdp g ON g.county_id = c.county_id)
SELECT * FROM joined WHERE y BETWEEN 0 AND 1 AND agent_density IS NOT NULL AND income IS NOT NULL AND rural IS NOT NULL"""
