"""Profiles, summaries, exact quantiles, box plots, correlation and line fits."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from kipimo.session import checkpoint_dir, ship_package

_FLOATING = (T.DoubleType, T.FloatType)
BROADCAST_BOUNDS = 500_000


def _missing(df: DataFrame, name: str) -> Column:
    field = df.schema[name]
    cond = F.col(name).isNull()
    if isinstance(field.dataType, _FLOATING):
        cond = cond | F.isnan(F.col(name))
    return cond


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, row count and filled (neither NULL nor NaN) count per column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~_missing(df, c)).alias(f"_f{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(df.schema[c].dataType.typeName()).alias("data_type"),
                        F.col("_rows").cast("long").alias("row_count"),
                        F.col(f"_f{i}").cast("long").alias("non_null"))
               for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing (NULL or NaN) cells per column, all columns in one pass."""
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(f"_m{i}").cast("long").alias("missing"))
               for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*entries)))


def value_frequencies(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Each distinct value of each column with its row count; NULL is a value of its own.

    The columns are stacked into (column, value) pairs and counted in one
    aggregate with map-side combine.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in cols])
    return (df.select(F.inline(pairs))
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows"))


def distinct_values(df: DataFrame, col: str, order_by: str | None = None) -> DataFrame:
    """The distinct values of a column: sorted, or with ``order_by`` in order of first appearance.

    First appearance is the smallest ``order_by`` (for example a row position
    captured at ingest) among a value's rows; an aggregate, so repeated values
    combine map-side. NULL is a value of its own.
    """
    if order_by is None:
        return df.select(col).distinct().orderBy(F.asc_nulls_first(col))
    first = df.groupBy(col).agg(F.min(order_by).alias("_first"))
    return first.orderBy("_first", F.asc_nulls_first(col)).select(col)


def stack_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                  name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long format: one (by..., column name, value as double) row per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
                      for c in cols])
    return df.select(*by, F.inline(pairs))


def _ranked_over_groups(rows: DataFrame, by: list[str]) -> DataFrame:
    """Distinct values of (by, j) groups with their counts and the 0-based rank of each value's
    last copy, computed without gathering a group in one task.

    The distinct (group, value) pairs are range-partitioned by a global sort
    and stored, so partitions are fixed; each partition's per-group totals give
    the offset of that partition within the group, and a running sum inside the
    partition gives the rank. A window slice is one group's part of one range
    partition, so its size is bounded by the partition size.
    """
    counted = rows.groupBy(*by, "j", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ordered = counted.orderBy(*by, "j", "_v").checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    totals = tagged.groupBy("_pid", *by, "j").agg(F.sum("_c").alias("_s"))
    earlier = Window.partitionBy(*by, "j").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *by, "j", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid", *by, "j").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    ranked = tagged.withColumn("_run", F.sum("_c").over(inside)).join(offsets, ["_pid", *by, "j"])
    return ranked.select(*by, "j", "_v", "_c", (F.col("_off") + F.col("_run") - 1).alias("_hi"))


def _with_bounds(rows: DataFrame, bounds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows with the bounds of their group, which are sent to them: dealt out by group, a whole group would be in one task."""
    return rows.join(F.broadcast(bounds) if bounds.count() <= BROADCAST_BOUNDS else bounds, list(by), "inner")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    accuracy: int = 10000, prefix: str = "q",
                    extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Exact quantiles (linear between order statistics at p*(n-1)) per group.

    ``percentile`` keeps every distinct value of a group in one task's memory,
    which does not survive a group holding billions of rows. This operator
    narrows the search instead:

    1. one aggregate gives n and approximate quantiles just below and above
       each p (``percentile_approx``, rank error at most n/accuracy);
    2. one pass counts the values below each lower bound and keeps only the
       band of values between the bounds (about 4n/accuracy per quantile);
    3. the band is ranked, and the order statistics at p*(n-1) are read off.

    Ranking works on distinct values and their counts, so heavy ties never
    put many rows into one window. If a band turns out not to contain the
    needed ranks (possible only when the approximation is off), that group and
    quantile is ranked over all of its distinct values by a distributed sort,
    so the result is always exact and no task holds a whole group. NULL and NaN values are
    ignored; a group with no values gets NULL quantiles. Output: by columns,
    ``n``, one column per p named ``{prefix}{i}``, and any ``extra_aggs``
    (named aggregate columns over ``_v``, the value as a double, computed in
    the first pass).

    The filtered input is persisted for the passes and released once the
    small result (one row per group) is stored in the checkpoint folder.
    """
    probs = [float(p) for p in probs]
    eps = 2.0 / accuracy
    base = df.select(*by, F.col(value).cast("double").alias("_v"))
    base = base.where(F.col("_v").isNotNull() & ~F.isnan("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    edges = [max(0.0, p - eps) for p in probs] + [min(1.0, p + eps) for p in probs]
    stats = base.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("_v", edges, accuracy).alias("_edges"),
                                  *extra_aggs)
    extra = [c for c in stats.columns if c not in (*by, "n", "_edges")]
    m = len(probs)
    specs = F.array(*[F.struct(F.lit(j).alias("j"), F.lit(p).alias("p"),
                               F.col("_edges")[j].alias("lo"), F.col("_edges")[j + m].alias("hi"))
                      for j, p in enumerate(probs)])
    bounds = (stats.select(*by, "n", *extra, F.inline(specs))
                   .withColumn("_pos", F.col("p") * (F.col("n") - 1))
                   .withColumn("k", F.floor("_pos").cast("long"))
                   .withColumn("frac", F.col("_pos") - F.col("k"))
                   .withColumn("need", F.when((F.col("frac") > 0) & (F.col("k") + 1 <= F.col("n") - 1),
                                              F.lit(2)).otherwise(F.lit(1))))
    # One row per group and quantile, read by four later steps. Stored once, so
    # the approximate pass runs once and every step sees the same bounds (a
    # recomputed sketch may merge in another order and move slightly).
    checkpoint_dir(df.sparkSession)
    bounds = bounds.checkpoint(eager=True)
    # Rows meet every quantile spec of their group; only band rows survive the filter.
    joined = _with_bounds(base, bounds, by)
    in_band = (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))
    counts = joined.groupBy(*by, "j").agg(F.count_if(F.col("_v") < F.col("lo")).alias("below"),
                                          F.count_if(in_band).alias("inband"))
    checked = (bounds.join(counts, [*by, "j"], "left")
                     .withColumn("ok", (F.col("below") <= F.col("k"))
                                 & (F.col("below") + F.col("inband") >= F.col("k") + F.col("need"))))
    checked = checked.checkpoint(eager=True)
    # Ranks are taken over distinct values with their multiplicities, so a value
    # repeated across a large share of a group collapses map-side to one row.
    # Narrow path: only the band's distinct values, ranked after ``below``.
    band = (joined.where(in_band).groupBy(*by, "j", "_v").agg(F.count(F.lit(1)).alias("_c"))
                  .join(checked.where("ok").select(*by, "j", "below"), [*by, "j"]))
    run = Window.partitionBy(*by, "j").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = band.withColumn("_hi", F.col("below") + F.sum("_c").over(run) - 1)
    failed = checked.where(~F.col("ok")).select(*by, "j")
    if failed.limit(1).count():
        ranked = ranked.select(*by, "j", "_v", "_c", "_hi").unionByName(
            _ranked_over_groups(joined.join(failed, [*by, "j"]), list(by)))
    ranked = ranked.withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    def covers(rank: Column) -> Column:
        return (F.col("_lo") <= rank) & (F.col("_hi") >= rank)

    picks = (ranked.join(bounds.select(*by, "j", "k"), [*by, "j"])
                   .where(covers(F.col("k")) | covers(F.col("k") + 1))
                   .groupBy(*by, "j")
                   .agg(F.max(F.when(covers(F.col("k")), F.col("_v"))).alias("_a"),
                        F.max(F.when(covers(F.col("k") + 1), F.col("_v"))).alias("_b")))
    valued = (bounds.join(picks, [*by, "j"], "left")
                    .withColumn("_q", F.when(F.col("need") == 2,
                                             F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("frac"))
                                .otherwise(F.col("_a"))))
    wide = valued.groupBy(*by).agg(F.first("n").alias("n"),
                                   *[F.max(F.when(F.col("j") == j, F.col("_q"))).alias(f"{prefix}{j}")
                                     for j in range(m)],
                                   *[F.first(c).alias(c) for c in extra])
    wide = wide.checkpoint(eager=True)
    base.unpersist()
    return wide


def describe_numeric(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, exact q1/median/q3 and max per numeric column.

    Columns are stacked into one long (column, value) frame so that a single
    aggregate and a single quantile pass serve all of them.
    """
    long = stack_columns(df, cols)
    moments = [F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"),
               F.min("_v").alias("min"), F.max("_v").alias("max")]
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"], accuracy=accuracy,
                            extra_aggs=moments).withColumnRenamed("n", "count")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _ord int")
    out = (names.join(quart, "column_name", "left")
                .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                        "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
                        "max", "_ord"))
    return out.orderBy("_ord").drop("_ord")


def group_medians(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per group, highest median first (ties by group).

    Uses the banded exact quantile, so a group holding most of the rows is
    never ranked whole in one task.
    """
    med = exact_quantiles(df, value, [0.5], by=[group], accuracy=accuracy)
    return med.select(group, "n", F.col("q0").alias("median")).orderBy(
        F.desc_nulls_last("median"), F.asc(group))


def box_summary(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """The numbers of a box plot per group: n, quartiles, 1.5-IQR whiskers, outlier count.

    A whisker ends at the furthest observation inside its fence, never inside
    the box; observations beyond the whiskers are outliers.
    """
    vals = df.select(group, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    q = exact_quantiles(vals, "_v", [0.25, 0.5, 0.75], by=[group], accuracy=accuracy)
    q = (q.select(group, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                  F.col("q2").alias("q3"))
          .withColumn("_iqr", F.col("q3") - F.col("q1"))
          .withColumn("_lo", F.col("q1") - F.lit(1.5) * F.col("_iqr"))
          .withColumn("_hi", F.col("q3") + F.lit(1.5) * F.col("_iqr")))
    fences = q.select(group, "_lo", "_hi")
    whiskers = (vals.join(fences, group)
                    .groupBy(group)
                    .agg(F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
                         F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
                         F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")))
                          .alias("outliers")))
    return q.join(whiskers, group).select(group, "n", "q1", "median", "q3", "lower_whisker",
                                          "upper_whisker", F.col("outliers").cast("long"))


def iqr_fences(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Per group: the low and high fences q1 - 1.5 IQR and q3 + 1.5 IQR."""
    vals = df.select(group, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    q = exact_quantiles(vals, "_v", [0.25, 0.75], by=[group], accuracy=accuracy)
    iqr = F.col("q1") - F.col("q0")
    return q.select(group, (F.col("q0") - F.lit(1.5) * iqr).alias("low_fence"),
                    (F.col("q1") + F.lit(1.5) * iqr).alias("high_fence"))


def iqr_outliers(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Rows beyond their group's fences, with ``side`` 'low' or 'high'."""
    fences = iqr_fences(df, group, value, accuracy)
    v = F.col(value)
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    return (df.join(fences, group).withColumn("side", side).where(F.col("side").isNotNull())
              .drop("low_fence", "high_fence"))


def pearson(x: str, y: str) -> Column:
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.when(F.regr_count(F.col(y), F.col(x)) >= 2,
                  F.try_divide(sxy, F.sqrt(sxx * syy)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (x, y), over rows where both are present.

    One aggregate computes the upper triangle (regr_* skip rows where either
    side is NULL); the lower triangle mirrors it, so r(x, y) = r(y, x) exactly.
    A constant column or fewer than two rows gives NULL instead of an error;
    the diagonal is 1 wherever r is defined.
    """
    src = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    src = src.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in cols])
    aggs = []
    for i, x in enumerate(cols):
        aggs.append(F.when((F.count(x) >= 2) & (F.var_pop(x) > 0), F.lit(1.0)).alias(f"_r{i}_{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(pearson(x, cols[j]).alias(f"_r{i}_{j}"))
    wide = src.agg(*aggs)
    entries = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                    F.col(f"_r{a}_{b}").alias("r")))
    return wide.select(F.inline(F.array(*entries)))


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """1 / (1 + d1 / (1 + d2 / (1 + ...))), the continued fraction of the incomplete beta function.

    With d(2m) = m (b - m) x / ((a + 2m - 1)(a + 2m)) and
    d(2m + 1) = -(a + m)(a + b + m) x / ((a + 2m)(a + 2m + 1)). Evaluated from
    the innermost term outwards, with twice as many terms until it settles.
    """
    def evaluate(terms: int) -> np.ndarray:
        tail = np.zeros_like(x)
        for k in range(terms, 0, -1):
            m = k // 2
            top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
            tail = top * x / ((a + k - 1) * (a + k)) / (1 + tail)
        return 1 / (1 + tail)

    terms, value = 32, evaluate(16)
    while terms <= 4096:
        previous, value = value, evaluate(terms)
        if np.allclose(value, previous, rtol=1e-14, atol=0, equal_nan=True):
            break
        terms *= 2
    return value


def regularized_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays, by the continued fraction and its symmetry relation."""
    x, a, b = (np.asarray(v, dtype=float) for v in (x, a, b))
    lbeta = np.array([math.lgamma(ai + bi) - math.lgamma(ai) - math.lgamma(bi)
                      for ai, bi in zip(a.ravel(), b.ravel())]).reshape(a.shape)
    with np.errstate(divide="ignore", invalid="ignore"):
        front = np.exp(lbeta + a * np.log(x) + b * np.log1p(-x))
        direct = front * _beta_fraction(a, b, x) / a
        flipped = 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b
    out = np.where(x < (a + 1.0) / (a + b + 2.0), direct, flipped)
    out = np.where(x <= 0, 0.0, np.where(x >= 1, 1.0, out))
    return out


def student_t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """P(|T| >= |t|) under Student's t with ``dof`` degrees of freedom."""
    tv = t.to_numpy(dtype=float, na_value=np.nan)
    dv = dof.to_numpy(dtype=float, na_value=np.nan)
    ok = np.isfinite(tv) & np.isfinite(dv) & (dv > 0)
    out = np.full(tv.shape, np.nan)
    if ok.any():
        x = dv[ok] / (dv[ok] + tv[ok] ** 2)
        out[ok] = regularized_beta(x, dv[ok] / 2.0, np.full(x.shape, 0.5))
    return pd.Series(out).where(ok, None)


@F.pandas_udf(T.DoubleType())
def t_test_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised two-sided p-value of a t statistic (one value per fitted line)."""
    return student_t_two_sided_p(t, dof)


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = (), overall: bool = True) -> DataFrame:
    """Least-squares line y = intercept + slope * x with r, t and two-sided p.

    With ``by`` and ``overall`` one aggregate over grouping sets yields a row per
    group plus an overall row whose group columns are NULL. Rows need both x
    and y. slope, intercept and r are NULL for n < 2 or a constant x; t and p
    are NULL for n < 3 or |r| = 1. Spark has no t distribution, so p is
    evaluated by a vectorised pandas UDF over the few aggregated rows.
    """
    ship_package(df.sparkSession)
    src = df.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    src = src.where(F.col("_x").isNotNull() & F.col("_y").isNotNull()
                    & ~F.isnan("_x") & ~F.isnan("_y"))
    aggs = [F.regr_count("_y", "_x").alias("n"), F.regr_sxx("_y", "_x").alias("_sxx"),
            F.regr_syy("_y", "_x").alias("_syy"), F.regr_sxy("_y", "_x").alias("_sxy"),
            F.regr_avgx("_y", "_x").alias("_ax"), F.regr_avgy("_y", "_x").alias("_ay")]
    if by and overall:
        grouped = src.rollup(*by).agg(*aggs, F.grouping_id().alias("_gid"))
        grouped = grouped.where((F.col("_gid") == 0) | (F.col("_gid") == (1 << len(by)) - 1))
    elif by:
        grouped = src.groupBy(*by).agg(*aggs)
    else:
        grouped = src.agg(*aggs)
    defined = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(defined, F.col("_sxy") / F.col("_sxx"))
    r = F.when(defined, F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))))
    fit = grouped.select(*by, F.col("n").cast("long").alias("n"), slope.alias("slope"),
                         (F.col("_ay") - slope * F.col("_ax")).alias("intercept"), r.alias("r"))
    t_ok = (F.col("n") >= 3) & F.col("r").isNotNull() & (F.abs(F.col("r")) < 1)
    t_val = F.when(t_ok, F.col("r") * F.sqrt((F.col("n") - 2) / (F.lit(1.0) - F.col("r") * F.col("r"))))
    fit = fit.withColumn("t", t_val)
    return fit.withColumn("p", F.when(F.col("t").isNotNull(),
                                      t_test_p(F.col("t"), (F.col("n") - 2).cast("double"))))


def pivot_mean(df: DataFrame, index: Sequence[str], column: str, value: str,
               labels: Sequence[object], names: Sequence[str] | None = None) -> DataFrame:
    """Mean of value per index row and column label, labels in a fixed order.

    Like a spreadsheet pivot table of averages. Passing the labels spares
    Spark the job that finds distinct values; a label with no rows gives a
    NULL column where a spreadsheet pivot would fail.
    """
    out = df.groupBy(*index).pivot(column, list(labels)).agg(F.avg(value))
    if names:
        out = out.select(*index, *[F.col(f"`{lab}`").alias(n) for lab, n in zip(labels, names)])
    return out


def pivot_sum(df: DataFrame, index: Sequence[str], column: str, value: str,
              labels: Sequence[object], names: Sequence[str] | None = None) -> DataFrame:
    """Sum of value per index row and column label, labels in a fixed order.

    Passing the labels spares Spark the extra job that finds distinct values;
    a label with no rows gives a NULL column.
    """
    out = df.groupBy(*index).pivot(column, list(labels)).agg(F.sum(value))
    if names:
        out = out.select(*index, *[F.col(f"`{lab}`").alias(n) for lab, n in zip(labels, names)])
    return out
