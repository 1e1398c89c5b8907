"""Generic operators on small frames built here, against pandas, NumPy or brute force.

The rows are made up for the tests and include odd rows: NULLs, NaN, ties,
repeated rows, a hot key and constant columns.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kipimo.functions import clipped_excess, per_capita, round_half_even, strip_text, tier
from kipimo.operators.cleaning import first_per_key, normalize_headers, rename_columns
from kipimo.operators.relational import latest_per_key, top_k
from kipimo.operators.series import dense_ids, interpolate_linear, period_diff, period_growth, surrogate_key
from kipimo.operators import stats
from kipimo.operators.stats import (
    box_summary,
    correlation_matrix,
    describe_numeric,
    distinct_values,
    exact_quantiles,
    group_medians,
    linear_fit,
    pivot_mean,
    student_t_two_sided_p,
)


def test_round_half_even_matches_numpy(spark):
    values = [1.015, 0.545, 2.5, 3.5, -2.5, 0.125, 1e-9, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    want = [None if v is None else float(np.round(v, 2)) for v in values]
    assert got == want
    got0 = [r[0] for r in df.select(round_half_even("v", 0)).collect()]
    assert got0 == [None if v is None else float(np.round(v)) for v in values]


def test_strip_text_removes_tabs_and_unicode_space(spark):
    df = spark.createDataFrame([("\t Nairobi  ",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_text("s")).collect()] == ["Nairobi", "", None]


def test_density_and_tier_rules(spark):
    df = spark.createDataFrame([(120, 10000), (100, 10001), (60, 10000), (5, 0), (None, 10), (59, 9834)],
                               "a long, p long")
    out = df.select(per_capita("a", "p", per=1000, places=2).alias("d"))
    out = out.withColumn("t", tier("d", ((10.0, "High"), (6.0, "Medium")), "Low")).collect()
    assert [(r["d"], r["t"]) for r in out] == [(12.0, "High"), (10.0, "High"), (6.0, "Medium"),
                                               (None, "Low"), (None, "Low"), (6.0, "Medium")]


def test_clipped_excess_keeps_missing(spark):
    df = spark.createDataFrame([(0.3, 0.5), (0.5, 0.3), (None, 0.1)], "a double, b double")
    got = [r[0] for r in df.select(clipped_excess("a", "b")).collect()]
    assert got[0] == 0.0 and abs(got[1] - 0.2) < 1e-12 and got[2] is None


def test_headers_normalise_and_swap(spark):
    df = spark.createDataFrame([(1, "a", 0.5)], "`County_ID` long, `County Name` string, `Rate %` double")
    assert normalize_headers(df).columns == ["county_id", "county_name", "rate_pct"]
    swapped = rename_columns(normalize_headers(df), {"county_id": "county_name", "county_name": "county_id"})
    assert swapped.columns == ["county_name", "county_id", "rate_pct"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A b` int, `a_B` int"))


def test_latest_per_key_with_hot_key_and_ties(spark):
    rows = [("hot", i % 50, i) for i in range(3000)] + [("cold", 1, 7), ("cold", 1, 7), ("cold", 0, 9)]
    df = spark.createDataFrame(rows, "k string, ts int, id int").repartition(7)
    got = {r["k"]: (r["ts"], r["id"]) for r in latest_per_key(df, ["k"], ["ts", "id"]).collect()}
    assert got == {"hot": (49, 2999), "cold": (1, 7)}
    first = {r["k"]: (r["ts"], r["id"]) for r in first_per_key(df, ["k"], ["ts", "id"]).collect()}
    assert first == {"hot": (0, 0), "cold": (0, 9)}


def test_top_k_breaks_ties_by_the_given_order(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(20)], "id int, v double")
    got = top_k(df, 3, [F.desc("v"), F.asc("id")]).collect()
    assert [(r["id"], r["rank"]) for r in got] == [(3, 1), (7, 2), (11, 3)]


def _interp_pandas(times, values):
    s = pd.Series(values, index=times, dtype="float64")
    known = s.dropna()
    out = []
    for t, v in s.items():
        if not math.isnan(v):
            out.append(v)
            continue
        before, after = known[known.index < t], known[known.index > t]
        if len(before) and len(after):
            t0, y0, t1, y1 = before.index[-1], before.iloc[-1], after.index[0], after.iloc[0]
            out.append(y0 + (y1 - y0) * (t - t0) / (t1 - t0))
        elif len(before) or len(after):
            out.append(before.iloc[-1] if len(before) else after.iloc[0])
        else:
            out.append(None)
    return out


def test_interpolation_per_series_matches_brute_force(spark):
    series = {
        1: ([2015, 2016, 2017, 2018, 2019, 2020, 2021], [None, None, 0.5, None, None, 0.8, None]),
        2: ([2015, 2018, 2020], [0.1, None, 0.4]),
        3: ([2015, 2016], [None, None]),
    }
    rows = [(k, t, v) for k, (ts, vs) in series.items() for t, v in zip(ts, vs)]
    df = spark.createDataFrame(rows, "k int, t int, v double").repartition(3)
    got = interpolate_linear(df, "v", "t", by=["k"], out="f").orderBy("k", "t").collect()
    want = [w for k, (ts, vs) in series.items() for w in _interp_pandas(ts, [np.nan if v is None else v for v in vs])]
    for r, w in zip(got, want):
        assert (r["f"] is None and w is None) or abs(r["f"] - w) < 1e-12


def test_diff_and_growth_follow_time_not_row_order(spark):
    df = spark.createDataFrame([(2, 2020, 4.0), (2, 2018, 2.0), (2, 2019, 0.0), (3, 2019, 1.0)],
                               "k int, y int, v double").repartition(2)
    d = {(r["k"], r["y"]): r for r in period_growth(period_diff(df, ["v"], "y", ["k"]), ["v"], "y", ["k"]).collect()}
    assert d[(2, 2018)]["v_diff"] is None and d[(2, 2019)]["v_diff"] == -2.0 and d[(2, 2020)]["v_diff"] == 4.0
    assert d[(2, 2019)]["v_growth"] == -1.0 and d[(2, 2020)]["v_growth"] is None


def test_dense_ids_are_one_to_n_whatever_the_partitioning(spark):
    df = spark.createDataFrame([(i % 13, "x") for i in range(500)], "a int, b string")
    for parts in (1, 5, 16):
        ids = [r[0] for r in dense_ids(df.repartition(parts), "id").select("id").collect()]
        assert sorted(ids) == list(range(1, 501))
    ordered = dense_ids(df.select("a").distinct(), "id", order_by=["a"]).orderBy("id").collect()
    assert [(r["id"], r["a"]) for r in ordered] == [(i + 1, i) for i in range(13)]


def test_exact_quantiles_match_numpy_with_ties_and_nan(spark):
    rng = np.random.default_rng(3)
    groups = {"big": np.round(rng.normal(10, 3, 20000), 1), "ties": np.array([5.0] * 999 + [6.0]),
              "one": np.array([2.0]), "two": np.array([1.0, 4.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("big", None), ("big", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"], accuracy=200).collect()}
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for j, p in enumerate(probs):
            assert got[g][f"q{j}"] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_quantile_bounds_go_to_the_rows(spark, monkeypatch):
    seen, join = [], stats._with_bounds
    monkeypatch.setattr(stats, "_with_bounds", lambda *given: seen.append(join(*given)) or seen[-1])
    df = spark.range(0, 1000, 1, 4).selectExpr("if(id >= 0, 'all', 'none') as g", "cast(id as double) v")
    assert exact_quantiles(df, "v", [0.5], by=["g"]).first()["q0"] == 499.5
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_describe_numeric_matches_pandas(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, 3.0, 4.0, None], "b": [7.0, None, None, None, None],
                        "c": [None] * 5})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double")
    got = {r["column_name"]: r for r in describe_numeric(df, ["a", "b", "c"]).collect()}
    assert (got["a"]["q1"], got["a"]["median"], got["a"]["q3"]) == (1.75, 2.5, 3.25)
    assert got["a"]["std"] == pytest.approx(pdf["a"].std())
    assert got["b"]["count"] == 1 and got["b"]["std"] is None and got["b"]["median"] == 7.0
    assert got["c"]["count"] == 0 and got["c"]["mean"] is None


def test_box_summary_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    df = spark.createDataFrame([("r", v) for v in vals], "g string, v double")
    r = box_summary(df, "g", "v").collect()[0].asDict()
    q1, q3 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
    hi = max(v for v in vals if v <= q3 + 1.5 * (q3 - q1))
    assert (r["q1"], r["q3"]) == (q1, q3)
    assert hi in r.values()


def test_correlations_and_constant_columns(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    rows = [(float(a), float(b), 1.0) for a, b in zip(x, y)] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, k double")
    got = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert got[("x", "y")] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert got[("x", "y")] == got[("y", "x")]
    assert got[("x", "k")] is None


def test_t_distribution_p_values():
    t = pd.Series([0.0, 1.0, -3.0, 2.0, 2.5, None])
    dof = pd.Series([5.0, 1.0, 1.0, 2.0, 10.0, 3.0])
    p = student_t_two_sided_p(t, dof)
    assert p[0] == pytest.approx(1.0)
    assert p[1] == pytest.approx(1 - 2 / math.pi * math.atan(1.0))
    assert p[2] == pytest.approx(1 - 2 / math.pi * math.atan(3.0))
    assert p[3] == pytest.approx(1 - 2.0 / math.sqrt(4.0 + 2.0))
    grid = np.linspace(2.5, 200.0, 2_000_001)
    pdf = math.gamma(5.5) / (math.sqrt(10 * math.pi) * math.gamma(5.0)) * (1 + grid ** 2 / 10) ** -5.5
    assert p[4] == pytest.approx(2 * np.trapezoid(pdf, grid), rel=1e-4)
    assert p[5] is None or math.isnan(p[5])


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(9)
    rows = []
    for g in ("a", "b"):
        xs = rng.uniform(0, 10, 40)
        rows += [(g, float(x), float(1.5 * x + 2 + rng.normal())) for x in xs]
    rows += [("c", 1.0, 2.0), ("c", 1.0, 3.0), ("a", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r for r in linear_fit(df, "x", "y", by=["g"]).collect()}
    for g in ("a", "b"):
        sub = [(x, y) for gg, x, y in rows if gg == g and x is not None]
        xs, ys = np.array(sub).T
        slope, intercept = np.polyfit(xs, ys, 1)
        assert got[g]["slope"] == pytest.approx(slope) and got[g]["intercept"] == pytest.approx(intercept)
        assert got[g]["r"] == pytest.approx(np.corrcoef(xs, ys)[0, 1])
    assert got["c"]["slope"] is None and got["c"]["t"] is None and got["c"]["n"] == 2
    assert got[None]["n"] == 82


def test_pivot_mean_matches_pandas(spark):
    rows = [(2020, 1, 2.0), (2020, 1, 4.0), (2020, 3, 5.0), (2021, 2, None), (2021, 2, 7.0)]
    df = spark.createDataFrame(rows, "y int, m int, v double")
    got = {r["y"]: (r["jan"], r["feb"], r["mar"], r["apr"])
           for r in pivot_mean(df, ["y"], "m", "v", [1, 2, 3, 4], ["jan", "feb", "mar", "apr"]).collect()}
    pdf = pd.DataFrame(rows, columns=["y", "m", "v"]).pivot_table(index="y", columns="m", values="v", aggfunc="mean")
    assert got[2020] == (pdf.loc[2020, 1], None, pdf.loc[2020, 3], None)
    assert got[2021] == (None, 7.0, None, None)


def test_group_medians_highest_first(spark):
    rows = [("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 6.0), ("b", 100.0), ("c", None), ("d", 3.5), ("d", 0.5)]
    got = [(r["g"], r["median"]) for r in group_medians(spark.createDataFrame(rows, "g string, v double"),
                                                        "g", "v").collect()]
    assert got == [("b", 6.0), ("a", 2.0), ("d", 2.0)]


def test_surrogate_key_follows_the_natural_key(spark):
    df = spark.createDataFrame([("West",), ("Coast",), ("Nairobi",), ("Coast",)], "r string").distinct()
    got = [(r["region_id"], r["r"]) for r in surrogate_key(df, "region_id", ["r"]).orderBy("region_id").collect()]
    assert got == [(1, "Coast"), (2, "Nairobi"), (3, "West")]


def test_exact_quantiles_with_a_value_holding_most_rows(spark):
    vals = [7.0] * 4000 + [float(i) for i in range(1000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double").repartition(5)
    got = exact_quantiles(df, "v", [0.05, 0.5, 0.99], by=["g"], accuracy=100).collect()[0]
    for j, p in enumerate([0.05, 0.5, 0.99]):
        assert got[f"q{j}"] == pytest.approx(float(np.quantile(vals, p)))


def test_exact_quantiles_fallback_ranks_whole_groups(spark):
    from kipimo.operators.stats import _ranked_over_groups
    rows = [("a", 0, float(v % 37)) for v in range(3000)] + [("b", 0, 1.0), ("b", 0, 1.0), ("b", 0, 3.0)]
    df = spark.createDataFrame(rows, "g string, j int, _v double").repartition(4)
    got = {(r["g"], r["_v"]): (r["_c"], r["_hi"]) for r in _ranked_over_groups(df, ["g"]).collect()}
    for g in ("a", "b"):
        vals = sorted(v for gg, _, v in rows if gg == g)
        for v in set(vals):
            last = max(i for i, x in enumerate(vals) if x == v)
            assert got[(g, v)] == (vals.count(v), last)


def test_distinct_values_sorted_or_by_first_appearance(spark):
    rows = [(1, "Rural"), (2, "Urban"), (3, None), (4, "Mixed"), (5, "Urban"), (6, "Rural")]
    df = spark.createDataFrame(rows, "pos int, s string").repartition(3)
    assert [r[0] for r in distinct_values(df, "s").collect()] == [None, "Mixed", "Rural", "Urban"]
    assert [r[0] for r in distinct_values(df, "s", order_by="pos").collect()] == ["Rural", "Urban", None, "Mixed"]
