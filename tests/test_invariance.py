"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from kipimo.plans import clean, reports
from tests.compare import assert_same_rows

JOBS = {
    "latest_returns": clean.cleaned_latest,
    "seasonality": reports.seasonality,
    "county_year_rollup": reports.county_year_rollup,
    "growth_highlights": reports.growth_highlights,
    "regional_distribution": reports.regional_distribution,
    "fill_monthly_gaps": reports.fill_monthly_gaps,
    "reporting_lag": reports.reporting_lag,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_under_other_partitionings(spark, odd, name):
    job = JOBS[name]
    conf = spark.conf
    saved = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
                                     "spark.sql.files.maxPartitionBytes")}
    try:
        results = []
        for parts, adaptive, split in (("1", "false", "134217728"), ("13", "false", "65536"),
                                       ("7", "true", "1048576")):
            conf.set("spark.sql.shuffle.partitions", parts)
            conf.set("spark.sql.adaptive.enabled", adaptive)
            conf.set("spark.sql.files.maxPartitionBytes", split)
            df = job(spark, odd)
            results.append((df.columns, [tuple(r) for r in df.collect()]))
        cols, first = results[0]
        for other_cols, rows in results[1:]:
            assert other_cols == cols
            assert_same_rows(rows, first)
    finally:
        for k, v in saved.items():
            conf.set(k, v)
