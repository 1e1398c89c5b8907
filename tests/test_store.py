"""Stored tables: names in the catalog, earlier states, and merges that touch only some months."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from kipimo.plans import clean, star
from kipimo.session import table_path
from kipimo.sources.tables import write_table


def test_tables_are_found_by_name_after_two_runs(spark, sf0001):
    for job, name in ((clean.clean_annual_kpis, "clean_annual_kpis"), (star.build_dim_region, "dim_region")):
        first = job(spark, sf0001)
        second = job(spark, sf0001)
        assert spark.table(f"kipimo.{name}").exceptAll(second).count() == 0
        assert first.count() == second.count() == spark.table(f"kipimo.{name}").count()


def test_a_name_follows_a_changed_schema(spark):
    earlier = write_table(spark.range(3), spark, "test_named")
    write_table(spark.range(2).withColumn("b", F.lit("x")), spark, "test_named")
    assert spark.table("kipimo.test_named").columns == ["id", "b"]
    assert earlier.count() == 3
