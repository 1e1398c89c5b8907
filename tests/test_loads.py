"""Loads: incremental batches with restart, appended ids, warehouse loads, CSV export, streams."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from kipimo.plans import clean, loads, star
from kipimo.plans.clean import CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE, LATEST_MONTHLY_RETURNS_SQL
from kipimo.plans.sql_text import with_ctes
from kipimo.sources.tables import read_csv, write_table
from kipimo.sources.warehouse import LOAD_ORDER, SPECS, create_warehouse, list_tables, load_tables, read_warehouse_table
from kipimo.streaming import returns as streaming
from tests.compare import assert_same

LATEST_COLUMNS = ", ".join(loads.INCREMENTAL_COLUMNS)

# Per key: the latest return and how many submission months touched the key.
KEYED_WITH_BATCHES_SQL = with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + f"""
, touched AS (SELECT provider, county_id, year, month, count(DISTINCT strftime(submitted_at, '%Y%m')) AS b
              FROM clean_returns GROUP BY ALL)
SELECT {LATEST_COLUMNS}, b AS batches_applied FROM latest_returns JOIN touched USING (provider, county_id, year, month)"""


def test_incremental_load_resumes_to_the_same_table(spark, duck_odd, odd):
    returns = clean.cleaned_returns(spark, odd)
    name = f"test_incremental/{uuid.uuid4().hex}"
    partial = loads.incremental_load(spark, returns, name, stop_after=7)
    assert partial.count() > 0
    again = loads.incremental_load(spark, returns, name, stop_after=3)
    finished = loads.incremental_load(spark, returns, name)
    rerun = loads.incremental_load(spark, returns, name)
    rel = duck_odd.sql(KEYED_WITH_BATCHES_SQL)
    assert_same(finished, rel.fetchall(), rel.columns)
    assert_same(rerun, rel.fetchall(), rel.columns)
    assert again.count() <= finished.count()


def test_appended_fact_continues_ids(spark, duck_odd, odd):
    fact = loads.append_fact_rows(spark, odd).cache()
    n1 = fact.where("load_no = 1").count()
    n2 = fact.where("load_no = 2").count()
    ids = fact.groupBy("load_no").agg(F.min("txn_id").alias("lo"), F.max("txn_id").alias("hi"),
                                      F.count_distinct("txn_id").alias("d")).orderBy("load_no").collect()
    assert [(r["lo"], r["hi"], r["d"]) for r in ids] == [(1, n1, n1), (n1 + 1, n1 + n2, n2)]
    cutoff = datetime(2024, 7, 1).isoformat(sep=" ")
    sql = with_ctes(CLEAN_RETURNS_CTE) + f"""
, before AS (SELECT * FROM (SELECT DISTINCT * FROM clean_returns WHERE submitted_at < TIMESTAMP '{cutoff}')
             QUALIFY row_number() OVER (PARTITION BY provider, county_id, year, month
                                        ORDER BY submitted_at DESC, return_id DESC) = 1),
late AS (SELECT DISTINCT provider, county_id, year, month FROM clean_returns WHERE submitted_at >= TIMESTAMP '{cutoff}'),
after AS (SELECT * FROM (SELECT DISTINCT c.* FROM clean_returns c JOIN late USING (provider, county_id, year, month))
          QUALIFY row_number() OVER (PARTITION BY provider, county_id, year, month
                                     ORDER BY submitted_at DESC, return_id DESC) = 1)
SELECT 1 AS load_no, provider, county_id, year, month, txn_volume_m, txn_value_kes_b, submitted_at FROM before
UNION ALL
SELECT 2, provider, county_id, year, month, txn_volume_m, txn_value_kes_b, submitted_at FROM after"""
    rel = duck_odd.sql(sql)
    assert_same(fact.drop("txn_id"), rel.fetchall(), rel.columns)


def test_warehouse_load_is_repeatable_and_reconciles(spark, sf0001):
    first = {r["table_name"]: r for r in loads.load_warehouse(spark, sf0001).collect()}
    assert set(first) == set(LOAD_ORDER)
    assert all(r["status"] == "loaded" and r["error"] is None for r in first.values())
    before = {n: sorted(map(tuple, read_warehouse_table(spark, n).collect())) for n in ("dim_region", "dim_date")}
    second = {r["table_name"]: r["rows"] for r in loads.load_warehouse(spark, sf0001).collect()}
    assert second == {n: r["rows"] for n, r in first.items()}
    after = {n: sorted(map(tuple, read_warehouse_table(spark, n).collect())) for n in ("dim_region", "dim_date")}
    assert before == after
    recon = loads.reconcile_row_counts(spark, sf0001).collect()
    assert len(recon) == 9 and all(r["matches"] for r in recon)


def test_failed_table_does_not_stop_the_load(spark, sf0001):
    tables = star.build_all(spark, sf0001)
    tables["dim_county"] = tables["dim_county"].union(tables["dim_county"])
    report = {r["table_name"]: r for r in loads.load_tables(spark, tables, db="test_failure").collect()}
    assert report["dim_county"]["status"] == "failed" and report["dim_county"]["rows"] == 0
    assert report["dim_county"]["error"]
    assert report["fact_county_inclusion"]["status"] == "failed"
    others = [n for n in LOAD_ORDER if n not in ("dim_county", "fact_county_inclusion")]
    assert all(report[n]["status"] == "loaded" for n in others)
    retried = {r["table_name"]: r for r in loads.reload_failed(
        spark, loads.load_tables(spark, tables, db="test_failure"),
        lambda n: star.build_table(spark, sf0001, n), db="test_failure").collect()}
    assert all(r["status"] == "loaded" for r in retried.values())
    assert retried["dim_county"]["first_status"] == "failed"


def test_csv_export_reads_back(spark, sf0001):
    report = {r["table_name"]: r["rows_written"] for r in loads.export_clean_csv(spark, sf0001).collect()}
    assert set(report) == {"monthly", "county", "agents", "demographics", "survey", "kpis"}
    for short, (_, build) in clean.CLEAN_TABLES.items():
        table = build(spark, sf0001)
        back = read_csv(spark, loads.table_path(spark, f"csv/{short}"), table.schema)
        assert report[short] == table.count() == back.count()
        assert back.exceptAll(table).count() == 0


def test_streams_end_at_the_batch_results(spark, duck_odd, odd):
    rel = duck_odd.sql(LATEST_MONTHLY_RETURNS_SQL)
    latest = rel.fetchall()
    cols = rel.columns
    got = streaming.stream_latest_returns(spark, odd)
    want_cols = list(streaming.STREAM_COLUMNS)
    picked = [tuple(r[cols.index(c)] for c in want_cols) for r in latest]
    assert_same(got, picked, want_cols)
    totals = duck_odd.sql(with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
SELECT year, month, sum(txn_value_kes_b) AS value_kes_b, sum(txn_volume_m) AS volume_m, count(*) AS returns
FROM latest_returns GROUP BY year, month""")
    assert_same(streaming.stream_monthly_totals(spark, odd), totals.fetchall(), totals.columns)


def test_stream_restart_counts_each_return_once(spark, duck_odd, odd):
    source = loads.table_path(spark, f"test_stream_source/{uuid.uuid4().hex}")
    raw = spark.read.parquet(f"{odd}/mobile_returns.parquet")
    cut = F.col("Submitted_At") < F.lit(datetime(2021, 1, 1))
    raw.where(cut).repartition(3).write.mode("append").parquet(source)
    name = f"restart_{uuid.uuid4().hex[:8]}"
    streaming.run_returns_stream(spark, source, name, with_totals=True, max_files_per_trigger=1)
    raw.where(~cut).repartition(2).write.mode("append").parquet(source)
    keyed, totals = streaming.run_returns_stream(spark, source, name, with_totals=True, max_files_per_trigger=1)
    rel = duck_odd.sql(with_ctes(CLEAN_RETURNS_CTE, LATEST_RETURNS_CTE) + """
SELECT year, month, sum(txn_value_kes_b) AS value_kes_b, sum(txn_volume_m) AS volume_m, count(*) AS returns
FROM latest_returns GROUP BY year, month""")
    assert_same(spark.read.parquet(totals).select(*streaming.TOTAL_COLUMNS), rel.fetchall(), rel.columns)
    latest = duck_odd.sql(LATEST_MONTHLY_RETURNS_SQL)
    cols = latest.columns
    want = [tuple(r[cols.index(c)] for c in streaming.STREAM_COLUMNS) for r in latest.fetchall()]
    assert_same(spark.read.parquet(keyed).select(*streaming.STREAM_COLUMNS), want, list(streaming.STREAM_COLUMNS))


def test_incremental_load_takes_returns_that_arrive_in_an_applied_month(spark, sf0001):
    returns = clean.cleaned_returns(spark, sf0001)
    name = f"test_incremental/{uuid.uuid4().hex}"
    loads.incremental_load(spark, returns.where("submitted_at < timestamp'2024-06-15'"), name)
    loaded = loads.incremental_load(spark, returns, name)
    columns = list(loads.INCREMENTAL_COLUMNS)
    expected = clean.latest_returns(returns).select(columns)
    assert loaded.count() == expected.count()
    assert loaded.select(columns).exceptAll(expected).count() == 0


def test_outputs_of_earlier_runs_stay_readable(spark):
    first = write_table(spark.range(3), spark, "test_runs")
    write_table(spark.range(5), spark, "test_runs")
    assert first.count() == 3


def test_missing_population_blocks_only_strict_loads(spark):
    db = f"test_{uuid.uuid4().hex}"
    spec = SPECS["dim_county"]
    # A made-up county without a population.
    row = {"county_id": 1, "county_name": "A"} | {f.name: None for f in spec.schema if f.name not in ("county_id", "county_name")}
    county = {"dim_county": spark.createDataFrame([row], spec.schema)}
    missing = [c for c in spec.required if row.get(c) is None]
    assert missing and load_tables(spark, county, db=db).first()["status"] == "failed"
    assert load_tables(spark, county, db=db, allow_missing=True).first()["status"] == "loaded"
    refused = load_tables(spark, county, mode="append", db=db, allow_missing=True).first()
    assert refused["status"] == "failed" and "stored already" in refused["error"]
    other = {"dim_county": county["dim_county"].withColumn("county_id", F.lit(2))}
    assert load_tables(spark, other, mode="append", db=db, allow_missing=True).first()["rows"] == 1
    assert read_warehouse_table(spark, "dim_county", db=db).count() == 2


def test_appended_facts_continue_their_ids(spark, sf0001):
    db = f"test_{uuid.uuid4().hex}"
    kpis = {"fact_annual_kpis": star.build_table(spark, sf0001, "fact_annual_kpis")}
    n = load_tables(spark, kpis, db=db).first()["rows"]
    assert load_tables(spark, kpis, mode="append", db=db).first()["rows"] == n
    ids = sorted(r.kpi_id for r in read_warehouse_table(spark, "fact_annual_kpis", db=db).collect())
    assert ids == list(range(1, 2 * n + 1))


def test_warehouse_tables_have_names(spark, sf0001):
    db = f"test_{uuid.uuid4().hex}"
    load_tables(spark, {"dim_region": star.build_table(spark, sf0001, "dim_region")}, db=db)
    create_warehouse(spark, db)
    assert spark.table(f"{db}.dim_region").count() > 0
    assert spark.table(f"{db}.fact_annual_kpis").count() == 0
    assert {(r.table_name, r.table_type) for r in list_tables(spark, db).collect()} == {(n, s.kind) for n, s in SPECS.items()}


def test_new_arrivals_alone_lose_nothing(spark, sf0001):
    returns = clean.cleaned_returns(spark, sf0001)
    name, early = f"test_incremental/{uuid.uuid4().hex}", F.col("submitted_at") < "2024-06-15"
    loads.incremental_load(spark, returns.where(early), name)
    loaded = loads.incremental_load(spark, returns.where(~early), name).select(list(loads.INCREMENTAL_COLUMNS))
    expected = clean.latest_returns(returns).select(loaded.columns)
    assert loaded.exceptAll(expected).count() == expected.exceptAll(loaded).count() == 0


def test_a_load_computes_each_table_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        computed.add(1)
        return n + 1

    regions = spark.range(20).select(counted("id").alias("region_id"), F.concat(F.lit("Region "), "id").alias("region_name"))
    report = load_tables(spark, {"dim_region": regions}, db=f"test_{uuid.uuid4().hex}").first()
    assert (report["status"], report["rows"], computed.value) == ("loaded", 20, 20)
