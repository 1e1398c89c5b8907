"""Loading: CSV export, warehouse loads, reconciliation, appends and incremental runs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kipimo.operators.cleaning import conform_to_schema
from kipimo.operators.quality import reconcile_counts
from kipimo.operators.relational import latest_per_key
from kipimo.operators.series import append_identity, dense_ids
from kipimo.plans import checks, clean, star, submissions
from kipimo.session import checkpoint_dir, state_path, table_path
from kipimo.sources.tables import read_if_present, write_csv, write_table
from kipimo.sources.warehouse import (
    LOAD_ORDER,
    SPECS,
    WAREHOUSE_DB,
    create_warehouse,
    load_into,
    load_tables,
    validate_table,
    warehouse_store,
    write_jdbc,
)

APPEND_CUTOFF = datetime(2024, 7, 1)


def _fingerprint(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


# ---------------------------------------------------------------- CSV export

def export_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six cleaned tables as headered CSV folders and report the rows written."""
    report = []
    for short, (_, build) in clean.CLEAN_TABLES.items():
        path = table_path(spark, f"csv/{short}")
        write_csv(build(spark, tables_dir), path)
        report.append((short, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(report, "table_name string, rows_written bigint")


# ---------------------------------------------------------------- warehouse

def load_warehouse(spark: SparkSession, tables_dir: str, mode: str = "overwrite",
                   tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build the nine star tables, then validate and load them, dimensions first."""
    built = tables if tables is not None else star.build_all(spark, tables_dir)
    return load_tables(spark, built, mode=mode)


def source_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, int(tables[name].count())) for name in LOAD_ORDER if name in tables]
    return spark.createDataFrame(rows, "table_name string, source_rows bigint")


def loaded_counts(spark: SparkSession, number: int | None = None) -> DataFrame:
    """Rows of each warehouse table, now or after the load of that number."""
    store = warehouse_store(spark)
    state, rows = store.state(number), []
    for name in LOAD_ORDER:
        stored = store.read(name, state)
        rows.append((name, int(stored.count()) if stored is not None else 0))
    return spark.createDataFrame(rows, "table_name string, loaded_rows bigint")


def reconcile(spark: SparkSession, tables: dict[str, DataFrame], number: int | None = None) -> DataFrame:
    """Source rows of each built table against the rows in its warehouse table."""
    return reconcile_counts(source_counts(spark, tables), loaded_counts(spark, number))


def reconcile_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse from these tables and check every table's row count against its source."""
    built = _materialised(spark, tables_dir)
    _, number = load_into(warehouse_store(spark), built)
    return reconcile(spark, built, number)


def _materialised(spark: SparkSession, tables_dir: str, cleaned: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The nine build outputs stored once, so loading and counting read the same rows."""
    return {name: write_table(df, spark, f"build/{name}")
            for name, df in star.build_all(spark, tables_dir, cleaned).items()}


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean everything, build the star schema, validate, load (overwrite) and reconcile.

    Missing values outside the keys are counted in ``checks/required_columns``
    and don't keep a table from loading.
    """
    cleaned = clean.write_cleaned(spark, tables_dir)
    submissions.latest_monthly_returns(spark, tables_dir)
    checks.cleaning_report(spark, tables_dir)
    built = _materialised(spark, tables_dir, cleaned)
    write_table(checks.required_column_nulls(built), spark, "checks/required_columns")
    write_table(checks.foreign_key_orphans(built), spark, "checks/foreign_keys")
    report, number = load_into(warehouse_store(spark), built, allow_missing=True, load="full refresh")
    create_warehouse(spark)
    status = spark.createDataFrame([r[:3] for r in report], "table_name string, status string, rows bigint")
    return status.join(reconcile(spark, built, number), "table_name").select("table_name", "status", "rows", "matches")


# ---------------------------------------------------------------- restart after a partial load

def reload_failed(spark: SparkSession, report: DataFrame, build: Callable[[str], DataFrame],
                  mode: str = "overwrite", db: str = WAREHOUSE_DB) -> DataFrame:
    """Rebuild, conform and load only the tables a load report marks failed.

    ``report`` is a load report (table_name, status, ...), one row per table,
    so reading its failed names on the driver is bounded by the number of
    warehouse tables. ``build`` makes a table by name. Tables that loaded keep
    their stored rows. Returns per table of the report: its first status, its
    status now, the rows it holds and the error if it still fails.
    """
    failed = sorted(r["table_name"] for r in
                    report.where(F.col("status") == "failed").select("table_name").collect())
    again = load_tables(spark, {name: build(name) for name in failed}, mode=mode, db=db)
    first = report.select("table_name", F.col("status").alias("first_status"),
                          F.col("rows").alias("first_rows"))
    out = first.join(again.withColumnRenamed("status", "retry_status")
                          .withColumnRenamed("rows", "retry_rows"), "table_name", "left")
    retried = F.col("retry_status").isNotNull()
    return out.select(
        "table_name", "first_status",
        F.when(retried, F.col("retry_status")).otherwise(F.col("first_status")).alias("status"),
        F.when(retried, F.col("retry_rows")).otherwise(F.col("first_rows")).cast("long").alias("rows"),
        F.when(retried, F.col("error")).alias("error"))


# ---------------------------------------------------------------- external database

def load_over_jdbc(spark: SparkSession, tables_dir: str, url: str, mode: str = "overwrite",
                   properties: dict[str, str] | None = None, table_prefix: str = "") -> DataFrame:
    """Write the nine star tables to a relational database over JDBC, dimensions first.

    ``mode`` is ``append`` or ``overwrite`` (replace). Each table is conformed
    and validated as for the Parquet warehouse; a failed table does not stop
    the others. Returns (table_name, status, rows, error) per table.
    """
    report = []
    for name, table in star.build_all(spark, tables_dir).items():
        spec = SPECS[name]
        try:
            conformed = conform_to_schema(table, spec.schema)
            problems = validate_table(conformed, spec, {})
            problems = [p for p in problems if "is not loaded" not in p]
            if problems:
                raise ValueError("; ".join(problems))
            write_jdbc(conformed, url, f"{table_prefix}{name}", mode=mode, properties=properties)
            report.append((name, "loaded", int(conformed.count()), None))
        except Exception as exc:
            report.append((name, "failed", 0, str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(report, "table_name string, status string, rows bigint, error string")


# ---------------------------------------------------------------- appends

APPEND_COLUMNS = ("txn_id", "load_no", "provider", "county_id", "year", "month", "txn_volume_m",
                  "txn_value_kes_b", "submitted_at")


def append_loads(spark: SparkSession, returns: DataFrame, cutoff: datetime,
                 table: str = "incremental/fact_mobile_transactions") -> DataFrame:
    """Two loads of the transaction fact, the second appended with continuing ids.

    Load 1 holds the latest return per key among rows submitted before the
    cutoff. Load 2 appends, for every key with a submission at or after the
    cutoff, the latest return among all its rows; its ids start after the
    largest id already stored.
    """
    dim_date = star.dim_date_table(returns)
    before = returns.where(F.col("submitted_at") < F.lit(cutoff))
    first = star.mobile_transaction_rows(clean.latest_returns(before), dim_date)
    first = first.join(clean.latest_returns(before).select(*clean.RETURN_KEY, "submitted_at"),
                       list(clean.RETURN_KEY))
    path = table_path(spark, table)
    loaded = dense_ids(first.withColumn("load_no", F.lit(1)), "txn_id")
    loaded.write.mode("overwrite").parquet(path)

    late_keys = returns.where(F.col("submitted_at") >= F.lit(cutoff)).select(*clean.RETURN_KEY).distinct()
    touched = returns.join(late_keys, list(clean.RETURN_KEY), "left_semi")
    latest = clean.latest_returns(touched)
    second = star.mobile_transaction_rows(latest, dim_date).join(
        latest.select(*clean.RETURN_KEY, "submitted_at"), list(clean.RETURN_KEY))
    existing = spark.read.parquet(path)
    appended = append_identity(second.withColumn("load_no", F.lit(2)), existing, "txn_id")
    appended.select(*existing.columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_fact_rows(spark: SparkSession, tables_dir: str, cutoff: datetime = APPEND_CUTOFF) -> DataFrame:
    """The transaction fact after an initial load and one appended load of newer returns."""
    fact = append_loads(spark, clean.cleaned_returns(spark, tables_dir), cutoff)
    return fact.select(*[F.col(c).cast("int") if c == "load_no" else F.col(c) for c in APPEND_COLUMNS])


# ---------------------------------------------------------------- incremental batches

MONTHS_AT_ONCE = 24
INCREMENTAL_COLUMNS = ("provider", "county_id", "year", "month", "return_id", "txn_volume_m",
                       "txn_value_kes_b", "submitted_at")


def incremental_load(spark: SparkSession, returns: DataFrame, state_name: str,
                     stop_after: int | None = None) -> DataFrame:
    """Apply returns in submission-month batches, recording what each batch held.

    ``returns`` may hold all returns or only new ones. A month is waiting if it
    was never applied or its given returns differ from those applied last. The
    waiting months, or the first ``stop_after``, are merged in order, some at a
    time, into their partitions of a change log (``changes/batch=<yyyymm>``),
    which keeps the latest row per natural key. Their progress marker follows, so
    a run stopped at any point applies at most these months again, which leaves
    the log unchanged. The keyed table is the change log merged by natural key
    (latest submission wins); ``batches_applied`` counts the batches that touched
    a key.
    """
    root = state_path(spark, state_name)
    log_path, progress_path = f"{root}/changes", f"{root}/progress"
    landed = returns.select(*INCREMENTAL_COLUMNS).withColumn("batch", F.date_format("submitted_at", "yyyyMM"))
    content = F.sum(F.xxhash64(*INCREMENTAL_COLUMNS).cast("decimal(38,0)")).cast("string")
    months = landed.groupBy("batch").agg(F.concat_ws(":", F.count("*"), content).alias("content")).where("batch is not null")
    done = _applied_content(spark, progress_path)
    waiting = sorted((r["batch"], r["content"]) for r in months.collect() if done.get(r["batch"]) != r["content"])[:stop_after]
    checkpoint_dir(spark)
    for k in range(0, len(waiting), MONTHS_AT_ONCE):
        step = waiting[k:k + MONTHS_AT_ONCE]
        chosen = F.col("batch").isin([tag for tag, _ in step])
        rows, log = landed.where(chosen), read_if_present(spark, log_path)
        if log is not None:
            rows = rows.unionByName(log.where(F.col("batch").cast("string").isin([tag for tag, _ in step])).withColumn("batch", F.col("batch").cast("string")))
        # The merged rows are stored before they replace the partitions that they were read from.
        merged = latest_per_key(rows, [*clean.RETURN_KEY, "batch"], clean.RETURN_ORDER).checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log_path)
        (spark.createDataFrame(step, "batch string, content string").withColumn("applied_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(progress_path))
    return keyed_from_log(spark, log_path)


def _applied_content(spark: SparkSession, progress_path: str) -> dict[str, str]:
    """What each month held when it was last applied; the months are few."""
    progress = read_if_present(spark, progress_path)
    if progress is None:
        return {}
    return {r["batch"]: r["content"] for r in
            progress.groupBy("batch").agg(F.max_by("content", "applied_at").alias("content")).collect()}


def keyed_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Merge a change log by natural key: latest submission per key and the batches behind it."""
    log = read_if_present(spark, log_path)
    if log is None:
        schema = ", ".join(["provider string", "county_id bigint", "year int", "month int",
                            "return_id bigint", "txn_volume_m double", "txn_value_kes_b double",
                            "submitted_at timestamp", "batches_applied bigint"])
        return spark.createDataFrame([], schema)
    packed = F.struct(*[F.col(c) for c in clean.RETURN_ORDER],
                      *[F.col(c) for c in INCREMENTAL_COLUMNS
                        if c not in clean.RETURN_KEY and c not in clean.RETURN_ORDER])
    merged = log.groupBy(*clean.RETURN_KEY).agg(F.max(packed).alias("_row"),
                                                 F.count_distinct("batch").alias("batches_applied"))
    return merged.select(*[F.col(c) if c in clean.RETURN_KEY else F.col(f"_row.{c}").alias(c)
                           for c in INCREMENTAL_COLUMNS], "batches_applied")


def incremental_returns_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all returns in submission-month batches, resuming from the last checkpoint."""
    name = f"incremental_returns/{_fingerprint(tables_dir)}"
    return incremental_load(spark, clean.cleaned_returns(spark, tables_dir), name)
