"""Streaming upsert of monthly returns and streaming national monthly totals.

Returns arrive in any order and may be resubmitted months or years later. A
streaming aggregation keeps, in Spark's state store, the latest return per
natural key (greatest submitted_at, then return_id); it has no watermark,
so no late row is ever dropped. Its state grows with the number of keys, which
the reporting calendar, the providers and the counties bound. In update mode
each micro-batch emits only the keys it changed, and ``foreachBatch``
upserts them into a keyed table partitioned by (year, month). Only the months
a batch touches are rewritten (dynamic partition overwrite), and the monthly
totals of exactly those months are recomputed from the keyed table.
Re-running a batch after a failure rewrites the same partitions with the same
rows, so the sink is idempotent and the checkpoint gives exactly-once results.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kipimo.plans import clean
from kipimo.session import state_path, table_path
from kipimo.sources.tables import RAW_SCHEMAS, raw_path, read_if_present

KEY = list(clean.RETURN_KEY)
STREAM_COLUMNS = ("provider", "county_id", "year", "month", "return_id", "txn_volume_m",
                  "txn_value_kes_b", "submitted_at")
TOTAL_COLUMNS = ("year", "month", "value_kes_b", "volume_m", "returns")


def _fingerprint(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def read_returns_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw returns as a stream of files, cleaned like the batch job.

    ``source`` is a folder (or a glob) of Parquet files; a new file is a new
    arrival.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["mobile_returns"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean.clean_returns(reader.parquet(source))


def latest_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest return per natural key, held in the state store."""
    packed = F.struct(*[F.col(c) for c in clean.RETURN_ORDER],
                      *[F.col(c) for c in STREAM_COLUMNS if c not in KEY and c not in clean.RETURN_ORDER])
    return stream.groupBy(*KEY).agg(F.max(packed).alias("_row"))


def _unpack(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) if c in KEY else F.col(f"_row.{c}").alias(c) for c in STREAM_COLUMNS])


def monthly_totals(keyed: DataFrame) -> DataFrame:
    """National value and volume per month over the keyed table, and the number of keys."""
    return keyed.groupBy("year", "month").agg(F.sum("txn_value_kes_b").alias("value_kes_b"),
                                              F.sum("txn_volume_m").alias("volume_m"),
                                              F.count(F.lit(1)).alias("returns"))


class KeyedUpsert:
    """foreachBatch sink: upsert changed keys into month partitions and refresh their totals."""

    def __init__(self, keyed_path: str, totals_path: str | None = None):
        self.keyed_path = keyed_path
        self.totals_path = totals_path

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        rows = _unpack(changes)
        months = [(r["year"], r["month"]) for r in rows.select("year", "month").distinct().collect()]
        if not months:
            return
        touched = F.lit(False)
        for y, m in months:
            touched = touched | ((F.col("year") == y) & (F.col("month") == m))
        merged, stored = rows, read_if_present(spark, self.keyed_path)
        if stored is not None:
            kept = stored.where(touched).select(*STREAM_COLUMNS).join(rows.select(*KEY), KEY, "left_anti")
            merged = kept.unionByName(rows)
        # The merge reads the partitions it replaces: materialise it first.
        merged = merged.checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("year", "month").parquet(self.keyed_path))
        if self.totals_path:
            totals = monthly_totals(merged)
            (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                   .partitionBy("year", "month").parquet(self.totals_path))


def run_returns_stream(spark: SparkSession, source: str, name: str, with_totals: bool,
                       max_files_per_trigger: int | None = None) -> tuple[str, str | None]:
    """Run the upsert stream over everything available now, resuming from its checkpoint.

    The checkpoint belongs to its sink: its location is keyed by the output
    table's path, so a stream writing to a new location starts from the
    beginning instead of resuming a checkpoint whose output lives elsewhere.
    """
    from kipimo.session import checkpoint_dir
    checkpoint_dir(spark)
    keyed_path = table_path(spark, f"stream/{name}/keyed")
    totals_path = table_path(spark, f"stream/{name}/totals") if with_totals else None
    query = (latest_state(read_returns_stream(spark, source, max_files_per_trigger))
             .writeStream.outputMode("update")
             .foreachBatch(KeyedUpsert(keyed_path, totals_path))
             .option("checkpointLocation", state_path(spark, f"stream/{name}/{_fingerprint(keyed_path)}"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return keyed_path, totals_path


def _source_glob(tables_dir: str) -> str:
    # A table stored as one file is matched by a glob; a folder of files works as well.
    return raw_path(tables_dir, "mobile_returns") + "*"


def stream_latest_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed returns table maintained by the streaming upsert."""
    name = f"latest_{_fingerprint(tables_dir)}"
    keyed_path, _ = run_returns_stream(spark, _source_glob(tables_dir), name, with_totals=False)
    return spark.read.parquet(keyed_path).select(*STREAM_COLUMNS)


def stream_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly totals kept current by the streaming upsert."""
    name = f"totals_{_fingerprint(tables_dir)}"
    _, totals_path = run_returns_stream(spark, _source_glob(tables_dir), name, with_totals=True)
    return spark.read.parquet(totals_path).select(*TOTAL_COLUMNS)
