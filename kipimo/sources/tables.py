"""Raw input tables and table storage.

Raw tables are read with a declared schema (no inference), so a changed or
misspelt source column fails at read time rather than deep inside a job.
Column names are the source sheets' headers; cleaning lower-cases them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kipimo.session import table_path

_STR, _LONG, _INT, _DBL = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "mobile_returns": _schema(
        ("Return_ID", _LONG), ("Provider", _STR), ("County_ID", _LONG), ("Year", _INT),
        ("Month", _INT), ("Month_Name", _STR), ("Active_Agents", _LONG),
        ("Registered_Accounts_M", _DBL), ("Active_Accounts_M", _DBL), ("Txn_Volume_M", _DBL),
        ("Txn_Value_KES_B", _DBL), ("Avg_Txn_Size_KES", _LONG), ("Agent_CICO_Volume_M", _DBL),
        ("Agent_CICO_Value_KES_B", _DBL), ("Submitted_At", T.TimestampNTZType())),
    "county_indicators": _schema(
        ("County_ID", _STR), ("County_Name", _LONG), ("Region", _STR),
        ("Formal_Inclusion_pct", _DBL), ("Exclusion_pct", _DBL), ("Mobile_Money_Usage_pct", _DBL),
        ("Informal_Only_pct", _DBL), ("Rural_Inclusion_pct", _DBL), ("Urban_Inclusion_pct", _DBL),
        ("Population_2024", _LONG), ("High_Inclusion_Flag", _STR)),
    "agent_network": _schema(
        ("County_Name", _STR), ("County_ID", _LONG), ("Region", _STR),
        ("Active_Agents_2024", _LONG), ("Population_2024", _LONG), ("Agents_per_10k_Pop", _DBL),
        ("Agents_per_1000_Adults", _DBL), ("Settlement_Type", _STR),
        ("Agent_Density_Tier", _STR)),
    "agent_patch": _schema(
        ("county_name", _STR), ("county_id", _LONG), ("region", _STR),
        ("active_agents_2024", _LONG), ("population_2024", _LONG), ("settlement_type", _STR)),
    "segment_exclusion": _schema(
        ("County_ID", _LONG), ("Segment", _STR), ("Category", _STR),
        ("Formal_Inclusion_pct", _DBL), ("Excluded_pct", _DBL), ("Mobile_Money_pct", _DBL),
        ("Bank_Account_pct", _DBL), ("Sacco_pct", _DBL), ("Est_Population_M", _DBL),
        ("Excluded_Count_M", _DBL), ("Primary_Barrier", _STR), ("Data_Source", _STR)),
    "survey_waves": _schema(
        ("County_ID", _LONG), ("Survey_Year", _INT), ("Formal_Access_pct", _DBL),
        ("Formal_Access_Overall_pct", _DBL), ("Informal_Only_pct", _DBL),
        ("Mobile_Money_pct", _DBL), ("Excluded_pct", _DBL), ("Context_Note", _STR),
        ("Banked_pct", _DBL), ("Sacco_pct", _DBL), ("MFI_pct", _DBL), ("Insurance_pct", _DBL)),
    "annual_kpis": _schema(
        ("County_ID", _LONG), ("Year", _INT), ("Total_Txn_Value_KES_B", _LONG),
        ("YoY_Value_Growth_pct", _DBL), ("Total_Txn_Volume_M", _LONG),
        ("YoY_Volume_Growth_pct", _DBL), ("Active_Agents", _LONG),
        ("Registered_Accounts_M", _DBL), ("Active_Accounts_M", _LONG),
        ("Formal_Inclusion_pct", _DBL), ("GDP_KES_T", _DBL), ("Mobile_Money_GDP_pct", _DBL)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Timestamps in CSV keep all six fractional digits, so they read back unchanged.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def raw_path(tables_dir: str, name: str) -> str:
    """Location of a raw table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headered CSV file or folder; an empty field is NULL.

    Pass a schema for production reads; without one the types are inferred
    (one extra pass over the data).
    """
    reader = (spark.read.option("header", True).option("nullValue", "").option("emptyValue", "")
                   .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
                   .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing earlier output; NULL is an empty field.

    Empty strings are quoted so that they stay distinct from NULL on re-read;
    timestamps keep microseconds.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
       .option("emptyValue", '""').option("timestampFormat", CSV_TIMESTAMP_FORMAT)
       .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def from_records(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small table of literal rows, such as hand-typed correction rows."""
    return spark.createDataFrame(rows, schema)


TABLES_DB = "kipimo"


def name_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let the catalog's table ``kipimo.<name>`` stand for the Parquet files at ``path``.

    An existing table is moved there in one step; only a changed schema makes a
    new table. Its earlier files stay.
    """
    table = f"`{TABLES_DB}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{TABLES_DB}`")
    if spark.catalog.tableExists(table):
        if spark.table(table).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")


def write_table(df: DataFrame, spark: SparkSession, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's output table to the warehouse, name it in the catalog and return it re-read.

    Re-reading cuts the lineage: later steps scan the stored Parquet instead of
    recomputing the plan that produced it. Every run writes a new folder below
    the table's, so jobs that run side by side, and results returned earlier,
    keep the files they read. Once it is complete, the last part of ``name``
    stands for it in the catalog: ``build/dim_region`` is ``kipimo.dim_region``.
    """
    path = f"{table_path(spark, name)}/run-{uuid.uuid4().hex}"
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = spark.read.parquet(path)
    if not partition_by:
        name_table(spark, name.rsplit("/", 1)[-1], path, written.schema)
    return written


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A stored Parquet table, or None if nothing was ever written there.

    Any other error is raised: a table that can't be read is not an empty one.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
