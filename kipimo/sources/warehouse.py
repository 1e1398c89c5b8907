"""The warehouse: target table specs, validation before write, loading and listing.

Each table spec declares the stored schema (column order and types), the
primary key, the required columns and foreign keys, and text length limits.
Parquet enforces none of these, so ``validate_table`` runs them before
stored rows become visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kipimo.operators.cleaning import conform_to_schema
from kipimo.operators.series import append_identity
from kipimo.session import table_path
from kipimo.sources.store import Store

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, dimension, dimension column)
    lengths: dict[str, int] = field(default_factory=dict)
    kind: str = "fact"


MONTHLY_MEASURES = (("active_agents", _L), ("registered_accounts_m", _D), ("active_accounts_m", _D),
                    ("txn_volume_m", _D), ("txn_value_kes_b", _D), ("avg_txn_size_kes", _L),
                    ("agent_cico_volume_m", _D), ("agent_cico_value_kes_b", _D))

SPECS: dict[str, TableSpec] = {s.name: s for s in [
    TableSpec("dim_region", _fields(("region_id", _L), ("region_name", _S)), ("region_id",),
              ("region_id", "region_name"), lengths={"region_name": 50}, kind="dimension"),
    TableSpec("dim_county", _fields(("county_id", _L), ("county_name", _S), ("region", _S),
                                    ("population_2024", _L), ("high_inclusion_flag", _S)),
              ("county_id",), ("county_id", "county_name", "region", "population_2024",
                               "high_inclusion_flag"),
              lengths={"county_name": 100, "region": 50, "high_inclusion_flag": 5}, kind="dimension"),
    TableSpec("dim_date", _fields(("date_id", _I), ("year", _I), ("month", _I), ("month_name", _S),
                                  ("quarter", _I), ("period", _S)),
              ("date_id",), ("date_id", "year", "month", "month_name", "quarter", "period"),
              lengths={"month_name": 20, "period": 7}, kind="dimension"),
    TableSpec("dim_demographic", _fields(("segment_id", _L), ("segment", _S), ("category", _S),
                                         ("primary_barrier", _S)),
              ("segment_id",), ("segment_id", "segment", "category"),
              lengths={"segment": 100, "category": 50, "primary_barrier": 100}, kind="dimension"),
    TableSpec("fact_mobile_transactions",
              _fields(("txn_id", _L), ("date_id", _I), ("provider", _S), ("county_id", _L),
                      ("year", _I), ("month", _I), ("month_name", _S), ("period", _S),
                      *MONTHLY_MEASURES),
              ("txn_id",), ("txn_id", "date_id"), (("date_id", "dim_date", "date_id"),),
              lengths={"month_name": 20, "period": 7}),
    TableSpec("fact_county_inclusion",
              _fields(("inclusion_id", _L), ("county_id", _L), ("county_name", _S), ("region", _S),
                      ("survey_year", _I), ("formal_inclusion_pct", _D), ("exclusion_pct", _D),
                      ("mobile_money_usage_pct", _D), ("informal_only_pct", _D),
                      ("rural_inclusion_pct", _D), ("urban_inclusion_pct", _D),
                      ("urban_rural_gap_pct", _D), ("population_2024", _L),
                      ("excluded_population", _L), ("high_inclusion_flag", _S),
                      ("active_agents_2024", _L), ("agents_per_10k_pop", _D),
                      ("agent_density_tier", _S), ("settlement_type", _S)),
              ("inclusion_id",), ("inclusion_id", "county_id"),
              (("county_id", "dim_county", "county_id"),),
              lengths={"county_name": 100, "region": 50, "high_inclusion_flag": 5,
                       "agent_density_tier": 10, "settlement_type": 20}),
    TableSpec("fact_demographic_exclusion",
              _fields(("demo_id", _L), ("segment_id", _L), ("county_id", _L), ("segment", _S),
                      ("category", _S), ("survey_year", _I), ("formal_inclusion_pct", _D),
                      ("excluded_pct", _D), ("mobile_money_pct", _D), ("bank_account_pct", _D),
                      ("sacco_pct", _D), ("est_population_m", _D), ("excluded_count_m", _D),
                      ("relative_exclusion_idx", _D), ("primary_barrier", _S), ("data_source", _S)),
              ("demo_id",), ("demo_id", "segment_id"),
              (("segment_id", "dim_demographic", "segment_id"),),
              lengths={"segment": 100, "category": 50, "primary_barrier": 100, "data_source": 100}),
    TableSpec("fact_annual_kpis",
              _fields(("kpi_id", _L), ("county_id", _L), ("year", _I), ("total_txn_value_kes_b", _L),
                      ("yoy_value_growth_pct", _D), ("total_txn_volume_m", _L),
                      ("yoy_volume_growth_pct", _D), ("active_agents", _L),
                      ("registered_accounts_m", _D), ("active_accounts_m", _L),
                      ("formal_inclusion_pct", _D), ("gdp_kes_t", _D), ("mobile_money_gdp_pct", _D)),
              ("kpi_id",), ("kpi_id", "year")),
    TableSpec("fact_finaccess_trends",
              _fields(("finaccess_id", _L), ("county_id", _L), ("survey_year", _I),
                      ("formal_access_pct", _D), ("formal_access_overall_pct", _D),
                      ("informal_only_pct", _D), ("mobile_money_pct", _D), ("excluded_pct", _D),
                      ("banked_pct", _D), ("sacco_pct", _D), ("mfi_pct", _D), ("insurance_pct", _D),
                      ("context_note", _S), ("inclusion_change_pp", _D), ("excluded_change_pp", _D)),
              ("finaccess_id",), ("finaccess_id", "survey_year"), lengths={"context_note": 200}),
]}

DIMENSIONS = tuple(n for n, s in SPECS.items() if s.kind == "dimension")
FACTS = tuple(n for n, s in SPECS.items() if s.kind == "fact")
LOAD_ORDER = DIMENSIONS + FACTS

WAREHOUSE_DB = "warehouse"


def warehouse_store(spark: SparkSession, db: str = WAREHOUSE_DB) -> Store:
    """Where the warehouse's tables are stored, with their earlier states."""
    return Store(spark, table_path(spark, db))


def create_warehouse(spark: SparkSession, db: str = WAREHOUSE_DB) -> list[str]:
    """Make the nine typed tables, empty if new, and let them be queried as ``<db>.<table>``.

    The names show the state of this moment; call it again after a load.
    """
    store = warehouse_store(spark, db)
    state = store.state()
    missing = {name: store.write(name, spark.createDataFrame([], spec.schema)) for name, spec in SPECS.items() if name not in state}
    if missing:
        store.commit("create", missing)
        state |= missing
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name in SPECS:
        parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{store.path}/{folder}`" for folder in state[name].values())
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {parts}")
    return list(SPECS)


def list_tables(spark: SparkSession, db: str = WAREHOUSE_DB) -> DataFrame:
    """The warehouse's stored tables with their kind, by name."""
    rows = [(name, SPECS[name].kind) for name in sorted(warehouse_store(spark, db).state())]
    return spark.createDataFrame(rows, "table_name string, table_type string")


def column_mismatch(df: DataFrame, spec: TableSpec) -> list[str]:
    """Differences between a frame's columns and the stored table's, by name."""
    want = [f.name for f in spec.schema.fields]
    extra = [c for c in df.columns if c not in want]
    missing = [c for c in want if c not in df.columns]
    problems = []
    if extra:
        problems.append(f"columns not in table {spec.name}: {', '.join(extra)}")
    if missing:
        problems.append(f"table columns not supplied: {', '.join(missing)}")
    return problems


def validate_table(df: DataFrame, spec: TableSpec, dims: dict[str, DataFrame],
                   allow_missing: bool = False) -> list[str]:
    """Problems that would make the database reject the rows; empty when the table is valid.

    With ``allow_missing`` only the primary and foreign keys must be filled.

    One aggregate finds NULL or repeated keys and NULL required columns; each
    foreign key is an anti join of the fact's distinct key values.
    """
    problems = []
    cols = set(df.columns)
    missing_cols = [c for c in spec.required if c not in cols]
    if missing_cols:
        return [f"missing required columns: {', '.join(missing_cols)}"]
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(*[F.col(k) for k in spec.key]).alias("_keys")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in spec.required]
    stats = df.agg(*aggs).first()
    key_nulls = sum(stats[f"_null_{k}"] for k in spec.key if k in spec.required)
    if key_nulls or stats["_keys"] < stats["_rows"]:
        problems.append(f"primary key {', '.join(spec.key)} is not unique and non-null")
    for c in spec.required:
        keys = {*spec.key, *(col for col, _, _ in spec.foreign_keys)}
        if stats[f"_null_{c}"] and (c in keys or not allow_missing):
            problems.append(f"{stats[f'_null_{c}']} rows have no {c}")
    for col, dim_name, dim_col in spec.foreign_keys:
        dim = dims.get(dim_name)
        if dim is None:
            problems.append(f"{col}: dimension {dim_name} is not loaded")
            continue
        orphans = (df.select(col).distinct()
                     .join(dim.select(F.col(dim_col).alias(col)), col, "left_anti").limit(1).count())
        if orphans:
            problems.append(f"{col} has values missing from {dim_name}.{dim_col}")
    return problems


def repeated_keys(df: DataFrame, stored: DataFrame | None, spec: TableSpec) -> list[str]:
    """A problem if new rows have keys that stored rows have already."""
    if stored is None or not df.select(*spec.key).join(stored.select(*spec.key), list(spec.key), "left_semi").limit(1).count():
        return []
    return [f"{', '.join(spec.key)} has values that are stored already"]


def load_into(store: Store, tables: dict[str, DataFrame], mode: str = "overwrite", conform: bool = True,
              allow_missing: bool = False, load: str = "load", whole: Sequence[str] = ()) -> tuple[list[tuple[str, str, int, str | None]], int]:
    """``load_tables`` for any store: rows (table_name, status, rows, error), and the number of the change.

    In an append, the tables ``whole`` come with all their rows and replace the stored ones.
    Each table is computed once, as it is written. The checks then read only the columns
    that they need from the written rows, which readers don't see unless they pass.
    """
    spark, state = store.spark, store.state()
    report, changes, current = [], {}, {}
    replaced = set(SPECS) if mode == "overwrite" else set(whole)
    for name in [n for n in LOAD_ORDER if n in tables]:
        spec = SPECS[name]
        try:
            if not conform and column_mismatch(tables[name], spec):
                raise ValueError("; ".join(column_mismatch(tables[name], spec)))
            new = conform_to_schema(tables[name], spec.schema)
            stored = None if name in replaced else store.read(name, state)
            if name not in replaced and spec.kind == "fact":
                new = append_identity(new.drop(spec.key[0]), stored, spec.key[0])
            dims = {d: current[d] if d in current else store.read(d, state) for _, d, _ in spec.foreign_keys}
            part = store.write(name, new, "" if name in replaced else uuid.uuid4().hex)
            written = store.read(name, {name: part})
            problems = validate_table(written, spec, {d: v for d, v in dims.items() if v is not None}, allow_missing)
            problems += repeated_keys(written, stored, spec)
            if problems:
                raise ValueError("; ".join(problems))
            changes[name] = part
            current[name] = written if stored is None else stored.unionByName(written)
            report.append((name, "loaded", int(written.count()), None))
        except Exception as exc:
            report.append((name, "failed", 0, str(exc).strip() or type(exc).__name__))
    return report, store.commit(load, changes, replaced)


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], mode: str = "overwrite",
                db: str = WAREHOUSE_DB, conform: bool = True, allow_missing: bool = False) -> DataFrame:
    """Conform, write and validate each table in its own step, dimensions first.

    With ``conform=False`` a frame must already have exactly the table's
    columns (by name), as when rows are appended to an existing database table;
    any other column set fails that table. A table that fails validation or
    writing is not loaded and the others go on. With ``mode="append"`` the new
    rows join the stored ones: facts get ids that continue after the stored
    ones, and a dimension row whose key is stored already fails its table.
    Foreign keys are checked against the dimensions loaded in this run, else
    against those already stored. ``allow_missing`` lets required columns
    outside the keys be NULL. All loaded tables become visible together at the
    end. Returns (table_name, status, rows written, error) per table.
    """
    report, _ = load_into(warehouse_store(spark, db), tables, mode, conform, allow_missing)
    return spark.createDataFrame(report, "table_name string, status string, rows bigint, error string")


def read_warehouse_table(spark: SparkSession, name: str, db: str = WAREHOUSE_DB) -> DataFrame | None:
    """A loaded warehouse table, or None when it has never been written."""
    return warehouse_store(spark, db).read(name)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Write a table to a relational database over JDBC (append or overwrite).

    Each partition opens its own connection and inserts in batches, so the
    write is as parallel as the DataFrame; repartition to bound the number of
    concurrent connections the database sees.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
