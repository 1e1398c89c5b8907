"""Data-quality checks. Each returns a DataFrame of findings; no rows means clean.

Parquet tables enforce no keys, so these run before a table is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kipimo.functions import strip_text


def check_domain(df: DataFrame, col: str, expected: DataFrame, expected_col: str | None = None,
                 name: str = "value") -> DataFrame:
    """Values missing from ``df`` and values not in the expected set (two anti joins).

    Output: (name, problem) with problem 'missing' or 'unexpected'. NULLs are ignored.
    """
    expected_col = expected_col or col
    want = expected.select(F.col(expected_col).alias(name)).where(F.col(name).isNotNull()).distinct()
    have = df.select(F.col(col).alias(name)).where(F.col(name).isNotNull()).distinct()
    missing = want.join(have, name, "left_anti").withColumn("problem", F.lit("missing"))
    unexpected = have.join(want, name, "left_anti").withColumn("problem", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def check_fractions(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Per rate column: checked cells (not NULL/NaN), cells outside 0..1, the largest value."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"_n{i}"), F.count_if((v < 0) | (v > 1)).alias(f"_o{i}"),
                 F.max(v).alias(f"_x{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").cast("long").alias("rows_checked"),
                        F.col(f"_o{i}").cast("long").alias("rows_out_of_range"),
                        F.col(f"_x{i}").cast("double").alias("max_value"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))


def out_of_range_cells(df: DataFrame, cols: Sequence[str], table_name: str, id_col: str,
                       label: Column, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """One row per cell outside lo..hi (NULL and NaN are not flagged), for quarantine."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    long = df.select(F.col(id_col).alias("county_id"), label.alias("row_label"), F.inline(cells))
    v = F.col("value")
    return (long.where(v.isNotNull() & ~F.isnan(v) & ((v < lo) | (v > hi)))
                .select(F.lit(table_name).alias("table_name"), "county_id", "row_label",
                        "column_name", "value"))


def key_text(keys: Sequence[str]) -> Column:
    """Key parts as text joined by '|', a NULL part written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def check_primary_key(df: DataFrame, keys: Sequence[str], table_name: str,
                      text_keys: Sequence[str] = ()) -> DataFrame:
    """Key values that have a NULL part or occur in more than one row.

    Counting is an aggregate with map-side combine, so a hot key costs no more
    than any other. Text key parts compare after trimming.
    """
    proj = df.select(*[strip_text(k).alias(k) if k in text_keys else F.col(k) for k in keys])
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = proj.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return (counted.where(any_null | (F.col("rows") > 1))
                   .select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"),
                           F.col("rows").cast("long")))


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """NULL count per required column, in one pass; zero counts are reported too."""
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_rows bigint")
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").cast("long").alias("null_rows")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))


def check_foreign_key(fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str,
                      check_name: str) -> DataFrame:
    """Fact key values with no dimension row, with the number of fact rows holding each.

    The fact is first reduced to (value, rows) by an aggregate, so only distinct
    key values meet the dimension. A NULL key is reported as missing.
    """
    counted = fact.groupBy(F.col(fact_col).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
    keys = dim.select(F.col(dim_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = counted.join(keys, "_k", "left_anti")
    return missing.select(F.lit(check_name).alias("check_name"),
                          F.col("_k").cast("long").alias("missing_value"), F.col("rows").cast("long"))


def check_lengths(df: DataFrame, limits: Mapping[str, int], table_name: str) -> DataFrame:
    """Per text column: the longest trimmed value (characters) and how many exceed the limit."""
    cols = [c for c in limits if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, max_length int, rows_too_long bigint")
    aggs = []
    for i, c in enumerate(cols):
        length = F.coalesce(F.char_length(strip_text(c)), F.lit(0))
        aggs += [F.max(length).alias(f"_m{i}"), F.count_if(length > limits[c]).alias(f"_x{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("int").alias("max_length"),
                        F.col(f"_x{i}").cast("long").alias("rows_too_long")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))


def reconcile_counts(source_counts: DataFrame, loaded_counts: DataFrame) -> DataFrame:
    """Join (table_name, source_rows) to (table_name, loaded_rows); absent loads count 0."""
    out = source_counts.join(loaded_counts, "table_name", "left")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long")
    return out.select("table_name", F.col("source_rows").cast("long"), loaded.alias("loaded_rows"),
                      (F.col("source_rows") == loaded).alias("matches"))
