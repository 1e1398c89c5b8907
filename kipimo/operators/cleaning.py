"""Projection, renaming, typing and repair operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kipimo.functions import nan_to_null, strip_text


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pick and order columns."""
    return df.select(*cols)


def normalize_header(name: str) -> str:
    """Lower-case a header, spell '%' as 'pct' and turn other symbols into '_'."""
    text = name.strip().lower().replace("%", "pct")
    text = re.sub(r"[^0-9a-z_]+", "_", text)
    return re.sub(r"_+", "_", text).strip("_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalise every header; two headers that become the same name are an error."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once, so that two columns can swap names; unknown keys are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns that are present."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast named columns, keeping their position."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Stamp constant columns (e.g. the survey year)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the named columns."""
    return df.fillna(dict(values))


def nan_to_null_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in every floating column (or the named ones)."""
    floating = (T.DoubleType, T.FloatType)
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, floating)}
    return df.select(*[nan_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def strip_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing white space from text columns."""
    targets = set(cols)
    return df.select(*[strip_text(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                  last: bool = False) -> DataFrame:
    """Keep one whole row per key: the smallest (or with ``last`` the largest) by ``order_by``.

    Implemented as a min/max aggregate of a struct whose leading fields are the
    ordering, so Spark combines rows map-side before the shuffle: a key that
    holds a large share of the rows never lands whole in one task. Remaining
    ties are broken by the other columns, which makes the result deterministic;
    rows equal in every column collapse to one. The aggregate sorts by the keys,
    so numbers, which compare faster than text, come first.
    """
    first = [o if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order_by)]
    packed = F.struct(*first, *[c for c in df.columns if c not in keys and c not in [o for o in order_by if isinstance(o, str)]])
    agg = F.max(packed) if last else F.min(packed)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    out = df.groupBy(*sorted(keys, key=lambda k: k in text)).agg(agg.alias("_row"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The first row per key by an explicit total order survives whole."""
    return first_per_key(df, keys, order_by, last=False)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicate removal (hash aggregate with map-side combine)."""
    return df.distinct()


def conform_to_schema(df: DataFrame, schema: T.StructType,
                      renames: Mapping[str, str] | None = None) -> DataFrame:
    """Fit a frame to a target table: rename, drop extra columns, cast, add absent ones.

    Absent nullable columns become NULL; an absent required column is an error.
    """
    if renames:
        df = rename_columns(df, renames)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.nullable:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"required column {field.name!r} is missing")
    return df.select(*cols)


def filter_members(df: DataFrame, col: str, values: Sequence[object] | None) -> DataFrame:
    """Keep rows whose column is one of the values; no values keeps every row."""
    if not values:
        return df
    return df.where(F.col(col).isin(list(values)))


def filter_range(df: DataFrame, col: str, lo: object | None, hi: object | None) -> DataFrame:
    """Keep rows with lo <= col <= hi; a missing bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


def append_rows(df: DataFrame, patch: DataFrame) -> DataFrame:
    """Union by name; columns the patch lacks become NULL."""
    return df.unionByName(patch, allowMissingColumns=True)
