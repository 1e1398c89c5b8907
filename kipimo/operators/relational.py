"""Joins, ordering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kipimo.operators.cleaning import first_per_key


def _right_side(right: DataFrame, on: Sequence[str], cols: Sequence[str] | None) -> DataFrame:
    keep = list(on) + [c for c in (cols or right.columns) if c not in on]
    return right.select(*keep)


def join_matching(left: DataFrame, right: DataFrame, on: Sequence[str],
                  cols: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join to selected right-hand columns."""
    return left.join(_right_side(right, on, cols), list(on), "inner")


def enrich_left(left: DataFrame, right: DataFrame, on: Sequence[str],
                cols: Sequence[str] | None = None) -> DataFrame:
    """Left equi-join: unmatched left rows stay with NULL right-hand columns.

    NULL keys match nothing (SQL semantics). Several right rows per key each
    give a row.
    """
    return left.join(_right_side(right, on, cols), list(on), "left")


def lookup_key(fact: DataFrame, dim: DataFrame, on: Sequence[str], key: str) -> DataFrame:
    """Fetch a dimension's surrogate key by its natural key (left join)."""
    return fact.join(dim.select(*on, key), list(on), "left")


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool = True) -> DataFrame:
    """Sort with NULLs last in either direction."""
    order = [F.asc_nulls_last(c) if ascending else F.desc_nulls_last(c) for c in by]
    return df.orderBy(*order)


def head_rows(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first n rows in an explicit order."""
    return df.orderBy(*order_by).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank",
          by: Sequence[str] = ()) -> DataFrame:
    """At most k rows (per group when ``by`` is given) in ``order``, numbered 1..k.

    ``order`` must be a total order (end it with a unique tiebreak) so that a
    tie at position k is decided. Without groups Spark plans a
    TakeOrderedAndProject (a per-partition top-k, no full sort). With groups
    the ``row_number() <= k`` filter lets Spark insert a map-side group limit
    before the shuffle, so a large group is cut to k rows per task early.
    """
    if not by:
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The whole row with the greatest ``order_by`` per key (an upsert's result).

    Order-independent and idempotent: applying the same rows again, or in a
    different batch split, yields the same table.
    """
    return first_per_key(df, keys, order_by, last=True)


def merge_latest(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str]) -> DataFrame:
    """Upsert: merge incoming rows into a keyed table; a later row replaces an earlier one."""
    pooled = incoming if existing is None else existing.unionByName(incoming)
    return latest_per_key(pooled, keys, order_by)
