"""Positions and lookups for groups of any size, with no group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kipimo.llm.storage import stored

FREQUENT_SHARE = 1000  # a key is frequent if it holds more than one row in so many


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, the position of a row in its group from 0, and ``size``, the rows of the group.

    Rows are sorted over all tasks by group and order, nulls first, and counted
    for each task and group, so that a group may span any number of tasks.
    Rows that are equal in all these columns follow one another in any order.
    """
    keys = [*group, *order]
    sort = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(sort.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "sorted")
    runs = rows.groupBy(*group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    of_group = Window.partitionBy(*group)
    before = F.coalesce(F.sum("_n").over(of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_part").alias("_of"),
                       (before - F.col("_first")).alias("_shift"), F.sum("_n").over(of_group).alias("size"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group)], F.col("_part") == F.col("_of"))
    return rows.join(runs, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias("place"), "size")


def looked_up(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner join of rows to a table that has one row for each key.

    Keys that hold more than a thousandth of the rows, a thousand at most, are
    joined by broadcast; no other key fills a task.
    """
    counts = stored(rows.groupBy(key).agg(F.count("*").alias("_n")), "key-counts")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    frequent = stored(counts.where(F.col("_n") > total / FREQUENT_SHARE).where("_n > 1").select(key).join(values, key), "frequent-keys")
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(rest.join(values, key))
