"""Approximate matching of names by shared deletions.

Two names within ``k`` edits become equal once up to ``k`` characters are deleted
from each, so an equi-join on those shortened forms finds every near pair without
comparing all names with each other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kipimo.session import ship_package


def with_deletions(text: Column, edits: int) -> Column:
    """The distinct forms of a text with up to ``edits`` of its characters deleted, itself included."""
    forms = F.array(text)
    for _ in range(edits):
        shorter = F.transform(forms, lambda s: F.transform(
            F.filter(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: i <= F.length(s)),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))
        forms = F.array_distinct(F.concat(forms, F.flatten(shorter)))
    return forms


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions, replacements and swaps of neighbours that turn ``a`` into ``b``.

    Each character is edited at most once, so swapped ones stay neighbours.
    """
    before, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row, before_above = row, [i], before
        for j, y in enumerate(b, 1):
            cost = min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                cost = min(cost, before_above[j - 2] + 1)
            row.append(cost)
        before = above
    return row[-1]


@F.pandas_udf(T.IntegerType())
def edit_distances(a: pd.Series, b: pd.Series) -> pd.Series:
    """``edit_distance`` for each pair."""
    return pd.Series([edit_distance(x, y) for x, y in zip(a, b)], dtype="int32")


def nearest_names(unknown: DataFrame, known: DataFrame, name: str, edits: int = 2) -> DataFrame:
    """For each distinct unknown name the known name that takes the fewest edits, whatever the case.

    Output: (name, likely_name, edits, equally_near). Ties go to the smallest
    known name; ``equally_near`` counts them. Without a known name within
    ``edits`` both are NULL and the count is 0. NULL names are ignored.
    """
    ship_package(unknown.sparkSession)

    def forms(names: DataFrame, alias: str) -> DataFrame:
        distinct = names.select(F.col(name).alias(alias)).where(F.col(alias).isNotNull()).distinct()
        return distinct.withColumn("form", F.explode(with_deletions(F.lower(alias), edits)))

    pairs = forms(unknown, name).join(forms(known, "known"), "form").select(name, "known").distinct()
    near = pairs.withColumn("edits", edit_distances(F.lower(name), F.lower("known"))).where(F.col("edits") <= edits)
    best = near.groupBy(name, "edits").agg(F.min("known").alias("likely_name"), F.count("*").alias("equally_near"))
    best = best.groupBy(name).agg(F.min(F.struct("edits", "likely_name", "equally_near")).alias("best"))
    names = unknown.select(name).where(F.col(name).isNotNull()).distinct()
    return names.join(best, name, "left").select(
        name, "best.likely_name", "best.edits", F.coalesce("best.equally_near", F.lit(0)).cast("long").alias("equally_near"))
