"""A manifest of hash trees that proves which records a dataset holds.

Each record is a leaf. The leaves of a group, by ascending id, form one tree,
and the groups' roots form the tree above them, whose root stands for the whole
dataset. Each node is the SHA-256 of up to three consecutive nodes below it.

Windows over fixed runs of leaves build several levels at once: on each level,
the first row below a node holds its digest, and lag and lead columns with that
level's distance bring the siblings. Only the tops of the runs go on to the next
pass, so neither the number of passes nor any window grows with a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kipimo.llm.spread import numbered
from kipimo.llm.storage import stored

FANOUT = 3
LEVELS = 7  # levels that one pass builds
RUN = FANOUT ** LEVELS  # leaves in one window


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record: ``-`` for a null, else the value's number of UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run``, ``siblings`` from the node up to the top of its run, and ``top`` in the run's first row."""
    rows = nodes.withColumns({"run": F.floor(F.col("place") / RUN), "top": F.col("digest")})
    run = Window.partitionBy("tree", "run").orderBy("place")
    for level in range(LEVELS):
        step = FANOUT ** level
        slot = F.floor(F.col("place") / step) % FANOUT
        several = F.col("size") > step  # the tree has more than one node on this level
        lag = [F.lag("top", step * k).over(run) for k in (2, 1)]
        lead = [F.lead("top", step * k).over(run) for k in (1, 2)]
        rows = rows.withColumns({"_lag2": lag[0], "_lag1": lag[1], "_lead1": lead[0], "_lead2": lead[1]})
        left = F.concat_ws("", F.when(slot == 2, F.col("_lag2")), F.when(slot >= 1, F.col("_lag1")))
        right = F.concat_ws("", F.when(slot <= 1, F.col("_lead1")), F.when(slot == 0, F.col("_lead2")))
        rows = rows.withColumns({
            f"_at{level}": F.when((F.col("place") % step == 0) & several, F.struct(left.alias("left"), right.alias("right"))),
            "top": F.when(F.col("place") % (step * FANOUT) == 0,
                          F.when(several, F.sha2(F.concat(left, "top", right), 256)).otherwise(F.col("top"))),
        })
    upwards = [F.last(f"_at{level}", ignorenulls=True).over(run.rowsBetween(Window.unboundedPreceding, 0)) for level in range(LEVELS)]
    return rows.select(*nodes.columns, "run", "top", F.array_compact(F.array(*upwards)).alias("siblings"))


def _proven(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Nodes (tree, place, size, digest and others) with ``siblings`` up to the root, ``subroot`` and ``root``.

    ``above`` gives the same columns for the roots of the trees.
    """
    rows = _with_siblings(nodes)
    tops = stored(rows.where(F.col("top").isNotNull()).select(
        "tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), F.col("top").alias("digest")), "tree-tops")
    upper = _proven(tops, above) if tops.where("size > 1").limit(1).count() else above(tops)
    upper = upper.select("tree", F.col("place").alias("run"), F.col("siblings").alias("_above"), "subroot", "root")
    return rows.join(upper, ["tree", "run"]).select(*nodes.columns, F.concat("siblings", "_above").alias("siblings"), "subroot", "root")


def _roots(tops: DataFrame) -> DataFrame:
    return tops.withColumns({"siblings": F.array().cast("array<struct<left:string,right:string>>"),
                             "subroot": F.col("digest"), "root": F.col("digest")})


def _tree_of_trees(tops: DataFrame) -> DataFrame:
    """The roots of all groups as the leaves of one tree, by group."""
    groups = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["tree"], ["group"])
    return _proven(groups, _roots).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings",
                                          F.col("digest").alias("subroot"), "root")


def manifest(records: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """Add ``siblings``, ``subroot`` and ``root`` to records that have a digest in ``leaf_col``.

    ``siblings`` lists, from the leaf to the root, the joined digests to the
    ``left`` and to the ``right`` of the node on each level. Groups are in the
    order of their UTF-8 bytes, the null group first. Records with one id, or
    without an id, are ordered by their digests; repeated records are leaves of
    their own. Columns of the records named like a new one are replaced. An
    empty table gives no rows.
    """
    made = {"siblings", "subroot", "root"}
    kept = [c for c in records.columns if c.lower() not in made]
    leaves = records.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`")), F.lit("")).alias("tree"),
                            F.col(f"`{id_col}`").alias("id"), F.col(f"`{leaf_col}`").alias("digest"),
                            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"))
    placed = numbered(stored(leaves, "leaves"), ["tree"], ["id", "digest"])
    return _proven(placed, _tree_of_trees).select("record.*", "siblings", "subroot", "root")


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all sibling digests, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to; it is the manifest's root only for an unchanged record."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
