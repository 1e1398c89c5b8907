"""A trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Its key combines hashes of these
turns with their positions, so that each conversation's nodes follow from running
sums, and a node's parent from its own key and last turn.

Totals over subtrees are rolled up in bands of fixed height. A node is counted
only at its ancestors within its band. The bands' top nodes form a smaller tree,
which is rolled up in the same way first; their completed totals then join the
nodes that they hang from. A conversation of any length thus costs each turn at
most ``BAND`` rows and few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kipimo.llm.spread import looked_up, numbered
from kipimo.llm.storage import stored

BAND = 8  # levels in a band
STRETCH = 1024  # turns of one conversation whose hashes are combined in one window
IDS_PER_ROW = 4096
NO_IDS = sha256().hexdigest()


def _xor(key: str, other: str) -> Column:
    return F.struct(*[F.col(f"{key}.{part}").bitwiseXOR(F.col(f"{other}.{part}")).alias(part) for part in "ab"])


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's nodes from the root down: conv_id, depth, key, own (the last turn's part of the key), words."""
    placed = numbered(turns, ["conv_id"], ["turn", "role", "text"])
    depth = (F.col("place") + 1).alias("depth")
    own = F.struct(F.xxhash64(depth, "role", "text").alias("a"), F.xxhash64("text", "role", depth).alias("b")).alias("own")
    hashed = stored(placed.select("conv_id", depth, own, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
                                  F.floor(F.col("place") / STRETCH).alias("stretch")), "turns")
    combined = lambda window: F.struct(*[F.coalesce(F.bit_xor(f"own.{part}").over(window), F.lit(0)).alias(part) for part in "ab"])
    stretches = hashed.groupBy("conv_id", "stretch").agg(F.struct(*[F.bit_xor(f"own.{part}").alias(part) for part in "ab"]).alias("own"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select("conv_id", "stretch", combined(earlier).alias("before"))
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = hashed.withColumn("within", combined(within)).join(before, ["conv_id", "stretch"])
    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv_id", zero.alias("depth"), none.alias("key"), none.alias("own"), zero.alias("words"))
    return stored(keyed.select("conv_id", "depth", _xor("within", "before").alias("key"), "own", "words").unionByName(roots), "steps")


def _subtree_sums(steps: DataFrame, values: DataFrame, sums: list[str], unit: int = 1) -> DataFrame:
    """For each node whose depth is a multiple of ``unit``: ``key``, and ``sums`` over all such nodes in its subtree.

    ``values`` holds them for the nodes themselves.
    """
    total = [F.sum(c).alias(c) for c in sums]
    levels = steps.where(F.col("depth") % unit == 0).withColumn("band", F.floor(F.col("depth") / (unit * BAND)))
    upwards = F.collect_list("key").over(Window.partitionBy("conv_id", "band").orderBy("depth"))
    bands = stored(levels.withColumn("up", upwards).groupBy("key").agg(F.first("up").alias("up"), F.first("band").alias("band"))
                   .join(values, "key"), "bands")
    if bands.where("band > 0").limit(1).count():
        tops = bands.groupBy(F.element_at("up", 1).alias("key")).agg(*total)
        complete = _subtree_sums(steps, tops, sums, unit * BAND)
        # Each top node's total joins the node above it, which is in the band before.
        top_steps = levels.where((F.col("depth") % (unit * BAND) == 0) & (F.col("depth") > 0)).select(
            "conv_id", (F.col("depth") - unit).alias("depth"), F.col("key").alias("top"))
        hanging = top_steps.join(levels.select("conv_id", "depth", "key"), ["conv_id", "depth"]).groupBy("top").agg(F.first("key").alias("key"))
        hanging = hanging.join(complete.withColumnRenamed("key", "top"), "top").groupBy("key").agg(*total)
        values = bands.select("key", *sums).unionByName(hanging).groupBy("key").agg(*total)
        bands = bands.drop(*sums).join(values, "key")
    return stored(bands.select(F.explode("up").alias("key"), *sums).groupBy("key").agg(*total), "subtrees")


def _id_digests(ends: DataFrame) -> DataFrame:
    """For each key, the SHA-256 of its conversations' ids in ascending order, joined by commas."""
    parts = numbered(ends, ["key"], ["conv_id"]).groupBy("key", F.floor(F.col("place") / IDS_PER_ROW).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([last[1]]), pa.array([digest.hexdigest()])], ["a", "b", "digest"])

        for batch in batches:
            for *key, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if key != last:
                    if last is not None:
                        yield row()
                    last, digest = key, sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
        if last is not None:
            yield row()

    found = parts.repartition("key").sortWithinPartitions("key", "part").select("key.a", "key.b", "ids").mapInArrow(
        digests, "a long, b long, digest string")
    return found.select(F.struct("a", "b").alias("key"), F.col("digest").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie over turns (conv_id, turn, role, text).

    ``conv_id``: the smallest id of the conversations that start with the node's
    turns; ``depth``: their number; ``parent_conv_id``: the parent's conv_id;
    ``n_convs``: those conversations; ``n_children``; ``n_leaves``: nodes without
    children in the subtree; ``saved_tokens``: words that need not be stored or
    computed again if each node of the subtree is kept once; ``ends_sha256``: a
    digest of the ids of the conversations that end here.

    ``conversations`` (conv_id) may add conversations without turns. Turns are
    ordered by ``turn``, nulls first, and where it is equal by role and text;
    repeated rows are turns of their own. A null role or text is empty. Rows
    without a conv_id belong to no conversation. Other columns are not read.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    given = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text"))
    ids = given.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    steps = _steps(given, ids.distinct())

    nodes = stored(steps.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("words").alias("words"), F.first("own").alias("own")).withColumn("parent", _xor("key", "own")), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "nodes-with-children")
    sums = _subtree_sums(steps, nodes.select("key", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                             ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = steps.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))

    below = looked_up(nodes.where("depth > 0"), nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    top = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.unionByName(top).join(sums, "key").join(_id_digests(ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
