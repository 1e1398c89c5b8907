"""Site-relative line removal: lines on many pages of one host are boilerplate there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kipimo.llm.storage import stored

BROADCAST_LINES = 200_000  # boilerplate lines (8 bytes each) up to which the list goes to every executor
SALTS = 32
LONG_LINE = 30  # characters
LONG_LINE_SHARE = 0.2  # of the ratio that other lines need


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _keys(text: Column) -> Column:
    """One hash for each line; null for a blank line, which is never boilerplate."""
    return F.transform(_lines(text), lambda line: F.when(line.rlike(r"[^ \t-\r]"), F.xxhash64(F.btrim(line, F.lit(" \t\r")))))


def boilerplate_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source", ratio: float = 0.005,
                      least_pages: int = 5) -> DataFrame:
    """Lines (as hashes) on more than ``ratio`` of a host's pages and on ``least_pages`` or more.

    For long lines, which hardly recur by chance, a fifth of ``ratio`` is
    enough. Pages with the same lines count as one, so that a copied page is
    not taken for boilerplate. Returns one row for each host that has such
    lines: the host and an array, whose length is below the host's mean number
    of lines divided by the smaller ratio.
    """
    text = F.col(f"`{text_col}`")
    lines = F.transform(F.arrays_zip(_keys(text).alias("key"), _lines(text).alias("line")), lambda x: F.when(
        x["key"].isNotNull(), F.struct(x["key"].alias("key"), (F.length(F.btrim(x["line"], F.lit(" \t\r"))) >= LONG_LINE).alias("long"))))
    pages = stored(docs.select(F.col(f"`{host_col}`").alias("host"), F.array_distinct(lines).alias("lines")).distinct(), "page-lines")
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    seen = (pages.select("host", F.explode("lines").alias("line")).where("line is not null")
            .groupBy("host", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= least_pages))
    enough = F.when(F.col("line.long"), ratio * LONG_LINE_SHARE).otherwise(ratio) * F.col("pages")
    return (seen.join(totals, seen.host.eqNullSafe(totals.host)).where(F.col("with_line") > enough)
            .groupBy(seen.host).agg(F.collect_list("line.key").alias("common")))


def drop_boilerplate(docs: DataFrame, text_col: str = "text", host_col: str = "source", ratio: float = 0.005,
                     least_pages: int = 5) -> DataFrame:
    """Remove boilerplate lines from each text and add ``dropped_lines``.

    Lines are compared without white space at their ends; the others keep
    their order. Every document stays, with an empty text if all its lines go.
    A null text stays null and a null host is a host of its own. Equal
    documents count as one page. An existing ``dropped_lines`` is replaced.
    """
    own = [c for c in docs.columns if c.lower() != "dropped_lines"]
    found = stored(boilerplate_lines(docs, text_col, host_col, ratio, least_pages), "boilerplate-lines").select(
        F.col("host").alias("b_host"), F.col("common").alias("b_common"))
    size = found.agg(F.coalesce(F.sum(F.size("b_common")), F.lit(0))).first()[0]
    given = docs.select(*[F.col(f"`{c}`") for c in own])
    if size <= BROADCAST_LINES:
        joined = given.join(F.broadcast(found), F.col(f"`{host_col}`").eqNullSafe(F.col("b_host")), "left")
    else:  # a host may hold a third of all pages, so its pages are dealt over several partitions
        salted = given.withColumn("b_salt", F.pmod(F.xxhash64(f"`{text_col}`"), F.lit(SALTS)))
        copies = found.withColumn("b_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")))
        joined = salted.join(copies, F.col(f"`{host_col}`").eqNullSafe(F.col("b_host"))
                             & (F.col("b_salt") == F.col("b_copy")), "left").drop("b_salt", "b_copy")
    text = F.col(f"`{text_col}`")
    marked = joined.withColumn("b_dropped", F.when(F.col("b_common").isNotNull(), F.size(F.filter(
        _keys(text), lambda key: F.coalesce(F.array_contains("b_common", key), F.lit(False))))).otherwise(0))
    rest = F.filter(_lines(text), lambda line: ~F.coalesce(
        F.array_contains("b_common", F.xxhash64(F.btrim(line, F.lit(" \t\r")))), F.lit(False)))
    kept = F.when(F.col("b_dropped") > 0, F.array_join(rest, "\n")).otherwise(text)
    return marked.select(*[kept.alias(c) if c == text_col else F.col(f"`{c}`") for c in own],
                         F.greatest(F.col("b_dropped"), F.lit(0)).alias("dropped_lines"))
