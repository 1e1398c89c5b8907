"""Order-dependent operators: interpolation, differences, growth and dense ids.

Each takes an explicit time column and optional series keys (``by``), so many
series are processed in parallel, one window partition per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kipimo.session import checkpoint_dir


def interpolate_linear(df: DataFrame, value: str, time: str, by: Sequence[str] = (),
                       out: str | None = None) -> DataFrame:
    """Fill NULL values linearly in ``time`` between the nearest known neighbours.

    With known points (t0, y0) before and (t1, y1) after a gap the filled value
    is y0 + (y1 - y0) * (t - t0) / (t1 - t0); with a known value on one side
    only, that value is copied; a series with no known value stays NULL. Rows
    that share a time see each other's known value (RANGE frames), so they get
    the same result. The following neighbour is found with a descending
    running frame: a frame ending at UNBOUNDED FOLLOWING would be recomputed
    for every row.
    """
    out = out or value
    t = F.col(time)
    known = F.when(F.col(value).isNotNull(), F.struct(t.cast("double").alias("t"),
                                                       F.col(value).cast("double").alias("y")))
    fwd = Window.partitionBy(*by).orderBy(t.asc()).rangeBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*by).orderBy(t.desc()).rangeBetween(Window.unboundedPreceding, 0)
    tagged = (df.withColumn("_prev", F.last(known, ignorenulls=True).over(fwd))
                .withColumn("_next", F.last(known, ignorenulls=True).over(bwd)))
    p, n, td = F.col("_prev"), F.col("_next"), t.cast("double")
    line = p["y"] + (n["y"] - p["y"]) * (td - p["t"]) / (n["t"] - p["t"])
    filled = (F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
               .when(p.isNotNull() & (p["t"] == td), p["y"])
               .when(n.isNotNull() & (n["t"] == td), n["y"])
               .when(p.isNotNull() & n.isNotNull(), line)
               .otherwise(F.coalesce(p["y"], n["y"])))
    return tagged.withColumn(out, filled).drop("_prev", "_next")


def period_diff(df: DataFrame, cols: Sequence[str], order_by: str, by: Sequence[str] = (),
                suffix: str = "_diff") -> DataFrame:
    """Change from the previous row of the series; NULL on its first row."""
    w = Window.partitionBy(*by).orderBy(order_by)
    return df.withColumns({f"{c}{suffix}": F.col(c) - F.lag(c).over(w) for c in cols})


def growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous; NULL for a missing or zero previous value."""
    return F.try_divide((current - previous).cast("double"), previous.cast("double"))


def period_growth(df: DataFrame, cols: Sequence[str], order_by: str, by: Sequence[str] = (),
                  suffix: str = "_growth") -> DataFrame:
    """Growth over the previous row of the series."""
    w = Window.partitionBy(*by).orderBy(order_by)
    return df.withColumns({f"{c}{suffix}": growth(F.col(c), F.lag(c).over(w)) for c in cols})


def dense_ids(df: DataFrame, name: str, order_by: Sequence[Column | str] | None = None,
              start: int | Column = 1) -> DataFrame:
    """Add ids start, start+1, ... as the first column, in ``order_by`` order if given.

    A global ``row_number()`` would pull every row into one partition. Instead
    the input is checkpointed to the shared checkpoint folder (so partitions
    and the row order inside them are fixed even if tasks are re-run), rows are
    counted per partition, and each row's id is its partition's offset plus its
    position in the partition. The offsets table has one row per partition, a
    bound known in advance, so it is broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    base = df.orderBy(*order_by) if order_by else df
    base = base.checkpoint(eager=True)
    tagged = (base.withColumn("_pid", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    first = F.lit(start) if isinstance(start, int) else start
    ident = (F.col("_off") + (F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33))
             + first).cast("long")
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, ident)
    return out.select(name, *[c for c in df.columns if c != name])


def surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """A dimension's surrogate key: ids 1..n as the first column, in ``order_by`` order if given.

    Sorting by the natural key makes the ids repeatable, so a fact built in
    another run looks up the same ids.
    """
    return dense_ids(df, name, order_by)


def append_identity(new: DataFrame, existing: DataFrame | None, name: str,
                    order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Ids for appended rows that continue after the largest id already stored.

    Like an IDENTITY column: with ids 1..3 stored, two new rows get 4 and 5. An
    empty or absent table starts at 1.
    """
    if existing is None:
        return dense_ids(new, name, order_by)
    top = existing.agg(F.coalesce(F.max(name), F.lit(0)).cast("long").alias("_top")).first()["_top"]
    return dense_ids(new, name, order_by, start=int(top) + 1)


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    """An empty frame with the same schema."""
    return spark.createDataFrame([], df.schema)
