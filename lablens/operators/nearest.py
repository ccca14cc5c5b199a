"""Joins on nearness instead of equality: the last row before a time, rows within a tolerance.

Both deal rows by key and by a stretch of the time or value axis, so that one key
holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, bucket: str = "day") -> DataFrame:
    """Each left row with the latest right row of equal keys and a strictly earlier time.

    Both tables hold ``keys`` and the time ``at``. The right row comes as the struct
    column ``before``, NULL if there is none; of right rows at one time the
    greatest counts. Rows are sorted within a ``bucket`` of time only. What
    earlier buckets hold reaches a bucket through a summary of one row for each.
    """
    found = F.struct(*right.columns)
    nothing = F.lit(None).cast(right.select(found.alias("r")).schema["r"].dataType)
    own = F.struct(*left.columns)
    nobody = F.lit(None).cast(left.select(own.alias("l")).schema["l"].dataType)
    # At equal times left rows come first, so they don't see right rows of their own time.
    both = left.select(*keys, F.col(at).alias("_at"), own.alias("_left"), nothing.alias("_right")).unionAll(
        right.where(F.col(at).isNotNull()).select(*keys, F.col(at).alias("_at"), nobody.alias("_left"), found.alias("_right")))
    both = both.withColumn("_bucket", F.date_trunc(bucket, "_at"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_at", "_right").rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("_seen", F.last("_right", ignorenulls=True).over(inside)).where(F.col("_left").isNotNull())

    latest = F.max(F.when(F.col("_right").isNotNull(), F.struct("_at", "_right")))["_right"]
    buckets = both.groupBy(*keys, "_bucket").agg(latest.alias("_latest"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(*keys, "_bucket", F.last("_latest", ignorenulls=True).over(earlier).alias("_carried"))
    return seen.join(carried, [*keys, "_bucket"], "left").select("_left.*", F.coalesce("_seen", "_carried").alias("before"))


def reduce_within(df: DataFrame, keys: Sequence[str], value: str, tolerance: float, **reductions: str) -> DataFrame:
    """For each row, aggregates over all rows of equal keys whose ``value`` lies within ``tolerance``.

    ``reductions`` are SQL aggregates such as ``min(date)``; no pair of rows is
    formed. Values are dealt to bins ten tolerances wide; a row near a bin's edge is
    also copied to the bin beside it.
    """
    width = F.lit(10 * tolerance)
    own = F.floor(F.col(value) / width)
    bins = F.array_distinct(F.array(own, F.floor((F.col(value) - tolerance) / width), F.floor((F.col(value) + tolerance) / width)))
    dealt = df.select("*", own.alias("_own"), F.explode(bins).alias("_bin"))
    names = ", ".join(f"`{k}`" for k in (*keys, "_bin"))
    # The DataFrame interface takes only whole numbers as bounds of a range.
    frame = (f"over (partition by {names} order by `{value}` "
             f"range between {tolerance!r}D preceding and {tolerance!r}D following)")
    return dealt.select("*", *(F.expr(f"{text} {frame}").alias(name) for name, text in reductions.items())).where(
        F.col("_bin") == F.col("_own")).drop("_own", "_bin")
