"""Which documents a change of the compacted zone reaches, and which days must be read to renew them.

No indicator looks back further than a fixed number of bars, so a changed bar
reaches only the documents whose bar is among the next few of its ticker. A
small table with the number of bars per ticker and day tells which days those
are, and which hold the bars before them, without reading any bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_KEY = ["ticker", "date"]


def day_counts(compacted: DataFrame, new_bars: DataFrame | None = None) -> DataFrame:
    """``(ticker, date, bars, last_new)`` of compacted days.

    ``last_new`` is the place of the last new bar in its day, from 1, and null
    without one. ``new_bars(ticker, date, time)`` holds each new bar once; by
    default all are new.
    """
    if new_bars is None:
        return compacted.groupBy(*DAY_KEY).agg(F.count("*").alias("bars")).withColumn("last_new", F.col("bars"))
    # A daily bar has no time and comes first; as a join key its time is an empty text behind a flag.
    keyed = lambda df: df.select(*DAY_KEY, F.col("time").isNull().alias("daily"), F.coalesce("time", F.lit("")).alias("time"))
    bars = keyed(compacted).join(keyed(new_bars).withColumn("new", F.lit(True)), [*DAY_KEY, "daily", "time"], "left")
    in_order = Window.partitionBy(*DAY_KEY).orderBy(F.desc("daily"), "time")
    placed = bars.withColumn("place", F.row_number().over(in_order).cast("long"))
    return placed.groupBy(*DAY_KEY).agg(F.count("*").alias("bars"), F.max(F.when(F.col("new"), F.col("place"))).alias("last_new"))


def days_to_read(counts: DataFrame, lookback: int) -> DataFrame:
    """``(ticker, date, changed)``: the days that renewing the changed documents takes, and whether each day's is one.

    ``counts`` is ``day_counts`` of the whole history, with ``last_new`` set
    on changed days. A document changes when one of its ``lookback + 1`` latest
    bars is new; it takes just these bars to compute.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = series.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    placed = counts.withColumn("end", F.sum("bars").over(so_far))
    placed = placed.withColumn("new_at", F.max(F.col("end") - F.col("bars") + F.col("last_new")).over(so_far))
    placed = placed.withColumn("changed", F.coalesce(F.col("end") - F.col("new_at") <= lookback, F.lit(False)))
    placed = placed.withColumn("next_changed", F.min(F.when(F.col("changed"), F.col("end"))).over(from_here))
    return placed.where(F.col("end") >= F.col("next_changed") - lookback).select(*DAY_KEY, "changed")
