"""Trading days on which a ticker's daily bar never arrived.

A trading day is a date on which any ticker has a bar. Trading days are
numbered, so a run of missed ones is a jump between the numbers of two bars that
follow each other; nothing lists every ticker with every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import date_parts
from candela.operators.compaction import keyed_rows
from candela.operators.vendor import normalize_daily_bars
from candela.schemas import RAW_ZONE_SCHEMA


def plain_ticker(ticker: str = "ticker") -> Column:
    """A ticker without surrounding spaces, in upper case."""
    return F.upper(F.trim(ticker)).alias("ticker")


def _trading_days(bars: DataFrame) -> DataFrame:
    """``(no, date)`` of every trading day in order; one row per calendar day at most."""
    return bars.agg(F.array_sort(F.collect_set("date")).alias("days")).select(F.posexplode("days").alias("no", "date"))


def bar_days(raw: DataFrame) -> DataFrame:
    """The distinct ``(ticker, date)`` that have a daily bar in raw-zone rows, whatever the spelling of the ticker."""
    return keyed_rows(raw).where("time is null").select(plain_ticker(), "date").distinct()


def _after_bars(bars: DataFrame, vendor_daily: DataFrame, days: DataFrame) -> DataFrame:
    """Trading days with a bar or a vendor's row, from each ticker's first bar on.

    ``after`` is the number of the latest day with a bar up to then, which on a missed day is the one before its run.
    """
    offered = vendor_daily.select(plain_ticker(), F.to_date("bar_ts").alias("date"), F.lit(False).alias("has_bar"))
    both = bars.withColumn("has_bar", F.lit(True)).unionByName(offered).groupBy("ticker", "date").agg(F.bool_or("has_bar").alias("has_bar"))
    so_far = Window.partitionBy("ticker").orderBy("no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = both.join(F.broadcast(days), "date")
    return numbered.withColumn("after", F.max(F.when(F.col("has_bar"), F.col("no"))).over(so_far)).where("after is not null")


def missed_runs(bars: DataFrame, vendor_daily: DataFrame) -> DataFrame:
    """``(ticker, fetch_start, fetch_end, missed_days, vendor_days)`` of every unbroken run of missed trading days.

    ``bars`` holds the distinct ``(ticker, date)`` with a daily bar. A ticker
    misses days only after its first bar, up to the last trading day of all.
    ``fetch_end`` is the day after the run, as a vendor's ranges exclude their
    end; ``vendor_days`` counts the missed days that ``vendor_daily`` could fill.
    """
    days = _trading_days(bars)
    runs = _after_bars(bars, vendor_daily, days).groupBy("ticker", "after").agg(F.count_if(~F.col("has_bar")).alias("vendor_days"))
    following = F.lead("after").over(Window.partitionBy("ticker").orderBy("after"))
    last = days.agg((F.max("no") + 1).alias("end"))
    runs = runs.withColumn("next", following).join(F.broadcast(last), F.lit(True))
    runs = runs.withColumn("next", F.coalesce("next", "end")).where("next > after + 1")
    first_missed = days.select((F.col("no") - 1).alias("after"), F.col("date").alias("fetch_start"))
    last_missed = days.select((F.col("no") + 1).alias("next"), F.date_add("date", 1).alias("fetch_end"))
    return runs.join(F.broadcast(first_missed), "after").join(F.broadcast(last_missed), "next").select(
        "ticker", "fetch_start", "fetch_end", (F.col("next") - F.col("after") - 1).cast("long").alias("missed_days"), "vendor_days"
    )


def vendor_fill(bars: DataFrame, vendor_daily: DataFrame) -> DataFrame:
    """The vendor's bars for missed trading days as raw-zone rows, the latest fetch winning.

    Their arrival time is now. Their ids are negative, so that no message has
    them, and follow from ticker and date.
    """
    missed = _after_bars(bars, vendor_daily, _trading_days(bars)).where(~F.col("has_bar")).select("ticker", "date")
    offered = normalize_daily_bars(vendor_daily.withColumn("ticker", plain_ticker()), "0001-01-01", "9999-12-31")
    found = offered.withColumn("date", F.to_date("date")).join(missed, ["ticker", "date"])
    arrival = {
        "msg_id": -1 - F.shiftrightunsigned(F.xxhash64("ticker", "date"), 1),
        "msg_ts": F.localtimestamp(),
    }
    filled = found.withColumns(arrival).select("*", *date_parts("date"))
    return filled.select(
        *[F.col(f.name) if f.name in filled.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_ZONE_SCHEMA]
    )
