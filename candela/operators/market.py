"""Cross-ticker reports over the indicator table: breadth, movers, breakouts, trend changes, backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schemas import DOWNTREND, SIDEWAYS, UPTREND


def trend_breadth(indicators: DataFrame) -> DataFrame:
    """Per date: how many tickers are in an uptrend, a downtrend or sideways."""
    return indicators.groupBy("date").agg(
        F.count_if(F.col("Trend") == UPTREND).alias("uptrend"),
        F.count_if(F.col("Trend") == DOWNTREND).alias("downtrend"),
        F.count_if(F.col("Trend") == SIDEWAYS).alias("sideways"),
        F.count(F.lit(1)).alias("tickers"),
    )


def top_movers(indicators: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` largest daily returns (ties by ticker, code-point order).

    ``row_number() <= k`` is planned as a window group limit, so each map task
    ships at most ``k`` rows per date into the shuffle.
    """
    w = Window.partitionBy("date").orderBy(F.col("daily_return").desc(), F.col("ticker").asc())
    return (
        indicators.where(F.col("daily_return").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "ticker", "daily_return", "close", "prev_close")
    )


def band_breakouts(indicators: DataFrame) -> DataFrame:
    """Bars whose close lies strictly outside the Bollinger bands."""
    side = F.when(F.col("close") > F.col("BB_upper"), F.lit("above")).when(
        F.col("close") < F.col("BB_lower"), F.lit("below")
    )
    return (
        indicators.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select("ticker", "date", "side", "close", "BB_middle", "BB_upper", "BB_lower")
    )


def trend_changes(indicators: DataFrame) -> DataFrame:
    """Bars whose Trend differs from the ticker's previous bar's Trend."""
    w = Window.partitionBy("ticker").orderBy("date")
    return (
        indicators.withColumn("prev_trend", F.lag("Trend", 1).over(w))
        .where(F.col("prev_trend").isNotNull() & (F.col("prev_trend") != F.col("Trend")))
        .select("ticker", "date", "prev_trend", "Trend", "SMA_5", "SMA_20")
    )


def trend_backtest(indicators: DataFrame) -> DataFrame:
    """Per ticker: what holding it only during uptrends would have earned, against holding it throughout.

    ``indicators`` has one row per ticker and date, with a close above 0. A
    ticker is held from a bar in an uptrend to its next bar; ``trades`` counts
    unbroken runs of such steps. Returns and the greatest fall below an earlier
    high are percentages, without trading costs. Tickers with a single bar
    have no step and give no row.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (
        indicators.select("ticker", "date", "close", "Trend", F.lead("close").over(w).alias("next"))
        .withColumn("held", F.col("next").isNotNull() & F.col("Trend").eqNullSafe(F.lit(UPTREND)))
        .withColumn("begins", F.col("held") & ~F.lag("held", 1, False).over(w))
        .withColumn("value", F.product(F.when(F.col("held"), F.col("next") / F.col("close")).otherwise(1.0)).over(so_far))
        .withColumn("high", F.greatest(F.lit(1.0), F.max("value").over(so_far)))
    )
    return (
        steps.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_if("held").alias("held_steps"),
            F.count_if("begins").alias("trades"),
            (100 * (F.max_by("value", "date") - 1)).alias("strategy_return"),
            (100 * (F.max_by("close", "date") / F.min_by("close", "date") - 1)).alias("hold_return"),
            F.max(100 * (1 - F.col("value") / F.col("high"))).alias("max_drawdown"),
        )
        .where("bars > 1")
    )
