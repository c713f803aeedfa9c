"""Per-ticker aggregates: price statistics, latest bar and the nested summary.

All of them are one hash aggregate keyed by ticker with partial (map-side)
aggregation, so a ticker with many rows costs one partial row per input
partition in the shuffle. "Latest" is ``max_by`` over the series order,
never a sort of the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASIC_STAT_COLUMNS = ["avg_close", "highest_price", "lowest_price", "avg_volume", "total_volume"]


def basic_stat_aggregates() -> list:
    """avg close, max high, min low, avg and sum of volume; NULLs ignored."""
    return [
        F.avg("close").alias("avg_close"),
        F.max("high").alias("highest_price"),
        F.min("low").alias("lowest_price"),
        F.avg("volume").alias("avg_volume"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    ]


def basic_stats(bars: DataFrame, key: Sequence[str] = ("ticker",)) -> DataFrame:
    """One row of price and volume statistics per ticker."""
    return bars.groupBy(*key).agg(*basic_stat_aggregates())


def latest_bar(bars: DataFrame, key: Sequence[str] = ("ticker",), order: str = "date") -> DataFrame:
    """The bar with the greatest ``order`` value of every ticker, fields as they are.

    ``order`` must be unique within a ticker (bars are deduplicated upstream).
    """
    fields = [c for c in bars.columns if c not in key]
    latest = F.max_by(F.struct(*fields), F.col(order)).alias("_latest")
    return bars.groupBy(*key).agg(latest).select(*key, *[F.col("_latest")[c].alias(c) for c in fields])


def ticker_summary(indicators: DataFrame, key: Sequence[str] = ("ticker",), order: str = "date") -> DataFrame:
    """The analysis record of every ticker: ``Basic_stats`` and latest ``Technical_indicators``.

    Basic statistics cover all bars; technical indicators are those of the
    latest bar. A real 0 stays 0 and NULL stays NULL. One aggregate computes both.
    """
    latest = F.max_by(
        F.struct(
            F.col("RSI").alias("RSI"),
            F.col("BB_middle").alias("Bollinger_Middle"),
            F.col("BB_upper").alias("Bollinger_Upper"),
            F.col("BB_lower").alias("Bollinger_Lower"),
            F.col("Trend").alias("Trend"),
            F.col("Momentum").alias("Momentum"),
        ),
        F.col(order),
    )
    agg = indicators.groupBy(*key).agg(*basic_stat_aggregates(), latest.alias("Technical_indicators"))
    return agg.select(
        *key,
        F.struct(
            F.col("avg_close").cast("double").alias("Average_close_price"),
            F.col("highest_price").cast("double").alias("Highest_price"),
            F.col("lowest_price").cast("double").alias("Lowest_price"),
            F.col("avg_volume").cast("double").alias("Average_trade_volume"),
            F.col("total_volume").cast("double").alias("Total_trade_volume"),
        ).alias("Basic_stats"),
        "Technical_indicators",
    )
