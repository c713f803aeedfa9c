"""Compaction: one row per bar, keeping its latest arrival.

The raw zone keeps every received message, so a bar that the poller resent
(or revised) appears many times. Compaction keeps, per (ticker, date, time) --
NULL time being one value, the daily bar -- the row with the greatest
(msg_ts, msg_id). The reduction is an aggregate with a map-side partial step,
so a bar resent thousands of times costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.columns import date_parts, nan_to_null, strict_iso_date
from candela.schemas import COMPACTED_COLUMNS

BAR_KEY = ["ticker", "date", "time"]
_CARRIED = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "current_price", "msg_id"]


def typed_day(raw: DataFrame) -> DataFrame:
    """``date`` as a DateType: text must be exactly ``yyyy-MM-dd`` and a real day."""
    if isinstance(raw.schema["date"].dataType, T.StringType):
        return raw.withColumn("date", strict_iso_date("date"))
    return raw


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that can become a bar: non-NULL ticker and a valid date."""
    return typed_day(raw).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())


def latest_arrival(rows: DataFrame, key: list[str], carried: list[str]) -> DataFrame:
    """Per ``key``, the ``carried`` fields of the row with the greatest (msg_ts, msg_id)."""
    pick = F.max_by(F.struct(*carried), F.struct("msg_ts", "msg_id")).alias("_latest")
    return rows.groupBy(*key).agg(pick).select(*key, *[F.col("_latest")[c].alias(c) for c in carried])


def compacted_rows(raw: DataFrame) -> DataFrame:
    """The compacted form of raw-zone rows (columns of the compacted zone).

    NaN close becomes NULL; other values are copied; tickers compare exactly.
    """
    rows = keyed_rows(raw).withColumn("volume", F.col("volume").cast("double"))
    kept = latest_arrival(rows, BAR_KEY, _CARRIED)
    return kept.select(
        *BAR_KEY,
        "open",
        "high",
        "low",
        nan_to_null("close").alias("close"),
        "volume",
        "dividends",
        "stock_splits",
        "current_price",
        "msg_id",
        *date_parts("date"),
    ).select(*COMPACTED_COLUMNS)
