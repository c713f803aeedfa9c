"""Alerts for live prices that leave the Bollinger bands of the serving index.

A ticker's bands on a day are those of its latest document from an earlier day.
Of all messages that break out on one side of them, the first to arrive makes
the alert. Batches are reduced to one candidate per ticker, day and side, and the
table keeps the earliest candidate, so neither resent messages nor a restart nor
the order of arrival adds, loses or changes an alert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.functions.columns import nan_to_null
from candela.schemas import ALERT_SCHEMA
from candela.streaming.latest import minute_prices, start_newest_table

ALERT_KEY = ["ticker", "date", "side"]
ALERT_FIELDS = [c for c in ALERT_SCHEMA.names if c not in ALERT_KEY]


def latest_bands(days: DataFrame, documents: DataFrame) -> DataFrame:
    """For each ``(ticker, date)`` of ``days``, the bands of the ticker's latest document before that date.

    An as-of join by aggregation: a day meets only its own ticker's documents
    and keeps one of them. A day without an earlier document gives no row.
    """
    docs = documents.select(
        F.col("ticker").alias("_ticker"),
        F.col("date").alias("band_date"),
        "ticker_date",
        nan_to_null("BB_upper").alias("upper"),
        nan_to_null("BB_lower").alias("lower"),
    )
    earlier = (F.col("ticker") == F.col("_ticker")) & (F.col("band_date") < F.date_format("date", "yyyy-MM-dd"))
    last = F.max_by(F.struct("band_date", "upper", "lower"), F.struct("band_date", "ticker_date")).alias("doc")
    return days.distinct().join(docs, earlier).groupBy("ticker", "date").agg(last).select("ticker", "date", "doc.*")


def breakouts(prices: DataFrame, documents: DataFrame) -> DataFrame:
    """The first message of each ticker and day whose close lies above, and below, the bands known before that day."""
    # A price that was sent again is the same price; only its first arrival can make an alert.
    first = F.min(F.struct("msg_ts", "msg_id")).alias("first")
    prices = prices.groupBy("ticker", "date", "time", F.col("current_price").alias("close")).agg(first)
    prices = prices.select("ticker", "date", "time", "close", "first.*")
    banded = prices.join(latest_bands(prices.select("ticker", "date"), documents), ["ticker", "date"])
    above = F.when(F.col("close") > F.col("upper"), F.struct(F.lit("above").alias("side"), F.col("upper").alias("band")))
    below = F.when(F.col("close") < F.col("lower"), F.struct(F.lit("below").alias("side"), F.col("lower").alias("band")))
    # Crossed bands may lie the wrong way round, so a price can leave both.
    crossed = banded.select("*", F.explode(F.array_compact(F.array(above, below))).alias("crossed"))
    return first_alerts(crossed.select("*", "crossed.*").select(*ALERT_KEY, *ALERT_FIELDS))


def first_alerts(alerts: DataFrame) -> DataFrame:
    """Of the alerts of a ticker, day and side, the one whose message arrived first."""
    pick = F.min_by(F.struct(*ALERT_FIELDS), F.struct("msg_ts", "msg_id")).alias("a")
    return alerts.groupBy(*ALERT_KEY).agg(pick).select(*ALERT_KEY, "a.*")


def start_band_alerts(
    messages: DataFrame,
    documents: Callable[[], DataFrame],
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the alerts of a bar message stream in a keyed table partitioned by date.

    ``documents`` returns the serving index as it is now; it is called for
    every micro-batch, so prices are held against the latest bands.
    """
    return start_newest_table(
        minute_prices(messages),
        first_alerts,
        ALERT_KEY,
        table_root,
        checkpoint,
        trigger,
        ["date"],
        prepare=lambda prices: breakouts(prices, documents()),
    )
