"""Shaping vendor history into bars and bar messages.

Daily history is landed per fetch (a ticker may be fetched several times over
overlapping ranges, later fetches restating prices); minute history is landed
per poll (each poll returns the whole day so far).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import nan_to_null
from candela.operators.decode import encode_bar_message

EXPORT_FIELDS = [
    ("ticker", "Ticker"),
    ("date", "Date"),
    ("open", "Open"),
    ("high", "High"),
    ("low", "Low"),
    ("close", "Close"),
    ("volume", "Volume"),
    ("dividends", "Dividends"),
    ("stock_splits", "Stock Splits"),
]


def normalize_daily_bars(vendor_daily: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily bars for ``start <= bar_ts < end``, one per (ticker, Date text).

    Keeps the row of the latest fetch; remaining ties keep the greatest close,
    then the greatest volume (so exact repeats are one bar), then the greatest
    open, high, low, dividends and splits, a value beating NULL, so that the
    choice never depends on input order. NaN becomes NULL.
    """
    start_ts = F.to_timestamp_ntz(F.lit(str(start)))
    end_ts = F.to_timestamp_ntz(F.lit(str(end)))
    rows = vendor_daily.where((F.col("bar_ts") >= start_ts) & (F.col("bar_ts") < end_ts)).select(
        "ticker",
        F.date_format("bar_ts", "yyyy-MM-dd").alias("date"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        "volume",
        *[nan_to_null(c).alias(c) for c in ["dividends", "stock_splits"]],
        "fetched_at",
    )
    fields = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
    order = F.struct("fetched_at", "close", "volume", "open", "high", "low", "dividends", "stock_splits")
    pick = F.max_by(F.struct(*fields), order).alias("_b")
    return rows.groupBy("ticker", "date").agg(pick).select(
        "ticker", "date", *[F.col("_b")[c].alias(c) for c in fields]
    )


def fetch_reconciliation(vendor_daily: DataFrame) -> DataFrame:
    """Daily bars fetched more than once, and how the vendor restated them.

    Per (ticker, Date): ``fetches`` (distinct fetch times), ``first_fetched_at``
    and ``last_fetched_at``, ``first_close`` and ``last_close`` (the close the
    earliest and the latest fetch gave; within one fetch a close beats NULL and
    the greatest close wins), ``close_change`` (last minus first) and
    ``restated`` (the two closes differ, NULL equal only to NULL). One
    aggregate with a map-side step, however often a bar was fetched.
    """
    rows = vendor_daily.select(
        "ticker",
        F.to_date("bar_ts").alias("date"),
        nan_to_null("close").alias("close"),
        "fetched_at",
    )
    first_order = F.struct("fetched_at", F.col("close").isNull(), -F.col("close"))
    last_order = F.struct("fetched_at", "close")
    agg = rows.groupBy("ticker", "date").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by(F.struct("close"), first_order)["close"].alias("first_close"),
        F.max_by(F.struct("close"), last_order)["close"].alias("last_close"),
    )
    return (
        agg.where(F.col("fetches") >= 2)
        .withColumn("close_change", F.col("last_close") - F.col("first_close"))
        .withColumn("restated", ~F.col("first_close").eqNullSafe(F.col("last_close")))
    )


def bar_arrays(daily_bars: DataFrame) -> DataFrame:
    """One row per ticker: ``bars``, its daily bars ordered by Date with vendor field names.

    A ticker's array holds one element per trading day of the fetch range, so
    its size is bounded by the range, not by the data volume.
    """
    element = F.struct(*[F.col(c).alias(name) for c, name in EXPORT_FIELDS])
    return daily_bars.groupBy("ticker").agg(F.sort_array(F.collect_list(element)).alias("bars"))


def normalize_minute_bars(vendor_minute: DataFrame) -> DataFrame:
    """Minute bars with ``date`` (yyyy-MM-dd) and ``time`` (HH:mm) text from exchange-local ``bar_ts``."""
    return vendor_minute.select(
        "ticker",
        F.date_format("bar_ts", "yyyy-MM-dd").alias("date"),
        F.date_format("bar_ts", "HH:mm").alias("time"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        "volume",
        "bar_ts",
        "fetched_at",
    )


def current_price(minute_bars: DataFrame, poll: list[str] | None = None) -> DataFrame:
    """Stamps each minute bar with the close of its poll's latest minute (``current_price``).

    A poll is the rows sharing ``poll`` columns (default ticker and fetch
    time); its latest minute is the greatest ``bar_ts``. A poll holds one
    trading day at most, so the window never grows with a ticker's history.
    """
    w = Window.partitionBy(*(poll or ["ticker", "fetched_at"]))
    latest_close = F.max_by(F.struct(F.col("close").alias("c")), F.col("bar_ts")).over(w)["c"]
    return minute_bars.withColumn("current_price", latest_close)


def poll_lag(vendor_minute: DataFrame) -> DataFrame:
    """Per poll: how far its latest minute lags the poll time, and whether that minute changed later.

    A poll is the rows sharing (ticker, fetched_at). ``minutes`` counts its
    distinct minutes, ``last_minute`` is its greatest ``bar_ts`` and
    ``lag_seconds`` the poll time minus that minute's start. A poll's last
    minute is still forming: ``revised_later`` says whether the next poll that
    returned the same minute gave it another close (NULL when none did). A
    minute repeated within one poll counts with its greatest close. Windows
    run per polled minute, small whatever the ticker.
    """
    per_poll = vendor_minute.groupBy("ticker", "bar_ts", "fetched_at").agg(
        F.max(nan_to_null("close")).alias("close")
    )
    same_minute = Window.partitionBy("ticker", "bar_ts").orderBy("fetched_at")
    later = per_poll.withColumn("_next_fetch", F.lead("fetched_at").over(same_minute)).withColumn(
        "_next_close", F.lead("close").over(same_minute)
    )
    last = F.max_by(F.struct("bar_ts", "close", "_next_fetch", "_next_close"), F.col("bar_ts"))
    polls = later.groupBy("ticker", "fetched_at").agg(
        F.count(F.lit(1)).alias("minutes"), last.alias("_last")
    )
    revised = F.when(
        F.col("_last._next_fetch").isNotNull(),
        ~F.col("_last.close").eqNullSafe(F.col("_last._next_close")),
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("_last.bar_ts"), F.col("fetched_at")).cast("double") / F.lit(1e6)
    return polls.select(
        "ticker",
        "fetched_at",
        "minutes",
        F.col("_last.bar_ts").alias("last_minute"),
        lag.alias("lag_seconds"),
        revised.alias("revised_later"),
    )


def poll_minute_messages(vendor_minute: DataFrame) -> DataFrame:
    """One bar message per polled minute row, stamped with its poll's current price.

    A poll is the rows sharing (ticker, fetched_at); its current price is the
    close of its latest minute. The message key is the ticker.
    """
    bars = current_price(normalize_minute_bars(vendor_minute))
    value = encode_bar_message(
        *[F.col(c) for c in ["ticker", "time", "date", "open", "high", "low", "close", "volume", "current_price"]]
    )
    return bars.select(
        F.col("ticker").alias("msg_key"),
        "ticker",
        "date",
        "time",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "current_price",
        "fetched_at",
        value.alias("value"),
    )
