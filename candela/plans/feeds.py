"""Vendor feeds and pages: history export, minute-bar publishing and page scraping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candela.config import materialize, new_work_dir
from candela.operators import board, pages, vendor
from candela.operators.decode import encode_messages
from candela.plans.daily_history import daily_bars
from candela.sinks.arrays import export_bar_arrays
from candela.sinks.topics import publish_log
from candela.sources.tables import read_table

FETCH_START = dt.date(2023, 12, 20)
FETCH_END = dt.date(2024, 12, 25)


def history_arrays(vendor_daily: DataFrame, start: dt.date = FETCH_START, end: dt.date = FETCH_END) -> DataFrame:
    """Per ticker, its daily bars of the fetch range as one ordered array."""
    return vendor.bar_arrays(vendor.normalize_daily_bars(vendor_daily, start, end))


def history_download_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape landed vendor history into bar arrays and export one array file per ticker."""
    arrays = materialize(history_arrays(read_table(spark, tables_dir, "vendor_daily")))
    export_bar_arrays(arrays, new_work_dir(spark, "daily-history")).count()
    return arrays


def vendor_fetch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars the vendor returned in several fetches, and how their close was restated."""
    return vendor.fetch_reconciliation(read_table(spark, tables_dir, "vendor_daily"))


def poll_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll of the minute feed: lag of its latest minute and whether that minute was revised later."""
    return vendor.poll_lag(read_table(spark, tables_dir, "vendor_minute"))


def live_minute_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn polled minute history into bar messages and publish them to a bar log."""
    msgs = materialize(vendor.poll_minute_messages(read_table(spark, tables_dir, "vendor_minute")))
    publish_log(msgs.selectExpr("msg_key AS key", "value"), new_work_dir(spark, "bar-topic"))
    return msgs


def page_block_scrape(spark: SparkSession, tables_dir: str, class_name: str = pages.DEFAULT_CLASS) -> DataFrame:
    """Text of every div with the given class on the fetched quote-board pages."""
    return pages.extract_html_blocks(read_table(spark, tables_dir, "web_pages"), class_name)


def board_pages_to_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars from the quotes on fetched quote-board pages, published to a bar log."""
    blocks = pages.extract_html_blocks(read_table(spark, tables_dir, "web_pages"), keep=["fetched_at"])
    bars = materialize(board.board_bars(board.quotes(blocks)))
    publish_log(encode_messages(bars), new_work_dir(spark, "board-bars"))
    return bars


# Reference SQL (DuckDB dialect) over the landed tables, stating what the jobs
# above return. Tests compare the jobs with it.

HISTORY_ARRAYS_SQL = """
WITH shaped AS (
    SELECT ticker, strftime(bar_ts, '%Y-%m-%d') AS date,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low,
           CASE WHEN NOT isnan(close) THEN close END AS close,
           volume,
           CASE WHEN NOT isnan(dividends) THEN dividends END AS dividends,
           CASE WHEN NOT isnan(stock_splits) THEN stock_splits END AS stock_splits,
           fetched_at
    FROM vendor_daily
    WHERE bar_ts >= TIMESTAMP '2023-12-20' AND bar_ts < TIMESTAMP '2024-12-25'
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date
                                     ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                              open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                              dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
        FROM shaped)
    WHERE rn = 1
)
SELECT ticker,
       list({'Ticker': ticker, 'Date': date, 'Open': open, 'High': high, 'Low': low, 'Close': close,
             'Volume': volume, 'Dividends': dividends, 'Stock Splits': stock_splits} ORDER BY date) AS bars
FROM kept GROUP BY ticker"""


def daily_file_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every landed daily-history file as bar messages keyed by ticker, and publish them.

    The bars are those the batch analysis reads from the same files (one per
    ticker and date), so replaying them into the bar topic lands the same
    history in the raw zone.
    """
    msgs = materialize(encode_messages(daily_bars(spark, tables_dir)))
    publish_log(msgs, new_work_dir(spark, "bar-replay"))
    return msgs

FETCH_RECONCILIATION_SQL = """
WITH shaped AS (
    SELECT ticker, CAST(bar_ts AS DATE) AS date, CASE WHEN NOT isnan(close) THEN close END AS close, fetched_at
    FROM vendor_daily
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, close DESC NULLS LAST) AS first_rn,
           row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, close DESC NULLS LAST) AS last_rn
    FROM shaped
),
agg AS (
    SELECT ticker, date, CAST(count(DISTINCT fetched_at) AS BIGINT) AS fetches,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
           max(CASE WHEN first_rn = 1 THEN close END) AS first_close,
           max(CASE WHEN last_rn = 1 THEN close END) AS last_close
    FROM ranked GROUP BY ticker, date
)
SELECT *, last_close - first_close AS close_change, first_close IS DISTINCT FROM last_close AS restated
FROM agg WHERE fetches >= 2"""

POLL_LAG_SQL = """
WITH per_poll AS (
    SELECT ticker, bar_ts, fetched_at, max(CASE WHEN NOT isnan(close) THEN close END) AS close
    FROM vendor_minute GROUP BY ticker, bar_ts, fetched_at
),
later AS (
    SELECT *, lead(fetched_at) OVER (PARTITION BY ticker, bar_ts ORDER BY fetched_at) AS next_fetch,
              lead(close) OVER (PARTITION BY ticker, bar_ts ORDER BY fetched_at) AS next_close,
              row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY bar_ts DESC) AS rn,
              count(*) OVER (PARTITION BY ticker, fetched_at) AS minutes
    FROM per_poll
)
SELECT ticker, fetched_at, CAST(minutes AS BIGINT) AS minutes, bar_ts AS last_minute,
       CAST(epoch_us(fetched_at) - epoch_us(bar_ts) AS DOUBLE) / 1e6 AS lag_seconds,
       CASE WHEN next_fetch IS NOT NULL THEN close IS DISTINCT FROM next_close END AS revised_later
FROM later WHERE rn = 1"""
