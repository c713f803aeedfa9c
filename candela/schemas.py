"""Declared schemas: the wire formats of bars and commands, and canonical columns.

Bars travel as JSON objects whose field names are those of the price vendor
(``Ticker``, ``Date``, ``Stock Splits`` ...). Inside the engine columns are
snake_case. Every schema is declared: JSON and partitioned reads never infer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A bar message as sent. Volume is read as text so that both ``123`` and
# ``123.0`` become the long 123 (see functions.columns.volume_to_long).
BAR_WIRE_SCHEMA = T.StructType(
    [
        T.StructField("Ticker", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.StringType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock Splits", T.DoubleType()),
        T.StructField("Current Price", T.DoubleType()),
    ]
)

# One element of a daily-history JSON array file.
DAILY_ARRAY_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("Ticker", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.StringType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock Splits", T.DoubleType()),
    ]
)
DAILY_ARRAY_SCHEMA = T.ArrayType(DAILY_ARRAY_ELEMENT_SCHEMA)

COMMAND_WIRE_SCHEMA = T.StructType(
    [T.StructField("command", T.StringType()), T.StructField("date", T.StringType())]
)

# The raw zone: one row per received bar message, partitioned by day strings.
RAW_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

# Messages that could not become a bar, as they arrived, with the reason.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampNTZType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The compacted zone: one row per (ticker, date, time), latest arrival kept.
COMPACTED_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
COMPACTED_COLUMNS = [f.name for f in COMPACTED_SCHEMA.fields]
DAY_PARTITION_COLUMNS = ["year", "month", "day"]

# A serving-index document, keyed by ticker_date.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("ticker_date", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("BB_middle", T.DoubleType()),
        T.StructField("BB_std", T.DoubleType()),
        T.StructField("BB_upper", T.DoubleType()),
        T.StructField("BB_lower", T.DoubleType()),
        T.StructField("RSI", T.DoubleType()),
        T.StructField("SMA_5", T.DoubleType()),
        T.StructField("SMA_20", T.DoubleType()),
        T.StructField("Trend", T.StringType()),
        T.StructField("Momentum", T.DoubleType()),
    ]
)
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]

# A running daily bar rolled up from minute bars.
DAILY_ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("minutes", T.LongType()),
        T.StructField("last_time", T.StringType()),
    ]
)

# A live price that left its ticker's Bollinger bands.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("side", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("band", T.DoubleType()),
        T.StructField("band_date", T.StringType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("msg_ts", T.TimestampNTZType()),
    ]
)

# The per-ticker summary record.
BASIC_STATS_TYPE = T.StructType(
    [
        T.StructField("Average_close_price", T.DoubleType()),
        T.StructField("Highest_price", T.DoubleType()),
        T.StructField("Lowest_price", T.DoubleType()),
        T.StructField("Average_trade_volume", T.DoubleType()),
        T.StructField("Total_trade_volume", T.DoubleType()),
    ]
)
TECHNICAL_INDICATORS_TYPE = T.StructType(
    [
        T.StructField("RSI", T.DoubleType()),
        T.StructField("Bollinger_Middle", T.DoubleType()),
        T.StructField("Bollinger_Upper", T.DoubleType()),
        T.StructField("Bollinger_Lower", T.DoubleType()),
        T.StructField("Trend", T.StringType()),
        T.StructField("Momentum", T.DoubleType()),
    ]
)

# Trend labels.
UPTREND = "Uptrend"
DOWNTREND = "Downtrend"
SIDEWAYS = "Sideways"
