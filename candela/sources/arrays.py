"""Daily-history JSON array files: one file per ticker holding one JSON array.

A multi-line JSON array cannot be split, so files are read whole (one row per
file) and parallelism comes from the number of files. The same decoder serves
a table of landed file bodies and files on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.columns import json_array_elements, nan_to_null, parse_json_object, strict_iso_date, volume_to_long
from candela.schemas import DAILY_ARRAY_SCHEMA


def read_array_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Whole files as rows ``(file_path, body)``; ``paths`` may hold globs."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.text(paths, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))
    )


def decode_array_bodies(files: DataFrame) -> DataFrame:
    """Every element of every body that parses as one JSON array, with its position.

    Returns ``file_path, pos, ticker, date, open, high, low, close, volume,
    dividends, stock_splits``. Bodies that are not one JSON array give no rows,
    nor do elements that are not objects;
    missing or NaN fields are NULL; ``Volume`` becomes a long; a ``Date`` that
    is not exactly ``yyyy-MM-dd`` and a real day is NULL.
    """
    elements = files.select("file_path", F.posexplode(json_array_elements("body")).alias("pos", "element"))
    parsed = elements.withColumn("e", parse_json_object("element", DAILY_ARRAY_SCHEMA.elementType))
    parsed = parsed.where(F.col("e").isNotNull())
    e = F.col("e")
    return parsed.select(
        "file_path",
        "pos",
        e["Ticker"].alias("ticker"),
        strict_iso_date(e["Date"]).alias("date"),
        nan_to_null(e["Open"]).alias("open"),
        nan_to_null(e["High"]).alias("high"),
        nan_to_null(e["Low"]).alias("low"),
        nan_to_null(e["Close"]).alias("close"),
        volume_to_long(e["Volume"]).alias("volume"),
        nan_to_null(e["Dividends"]).alias("dividends"),
        nan_to_null(e["Stock Splits"]).alias("stock_splits"),
    )


BAR_FIELDS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def daily_bars_from_bodies(files: DataFrame) -> DataFrame:
    """One daily bar per (ticker, date) from array bodies.

    Elements without a ticker or a valid date are dropped. A repeated
    (ticker, date) keeps the element later in its file, then the one in the
    greater ``file_path``. Tickers compare exactly. The reduction is an
    aggregate with map-side combine, so repeats never pile up in one task.
    """
    e = decode_array_bodies(files).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    pick = F.max_by(F.struct(*BAR_FIELDS), F.struct("file_path", "pos")).alias("b")
    return e.groupBy("ticker", "date").agg(pick).select(
        "ticker", "date", *[F.col("b")[c].alias(c) for c in BAR_FIELDS]
    )


def read_bar_arrays(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Daily bars of many tickers from ``{ticker}_stock_data.json`` array files."""
    return daily_bars_from_bodies(read_array_files(spark, paths))
