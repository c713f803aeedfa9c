"""Daily bars from the quotes shown on quote-board pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first run of capitals that no other letter touches, then everything after it.
TICKER_AND_REST = r"(?s)^.*?(?<!\p{L})([A-Z]+)(?!\p{L})(.*)$"
PRICE = r"[0-9]+(\.[0-9]+)?"


def quotes(blocks: DataFrame) -> DataFrame:
    """Adds ``ticker`` and ``price`` to text blocks; blocks without either are no quotes and go.

    The price is the first number after the ticker, without a sign or grouping.
    """
    price = F.regexp_extract(F.regexp_extract("text", TICKER_AND_REST, 2), PRICE, 0)
    found = blocks.select("*", F.regexp_extract("text", TICKER_AND_REST, 1).alias("ticker"), price.try_cast("double").alias("price"))
    return found.where("ticker <> '' and price is not null")


def board_bars(quoted: DataFrame) -> DataFrame:
    """One daily bar per ticker and day of ``fetched_at``, with the number of quotes that it rests on.

    Quotes follow each other by time, then page, then place on the page.
    """
    place = F.struct("fetched_at", "page_id", "pos")
    return quoted.groupBy("ticker", F.to_date("fetched_at").alias("date")).agg(
        F.min_by("price", place).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", place).alias("close"),
        F.count("*").alias("quotes"),
    )
