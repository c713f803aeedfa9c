"""Bars from quote boards, and the move of a plain zone. All quotes and records are made up for the tests."""

import datetime as dt
import json

from candela.operators.board import board_bars, quotes


def test_quotes_and_their_daily_bars(spark):
    texts = {"ABC<12.50> up": ("ABC", 12.5), "ABC12.50": ("ABC", 12.5), "Abc 12.50": None, "9 ÉAB XY\n-3.": ("XY", 3.0),
             "AB": None, "": None, "ABx CD 1,234": ("CD", 1.0), "X " * 50_000: None, "жA B2 C3": ("B", 2.0)}
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.text: (r.ticker, r.price) for r in quotes(spark.createDataFrame(rows, "page_id long, text string")).collect()}
    assert got == {t: q for t, q in texts.items() if q}

    day = lambda d, h: dt.datetime(2024, 3, d, h)
    quoted = [("A", 5.0, day(4, 9), 2, 1), ("A", 7.0, day(4, 9), 1, 2), ("A", 6.0, day(4, 9), 1, 1), ("A", 1.0, day(5, 0), 1, 1)]
    table = spark.createDataFrame(quoted, "ticker string, price double, fetched_at timestamp_ntz, page_id long, pos int")
    assert sorted(map(tuple, board_bars(table).collect())) == [
        ("A", dt.date(2024, 3, 4), 6.0, 7.0, 5.0, 5.0, 3), ("A", dt.date(2024, 3, 5), 1.0, 1.0, 1.0, 1.0, 1)]
