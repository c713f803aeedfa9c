"""Decoding, validation, compaction and command handling on small hand-built messages."""

import datetime as dt
import json


from candela.operators import compaction

T0 = dt.datetime(2024, 8, 19, 10, 0, 0)


def bar(ticker="AAA", date="2024-08-19", time="09:30", close=10.0, **extra):
    d = {"Ticker": ticker, "Date": date, "Time": time, "Open": 9.5, "High": 11.0, "Low": 9.0, "Close": close,
         "Volume": 100, "Current Price": 10.0}
    d.update(extra)
    return json.dumps(d, allow_nan=True)


def raw_rows(spark, rows):
    schema = ("msg_id bigint, msg_ts timestamp_ntz, ticker string, date string, time string, open double, "
              "high double, low double, close double, volume double, dividends double, stock_splits double, "
              "current_price double, year string, month string, day string")
    return spark.createDataFrame(rows, schema)


def r(msg_id, ts_min, ticker, date, time, close):
    y, m, d = (date[:4], date[5:7], date[8:10]) if date and len(date) == 10 and date[4] == "-" else (None,) * 3
    return (msg_id, T0 + dt.timedelta(minutes=ts_min), ticker, date, time, 1.0, 2.0, 0.5, close, 10.0,
            None, None, None, y, m, d)


def test_compaction_keeps_latest_arrival_per_bar(spark):
    raw = raw_rows(spark, [
        r(1, 0, "AAA", "2024-08-19", "09:30", 10.0),
        r(2, 5, "AAA", "2024-08-19", "09:30", 11.0),   # resent, revised close
        r(3, 5, "AAA", "2024-08-19", "09:31", 12.0),
        r(4, 5, "AAA", "2024-08-19", "09:31", 13.0),   # same arrival time: greater msg_id wins
        r(5, 1, "AAA", "2024-08-19", None, float("nan")),
        r(6, 1, "aaa", "2024-08-19", None, 9.0),       # another ticker: case is kept
        r(7, 1, None, "2024-08-19", None, 9.0),        # no ticker
        r(8, 1, "AAA", "2024/08/19", None, 9.0),       # not yyyy-MM-dd
        r(9, 1, "AAA", "2024-02-30", None, 9.0),       # not a real day
    ])
    out = {(x.ticker, x.time): x for x in compaction.compacted_rows(raw).collect()}
    assert set(out) == {("AAA", "09:30"), ("AAA", "09:31"), ("AAA", None), ("aaa", None)}
    assert out[("AAA", "09:30")].close == 11.0 and out[("AAA", "09:30")].msg_id == 2
    assert out[("AAA", "09:31")].msg_id == 4
    assert out[("AAA", None)].close is None
    assert out[("AAA", None)].year == "2024" and out[("AAA", None)].day == "19"


def test_dates_stay_strict_under_a_lenient_parser_policy(spark):
    from candela.functions.columns import command_day, strict_iso_date

    key = "spark.sql.legacy.timeParserPolicy"
    before = spark.conf.get(key)
    spark.conf.set(key, "LEGACY")
    try:
        df = spark.createDataFrame([("2024-02-30",), ("2024-02-29",), ("2023-02-29",), ("2024-2-9",), ("2024/13/01",)], "t string")
        got = [(r.iso, r.cmd) for r in df.select(strict_iso_date("t").alias("iso"), command_day("t").alias("cmd")).collect()]
    finally:
        spark.conf.set(key, before)
    assert got == [(None, None), (dt.date(2024, 2, 29), dt.date(2024, 2, 29)), (None, None),
                   (None, dt.date(2024, 2, 9)), (None, None)]
