"""Indicator formulas on small hand-built series, including edge cases and odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators.market import trend_backtest

D0 = dt.date(2024, 1, 1)


def series(spark, closes, ticker="AAA", start=0):
    rows = [(ticker, D0 + dt.timedelta(days=start + i), None if c is None else float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def run(spark, closes):
    out = ind.add_indicators(series(spark, closes)).orderBy("date").collect()
    return [r.asDict() for r in out]


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_seven_bar_golden_series(spark):
    rows = run(spark, [10, 11, 13, 12, 12, 15, 9])
    expected = [
        # daily_return, SMA_5, SMA_20, BB_std, BB_upper, avg_gain, RSI, Momentum, Trend
        (None, 10, 10, None, None, 0, None, None, "Sideways"),
        (10, 10.5, 10.5, 0.707107, 11.914214, 0.5, None, None, "Sideways"),
        (18.181818, 11.333333, 11.333333, 1.527525, 14.388384, 1, None, None, "Sideways"),
        (-7.692308, 11.5, 11.5, 1.290994, 14.081989, 0.75, 75, None, "Sideways"),
        (0, 11.6, 11.6, 1.140175, 13.880351, 0.6, 75, None, "Sideways"),
        (25, 12.6, 12.166667, 1.722401, 15.61147, 1, 85.714286, 5, "Uptrend"),
        (-40, 12.2, 11.714286, 1.976047, 15.66638, 0.857143, 46.153846, -2, "Uptrend"),
    ]
    for r, (ret, s5, s20, sd, up, ag, rsi, mom, trend) in zip(rows, expected):
        assert approx(r["daily_return"], ret)
        assert approx(r["SMA_5"], s5) and approx(r["SMA_20"], s20)
        assert approx(r["BB_middle"], s20)
        assert approx(r["BB_std"], sd) and approx(r["BB_upper"], up)
        assert approx(r["avg_gain"], ag) and approx(r["RSI"], rsi)
        assert approx(r["Momentum"], mom)
        assert r["Trend"] == trend


@pytest.mark.parametrize(
    "closes,ret,s5,s20,sd,rsi,mom,trend",
    [
        (list(range(1, 26)), 4.166667, 23, 15.5, 5.91608, None, 5, "Uptrend"),
        (list(range(25, 0, -1)), -50, 3, 10.5, 5.91608, 0, -5, "Downtrend"),
        ([0.1] * 30, 0, 0.1, 0.1, 0, None, 0, "Sideways"),
        ([0, 5], None, 2.5, 2.5, 3.535534, None, None, "Sideways"),
        ([10, None, 12], None, 11, 11, 1.414214, None, None, "Sideways"),
    ],
)
def test_last_row_of_edge_series(spark, closes, ret, s5, s20, sd, rsi, mom, trend):
    last = run(spark, closes)[-1]
    assert approx(last["daily_return"], ret)
    assert approx(last["SMA_5"], s5) and approx(last["SMA_20"], s20)
    assert approx(last["BB_std"], sd)
    assert approx(last["RSI"], rsi)
    assert approx(last["Momentum"], mom)
    assert last["Trend"] == trend


def test_exact_trend_comparison_is_available(spark):
    # With tolerance 0 the rounding noise of a constant series shows up as a trend.
    params = ind.IndicatorParams(trend_tolerance=0.0)
    rows = ind.add_indicators(series(spark, [0.1] * 30), params=params).collect()
    assert any(r["Trend"] != "Sideways" for r in rows)


def test_tickers_do_not_interact_and_input_order_is_irrelevant(spark):
    a = [10.0 + (i % 7) - (i % 3) for i in range(40)]
    b = [50.0 - (i % 5) * 1.5 for i in range(40)]
    alone = {r["date"]: r for r in (x.asDict() for x in ind.add_indicators(series(spark, a)).collect())}
    rows = series(spark, a).unionByName(series(spark, b, ticker="BBB"))
    shuffled = rows.orderBy(F.rand(7))
    together = ind.add_indicators(shuffled).where("ticker = 'AAA'").collect()
    assert len(together) == len(alone)
    for r in together:
        for c in ind.INDICATOR_COLUMNS:
            x, y = r[c], alone[r["date"]][c]
            assert (x == y) if isinstance(x, str) or x is None else approx(x, y)


def test_later_bars_never_change_earlier_rows(spark):
    closes = [float(10 + (i * 7) % 11) for i in range(30)]
    short = {r["date"]: r for r in run(spark, closes[:20])}
    for r in run(spark, closes):
        if r["date"] in short:
            for c in ind.INDICATOR_COLUMNS:
                x, y = r[c], short[r["date"]][c]
                assert (x == y) if isinstance(x, str) or x is None else approx(x, y)


def test_rsi_is_null_or_within_bounds(spark):
    rng = random.Random(3)
    closes = [max(0.5, 20 + rng.gauss(0, 3)) for _ in range(200)]
    for r in run(spark, closes):
        assert r["RSI"] is None or 0 <= r["RSI"] <= 100
        assert r["gain"] >= 0 and r["loss"] >= 0 and min(r["gain"], r["loss"]) == 0


@pytest.mark.parametrize("chunk", ["day", "month"])
def test_chunked_evaluation_equals_whole_series(spark, chunk):
    # Made-up minute series with uneven days (some shorter than the look-back).
    rng = random.Random(11)
    rows = []
    for t in ["AAA", "BBB", "CCC"]:
        day = dt.date(2024, 1, 1)
        for d in range(25):
            n = rng.choice([1, 3, 7, 19, 20, 30])
            for m in range(n):
                close = None if rng.random() < 0.05 else 10 + rng.random()
                rows.append((t, day + dt.timedelta(days=d), f"{9 + m // 60:02d}:{m % 60:02d}", close))
    df = spark.createDataFrame(rows, "ticker string, date date, time string, close double")
    key = F.col("date") if chunk == "day" else F.trunc("date", "month")
    whole = ind.add_indicators(df, ["ticker"], ["date", "time"])
    parts = ind.add_indicators_chunked(df, key, ["ticker"], ["date", "time"])
    w = {(r["ticker"], r["date"], r["time"]): r for r in whole.collect()}
    p = parts.collect()
    assert len(p) == len(w) == len(rows)
    for r in p:
        ref = w[(r["ticker"], r["date"], r["time"])]
        for c in ind.INDICATOR_COLUMNS:
            x, y = r[c], ref[c]
            assert (x == y) if isinstance(x, str) or x is None else approx(x, y), (c, r, ref)


def test_daily_rows_by_year_chunks_equal_whole_series(spark):
    from candela.plans.daily_history import indicator_rows

    closes = [float(20 + (i * 13) % 9) for i in range(500)]
    df = series(spark, closes).withColumn("high", F.col("close")).withColumn("low", F.col("close"))
    whole = {r["date"]: r for r in indicator_rows(df).collect()}
    chunked = indicator_rows(df, chunk=F.year("date")).collect()
    assert len(chunked) == len(whole) == 500
    for r in chunked:
        for c in ind.INDICATOR_COLUMNS:
            x, y = r[c], whole[r["date"]][c]
            assert (x == y) if isinstance(x, str) or x is None else approx(x, y)


def test_window_lengths_are_parameters(spark):
    p = ind.IndicatorParams(bb_window=3, bb_width=1.0, rsi_periods=2, sma_short=2, sma_long=3, momentum_lag=1)
    assert p.lookback == 2
    rows = ind.add_indicators(series(spark, [1, 2, 4, 8]), params=p).orderBy("date").collect()
    last = rows[-1]
    assert approx(last["BB_middle"], (2 + 4 + 8) / 3) and approx(last["SMA_5"], 6) and approx(last["SMA_20"], 14 / 3)
    assert approx(last["BB_upper"], 14 / 3 + 3.0550504633)
    assert approx(last["avg_gain"], 3) and last["RSI"] is None
    assert approx(last["Momentum"], 4)
    chunked = ind.add_indicators_chunked(series(spark, [1, 2, 4, 8]), F.col("date"), params=p).orderBy("date").collect()
    assert [r["BB_middle"] for r in chunked] == [r["BB_middle"] for r in rows]


def test_backtest_holds_only_from_uptrend_bars(spark):
    bars = [("A", "2024-01-01", 10.0, "Uptrend"), ("A", "2024-01-02", 20.0, "Sideways"),
            ("A", "2024-01-03", 5.0, "Uptrend"), ("A", "2024-01-04", 4.0, "Uptrend"), ("B", "2024-01-01", 1.0, "Uptrend")]
    (row,) = trend_backtest(spark.createDataFrame(bars, "ticker string, date string, close double, Trend string")).collect()
    assert (row.ticker, row.bars, row.held_steps, row.trades) == ("A", 4, 2, 2)
    assert (row.strategy_return, row.hold_return, row.max_drawdown) == pytest.approx((60.0, -60.0, 20.0))
