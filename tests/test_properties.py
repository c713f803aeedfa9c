"""Property checks with generated series: chunked evaluation and input order never change results."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candela.operators import indicators as ind

closes = st.one_of(st.none(), st.floats(min_value=0.01, max_value=1000, allow_nan=False))
days = st.lists(st.lists(closes, min_size=1, max_size=25), min_size=1, max_size=12)
tickers = st.lists(days, min_size=1, max_size=3)


def to_rows(series):
    rows = []
    for t, per_day in enumerate(series):
        for d, bars in enumerate(per_day):
            for m, c in enumerate(bars):
                rows.append((f"T{t}", dt.date(2024, 1, 1) + dt.timedelta(days=d), f"10:{m:02d}", c))
    return rows


def same(a, b):
    if a is None or b is None or isinstance(a, str):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(tickers)
def test_chunked_equals_whole_and_order_is_irrelevant(spark, series):
    rows = to_rows(series)
    df = spark.createDataFrame(rows, "ticker string, date date, time string, close double")
    key = ["ticker"]
    order = ["date", "time"]
    whole = {(r.ticker, r.date, r.time): r for r in ind.add_indicators(df, key, order).collect()}
    shuffled = df.orderBy(F.rand(1))
    parts = ind.add_indicators_chunked(shuffled, F.col("date"), key, order).collect()
    assert len(parts) == len(rows)
    for r in parts:
        ref = whole[(r.ticker, r.date, r.time)]
        for c in ind.INDICATOR_COLUMNS:
            assert same(r[c], ref[c]), (c, r, ref)
        assert r.RSI is None or 0 <= r.RSI <= 100
