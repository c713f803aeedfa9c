"""Physical plans: windows partition by ticker, day reads prune partitions, Python only where needed."""

import datetime as dt
import re
from candela.plans import daily_history
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_windows_are_partitioned_by_ticker(spark):
    text = plan(daily_history.indicator_table(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in text
    assert "hashpartitioning(ticker" in text


def test_a_hot_ticker_is_spread_over_its_days(spark):
    # Made-up minute bars: one ticker holds most rows, spread over many days.
    import random

    from pyspark.sql import functions as F

    from candela.operators import indicators as ind

    rng = random.Random(5)
    rows = [("HOT", dt.date(2024, 1, 1) + dt.timedelta(days=d), f"09:{m:02d}", 10 + rng.random())
            for d in range(40) for m in range(30)]
    rows += [("COLD", dt.date(2024, 1, 1), f"09:{m:02d}", 5.0) for m in range(30)]
    df = spark.createDataFrame(rows, "ticker string, date date, time string, close double")
    out = ind.add_indicators_chunked(df, F.col("date"), ["ticker"], ["date", "time"])
    text = plan(out)
    # The indicator windows shuffle on (ticker, day), not on ticker alone.
    assert re.search(r"hashpartitioning\(ticker#\d+, _target#\d+", text)
    assert out.count() == len(rows)
