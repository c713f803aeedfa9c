"""Daily-history jobs against their reference SQL on the landed tables (normal and odd rows)."""

import pytest

from candela.plans import daily_history as d
from tests.compare import assert_matches, data_dir

CASES = [
    (d.indicator_table, d.INDICATOR_TABLE_SQL, ["ticker", "date"]),
    (d.daily_returns, d.DAILY_RETURNS_SQL, ["ticker", "date"]),
    (d.bollinger_bands, d.BOLLINGER_BANDS_SQL, ["ticker", "date"]),
    (d.gain_loss, d.GAIN_LOSS_SQL, ["ticker", "date"]),
    (d.rsi, d.RSI_SQL, ["ticker", "date"]),
    (d.moving_averages, d.MOVING_AVERAGES_SQL, ["ticker", "date"]),
    (d.trend, d.TREND_SQL, ["ticker", "date"]),
    (d.momentum, d.MOMENTUM_SQL, ["ticker", "date"]),
    (d.basic_stats, d.BASIC_STATS_SQL, ["ticker"]),
    (d.latest_bar, d.LATEST_BAR_SQL, ["ticker"]),
    (d.ticker_summaries, d.TICKER_SUMMARY_SQL, ["ticker"]),
    (d.batch_ticker_analysis, d.TICKER_SUMMARY_SQL, ["ticker"]),
    (d.trend_breadth_by_date, d.TREND_BREADTH_SQL, ["date"]),
    (d.top_daily_movers, d.TOP_DAILY_MOVERS_SQL, ["date", "rank"]),
    (d.band_breakouts, d.BAND_BREAKOUTS_SQL, ["ticker", "date"]),
    (d.trend_changes, d.TREND_CHANGES_SQL, ["ticker", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql, key):
    folder = data_dir(scale)
    n = assert_matches(job(spark, folder), sql, folder, key)
    assert n > 0
