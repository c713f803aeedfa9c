"""Daily-history analysis: landed array files -> daily bars -> indicators and reports.

Daily bars come from the bodies of landed ``{ticker}_stock_data.json`` files
(table ``daily_files``), deduplicated per (ticker, date). Indicator windows
partition by ticker; a ticker's daily series has one row per trading day, so a
window task holds at most a few thousand rows however many raw rows there were.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from candela.config import new_work_dir
from candela.operators import indicators as ind
from candela.operators import market, summary
from candela.sinks import reports
from candela.sources.arrays import daily_bars_from_bodies
from candela.sources.tables import read_table

INDICATOR_TABLE_COLUMNS = ["ticker", "date", *ind.INDICATOR_COLUMNS]


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated daily bars of every ticker from the landed array files."""
    return daily_bars_from_bodies(read_table(spark, tables_dir, "daily_files").select("file_path", "body"))


def _daily_window():
    return ind.series_window(["ticker"], ["date"])


def indicator_rows(
    bars: DataFrame, params: ind.IndicatorParams = ind.DEFAULT_PARAMS, chunk: Column | None = None
) -> DataFrame:
    """Bars plus the full indicator set (one row per bar).

    A daily series has one row per trading day, so by default each ticker is
    one window partition. For decades of history, pass ``chunk`` (for example
    ``F.year("date")``) to evaluate chunks with look-back instead; the values
    are the same.
    """
    if chunk is None:
        return ind.add_indicators(bars, ["ticker"], ["date"], params)
    return ind.add_indicators_chunked(bars, chunk, ["ticker"], ["date"], params)


def indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bar indicators of every ticker's daily history."""
    return indicator_rows(daily_bars(spark, tables_dir)).select(*INDICATOR_TABLE_COLUMNS)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous close and percentage return of every daily bar."""
    df = ind.daily_returns(daily_bars(spark, tables_dir), _daily_window())
    return df.select("ticker", "date", "close", "prev_close", "daily_return")


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 20-bar Bollinger bands of every daily bar."""
    df = ind.bollinger_bands(daily_bars(spark, tables_dir), _daily_window())
    return df.select("ticker", "date", "close", "BB_middle", "BB_std", "BB_upper", "BB_lower")


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close change split into gain and loss for every daily bar."""
    df = ind.gain_loss(daily_bars(spark, tables_dir), _daily_window())
    return df.select("ticker", "date", "price_change", "gain", "loss")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-bar RSI from simple means of gains and losses for every daily bar."""
    w = _daily_window()
    df = ind.rsi(ind.gain_loss(daily_bars(spark, tables_dir), w), w)
    return df.select("ticker", "date", "avg_gain", "avg_loss", "RSI")


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5- and 20-bar simple moving averages for every daily bar."""
    df = ind.moving_averages(daily_bars(spark, tables_dir), _daily_window())
    return df.select("ticker", "date", "SMA_5", "SMA_20")


def trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend state label for every daily bar."""
    df = ind.trend(ind.moving_averages(daily_bars(spark, tables_dir), _daily_window()))
    return df.select("ticker", "date", "SMA_5", "SMA_20", "Trend")


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-bar price momentum for every daily bar."""
    df = ind.momentum(daily_bars(spark, tables_dir), _daily_window())
    return df.select("ticker", "date", "close", "Momentum")


def basic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker price and volume statistics over the whole daily history."""
    return summary.basic_stats(daily_bars(spark, tables_dir))


def latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent daily bar of every ticker."""
    return summary.latest_bar(daily_bars(spark, tables_dir))


def ticker_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested analysis record of every ticker (no files written)."""
    return summary.ticker_summary(indicator_rows(daily_bars(spark, tables_dir)))


def analyse_tickers(bars: DataFrame, output_root: str) -> None:
    """Write every ticker's summary report and indicator table under ``output_root``.

    The indicator rows feed both outputs, so they are persisted once instead of
    being recomputed per output; rewriting a ticker leaves the others in place.
    """
    rows = indicator_rows(bars).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports.write_summary(summary.ticker_summary(rows), output_root)
        reports.write_indicator_table(rows.select(*INDICATOR_TABLE_COLUMNS), output_root)
    finally:
        rows.unpersist()


def batch_ticker_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyse every landed daily-history file; returns the summaries as written."""
    out = new_work_dir(spark, "ticker-analysis")
    analyse_tickers(daily_bars(spark, tables_dir), out)
    return reports.read_summaries(spark, out)


def trend_breadth_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, how many tickers are up, down or sideways."""
    return market.trend_breadth(indicator_rows(daily_bars(spark, tables_dir)))


def top_daily_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per date, the ``k`` tickers with the largest daily percentage gain."""
    return market.top_movers(indicator_rows(daily_bars(spark, tables_dir)), k)


def band_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars closing outside their Bollinger bands."""
    return market.band_breakouts(indicator_rows(daily_bars(spark, tables_dir)))


def trend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose trend state differs from the previous bar's."""
    return market.trend_changes(indicator_rows(daily_bars(spark, tables_dir)))


# Reference SQL (DuckDB dialect) over the landed tables, stating what the jobs
# above return. Tests compare the jobs with it.

DAILY_BARS_SQL = """
daily_elements AS (
    SELECT file_path, generate_subscripts(arr, 1) AS pos, unnest(arr) AS e
    FROM (
        SELECT file_path,
               from_json(body, '[{"Ticker":"VARCHAR","Date":"VARCHAR","Open":"DOUBLE","High":"DOUBLE",
                                  "Low":"DOUBLE","Close":"DOUBLE","Volume":"DOUBLE","Dividends":"DOUBLE",
                                  "Stock Splits":"DOUBLE"}]') AS arr
        FROM daily_files
        WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    )
),
daily_decoded AS (
    SELECT file_path, pos,
           e."Ticker" AS ticker,
           CASE WHEN regexp_full_match(e."Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(e."Date", '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN NOT isnan(e."Open") THEN e."Open" END AS open,
           CASE WHEN NOT isnan(e."High") THEN e."High" END AS high,
           CASE WHEN NOT isnan(e."Low") THEN e."Low" END AS low,
           CASE WHEN NOT isnan(e."Close") THEN e."Close" END AS close,
           CASE WHEN NOT isnan(e."Volume") THEN CAST(trunc(e."Volume") AS BIGINT) END AS volume,
           CASE WHEN NOT isnan(e."Dividends") THEN e."Dividends" END AS dividends,
           CASE WHEN NOT isnan(e."Stock Splits") THEN e."Stock Splits" END AS stock_splits
    FROM daily_elements
),
daily_bars AS (
    SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY file_path DESC, pos DESC) AS rn
        FROM daily_decoded
        WHERE ticker IS NOT NULL AND date IS NOT NULL
    )
    WHERE rn = 1
)"""

def indicator_sql(source: str, order: str, with_returns: bool = True) -> str:
    """CTEs ``ind_1``, ``ind_2``, ``indicators`` computing the indicator set over ``source``.

    ``order`` is the series order within a ticker (for example ``date`` or
    ``date, time NULLS FIRST``).
    """
    w = f"PARTITION BY ticker ORDER BY {order}"
    returns = "(close - prev_close) / nullif(prev_close, 0) * 100 AS daily_return," if with_returns else ""
    return f"""
ind_1 AS (
    SELECT *,
           lag(close) OVER ({w}) AS prev_close,
           avg(close) OVER ({w} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS BB_middle,
           stddev_samp(close) OVER ({w} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS BB_std,
           avg(close) OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS SMA_5,
           avg(close) OVER ({w} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS SMA_20,
           close - lag(close, 5) OVER ({w}) AS Momentum
    FROM {source}
),
ind_2 AS (
    SELECT *,
           {returns}
           BB_middle + 2 * BB_std AS BB_upper,
           BB_middle - 2 * BB_std AS BB_lower,
           close - prev_close AS price_change,
           CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0 END AS gain,
           CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0 END AS loss
    FROM ind_1
),
indicators AS (
    SELECT *,
           CASE WHEN avg_loss = 0 THEN NULL ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS RSI,
           CASE WHEN SMA_5 IS NULL OR SMA_20 IS NULL THEN 'Sideways'
                WHEN abs(SMA_5 - SMA_20) <= 1e-12 * greatest(abs(SMA_5), abs(SMA_20)) THEN 'Sideways'
                WHEN SMA_5 > SMA_20 THEN 'Uptrend'
                WHEN SMA_5 < SMA_20 THEN 'Downtrend'
                ELSE 'Sideways' END AS Trend
    FROM (
        SELECT *,
               avg(gain) OVER ({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
               avg(loss) OVER ({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss
        FROM ind_2
    )
)"""


_WITH_INDICATORS = "WITH " + DAILY_BARS_SQL + "," + indicator_sql("daily_bars", "date")

INDICATOR_TABLE_SQL = _WITH_INDICATORS + """
SELECT ticker, date, prev_close, daily_return, BB_middle, BB_std, BB_upper, BB_lower, price_change,
       gain, loss, avg_gain, avg_loss, RSI, SMA_5, SMA_20, Trend, Momentum
FROM indicators"""

DAILY_RETURNS_SQL = _WITH_INDICATORS + "\nSELECT ticker, date, close, prev_close, daily_return FROM indicators"
BOLLINGER_BANDS_SQL = (
    _WITH_INDICATORS + "\nSELECT ticker, date, close, BB_middle, BB_std, BB_upper, BB_lower FROM indicators"
)
GAIN_LOSS_SQL = _WITH_INDICATORS + "\nSELECT ticker, date, price_change, gain, loss FROM indicators"
RSI_SQL = _WITH_INDICATORS + "\nSELECT ticker, date, avg_gain, avg_loss, RSI FROM indicators"
MOVING_AVERAGES_SQL = _WITH_INDICATORS + "\nSELECT ticker, date, SMA_5, SMA_20 FROM indicators"
TREND_SQL = _WITH_INDICATORS + "\nSELECT ticker, date, SMA_5, SMA_20, Trend FROM indicators"
MOMENTUM_SQL = _WITH_INDICATORS + "\nSELECT ticker, date, close, Momentum FROM indicators"

BASIC_STATS_SQL = "WITH " + DAILY_BARS_SQL + """
SELECT ticker, avg(close) AS avg_close, max(high) AS highest_price, min(low) AS lowest_price,
       avg(volume) AS avg_volume, CAST(sum(volume) AS BIGINT) AS total_volume
FROM daily_bars GROUP BY ticker"""

LATEST_BAR_SQL = "WITH " + DAILY_BARS_SQL + """
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM daily_bars)
WHERE rn = 1"""

# The summary over CTEs ``daily_bars`` and ``indicators``.
SUMMARY_SELECT_SQL = """
SELECT s.ticker,
       {'Average_close_price': s.avg_close, 'Highest_price': s.highest_price, 'Lowest_price': s.lowest_price,
        'Average_trade_volume': s.avg_volume, 'Total_trade_volume': CAST(s.total_volume AS DOUBLE)} AS Basic_stats,
       {'RSI': l.RSI, 'Bollinger_Middle': l.BB_middle, 'Bollinger_Upper': l.BB_upper,
        'Bollinger_Lower': l.BB_lower, 'Trend': l.Trend, 'Momentum': l.Momentum} AS Technical_indicators
FROM (SELECT ticker, avg(close) AS avg_close, max(high) AS highest_price, min(low) AS lowest_price,
             avg(volume) AS avg_volume, sum(volume) AS total_volume
      FROM daily_bars GROUP BY ticker) s
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM indicators)
      WHERE rn = 1) l
  ON s.ticker = l.ticker"""

# The indicator table's columns over a CTE ``indicators``.
INDICATOR_SELECT_SQL = """
SELECT ticker, date, prev_close, daily_return, BB_middle, BB_std, BB_upper, BB_lower, price_change,
       gain, loss, avg_gain, avg_loss, RSI, SMA_5, SMA_20, Trend, Momentum
FROM indicators"""

TICKER_SUMMARY_SQL = _WITH_INDICATORS + SUMMARY_SELECT_SQL

TREND_BREADTH_SQL = _WITH_INDICATORS + """
SELECT date,
       CAST(count(*) FILTER (WHERE Trend = 'Uptrend') AS BIGINT) AS uptrend,
       CAST(count(*) FILTER (WHERE Trend = 'Downtrend') AS BIGINT) AS downtrend,
       CAST(count(*) FILTER (WHERE Trend = 'Sideways') AS BIGINT) AS sideways,
       CAST(count(*) AS BIGINT) AS tickers
FROM indicators GROUP BY date"""

TOP_DAILY_MOVERS_SQL = _WITH_INDICATORS + """
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, daily_return, close, prev_close
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, ticker COLLATE "binary" ASC) AS rank
      FROM indicators WHERE daily_return IS NOT NULL)
WHERE rank <= 10"""

BAND_BREAKOUTS_SQL = _WITH_INDICATORS + """
SELECT ticker, date, CASE WHEN close > BB_upper THEN 'above' ELSE 'below' END AS side,
       close, BB_middle, BB_upper, BB_lower
FROM indicators WHERE close > BB_upper OR close < BB_lower"""

TREND_CHANGES_SQL = _WITH_INDICATORS + """
SELECT ticker, date, prev_trend, Trend, SMA_5, SMA_20
FROM (SELECT *, lag(Trend) OVER (PARTITION BY ticker ORDER BY date) AS prev_trend FROM indicators)
WHERE prev_trend IS NOT NULL AND prev_trend <> Trend"""
