"""Jobs over the whole compacted daily history: tickers that move together, and days that are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import materialize, new_work_dir, shuffle_partitions
from candela.operators import compaction, gaps
from candela.operators import indicators as ind
from candela.operators.comovement import co_moving
from candela.plans.raw_zone import COMPACTED_ROWS_SQL
from candela.schemas import DAY_PARTITION_COLUMNS
from candela.sources.tables import read_table
from candela.sources.zones import read_raw_zone


def co_moving_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every ticker the five whose daily returns are most closely correlated with its own."""
    daily = compaction.compacted_rows(read_table(spark, tables_dir, "raw_bars")).where("time is null")
    returns = ind.daily_returns(daily.select("ticker", "date", "close"), ind.series_window(["ticker"], ["date"]))
    return co_moving(materialize(returns.where("daily_return is not null").select("ticker", "date", "daily_return")))


def backfill_gaps(raw: DataFrame, vendor_daily: DataFrame, backfill_root: str) -> DataFrame:
    """Append the vendor's bars for missed trading days to ``backfill_root``; returns the gaps there were before.

    The raw zone is ``raw`` together with ``backfill_root``, which has the
    same layout. It is a folder of its own because readers of a folder that a
    stream writes see the stream's files only. Bars filled before are no longer
    missing, so running again appends nothing twice.
    """
    spark = raw.sparkSession
    bars = gaps.bar_days(raw).union(gaps.bar_days(read_raw_zone(spark, backfill_root))).distinct()
    bars = materialize(bars)
    report = materialize(gaps.missed_runs(bars, vendor_daily))
    filled = gaps.vendor_fill(bars, vendor_daily).repartition(shuffle_partitions(spark), *DAY_PARTITION_COLUMNS)
    filled.write.mode("append").partitionBy(*DAY_PARTITION_COLUMNS).parquet(backfill_root)
    return report


def history_gap_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of trading days without a daily bar, after filling what the landed vendor history holds of them."""
    raw, vendor = (read_table(spark, tables_dir, name) for name in ("raw_bars", "vendor_daily"))
    return backfill_gaps(raw, vendor, f"{new_work_dir(spark, 'gap-backfill')}/raw")


# Reference SQL (DuckDB dialect) over the landed tables, stating what the jobs
# above return. Tests compare the jobs with it.

CO_MOVING_TICKERS_SQL = "WITH " + COMPACTED_ROWS_SQL + """,
returns AS (
    SELECT ticker, date, (close - prev) / nullif(prev, 0) * 100 AS r
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM compacted WHERE time IS NULL)
),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, round(corr(a.r, b.r), 12) AS correlation, CAST(count(*) AS BIGINT) AS shared_dates
    FROM returns a JOIN returns b ON a.date = b.date AND a.ticker <> b.ticker AND a.r IS NOT NULL AND b.r IS NOT NULL
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT ticker, CAST(rank AS INT) AS rank, peer, correlation, shared_dates
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank FROM pairs)
WHERE rank <= 5"""

HISTORY_GAPS_SQL = "WITH " + COMPACTED_ROWS_SQL + """,
bars AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, date FROM compacted WHERE time IS NULL),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS no FROM (SELECT DISTINCT date FROM bars)),
missed AS (
    SELECT f.ticker, d.date, d.no - row_number() OVER (PARTITION BY f.ticker ORDER BY d.no) AS run
    FROM (SELECT ticker, min(date) AS first FROM bars GROUP BY ticker) f JOIN days d ON d.date > f.first
    WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = f.ticker AND b.date = d.date)
),
vendor AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, CAST(bar_ts AS DATE) AS date FROM vendor_daily)
SELECT m.ticker, min(m.date) AS fetch_start, CAST(max(m.date) + INTERVAL 1 DAY AS DATE) AS fetch_end,
       CAST(count(*) AS BIGINT) AS missed_days, CAST(count(v.date) AS BIGINT) AS vendor_days
FROM missed m LEFT JOIN vendor v ON v.ticker = m.ticker AND v.date = m.date
GROUP BY m.ticker, m.run"""
