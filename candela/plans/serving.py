"""Serving-index load: indicators over the compacted zone, upserted as keyed documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.config import materialize, new_work_dir, shuffle_partitions
from candela.operators import compaction, documents, refresh
from candela.operators import indicators as ind
from candela.plans.daily_history import indicator_sql
from candela.plans.raw_zone import COMPACTED_ROWS_SQL
from candela.schemas import COMPACTED_SCHEMA, DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from candela.sinks.index import read_index, seed_index, upsert_documents
from candela.sinks.keyed import read_keyed, upsert_partitions
from candela.sources.tables import read_table
from candela.sources.zones import day_predicate, read_compacted
from candela.streaming.compaction import compact_days


def documents_from_compacted(compacted: DataFrame, params: ind.IndicatorParams = ind.DEFAULT_PARAMS) -> DataFrame:
    """One serving document per (ticker, date), the series cut by month."""
    return documents.serving_documents(compacted, params, chunk=F.trunc("date", "month"))


def load_index(spark: SparkSession, compacted: DataFrame, index_root: str) -> int:
    """Recompute all documents from the compacted zone and upsert them; returns the snapshot."""
    return upsert_documents(spark, index_root, documents_from_compacted(compacted))


# A month of documents is one row per ticker and trading day of that month:
# small enough to rewrite whole, coarse enough to keep files few.
INDEX_PARTITION = "month"


def _with_month(documents: DataFrame) -> DataFrame:
    return documents.select(*DOCUMENT_COLUMNS).withColumn(INDEX_PARTITION, F.substring("date", 1, 7))


def seed_partitioned_index(spark: SparkSession, index_root: str, documents: DataFrame) -> None:
    """Start a month-partitioned index (for ``refresh_documents``) from existing documents."""
    upsert_partitions(spark, index_root, _with_month(documents), ["ticker_date"], [INDEX_PARTITION])


def read_partitioned_index(spark: SparkSession, index_root: str) -> DataFrame:
    """The documents of a month-partitioned index."""
    schema = T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField(INDEX_PARTITION, T.StringType())])
    return read_keyed(spark, index_root, schema).select(*DOCUMENT_COLUMNS)


BAR_COUNTS_SCHEMA = T.StructType([f for f in COMPACTED_SCHEMA.fields if f.name in refresh.DAY_KEY] + [T.StructField("bars", T.LongType())])


def refresh_documents(
    spark: SparkSession,
    compacted_root: str,
    counts_root: str,
    index_root: str,
    days: list[dt.date],
    new_bars: DataFrame | None = None,
    params: ind.IndicatorParams = ind.DEFAULT_PARAMS,
) -> DataFrame:
    """Renew the documents that the compaction of ``days`` changed; returns them.

    ``new_bars(ticker, date, time)`` are the bars of those days that differ
    from before, by default all. ``counts_root`` keeps the number of bars per
    ticker and day, from which follow the changed documents and the days with
    the bars that they depend on. Only those day folders are read, and only
    months with changed documents are rewritten in the index. The result equals
    that of a full recompute.
    """
    zone = lambda dates: read_compacted(spark, compacted_root).where(day_predicate(dates))
    if not days:
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    renewed = materialize(refresh.day_counts(zone(days), new_bars))
    by_date = renewed.select(*BAR_COUNTS_SCHEMA.names).repartition(shuffle_partitions(spark), "date")
    by_date.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(counts_root)

    counts = read_keyed(spark, counts_root, BAR_COUNTS_SCHEMA).join(renewed.drop("bars"), refresh.DAY_KEY, "left")
    wanted = materialize(refresh.days_to_read(counts, params.lookback))
    dates = [r.date for r in wanted.select("date").distinct().collect()]  # one row per calendar day at most
    bars = materialize(zone(dates).join(wanted, refresh.DAY_KEY, "left_semi"))
    changed = wanted.where("changed").select("ticker", F.date_format("date", "yyyy-MM-dd").alias("date"))
    docs = documents_from_compacted(bars, params).join(changed, refresh.DAY_KEY, "left_semi")
    docs = materialize(docs.select(*DOCUMENT_COLUMNS))
    upsert_partitions(spark, index_root, _with_month(docs), ["ticker_date"], [INDEX_PARTITION])
    return docs


def load_changes(
    raw: DataFrame, last_load: dt.datetime, compacted_root: str, counts_root: str, index_root: str
) -> DataFrame:
    """Bring zone and index up to date with the bars of ``raw`` that arrived after ``last_load``; returns the changed documents.

    Days that received such bars, however old, are compacted again, and no
    others. On empty folders and with a time before all arrivals this is a
    first load.
    """
    spark = raw.sparkSession
    arrived = compaction.keyed_rows(raw.where(F.col("msg_ts") > F.lit(last_load).cast("timestamp_ntz")))
    new_bars = materialize(arrived.select(*compaction.BAR_KEY).distinct())
    days = [r.date for r in new_bars.select("date").distinct().collect()]  # one row per calendar day at most
    compact_days(raw, days, compacted_root)
    return refresh_documents(spark, compacted_root, counts_root, index_root, days, new_bars)


def _stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_docs").select(*DOCUMENT_COLUMNS)


def _new_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_bars")
    return documents_from_compacted(materialize(compaction.compacted_rows(raw)))


def serving_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert documents recomputed from the raw bars into an index seeded with the stored docs."""
    root = new_work_dir(spark, "serving-index")
    seed_index(spark, root, _stored_documents(spark, tables_dir))
    upsert_documents(spark, root, _new_documents(spark, tables_dir))
    return read_index(spark, root, DOCUMENT_SCHEMA)


def index_upsert_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each new document: insert or replace, and whether stored values change."""
    return documents.upsert_diff(_stored_documents(spark, tables_dir), _new_documents(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the landed tables, stating what the jobs
# above return. Tests compare the jobs with it.

NEW_DOCUMENTS_SQL = (
    "WITH "
    + COMPACTED_ROWS_SQL
    + ",\nserving_series AS (SELECT * FROM compacted),"
    + indicator_sql("serving_series", "date, time NULLS FIRST", with_returns=False)
    + """,
new_docs AS (
    SELECT ticker || '_' || strftime(date, '%Y-%m-%d') AS ticker_date, ticker,
           strftime(date, '%Y-%m-%d') AS date, open, high, low, close, volume, dividends, stock_splits,
           BB_middle, BB_std, BB_upper, BB_lower, RSI, SMA_5, SMA_20, Trend, Momentum
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY time DESC NULLS LAST) AS rn
          FROM indicators)
    WHERE rn = 1
)"""
)

SERVING_INDEX_SQL = NEW_DOCUMENTS_SQL + """
SELECT * FROM new_docs
UNION ALL
SELECT ticker_date, ticker, date, open, high, low, close, volume, dividends, stock_splits,
       BB_middle, BB_std, BB_upper, BB_lower, RSI, SMA_5, SMA_20, Trend, Momentum
FROM index_docs WHERE ticker_date NOT IN (SELECT ticker_date FROM new_docs)"""

INDEX_UPSERT_DIFF_SQL = NEW_DOCUMENTS_SQL + """
SELECT n.ticker_date,
       CASE WHEN s.ticker_date IS NULL THEN 'insert' ELSE 'replace' END AS action,
       CASE WHEN s.ticker_date IS NULL THEN true
            ELSE NOT (n.ticker IS NOT DISTINCT FROM s.ticker AND n.date IS NOT DISTINCT FROM s.date
                      AND n.open IS NOT DISTINCT FROM s.open AND n.high IS NOT DISTINCT FROM s.high
                      AND n.low IS NOT DISTINCT FROM s.low AND n.close IS NOT DISTINCT FROM s.close
                      AND n.volume IS NOT DISTINCT FROM s.volume AND n.dividends IS NOT DISTINCT FROM s.dividends
                      AND n.stock_splits IS NOT DISTINCT FROM s.stock_splits
                      AND n.BB_middle IS NOT DISTINCT FROM s.BB_middle AND n.BB_std IS NOT DISTINCT FROM s.BB_std
                      AND n.BB_upper IS NOT DISTINCT FROM s.BB_upper AND n.BB_lower IS NOT DISTINCT FROM s.BB_lower
                      AND n.RSI IS NOT DISTINCT FROM s.RSI AND n.SMA_5 IS NOT DISTINCT FROM s.SMA_5
                      AND n.SMA_20 IS NOT DISTINCT FROM s.SMA_20 AND n.Trend IS NOT DISTINCT FROM s.Trend
                      AND n.Momentum IS NOT DISTINCT FROM s.Momentum) END AS changed
FROM new_docs n LEFT JOIN index_docs s ON n.ticker_date = s.ticker_date"""
