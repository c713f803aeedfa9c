"""Taking over a compacted zone that was written in plain ``YYYY/MM/DD`` folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.config import materialize
from candela.functions.columns import date_parts
from candela.schemas import COMPACTED_SCHEMA
from candela.sinks.compacted import write_compacted_days
from candela.sources.zones import read_compacted

VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
SERIES = ["ticker", "date"]


def daily_versions(records: DataFrame) -> DataFrame:
    """The different records of each daily bar, with their number as ``versions``.

    Records without a ticker, a valid date, or both dividends and splits are
    left out: the last are minute bars whose time the plain zone did not keep.
    """
    daily = records.where("ticker is not null and date is not null and (dividends is not null or stock_splits is not null)")
    different = daily.select(*SERIES, *VALUES).distinct()
    return different.withColumn("versions", F.count("*").over(Window.partitionBy(*SERIES)))


def migrate_plain_zone(spark: SparkSession, plain_root: str, compacted_root: str, conflicts_root: str) -> DataFrame:
    """Move the daily bars of a plain zone to ``compacted_root``; returns one row per bar.

    Nothing in a plain zone tells which of several records came last. So bars
    with more than one go to ``conflicts_root`` with all their records, and
    their values are NULL in the result. Running again replaces both.
    """
    versions = materialize(daily_versions(read_compacted(spark, plain_root, layout="plain")))
    single = versions.where("versions = 1").select("*", *date_parts("date"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in COMPACTED_SCHEMA.fields if f.name not in single.columns]
    write_compacted_days(single.select("*", *missing), compacted_root)
    versions.where("versions > 1").write.mode("overwrite").parquet(conflicts_root)
    values = [F.when(F.col("versions") == 1, F.any_value(c)).alias(c) for c in VALUES]
    return versions.groupBy(*SERIES, "versions").agg(*values).select(*SERIES, "versions", *VALUES)
