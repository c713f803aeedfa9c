"""Per-ticker analysis reports: the nested summary and the indicator table.

Both are written partitioned by ticker with dynamic partition overwrite, so
rewriting some tickers leaves every other ticker's output untouched, and each
ticker's rows land in one UTF-8 JSON Lines file. JSON omits NULL fields. Records
repeat the ticker as ``symbol``, because a folder name cannot tell an empty
ticker from a NULL one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.config import shuffle_partitions
from candela.schemas import BASIC_STATS_TYPE, TECHNICAL_INDICATORS_TYPE

SUMMARY_DIR = "analysis"
TABLE_DIR = "analysis_table"

ANALYSIS_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            "Analysis",
            T.StructType(
                [
                    T.StructField("Basic_stats", BASIC_STATS_TYPE),
                    T.StructField("Technical_indicators", TECHNICAL_INDICATORS_TYPE),
                ]
            ),
        ),
        T.StructField("symbol", T.StringType()),
        T.StructField("ticker", T.StringType()),
    ]
)


def _write_by_ticker(df: DataFrame, path: str) -> None:
    # An explicit partition count keeps the adaptive planner from merging the
    # (small) rows of many tickers into one task that writes every file.
    n = shuffle_partitions(df.sparkSession)
    (
        df.withColumn("symbol", F.col("ticker"))
        .repartition(n, "ticker")
        .sortWithinPartitions("ticker")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .partitionBy("ticker")
        .json(path)
    )


def write_summary(summary: DataFrame, root: str) -> None:
    """One ``Analysis`` record per ticker under ``root/analysis/ticker=...``."""
    record = summary.select(
        "ticker", F.struct("Basic_stats", "Technical_indicators").alias("Analysis")
    )
    _write_by_ticker(record, f"{root}/{SUMMARY_DIR}")


def write_indicator_table(table: DataFrame, root: str) -> None:
    """Each ticker's indicator rows under ``root/analysis_table/ticker=...``, ordered by date."""
    _write_by_ticker(table.sortWithinPartitions("ticker", "date"), f"{root}/{TABLE_DIR}")


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The summary reports back as ``ticker, Basic_stats, Technical_indicators``."""
    df = spark.read.schema(ANALYSIS_RECORD_SCHEMA).json(f"{root}/{SUMMARY_DIR}")
    return df.select(F.col("symbol").alias("ticker"), "Analysis.Basic_stats", "Analysis.Technical_indicators")


def read_indicator_tables(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The indicator tables back with the given schema, ``ticker`` included."""
    stored = T.StructType([T.StructField("symbol", T.StringType()), *schema.fields])
    df = spark.read.schema(stored).json(f"{root}/{TABLE_DIR}")
    return df.withColumn("ticker", F.col("symbol")).select(*schema.fieldNames())
