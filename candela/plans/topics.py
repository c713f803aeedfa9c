"""Jobs over topics and folders that the caller names, from landed files to the serving index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import new_work_dir
from candela.functions.columns import json_array_elements
from candela.operators.commands import compaction_commands
from candela.plans.daily_history import DAILY_BARS_SQL
from candela.plans.raw_zone import COMPACTED_ROWS_SQL
from candela.plans.serving import SERVING_INDEX_SQL, read_partitioned_index, refresh_documents, seed_partitioned_index
from candela.schemas import DOCUMENT_COLUMNS
from candela.sinks.topics import publish_messages
from candela.sources.messages import COMMAND_LOG_SCHEMA, read_message_stream
from candela.sources.tables import read_table
from candela.streaming.consumers import start_consumers
from candela.streaming.runner import run_to_end


@dataclass(frozen=True)
class Topics:
    """The two topics: names on the Kafka ``servers``, or without servers the folders of two message logs."""

    bars: str
    commands: str
    servers: str | None = None

    def publish(self, messages: DataFrame, topic: str) -> None:
        if self.servers:
            publish_messages(messages, servers=self.servers, topic=topic)
        else:
            publish_messages(messages, folder=topic)

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        if self.servers:
            return read_message_stream(spark, servers=self.servers, topic=topic)
        schema = {"schema": COMMAND_LOG_SCHEMA} if topic == self.commands else {}
        return read_message_stream(spark, path=topic, **schema)


def publish_history(files: DataFrame, topics: Topics) -> None:
    """Send every element of every history file ``(file_path, body)`` as one bar message.

    Files follow each other by path and elements by their place, so that of
    two bars for one day the later one counts. Bodies that are not one JSON
    array send nothing.
    """
    sent = files.select("file_path", F.posexplode(json_array_elements("body")).alias("pos", "value"))
    topics.publish(sent.orderBy("file_path", "pos").select("value"), topics.bars)


def publish_commands(ranges: DataFrame, topics: Topics) -> None:
    """Send one merge command for each range and day of ``(range_id, start_date, end_date)``."""
    topics.publish(compaction_commands(ranges).select("value"), topics.commands)


def consume(spark: SparkSession, topics: Topics, root: str, continuous: bool = False) -> None:
    """Run both consumers, from the topics through raw and compacted zone to the index, all under ``root``.

    By default they stop once all that the topics hold is consumed, and days are
    compacted only after those bars have landed. A ``continuous`` run goes on
    until it is stopped; there a command takes the bars that have landed by then.
    Either kind goes on where the last run stopped.
    """

    def refresh(days: list) -> None:
        refresh_documents(spark, f"{root}/compacted", f"{root}/bar-counts", f"{root}/index", days)

    queries = start_consumers(
        spark,
        topics.stream(spark, topics.bars),
        topics.stream(spark, topics.commands),
        f"{root}/raw",
        f"{root}/compacted",
        f"{root}/checkpoints",
        None if continuous else {"availableNow": True},
        on_compacted=refresh,
        bars_first=not continuous,
    )
    try:
        for query in queries:
            run_to_end(query)
    finally:
        for query in queries:
            query.stop()


def files_to_index(files: DataFrame, ranges: DataFrame, topics: Topics, root: str) -> DataFrame:
    """Replay history files, command the days of ``ranges`` and consume both topics; returns the index under ``root``."""
    publish_history(files, topics)
    publish_commands(ranges, topics)
    consume(files.sparkSession, topics, root)
    return read_partitioned_index(files.sparkSession, f"{root}/index")


def history_files_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving index after the landed history files went through both topics, on top of the stored documents."""
    work = new_work_dir(spark, "files-to-index")
    files, ranges, stored = (read_table(spark, tables_dir, t) for t in ("daily_files", "date_ranges", "index_docs"))
    seed_partitioned_index(spark, f"{work}/index", stored.select(*DOCUMENT_COLUMNS))
    return files_to_index(files, ranges, Topics(f"{work}/bar-topic", f"{work}/command-topic"), work)


# Reference SQL (DuckDB dialect) over the landed tables, stating what
# history_files_to_index returns. Tests compare the job with it.

FILES_TO_INDEX_SQL = SERVING_INDEX_SQL.replace(
    COMPACTED_ROWS_SQL,
    DAILY_BARS_SQL
    + """,
compacted AS (
    SELECT ticker, date, NULL AS time, open, high, low, close, CAST(volume AS DOUBLE) AS volume, dividends, stock_splits
    FROM daily_bars WHERE EXISTS (SELECT 1 FROM date_ranges WHERE date BETWEEN start_date AND end_date)
)""",
)
