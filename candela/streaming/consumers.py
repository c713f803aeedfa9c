"""Both consumers of the bar workload in one session: bar ingest and command-driven compaction.

Spark runs several streaming queries of one session side by side, so no
threads are needed. Each query has its own checkpoint under
``checkpoint_root``. Nothing orders the two topics: a command that overtakes
its day's bars compacts what has landed so far, and the day is compacted
again by its next command (``late_bar_recompaction`` finds such days).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candela.sources.zones import read_raw_zone
from candela.streaming.compaction import start_command_compaction
from candela.streaming.ingest import start_bar_ingest
from candela.streaming.runner import run_to_end


def start_consumers(
    spark: SparkSession,
    bars: DataFrame,
    commands: DataFrame,
    raw_root: str,
    compacted_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    files_per_day: int = 1,
    on_compacted: Callable[[list], None] | None = None,
    bars_first: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest and compaction queries; returns (ingest, compaction).

    ``on_compacted(days)`` runs after each compaction batch (for example to
    refresh the serving documents of those days). With ``bars_first``, for
    triggers that end, compaction waits until the ingest has ended.
    """
    root = checkpoint_root.rstrip("/")
    ingest = start_bar_ingest(bars, raw_root, f"{root}/ingest", trigger, query_name=None)

    def landed() -> DataFrame:
        if bars_first:
            run_to_end(ingest)
        return read_raw_zone(spark, raw_root)

    compaction = start_command_compaction(
        commands,
        landed,
        compacted_root,
        f"{root}/compaction",
        trigger,
        files_per_day,
        on_compacted=on_compacted,
    )
    return ingest, compaction
