"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, anti-joined with the index in one sort-merge
join, for which the index is neither shuffled nor sorted, and what is new is
appended. Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import ascii_lower, staged


def digest(text):
    """SHA-256 in lower-case hex of a text after lower-casing A-Z; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


class DigestIndex:
    """One row ``(digest, keep_id)`` per text seen so far.

    ``name`` is a table name in the session's catalog. ``path`` is its folder;
    without it the warehouse holds the table. Opening an index with the folder
    of an existing one, from any session, goes on with its content.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None, buckets: int = 64):
        self.spark, self.name = spark, name
        place = f" LOCATION '{path}'" if path else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS{place}"
        )
        self.buckets = buckets

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add the texts of ``docs`` and say for each of its rows which row stays.

        Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``. Of equal
        texts in the batch the largest id stays, unless an earlier batch
        brought the text: then that batch's id stays and all rows here are
        dropped. ``group_size`` counts the batch's rows with that text. Null
        and empty texts are one group; rows without an id stay only if no row
        of their text has one. A row repeated with its id is reported once per
        repetition. Adding a batch again, after a failure, gives the same
        answers. One writer at a time.
        """
        rows = staged(
            docs.select(F.col(id_column).cast("long").alias("doc_id"), digest(F.col(text_column)).alias("digest")),
            "digests",
        )
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        fresh = groups.select("digest", "keep_id").join(self.spark.table(self.name).hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)
        stay = groups.drop("keep_id").join(self.spark.table(self.name), "digest")
        return rows.join(stay, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
