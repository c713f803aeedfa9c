"""A keyed document index kept as immutable Parquet snapshots.

Each write produces a complete new snapshot folder ``v=<n>`` holding the
upserted documents (new documents replace stored ones with the same key, all
others are carried over), then a ``_SUCCESS`` marker commits it. Readers take
the highest committed snapshot, so a snapshot is never overwritten while it is
read, and a failed write leaves the previous snapshot current. One writer at a
time is assumed. Old snapshots can be pruned by the operator of the index.

``write_documents_es`` writes the same documents to an Elasticsearch index
through its Spark connector, with the key as the document id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candela.config import hadoop_path
from candela.operators.documents import upsert

_PREFIX = "v="


def _versions(spark: SparkSession, root: str, committed: bool) -> list[int]:
    fs, p = hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed snapshot numbers under ``root``, ascending."""
    return _versions(spark, root, committed=True)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def read_index(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current snapshot (empty with ``schema`` when nothing is committed yet)."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(root, versions[-1]))


def write_snapshot(spark: SparkSession, root: str, documents: DataFrame) -> int:
    """Write ``documents`` as the next snapshot; returns its number once committed.

    The number follows every existing snapshot folder, committed or left over
    by a failed write, so nothing is ever written over.
    """
    versions = _versions(spark, root, committed=False)
    version = (versions[-1] + 1) if versions else 1
    documents.write.mode("errorifexists").parquet(snapshot_path(root, version))
    return version


def upsert_documents(
    spark: SparkSession, root: str, documents: DataFrame, key: str | list[str] = "ticker_date"
) -> int:
    """Upsert ``documents`` by ``key`` into the index; returns the new snapshot number.

    The new snapshot is computed from the current one and written to a new
    folder; the current one is only read.
    """
    current = read_index(spark, root, documents.schema)
    return write_snapshot(spark, root, upsert(current, documents, key))


def seed_index(spark: SparkSession, root: str, documents: DataFrame) -> int:
    """Start an index from existing documents (for example an export of a live index)."""
    return write_snapshot(spark, root, documents)


def write_documents_es(documents: DataFrame, resource: str, nodes: str, port: int = 9200, key: str = "ticker_date") -> None:
    """Write documents to Elasticsearch with ``key`` as the document id (replaces by id).

    Needs the elasticsearch-spark connector built for this Spark and Scala version.
    """
    (
        documents.write.format("org.elasticsearch.spark.sql")
        .option("es.resource", resource)
        .option("es.nodes", nodes)
        .option("es.port", str(port))
        .option("es.mapping.id", key)
        .mode("append")
        .save()
    )
