"""Session-level settings: where jobs keep checkpoints and intermediate tables.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local temporary folder, so that
stream checkpoints and written tables survive the loss of any executor or of
the machine that started the job. Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or ``spark.checkpoint.dir``. A local-mode
    session without one gets a new private folder; elsewhere a missing setting
    is an error, because a machine-local folder would not survive a lost node.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="candela-checkpoints-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3 ...) for this job")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used before a computed DataFrame is read by several branches of one plan,
    so that its computation (a deduplication, say) runs once, and so that the
    lineage of a long job is cut at a reliable copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used as the task count of partitioned writes.

    Falls back to the context's default parallelism when the setting is not a
    plain number.
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def hadoop_path(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` of ``path`` through the session's Hadoop configuration.

    Works for every storage the cluster reads (HDFS, S3, local files ...).
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its storage."""
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))
