"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import new_work_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and continue from the copy.

    Later steps read only the columns they need, and a lost executor costs a
    reread, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers about 4 MB at a time, unless the session sets a size of its own.

    Otherwise a batch is 10,000 rows, which for texts takes much memory in the
    executor and in its workers.
    """
    given = spark.conf.get(BATCH_BYTES, None)
    if given is None:
        spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        if given is None:
            spark.conf.unset(BATCH_BYTES)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone.

    A text with as many bytes as characters is pure ASCII, where the much
    faster ``lower`` does the same.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 400_000
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text, so memory doesn't follow text lengths."""
    for batch in batches:
        start = size = 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(lengths):
            yield batch.slice(start)


def restored(kind: type, held):
    """An object of ``kind`` from a broadcast of its ``vars``: plain data, which tasks can read without its class."""
    out = object.__new__(kind)
    vars(out).update(held.value)
    return out
