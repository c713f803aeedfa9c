"""Fixed-size bitmaps that tell tasks which of very many keys to look at.

A bitmap has 2**26 bits, 8 MB, whatever the number of keys. It may flag a key
that was never added, never the reverse, so it can order or pre-select rows
of which the exact treatment follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.common import small_batches

BITS = 26


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """The bitmap of the long column ``key``, as 2**20 words of 64 bits. Keys should be hashes."""
    slot = F.shiftrightunsigned("key", 64 - BITS)
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))).alias("bits")
    )
    with small_batches(keys.sparkSession):
        found = words.toArrow()
    out = np.zeros(1 << (BITS - 6), np.int64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint64)


def flagged(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned 64-bit ``keys`` is in the bitmap."""
    slot = keys >> np.uint64(64 - BITS)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def may_be_in(wanted: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be among the values of the same column in ``wanted``; never wrongly false.

    Goes before a join in which few of very many or very large rows take part,
    so that the others aren't shuffled. Only the column's hash passes through
    Python.
    """
    key: Column = F.xxhash64(column)
    bitmap = wanted.sparkSession.sparkContext.broadcast(key_bitmap(wanted.select(key.alias("key"))))

    @F.arrow_udf("boolean")
    def among(keys: pa.Array) -> pa.Array:
        return pa.array(flagged(bitmap.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return among(key)
