"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked there. A
row's fractional rank, its rank over its source's size, spreads every source
evenly from 0 to 1; sorting all rows by it interleaves the sources in
proportion, and cutting that order into equal runs gives the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.common import staged

#: Rows per range that one window partition orders, on average.
RANGE_ROWS = 2_000


def _position(rows: DataFrame, groups: list[str], spread: Column, order: list[str], ranges: int, out: str) -> DataFrame:
    """Add ``out``: each row's place from 0 in its group by ``order``, without sorting a group in one task.

    ``spread`` rises with ``order`` from 0 to below 1 and cuts a group into
    ranges; a range's offset is the sum of the counts before it, and only the
    inside of a range is sorted.
    """
    cut = rows.withColumn("_range", F.floor(spread * ranges))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(*groups, "_range")
        .agg(F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_range").alias("_at"), "_before")
    )
    inside = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order)) - 1
    same = F.col("_range") == F.col("_at")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (
        cut.withColumn("_inside", inside)
        .join(offsets, same)
        .withColumn(out, F.col("_inside") + F.col("_before"))
        .drop("_range", "_inside", "_at", "_before", *[f"_{g}" for g in groups])
    )


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """``(doc_id, source, size, text_crc32, shard, slot)`` for every row of ``docs(doc_id, text, source)``.

    Shards are numbered from 0 and their row counts differ by one at most;
    ``slot`` is the place in the shard, from 0 without gaps. ``size`` is the
    text's UTF-8 bytes plus 16, ``text_crc32`` its CRC-32; a null text counts
    as empty. Rows without a source form a source of their own. Repeated rows
    each get a slot. The same rows and seed give the same shards, whatever the
    partitioning.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("_h", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    rows = staged(rows, "shard-rows")
    total = rows.count()
    ranges = max(1, -(-total // RANGE_ROWS))
    unit = F.shiftrightunsigned("_h", 11) / F.lit(float(2**53))
    rows = rows.withColumn("_u", unit)
    ranked = _position(rows, ["source"], F.col("_u"), ["_u", "doc_id", "size"], ranges, "_rank")
    sizes = rows.groupBy(F.col("source").alias("_s")).agg(F.count("*").alias("_of"))
    # Sources of equal size would tie at every rank; a shift of its own within half a step keeps each one spread.
    shift = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1000)) / 1000.0
    part = ranked.join(sizes, F.col("source").eqNullSafe(F.col("_s"))).withColumn(
        "_part", (F.col("_rank") + shift) / F.col("_of")
    )
    part = staged(part.drop("_s", "_of", "_rank", "_u"), "shard-ranks")
    placed = _position(part, [], F.col("_part"), ["_part", "source", "_h", "doc_id", "size"], ranges, "_place")
    return placed.withColumn("shard", F.expr(f"int((_place * {shards}) div {max(total, 1)})")).select(
        "doc_id",
        "source",
        "size",
        "text_crc32",
        "shard",
        F.expr(f"_place - ((shard * {total}L + {shards - 1}) div {shards})").cast("long").alias("slot"),
    )
