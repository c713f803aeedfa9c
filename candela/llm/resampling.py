"""Choosing documents that resemble a target text collection, by importance resampling.

Every run of words falls into one of a fixed number of buckets. A bucket's gain
says how much likelier the target is to use it than the corpus, and a document
weighs the mean gain of its runs. Adding fixed random noise to the weights and
taking the highest sums draws documents without replacement in proportion to
their importance.

The weights are exact sums found with bit operations. A document's bucket counts
are held as planes, one bit per bucket and binary digit of the count, and so are
the gains. Two planes have as many common bits as there are buckets with both
digits set, so that number, times the power of two that the digits stand for,
is their share of the sum of count times gain.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.common import staged, text_blocks

BUCKETS = 10_000
#: Digits, letters a-z and all bytes of characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PLANES = "doc_id long, n_words long, n_features long, planes binary"


def bucket_counts(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words in a text, and how many of its runs of up to ``longest`` words fall into each bucket."""
    words = WORD.findall(text.encode().lower()) if text else []  # bytes lower-case A-Z only
    found = Counter(words)
    for n in range(2, longest + 1):
        found.update(b" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    slots = np.fromiter((zlib.crc32(run) % buckets for run in found), np.int64, len(found))
    return len(words), np.bincount(slots, np.fromiter(found.values(), np.int64, len(found)), buckets).astype(np.int64)


def to_planes(numbers: np.ndarray) -> np.ndarray:
    """Numbers from 0 on as bit planes, the lowest digit first; each is padded to whole 64-bit words."""
    digits = int(numbers.max(initial=0)).bit_length()
    bits = (numbers >> np.arange(digits)[:, None]) & 1
    padded = np.zeros((digits, -(-len(numbers) // 64) * 64), np.uint8)
    padded[:, : len(numbers)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def count_planes(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_words, n_features, planes)`` for every row of ``docs(doc_id, text)``; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, features, planes = [], [], []
            for text in block.column("text").to_pylist():
                n, counts = bucket_counts(text, longest, buckets)
                words.append(n)
                features.append(int(counts.sum()))
                planes.append(to_planes(counts).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": block.column("doc_id"),
                    "n_words": pa.array(words, pa.int64()),
                    "n_features": pa.array(features, pa.int64()),
                    "planes": pa.array(planes, pa.binary()),
                }
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PLANES)


def bucket_totals(planes: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``count_planes`` fall into each bucket: one small array per task, then summed."""
    width = -(-buckets // 64) * 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for held in batch.column("planes").to_pylist():
                bits = np.unpackbits(np.frombuffer(held, np.uint8).reshape(-1, width), axis=1, count=buckets, bitorder="little")
                for digit, plane in enumerate(bits):
                    totals += plane.astype(np.int64) << digit
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": pa.array(slots, pa.int32()), "n": pa.array(totals[slots], pa.int64())})

    summed = planes.select("planes").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in summed.collect():  # at most one row per bucket
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in ``target`` and in ``corpus``, rounded down."""
    all_corpus, all_target, n = float(corpus.sum()), float(target.sum()), float(len(corpus))
    pairs = zip(corpus.astype(float).tolist(), target.astype(float).tolist(), strict=True)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)))) for s, t in pairs], np.int64
    )


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weights from count planes: the mean gain of a document's features, rounded down; 0 without features."""
    signed = [(1, to_planes(np.maximum(gains, 0))), (-1, to_planes(np.maximum(-gains, 0)))]
    width = -(-len(gains) // 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for held, n in zip(batch.column("planes").to_pylist(), batch.column("n_features").to_pylist(), strict=True):
                counts, total = np.frombuffer(held, np.uint64).reshape(-1, width), 0
                for sign, planes in signed:
                    common = np.bitwise_count(counts[:, None, :] & planes[None, :, :]).sum(axis=2, dtype=np.int64)
                    total += sign * sum(int(c) << (i + j) for (i, j), c in np.ndenumerate(common))
                weights.append(total // n if n else 0)
            columns = [batch.column(c) for c in ("doc_id", "n_words", "n_features")]
            yield pa.record_batch([*columns, pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return run


def seeded_noise(seed: str = "2024") -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    uniform = (drawn.cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: str = "2024",
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs(doc_id, text)``.

    ``target(text)`` is the collection to resemble; null texts have no
    features. ``rank`` counts the drawn documents from 1, the highest score
    first and ties by the smaller id, and is null for the others: of the
    documents with at least ``least_words`` words, ``percent`` of a hundred
    are drawn, rounded down. A row without an id has no score and is never
    drawn; repeated rows are drawn separately. Other columns are ignored.
    """
    planes = staged(count_planes(docs, longest, buckets), "bucket-counts")
    wanted = count_planes(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_totals(planes, buckets), bucket_totals(wanted, buckets))
    weighed = planes.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = staged(weighed.withColumn("score", F.col("weight") + seeded_noise(seed)), "importance")

    # Scores are whole numbers in a range that gains and noise bound, whatever the number of documents.
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    counts = sorted(((r.score, r["count"]) for r in scored.where(eligible).groupBy("score").count().collect()), reverse=True)
    draw, before, ahead = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if before >= draw:
            break
        ahead.append((score, before))
        before += n
    ahead_of = docs.sparkSession.createDataFrame(ahead, "score long, ahead long")
    in_reach = eligible & (F.col("score") >= ahead[-1][0]) if ahead else F.lit(False)
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(in_reach).join(F.broadcast(ahead_of), "score").withColumn("rank", place)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= draw, F.col("rank")).alias("rank")).union(
        scored.where(~F.coalesce(in_reach, F.lit(False))).select(*columns, F.lit(None).cast("long"))
    )
