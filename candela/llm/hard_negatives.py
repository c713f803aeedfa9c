"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products, found by table lookup. A candidate is
held as bit planes: for each binary digit, one byte tells which of eight
dimensions have it set. An anchor has, for each group of eight dimensions, a
table of the sums of its components over all 256 subsets. The planes' bytes look
those sums up, and doubling the total before the next lower digit weighs them.

Anchors and candidates meet in blocks of bounded size, each pair once: first
those of equal labels, which give every anchor its positives, then all others,
of which only the best within each positive's range of scores leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.common import staged

#: Rows of each side that a task compares at a time; anchors whose tables are held together.
BLOCK, HELD = 16_384, 512
#: Scaled components stay below this, so that every score fits in 64 bits up to 2,000 dimensions.
LARGEST = 2**26
LEAST, MOST = -(2**63), 2**63 - 1
ROWS = "row long, vec_id long, label string, dims int, planes binary"
BEST = "anchor long, slot int, score long, vec_id long, row long"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: float = 256.0,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors(vec_id, embedding, label)`` are scored by the inner product of
    their components, each multiplied by ``scale`` and rounded down. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores. Each gets up to ``negatives`` rows of other labels, the
    highest scores first, that score between ``band`` percent of the
    positive's score. Ties go to the smaller id.

    Rows with a null id, label or vector, an empty vector, a null or
    non-finite component, or one of 2**26 or more after scaling take no part.
    Vectors of different lengths are never compared. Repeated rows are
    separate rows, positives of each other. Other columns are ignored.
    """
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    rows = usable.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    rows = staged(rows.mapInArrow(_pack(scale), ROWS), "bit-planes")
    anchors = rows.where(is_anchor)

    blocks = [F.ceil(F.count_if(is_anchor) / BLOCK).cast("int").alias("blocks"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")]
    sizes = rows.groupBy("label").agg(*blocks).where("blocks > 0")
    open_range = F.array(F.lit(LEAST)).alias("low"), F.array(F.lit(MOST)).alias("high")
    found = _compare(anchors.select("*", *open_range).join(sizes, "label"), rows.join(sizes, "label"), ["label"], positives)
    found = staged(_first(found, positives), "positives")

    # A positive with a score below zero has no range: the lower percentage of it is the greater number.
    ranged = found.where("score >= 0").groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
    hundredth = lambda n: F.call_function("div", n, F.lit(100).cast("long"))
    low = F.transform("p", lambda p: hundredth(p.score * band[0] + 99))
    high = F.transform("p", lambda p: hundredth(p.score * band[1]))
    ranged = ranged.select(F.col("anchor").alias("row"), low.alias("low"), high.alias("high"))
    sizes = rows.agg(*blocks)
    mined = _compare(anchors.join(ranged, "row").join(F.broadcast(sizes)), rows.join(F.broadcast(sizes)), [], negatives)
    mined = _first(mined, negatives).select(
        "anchor",
        (F.col("slot") + 1).alias("positive"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"),
    )
    chosen = found.select("anchor", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        mined.join(chosen, ["anchor", "positive"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` finds of all tasks for each anchor and slot, with their rank from 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _compare(anchors: DataFrame, rows: DataFrame, within: list[str], k: int) -> DataFrame:
    """The best ``k`` rows per anchor and slot of every pair of an anchor block and a part of the rows.

    Compares rows of equal labels ``within`` the label, and of different labels otherwise.
    """
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = anchors.select("*", dealt("blocks").alias("block")).select("*", every("parts").alias("part"))
    right = rows.select("*", dealt("parts").alias("part")).select("*", every("blocks").alias("block"))
    keys = [*within, "dims", "block", "part"]
    left = left.toDF(*left.columns)  # columns of its own, though both sides come from one table
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_best_pairs(k, "label" in within), BEST)


def _pack(scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors as rows with numbers of their own and bit planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = vectors.value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            flat = vectors.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
            for dims in np.unique(lengths[lengths > 0]).tolist():
                at = np.flatnonzero(lengths == dims)
                with np.errstate(invalid="ignore", over="ignore"):
                    scaled = np.floor(scale * flat[starts[at][:, None] + np.arange(dims)])
                    fits = (np.abs(scaled) < LARGEST).all(axis=1)
                at, x = at[fits], scaled[fits].astype(np.int64)
                planes = to_planes(x)
                yield pa.record_batch(
                    {
                        "row": pa.array(number + at, pa.int64()),
                        "vec_id": batch.column("vec_id").take(pa.array(at)),
                        "label": batch.column("label").take(pa.array(at)),
                        "dims": pa.array(np.full(len(at), dims), pa.int32()),
                        "planes": pa.array([p.tobytes() for p in planes], pa.binary()),
                    }
                )
            number += len(lengths)

    return run


def to_planes(x: np.ndarray) -> np.ndarray:
    """Integers (rows, dimensions) as bytes (rows, digits, groups of eight); the last digit stands for minus its power of two."""
    size = np.maximum(x, ~x).max(initial=0)
    digits = int(size).bit_length() + 1
    bits = (x[:, None, :] >> np.arange(digits)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers of ``to_planes``, padded with zeros to whole groups."""
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return np.einsum("rkd,k->rd", np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64), weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums over all subsets of each group of eight dimensions: (groups, 256, anchors), in the smallest type that holds any total."""
    most = int(np.abs(anchors).sum(axis=1).max(initial=0))
    kind = np.int16 if most < 2**15 else np.int32 if most < 2**31 else np.int64
    grouped = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(grouped), 256, len(anchors)), kind)
    for j in range(8):
        sums[:, 1 << j : 2 << j] = sums[:, : 1 << j] + grouped[:, j, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (candidates, anchors) by looking up each plane's bytes, the highest digit first."""
    digits = planes.shape[1]
    total = np.zeros((len(planes), sums.shape[2]), np.int32 if sums.dtype == np.int16 and digits <= 16 else np.int64)
    for k in reversed(range(digits)):
        found = sums[0].take(planes[:, k, 0], axis=0)
        for g in range(1, len(sums)):
            found += sums[g].take(planes[:, k, g], axis=0)
        total += total
        total += found if k < digits - 1 else -found
    return total


def _joined(planes: list[bytes], groups: int) -> np.ndarray:
    """Planes of several rows as one array; a number keeps its value when its last digit is repeated."""
    longest = max(map(len, planes))
    whole = b"".join(p + p[-groups:] * ((longest - len(p)) // groups) for p in planes)
    return np.frombuffer(whole, np.uint8).reshape(len(planes), -1, groups)


def _best_pairs(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            right = right.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            rows = _Candidates(right, left.column("label").to_pylist())
            for start in range(0, len(left), HELD):
                found.append(_best_of(left.slice(start, HELD), rows, k, same_label))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 5
        anchor, slot, score, vec_id, row = columns
        return pa.table({"anchor": anchor, "slot": slot.astype(np.int32), "score": score, "vec_id": vec_id, "row": row})

    return run


class _Candidates:
    """The candidates of a task, by id, with their planes and labels as numbers."""

    def __init__(self, table: pa.Table, labels: list[str]):
        self.vec_id, self.row = (table.column(c).to_numpy() for c in ("vec_id", "row"))
        self.planes, self.groups = table.column("planes").to_pylist(), -(-table.column("dims")[0].as_py() // 8)
        self.names = {name: i for i, name in enumerate({*labels, *table.column("label").to_pylist()})}
        self.label = np.array([self.names[name] for name in table.column("label").to_pylist()])

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and planes: small chunks first, which give bounds that spare work on the larger ones."""
        start, size = 0, 64
        while start < len(self.row):
            at = np.arange(start, min(start + size, len(self.row)))
            yield at, _joined(self.planes[start : start + size], self.groups)
            start, size = start + size, min(2 * size, 1024)


def _best_of(anchors: pa.Table, rows: _Candidates, k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """``(anchor, slot, score, vec_id, row)`` of the best ``k`` candidates of every anchor's slots.

    A slot takes scores from its ``low`` to its ``high``.
    """
    sums = subset_sums(from_planes(_joined(anchors.column("planes").to_pylist(), rows.groups)))
    names = anchors.column("row").to_numpy()
    label = np.array([rows.names[name] for name in anchors.column("label").to_pylist()])
    slots = [len(low) for low in anchors.column("low").to_pylist()]
    owner = np.repeat(np.arange(len(anchors)), slots)
    number = np.concatenate([np.arange(n) for n in slots])
    low, high = (np.concatenate(anchors.column(c).to_pylist()).astype(np.int64) for c in ("low", "high"))
    first = np.concatenate([[0], np.cumsum(slots)])[:-1]
    best_slot, best_score, best_at = (np.empty(0, np.int64) for _ in range(3))
    for at, planes in rows.chunks():
        score = scores(sums, planes)
        fits = (rows.label[at][:, None] == label) == same_label
        fits &= (score >= np.minimum.reduceat(low, first)) & (score <= np.maximum.reduceat(high, first))
        if same_label:
            fits &= rows.row[at][:, None] != names
        i, a = np.nonzero(fits)
        # Each pair is offered to every slot of its anchor.
        pair = np.repeat(np.arange(len(i)), np.array(slots)[a])
        slot = first[a[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(np.array(slots)[a]) - np.array(slots)[a], np.array(slots)[a])
        value = score[i, a][pair]
        taken = (value >= low[slot]) & (value <= high[slot])
        best_slot = np.concatenate([best_slot, slot[taken]])
        best_score = np.concatenate([best_score, value[taken]])
        best_at = np.concatenate([best_at, at[i[pair[taken]]]])
        order = np.lexsort([best_at, -best_score, best_slot])
        starts = np.searchsorted(best_slot[order], np.arange(len(owner)))
        keep = order[np.arange(len(order)) - starts[best_slot[order]] < k]
        best_slot, best_score, best_at = best_slot[keep], best_score[keep], best_at[keep]
        # A full slot takes only more than its last score from here on: later candidates lose ties by id.
        last = np.flatnonzero(np.bincount(best_slot, minlength=len(owner)) == k)
        low[last] = np.maximum(low[last], best_score[np.searchsorted(best_slot, last, side="right") - 1] + 1)
    return names[owner[best_slot]], number[best_slot], best_score, rows.vec_id[best_at], rows.row[best_at]
