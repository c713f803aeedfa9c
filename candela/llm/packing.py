"""Packing token sequences of documents into training sequences of a fixed length.

A document becomes its token ids and an end id. Only documents longer than a
sequence are cut: all pieces are full but the first. Full pieces are sequences
of their own. The others are placed one by one, the longest first, each in the
open sequence where the sum over all gaps of the squared number of sequences
with that gap becomes smallest; a new sequence is opened only when none has
room. That keeps many different gaps open, so a later piece finds one it fills.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import staged, text_blocks
from candela.llm.tokens import encode, load_encoding

#: Pieces that one task packs, on average. Each such block leaves a few sequences part full.
BLOCK = 20_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = 1024, end: int = 2, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32[, ids])`` of every row of ``docs(doc_id, text)``.

    ``vocabulary`` is the path of a ``tokenizers`` file that executors can
    read. A null or empty text is the end id alone. Repeated rows are cut
    separately.
    """
    schema = PIECE + (", ids array<int>" if with_ids else "")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_cut(vocabulary, limit, end, with_ids), schema)


def _cut(vocabulary: str, limit: int, end: int, with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for block in text_blocks(batches):
            rows: list[tuple] = []
            for doc, text in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = array("I", encode(encoding, text))
                ids.append(end)
                first = len(ids) % limit or limit
                cuts = [0, *range(first, len(ids), limit), len(ids)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[a:b]
                    rows.append((doc, k, a, b - a, zlib.crc32(part.tobytes()), part if with_ids else None))
            columns = list(zip(*rows, strict=True))
            out = {
                "doc_id": pa.array(columns[0], pa.int64()),
                "piece": pa.array(columns[1], pa.int32()),
                "start": pa.array(columns[2], pa.int64()),
                "length": pa.array(columns[3], pa.int64()),
                "ids_crc32": pa.array(columns[4], pa.int64()),
            }
            yield pa.record_batch(out | ({"ids": pa.array(columns[5], pa.list_(pa.int32()))} if with_ids else {}))

    return run


def pack_pieces(pieces: DataFrame, limit: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence, from 0 without gaps.

    No piece may be longer than ``limit``. Pieces are dealt by hash into
    blocks that tasks pack independently, so the number of sequences exceeds
    that of one big packing by a few per block. Columns already called
    ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    blocks = max(1, -(-pieces.where(F.col("length") < limit).count() // BLOCK))
    block = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks))
    full = pieces.where(F.col("length") == limit).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    schema = full.schema
    part = pieces.where(F.col("length") < limit).withColumn("_block", block)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        number, offset = sum_of_squares(table.column("length").to_numpy(), limit)
        first = table.column("_block")[0].as_py() << 32
        table = table.drop_columns(["_block"]).append_column("sequence_id", pa.array(number + first))
        return table.append_column("offset", pa.array(offset))

    return full.union(part.groupBy("_block").applyInArrow(pack, schema))


def sum_of_squares(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_with = np.zeros(limit + 1, np.int64)  # open sequences by gap
    having: list[list[int]] = [[] for _ in range(limit + 1)]
    number, offset, started = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = 4 * len(lengths) + 4
    for i, n in enumerate(lengths.tolist()):
        # Moving a sequence from gap g to g - n changes the sum by 2 * (count[g - n] - count[g]) + 2,
        # filling one by 1 - 2 * count[g].
        change = 2 * (open_with[: limit - n + 1] - open_with[n:]) + 2
        change[0] = 1 - 2 * open_with[n]
        change[open_with[n:] == 0] = never
        left = int(change.argmin())
        if change[left] == never:
            left = limit - n
            at, started = started, started + 1
        else:
            at = having[left + n].pop()
            open_with[left + n] -= 1
        number[i], offset[i] = at, limit - n - left
        if left:
            having[left].append(at)
            open_with[left] += 1
    return number, offset
