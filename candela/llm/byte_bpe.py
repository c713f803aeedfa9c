"""Token ids of whole texts under a byte-level BPE vocabulary, and texts back from their ids.

A long text is cut into overlapping chunks that tasks pre-tokenise side by
side. A pre-token depends only on what follows its start, so two neighbouring
chunks agree on everything after the first boundary that both have in their
overlap. There they are stitched: each chunk's ids run from the boundary that it
shares with the chunk before to the one that it shares with the chunk after.
A text of one chunk needs no stitching and never leaves its task.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.common import staged, text_blocks
from candela.llm.tokens import SPLIT

#: Characters of a chunk, and how many more of the text it shares with the next one.
CHUNK, OVERLAP = 65_536, 1_024
#: A boundary so close to a chunk's end may differ in the whole text, as a contraction such as 've takes three characters.
UNSURE = 3


def load_ranks(path: str, pattern: str = SPLIT) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 bytes and rank per line), without special tokens."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_documents(docs: DataFrame, ranks: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``.

    ``ranks`` is the path of a rank file that executors can read. Each match
    of the split pattern is encoded separately; special strings are ordinary
    text. A null or empty text has no ids. Repeated rows are encoded
    separately and other columns are ignored. ``chunk`` must be larger than
    ``overlap``.
    """
    if not 0 < overlap < chunk:
        raise ValueError("a chunk must be longer than its overlap")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    single = docs.where(~is_long).mapInArrow(_encode(ranks), "doc_id long, ids array<int>")
    return single.union(_encode_long(docs.where(is_long), ranks, chunk, overlap))


def _encode_long(docs: DataFrame, ranks: str, chunk: int, overlap: int) -> DataFrame:
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    chunks = rows.mapInArrow(_cut(chunk, overlap), "row long, doc_id long, part int, at long, text string")
    chunks = staged(chunks.repartition("row", "part"), "text-chunks")

    bounds = chunks.mapInArrow(_boundaries(chunk, overlap), "row long, part int, head array<long>, tail array<long>")
    in_order = Window.partitionBy("row").orderBy("part")
    shared = F.array_min(F.array_intersect(F.lag("tail").over(in_order), "head"))
    stitches = bounds.select("row", "part", F.when(F.col("part") == 0, F.lit(0).cast("long")).otherwise(shared).alias("start"))
    stitches = staged(
        stitches.select(
            "row",
            "part",
            "start",
            F.lead("start").over(in_order).alias("stop"),
            F.bool_and(F.col("start").isNotNull()).over(Window.partitionBy("row")).alias("stitched"),
        ),
        "stitches",
    )

    spans = chunks.join(stitches.where("stitched"), ["row", "part"])
    first = (F.col("start") - F.col("at") + 1).cast("int")
    length = F.coalesce(F.col("stop") - F.col("start"), F.char_length("text")).cast("int")
    spans = spans.select(F.struct("row", "doc_id", "part").alias("doc_id"), F.substring("text", first, length).alias("text"))
    pieces = spans.mapInArrow(_encode(ranks), "doc_id struct<row: long, doc_id: long, part: int>, ids array<int>")
    stitched = (
        pieces.groupBy("doc_id.row")
        .agg(F.first("doc_id.doc_id").alias("doc_id"), F.collect_list(F.struct("doc_id.part", "ids")).alias("parts"))
        .select("doc_id", F.flatten(F.transform(F.array_sort("parts"), lambda p: p.ids)).alias("ids"))
    )

    # Where two chunks share no boundary, as in a run of letters longer than the overlap, the text is encoded in one go.
    apart = chunks.join(stitches.where("part = 0 and not stitched").select("row"), "row")
    texts = apart.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts")
    )
    shortened = lambda p, i: F.when(i < F.size("parts") - 1, F.substring(p.text, 1, chunk)).otherwise(p.text)
    texts = texts.select("doc_id", F.array_join(F.transform("parts", shortened), "").alias("text"))
    return stitched.union(texts.mapInArrow(_encode(ranks), "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with ``decoded``, the bytes that the ids stand for, one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(ranks)
        tokens = {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}
        tokens = pa.array([tokens.get(i) for i in range(encoding.n_vocab)], pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()], dtype=np.int32)
            # The chosen tokens lie one behind the other, so a document's bytes are one stretch of theirs.
            found = tokens.take(ids.flatten())
            _, places, content = found.buffers()
            if len(found):
                ends = np.frombuffer(places, np.int32)[ends]
            decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), content])
            yield batch.append_column("decoded", decoded)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def _encode(ranks: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(ranks)
        for block in text_blocks(batches):
            texts = block.column("text").to_pylist()
            ids = [encoding.encode_to_numpy(text or "", disallowed_special=()) for text in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "ids": ids})

    return run


def _cut(chunk: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                # The last chunk holds more than an overlap, or it would repeat the end of the one before.
                for part, at in enumerate(range(0, max(1, len(text) - overlap), chunk)):
                    yield pa.record_batch(
                        {
                            "row": pa.array([row], pa.int64()),
                            "doc_id": pa.array([doc_id], pa.int64()),
                            "part": pa.array([part], pa.int32()),
                            "at": pa.array([at], pa.int64()),
                            "text": [text[at : at + chunk + overlap]],
                        }
                    )

    return run


def _boundaries(chunk: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pre-token boundaries of each chunk in the stretches that it shares with its neighbours.

    Only those after a character that is no white space: what white space
    belongs to depends on the character behind it, which a span ending there lacks.
    """
    split = regex.compile(SPLIT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for at, text in zip(batch.column("at").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ends = [m.end() for m in split.finditer(text)]
                ends = [e for e in ends if (e <= overlap or e > chunk) and e <= len(text) - UNSURE and not text[e - 1].isspace()]
                heads.append([at + e for e in ends if e <= overlap])
                tails.append([at + e for e in ends if e > chunk])
            positions = pa.list_(pa.int64())
            yield pa.record_batch(
                {
                    "row": batch.column("row"),
                    "part": batch.column("part"),
                    "head": pa.array(heads, positions),
                    "tail": pa.array(tails, positions),
                }
            )

    return run
