"""Token counts of documents without producing their token ids.

A tokenizer never merges across white space, so a text's count is the sum over
its pre-tokens, and a pre-token's count is the same wherever it stands. The
tokenizer therefore runs once per distinct pre-token of the corpus. Documents
are reduced to pre-token frequencies and joined with those counts: the most
frequent pre-tokens through a table of bounded size that every task holds, all
others through a shuffled join, where by then no key is frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import staged, text_blocks
from candela.llm.tokens import encode, load_encoding

#: White space as the tokenizer sees it.
_S = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PRE_TOKEN = re.compile(f" ?[^{_S}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
#: Size of the table in every task: entries, and bytes of an entry's text.
FREQUENT, FREQUENT_BYTES = 500_000, 32
#: Distinct pre-tokens that a task gathers before it passes their frequencies on.
GATHERED = 500_000


def frequencies(text: str | None, special: frozenset[str]) -> Counter:
    """How often each pre-token occurs in a text. Special strings are pre-tokens of their own."""
    parts, found = [text or ""], Counter()
    for s in special:
        if text and s in text:
            found[s] = sum(p.count(s) for p in parts)
            parts = [q for p in parts for q in p.split(s)]
    for p in parts:
        found.update(PRE_TOKEN.findall(p))
    return found


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs(doc_id, text)``.

    ``vocabulary`` is the path of a ``tokenizers`` file that executors can
    read; counts are that library's, without added tokens. A null text counts
    as empty and has no tokens. Repeated rows are counted separately.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    special = frozenset(load_encoding(vocabulary).special_tokens_set)
    lexicon = docs.select("text").mapInArrow(_gather(special), "piece string, n long")
    lexicon = lexicon.groupBy("piece").agg(F.sum("n").alias("n"))
    lexicon = staged(lexicon.mapInArrow(_count(vocabulary), "piece string, n long, tokens long"), "lexicon")

    short = F.octet_length("piece") <= FREQUENT_BYTES
    least = _least_frequency(lexicon.where(short))
    frequent = short & (F.col("n") >= least)
    table = lexicon.where(frequent).select("piece", "tokens").toArrow()
    known = spark.sparkContext.broadcast(
        dict(zip(table.column("piece").to_pylist(), table.column("tokens").to_pylist(), strict=True))
    )
    rows = staged(
        docs.mapInArrow(
            _sum_known(known, special),
            "row long, doc_id long, n_bytes long, known long, rest array<struct<piece: string, n: long>>",
        ),
        "known-counts",
    )
    rest = rows.select("row", F.explode("rest").alias("r")).select("row", "r.piece", F.col("r.n").alias("times"))
    rest = rest.join(lexicon.where(~frequent).select("piece", "tokens"), "piece")
    rest = rest.groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more"))
    total = F.col("known") + F.coalesce("more", F.lit(0))
    return (
        rows.select("row", "doc_id", "n_bytes", "known")
        .join(rest, "row", "left")
        .select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))
    )


def _least_frequency(lexicon: DataFrame) -> int:
    """The smallest power of two that at most FREQUENT pre-tokens reach."""
    powers = lexicon.groupBy(F.floor(F.log2("n")).cast("int").alias("p")).count().collect()  # 64 rows at most
    reached, least = 0, 2**62
    for p, n in sorted(powers, reverse=True):
        reached += n
        if reached > FREQUENT:
            break
        least = 2**p
    return least


def _gather(special: frozenset[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for block in text_blocks(batches):
            for text in block.column("text").to_pylist():
                found.update(frequencies(text, special))
            if len(found) > GATHERED:
                yield pa.record_batch({"piece": pa.array(found.keys(), pa.string()), "n": pa.array(found.values())})
                found = Counter()
        yield pa.record_batch({"piece": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    return run


def _count(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            counts = [len(encode(encoding, p)) for p in batch.column("piece").to_pylist()]
            yield batch.append_column("tokens", pa.array(counts, pa.int64()))

    return run


def _sum_known(known, special: frozenset[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct({"piece": pa.string(), "n": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = known.value.get, TaskContext.get().partitionId() << 33
        for block in text_blocks(batches):
            texts, sums, rest = block.column("text").to_pylist(), [], []
            for text in texts:
                total, others = 0, []
                for piece, n in frequencies(text, special).items():
                    if (k := tokens(piece)) is None:
                        others.append({"piece": piece, "n": n})
                    else:
                        total += k * n
                sums.append(total)
                rest.append(others)
            yield pa.record_batch(
                {
                    "row": pa.array(range(number, number + len(texts)), pa.int64()),
                    "doc_id": block.column("doc_id"),
                    "n_bytes": pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
                    "known": pa.array(sums, pa.int64()),
                    "rest": pa.array(rest, kind),
                }
            )
            number += len(texts)

    return run
