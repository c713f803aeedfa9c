"""Personal data in texts: direct identifiers by pattern, and the terms that give them away.

An address or number names somebody; a word that the corpus shows in the same
texts as that address names them too. For each identifier and each term that
share a text the corpus says how much the term tells about the identifier:
their pointwise mutual information as a share of the identifier's own
information content, less where little evidence speaks for it. A text is one
piece of evidence, shared among its rare words: a lone name beside an address
gives it away, ten unusual words beside it do not. Terms above a threshold are
disclosing wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.bitmaps import flagged, key_bitmap
from candela.llm.common import staged, text_blocks

KINDS = ("email", "ip", "card", "phone", "term")
#: The digit patterns can only begin where no digit stands before; saying so keeps long digit runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGIT = re.compile(r"[0-9]")
TERM = re.compile(r"[^\W\d_]{2,}")
#: With n texts' worth of evidence, n / (n + DOUBT) of what a term tells is believed.
DOUBT = 0.5


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every identifier, by kind, then start; offsets in code points."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            found.append(("email", start, done))
        at = text.find("@", host.end() if host else at + 1)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(DIGIT.findall(m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return found


def merged(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """``spans`` by start, overlapping ones as one of the first one's kind."""
    out: list[tuple[str, int, int]] = []
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if out and start < out[-1][2]:
            out[-1] = (*out[-1][:2], max(end, out[-1][2]))
        else:
            out.append((kind, start, end))
    return out


def _terms(text: str, spans: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """Terms outside of all identifiers."""
    taken = iter([*merged(spans), ("", inf, inf)])
    _, start, end = next(taken)
    for m in TERM.finditer(text):
        while end <= m.start():
            _, start, end = next(taken)
        if m.end() <= start:
            yield m


def _keys(words) -> np.ndarray:
    """Keys of strings, as Spark's ``xxhash64`` gives them."""
    return np.array([xxhash.xxh64_intdigest(w, seed=42) for w in words], np.uint64)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the distinct identifiers and terms of each text that has an identifier."""
    for block in text_blocks(batches):
        found = []
        for text in block.column("text").to_pylist():
            if text and (spans := identifiers(text)):
                entities = _keys({text[a:b].lower() for _, a, b in spans})
                terms = _keys({m[0].lower() for m in _terms(text, spans)})
                found.append((_keys([text]).view(np.int64)[0], entities.view(np.int64), terms.view(np.int64)))
        content, entities, terms = zip(*found, strict=True) if found else ((), (), ())
        keys = pa.list_(pa.int64())
        yield pa.record_batch(
            {"content": pa.array(content, pa.int64()), "entities": pa.array(entities, keys), "terms": pa.array(terms, keys)}
        )


def _texts_with(bitmap) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many texts hold each word that the bitmap may flag."""

    def counted(found: Counter) -> pa.RecordBatch:
        keys = _keys(found)
        keep = flagged(bitmap.value, keys)
        return pa.record_batch({"key": keys[keep].view(np.int64), "n": np.array(list(found.values()), np.int64)[keep]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for block in text_blocks(batches) if bitmap.value.any() else ():
            for text in block.column("text").to_pylist():
                found.update({w.lower() for w in TERM.findall(text or "")})
            if len(found) > 500_000:
                yield counted(found)
                found = Counter()
        yield counted(found)

    return run


def _rare(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many terms of each text are not among the frequent ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("terms")
            common = np.append(0, np.cumsum(flagged(frequent.value, terms.flatten().to_numpy().view(np.uint64))))
            ends = np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy()))
            rare = np.diff(ends) - np.diff(common[ends])
            yield batch.append_column("rare", pa.array(rare, pa.int64()))

    return run


def _mark(bitmap, kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Identifiers of each text, and the places of terms that the bitmap may flag."""
    span = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
    place = pa.list_(pa.struct({"key": pa.int64(), "start": pa.int64(), "end": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for block in text_blocks(batches):
            texts = [t or "" for t in block.column("text").to_pylist()]
            spans = [identifiers(t) for t in texts]
            words = [set(TERM.findall(t)) for t in texts]
            every = list(set().union(*words))
            keys = _keys(w.lower() for w in every)
            wanted = {every[i]: int(keys[i : i + 1].view(np.int64)[0]) for i in np.flatnonzero(flagged(bitmap.value, keys))}
            places = [
                [{"key": wanted[m[0]], "start": m.start(), "end": m.end()} for m in _terms(t, s) if m[0] in wanted]
                if not w.isdisjoint(wanted)
                else []
                for t, s, w in zip(texts, spans, words, strict=True)
            ]
            out = block.select(["doc_id", *kept]).append_column("row", pa.array(range(number, number + len(texts)), pa.int64()))
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in spans]
            yield out.append_column("spans", pa.array(spans, span)).append_column("places", pa.array(places, place))
            number += len(texts)

    return run


SPANS = "array<struct<kind: string, start: long, end: long>>"
PLACES = "array<struct<key: long, start: long, end: long>>"


def disclosing_terms(docs: DataFrame, disclosure: float) -> DataFrame:
    """The ``key`` of every term that gives an identifier of ``docs(text)`` away."""
    texts = docs.select("text").mapInArrow(_together, "content long, entities array<long>, terms array<long>")
    # Copies of one text count as often as they occur, but are evidence only once.
    texts = texts.groupBy("content").agg(
        F.first("entities").alias("entities"), F.first("terms").alias("terms"), F.count("*").alias("times")
    )
    texts = staged(texts, "texts-with-identifiers")
    # How many texts hold a term anywhere; only words that may stand beside an identifier leave the task.
    terms = docs.sparkSession.sparkContext.broadcast(key_bitmap(texts.select(F.explode("terms").alias("key"))))
    common = docs.select("text").mapInArrow(_texts_with(terms), "key long, n long")
    common = staged(common.groupBy("key").agg(F.sum("n").alias("of_term")), "term-counts")
    total = float(max(docs.count(), 1))
    # A word is rare if it could disclose an identifier that stands in one text.
    frequent = docs.sparkSession.sparkContext.broadcast(key_bitmap(common.where(F.col("of_term") > total ** (1 - disclosure))))
    texts = texts.mapInArrow(_rare(frequent), T.StructType([*texts.schema.fields, T.StructField("rare", T.LongType())]))

    # Identifiers that stand in the same texts are judged as one, so a long list of them costs no more than one.
    held = texts.select("content", "times", F.explode("entities").alias("entity"))
    groups = held.groupBy("entity").agg(
        F.sum("times").alias("of_entity"), F.bit_xor("content").alias("a"), F.bit_xor(F.xxhash64("content")).alias("b")
    )
    groups = groups.select("entity", "of_entity", F.xxhash64("a", "b", "of_entity").alias("group"))
    of_text = held.join(groups, "entity").select("content", "group", "of_entity").distinct()
    near = texts.select("content", "times", "terms", "rare").join(of_text, "content")
    together = near.select("times", "rare", "group", "of_entity", F.explode("terms").alias("key"))
    together = together.groupBy("group", "of_entity", "key").agg(
        F.sum("times").alias("both"), F.round(F.sum(1 / F.greatest("rare", F.lit(1))), 6).alias("seen")
    )
    tells = F.log(total * F.col("both") / (F.col("of_term") * F.col("of_entity")))
    believed = tells * F.col("seen") / (F.col("seen") + DOUBT)
    telling = (tells > 0) & (believed >= disclosure * F.log(total / F.col("of_entity")))
    return staged(together.join(common, "key").where(telling).select("key").distinct(), "disclosing-terms")


def find_personal_data(docs: DataFrame, disclosure: float = 0.6) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    ``spans`` is an array of ``(kind, start, end)`` in code points, end
    exclusive, by kind (email, ip, card, phone, term), then start. A term is
    disclosing when it tells at least ``disclosure`` of what there is to know
    about an identifier in the same text, and is then marked in all texts.
    The fewer different texts show the two together, and the more rare words
    those hold, the more it has to tell. Terms are words of two letters or more.
    Null and empty texts have no spans; repeated rows are separate documents.
    """
    return _marked(docs, disclosure, [])


def generalise_personal_data(docs: DataFrame, disclosure: float = 0.6) -> DataFrame:
    """``(doc_id, text, spans)``: texts in which the kind, as in ``[email]``, stands for each identifier and disclosing term.

    ``spans`` are those of ``find_personal_data`` and refer to the original text.
    """
    return _marked(docs, disclosure, ["text"]).mapInArrow(_generalise, f"doc_id long, text string, spans {SPANS}")


def _generalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            parts, done = [], 0
            for kind, start, end in merged([(s["kind"], s["start"], s["end"]) for s in spans]):
                parts += [texts[i][done:start], f"[{kind}]"]
                done = end
            if parts:
                texts[i] = "".join([*parts, texts[i][done:]])
        yield pa.record_batch(
            {"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "spans": batch.column("spans")}
        )


def _marked(docs: DataFrame, disclosure: float, kept: list[str]) -> DataFrame:
    """``doc_id``, the columns ``kept`` and ``spans`` of every row."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    telling = disclosing_terms(docs, disclosure)
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(telling))
    columns = ["doc_id long", *(f"{c} string" for c in kept), "row long", f"spans {SPANS}", f"places {PLACES}"]
    rows = staged(docs.mapInArrow(_mark(bitmap, kept), ", ".join(columns)), "identifiers")
    added = (
        rows.select("row", F.explode("places").alias("p"))
        .select("row", "p.*")
        .join(telling, "key")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms"))
    )
    return rows.join(added, "row", "left").select(
        "doc_id", *kept, F.concat("spans", F.coalesce("terms", F.expr(f"cast(array() as {SPANS})"))).alias("spans")
    )
