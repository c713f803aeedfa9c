"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Each model knows how many different words precede a word in texts of its class,
and in how many of them a pair of words stands. Counts are discounted, and the
discounted part is filled up from counts that both classes share: a word's from
the share that the class has in all of them, a pair's from the class's share in
its second word. How far a class's own count is believed at all depends on how
far it lies from that expectation, so one or two chance finds of a rare
expression hardly count and many of them count in full, without a threshold.

A text's features are the difference of the two log-likelihoods per word, over
the whole text and over its most toxic stretch; a logistic curve fitted on
labelled texts that the models haven't counted turns them into a score.

Every word and pair has counts of its own, in tables that grow with the
corpus. The most frequent values are in a table of bounded size that every task
holds, all others are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candela.llm.bitmaps import flagged, key_bitmap, may_be_in
from candela.llm.common import small_batches, staged, text_blocks
from candela.llm.shingles import mix, word_keys
from candela.llm.token_counts import _least_frequency

#: Pairs that a task gathers before it passes their counts on.
GATHERED = 2_000_000
#: Words, at most, that have a number of their own while pairs are counted.
COMMON = 2**18
#: Parts over which the pairs of a common word are spread.
SPREAD = 16
DISCOUNT = 0.75
#: Standard deviations from the expected count at which half of what a word, or a pair, says is believed.
BELIEVED_WORD, BELIEVED_PAIR = 6.0, 12.0
#: Words of the stretch that is scored on its own.
STRETCH = 6
#: Labelled texts per class, at most, on which the curve is fitted.
CURVE_ROWS = 6_000
CURVE_PARTS = 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[: ord("0")] = _SEPARATOR[ord(":") : ord("A")] = _SEPARATOR[ord("[") : ord("a")] = True
_SEPARATOR[ord("{") : 128] = True


def _words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Hashes of the words of each text, ASCII letters in lower case, without ASCII punctuation."""
    encoded = [t.encode() if t else b"" for t in texts]
    starts, words = word_keys(np.frombuffer(b" ".join(encoded) + b" ", np.uint8), _SEPARATOR)
    ends = np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded]))
    yield from np.split(words, ends[:-1])


def _after(words: np.ndarray) -> np.ndarray:
    """The word before each word; 0 before the first."""
    return np.concatenate([[np.uint64(0)], words[:-1]]).astype(np.uint64)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Keys of each word together with the one before it."""
    return mix(mix(_after(words)) + words)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a block each word stands."""
    for block in text_blocks(batches):
        words = [np.unique(w) for w in _words(block.column("text").to_pylist())]
        word, n = np.unique(np.concatenate(words), return_counts=True)
        yield pa.record_batch({"word": word.view(np.int64), "n": n})


def _common_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that most of ``texts(text)`` hold, at most ``COMMON``."""
    words = texts.select("text").mapInArrow(_vocabulary, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    with small_batches(texts.sparkSession):
        words = words.where("n > 1").orderBy(F.desc("n")).limit(COMMON).select("word").toArrow()
    return np.sort(words.column("word").to_numpy().view(np.uint64))


def _packed(common: np.ndarray, word: np.ndarray, before: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> bytes:
    """Counted pairs, sorted by ``word``, in about a quarter of their size: common words by number, others by hash."""
    numbers, others = [], []
    for keys in (word, before):
        at = np.searchsorted(common, keys)
        known = np.append(common, np.uint64(0))[at] == keys
        numbers.append((2 * at + known).astype(np.uint32))
        others.append(keys[~known])
    numbers[0] = np.diff(numbers[0], prepend=np.uint32(0))
    numbers = np.concatenate([*numbers, ordinary.astype(np.uint32), toxic.astype(np.uint32)])
    # Most high bytes are zero, so bytes of equal weight stand together.
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes() + np.concatenate(others).tobytes(), 1)


def _unpacked(common: np.ndarray, n: int, packed: bytes) -> list[np.ndarray]:
    """The four arrays of ``n`` pairs that ``_packed`` took."""
    data = np.frombuffer(zlib.decompress(packed), np.uint8)
    numbers = np.ascontiguousarray(data[: 16 * n].reshape(4, -1).T).view(np.uint32).reshape(4, n)
    others = np.frombuffer(data[16 * n :].tobytes(), np.uint64)
    out = []
    for number in (np.cumsum(numbers[0], dtype=np.uint32), numbers[1]):
        keys, known = np.append(common, np.uint64(0))[number >> 1], number & 1 == 1
        unknown = n - np.count_nonzero(known)
        keys[~known], others = others[:unknown], others[unknown:]
        out.append(keys)
    return [*out, *numbers[2:].astype(np.int64)]


def _summed(word: np.ndarray, before: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Each different pair once: its key, second and first word, and the sums of its counts."""
    pair, at, group = np.unique(mix(mix(before) + word), return_index=True, return_inverse=True)
    return [pair, word[at], before[at], *(np.bincount(group, c, len(pair)).astype(np.int64) for c in counts)]


def _count(held, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many ordinary and toxic texts each pair stands, packed by part.

    A part holds a range of words. Those of ``held`` may stand in very many
    pairs and are spread over SPREAD parts by the word before.
    """

    def packed(gathered: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        common = held.value
        _, word, before, ordinary, toxic = _summed(*map(np.concatenate, zip(*gathered, strict=True)))
        part = (word >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        spread = np.where(np.isin(word, common), before, word << np.uint64(32)) >> np.uint64(32)
        part = part * np.uint64(SPREAD) + (spread * np.uint64(SPREAD) >> np.uint64(32))
        order = np.lexsort((before, word, part))
        blocks = np.split(order, np.flatnonzero(np.diff(part[order])) + 1)
        data = [_packed(common, *(c[i] for c in (word, before, ordinary, toxic))) for i in blocks]
        return pa.record_batch(
            {"part": part[[i[0] for i in blocks]].astype(np.int32), "n": np.array([*map(len, blocks)], np.int32), "packed": data}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for block in text_blocks(batches):
            for toxic, words in zip(block.column("toxic").to_pylist(), _words(block.column("text").to_pylist()), strict=True):
                at = np.unique(_pairs(words), return_index=True)[1]
                if len(at):
                    gathered.append((words[at], _after(words)[at], np.full(len(at), 1 - toxic, np.int8), np.full(len(at), toxic, np.int8)))
                size += len(at)
            if size > GATHERED:
                yield packed(gathered)
                gathered, size = [], 0
        if gathered:
            yield packed(gathered)

    return run


def _merge(held) -> Callable[[pa.Table], pa.Table]:
    """The counts of a part's pairs, if two or more texts hold them, and of all different words before each word.

    The latter are rows without a ``pair``.
    """

    def run(part: pa.Table) -> pa.Table:
        blocks = zip(part.column("n").to_pylist(), part.column("packed").to_pylist(), strict=True)
        columns = zip(*(_unpacked(held.value, n, packed) for n, packed in blocks), strict=True)
        pair, word, _, ordinary, toxic = _summed(*map(np.concatenate, columns))
        words, of = np.unique(word, return_inverse=True)
        preceding = [np.bincount(of, c > 0, len(words)).astype(np.int64) for c in (ordinary, toxic)]
        often = ordinary + toxic > 1
        joined = lambda a, b: pa.chunked_array([pa.array(a), b])
        return pa.table(
            {
                "pair": joined(pair[often].view(np.int64), pa.nulls(len(words), pa.int64())),
                "word": joined(word[often].view(np.int64), pa.array(words.view(np.int64))),
                "ordinary": joined(ordinary[often], pa.array(preceding[0])),
                "toxic": joined(toxic[often], pa.array(preceding[1])),
            }
        )

    return run


def _value(ordinary: Column, toxic: Column, share: Column, believed: float) -> Column:
    """Log-likelihood difference of an expression of which the shared counts expect the toxic ``share`` in toxic texts."""
    n = ordinary + toxic
    filled = lambda count, part: (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * part) / (n * part)
    apart = F.pow((toxic - n * share) / F.sqrt(n * share * (1 - share)), 4)
    # In tenths, exact enough for sums over several words, a text's values take a byte each.
    return F.round(F.log(filled(toxic, share) / filled(ordinary, 1 - share)) * apart / (apart + believed**4), 1)


def _evidence(texts: DataFrame, common: np.ndarray = np.empty(0, np.uint64), parts: int = 4) -> DataFrame:
    """``(key, value, n)`` of the words and pairs in ``texts(toxic, text)``.

    ``value`` is the log-likelihood difference, a pair's being what it adds to its second word's.
    ``common`` words take less room on the way and ``parts`` bounds what a task merges at once; neither changes a value.
    """
    held = texts.sparkSession.sparkContext.broadcast(common)
    counts = texts.mapInArrow(_count(held, parts), "part int, n int, packed binary").groupBy("part")
    counts = staged(counts.applyInArrow(_merge(held), "pair long, word long, ordinary long, toxic long"), "pair-counts")
    n = F.col("ordinary") + F.col("toxic")

    words = counts.where("pair is null").groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    totals = counts.where("pair is null").agg(F.sum("ordinary"), F.sum("toxic")).first()
    ordinary, toxic = (float(k or 0) + 1 for k in totals)
    share = F.lit(toxic / (ordinary + toxic))
    words = words.select("word", n.alias("n"), _value(F.col("ordinary"), F.col("toxic"), share, BELIEVED_WORD).alias("value"))
    words = staged(words.where("value <> 0"), "telling-words")

    # A pair is expected in toxic texts as often as its second word makes likely. In a single text it says no more than that word.
    odds = F.exp(F.coalesce("value", F.lit(0.0))) * (toxic / ordinary)
    pairs = counts.where("pair is not null").join(words.drop("n"), "word", "left").withColumn("share", odds / (1 + odds))
    pairs = pairs.select(
        F.col("pair").alias("key"), _value(F.col("ordinary"), F.col("toxic"), F.col("share"), BELIEVED_PAIR).alias("value"), n.alias("n")
    )
    words = words.select(F.col("word").alias("key"), "value", "n")
    return staged(words.union(pairs).where("value <> 0"), "toxicity-evidence")


PLACES = "row long, found binary, rest array<struct<at: int, key: long>>"


def _look_up(held) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the task's table says about each word of a text, in tenths, and the keys of words and pairs to be joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value, others = held.value
        number = TaskContext.get().partitionId() << 33
        for block in text_blocks(batches):
            found, rest_at, rest = [], [], []
            for words in _words(block.column("text").to_pylist()):
                keys, place = np.concatenate([words, _pairs(words)]), np.tile(np.arange(len(words)), 2)
                i = np.searchsorted(known, keys)
                hit = known[i] == keys
                open_ = ~hit & flagged(others, keys)
                tenths = np.rint(10 * np.bincount(place[hit], value[i[hit]], len(words)))
                found.append(np.clip(tenths, -127, 127).astype(np.int8).tobytes())
                rest_at.append(place[open_])
                rest.append(keys[open_].view(np.int64))
            ends = np.cumsum([0, *map(len, rest)]).astype(np.int32)
            flat = [pa.array(np.concatenate(rest_at).astype(np.int32)), pa.array(np.concatenate(rest))]
            out = block.drop_columns(["text"])
            out = out.append_column("row", pa.array(range(number, number + len(found)), pa.int64()))
            out = out.append_column("found", pa.array(found, pa.binary()))
            yield out.append_column("rest", pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(flat, ["at", "key"])))
            number += len(found)

    return run


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean difference over all words of a text, and over the stretch where it is largest."""
    for batch in batches:
        features = np.zeros((batch.num_rows, 2))
        for k, (found, more) in enumerate(zip(batch.column("found").to_pylist(), batch.column("more").to_pylist(), strict=True)):
            values = np.frombuffer(found, np.int8) / 10
            for joined in more or ():
                values[joined["at"]] += joined["value"]
            if len(values):
                sums = np.concatenate([[0.0], np.cumsum(values)])
                n = min(STRETCH, len(values))
                features[k] = sums[-1] / len(values), (sums[n:] - sums[:-n]).max() / STRETCH
        rest = batch.drop_columns(["found", "more"])
        yield rest.append_column("mean", pa.array(features[:, 0])).append_column("peak", pa.array(features[:, 1]))


class ToxicityModel:
    """Log-likelihood differences of words and pairs, and the curve that turns a text's features into a score."""

    def __init__(self, evidence: DataFrame):
        frequent = F.col("n") >= _least_frequency(evidence)
        self.rare = evidence.where(~frequent).select("key", "value")
        with small_batches(evidence.sparkSession):
            table = evidence.where(frequent).select("key", "value").toArrow()
        keys = table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        # The last entry ends the table; it adds nothing to a word that has its key.
        known = np.append(keys[order], np.uint64(2**64 - 1)), np.append(table.column("value").to_numpy()[order], 0.0)
        self.held = evidence.sparkSession.sparkContext.broadcast((*known, key_bitmap(self.rare)))
        self.curve = np.zeros(3)

    def features(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``mean`` and ``peak`` in place of ``text``."""
        kept = docs.drop("text").schema
        with_places = StructType([*kept, *StructType.fromDDL(PLACES)])
        rows = staged(docs.select(*kept.names, "text").mapInArrow(_look_up(self.held), with_places), "known-values")
        more = rows.select("row", F.explode("rest").alias("r")).select("row", "r.*").join(self.rare, "key")
        more = more.groupBy("row").agg(F.collect_list(F.struct("at", "value")).alias("more"))
        # Few texts have anything left to join; the others stay where they are.
        is_open = F.size("rest") > 0
        joined = rows.where(is_open).join(more, "row", "left").select(*kept.names, "found", "more")
        rows = rows.where(~is_open).select(*kept.names, "found", F.lit(None).cast(more.schema["more"].dataType).alias("more")).union(joined)
        return rows.mapInArrow(_features, StructType([*kept, *StructType.fromDDL("mean double, peak double")]))

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton steps, lightly held towards zero."""
        x = np.column_stack([features, np.ones(len(features))])
        w, hold = np.zeros(x.shape[1]), np.diag([1e-3] * x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (p - toxic) + hold @ w)
        self.curve = w

    def score(self) -> Column:
        """The score of a row with ``mean`` and ``peak``."""
        mean, peak, base = map(float, self.curve)
        z = F.col("mean") * mean + F.col("peak") * peak + base
        return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))))


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their labels; those without one aren't shuffled."""
    return docs.select("doc_id", "text").where(may_be_in(labels, "doc_id")).join(labels, "doc_id")


def train_toxicity(docs: DataFrame, labels: DataFrame, counted: Column) -> ToxicityModel:
    """A model from the rows of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    The curve is fitted on up to ``CURVE_ROWS`` labelled rows of each class
    where ``counted(doc_id)`` doesn't hold; all other labelled rows are
    counted. Rows without a label or an id are left out. Without labels every
    score is 0.5.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = Window.partitionBy("toxic", "part").orderBy(F.xxhash64("doc_id"))
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(CURVE_PARTS))
    some = labels.where(~counted).withColumn("part", part).withColumn("n", F.row_number().over(order))
    some = staged(some.where(F.col("n") <= CURVE_ROWS // CURVE_PARTS).select("doc_id", "toxic"), "curve-labels")
    # Once written, few labels are broadcast by their size, and no text is shuffled.
    others = staged(labels.join(some.select("doc_id"), "doc_id", "left_anti"), "counted-labels")
    curve = _labelled(docs, some).select("toxic", "text")
    # More text needs more parts to keep each small; their number grows slower, as a task writes a block for each.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size**0.5) // 1000
    model = ToxicityModel(_evidence(_labelled(docs, others).select("toxic", "text"), _common_words(curve), parts))
    rows = model.features(curve).toPandas()
    if rows["toxic"].nunique() == 2:
        model.fit(rows[["mean", "peak"]].to_numpy(), rows["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; null and empty texts score like neutral ones."""
    rows = model.features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return rows.select("doc_id", model.score().alias("score"))
