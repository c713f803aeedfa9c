"""Language identification that fuses everything known about a text in Bayes' rule.

The text itself gives a likelihood per language from its byte trigrams. The
language that its markup declares is evidence of known reliability. The place
it comes from gives the prior: how the other texts of the same host, of the
same address suffix and of the whole table are distributed, each level
smoothed by the next. Priors come from a grouped aggregation over all rows.
A text that no language explains better than evenly spread characters do is
of unknown language.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import restored, small_batches, staged, text_blocks

UNKNOWN = "und"
SLOTS = 1 << 16
#: Labelled texts per language, about, from which the trigram model is fitted.
MODEL_TEXTS = 1000
#: Declared languages are taken to be right this often.
DECLARED_RIGHT = 0.9
#: Neighbouring trigrams repeat each other's evidence; it counts for this share, up to so many of them.
SHARE, EVIDENCE = 0.3, 400
#: How many texts' worth of weight the next wider level has in a prior.
PRIOR_WEIGHT = 5.0

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32  # whatever isn't a letter ends a word

#: What begins a stretch that isn't text, and what ends it; other tags end at the next ">".
HIDDEN = re.compile(r"<(?:(!--)|(script\b)|(style\b))", re.I)
ENDS = [re.compile(p, re.I) for p in (r"-->", r"</script\s*>", r"</style\s*>")]
#: Python refuses to read decimal numbers of many thousand digits; no character has one.
ENDLESS_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


def visible_text(html: str | None) -> str:
    """An HTML page without its tags, comments, scripts and styles.

    A "<" that nothing closes is text. The time grows in line with the page's
    length, also where markup is broken: an end that was once looked for in
    vain isn't looked for again.
    """
    html = html or ""
    parts, at, ends = [], 0, list(ENDS)
    while (start := html.find("<", at)) >= 0:
        parts.append(html[at:start])
        at = 0
        if hidden := HIDDEN.match(html, start):
            kind = hidden.lastindex - 1
            if ends[kind]:
                end = ends[kind].search(html, hidden.end())
                at = end.end() if end else 0
                ends[kind] = ends[kind] if end else None
        at = at or html.find(">", start) + 1
        if not at:
            at = start
            break
    return unescape(ENDLESS_REFERENCE.sub("\ufffd", " ".join([*parts, html[at:]])))


def _trigrams(text: str | None) -> np.ndarray:
    """Slots of the trigrams of a text's letters, with one blank between words."""
    b = _FOLD[np.frombuffer((text or "").encode(), np.uint8)]
    b = b[np.concatenate([[True], (b[1:] != 32) | (b[:-1] != 32)])] if len(b) else b
    slot = (b[:-2] * np.uint32(2654435761) + b[1:-1] * np.uint32(40503) * np.uint32(257) + b[2:] * np.uint32(97)) if len(b) > 2 else b[:0]
    slot = slot[(b[:-2] != 32) | (b[1:-1] != 32) | (b[2:] != 32)] if len(b) > 2 else slot
    return (slot ^ (slot >> np.uint32(15))) & np.uint32(SLOTS - 1)


def trigram_counts(texts: Iterable[str | None]) -> np.ndarray:
    """How often each trigram slot occurs in ``texts``."""
    counts = np.zeros(SLOTS, np.int64)
    for text in texts:
        counts += np.bincount(_trigrams(text), minlength=SLOTS)
    return counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for block in text_blocks(batches):
        for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist(), strict=True):
            counts[lang] = counts.get(lang, 0) + trigram_counts([text])
    for lang, found in counts.items():
        slots = np.flatnonzero(found)
        yield pa.record_batch({"lang": [lang] * len(slots), "slot": slots, "n": found[slots]})


class LanguageModel:
    """Log-probability of each trigram slot in each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        counts = np.array([counts[k] for k in self.languages]).reshape(len(self.languages), SLOTS)
        spread = 0.05
        self.log = np.log((counts + spread) / (counts.sum(axis=1, keepdims=True) + spread * SLOTS)).astype(np.float32)
        #: What a trigram of no language is worth: drawn from a few thousand common slots.
        self.unknown = np.float32(-np.log(SLOTS / 8))

    def evidence(self, text: str | None) -> list[float]:
        """Log-likelihood of a text in each language and, last, in none; all 0 without letters."""
        slots = _trigrams(text)
        if not len(slots):
            return [0.0] * (len(self.languages) + 1)
        mean = np.append(self.log[:, slots].mean(axis=1), self.unknown)
        return ((mean - mean.max()) * SHARE * min(len(slots), EVIDENCE)).tolist()


def train_language_model(texts: DataFrame, languages: tuple[str, ...]) -> LanguageModel:
    """A model from about ``MODEL_TEXTS`` different texts of ``texts(text, lang)`` per language, drawn by hash.

    Copies of a text count once. Tasks count the trigrams, so what the driver
    receives doesn't depend on how many or how long the texts are.
    """
    texts = texts.where(F.col("lang").isin(*languages) & (F.octet_length("text") > 0))
    texts = texts.select("lang", "text", F.xxhash64("text").alias("hash"))
    held = texts.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    share = F.lit(0.0)
    for r in held:
        share = F.when(F.col("lang") == r.lang, MODEL_TEXTS / r.texts).otherwise(share)
    drawn = texts.where(F.shiftrightunsigned("hash", 11) / F.lit(float(2**53)) < share).dropDuplicates(["lang", "hash"])
    counted = drawn.select("lang", "text").mapInArrow(_count_by_language, "lang string, slot long, n long")
    counts = {k: np.zeros(SLOTS, np.int64) for k in languages}
    with small_batches(texts.sparkSession):
        found = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    for lang, of_lang in found.groupby("lang"):
        counts[lang][of_lang["slot"]] = of_lang["n"]
    return LanguageModel(counts)


def identify_languages(rows: DataFrame, model: LanguageModel, markup: bool = False) -> DataFrame:
    """``(id, lang, probability)`` for every row of ``rows(id, text, declared, host, suffix)``.

    With ``markup``, ``text`` is HTML. ``declared`` counts only if it names a
    language of the model; ``host`` and ``suffix`` may be null, which leaves
    the next wider prior. Null texts and texts without letters have the
    language ``und``, with probability 1. Repeated rows are judged alike.
    """
    held = rows.sparkSession.sparkContext.broadcast(vars(model))
    n = len(model.languages)
    seen = staged(
        rows.select("id", "text", "declared", "host", "suffix").mapInArrow(
            _evidence(held, markup), "id long, declared int, host string, suffix string, evidence array<double>"
        ),
        "language-evidence",
    )
    # Texts vote with what they say by themselves; a host's votes are topped up from its suffix, those from all.
    weight = F.transform("evidence", lambda e: F.exp(e))
    vote = lambda k: weight[k] / F.aggregate(weight, F.lit(0.0), lambda a, b: a + b)
    votes = seen.where(F.col("evidence") != F.array_repeat(F.lit(0.0), n + 1)).select(
        "host", "suffix", *[vote(k).alias(f"v{k}") for k in range(n + 1)]
    )
    by_host = staged(votes.groupBy("suffix", "host").agg(*[F.sum(f"v{k}").alias(f"v{k}") for k in range(n + 1)]), "hosts")
    by_suffix = by_host.groupBy("suffix").agg(*[F.sum(f"v{k}").alias(f"s{k}") for k in range(n + 1)])
    top = by_host.agg(*[F.coalesce(F.sum(f"v{k}"), F.lit(0.0)) for k in range(n + 1)]).first()
    whole = [(t + 1.0) / (sum(top) + n + 1) for t in top]

    def smooth(prefix: str, wider: list) -> list:
        total = sum(F.coalesce(F.col(f"{prefix}{k}"), F.lit(0.0)) for k in range(n + 1))
        return [
            (F.coalesce(F.col(f"{prefix}{k}"), F.lit(0.0)) + PRIOR_WEIGHT * wider[k]) / (total + PRIOR_WEIGHT)
            for k in range(n + 1)
        ]

    suffixes = by_suffix.select("suffix", F.array(*smooth("s", [F.lit(w) for w in whole])).alias("wider"))
    hosts = by_host.join(suffixes, "suffix").select(
        "suffix", "host", F.array(*smooth("v", [F.col("wider")[k] for k in range(n + 1)])).alias("prior")
    )
    joined = seen.join(hosts, ["suffix", "host"], "left").join(suffixes, "suffix", "left")
    prior = F.coalesce("prior", "wider", F.array(*[F.lit(w) for w in whole]))
    wrong = (1 - DECLARED_RIGHT) / max(1, n - 1)
    post = [
        F.exp(F.col("evidence")[k])
        * prior[k]
        * F.when(F.col("declared").isNull() | F.lit(k == n), 1.0 / max(1, n)).when(F.col("declared") == k, DECLARED_RIGHT).otherwise(wrong)
        for k in range(n + 1)
    ]
    best = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(name).alias("lang")) for p, name in zip(post, [*model.languages, UNKNOWN], strict=True)]))
    empty = F.col("evidence") == F.array_repeat(F.lit(0.0), n + 1)
    return joined.select("id", best.alias("best"), sum(post).alias("all"), empty.alias("empty")).select(
        "id",
        F.when(F.col("empty"), UNKNOWN).otherwise(F.col("best.lang")).alias("lang"),
        F.when(F.col("empty"), 1.0).otherwise(F.col("best.p") / F.col("all")).alias("probability"),
    )


def _evidence(held, markup: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = restored(LanguageModel, held)
        place = {k: i for i, k in enumerate(model.languages)}
        for block in text_blocks(batches):
            texts = block.column("text").to_pylist()
            declared = [place.get((d or "")[:2].lower()) for d in block.column("declared").to_pylist()]
            yield pa.record_batch(
                {
                    "id": block.column("id"),
                    "declared": pa.array(declared, pa.int32()),
                    "host": block.column("host"),
                    "suffix": block.column("suffix"),
                    "evidence": pa.array(
                        [model.evidence(visible_text(t) if markup else t) for t in texts], pa.list_(pa.float64())
                    ),
                }
            )

    return run


def pages_evidence(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` as rows to identify: declared language, host and address suffix."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1))
    return pages.select(
        F.col("page_id").cast("long").alias("id"),
        F.col("html").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^<>]*\slang\s*=\s*[\"']?([A-Za-z]{2})", 1).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
