"""Byte-pair encoding, importance resampling and hard negatives against brute force. All texts and vectors are made up."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import hard_negatives
from candela.llm.byte_bpe import decode_documents, encode_documents, load_ranks
from candela.llm.hard_negatives import from_planes, mine_hard_negatives, scores, subset_sums, to_planes
from candela.llm.resampling import resample

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no rank file")


@needs_ranks
def test_stitched_chunks_encode_like_the_whole_text(spark):
    rng = random.Random(8)
    parts = ["we've", "'", "it's", " ", "  ", "\n", "\t\n ", "日本語。", "é", "x" * 30, "12345", "?!", "<|endoftext|>", "\x1c", "word", " word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(60)]
    texts += [None, "", " ", "a" * 900, " " * 700 + "b", "long " * 40 + "y" * 300 + " end" * 40, "🙂" * 500]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    table = table.union(table.where("doc_id = 3"))
    encoding = load_ranks(RANKS)
    got = decode_documents(encode_documents(table, RANKS, chunk=120, overlap=40), RANKS).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text) and bytes(row.decoded).decode() == text
    assert encode_documents(table.limit(0), RANKS).count() == 0


def expected_draw(docs, target, percent, least, longest, buckets):
    """The draw worked out document by document, without bit planes."""

    def words(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)

    def counts(text):
        w, out = words(text), [0] * buckets
        for n in range(1, longest + 1):
            for i in range(len(w) - n + 1):
                out[zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets] += 1
        return out

    own = [counts(t) for _, t in docs]
    s, t = [sum(c) for c in zip(*own, strict=True)], [sum(c) for c in zip(*map(counts, target), strict=True)]
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t, strict=True)]
    rows = []
    for (doc_id, text), c in zip(docs, own, strict=True):
        weight = sum(x * g for x, g in zip(c, gain, strict=True)) // sum(c) if sum(c) else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, sum(c), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r, (_, text) in zip(rows, docs, strict=True) if len(words(text)) >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (2, 70)])
def test_resampling_equals_a_plain_calculation(spark, longest, buckets):
    rng = random.Random(9)
    lexicon = [f"w{i}" for i in range(200)] + ["Straße", "ÉTÉ", "日本語", "it's", "--"]
    docs = [(i, " ".join(rng.choices(lexicon, k=rng.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "same " * 70_000), (304, "W1 w1 " * 20)]
    target = [" ".join(rng.choices(lexicon[:40], k=50)) for _ in range(20)] + [None]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, weight string")
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, score int")
    got = resample(table, wanted, 30, 20, longest, buckets)
    assert sorted(map(tuple, got.collect())) == expected_draw(docs, target, 30, 20, longest, buckets)


def test_resampling_takes_empty_tables_and_repeated_rows(spark):
    table = spark.createDataFrame([(5, "a b c " * 9)] * 4 + [(None, "a b c " * 9)], "doc_id long, text string")
    assert resample(table.limit(0), table).count() == 0
    got = resample(table, table.limit(0), 50).collect()
    assert sorted(str(r["rank"]) for r in got) == ["1", "2", "None", "None", "None"]


def test_bit_planes_hold_signed_numbers_and_score_exactly():
    rng = np.random.default_rng(3)
    for most, dims in ((3, 5), (300, 64), (2**26 - 1, 17)):
        a, b = (rng.integers(-most, most + 1, (40, dims)) for _ in range(2))
        assert (from_planes(to_planes(a))[:, :dims] == a).all()
        assert (scores(subset_sums(from_planes(to_planes(a))), to_planes(b)) == b @ a.T).all()


def expected_negatives(rows, is_anchor, positives=5, negatives=3):
    scaled = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    out = []
    for a, (anchor, x, own) in enumerate(scaled):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, label) for b, (i, y, label) in enumerate(scaled) if b != a)
        for s, positive, _ in [r for r in scored if r[2] == own][:positives]:
            fits = [r for r in scored if r[2] != own and -50 * s <= -100 * r[0] <= -95 * s][:negatives]
            out += [(anchor, positive, k, i, -s, -t) for k, (t, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 60)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 20))
    rows = [(i, (centres[i % 6] + 0.9 * rng.standard_normal(20)).tolist(), i % 4) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(80)]  # many equal vectors, so ties by id
    rows += [(480, [40_000.0] * 20, 1), (490, [0.0] * 20, 0)]
    odd = [(500, None, 1), (510, [float("nan")] * 20, 1), (520, [None] * 20, 1), (530, rows[0][1], None), (540, [], 1), (550, [1.0] * 3, 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<float>, label int, rank int")
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows, lambda i: i % 10 == 0)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
