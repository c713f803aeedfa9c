"""The corpus operators applied to the landed tables of a folder, whole, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import new_work_dir
from candela.llm.byte_bpe import decode_documents, encode_documents
from candela.llm.common import staged
from candela.llm.embedding_dedup import similar_vectors
from candela.llm.exact_dedup import DigestIndex
from candela.llm.language import identify_languages, pages_evidence, train_language_model
from candela.llm.mixing import mix_sources
from candela.llm.packing import pack_pieces, token_pieces
from candela.llm.personal_data import find_personal_data
from candela.llm.resampling import resample
from candela.llm.sharding import shard_documents
from candela.llm.token_counts import count_tokens
from candela.llm.tokens import VOCABULARY
from candela.llm.toxicity import score_toxicity, train_toxicity
from candela.sources.tables import read_table

LANGUAGES = ("de", "en", "es", "fr")
#: Target weights by domain, language and source; anything not named weighs 1.
MIXTURE = {"web": 3.0, "reference": 1.0, "web/en": 2.0}
WEB_SOURCES = 15


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_domain():
    """The domain of a document: sources with a number below WEB_SOURCES are web crawls."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"([0-9]{1,9})$", 1)
    return F.when(number.try_cast("int") < WEB_SOURCES, "web").otherwise("reference")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_path())


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, decided against a new digest index."""
    return new_index(spark).add(read_table(spark, folder, "documents"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty digest index in a folder of its own under the shared checkpoint folder."""
    path = new_work_dir(spark, "digest-index")
    return DigestIndex(spark, "digests_" + path.rpartition("-")[2], path, buckets=32)


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with equal labels and a cosine of 0.98 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; two thirds of the labels train the model, the others are held out.

    Half of the training labels are open to the bounded sample that fits the
    curve; the model counts all that it doesn't take.
    """
    docs = read_table(spark, folder, "documents")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = read_table(spark, folder, "labels").where(third != 1)
    model = train_toxicity(docs, labels, third == 0)
    return score_toxicity(docs, model).select(
        "doc_id", (third == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen to meet the target weights, with the epoch that takes each."""
    chosen = mix_sources(read_table(spark, folder, "documents"), MIXTURE, source_domain())
    return chosen.select("doc_id", "lang", "source", "epoch", "tokens")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers and disclosing terms in every document: counts by kind and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s.kind != "term")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in ("email", "ip", "card", "phone")],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 40 with equal row counts and the same mixture of sources."""
    return shard_documents(read_table(spark, folder, "documents"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page from its text, markup, host and address suffix."""
    model = train_language_model(read_table(spark, folder, "documents"), LANGUAGES)
    found = identify_languages(pages_evidence(read_table(spark, folder, "pages")), model, markup=True)
    return found.withColumnRenamed("id", "page_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return pack_pieces(token_pieces(read_table(spark, folder, "documents"), vocabulary_path()))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again: the number of ids, and digests of ids and bytes."""
    ranks = vocabulary_path(name="byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    digests = decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return staged(digests, "round-trip")


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
