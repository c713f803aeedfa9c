"""From raw documents to training sequences, in five stages.

``run`` applies them to the ``documents`` table of a folder. Each stage gets
what its predecessor kept, written as Parquet under the shared checkpoint
folder and read again, so a failure costs one stage at most. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import staged
from candela.llm.language import UNKNOWN, identify_languages, train_language_model
from candela.llm.mixing import mix_sources
from candela.llm.ngram_join import similar_documents
from candela.llm.packing import pack_pieces, token_pieces
from candela.llm.queries import LANGUAGES, MIXTURE, new_index, source_domain, vocabulary_path
from candela.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``. Few ids, once written, are broadcast by their size."""
    return docs.join(staged(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in which no language can be recognised, null and empty ones included.

    The ``lang`` column counts as the declared language and a document's
    source as its host.
    """
    rows = docs.select(
        F.col("doc_id").alias("id"),
        "text",
        F.col("lang").alias("declared"),
        F.coalesce("source", F.lit("")).alias("host"),
        F.lit("").alias("suffix"),
    )
    found = identify_languages(rows, train_language_model(docs, LANGUAGES))
    return _without(docs, found.where(F.col("lang") == UNKNOWN).withColumnRenamed("id", "doc_id"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the row with the largest id, and one of rows that repeat id and text."""
    kept = _without(docs, new_index(spark).add(docs).where("not kept"))
    repeated = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).union(again)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    return _without(docs, similar_documents(docs).where("doc_id <> component_id"))


def target_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents by the target weights; a source that is short repeats its documents in further epochs."""
    return mix_sources(docs, MIXTURE, source_domain()).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of every document in sequences of 1024 tokens."""
    return pack_pieces(token_pieces(docs, vocabulary_path()))


STAGES = [
    ("language identification", known_languages),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_contents),
    ("source mixture", target_mixture),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
