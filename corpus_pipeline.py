"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns a table,
which is written in the shared folder and read again by the next. All stages but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm.exact_dedup import distinct_documents
from courtline.llm.mixing import mixed_documents
from courtline.llm.ngram_join import different_documents
from courtline.llm.quality_rules import good_documents
from courtline.llm.sentencepiece_codec import encoded_documents
from courtline.llm.text import read_documents
from courtline.session import materialize


def drop_bad(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose word 5-grams overlap by 0.8 or more."""
    return different_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents drawn so that domains, languages and sources meet their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the remaining documents."""
    return encoded_documents(docs)


STAGES = [
    ("quality rules", drop_bad),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_documents(spark, tables)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), "stage")
    return docs
