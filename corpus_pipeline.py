"""From raw documents to training data, in five stages.

Each stage takes the documents that the one before it kept, works on all of
them and passes on what it decides:

1. drop toxic documents,
2. keep one document of each group of equal texts,
3. keep one of each group of near copies,
4. mix the sources to their target weights,
5. encode the mixed texts to SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact, mixing, pieces, simhash, toxicity
from tidemark.session import run_dir
from tidemark.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest doc_id."""
    return exact.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, the document with the smallest doc_id."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the piece ids of their texts."""
    return pieces.encode_texts(docs, pieces.PieceTable.load())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("source_mix", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
