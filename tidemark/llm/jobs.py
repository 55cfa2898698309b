"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (embeddings, exact, html, mixing, pieces, pii, quality, simhash,
                          substrings, toxicity, warc)
from tidemark.session import run_dir
from tidemark.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents to target weights takes of each."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return embeddings.near_vectors(read_table(spark, data_dir, "embeddings"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and groups of near copies."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text and the one that stays of each."""
    return exact.exact_groups(read_table(spark, data_dir, "documents"))


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind and offsets."""
    return pii.span_report(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_pages(read_table(spark, data_dir, "pages"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and report every record read back."""
    path = run_dir(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    page = r"<urn:page:(-?\d+)>"
    return warc.read_archive(spark, path).select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"), "payload_bytes",
        F.when(F.col("type") == "revisit", F.substring_index("digest", ":", -1))
        .otherwise(warc.payload_digest(F.col("payload"))).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of documents before it."""
    left = substrings.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.LEAST_TOXIC).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether they decode to the text again."""
    table = pieces.PieceTable.load()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = pieces.decode_pieces(pieces.encode_texts(docs, table), table)
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(pieces.BLANK), F.lit(" "))
    return both.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                       (F.col("decoded") == text).alias("restored"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, language divergence and the verdict of the quality rules for all documents."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))
