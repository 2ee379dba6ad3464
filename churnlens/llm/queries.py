"""The operators applied to the ``documents``, ``embeddings`` and ``pages`` tables of a folder.

Each function takes (spark, tables folder), works on the whole table and gives a compact result: digests
and counts in place of the texts and ids that the operators themselves return.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.bpe import decode_documents, encode_documents
from churnlens.llm.language import fit_languages, identify_language
from churnlens.llm.licenses import find_licenses
from churnlens.llm.main_text import main_text
from churnlens.llm.near_text import near_duplicates
from churnlens.llm.near_vectors import near_vectors
from churnlens.llm.nearest import nearest_vectors
from churnlens.llm.packing import pack_documents
from churnlens.llm.phrases import collocations
from churnlens.llm.repeats import remove_repeats
from churnlens.llm.session import shared_folder
from churnlens.llm.sharding import ring_shards
from churnlens.llm.token_files import read_token_files, with_checksums, write_token_files


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more: links per vector and the group's smallest id."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), "vec_id", "embedding")


def license_passages(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in the documents, with the place and the share of the notice that is there."""
    return find_licenses(_documents(spark, tables))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    decoded = decode_documents(encode_documents(_documents(spark, tables)))
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, learnt from two thirds of the labelled ones; the rest is marked held_out."""
    docs = _documents(spark, tables).withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(_documents(spark, tables), shingle_words=2, percent=80)


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of each document in token files written for this call.

    The files stay in a new folder beside the session's checkpoints.
    """
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4()}"
    write_token_files(_documents(spark, tables), folder)
    return with_checksums(read_token_files(spark, folder)).select(
        F.col("id").alias("doc_id"), "start", F.col("n").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_vectors(
        spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0, "vec_id", "embedding")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document, how many lie in passages that an earlier document holds, and a digest of the rest."""
    words = F.btrim(F.regexp_replace("text", "[ \\t-\\r]+", " "))
    return remove_repeats(_documents(spark, tables).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return pack_documents(_documents(spark, tables)).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
        F.col("crc32").alias("ids_crc32"), "sequence_id", "offset")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards with document counts at most one apart."""
    return ring_shards(_documents(spark, tables), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in the documents of each language."""
    return collocations(_documents(spark, tables))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet")).select("page_id", "url", "text", "n_chars")
