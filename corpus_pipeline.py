"""Corpus preparation for language-model training: from raw documents to packed sequences.

Each stage takes (spark, documents, tables folder) and returns a DataFrame; ``run`` applies them in order.
All but the last return the columns of ``documents``, whatever those are called. The stages know a document by its
doc_id, which must be unique. One without an id is never a copy and keeps its passages, but gets no place in a sequence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.language import fit_languages, identify_language
from churnlens.llm.near_text import near_duplicates
from churnlens.llm.packing import pack_documents
from churnlens.llm.repeats import remove_repeats
from churnlens.llm.session import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or far from all go."""
    rows = docs.select(F.struct("*").alias("row"))  # so that no column of the documents is taken for a result
    return identify_language(rows, fit_languages(docs), "row.text").where("lang_accepted").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one of the smallest id."""
    copies = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Passages of 50 words and more stay in the first document that holds them; emptied documents go."""
    others = [name for name in docs.columns if name != "text"]
    row = F.struct(*(F.col(f"`{name}`") for name in others)).alias("row")
    cleaned, changed = remove_repeats(docs.select("doc_id", "text", row)), F.col("n_removed") > 0
    columns = {"text": F.col("text"), **{name: F.col(f"row.`{name}`") for name in others}}
    if "n_chars" in others:
        columns["n_chars"] = F.when(changed, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    left = cleaned.where(~changed | (F.col("n_removed") < F.col("n_words")))
    return left.select(*(columns[name].alias(name) for name in docs.columns)).unionByName(docs.where("doc_id is null"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder. A doc_id that occurs twice is an error.

    What a stage returns is written to a new folder beside the session's checkpoints and read by the next one.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").first()
    if repeated:
        raise ValueError(f"doc_id {repeated.doc_id} occurs {repeated['count']} times in documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for nth, (_, stage) in enumerate(STAGES):
        if nth:
            docs.write.parquet(f"{folder}/{nth}")
            docs = spark.read.parquet(f"{folder}/{nth}")
        docs = stage(spark, docs, sf_dir)
    return docs
