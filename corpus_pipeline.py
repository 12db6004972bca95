"""Prepare a corpus for training: from raw documents to packed token sequences.

Five stages, each a function ``(spark, docs, tables_dir) -> DataFrame`` that
works on all documents the one before has kept. All but the last return the
columns of ``documents``. Between stages the documents are written as Parquet
under the shared checkpoint folder, so a lost executor never costs more than the
stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm import line_dedup, mixing, packing, simhash, toxicity
from sharelens.llm.jobs import is_held_out, word_vocabulary
from sharelens.session import scratch_dir


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and ``n_chars`` counted again where there is one."""
    columns = {c: F.col(f"`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(column.alias(name) for name, column in columns.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the labels does not call toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = toxicity.train_toxicity_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that three or more of them share; the last of those keeps its line."""
    cleaned = line_dedup.drop_repeated_lines(docs, scratch_dir(spark, "line-index"), min_docs=3, min_chars=20)
    return _as_before(cleaned.select("doc_id", "text", "others.*"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group whose fingerprints differ in at most four bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix of the sources by weight, a row for each time a document is in it."""
    return _as_before(mixing.mixed_corpus(docs, weights=(1, 2, 3), max_repeats=3), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, word_vocabulary(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
