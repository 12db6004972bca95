"""One function per corpus job: ``(spark, tables_dir) -> DataFrame`` over ``<tables_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm import html_text, line_dedup, mixing, packing, paragraph_sketch, repeated_passages, secret_scan, simhash, spelling, token_alignment, topk_search, toxicity, url_rules
from sharelens.session import scratch_dir

# Host, start of the path, and what happens to urls that fit.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint (16 hex digits) and the smallest doc_id of its group."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, all spans, and a digest of the spans of the base kinds."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, one line per block."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by CRC-32 of the id, whose labels no model may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by a model trained on the labels that are not held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return toxicity.score_documents(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by ``URL_RULES`` or by its aliases."""
    pages = _table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules, url_rules.declared_aliases(pages))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines counted, repeated ones dropped, and a digest of the text that is left."""
    docs = _table(spark, tables_dir, "documents")
    cleaned = line_dedup.drop_repeated_lines(docs, scratch_dir(spark, "line-index"), min_docs=3, min_chars=20)
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by integer inner product."""
    return topk_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), every=20, k=20)


def word_vocabulary() -> str:
    """Tokenizer file of the packed sequences, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenised and packed into as few sequences of 2,048 tokens as possible."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), word_vocabulary(), capacity=2048)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document goes into a mix of all sources weighted 1, 2, 3, 1, 2, 3 and so on, and where.

    ``slots`` has a place for each copy, ``slot`` is the first of them.
    """
    docs = _table(spark, tables_dir, "documents")
    mixed = mixing.mix_documents(docs, weights=(1, 2, 3), max_repeats=3, carried=["doc_id"])
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, words: total + words)
    return mixed.select(
        F.col("document.doc_id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"),
        F.get("slots", F.lit(0)).alias("slot"), "slots",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness to each other and to the next document."""
    return paragraph_sketch.compare_with_edits(_table(spark, tables_dir, "documents"))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents with its likely right spelling, some letters having been dropped on purpose."""
    return spelling.spelling_variants(spelling.count_words(_table(spark, tables_dir, "documents"), errors=31), ratio=10)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary go together in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"), *paths)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs earlier, word for word over 100 bytes, and a digest of what is left."""
    left = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
