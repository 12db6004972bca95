"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and skip pairs (two words with one
between them), each counted once per text. FTRL-proximal gives every
coordinate its own learning rate and, through its L1 term, leaves the weights
of uninformative features at exactly zero, so that a trained model is a short
list of weights that every task can hold.

Training reads a bounded sample of labelled rows in one task; scoring reads all
texts where they lie, without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES = b".,;:!?\"'()[]{}*#$%&|<>"


@dataclass(frozen=True)
class FtrlConfig:
    """Training parameters. ``max_examples`` bounds the sample of labelled rows that the fit reads."""

    max_examples: int = 20_000
    hash_bits: int = 20
    epochs: int = 5
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by ascending feature number, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    hash_bits: int


def text_features(text: bytes | None, hash_bits: int) -> np.ndarray:
    """Distinct feature numbers of a text: its words, neighbouring pairs and skip pairs.

    A-Z count as a-z; words are split at ASCII white space and lose the
    punctuation at their edges.
    """
    words = [w for w in (w.strip(EDGES) for w in (text or b"").lower().split()) if w]
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    skips = hashes[:-2] * np.uint64(0x165667B19E3779F9) + hashes[2:] * np.uint64(0x27D4EB2F165667C5)
    mixed = np.concatenate([hashes * np.uint64(0xD6E8FEB86659FD93), pairs, skips])
    return np.unique(mixed >> np.uint64(64 - hash_bits)).astype(np.int32)


def train_ftrl(examples: list[np.ndarray], labels: np.ndarray, config: FtrlConfig) -> ToxicityModel:
    """Fit on feature lists in the given order, ``epochs`` times over.

    The intercept is a coordinate of its own without L1. Without examples the
    model has no weights and scores every text 0.5.
    """
    size = 1 << config.hash_bits
    z, n = np.zeros(size), np.zeros(size)
    z0 = n0 = 0.0
    for _ in range(config.epochs):
        for features, label in zip(examples, labels):
            zi, ni = z[features], n[features]
            wi = np.where(
                np.abs(zi) <= config.l1,
                0.0,
                (np.sign(zi) * config.l1 - zi) / ((config.beta + np.sqrt(ni)) / config.alpha + config.l2),
            )
            intercept = -z0 / ((config.beta + n0**0.5) / config.alpha)
            error = float(_sigmoid(wi.sum() + intercept)) - label
            grown = np.sqrt(ni + error * error)
            z[features] = zi + error - (grown - np.sqrt(ni)) / config.alpha * wi
            n[features] = ni + error * error
            z0 += error - ((n0 + error * error) ** 0.5 - n0**0.5) / config.alpha * intercept
            n0 += error * error
    kept = np.flatnonzero(np.abs(z) > config.l1)
    w = (np.sign(z[kept]) * config.l1 - z[kept]) / ((config.beta + np.sqrt(n[kept])) / config.alpha + config.l2)
    return ToxicityModel(kept, w, -z0 / ((config.beta + n0**0.5) / config.alpha), config.hash_bits)


def _sigmoid(margin):
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0)))


def labelled_examples(docs: DataFrame, labels: DataFrame, config: FtrlConfig) -> DataFrame:
    """``(toxic, features)`` of at most ``max_examples`` labelled documents, chosen by a hash of their id.

    The sample is cut down on the labels alone, before any text is read for it.
    Documents labelled twice count once, as toxic if either label says so.
    """
    known = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .withColumn("place", F.xxhash64("doc_id"))
    )
    # max_examples rows of three numbers each.
    sample = F.broadcast(known.orderBy("place", "doc_id").limit(config.max_examples))
    hash_bits = config.hash_bits

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(text.as_py(), hash_bits) for text in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(features, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, ["place", "toxic", "features"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return (
        texts.join(sample, "doc_id")
        .select("place", "toxic", "text")
        .mapInArrow(per_batch, "place long, toxic int, features array<int>")
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()) -> ToxicityModel:
    """Fit the model on labelled documents; only its non-zero weights reach the driver."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, toxic = [], []
        for batch in batches:
            toxic.append(batch.column(1).to_numpy())
            examples += [row.values.to_numpy() for row in batch.column(2)]
        model = train_ftrl(examples, np.concatenate(toxic or [np.empty(0)]), config)
        features, weights = np.r_[model.features, -1], np.r_[model.weights, model.intercept]
        yield pa.record_batch([pa.array(features), pa.array(weights)], ["feature", "weight"])

    examples = labelled_examples(docs, labels, config)
    # One task on purpose: the sample is bounded, and the fit is sequential.
    fitted = examples.repartition(1).sortWithinPartitions("place").mapInArrow(fit, "feature long, weight double")
    rows = sorted((r["feature"], r["weight"]) for r in fitted.collect())
    if not rows:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0, config.hash_bits)
    features, weights = map(np.array, zip(*rows))
    return ToxicityModel(features[1:], weights[1:], float(weights[0]), config.hash_bits)


def scorer(model: ToxicityModel):
    """Function from a text to its probability of being toxic."""
    dense = np.zeros(1 << model.hash_bits, np.float32)
    dense[model.features] = model.weights

    def score(text: bytes | None) -> float:
        return float(_sigmoid(dense[text_features(text, model.hash_bits)].sum() + model.intercept))

    return score


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(shared.value)
        for batch in batches:
            scores = pa.array([score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.record_batch([batch.column(0), scores], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(per_batch, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text scores ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(shared.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            clean = [score(text.as_py().encode() if text.is_valid else b"") < threshold for text in texts]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(per_batch, docs.schema)
