"""Scores texts for toxicity with a sparse linear model.

Features are hashed single words, their stems (the first four bytes, so that
unseen endings still count), pairs of neighbouring words and pairs
with one word between them (skip-grams), each present or not.  The model is a
logistic regression trained with FTRL-proximal (McMahan et al., 2013): every
weight has its own learning rate, and the L1 term keeps the weights of
uninformative features at exactly zero, so only a few thousand remain to be
sent to the executors.

Training reads a sample of at most ``MAX_EXAMPLES`` labelled texts, chosen by
a hash of their ids; scoring reads every text whole, where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from changefold.llm.common import FOLD, id_bucket, in_slices, table, utf8

MAX_EXAMPLES = 20_000
BITS = 22
STEMS = (4,)
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def features(raw: bytes) -> np.ndarray:
    """The distinct feature numbers of a text; number 0 is in every text."""
    words = raw.translate(FOLD).split()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = codes[:-1] * _A + codes[1:] * _B
    skips = codes[:-2] * _B + codes[2:] * _C
    stems = [xxh3_64_intdigest(stem, size) for size in STEMS for stem in {word[:size] for word in words}]
    hashed = np.concatenate([codes * _C, pairs, skips, np.array(stems, np.uint64)]) >> np.uint64(64 - BITS)
    return np.concatenate([[0], np.unique(hashed).astype(np.int64)])


class Ftrl:
    """FTRL-proximal logistic regression over present-or-absent features."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 12.0, l2: float = 0.0) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        more = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(more) - np.sqrt(n)) / self.alpha * w
        self.n[at] = more


def train(examples: DataFrame, epochs: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and weights that are not zero; ``examples`` has ``raw`` (UTF-8) and ``label``."""

    def featurise(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(raw.as_py()).astype(np.int32) for raw in batch.column(0)]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], names=["at", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (at.values.to_numpy(), label) for batch in batches for at, label in zip(batch.column(0), batch.column(1).to_pylist())
        ]
        model, order = Ftrl(), np.random.default_rng(0)
        for _ in range(epochs if rows else 0):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        weights = model.weights(np.arange(1 << BITS))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])

    rows = examples.select("raw", F.col("label").cast("int").alias("label"))
    sparse = rows.mapInArrow(in_slices(featurise), "at array<int>, label int")
    # One task learns from the sample, in the order of a fixed seed.
    model = sparse.repartition(1).sortWithinPartitions(F.xxhash64("at")).mapInArrow(fit, "feature long, weight double").toPandas()
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def sampled(labels: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the first by a hash of the key, marked for broadcast."""
    return F.broadcast(labels.orderBy(F.xxhash64(F.col(key)), key).limit(size))


def toxicity_scores(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``documents``' keys with ``score``, the modelled chance that the text is toxic.

    ``labels`` has the key and a 0/1 label; rows with a null in either are not
    learned from.  Null texts count as empty; an empty text gets the model's
    base score, and without any labelled text every score is 0.5.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
    examples = documents.select(key, utf8(text).alias("raw")).join(sampled(known, key, MAX_EXAMPLES), key)
    model = documents.sparkSession.sparkContext.broadcast(train(examples))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS, np.float32)
        weights[model.value[0]] = model.value[1]

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            logits = np.array([weights[features(raw.as_py())].sum() for raw in batch.column(1)], float)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))], names=["row_key", "score"]
            )

        yield from in_slices(each)(batches)

    rows = documents.select(F.col(key).alias("row_key"), utf8(text).alias("raw"))
    kind = rows.schema["row_key"].dataType.simpleString()
    return rows.mapInArrow(score, f"row_key {kind}, score double").withColumnRenamed("row_key", key)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    held_out = id_bucket("doc_id", 3) == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    return toxicity_scores(table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
