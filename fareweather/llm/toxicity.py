"""Toxicity scores by logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features of a text are its distinct words, word pairs and skip-grams (words two apart),
hashed into a fixed number of buckets. FTRL-proximal gives each coordinate its own
learning rate and, by its L1 term, an exact zero for most of them, so that the model is a
short list of (bucket, weight) that fits any broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WordHashes, plain_words, utf8


@dataclass(frozen=True)
class FtrlRules:
    """Training settings; at most ``max_rows`` labelled texts are learned from."""

    buckets: int = 1 << 18
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 1.0
    epochs: int = 6
    max_rows: int = 12_000


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights by bucket; ``bias`` is the score's log odds without any of them."""

    buckets: int
    index: np.ndarray
    weight: np.ndarray
    bias: float


def features(words: list[bytes], hashes: WordHashes, buckets: int) -> np.ndarray:
    """Buckets of the words, pairs and skip-grams, repeats included."""
    h = hashes.of(words)
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ h[1:]
    skips = (h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ h[2:]
    mixed = np.concatenate([h, pairs, skips])
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(buckets)).astype(np.int32)


class Ftrl:
    """FTRL-proximal state for binary features; the last coordinate is the bias."""

    def __init__(self, rules: FtrlRules):
        self.rules = rules
        self.z = np.zeros(rules.buckets + 1)
        self.n = np.zeros(rules.buckets + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        r, z = self.rules, self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - r.l1, 0.0)
        return -shrunk / ((r.beta + np.sqrt(self.n[at])) / r.alpha + r.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        after = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(after) - np.sqrt(n)) / self.rules.alpha * w
        self.n[at] = after


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", rules: FtrlRules = FtrlRules()) -> ToxicityModel:
    """Fit a model on ``documents`` whose ids carry a label of 0 or 1 in ``labels``.

    Of more than ``rules.max_rows`` labels, those with the smallest id hash are used. Rows
    with a NULL id or label teach nothing. Without any example every score is 0.5.
    """
    order = F.xxhash64(F.lit(1), F.col("id"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter("id IS NOT NULL AND label IN (0, 1)")
    # Hashes up to this bound hold the smallest ``max_rows`` with room to spare, so that few rows are sorted.
    share = (1.2 * rules.max_rows + 1000) / max(known.count(), 1)
    bound = min(int(share * 2**64) - 2**63, 2**63 - 1)
    chosen = known.filter(order <= bound).orderBy(order, "label").limit(rules.max_rows)
    texts = documents.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))

    def distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [np.unique(features(plain_words(t.as_py()), hashes, rules.buckets)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(rows, pa.list_(pa.int32()))],
                ["id", "label", "features"],
            )

    id_type = documents.schema[id_col].dataType.simpleString()
    examples = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
    examples = examples.mapInArrow(distinct_features, f"id {id_type}, label int, features array<int>")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (label, np.append(found.values.to_numpy(), np.int32(rules.buckets)))
            for b in batches
            for label, found in zip(b.column("label").to_pylist(), b.column("features"), strict=True)
        ]
        model, rng = Ftrl(rules), np.random.default_rng(1)
        for _ in range(rules.epochs):
            for i in rng.permutation(len(rows)):
                model.learn(rows[i][1], rows[i][0])
        w = model.weights(slice(None))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(w[at])], ["bucket", "weight"])

    # One task learns from the bounded sample, in an order that does not depend on the partitioning.
    ordered = examples.repartition(1).sortWithinPartitions(order, "label", F.xxhash64("features"))
    learned = ordered.select("label", "features").mapInArrow(fit, "bucket int, weight double").toArrow()
    index, weight = learned["bucket"].to_numpy(), learned["weight"].to_numpy()
    bias = float(weight[index == rules.buckets].sum())
    at = index < rules.buckets
    return ToxicityModel(rules.buckets, index[at], weight[at], bias)


def score(model: ToxicityModel, text: str | Column) -> Column:
    """Probability (0 to 1) that a text is toxic. NULL and empty texts get the model's base rate."""
    sparse = (model.buckets, model.index, model.weight, model.bias)

    def of_batch(texts: pa.Array) -> pa.Array:
        buckets, index, weight, bias = sparse
        table = np.zeros(buckets)
        table[index] = weight
        hashes = WordHashes()
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            found = features(plain_words(text.as_py()), hashes, buckets)
            found = np.unique(found[table[found] != 0])
            out[i] = table[found].sum() + bias
        return pa.array(1.0 / (1.0 + np.exp(-np.clip(out, -30, 30))))

    return F.arrow_udf(of_batch, "double")(utf8(text))


def reject_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``documents`` whose score is below ``limit``, all columns unchanged."""
    return documents.filter(score(model, text_col) < limit)
