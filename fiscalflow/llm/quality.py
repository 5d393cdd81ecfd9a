"""Scores text quality by attention over passages, learned from labels of whole documents.

A text is a bag of passages. Each passage is encoded from its profile: how
kinds of characters follow each other, how well it compresses, how long it
is. Gated attention weighs the passages, and a logistic layer scores their
weighted mean. Only documents have labels; which passages decide is learned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.session import ship_by_value

PASSAGE = 1024  # bytes
#: Bounds of the training sample: labelled documents, and all their passages together. Documents are taken whole.
TRAINING_DOCS, TRAINING_PASSAGES = 4000, 60_000
KINDS = 10


def _kinds() -> np.ndarray:
    kind = np.full(256, 6, np.uint8)  # other ASCII punctuation and control characters
    for k, chars in enumerate((b" ", b"\n\r\t", b"0123456789", b".,;:'\"()-", b"!?", bytes(range(97, 123)))):
        kind[list(chars)] = k
    kind[65:91] = 7
    kind[128:192] = 8  # within a character of several bytes
    kind[192:] = 9
    return kind


_KIND = _kinds()


def passage_profiles(text: str | None) -> np.ndarray:
    """A row for each passage of the whole text; a single one for an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    n = max(1, -(-len(data) // PASSAGE))
    kind = _KIND[np.frombuffer(data, np.uint8)].astype(np.int64)
    pair = kind[:-1] * KINDS + kind[1:]
    passage = np.arange(len(pair)) // PASSAGE
    counts = np.bincount(passage * KINDS**2 + pair, minlength=n * KINDS**2).reshape(n, -1)
    size = np.minimum(PASSAGE, len(data) - PASSAGE * np.arange(n))
    packed = [len(zlib.compress(data[i * PASSAGE : (i + 1) * PASSAGE], 1)) for i in range(n)]
    return np.column_stack(
        [np.sqrt(counts / np.maximum(1, size)[:, None]), packed / np.maximum(64, size), np.log1p(size)]
    ).astype(np.float32)


class AttentionModel:
    """Gated attention over the passages of each document, trained by gradient descent."""

    def __init__(self, width: int = 16, seed: int = 5):
        self.width, self.seed = width, seed

    def fit(self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.02) -> AttentionModel:
        """``passages`` holds the documents' rows one after another, ``sizes`` their numbers."""
        rng, h = np.random.default_rng(self.seed), self.width
        self.mean, self.scale = passages.mean(0), passages.std(0) + 0.05
        d = passages.shape[1]
        shapes = {"encode": (d + 1, h), "value": (h, h), "gate": (h, h), "weigh": (h,), "score": (h,), "bias": ()}
        self.p = {k: rng.normal(0, 0.5 / np.sqrt(s[0] if s else 1), s) * (k != "bias") for k, s in shapes.items()}
        first = {k: np.zeros(s) for k, s in shapes.items()}
        second = {k: np.zeros(s) for k, s in shapes.items()}
        for t in range(1, steps + 1):
            for k, g in self._gradients(passages, sizes, labels).items():
                g = g + 1e-4 * self.p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] = self.p[k] - rate * first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)
        return self

    def _forward(self, passages: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        p, starts = self.p, np.cumsum(sizes) - sizes
        x = np.clip((passages - self.mean) / self.scale, -6, 6)
        x = np.column_stack([x, np.ones(len(x))])
        code = np.tanh(x @ p["encode"])
        value, gate = np.tanh(code @ p["value"]), 1 / (1 + np.exp(-code @ p["gate"]))
        raw = (value * gate) @ p["weigh"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bag = np.add.reduceat(weight[:, None] * code, starts)
        return x, code, value, gate, weight, bag, 1 / (1 + np.exp(-np.clip(bag @ p["score"] + p["bias"], -30, 30)))

    def _gradients(self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.p, np.cumsum(sizes) - sizes
        x, code, value, gate, weight, bag, score = self._forward(passages, sizes)
        error = (score - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * p["score"], sizes, axis=0)
        to_weight = (to_bag * code).sum(1)
        to_raw = weight * (to_weight - np.repeat(np.add.reduceat(weight * to_weight, starts), sizes))
        to_value = to_raw[:, None] * p["weigh"] * gate * (1 - value**2)
        to_gate = to_raw[:, None] * p["weigh"] * value * gate * (1 - gate)
        to_code = weight[:, None] * to_bag + to_value @ p["value"].T + to_gate @ p["gate"].T
        return {
            "encode": x.T @ (to_code * (1 - code**2)), "value": code.T @ to_value, "gate": code.T @ to_gate,
            "weigh": (value * gate).T @ to_raw, "score": bag.T @ error, "bias": error.sum(),
        }

    def score(self, passages: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._forward(passages, sizes)[-1]


def _profiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [passage_profiles(t) for t in batch["text"]]
        yield pd.DataFrame({"label": batch["label"], "profile": [r.tobytes() for r in rows]})


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AttentionModel | float:
    """Learns from whole labelled documents, picked by a hash of their id, up to the bounds above.

    Labels are 0 or 1; others, and those without an id, are passed over. With
    one class only there is nothing to tell apart: the result is then that
    class, or one half without any label.
    """
    ship_by_value(__name__)
    picked = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .filter("id is not null and label in (0, 1)")
        .groupBy("id").agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCS)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # TRAINING_DOCS ids at most, here and in the running sum of their passages.
    sizes = texts.join(F.broadcast(picked), "id").groupBy("id", "label").agg(F.sum(1 + F.floor(F.octet_length(F.coalesce("text", F.lit(""))) / PASSAGE)).alias("n"))
    fitting = sizes.withColumn("upto", F.sum("n").over(Window.orderBy(F.xxhash64("id"), "id"))).filter(F.col("upto") <= TRAINING_PASSAGES)
    rows = texts.join(F.broadcast(fitting), "id").select("text", "label")
    sample = rows.mapInPandas(_profiled, "label double, profile binary").collect()
    sample.sort(key=lambda r: (r["label"], r["profile"]))  # the same model from whatever order of rows
    known = {r["label"] for r in sample}
    if len(known) < 2:
        return known.pop() if known else 0.5
    bags = [np.frombuffer(r["profile"], np.float32).reshape(-1, KINDS**2 + 2) for r in sample]
    return AttentionModel().fit(np.concatenate(bags), np.array([len(b) for b in bags]), np.array([r["label"] for r in sample]))


def quality_score(text: Column, model: AttentionModel | float) -> Column:
    """A score from 0 to 1 of the whole text; the text alone decides. Null and empty texts are one empty passage."""
    ship_by_value(__name__)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series(np.full(len(texts), model))
        scores = np.empty(len(texts))
        for start in range(0, len(texts), 256):
            bags = [passage_profiles(t) for t in texts.iloc[start : start + 256]]
            scores[start : start + 256] = model.score(np.concatenate(bags), np.array([len(b) for b in bags]))
        return pd.Series(scores)

    return score(text)
