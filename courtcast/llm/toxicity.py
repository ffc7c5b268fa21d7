"""Toxicity scores from a sparse linear model over hashed word n-grams.

Features are the words of a text, their beginnings (inflected and compound
forms share them), word pairs and pairs with one word skipped, hashed into a
fixed number of slots. Logistic regression is trained online with FTRL-proximal
steps: every slot has its own learning rate and L1 keeps most weights at zero,
so the model is a short list that can be sent to every executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
MAX_ROWS = 16_000
STEM = 5
EPOCHS = 6
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.0
_WORD = re.compile(r"[^\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
MAX_WORDS = 400_000


class _WordHashes(dict):
    """Word to (hash, hash of its beginning), each word computed once."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= MAX_WORDS:
            self.clear()
        pair = self[word] = (xxhash.xxh64_intdigest(word), xxhash.xxh64_intdigest(word[:STEM], 1))
        return pair


_HASHES = _WordHashes()


def features(text: str | None, slots: int = SLOTS) -> np.ndarray:
    """Slots of a text's features, with repeats. Null and empty: none."""
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.int64)
    both = np.array(list(map(_HASHES.__getitem__, words)), np.uint64)
    word, stem = both[:, 0], both[:, 1]
    pairs = word[:-1] * _MIX + word[1:]
    skips = (word[:-2] + np.uint64(1)) * _MIX + word[2:]
    found = np.concatenate((word, stem, pairs ^ (pairs >> np.uint64(29)), skips ^ (skips >> np.uint64(31))))
    return (found & np.uint64(slots - 1)).astype(np.int64)


def train_ftrl(rows: list[tuple[np.ndarray, int]], slots: int = SLOTS, epochs: int = EPOCHS) -> np.ndarray:
    """Weights per slot, the bias last. ``rows`` hold distinct slots and 0 or 1."""
    z, n = np.zeros(slots + 1), np.zeros(slots + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zi = z[at]
        return np.where(np.abs(zi) <= L1, 0.0, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, label = rows[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / ALPHA * w
    return weights(slice(None))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, slots: int = SLOTS,
                 key: str = "doc_id", text: str = "text", label: str = "toxic") -> np.ndarray:
    """Train on about ``max_rows`` labelled documents at most, chosen by a hash
    of their key; their ids are broadcast and one task trains. Only non-zero
    weights reach the driver. Without labels all weights are 0."""
    chosen = labels.select(F.col(key).alias("_k"), F.col(label).cast("int").alias("_y")).dropna()
    share = max_rows / max(chosen.count(), 1)
    if share < 1:
        chosen = chosen.where(F.pmod(F.xxhash64(F.lit("train"), "_k"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for k, t, y in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append((k, np.append(np.unique(features(t, slots)), slots), y))
        rows.sort(key=lambda r: r[0])
        weight = train_ftrl([r[1:] for r in rows], slots)
        at = np.flatnonzero(weight)
        yield pa.RecordBatch.from_pydict({"slot": at, "weight": weight[at]})

    sample = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("_k")).select(key, text, "_y")
    found = sample.repartition(1).mapInArrow(run, "slot long, weight double").collect()
    model = np.zeros(slots + 1, np.float32)
    for r in found:
        model[r["slot"]] = r["weight"]
    return model


def toxicity_score(text: str | None, model: np.ndarray) -> float:
    """Probability of the toxic label; the bias alone for texts without words.
    A feature counts once however often it occurs."""
    at = features(text, len(model) - 1)
    known = np.unique(at[model[at] != 0])
    return float(1 / (1 + np.exp(-np.clip(model[known].sum(dtype=np.float64) + model[-1], -35, 35))))


def score_toxicity(docs: DataFrame, model: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` for every row of ``docs``. Null texts count as empty,
    repeated rows score alike, other columns are ignored."""
    at = np.flatnonzero(model)
    shared = docs.sparkSession.sparkContext.broadcast((len(model), at, model[at]))
    dense: dict[int, np.ndarray] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, slots, values = shared.value
        weights = dense.setdefault(0, np.zeros(size, np.float32))
        weights[slots] = values
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                scores = [toxicity_score(t, weights) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], [key, "score"])

    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, f"`{key}` {dict(docs.dtypes)[key]}, score double")
