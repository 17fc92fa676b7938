"""Text quality scores from random-indexing word vectors and a small network.

Every word has a fixed sparse random vector, its index vector. A word's context
vector is the sum of the index vectors of its neighbours over the whole corpus,
so words used alike have like vectors. Words share a fixed number of slots by
hash, which bounds the table. A document is the mean and the spread of its words'
vectors with its length and its share of distinct words. A network with one
hidden layer turns this into a probability, and a temperature fitted on rows that
the network hasn't learned from calibrates it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm.words import Slice, owners, slices

SLOTS, DIMENSIONS, REACH, BLOCK = 1 << 15, 32, 2, 1 << 10
FEATURES = 2 * DIMENSIONS + 2
#: Sums of a block that one task adds up, at most, and how often that is repeated.
FAN, LEVELS = 128, 3


def _slots(texts: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot and index place (with sign) of each word, and the bounds of the texts."""
    words = texts.words()
    hashes = words.hashes()
    place = ((hashes >> np.uint64(20)) % np.uint64(2 * DIMENSIONS)).astype(np.int64)
    return (hashes % np.uint64(SLOTS)).astype(np.int64), place, words.bounds()


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Context vectors of all slots, from the whole texts of a one-column table.

    Each task sums up its part of the corpus; the sums, at most 4 MB a task, are
    added up by blocks of slots in a tree, and one table of that size reaches the driver.
    """

    def summed(batches):
        total = np.zeros(SLOTS * DIMENSIONS)
        seen = False
        for batch in batches:
            for part in slices(batch.column(0)):
                slot, place, bounds = _slots(part)
                text = owners(bounds)
                for gap in range(1, REACH + 1):
                    if len(slot) <= gap:
                        continue
                    seen, near = True, text[gap:] == text[:-gap]
                    for word, other in ((slot[gap:], place[:-gap]), (slot[:-gap], place[gap:])):
                        word, other = word[near], other[near]
                        total += np.bincount(word * DIMENSIONS + other // 2, 1.0 - 2 * (other % 2), len(total))
        if seen:
            blocks = total.astype(np.float32).reshape(-1, BLOCK * DIMENSIONS)
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "part": pa.array([TaskContext.get().partitionId()] * len(blocks), pa.int32()),
                                               "sums": [b.tobytes() for b in blocks]})

    def added(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b.as_py(), np.float32).astype(float) for b in group["sums"])
        return pa.table({"block": group["block"][:1], "part": group["part"][:1], "sums": [total.astype(np.float32).tobytes()]})

    schema = "block int, part int, sums binary"
    found = texts.mapInArrow(summed, schema)
    for _ in range(LEVELS):
        found = found.withColumn("part", F.floor(F.col("part") / FAN).cast("int")).groupBy("block", "part").applyInArrow(added, schema)
    vectors = np.zeros((SLOTS // BLOCK, BLOCK * DIMENSIONS), np.float32)
    for row in found.collect():
        vectors[row["block"]] += np.frombuffer(row["sums"], np.float32)
    vectors = vectors.reshape(SLOTS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pool(texts: Slice, vectors: np.ndarray) -> np.ndarray:
    slot, _, bounds = _slots(texts)
    counts = np.diff(bounds)
    out = np.zeros((len(texts), FEATURES), np.float32)
    if len(slot):
        filled = np.flatnonzero(counts)
        found = vectors[slot]
        n = counts[filled][:, None]
        mean = np.add.reduceat(found, bounds[:-1][filled]) / n
        out[filled, :DIMENSIONS] = mean
        out[filled, DIMENSIONS:-2] = np.sqrt(np.maximum(np.add.reduceat(found * found, bounds[:-1][filled]) / n - mean * mean, 0))
        distinct = np.unique(owners(bounds) * SLOTS + slot) // SLOTS
        out[:, -2] = np.log1p(counts)
        out[filled, -1] = np.bincount(distinct, minlength=len(texts))[filled] / n[:, 0]
    return out


def document_features(text: Column, vectors: np.ndarray) -> Column:
    """A text's pooled vector; all zeros for a text without words."""

    @F.arrow_udf("array<float>")
    def pooled(column: pa.Array) -> pa.Array:
        rows = [_pool(s, vectors) for s in slices(column)]
        values = np.concatenate(rows).ravel() if rows else np.zeros(0, np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * FEATURES, pa.int32()), pa.array(values, pa.float32()))

    return pooled(text)


@dataclass
class QualityNetwork:
    """Two layers over standardised features; ``temperature`` divides the last sum."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 400, seed: int = 1) -> QualityNetwork:
    """Fit the network on four rows in five by Adam, and the temperature on the rest."""
    random = np.random.default_rng(seed)
    x, y = x.astype(float), y.astype(float)
    held = random.random(len(y)) < 0.2
    if held.all() or not held.any() or len(set(y[~held])) < 2:
        held[:] = False
    a, t = x[~held], y[~held]
    net = QualityNetwork(a.mean(0), a.std(0) + 1e-3, [
        random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden),
        np.array([np.log((t.sum() + 1) / (len(t) - t.sum() + 1))])])
    a = (a - net.mean) / net.scale
    first, second = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers]
    for step in range(1, steps + 1):
        some = random.integers(0, len(t), min(len(t), 1024))
        b = a[some]
        w1, b1, w2, b2 = net.layers
        h = np.tanh(b @ w1 + b1)
        off = (1 / (1 + np.exp(-np.clip(h @ w2 + b2[0], -30, 30))) - t[some]) / len(some)
        back = np.outer(off, w2) * (1 - h * h)
        for i, g in enumerate((b.T @ back + 1e-4 * w1, back.sum(0), h.T @ off + 1e-4 * w2, np.array([off.sum()]))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            net.layers[i] = net.layers[i] - 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    if held.any():
        z = net.logits(x[held])

        def loss(temperature: float) -> float:
            return float(np.mean(np.logaddexp(0, z / temperature) - y[held] * z / temperature))

        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


def fit(features: DataFrame, labels: DataFrame, key: str, sample: int = 20_000) -> QualityNetwork | None:
    """Learn from rows of ``features`` (``key``, ``features``) that have a ``label`` of 0 or 1.

    About ``sample`` labelled rows are used, chosen by a hash of ``key``. Returns
    None if there are none.
    """
    labels = labels.where("label in (0, 1)")
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    rows = sorted((r[key], r["label"], r["features"]) for r in features.join(chosen, key).select(key, "label", "features").collect())
    return train(np.array([f for _, _, f in rows]), np.array([y for _, y, _ in rows])) if rows else None


def score(features: Column, network: QualityNetwork | None) -> Column:
    """Probability of label 1; 0.5 if nothing was learned."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        if network is None:
            return pa.array(np.full(len(column), 0.5))
        return pa.array(network.probabilities(column.flatten().to_numpy().reshape(-1, FEATURES).astype(float)))

    return scored(features)
