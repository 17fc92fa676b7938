"""Nearest vectors by inner product, with collision-counting hashing.

Vectors get one more component, so that all of a block have equal length. The nearest
by distance then have the greatest inner product. Every hash is one random
projection, kept as a sorted array. A query opens a window around its own value in each array
and widens all windows together, which stands for hashing again with wider buckets.
A vector found in enough windows is verified by its true inner product. The
search ends when the windows are as wide as the distance of the worst vector that
it would return: whatever is nearer has then been found in enough windows with
probability ``SURE`` or more.

Vectors lie in blocks, each with its own arrays. Queries pass through every block as a
stream, so a task holds one block and one batch of queries, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, about.
BLOCK = 100_000
#: Hashes, and half of a window's width, in distances that it is meant for.
HASHES, HALF = 32, 1.0
#: Least probability that a vector within the distance of the windows is verified.
SURE = 0.95
#: How much wider the windows become at a time.
GROWTH = 1.5


def least_collisions(hashes: int = HASHES, half: float = HALF, sure: float = SURE) -> int:
    """Most collisions to ask for, so that a vector at the windows' own distance has them with probability ``sure``."""
    p = erf(half / sqrt(2))
    tail = 0.0
    for least in range(hashes, 0, -1):
        tail += comb(hashes, least) * p**least * (1 - p) ** (hashes - least)
        if tail >= sure:
            return least
    return 1


class SortedHashes:
    """The vectors of a block and their sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.longest = norms.max()
        last = np.sqrt(np.maximum(self.longest**2 - norms**2, 0)) / self.longest
        self.directions = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1] + 1, HASHES))
        values = ((vectors / self.longest) @ self.directions[:-1] + last[:, None] * self.directions[-1]).T
        self.order = np.argsort(values, axis=1, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def nearest(self, key: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` nearest, other than ``key`` itself; ties go to the smaller id."""
        n, norm = len(self.ids), np.linalg.norm(query)
        centre = (query / norm) @ self.directions[:-1]
        middle = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre, strict=True)])
        lo, hi = middle.copy(), middle.copy()
        seen, least = np.zeros(n, np.int64), least_collisions()
        score = np.full(n, -np.inf)
        waiting = self.ids != key
        # the vectors next to the query on the first array give a first distance to search up to
        found = self.order[0, max(0, middle[0] - count) : middle[0] + count + 1]
        opened = -1.0
        while True:
            found = found[waiting[found]]
            score[found] = self.vectors[found] @ query
            waiting[found] = False
            known = np.flatnonzero(score > -np.inf)
            worst, reach = -np.inf, np.inf
            if len(known) >= count:
                worst = np.partition(score[known], -count)[-count]
                reach = sqrt(max(0.0, 2 - 2 * worst / (norm * self.longest))) + 0.01  # so that copies surely count as near
            if reach <= opened or not waiting.any():
                break
            opened = min(max(0.1, opened * GROWTH), reach)
            new = []
            for j, (values, c) in enumerate(zip(self.values, centre, strict=True)):
                a, b = np.searchsorted(values, (c - HALF * opened, c + HALF * opened))
                a, b = min(a, lo[j]), max(b, hi[j])
                new += [self.order[j, a : lo[j]], self.order[j, hi[j] : b]]
                lo[j], hi[j] = a, b
            seen += np.bincount(np.concatenate(new), minlength=n)
            found = np.flatnonzero(waiting & (seen >= least))
        near = known[score[known] >= worst - 1e-9 * norm * self.longest]
        exact = (self.vectors[near] * query).sum(axis=1)  # the same for equal vectors, wherever they stand
        best = np.lexsort((self.ids[near], -exact))[:count]
        return self.ids[near[best]], exact[best]


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _search(count: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answers of each block, whose vectors come first and then the queries."""
        block, held, index = None, [], None
        for batch in batches:
            place = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "block", "part", "asks")], axis=1)
            edges = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1).tolist(), len(place)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a == b:
                    continue
                ids, vectors = batch["id"].slice(a, b - a).to_numpy(), _rows(batch["vector"].slice(a, b - a))
                if block != tuple(place[a, :3]):
                    block, held, index = tuple(place[a, :3]), [], None
                if not place[a, 3]:
                    held.append((ids, vectors))
                    continue
                if index is None and held:
                    index = SortedHashes(*(np.concatenate(part) for part in zip(*held, strict=True)))
                    held = []
                if index is None:
                    continue
                found = [index.nearest(key, query, count) for key, query in zip(ids.tolist(), vectors, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(ids, [len(f[0]) for f in found]),
                    "vec_id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})

    return searched


def nearest_vectors(rows: DataFrame, queries: DataFrame, key: str, vector: str, count: int = 20, block: int = BLOCK) -> DataFrame:
    """For each row of ``queries``, the ``count`` rows with the greatest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    id. Keys are integers. A query does not find rows with its own key, and a key that several rows have is found once, with
    its best score. Rows without a key, and vectors that are null, empty or zero or have a null or non-finite component,
    take no part. Vectors meet only those of equal length.
    """
    value = F.col(f"`{vector}`")
    sound = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)

    def taken(of: DataFrame) -> DataFrame:
        return (of.where(sound).where(F.col(f"`{key}`").isNotNull())
                .select(F.col(f"`{key}`").cast("bigint").alias("id"), value.cast("array<double>").alias("vector"), F.size(value).alias("size")))

    held, asked = taken(rows), taken(queries)
    blocks = max(1, ceil(held.count() / block))
    parts = ceil(rows.sparkSession.sparkContext.defaultParallelism / blocks)  # few blocks are searched by several tasks each

    def spread(of: DataFrame, name: str, n: int) -> DataFrame:
        return of.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    there = spread(held.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), "part", parts).withColumn("asks", F.lit(0))
    here = spread(asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")), "block", blocks).withColumn("asks", F.lit(1))
    order = ["size", "block", "part", "asks"]
    found = (there.unionByName(here).repartition(blocks * parts, *order[:3]).sortWithinPartitions(*order)
             .mapInArrow(_search(count), "query_id: bigint, vec_id: bigint, score: double"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
