"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of the mix by its weight, but at most a multiple of its
own size. All its documents then have the same fractional number of copies.
Two fractions at a time are rounded against each other: mass in words moves
from one document to the other, in a random direction that leaves both
expectations as they were, until one of them is whole. The sum in words stays,
so the mix meets its target. Batches of a source are rounded apart; the one
fraction that each leaves over meets those of other batches on the next level
of a reduction tree, until one is left, which takes the nearer whole number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.llm.ranking import ranked
from filingflow.sources.tables import shared_dir

#: Documents rounded in one task, about, and fractions that meet on a level of the tree.
BATCH = 20_000


def source_targets(sizes: DataFrame, source: str, size: str, weights: list[float], share: float, most: float) -> DataFrame:
    """A row per source: ``source``, ``source_size``, ``documents`` and ``target``.

    Sources in code-point order (null last) take ``weights`` in turn. Targets
    share ``share`` times all sizes by weight and stop at ``most`` times the source's
    size; what is above is shared again among the others by weight.
    """
    totals = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"), F.count("*").alias("documents"))
    order = [F.col("source").isNull(), F.col("source")]
    weight = F.element_at(F.lit([float(w) for w in weights]).cast("array<double>"), (F.col("rank") % len(weights) + 1).cast("int"))
    totals = ranked(totals, order).withColumn("weight", weight)
    limit, level = F.col("source_size") * most, 0.0
    wanted = (totals.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        full = limit <= F.col("weight") * level
        fixed, rest = totals.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (wanted - (fixed or 0)) / rest if rest else level
        if new <= level:
            break
        level = new
    return totals.select("source", "source_size", "documents", F.least(limit, F.col("weight") * level).alias("target"))


def round_against(fractions: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round fractions in pairs so that the sum of fraction times size stays; the place left unrounded, or -1."""
    out, left = fractions.copy(), -1
    p = a = 0.0
    for i, (q, b, u) in enumerate(zip(fractions.tolist(), sizes.tolist(), random.random(len(out)).tolist(), strict=True)):
        if left < 0:
            left, p, a = i, q, b
            continue
        up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
        moved = up if u * (up + down) < down else -down
        p, q = p + moved / a, q - moved / b
        if p < 1e-9 or p > 1 - 1e-9:
            out[left] = round(p)
            left, p, a = i, q, b
        else:
            out[i] = round(q)
            continue
        if p < 1e-9 or p > 1 - 1e-9:
            out[left], left = round(p), -1
    if left >= 0:
        out[left] = p
    return out, left


def mix(docs: DataFrame, key: str, source: str, size: str, weights: list[float], share: float = 1.0, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``, the number of times (0 to ``most``, rounded up) that the document
    is taken. Documents of size 0 are never taken; null sizes count as 0. Repeated rows
    are mixed apart. The result depends on the rows and ``seed`` alone.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"),
                       F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("bigint").alias("size")).checkpoint()
    targets = source_targets(rows, "source", "size", weights, share, most).withColumnRenamed("source", "of").checkpoint()
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    batches = F.ceil(F.col("documents") / BATCH)
    rows = (rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor(wanted + 1e-12)).withColumn("part", F.greatest(wanted - F.col("whole"), F.lit(0.0)))
            .withColumn("batch", F.pmod(F.xxhash64("key", F.lit(seed)), batches)).drop("documents"))

    def rounded(last: bool):
        def part(group: pa.Table) -> pa.Table:
            group = group.sort_by([("size", "descending"), ("key", "ascending")])
            parts = group["part"].to_numpy().copy()
            open_ = np.flatnonzero((parts > 1e-9) & (parts < 1 - 1e-9))
            name = f"{group['source'][0].as_py()}/{group['batch'][0].as_py()}".encode()
            random = np.random.default_rng([seed, *name])
            found, left = round_against(parts[open_], group["size"].to_numpy()[open_].astype(float), random)
            if last and left >= 0:
                found[left] = round(found[left])
            parts[open_] = found
            return group.set_column(group.column_names.index("part"), "part", pa.array(parts, pa.float64()))
        return part

    done, level, most_batches = None, rows, (targets.agg(F.max("documents")).first()[0] or 0) // BATCH + 1
    while True:
        last = most_batches == 1
        level = level.groupBy("source", "batch").applyInArrow(rounded(last), rows.schema).checkpoint()
        is_open = (F.col("part") > 1e-9) & (F.col("part") < 1 - 1e-9)
        whole = level if last else level.where(~is_open)
        done = whole if done is None else done.unionByName(whole)
        if last:
            break
        most_batches = -(-most_batches // BATCH)
        level = level.where(is_open).withColumn("batch", F.pmod("batch", F.lit(most_batches)))
    return done.select(F.col("key").alias(key), F.col("source"), "size", "source_size", "target",
                       (F.col("whole") + F.round("part")).cast("int").alias("copies"))
