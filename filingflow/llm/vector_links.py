"""Near-duplicate vectors by a forest of random-projection trees.

Equal vectors of a label are one class, which counts its copies. Each tree splits
the classes of a label again and again at the median of their projections on a
random direction, one for each tree and level. Vectors near the cut go to both
sides, so near pairs seldom part. A node becomes a leaf when it is small, or when
most of it would go to both sides. While the trees grow, only projections move,
not vectors. Then vectors are compared within leaves only. Two that share several
leaves count in the first of them, so links are counted without listing them.
Large leaves are compared in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators.components import connected_components
from filingflow.operators.joins import broadcast_if_small
from filingflow.sources.tables import stored

TREES = 4
#: Vectors in a leaf, about, and in a block of a leaf that can't be split.
LEAF, BLOCK = 1000, 5000
#: Levels of all trees whose projections are computed in one pass over the vectors.
LEVELS = 8
#: Half the width of the strip around a cut that goes to both sides, in typical projected distances of the
#: farthest linked pair. Such a pair parts at one level in about a hundred, and must part in every tree to be missed.
SPILL = 0.7


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _project(trees: int, first: int):
    def projections(vectors: pa.Array) -> pa.Array:
        """Each vector on the directions of ``LEVELS`` levels of every tree, scaled to a spread of about 1."""
        sizes = vectors.value_lengths().to_numpy()
        data, starts = vectors.flatten().to_numpy().astype(float), np.concatenate(([0], np.cumsum(sizes)))
        width = trees * LEVELS
        out = np.zeros((len(sizes), width), np.float32)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            directions = np.random.default_rng([first, int(size)]).normal(size=(size, width))
            directions *= np.sqrt(size) / np.linalg.norm(directions, axis=0)
            out[rows] = _unit(data[starts[rows][:, None] + np.arange(size)]) @ directions
        return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * width, pa.int32()), pa.array(out.ravel()))

    return F.arrow_udf(projections, "array<float>")


def _roots(group: np.ndarray) -> np.ndarray:
    """Representative of each place in a forest of parents."""
    while True:
        up = group[group]
        if (up == group).all():
            return group
        group = up


def _compare(least: float):
    def compared(group: pa.Table) -> pa.Table:
        """Links of each class that count in this leaf, and the first class that it reaches here."""
        group = group.sort_by("class")
        ids, leaf = group["class"].to_numpy(), group["leaf"][0].as_py()
        one, two = group["one"][0].as_py(), group["two"][0].as_py()
        block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
        x = _unit(group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float))
        rough = x.astype(np.float32)
        held = group["leaves"].combine_chunks()
        sizes = held.value_lengths().to_numpy()
        table = np.repeat(held.flatten().to_numpy()[np.cumsum(sizes) - sizes][:, None], sizes.max(), 1)
        table[np.arange(sizes.max()) < sizes[:, None]] = held.flatten().to_numpy()
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for lo in range(0, len(ids), 500):
            a, b = np.nonzero(rough[lo : lo + 500] @ rough[lo:].T >= least - 1e-4)
            a, b = a + lo, b + lo
            fits = (a < b) & (np.minimum(block[a], block[b]) == one) & (np.maximum(block[a], block[b]) == two)
            a, b = a[fits], b[fits]
            near = np.zeros(len(a), bool)
            for at in range(0, len(a), 50_000):
                i, j = a[at : at + 50_000], b[at : at + 50_000]
                near[at : at + 50_000] = linked = np.einsum("ij,ij->i", x[i], x[j]) >= least
                i, j = i[linked], j[linked]
                shared = np.where((table[i][:, :, None] == table[j][:, None, :]).any(2), table[i], np.iinfo(np.int64).max)
                first = shared.min(1) == leaf
                i, j = i[first], j[first]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
            a, b = a[near], b[near]
            while len(a):
                ra, rb = parent[a], parent[b]
                if (ra == rb).all():
                    break
                np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
                parent = _roots(parent)
        return pa.table({"class": ids, "links": links, "root": ids[parent]})

    return compared


def _leaves(classes: DataFrame, least: float, trees: int, leaf: int) -> DataFrame:
    """The leaves that hold each class: ``class`` and ``node``."""
    margin = SPILL * float(np.sqrt(2 - 2 * least))
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    depth = 0
    while True:
        if depth % LEVELS == 0:  # a new set of directions
            places = stored(classes.select("class", "kind", _project(trees, depth)("vector").alias("p")), "vector-places")
            if depth:
                level = stored(level.select("class", "tree", "node"), "vector-nodes").join(places, "class")
            else:
                level = places.select("*", tree).withColumn("node", F.xxhash64("kind", "tree"))
            level = level.select("class", "tree", "node", F.slice("p", F.col("tree") * LEVELS + 1, LEVELS).alias("p"))
        p = F.col("p")[depth % LEVELS]
        nodes = level.groupBy("node").agg(F.count("*").alias("n"), F.percentile_approx(p, [i / 20 for i in range(1, 20)], 1000).alias("q"))
        middle = F.col("q")[9]
        below = F.size(F.filter("q", lambda v: v <= middle + margin))
        above = F.size(F.filter("q", lambda v: v >= middle - margin))
        cuts = stored(nodes.where((F.col("n") > leaf) & (F.greatest(below, above) < 16)).select("node", middle.alias("cut")), "vector-cuts")
        if cuts.isEmpty():
            return stored(level.select("class", "node"), "vector-leaves")
        sides = F.array_compact(F.array(F.when(p <= F.col("cut") + margin, F.xxhash64("node", F.lit(0))),
                                        F.when(p >= F.col("cut") - margin, F.xxhash64("node", F.lit(1)))))
        level = (level.join(broadcast_if_small(cuts), "node", "left")
                 .select("class", "tree", "p", F.explode(F.when(F.col("cut").isNull(), F.array("node")).otherwise(sides)).alias("node")))
        depth += 1


def linked_vectors(rows: DataFrame, key: str, vector: str, label: str, least: float, trees: int = TREES,
                   leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least``.

    Returns a row for each row, with ``key``, ``n_links`` (other vectors linked
    directly) and ``component_id`` (the smallest key reachable by links, itself
    included). Keys are integers. A repeated row is a vector of its own, linked with
    its copies. A vector that is null, zero or empty, or has a null or non-finite
    component, links with nothing, and so does one without a label.
    """
    value = F.col(f"`{vector}`")
    sound = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    same = ["kind", "hash", "hash2"]  # equal where vector and label are
    every = rows.select(F.col(f"`{key}`").alias("id"), value.alias("vector"), F.when(F.col(f"`{label}`").isNotNull() & sound, F.xxhash64(f"`{label}`", F.size(value))).alias("kind"))
    every = every.withColumns({"hash": F.xxhash64("vector"), "hash2": F.xxhash64(F.lit(2), "vector")})
    classes = every.where("kind is not null").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()), "vector-classes")
    leaves = _leaves(classes, least, trees, leaf)

    sizes = leaves.groupBy(F.col("node").alias("leaf")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    large = stored(sizes.where("blocks > 1"), "vector-blocks")
    held = classes.select("class", "copies", "vector").join(leaves.groupBy("class").agg(F.sort_array(F.collect_set("node")).alias("leaves")), "class")
    held = held.withColumn("leaf", F.explode("leaves")).join(broadcast_if_small(large), "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    held = held.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = held.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("other", "blocks")
    found = stored(held.groupBy("leaf", "one", "two").applyInArrow(_compare(least), "class: bigint, links: bigint, root: bigint").where("links > 0 or class != root"), "vector-links")

    edges = found.where("class != root").select(F.col("class").alias("node"), F.col("root").alias("key"))
    edges = edges.union(edges.select("key", "key")).distinct()
    groups = connected_components(edges.select("node").distinct(), edges).select(F.col("node").alias("class"), "component")
    narrow = classes.drop("vector").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = narrow.groupBy("component").agg(F.min("id").alias("component_id"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    result = narrow.join(links, "class", "left").join(first, "component").select(
        *same, "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (every.drop("vector").join(result, same, "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").cast("bigint").alias("component_id")))
