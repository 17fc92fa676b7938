"""Near-duplicate texts: a Jaccard join on word shingles with adaptive prefixes.

Two texts link if their sets of shingles share at least 3/4 of their union. In
any fixed order of all shingles, linked sets then share l shingles among the
first ``n - ceil(3n/4) + l`` of each, whatever l. That holds for every order, and
is used twice.

1. Ordered by hash. Each text sends the first half or so of its shingles and
   learns how many occur in no other text. Most texts have too many of these to
   link with anything and are done.
2. Ordered by frequency, rare ones first, for the texts that remain. Each takes a
   longer prefix, and asks for more shared shingles, the more candidates its
   prefix is expected to meet. Texts that share enough are compared in full.

Texts with equal sets are joined first. Then each text is compared with a leader
of the lists that it shares, so a group of any size is joined in as many
comparisons as it has texts. Only texts still apart after that are compared with
all members of the groups that they may belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm.words import mix, owners, shingle_sets, slices
from filingflow.operators.components import connected_components
from filingflow.sources.tables import new_run_dir, shared_dir, stored

#: Bytes of text whose shingles are counted in one task, about.
BUCKET_BYTES = 16_000_000
#: Texts whose shingles are sent together, at most, and their bytes, about.
CHUNK, CHUNK_BYTES = 4000, 2_000_000
#: Texts of each side that are compared in one task.
BLOCK = 1000

_CHUNK = "chunk: bigint, at: int, tokens: binary, several: binary, keys: binary, sizes: binary, marks: binary, sets: binary"
_MESSAGE = "bucket: int, " + _CHUNK


def _need(n: np.ndarray) -> np.ndarray:
    """Least overlap of a set of n with any set that it links with."""
    return (3 * n + 3) // 4


def _first_shared(n: np.ndarray) -> np.ndarray:
    """Shared shingles asked for in the order by hash."""
    return n // 4 + 1


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + counts[i] - 1`` of all i in a row."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _chunk_id(partition: int, number: int, keys: np.ndarray) -> int:
    """Id of a partition's chunk: its place in bits 39 to 62 and 19 to 38, and below them a hash of its keys in order.

    The place tells chunks of equal keys apart; the hash tells a chunk from one of other rows that a repeated task puts there.
    """
    spread = mix(keys.view(np.uint64) + np.arange(len(keys), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return partition << 39 | number << 19 | int(mix(spread.sum(keepdims=True))[0] >> np.uint64(45))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in chunks of few texts and few bytes; a longer text is a chunk of its own."""
    for batch in batches:
        for texts in slices(batch.column(1), CHUNK_BYTES):
            for at in range(0, len(texts), CHUNK):
                yield batch.slice(texts.first + at, min(CHUNK, len(texts) - at))


def _count_shingles(texts: DataFrame, buckets: int, whole: bool) -> DataFrame:
    """How frequent the shingles of each text are, by chunks of texts.

    ``texts`` has ``key`` and ``text``. A chunk's distinct shingles are sent to
    buckets by hash, each once however many of its texts have it. Returns rows
    of the chunks: one with its texts, and one for each part of its shingles with
    their frequencies, in ``tokens``, on a scale of 16 steps per doubling. With
    ``whole`` all shingles count, and the sets are kept; else the prefixes by hash.
    """
    shift = 64 - (buckets.bit_length() - 1)

    def send(batches):
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(_chunks(batches)):
            sets, sizes, marks = [], [], []
            for part in slices(batch.column(1)):
                found, bounds = shingle_sets(part.lower())
                n = np.diff(bounds)
                for seed in (1, 2):  # two sums make a mark of the set
                    total = np.concatenate(([0], np.cumsum(mix(found + np.uint64(seed)), dtype=np.uint64)))
                    marks.append(total[bounds[1:]] - total[bounds[:-1]])
                if not whole:
                    found = found[_ranges(bounds[:-1], np.minimum(n, n - _need(n) + _first_shared(n)))]
                sets.append(found)
                sizes.append(n)
            if not sets:
                continue
            found, n = np.concatenate(sets), np.concatenate(sizes)
            keys = batch.column(0).to_numpy().astype(np.int64)
            sent = n if whole else np.minimum(n, n - _need(n) + _first_shared(n))
            spread = mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            tokens, first, counts = np.unique(spread, return_index=True, return_counts=True)
            who = np.repeat(np.arange(len(n)), sent)[first]
            who[counts > 1] = len(n)
            chunk = _chunk_id(partition, number, keys)
            rows = [{"bucket": -1 - chunk % max(1000, buckets), "chunk": chunk, "at": -1, "keys": keys.tobytes(), "sizes": n.astype(np.int32).tobytes(),
                     "marks": np.stack([np.concatenate(marks[::2]), np.concatenate(marks[1::2])]).tobytes(),
                     "sets": found.tobytes() if whole else who.astype(np.uint16).tobytes()}]
            place = tokens >> np.uint64(shift) if buckets > 1 else np.zeros(len(tokens), np.uint64)
            short = (tokens >> np.uint64(shift - 32) if buckets > 1 else tokens >> np.uint64(32)).astype(np.uint32)
            edges = np.searchsorted(place, np.arange(buckets + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(edges)).tolist():
                lo, hi = edges[b], edges[b + 1]
                rows.append({"bucket": b, "chunk": chunk, "at": int(lo), "tokens": short[lo:hi].tobytes(),
                             "several": np.minimum(counts[lo:hi], 255).astype(np.uint8).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    def count(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() >= 0:
            parts = [np.frombuffer(t.as_py(), np.uint32) for t in group["tokens"]]
            several = np.concatenate([np.frombuffer(t.as_py(), np.uint8) for t in group["several"]])
            _, which = np.unique(np.concatenate(parts), return_inverse=True)
            scale = np.minimum(16 * np.log2(np.bincount(which, several)), 255).astype(np.uint8)[which]
            ends = np.cumsum([len(p) for p in parts])
            group = group.set_column(group.column_names.index("tokens"), "tokens", pa.array(
                [scale[e - len(p) : e].tobytes() for e, p in zip(ends, parts, strict=True)], pa.binary()))
        return group.drop_columns("bucket")

    schema = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("at", pa.int32()),
                        *[(c, pa.binary()) for c in ("tokens", "several", "keys", "sizes", "marks", "sets")]])
    return texts.mapInArrow(send, _MESSAGE).groupBy("bucket").applyInArrow(count, _CHUNK)


def _open_chunk(group: pa.Table):
    """The texts of a chunk and the frequencies of its distinct shingles."""
    group = group.sort_by("at")
    head = {c: group[c][0].as_py() for c in ("keys", "sizes", "marks", "sets")}
    scale = np.frombuffer(b"".join(t.as_py() for t in group["tokens"][1:]), np.uint8)
    return (np.frombuffer(head["keys"], np.int64), np.frombuffer(head["sizes"], np.int32).astype(np.int64),
            np.frombuffer(head["marks"], np.int64).reshape(2, -1), head["sets"], scale)


def _judge(group: pa.Table) -> pa.Table:
    """Whether a text may link with another, by the shingles of its prefix that occur elsewhere."""
    keys, n, marks, who, scale = _open_chunk(group)
    alone = np.bincount(np.frombuffer(who, np.uint16)[scale == 0], minlength=len(n) + 1)[: len(n)]
    prefix = np.minimum(n, n - _need(n) + _first_shared(n))
    may = (n > 0) & (prefix - alone >= _first_shared(_need(n)))
    return pa.table({"key": keys, "n": n, "mark1": marks[0], "mark2": marks[1], "may": may})


def _postings(group: pa.Table) -> pa.Table:
    """Prefixes by frequency: the shingles, rare first, under which a text is listed."""
    keys, n, _, sets, scale = _open_chunk(group)
    found = np.frombuffer(sets, np.uint64)
    spread = mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    scale = scale[np.unique(spread, return_inverse=True)[1]].astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(n)))
    text = owners(bounds)
    order = np.lexsort((spread, scale, text))
    spread, scale = spread[order], scale[order]
    place = np.arange(len(text)) - bounds[text]
    others = np.exp2(scale / 16) - 1
    cost = np.bincount(text, others * (place <= (n - _need(n))[text]), len(n))
    shared = np.minimum(1 + (cost / np.maximum(n, 1)).astype(np.int64), n // 8 + 1)
    listed = (scale > 0) & (place < (n - _need(n) + shared)[text])
    at = text[listed]
    central = np.bincount(text, scale, len(n)) / np.maximum(n, 1)
    return pa.table({"token": spread[listed].view(np.int64), "key": keys[at], "n": n[at], "shared": shared[at], "central": central[at],
                     "known": np.bincount(text, scale > 0, len(n)).astype(np.int64)[at]})


def _sets(batches):
    """The sets of a chunk's texts, from the row that holds them."""
    for batch in batches:
        for keys, sizes, sets in zip(*(batch[c].to_pylist() for c in ("keys", "sizes", "sets")), strict=True):
            ends = np.cumsum(np.frombuffer(sizes, np.int32), dtype=np.int64) * 8
            parts = [sets[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"key": np.frombuffer(keys, np.int64), "shingles": pa.array(parts, pa.binary())})


def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * shared >= 75 * (len(x) + len(y) - shared))
    return pa.array(out, pa.bool_())


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets link."""
    linked = F.arrow_udf(_linked, "boolean")
    left, right = (sets.select(F.col("key").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(linked("set_a", "set_b")).select("a", "b")


def _labels(edges: DataFrame) -> DataFrame:
    """Component of each text in ``edges`` (``a``, ``b``)."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("key")).union(edges.select(F.col("b"), F.col("b")))
    return connected_components(ends.select("node").distinct(), ends)


def _shares_enough() -> Column:
    return F.expr("count(*) >= least(any_value(shared_a), any_value(shared_b))")


def _may_link() -> Column:
    """Whether two sets could link if they shared all shingles that occur in other texts at all."""
    return F.expr("7 * least(known_a, known_b) >= 3 * (n_a + n_b)")


def _led(lists: DataFrame) -> DataFrame:
    """For each text, the leader of another component that it shares most with, if enough.

    A list is led by its most central text, whose shingles are the most frequent on average: the
    original among its copies, to which all of them are nearest.
    """
    leader = F.min_by(F.struct("key", "n", "shared", "component", "known"), F.struct(-F.col("central"), "key"))
    leaders = lists.groupBy("token").agg(leader.alias("l"), F.count("*").alias("c")).where("c > 1")
    met = (lists.join(leaders, "token").where("component != l.component")
           .select(F.col("key").alias("a"), F.col("l.key").alias("b"), F.col("n").alias("n_a"), F.col("l.n").alias("n_b"),
                   F.col("shared").alias("shared_a"), F.col("l.shared").alias("shared_b"),
                   F.col("known").alias("known_a"), F.col("l.known").alias("known_b")).where(_may_link()))
    best = met.groupBy("a", "b").agg(F.count("*").alias("c"), _shares_enough().alias("enough")).where("enough")
    return best.groupBy("a").agg(F.max_by("b", F.struct("c", "b")).alias("b"))


def _compared(group: pa.Table) -> pa.Table:
    """For each of our texts, a link with each other component that it reaches, from one index of all shingles."""
    left, right = group.filter(group["ours"]), group.filter(pc.invert(group["ours"]))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in right["shingles"]]
    n = np.array([len(x) for x in sets], np.int64)
    found, of = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(n)), n)
    order = np.argsort(found, kind="stable")
    found, of, keys, out = found[order], of[order], right["key"].to_numpy(), []
    groups = right["component"].to_numpy()
    for key, group, x in zip(left["key"].to_pylist(), left["component"].to_pylist(), left["shingles"], strict=True):
        x = np.frombuffer(x.as_py(), np.uint64)
        lo, hi = np.searchsorted(found, x), np.searchsorted(found, x, "right")
        shared = np.bincount(of[_ranges(lo, hi - lo)], minlength=len(n))
        links = np.flatnonzero((100 * shared >= 75 * (len(x) + n - shared)) & (groups != group))
        out += [(key, other) for other in keys[links[np.unique(groups[links], return_index=True)[1]]].tolist()]
    return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def _between(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts that are still in different components.

    Texts are put into families by the most frequent shingle that they are listed under. A text of a smaller
    component is held against a family as a whole: it must share enough listed shingles with some of its texts.
    Then it is compared with all of them, in blocks of both sides.
    """
    lengths = lists.groupBy("token").agg(F.count("*").alias("c"))
    texts = (lists.join(lengths, "token").groupBy("key", "component")
             .agg(F.max_by("token", F.struct("c", "token")).alias("family")).checkpoint())
    sizes = texts.groupBy("component").agg(F.count("*").alias("size"))
    placed = texts.join(sizes, "component").select("key", "family", F.struct("size", "component").alias("rank"))
    lists = lists.join(placed, "key").checkpoint()
    there = (lists.groupBy("token", F.col("family").alias("other"))
             .agg(F.max("rank").alias("top"), F.min("shared").alias("other_shared"), F.min("n").alias("least"),
                  F.max(7 * F.col("known") - 3 * F.col("n")).alias("slack")))
    near = (lists.join(there, "token").where("rank < top and 7 * known >= 3 * (n + least) and slack >= 3 * n")
            .groupBy("key", "rank.component", "other").agg(F.expr("count(*) >= least(any_value(shared), min(other_shared))").alias("enough"))
            .where("enough").drop("enough").checkpoint())
    members = texts.select("key", "component", F.col("family").alias("other"))
    blocks = (near.groupBy("other").agg(F.ceil(F.count("*") / BLOCK).alias("lefts"))
              .join(members.groupBy("other").agg(F.ceil(F.count("*") / BLOCK).alias("rights")), "other").checkpoint())

    def dealt(rows: DataFrame, own: str, all_of: str) -> DataFrame:
        rows = rows.join(blocks, "other").join(sets, "key").withColumn(own[:-1], F.pmod(F.xxhash64("key"), F.col(own)))
        rows = rows.withColumn(all_of[:-1], F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(all_of) - 1)))
        return rows.select("other", "left", "right", "key", "component", "shingles", F.lit(own == "lefts").alias("ours"))

    both = dealt(near, "lefts", "rights").unionByName(dealt(members, "rights", "lefts"))
    return both.groupBy("other", "left", "right").applyInArrow(_compared, "a: bigint, b: bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts linked by near-equal sets of five-word shingles.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that a
    text reaches by links, itself included. Keys are integers, each for one text;
    rows without a key are left out. A text of fewer than five words has one shingle,
    its whole sequence; null texts and texts without words have none and
    link with nothing. Only A-Z and a-z are alike.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(f"`{key}`").cast("bigint").alias("key"), F.col(f"`{text}`").alias("text")).where("key is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def buckets(of: float) -> int:
        return 1 << max(2, int(of // BUCKET_BYTES).bit_length())

    known = (_count_shingles(texts, buckets(size), False).groupBy("chunk")
             .applyInArrow(_judge, "key: bigint, n: bigint, mark1: bigint, mark2: bigint, may: boolean").checkpoint())
    classes = (known.where("n > 0").groupBy("mark1", "mark2").agg(F.min("key").alias("first"), F.max("may").alias("may")).checkpoint())
    left = texts.join(classes.where("may").select(F.col("first").alias("key")), "key", "left_semi")
    path = new_run_dir(spark, "near-duplicates")
    _count_shingles(left, buckets(size / 4), True).write.mode("overwrite").parquet(path)
    chunks = spark.read.parquet(path)
    lists = chunks.groupBy("chunk").applyInArrow(_postings, "token: bigint, key: bigint, n: bigint, shared: bigint, central: double, known: bigint")
    lists = lists.withColumn("component", F.col("key")).checkpoint()
    sets = stored(chunks.where("at = -1").select("keys", "sizes", "sets").mapInArrow(_sets, "key: bigint, shingles: binary"), "shingle-sets")
    edges = None
    while True:
        new = stored(_verified(_led(lists), sets), "text-links")
        if new.isEmpty():
            break
        edges = new if edges is None else edges.union(new)
        labels = _labels(edges).select(F.col("node").alias("key"), F.col("component").alias("joined"))
        lists = (lists.join(labels, "key", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined"))
        mixed = lists.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("token")
        lists = stored(lists.join(mixed, "token", "left_semi"), "shingle-lists")
    new = _between(lists, sets)
    edges = (new if edges is None else edges.union(new)).checkpoint()
    labels = _labels(edges).select(F.col("node").alias("first"), F.col("component").alias("joined"))
    classes = classes.join(labels, "first", "left").select("mark1", "mark2", F.coalesce("joined", "first").alias("component_id"))
    return (known.join(classes, ["mark1", "mark2"], "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")))
