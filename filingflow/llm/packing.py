"""Packing token sequences of documents into few sequences of fixed length.

Pieces are packed by a linear grouping scheme. The large pieces of a batch are
sorted and cut into groups of equal size, and each is treated as if it were as
long as the longest of its group, so only a few sizes remain. For these sizes
good combinations are found by solving knapsacks against prices, and as many
sequences as each combination allows are laid out. Then the actual documents
take the places, which leaves a little more room than planned, and the small
pieces go by best fit into the room that is left. Every batch holds a bounded
number of pieces and wastes at most about one sequence, however large the input.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingflow.llm.words import Slice, slices
from filingflow.sources.tables import new_run_dir

#: Id after the last token of each document.
END = 1
#: Words whose ids a task remembers; then it starts anew.
REMEMBERED = 1_000_000
#: Pieces packed together in one task, about.
BATCH = 50_000
#: Sizes to which large pieces are rounded, and the share of a sequence from which a piece is large.
SIZES, LARGE = 24, 1 / 6


#: Lines that are not Latin letters with a full stop or comma at most.
_NOT_PLAIN = re.compile(r"^(?![A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$).*$", re.M)


def _letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Encodes texts word by word with a vocabulary in which tokens end with words.

    White space never joins tokens, so a text's ids are those of its words in
    order, and each word is encoded once and remembered by its hash. Plain words
    of Latin letters are encoded many at a time, each ended by a zero byte that
    stands for the end of a word in the merges; all others go through the
    tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        byte, end, ranks = _letters(), "</w>", {}
        for token, i in vocabulary.items():
            if not token.startswith("<|"):
                ranks[bytes(byte[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end)] = i
        self.line = ranks[b"\n"]
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending; word i has ids[starts[i] : starts[i] + counts[i]]
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and each word's first place and count in them."""
        text = "\n".join(words) + "\n"
        other = set(_NOT_PLAIN.findall(text))
        plain = [w for w in words if w not in other] if other else words
        counts, parts = np.zeros(len(words), np.int64), []
        is_plain = np.array([w not in other for w in words], bool)
        if plain:
            text = ("\n".join(plain) + "\n").lower().replace("\n", "\0\n")
            ids = np.array(self.merges.encode_ordinary(text.replace(",\0\n", "\0,\0\n").replace(".\0\n", "\0.\0\n")), "<u4")
            ends = np.flatnonzero(ids == self.line)
            counts[is_plain] = np.diff(ends, prepend=-1) - 1
            parts.append(ids[ids != self.line])
        rest = [w for w, ok in zip(words, is_plain, strict=True) if not ok]
        found = [e.ids for lo in range(0, len(rest), 1000)
                 for e in self.tokenizer.encode_batch(rest[lo : lo + 1000], add_special_tokens=False)]
        counts[~is_plain] = [len(ids) for ids in found]
        parts.append(np.array([i for ids in found for i in ids], "<u4"))
        order = np.concatenate((np.flatnonzero(is_plain), np.flatnonzero(~is_plain)))
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(parts), starts, counts

    def encode(self, texts: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the bounds of the texts in them."""
        words = texts.words()
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = at == len(self.hashes)
        new[~new] = self.hashes[at[~new]] != hashes[~new]
        if new.any():
            data = texts.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            ids, starts, counts = self._encode_words([data[a:b].decode() for a, b in spans])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.starts = np.insert(self.starts, at[new], starts + len(self.ids))
            self.counts = np.insert(self.counts, at[new], counts)
            self.ids = np.concatenate((self.ids, ids))
            at = np.searchsorted(self.hashes, hashes)
        counts = self.counts[at][which]
        before = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.starts[at][which] - before[:-1], counts) + np.arange(before[-1])]
        ends = before[words.bounds()]
        return np.insert(ids, ends[1:], END), ends + np.arange(len(ends))


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pieces(text: Column, tokenizer: str, size: int = 4096, with_ids: bool = False) -> Column:
    """A text's ids and the end id, cut into pieces of ``size`` tokens, the last one shorter.

    An array of structs: ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` (of the little-endian 32-bit ids) and, if asked
    for, ``ids``. A null or empty text is one piece, the end id alone.
    """
    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    if with_ids:
        kinds["ids"] = pa.list_(pa.int32())
    names = ", ".join(f"{k}: {'array<int>' if k == 'ids' else 'int' if k == 'piece' else 'bigint'}" for k in kinds)

    @F.arrow_udf(f"array<struct<{names}>>")
    def cut(column: pa.Array) -> pa.Array:
        encoder = _tokenizer(tokenizer)
        rows: list[tuple] = []
        bounds = [0]
        for texts in slices(column):
            ids, ends = encoder.encode(texts)
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                for i, at in enumerate(range(a, b, size)):
                    part = ids[at : min(b, at + size)]
                    rows.append((i, at - a, len(part), zlib.crc32(part), *([part.astype(np.int32)] * with_ids)))
                bounds.append(len(rows))
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        values = [pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(values, list(kinds)))

    return cut(text)


def _combination(sizes: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """How many pieces of each size fill a sequence best, by a knapsack over its tokens; larger pieces count for more."""
    worth = sizes * (1 + 0.05 * sizes / size)
    best = np.zeros(size + 1)
    taken = []
    for length, price, most in zip(sizes, worth, left, strict=True):
        for _ in range(min(int(most), size // int(length))):
            new = np.concatenate((np.full(length, -1.0), best[:-length] + price))
            better = new > best
            taken.append(better)
            best = np.where(better, new, best)
    out, room = np.zeros(len(sizes), int), int(np.argmax(best))
    at = len(taken)
    for i in range(len(sizes) - 1, -1, -1):
        for _ in range(min(int(left[i]), size // int(sizes[i]))):
            at -= 1
            if taken[at][room]:
                out[i] += 1
                room -= sizes[i]
    return out


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset in it for each piece of the given lengths, none above ``size``."""
    order = np.argsort(-lengths, kind="stable")
    n_full = int((lengths == size).sum())
    n_large = int((lengths >= size * LARGE).sum())
    where, room = np.zeros(len(lengths), np.int64), [0] * n_full
    where[order[:n_full]] = np.arange(n_full)
    groups = [g for g in np.array_split(order[n_full:n_large], SIZES) if len(g)]
    queues = [g.tolist()[::-1] for g in groups]
    sizes = np.array([lengths[g[0]] for g in groups], int)
    left = np.array([len(g) for g in groups], int)
    while left.any():
        some = np.flatnonzero(left)
        use = np.zeros(len(left), int)
        use[some] = _combination(sizes[some], left[some], size)
        times = int((left[use > 0] // use[use > 0]).min())
        for _ in range(times):
            free = size
            for g in np.flatnonzero(use):
                for _ in range(use[g]):
                    i = queues[g].pop()
                    where[i] = len(room)
                    free -= int(lengths[i])
            room.append(free)
        left -= use * times
    open_rooms = sorted((free, i) for i, free in enumerate(room) if free)
    for i in order[n_large:].tolist():
        length = int(lengths[i])
        at = bisect_left(open_rooms, (length, -1))
        free, sequence = open_rooms.pop(at) if at < len(open_rooms) else (size, len(room))
        if sequence == len(room):
            room.append(size)
        where[i] = sequence
        if free > length:
            insort(open_rooms, (free - length, sequence))
    by_sequence = np.argsort(where, kind="stable")
    before = np.cumsum(lengths[by_sequence]) - lengths[by_sequence]
    first = np.concatenate(([True], np.diff(where[by_sequence]) > 0)) if len(where) else np.zeros(0, bool)
    offsets = np.zeros(len(lengths), np.int64)
    offsets[by_sequence] = before - np.maximum.accumulate(np.where(first, before, 0)) if len(where) else before
    return where, offsets


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 4096,
         with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns a row per piece: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and, if asked for, ``ids``.
    Repeated rows are packed as often as they occur; null and empty texts take
    one token. ``tokenizer`` is the path of the vocabulary on every executor.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(f"`{key}`").alias("__key"), F.explode(pieces(F.col(f"`{text}`"), tokenizer, size, with_ids)).alias("p"))
    path = new_run_dir(spark, "pieces")
    found.select(F.monotonically_increasing_id().alias("__row"), "__key", "p.*").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    batches = -(-stored.count() // BATCH) or 1
    kept = stored.drop("ids")

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by("__row")
        where, offsets = pack_lengths(group["length"].to_numpy(), size)
        sequence = pa.array(where + (group["__batch"][0].as_py() << 32), pa.int64())
        return group.drop_columns("__batch").append_column("sequence_id", sequence).append_column("offset", pa.array(offsets, pa.int64()))

    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    packed = (kept.withColumn("__batch", F.pmod(F.xxhash64("__row"), F.lit(batches)))
              .groupBy("__batch").applyInArrow(place, schema))
    if with_ids:
        packed = packed.join(stored.select("__row", "ids"), "__row")
    return packed.drop("__row").withColumnRenamed("__key", key)
