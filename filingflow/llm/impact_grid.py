"""Ranked search with a grid of terms and documents, kept as a quadtree of maxima.

A cell of the grid holds what a term adds to a document's score. The quadtree
stores only squares with a cell in them, each with its greatest value. A query
follows the paths of all its terms at once: for a range of documents, the sum of the
squares' maxima is a bound on every score in it. The ranges with the greatest
bounds are opened first, until none can hold a document for the list.

Documents are read twice. The first pass keeps, for each, the counts of the terms
that queries may have. The second builds a grid for each batch of documents and
asks it all queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm.words import letter_runs
from filingflow.sources.tables import new_run_dir

#: Bits of a term's hash that tell at once whether a query may have it.
SIEVE_BITS = 20
#: Queries that are asked together, about; they and their terms are sent to every task.
ASKED = 2000
#: Ranges of documents opened at a time.
OPENED = 128


def _query_terms(column: str):
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, hashes in letter_runs(batch.column(1)):
                yield pa.RecordBatch.from_pydict({column: batch.column(0).take(pa.array(text)), "term": hashes.view(np.int64)})

    return terms


def _counted(sieve: np.ndarray):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Length of each document in terms, and how often it has each term that passes the sieve."""
        for batch in batches:
            length = np.zeros(batch.num_rows, np.int64)
            texts, terms = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for text, hashes in letter_runs(batch.column(1)):
                length += np.bincount(text, minlength=batch.num_rows)
                may = sieve[hashes >> np.uint64(64 - SIEVE_BITS)]
                texts.append(text[may])
                terms.append(hashes[may])
            text, term = np.concatenate(texts), np.concatenate(terms)
            order = np.lexsort((term, text))
            text, term = text[order], term[order]
            first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])))) if len(text) else np.zeros(0, np.int64)
            bounds = pa.array(np.searchsorted(text[first], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(0), "length": length,
                "terms": pa.ListArray.from_arrays(bounds, pa.array(term[first].view(np.int64))),
                "counts": pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(first, len(text))).astype(np.int64)))})

    return counts


def _spaced(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**32 with a zero between each two."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class ImpactGrid:
    """A quadtree over the cells (``rows``, ``columns``, ``values``), values above 0 and no cell twice.

    Rows stand apart by ``gap``, so that a square over few columns holds a single row.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int):
        self.levels = max(1, (width - 1).bit_length() + 4, (height - 1).bit_length())
        self.gap = 1 << self.levels - (height - 1).bit_length()
        code = _spaced(rows * self.gap) << np.uint64(1) | _spaced(columns)
        order = np.argsort(code)
        code, top = code[order], values[order]
        self.tops, self.children = [np.append(top, 0)], [None]
        for _ in range(self.levels):
            up = code >> np.uint64(2)
            first = np.flatnonzero(np.concatenate(([True], up[1:] != up[:-1])))
            children = np.full((len(first) + 1, 4), len(code))  # the place after the last stands for an empty square
            children[np.repeat(np.arange(len(first)), np.diff(np.append(first, len(code)))), code & np.uint64(3)] = np.arange(len(code))
            code, top = up[first], np.maximum.reduceat(top, first)
            self.tops.append(np.append(top, 0))
            self.children.append(children)

    def best(self, rows: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` columns with the greatest sums over ``rows``, all of ``least`` or more; ties go to the lower column."""
        at = rows * self.gap
        waiting = {self.levels: (np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64), self.tops[-1][[0]] * len(rows))}
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            for level, (squares, place, bound) in list(waiting.items()):
                may = bound >= least
                if len(sums) == count:  # an equal sum counts only in a lower column
                    may &= (bound > least) | (place << level < columns[-1])
                if may.any():
                    waiting[level] = squares[may], place[may], bound[may]
                else:
                    del waiting[level]
            if not waiting:
                return columns, sums
            level = max(waiting, key=lambda k: waiting[k][2].max())
            squares, place, bound = waiting.pop(level)
            if len(bound) > OPENED:
                order = np.argpartition(-bound, OPENED)
                rest = order[OPENED:]
                waiting[level] = squares[rest], place[rest], bound[rest]
                squares, place = squares[order[:OPENED]], place[order[:OPENED]]
            side = (at >> level - 1 & 1) << 1
            squares = np.concatenate([self.children[level][squares, side + half] for half in (0, 1)])
            place = np.concatenate([place * 2, place * 2 + 1])
            bound = self.tops[level - 1][squares].sum(axis=1)
            if level > 1:
                if level - 1 in waiting:
                    squares, place, bound = (np.concatenate(both) for both in zip(waiting[level - 1], (squares, place, bound), strict=True))
                waiting[level - 1] = squares, place, bound
                continue
            may = bound >= least
            columns, sums = np.concatenate((columns, place[may])), np.concatenate((sums, bound[may]))
            order = np.lexsort((columns, -sums))[:count]
            columns, sums = columns[order], sums[order]
            if len(sums) == count:
                least = max(least, int(sums[-1]))


def _ranked(asked: list[np.ndarray], terms: np.ndarray, weights: np.ndarray, documents: int, total: int, count: int):
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]  # (-score, key), the best first
        for batch in batches:
            order = batch["key"].to_numpy().argsort(kind="stable")  # so that lower columns have lower keys
            batch = batch.take(pa.array(order))
            keys, n = batch["key"].to_numpy(), batch["length"].to_numpy()
            column = np.repeat(np.arange(len(keys)), batch["terms"].value_lengths().to_numpy())
            term, times = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            row = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            known = terms[row] == term
            row, column, times = row[known], column[known], times[known]
            share = 100 - 90 + 90 * n * documents // total
            value = weights[row] * (1_000_000_000 * times // (1000 * times + 8 * share[column]))
            if not (value > 0).any():
                continue
            grid = ImpactGrid(row[value > 0], column[value > 0], value[value > 0], len(terms), len(keys))
            for i, rows in enumerate(asked):
                full = len(best[i]) == count
                found, sums = grid.best(rows, count, -best[i][-1][0] if full else 1)
                best[i] = sorted(best[i] + list(zip((-sums).tolist(), keys[found].tolist(), strict=True)))[:count]
        rows = [(i, key, -score) for i, some in enumerate(best) for score, key in some]
        yield pa.RecordBatch.from_pydict({name: pa.array([r[j] for r in rows], pa.int64()) for j, name in enumerate(("query", "key", "score"))})

    return ranked


def ranked_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
                     query: str = "item_id", query_text: str = "text", count: int = 10) -> DataFrame:
    """The ``count`` best documents of each query, by the weights of the terms that they share.

    Returns ``query``, ``rank`` (from 1), ``key`` and ``score`` (above 0); ties go to the
    smaller key. A term is a run of ASCII letters, digits and non-ASCII characters, A-Z taken as a-z. Rarer
    terms weigh more, and repeats count less and less, the longer a document is.

    Keys are integers. Rows of equal key are ranked one by one; rows without a key count in the
    statistics, but are not listed. Queries with equal ids are one query with the terms of all. Null texts and texts without terms find
    nothing and are not found.
    """
    spark = docs.sparkSession
    items = queries.select(F.col(f"`{query}`").alias("query"), F.col(f"`{query_text}`").alias("text"))
    kind = items.schema["query"].dataType.simpleString()
    asked = items.mapInArrow(_query_terms("query"), f"query {kind}, term bigint").distinct().checkpoint()
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[[r["slot"] for r in asked.select(F.shiftrightunsigned("term", 64 - SIEVE_BITS).alias("slot")).distinct().collect()]] = True
    path = new_run_dir(spark, "term-counts")
    texts = docs.select(F.col(f"`{key}`").cast("bigint").alias("key"), F.col(f"`{text}`").alias("text"))
    (texts.mapInArrow(_counted(sieve), "key bigint, length bigint, terms array<bigint>, counts array<bigint>")
     .where("length > 0").write.mode("overwrite").parquet(path))
    counted = spark.read.parquet(path)
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    known = asked.join(held, "term").checkpoint()
    listed = counted.where("key is not null and size(terms) > 0")
    groups = -(-asked.select("query").distinct().count() // ASKED)
    found = None
    for group in range(groups):
        some = known.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).collect()
        names = sorted({r["query"] for r in some if r["query"] is not None}) + [None] * any(r["query"] is None for r in some)
        if not names:
            continue
        weight = {r["term"]: floor(1000 * log((2 * documents + 2) / (2 * r["held"] + 1))) for r in some}
        terms = np.array(sorted(weight), np.int64)
        rows: dict = {name: [] for name in names}
        for r in some:
            rows[r["query"]].append(r["term"])
        search = _ranked([np.searchsorted(terms, np.array(rows[name], np.int64)) for name in names], terms,
                         np.array([weight[t] for t in terms.tolist()], np.int64), documents, total, count)
        named = spark.createDataFrame(list(enumerate(names)), f"query bigint, name {kind}")
        best = listed.mapInArrow(search, "query bigint, key bigint, score bigint").join(named, "query").select("name", "key", "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], f"name {kind}, key bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(F.col("name").alias(query), "rank", F.col("key").alias(key), "score")
