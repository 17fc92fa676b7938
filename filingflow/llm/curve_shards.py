"""Shards along a Hilbert curve, so that readers can skip files on several columns.

Each metadata column is cut into ranges of about equal size, and the ranges are
the coordinates of a cell. Rows are sorted by their cell's place on a Hilbert
curve, which keeps near cells near, and the sorted table is cut into runs. A run
covers a narrow range of every column, so each shard's smallest and greatest
values let a filter on any of them skip most shards.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingflow.llm.ranking import ranked
from filingflow.sources.tables import shared_dir

#: Ranges per column: 2 to this power.
BITS = 5


def _numbers(rows: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the same order: for text, six bytes after what all values begin with."""
    texts = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]
    ends = rows.agg(*[f(F.col(f"`{c}`")).alias(f"{k}{i}") for i, c in enumerate(texts) for k, f in (("a", F.min), ("z", F.max))]).first() if texts else None
    out = []
    for c in columns:
        value = F.col(f"`{c}`")
        if c in texts:
            i = texts.index(c)
            shared = os.path.commonprefix([(ends[f"{k}{i}"] or "").encode() for k in "az"])
            digits = F.rpad(F.hex(F.substring(value.cast("binary"), len(shared) + 1, 6)), 12, "0")
            value = F.conv(digits, 16, 10)
        out.append(F.coalesce(value.cast("double"), F.lit(float("-inf"))))
    return out


def _range(value: Column, bounds: list[float]) -> Column:
    """How many of the bounds are below the value."""
    below = F.filter(F.lit([float(b) for b in bounds]).cast("array<double>"), lambda bound: bound < value)
    return F.size(below)


def hilbert_index(cell: list[str], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell whose coordinates (0 to 2**bits - 1) are in the columns ``cell``."""
    n = len(cell)
    point = "array(" + ", ".join(f"cast({c} as bigint)" for c in cell) + ")"
    squares = range(bits - 1, 0, -1)
    # from the largest squares to the smallest, undo how the curve is turned in each
    steps = ", ".join(f"named_struct('q', {1 << b}L, 'i', {i})" for b in squares for i in range(n))
    turned = f"""aggregate(array({steps}), {point}, (x, s) -> transform(x, (v, j) -> case
        when x[s.i] & s.q != 0 then if(j = 0, v ^ (s.q - 1), v)
        when s.i != 0 and (j = 0 or j = s.i) then v ^ ((x[0] ^ x[s.i]) & (s.q - 1))
        else v end))"""
    # then Gray code: each coordinate with all before it, and a last flip of lower bits
    gray = f"aggregate({turned}, cast(array() as array<bigint>), (a, v) -> array_append(a, v ^ coalesce(get(a, size(a) - 1), 0L)))"
    flips = ", ".join(f"{1 << b}L" for b in squares)
    flip = f"aggregate(array({flips}), 0L, (t, q) -> if(x[{n - 1}] & q != 0, t ^ (q - 1), t))"
    places = ", ".join(f"named_struct('b', {b}, 'i', {i})" for b in range(bits - 1, -1, -1) for i in range(n))
    index = f"aggregate(array({places}), 0L, (h, p) -> h * 2 + (shiftright(x[p.i] ^ {flip}, p.b) & 1))"
    return F.expr(f"transform(array({gray}), x -> {index})[0]")


def even_runs(rank: str, total: int, shards: int) -> dict[str, Column]:
    """Columns ``shard`` and ``slot`` of the rows at places ``rank`` of ``total``, cut into runs that differ by one row at most."""
    shard = f"`{rank}` * {shards}L div {max(total, 1)}L"
    return {"shard": F.expr(shard).cast("int"), "slot": F.expr(f"`{rank}` - ({shard} * {total}L + {shards - 1}L) div {shards}L")}


def curve_shards(rows: DataFrame, columns: list[str], key: str, shards: int) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to ``shards - 1``) and ``slot`` (the place in it, gapless from 0).

    Shards differ by one row at most. ``key`` should be unique: it orders the
    rows of a cell. Nulls are the lowest range of their column. Columns of the
    added names are replaced.
    """
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()  # read three times below
    numbers = _numbers(rows, columns)
    cuts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    bounds = rows.agg(*[F.percentile_approx(v, cuts, 2000).alias(f"b{i}") for i, v in enumerate(numbers)]).first()
    cells = {f"__c{i}": _range(v, bounds[i] or []) for i, v in enumerate(numbers)}
    placed = rows.withColumns(cells).withColumn("curve", hilbert_index(list(cells))).drop(*cells)
    placed = ranked(placed, [F.col("curve"), F.xxhash64(f"`{key}`"), F.col(f"`{key}`")], "__rank")
    return placed.withColumns(even_runs("__rank", placed.count(), shards)).drop("__rank")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, its rows in order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
