"""Parent/child joins written so a hot key cannot pin the work on one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.sources.tables import stored

#: Rows of one key that a join may bring together in one task.
ROWS_PER_KEY = 100_000


def broadcast_if_small(df: DataFrame, most: int = 500_000) -> DataFrame:
    """Mark ``df`` for a broadcast if it has at most ``most`` rows, so that the other side of a join stays in place.

    For stored tables of a few narrow columns, which are cheap to count. Larger
    ones are joined as the planner sees fit.
    """
    return F.broadcast(df) if df.count() <= most else df


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples; the partial aggregate dedups map-side before the shuffle."""
    return df.select(*keys).distinct()


def count_children(child: DataFrame, keys: Sequence[str], name: str = "n",
                   where: Column | None = None) -> DataFrame:
    """Child rows per key, pre-aggregated map-side (a hot key is one row per task)."""
    if where is not None:
        child = child.where(where)
    return child.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_many(many: DataFrame, one: DataFrame, on: Sequence[tuple[str, str]], cond: Sequence[Column], how: str,
              out: Sequence[Column]) -> DataFrame:
    """``many.join(one, cond, how).select(out)``, where a key may have any number of rows in ``many`` but has few in ``one``.

    ``on`` pairs columns of both sides that ``cond`` compares. Rows of a key with more than ``ROWS_PER_KEY``
    of them, NULL too, stay where they are, and the key's rows in ``one`` are broadcast to them. The rest is joined as usual.
    """
    keys = [f"__k{i}" for i in range(len(on))]
    counts = many.groupBy(*[many[pair[0]].alias(k) for pair, k in zip(on, keys)]).agg(F.count(F.lit(1)).alias("rows"))
    frequent = stored(counts.where(F.col("rows") > ROWS_PER_KEY).select(*keys), "frequent-keys")
    if frequent.isEmpty():
        return many.join(one, list(cond), how).select(*out)

    def part(df: DataFrame, side: int, kind: str) -> DataFrame:
        return df.join(F.broadcast(frequent), [df[pair[side]].eqNullSafe(frequent[k]) for pair, k in zip(on, keys)], kind)

    often = part(many, 0, "left_semi").join(F.broadcast(part(one, 1, "left_semi")), list(cond), how).select(*out)
    return often.union(part(many, 0, "left_anti").join(one, list(cond), how).select(*out))


def attach_children(parent: DataFrame, child: DataFrame, keys: Sequence[str],
                    parent_cols: Sequence[str], child_cols: Sequence[str],
                    null_safe: Sequence[str] = ()) -> DataFrame:
    """Left outer join of parents to children, keys equal, NULL keys never matching.

    ``null_safe`` names further columns that must also be equal, NULL equal to
    NULL. Output: one row per matching (parent, child) pair plus one row per
    parent without a match, child columns NULL.

    The outer join is split into an inner join and an anti join. In the inner
    join the children of a very frequent key don't meet in one task. The anti
    join reads distinct child keys, which the partial aggregate collapses before the shuffle.
    """
    extra = list(null_safe)
    # As aliases, these columns stay apart from the parents' table where a filter of the children reads it too.
    p = parent.select(*[F.col(x).alias(x) for x in parent_cols])
    c = child.select(*keys, *[F.col(x).alias(f"__c_{x}") for x in extra], *child_cols)
    cond = [p[k] == c[k] for k in keys] + [p[x].eqNullSafe(c[f"__c_{x}"]) for x in extra]
    matched = join_many(c, p, [(k, k) for k in keys], cond, "inner", [*[p[x] for x in parent_cols], *[c[x] for x in child_cols]])
    ck = distinct_keys(child.select(*keys, *extra), [*keys, *extra])
    ck = ck.select(*keys, *[F.col(x).alias(f"__c_{x}") for x in extra])
    cond2 = [p[k] == ck[k] for k in keys] + [p[x].eqNullSafe(ck[f"__c_{x}"]) for x in extra]
    childless = p.join(ck, cond2, "left_anti")
    childless = childless.select(*parent_cols, *[F.lit(None).cast(child.schema[x].dataType).alias(x)
                                                 for x in child_cols])
    return matched.unionByName(childless)
