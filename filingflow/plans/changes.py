"""Differences between two full fetches of the same records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fields(record_json: str) -> Column:
    """A record's fields as canonical JSON text: keys of nested objects in order, null fields left out."""
    fields = F.parse_json(record_json).cast("map<string, variant>")
    text = F.transform_values(fields, lambda _, value: F.to_json(value))
    return F.map_filter(text, lambda _, value: value.isNotNull() & (value != "null"))


def compare_records(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Records that differ between two states: ``keys``, both sides as structs, ``change`` and the names of the fields that ``differ``.

    Only records whose text differs at all are parsed.
    """
    sides = [side.select(*keys, F.struct("application_number", "record_json").alias(name)) for side, name in ((before, "before"), (after, "after"))]
    both = sides[0].join(sides[1], keys, "full").where("before is null or after is null or before.record_json != after.record_json")
    old, new = F.coalesce(_fields("before.record_json"), F.create_map().cast("map<string, string>")), _fields("after.record_json")
    both = both.select("*", old.alias("old"), F.coalesce(new, F.create_map().cast("map<string, string>")).alias("new"))
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    differ = F.array_sort(F.filter(names, lambda k: ~F.element_at("old", k).eqNullSafe(F.element_at("new", k))))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return both.select(*keys, "before", "after", change.alias("change"), differ.alias("differ")).where("change is not null")


def record_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Records that were added, removed or changed between two fetches.

    Both have ``keys``, unique together, and ``application_number`` and ``record_json``. Values are compared as parsed
    JSON: text exactly, objects in any order of keys, a missing field like null. Returns ``keys``, ``application_number`` (the
    later one, if any), ``change`` and, for changed records, ``changed_fields`` in byte order.
    """
    number = F.when(F.col("after").isNull(), F.col("before.application_number")).otherwise(F.col("after.application_number"))
    return compare_records(before, after, keys).select(
        *keys, number.alias("application_number"), "change", F.when(F.col("change") == "changed", F.col("differ")).alias("changed_fields"))
