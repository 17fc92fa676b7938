"""Applicants near each other that ask for the same service, as partners for a joint purchase."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.operators.topk import top_k_per_group
from filingflow.plans.demand import of_own_version
from filingflow.plans.standard import coordinates
from filingflow.schemas import APPLICATION_YEAR_KEY
from filingflow.sources.tables import stored

EARTH_KM = 6371.0
GROUP = ["funding_year", "service_type"]
PLACE = [*GROUP, "latitude", "longitude"]
AXES = ["x", "y", "z"]
#: Most places that are compared with each other at once.
PIECE = 500
#: Distances are ranked in whole metres, so a search goes this much further (as a part of the radius).
ROUNDING = 0.001 / EARTH_KM
NEAR = "array<struct<distance_km: double, partner_ben: string>>"


def requests_by_applicant(stg_b: DataFrame, stg_s: DataFrame) -> DataFrame:
    """Distinct service types that each applicant asks for in a year, with its place: that of its greatest application number."""
    latitude, longitude = coordinates()
    placed = (stg_b.select(*APPLICATION_YEAR_KEY, "form_version", "ben", latitude.alias("latitude"), longitude.alias("longitude"))
              .where("ben is not null and funding_year is not null and latitude is not null"))
    places = placed.groupBy("funding_year", "ben").agg(F.max_by(F.struct("latitude", "longitude"), "application_number").alias("at"))
    lines = stg_s.where("service_type is not null").select(*APPLICATION_YEAR_KEY, F.col("form_version").alias("version"), "service_type").distinct()
    asked = of_own_version(placed, lines, ["ben"]).select(*GROUP, "ben").distinct()
    return asked.join(places, ["funding_year", "ben"]).select(*GROUP, "ben", "at.*")


def _axes() -> dict[str, Column]:
    """Where a place lies on a sphere of radius 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _along_curve() -> Column:
    """A number by which places sort into cubes, these into smaller cubes, and so on down to 12 m, so that neighbours mostly come together."""
    cubes = [F.floor((F.col(axis) + 1) * 2 ** 19) for axis in AXES]
    bits = [F.shiftleft(F.shiftright(cube, bit).bitwiseAND(F.lit(1)), 3 * bit + n) for bit in range(21) for n, cube in enumerate(cubes)]
    return reduce(Column.bitwiseOR, bits)


def _halved(at: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """``rows`` of places in compact pieces of at most ``size``: halved along their longest side until small enough."""
    if len(rows) <= size:
        yield rows
        return
    half, side = len(rows) // 2, at[rows, np.ptp(at[rows], axis=0).argmax()]
    order = np.argpartition(side, half)
    for part in (order[:half], order[half:]):
        yield from _halved(at, rows[part], size)


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The places of each group, at most ``size`` at a time."""
    groups = batch.select(GROUP).to_pandas()
    at = np.column_stack([batch[axis].to_numpy() for axis in AXES])
    starts = np.flatnonzero((groups != groups.shift()).any(axis=1))
    for start, end in zip(starts, [*starts[1:], len(groups)]):
        yield from (batch.take(pa.array(rows)) for rows in _halved(at, np.arange(start, end), size))


def _near_in_piece(piece: pa.RecordBatch, k: int) -> tuple[np.ndarray, pa.Array]:
    """For each place of a piece, its ``k + 1`` nearest applicants there, and how far (as a chord) others must be looked for."""
    n, bens, per_place = len(piece), piece["bens"].flatten(), piece["bens"].value_lengths().to_numpy()
    chord = np.sqrt(sum(np.subtract.outer(at, at) ** 2 for at in (piece[axis].to_numpy() for axis in AXES)))
    enough = np.partition(chord, min(k, n - 1), axis=1)[:, min(k, n - 1)] + 2 * ROUNDING
    place, other = np.nonzero(chord <= enough[:, None])
    km = np.round(2 * EARTH_KM * np.arcsin(np.minimum(chord[place, other] / 2, 1)), 3)
    times = per_place[other]
    first = np.cumsum(per_place) - per_place
    ben = np.repeat(first[other] - np.cumsum(times) + times, times) + np.arange(times.sum())
    place, km = np.repeat(place, times), np.repeat(km, times)
    rank = np.empty(len(bens), int)
    rank[pc.sort_indices(bens).to_numpy()] = np.arange(len(bens))
    order = np.lexsort((rank[ben], km, place))
    order = order[np.arange(len(order)) - np.searchsorted(place, place) <= k]
    ends = np.searchsorted(place[order], np.arange(n + 1))
    last = 2 * np.sin(km[order][ends[1:] - 1] / 2 / EARTH_KM) + 2 * ROUNDING
    near = pa.StructArray.from_arrays([pa.array(km[order]), bens.take(pa.array(ben[order]))], ["distance_km", "partner_ben"])
    return np.where(np.diff(ends) > k, last, 3.0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), near)


def _searched(k: int, size: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in _pieces(batch, size):
                reach, near = _near_in_piece(piece, k)
                kept = [piece[c] for c in [*PLACE, "bens"]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(np.full(len(piece), number)), pa.array(reach), near], [*PLACE, "bens", "piece", "reach", "near"])
                number += 1
    return search


def _apart(gaps: list[Column]) -> Column:
    return F.sqrt(reduce(Column.__add__, [gap * gap for gap in gaps]))


def searches_elsewhere(places: DataFrame) -> DataFrame:
    """Places with each ``other`` piece of their group that comes within their reach."""
    at = places.withColumns(_axes())
    sides = [side(axis).alias(name + axis) for axis in AXES for name, side in (("low_", F.min), ("high_", F.max))]
    boxes = stored(at.groupBy(*GROUP, "piece").agg(F.max("reach").alias("farthest"), *sides), "boxes")
    theirs = boxes.drop("farthest").withColumnsRenamed({"piece": "other"} | {f"{end}_{axis}": f"{end}_{axis}2" for end in ("low", "high") for axis in AXES})
    between = _apart([F.greatest(F.col(f"low_{a}2") - F.col(f"high_{a}"), F.col(f"low_{a}") - F.col(f"high_{a}2"), F.lit(0.0)) for a in AXES])
    beside = boxes.join(theirs, GROUP).where((F.col("piece") != F.col("other")) & (between <= F.col("farthest")))
    beside = beside.select("piece", "other", *[f"{end}_{axis}2" for axis in AXES for end in ("low", "high")])
    outside = _apart([F.greatest(F.col(f"low_{a}2") - F.col(a), F.col(a) - F.col(f"high_{a}2"), F.lit(0.0)) for a in AXES])
    return at.select(*PLACE, *AXES, "reach", "piece").join(beside, "piece").where(outside <= F.col("reach")).select(*PLACE, *AXES, "reach", "other")


def _near_in_other_pieces(places: DataFrame, k: int) -> DataFrame:
    """Per place, up to ``k + 1`` of the nearest applicants within its reach in other pieces, as ``more``."""
    there = places.withColumns(_axes()).select(F.col("piece").alias("other"), "bens", *[F.col(a).alias(a + "2") for a in AXES])
    chord = _apart([F.col(a) - F.col(a + "2") for a in AXES])
    found = searches_elsewhere(places).join(there, "other").where(chord <= F.col("reach")).select(
        *PLACE, F.round(2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0))), 3).alias("distance_km"), F.explode("bens").alias("partner_ben"))
    best = top_k_per_group(found, PLACE, [F.col("distance_km").asc(), F.col("partner_ben").asc()], k + 1)
    return best.groupBy(*PLACE).agg(F.collect_list(F.struct("distance_km", "partner_ben")).alias("more"))


def searched_places(asked: DataFrame, k: int, size: int = PIECE) -> DataFrame:
    """Places in pieces of at most ``size``, each with the ``k + 1`` nearest applicants in its own piece and the ``reach`` within which others may be nearer."""
    first = top_k_per_group(asked, PLACE, [F.col("ben").asc()], k + 1).groupBy(*PLACE).agg(F.collect_list("ben").alias("bens"))
    on_curve = stored(first, "places").withColumns(_axes()).withColumn("curve", _along_curve())
    dealt = on_curve.repartitionByRange(*GROUP, "curve").sortWithinPartitions(*GROUP, "curve").drop("curve")
    kinds = ", ".join(f"{name} {kind}" for name, kind in first.dtypes)
    return stored(dealt.mapInArrow(_searched(k, size), f"{kinds}, piece bigint, reach double, near {NEAR}"), "searched-places")


def nearest_partners(asked: DataFrame, k: int = 5, size: int = PIECE) -> DataFrame:
    """For each applicant and service type in ``asked``, the ``k`` nearest others of the same year and type, or all if fewer.

    ``asked`` has one row per ``GROUP`` and ``ben``, with coordinates. Distances are great-circle distances in kilometres, rounded to metres;
    ties go to the lesser ``ben``.

    Applicants at one place have the same neighbours, so places are searched, each for ``k + 1`` applicants, its own included. Places
    are sorted so that neighbours come together, and halved into pieces of at most ``size``. The nearest in a place's own piece bound how far
    nearer ones can be. Only places with another piece within that bound, those near an edge, are sent there. So no group meets in one task.
    """
    asked = stored(asked, "requests")
    places = searched_places(asked, k, size)
    lists = places.select(*PLACE, "near").join(_near_in_other_pieces(places, k), PLACE, "left")
    lists = lists.select(*PLACE, F.array_sort(F.concat("near", F.coalesce("more", F.array().cast(NEAR)))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["partner_ben"] != F.col("ben")), 1, k)
    return (asked.join(lists, PLACE).select(*GROUP, "ben", F.posexplode(others).alias("place", "partner"))
            .select(*GROUP, "ben", (F.col("place") + 1).alias("rank"), "partner.partner_ben", "partner.distance_km"))
