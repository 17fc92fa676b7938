"""Language identification by nearest centroid.

Texts become normalised TF-IDF vectors of hashed letter n-grams (one to three
bytes, so no language needs a tokenizer). Each language is described by
several centroids, found by clustering its example texts, and a text takes the
language of the centroid with the greatest cosine. A text too far from every
centroid is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm.words import Slice, slices

UNKNOWN = "und"
DIMENSIONS = 2048

# Letters and bytes of non-ASCII characters keep their value; all else is one separator.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """``languages`` learned, one row of ``centroids`` per cluster, whose language is ``owner``."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    floors: np.ndarray  #: least cosine accepted, by language


def _counts(texts: Slice) -> np.ndarray:
    """Counts of hashed n-grams, a row per text."""
    n, size = len(texts), len(texts.data)
    out = np.zeros(n * DIMENSIONS, np.float32)
    if not size:
        return out.reshape(n, DIMENSIONS)
    code = _LETTERS[texts.data]
    row = np.repeat(np.arange(n, dtype=np.int64) * DIMENSIONS, np.diff(texts.bounds))
    gram, solid = np.zeros(size, np.uint32), np.zeros(size, bool)
    for width in range(1, 4):
        m = size - width + 1
        if m <= 0:
            break
        gram[:m] = gram[:m] * np.uint32(257) + code[width - 1 :]
        solid[:m] |= code[width - 1 :] > 0
        slot = ((gram[:m] + np.uint32(width)) * np.uint32(2654435761)) >> np.uint32(21)
        inside = solid[:m] & (row[:m] == row[width - 1 :])
        out += np.bincount(row[:m][inside] + slot[inside], minlength=len(out))
    return out.reshape(n, DIMENSIONS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _lower_slices(column: pa.Array) -> list[Slice]:
    return slices(pc.utf8_lower(column.fill_null("")), 500_000)


def _clusters(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means, started from spread-out rows."""
    centres = x[[0]]
    while len(centres) < min(k, len(x)):
        centres = np.vstack((centres, x[np.argmin((x @ centres.T).max(1))]))
    for _ in range(rounds):
        near = (x @ centres.T).argmax(1)
        centres = _unit(np.array([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(len(centres))]))
    return centres


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        sample: int = 6000, clusters: int = 4, strange: float = 0.01) -> LanguageModel | None:
    """Learn centroids from rows with a language and a text that has letters.

    One example in five is held out. A language accepts texts down to half of the
    cosine that all but the share ``strange`` of its held-out examples reach.

    At most about ``sample`` rows are used, spread evenly over the languages
    and chosen by a hash of ``key``; their n-gram counts (4 KB each) are what
    reaches the driver. Returns None if there is no such row.
    """
    rows = docs.select(F.col(f"`{key}`").alias("k"), F.col(f"`{text}`").alias("t"), F.col(f"`{lang}`").alias("l"))
    rows = rows.where("t is not null and l is not null")
    sizes = {r["l"]: r["count"] for r in rows.groupBy("l").count().collect()}
    if not sizes:
        return None
    names = sorted(sizes)
    share = F.create_map(*[F.lit(v) for n in names for v in (n, min(1.0, sample / len(names) / sizes[n]))])
    chosen = rows.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < share[F.col("l")] * 1_000_000)

    @F.arrow_udf("binary")
    def vector(column: pa.Array) -> pa.Array:
        return pa.array([np.minimum(row, 65535).astype(np.uint16).tobytes() for s in _lower_slices(column) for row in _counts(s)], pa.binary())

    found = sorted((r["l"], r["k"], bytes(r["v"])) for r in chosen.select("l", "k", vector("t").alias("v")).collect() if any(r["v"]))
    if not found:
        return None
    counts = np.array([np.frombuffer(v, np.uint16) for _, _, v in found], np.float32)
    label = np.array([names.index(name) for name, _, _ in found])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    x = _unit(np.log1p(counts) * idf)
    parts, owner, floors = [], [], np.zeros(len(names))
    for i in sorted(set(label)):
        own = x[label == i]
        held = np.arange(len(own)) % 5 == 4
        parts.append(_clusters(own[~held], clusters))
        owner += [i] * len(parts[-1])
        near = ((own[held] if held.any() else own) @ parts[-1].T).max(1)
        floors[i] = 0.5 * np.quantile(near, strange, method="higher")
    return LanguageModel(names, idf, np.vstack(parts).astype(np.float32), np.array(owner), floors)


def identify(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``rejected``.

    A null text, one without a letter, and every text if nothing was learned is
    ``und`` with score 0, and rejected. Ties go to the language first in order.
    """

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def identified(column: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        letters = pc.match_substring_regex(column.fill_null(""), r"\pL").to_pylist()
        for s in _lower_slices(column) if model else []:
            counts = _counts(s)
            near = _unit(np.log1p(counts) * model.idf) @ model.centroids.T
            best = near.argmax(1)
            score = np.clip(near[np.arange(len(near)), best].astype(float), 0, 1)
            far = score < model.floors[model.owner[best]]
            known = letters[s.first : s.first + len(s)]
            langs += [model.languages[model.owner[b]] if ok else UNKNOWN for b, ok in zip(best, known, strict=True)]
            scores += [float(v) if ok else 0.0 for v, ok in zip(score, known, strict=True)]
            rejected += [bool(f) or not ok for f, ok in zip(far, known, strict=True)]
        if not model:
            langs, scores, rejected = [UNKNOWN] * len(column), [0.0] * len(column), [True] * len(column)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"])

    # else Spark would repeat the work for a filter on the result
    return identified.asNondeterministic()(text)
