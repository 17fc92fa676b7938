"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; a policy is a named, versioned set of rules whose
failure rejects a document. Changing a policy, or asking what each rule alone
costs, reads the bits and never the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm.words import SLICE_BYTES, Slice, owners, slices, windows

#: Words in a window; a window found twice in a text marks its words as repeated.
REPEAT_WINDOW = 8

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_ascii_letters"]
_TYPE = ", ".join(f"{f}: bigint" for f in _FIELDS)

#: Rule name to the condition under which a document fails it, in the order of
#: the bits. All are exact integer comparisons of the measurements.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "10 * n_upper > 6 * n_ascii_letters",
}

#: Policy versions: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "duplicate_lines", "word_length", "capitals"),
}


def _repeated(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each key, 0 if it is the first of its kind in its text, 1 if a later one, and 2 added if it isn't alone."""
    order = np.lexsort((np.arange(len(keys)), keys, text))
    k, t = keys[order], text[order]
    same = np.concatenate(([False], (k[1:] == k[:-1]) & (t[1:] == t[:-1]))) if len(k) else np.zeros(0, bool)
    shared = same | np.concatenate((same[1:], [False]))[: len(k)]
    out = np.empty(len(keys), np.int8)
    out[order] = same + 2 * shared
    return out


def _repeated_words(hashes: np.ndarray) -> int:
    """Words of one long text in windows that it holds twice or more; ``hashes`` is overwritten."""
    n = len(hashes) - REPEAT_WINDOW + 1
    if n <= 0:
        return 0
    for lo in range(0, n, SLICE_BYTES):
        some = hashes[lo : lo + SLICE_BYTES + REPEAT_WINDOW - 1]
        found, _ = windows(some, np.array([0, len(some)]), REPEAT_WINDOW)
        hashes[lo : lo + len(found)] = found
    keys = hashes[:n]
    groups = n // (4 * SLICE_BYTES) + 1  # sorted one after the other, as sorting all at once takes more memory
    covered = np.zeros(len(hashes), bool)
    for group in range(groups):
        at = np.flatnonzero(keys % np.uint64(groups) == group)
        twice = at[_repeated(keys[at], np.zeros(len(at), np.int8)) >= 2]
        for k in range(REPEAT_WINDOW):
            covered[twice + k] = True
    return int(covered.sum())


def _measure_long(text: Slice) -> list[np.ndarray]:
    """The same as :func:`_measure` for one long text, with about two numbers a word in memory."""
    uses = np.zeros(256, np.int64)
    for at in range(0, len(text.data), SLICE_BYTES):
        uses += np.bincount(text.data[at : at + SLICE_BYTES], minlength=256)
    starts = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters
    spaces = uses[[0x20, *range(0x09, 0x0E)]].sum()
    lines = text.long_line_hashes()
    n_lines, n_dup_lines = len(lines), len(lines) - len(np.unique(lines))
    del lines
    hashes, _ = text.word_hashes()
    upper = uses[65:91].sum()
    values = [len(hashes), uses[starts].sum() - spaces, uses[_SYMBOLS].sum(), n_dup_lines, _repeated_words(hashes), n_lines,
              upper, upper + uses[97:123].sum()]
    return [np.array([v], np.int64) for v in values]


def _measure(texts: Slice) -> list[np.ndarray]:
    if texts.long():
        return _measure_long(texts)
    words = texts.words()
    bounds = words.bounds()
    n_words = np.diff(bounds)
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[words.starts] += 1
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8)
    word_chars = texts.sums(inside.astype(bool) & ((texts.data & 0xC0) != 0x80))
    lines = texts.lines()
    line_bounds = lines.bounds()
    line_text = owners(line_bounds)
    later = _repeated(lines.hashes(), line_text) & 1
    hashes, at = windows(words.hashes(), bounds, REPEAT_WINDOW)
    twice = at[_repeated(hashes, owners(bounds)[at]) >= 2]
    cover = np.zeros(len(words.starts) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[: len(words.starts)]) > 0)))
    upper = (texts.data >= 65) & (texts.data <= 90)
    return [
        n_words, word_chars, texts.sums(_SYMBOLS[texts.data]),
        np.bincount(line_text, later, len(texts)).astype(np.int64),
        covered[bounds[1:]] - covered[bounds[:-1]], np.diff(line_bounds),
        texts.sums(upper), texts.sums(upper | ((texts.data >= 97) & (texts.data <= 122))),
    ]


def measure(text: Column) -> Column:
    """Measurements of a text column as a struct; a null text counts as empty."""

    @F.arrow_udf(f"struct<{_TYPE}>")
    def measured(column: pa.Array) -> pa.Array:
        parts = [_measure(s) for s in slices(column)]
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(_FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _FIELDS)

    return measured(text)


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[policy])


def rule_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """Add struct column ``ledger``: the measurements and ``failures``, bit i set if rule i failed.

    Null and empty texts have no words and fail ``few_words`` alone. Repeated
    rows and columns of any other name pass through; a column that is already
    called ``ledger`` is replaced.
    """
    out = docs.withColumn(ledger, measure(F.col(f"`{text}`")))
    bits = F.lit(0).cast("bigint")
    values = {f: f"`{ledger}`.{f}" for f in _FIELDS}
    for i, rule in enumerate(RULES.values()):
        condition = " ".join(values.get(token, token) for token in rule.split())
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return out.withColumn(ledger, F.col(f"`{ledger}`").withField("failures", bits))


def passes(policy: str, failures: Column) -> Column:
    """True where no rule of the policy failed."""
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) == 0


def ablation(failures: DataFrame, policy: str, column: str = "failures") -> DataFrame:
    """What each rule of a policy costs: rows ``rule``, ``failed`` and ``only``.

    ``failed`` counts documents that fail the rule, ``only`` those that would
    be kept if the policy lacked it. Documents are first counted by their
    failure bits, at most 2 to the number of rules groups.
    """
    mask = policy_mask(policy)
    counted = failures.groupBy(F.col(column).bitwiseAND(F.lit(mask).cast("bigint")).alias("bits")).count()
    rules = [(i, name) for i, name in enumerate(RULES) if name in POLICIES[policy]]
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit")) for i, name in rules]))
    return (counted.select("bits", "count", each.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only")))
