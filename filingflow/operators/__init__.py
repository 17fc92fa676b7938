"""Reusable DataFrame operators: priority dedup, skew-safe joins, top-k, shares, sketches."""

from filingflow.operators.dedup import keep_first_per_key
from filingflow.operators.joins import attach_children, count_children, distinct_keys
from filingflow.operators.topk import top_k, top_k_per_group
from filingflow.operators.shares import with_share_of_total, with_share_within

__all__ = [
    "keep_first_per_key", "attach_children", "count_children", "distinct_keys", "top_k",
    "top_k_per_group", "with_share_of_total", "with_share_within",
]
