"""JSON helpers for landed API responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_json(c) -> Column:
    """True when the text is a whole JSON array or object, of any size; NULL text is not valid."""
    col = F.col(c) if isinstance(c, str) else c
    return F.json_array_length(col).isNotNull() | F.json_object_keys(col).isNotNull()
