"""Column-level helpers: exact rounded ratios, strict casts, text canonical forms, JSON tests."""
from filingflow.functions.casts import strict_int, year_int
from filingflow.functions.json import is_valid_json

__all__ = [
     "strict_int", "year_int",
    "is_valid_json",
]
