"""Strict casts that fail the job on malformed text, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_int(c, what: str = "value") -> Column:
    """Integer value of text; NULL stays NULL; text that is not an integer raises."""
    col = F.col(c) if isinstance(c, str) else c
    value = col.try_cast("int")
    return F.when(
        col.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), col, F.lit("'"))),
    ).otherwise(value)


def year_int(c="funding_year") -> Column:
    """A funding year typed as an integer (strict)."""
    return strict_int(c, "funding_year")


def is_int_text(c) -> Column:
    """True when text (trimmed) is an integer."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col).try_cast("long").isNotNull()


def local_datetime(c: str) -> Column:
    """An ISO-8601 date and time without zone as TIMESTAMP_NTZ; NULL for any other text."""
    sound = F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?$")
    return F.when(sound, F.translate(c, ",", ".").try_cast("timestamp_ntz"))


def decimal_number(c: str) -> Column:
    """A decimal number as a double; NULL for any other text, such as NaN."""
    return F.when(F.trim(c).rlike(r"^[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)?$"), F.trim(c).try_cast("double"))
