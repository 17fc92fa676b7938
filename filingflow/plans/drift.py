"""What a landed batch holds compared with the stored table, column by column, before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cells(rows: DataFrame, columns: list[str], landed: bool) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return rows.select(cells.alias("cell")).select("cell.*", F.lit(landed).alias("landed"))


def column_drift(stored: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """How far the values of each column in ``batch`` are distributed otherwise than in ``stored``.

    ``distance`` is the total variation distance between the two distributions of exact values, NULL being a value: 0 if they
    are equal, 1 if no value is in both. ``shifted_value`` is the value whose share differs most; ties go to the least, NULL last.
    The share of NULLs is given for both sides. What needs a side without rows is NULL.

    Differences of shares are compared as whole numbers over a common denominator, so ties are exact. Both inputs are read twice, once for their number of rows.
    """
    both = _cells(stored, columns, False).unionByName(_cells(batch, columns, True))
    values = both.groupBy("column_name", "value").agg(F.count_if(~F.col("landed")).alias("old"), F.count_if("landed").alias("new"))
    old_rows, new_rows = stored.count(), batch.count()
    whole = "decimal(19,0)"
    gap = F.abs(F.col("old").cast(whole) * F.lit(new_rows).cast(whole) - F.col("new").cast(whole) * F.lit(old_rows).cast(whole))
    found = values.withColumn("gap", gap).groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("old")).otherwise(0)).alias("old_nulls"),
        F.sum(F.when(F.col("value").isNull(), F.col("new")).otherwise(0)).alias("new_nulls"),
        F.sum("gap").cast("double").alias("gaps"),
        F.min(F.struct((-F.col("gap")).alias("gap"), F.col("value").isNull().alias("missing"), "value")).alias("most"))
    # A column is listed even if neither side has rows.
    names = stored.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    distance = F.col("gaps") / F.lit(2.0 * old_rows * new_rows or None).cast("double")
    return names.join(found, "column_name", "left").select(
        "column_name", (F.col("old_nulls") / F.lit(old_rows or None).cast("double")).alias("stored_null_share"),
        (F.col("new_nulls") / F.lit(new_rows or None).cast("double")).alias("batch_null_share"),
        distance.alias("distance"), F.when(distance > 0, F.col("most.value")).alias("shifted_value"))
