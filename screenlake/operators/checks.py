"""Checks of rows on their way to the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def refuse_empty(df: DataFrame, column: str, what: str, of: Column | None = None) -> DataFrame:
    """Fail the job on a null or empty ``column``, naming the campaign and, with ``of``, what it belongs to.

    The check is part of the column.  As a filter, the optimizer could move it
    before others and fail on rows that those remove.
    """
    bad = F.col(column).isNull() | (F.col(column) == "")
    message = F.concat(F.lit(f"refusing a null or empty {what} in campaign "), F.coalesce(F.col("campaign"), F.lit("?")))
    if of is not None:
        message = F.concat(message, F.lit(": "), F.coalesce(of, F.lit("?")))
    return df.withColumn(column, F.when(bad, F.raise_error(message).cast("string")).otherwise(F.col(column)))
