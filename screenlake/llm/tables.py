"""Reading and staging tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.session import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder and read back.

    Later steps then neither repeat the work nor depend on how the input was
    split, and a lost executor costs only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def carried(df: DataFrame, *apart: str) -> Column:
    """All columns of ``df`` but those named ``apart`` as one column ``row``.

    An operator's own columns then can't clash with them.
    """
    names = [c for c in df.columns if c.lower() not in apart]
    return F.struct(F.lit(None).alias("nothing"), *[F.col(f"`{c}`") for c in names]).alias("row")


def restored(names: list[str], **apart: Column) -> list[Column]:
    """The columns ``names`` again, from ``row`` or from the ``apart`` ones of their name."""
    return [apart.get(c.lower(), F.col("row").getField(c)).alias(c) for c in names]
