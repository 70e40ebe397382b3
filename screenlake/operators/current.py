"""Which rows are current: the latest load of each pose, and its last row.

Loads of a campaign apply in ``load_no`` order and each load replaces what
an earlier load said about the poses it holds.  Two views follow:

- *current rows*: all rows of a pose from the highest load holding it
  (repeated lines included);
- *last row*: the single row a last-row-wins store keeps per pose, the one
  latest in file order within that load.

Both are written as aggregations over ``(campaign, pose)``; nothing unbounded
is collected per group.  Reports that only need counts, sums or residue sets of current rows
aggregate per (pose, load) first and then keep the latest load, so raw rows
cross the network once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSE_KEY = ("campaign", "pose")


def latest_load(df: DataFrame, keys: Sequence[str] = POSE_KEY) -> DataFrame:
    """One row per key with ``current_load``, the highest ``load_no`` holding it."""
    return df.groupBy(*keys).agg(F.max("load_no").alias("current_load"))


def current_rows(df: DataFrame, keys: Sequence[str] = POSE_KEY) -> DataFrame:
    """Rows of each key that belong to the highest load holding that key.

    The join is on ``keys`` alone so that it reuses the aggregate's hash
    partitioning; adaptive execution splits a skewed key's partition.
    """
    latest = latest_load(df, keys)
    return (
        df.join(latest, list(keys), "inner")
        .where(F.col("load_no") == F.col("current_load"))
        .drop("current_load")
    )


def last_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str],
    count: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per key, the row with the largest ``order`` tuple, as a ``max(struct)``.

    ``count`` names an additional column with the number of the key's rows, or
    with the sum of their ``weight`` column.

    ``order`` fields come first in the struct, so comparison is decided by
    them; the remaining ``columns`` ride along.

    Spark sorts rows to find a maximum that holds text.  Rows are dealt by key
    first, so that a task sorts one shuffle partition and not a whole file
    split, which unfolds to many times its size in memory.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    carried = [c for c in columns if c not in keys and c != count]
    packed = F.struct(
        *[c.alias(n) for c, n in zip(order_cols, order_names)],
        *[F.col(c) for c in carried],
    )
    counted = [(F.sum(weight) if weight else F.count(F.lit(1))).alias(count)] if count else []
    best = df.repartition(*keys).groupBy(*keys).agg(F.max(packed).alias("_best"), *counted)
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carried], *([count] if count else []))


def current_residue_sets(df: DataFrame, residue: str, keys: Sequence[str] = POSE_KEY) -> DataFrame:
    """Per key, the sorted distinct ``residue`` values and row count of its current load.

    Sets and counts are built per (key, load) with map-side partial
    aggregation (a set holds at most the receptor's residues), then the
    highest load's set is kept; the rows themselves are shuffled once.
    Output: ``keys``, ``residues`` (sorted), ``rows``, ``current_load``.
    """
    per_load = df.groupBy(*keys, "load_no").agg(
        F.collect_set(residue).alias("residues"), F.count(F.lit(1)).alias("rows")
    )
    latest = per_load.groupBy(*keys).agg(
        F.max_by("residues", "load_no").alias("residues"),
        F.max_by("rows", "load_no").alias("rows"),
        F.max("load_no").alias("current_load"),
    )
    return latest.withColumn("residues", F.array_sort("residues"))


def current_group_aggregates(
    df: DataFrame, extra_keys: Sequence[str], aggs: Sequence[Column], keys: Sequence[str] = POSE_KEY
) -> DataFrame:
    """Aggregates of each key's current rows, per key and ``extra_keys``.

    Rows are first aggregated per (key, load, extra keys), combining map-side
    so raw rows cross the network once; the window then keeps each key's
    highest load over already aggregated rows (at most loads x extra values
    per key).  ``aggs`` must be re-aggregatable by callers (counts, sums,
    minima, maxima).  Output: ``keys``, ``extra_keys``, ``load_no`` and the
    aggregates.
    """
    per = df.groupBy(*keys, "load_no", *extra_keys).agg(*aggs)
    latest = F.max("load_no").over(Window.partitionBy(*keys))
    return per.withColumn("_latest", latest).where(F.col("load_no") == F.col("_latest")).drop("_latest")
