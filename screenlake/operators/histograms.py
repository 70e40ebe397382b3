"""Count histograms keyed by receptor-molecule pair or by molecule.

A load's histogram counts that load's rows per key, repeated lines and
several rows of one pose included.  Stored histograms are replaced key by
key, load after load, so after all loads a key holds its count in the
highest load that has it, and a molecule's number need not equal the sum of
its pairs' numbers.

Keys are derived row by row, before counting, so that an empty one can be
traced to its pose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.operators.checks import refuse_empty
from screenlake.schemas import HISTOGRAMS_BY_SOURCE


def load_histogram(rows: DataFrame, campaigns: DataFrame, key: str) -> DataFrame:
    """``(campaign, load_no, key, number)`` of a typed table; ``key`` is ``recep_mol`` or ``molecule``.

    An empty key fails the job, naming the pose.
    """
    keyed = poses.with_pose_keys(rows.select("campaign", "load_no", "pose"), campaigns, (key,))
    keyed = refuse_empty(keyed, key, f"{key} of a pose", F.col("pose"))
    return keyed.groupBy("campaign", "load_no", key).agg(F.count(F.lit(1)).alias("number"))


def load_histograms(rows: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both per-load histograms of a typed table (pose column ``pose``)."""
    return load_histogram(rows, campaigns, "recep_mol"), load_histogram(rows, campaigns, "molecule")


def count_both_keys(rows: DataFrame, campaigns: DataFrame, source: str) -> DataFrame:
    """Both histograms of a source in one pass: ``table_name, campaign, load_no, key, number``.

    ``rows`` has ``campaign``, ``load_no``, ``pose`` and ``n_rows``, how often
    each row counts.  Works on streams too.
    """
    keyed = poses.with_pose_keys(rows.select("campaign", "load_no", "pose", "n_rows"), campaigns, ("recep_mol", "molecule"))
    tables = [F.struct(F.lit(t.name).alias("table_name"), F.col(t.key).alias("key")) for t in HISTOGRAMS_BY_SOURCE[source]]
    keys = keyed.select("campaign", "load_no", "pose", "n_rows", F.explode(F.array(*tables)).alias("k"))
    keys = keys.select("campaign", "load_no", "pose", "n_rows", "k.table_name", "k.key")
    keys = refuse_empty(keys, "key", "key of a pose", F.col("pose"))
    return keys.groupBy("table_name", "campaign", "load_no", "key").agg(F.sum("n_rows").alias("number"))


def latest_load_counts(per_load: DataFrame, key: str) -> DataFrame:
    """Stored state after applying every load in order: per key, the count in
    the highest load holding it, with that ``load_no``."""
    # max_by keeps primitive aggregation buffers, so this stays a hash aggregate.
    return per_load.groupBy("campaign", key).agg(
        F.max_by("number", "load_no").alias("number"), F.max("load_no").alias("load_no")
    )


def final_histograms(rows: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored pair and molecule histograms after all loads of ``rows``."""
    pairs, molecules = load_histograms(rows, campaigns)
    return latest_load_counts(pairs, "recep_mol"), latest_load_counts(molecules, "molecule")
