"""Approximate reports: sketches merged map-side, so no row is shuffled.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use the Greenwald-Khanna sketch behind ``percentile_approx``.  Each task
builds a small sketch per group and only sketches cross the network, which
keeps these reports cheap however large or skewed the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.schemas import SOURCE_BURIED, SOURCE_HBONDS
from screenlake.sources.tables import Tables

# Relative standard deviation asked of the distinct-count sketches, well
# inside the errors the reports promise (5% and 3%).
DISTINCT_MOLECULES_RSD = 0.01
DISTINCT_POSES_RSD = 0.005
# Quantile sketch accuracy: rank error at most n / accuracy, i.e. 0.1% of a
# group's rows, a tenth of the 1% the report allows; the sketch kept per
# group grows with the accuracy, so it is not set higher than needed.
QUANTILE_ACCURACY = 1_000
# Share of a receptor's bonds from which a residue is a heavy hitter.
HEAVY_HITTER_SHARE = 0.05


def approx_distinct_molecules_per_receptor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct molecules with hydrogen bonds on each receptor."""
    t = Tables(spark, tables_dir)
    keyed = poses.with_pose_keys(t.hbonds.select("campaign", "pose"), t.campaigns, ("receptor", "molecule"))
    return keyed.groupBy("campaign", "receptor").agg(
        F.approx_count_distinct("molecule", DISTINCT_MOLECULES_RSD).cast("double").alias("molecules_est")
    )


def approx_distinct_poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct poses per campaign, load and source."""
    t = Tables(spark, tables_dir)
    out = None
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        part = (
            t.rows(source)
            .groupBy("campaign", "load_no")
            .agg(F.approx_count_distinct("pose", DISTINCT_POSES_RSD).cast("double").alias("poses_est"))
            .withColumn("source", F.lit(source))
        )
        out = part if out is None else out.unionByName(part)
    return out.select("campaign", "load_no", "source", "poses_est")


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile bond distance per receptor residue."""
    t = Tables(spark, tables_dir)
    q = t.hbonds.groupBy("campaign", "receptor_residue").agg(
        F.percentile_approx("distance", [0.5, 0.9], QUANTILE_ACCURACY).alias("q")
    )
    return q.select(
        "campaign", "receptor_residue", F.col("q")[0].alias("p50_distance"), F.col("q")[1].alias("p90_distance")
    )


def approx_top_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter residues: those holding at least 5% of a receptor's bonds.

    Residue counts are combined map-side; with one row per residue left, the
    receptor total is a window sum over a bounded set of residues, and the
    counts reported are exact (well within the allowed error).
    """
    t = Tables(spark, tables_dir)
    keyed = poses.with_pose_keys(t.hbonds.select("campaign", "pose", "receptor_residue"), t.campaigns, ("receptor",))
    counts = keyed.groupBy("campaign", "receptor", "receptor_residue").agg(F.count(F.lit(1)).alias("bonds"))
    total = F.sum("bonds").over(Window.partitionBy("campaign", "receptor"))
    heavy = counts.withColumn("n", total).where(F.col("bonds") >= F.lit(HEAVY_HITTER_SHARE) * F.col("n"))
    return heavy.select("campaign", "receptor", "receptor_residue", F.col("bonds").cast("double").alias("bonds_est"))
