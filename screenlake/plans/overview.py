"""One health-check row per campaign, assembled from the other reports.

Every part is a small per-campaign aggregate (at most one row per campaign),
so the parts are joined by campaign after their own aggregations; the heavy
work is the scans and partial aggregations inside each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.plans import analytics, files, keys
from screenlake.sources.tables import Tables

COUNTS = (
    "loads",
    "files",
    "partial_files",
    "malformed_lines",
    "bond_rows",
    "buried_rows",
    "poses",
    "molecules",
    "receptors",
    "unknown_receptors",
    "bonds_beyond_cutoff",
)


def campaign_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: loads, delivered and partial files, malformed lines, rows,
    distinct poses, molecules and receptors, unknown receptors and cut-off
    violations.  Campaigns of the configuration without data get zeros."""
    t = Tables(spark, tables_dir)
    rows = (
        t.hbonds.select("campaign", "load_no", F.lit(1).alias("hb"), F.lit(0).alias("ba"))
        .unionByName(t.buried_areas.select("campaign", "load_no", F.lit(0).alias("hb"), F.lit(1).alias("ba")))
        .groupBy("campaign")
        .agg(F.count_distinct("load_no").alias("loads"), F.sum("hb").alias("bond_rows"), F.sum("ba").alias("buried_rows"))
    )
    keyed = poses.with_pose_keys(keys.distinct_poses(spark, tables_dir), t.campaigns, ("receptor", "molecule"))
    pose_counts = keyed.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("poses"),
        F.count_distinct("molecule").alias("molecules"),
        F.count_distinct("receptor").alias("receptors"),
    )
    per_file = files.file_inventory(spark, tables_dir)
    inventory = per_file.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("partial").alias("partial_files")
    )
    malformed = (
        files.quarantine_malformed_lines(spark, tables_dir)
        .join(per_file.select("source", "file_name", "campaign"), ["source", "file_name"])
        .groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("malformed_lines"))
    )
    unknown = keys.unknown_receptors(spark, tables_dir).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("unknown_receptors")
    )
    beyond = analytics.bonds_beyond_cutoff(spark, tables_dir).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("bonds_beyond_cutoff")
    )
    out = t.campaigns.select("campaign")
    for part in (rows, inventory, malformed, pose_counts, unknown, beyond):
        out = out.join(part, "campaign", "left")
    return out.select("campaign", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])


# Which part of the SQL statement below provides each count.
_SQL_SOURCE = {
    "loads": "r", "bond_rows": "r", "buried_rows": "r", "files": "f", "partial_files": "f",
    "malformed_lines": "m", "poses": "p", "molecules": "p", "receptors": "p",
    "unknown_receptors": "u", "bonds_beyond_cutoff": "b",
}


def _campaign_overview_sql() -> str:
    return f"""
WITH r AS (
  SELECT campaign, count(DISTINCT load_no) AS loads, sum(hb) AS bond_rows, sum(ba) AS buried_rows
  FROM (SELECT campaign, load_no, 1 AS hb, 0 AS ba FROM hbonds
        UNION ALL SELECT campaign, load_no, 0, 1 FROM buried_areas) GROUP BY campaign),
p AS (
  SELECT campaign, count(*) AS poses, count(DISTINCT molecule) AS molecules, count(DISTINCT receptor) AS receptors
  FROM ({keys.POSE_KEYS_SQL}) GROUP BY campaign),
inv AS (SELECT * FROM ({files.FILE_INVENTORY_SQL})),
f AS (SELECT campaign, count(*) AS files, count(*) FILTER (WHERE partial) AS partial_files FROM inv GROUP BY campaign),
m AS (
  SELECT inv.campaign, count(*) AS malformed_lines
  FROM ({files.QUARANTINE_MALFORMED_LINES_SQL}) q JOIN inv ON inv.source = q.source AND inv.file_name = q.file_name
  GROUP BY inv.campaign),
u AS (SELECT campaign, count(*) AS unknown_receptors FROM ({keys.UNKNOWN_RECEPTORS_SQL}) GROUP BY campaign),
b AS (SELECT campaign, count(*) AS bonds_beyond_cutoff FROM ({analytics.BONDS_BEYOND_CUTOFF_SQL}) GROUP BY campaign)
SELECT c.campaign,
       {", ".join(f"CAST(coalesce({_SQL_SOURCE[col]}.{col}, 0) AS BIGINT) AS {col}" for col in COUNTS)}
FROM (SELECT campaign FROM campaigns) c
LEFT JOIN r ON r.campaign = c.campaign LEFT JOIN f ON f.campaign = c.campaign
LEFT JOIN m ON m.campaign = c.campaign LEFT JOIN p ON p.campaign = c.campaign
LEFT JOIN u ON u.campaign = c.campaign LEFT JOIN b ON b.campaign = c.campaign
"""


CAMPAIGN_OVERVIEW_SQL = _campaign_overview_sql()
