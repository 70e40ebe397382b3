"""Pose-key reports: derived keys per row, per distinct pose, and naming checks.

Each report is a function of ``(spark, tables_dir)``.  The ``*_SQL``
constants state the same result in plain SQL over tables registered under
their own names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.sources.tables import Tables


def with_recep_mol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bond row with its receptor-molecule key."""
    t = Tables(spark, tables_dir)
    rows = t.hbonds.select("seq", "campaign", "pose")
    return poses.with_pose_keys(rows, t.campaigns, ("recep_mol",)).select("seq", "campaign", "pose", "recep_mol")


WITH_RECEP_MOL_SQL = """
SELECT h.seq, h.campaign, h.pose,
       trim(split_part(h.pose, c.mode_sep, 1), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS recep_mol
FROM hbonds h JOIN campaigns c ON c.campaign = h.campaign
"""


def with_molecule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bond row with its molecule key (fails on a pose without receptor separator)."""
    t = Tables(spark, tables_dir)
    rows = t.hbonds.select("seq", "campaign", "pose")
    return poses.with_pose_keys(rows, t.campaigns, ("molecule",)).select("seq", "campaign", "pose", "molecule")


WITH_MOLECULE_SQL = """
WITH k AS (
  SELECT h.seq, h.campaign, h.pose, c.receptor_sep,
         trim(split_part(h.pose, c.mode_sep, 1), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS recep_mol
  FROM hbonds h JOIN campaigns c ON c.campaign = h.campaign)
SELECT seq, campaign, pose,
       trim(split_part(recep_mol, receptor_sep, 2), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS molecule
FROM k
"""


def distinct_poses(spark: SparkSession, tables_dir: str, sources=("hbonds", "buried_areas")) -> DataFrame:
    """Distinct ``(campaign, pose)`` over the given typed tables."""
    t = Tables(spark, tables_dir)
    frames = [t.rows(s).select("campaign", "pose") for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def pose_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct pose of each campaign with its receptor, molecule and mode.

    Keys are derived after de-duplication, so the string work runs once per
    pose rather than once per row.
    """
    t = Tables(spark, tables_dir)
    keyed = poses.with_pose_keys(
        distinct_poses(spark, tables_dir), t.campaigns, ("recep_mol", "receptor", "molecule", "mode")
    )
    return keyed.select("campaign", "pose", "recep_mol", "receptor", "molecule", "mode")


POSE_KEYS_SQL = """
WITH p AS (
  SELECT campaign, pose FROM hbonds UNION SELECT campaign, pose FROM buried_areas),
k AS (
  SELECT p.campaign, p.pose, c.mode_sep, c.receptor_sep,
         trim(split_part(p.pose, c.mode_sep, 1), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS recep_mol
  FROM p JOIN campaigns c ON c.campaign = p.campaign)
SELECT campaign, pose, recep_mol,
       trim(split_part(recep_mol, receptor_sep, 1), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS receptor,
       trim(split_part(recep_mol, receptor_sep, 2), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS molecule,
       CASE WHEN strpos(pose, mode_sep) > 0
            THEN trim(split_part(pose, mode_sep, 2), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) END AS mode
FROM k
"""


def _occurs_twice(text, sep) -> F.Column:
    """True when ``sep`` occurs at least twice, without overlap, in ``text``."""
    first = F.position(sep, text)
    return (first > 0) & (F.position(sep, text, first + F.length(sep)) > 0)


# Irregular-name kinds, in report order.
ANOMALY_KINDS = (
    "padded_pose",
    "padded_key",
    "no_mode_sep",
    "extra_mode_sep",
    "extra_receptor_sep",
    "empty_receptor",
)


def pose_name_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bond poses per campaign and kind of naming irregularity."""
    t = Tables(spark, tables_dir)
    distinct = t.hbonds.select("campaign", "pose").distinct()
    p = poses.with_separators(distinct, t.campaigns)
    pose, ms, rs = F.col("pose"), F.col(poses.MODE_SEP), F.col(poses.RECEPTOR_SEP)
    head = F.split_part(pose, ms, F.lit(1))
    flags = {
        "padded_pose": pose != poses.trim_key(pose),
        "padded_key": head != poses.trim_key(head),
        "no_mode_sep": F.position(ms, pose) == 0,
        "extra_mode_sep": _occurs_twice(pose, ms),
        "extra_receptor_sep": _occurs_twice(head, rs),
        "empty_receptor": (F.position(rs, head) > 0)
        & (poses.trim_key(F.split_part(head, rs, F.lit(1))) == ""),
    }
    kinds = F.array_compact(F.array(*[F.when(flags[k], F.lit(k)) for k in ANOMALY_KINDS]))
    return (
        p.select("campaign", F.explode(kinds).alias("kind"))
        .groupBy("campaign", "kind")
        .agg(F.count(F.lit(1)).alias("poses"))
    )


def unknown_receptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receptors named in poses but absent from the campaign's receptor list."""
    t = Tables(spark, tables_dir)
    keyed = poses.with_pose_keys(distinct_poses(spark, tables_dir), t.campaigns, ("receptor",))
    listed = t.campaigns.select("campaign", "receptors")
    joined = keyed.join(listed, "campaign", "left")
    known = F.coalesce(F.array_contains(F.col("receptors"), F.col("receptor")), F.lit(False))
    unknown = (F.col("receptor") == "") | ~known
    return joined.where(unknown).groupBy("campaign", "receptor").agg(F.count(F.lit(1)).alias("poses"))


UNKNOWN_RECEPTORS_SQL = """
WITH p AS (
  SELECT campaign, pose FROM hbonds UNION SELECT campaign, pose FROM buried_areas),
k AS (
  SELECT p.campaign, p.pose, c.receptors,
         trim(split_part(trim(split_part(p.pose, c.mode_sep, 1), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)),
                         c.receptor_sep, 1), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS receptor
  FROM p JOIN campaigns c ON c.campaign = p.campaign)
SELECT campaign, receptor, count(*) AS poses
FROM k
WHERE receptor = '' OR NOT coalesce(list_contains(receptors, receptor), false)
GROUP BY campaign, receptor
"""


def _anomaly_sql(kind: str, condition: str) -> str:
    return f"SELECT campaign, '{kind}' AS kind, count(*) AS poses FROM f WHERE {condition} GROUP BY campaign"


_WS_SQL = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"

POSE_NAME_ANOMALIES_SQL = (
    f"""
WITH p AS (SELECT DISTINCT campaign, pose FROM hbonds),
f AS (
  SELECT p.campaign, p.pose, c.mode_sep AS ms, c.receptor_sep AS rs,
         split_part(p.pose, c.mode_sep, 1) AS head
  FROM p JOIN campaigns c ON c.campaign = p.campaign)
"""
    + "\nUNION ALL\n".join(
        [
            _anomaly_sql("padded_pose", f"pose <> trim(pose, {_WS_SQL})"),
            _anomaly_sql("padded_key", f"head <> trim(head, {_WS_SQL})"),
            _anomaly_sql("no_mode_sep", "strpos(pose, ms) = 0"),
            _anomaly_sql(
                "extra_mode_sep", "strpos(pose, ms) > 0 AND strpos(substr(pose, strpos(pose, ms) + length(ms)), ms) > 0"
            ),
            _anomaly_sql(
                "extra_receptor_sep",
                "strpos(head, rs) > 0 AND strpos(substr(head, strpos(head, rs) + length(rs)), rs) > 0",
            ),
            _anomaly_sql("empty_receptor", f"strpos(head, rs) > 0 AND trim(split_part(head, rs, 1), {_WS_SQL}) = ''"),
        ]
    )
)
