"""Screening analyses over the bond and buried-area tables.

Three inputs recur:

- *all rows*: every row of every load, repeated lines included;
- *current rows*: per campaign and pose, the rows of the highest load that
  holds the pose (:func:`screenlake.operators.current.current_rows`);
- *stored rows*: per campaign and pose, the single last row a load-by-load
  upsert keeps (highest ``seq`` within the highest load).

Receptor, molecule and mode keys follow :mod:`screenlake.functions.poses`.
Distinct counts are taken in two steps (first per pose, then per group),
so they run over reduced rows and hot groups are combined map-side.  ``*_SQL`` constants restate results in SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.operators.current import (
    current_group_aggregates,
    current_residue_sets,
    current_rows,
    last_row_per_key,
)
from screenlake.schemas import BURIED_COLUMNS, HBOND_COLUMNS, SOURCE_BURIED, SOURCE_HBONDS
from screenlake.sources.tables import Tables

_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"

# Exact type for summing areas before ranking by the sum.
EXACT_AREA = "decimal(38,10)"


def _keys_sql(rows: str) -> str:
    """SQL CTE text adding recep_mol, receptor, molecule and mode to ``rows``."""
    return f"""
k0 AS (
  SELECT r.*, c.mode_sep, c.receptor_sep, trim(split_part(r.pose, c.mode_sep, 1), {_WS}) AS recep_mol
  FROM {rows} r JOIN campaigns c ON c.campaign = r.campaign),
k AS (
  SELECT k0.*, trim(split_part(recep_mol, receptor_sep, 1), {_WS}) AS receptor,
         trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule,
         CASE WHEN strpos(pose, mode_sep) > 0 THEN trim(split_part(pose, mode_sep, 2), {_WS}) END AS mode
  FROM k0)"""


_CURRENT_HBONDS_SQL = "cur AS (SELECT * FROM hbonds QUALIFY load_no = max(load_no) OVER (PARTITION BY campaign, pose))"
_CURRENT_BURIED_SQL = (
    "cur AS (SELECT * FROM buried_areas QUALIFY load_no = max(load_no) OVER (PARTITION BY campaign, pose))"
)


# --- current rows -------------------------------------------------------------


def current_hbond_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pose's bond rows from the latest load holding it: the current interaction set."""
    t = Tables(spark, tables_dir)
    return current_rows(t.hbonds).select(*t.hbonds.columns)


CURRENT_HBOND_ROWS_SQL = f"WITH {_CURRENT_HBONDS_SQL} SELECT * FROM cur"


def pose_overwrite_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pose: rows read over all loads against rows of its current load."""
    t = Tables(spark, tables_dir)
    per_load = t.hbonds.groupBy("campaign", "pose", "load_no").agg(F.count(F.lit(1)).alias("n"))
    return per_load.groupBy("campaign", "pose").agg(
        F.sum("n").alias("input_rows"),
        F.count(F.lit(1)).alias("loads"),
        F.max("load_no").alias("current_load"),
        F.max_by("n", "load_no").alias("current_rows"),
    )


POSE_OVERWRITE_COUNTS_SQL = """
WITH p AS (SELECT campaign, pose, load_no, count(*) AS n FROM hbonds GROUP BY ALL)
SELECT campaign, pose, sum(n) AS input_rows, count(*) AS loads, max(load_no) AS current_load,
       arg_max(n, load_no) AS current_rows
FROM p GROUP BY campaign, pose
"""


def redock_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poses re-docked in a later load: bond count against the previous load holding them."""
    t = Tables(spark, tables_dir)
    per_load = t.hbonds.groupBy("campaign", "pose", "load_no").agg(F.count(F.lit(1)).alias("bonds"))
    w = Window.partitionBy("campaign", "pose").orderBy("load_no")
    marked = per_load.select(
        "*", F.lag("load_no").over(w).alias("prev_load_no"), F.lag("bonds").over(w).alias("prev_bonds")
    )
    return marked.where(F.col("prev_load_no").isNotNull()).select(
        "campaign",
        "pose",
        "load_no",
        "prev_load_no",
        "bonds",
        "prev_bonds",
        (F.col("bonds") - F.col("prev_bonds")).alias("delta"),
    )


REDOCK_DELTA_SQL = """
WITH p AS (SELECT campaign, pose, load_no, count(*) AS bonds FROM hbonds GROUP BY ALL),
l AS (SELECT *, lag(load_no) OVER w AS prev_load_no, lag(bonds) OVER w AS prev_bonds FROM p
      WINDOW w AS (PARTITION BY campaign, pose ORDER BY load_no))
SELECT campaign, pose, load_no, prev_load_no, bonds, prev_bonds, bonds - prev_bonds AS delta
FROM l WHERE prev_load_no IS NOT NULL
"""


def residue_hbond_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receptor residue: current bonds, distinct poses and distinct molecules."""
    t = Tables(spark, tables_dir)
    per_pose = current_group_aggregates(t.hbonds, ["receptor_residue"], [F.count(F.lit(1)).alias("bonds")])
    keyed = poses.with_pose_keys(per_pose, t.campaigns, ("receptor", "molecule"))
    return keyed.groupBy("campaign", "receptor", "receptor_residue").agg(
        F.sum("bonds").alias("bonds"),
        F.count(F.lit(1)).alias("poses"),
        F.count_distinct("molecule").alias("molecules"),
    )


RESIDUE_HBOND_HOTSPOTS_SQL = f"""
WITH {_CURRENT_HBONDS_SQL}, {_keys_sql("cur")}
SELECT campaign, receptor, receptor_residue, count(*) AS bonds, count(DISTINCT pose) AS poses,
       count(DISTINCT molecule) AS molecules
FROM k GROUP BY ALL
"""


def residue_burial_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receptor residue: how much current buried-area rows bury it."""
    t = Tables(spark, tables_dir)
    per_pose = current_group_aggregates(
        t.buried_areas,
        ["residue"],
        [
            F.count(F.lit(1)).alias("rows"),
            F.sum("buried_area_residue").alias("area"),
            F.sum("residue_sasa_buried").alias("sasa"),
            F.count("residue_sasa_buried").alias("sasa_n"),
            F.max("buried_area_residue").alias("max_area"),
        ],
    )
    keyed = poses.with_pose_keys(per_pose, t.campaigns, ("receptor",))
    agg = keyed.groupBy("campaign", "receptor", "residue").agg(
        F.sum("rows").alias("rows"),
        F.sum("area").alias("total_area"),
        F.sum("sasa").alias("sasa"),
        F.sum("sasa_n").alias("sasa_n"),
        F.max("max_area").alias("max_area"),
    )
    return agg.select(
        "campaign",
        "receptor",
        "residue",
        "rows",
        "total_area",
        (F.col("total_area") / F.col("rows")).alias("mean_area"),
        F.when(F.col("sasa_n") > 0, F.col("sasa") / F.col("sasa_n")).alias("mean_sasa"),
        "max_area",
    )


RESIDUE_BURIAL_PROFILE_SQL = f"""
WITH {_CURRENT_BURIED_SQL}, {_keys_sql("cur")}
SELECT campaign, receptor, residue, count(*) AS rows, sum(buried_area_residue) AS total_area,
       sum(buried_area_residue) / count(*) AS mean_area, avg(residue_sasa_buried) AS mean_sasa,
       max(buried_area_residue) AS max_area
FROM k GROUP BY ALL
"""


def top_buried_poses(spark: SparkSession, tables_dir: str, top_n: int = 100) -> DataFrame:
    """Top poses per campaign receptor by total buried area of their current rows."""
    t = Tables(spark, tables_dir)
    # Areas are summed as exact decimals so that equal totals tie exactly and
    # the pose name decides, whatever order the partial sums were added in.
    exact = F.col("buried_area_residue").cast(EXACT_AREA)
    per_pose = current_group_aggregates(t.buried_areas, [], [F.sum(exact).alias("exact_area")])
    keyed = poses.with_pose_keys(per_pose, t.campaigns, ("receptor",))
    w = Window.partitionBy("campaign", "receptor").orderBy(F.desc("exact_area"), F.asc("pose"))
    ranked = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("campaign", "receptor", "rank", "pose", F.col("exact_area").cast("double").alias("total_area"))


TOP_BURIED_POSES_SQL = f"""
WITH {_CURRENT_BURIED_SQL},
p AS (SELECT campaign, pose, sum(CAST(buried_area_residue AS DECIMAL(38, 10))) AS total_area
      FROM cur GROUP BY ALL),
{_keys_sql("p")},
r AS (SELECT *, row_number() OVER (PARTITION BY campaign, receptor ORDER BY total_area DESC, pose ASC) AS rank
      FROM k)
SELECT campaign, receptor, CAST(rank AS INTEGER) AS rank, pose, CAST(total_area AS DOUBLE) AS total_area
FROM r WHERE rank <= 100
"""


def best_mode_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receptor-molecule pair, the pose (docking mode) with the most current bonds."""
    t = Tables(spark, tables_dir)
    per_pose = current_group_aggregates(t.hbonds, [], [F.count(F.lit(1)).alias("bonds")])
    keyed = poses.with_pose_keys(per_pose, t.campaigns, ("recep_mol",))
    # Most bonds first, then the smaller pose: the minimum of (-bonds, pose).
    rank_key = F.struct((-F.col("bonds")).alias("neg_bonds"), F.col("pose"))
    best = keyed.groupBy("campaign", "recep_mol").agg(
        F.min_by(F.struct("pose", "bonds"), rank_key).alias("best"), F.count(F.lit(1)).alias("poses")
    )
    return best.select("campaign", "recep_mol", "best.pose", "best.bonds", "poses")


BEST_MODE_PER_PAIR_SQL = f"""
WITH {_CURRENT_HBONDS_SQL},
p AS (SELECT campaign, pose, count(*) AS bonds FROM cur GROUP BY ALL),
{_keys_sql("p")},
r AS (SELECT *, row_number() OVER (PARTITION BY campaign, recep_mol ORDER BY bonds DESC, pose ASC) AS rn,
             count(*) OVER (PARTITION BY campaign, recep_mol) AS poses FROM k)
SELECT campaign, recep_mol, pose, bonds, poses FROM r WHERE rn = 1
"""


def interaction_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pose's sorted set of bonded receptor residues, from its current rows."""
    t = Tables(spark, tables_dir)
    sets = current_residue_sets(t.hbonds, "receptor_residue")
    return sets.select("campaign", "pose", "residues", F.col("rows").alias("bonds"))


INTERACTION_FINGERPRINTS_SQL = f"""
WITH {_CURRENT_HBONDS_SQL}
SELECT campaign, pose, list_sort(list_distinct(list(receptor_residue))) AS residues, count(*) AS bonds
FROM cur GROUP BY ALL
"""


def pose_residue_sets(rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct ``(campaign, receptor, residues)`` current sets with the number of poses having each.

    Poses with the same residue set are counted together, so later pair
    work runs once per distinct set rather than once per pose.
    """
    sets = current_residue_sets(rows, "receptor_residue").select("campaign", "pose", "residues")
    keyed = poses.with_pose_keys(sets, campaigns, ("receptor",))
    return keyed.groupBy("campaign", "receptor", "residues").agg(F.count(F.lit(1)).alias("poses"))


def residue_pairs(sets: DataFrame) -> DataFrame:
    """Unordered residue pairs ``(a < b)`` with the number of poses holding both.

    Pairs are formed within one residue set, whose size is bounded by the
    receptor's residue count; identical sets were merged beforehand.
    """
    exploded = sets.select(
        "campaign", "receptor", "poses", F.posexplode("residues").alias("i", "residue_a"), "residues"
    )
    pairs = exploded.select(
        "campaign",
        "receptor",
        "poses",
        "residue_a",
        F.explode(F.slice("residues", F.col("i") + 2, F.size("residues"))).alias("residue_b"),
    )
    return pairs.groupBy("campaign", "receptor", "residue_a", "residue_b").agg(F.sum("poses").alias("poses"))


def residue_pair_cooccurrence(spark: SparkSession, tables_dir: str, top_n: int = 50) -> DataFrame:
    """Top residue pairs per campaign receptor bonded together by the same pose."""
    t = Tables(spark, tables_dir)
    pairs = residue_pairs(pose_residue_sets(t.hbonds, t.campaigns))
    w = Window.partitionBy("campaign", "receptor").orderBy(F.desc("poses"), F.asc("residue_a"), F.asc("residue_b"))
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("campaign", "receptor", "rank", "residue_a", "residue_b", "poses")


RESIDUE_PAIR_COOCCURRENCE_SQL = f"""
WITH {_CURRENT_HBONDS_SQL},
pr AS (SELECT DISTINCT campaign, pose, receptor_residue FROM cur),
{_keys_sql("pr")},
pairs AS (
  SELECT a.campaign, a.receptor, a.receptor_residue AS residue_a, b.receptor_residue AS residue_b,
         count(*) AS poses
  FROM k a JOIN k b ON a.campaign = b.campaign AND a.pose = b.pose AND a.receptor_residue < b.receptor_residue
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY campaign, receptor
                                   ORDER BY poses DESC, residue_a ASC, residue_b ASC) AS rank FROM pairs)
SELECT campaign, receptor, CAST(rank AS INTEGER) AS rank, residue_a, residue_b, poses FROM r WHERE rank <= 50
"""


def receptor_selectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecules whose current bonds all fall on one receptor, in multi-receptor campaigns."""
    t = Tables(spark, tables_dir)
    per_pose = current_group_aggregates(t.hbonds, [], [F.count(F.lit(1)).alias("bonds")])
    keyed = poses.with_pose_keys(per_pose, t.campaigns, ("receptor", "molecule"))
    per_mol = keyed.groupBy("campaign", "molecule").agg(
        F.sum("bonds").alias("bonds"),
        F.count_distinct("receptor").alias("n_receptors"),
        F.min("receptor").alias("receptor"),
    )
    per_campaign = keyed.groupBy("campaign").agg(F.count_distinct("receptor").alias("campaign_receptors"))
    joined = per_mol.join(per_campaign, "campaign")
    return joined.where((F.col("n_receptors") == 1) & (F.col("campaign_receptors") >= 2)).select(
        "campaign", "molecule", "receptor", "bonds", "campaign_receptors"
    )


RECEPTOR_SELECTIVITY_SQL = f"""
WITH {_CURRENT_HBONDS_SQL}, {_keys_sql("cur")},
m AS (SELECT campaign, molecule, count(*) AS bonds, count(DISTINCT receptor) AS nr, min(receptor) AS receptor
      FROM k GROUP BY ALL),
c AS (SELECT campaign, count(DISTINCT receptor) AS campaign_receptors FROM k GROUP BY ALL)
SELECT m.campaign, molecule, receptor, bonds, campaign_receptors
FROM m JOIN c ON c.campaign = m.campaign WHERE nr = 1 AND campaign_receptors >= 2
"""


def bonded_and_buried_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pose in both analyses: residues that both hydrogen-bond and are buried."""
    t = Tables(spark, tables_dir)
    bonded = current_residue_sets(t.hbonds, "receptor_residue").select("campaign", "pose", F.col("residues").alias("b"))
    buried = current_residue_sets(t.buried_areas, "residue").select("campaign", "pose", F.col("residues").alias("u"))
    joined = bonded.join(buried, ["campaign", "pose"])
    return joined.select(
        "campaign",
        "pose",
        F.array_sort(F.array_intersect("b", "u")).alias("shared"),
        F.size("b").cast("bigint").alias("bonded"),
        F.size("u").cast("bigint").alias("buried"),
    )


BONDED_AND_BURIED_RESIDUES_SQL = """
WITH hb AS (SELECT * FROM hbonds QUALIFY load_no = max(load_no) OVER (PARTITION BY campaign, pose)),
ba AS (SELECT * FROM buried_areas QUALIFY load_no = max(load_no) OVER (PARTITION BY campaign, pose)),
b AS (SELECT campaign, pose, list_distinct(list(receptor_residue)) AS b FROM hb GROUP BY ALL),
u AS (SELECT campaign, pose, list_distinct(list(residue)) AS u FROM ba GROUP BY ALL)
SELECT b.campaign, b.pose, list_sort(list_intersect(b, u)) AS shared, len(b) AS bonded, len(u) AS buried
FROM b JOIN u ON b.campaign = u.campaign AND b.pose = u.pose
"""


# --- all rows -------------------------------------------------------------------


def hbond_geometry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bond distance and angle ranges per receptor residue and atom, over all loads."""
    t = Tables(spark, tables_dir)
    return t.hbonds.groupBy("campaign", "receptor_residue", "receptor_atom").agg(
        F.count(F.lit(1)).alias("bonds"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.avg("distance").alias("mean_distance"),
        F.avg("angle").alias("mean_angle"),
        F.min("angle").alias("min_angle"),
        F.max("angle").alias("max_angle"),
    )


HBOND_GEOMETRY_STATS_SQL = """
SELECT campaign, receptor_residue, receptor_atom, count(*) AS bonds, min(distance) AS min_distance,
       max(distance) AS max_distance, avg(distance) AS mean_distance, avg(angle) AS mean_angle,
       min(angle) AS min_angle, max(angle) AS max_angle
FROM hbonds GROUP BY ALL
"""


def ligand_atom_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bonds by ligand atom, direction and receptor atom, with mean distance."""
    t = Tables(spark, tables_dir)
    return t.hbonds.groupBy("campaign", "ligand_atom", "accept_or_donate", "receptor_atom").agg(
        F.count(F.lit(1)).alias("bonds"), F.avg("distance").alias("mean_distance")
    )


LIGAND_ATOM_PROFILE_SQL = """
SELECT campaign, ligand_atom, accept_or_donate, receptor_atom, count(*) AS bonds, avg(distance) AS mean_distance
FROM hbonds GROUP BY ALL
"""


def _per_pose_counts(rows: DataFrame, campaigns: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    per_pose = rows.groupBy("campaign", "pose").agg(F.count(F.lit(1)).alias("n"))
    return poses.with_pose_keys(per_pose, campaigns, keys)


def accept_donate_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per molecule: bonds it accepts, donates, and with any other direction label."""
    t = Tables(spark, tables_dir)
    direction = F.col("accept_or_donate")
    per_pose = t.hbonds.groupBy("campaign", "pose").agg(
        F.count_if(direction == "accepts_from").alias("a"),
        F.count_if(direction == "donates_to").alias("d"),
        F.count(F.lit(1)).alias("n"),
    )
    keyed = poses.with_pose_keys(per_pose, t.campaigns, ("molecule",))
    return keyed.groupBy("campaign", "molecule").agg(
        F.sum("a").alias("accepts"), F.sum("d").alias("donates"), (F.sum("n") - F.sum("a") - F.sum("d")).alias("other")
    )


ACCEPT_DONATE_BALANCE_SQL = f"""
WITH {_keys_sql("hbonds")}
SELECT campaign, molecule, count(*) FILTER (WHERE accept_or_donate = 'accepts_from') AS accepts,
       count(*) FILTER (WHERE accept_or_donate = 'donates_to') AS donates,
       count(*) FILTER (WHERE accept_or_donate IS DISTINCT FROM 'accepts_from'
                        AND accept_or_donate IS DISTINCT FROM 'donates_to') AS other
FROM k GROUP BY ALL
"""


def molecule_receptor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per molecule and campaign: receptors and poses with at least one bond."""
    t = Tables(spark, tables_dir)
    keyed = _per_pose_counts(t.hbonds, t.campaigns, ("receptor", "molecule"))
    return keyed.groupBy("campaign", "molecule").agg(
        F.count_distinct("receptor").alias("receptors"), F.count(F.lit(1)).alias("poses"), F.sum("n").alias("bonds")
    )


MOLECULE_RECEPTOR_COVERAGE_SQL = f"""
WITH {_keys_sql("hbonds")}
SELECT campaign, molecule, count(DISTINCT receptor) AS receptors, count(DISTINCT pose) AS poses, count(*) AS bonds
FROM k GROUP BY ALL
"""


def mode_bond_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bonds and poses per docking mode number, per campaign (null mode is one group)."""
    t = Tables(spark, tables_dir)
    keyed = _per_pose_counts(t.hbonds, t.campaigns, ("mode",))
    return keyed.groupBy("campaign", "mode").agg(F.sum("n").alias("bonds"), F.count(F.lit(1)).alias("poses"))


MODE_BOND_DISTRIBUTION_SQL = f"""
WITH {_keys_sql("hbonds")}
SELECT campaign, mode, count(*) AS bonds, count(DISTINCT pose) AS poses FROM k GROUP BY ALL
"""


def cross_campaign_molecules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecules with bonds in two or more campaigns."""
    t = Tables(spark, tables_dir)
    keyed = _per_pose_counts(t.hbonds, t.campaigns, ("molecule",))
    per_campaign = keyed.groupBy("molecule", "campaign").agg(F.sum("n").alias("n"))
    per_mol = per_campaign.groupBy("molecule").agg(
        F.sort_array(F.collect_list("campaign")).alias("campaigns"), F.sum("n").alias("bonds")
    )
    return per_mol.where(F.size("campaigns") >= 2)


CROSS_CAMPAIGN_MOLECULES_SQL = f"""
WITH {_keys_sql("hbonds")}
SELECT molecule, list_sort(list_distinct(list(campaign))) AS campaigns, count(*) AS bonds
FROM k GROUP BY molecule HAVING count(DISTINCT campaign) >= 2
"""


def molecules_without_hbonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecules that bury receptor surface but form no hydrogen bond in the campaign."""
    t = Tables(spark, tables_dir)
    buried = _per_pose_counts(t.buried_areas, t.campaigns, ("receptor", "molecule"))
    bonded = _per_pose_counts(t.hbonds, t.campaigns, ("molecule",)).select("campaign", "molecule").distinct()
    missing = buried.join(bonded, ["campaign", "molecule"], "left_anti")
    return missing.groupBy("campaign", "molecule").agg(
        F.sum("n").alias("buried_rows"), F.count_distinct("receptor").alias("receptors")
    )


MOLECULES_WITHOUT_HBONDS_SQL = f"""
WITH hb AS (
  SELECT DISTINCT h.campaign,
         trim(split_part(trim(split_part(h.pose, c.mode_sep, 1), {_WS}), c.receptor_sep, 2), {_WS}) AS molecule
  FROM hbonds h JOIN campaigns c ON c.campaign = h.campaign),
{_keys_sql("buried_areas")}
SELECT k.campaign, k.molecule, count(*) AS buried_rows, count(DISTINCT receptor) AS receptors
FROM k WHERE NOT EXISTS (SELECT 1 FROM hb WHERE hb.campaign = k.campaign AND hb.molecule = k.molecule)
GROUP BY ALL
"""


def docking_throughput_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bond rows and distinct poses by the UTC hour their pose was docked."""
    t = Tables(spark, tables_dir)
    timed = t.hbonds.where(F.col("docked_at").isNotNull()).select("campaign", "pose", utc_hour("docked_at").alias("hour"))
    per_pose = timed.groupBy("campaign", "hour", "pose").agg(F.count(F.lit(1)).alias("n"))
    return per_pose.groupBy("campaign", "hour").agg(F.sum("n").alias("bonds"), F.count(F.lit(1)).alias("poses"))


def utc_hour(ts: str) -> F.Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


DOCKING_THROUGHPUT_HOURLY_SQL = """
SELECT campaign, date_trunc('hour', docked_at) AS hour, count(*) AS bonds, count(DISTINCT pose) AS poses
FROM hbonds WHERE docked_at IS NOT NULL GROUP BY ALL
"""


def bonds_beyond_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bond rows whose distance or angle exceeds their campaign's analysis cut-offs."""
    t = Tables(spark, tables_dir)
    cut = t.campaigns.select("campaign", "max_distance", "max_angle")
    joined = t.hbonds.select("seq", "campaign", "pose", "distance", "angle").join(cut, "campaign")
    far = F.col("distance") > F.col("max_distance")
    wide = F.col("angle") > F.col("max_angle")
    reason = F.when(far & wide, "both").when(far, "distance").when(wide, "angle")
    return joined.where(far | wide).select("seq", "campaign", "pose", "distance", "angle", reason.alias("reason"))


BONDS_BEYOND_CUTOFF_SQL = """
SELECT h.seq, h.campaign, h.pose, h.distance, h.angle,
       CASE WHEN h.distance > c.max_distance AND h.angle > c.max_angle THEN 'both'
            WHEN h.distance > c.max_distance THEN 'distance' ELSE 'angle' END AS reason
FROM hbonds h JOIN campaigns c ON c.campaign = h.campaign
WHERE h.distance > c.max_distance OR h.angle > c.max_angle
"""


def campaign_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, load and source: rows, poses, pairs, molecules and receptors.

    One scan per source folds rows into poses, poses into pairs, and pairs
    into the summary; molecule and receptor are functions of the pair key,
    so their distinct counts are taken over the (much smaller) pair table.
    """
    t = Tables(spark, tables_dir)
    out = None
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        per_pose = t.rows(source).groupBy("campaign", "load_no", "pose").agg(F.count(F.lit(1)).alias("n"))
        keyed = poses.with_pose_keys(per_pose, t.campaigns, ("recep_mol",))
        per_pair = keyed.groupBy("campaign", "load_no", "recep_mol").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("poses")
        )
        sep = poses.with_separators(per_pair, t.campaigns)
        rs = F.col(poses.RECEPTOR_SEP)
        split = sep.select(
            "campaign",
            "load_no",
            "rows",
            "poses",
            poses.receptor("recep_mol", rs).alias("receptor"),
            poses.molecule("recep_mol", rs, "recep_mol").alias("molecule"),
        )
        summary = split.groupBy("campaign", "load_no").agg(
            F.sum("rows").alias("rows"),
            F.sum("poses").alias("poses"),
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct("molecule").alias("molecules"),
            F.count_distinct("receptor").alias("receptors"),
        )
        summary = summary.select(
            "campaign", "load_no", F.lit(source).alias("source"), "rows", "poses", "pairs", "molecules", "receptors"
        )
        out = summary if out is None else out.unionByName(summary)
    return out


CAMPAIGN_LOAD_SUMMARY_SQL = f"""
WITH r AS (SELECT 'hbonds' AS source, campaign, load_no, pose FROM hbonds
           UNION ALL SELECT 'buried_areas', campaign, load_no, pose FROM buried_areas),
{_keys_sql("r")}
SELECT campaign, load_no, source, count(*) AS rows, count(DISTINCT pose) AS poses, count(DISTINCT recep_mol) AS pairs,
       count(DISTINCT molecule) AS molecules, count(DISTINCT receptor) AS receptors
FROM k GROUP BY ALL
"""


# --- stored rows ---------------------------------------------------------------


def stored_detail(rows: DataFrame, fields: list[str]) -> DataFrame:
    """The row a load-by-load upsert keeps per pose: highest ``seq`` in the highest load."""
    return last_row_per_key(rows, ("campaign", "pose"), ("load_no", "seq"), fields)


def pose_interaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pose's stored bond row beside its stored buried-area row."""
    t = Tables(spark, tables_dir)
    hb = stored_detail(t.hbonds, HBOND_COLUMNS).select("campaign", "pose", "receptor_residue", "receptor_atom", "distance")
    ba = stored_detail(t.buried_areas, BURIED_COLUMNS).select("campaign", "pose", "residue", "buried_area_residue")
    return hb.join(ba, ["campaign", "pose"], "full").select(
        "campaign", "pose", "receptor_residue", "receptor_atom", "distance", "residue", "buried_area_residue"
    )


POSE_INTERACTION_SUMMARY_SQL = """
WITH hb AS (SELECT * FROM hbonds
            QUALIFY row_number() OVER (PARTITION BY campaign, pose ORDER BY load_no DESC, seq DESC) = 1),
ba AS (SELECT * FROM buried_areas
       QUALIFY row_number() OVER (PARTITION BY campaign, pose ORDER BY load_no DESC, seq DESC) = 1)
SELECT coalesce(hb.campaign, ba.campaign) AS campaign, coalesce(hb.pose, ba.pose) AS pose,
       hb.receptor_residue, hb.receptor_atom, hb.distance, ba.residue, ba.buried_area_residue
FROM hb FULL OUTER JOIN ba ON hb.campaign = ba.campaign AND hb.pose = ba.pose
"""


def residue_contact_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bonds per receptor residue and ligand atom, for interaction heat maps.

    Long form (one row per non-empty cell): campaign, receptor,
    receptor_residue, ligand_atom, bonds, and the distinct poses making them.
    """
    t = Tables(spark, tables_dir)
    per_pose = current_group_aggregates(
        t.hbonds, ["receptor_residue", "ligand_atom"], [F.count(F.lit(1)).alias("bonds")]
    )
    keyed = poses.with_pose_keys(per_pose, t.campaigns, ("receptor",))
    return keyed.groupBy("campaign", "receptor", "receptor_residue", "ligand_atom").agg(
        F.sum("bonds").alias("bonds"), F.count(F.lit(1)).alias("poses")
    )


RESIDUE_CONTACT_MATRIX_SQL = f"""
WITH {_CURRENT_HBONDS_SQL}, {_keys_sql("cur")}
SELECT campaign, receptor, receptor_residue, ligand_atom, count(*) AS bonds, count(DISTINCT pose) AS poses
FROM k GROUP BY ALL
"""
