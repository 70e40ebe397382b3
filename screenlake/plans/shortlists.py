"""What to dock next, which poses to look at, and what changed in between.

- ``missing_dockings``: receptor-molecule pairs still to be docked;
- ``match_reference_pose``: poses that repeat the contacts of a known binder;
- ``unbeaten_poses``: poses that no other beats on bonds and buried area;
- ``stored_bond_changes``: the changes of each load, for copies elsewhere;
- ``molecule_name_variants``: one molecule counted under several spellings.

Everything is reduced per pose before it is compared, so a receptor or
molecule with very many rows costs no more than its distinct poses.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.operators.current import current_group_aggregates, current_residue_sets, last_row_per_key
from screenlake.plans.analytics import EXACT_AREA
from screenlake.plans.keys import POSE_KEYS_SQL, distinct_poses
from screenlake.schemas import HBOND_COLUMNS
from screenlake.sources.tables import Tables


def missing_dockings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed receptors on which a campaign's molecule has no pose yet, in either analysis.

    ``docked_receptors`` counts the listed receptors that the molecule has.
    """
    t = Tables(spark, tables_dir)
    listed = t.campaigns.select("campaign", F.array_distinct(F.array_compact("receptors")).alias("listed"))
    keyed = poses.with_pose_keys(distinct_poses(spark, tables_dir), t.campaigns, ("receptor", "molecule"))
    keyed = keyed.where(F.col("molecule") != "").join(listed, "campaign")
    on_list = F.when(F.array_contains("listed", F.col("receptor")), F.col("receptor"))
    # A set holds at most the listed receptors.
    docked = keyed.groupBy("campaign", "molecule").agg(F.collect_set(on_list).alias("docked")).join(listed, "campaign")
    return docked.select(
        "campaign",
        F.explode(F.array_except("listed", "docked")).alias("receptor"),
        "molecule",
        F.size("docked").cast("bigint").alias("docked_receptors"),
    )


MISSING_DOCKINGS_SQL = f"""
WITH keyed AS ({POSE_KEYS_SQL}),
listed AS (SELECT DISTINCT campaign, receptor FROM (SELECT campaign, unnest(receptors) AS receptor FROM campaigns)
           WHERE receptor IS NOT NULL),
grid AS (SELECT DISTINCT k.campaign, l.receptor, k.molecule FROM keyed k JOIN listed l USING (campaign) WHERE k.molecule <> ''),
marked AS (SELECT g.*, EXISTS (SELECT 1 FROM keyed k WHERE k.campaign = g.campaign AND k.receptor = g.receptor
                               AND k.molecule = g.molecule) AS present FROM grid g),
counted AS (SELECT *, count(*) FILTER (present) OVER (PARTITION BY campaign, molecule) AS docked_receptors FROM marked)
SELECT campaign, receptor, molecule, docked_receptors FROM counted WHERE NOT present
"""


def stored_bond_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poses that each load added to the stored bond table, or whose stored fields it altered.

    Applied in load order to an empty table, the rows give the stored table.
    """
    fields = [c for c in HBOND_COLUMNS if c != "pose"]
    stored = last_row_per_key(Tables(spark, tables_dir).hbonds, ("campaign", "pose", "load_no"), ("seq",), fields)
    before = F.lag(F.struct(*fields)).over(Window.partitionBy("campaign", "pose").orderBy("load_no"))
    compared = stored.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct(*fields)))
    change = F.when(F.col("before").isNull(), "insert").otherwise("update")
    return compared.select("campaign", "load_no", "pose", change.alias("change"), *fields)


STORED_BOND_CHANGES_SQL = """
WITH stored AS (
  SELECT * FROM hbonds QUALIFY row_number() OVER (PARTITION BY campaign, pose, load_no ORDER BY seq DESC) = 1),
compared AS (
  SELECT *, row(ligand_atom, accept_or_donate, receptor_residue, receptor_atom, distance, angle) AS now,
         lag(row(ligand_atom, accept_or_donate, receptor_residue, receptor_atom, distance, angle))
           OVER (PARTITION BY campaign, pose ORDER BY load_no) AS before,
         row_number() OVER (PARTITION BY campaign, pose ORDER BY load_no) AS place
  FROM stored)
SELECT campaign, load_no, pose, CASE WHEN place = 1 THEN 'insert' ELSE 'update' END AS change,
       ligand_atom, accept_or_donate, receptor_residue, receptor_atom, distance, angle
FROM compared WHERE place = 1 OR now IS DISTINCT FROM before
"""


def richest_poses(contacts: DataFrame) -> DataFrame:
    """Per campaign and receptor the pose with most contacts, as ``reference_pose`` and ``reference``."""
    best = contacts.groupBy("campaign", "receptor").agg(F.min(F.struct(-F.size("residues"), "pose", "residues")).alias("best"))
    return best.select(
        "campaign", "receptor", F.col("best.pose").alias("reference_pose"), F.col("best.residues").alias("reference")
    )


def similarity_to_references(contacts: DataFrame, references: DataFrame) -> DataFrame:
    """``contacts`` scored against the reference pose of their campaign and receptor.

    ``similarity`` is the share of contacts in both poses among those in
    either; ``missed`` lists the reference's contacts that a pose lacks.
    """
    both = F.size(F.array_intersect("residues", "reference"))
    either = F.size(F.array_union("residues", "reference"))
    return contacts.join(references, ["campaign", "receptor"]).select(
        "campaign", "pose", "receptor", "reference_pose",
        (both / either).alias("similarity"),
        F.array_sort(F.array_except("reference", "residues")).alias("missed"),
    )


def match_reference_pose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pose's current contacts against those of the richest pose on its receptor."""
    t = Tables(spark, tables_dir)
    contacts = poses.with_pose_keys(current_residue_sets(t.hbonds, "receptor_residue"), t.campaigns, ("receptor",))
    return similarity_to_references(contacts, richest_poses(contacts))


MATCH_REFERENCE_POSE_SQL = f"""
WITH keyed AS ({POSE_KEYS_SQL}),
cur AS (SELECT * FROM hbonds QUALIFY load_no = max(load_no) OVER (PARTITION BY campaign, pose)),
c AS (SELECT campaign, pose, any_value(k.receptor) AS receptor, list_sort(list(DISTINCT receptor_residue)) AS residues
      FROM cur JOIN keyed k USING (campaign, pose) GROUP BY campaign, pose),
r AS (SELECT campaign, receptor, pose AS reference_pose, residues AS reference FROM c
      QUALIFY row_number() OVER (PARTITION BY campaign, receptor ORDER BY len(residues) DESC, pose) = 1)
SELECT campaign, pose, receptor, reference_pose,
       len(list_intersect(residues, reference)) / len(list_distinct(list_concat(residues, reference))) AS similarity,
       list_sort(list_filter(reference, lambda x: NOT list_contains(residues, x))) AS missed
FROM c JOIN r USING (campaign, receptor)
"""


def unbeaten_poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poses that no other on their receptor equals or exceeds in both bonds and buried area.

    Only the largest area per number of bonds is compared, so a receptor's
    poses are never gathered in one place.
    """
    t = Tables(spark, tables_dir)
    bonds = current_group_aggregates(t.hbonds, (), [F.count("*").alias("bonds")]).drop("load_no")
    area = F.round(F.sum(F.col("buried_area_residue").cast(EXACT_AREA)), 4)
    areas = current_group_aggregates(t.buried_areas, (), [area.alias("total_area")]).drop("load_no")
    both = poses.with_pose_keys(bonds.join(areas, ["campaign", "pose"]), t.campaigns, ("receptor",))
    largest = both.groupBy("campaign", "receptor", "bonds").agg(F.max("total_area").alias("total_area"))
    more_bonds = (
        Window.partitionBy("campaign", "receptor").orderBy(F.desc("bonds")).rowsBetween(Window.unboundedPreceding, -1)
    )
    rival = F.max("total_area").over(more_bonds)
    front = largest.withColumn("rival", rival).where(F.col("rival").isNull() | (F.col("total_area") > F.col("rival")))
    return both.join(front.drop("rival"), ["campaign", "receptor", "bonds", "total_area"], "left_semi").select(
        "campaign", "receptor", "pose", "bonds", F.col("total_area").cast("double").alias("total_area")
    )


UNBEATEN_POSES_SQL = f"""
WITH keyed AS ({POSE_KEYS_SQL}),
h AS (SELECT campaign, pose, load_no, count(*) AS bonds FROM hbonds GROUP BY campaign, pose, load_no
      QUALIFY load_no = max(load_no) OVER (PARTITION BY campaign, pose)),
b AS (SELECT campaign, pose, load_no, round(sum(buried_area_residue::decimal(38,10)), 4) AS total_area
      FROM buried_areas GROUP BY campaign, pose, load_no
      QUALIFY load_no = max(load_no) OVER (PARTITION BY campaign, pose)),
p AS (SELECT campaign, receptor, pose, bonds, total_area FROM h JOIN b USING (campaign, pose) JOIN keyed USING (campaign, pose))
SELECT campaign, receptor, pose, bonds, total_area::double AS total_area FROM p
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.campaign = p.campaign AND q.receptor = p.receptor AND q.bonds >= p.bonds
                  AND q.total_area >= p.total_area AND (q.bonds > p.bonds OR q.total_area > p.total_area))
"""


def caseless(name: str) -> str:
    """Equal for names that match without regard to case and Unicode form."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())


def molecule_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecule names that differ only in case or Unicode form, with the rows counted under any of them."""

    @F.pandas_udf("string")
    def folded(names: pd.Series) -> pd.Series:
        return names.map(caseless)

    t = Tables(spark, tables_dir)
    rows = t.hbonds.select("campaign", "pose").unionByName(t.buried_areas.select("campaign", "pose"))
    per_pose = rows.groupBy("campaign", "pose").agg(F.count("*").alias("rows"))
    keyed = poses.with_pose_keys(per_pose, t.campaigns, ("molecule",))
    names = keyed.groupBy("molecule").agg(F.sum("rows").alias("rows"), F.collect_set("campaign").alias("campaigns"))
    groups = names.groupBy(folded("molecule").alias("caseless")).agg(
        F.array_sort(F.collect_set("molecule")).alias("variants"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("campaigns")))).alias("campaigns"),
        F.sum("rows").alias("rows"),
    )
    return groups.where(F.size("variants") > 1).select(F.get("variants", F.lit(0)).alias("name"), "variants", "campaigns", "rows")
