"""Which molecules to dock or test next, judged over many dockings.

- ``consensus_over_receptors``: rank molecules over all receptors together;
- ``predict_missing_dockings``: expected bonds of dockings not yet run;
- ``pick_diverse_molecules``: strong binders that don't repeat one another.

A docking is a molecule with a pose on a receptor that its campaign lists, in
either analysis.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.operators.current import current_residue_sets
from screenlake.plans.histograms import FINAL_HISTOGRAMS_SQL, stored_pair_bonds
from screenlake.plans.keys import POSE_KEYS_SQL, distinct_poses
from screenlake.session import new_work_dir
from screenlake.sources.tables import Tables

RECEPTOR = ["campaign", "receptor"]
DOCKING = ["campaign", "receptor", "molecule"]


def docking_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every molecule with every listed receptor of its campaign; ``bonds`` is null where it isn't docked."""
    t = Tables(spark, tables_dir)
    listed = t.campaigns.select("campaign", F.array_distinct(F.array_compact("receptors")).alias("listed"))
    keyed = poses.with_pose_keys(distinct_poses(spark, tables_dir), t.campaigns, ("receptor", "molecule"))
    on_list = F.when(F.array_contains("listed", F.col("receptor")), F.col("receptor"))
    # A set holds at most the listed receptors.
    molecules = keyed.where(F.col("molecule") != "").join(listed, "campaign").groupBy("campaign", "molecule", "listed").agg(
        F.collect_set(on_list).alias("docked")
    )
    grid = molecules.select("campaign", "molecule", "docked", F.explode("listed").alias("receptor"))
    bonds = F.when(F.array_contains("docked", F.col("receptor")), F.coalesce("bonds", F.lit(0)))
    return grid.join(stored_pair_bonds(spark, tables_dir), DOCKING, "left").select(*DOCKING, bonds.alias("bonds"))


_GRID_SQL = f"""
keyed AS (SELECT DISTINCT campaign, receptor, molecule FROM ({POSE_KEYS_SQL}) WHERE molecule <> ''),
listed AS (SELECT DISTINCT campaign, receptor, receptor_sep
           FROM (SELECT campaign, receptor_sep, unnest(receptors) AS receptor FROM campaigns) WHERE receptor IS NOT NULL),
pairs AS (
  SELECT h.campaign, trim(split_part(key, receptor_sep, 1), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS receptor,
         trim(split_part(key, receptor_sep, 2), chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)) AS molecule, sum(number) AS bonds
  FROM ({FINAL_HISTOGRAMS_SQL}) h JOIN campaigns USING (campaign)
  WHERE histogram = 'hydrogen_all_res_histogram_recep_mol' GROUP BY ALL),
grid AS (
  SELECT m.campaign, l.receptor, m.molecule, CASE WHEN k.molecule IS NOT NULL THEN coalesce(p.bonds, 0)::bigint END AS bonds
  FROM (SELECT DISTINCT campaign, molecule FROM keyed) m JOIN listed l USING (campaign)
  LEFT JOIN keyed k ON k.campaign = m.campaign AND k.receptor = l.receptor AND k.molecule = m.molecule
  LEFT JOIN pairs p ON p.campaign = m.campaign AND p.receptor = l.receptor AND p.molecule = m.molecule)"""


def consensus_over_receptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean share of molecules that beat a molecule on each receptor where it is docked.

    Low is good.  Molecules are ranked by way of how many have each number of
    bonds, so a receptor's molecules are never gathered in one place.
    """
    docked = docking_grid(spark, tables_dir).where(F.col("bonds").isNotNull())
    receptor = Window.partitionBy(*RECEPTOR)
    ahead = receptor.orderBy(F.desc("bonds")).rowsBetween(Window.unboundedPreceding, -1)
    better = F.coalesce(F.sum("molecules").over(ahead), F.lit(0))
    shares = docked.groupBy(*RECEPTOR, "bonds").agg(F.count("*").alias("molecules"))
    shares = shares.select(*RECEPTOR, "bonds", (better / F.sum("molecules").over(receptor)).alias("share"))
    return docked.join(shares, [*RECEPTOR, "bonds"]).groupBy("campaign", "molecule").agg(
        F.avg("share").alias("consensus"),
        F.count("*").alias("receptors"),
        F.min(F.struct("share", "receptor"))["receptor"].alias("best_receptor"),
    )


CONSENSUS_OVER_RECEPTORS_SQL = f"""
WITH {_GRID_SQL},
s AS (SELECT *, (rank() OVER (PARTITION BY campaign, receptor ORDER BY bonds DESC) - 1)
               / count(*) OVER (PARTITION BY campaign, receptor) AS share FROM grid WHERE bonds IS NOT NULL)
SELECT campaign, molecule, avg(share) AS consensus, count(*) AS receptors,
       first(receptor ORDER BY share, receptor) AS best_receptor
FROM s GROUP BY campaign, molecule
"""

#: How many dockings the campaign's mean counts for beside those of a receptor.
RECEPTOR_PRIOR = 2
#: How many average dockings a molecule's own ones on other receptors are weighed against.
MOLECULE_PRIOR = 4


def predicted_bonds(grid: DataFrame) -> DataFrame:
    """``grid`` with ``predicted``, an estimate of ``bonds`` from all other dockings.

    The estimate is the mean of the other molecules on the receptor, plus how
    far the molecule lies above or below the mean on other receptors.  Both
    are drawn towards the average where there are few dockings.  A docking's
    own bonds are taken out of every sum.
    """
    docked, bonds = F.col("bonds").isNotNull().cast("int"), F.coalesce("bonds", F.lit(0))
    campaigns = grid.groupBy("campaign").agg(F.count("bonds").alias("n_all"), F.sum(bonds).alias("sum_all"))
    receptors = grid.groupBy(*RECEPTOR).agg(F.count("bonds").alias("n_receptor"), F.sum(bonds).alias("sum_receptor"))
    receptors = receptors.withColumn("mean_receptor", F.coalesce(F.try_divide("sum_receptor", "n_receptor"), F.lit(0.0)))
    known = grid.join(receptors, RECEPTOR)
    above = docked * (bonds - F.col("mean_receptor"))
    molecules = known.groupBy("campaign", "molecule").agg(F.count("bonds").alias("n_molecule"), F.sum(above).alias("above"))
    known = known.join(molecules, ["campaign", "molecule"]).join(campaigns, "campaign")
    mean_all = F.coalesce(F.try_divide(F.col("sum_all") - bonds, F.col("n_all") - docked), F.lit(0.0))
    on_receptor = (F.col("sum_receptor") - bonds + RECEPTOR_PRIOR * mean_all) / (F.col("n_receptor") - docked + RECEPTOR_PRIOR)
    of_molecule = (F.col("above") - above) / (F.col("n_molecule") - docked + MOLECULE_PRIOR)
    return known.select(*DOCKING, F.greatest(on_receptor + of_molecule, F.lit(0.0)).alias("predicted"), "bonds")


def predict_missing_dockings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted bonds of every molecule on every listed receptor, beside the actual ones where it is docked."""
    return predicted_bonds(docking_grid(spark, tables_dir)).withColumnRenamed("bonds", "actual")


PREDICT_MISSING_DOCKINGS_SQL = f"""
WITH {_GRID_SQL},
r AS (SELECT *, coalesce(avg(bonds) OVER (PARTITION BY campaign, receptor), 0) AS mean_receptor FROM grid),
o AS (
  SELECT a.campaign, a.receptor, a.molecule, a.bonds,
         coalesce(sum(a.bonds) OVER all_, 0) - coalesce(a.bonds, 0) AS sum_all, count(a.bonds) OVER all_ - (a.bonds IS NOT NULL)::int AS n_all,
         coalesce(sum(a.bonds) OVER rec, 0) - coalesce(a.bonds, 0) AS sum_rec, count(a.bonds) OVER rec - (a.bonds IS NOT NULL)::int AS n_rec,
         coalesce(sum(a.bonds - mean_receptor) OVER mol, 0) - coalesce(a.bonds - mean_receptor, 0) AS above,
         count(a.bonds) OVER mol - (a.bonds IS NOT NULL)::int AS n_mol
  FROM r a WINDOW all_ AS (PARTITION BY campaign), rec AS (PARTITION BY campaign, receptor), mol AS (PARTITION BY campaign, molecule))
SELECT campaign, receptor, molecule, bonds AS actual,
       greatest(0, (sum_rec + {RECEPTOR_PRIOR} * coalesce(sum_all / nullif(n_all, 0), 0)) / (n_rec + {RECEPTOR_PRIOR})
                   + above / (n_mol + {MOLECULE_PRIOR})) AS predicted
FROM o
"""


def molecule_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ``bonds`` and sorted distinct ``contacts`` of each molecule on each receptor."""
    t = Tables(spark, tables_dir)
    keyed = poses.with_pose_keys(current_residue_sets(t.hbonds, "receptor_residue"), t.campaigns, ("receptor", "molecule"))
    single = keyed.select(*DOCKING, "rows", F.posexplode_outer("residues").alias("place", "residue"))
    once = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("rows"))
    return single.groupBy(*DOCKING).agg(F.sum(once).alias("bonds"), F.array_sort(F.collect_set("residue")).alias("contacts"))


def _alike(a: Column, b: Column) -> Column:
    return 2 * F.size(F.array_intersect(a, b)) >= F.size(F.array_union(a, b))


def _pick_in_order(rows: pd.DataFrame, per_receptor: int) -> pd.DataFrame:
    """The rows, strongest first, that are like none picked before; no more than still fit."""
    rows = rows.sort_values(["bonds", "molecule"], ascending=[False, True])
    before = int(rows["n_picked"].iloc[0])
    picked, sets = [], []
    for i, contacts in enumerate(rows["contacts"]):
        if before + len(picked) == per_receptor:
            break
        own = set(contacts)
        if not any(2 * len(own & other) >= len(own | other) for other in sets):
            picked.append(i)
            sets.append(own)
    chosen = rows.iloc[picked]
    return chosen.assign(rank=range(before + 1, before + 1 + len(chosen)))[[*RECEPTOR, "rank", "molecule", "bonds", "contacts"]]


def pick_diverse(molecules: DataFrame, per_receptor: int, block: int = 20_000) -> DataFrame:
    """Per receptor the strongest ``molecules`` of which no two share half of their joint contacts.

    Of molecules with equal contacts only the first can be picked.  The others
    are gone through in blocks of the strongest ``block`` that are like none
    picked so far, until each receptor has its number or no molecule is left.
    The first of a block is always picked, so this ends.
    """
    spark = molecules.sparkSession
    first = F.min(F.struct((-F.col("bonds")).alias("order"), "molecule")).alias("first")
    distinct = molecules.groupBy(*RECEPTOR, "contacts").agg(first)
    distinct = distinct.select(*RECEPTOR, "first.molecule", (-F.col("first.order")).alias("bonds"), "contacts")
    path = new_work_dir(spark, "distinct-contacts")
    distinct.write.parquet(path)
    left = spark.read.schema(distinct.schema).parquet(path)
    schema = "campaign string, receptor string, rank int, molecule string, bonds bigint, contacts array<string>"
    strongest = Window.partitionBy(*RECEPTOR).orderBy(F.desc("bonds"), "molecule")
    picked: list = []
    while True:
        result = spark.createDataFrame(picked, schema)
        # At most per_receptor rows a receptor.
        so_far = F.broadcast(result.groupBy(*RECEPTOR).agg(F.collect_list("contacts").alias("picked")))
        n_picked = F.coalesce(F.size("picked"), F.lit(0))
        repeats = F.coalesce(F.exists("picked", lambda p: _alike(p, F.col("contacts"))), F.lit(False))
        open_ = left.join(so_far, RECEPTOR, "left").withColumn("n_picked", n_picked).where((F.col("n_picked") < per_receptor) & ~repeats)
        ranked = open_.drop("picked").withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= block)
        new = ranked.groupBy(*RECEPTOR).applyInPandas(lambda rows: _pick_in_order(rows, per_receptor), schema).collect()
        if not new:
            return result
        picked += new


def pick_diverse_molecules(spark: SparkSession, tables_dir: str, per_receptor: int = 96) -> DataFrame:
    """One assay plate of strong, unlike binders for each receptor."""
    return pick_diverse(molecule_contacts(spark, tables_dir), per_receptor)
