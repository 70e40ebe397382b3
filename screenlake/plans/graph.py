"""Network reports over current hydrogen bonds.

- :func:`residue_network_rank`: residues of a receptor are linked when the
  same pose bonds both; weights count such poses; residues are ranked by
  PageRank.
- :func:`molecule_residue_components`: molecules of a campaign are grouped
  into connected components linked through shared bonded sites
  (receptor, residue).
- :func:`interaction_profile_clusters`: poses are grouped into binding-mode
  families by their anchor residues.

Pair and edge building runs in Spark; identical residue sets are merged
before pairs are formed, and a molecule joins its sites as a star (each
site to the molecule's first site), so no step forms all pairs of a group
of rows.  Only the final small graph of a receptor or campaign is solved in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.operators import graph as G
from screenlake.operators.current import current_residue_sets
from screenlake.plans.analytics import pose_residue_sets, residue_pairs
from screenlake.sources.tables import Tables

# Separator between receptor and residue in a site name (a control character
# that does not occur in either).
SITE_SEP = "\x1f"


def residue_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of each receptor residue in the residue co-bonding network."""
    t = Tables(spark, tables_dir)
    sets = pose_residue_sets(t.hbonds, t.campaigns)
    pairs = residue_pairs(sets)
    forward = pairs.select("campaign", "receptor", F.col("residue_a").alias("src"), F.col("residue_b").alias("dst"), F.col("poses").alias("w"))
    backward = forward.select("campaign", "receptor", F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
    nodes = (
        sets.select("campaign", "receptor", F.explode("residues").alias("src"))
        .distinct()
        .select("campaign", "receptor", "src", F.lit(None).cast("string").alias("dst"), F.lit(0).cast("bigint").alias("w"))
    )
    graph = nodes.unionByName(forward).unionByName(backward)
    schema = "campaign string, receptor string, residue string, rank double, degree bigint"
    return graph.groupBy("campaign", "receptor").applyInPandas(G.pagerank_fixed_point, schema)


def molecule_residue_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of molecules linked through shared bonded sites."""
    t = Tables(spark, tables_dir)
    sets = current_residue_sets(t.hbonds, "receptor_residue").select("campaign", "pose", "residues")
    keyed = poses.with_pose_keys(sets, t.campaigns, ("receptor", "molecule"))
    sites = F.transform("residues", lambda r: F.concat_ws(SITE_SEP, F.col("receptor"), r))
    links = keyed.select("campaign", "molecule", F.explode(sites).alias("site")).distinct()
    anchors = links.groupBy("campaign", "molecule").agg(F.min("site").alias("anchor"))
    star = links.join(anchors, ["campaign", "molecule"]).select(
        "campaign", F.col("anchor").alias("node"), F.col("site").alias("other")
    )
    site_edges = star.distinct()
    roots = site_edges.groupBy("campaign").applyInPandas(
        G.connected_components, "campaign string, node string, root string"
    )
    member = anchors.join(roots, (anchors.campaign == roots.campaign) & (anchors.anchor == roots.node)).select(
        anchors.campaign, "molecule", "root"
    )
    comp = member.groupBy("campaign", "root").agg(
        F.min("molecule").alias("component"), F.count(F.lit(1)).alias("component_molecules")
    )
    return member.join(comp, ["campaign", "root"]).select("campaign", "molecule", "component", "component_molecules")


def interaction_profile_clusters(spark: SparkSession, tables_dir: str, anchors: int = 2) -> DataFrame:
    """Binding-mode families: poses grouped by their anchor residues.

    A pose's anchors are the residues of its current fingerprint that the
    most poses of the receptor bond (ties by residue name); poses sharing the
    same anchors form one family.  Output per pose: its fingerprint, its
    family (anchors joined with ``+``) and the family's size.

    Residue popularity has one entry per receptor residue, so it is
    broadcast (after a size check) as a map per receptor, and anchors are
    picked per pose with array functions, without regrouping the poses.
    """
    t = Tables(spark, tables_dir)
    sets = current_residue_sets(t.hbonds, "receptor_residue").select("campaign", "pose", "residues")
    keyed = poses.with_pose_keys(sets, t.campaigns, ("receptor",))
    popularity = (
        keyed.select("campaign", "receptor", F.explode("residues").alias("residue"))
        .groupBy("campaign", "receptor", "residue")
        .agg(F.count(F.lit(1)).alias("pop"))
        .groupBy("campaign", "receptor")
        .agg(F.map_from_entries(F.collect_list(F.struct("residue", "pop"))).alias("pop"))
    )
    scored = keyed.join(popularity, ["campaign", "receptor"])
    by_pop = F.sort_array(
        F.transform("residues", lambda r: F.struct((-F.try_element_at(F.col("pop"), r)).alias("neg_pop"), r.alias("residue")))
    )
    top = F.transform(F.slice(by_pop, 1, anchors), lambda x: x["residue"])
    families = scored.select(
        "campaign", "receptor", "pose", "residues", F.array_join(F.sort_array(top), "+").alias("family")
    )
    sizes = families.groupBy("campaign", "receptor", "family").agg(F.count(F.lit(1)).alias("family_poses"))
    return families.join(sizes, ["campaign", "receptor", "family"]).select(
        "campaign", "receptor", "pose", "family", "family_poses", "residues"
    )
