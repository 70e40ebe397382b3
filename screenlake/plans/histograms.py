"""Histogram reports: per-load histograms, their laws, and the stored state.

``hbonds_by_*`` and ``buried_by_*`` are the histograms each load writes.
The stored state after all loads (per key, the count in the highest load
holding it) is computed in closed form by
:func:`screenlake.operators.histograms.final_histograms`; it equals what the
load job leaves in the store, which the tests check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.operators import histograms as H
from screenlake.schemas import HISTOGRAMS_BY_SOURCE, SOURCE_BURIED, SOURCE_HBONDS
from screenlake.sources.tables import Tables


def _load_histogram(spark: SparkSession, tables_dir: str, source: str, key: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return H.load_histogram(t.rows(source), t.campaigns, key).select("campaign", "load_no", key, "number")


def hbonds_by_recep_mol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bonds per receptor-molecule pair in each load of each campaign."""
    return _load_histogram(spark, tables_dir, SOURCE_HBONDS, "recep_mol")


def hbonds_by_molecule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bonds per molecule, across receptors, in each load of each campaign."""
    return _load_histogram(spark, tables_dir, SOURCE_HBONDS, "molecule")


def buried_by_recep_mol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buried-area rows (not areas) per receptor-molecule pair in each load."""
    return _load_histogram(spark, tables_dir, SOURCE_BURIED, "recep_mol")


def buried_by_molecule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buried-area rows (not areas) per molecule in each load."""
    return _load_histogram(spark, tables_dir, SOURCE_BURIED, "molecule")


_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"


def _load_histogram_sql(table: str, key: str) -> str:
    rm = f"trim(split_part(t.pose, c.mode_sep, 1), {_WS})"
    expr = rm if key == "recep_mol" else f"trim(split_part({rm}, c.receptor_sep, 2), {_WS})"
    return (
        f"SELECT t.campaign, t.load_no, {expr} AS {key}, count(*) AS number\n"
        f"FROM {table} t JOIN campaigns c ON c.campaign = t.campaign\n"
        f"GROUP BY ALL"
    )


HBONDS_BY_RECEP_MOL_SQL = _load_histogram_sql("hbonds", "recep_mol")
HBONDS_BY_MOLECULE_SQL = _load_histogram_sql("hbonds", "molecule")
BURIED_BY_RECEP_MOL_SQL = _load_histogram_sql("buried_areas", "recep_mol")
BURIED_BY_MOLECULE_SQL = _load_histogram_sql("buried_areas", "molecule")


def histogram_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, load and source: input rows against both histograms' totals."""
    t = Tables(spark, tables_dir)
    out = None
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        rows = t.rows(source)
        pairs, molecules = H.load_histograms(rows, t.campaigns)
        grain = ["campaign", "load_no"]
        counted = rows.groupBy(*grain).agg(F.count(F.lit(1)).alias("input_rows"))
        pair_tot = pairs.groupBy(*grain).agg(
            F.sum("number").alias("pair_total"), F.count(F.lit(1)).alias("pairs")
        )
        mol_tot = molecules.groupBy(*grain).agg(
            F.sum("number").alias("molecule_total"), F.count(F.lit(1)).alias("molecules")
        )
        part = (
            counted.join(pair_tot, grain, "full")
            .join(mol_tot, grain, "full")
            .select(
                "campaign",
                "load_no",
                F.lit(source).alias("source"),
                "input_rows",
                "pair_total",
                "molecule_total",
                "pairs",
                "molecules",
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


HISTOGRAM_TOTALS_CHECK_SQL = f"""
WITH r AS (
  SELECT 'hbonds' AS source, campaign, load_no, pose FROM hbonds
  UNION ALL SELECT 'buried_areas', campaign, load_no, pose FROM buried_areas),
k AS (
  SELECT r.*, trim(split_part(r.pose, c.mode_sep, 1), {_WS}) AS recep_mol, c.receptor_sep
  FROM r JOIN campaigns c ON c.campaign = r.campaign),
m AS (SELECT k.*, trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule FROM k)
SELECT campaign, load_no, source, count(*) AS input_rows, count(*) AS pair_total,
       count(*) AS molecule_total, count(DISTINCT recep_mol) AS pairs, count(DISTINCT molecule) AS molecules
FROM m GROUP BY campaign, load_no, source
"""


def final_histograms(spark: SparkSession, tables_dir: str, source: str) -> tuple[DataFrame, DataFrame]:
    """Stored pair and molecule histograms of one source after all loads."""
    t = Tables(spark, tables_dir)
    return H.final_histograms(t.rows(source), t.campaigns)


def final_histogram_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four stored histograms after all loads, as ``(campaign, histogram, key, number)``."""
    out = None
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        pair_table, mol_table = HISTOGRAMS_BY_SOURCE[source]
        pairs, molecules = final_histograms(spark, tables_dir, source)
        for table, frame in ((pair_table, pairs), (mol_table, molecules)):
            part = frame.select(
                "campaign",
                F.lit(table.name).alias("histogram"),
                F.col(table.key).alias("key"),
                "number",
            )
            out = part if out is None else out.unionByName(part)
    return out


FINAL_HISTOGRAMS_SQL = f"""
WITH r AS (
  SELECT 'hbonds' AS source, campaign, load_no, pose FROM hbonds
  UNION ALL SELECT 'buried_areas', campaign, load_no, pose FROM buried_areas),
k AS (
  SELECT r.*, trim(split_part(r.pose, c.mode_sep, 1), {_WS}) AS recep_mol, c.receptor_sep
  FROM r JOIN campaigns c ON c.campaign = r.campaign),
m AS (SELECT k.*, trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule FROM k),
per_load AS (
  SELECT campaign, CASE source WHEN 'hbonds' THEN 'hydrogen_all_res' ELSE 'buried_area_all_res' END
           || '_histogram_recep_mol' AS histogram, recep_mol AS key, load_no, count(*) AS number
  FROM m GROUP BY ALL
  UNION ALL
  SELECT campaign, CASE source WHEN 'hbonds' THEN 'hydrogen_all_res' ELSE 'buried_area_all_res' END
           || '_histogram_molecule', molecule, load_no, count(*)
  FROM m GROUP BY ALL)
SELECT campaign, histogram, key, number FROM per_load
QUALIFY row_number() OVER (PARTITION BY campaign, histogram, key ORDER BY load_no DESC) = 1
"""


def molecule_histogram_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecules whose stored count differs from the sum of their stored pair counts."""
    t = Tables(spark, tables_dir)
    out = None
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        pairs, molecules = final_histograms(spark, tables_dir, source)
        keyed = poses.with_separators(pairs, t.campaigns).withColumn(
            "molecule", poses.molecule("recep_mol", poses.RECEPTOR_SEP, "recep_mol")
        )
        pair_sum = keyed.groupBy("campaign", "molecule").agg(F.sum("number").alias("pair_sum"))
        stored = molecules.select("campaign", "molecule", F.col("number").alias("stored_number"))
        joined = stored.join(pair_sum, ["campaign", "molecule"], "full")
        differs = ~F.col("stored_number").eqNullSafe(F.col("pair_sum"))
        part = joined.where(differs).select(
            "campaign", F.lit(source).alias("source"), "molecule", "stored_number", "pair_sum"
        )
        out = part if out is None else out.unionByName(part)
    return out


def molecule_interaction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each molecule's stored bond and buried-area counts side by side."""
    _, hb = final_histograms(spark, tables_dir, SOURCE_HBONDS)
    _, ba = final_histograms(spark, tables_dir, SOURCE_BURIED)
    return hb.select("campaign", "molecule", F.col("number").alias("hbonds")).join(
        ba.select("campaign", "molecule", F.col("number").alias("buried_rows")),
        ["campaign", "molecule"],
        "full",
    )


def stored_pair_bonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bonds of every ``campaign``, ``receptor`` and ``molecule`` after all loads."""
    t = Tables(spark, tables_dir)
    pairs, _ = final_histograms(spark, tables_dir, SOURCE_HBONDS)
    keyed = poses.with_separators(pairs, t.campaigns)
    rs = F.col(poses.RECEPTOR_SEP)
    split = keyed.select(
        "campaign",
        poses.receptor("recep_mol", rs).alias("receptor"),
        poses.trim_key(F.split_part(F.col("recep_mol"), rs, F.lit(2))).alias("molecule"),
        "number",
    )
    return split.groupBy("campaign", "receptor", "molecule").agg(F.sum("number").alias("bonds"))


def top_molecules_per_receptor(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The hit list: top molecules per campaign receptor by stored bond count.

    Ranking uses ``row_number`` with a ``rank <= n`` filter, which Spark runs
    as a per-partition group limit before the shuffle, so a busy receptor
    sends at most ``n`` rows per map task.
    """
    bonds = stored_pair_bonds(spark, tables_dir)
    w = Window.partitionBy("campaign", "receptor").orderBy(F.desc("bonds"), F.asc("molecule"))
    ranked = bonds.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("campaign", "receptor", "rank", "molecule", "bonds")


TOP_MOLECULES_PER_RECEPTOR_SQL = f"""
WITH k AS (
  SELECT h.campaign, h.load_no, c.receptor_sep,
         trim(split_part(h.pose, c.mode_sep, 1), {_WS}) AS recep_mol
  FROM hbonds h JOIN campaigns c ON c.campaign = h.campaign),
per_load AS (SELECT campaign, receptor_sep, recep_mol, load_no, count(*) AS number FROM k GROUP BY ALL),
stored AS (
  SELECT * FROM per_load
  QUALIFY row_number() OVER (PARTITION BY campaign, recep_mol ORDER BY load_no DESC) = 1),
b AS (
  SELECT campaign, trim(split_part(recep_mol, receptor_sep, 1), {_WS}) AS receptor,
         trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule, sum(number) AS bonds
  FROM stored GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY campaign, receptor ORDER BY bonds DESC, molecule ASC) AS rank
  FROM b)
SELECT campaign, receptor, CAST(rank AS INTEGER) AS rank, molecule, bonds FROM r WHERE rank <= 10
"""


def load_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, histogram and load: keys new to the store, replaced, changed.

    A key's previous stored number is its count in the latest earlier load
    holding it; the window runs over at most one row per load of a key.
    """
    t = Tables(spark, tables_dir)
    per_load = None
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        pair_table, mol_table = HISTOGRAMS_BY_SOURCE[source]
        pairs, molecules = H.load_histograms(t.rows(source), t.campaigns)
        for table, frame in ((pair_table, pairs), (mol_table, molecules)):
            part = frame.select(
                "campaign", F.lit(table.name).alias("histogram"), F.col(table.key).alias("key"), "load_no", "number"
            )
            per_load = part if per_load is None else per_load.unionByName(part)
    w = Window.partitionBy("campaign", "histogram", "key").orderBy("load_no")
    prev = F.lag("number").over(w)
    marked = per_load.withColumn("prev_number", prev)
    return marked.groupBy("campaign", "histogram", "load_no").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("prev_number").isNull()).alias("new_keys"),
        F.count_if(F.col("prev_number").isNotNull()).alias("replaced_keys"),
        F.count_if(F.col("prev_number").isNotNull() & (F.col("prev_number") != F.col("number"))).alias(
            "changed_keys"
        ),
    )


# Per-load and stored histograms of both sources, as SQL text shared below.
_STORED_HISTOGRAMS_SQL = f"""
r AS (
  SELECT 'hbonds' AS source, campaign, load_no, pose FROM hbonds
  UNION ALL SELECT 'buried_areas', campaign, load_no, pose FROM buried_areas),
k AS (
  SELECT r.*, trim(split_part(r.pose, c.mode_sep, 1), {_WS}) AS recep_mol, c.receptor_sep
  FROM r JOIN campaigns c ON c.campaign = r.campaign),
m AS (SELECT k.*, trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule FROM k),
pair_load AS (SELECT source, campaign, recep_mol, receptor_sep, load_no, count(*) AS n FROM m GROUP BY ALL),
mol_load AS (SELECT source, campaign, molecule, load_no, count(*) AS n FROM m GROUP BY ALL),
pair_stored AS (SELECT * FROM pair_load
                QUALIFY row_number() OVER (PARTITION BY source, campaign, recep_mol ORDER BY load_no DESC) = 1),
mol_stored AS (SELECT * FROM mol_load
               QUALIFY row_number() OVER (PARTITION BY source, campaign, molecule ORDER BY load_no DESC) = 1)"""

MOLECULE_HISTOGRAM_DRIFT_SQL = f"""
WITH {_STORED_HISTOGRAMS_SQL},
pair_sum AS (
  SELECT source, campaign, trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule,
         CAST(sum(n) AS BIGINT) AS pair_sum
  FROM pair_stored GROUP BY ALL)
SELECT coalesce(a.campaign, b.campaign) AS campaign, coalesce(a.source, b.source) AS source,
       coalesce(a.molecule, b.molecule) AS molecule, a.n AS stored_number, b.pair_sum
FROM mol_stored a FULL OUTER JOIN pair_sum b
  ON a.source = b.source AND a.campaign = b.campaign AND a.molecule = b.molecule
WHERE a.n IS DISTINCT FROM b.pair_sum
"""

MOLECULE_INTERACTION_PROFILE_SQL = f"""
WITH {_STORED_HISTOGRAMS_SQL},
hb AS (SELECT campaign, molecule, n FROM mol_stored WHERE source = 'hbonds'),
ba AS (SELECT campaign, molecule, n FROM mol_stored WHERE source = 'buried_areas')
SELECT coalesce(hb.campaign, ba.campaign) AS campaign, coalesce(hb.molecule, ba.molecule) AS molecule,
       hb.n AS hbonds, ba.n AS buried_rows
FROM hb FULL OUTER JOIN ba ON hb.campaign = ba.campaign AND hb.molecule = ba.molecule
"""

LOAD_CHANGE_REPORT_SQL = f"""
WITH {_STORED_HISTOGRAMS_SQL},
per_load AS (
  SELECT campaign, CASE source WHEN 'hbonds' THEN 'hydrogen_all_res' ELSE 'buried_area_all_res' END
           || '_histogram_recep_mol' AS histogram, recep_mol AS key, load_no, n FROM pair_load
  UNION ALL
  SELECT campaign, CASE source WHEN 'hbonds' THEN 'hydrogen_all_res' ELSE 'buried_area_all_res' END
           || '_histogram_molecule', molecule, load_no, n FROM mol_load),
marked AS (
  SELECT *, lag(n) OVER (PARTITION BY campaign, histogram, key ORDER BY load_no) AS prev FROM per_load)
SELECT campaign, histogram, load_no, count(*) AS keys, count(*) FILTER (WHERE prev IS NULL) AS new_keys,
       count(*) FILTER (WHERE prev IS NOT NULL) AS replaced_keys,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> n) AS changed_keys
FROM marked GROUP BY ALL
"""


#: Every load that holds a key of a stored table; ``number`` is null in the two detail tables.
STORED_KEY_LOADS_SQL = f"""
WITH r AS (
  SELECT 'hydrogen_all_res' AS d, campaign, load_no, pose FROM hbonds
  UNION ALL SELECT 'buried_area_all_res', campaign, load_no, pose FROM buried_areas),
k AS (SELECT r.*, trim(split_part(r.pose, c.mode_sep, 1), {_WS}) AS recep_mol, c.receptor_sep
      FROM r JOIN campaigns c ON c.campaign = r.campaign),
m AS (SELECT k.*, trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule FROM k)
SELECT DISTINCT campaign, d AS table_name, pose AS key, load_no, NULL::bigint AS number FROM m
UNION ALL SELECT campaign, d || '_histogram_recep_mol', recep_mol, load_no, count(*) FROM m GROUP BY ALL
UNION ALL SELECT campaign, d || '_histogram_molecule', molecule, load_no, count(*) FROM m GROUP BY ALL
"""
