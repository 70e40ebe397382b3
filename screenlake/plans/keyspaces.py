"""Filling external keyspaces from the typed rows, and what they hold afterwards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.plans.histograms import STORED_KEY_LOADS_SQL
from screenlake.plans.load import load_typed_rows, new_store
from screenlake.schemas import STORED_TABLES
from screenlake.session import new_work_dir
from screenlake.sources.keyspaces import Target, files_under, publish_keyspaces, read_keyspace_table
from screenlake.sources.tables import Tables


def campaigns_with_rows(*frames: DataFrame) -> list[str]:
    """Names of the campaigns (a handful) that any of the tables has rows of."""
    names = reduce(DataFrame.union, [f.select("campaign") for f in frames]).distinct()
    return sorted(r.campaign for r in names.collect())


def keyspace_contents(spark: SparkSession, target: Target, keyspaces: list[str]) -> DataFrame:
    """Per keyspace and table: its columns, its rows, and the sum of ``number`` where it has one."""
    parts = []
    for keyspace in keyspaces:
        for name in STORED_TABLES:
            rows = read_keyspace_table(spark, target, keyspace, name)
            total = F.sum("number") if "number" in rows.columns else F.lit(None)
            counted = rows.agg(F.count("*").alias("rows"), total.cast("bigint").alias("total"))
            columns = F.array(*[F.lit(c) for c in sorted(rows.columns)])
            parts.append(
                counted.select(
                    F.lit(keyspace).alias("keyspace"), F.lit(name).alias("table_name"), columns.alias("columns"), "rows", "total"
                )
            )
    return reduce(DataFrame.unionByName, parts)


def publish_campaign_keyspaces(spark: SparkSession, tables_dir: str, target: Target | None = None) -> DataFrame:
    """Load the typed rows, publish them as one keyspace per campaign, and report what can be read back.

    Without a ``target``, Parquet files in a new work folder stand in for the external store.
    """
    tables = Tables(spark, tables_dir)
    store = new_store(spark, "publish_campaign_keyspaces")
    load_typed_rows(store, tables)
    keyspaces = campaigns_with_rows(tables.hbonds, tables.buried_areas)
    target = target or files_under(new_work_dir(spark, "keyspaces"))
    publish_keyspaces(store, keyspaces, target)
    return keyspace_contents(spark, target, keyspaces)


PUBLISH_CAMPAIGN_KEYSPACES_SQL = f"""
WITH held AS ({STORED_KEY_LOADS_SQL}),
stored AS (SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY campaign, table_name, key ORDER BY load_no DESC) = 1)
SELECT campaign AS keyspace, table_name,
       CASE WHEN table_name = 'hydrogen_all_res' THEN
              ['accept_or_donate', 'angle', 'distance', 'ligand_atom', 'pose', 'receptor_atom', 'receptor_residue']
            WHEN table_name = 'buried_area_all_res' THEN ['buried_area_residue', 'pose', 'residue', 'residue_sasa_buried']
            WHEN table_name LIKE '%recep_mol' THEN ['number', 'recep_mol'] ELSE ['molecule', 'number'] END AS columns,
       count(*) AS rows, sum(number)::bigint AS total
FROM stored GROUP BY campaign, table_name
"""
