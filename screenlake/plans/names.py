"""Correction of wrongly written molecule names in all stored tables.

A molecule loaded under several names counts as several.  The stored detail
rows say how many input rows each pose had in each load, so the corrected
tables follow from them, and no input has to be loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.functions import poses
from screenlake.operators.histograms import count_both_keys
from screenlake.plans.compare import in_both_stores, key_differences
from screenlake.plans.load import load_typed_rows, new_store
from screenlake.plans.shortlists import molecule_name_variants
from screenlake.schemas import DETAIL_BY_SOURCE
from screenlake.sources.store import CampaignStore, in_one_part
from screenlake.sources.tables import Tables


def _leading(text: Column) -> Column:
    return F.length(text) - F.length(F.ltrim(text, F.lit(poses.KEY_WHITESPACE)))


def with_corrected_poses(rows: DataFrame, campaigns: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with the molecule in ``pose`` replaced by its new name; all other characters stay.

    ``names`` has ``old`` and ``new``, compared exactly.  Of several new names
    for one old name the smallest is taken.
    """
    keyed = poses.with_separators(rows, campaigns).withColumn("recep_mol", poses.recep_mol("pose", poses.MODE_SEP))
    keyed = keyed.withColumn("molecule", poses.molecule("recep_mol", poses.RECEPTOR_SEP, "pose"))
    chosen = names.groupBy(F.col("old").alias("molecule")).agg(F.min("new").alias("_new"))
    before_mode = F.split_part("pose", F.col(poses.MODE_SEP), F.lit(1))
    separator = F.col(poses.RECEPTOR_SEP)
    after_receptor = F.split_part("recep_mol", separator, F.lit(2))
    start = (
        _leading(before_mode) + F.position(separator, F.col("recep_mol")) + F.length(separator) + _leading(after_receptor)
    )
    corrected = F.concat(
        F.substring("pose", 1, start - 1), F.col("_new"), F.substr(F.col("pose"), start + F.length("molecule"))
    )
    joined = keyed.join(chosen, "molecule", "left")
    return joined.withColumn("pose", F.when(F.col("_new").isNull(), F.col("pose")).otherwise(corrected)).select(*rows.columns)


def correct_names(store: CampaignStore, target: CampaignStore, campaigns: DataFrame, names: DataFrame) -> None:
    """Write all six tables to ``target`` as if every input pose had had the new names.

    Poses that become equal are one pose, whose last row wins as in any load.
    ``store`` must hold the detail rows of its loads and stays as it is.
    """
    for source, table in DETAIL_BY_SOURCE.items():
        target.write(table, in_one_part(table, with_corrected_poses(store.written(table), campaigns, names)))
        target.write_counts(source, count_both_keys(target.written(table), campaigns, source))


def correct_molecule_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give all spellings of a molecule one name; every stored row that this removes, adds or changes."""
    tables = Tables(spark, tables_dir)
    store, target = new_store(spark, "names-as-loaded"), new_store(spark, "names-corrected")
    load_typed_rows(store, tables)
    variants = molecule_name_variants(spark, tables_dir)
    correct_names(store, target, tables.campaigns, variants.select(F.explode("variants").alias("old"), F.col("name").alias("new")))
    change = F.when(in_both_stores(), "changed").when(F.col("in_first"), "removed").otherwise("added")
    return key_differences(store, target).select("campaign", "table_name", "key", change.alias("change"), "number")
