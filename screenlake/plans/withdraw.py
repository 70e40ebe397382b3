"""Taking back a faulty load.

The store keeps the rows of every load.  Without the faulty one, the newest row
of a key is that of the latest other load that holds it; keys that no other
load holds are gone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.plans.histograms import STORED_KEY_LOADS_SQL
from screenlake.plans.load import load_typed_rows, new_store
from screenlake.schemas import STORED_TABLES
from screenlake.session import new_work_dir
from screenlake.sources.store import CampaignStore
from screenlake.sources.tables import Tables


def withdraw(store: CampaignStore, load_no: int) -> DataFrame:
    """Undo load ``load_no`` in every campaign's tables; one row per key whose stored row it had written.

    The result has ``campaign``, ``table_name``, ``key``, ``action``
    (``restored`` or ``removed``), ``source_load`` and ``number``.  Withdrawing
    the same load again changes nothing and returns no rows.
    """
    changes = []
    for table in STORED_TABLES.values():
        rows = store.written(table)
        number = F.col("number") if "number" in rows.columns else F.lit(None).cast("bigint")
        other = F.col("load_no") != load_no
        held = rows.groupBy("campaign", F.col(table.key).alias("key")).agg(
            F.max("load_no").alias("newest"),
            F.max(F.when(other, F.struct("load_no", number.alias("number")))).alias("left"),
        )
        changes.append(held.where(F.col("newest") == load_no).select(
            "campaign", F.lit(table.name).alias("table_name"), "key",
            F.when(F.col("left").isNull(), "removed").otherwise("restored").alias("action"),
            F.col("left.load_no").alias("source_load"), F.col("left.number").alias("number"),
        ))
    # The report is written before the rows that it tells of go.
    report, path = reduce(DataFrame.unionByName, changes), new_work_dir(store.spark, "withdrawn-keys")
    report.write.parquet(path)
    store.empty_load(load_no)
    return store.spark.read.schema(report.schema).parquet(path)


def withdraw_load(spark: SparkSession, tables_dir: str, load_no: int = 2) -> DataFrame:
    """Load all typed rows, take one load back, and report every key that it had written."""
    store = new_store(spark, "withdraw_load")
    load_typed_rows(store, Tables(spark, tables_dir))
    return withdraw(store, load_no)


WITHDRAW_LOAD_SQL = f"""
WITH held AS ({STORED_KEY_LOADS_SQL})
SELECT campaign, table_name, key, CASE WHEN count(*) = 1 THEN 'removed' ELSE 'restored' END AS action,
       max(load_no) FILTER (load_no <> 2) AS source_load, arg_max(number, load_no) FILTER (load_no <> 2) AS number
FROM held GROUP BY campaign, table_name, key HAVING max(load_no) = 2
"""
