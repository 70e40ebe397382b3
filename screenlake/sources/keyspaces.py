"""The six campaign tables in an external keyed store, one keyspace per campaign.

Other tools look poses and molecules up there.  The store is reached through a
data source ``format`` and its options; a database connector and a file format
work alike.  ``Target`` gives both for a keyspace and table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.schemas import STORED_TABLES
from screenlake.sources.store import CampaignStore

#: Format and options for a keyspace and table name.
Target = Callable[[str, str], tuple[str, dict[str, str]]]


def files_under(root: str, file_format: str = "parquet") -> Target:
    """A folder per keyspace and table, in place of a database."""
    return lambda keyspace, table: (file_format, {"path": f"{root}/{keyspace}/{table}"})


def publish_keyspaces(store: CampaignStore, keyspaces: list[str], target: Target, mode: str = "append") -> None:
    """Write each campaign's stored rows to the keyspace of its name.

    Keyspace tables have no campaign column and hold ``number`` as a 32-bit
    integer.  With ``append``, a store that replaces rows by key is brought up
    to date.  Campaigns are few: the loop runs over names, never over rows.
    """

    def write(place: tuple[str, str]) -> None:
        keyspace, name = place
        data_format, options = target(keyspace, name)
        rows = store.scan(name).where(F.col("campaign") == keyspace).drop("campaign")
        if "number" in rows.columns:
            rows = rows.withColumn("number", F.col("number").cast("int"))
        rows.write.format(data_format).options(**options).mode(mode).save()

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, [(k, name) for k in keyspaces for name in STORED_TABLES]))


def read_keyspace_table(spark: SparkSession, target: Target, keyspace: str, table: str) -> DataFrame:
    """One table of a keyspace, with its own columns; fails if either doesn't exist."""
    data_format, options = target(keyspace, table)
    return spark.read.format(data_format).options(**options).load()
