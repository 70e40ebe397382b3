"""Key by key comparison of two versions of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.schemas import STORED_TABLES, StoredTable
from screenlake.sources.store import CampaignStore


def _differences(table: StoredTable, first: CampaignStore, second: CampaignStore) -> DataFrame:
    fields = sorted(name for name, _ in table.columns if name != table.key)
    a, b = [
        store.read(table).select("campaign", F.col(table.key).alias("key"), F.struct(*fields).alias(side))
        for store, side in ((first, "a"), (second, "b"))
    ]
    in_both = F.col("a").isNotNull() & F.col("b").isNotNull()
    unequal = [F.when(in_both & ~F.col(f"a.{f}").eqNullSafe(F.col(f"b.{f}")), f) for f in fields]
    return a.join(b, ["campaign", "key"], "full").select(
        "campaign",
        F.lit(table.name).alias("table_name"),
        "key",
        F.col("a").isNotNull().alias("in_first"),
        F.col("b").isNotNull().alias("in_second"),
        F.array_compact(F.array(*unequal)).alias("fields"),
        (F.col("b.number") if "number" in fields else F.lit(None)).cast("bigint").alias("number"),
    ).where(~in_both_stores() | (F.size("fields") > 0))


def in_both_stores():
    return F.col("in_first") & F.col("in_second")


def key_differences(first: CampaignStore, second: CampaignStore) -> DataFrame:
    """One row per campaign, table and key whose stored row isn't the same in both stores.

    ``fields`` names the columns with unequal values, ascending; it is empty
    for a key that only one store holds.  Two nulls are equal.  ``number`` is
    the count in the second store's histogram.
    """
    return reduce(DataFrame.unionByName, [_differences(t, first, second) for t in STORED_TABLES.values()])


def audit(stored: CampaignStore, expected: CampaignStore) -> DataFrame:
    """What is wrong with ``stored``: rows that are ``missing``, ``surplus`` or ``different``; none if nothing is."""
    finding = F.when(in_both_stores(), "different").when(F.col("in_first"), "surplus").otherwise("missing")
    return key_differences(stored, expected).select("campaign", "table_name", "key", finding.alias("finding"), "fields")
