"""The campaign store: the stored tables of every campaign, as partitioned Parquet.

A table is a folder, partitioned by campaign, load and part.  A load writes its
own rows only: Spark's dynamic partition overwrite replaces what an earlier run
of the same load wrote, and touches nothing else.  Reading picks the newest row
of each key, which upserts it.  So work grows with the load and not with the
store, a repeated load changes nothing, and a stopped one is run again.

Streams write each micro-batch as a part of its own, named by the batch, so a
replayed batch replaces itself.

A write is staged beside the table and moved into place at its end, partition
by partition: readers see each campaign's table before or after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlake.operators.current import last_row_per_key
from screenlake.schemas import HISTOGRAMS_BY_SOURCE, STORED_TABLES, StoredTable, stored_table

#: Part of a load that one run of a job writes as a whole.
WHOLE_LOAD = "load"
PARTITIONS = ("campaign", "load_no", "part")
COUNTS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("number", T.LongType()), T.StructField("campaign", T.StringType()),
    T.StructField("load_no", T.IntegerType()),
])


def in_one_part(table: StoredTable, rows: DataFrame) -> DataFrame:
    """One row per key and load: the newest, with the input rows of all."""
    names = table.schema.fieldNames()
    if not table.order:
        return rows
    keys = [c for c in ("campaign", "load_no", table.key) if c in names]
    counted = "n_rows" if "n_rows" in names else None
    return last_row_per_key(rows, keys, table.order, names, count=counted, weight=counted)


class CampaignStore:
    """The tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _replace(self, rows: DataFrame, folder: str, part: str, by: tuple[str, ...] = ()) -> None:
        rows = rows.withColumn("part", F.lit(part))
        partitions = [c for c in (*by, *PARTITIONS) if c in rows.columns]
        out = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
        out.parquet(f"{self.root}/{folder}")

    def write(self, table: StoredTable, rows: DataFrame, part: str = WHOLE_LOAD) -> None:
        """Replace ``part`` of the loads that ``rows`` belong to."""
        if table.name in _COUNT_FOLDERS:
            counts = rows.select(F.lit(table.name).alias("table_name"), F.col(table.key).alias("key"), "number", "campaign", "load_no")
            self.write_counts(table.source, counts, part)
        else:
            self._replace(rows.select(*[F.col(f.name).cast(f.dataType) for f in table.schema]), table.name, part)

    def write_counts(self, source: str, counts: DataFrame, part: str = WHOLE_LOAD) -> None:
        """Replace ``part`` of both histograms of a source in one job.

        ``counts`` has ``table_name``, ``campaign``, ``load_no``, ``key`` and ``number``.
        """
        typed = counts.select("table_name", *[F.col(f.name).cast(f.dataType) for f in COUNTS])
        self._replace(typed, f"{source}_counts", part, by=("table_name",))

    def _all_rows(self, table: StoredTable) -> DataFrame:
        counts = table.name in _COUNT_FOLDERS
        schema = T.StructType([*(COUNTS if counts else table.schema), T.StructField("part", T.StringType())])
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/{_COUNT_FOLDERS.get(table.name, table.name)}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], schema)
        rows = rows.withColumnRenamed("key", table.key) if counts else rows
        return rows.select(*table.schema.fieldNames(), "part")

    def written(self, table: StoredTable | str) -> DataFrame:
        """Every load's own rows, with their ``part``; withdrawn loads have none."""
        table = stored_table(table) if isinstance(table, str) else table
        return self._all_rows(table).where(F.col(table.key).isNotNull())

    def read(self, table: StoredTable | str) -> DataFrame:
        """The newest row of each key (no rows before the first write)."""
        table = stored_table(table) if isinstance(table, str) else table
        names = table.schema.fieldNames()
        if not table.order:
            return self.written(table).select(*names)
        return last_row_per_key(self.written(table), ("campaign", table.key), table.order, names).select(*names)

    def keys(self, table: StoredTable | str) -> DataFrame:
        """``campaign`` and ``key`` of every stored row."""
        table = stored_table(table) if isinstance(table, str) else table
        return self.written(table).select("campaign", F.col(table.key).alias("key")).distinct()

    def scan(self, table_name: str) -> DataFrame:
        """A table's own columns plus ``campaign``; unknown names fail."""
        table = stored_table(table_name)
        return self.read(table).select(*table.public_columns)

    def loads(self) -> list[int]:
        """The numbers of all loads in the store, ascending (a handful of values)."""
        found = set()
        for table in STORED_TABLES.values():
            found |= {r.load_no for r in self.written(table).select("load_no").distinct().collect()}
        return sorted(found)

    def empty_load(self, load_no: int) -> None:
        """Replace a load's rows in all tables by one without a key, which readers skip."""
        for table in STORED_TABLES.values():
            places = self._all_rows(table).where(F.col("load_no") == load_no).select(*PARTITIONS).distinct().collect()
            for part in sorted({p.part for p in places}):
                marks = [(p.campaign, p.load_no) for p in places if p.part == part]
                rows = self.spark.createDataFrame(marks, "campaign string, load_no int")
                missing = {f.name: F.lit(None).cast(f.dataType) for f in table.schema if f.name not in rows.columns}
                self.write(table, rows.withColumns(missing), part)

    def copy_merged(self, table: StoredTable, target: CampaignStore) -> None:
        """Write a table to another store with all parts of a load as one."""
        target.write(table, in_one_part(table, self.written(table)))


#: Both histograms of a source lie in one folder, so that one job writes them.
_COUNT_FOLDERS = {t.name: f"{source}_counts/table_name={t.name}" for source, tables in HISTOGRAMS_BY_SOURCE.items() for t in tables}
