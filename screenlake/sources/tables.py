"""Readers of the input tables of a screening warehouse folder.

The folder holds one Parquet dataset per table, ``<dir>/<name>.parquet``:
``campaigns`` (configuration), ``hbonds`` and ``buried_areas`` (typed rows,
with ``seq`` giving file order within a campaign and load), and
``hbond_lines`` / ``buried_area_lines`` (raw lines of the delivered analysis
files).  Reads are lazy; Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenlake.schemas import SOURCE_BURIED, SOURCE_HBONDS

TABLE_NAMES = ("campaigns", "hbonds", "buried_areas", "hbond_lines", "buried_area_lines")

LINES_TABLE_BY_SOURCE = {SOURCE_HBONDS: "hbond_lines", SOURCE_BURIED: "buried_area_lines"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def campaigns(self) -> DataFrame:
        return self.read("campaigns")

    @property
    def hbonds(self) -> DataFrame:
        return self.read("hbonds")

    @property
    def buried_areas(self) -> DataFrame:
        return self.read("buried_areas")

    @property
    def hbond_lines(self) -> DataFrame:
        return self.read("hbond_lines")

    @property
    def buried_area_lines(self) -> DataFrame:
        return self.read("buried_area_lines")

    def rows(self, source: str) -> DataFrame:
        """Typed rows of one source: ``hbonds`` or ``buried_areas``."""
        return self.read(source)

    def lines(self, source: str) -> DataFrame:
        """Raw file lines of one source: ``hbonds`` or ``buried_areas``."""
        return self.read(LINES_TABLE_BY_SOURCE[source])


def register_views(tables: Tables, names: tuple[str, ...] = TABLE_NAMES, prefix: str = "") -> list[str]:
    """Register input tables as temporary views (``<prefix><name>``) for SQL users."""
    registered = []
    for name in names:
        view = f"{prefix}{name}"
        tables.read(name).createOrReplaceTempView(view)
        registered.append(view)
    return registered
