"""SQL access: typed rows exposed as named views and queried with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenlake.sources.tables import Tables

# View under which the typed bond rows of a run are exposed.
HBOND_ROWS_VIEW = "hydrogen_bond_rows"

# The detail columns of a bond row, in schema order, selected from the view.
DETAIL_PROJECTION = (
    "SELECT seq, ligand_atom, accept_or_donate, receptor_residue, receptor_atom, distance, angle, pose FROM {view}"
)


def sql_projection(spark: SparkSession, tables_dir: str, view: str = HBOND_ROWS_VIEW) -> DataFrame:
    """Register the bond rows as ``view`` and select the detail columns by SQL."""
    Tables(spark, tables_dir).hbonds.createOrReplaceTempView(view)
    return spark.sql(DETAIL_PROJECTION.format(view=view))


SQL_PROJECTION_SQL = DETAIL_PROJECTION.format(view="hbonds")
