"""Handing campaigns on to another site as analysis text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.schemas import SOURCE_BURIED, SOURCE_HBONDS
from screenlake.session import new_work_dir
from screenlake.sources.export import write_analysis_files
from screenlake.sources.tables import Tables
from screenlake.sources.text import lines_of, read_analysis_lines


def exported_lines(lines: DataFrame) -> DataFrame:
    """Data lines of exported files, numbered through all files of a source, campaign and load."""
    load = ["source", "campaign", "load_no"]
    data = lines.where(F.col("line_no") > 1)
    files = data.groupBy(*load, "file_name").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*load).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(*load, "file_name", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    position = (F.col("offset") + F.col("line_no") - 1).alias("position")
    return data.join(offsets, [*load, "file_name"]).select(*load, position, "line")


def export_analysis_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all typed rows as text files, and read their data lines back."""
    t, root = Tables(spark, tables_dir), new_work_dir(spark, "exported-files")
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        write_analysis_files(t.rows(source), t.campaigns, source, root)
    lines = read_analysis_lines(spark, root)
    parts = [lines_of(lines, s).withColumn("source", F.lit(s)) for s in (SOURCE_HBONDS, SOURCE_BURIED)]
    return exported_lines(reduce(DataFrame.unionByName, parts))


def _decimal_sql(column: str, decimals: int) -> str:
    text = f"{column}::varchar"
    return f"{text} || repeat('0', greatest(0, {decimals} - (length({text}) - strpos({text}, '.'))))"


EXPORT_ANALYSIS_FILES_SQL = f"""
WITH lines AS (
  SELECT 'hbonds' AS source, campaign, load_no, seq, concat_ws(chr(9), ligand_atom, accept_or_donate, receptor_residue, receptor_atom,
         {_decimal_sql("distance", 1)}, {_decimal_sql("angle", 1)}, pose) AS line,
         concat(ligand_atom, accept_or_donate, receptor_residue, receptor_atom, pose) AS texts, distance + angle AS numbers FROM hbonds
  UNION ALL
  SELECT 'buried_areas', campaign, load_no, seq, concat_ws(chr(9), residue, {_decimal_sql("buried_area_residue", 4)},
         {_decimal_sql("residue_sasa_buried", 4)}, pose), concat(residue, pose), buried_area_residue + residue_sasa_buried
  FROM buried_areas)
SELECT source, campaign, load_no, row_number() OVER (PARTITION BY source, campaign, load_no ORDER BY seq) AS position, line
FROM lines WHERE isfinite(numbers) AND NOT regexp_matches(texts, '[\\t\\r\\n]')
"""
