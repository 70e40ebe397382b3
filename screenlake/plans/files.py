"""Reports over delivered analysis files: ingest, header removal, quality checks.

Each report is a function of ``(spark, tables_dir)`` over the line tables
``hbond_lines`` and ``buried_area_lines``.  ``*_SQL`` constants restate the
results in SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.schemas import BURIED_COLUMNS, HBOND_COLUMNS, SOURCE_BURIED, SOURCE_HBONDS
from screenlake.session import new_work_dir
from screenlake.sources import lines as L
from screenlake.sources.tables import Tables

SOURCES = (SOURCE_HBONDS, SOURCE_BURIED)


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bond-file lines without each file's header and its copies (.partial included)."""
    lines = Tables(spark, tables_dir).hbond_lines
    return L.data_lines(lines).select("file_name", "line_no", "line")


# Shared SQL text: distinct CR-free lines of one line table with their header.
def _clean_lines_sql(table: str) -> str:
    return f"""
d AS (
  SELECT file_name, line_no, min(campaign) AS campaign, min(load_no) AS load_no,
         min(line) AS raw, count(*) AS copies
  FROM {table} GROUP BY file_name, line_no),
c AS (
  SELECT *, CASE WHEN ends_with(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS line,
         ends_with(raw, chr(13)) AS had_cr
  FROM d),
h AS (SELECT file_name, line AS header FROM c WHERE line_no = 1),
j AS (
  SELECT c.*, h.header, coalesce(c.line = h.header, false) AS is_header_copy
  FROM c LEFT JOIN h ON h.file_name = c.file_name)"""


DROP_HEADER_LINES_SQL = f"""
WITH {_clean_lines_sql("hbond_lines")}
SELECT file_name, line_no, line FROM j WHERE NOT is_header_copy
"""


def typed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buried-area lines of complete files as typed columns (fails on a malformed line)."""
    rows = L.ingest(Tables(spark, tables_dir).buried_area_lines, SOURCE_BURIED)
    return rows.select("file_name", "line_no", *BURIED_COLUMNS)


def ingest_hbonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hydrogen-bond files (complete ones) as typed rows, one per data line."""
    rows = L.ingest(Tables(spark, tables_dir).hbond_lines, SOURCE_HBONDS)
    return rows.select("campaign", "load_no", "file_name", "line_no", *HBOND_COLUMNS)


def ingest_buried_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buried-area files (complete ones) as typed rows, one per data line."""
    rows = L.ingest(Tables(spark, tables_dir).buried_area_lines, SOURCE_BURIED)
    return rows.select("campaign", "load_no", "file_name", "line_no", *BURIED_COLUMNS)


INGEST_HBONDS_SQL = f"""
WITH {_clean_lines_sql("hbond_lines")},
f AS (SELECT *, string_split(line, chr(9)) AS x FROM j
      WHERE NOT is_header_copy AND NOT ends_with(file_name, '.partial'))
SELECT campaign, load_no, file_name, line_no, x[1] AS ligand_atom, x[2] AS accept_or_donate,
       x[3] AS receptor_residue, x[4] AS receptor_atom, CAST(x[5] AS DOUBLE) AS distance,
       CAST(x[6] AS DOUBLE) AS angle, x[7] AS pose
FROM f
"""

INGEST_BURIED_AREAS_SQL = f"""
WITH {_clean_lines_sql("buried_area_lines")},
f AS (SELECT *, string_split(line, chr(9)) AS x FROM j
      WHERE NOT is_header_copy AND NOT ends_with(file_name, '.partial'))
SELECT campaign, load_no, file_name, line_no, x[1] AS residue, CAST(x[2] AS DOUBLE) AS buried_area_residue,
       CAST(x[3] AS DOUBLE) AS residue_sasa_buried, x[4] AS pose
FROM f
"""

TYPED_FIELDS_SQL = f"""
WITH {_clean_lines_sql("buried_area_lines")},
f AS (SELECT *, string_split(line, chr(9)) AS x FROM j
      WHERE NOT is_header_copy AND NOT ends_with(file_name, '.partial'))
SELECT file_name, line_no, x[1] AS residue, CAST(x[2] AS DOUBLE) AS buried_area_residue,
       CAST(x[3] AS DOUBLE) AS residue_sasa_buried, x[4] AS pose
FROM f
"""


def _per_source(tables: Tables, build) -> DataFrame:
    out = None
    for source in SOURCES:
        part = build(tables.lines(source), source).withColumn("source", F.lit(source))
        out = part if out is None else out.unionByName(part)
    return out


def malformed_lines(lines: DataFrame, source: str) -> DataFrame:
    """Malformed data lines of one line table, with their reason."""
    judged = L.judged_lines(lines, source)
    return judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def separate_malformed_lines(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write all data lines to ``target`` and return them, malformed ones apart from good ones.

    They lie in the folders ``malformed=true``, with a reason, and
    ``malformed=false``.  Both are written in one pass over the lines.
    """
    judged = _per_source(Tables(spark, tables_dir), lambda lines, source: L.judged_lines(lines, source).where("not is_header_copy"))
    columns = ["source", "campaign", "load_no", "file_name", "line_no", "line", "reason"]
    apart = judged.select(*columns, F.col("reason").isNotNull().alias("malformed"))
    apart.write.partitionBy("malformed").parquet(target)
    return spark.read.schema(apart.schema).parquet(target)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed data line of all files, complete or partial, with the reason."""
    out = separate_malformed_lines(spark, tables_dir, new_work_dir(spark, "quarantine")).where("malformed")
    return out.select("source", "file_name", "line_no", "line", "reason")


_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _quarantine_sql(table: str, source: str, needed: int, numbers: tuple[int, ...]) -> str:
    ok = " AND ".join(f"coalesce(regexp_matches(x[{i}], {_DEC}), false)" for i in numbers)
    return f"""
SELECT * FROM (
  WITH {_clean_lines_sql(table)},
  f AS (SELECT *, string_split(line, chr(9)) AS x FROM j WHERE NOT is_header_copy)
  SELECT '{source}' AS source, file_name, line_no, line,
         CASE WHEN len(x) < {needed} THEN 'short' WHEN NOT ({ok}) THEN 'bad_number' END AS reason
  FROM f)
WHERE reason IS NOT NULL"""


QUARANTINE_MALFORMED_LINES_SQL = (
    _quarantine_sql("hbond_lines", "hbonds", 7, (5, 6))
    + "\nUNION ALL"
    + _quarantine_sql("buried_area_lines", "buried_areas", 4, (2, 3))
)


def file_facts(lines: DataFrame, source: str) -> DataFrame:
    """One row per file: lines, header copies, data lines, CR endings, deliveries."""
    flagged = L.with_header_flag(L.distinct_lines(lines))
    return flagged.groupBy("file_name").agg(
        F.min("campaign").alias("campaign"),
        F.min("load_no").alias("load_no"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_header_copy").alias("header_copies"),
        F.max("had_cr").alias("crlf"),
        F.max("copies").alias("deliveries"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("first_line"),
    )


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered analysis file: size, header copies, line ends, completeness."""
    out = _per_source(Tables(spark, tables_dir), file_facts)
    return out.select(
        "source",
        "file_name",
        "campaign",
        "load_no",
        "lines",
        "header_copies",
        (F.col("lines") - F.col("header_copies")).alias("data_lines"),
        "crlf",
        L.is_partial().alias("partial"),
        "deliveries",
    )


def _inventory_sql(table: str, source: str) -> str:
    return f"""
SELECT * FROM (
  WITH {_clean_lines_sql(table)}
  SELECT '{source}' AS source, file_name, min(campaign) AS campaign, min(load_no) AS load_no,
         count(*) AS lines, count(*) FILTER (WHERE is_header_copy) AS header_copies,
         count(*) - count(*) FILTER (WHERE is_header_copy) AS data_lines,
         bool_or(had_cr) AS crlf, ends_with(file_name, '.partial') AS partial, max(copies) AS deliveries
  FROM j GROUP BY file_name)"""


FILE_INVENTORY_SQL = (
    _inventory_sql("hbond_lines", "hbonds") + "\nUNION ALL" + _inventory_sql("buried_area_lines", "buried_areas")
)


def headerless_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose first line is not a header, with the lines loading would lose."""
    out = _per_source(Tables(spark, tables_dir), file_facts)
    return out.where(~F.startswith(F.col("first_line"), F.lit("#"))).select(
        "source", "file_name", "first_line", F.col("header_copies").alias("lost_lines")
    )


def _headerless_sql(table: str, source: str) -> str:
    return f"""
SELECT * FROM (
  WITH {_clean_lines_sql(table)}
  SELECT '{source}' AS source, file_name, max(header) AS first_line,
         count(*) FILTER (WHERE is_header_copy) AS lost_lines
  FROM j GROUP BY file_name)
WHERE NOT starts_with(first_line, '#')"""


HEADERLESS_FILES_SQL = (
    _headerless_sql("hbond_lines", "hbonds") + "\nUNION ALL" + _headerless_sql("buried_area_lines", "buried_areas")
)


def repeated_lines(lines: DataFrame, source: str) -> DataFrame:
    data = L.data_lines(lines)
    counted = data.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") >= 2)


def repeated_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that occur at two or more line numbers of one file."""
    out = _per_source(Tables(spark, tables_dir), repeated_lines)
    return out.select("source", "file_name", "line", "occurrences")


def _repeated_sql(table: str, source: str) -> str:
    return f"""
SELECT * FROM (
  WITH {_clean_lines_sql(table)}
  SELECT '{source}' AS source, file_name, line, count(*) AS occurrences
  FROM j WHERE NOT is_header_copy GROUP BY file_name, line HAVING count(*) >= 2)"""


REPEATED_DATA_LINES_SQL = (
    _repeated_sql("hbond_lines", "hbonds") + "\nUNION ALL" + _repeated_sql("buried_area_lines", "buried_areas")
)
