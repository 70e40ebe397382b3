"""Reader of analysis text files as a line table.

Files are laid out as ``<root>/<campaign>/load_<NN>/<batch>/<name>``, where the
name is ``all-residue_hbonds_<d>A_<a>deg.dat`` or
``all-residue_buried_areas.dat`` (``.partial`` appended for an incomplete
transfer).  The result has the columns of a line table:
``campaign, load_no, file_name, line_no, line``, with ``file_name`` relative
to the root.

Lines split on ``\\n`` only, so a carriage return stays at the end of its
line (the line rules drop it later).  Spark reads each file in splits; for every split the scan yields
its first row id and row count (a small table, one row per split), a window
over the splits of each file turns counts into offsets, and each line's
number is its offset plus its position in the split.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.schemas import SOURCE_BURIED, SOURCE_HBONDS
from screenlake.session import written_copy

# File-name markers of the two analyses.
NAME_MARKERS = {SOURCE_HBONDS: "all-residue_hbonds_", SOURCE_BURIED: "all-residue_buried_areas"}

#: Spark's setting for the most tasks that list folders.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: The setting belongs to the session, so loads that run at the same time take turns.
_ONE_LISTING = Lock()

_RELATIVE = r"([^/]+/load_[0-9]+/[^/]+/[^/]+)$"


@contextmanager
def _folders_listed_in_groups(spark: SparkSession) -> Iterator[None]:
    """Lets Spark list folders with as many tasks as a shuffle has; it would start one per folder, up to 10,000."""
    with _ONE_LISTING:
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, spark.conf.get("spark.sql.shuffle.partitions"))
        try:
            yield
        finally:
            spark.conf.set(LISTING_TASKS, before)


def _lines_and_splits(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The lines of the text files at ``path``, and one row per split of a file.

    How Spark splits files depends on the cores it has at that moment.  The
    lines are therefore written with their split once, and numbered from that
    copy, so executors may come and go meanwhile.
    """
    with _folders_listed_in_groups(spark):
        text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    scan = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    lines = written_copy(scan, "text-lines")
    splits = lines.groupBy("uri", "block").agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Spark gives paths percent-encoded, but leaves a plus sign as it is.
    plain_path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    first_line = F.coalesce(F.sum("n").over(before), F.lit(0)) + 1
    return lines, splits.select("uri", "block", plain_path.alias("path"), (first_line - F.col("first_id")).alias("shift"))


def _numbered(lines: DataFrame, splits: DataFrame, *of_file: str) -> DataFrame:
    """Every line with its number and the columns ``of_file`` of its split.

    Paths are taken apart once per split.  That table is written, so Spark
    knows its size: while it is small, it is broadcast, and no line is shuffled.
    """
    known = written_copy(splits.select("uri", "block", "shift", *of_file), "text-splits")
    return lines.join(known, ["uri", "block"]).select(*of_file, (F.col("row_id") + F.col("shift")).alias("line_no"), "line")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``line_no`` and ``line`` of every line of the text files at ``path``."""
    return _numbered(*_lines_and_splits(spark, path), "path")


def read_analysis_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every analysis file under ``root``, numbered from 1 per file.

    A file with another name or outside the folder layout fails the job,
    unless it ends in ``.partial``.
    """
    lines, splits = _lines_and_splits(spark, root)
    name = F.substring_index("path", "/", -1)
    is_analysis = F.startswith(name, F.lit(NAME_MARKERS[SOURCE_HBONDS])) | F.startswith(name, F.lit(NAME_MARKERS[SOURCE_BURIED]))
    file_name = F.regexp_extract("path", _RELATIVE, 1)
    fits = (is_analysis & (file_name != "")) | F.endswith("path", F.lit(".partial"))
    misplaced = F.raise_error(F.concat(F.lit("no analysis file at <campaign>/load_<NN>/<batch>/<name>: "), F.col("path")))
    parts = F.split("file_name", "/")
    named = splits.withColumn("file_name", F.when(fits, file_name).otherwise(misplaced.cast("string"))).withColumns({
        "campaign": F.get(parts, 0),
        "load_no": F.regexp_extract(F.get(parts, 1), r"load_([0-9]+)", 1).cast("int"),
    })
    return _numbered(lines, named, "campaign", "load_no", "file_name")


def read_named_file(spark: SparkSession, path: str, campaign: str, load_no: int = 1) -> DataFrame:
    """The lines of one file, wherever it lies and whatever its name, as part of a campaign's load."""
    return numbered_lines(spark, path).select(
        F.lit(campaign).alias("campaign"), F.lit(load_no).alias("load_no"), F.col("path").alias("file_name"), "line_no", "line"
    )


def lines_of(lines: DataFrame, source: str) -> DataFrame:
    """The lines of one analysis (``hbonds`` or ``buried_areas``), by file name."""
    name = F.element_at(F.split("file_name", "/"), -1)
    return lines.where(F.startswith(name, F.lit(NAME_MARKERS[source])))
