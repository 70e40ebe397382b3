"""Writer of typed rows as analysis text files, in the layout that the load job reads.

Each file starts with a header line and holds the rows of one range of
``seq``, so files have a bounded size and their names keep the row order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlake.schemas import FIELDS_BY_SOURCE, SOURCE_BURIED, SOURCE_HBONDS
from screenlake.sources.text import NAME_MARKERS

#: Units that follow a field's name in the header line.
UNITS = {"distance": "[A]", "angle": "[deg]", "buried_area_residue": "[nm2]", "residue_sasa_buried": "[%]"}
MIN_DECIMALS = {SOURCE_HBONDS: 1, SOURCE_BURIED: 4}


def plain_decimal(values: Column, min_decimals: int) -> Column:
    """Numbers without exponent, in the fewest digits that read back as the same double."""

    @F.pandas_udf("string")
    def formatted(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda x: np.format_float_positional(x, unique=True, min_digits=min_decimals))

    return formatted(values)


def fits_a_line(source: str) -> Column:
    """Whether every number is finite and every text present and free of tabs and line ends."""
    limit = F.lit(float("inf"))
    checks = [
        (F.abs(name) < limit) if isinstance(kind, T.DoubleType) else ~F.col(name).rlike(r"[\t\r\n]")
        for name, kind in FIELDS_BY_SOURCE[source]
    ]
    return F.coalesce(reduce(and_, checks), F.lit(False))


def _move_into_place(spark: SparkSession, staging: str, root: str) -> None:
    """Rename the one file in each ``file_name=<name>`` folder of ``staging`` to ``<root>/<name>``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in files.listStatus(path(staging)):
        name = folder.getPath().getName()
        if name.startswith("file_name="):
            target = path(f"{root}/{unquote(name.removeprefix('file_name='))}")
            files.mkdirs(target.getParent())
            for part in files.listStatus(folder.getPath()):
                if not files.rename(part.getPath(), target):
                    raise FileExistsError(f"cannot write {target}")
    files.delete(path(staging), True)


def write_analysis_files(rows: DataFrame, campaigns: DataFrame, source: str, root: str, seq_per_file: int = 1_000_000) -> DataFrame:
    """Write typed ``rows`` under ``root``; returns the rows that no line can hold, which are left out.

    A file holds the rows of ``seq_per_file`` successive values of ``seq``.
    """
    spark, fields = rows.sparkSession, FIELDS_BY_SOURCE[source]
    suffix = F.concat("max_distance", F.lit("A_"), "max_angle", F.lit("deg")) if source == SOURCE_HBONDS else F.lit("")
    names = campaigns.select("campaign", F.concat(F.lit(NAME_MARKERS[source]), suffix, F.lit(".dat")).alias("name"))
    batch = F.floor(F.col("seq") / seq_per_file)
    file_name = F.concat("campaign", F.format_string("/load_%02d/batch_%012d/", "load_no", batch), "name")
    texts = [
        plain_decimal(F.col(n), MIN_DECIMALS[source]) if isinstance(kind, T.DoubleType) else F.col(n) for n, kind in fields
    ]
    fitting = rows.where(fits_a_line(source)).join(names, "campaign").withColumn("file_name", file_name)
    lines = fitting.select("file_name", "seq", F.concat_ws("\t", *texts).alias("line"))
    header = "# " + "\t".join(n + UNITS.get(n, "") for n, _ in fields)
    headers = fitting.select("file_name").distinct().select("file_name", F.lit(None).cast("bigint").alias("seq"), F.lit(header).alias("line"))
    staging = f"{root}/_export-{uuid4().hex}"
    # All lines of a file are in one task, its header first.
    ordered = lines.unionByName(headers).repartition("file_name").sortWithinPartitions("file_name", F.asc_nulls_first("seq"))
    ordered.select("file_name", "line").write.partitionBy("file_name").option("lineSep", "\n").text(staging)
    _move_into_place(spark, staging, root)
    return rows.where(~fits_a_line(source))
