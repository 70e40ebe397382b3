"""Lines of delivered analysis files: clean-up, headers, checks and parsing.

A line table has ``campaign, load_no, file_name, line_no, line``.  Rules:

- a row repeated with the same ``file_name`` and ``line_no`` is one line (a
  file delivered twice);
- one trailing carriage return is dropped;
- line 1 of a file is its header, whatever it holds, and every line of that
  file equal to it is a header copy and is dropped (so a file without a
  header loses its first data line and that line's copies);
- other lines are data lines: tab-separated fields, no quoting, extra fields
  ignored, text verbatim; a line with too few fields or a number field that
  is not a decimal number is malformed.

Files whose name ends in ``.partial`` were cut off in transfer; loading skips
them, while the quality reports include them.

Everything is a built-in column expression or an aggregation.  A first pass
over the line numbers tells each file's header and whether it was delivered
twice.  That table is written, so Spark knows its size: while it is small, it is
broadcast, and the lines of files delivered once are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlake.functions.fields import is_decimal, split_fields, strip_trailing_cr, typed_field
from screenlake.schemas import FIELDS_BY_SOURCE
from screenlake.session import new_work_dir

PARTIAL_SUFFIX = ".partial"

REASON_SHORT = "short"
REASON_BAD_NUMBER = "bad_number"


def is_partial(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.endswith(c, F.lit(PARTIAL_SUFFIX))


def complete_files_only(lines: DataFrame) -> DataFrame:
    return lines.where(~is_partial())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)`` with the trailing CR removed.

    Adds ``had_cr`` (the line ended in CR) and ``copies`` (rows delivered for
    this line number).  Copies are combined map-side before the shuffle.
    """
    # Copies are equal in every column, so this stays a hash aggregate.
    whole_row = ("campaign", "load_no", "file_name", "line_no", F.col("line").alias("raw_line"))
    per_line = lines.groupBy(*whole_row).agg(F.count(F.lit(1)).alias("copies"))
    return per_line.select(
        "campaign",
        "load_no",
        "file_name",
        "line_no",
        strip_trailing_cr(F.col("raw_line")).alias("line"),
        F.endswith(F.col("raw_line"), F.lit("\r")).alias("had_cr"),
        "copies",
    )


def with_header_flag(clean: DataFrame) -> DataFrame:
    """Add ``header`` (line 1 of the file) and ``is_header_copy``."""
    headers = clean.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    joined = clean.join(headers, "file_name", "left")
    return joined.withColumn("is_header_copy", F.coalesce(F.col("line") == F.col("header"), F.lit(False)))


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name``, ``header`` (null without a line 1) and ``repeated``, true if a line was delivered twice.

    Line numbers are counted exactly, in bitmaps of 32,768 numbers each.
    """
    numbers = lines.groupBy("file_name", F.bitmap_bucket_number("line_no").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))).alias("numbers")
    )
    files = numbers.groupBy("file_name").agg(F.bool_or(F.col("rows") > F.col("numbers")).alias("repeated"))
    first = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.max(strip_trailing_cr(F.col("line"))).alias("header"))
    return files.join(first, "file_name", "left").select("file_name", "header", "repeated")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Every line once and without its trailing CR, with ``is_header_copy``."""
    spark, path = lines.sparkSession, new_work_dir(lines.sparkSession, "file-headers")
    headers = file_headers(lines)
    headers.write.parquet(path)
    headers = spark.read.schema(headers.schema).parquet(path)
    text = strip_trailing_cr(F.col("line"))
    known = lines.join(headers, "file_name").select(
        "campaign", "load_no", "file_name", "line_no", text.alias("line"),
        F.coalesce(text == F.col("header"), F.lit(False)).alias("is_header_copy"), "repeated",
    )
    once = known.where(~F.col("repeated")).drop("repeated")
    if not headers.where("repeated").head(1):
        return once
    return once.union(known.where("repeated").drop("repeated").distinct())


def data_lines(lines: DataFrame) -> DataFrame:
    """Distinct, CR-free lines with every header copy removed."""
    return clean_lines(lines).where(~F.col("is_header_copy")).drop("is_header_copy")


def _number_positions(source: str) -> list[int]:
    return [i for i, (_, t) in enumerate(FIELDS_BY_SOURCE[source]) if t.typeName() == "double"]


def malformed_reason(source: str, fields: Column) -> Column:
    """``'short'``, ``'bad_number'`` or null for a data line's split fields."""
    needed = len(FIELDS_BY_SOURCE[source])
    numbers_ok = F.lit(True)
    for i in _number_positions(source):
        numbers_ok = numbers_ok & is_decimal(F.get(fields, i))
    return (
        F.when(F.size(fields) < needed, F.lit(REASON_SHORT))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
        .otherwise(F.lit(None).cast("string"))
    )


def judged_lines(lines: DataFrame, source: str) -> DataFrame:
    """Distinct lines with ``is_header_copy`` and, for data lines, ``reason``."""
    flagged = clean_lines(lines)
    reason = F.when(~F.col("is_header_copy"), malformed_reason(source, split_fields("line")))
    return flagged.withColumn("reason", reason)


def parse_fields(data: DataFrame, source: str) -> DataFrame:
    """Typed columns of the source's fields, by tab position."""
    fields = split_fields("line")
    typed = [typed_field(fields, i, t).alias(name) for i, (name, t) in enumerate(FIELDS_BY_SOURCE[source])]
    return data.select(*[c for c in data.columns if c != "line"], *typed)


def fail_on_malformed(judged: DataFrame, source: str) -> DataFrame:
    """Keep data lines; a malformed one fails the job with its file, number and text.

    The check is a filter, which column pruning never removes, so a bad
    number fails the job even when only text columns are read downstream.
    """
    message = F.concat(
        F.lit(f"malformed {source} line "),
        F.col("file_name"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(" ("),
        F.col("reason"),
        F.lit("): "),
        F.col("line"),
    )
    keep = F.when(F.col("is_header_copy"), F.lit(False)).when(F.col("reason").isNull(), F.lit(True))
    return judged.where(keep.otherwise(F.raise_error(message).cast("boolean")))


def ingest(lines: DataFrame, source: str) -> DataFrame:
    """Typed rows of every data line of the complete (non-partial) files.

    Output: ``campaign, load_no, file_name, line_no`` and the source's fields.
    """
    judged = judged_lines(complete_files_only(lines), source)
    good = fail_on_malformed(judged, source).drop("is_header_copy", "reason")
    return parse_fields(good, source)
