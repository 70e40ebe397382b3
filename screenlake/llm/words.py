"""Words, lines and shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to words.
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order (a null text has none)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def lines_with_words(text: Column) -> Column:
    """The lines of a text that hold a word, unchanged and in order."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def shingle_hashes(hashes: Column, size: int) -> Column:
    """A hash per run of ``size`` neighbours; none if there are fewer.

    Zips the array with its own shifts, so that no lambda refers to a column:
    the optimizer may put a column's whole expression there, to run per element.
    """
    runs = F.greatest(F.size(hashes) - size + 1, F.lit(0))
    out = F.slice(hashes, 1, runs)
    for shift in range(1, size):
        out = F.zip_with(out, F.slice(hashes, shift + 1, runs), lambda a, b: F.xxhash64(a, b))
    return out
