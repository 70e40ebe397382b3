"""Column expressions for tab-separated analysis lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as analysis files write it: optional sign, digits with an
# optional fraction, optional exponent, and nothing after it (``$`` would allow a line end).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column | str) -> Column:
    """Split on every tab, keeping empty fields (no quoting)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def strip_trailing_cr(line: Column) -> Column:
    """Drop one carriage return at the end of a line."""
    return F.when(F.endswith(line, F.lit("\r")), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def typed_field(fields: Column, index: int, data_type: T.DataType) -> Column:
    """Field ``index`` (0-based) as ``data_type``; text stays verbatim."""
    raw = F.get(fields, index)
    if isinstance(data_type, T.StringType):
        return raw
    return raw.try_cast(data_type)
