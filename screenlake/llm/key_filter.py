"""A filter of fixed size for keys that a join is about to look up.

A bitmap of hashed keys tells rows that surely have no partner from those that
may have one, so that only the latter are shuffled.  Its size does not grow
with the data: with very many keys it lets more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the whole bitmap (4 MB) and of each of its rows.
FILTER_BITS = 1 << 25
ROW_BITS = 1 << 15


def with_partner_flag(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` and ``flag``, false where the long column ``key`` is surely not among those of ``keys``."""
    place = F.pmod(F.col(key), F.lit(FILTER_BITS))
    bitmap = keys.select(F.floor(place / ROW_BITS).alias("_row"), (place % ROW_BITS).alias("_bit"))
    bitmap = bitmap.groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = place % ROW_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = df.join(F.broadcast(bitmap), F.floor(place / ROW_BITS) == F.col("_row"), "left")
    return marked.withColumn(flag, found).drop("_row", "_bits")
