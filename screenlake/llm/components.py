"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.llm.tables import staged


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's neighbours to the least node among them and itself.

    ``edges`` runs from ``a`` to ``b``.  With ``larger``, a node passes on the
    neighbours above it, otherwise those below it and itself.  The least
    neighbour is aggregated and joined back, so no neighbourhood is gathered
    in one place.
    """
    if larger:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = edges.join(least, "a")
    if larger:
        hooked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hooked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return hooked.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of ``edges``.

    ``edges`` has two columns of one type; direction, repeats and loops do
    not matter, but a node that has only loops is left out.  Alternates
    between hooking larger and smaller neighbours to the least one until each
    component is a star (a logarithmic number of rounds in practice).  Every
    round is written to the shared work folder.
    """
    a, b = edges.columns
    up = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col("a") != F.col("b"))
    current, state = staged(up.distinct(), "components"), None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        current = staged(_hook(_hook(current, larger=True), larger=False), "components")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
