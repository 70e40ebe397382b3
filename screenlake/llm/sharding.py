"""Uniform shuffle of a table into shards of exact size.

A communication matrix says how many rows each input partition sends to each
output bucket.  Its rows follow the multivariate hypergeometric law, so
permuting every partition locally, exchanging by the matrix and permuting
every bucket again gives each order of the whole table the same probability,
while no task ever holds more than one partition or one bucket.

A shard is cut into buckets of bounded size, so a shard may be larger than
what one task can sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.llm.tables import read_table, staged, without

#: numpy draws hypergeometric numbers for populations below this.
NUMPY_POPULATION = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good, for any population.

    Inverts the distribution around its mode; the tails left out, beyond 12
    standard deviations, are smaller than a double can add.
    """
    total = good + bad
    if not good or not n:
        return 0
    mode = (n + 1) * (good + 1) // (total + 2)
    spread = 20 + 12 * int((n / total * good * (bad / total) * ((total - n) / max(1, total - 1))) ** 0.5)
    k = np.arange(max(0, n - bad, mode - spread), min(good, n, mode + spread) + 1, dtype=np.float64)
    steps = (good - k[:-1]) * (n - k[:-1]) / ((k[:-1] + 1) * (bad - n + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(np.log(steps))])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1], side="right").clip(max=len(k) - 1)])


def deal(rng: np.random.Generator, capacities: np.ndarray, n: int) -> np.ndarray:
    """Rows that each bucket gets when ``n`` of all rows are drawn without return."""
    if capacities.sum() < NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(capacities, n, method="marginals")
    out, left = np.zeros_like(capacities), int(capacities.sum())
    for i, capacity in enumerate(capacities.tolist()):
        left -= capacity
        out[i] = hypergeometric(rng, capacity, left, n)
        n -= int(out[i])
    return out


class CommunicationMatrix:
    """Rows per (input partition, bucket), drawn row by row on demand.

    The partitions form a binary tree; each node splits its bucket
    capacities between its halves with a generator seeded by the node.  A
    task thus computes the matrix rows it needs, the same on every attempt,
    and the whole matrix exists nowhere.
    """

    def __init__(self, partition_rows: np.ndarray, capacities: np.ndarray, seed: int):
        self.before = np.concatenate([[0], np.cumsum(partition_rows)]).astype(np.int64)
        self.seed = seed
        self.path = [(0, len(partition_rows), capacities.astype(np.int64))]

    def row(self, partition: int) -> np.ndarray:
        while not self.path[-1][0] <= partition < self.path[-1][1]:
            self.path.pop()
        low, high, capacities = self.path[-1]
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            first = deal(rng, capacities, int(self.before[middle] - self.before[low]))
            low, high, capacities = (low, middle, first) if partition < middle else (middle, high, capacities - first)
            self.path.append((low, high, capacities))
        return capacities


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 17, bucket_rows: int = 20_000) -> DataFrame:
    """All rows of ``df`` in random order over ``n_shards`` shards.

    Adds ``shard`` (0 to ``n_shards - 1``) and ``slot`` (the row's place in
    its shard, gapless from 0); columns of these names in ``df`` are
    replaced.  Shard sizes differ by one row at most.  Repeated rows and rows
    of nulls are dealt like any other; an empty table gives an empty result.

    The driver receives one number per input partition.
    """
    rows = without(df, "shard", "slot")
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    source = staged(
        rows.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"), position.alias("pos")), "shards"
    )
    counts = sorted((r["part"], r["n"]) for r in source.groupBy("part").agg(F.count("*").alias("n")).collect())
    parts, part_rows = [np.array(x, dtype=np.int64) for x in (zip(*counts) if counts else ((), ()))]
    total = int(part_rows.sum())
    small, larger_shards = divmod(total, n_shards)
    pieces = max(1, -(-(small + 1) // bucket_rows))
    shard_rows = small + (np.arange(n_shards) < larger_shards)
    capacities = (shard_rows[:, None] // pieces + (np.arange(pieces) < shard_rows[:, None] % pieces)).ravel()

    @F.pandas_udf("long")
    def bucket_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        matrix = CommunicationMatrix(part_rows, capacities, seed)
        current, buckets = None, np.zeros(0, dtype=np.int64)
        for part, pos in batches:
            out = np.empty(len(part), dtype=np.int64)
            for p in part.unique():
                if p != current:
                    index = int(np.searchsorted(parts, p))
                    dealt = np.repeat(np.arange(len(capacities)), matrix.row(index))
                    current, buckets = p, np.random.default_rng([seed, index]).permutation(dealt)
                own = (part == p).to_numpy()
                out[own] = buckets[pos.to_numpy()[own]]
            yield pd.Series(out)

    bucket = F.col("bucket")
    order = Window.partitionBy("bucket").orderBy(F.xxhash64(F.lit(seed), "part", "pos"), "part", "pos")
    shard, piece = F.floor(bucket / pieces), bucket % pieces
    size = F.lit(small) + (shard < larger_shards).cast("long")
    start = piece * F.floor(size / pieces) + F.least(piece, size % pieces)
    return source.withColumn("bucket", bucket_of("part", "pos")).select(
        "row.*", shard.cast("int").alias("shard"), (start + F.row_number().over(order) - 1).cast("long").alias("slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with its size and text checksum.

    ``law`` names what holds for the shards: their row counts are at most one
    apart.  ``grown_shard`` is null, since a shuffle deals all rows anew when
    the number of shards changes.
    """
    shards = shuffle_into_shards(read_table(spark, tables_dir, "documents"), n_shards)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
