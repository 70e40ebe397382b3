"""Document quality learned from preferences between pairs of documents.

The Bradley-Terry model gives each document a score such that the chance of
preferring one to another is the logistic function of their difference.  The
score is linear in features of the text, so learning it is a logistic
regression on feature differences.  The threshold is a quantile of the scores.

All labelled documents take part.  Their features are kept in blocks, pairs are
formed within a block, and each Newton step adds up the blocks' sums in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.tables import read_table, staged, without

#: Labelled documents in a block; more where one label is so rare that blocks would lack it.
BLOCK_ROWS = 1_000
RARE_ROWS = 20
#: Pairs per labelled document.
PAIRS = 3
#: The score from which a document counts as good.
THRESHOLD = 0.3


def features(text: str | None) -> np.ndarray:
    """How often a text uses each ASCII character and how much its words repeat."""
    data = (text or "").encode("utf-8", "replace")
    n = max(1, len(data))
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = data.split()
    m = max(1, len(words))
    same = sum(map(bytes.__eq__, words, words[1:])) / m
    upper = counts[65:91].sum() / max(1, counts[65:91].sum() + counts[97:123].sum())
    shape = [np.log1p(len(words)) / 10, len(set(words)) / m, same, upper, counts[128:].sum() / n, n / m / 10, not words]
    return np.concatenate([np.sqrt(counts[:128] / n), shape])


def _pairs(block: int, x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Feature differences of random pairs of a good and another row; every row is in one or more."""
    if good.all() or not good.any():
        return np.zeros((0, x.shape[1]))
    rng = np.random.default_rng(block)
    first, second = (np.resize(rng.permutation(np.flatnonzero(rows)), PAIRS * len(x)) for rows in (good, ~good))
    return x[first] - x[rng.permutation(second)]


def _features_of(row) -> tuple[np.ndarray, np.ndarray]:
    good = np.frombuffer(row.good, dtype=bool)
    return np.frombuffer(row.x, dtype=np.float32).reshape(len(good), -1).astype(float), good


def labelled_blocks(df: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """The features and labels of all labelled rows of ``df``, as ``block``, ``x`` and ``good``."""

    @F.pandas_udf("binary")
    def packed_features(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float32).tobytes() for t in texts], dtype=object)

    def as_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        good = (rows["quality"] == 1).to_numpy().tobytes()
        return pd.DataFrame({"block": rows["block"].iloc[:1], "x": [b"".join(rows["x"])], "good": [good]})

    known = labels.select(F.col(id_column).alias("id"), "quality").dropna().groupBy("id").agg(F.min("quality").alias("quality"))
    n, n_good = known.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    blocks = max(1, min(n // BLOCK_ROWS, min(n_good, n - n_good) // RARE_ROWS))
    # Features are shorter than texts, so they are what is joined.
    found = df.select(F.col(id_column).alias("id"), packed_features("text").alias("x")).join(known, "id")
    once = found.groupBy("id").agg(F.min(F.struct("quality", "x")).alias("row")).select("id", "row.*")
    dealt = once.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return staged(dealt.groupBy("block").applyInPandas(as_block, "block long, x binary, good binary"), "labelled-features")


def fit_preferences(blocks: DataFrame) -> np.ndarray:
    """Weights that rank good rows above the others, by logistic loss on pairs of all ``blocks``."""
    size = len(features(""))
    weights = np.zeros(size)
    for _ in range(12):  # Newton steps

        def sums(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                for row in batch.itertuples():
                    difference = _pairs(row.block, *_features_of(row))
                    p = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
                    curvature = (difference * (p * (1 - p))[:, None]).T @ difference
                    total += np.concatenate([[len(difference)], difference.T @ (1 - p), curvature.ravel()])
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

        rows = blocks.mapInPandas(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        total = rows.sort_values("place")["value"].to_numpy()
        if not len(total) or not total[0]:
            return weights
        ridge = 1e-3 * total[0] * np.eye(size)
        step = np.linalg.solve(total[1 + size:].reshape(size, size) + ridge, total[1:1 + size] - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights.round(9)  # Sums differ in their last digits from run to run.


def _middle(blocks: DataFrame, weights: np.ndarray) -> float:
    """The score below which there are as many labelled rows as are not good."""

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                x, good = _features_of(row)
                yield pd.DataFrame({"raw": x @ weights, "good": good})

    scored = blocks.mapInPandas(scores, "raw double, good boolean")
    n, n_good = scored.agg(F.count("*"), F.count_if("good")).first()
    return scored.agg(F.percentile_approx("raw", 1 - n_good / n, 100_000)).first()[0] if n else 0.0


def score_quality(df: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``df`` with ``score`` between 0 and 1, learned from the ``quality`` that ``labels`` give to its ids.

    The score reaches 0.3 at the quantile that splits off as many labelled
    rows as are labelled 0.  Null labels and ids are ignored; of several labels
    or texts with one id, the least counts.  Null texts count as empty and get
    a score like any other.  With labels of one kind only, all scores are
    equal.  A column named ``score`` is replaced.
    """
    blocks = labelled_blocks(df, labels, id_column)
    weights = fit_preferences(blocks)
    middle = _middle(blocks, weights)
    at_middle = np.log(THRESHOLD / (1 - THRESHOLD))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        raw = np.array([features(t) @ weights for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(raw - middle + at_middle, -30, 30))))

    return without(df, "score").withColumn("score", score("text"))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; labels of held-out documents are not used."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "quality")
    scored = score_quality(documents, labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
