"""Benchmark items inside training documents, by MinHash containment search.

An item of ``n`` shingles that a document holds to a share ``t`` lacks at most
``n - t * n`` of them there.  So if the item's sketch has one shingle more
than that, taken as those with the least hashes, the document must hold one of
the sketch.  Items are partitioned by size, and each partition has the sketch
length that its largest size needs: no document is missed, however long.
Candidates are then verified by their exact shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.tables import read_table, staged
from screenlake.llm.words import shingle_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def word_hashes(df: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns and ``words``, hashes of the text's runs of letters and digits without regard to case."""
    split = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return df.select(*kept, F.transform(split, lambda w: F.xxhash64(w)).alias("words"))


def shingles(df: DataFrame, *kept: str, sizes: Iterable[int] = (SHINGLE_WORDS,)) -> DataFrame:
    """The ``kept`` columns and ``shingles``, hashes of the text's runs of each of ``sizes`` words."""
    runs = [shingle_hashes(F.col("words"), size) for size in sizes]
    return word_hashes(df, *kept).select(*kept, (F.concat(*runs) if len(runs) > 1 else runs[0]).alias("shingles"))


def find_items(
    documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
    id_column: str = "doc_id", item_column: str = "item_id",
) -> DataFrame:
    """The items that each document holds to a share of at least ``containment``.

    Returns ``id_column``, ``item_column``, ``item_shingles`` (distinct ones),
    ``shared`` and ``containment``, one row per match.  An item under five
    words is one shingle of all its words.  Null texts and texts without words
    match nothing.  Repeated rows give the match once; items that share an id
    are searched for separately.
    """
    known = word_hashes(items.select(F.col(item_column).alias("item"), "text", F.xxhash64("text").alias("item_hash")), "item", "item_hash")
    n_words = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    of_size = [F.when(n_words == k, shingle_hashes(F.col("words"), k)) for k in range(1, SHINGLE_WORDS + 1)]
    known = known.select("item", "item_hash", n_words.alias("n_words"), F.array_sort(F.array_distinct(F.coalesce(*of_size, F.array().cast("array<long>")))).alias("least"))
    known = known.select("item", "item_hash", "n_words", "least", F.size("least").alias("size"))
    known = staged(known.dropDuplicates(["item", "item_hash"]), "benchmark-items").where("size > 0")
    sizes = sorted(r["n_words"] for r in known.select("n_words").distinct().collect()) or [SHINGLE_WORDS]
    class_size = F.pow(2, F.ceil(F.log2("size")))
    sketch_length = F.least("size", (class_size - F.ceil(class_size * containment) + 1).cast("int"))
    sketches = known.select("item", "item_hash", "size", F.explode(F.slice("least", 1, sketch_length)).alias("shingle"))
    sketches = staged(sketches, "benchmark-sketches")

    keyed = documents.select(F.col(id_column).alias("id"), "text", F.xxhash64("text").alias("text_hash"))
    found = shingles(keyed, "id", "text_hash", sizes=sizes).select(
        "id", "text_hash", F.size("shingles").alias("document_size"), F.explode_outer("shingles").alias("shingle")
    )
    candidates = found.join(sketches, "shingle").where(F.col("document_size") >= F.col("size") * containment)
    candidates = staged(candidates.select("id", "text_hash", "item", "item_hash").distinct(), "candidates")

    holders = candidates.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    full = shingles(keyed.join(holders, same, "left_semi").dropDuplicates(["id", "text_hash"]), "id", "text_hash", sizes=sizes)
    full = full.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "shingles")
    item_shingles = known.select(F.col("item").alias("_item"), F.col("item_hash").alias("_item_hash"), "least", "size")
    same_item = F.col("item").eqNullSafe(F.col("_item")) & (F.col("item_hash") == F.col("_item_hash"))
    pairs = candidates.join(item_shingles, same_item).join(full, same)
    shared = pairs.select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), F.col("size").alias("item_shingles"),
        F.size(F.array_intersect("least", "shingles")).alias("shared"),
    )
    share = F.col("shared") / F.col("item_shingles")
    return shared.where(share >= containment).withColumn("containment", share).distinct()


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
