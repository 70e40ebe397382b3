"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns their places in sequences.
``run`` writes every stage to the shared work folder and goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.decontamination import find_items
from screenlake.llm.line_dedup import drop_repeated_lines
from screenlake.llm.packing import default_tokenizer, digest, pack
from screenlake.llm.quality_rules import apply_quality_rules
from screenlake.llm.simhash import near_duplicate_groups
from screenlake.llm.tables import carried, read_table, restored, staged


def _new_text(text: Column) -> dict[str, Column]:
    """What changes in a document with another text: also its length, where the documents have one."""
    return {"text": text, "n_chars": F.length(text).cast("long")}


def _keyed(docs: DataFrame) -> DataFrame:
    """``text``, a ``key`` that tells apart different texts under one id, and all columns as ``row``."""
    return docs.select(carried(docs), "text", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))


def _where(docs: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``docs`` that meet ``condition``, evaluated once the columns are there.

    The optimizer would otherwise repeat the expressions behind them inside the
    filter; it leaves a filter above numbered rows.
    """
    numbered = docs.select(carried(docs), condition.alias("met"), F.monotonically_increasing_id().alias("number"))
    return numbered.where("met and number >= 0").select(*restored(docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject short, repetitive and boilerplate documents; free the others of common lines.

    Documents without words, null texts included, are rejected.  Repeated rows
    share one fate.  An empty table stays empty, here and in every stage.
    """
    judged = apply_quality_rules(docs.select(carried(docs, "text"), "doc_id", "source", "text"))
    kept = _where(judged.select("row", "clean_text", "kept"), F.col("kept"))
    return kept.select(*restored(docs.columns, **_new_text(F.col("clean_text"))))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand in an earlier document, and documents left without words.

    All others stay, however little is left: a removed line may stand nowhere
    but in a document that lost most of its own.  Repeated rows keep the same lines.
    """
    left = drop_repeated_lines(docs.select(carried(docs, "text"), "doc_id", "text"))
    left = _where(left.select("row", "text"), F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*restored(docs.columns, **_new_text(F.col("text"))))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group, and one of repeated rows.

    Texts without words, null ones included, are near-duplicates of each other.
    """
    keyed = _keyed(docs)
    groups = near_duplicate_groups(keyed, shingle_words=4, max_bits=4, id_column="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*restored(docs.columns))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; those without words contain none."""
    keyed = _keyed(docs)
    found = find_items(keyed, read_table(spark, sf_dir, "benchmark"), id_column="key").select("key").distinct()
    return keyed.join(staged(found, "contaminated"), "key", "left_anti").select(*restored(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences; a document without text is an end mark alone."""
    return digest(pack(docs, default_tokenizer()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("line de-duplication", drop_lines_seen_before),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
