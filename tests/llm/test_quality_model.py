import random

import numpy as np
from pyspark.sql import functions as F

from screenlake.llm.quality_model import labelled_blocks, score_quality


def test_held_out_accuracy(spark, documents):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(60)) + "."
    bad = lambda: rng.choice([" ".join(word() + "!!" for _ in range(50)).upper(), f"{word()} " * 60])
    labelled = [(int(i % 4 != 0), good() if i % 4 else bad()) for i in range(400)]
    fresh = [(i, good() if i % 2 else bad()) for i in range(100)] + [(101, None), (102, "")]
    learnt = [(1000 + i, text) for i, (_, text) in enumerate(labelled)]
    labels = [(1000 + i, quality) for i, (quality, _) in enumerate(labelled)] + [(1000, None), (None, 1), (1001, 1), (9999, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    table = documents(fresh + learnt + learnt[:5])
    scores = {r["doc_id"]: r["score"] for r in score_quality(table, labels).collect()}
    assert sum((scores[i] >= 0.3) == bool(i % 2) for i in range(100)) >= 97
    assert all(0 <= s <= 1 for s in scores.values()) and scores[101] == scores[102]
    same = score_quality(documents(fresh), labels.limit(0)).select("score").distinct().count()
    assert same == 1


def test_every_labelled_document_is_learned_from(spark):
    ids = spark.range(21_000).select(F.col("id").alias("doc_id"))
    table = ids.withColumn("text", F.concat(F.lit("text "), "doc_id"))
    labels = ids.withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int"))
    blocks = labelled_blocks(table, labels, "doc_id").collect()
    assert len(blocks) == 21
    assert sum(len(b.good) for b in blocks) == 21_000
    assert sum(np.frombuffer(b.good, dtype=bool).sum() for b in blocks) == 14_000
