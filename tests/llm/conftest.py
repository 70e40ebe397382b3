"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, _key string, _hash string, common string, key string, row string, id string"


EXTRA = ("y", "h", "c", "k", "r", "i")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table from ``(doc_id, text)`` pairs, with extra columns named like the operators' own."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, "web", None, "x", *EXTRA) for i, t in rows], SCHEMA)

    return build
