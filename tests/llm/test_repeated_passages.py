import hashlib
import random
from collections import Counter

import pytest

from screenlake.llm.repeated_passages import CROWDED_RUNS, document_passages, remove_repeated_passages


def expected(texts, size=200):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[p : p + size] for d in data for p in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = {p + k for p in range(len(d) - size + 1) if counts[d[p : p + size]] > 1 for k in range(size)}
        out.append((bytes(b for i, b in enumerate(d) if i not in gone), sum(p - 1 not in gone for p in gone)))
    return out


@pytest.mark.parametrize("crowded_runs", [CROWDED_RUNS, 3, 1])
def test_equals_count_of_all_strings(documents, crowded_runs):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [text(n) for n in (150, 190, 205, 300, 900)]
    texts = ["".join(rng.choice([text(rng.randint(1, 300)), rng.choice(shared)]) for _ in range(4)) for _ in range(60)]
    texts += [None, "", "ab" * 300, "x" * 199, "y" * 201, texts[0], texts[0]]
    result = remove_repeated_passages(documents(list(enumerate(texts))), crowded_runs).orderBy("doc_id").collect()
    assert [(bytes(r["kept_bytes"]), r["n_spans"]) for r in result] == expected(texts)
    assert remove_repeated_passages(documents([])).count() == 0


def test_common_passage_in_many_contexts(documents):
    """A passage that every text holds, each time between other words, goes from all of them."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(260)
    texts = [text(rng.randint(0, 250)) + passage + text(rng.randint(0, 250)) for _ in range(300)]
    for crowded_runs in (CROWDED_RUNS, 50):
        result = remove_repeated_passages(documents(list(enumerate(texts))), crowded_runs).orderBy("doc_id").collect()
        assert [(bytes(r["kept_bytes"]), r["n_spans"]) for r in result] == expected(texts)


def test_report_of_whole_documents(spark, documents, tmp_path):
    rng = random.Random(6)
    shared = "".join(rng.choice("abcdé ") for _ in range(400))
    texts = [shared, "before " + shared, "é" * 90, None, ""]
    documents(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    result = document_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text, (kept, n_spans) in zip(result, texts, expected(texts), strict=True):
        n_bytes = len((text or "").encode())
        assert row.asDict() == {
            "doc_id": row["doc_id"], "n_bytes": n_bytes, "n_removed": n_bytes - len(kept), "n_spans": n_spans,
            "kept_sha256": hashlib.sha256(kept).hexdigest(),
        }
