import random
import re
from collections import Counter

import pytest

from screenlake.llm.spelling import count_words, group_variants, text_words


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_of(counts, ratio=5):
    rows = {}
    for word, n in counts.items():
        found = [w for w in counts if near(word, w)]
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        rows[word] = [form, None, n, len(found), form and counts[form]]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: tuple(r) for w, r in rows.items()}


def test_equals_comparison_of_all_words(spark, documents):
    rng = random.Random(3)
    words = ["balloon", "ballon", "baloon", "Bälloon", "ÀRBOLES", "arboles", "aaaaaa", "aaaaaaa", "aaabaaa"]
    words += ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(60)]
    drawn = [rng.choice(words[: 2 + i % len(words)]) for i in range(9000)] + ["balloon"] * 900 + ["ballo0n"] * 9
    rows = [(i, " ".join(drawn[i::40])) for i in range(40)] + [(50, None), (51, ""), (52, "balloon,BALLOON;balloon"), (52, "balloon")]
    counts = Counter()
    for _, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda c: c[0].lower(), word)] += 1
    expected = variants_of({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    found = group_variants(count_words(text_words(documents(rows)))).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert len(found) == len(expected) and any(r[0] for r in expected.values())


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdef": 5, "abcdeg": 25, "abcdgg": 125, "abcggg": 625, "abgggg": 3125, "agggggg": 3, "zzzzzz": 7}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == variants_of(counts)


def test_no_words_give_no_rows(spark, documents):
    assert group_variants(count_words(text_words(documents([(1, None)])))).count() == 0
    with pytest.raises(ValueError):
        group_variants(spark.createDataFrame([], "word string, n long"), min_ratio=1)
