import random

from screenlake.llm.decontamination import find_items


def test_equals_comparison_of_all_shingles(spark, documents):
    rng = random.Random(2)
    text = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(n)]
    items = [text(rng.randint(3, 60)) for _ in range(20)] + [text(n) for n in (1, 2, 3, 4)]
    rows = []
    for i in range(80):
        body, item = text(rng.randint(0, 400)), list(rng.choice(items))
        for _ in range(rng.randint(0, 3)):
            item[rng.randrange(len(item))] = "changed"
        at = rng.randint(0, len(body))
        rows.append((i, ", ".join(body[:at] + item + body[at:]).title()))
    rows += [(90, None), (91, ""), (None, " ".join(items[0] + items[1])), (1, rows[1][1])]
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None), (None, "")]

    def shingles(x, size):
        words = (x or "").lower().replace(",", "").split()
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    expected = set()
    for k, x in bench:
        size = min(5, len((x or "").split()))
        wanted = shingles(x, size) if size else set()
        expected |= {(i, k) for i, t in rows if wanted and len(wanted & shingles(t, size)) >= 0.8 * len(wanted)}
    found = find_items(documents(rows), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(expected) > 20
    assert find_items(documents([]), spark.createDataFrame(bench, "item_id long, text string")).count() == 0
