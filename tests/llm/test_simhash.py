import random

from screenlake.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups
from screenlake.llm.components import connected_components


def groups_of(prints, max_bits=4):
    """Component of each fingerprint when all pairs are compared."""
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits:
                root[find(a)] = find(b)
    return {frozenset(p for p in prints if find(p) == r) for r in {find(p) for p in prints}}


def test_links_equal_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(8)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))
    found = {}
    for r in connected_components(links).collect():
        found.setdefault(r["root"], set()).add(r["node"] % (1 << 64))
    single = prints - set().union(*found.values())
    assert {frozenset(g) for g in found.values()} | {frozenset([p]) for p in single} == groups_of(prints)


def test_documents(documents):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(4, long), (2, long.upper()), (7, None), (5, ""), (None, "  "), (9, "one word"), (9, "one word")]
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(documents(rows)).collect()}
    assert found == {(4, 2), (2, 2), (7, 5), (5, 5), (None, 5), (9, 9)}
    assert near_duplicate_groups(documents([])).count() == 0
    assert fingerprint(None) == 0
