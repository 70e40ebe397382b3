import random

from screenlake.llm.line_dedup import drop_repeated_lines


def near(a, b):
    """One word replaced, added or removed at most, by brute force."""
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(rows):
    """What is left of each text when every line is compared with all earlier ones."""
    seen, out = [], {}
    for i, text in sorted(r for r in rows if r[1]):
        kept = []
        for line in text.split("\n"):
            words = line.lower().split()
            repeated = words in seen or len(words) >= 8 and any(len(s) >= 8 and near(words, s) for s in seen)
            seen.append(words)
            if not repeated:
                kept.append(line)
        out[i] = "\n".join(kept)
    return out


def test_equals_comparison_of_all_lines(documents):
    rng = random.Random(3)
    base = [[rng.choice("abcdefghij") * 3 for _ in range(rng.randint(6, 14))] for _ in range(25)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(words))
            rng.choice([lambda: words.pop(at), lambda: words.insert(at, "new"), lambda: words.__setitem__(at, "other")])()
        return " ".join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 6)))) for i in range(60)]
    result = drop_repeated_lines(documents(rows)).collect()
    assert {r["doc_id"]: r["text"] for r in result} == expected(rows)
    assert sum(r["n_dropped"] for r in result) > 20


def test_odd_rows(documents):
    line = "one two three four five six seven eight"
    rows = [(None, line), (1, None), (2, ""), (3, line), (3, line), (4, "short line\nshort line")]
    result = sorted((r["doc_id"] or 0, r["text"] or "", r["n_dropped"]) for r in drop_repeated_lines(documents(rows)).collect())
    assert result == [(0, line, 0), (1, "", 0), (2, "", 0), (3, "", 1), (3, "", 1), (4, "short line", 1)]
    assert drop_repeated_lines(documents([])).count() == 0


def test_short_and_tabbed_lines_repeat_too(documents):
    tabbed = "one\ttwo\tthree\tfour\tfive\tsix\tseven\teight"
    rows = [(1, f"All rights reserved.\n\n{tabbed}\nend"), (2, f"all  rights reserved.\n\n{tabbed} nine\nmine"), (3, "all rights\nEND\r")]
    result = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in drop_repeated_lines(documents(rows)).collect()}
    assert result == {1: (rows[0][1], 0), 2: ("\nmine", 2), 3: ("all rights", 1)}


def test_very_long_lines(documents):
    words = [f"w{i}" for i in range(50_000)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:30_000], "new", *words[30_001:]])), (3, " ".join(words[1:])), (4, " ".join(words[2:-2]))]
    result = {r["doc_id"]: r["n_dropped"] for r in drop_repeated_lines(documents(rows)).collect()}
    assert result == {1: 0, 2: 1, 3: 1, 4: 0}
