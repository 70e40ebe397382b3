import re
from collections import Counter

from screenlake.llm.quality_rules import MEASURES, apply_quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def own(i, n=30):
    return " ".join(f"w{i}x{k}"[::-1] for k in range(n))


def test_measures(documents):
    texts = [None, "", "a b c\x0bd\r\n", "x # y\n\nx # y\n", "nd " * 50, own(1) + "\n" + own(1, 9), own(2), own(2), "é" * 9000]
    result = apply_quality_rules(documents([(i % 7, t) for i, t in enumerate(texts)])).collect()
    found = Counter((r["doc_id"], *[r[m] for m in MEASURES]) for r in result)
    assert found == Counter((i % 7, *measures(t)) for i, t in enumerate(texts))
    assert apply_quality_rules(documents([])).count() == 0


def test_common_lines_go_and_depleted_documents_fail(documents):
    menu = own("menu", 30)
    pages = [(i, f"{menu}\n{own(i, 60)}") for i in range(60)]
    empty = [(100, menu + "\nsee you")]
    copies = [(200 + i, "\n".join([own("c", 25), own("d", 25), own("e", 25) + f" {i}x"])) for i in range(60)]
    result = {r["doc_id"]: r for r in apply_quality_rules(documents(pages + empty + copies)).collect()}
    assert {i for i, r in result.items() if not r["kept"]} == {100}
    assert result[5]["clean_text"] == own(5, 60)
    assert result[205]["clean_text"] == copies[5][1]


def test_notice_that_is_most_of_every_page_is_common(documents):
    notice = own("notice", 60)
    pages = [(i, f"{notice}\n{own(i, 10)}") for i in range(60)]
    # Each copy has a word changed in another one of its lines.
    article = [own(f"article{k}", 12) for k in range(30)]
    copies = [(100 + i, "\n".join(x + " new" * (k == i % 30) for k, x in enumerate(article))) for i in range(60)]
    result = {r["doc_id"]: r for r in apply_quality_rules(documents(pages + copies)).collect()}
    assert {i for i, r in result.items() if not r["kept"]} == set(range(60))
    assert all(result[i]["clean_text"] == own(i, 10) for i in range(60))
    assert all(result[i]["clean_text"] == text for i, text in copies)
