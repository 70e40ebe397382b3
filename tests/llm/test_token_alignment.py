import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from screenlake.llm.token_alignment import align_texts, byte_values, document_alignment, text_key


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens(text, byte_level, pieces):
    """Both token lists as ``(id, bytes)``, or none if they don't give back the text."""
    values, data = byte_values(), b" " + text.encode()
    encoded = byte_level.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(values[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    return (a, b) if b"".join(x for _, x in a) == data == b"".join(x for _, x in b) else ([], [])


def ends(side):
    at, out = 0, []
    for _, data in side:
        at += len(data)
        out.append(at)
    return out


def compared(texts, paths):
    """The measures of each text, by looking at every pair of tokens."""
    byte_level, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    linked, counts = [], Counter()
    for text in texts:
        a, b = tokens(text, byte_level, pieces) if text else ([], [])
        links = [(i, j) for (i, _), p in zip(a, ends(a)) for (j, _), q in zip(b, ends(b)) if p == q]
        groups, starts = [], [0, *sorted(set(ends(a)) & set(ends(b)))]
        for start, end in zip(starts, starts[1:]):
            sides = [",".join(str(i) for (i, _), at in zip(side, ends(side)) if start < at <= end) for side in (a, b)]
            groups.append("|".join(sides))
        linked.append((a, b, groups, links))
        counts.update(links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for a, b, groups, links in linked
    ]


def test_equals_comparison_of_all_tokens(spark, documents, paths):
    rng = random.Random(4)
    alphabets = ["abcdefghij  \n", "ÀÉñß ", "日本語中文", "😀​ \t ", "0123456789.,-"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += ["The quick brown fox."] * 9 + ["</s> <|endoftext|> <s>", "a ▁ mark", " ", "x", None, "", "word " * 3000]
    rows = list(enumerate(texts)) + [(None, "x"), (1, texts[1])]
    docs = documents(rows)
    found = {bytes(r["key"]): r for r in align_texts(docs, *paths).collect()}
    expected = compared([t for _, t in rows], paths)
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    keys = [k[0] and bytes(k[0]) for k in docs.select(text_key(docs["text"])).collect()]
    none = dict.fromkeys(columns, 0) | {"groups": ""}
    assert [tuple(found.get(k, none)[c] for c in columns) for k in keys] == expected
    assert sum(e[0] == 0 for e in expected) == 3  # null, empty, and the text with a mark that stands for a space


def test_every_document_has_a_row(spark, documents, tmp_path):
    documents([(1, "same text"), (2, "same text"), (3, None), (4, "")]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in document_alignment(spark, str(tmp_path)).collect()}
    assert found[1][1:] == found[2][1:] and found[1]["n_links"] > 0 and len(found[1]["groups_sha256"]) == 64
    assert tuple(found[3][1:]) == tuple(found[4][1:]) == (0, 0, 0, 0, 0, 0, "")
