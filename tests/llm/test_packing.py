import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from screenlake.llm.packing import OpenSequences, WordTokenizer, default_tokenizer, pack


def test_round_trip(documents):
    texts = ["Hello, world! It's 42.", None, "", "a\x1fb c", "naïve Ünïcode ﬁ é é", "<|endoftext|> x", "word " * 5000, "word " * 5000]
    pieces = pack(documents(list(enumerate(texts))), default_tokenizer(), sequence_tokens=512).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(p["ids"]) == 4 * p["length"] and p["start"] == len(ids[p["doc_id"]]) // 4
        ids[p["doc_id"]] += p["ids"]
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(ids[i], dtype="<u4").tolist() == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert pack(documents([]), default_tokenizer()).count() == 0
    assert os.path.exists(default_tokenizer())


def test_words_give_the_ids_of_the_whole_text():
    words = WordTokenizer(default_tokenizer())
    texts = [
        "Hello, world. it's 3.14 ... ok., x", "J\u030c H\u0331x y", "<|ENDOFTEXT|> a <|endoftext|>", "é, è. ?, !. _, a_. b", "don't, 'S. x'll",
        "\u00a0x\u2003y z\u3000w", "ΣΑΣ, ς. İstanbul I\u0307", "²½, ٣. 1,000. x2", "a\n, b. \u0301c", "한글, 가. \u1112\u1161\u11ab", "Word!! word&&& WORD,*** 'word'",
        "BELEDİYESİ. İ, İ-x",
    ]
    for text in [*texts, " ".join(texts)]:
        assert words.encode([text]) == words._direct([text])


def test_fullest_sequence_closes_first():
    sequences = OpenSequences(capacity=10, limit=2)
    assert [sequences.place(n) for n in (6, 7, 3, 8, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    assert [sequences.place(n) for n in (9, 5, 2)] == [(3, 0), (4, 0), (2, 8)]
