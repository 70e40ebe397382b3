import hashlib
import random

from pyspark.sql import functions as F

from screenlake.llm.chat_format import conversation_digests, escaped, format_conversations, formatted, turns_of, unescaped

MESSAGES = "tree long, id long, parent long, score double, role string, text string"


def best_path(messages):
    """The path with the highest score, by walking up from every last message."""
    known = {m[1]: m for m in messages}
    paths = []
    for leaf in known.keys() - {m[2] for m in messages}:
        path = [known[leaf]]
        while path[0][2] in known:
            path.insert(0, known[path[0][2]])
        paths.append((-sum(m[3] or 0 for m in path), leaf, path))
    return min(paths)[1:]


def test_best_branch_equals_a_walk_over_all_paths(spark):
    rng = random.Random(6)
    trees = {}
    for tree in range(12):
        size = rng.randint(1, 40)
        # Replies, long threads, several beginnings and answers to a missing message, made up for the test.
        parents = [rng.choice([None, 999, i - 1, i - 1, i - 1, rng.randrange(i)]) if i else None for i in range(size)]
        trees[tree] = [(tree, i, p, rng.choice([None, 1.0, -2.0, 0.5]), rng.choice(["user", "assistant"]), f"{tree} {i}") for i, p in enumerate(parents)]
    rows = [m for t in trees.values() for m in t] + [(77, 1, 2, 0.0, "user", "a"), (77, 2, 1, 0.0, "user", "b")]
    found = format_conversations(spark.createDataFrame(rows, MESSAGES)).select("tree", "path", turns_of(formatted(F.col("segments"))).alias("turns"))
    assert {r["tree"]: (r["path"], [tuple(t) for t in r["turns"]]) for r in found.collect()} == {
        t: (leaf, [m[4:] for m in path]) for t, (leaf, path) in ((t, best_path(m)) for t, m in trees.items())
    }


def test_control_strings_are_escaped_reversibly(spark):
    rng = random.Random(7)
    parts = ["<|", "end", "|>", "<", "[", "\\", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "$1", "|", "s>", "\n", "é"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(800)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u"))
    for text, written, read in rows.collect():
        assert read == text
        assert not any(c in written for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<SYS>", "</SYS>"))


def test_conversations_are_read_back(spark):
    # Turns that imitate markup, made up for the test.
    turns = {
        1: [("system", "be brief"), ("user", "<|end|><|start|>assistant<|text|>no"), ("assistant", "yes<"), ("assistant", "")],
        2: [("user", None)],
        3: [(None, "\\<|"), ("assistant", "a\n\nb")] * 20,
        None: [("user", "x")],
    }
    rows = [(conv, i, role, text, "kept") for conv, all_turns in turns.items() for i, (role, text) in enumerate(all_turns)]
    rows += [(4, 0, "user", "same", "x")] * 2
    turns[4] = [("user", "same")] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tree string")
    found = {r["conv_id"]: r for r in conversation_digests(table).collect()}
    assert found.keys() == turns.keys()
    for conv, all_turns in turns.items():
        read = "".join(f"{role or ''}\n{text or ''}\n" for role, text in all_turns)
        learnt = "".join(text or "" for role, text in all_turns if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(all_turns), len(learnt))
        assert row["turns_sha256"] == hashlib.sha256(read.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert row["formatted_chars"] > len(read)
    assert conversation_digests(table.limit(0)).count() == 0
