import corpus_pipeline
from corpus_pipeline import drop_lines_seen_before


def line(name):
    return " ".join(f"{name}{k}" for k in range(12))


def test_documents_keep_what_is_left_of_them(spark, documents):
    rows = [
        (1, "\n".join(map(line, "abc"))),
        (2, "\n".join(map(line, "abcd"))),
        (3, "\n".join(map(line, "de"))),
        (4, "\n".join(map(line, "ab")) + "\n "),
    ]
    left = drop_lines_seen_before(spark, documents(rows), "").collect()
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in left} == {
        1: (rows[0][1], len(rows[0][1])), 2: (line("d"), len(line("d"))), 3: (line("e"), len(line("e")))
    }


def rows_of(docs):
    return {r["doc_id"]: r for r in docs.collect()}


def test_good_texts_stay_with_all_their_columns(spark, documents):
    rows = [(i, f"{line('menu')}\n{line(f'a{i}')}\n{line(f'b{i}')}\n{line(f'c{i}')}\n{line(f'd{i}')}") for i in range(30)]
    rows += [(100, "too short"), (101, None), (102, ""), (103, "again and " * 40)]
    left = corpus_pipeline.keep_good_texts(spark, documents(rows), "")
    assert left.columns == documents([]).columns
    found = rows_of(left)
    assert found.keys() == set(range(30))
    assert found[4]["text"] == rows[4][1].split("\n", 1)[1] and found[4]["n_chars"] == len(found[4]["text"])
    assert [found[4][c] for c in ("_key", "_hash", "common", "key", "row", "id")] == ["y", "h", "c", "k", "r", "i"]


def test_one_of_near_duplicates_stays(spark, documents):
    rows = [(3, line("x") * 9), (1, line("x") * 9), (1, line("x") * 9), (2, line("y") * 9), (7, None), (5, ""), (1, line("z") * 9)]
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(rows), "")
    assert left.columns == documents([]).columns
    assert sorted((r["doc_id"], r["text"], r["_key"]) for r in left.collect()) == sorted(
        (i, t, "y") for i, t in [(1, line("x") * 9), (1, line("z") * 9), (2, line("y") * 9), (5, "")]
    )


def test_stages_follow_each_other(spark, documents, tmp_path):
    """Documents made up for the test: two copies, a benchmark item, a short text and two clean ones."""
    text = lambda name: "\n".join(line(f"{name}{k}") for k in "pqrs")
    rows = [(1, text("one")), (2, text("one") + " more"), (3, text("two") + "\n" + line("item")), (4, "short"), (5, text("three")), (6, None)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, line("item"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed) == [1, 5]
    assert [r["length"] > 50 for r in packed] == [True, True]
    documents([]).write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(str(tmp_path / "empty" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
