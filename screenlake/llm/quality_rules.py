"""Quality rules: word counts of each text, and lines that a host repeats.

A line that very many documents of one host share (menus, notices, licence
lines) says nothing about the document.  Such lines are removed, and a
document of which little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.key_filter import with_partner_flag
from screenlake.llm.tables import carried, read_table, restored, staged, without
from screenlake.llm.words import lines_with_words, shingle_hashes, words

WINDOW_WORDS = 8
#: A text with fewer words is rejected.
MIN_WORDS = 20
#: So is one with a larger percentage of its words in repeated windows.
MAX_REPEATED_PERCENT = 30
#: A line is common if more documents of its host hold it than both of these allow.
COMMON_DOCUMENTS = 20
COMMON_SHARE = 0.01
#: A document must keep this share of its characters once common lines are gone.
MIN_OWN_SHARE = 0.2
#: Copies agree in these shares of all their word pairs, and of those outside frequent lines.
COPY_SHARE = 0.8
COPY_OWN_SHARE = 0.5
#: Parts of a text's sketch; copies agree in at least one of them.
SKETCH_PARTS = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and white space."""
    return F.xxhash64(F.lower(F.regexp_replace(line, r"\s+", " ")))


def with_measures(df: DataFrame) -> DataFrame:
    """``df`` and the counts that need only the text itself.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words
    in 8-word windows that occur twice or more) and ``base_failed``.
    """
    kept = without(df, *MEASURES, "_words", "_lines", "_hashes", "_windows", "_sorted").columns
    kept = [F.col(f"`{c}`") for c in kept]
    text = F.coalesce("text", F.lit(""))
    split = df.select(*kept, words(F.col("text")).alias("_words"), lines_with_words(F.col("text")).alias("_lines"))
    counted = split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    counts = [F.col(c) for c in MEASURES[:4]]
    windows = counted.select(*kept, *counts, shingle_hashes(F.col("_hashes"), WINDOW_WORDS).alias("_windows"))
    # Only texts that repeat a window need the sort that tells where.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    located = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windows.select(*kept, *counts, F.when(repeats, located).alias("_sorted"))
    found = F.col("_sorted")
    like_next = F.zip_with(found, F.slice(found, 2, F.size(found)), lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False)))
    like_last = F.concat(F.array(F.lit(False)), like_next)
    either = F.zip_with(F.zip_with(found, like_next, lambda x, m: F.struct(x["i"].alias("i"), m.alias("m"))), like_last,
                        lambda x, m: F.when(x["m"] | m, x["i"]))
    again = F.filter(either, lambda i: i.isNotNull())
    covered = F.aggregate(
        F.sort_array(again),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW_WORDS - F.greatest(acc["end"], i)).alias("n"), (i + WINDOW_WORDS).alias("end")
        ),
        lambda acc: acc["n"],
    )
    measured = ordered.select(*kept, *counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed)


def _word_pairs(lines: Column) -> Column:
    """Distinct hashes of each word with the next one of its line; a last word stands alone."""

    def pairs(line: Column) -> Column:
        found = words(F.lower(line))
        return F.zip_with(found, F.slice(found, 2, F.size(found)), lambda a, b: F.hash(a, b))

    return F.array_distinct(F.flatten(F.transform(lines, pairs)))


def near_copies(texts: DataFrame, holders: DataFrame) -> DataFrame:
    """``page`` and ``original`` of each text that nearly equals one with a lesser ``page``.

    ``texts`` has ``page``, ``host`` and ``text``; ``holders`` the ``frequent``
    lines of the pages to compare.  Candidates agree in a part of their MinHash
    sketch, which is made while scanning the texts.  Only candidates are
    shuffled with their words, and each is compared with the first text of that
    part only.  Texts that agree in frequent lines but not in their own are no
    copies, however long the frequent lines are.
    """
    held = with_partner_flag(texts, holders, "page", "held").where("held")
    pairs = held.select("page", "host", _word_pairs(lines_with_words(F.col("text"))).alias("every"))
    least = [F.array_min(F.transform("every", lambda x, seed=i: F.xxhash64(x, F.lit(seed)))) for i in range(2 * SKETCH_PARTS)]
    sketches = pairs.select("page", "host", F.array(*least).alias("least"))
    parts = [F.xxhash64("host", F.lit(i), F.slice("least", 2 * i + 1, 2)) for i in range(SKETCH_PARTS)]
    parts = staged(sketches.select("page", F.explode(F.array(*parts)).alias("part")).distinct(), "sketch-parts")
    firsts = parts.groupBy("part").agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = staged(parts.join(firsts, "part").where("original < page").select("page", "original").distinct(), "copy-candidates")

    wanted = pairs.select("page").union(pairs.select("original")).distinct()
    found = with_partner_flag(texts.select("page", "text"), wanted, "page", "wanted").where("wanted").drop("wanted")
    found = found.dropDuplicates(["page"]).join(wanted, "page", "left_semi").join(holders, "page")
    lines = found.select("page", "frequent", lines_with_words(F.col("text")).alias("lines"))
    words = staged(lines.select(
        "page",
        _word_pairs(F.filter("lines", lambda x: ~F.array_contains("frequent", _line_hash(x)))).alias("own"),
        _word_pairs(F.filter("lines", lambda x: F.array_contains("frequent", _line_hash(x)))).alias("shared"),
    ), "word-pairs")
    every = F.concat("own", "shared")
    first = words.select(F.col("page").alias("original"), F.col("own").alias("first_own"), every.alias("first_every"))
    compared = pairs.join(words.select("page", "own", every.alias("every")), "page").join(first, "original")

    def mostly_in(part: str, other: str, share: float) -> Column:
        return F.size(F.array_except(part, other)) <= (1 - share) * F.size(part)

    near = (
        mostly_in("own", "first_every", COPY_OWN_SHARE) & mostly_in("first_own", "every", COPY_OWN_SHARE)
        & mostly_in("every", "first_every", COPY_SHARE) & mostly_in("first_every", "every", COPY_SHARE)
    )
    return compared.where(near).groupBy("page").agg(F.min("original").alias("original"))


def common_lines(df: DataFrame, id_column: str, host_column: str) -> DataFrame:
    """The common lines of each document: ``id``, ``text_hash``, ``common`` hashes and ``common_chars``.

    Every distinct document of a host that holds a line counts.  Equal and
    nearly equal texts are one document.  So a group of copies doesn't make
    its own lines common, and is left to near-duplicate removal.
    """
    lines = F.transform(
        lines_with_words(F.col("text")), lambda x: F.struct(_line_hash(x).alias("line"), F.length(x).alias("chars"))
    )
    host = F.col(host_column)
    page = F.xxhash64(host.isNull(), host, F.xxhash64("text")).alias("page")
    documents = staged(
        df.select(
            F.col(id_column).alias("id"), host.alias("host"), F.xxhash64("text").alias("text_hash"), page,
            F.array_distinct(lines).alias("lines"),
        ),
        "lines",
    )
    occurrences = documents.select("id", "host", "text_hash", "page", F.inline("lines"))
    limits = documents.groupBy("host").agg(
        F.greatest(F.lit(COMMON_DOCUMENTS), F.count("*") * COMMON_SHARE).alias("limit")
    )

    def above_limit(counts: DataFrame) -> DataFrame:
        return counts.join(limits.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of"))).where(
            F.col("n") > F.col("limit")
        ).select(F.col("host").alias("common_host"), F.col("line").alias("common_line"))

    # Copies only lower a count, so they are sought among the holders of frequent lines.
    same_line = (F.col("line") == F.col("common_line")) & F.col("host").eqNullSafe(F.col("common_host"))
    frequent = staged(above_limit(occurrences.groupBy("host", "line").agg(F.count("*").alias("n"))), "frequent-lines")
    shared = staged(occurrences.join(frequent, same_line).drop("common_host", "common_line"), "shared-lines")
    holders = staged(shared.groupBy("page").agg(F.collect_set("line").alias("frequent")), "holders")
    copies = staged(near_copies(df.select(page, host.alias("host"), "text"), holders), "near-copies")
    distinct = shared.select("host", "line", "page").distinct().join(copies, "page", "left")
    counts = distinct.groupBy("host", "line").agg(F.count_distinct(F.coalesce("original", "page")).alias("n"))
    common = shared.join(staged(above_limit(counts), "common-lines"), same_line)
    return (
        common.select("id", "text_hash", "line", "chars").distinct().groupBy("id", "text_hash")
        .agg(F.collect_set("line").alias("common"), F.sum("chars").alias("common_chars"))
    )


def apply_quality_rules(df: DataFrame, id_column: str = "doc_id", host_column: str = "source") -> DataFrame:
    """``df`` with its measures, ``clean_text`` and the verdict ``kept``.

    ``clean_text`` lacks the lines common on the document's host.  ``kept`` is
    false if ``base_failed``, or if less than a fifth of the characters are
    left.  A null text has no words and fails; rows without a host form one
    host; a repeated row gets the same verdict.  Columns named like an added one are replaced.
    """
    common = common_lines(df, id_column, host_column).withColumnsRenamed({"id": "of", "text_hash": "of_hash"})
    names = without(df, *MEASURES, "clean_text", "kept").columns
    chars = F.aggregate(lines_with_words(F.col("text")), F.lit(0), lambda n, x: n + F.length(x))
    rows = df.select(carried(df, "text"), F.col(id_column).alias("id"), "text", F.xxhash64("text").alias("hash"), chars.alias("chars"))
    joined = with_measures(rows).join(common, F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("of_hash")), "left")
    own_lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", _line_hash(x)))
    clean = F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(own_lines, "\n"))
    left = F.col("chars") - F.coalesce("common_chars", F.lit(0))
    kept = ~F.col("base_failed") & (left >= MIN_OWN_SHARE * F.col("chars"))
    judged = joined.select("row", "text", *MEASURES, clean.alias("clean_text"), kept.alias("kept"))
    return judged.select(*restored(names, text=F.col("text")), *MEASURES, "clean_text", "kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents")).select("doc_id", *MEASURES, "kept")
