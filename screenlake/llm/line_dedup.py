"""Repeated lines across documents: equal ones by hash, near-identical ones by a deletion-neighbourhood join.

Two lines are near-identical if one word replaced, added or removed turns one
into the other.  Each line emits its variants with one word left out as hashed
keys; lines within the bound share a key.  Of near-identical lines the
earliest stays.  Equal lines of any length are found by the hash of their words.

Variants are many, so only lines that could have a partner emit them: one edit
leaves the first or the second half of a line as it was, and most lines share
neither half with any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.key_filter import with_partner_flag
from screenlake.llm.tables import carried, read_table, restored, staged, without

#: Shorter lines are only compared for equality: one word more or less changes what they say.
MIN_WORDS = 8


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def _placed_hash(word: Column, place: Column) -> Column:
    return F.xxhash64(word, place.cast("int"))


def _lines(df: DataFrame, id_column: str) -> DataFrame:
    """One row per line that has a word.

    ``at`` orders lines by document and place.  ``line`` identifies the
    line's words; ``halves`` has the hashes of its beginnings and ends that
    an edit can leave alone, and is empty under ``MIN_WORDS`` words.
    """
    numbered = df.select(
        F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "text")
    )
    # Splitting at a single space is fast; few lines hold other white space.
    text = F.when(F.col("text").rlike(r"[\x09-\x0D]"), F.translate("text", "\t\x0b\x0c\r", "    ")).otherwise(F.col("text"))
    split = numbered.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.struct("id", "text_hash", "place").alias("at"), F.array_remove(F.split(F.lower(text), " "), "").alias("words")
    )
    n = F.size("words")

    def half(size: Column) -> list[Column]:
        return [F.xxhash64(F.slice("words", 1, size), size), F.xxhash64(F.slice("words", n - size + 1, size), -size)]

    # An even number of words, at most half of them; lines of neighbouring lengths mostly agree on it.
    size = (2 * F.floor((n - 1) / 4)).cast("int")
    shorter = F.when(n % 4 == 1, F.array(*half(size - 2))).otherwise(F.array().cast("array<long>"))
    halves = F.when(n >= MIN_WORDS, F.concat(F.array(*half(size)), shorter)).otherwise(F.array().cast("array<long>"))
    return split.select("at", "words", F.xxhash64("words").alias("line"), halves.alias("halves"))


def _agreeing(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal, ``b`` being no longer than ``a``."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1)


def near_identical_lines(lines: DataFrame) -> DataFrame:
    """The distinct lines that have an earlier near-identical one.

    ``lines`` has ``line``, its ``words`` and its first place ``at``, each
    line once.  A group of lines that differ in the same word is compared
    with its earliest member only, which suffices for all of them.

    A line has as many variants as words, so these only carry hashes and the
    line's name.  The words of lines with equal variants are compared afterwards.
    """
    hashed = lines.select(
        "line", "at", F.size("words").alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("plain"),
        F.transform("words", _placed_hash).alias("placed"),
    )
    summed = hashed.select("*", _xor(F.col("plain")).alias("bag"), _xor(F.col("placed")).alias("whole"))

    # One word replaced: the same place left out gives the same rest.
    left_out = summed.select("line", "at", "n", "whole", F.posexplode("placed").alias("place", "word"))
    left_out = left_out.select("line", "at", F.xxhash64("n", "place", F.col("whole").bitwiseXOR(F.col("word"))).alias("key"))
    earliest = left_out.groupBy("key").agg(F.min(F.struct("at", "line")).alias("first"), F.count("*").alias("members"))
    earliest = staged(earliest.where("members > 1").drop("members"), "shared-variants")
    shared = with_partner_flag(left_out, earliest, "key", "open").where("open").join(earliest, "key")
    replaced = shared.where(F.col("first.at") < F.col("at")).select("line", F.col("first.line").alias("other"), F.col("line").alias("later"))

    # One word added or removed: a variant of the longer line is the shorter line, as a bag of words.
    shorter = summed.select(F.col("line").alias("other"), F.col("at").alias("other_at"), F.xxhash64("n", "bag").alias("key"))
    longer = summed.select("line", "at", "n", "bag", F.explode(F.array_distinct("plain")).alias("word"))
    longer = longer.select("line", "at", F.xxhash64(F.col("n") - 1, F.col("bag").bitwiseXOR(F.col("word"))).alias("key"))
    grown = with_partner_flag(longer, shorter, "key", "open").where("open").join(shorter, "key")
    later = F.when(F.col("other_at") < F.col("at"), F.col("line")).otherwise(F.col("other"))
    pairs = replaced.union(grown.select("line", "other", later.alias("later"))).distinct()

    others = lines.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    compared = pairs.join(lines.select("line", "words"), "line").join(others, "other")
    start = _agreeing(F.col("words"), F.col("other_words"))
    end = _agreeing(F.reverse("words"), F.reverse("other_words"))
    return compared.where(start + end >= F.size("words") - 1).select(F.col("later").alias("line")).distinct()


def drop_repeated_lines(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``df`` with ``text`` freed of repeated lines, ``n_lines`` and ``n_dropped``.

    A line goes if the same words stand earlier: in a document with a lesser
    id, or further up in the same one.  From eight words on, it also goes if
    words one edit away do.  Case and white space don't matter; lines without
    words stay.  Null and empty texts
    pass unchanged with no lines dropped.  Rows with equal id and text are
    one document and all keep the same lines.  Columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    lines = staged(_lines(df, id_column).drop("words"), "lines")
    distinct = lines.groupBy("line").agg(
        F.min("at").alias("first"), F.count("*").alias("times"), F.first("halves").alias("halves")
    )
    distinct = staged(distinct, "distinct-lines")
    halves = distinct.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    partnered = halves.join(shared, "half").select("line").distinct()
    firsts = staged(distinct.join(partnered, "line", "left_semi").select("line", F.col("first").alias("at")), "partnered-lines")

    names = without(df, "n_lines", "n_dropped").columns
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("of_hash"))

    def documents_of(places: DataFrame) -> DataFrame:
        return places.select(F.col("at.id").alias("of"), F.col("at.text_hash").alias("of_hash"))

    holders = documents_of(firsts).distinct()
    keys = holders.select(F.xxhash64("of", "of_hash").alias("key"))
    texts = df.select(F.col(id_column).alias("id"), "text", F.xxhash64("text").alias("hash")).withColumn("key", F.xxhash64("id", "hash"))
    texts = with_partner_flag(texts, keys, "key", "open").where("open").join(holders, same, "left_semi")
    first = (F.col("line") == F.col("known")) & F.col("at").eqNullSafe(F.col("first"))
    known = firsts.select(F.col("line").alias("known"), F.col("at").alias("first"))
    candidates = with_partner_flag(_lines(texts, "id"), known.select(F.col("known").alias("line")), "line", "open")
    candidates = candidates.where("open").select("line", "at", "words").join(known, first, "left_semi")
    near = near_identical_lines(staged(candidates.dropDuplicates(["line"]), "candidate-lines"))

    repeated = distinct.join(near.withColumn("near", F.lit(True)), "line", "left").where("times > 1 or near")
    repeated = staged(repeated.select("line", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated-lines")
    lines = with_partner_flag(lines.select("line", "at"), repeated, "line", "open").where("open").drop("open")
    dropped = lines.join(repeated, "line").where(F.col("near") | (F.col("first") < F.col("at")))
    dropped = dropped.groupBy(F.col("at.id").alias("of"), F.col("at.text_hash").alias("of_hash"))
    dropped = staged(dropped.agg(F.collect_set("at.place").alias("dropped")), "dropped-lines")

    # Documents that lose nothing need no join.
    rows = df.select(carried(df, "text"), F.col(id_column).alias("id"), "text", F.xxhash64("text").alias("hash"))
    rows = rows.withColumn("key", F.xxhash64("id", "hash"))
    marked = with_partner_flag(rows, dropped.select(F.xxhash64("of", "of_hash").alias("key")), "key", "open")
    joined = marked.where("open").join(dropped, same, "left").drop("of", "of_hash")
    joined = joined.unionByName(marked.where("not open").withColumn("dropped", F.lit(None).cast("array<int>")))
    all_lines = F.split("text", "\n")
    left = F.array_join(F.filter(all_lines, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left)
    cleaned = joined.select(
        "row", text.alias("text"),
        F.coalesce(F.size(all_lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("dropped").isNotNull(), F.size("dropped")), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return cleaned.select(*restored(names, text=F.col("text")), "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text after line de-duplication, with how many lines it had and lost."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_dropped")
