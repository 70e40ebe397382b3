"""Spelling variants: rare words one letter away from a much more frequent one.

A permuterm index finds them.  Each word gets a mark at its end and is rotated
to start at every character.  A rotation without its last character stands for
the word with that character skipped: words that share it differ there only.
If it equals a whole rotation of another word, one character was inserted or
deleted.  So sorting all rotations brings every pair of neighbours together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlake.llm.tables import staged

#: Runs of letters that count as words: Latin without and with accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 6
MIN_COUNT = 5
#: A word's form is at least this many times as frequent.
MIN_RATIO = 5
#: Closes a word in its rotations; no word holds it.
END = "\0"

WHOLE, FIRST_OF_RUN, IN_RUN = 0, 1, 2


def text_words(df: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns and ``word``, one row per word of ``text``, with A-Z in lower case.

    Null and empty texts have no words.
    """
    found = df.select(*kept, F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    ascii_only = F.length("word") == F.octet_length("word")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", capitals, capitals.lower()))
    return found.select(*kept, lower.alias("word"))


def count_words(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough to compare."""
    long_enough = words.where(F.length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def rotations(counts: DataFrame) -> DataFrame:
    """All rotations of all words, as ``key``, ``role``, ``word`` and ``n``.

    The key is a whole rotation, or one without its last character.  Skipping
    any character of a run ("ll") gives the same shorter word, so only the
    first one stands for a deletion.
    """
    at = F.col("at")
    placed = counts.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    before = F.substring("word", F.lit(1), at)
    whole = F.concat(F.substring("word", at + 1, F.length("word")), F.lit(END), before)
    skipped = F.concat(F.substring("word", at + 1, F.length("word")), F.lit(END), F.substring("word", F.lit(1), at - 1))
    repeats = (at > 1) & (F.substring("word", at, F.lit(1)) == F.substring("word", at - 1, F.lit(1)))
    keys = F.array(
        F.struct(whole.alias("key"), F.lit(WHOLE).alias("role")),
        F.when(at > 0, F.struct(skipped.alias("key"), F.when(repeats, IN_RUN).otherwise(FIRST_OF_RUN).alias("role"))),
    )
    return placed.select("word", "n", F.explode(keys).alias("k")).where("k is not null").select("k.key", "k.role", "word", "n")


def neighbours(counts: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``nearest`` of each word that has neighbours.

    Neighbours differ by one inserted, deleted or replaced character.
    ``nearest`` holds the most frequent one as ``rank`` (its negative count)
    and ``word``; of equally frequent ones, the first in code-point order.  A
    group has at most one word per letter of the alphabet and one more.
    """
    group = Window.partitionBy("key").orderBy(F.desc("n"), "word").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    member = F.struct((-F.col("n")).alias("rank"), F.col("word").alias("word"))
    role = F.col("role")

    def of_role(condition: Column, place: int) -> Column:
        return F.nth_value(F.when(condition, member), place, True).over(group)

    scanned = rotations(counts).select(
        "word", "role",
        of_role(role != WHOLE, 1).alias("best"), of_role(role != WHOLE, 2).alias("second"),
        of_role(role == FIRST_OF_RUN, 1).alias("longer"), of_role(role == WHOLE, 1).alias("shorter"),
        F.count_if(role != WHOLE).over(group).alias("replaced"), F.count_if(role == FIRST_OF_RUN).over(group).alias("grown"),
    )
    other = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    near = scanned.select(
        "word",
        F.when(role == WHOLE, F.col("grown"))
        .when((role == FIRST_OF_RUN) & F.col("shorter").isNotNull(), F.col("replaced"))
        .otherwise(F.col("replaced") - 1).alias("n_near"),
        F.when(role == WHOLE, F.col("longer")).when(role == FIRST_OF_RUN, F.least(other, "shorter")).otherwise(other).alias("nearest"),
    )
    return near.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each ``word`` of ``forms``.

    Every round doubles the steps that a word has gone.  Counts grow along a
    chain, so there are few rounds and no circles.
    """
    reached = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        reached = staged(reached, "word-roots")
        if not reached.where("moved").head(1):
            return reached.select("word", "root")
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )


def group_variants(counts: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every counted word.

    ``counts`` has each ``word`` once, with its count ``n``.  ``form`` is the
    most frequent neighbour if it is ``min_ratio`` times as frequent, or else
    null; ``root`` follows the forms to the last.  An empty table gives none.
    """
    if min_ratio <= 1:
        raise ValueError("forms must be more frequent than their variants")
    counts = staged(counts.select("word", "n"), "word-counts")
    frequent = -F.col("nearest.rank") >= min_ratio * F.col("n")
    joined = counts.join(neighbours(counts), "word", "left").select(
        "word", F.when(frequent, F.col("nearest.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("nearest.rank")).alias("form_n"),
    )
    joined = staged(joined, "word-forms")
    roots = last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
