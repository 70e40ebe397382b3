"""Reply trees as training conversations.

Messages answer each other and branch where one has several replies.  Every
path from a first message to one without a reply is a possible conversation.
Self-joins find them: each round doubles the distance that a message looks up
the tree, so even very long threads take few.  The best branches of each tree
are then written as one conversation each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.llm.tables import read_table, staged

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Role whose texts a model learns to write.
TRAINED_ROLE = "assistant"

#: What may follow a bracket to make a control string, of this template or of others in use.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every control string; those with backslashes already get one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def look_up(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestors at distances of 1, 2, 4 and so on, and the messages without a reply with their path's score.

    ``messages`` has ``tree``, ``id``, ``parent`` and ``score``.  Each table of
    the list has ``tree``, ``id`` and ``up``, for messages that have an
    ancestor that far only.  So each round joins fewer messages than the one
    before it.  The second result has ``tree``, ``id`` and ``total``.  Messages
    that answer each other in a circle reach no first message and are left out of it.
    """
    ids = messages.select("tree", F.col("id").alias("up"), F.lit(True).alias("known"))
    first = messages.select("tree", "id", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"))
    # An answer to a missing message starts a conversation.
    first = first.join(ids, ["tree", "up"], "left")
    reached = staged(first.select("tree", "id", F.when(F.col("known"), F.col("up")).alias("up"), "total"), "replies")
    answered = reached.select("tree", F.col("up").alias("id")).where("id is not null").distinct()
    tables, done, n_messages = [], [reached.where("up is null")], reached.count()
    while 2 ** len(tables) <= n_messages:
        going = reached.where("up is not null")
        if not going.head(1):
            break
        tables.append(going.select("tree", "id", "up"))
        known = reduce(DataFrame.union, [going, *done])
        further = known.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        doubled = going.join(further, ["tree", "up"])
        reached = staged(doubled.select("tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total")), "replies")
        done.append(reached.where("up is null"))
    ends = reduce(DataFrame.union, done).join(answered, ["tree", "id"], "left_anti")
    return tables, ends.select("tree", "id", "total")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the best ``branches`` paths of each tree.

    Paths with a higher total score come first; of equal ones, that with the
    lesser last ``id``.  Returns ``tree``, ``path`` (the id of its last message),
    ``id`` and ``behind``, the number of messages after it.
    """
    tables, ends = look_up(messages)
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "id")
    chosen = ends.withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches)
    members = staged(chosen.select("tree", F.col("id").alias("path"), "id", F.lit(0).cast("long").alias("behind")), "path-ends")
    for i in reversed(range(len(tables))):
        above = members.join(tables[i], ["tree", "id"])
        above = above.select("tree", "path", F.col("up").alias("id"), (F.col("behind") + 2**i).alias("behind"))
        members = members.union(staged(above, "path-members"))
    return members


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One conversation per chosen path: ``tree``, ``path`` and ``segments``.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent`` (null for
    a first message), ``score``, ``role`` and ``text``.  The ``text`` of all
    segments in a row is the conversation; a model learns those with ``trained``.
    Null scores count as 0, null roles and texts as empty.  Messages in
    circles belong to no conversation.  Rows without a tree form one tree.
    """
    tree = F.struct(F.col("tree").alias("of")).alias("tree")  # never null, so that joins find it
    messages = messages.select(tree, "id", "parent", "score", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    paths = best_paths(messages, branches)

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    markup = F.lit(False)
    turn = F.array(
        segment(F.concat(F.lit(START), escaped(F.col("role")), F.lit(TEXT)), markup),
        segment(escaped(F.col("text")), F.col("role") == TRAINED_ROLE),
        segment(F.lit(END), markup),
    )
    turns = messages.join(paths, ["tree", "id"]).groupBy("tree", "path").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("behind")).alias("place"), turn.alias("turn")))).alias("turns")
    )
    return turns.select("tree.of", "path", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments")).withColumnRenamed("of", "tree")


def formatted(segments: Column) -> Column:
    """The whole conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_of(conversation: Column) -> Column:
    """The ``role`` and ``text`` of each turn, read back from a formatted conversation."""
    turns = F.filter(F.split(conversation, rf"\Q{END}\E"), lambda t: t != "")
    head = F.transform(turns, lambda t: F.split(F.substring(t, F.lit(len(START) + 1), F.length(t)), rf"\Q{TEXT}\E"))
    return F.transform(head, lambda t: F.struct(unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text")))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Messages of a table of linear conversations, each turn an answer to the one before it.

    Turns of equal number go by a checksum of their role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", F.xxhash64("role", "text"))
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("id"))
    parent = F.when(F.col("id") > 1, F.col("id") - 1)
    return numbered.select(F.col("conv_id").alias("tree"), "id", parent.alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the texts to learn."""
    written = format_conversations(as_replies(conversations)).select(
        F.col("tree").alias("conv_id"), formatted(F.col("segments")).alias("conversation"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"])), "").alias("learnt"),
    )
    turns = written.select("*", turns_of(F.col("conversation")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation of the table as training text, with a checksum of what can be read back."""
    return conversation_digests(read_table(spark, tables_dir, "conversations"))
