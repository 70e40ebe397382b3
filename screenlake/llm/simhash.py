"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join.

Each text gets a 64-bit fingerprint; similar texts differ in few bits.  All
pairs of fingerprints within the bit budget are found by walking a binary
trie against itself: a pair of nodes carries the bits that differ so far and
is dropped once they exceed the budget.

Four differing bits over four blocks of 16 leave one block with at most one.
So the walk runs once per block, with that block rotated to the front and a
budget of one bit inside it, which prunes most pairs within a few levels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.components import connected_components
from screenlake.llm.tables import read_table, staged

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 4
#: Fingerprints that a subtree is meant to hold; sets how deep the trie is cut into tasks.
SUBTREE_ROWS = 50_000
#: Node pairs that are expanded at once; bounds a task's memory.
WALK_PAIRS = 1 << 19


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over its word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  A text with
    fewer words than a shingle counts as one shingle; without words (null and
    empty texts included) the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(p), 42) for p in parts])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def with_fingerprint(df: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` and ``fingerprint``, the SimHash of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return df.withColumn("fingerprint", simhash("text"))


class _Labels:
    """Union-find over array positions, fed with whole arrays of links."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.of[a], self.of[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.of, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.of, up := self.of[self.of]):
                self.of = up


def trie_links(prints: np.ndarray, start: int, flipped: int, front_bits: int, max_bits: int) -> np.ndarray:
    """A label per fingerprint of one subtree pair; linked fingerprints share it.

    ``prints`` is sorted and unique.  All agree in their first ``start`` bits,
    but for bit ``flipped`` if that is not negative: then only links across
    that bit are sought.  At most one bit may differ in the first
    ``front_bits`` bits and ``max_bits`` in all.  Node pairs whose members are
    linked already are skipped, so a crowd of near copies costs little.
    """
    labels = _Labels(len(prints))
    top = np.uint64(63)
    if flipped < 0:
        first = np.array([[0, len(prints), 0, len(prints), 0]])
    else:
        half = np.searchsorted((prints >> (top - np.uint64(flipped))) & np.uint64(1), 1)
        first = np.array([[0, half, half, len(prints), 1]])
    stack = [(start, first)]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > WALK_PAIRS:
            stack += [(depth, pairs[WALK_PAIRS:]), (depth, pairs[:WALK_PAIRS])]
            continue
        pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])]
        changes = np.concatenate([[0], np.cumsum(labels.of[1:] != labels.of[:-1])])
        a, a_end, b, b_end, _ = pairs.T
        known = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (labels.of[a] == labels.of[b])
        pairs = pairs[~known]
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        few = (sizes <= 16) | (depth == 64)
        a, a_end, b, b_end, _ = pairs[few].T
        if len(a):
            sizes = sizes[few]
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            width = np.repeat(b_end - b, sizes)
            left, right = np.repeat(a, sizes) + step // width, np.repeat(b, sizes) + step % width
            near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
            labels.link(left[near], right[near])
        a, a_end, b, b_end, bits = pairs[~few].T
        if not len(a):
            continue
        shift = top - np.uint64(depth)

        def middle(low: np.ndarray, shift: np.uint64 = shift) -> np.ndarray:
            return np.searchsorted(prints, ((prints[low] >> shift) | np.uint64(1)) << shift)

        a_mid, b_mid = np.clip(middle(a), a, a_end), np.clip(middle(b), b, b_end)
        other = a != b  # a node paired with itself needs its halves crossed only once
        children = [
            np.column_stack([a, a_mid, b, b_mid, bits]),
            np.column_stack([a_mid, a_end, b_mid, b_end, bits]),
            np.column_stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.column_stack([a_mid, a_end, b, b_mid, bits + 1])[other],
        ]
        budget = min(1, max_bits) if depth < front_bits else max_bits
        below = np.concatenate(children)
        stack.append((depth + 1, below[below[:, 4] <= budget]))
    return labels.of


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  Each subtree pair
    returns a star per group of linked members instead of all its pairs; the
    connected components are the same.
    """
    if max_bits > 2 * BLOCKS - 1:
        raise ValueError(f"at most {2 * BLOCKS - 1} differing bits are supported")
    width = 64 // BLOCKS
    cut = min(width, max(0, (prints.count() // SUBTREE_ROWS).bit_length()))
    value = F.col("fingerprint")
    node = F.shiftrightunsigned("rotated", 64 - cut) if cut else F.lit(0).cast("long")
    rotated = [
        F.struct(
            F.lit(i).alias("block"),
            (F.shiftleft(value, i * width).bitwiseOR(F.shiftrightunsigned(value, 64 - i * width)) if i else value).alias(
                "rotated"
            ),
        )
        for i in range(BLOCKS)
    ]
    flips = [F.struct(F.lit(-1).alias("flip"), F.lit(0).cast("long").alias("mask"))] + [
        F.struct(F.lit(i).alias("flip"), F.lit(1 << (cut - 1 - i)).cast("long").alias("mask")) for i in range(cut)
    ]
    members = (
        prints.select(F.inline(F.array(*rotated)))
        .select("block", "rotated", node.alias("node"), F.inline(F.array(*flips)))
        .select("block", "flip", F.col("node").bitwiseAND(F.bitwise_not("mask")).alias("node"), "rotated")
    )

    def walk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, flip, _ = (int(k) for k in key)
        keys = np.sort(rows["rotated"].to_numpy().view(np.uint64))
        labels = trie_links(keys, cut, flip, width, max_bits)
        back, rest = np.uint64(block * width), np.uint64(64 - block * width)
        original = ((keys >> back) | (keys << rest) if block else keys).view(np.int64)
        linked = labels != np.arange(len(keys))
        return pd.DataFrame({"a": original[linked], "b": original[labels[linked]]})

    return members.groupBy("block", "flip", "node").applyInPandas(walk, "a long, b long")


def near_duplicate_groups(
    df: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_column: str = "doc_id"
) -> DataFrame:
    """``id_column``, ``fingerprint`` and ``component_id`` of every row of ``df``.

    Rows are in one component if a chain of fingerprints, each at most
    ``max_bits`` bits from the next, joins them; ``component_id`` is the
    least id in it (null if all its ids are null).  Texts without words share
    fingerprint 0 and are linked like any other.
    """
    ids = with_fingerprint(df.select(F.col(id_column).alias("id"), "text"), shingle_words).select("id", "fingerprint")
    ids = staged(ids, "fingerprints")
    distinct = staged(ids.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(staged(fingerprint_links(distinct.select("fingerprint"), max_bits), "links"))
    known = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    component = staged(known.join(least, "root").select("fingerprint", "component_id"), "components")
    return ids.join(component, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
