"""How two tokenizers cut the same texts, aligned by bytes.

Where a token of both ends at the same byte, the texts so far are cut alike;
the tokens between two such places form a group, and the two tokens that end
there are linked.  How often two ids are linked over the whole corpus tells
which tokens of the vocabularies stand for each other.

Texts are shuffled by their full text first, so that each distinct one is
tokenised once, whatever the number of its copies.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.tables import read_table, staged

#: How the byte-level tokenizer splits texts into words, as its vocabulary was made for.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that a task aligns at once, and links that it counts at once.
SLICE_CHARS = 1_000_000
COUNT_LINKS = 4_000_000


def byte_values() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    in order from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE tokenizer file; special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"]}
        values = byte_values()
        ranks = {bytes(values[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        merged = [model["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids don't follow the order of merges")
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


@lru_cache(maxsize=1)
def tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, loaded once per worker process."""
    return ByteTokenizer(byte_path), PieceTokenizer(piece_path)


class Vocabularies:
    """Lengths of all tokens, and their ids as text with the separator after them."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a_size, self.b_size = len(a.bytes), len(b.bytes)
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in v.bytes]) for v in (a, b))
        self.names = [b"%d%s" % (i, end) for size, ends in ((self.a_size, b",|"), (self.b_size, b",;"))
                      for i in range(size) for end in (ends[:1], ends[1:])]


@lru_cache(maxsize=1)
def vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    return Vocabularies(*tokenizers(byte_path, piece_path))


class Alignment:
    """The aligned tokens of several texts in a row.

    ``a`` and ``b`` hold all token ids, ``a_ends`` and ``b_ends`` where each
    text's end.  Both sides of a text have the same bytes.
    """

    def __init__(self, known: Vocabularies, a: list[np.ndarray], b: list[np.ndarray]):
        self.known = known
        self.a_ends, self.b_ends = np.cumsum([len(x) for x in a]), np.cumsum([len(x) for x in b])
        self.a, self.b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        a_at, b_at = np.cumsum(known.a_lengths[self.a]), np.cumsum(known.b_lengths[self.b])
        marks = np.zeros(int(a_at[-1]) + 1 if len(a_at) else 1, dtype=np.int8)
        marks[a_at] = 1
        marks[b_at] += 2
        self.a_shared, self.b_shared = marks[a_at] == 3, marks[b_at] == 3

    def links(self) -> np.ndarray:
        """The linked ids of all groups in order, as ``a * b_size + b``."""
        return self.a[self.a_shared] * self.known.b_size + self.b[self.b_shared]

    def groups_before(self, ends: np.ndarray) -> np.ndarray:
        """How many groups end among the first ``ends`` tokens of ``a``."""
        return np.concatenate([[0], np.cumsum(self.a_shared)])[ends]

    def texts(self) -> Iterator[str]:
        """The groups of each text: ids of ``a``, a bar, ids of ``b``; groups are parted by semicolons."""
        last_a, last_b = np.flatnonzero(self.a_shared) + 1, np.flatnonzero(self.b_shared) + 1
        a_group, b_group = (np.cumsum(s) - s for s in (self.a_shared, self.b_shared))
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        order[np.arange(len(self.a)) + np.concatenate([[0], last_b])[a_group]] = 2 * self.a + self.a_shared
        order[np.arange(len(self.b)) + last_a[b_group]] = 2 * (self.known.a_size + self.b) + self.b_shared
        names, start = self.known.names, 0
        for end in (self.a_ends + self.b_ends).tolist():
            yield b"".join(map(names.__getitem__, order[start:end].tolist()))[:-1].decode()
            start = end


def slices(batch: pd.DataFrame, sizes: pd.Series, limit: int) -> Iterator[pd.DataFrame]:
    """``batch`` in pieces of about ``limit`` by the sizes of its rows."""
    for _, rows in batch.groupby(sizes.cumsum().to_numpy() // limit, sort=False):
        yield rows


def text_key(text: Column) -> Column:
    """A key that no two different texts share."""
    return F.unhex(F.sha2(text, 256))


def tokenise_distinct(df: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``key``, ``times``, and the ids ``a`` and ``b`` of each distinct text of ``df``.

    Ids are little-endian unsigned 16-bit numbers.  Texts that are null or
    empty, or whose tokens don't give back a space and the text, are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        byte_level, pieces = tokenizers(byte_path, piece_path)
        for batch in batches:
            for rows in slices(batch, batch["text"].str.len(), SLICE_CHARS):
                out = []
                for key, times, text in zip(rows["key"], rows["times"], rows["text"]):
                    a, b, data = byte_level.encode(text), pieces.encode(text), b" " + text.encode()
                    if b"".join(map(pieces.bytes.__getitem__, b)) == data == b"".join(map(byte_level.bytes.__getitem__, a)):
                        out.append((key, times, np.array(a, "<u2").tobytes(), np.array(b, "<u2").tobytes()))
                yield pd.DataFrame(out, columns=["key", "times", "a", "b"])

    texts = df.select(F.col("text").cast("string").alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("times"))
    return texts.select(text_key(F.col("text")).alias("key"), "times", "text").mapInPandas(run, "key binary, times long, a binary, b binary")


def _aligned(known: Vocabularies, rows: pd.DataFrame) -> Alignment:
    return Alignment(known, *([np.frombuffer(x, "<u2") for x in rows[c]] for c in ("a", "b")))


def count_pairs(tokenised: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``pair`` and ``count``: how often the corpus links two ids, copies of texts included."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabularies(byte_path, piece_path)
        total = pd.Series(dtype=np.int64)
        for batch in batches:
            for rows in slices(batch, batch["a"].str.len(), COUNT_LINKS):
                found = _aligned(known, rows)
                groups = np.diff(found.groups_before(np.concatenate([[0], found.a_ends])))
                counts = pd.Series(np.repeat(rows["times"].to_numpy(), groups)).groupby(found.links()).sum()
                total = total.add(counts, fill_value=0).astype(np.int64)
        yield pd.DataFrame({"pair": total.index.astype(np.int64), "count": total.to_numpy()})

    return tokenised.mapInPandas(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))


def align_texts(df: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per distinct text of ``df`` that both tokenizers give back whole.

    ``key`` (see :func:`text_key`), ``n_a`` and ``n_b`` (tokens), ``groups``
    (the ids of each group, as text), ``n_groups``, ``n_links``, ``n_best``
    (links with the most frequent partner of their second id, ties included)
    and ``count_sum`` (over the links, how often the corpus has them).

    Of two linked tokens the shorter is the end of the longer.  So there are
    no more pairs than both vocabularies have bytes, a few hundred thousand
    for usual ones, and every task gets all their counts.
    """
    tokenised = staged(tokenise_distinct(df, byte_path, piece_path), "token-ids")
    counts = count_pairs(tokenised, byte_path, piece_path).toPandas().sort_values("pair")
    pairs, numbers = counts["pair"].to_numpy(dtype=np.int64), counts["count"].to_numpy(dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabularies(byte_path, piece_path)
        highest = np.zeros(known.b_size, dtype=np.int64)
        np.maximum.at(highest, pairs % known.b_size, numbers)
        best = numbers == highest[pairs % known.b_size]
        for batch in batches:
            for rows in slices(batch, batch["a"].str.len(), SLICE_CHARS):
                found = _aligned(known, rows)
                place = np.searchsorted(pairs, found.links())
                sums = [np.concatenate([[0], np.cumsum(x[place])]) for x in (best, numbers)]
                ends = found.groups_before(np.concatenate([[0], found.a_ends]))
                n_best, count_sum = (np.diff(s[ends]) for s in sums)
                yield pd.DataFrame({
                    "key": rows["key"].to_numpy(), "n_a": rows["a"].str.len().to_numpy() // 2, "n_b": rows["b"].str.len().to_numpy() // 2,
                    "groups": list(found.texts()), "n_groups": np.diff(ends), "n_links": np.diff(ends), "n_best": n_best,
                    "count_sum": count_sum,
                })

    schema = "key binary, n_a long, n_b long, groups string, n_groups long, n_links long, n_best long, count_sum long"
    return tokenised.mapInPandas(run, schema)


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How alike a byte-level and a piece tokenizer cut every document, with a checksum of the groups.

    ``tokenizer_dir`` defaults to the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    documents = read_table(spark, tables_dir, "documents")
    aligned = align_texts(documents, *paths).select("key", *MEASURES, F.sha2("groups", 256).alias("groups_sha256"))
    joined = documents.select("doc_id", text_key(F.col("text")).alias("key")).join(staged(aligned, "aligned-texts"), "key", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES]
    return joined.select("doc_id", *counts, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
