"""Packing tokenised documents into training sequences of fixed length.

Bounded-space online best-fit: every task keeps a fixed number of open
sequences and puts each piece into the fullest one that still has room.  A
bitset keyed by free space finds it in one step.  When a new sequence is
needed and none may be opened, the fullest is closed first.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
#: Characters of text that a task tokenises at once.
SLICE_CHARS = 2_000_000
#: Memory for words and their ids that a worker process fills before it starts afresh, and what an entry takes beside its bytes.
KNOWN_BYTES = 40_000_000
ENTRY_BYTES = 160

PIECES = "row long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """The open sequences of one task, found by their free space."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_bits = 0
        self.open = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and its offset there."""
        roomy = self.free_bits >> length
        if roomy:
            free = length + (roomy & -roomy).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if free > length:
            self.by_free[free - length].append(sequence)
            self.free_bits |= 1 << (free - length)
            self.open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.open -= 1
        return sequence


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    The tokenizer file must drop white space, ignore case and mark word ends,
    so that the ids of a text are those of its words in a row.  Only words not
    met before go through the tokenizer itself, many at a time.
    """

    #: Letters that combine with a mark in lower case only; such texts aren't the sum of their words in lower case.
    ODD_MARK = re.compile("[HJTWY][\u0300-\U0010ffff]")
    #: First UTF-8 bytes of characters below U+0300, and all later bytes.
    BELOW_MARKS = bytes(range(0xCC))
    #: A comma or stop that belongs to the punctuation before it.
    JOINED_COMMA = re.compile(r",(?<=[^\w\s],|_,) ")
    JOINED_STOP = re.compile(r"\.(?<=[^\w\s]\.|_\.) ")
    PUNCTUATION = string.punctuation.encode()
    #: Words that are tokenised in one piece.
    GROUP = 200

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.word_end[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def _direct(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _words(self, text: str) -> list[bytes] | None:
        """The words of a text in lower case, with most commas and stops as words of their own.

        None if the text must go through the tokenizer as a whole.
        """
        data = text.encode()
        # A capital I with a dot becomes two characters in lower case, which changes how the word is split.
        if "<|" in text or "\u0130" in text or (data.translate(None, self.BELOW_MARKS) and self.ODD_MARK.search(text)):
            return None
        data = data.lower()
        if not self.JOINED_COMMA.search(text) and not self.JOINED_STOP.search(text):
            data = data.replace(b", ", b" , ").replace(b". ", b" . ")
        return data.split()

    def _learn(self, new: set[bytes]) -> None:
        """Remember the ids of new words.

        Punctuation after letters is a word of its own.  ASCII letters need no
        normalising and go to the model itself.  Other words of letters have
        one word end each, which tells them apart.
        """
        ends = {w: w.rstrip(self.PUNCTUATION) for w in new if not w.isalpha()}
        parts = {w: (stem, w[len(stem) :]) for w, stem in ends.items() if stem != w and stem.decode().isalpha()}
        new = (new - parts.keys()).union(*parts.values()) - self.known.keys()
        plain = [w for w in new if w.isalpha()]
        found = ([t.id for t in self.model.tokenize(w.decode())] for w in plain)
        self.known.update(zip(plain, (np.array(ids, dtype="<u4").tobytes() for ids in found)))
        words = [w.decode() for w in new if not w.isalpha()]
        letters, others = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        groups = [letters[i : i + self.GROUP] for i in range(0, len(letters), self.GROUP)]
        for group, ids in zip(groups, self._direct([" ".join(g) for g in groups])):
            ends = (4 * np.flatnonzero(self.word_end[np.frombuffer(ids, dtype="<u4")]) + 4).tolist()
            if len(ends) == len(group):
                self.known.update(zip(map(str.encode, group), map(ids.__getitem__, map(slice, [0, *ends], ends))))
            else:
                others += group
        self.known.update(zip(map(str.encode, others), self._direct(others)))
        self.known.update({w: self.known[stem] + self.known[tail] for w, (stem, tail) in parts.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if self.known_bytes > KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        words = [self._words(t) for t in texts]
        new = set().union(*filter(None, words)) - self.known.keys()
        n_known = len(self.known)
        self._learn(new)
        self.known_bytes += sum(len(w) + len(self.known[w]) for w in new) + ENTRY_BYTES * (len(self.known) - n_known)
        return [
            self._direct([t])[0] if w is None else b"".join(map(self.known.__getitem__, w)) for t, w in zip(texts, words)
        ]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the words it has met in earlier tasks."""
    return WordTokenizer(path)


def pack(
    df: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    id_column: str = "doc_id",
) -> DataFrame:
    """The pieces of all documents and their places in sequences.

    A document is its token ids and a closing 0 (a null or empty text: the 0
    alone).  Only documents longer than a sequence are cut.  One row per
    piece: ``id_column``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (place in the sequence).  Sequences are
    filled without gaps; their ids are unique, not consecutive.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        sequences = OpenSequences(sequence_tokens, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts = batch["text"].fillna("").to_numpy()
            slices = np.cumsum([len(t) for t in texts]) // SLICE_CHARS
            for _, rows in batch.groupby(slices, sort=False):
                out = []
                for row, ids in zip(rows["row"], tokenizer.encode(rows["text"].fillna("").tolist())):
                    ids += b"\0\0\0\0"
                    for piece, start in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                        part = ids[start : start + 4 * sequence_tokens]
                        out.append((row, piece, start // 4, len(part) // 4, part, *sequences.place(len(part) // 4)))
                yield pd.DataFrame(out, columns=["row", "piece", "start", "length", "ids", "sequence_id", "offset"])

    rows = df.select(F.col(id_column).cast("long").alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(run, PIECES).withColumnRenamed("row", id_column)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids.

    ``tokenizer_path`` defaults to the word tokenizer in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or default_tokenizer()
    return digest(pack(read_table(spark, tables_dir, "documents"), path))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digest(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the checksum of the token ids in place of the ids."""
    kept = [F.crc32(c).alias("ids_crc32") if c == "ids" else F.col(c) for c in pieces.columns]
    return pieces.select(*kept)
