"""Removal of every passage of 200 bytes or more that a corpus holds twice.

A full suffix array has an entry per byte, so places are sampled by content:
each 200-byte window is represented by its 40-byte string of least hash, its
anchor.  Neighbouring windows mostly share theirs and form a run, and equal
windows have equal anchors wherever they stand, so no repeat is lost.

Equal runs are folded before any exchange, so that a passage held by a large
part of the corpus sends a few rows per task and not one per document.  The rest
are spread over tasks by anchor.  In place of suffix arrays, a task keeps a
logarithmic family of tables sorted by the hashes of anchor and run: each new
batch is sorted and merged with the levels that are no larger, and the merge
shows which runs are equal.  One that only shares its anchor is compared window
by window: with the other runs of the anchor in one task or, where these are
very many, through a count of all their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.key_filter import with_partner_flag
from screenlake.llm.tables import carried, read_table, restored, staged, without

MIN_BYTES = 200
ANCHOR_BYTES = 40
#: Runs that are folded together before they are exchanged.
FOLDED_RUNS = 200_000
#: Different runs of one anchor that a single task compares; those of more crowded anchors are spread by window.
CROWDED_RUNS = 20_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)


class RollingHash:
    """Hashes of any substrings of a byte string, from one pass over it."""

    powers = inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: bytes):
        values = _BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)]
        if len(self.powers) <= len(values):
            size = 2 * len(values) + 1
            for name, factor in (("powers", _FACTOR), ("inverses", _INVERSE)):
                steps = np.full(size, factor)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[: len(values)])])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.inverses[: len(self.sums) - size])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first least value in every window of ``width`` values."""
    places, span = np.arange(len(values), dtype=np.int32), 1
    while span < width:
        shift = min(span, width - span)
        right = values[shift:] < values[:-shift]
        places = np.where(right, places[shift:], places[:-shift])
        values = np.minimum(values[shift:], values[:-shift])
        span += shift
    return places


def runs_of(data: bytes) -> tuple[np.ndarray, ...]:
    """First and last window of each run of ``data``, its anchor's hash and that of all its bytes."""
    if len(data) < MIN_BYTES:
        return (np.zeros(0, np.int64),) * 4
    rolling = RollingHash(data)
    anchors = rolling.windows(ANCHOR_BYTES)
    places = first_least(anchors, MIN_BYTES - ANCHOR_BYTES + 1)
    first = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
    last = np.concatenate([first[1:], [len(places)]]) - 1
    whole = rolling.ranges(first, last + MIN_BYTES) ^ mixed((last - first).astype(np.uint64))
    return first, last, anchors[places[first]].view(np.int64), whole.view(np.int64)


class RunLevels:
    """Sorted tables of runs of growing size, merged when a new one is as large.

    Of equal runs only one stays, as a witness for later batches, so the
    levels grow with distinct text and not with its copies.
    """

    def __init__(self):
        self.levels: list[pd.DataFrame] = []

    def add(self, batch: pd.DataFrame) -> pd.DataFrame:
        """Take in a batch; returns the copies that need not be kept."""
        level, copies = self.merge([batch])
        found = [copies]
        while self.levels and len(self.levels[-1]) <= len(level):
            level, copies = self.merge([self.levels.pop(), level])
            found.append(copies)
        self.levels.append(level)
        return pd.concat(found)

    def finish(self) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Merge all levels: the last copies, and what is left in order."""
        level, copies = self.merge(self.levels)
        return copies, level

    @staticmethod
    def merge(levels: list[pd.DataFrame]) -> tuple[pd.DataFrame, pd.DataFrame]:
        """One of each group of equal runs, in order, and all others."""
        merged = pd.concat(levels, ignore_index=True)
        merged = merged.iloc[np.lexsort((merged["whole"], merged["anchor"]))]
        anchor, whole = merged["anchor"].to_numpy(), merged["whole"].to_numpy()
        again = np.zeros(len(merged), dtype=bool)
        again[1:] = (anchor[1:] == anchor[:-1]) & (whole[1:] == whole[:-1])
        matched = again.copy()
        matched[:-1] |= again[1:]
        merged = merged.assign(copied=merged["copied"].to_numpy() | matched)
        return merged[~again], merged[again]


RUNS = "text_hash long, first int, last int, anchor long, whole long, copied boolean, settled boolean"
MATCHES = "text_hash long, first int, last int, anchor long, copied boolean, peers int"


def _emit_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs of all texts; ``settled`` ones equal another that is sent on in their place."""
    for batch in batches:
        held, n = [], 0
        for part in range(0, len(batch), 500):
            rows = batch.iloc[part : part + 500]
            found = [runs_of(t.encode("utf-8", "surrogatepass")) for t in rows["text"]]
            columns = [np.concatenate(c) for c in zip(*found)]
            texts = np.repeat(rows["text_hash"].to_numpy(), [len(f[0]) for f in found])
            runs = pd.DataFrame(dict(zip(("text_hash", "first", "last", "anchor", "whole"), (texts, *columns))))
            held.append(runs.assign(copied=False))
            n += len(runs)
            if n >= FOLDED_RUNS or part + 500 >= len(batch):
                left, copies = RunLevels.merge(held)
                yield left.assign(settled=False)
                yield copies.assign(settled=True)
                held, n = [], 0


def _match_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs with an equal one elsewhere, and those that share their anchor with ``peers`` different runs in all."""
    columns = ["text_hash", "first", "last", "anchor", "copied", "peers"]
    family = RunLevels()
    for batch in batches:
        settled = batch["settled"].to_numpy(dtype=bool)
        yield batch[settled].assign(peers=1)[columns]
        yield family.add(batch[~settled]).assign(peers=1)[columns]
    if family.levels:
        copies, left = family.finish()
        yield copies.assign(peers=1)[columns]
        anchor = left["anchor"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)])
        sizes = np.diff(np.append(starts, len(anchor)))
        left = left.assign(peers=np.repeat(sizes, sizes))
        yield left[left["copied"] | (left["peers"] > 1)][columns]


def _whole_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of anchor, cut into tables that each hold all runs of their anchors, once."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= CROWDED_RUNS:
            rows = pd.concat(held).drop_duplicates(["text_hash", "first"])
            last = (rows["anchor"] == rows["anchor"].iloc[-1]).to_numpy()
            if not last.all():
                yield rows[~last]
            held, n = [rows[last]], int(last.sum())
    if n:
        yield pd.concat(held).drop_duplicates(["text_hash", "first"])


def _compare_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of the windows that occur in more than one run of their anchor."""
    for rows in _whole_anchors(batches):
        hashes = [RollingHash(b).windows(MIN_BYTES) for b in rows["bytes"]]
        sizes = np.array([len(h) for h in hashes])
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        same = joined[order][1:] == joined[order][:-1]
        repeated = np.zeros(len(joined), dtype=bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated &= ~np.repeat(rows["copied"].to_numpy(dtype=bool), sizes)
        owner = np.repeat(np.arange(len(rows)), sizes)
        place = np.arange(len(joined)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        owner, place = owner[repeated], place[repeated]
        starts = np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)])[: len(owner)]
        ends = np.concatenate([starts[1:], [True]])[: len(owner)]
        first = rows["first"].to_numpy(dtype=np.int64)[owner[starts]]
        yield pd.DataFrame({
            "text_hash": rows["text_hash"].to_numpy()[owner[starts]],
            "start": first + place[starts],
            "end": first + place[ends] + MIN_BYTES,
        })


def _emit_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of every run, by its hash."""
    for batch in batches:
        for part in range(0, len(batch), 1000):
            rows = batch.iloc[part : part + 1000]
            hashes = [RollingHash(b).windows(MIN_BYTES) for b in rows["bytes"]]
            sizes = [len(h) for h in hashes]
            start = np.repeat(rows["first"].to_numpy(), sizes) + np.concatenate([np.arange(n) for n in sizes])
            yield pd.DataFrame({
                "window": np.concatenate(hashes).view(np.int64),
                "text_hash": np.repeat(rows["text_hash"].to_numpy(), sizes),
                "copied": np.repeat(rows["copied"].to_numpy(dtype=bool), sizes),
                "start": start,
                "end": start + MIN_BYTES,
            })


def _count_windows(runs: DataFrame) -> DataFrame:
    """As ``_compare_windows``, for runs whose anchor is too common for one task.

    Windows are counted before they are exchanged, so a very common one costs a row per task.
    """
    windows = runs.mapInPandas(_emit_windows, "window long, text_hash long, copied boolean, start int, end int")
    repeated = windows.groupBy("window").count().where("count > 1")
    return windows.where("not copied").join(repeated, "window", "left_semi").select("text_hash", "start", "end")


def cut(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the union of ``spans``, and how many separate runs of bytes that is."""
    kept, at, n = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not n:
            kept.append(data[at:start])
            n += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), n


def remove_repeated_passages(df: DataFrame, crowded_runs: int = CROWDED_RUNS) -> DataFrame:
    """``df`` with ``kept_bytes``, its text without repeated passages, and ``n_spans``.

    Texts are UTF-8 bytes.  A byte goes if a 200-byte string around it also
    starts anywhere else, in the same text or another; all occurrences go, the
    first one too.  Null texts count as empty; repeated rows are copies of
    each other.  Columns named like an added one are replaced.  Anchors with
    more than ``crowded_runs`` different runs are compared in many tasks; the
    result is the same for any number up to the default.
    """
    names = without(df, "kept_bytes", "n_spans").columns
    rows = df.select(carried(df, "text"), "text", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.select("row", F.col("text").isNull().alias("_null"), "_text", F.xxhash64("_text").alias("_text_hash"))
    runs = rows.select(F.col("_text_hash").alias("text_hash"), F.col("_text").alias("text")).mapInPandas(_emit_runs, RUNS)
    # Settled runs only pass through, so they go wherever there is room.
    meeting = F.when(F.col("settled"), F.xxhash64("text_hash", "first")).otherwise(F.col("anchor"))
    matches = runs.repartition(meeting).mapInPandas(_match_runs, MATCHES)
    by_text = matches.groupBy(F.col("text_hash").alias("_known")).agg(
        F.collect_set(F.struct("first", "last", "anchor", "copied", "peers")).alias("_matches")
    )
    by_text = staged(by_text, "matched-runs")
    # Texts without any match need neither join nor copy.
    marked = with_partner_flag(rows, by_text.select(F.col("_known").alias("_text_hash")), "_text_hash", "_maybe")
    joined = marked.where("_maybe").drop("_maybe").join(by_text, F.col("_text_hash") == F.col("_known"), "left").drop("_known")
    is_open = F.coalesce(F.exists("_matches", lambda m: (m["peers"] > 1) & ~m["copied"]), F.lit(False))
    joined = staged(joined.withColumn("_open", is_open), "matched-texts")

    data = F.col("_text").cast("binary")
    compared = joined.select(
        F.col("_text_hash").alias("text_hash"), data.alias("data"), F.explode(F.filter("_matches", lambda m: m["peers"] > 1)).alias("m")
    ).select(
        "text_hash", "m.first", "m.copied", "m.anchor", "m.peers",
        F.substring("data", F.col("m.first") + 1, F.col("m.last") - F.col("m.first") + MIN_BYTES).alias("bytes"),
    )
    calm = compared.where(F.col("peers") <= crowded_runs).drop("peers").repartition("anchor").sortWithinPartitions("anchor")
    spans = calm.mapInPandas(_compare_windows, "text_hash long, start int, end int")
    if not by_text.where(F.exists("_matches", lambda m: m["peers"] > crowded_runs)).isEmpty():
        spans = spans.unionByName(_count_windows(compared.where(F.col("peers") > crowded_runs)))
    spans = spans.groupBy(F.col("text_hash").alias("_known")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    @F.pandas_udf("kept_bytes binary, n_spans long")
    def without_passages(texts: pd.Series, matches: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found, more in zip(texts, matches, spans):
            all_spans = [(m["first"], m["last"] + MIN_BYTES) for m in (found if found is not None else ()) if m["copied"]]
            all_spans += [(s["start"], s["end"]) for s in (more if more is not None else ())]
            out.append(cut(text.encode("utf-8", "surrogatepass"), all_spans))
        return pd.DataFrame(out, columns=["kept_bytes", "n_spans"])

    settled = joined.where("not _open").withColumn("_spans", F.lit(None).cast("array<struct<start:int,end:int>>"))
    opened = joined.where("_open").join(spans, F.col("_text_hash") == F.col("_known"), "left").drop("_known")
    unmatched = marked.where("not _maybe").drop("_maybe")
    result = settled.unionByName(opened).unionByName(unmatched, allowMissingColumns=True).withColumn("_result", without_passages("_text", "_matches", "_spans"))
    return result.select(*restored(names, text=F.when(~F.col("_null"), F.col("_text"))), "_result.*")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to repeated passages, with a checksum of what it keeps."""
    result = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return result.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"), "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
