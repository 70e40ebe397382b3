"""Structured Streaming forms of the load and screening jobs.

Every job reads a stream (rows or lines of whole files) and writes each
micro-batch to a :class:`CampaignStore` as a part of its own, see
:mod:`screenlake.streaming.batches`.  Readers of the store combine the parts,
so batches neither read nor rewrite what is stored, and their order of arrival
doesn't matter:

- detail rows: per (campaign, pose) the row latest by (load, file order) counts;
- histograms: per key, the count of the highest load.  Row streams keep
  running counts in Spark's state store; the file stream counts a load anew
  from its stored detail rows;
- files: a list of the files taken makes a re-delivered file a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from screenlake.operators.histograms import count_both_keys
from screenlake.plans.files import malformed_lines
from screenlake.plans.load import DETAIL, LINE_ORDER, TYPED_ORDER, load_source
from screenlake.schemas import FIELDS_BY_SOURCE, StoredTable
from screenlake.sources import lines as L
from screenlake.sources.store import CampaignStore
from screenlake.streaming.batches import run_stream

HOURLY_BOND_COUNTS = StoredTable(
    name="hourly_bond_counts",
    source="hbonds",
    key="hour",
    columns=(("hour", T.TimestampType()), ("bonds", T.LongType())),
    provenance=(),
    order=("bonds",),  # running counts only grow
)
INGESTED_FILES = StoredTable(
    name="ingested_files",
    source="lines",
    key="file_name",
    columns=(("source", T.StringType()), ("file_name", T.StringType())),
    provenance=(),
)
QUARANTINED_LINES = StoredTable(
    name="quarantined_lines",
    source="lines",
    key="line_no",
    columns=(
        ("source", T.StringType()),
        ("file_name", T.StringType()),
        ("line_no", T.LongType()),
        ("line", T.StringType()),
        ("reason", T.StringType()),
    ),
    provenance=(),
)


def ingested_rows_table(source: str) -> StoredTable:
    """Table of all typed rows parsed from a source's files."""
    return StoredTable(
        name=f"ingested_{source}",
        source=source,
        key="line_no",
        columns=(("load_no", T.IntegerType()), ("file_name", T.StringType()), ("line_no", T.LongType()))
        + tuple(FIELDS_BY_SOURCE[source]),
        provenance=(),
    )


#: Most files that a micro-batch of counts adds to a load of a campaign's histogram.
FILES_PER_LOAD = 8

#: The tables that only streams write.
STREAM_TABLES = (HOURLY_BOND_COUNTS, INGESTED_FILES, QUARANTINED_LINES, *[ingested_rows_table(s) for s in FIELDS_BY_SOURCE])


# --- row streams ------------------------------------------------------------------


def start_histogram_stream(
    rows: DataFrame, campaigns: DataFrame, store: CampaignStore, source: str, checkpoint: str, name: str
) -> StreamingQuery:
    """Keep a source's two histograms current from a stream of typed rows.

    Spark's state store keeps the exact running count of every (key, load)
    in the checkpoint; each micro-batch writes the counts it changed.
    """
    counts = count_both_keys(rows.withColumn("n_rows", F.lit(1).cast("bigint")), campaigns, source)

    def write(batch: DataFrame, part: str) -> None:
        # Every task of the state store holds keys of all campaigns and loads, and would write a file to each.
        share = F.pmod(F.hash("key"), F.lit(FILES_PER_LOAD))
        store.write_counts(source, batch.repartition("table_name", "campaign", "load_no", share), part)

    return run_stream(counts, write, checkpoint, name, output_mode="update")


def start_detail_stream(rows: DataFrame, store: CampaignStore, source: str, checkpoint: str, name: str) -> StreamingQuery:
    """Maintain a source's detail table from a stream of typed rows: each batch adds its last row per pose."""

    def write(batch: DataFrame, part: str) -> None:
        load_source(store, None, source, batch, TYPED_ORDER, (DETAIL,), part)

    return run_stream(rows, write, checkpoint, name)


def start_hourly_count_stream(
    rows: DataFrame, store: CampaignStore, checkpoint: str, name: str, watermark: str | None = None
) -> StreamingQuery:
    """Bond rows per campaign and UTC docking hour.

    Without a watermark every late row still counts: the aggregation state
    (in the checkpoint) keeps each hour open and every batch writes the
    hours it changed.  With a watermark, an hour is written once the
    watermark passes its end and rows arriving later are dropped.  As
    everywhere in Structured Streaming, a row is judged late against the
    watermark of the previous micro-batch, so a row arriving in the batch
    right after the watermark jumped may still count before its hour is
    finalised.
    """
    timed = rows.where(F.col("docked_at").isNotNull())
    if watermark:
        timed = timed.withWatermark("docked_at", watermark)
    counts = timed.groupBy("campaign", F.window("docked_at", "1 hour")).agg(F.count(F.lit(1)).alias("bonds"))
    counts = counts.select("campaign", F.col("window.start").alias("hour"), "bonds")
    mode = "append" if watermark else "update"
    return run_stream(counts, lambda batch, part: store.write(HOURLY_BOND_COUNTS, batch, part), checkpoint, name, output_mode=mode)


# --- file-line streams ------------------------------------------------------------


def _each_file_once(store: CampaignStore, batch: DataFrame, job: str, source: str, part: str, write) -> None:
    """Call ``write(lines)`` with the lines of files that ``job`` hasn't taken before, then note them as taken.

    A batch that is replayed takes its own files again.
    """
    taken_by = f"{job}:{source}"
    seen = store.written(INGESTED_FILES).where((F.col("source") == taken_by) & (F.col("part") != f"{source}-{part}"))
    fresh = batch.join(seen.select("file_name"), "file_name", "left_anti").persist()
    try:
        write(fresh)
        files = fresh.select("campaign", F.lit(taken_by).alias("source"), "file_name").distinct()
        store.write(INGESTED_FILES, files, f"{source}-{part}")
    finally:
        fresh.unpersist()


def start_line_ingest_stream(lines: DataFrame, store: CampaignStore, source: str, checkpoint: str, name: str) -> StreamingQuery:
    """Parse arriving whole files of complete analysis files into typed rows, each file once."""

    def write(batch: DataFrame, part: str) -> None:
        def rows(fresh: DataFrame) -> None:
            store.write(ingested_rows_table(source), L.ingest(fresh, source), part)

        _each_file_once(store, L.complete_files_only(batch), name, source, part, rows)

    return run_stream(lines, write, checkpoint, name)


def start_quarantine_stream(lines: DataFrame, store: CampaignStore, checkpoint: str, name: str) -> StreamingQuery:
    """Set malformed lines of arriving files (partial ones included) apart as they come.

    ``lines`` carries a ``source`` column.  Malformed lines go to the
    quarantine table; well-formed lines of complete files go to the
    ingested-rows table of their source.
    """

    def write(batch: DataFrame, part: str) -> None:
        for source in FIELDS_BY_SOURCE:
            def apart(fresh: DataFrame, source: str = source) -> None:
                bad = malformed_lines(fresh, source).withColumn("source", F.lit(source))
                bad = bad.join(fresh.select("file_name", "campaign").distinct(), "file_name")
                store.write(QUARANTINED_LINES, bad, f"{source}-{part}")
                judged = L.judged_lines(L.complete_files_only(fresh), source)
                good = judged.where(~F.col("is_header_copy") & F.col("reason").isNull())
                store.write(ingested_rows_table(source), L.parse_fields(good.drop("is_header_copy", "reason"), source), part)

            _each_file_once(store, batch.where(F.col("source") == source).drop("source"), name, source, part, apart)

    return run_stream(lines, write, checkpoint, name)


def start_campaign_file_stream(
    lines: DataFrame,
    campaigns: DataFrame,
    store: CampaignStore,
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Streaming load job: arriving whole files update each campaign's six tables.

    ``lines`` carries a ``source`` column.  Partial files are never taken; a
    file already applied is skipped; a malformed line of a complete file
    fails the batch, naming the line.
    """

    def write(batch: DataFrame, part: str) -> None:
        complete = L.complete_files_only(batch)
        for source in FIELDS_BY_SOURCE:
            def rows(fresh: DataFrame, source: str = source) -> None:
                load_source(store, campaigns, source, L.ingest(fresh, source), LINE_ORDER, part=part)

            _each_file_once(store, complete.where(F.col("source") == source).drop("source"), name, source, part, rows)

    return run_stream(lines, write, checkpoint, name, available_now=available_now)


def hourly_counts(store: CampaignStore) -> DataFrame:
    return store.read(HOURLY_BOND_COUNTS).select("campaign", "hour", "bonds")


def ingested_rows(store: CampaignStore, source: str) -> DataFrame:
    rows = store.read(ingested_rows_table(source))
    return rows.select("campaign", "load_no", "file_name", "line_no", *[n for n, _ in FIELDS_BY_SOURCE[source]])


def quarantined_lines(store: CampaignStore) -> DataFrame:
    return store.read(QUARANTINED_LINES).select("source", "file_name", "line_no", "line", "reason")


LINE_SCHEMA = "campaign string, load_no int, file_name string, line_no bigint, line string"
LINE_SCHEMA_COLUMNS = ("campaign", "load_no", "file_name", "line_no", "line")


def line_stream(spark: SparkSession, path: str, files_per_batch: int = 1, with_source: bool = False) -> DataFrame:
    """Stream of line rows (``campaign, load_no, file_name, line_no, line``) landing in ``path``.

    With ``with_source`` the rows also carry ``source`` (``hbonds`` or
    ``buried_areas``), for jobs that take both kinds of file.
    """
    schema = ("source string, " if with_source else "") + LINE_SCHEMA
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def row_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Stream of typed rows landing in ``path`` as Parquet files, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
