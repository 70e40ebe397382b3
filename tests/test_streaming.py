"""Streaming merges: out-of-order arrival, re-delivery and restart give the batch result."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from screenlake.plans import load
from screenlake.session import new_work_dir
from screenlake.sources.store import CampaignStore
from screenlake.streaming import jobs

from .conftest import spark_rows

CAMPAIGNS = "campaign string, mode_sep string, receptor_sep string"
ROWS = (
    "seq bigint, campaign string, load_no int, residue string, buried_area_residue double, "
    "residue_sasa_buried double, pose string, docked_at timestamp"
)
# Buried-area rows of two loads, made up for the test; the batches below deliver load 2 first.
LOAD_1 = [
    (1, "c", 1, "TYR-9", 0.5, 0.25, "rA_-_m1+----+1", None),
    (2, "c", 1, "GLY-7", 0.2, 0.10, "rB_-_m1+----+1", None),
    (3, "c", 1, "ALA-3", 0.1, 0.05, "rA_-_m1+----+1", None),
    (4, "c", 1, "LYS-4", 0.3, 0.15, "rA_-_m2+----+1", None),
]
LOAD_1_TAIL = [(5, "c", 1, "LYS-4", 0.3, None, "rA_-_m2+----+1", None)]
LOAD_2 = [
    (6, "c", 2, "HIS-8", 0.4, 0.20, "rA_-_m1+----+1", None),
    (7, "c", 2, "VAL-6", 0.6, 0.30, "rB_-_m3+----+2", None),
]


def _run(spark, batches, start):
    root = new_work_dir(spark, "stream-test")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    store = CampaignStore(spark, f"{root}/store")
    half = len(batches) // 2
    for part in (batches[:half], batches[half:]):
        for rows in part:
            spark.createDataFrame(rows, ROWS).coalesce(1).write.mode("append").parquet(landing)
        query = start(jobs.row_stream(spark, landing, ROWS), store, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return store


def _batch_store(spark, rows):
    store = CampaignStore(spark, new_work_dir(spark, "stream-batch"))
    df = spark.createDataFrame(rows, ROWS)
    campaigns = spark.createDataFrame([("c", "+----+", "_-_")], CAMPAIGNS)
    load.run_loads(store, campaigns, {"buried_areas": df}, load.TYPED_ORDER)
    return store


def test_detail_stream_is_order_independent(spark):
    batches = [LOAD_2, LOAD_1, LOAD_1_TAIL]
    store = _run(spark, batches, lambda s, st, ck: jobs.start_detail_stream(s, st, "buried_areas", ck, "detail-test"))
    expected = _batch_store(spark, LOAD_1 + LOAD_1_TAIL + LOAD_2)
    cols = ["campaign", "pose", "residue", "buried_area_residue", "residue_sasa_buried"]
    assert spark_rows(store.read("buried_area_all_res").select(*cols)) == spark_rows(
        expected.read("buried_area_all_res").select(*cols)
    )


def test_histogram_stream_adds_split_loads_and_ignores_older(spark):
    campaigns = spark.createDataFrame([("c", "+----+", "_-_")], CAMPAIGNS)
    batches = [LOAD_1, LOAD_2, LOAD_1_TAIL]
    store = _run(
        spark,
        batches,
        lambda s, st, ck: jobs.start_histogram_stream(s, campaigns, st, "buried_areas", ck, "hist-test"),
    )
    expected = _batch_store(spark, LOAD_1 + LOAD_1_TAIL + LOAD_2)
    for name in ("buried_area_all_res_histogram_recep_mol", "buried_area_all_res_histogram_molecule"):
        assert spark_rows(store.scan(name)) == spark_rows(expected.scan(name))


def test_histogram_stream_writes_few_files_however_many_tasks_it_has(spark):
    campaigns = spark.createDataFrame([("c", "+----+", "_-_")], CAMPAIGNS)
    rows = [(i, "c", 1, "TYR-9", 0.5, 0.25, f"rA_-_m{i}+----+1", None) for i in range(400)]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        def start(s, st, ck):
            return jobs.start_histogram_stream(s, campaigns, st, "buried_areas", ck, "files-test")

        store = _run(spark, [rows[:200], rows[200:]], start)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for name in ("buried_area_all_res_histogram_recep_mol", "buried_area_all_res_histogram_molecule"):
        files = list(Path(store.root.removeprefix("file:")).glob(f"buried_areas_counts/table_name={name}/**/*.parquet"))
        assert 2 < len(files) <= 2 * jobs.FILES_PER_LOAD  # of two micro-batches
        assert store.scan(name).agg(F.count("*"), F.sum("number")).first() == (400, 400)


def test_replayed_batch_replaces_itself(spark, monkeypatch):
    """A batch that Spark runs again, as after a stop before its end was recorded."""
    campaigns = spark.createDataFrame([("c", "+----+", "_-_")], CAMPAIGNS)
    root = new_work_dir(spark, "replay")
    store = CampaignStore(spark, f"{root}/store")
    lines = [("hbonds", *row) for row in FILE_A]
    spark.createDataFrame(lines, f"source string, {LINES}").coalesce(1).write.parquet(f"{root}/landing")
    handlers = []
    monkeypatch.setattr(jobs, "run_stream", lambda stream, write, *args, **kwargs: handlers.append(write))
    jobs.start_campaign_file_stream(jobs.line_stream(spark, f"{root}/landing", with_source=True), campaigns, store, "", "replay-test")
    batch = spark.read.parquet(f"{root}/landing")
    for part in ("job-0", "job-0", "job-1"):  # batch 0 twice, then the same file delivered again
        handlers[0](batch, part)
        assert [r.number for r in store.read("hydrogen_all_res_histogram_molecule").collect()] == [2]
        assert store.written("hydrogen_all_res").count() == 2


def test_hourly_counts_keep_late_rows(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 10, 30)
    late = dt.datetime(2026, 2, 27, 9, 5)  # three days earlier than the rows before it
    batches = [
        [(1, "c", 1, "A-1", 0.1, 0.1, "r_-_m+----+1", t0), (2, "c", 1, "A-1", 0.1, 0.1, "r_-_m+----+1", t0)],
        [(3, "c", 1, "A-1", 0.1, 0.1, "r_-_m+----+1", late), (4, "c", 1, "A-1", 0.1, 0.1, "r_-_m+----+1", None)],
    ]
    store = _run(spark, batches, lambda s, st, ck: jobs.start_hourly_count_stream(s, st, ck, "hourly-test"))
    got = sorted((r.hour, r.bonds) for r in jobs.hourly_counts(store).collect())
    assert got == [(dt.datetime(2026, 2, 27, 9), 1), (dt.datetime(2026, 3, 1, 10), 2)]
    assert jobs.hourly_counts(store).where(F.col("bonds") <= 0).count() == 0


LINES = "campaign string, load_no int, file_name string, line_no bigint, line string"
# Two small bond files, made up for the test.
FILE_A = [
    ("c", 1, "c/load_01/b0/all-residue_hbonds_4.0A_30.0deg.dat", 1, "# ligand_atom\tx"),
    ("c", 1, "c/load_01/b0/all-residue_hbonds_4.0A_30.0deg.dat", 2, "LIG-O\taccepts_from\tASP-1\tN\t2.5\t10.0\tr_-_m+----+1"),
    ("c", 1, "c/load_01/b0/all-residue_hbonds_4.0A_30.0deg.dat", 3, "LIG-N\tdonates_to\tGLY-2\tO\t3.0\t20.0\tr_-_m+----+2"),
]
FILE_B = [
    ("c", 1, "c/load_01/b1/all-residue_hbonds_4.0A_30.0deg.dat", 1, "# ligand_atom\tx"),
    ("c", 1, "c/load_01/b1/all-residue_hbonds_4.0A_30.0deg.dat", 2, "LIG-O\taccepts_from\tSER-3\tOG\t1.5\t5.0\tr_-_n+----+1"),
]
PARTIAL = [
    ("c", 1, "c/load_01/b2/all-residue_hbonds_4.0A_30.0deg.dat.partial", 1, "# ligand_atom\tx"),
    ("c", 1, "c/load_01/b2/all-residue_hbonds_4.0A_30.0deg.dat.partial", 2, "LIG-O\taccepts_from\tSER-3"),
]


def test_line_ingest_takes_each_file_once(spark):
    root = new_work_dir(spark, "line-stream-test")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    store = CampaignStore(spark, f"{root}/store")
    batches = [FILE_A, FILE_B + PARTIAL, FILE_A]  # the last batch re-delivers file A
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landing)
        if i in (1, 2):
            query = jobs.start_line_ingest_stream(jobs.line_stream(spark, landing), store, "hbonds", checkpoint, "lines")
            query.awaitTermination()
            assert query.exception() is None
    got = sorted((r.file_name.split("/")[2], r.line_no, r.receptor_residue) for r in jobs.ingested_rows(store, "hbonds").collect())
    assert got == [("b0", 2, "ASP-1"), ("b0", 3, "GLY-2"), ("b1", 2, "SER-3")]


def test_watermarked_hours_drop_rows_arriving_after_the_watermark(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 5, 10, 15)
    later = t0 + dt.timedelta(hours=48)
    row = lambda seq, ts: (seq, "c", 1, "A-1", 0.1, 0.1, "r_-_m+----+1", ts)
    batches = [
        [row(1, t0), row(2, t0)],
        [row(3, later)],
        [row(4, t0)],  # 48 hours late: its hour was finalised, so it is dropped
    ]
    root = new_work_dir(spark, "watermark-test")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    store = CampaignStore(spark, f"{root}/store")
    # One batch per run, restarting from the checkpoint each time: a run ends
    # with a batch that moves the watermark, so the late row meets it.
    for rows in batches:
        spark.createDataFrame(rows, ROWS).coalesce(1).write.mode("append").parquet(landing)
        query = jobs.start_hourly_count_stream(
            jobs.row_stream(spark, landing, ROWS), store, checkpoint, "watermark-test", watermark="24 hours"
        )
        query.awaitTermination()
        assert query.exception() is None
    got = {r.hour: r.bonds for r in jobs.hourly_counts(store).collect()}
    assert got.get(dt.datetime(2026, 3, 5, 10)) == 2
