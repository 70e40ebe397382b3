"""No line, file or batch is lost when cores, checkpoints or clocks change."""

from __future__ import annotations

import os

import pytest

from screenlake import cli
from screenlake.functions.fields import is_decimal
from screenlake.plans import load
from screenlake.schemas import SOURCE_BURIED
from screenlake.session import new_work_dir
from screenlake.sources.store import CampaignStore
from screenlake.sources.text import read_analysis_lines
from screenlake.streaming import jobs

LINE = "ALA-{0}\t0.1\t0.2\tr_-_m+----+{0}"


def test_line_numbers_when_cores_change_before_the_read_runs(spark, tmp_path):
    folder = tmp_path / "camp A" / "load_01" / "b+1"
    folder.mkdir(parents=True)
    texts = [LINE.format(i) for i in range(20_000)]
    (folder / "all-residue_buried_areas.dat").write_text("\n".join(texts) + "\n")
    lines = read_analysis_lines(spark, str(tmp_path))
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "13")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "70000")
    try:
        rows = lines.orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.line_no, r.line) for r in rows] == list(enumerate(texts, 1))
    assert {(r.campaign, r.file_name) for r in rows} == {("camp A", "camp A/load_01/b+1/all-residue_buried_areas.dat")}


def test_misplaced_analysis_file_fails(spark, tmp_path):
    (tmp_path / "all-residue_buried_areas.dat").write_text("# residue\n")
    with pytest.raises(Exception, match="no analysis file at <campaign>"):
        read_analysis_lines(spark, str(tmp_path)).collect()


def test_two_named_files(spark, small_dir, tmp_path, capsys):
    campaign = spark.read.parquet(f"{small_dir}/campaigns.parquet").orderBy("campaign").first()
    pose = f"r{campaign.receptor_sep}m{campaign.mode_sep}1"
    (tmp_path / "bonds.txt").write_text(f"# header\nLIG-O\taccepts_from\tASP-1\tN\t2.5\t10.0\t{pose}\n")
    (tmp_path / "areas.txt").write_text(f"# header\nASP-1\t0.1\t0.2\t{pose}\nASP-2\t0.3\t0.4\t{pose}\n")
    store = new_work_dir(spark, "named-files")
    cli.main([
        "load-named", "--hbonds", str(tmp_path / "bonds.txt"), "--buried-areas", str(tmp_path / "areas.txt"),
        "--campaign", campaign.campaign, "--campaigns", f"{small_dir}/campaigns.parquet", "--store", store,
    ])
    assert len(capsys.readouterr().out.strip().splitlines()) == 6
    counts = CampaignStore(spark, store).read("buried_area_all_res_histogram_molecule").collect()
    assert [(r.molecule, r.number) for r in counts] == [("m", 2)]


def test_numbers_end_where_the_field_ends(spark):
    rows = spark.createDataFrame([(0, "0.5"), (1, "0.5\r"), (2, "0.5\u0085"), (3, "0.5\n")], "i int, x string")
    found = rows.select("i", is_decimal(rows["x"]).alias("ok")).orderBy("i").collect()
    assert [r.ok for r in found] == [True, False, False, False]


def _land(spark, landing, name):
    rows = [("camp", 1, f"camp/load_01/{name}/all-residue_buried_areas.dat", i, t) for i, t in enumerate(["# h", LINE.format(1)], 1)]
    spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _ingest(spark, store, landing, checkpoint, job):
    query = jobs.start_line_ingest_stream(jobs.line_stream(spark, landing), store, SOURCE_BURIED, checkpoint, job)
    query.awaitTermination()
    return jobs.ingested_rows(store, SOURCE_BURIED).count()


def test_new_checkpoint_and_second_job_take_all_files(spark, tmp_path):
    store = load.new_store(spark, "streams")
    landing = os.path.join(str(tmp_path), "landing")
    _land(spark, landing, "a")
    assert _ingest(spark, store, landing, str(tmp_path / "c1"), "ingest") == 1
    _land(spark, landing, "b")
    # Batch numbers start again; the file taken before is not taken twice.
    assert _ingest(spark, store, landing, str(tmp_path / "c2"), "ingest") == 2
    # Another job on the same store sees both files as new.
    assert _ingest(spark, store, landing, str(tmp_path / "c3"), "other") == 4
