"""Analysis text files read back exactly as the line table they were written from."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from screenlake.plans import load
from screenlake.schemas import SOURCE_BURIED, SOURCE_HBONDS
from screenlake.sources import lines as L
from screenlake.sources.tables import Tables
from screenlake.sources.text import LISTING_TASKS, lines_of, read_analysis_lines

from .conftest import spark_rows
from .test_plans import _plan


def _write_files(spark, tables_dir: str) -> str:
    root = tempfile.mkdtemp(prefix="screenlake-files-")
    t = Tables(spark, tables_dir)
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        rows = t.lines(source).dropDuplicates(["file_name", "line_no"]).orderBy("file_name", "line_no").collect()
        by_file: dict[str, list[str]] = {}
        for r in rows:
            by_file.setdefault(r.file_name, []).append(r.line)
        for name, texts in by_file.items():
            path = os.path.join(root, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write("".join(x + "\n" for x in texts))
    return root


def test_round_trip_through_text_files(spark, small_dir):
    root = _write_files(spark, small_dir)
    read = read_analysis_lines(spark, root)
    t = Tables(spark, small_dir)
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        expected = t.lines(source).dropDuplicates(["file_name", "line_no"])
        cols = ["campaign", "load_no", "file_name", "line_no", "line"]
        assert spark_rows(lines_of(read, source).select(*cols)) == spark_rows(expected.select(*cols))


def test_line_numbers_survive_small_splits(spark, small_dir):
    root = _write_files(spark, small_dir)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = read_analysis_lines(spark, root)
        expected = Tables(spark, small_dir).hbond_lines.dropDuplicates(["file_name", "line_no"])
        cols = ["file_name", "line_no", "line"]
        assert spark_rows(lines_of(read, SOURCE_HBONDS).select(*cols)) == spark_rows(expected.select(*cols))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(60):
        folder = tmp_path / "c" / "load_01" / f"batch_{i:02d}"
        folder.mkdir(parents=True)
        (folder / "all-residue_buried_areas.dat").write_text("# residue\n")
    context, setting = spark.sparkContext, spark.conf.get(LISTING_TASKS)
    context.setJobGroup("listing-test", "list many folders")
    try:
        lines = read_analysis_lines(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("listing-test") for s in status.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < 60
    assert lines.count() == 60
    assert spark.conf.get(LISTING_TASKS) == setting


def test_load_from_text_files_equals_load_from_line_table(spark, small_dir):
    root = _write_files(spark, small_dir)
    lines = read_analysis_lines(spark, root)
    t = Tables(spark, small_dir)
    store = load.new_store(spark, "text-load")
    by_source = {s: lines_of(lines, s) for s in (SOURCE_HBONDS, SOURCE_BURIED)}
    load.load_line_frames(store, t.campaigns, by_source)
    from_table = load.load_hbond_files(spark, small_dir)
    stored = store.read("hydrogen_all_res").select(*from_table.columns)
    assert spark_rows(stored) == spark_rows(from_table)
    assert L.ingest(lines_of(lines, SOURCE_BURIED), SOURCE_BURIED).where(F.col("pose").isNull()).count() == 0


def test_hand_built_files(spark):
    # Files made up for the test: CRLF endings, no final newline, non-ASCII text.
    root = tempfile.mkdtemp(prefix="screenlake-files-")
    folder = os.path.join(root, "camp", "load_02", "batch_7")
    os.makedirs(folder)
    with open(os.path.join(folder, "all-residue_buried_areas.dat"), "w", encoding="utf-8", newline="") as fh:
        fh.write("# residue\tarea\tshare\tpose\r\nÅLA-3\t0.1\t0.2\tr_-_ñ+----+1\r\n# residue\tarea\tshare\tpose\r\nGLY-7\t0.3\t0.4\tr_-_m+----+2")
    with open(os.path.join(root, "camp", "all-residue_hbonds_.dat.partial"), "w") as fh:
        fh.write("cut off\n")
    lines = read_analysis_lines(spark, root)
    buried = lines_of(lines, SOURCE_BURIED)
    got = sorted((r.campaign, r.load_no, r.line_no, r.line) for r in buried.collect())
    assert got == [
        ("camp", 2, 1, "# residue\tarea\tshare\tpose\r"),
        ("camp", 2, 2, "ÅLA-3\t0.1\t0.2\tr_-_ñ+----+1\r"),
        ("camp", 2, 3, "# residue\tarea\tshare\tpose\r"),
        ("camp", 2, 4, "GLY-7\t0.3\t0.4\tr_-_m+----+2"),
    ]
    rows = sorted((r.line_no, r.residue, r.pose) for r in L.ingest(buried, SOURCE_BURIED).collect())
    assert rows == [(2, "ÅLA-3", "r_-_ñ+----+1"), (4, "GLY-7", "r_-_m+----+2")]
    assert lines_of(lines, SOURCE_HBONDS).count() == 0
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an analysis file\n")
    with pytest.raises(Exception, match="notes.txt"):
        read_analysis_lines(spark, root).collect()


def test_file_names_are_taken_apart_once_per_split(spark, small_dir):
    root = _write_files(spark, small_dir)
    plan = _plan(read_analysis_lines(spark, root))
    assert "hashpartitioning" not in plan and "regexp_extract" not in plan


def test_loads_of_text_files_parse_no_path_per_line(spark, small_dir):
    lines = read_analysis_lines(spark, _write_files(spark, small_dir))
    for source in (SOURCE_HBONDS, SOURCE_BURIED):
        plan = _plan(L.ingest(lines_of(lines, source), source))
        assert "load_[0-9]+" not in plan and "url_decode" not in plan
