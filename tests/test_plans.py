"""Physical plans: built-in expressions only, partial aggregation, pruned scans, hot keys."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from screenlake.operators.current import current_rows, last_row_per_key
from screenlake.plans import analytics, files, histograms, keys

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_run_without_python(spark, small_dir):
    for query in (
        histograms.hbonds_by_molecule,
        keys.pose_keys,
        files.ingest_hbonds,
        analytics.residue_hbond_hotspots,
        analytics.top_buried_poses,
        analytics.residue_pair_cooccurrence,
    ):
        plan = _plan(query(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_pair_histogram_shuffles_rows_once_after_partial_counts(spark, small_dir):
    plan = _plan(histograms.hbonds_by_recep_mol(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, flags=re.M)) == 1
    assert "partial_count" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = histograms.hbonds_by_molecule(spark, small_dir)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", _plan(df))
    assert "struct<campaign:string,load_no:int,pose:string>" in schemas
    assert all("distance" not in s for s in schemas)


def test_top_k_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(histograms.top_molecules_per_receptor(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_hot_pose_holding_a_third_of_rows(spark):
    # A single pose with a third of all rows, made up for the test.
    hot = [(i, "c", 1 + i % 3, "r_-_hot+----+1") for i in range(3000)]
    cold = [(3000 + i, "c", 1 + i % 3, f"r_-_m{i % 500}+----+{i % 7}") for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "seq bigint, campaign string, load_no int, pose string").repartition(16)
    cur = current_rows(df)
    assert cur.where(F.col("pose") == "r_-_hot+----+1").count() == 1000
    assert cur.where(F.col("pose") == "r_-_hot+----+1").agg(F.min("load_no")).first()[0] == 3
    last = last_row_per_key(df, ("campaign", "pose"), ("load_no", "seq"), ["seq", "load_no"])
    hot_last = last.where(F.col("pose") == "r_-_hot+----+1").first()
    assert (hot_last.load_no, hot_last.seq) == (3, 2999)


def test_last_rows_are_sorted_after_they_are_dealt_by_key(spark, small_dir):
    fields = ["ligand_atom", "distance"]
    rows = spark.read.parquet(f"{small_dir}/hbonds.parquet")
    steps = re.findall(r"^\(\d+\) (\w+)", _plan(last_row_per_key(rows, ("campaign", "pose"), ("load_no", "seq"), fields)), flags=re.M)
    assert steps.count("Exchange") == 1
    assert "Sort" not in steps[: steps.index("Exchange")]


def test_hot_file_holding_a_third_of_lines(spark):
    from screenlake.sources import lines as L

    # Made-up files: one with a third of all lines (header repeated and the
    # whole file delivered twice), plus many small ones.
    header = "# residue\tarea\tshare\tpose"
    hot = [("c", 1, "c/load_01/b0/hot.dat", 1, header)]
    hot += [("c", 1, "c/load_01/b0/hot.dat", i, f"R-{i}\t0.1\t0.2\tr_-_m+----+{i % 9}") for i in range(2, 1500)]
    hot += [("c", 1, "c/load_01/b0/hot.dat", 1500, header)]
    hot = hot * 2
    cold = [("c", 1, f"c/load_01/b{f}/x.dat", n, header if n == 1 else f"A-{n}\t0.1\t0.2\tr_-_x+----+1")
            for f in range(1, 301) for n in range(1, 11)]
    lines = spark.createDataFrame(hot + cold, "campaign string, load_no int, file_name string, line_no bigint, line string")
    rows = L.ingest(lines.repartition(16), "buried_areas")
    per_file = {r.file_name: r["count"] for r in rows.groupBy("file_name").count().collect()}
    assert per_file["c/load_01/b0/hot.dat"] == 1498
    assert len(per_file) == 301 and all(n == 9 for f, n in per_file.items() if f != "c/load_01/b0/hot.dat")


def test_current_row_reports_do_not_join_rows_back(spark, small_dir):
    plan = _plan(analytics.residue_hbond_hotspots(spark, small_dir))
    assert "Window" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
