"""Audits, corrected names and exported files, held against fresh loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenlake.plans import export, load
from screenlake.plans.compare import audit
from screenlake.plans.names import correct_molecule_names, correct_names, with_corrected_poses
from screenlake.session import new_work_dir
from screenlake.sources.export import write_analysis_files
from screenlake.sources.tables import Tables
from screenlake.sources.text import lines_of, read_analysis_lines

from .conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def loaded(spark, campaigns, rows):
    store = load.new_store(spark, "test")
    load.run_loads(store, campaigns, rows, load.TYPED_ORDER)
    return store


def test_corrected_pose_keeps_all_other_characters(spark):
    # Names made up for this test.
    campaigns = spark.createDataFrame([("c", "*|*", ".-.")], "campaign string, mode_sep string, receptor_sep string")
    cases = {
        " r .-.\told \x0b*|* 1 ": " r .-.\tnew name \x0b*|* 1 ",
        "old.-.old.-.old*|*old": "old.-.new name.-.old*|*old",
        ".-.old": ".-.new name",
        "r.-.Old*|*1": "r.-.Old*|*1",
        "r.-.old2*|*1": "r.-.old2*|*1",
    }
    rows = spark.createDataFrame([("c", p, p) for p in cases], "campaign string, pose string, before string")
    names = spark.createDataFrame([("old", "new name"), ("old", "new name")], "old string, new string")
    corrected = with_corrected_poses(rows, campaigns, names)
    assert {r.before: r.pose for r in corrected.collect()} == cases


def test_corrected_store_equals_a_load_of_corrected_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = {s: t.rows(s) for s in load.SOURCES}
    # Every third molecule takes the name of one of few others, so that many poses become equal.
    molecules = sorted({r.molecule for r in load.new_store(spark, "none").read("hydrogen_all_res_histogram_molecule").collect()}
                       | {r[0] for r in duck(small_dir).sql(f"SELECT molecule FROM ({load.SCAN_STORED_MOLECULE_HISTOGRAM_SQL})").fetchall()})
    names = spark.createDataFrame([(m, molecules[i % 5 * 3 + 1]) for i, m in enumerate(molecules) if i % 3 == 0], "old string, new string")
    store, target, again = loaded(spark, t.campaigns, rows), load.new_store(spark, "target"), load.new_store(spark, "again")
    correct_names(store, target, t.campaigns, names)
    expected = loaded(spark, t.campaigns, {s: with_corrected_poses(r, t.campaigns, names) for s, r in rows.items()})
    assert audit(target, expected).count() == 0 < audit(target, store).count()
    correct_names(target, again, t.campaigns, names)
    assert audit(again, target).count() == 0


def test_correcting_variants_only_touches_their_keys(spark, mid_dir):
    rows = correct_molecule_names(spark, mid_dir).collect()
    assert {r.change for r in rows} >= {"removed"} and len({(r.campaign, r.table_name, r.key) for r in rows}) == len(rows)
    assert all((r.number is None) == (r.change == "removed" or "histogram" not in r.table_name) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exported_lines_match_sql(spark, scale):
    df = export.export_analysis_files(spark, data_dir(scale))
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir(scale)), export.EXPORT_ANALYSIS_FILES_SQL, df.columns))


def test_exported_files_load_as_the_rows_did(spark, small_dir):
    t, root = Tables(spark, small_dir), new_work_dir(spark, "exported files")
    # Values made up for this test: numbers with exponents, and rows that no line can hold.
    odd = F.when(F.col("seq") % 7 == 0, 1e-7).when(F.col("seq") % 7 == 1, 1.5e22).when(F.col("seq") % 7 == 2, float("nan"))
    bonds = t.hbonds.withColumn("distance", F.coalesce(odd, "distance"))
    bonds = bonds.withColumn("ligand_atom", F.when(F.col("seq") % 11 == 0, "a\tb").otherwise(F.col("ligand_atom")))
    rows = {"hbonds": bonds, "buried_areas": t.buried_areas}
    left_out = {s: write_analysis_files(r, t.campaigns, s, root, seq_per_file=500) for s, r in rows.items()}
    assert left_out["hbonds"].where("NOT isnan(distance) AND ligand_atom <> 'a\tb'").count() == 0 < left_out["hbonds"].count()
    lines = read_analysis_lines(spark, root)
    assert lines.select("file_name").distinct().count() > 12
    store = load.new_store(spark, "from-files")
    load.load_line_frames(store, t.campaigns, {s: lines_of(lines, s) for s in load.SOURCES})
    written = {s: r.join(left_out[s].select("seq"), "seq", "left_anti") for s, r in rows.items()}
    assert audit(store, loaded(spark, t.campaigns, written)).count() == 0
