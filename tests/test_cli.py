"""The command-line load entry, run in-process against the smallest tables."""

from __future__ import annotations

from screenlake import cli
from screenlake.plans.load import load_source, stored_row_counts
from screenlake.session import new_work_dir
from screenlake.sources.store import CampaignStore

from .conftest import duck, duck_rows


def test_load_rows_again_changes_nothing(spark, small_dir, capsys):
    store_root = new_work_dir(spark, "cli")
    cli.main(["load-rows", "--tables-dir", small_dir, "--store", store_root])
    first = capsys.readouterr().out
    assert "hydrogen_all_res" in first
    store = CampaignStore(spark, store_root)
    present = store.read("hydrogen_all_res").select("campaign")
    counts = {(r.campaign, r.table_name): r.rows for r in stored_row_counts(store, present, ["hydrogen_all_res"]).collect()}
    sql = "SELECT campaign, 'hydrogen_all_res' AS table_name, count(DISTINCT pose) AS rows FROM hbonds GROUP BY ALL"
    expected = {(c, t): n for c, t, n in duck_rows(duck(small_dir), sql, ["campaign", "table_name", "rows"])}
    assert counts == expected
    cli.main(["load-rows", "--tables-dir", small_dir, "--store", store_root, "--from-load", "2"])
    assert capsys.readouterr().out == first
    assert store.loads() == [1, 2, 3]


def test_load_files_from_text(spark, small_dir, capsys):
    import os
    import tempfile

    from screenlake.sources.tables import Tables

    root = tempfile.mkdtemp(prefix="screenlake-cli-files-")
    t = Tables(spark, small_dir)
    for table in ("hbond_lines", "buried_area_lines"):
        rows = t.read(table).dropDuplicates(["file_name", "line_no"]).orderBy("file_name", "line_no").collect()
        by_file: dict = {}
        for r in rows:
            by_file.setdefault(r.file_name, []).append(r.line)
        for name, texts in by_file.items():
            path = os.path.join(root, "analysis", name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write("".join(x + "\n" for x in texts))
    store_root = new_work_dir(spark, "cli-files")
    cli.main(["load-files", "--analysis-root", os.path.join(root, "analysis"),
              "--campaigns", f"{small_dir}/campaigns.parquet", "--store", store_root])
    assert "hydrogen_all_res" in capsys.readouterr().out
    from screenlake.plans.load import load_hbond_files

    stored = CampaignStore(spark, store_root).scan("hydrogen_all_res")
    expected = load_hbond_files(spark, small_dir)
    assert sorted(map(tuple, stored.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_compact_merges_the_parts_of_a_load(spark):
    from screenlake.streaming import jobs

    store = CampaignStore(spark, new_work_dir(spark, "cli-compact"))
    campaigns = spark.createDataFrame([("c", "+----+", "_-_")], "campaign string, mode_sep string, receptor_sep string")
    for i in range(3):
        file = spark.createDataFrame([("c", "hbonds", f"{i}.dat")], "campaign string, source string, file_name string")
        store.write(jobs.INGESTED_FILES, file, f"part-{i}")
        rows = [(i, "c", 1, "A-1", 0.1, 0.1, "r_-_m+----+1"), (i, "c", 1, "A-1", 0.1, 0.1, f"r_-_m+----+{i}")]
        schema = "seq long, campaign string, load_no int, residue string, buried_area_residue double, residue_sasa_buried double, pose string"
        load_source(store, campaigns, "buried_areas", spark.createDataFrame(rows, schema), ("seq",), part=f"part-{i}")
    target = new_work_dir(spark, "cli-compacted")
    cli.main(["compact", "--store", store.root, "--target", target])
    compacted = CampaignStore(spark, target)
    for table in ("buried_area_all_res", "buried_area_all_res_histogram_molecule", jobs.INGESTED_FILES):
        assert sorted(map(str, compacted.read(table).drop("n_rows").collect())) == sorted(map(str, store.read(table).drop("n_rows").collect()))
        assert {r.part for r in compacted.written(table).select("part").collect()} == {"load"}
    counts = [store.read("buried_area_all_res_histogram_molecule").first().number]
    assert counts == [6] == [r.n for r in compacted.written("buried_area_all_res").selectExpr("sum(n_rows) AS n").collect()]
