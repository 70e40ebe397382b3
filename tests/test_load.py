"""The load job and the campaign store: upsert rules, repeats and restarts."""

from __future__ import annotations


import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from screenlake.plans import files, histograms, load
from screenlake.schemas import DETAIL_BY_SOURCE
from screenlake.session import new_work_dir
from screenlake.sources.store import CampaignStore, in_one_part
from screenlake.sources.tables import Tables

from .conftest import assert_same_rows, duck, duck_rows, spark_rows

ORACLE_CASES = [
    (load.upsert_hbonds, load.UPSERT_HBONDS_SQL),
    (load.upsert_buried_areas, load.UPSERT_BURIED_AREAS_SQL),
    (load.scan_stored_hbonds, load.UPSERT_HBONDS_SQL),
    (load.upsert_histograms, histograms.FINAL_HISTOGRAMS_SQL),
    (load.scan_stored_molecule_histogram, load.SCAN_STORED_MOLECULE_HISTOGRAM_SQL),
    (load.load_campaign_rows, load.LOAD_CAMPAIGN_ROWS_SQL),
    (load.load_hbond_files, load.LOAD_HBOND_FILES_SQL),
    (load.load_buried_area_files, load.LOAD_BURIED_AREA_FILES_SQL),
    (load.load_campaign, load.LOAD_CAMPAIGN_SQL),
    (load.repeat_load_unchanged, load.REPEAT_LOAD_UNCHANGED_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, small_dir, query, sql):
    df = query(spark, small_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(small_dir), sql, df.columns))


def test_file_load_matches_parsed_lines(spark, small_dir):
    """Loading files equals the last parsed line per pose in its latest load."""
    stored = load.load_hbond_files(spark, small_dir)
    con = duck(small_dir)
    sql = f"""
    WITH p AS ({files.INGEST_HBONDS_SQL})
    SELECT campaign, pose, ligand_atom, accept_or_donate, receptor_residue, receptor_atom, distance, angle
    FROM p QUALIFY row_number() OVER (PARTITION BY campaign, pose ORDER BY load_no DESC, file_name DESC,
                                      line_no DESC) = 1"""
    assert_same_rows(spark_rows(stored), duck_rows(con, sql, stored.columns))


ROW_SCHEMA = (
    "seq bigint, campaign string, load_no int, residue string, buried_area_residue double, "
    "residue_sasa_buried double, pose string"
)
# Two loads into one campaign, in file order (rows made up for the test).
TWO_LOADS = [
    (1, "c", 1, "TYR-9", 0.5, 0.25, "rA_-_m1+----+1"),
    (2, "c", 1, "GLY-7", 0.2, 0.10, "rB_-_m1+----+1"),
    (3, "c", 1, "ALA-3", 0.1, 0.05, "rA_-_m1+----+1"),
    (4, "c", 1, "LYS-4", 0.3, 0.15, "rA_-_m2+----+1"),
    (5, "c", 1, "LYS-4", 0.3, 0.15, "rA_-_m2+----+1"),
    (6, "c", 2, "HIS-8", 0.4, 0.20, "rA_-_m1+----+1"),
    (7, "c", 2, "VAL-6", 0.6, 0.30, "rB_-_m3+----+2"),
]


def _campaigns(spark):
    return spark.createDataFrame([("c", "+----+", "_-_")], "campaign string, mode_sep string, receptor_sep string")


def _state(store):
    detail = sorted(r.residue for r in store.read("buried_area_all_res").collect())
    pairs = sorted((r.recep_mol, r.number) for r in store.read("buried_area_all_res_histogram_recep_mol").collect())
    mols = sorted((r.molecule, r.number) for r in store.read("buried_area_all_res_histogram_molecule").collect())
    return detail, pairs, mols


def test_two_loads_replace_key_by_key(spark):
    rows = spark.createDataFrame(TWO_LOADS, ROW_SCHEMA)
    store = CampaignStore(spark, new_work_dir(spark, "two-loads"))
    load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, load_sequence=[1])
    assert _state(store) == (
        ["ALA-3", "GLY-7", "LYS-4"],
        [("rA_-_m1", 2), ("rA_-_m2", 2), ("rB_-_m1", 1)],
        [("m1", 3), ("m2", 2)],
    )
    load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, load_sequence=[2])
    assert _state(store) == (
        ["GLY-7", "HIS-8", "LYS-4", "VAL-6"],
        [("rA_-_m1", 1), ("rA_-_m2", 2), ("rB_-_m1", 1), ("rB_-_m3", 1)],
        [("m1", 1), ("m2", 2), ("m3", 1)],
    )


def test_repeated_loads_change_nothing(spark):
    rows = spark.createDataFrame(TWO_LOADS, ROW_SCHEMA)
    once = CampaignStore(spark, new_work_dir(spark, "once"))
    load.run_loads(once, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER)
    twice = CampaignStore(spark, new_work_dir(spark, "twice"))
    load.run_loads(twice, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, load_sequence=[1, 1, 2, 2])
    assert _state(once) == _state(twice)


def test_failed_write_is_invisible_and_rerun_completes(spark):
    rows = spark.createDataFrame(TWO_LOADS, ROW_SCHEMA)
    store = CampaignStore(spark, new_work_dir(spark, "resume"))
    load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, load_sequence=[1])
    before = _state(store)
    # A row of load 2 fails while the others are written.
    broken = rows.withColumn("pose", F.when(F.col("seq") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("pose")))
    with pytest.raises((PySparkException, CapturedException)):
        load.run_loads(store, _campaigns(spark), {"buried_areas": broken}, load.TYPED_ORDER, load_sequence=[2])
    assert _state(CampaignStore(spark, store.root)) == before
    load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, from_load=2)
    fresh = CampaignStore(spark, new_work_dir(spark, "uninterrupted"))
    load.run_loads(fresh, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER)
    assert _state(store) == _state(fresh)


def test_a_load_writes_only_its_own_rows(spark):
    rows = spark.createDataFrame(TWO_LOADS, ROW_SCHEMA)
    store = CampaignStore(spark, new_work_dir(spark, "own-rows"))
    load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, load_sequence=[1])

    def files():
        found = store.written("buried_area_all_res").select("load_no", "pose", "_metadata.file_path").collect()
        return {(r.load_no, r.pose, r.file_path) for r in found}

    first = files()
    load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, load_sequence=[2])
    assert first == {f for f in files() if f[0] == 1}
    assert {f[1] for f in files() if f[0] == 2} == {"rA_-_m1+----+1", "rB_-_m3+----+2"}


def test_scans_do_not_grow_with_loads(spark, tmp_path, monkeypatch):
    """Each source's table is scanned once for all loads, and for detail rows and histograms alike."""
    scans = []
    write = CampaignStore._replace

    def counting(self, rows, *place, **kwargs):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        scans.append(plan.count("buried_area_residue#") > 0 and plan.count("Relation [seq"))
        write(self, rows, *place, **kwargs)

    monkeypatch.setattr(CampaignStore, "_replace", counting)
    many = [(i, "c", load_no, "A-1", 0.1, 0.1, f"r_-_m{i}+----+1") for i, load_no in enumerate([1, 2, 3, 4, 5] * 2)]
    spark.createDataFrame(many, ROW_SCHEMA).write.parquet(str(tmp_path / "rows"))
    store = CampaignStore(spark, new_work_dir(spark, "one-pass"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER)
    assert store.loads() == [1, 2, 3, 4, 5]
    assert sum(scans) == 1 and len(scans) == 2


@pytest.mark.parametrize("pose", ["", None])
def test_empty_or_null_pose_is_refused(spark, pose):
    rows = spark.createDataFrame([(1, "c", 1, "A-1", 0.1, 0.1, pose)], ROW_SCHEMA)
    store = CampaignStore(spark, new_work_dir(spark, "refuse"))
    with pytest.raises((PySparkException, CapturedException)) as err:
        load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, parts=(load.DETAIL,))
    assert "refusing" in str(err.value)


def test_empty_molecule_key_is_refused(spark):
    rows = spark.createDataFrame([(1, "c", 1, "A-1", 0.1, 0.1, "r_-_+----+1")], ROW_SCHEMA)
    store = CampaignStore(spark, new_work_dir(spark, "refuse-key"))
    with pytest.raises((PySparkException, CapturedException)) as err:
        load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, parts=(load.HISTOGRAMS,))
    assert "r_-_+----+1" in str(err.value)


def test_unknown_table_name_fails(spark):
    store = CampaignStore(spark, new_work_dir(spark, "unknown"))
    with pytest.raises(ValueError):
        load.scan_stored_table(store, "no_such_table")


def test_load_campaign_counts_match_file_load(spark, small_dir):
    counts = {(r.campaign, r.table_name): r.rows for r in load.load_campaign(spark, small_dir).collect()}
    detail = load.load_hbond_files(spark, small_dir)
    per_campaign = {r.campaign: r["count"] for r in detail.groupBy("campaign").count().collect()}
    for campaign, n in per_campaign.items():
        assert counts[(campaign, "hydrogen_all_res")] == n
    assert len(counts) == 6 * len({c for c, _ in counts})


def test_load_history_never_loses_rows(spark, small_dir):
    by_key: dict = {}
    for r in load.load_history(spark, small_dir).collect():
        assert 0 <= r["new"] <= r["written"] <= r["rows"]
        by_key.setdefault((r["table_name"], r["campaign"]), []).append((r["load_no"], r["new"], r["rows"]))
    final = {(r.table_name, r.campaign): r.rows for r in load.load_campaign_rows(spark, small_dir).collect()}
    assert by_key.keys() == final.keys()
    for key, series in by_key.items():
        series.sort()
        assert [rows for _, _, rows in series] == [sum(new for _, new, _ in series[: i + 1]) for i in range(len(series))]
        assert series[-1][2] == final[key]


def test_keyed_store_path_reduces_each_load_before_writing(spark):
    from screenlake.sources.keyed_sink import load_into_keyed_store

    rows = spark.createDataFrame(TWO_LOADS, ROW_SCHEMA)
    seen = []

    def options(source, table):
        seen.append(table.name)
        return {}

    load_into_keyed_store({"buried_areas": rows}, _campaigns(spark), load.TYPED_ORDER, [1, 2], "noop", options)
    assert seen == [
        "buried_area_all_res",
        "buried_area_all_res_histogram_recep_mol",
        "buried_area_all_res_histogram_molecule",
    ] * 2


def test_every_stored_table_reads_back_with_its_columns(spark, small_dir):
    from screenlake.schemas import STORED_TABLES

    store = load.new_store(spark, "scan-all")
    load.load_typed_rows(store, Tables(spark, small_dir))
    for name, table in STORED_TABLES.items():
        df = load.scan_stored_table(store, name)
        assert df.columns == table.public_columns
        assert df.count() > 0


def test_loads_apply_from_a_given_load(spark):
    rows = spark.createDataFrame(TWO_LOADS[::-1], ROW_SCHEMA)
    store = CampaignStore(spark, new_work_dir(spark, "from-load"))
    load.run_loads(store, _campaigns(spark), {"buried_areas": rows}, load.TYPED_ORDER, from_load=2)
    assert store.loads() == [2]
    assert sorted(r.residue for r in store.read("buried_area_all_res").collect()) == ["HIS-8", "VAL-6"]


def test_closed_form_state_equals_the_load_by_load_store(spark, small_dir):
    stored = spark_rows(load.upsert_histograms(spark, small_dir))
    closed = spark_rows(histograms.final_histogram_rows(spark, small_dir))
    assert_same_rows(stored, closed)
    from screenlake.plans import analytics

    detail = load.upsert_hbonds(spark, small_dir)
    closed_detail = analytics.stored_detail(Tables(spark, small_dir).hbonds, list(detail.columns[1:])).select(*detail.columns)
    assert_same_rows(spark_rows(detail), spark_rows(closed_detail))


def _steps(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_parts_of_a_load_merge_in_one_pass(spark, capsys):
    # Two parts that hold the same pose, made up for the test.
    table = DETAIL_BY_SOURCE["buried_areas"]
    rows = [("c", 1, "rA_-_m1+----+1", "TYR-9", 1, 2), ("c", 1, "rA_-_m1+----+1", "GLY-7", 5, 3)]
    parts = spark.createDataFrame(rows, "campaign string, load_no int, pose string, residue string, seq bigint, n_rows bigint")
    parts = parts.withColumns({f.name: F.lit(None).cast(f.dataType) for f in table.schema if f.name not in parts.columns})
    merged = in_one_part(table, parts)
    assert [(r.residue, r.n_rows) for r in merged.collect()] == [("GLY-7", 5)]
    assert "Join" not in _steps(merged, capsys)


def test_comparing_stores_reads_each_once(spark, capsys):
    # Equal rows, one row too many and one changed row, made up for the test.
    stores = [CampaignStore(spark, new_work_dir(spark, "compared")) for _ in range(2)]
    name = "hydrogen_all_res_histogram_molecule"
    for store, counts in zip(stores, ([("m1", 1), ("m2", 2), ("m3", 3)], [("m1", 1), ("m2", 5)])):
        rows = spark.createDataFrame([("c", 1, *c) for c in counts], "campaign string, load_no int, molecule string, number bigint")
        store.write(load.STORED_TABLES[name], rows)
    differences = load.table_differences(*stores, [name])
    assert [(r.campaign, r.differing) for r in differences.collect()] == [("c", 3)]
    assert _steps(load.table_differences(*stores, [name]), capsys).count("FileScan") == 2
