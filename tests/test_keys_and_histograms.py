"""Pose keys and histograms against their SQL statements, plus hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from screenlake.functions import poses
from screenlake.plans import histograms, keys, views

from .conftest import assert_same_rows, duck, duck_rows, spark_rows

ORACLE_CASES = [
    (keys.with_recep_mol, keys.WITH_RECEP_MOL_SQL),
    (keys.with_molecule, keys.WITH_MOLECULE_SQL),
    (keys.pose_keys, keys.POSE_KEYS_SQL),
    (keys.unknown_receptors, keys.UNKNOWN_RECEPTORS_SQL),
    (views.sql_projection, views.SQL_PROJECTION_SQL),
    (histograms.hbonds_by_recep_mol, histograms.HBONDS_BY_RECEP_MOL_SQL),
    (histograms.hbonds_by_molecule, histograms.HBONDS_BY_MOLECULE_SQL),
    (histograms.buried_by_recep_mol, histograms.BURIED_BY_RECEP_MOL_SQL),
    (histograms.buried_by_molecule, histograms.BURIED_BY_MOLECULE_SQL),
    (histograms.histogram_totals_check, histograms.HISTOGRAM_TOTALS_CHECK_SQL),
    (histograms.final_histogram_rows, histograms.FINAL_HISTOGRAMS_SQL),
    (histograms.top_molecules_per_receptor, histograms.TOP_MOLECULES_PER_RECEPTOR_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, mid_dir, query, sql):
    df = query(spark, mid_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(mid_dir), sql, df.columns))


# Pose names (made up for the test) and expected keys with the separators "+----+" and "_-_".
POSE_CASES = [
    ("r_-_m+----+1", "r_-_m", "m", "r", "1"),
    ("r_-_m", "r_-_m", "m", "r", None),
    ("r_-_m+----+1+----+2", "r_-_m", "m", "r", "1"),
    ("r_-_m_-_x+----+1", "r_-_m_-_x", "m", "r", "1"),
    ("r_-_-_m+----+1", "r_-_-_m", "-_m", "r", "1"),
    (" r _-_ m +----+1", "r _-_ m", "m", "r", "1"),
    ("r_-_m\x0b+----+1", "r_-_m", "m", "r", "1"),
    ("_-_m+----+1", "_-_m", "m", "", "1"),
    ("r_-_+----+1", "r_-_", "", "r", "1"),
    ("r_-_m+----+----+2", "r_-_m", "m", "r", "----+2"),
    ("r_-__-_m+----+1", "r_-__-_m", "", "r", "1"),
    ("r_-_m+----++----+3", "r_-_m", "m", "r", ""),
]


def test_pose_key_cases(spark):
    campaigns = spark.createDataFrame([("c", "+----+", "_-_")], "campaign string, mode_sep string, receptor_sep string")
    rows = spark.createDataFrame([("c", p) for p, *_ in POSE_CASES], "campaign string, pose string")
    out = poses.with_pose_keys(rows, campaigns, ("recep_mol", "molecule", "receptor", "mode"))
    got = {r.pose: (r.recep_mol, r.molecule, r.receptor, r.mode) for r in out.collect()}
    for pose, *expected in POSE_CASES:
        assert got[pose] == tuple(expected), pose


def test_regex_characters_in_separators_are_literal(spark):
    campaigns = spark.createDataFrame([("c", "*|*", ".-.")], "campaign string, mode_sep string, receptor_sep string")
    rows = spark.createDataFrame([("c", "r1.-.m*x*|*3"), ("c", "r1.-.m")], "campaign string, pose string")
    out = poses.with_pose_keys(rows, campaigns, ("recep_mol", "molecule", "mode"))
    got = sorted((r.recep_mol, r.molecule, r.mode) for r in out.collect())
    assert got == [("r1.-.m", "m", None), ("r1.-.m*x", "m*x", "3")]


@pytest.mark.parametrize("pose", ["rm+----+1", "r+----+1_-_m"])
def test_missing_receptor_separator_fails_naming_pose(spark, pose):
    campaigns = spark.createDataFrame([("c", "+----+", "_-_")], "campaign string, mode_sep string, receptor_sep string")
    rows = spark.createDataFrame([("c", pose)], "campaign string, pose string")
    with pytest.raises((PySparkException, CapturedException)) as err:
        poses.with_pose_keys(rows, campaigns, ("molecule",)).collect()
    assert pose in str(err.value)


def test_unknown_campaign_fails(spark):
    campaigns = spark.createDataFrame([("c", "+----+", "_-_")], "campaign string, mode_sep string, receptor_sep string")
    rows = spark.createDataFrame([("other", "r_-_m+----+1")], "campaign string, pose string")
    with pytest.raises((PySparkException, CapturedException)) as err:
        poses.with_pose_keys(rows, campaigns, ("recep_mol",)).collect()
    assert "other" in str(err.value)


def test_histogram_laws(spark, mid_dir):
    check = histograms.histogram_totals_check(spark, mid_dir).collect()
    assert check
    for r in check:
        assert r.input_rows == r.pair_total == r.molecule_total


def test_drift_and_profile_consistent(spark, mid_dir):
    drift = histograms.molecule_histogram_drift(spark, mid_dir)
    for r in drift.collect():
        assert r.stored_number != r.pair_sum
    profile = histograms.molecule_interaction_profile(spark, mid_dir)
    assert profile.where("hbonds IS NULL AND buried_rows IS NULL").count() == 0


def test_change_report_law(spark, mid_dir):
    rows = histograms.load_change_report(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert r.keys == r.new_keys + r.replaced_keys
        assert r.changed_keys <= r.replaced_keys
        if r.load_no == 1:
            assert r.replaced_keys == 0


def test_sql_projection_keeps_schema_order_and_repeats(spark, small_dir):
    df = views.sql_projection(spark, small_dir)
    assert df.columns == ["seq", "ligand_atom", "accept_or_donate", "receptor_residue", "receptor_atom",
                          "distance", "angle", "pose"]
    assert df.count() == spark.read.parquet(f"{small_dir}/hbonds.parquet").count()


MORE_ORACLES = [
    (keys.pose_name_anomalies, keys.POSE_NAME_ANOMALIES_SQL),
    (histograms.molecule_histogram_drift, histograms.MOLECULE_HISTOGRAM_DRIFT_SQL),
    (histograms.molecule_interaction_profile, histograms.MOLECULE_INTERACTION_PROFILE_SQL),
    (histograms.load_change_report, histograms.LOAD_CHANGE_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", MORE_ORACLES, ids=[q.__name__ for q, _ in MORE_ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_more_reports_match_sql(spark, query, sql, scale):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = query(spark, tables_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(tables_dir), sql, df.columns))


def test_register_views_for_sql_users(spark, small_dir):
    from screenlake.sources.tables import Tables, register_views

    views_made = register_views(Tables(spark, small_dir), ("campaigns", "hbonds"), prefix="t_")
    assert views_made == ["t_campaigns", "t_hbonds"]
    n = spark.sql("SELECT count(*) AS n FROM t_hbonds h JOIN t_campaigns c ON c.campaign = h.campaign").first().n
    assert n == spark.read.parquet(f"{small_dir}/hbonds.parquet").count()
